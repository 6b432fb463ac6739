"""Profiles of the establishment and company files: counts by status and
size, monthly series, head offices, branch counts and data-quality checks on
registry numbers, postal codes and phones.

Counts of distinct establishments are computed in two aggregation steps
(first per establishment, then per group) rather than with a distinct count,
which keeps each step a partial-then-final aggregate that spreads hot groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizreg.functions.columns import (
    expected_check_digits,
    registry_number,
    yyyymm_of,
)
from bizreg.functions.layouts import (
    ACTIVE_STATUS,
    CLOSED_STATUS,
    COMPANY_SIZES,
    RANKING_SIZE,
    REGISTRATION_STATUSES,
)


def dim_company_size(spark: SparkSession) -> DataFrame:
    """Company size labels as a small table (code, label)."""
    return spark.createDataFrame(list(COMPANY_SIZES), "size_code smallint, size_name string")


def dim_registration_status(spark: SparkSession) -> DataFrame:
    """Registration status labels as a small table (code, label)."""
    return spark.createDataFrame(list(REGISTRATION_STATUSES), "status_code tinyint, status_name string")


def _keyed(establishments: DataFrame) -> DataFrame:
    return establishments.where(F.col("company_id").isNotNull() & F.col("branch_no").isNotNull())


def check_digit_report(establishments: DataFrame) -> DataFrame:
    """Each distinct (company_id, branch_no, check_digits) with its formatted
    registry number, the expected modulo-11 digits and whether they agree."""
    ids = (
        establishments.select("company_id", "branch_no", "check_digits")
        .where(F.col("company_id").isNotNull() & F.col("branch_no").isNotNull() & F.col("check_digits").isNotNull())
        .distinct()
    )
    with_expected = ids.withColumn("expected_check_digits", expected_check_digits("company_id", "branch_no"))
    return with_expected.select(
        "company_id",
        "branch_no",
        "check_digits",
        registry_number("company_id", "branch_no", "check_digits").alias("registry_number"),
        "expected_check_digits",
        F.coalesce(F.col("check_digits") == F.col("expected_check_digits"), F.lit(False)).alias("valid"),
    )


def head_office_consistency(establishments: DataFrame) -> DataFrame:
    """Companies whose distinct branches do not show exactly one head office."""
    per_branch = (
        _keyed(establishments)
        .groupBy("company_id", "branch_no")
        .agg(F.max(F.coalesce(F.col("head_office_flag") == 1, F.lit(False))).alias("is_head"))
    )
    return (
        per_branch.groupBy("company_id")
        .agg(
            F.count(F.when(F.col("is_head"), 1)).alias("head_offices"),
            F.count(F.lit(1)).alias("branches"),
        )
        .where(F.col("head_offices") != 1)
    )


def branch_counts(establishments: DataFrame, k: int = RANKING_SIZE) -> DataFrame:
    """The ``k`` companies with the most distinct branches, with how many of
    them have an active row; ties broken by company id."""
    per_branch = (
        _keyed(establishments)
        .groupBy("company_id", "branch_no")
        .agg(F.max(F.coalesce(F.col("status_code") == ACTIVE_STATUS, F.lit(False))).alias("active"))
    )
    counts = per_branch.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("establishment_count"),
        F.count(F.when(F.col("active"), 1)).alias("active_count"),
    )
    return counts.orderBy(F.desc("establishment_count"), F.asc("company_id")).limit(k)


def monthly_series(establishments: DataFrame, date_column: str, count_name: str) -> DataFrame:
    """Distinct (company_id, branch_no, date) counted per month of the date
    (NULL month for dates that are not real calendar days)."""
    triples = _keyed(establishments).select("company_id", "branch_no", date_column).distinct()
    return triples.groupBy(yyyymm_of(date_column).alias("month")).agg(F.count(F.lit(1)).alias(count_name))


def openings_by_month(establishments: DataFrame) -> DataFrame:
    """Distinct establishments opened per month of their start date."""
    return monthly_series(establishments, "start_date", "openings")


def closures_by_month(establishments: DataFrame) -> DataFrame:
    """Distinct closed establishments per month of their status date."""
    closed = establishments.where(F.col("status_code") == CLOSED_STATUS)
    return monthly_series(closed, "status_date", "closures")


def net_openings_by_municipality(establishments: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Per municipality code and month: establishments opened (by start
    date), closed (status 8, by status date) and the difference, with the
    municipality's smallest label.  Months that are not real dates are left
    out.  Openings and closures are stacked and summed in one aggregate."""
    keyed = _keyed(establishments)
    opened = (
        keyed.select("company_id", "branch_no", "municipality_code", "start_date")
        .distinct()
        .select("municipality_code", yyyymm_of("start_date").alias("month"), F.lit(1).alias("o"), F.lit(0).alias("c"))
    )
    closed = (
        keyed.where(F.col("status_code") == CLOSED_STATUS)
        .select("company_id", "branch_no", "municipality_code", "status_date")
        .distinct()
        .select("municipality_code", yyyymm_of("status_date").alias("month"), F.lit(0).alias("o"), F.lit(1).alias("c"))
    )
    counts = (
        opened.unionByName(closed)
        .where(F.col("month").isNotNull())
        .groupBy("municipality_code", "month")
        .agg(F.sum("o").cast(T.LongType()).alias("openings"), F.sum("c").cast(T.LongType()).alias("closures"))
    )
    labels = (
        municipalities.where(F.col("municipality_code").isNotNull())
        .groupBy(F.col("municipality_code").cast(T.IntegerType()).alias("municipality_code"))
        .agg(F.min("municipality_name").alias("municipality_name"))
    )
    return counts.join(labels, "municipality_code", "left").select(
        "municipality_code",
        "municipality_name",
        "month",
        "openings",
        "closures",
        (F.col("openings") - F.col("closures")).alias("net_openings"),
    )


def status_profile(establishments: DataFrame, spark: SparkSession) -> DataFrame:
    """Distinct establishments per registration status, with the status label."""
    counts = (
        _keyed(establishments)
        .select("status_code", "company_id", "branch_no")
        .distinct()
        .groupBy("status_code")
        .agg(F.count(F.lit(1)).alias("establishment_count"))
    )
    labels = F.broadcast(dim_registration_status(spark))
    return counts.join(labels, "status_code", "left").select("status_code", "status_name", "establishment_count")


def company_size_profile(companies: DataFrame, spark: SparkSession) -> DataFrame:
    """Distinct companies per size class, with the size label."""
    counts = (
        companies.where(F.col("company_id").isNotNull())
        .select("size_code", "company_id")
        .distinct()
        .groupBy("size_code")
        .agg(F.count(F.lit(1)).alias("company_count"))
    )
    labels = F.broadcast(dim_company_size(spark))
    return counts.join(labels, "size_code", "left").select("size_code", "size_name", "company_count")


def postal_code_quality(establishments: DataFrame) -> DataFrame:
    """Per state, establishments whose postal code is missing, lost leading
    zeros ('short', restorable by zero-padding to 8 digits), is fine or is
    out of range."""
    tuples = establishments.select("company_id", "branch_no", "postal_code", "state").distinct()
    code = F.col("postal_code")
    quality = (
        F.when(code.isNull() | (code == 0), "missing")
        .when(code.between(1, 9_999_999), "short")
        .when(code.between(10_000_000, 99_999_999), "ok")
        .otherwise("invalid")
    )
    return tuples.groupBy("state", quality.alias("quality")).agg(F.count(F.lit(1)).alias("establishments"))


def phone_normalization(establishments: DataFrame) -> DataFrame:
    """Each distinct (area code, phone) classified as mobile, landline or
    invalid, with its international form for valid numbers."""
    pairs = (
        establishments.select("area_code_1", "phone_1")
        .where(F.col("area_code_1").isNotNull() & F.col("phone_1").isNotNull())
        .distinct()
    )
    area, phone = F.col("area_code_1"), F.col("phone_1")
    area_ok = area.between(11, 99)
    kind = (
        F.when(area_ok & phone.between(900_000_000, 999_999_999), "mobile")
        .when(area_ok & phone.between(20_000_000, 59_999_999), "landline")
        .otherwise("invalid")
    )
    return pairs.select(
        "area_code_1",
        "phone_1",
        kind.alias("kind"),
    ).withColumn(
        "e164",
        F.when(
            F.col("kind") != "invalid",
            F.concat(F.lit("+55"), area.cast(T.StringType()), phone.cast(T.StringType())),
        ),
    )


def openings_by_company_size(establishments: DataFrame, companies: DataFrame) -> DataFrame:
    """Establishments opened per month and size class of their company.

    An opening is a distinct (company_id, branch_no, start_date).  A company
    delivered with two sizes counts under both; one that is not delivered has
    the size NULL, and an invalid start date the month NULL.
    """
    per_company = (
        _keyed(establishments).select("company_id", "branch_no", "start_date").distinct()
        .groupBy("company_id", yyyymm_of("start_date").alias("month")).agg(F.count(F.lit(1)).alias("openings"))
    )
    sizes = companies.select("company_id", "size_code").distinct()
    names = F.create_map(*[F.lit(x) for pair in COMPANY_SIZES for x in pair])
    return (
        per_company.join(sizes, "company_id", "left")
        .groupBy("month", F.col("size_code").cast("smallint").alias("size_code"))
        .agg(F.sum("openings").alias("openings"))
        .select("month", "size_code", names[F.col("size_code").cast("int")].alias("size_name"), "openings")
    )
