"""Reports derived from the wide registry table: rankings, mailing lists and
activity shares.

Counts are plain grouped aggregates, which Spark computes partially on each
task before the shuffle, so a municipality holding a large share of all rows
costs one partial row per task.  Rankings are a sort plus a limit, which Spark
runs as a per-task top-k followed by a merge (no global sort).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizreg.functions.columns import lower_email, normalize_email, strip_whitespace
from bizreg.functions.layouts import ACTIVE_STATUS, MAILING_COLUMNS, RANKING_SIZE


def count_by_label(wide: DataFrame, label: str) -> DataFrame:
    """Rows per label value, counting only non-NULL labels (the NULL group has 0).

    Equal labels of different codes form one group; every status counts.
    """
    return wide.groupBy(label).agg(F.count(label).alias("establishment_count"))


def count_by_municipality(wide: DataFrame) -> DataFrame:
    """Wide rows per municipality name."""
    return count_by_label(wide, "municipality_name")


def count_by_activity(wide: DataFrame) -> DataFrame:
    """Wide rows per main-activity description."""
    return count_by_label(wide, "activity_name")


def top_by_count(counts: DataFrame, label: str, k: int = RANKING_SIZE) -> DataFrame:
    """The ``k`` labels with the largest count; ties broken by label in code
    point order with NULL last, so the result is unique."""
    return counts.orderBy(F.desc("establishment_count"), F.asc_nulls_last(label)).limit(k)


def top_municipalities(wide: DataFrame, k: int = RANKING_SIZE) -> DataFrame:
    """The municipality names with the most wide rows."""
    return top_by_count(count_by_municipality(wide), "municipality_name", k)


def top_activities(wide: DataFrame, k: int = RANKING_SIZE) -> DataFrame:
    """The activity descriptions with the most wide rows."""
    return top_by_count(count_by_activity(wide), "activity_name", k)


def top_municipalities_by_state(wide: DataFrame, k: int = 5) -> DataFrame:
    """Per state (NULL its own group), the ``k`` municipality names with the
    most rows, ranked by count then name.

    The window sorts one state's distinct names, never its rows: the input is
    aggregated to one row per (state, name) first.
    """
    counts = (
        wide.where(F.col("municipality_name").isNotNull())
        .groupBy("state", "municipality_name")
        .agg(F.count(F.lit(1)).alias("establishment_count"))
    )
    w = Window.partitionBy("state").orderBy(F.desc("establishment_count"), F.asc("municipality_name"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("state", F.col("rank").cast(T.IntegerType()).alias("rank"), "municipality_name", "establishment_count")
    )


def active_with_email(wide: DataFrame) -> DataFrame:
    """Wide rows that can be mailed: an e-mail present and status active."""
    return wide.where(F.col("email").isNotNull() & (F.col("status_code") == ACTIVE_STATUS))


def mailing_list(wide: DataFrame) -> DataFrame:
    """The 19-column mailing list with the e-mail lower-cased (not trimmed,
    not deduplicated)."""
    rows = active_with_email(wide)
    return rows.select(
        *[lower_email("email").alias("email") if c == "email" else F.col(c) for c in MAILING_COLUMNS]
    )


def mailing_list_unique_emails(mailing: DataFrame) -> DataFrame:
    """One entry per trimmed address with a fixed representative establishment
    (smallest company_id, then smallest branch_no, NULL last) and its row count."""
    rows = mailing.select(
        F.when(strip_whitespace("email") != "", strip_whitespace("email")).alias("email_norm"),
        "company_id",
        "branch_no",
    ).where(F.col("email_norm").isNotNull())
    rep = F.min_by(
        F.struct("company_id", "branch_no"),
        F.struct(
            F.col("company_id").isNull(),
            F.col("company_id"),
            F.col("branch_no").isNull(),
            F.col("branch_no"),
        ),
    )
    return rows.groupBy("email_norm").agg(rep.alias("rep"), F.count(F.lit(1)).alias("rows")).select(
        "email_norm", "rep.company_id", "rep.branch_no", "rows"
    )


def segment_contact_list(
    mailing: DataFrame,
    state: str = "SP",
    size_codes: tuple[int, ...] = (1, 3),
    activity_prefix: str = "COMERCIO VAREJISTA DE",
) -> DataFrame:
    """A marketing segment of the mailing list: one state, small companies,
    activities whose description starts with a prefix (exact case)."""
    return (
        mailing.where(
            (F.col("state") == state)
            & F.col("size_code").isin(list(size_codes))
            & F.col("activity_name").startswith(activity_prefix)
        )
        .select("company_id", "branch_no", "email", "municipality_name")
        .distinct()
    )


def mei_share_by_activity(wide: DataFrame) -> DataFrame:
    """Per activity description, active rows, MEI rows and their share."""
    active = wide.where(F.col("status_code") == ACTIVE_STATUS)
    return active.groupBy("activity_name").agg(
        F.count(F.lit(1)).alias("active"),
        F.count(F.when(F.col("mei_flag") == "S", 1)).alias("mei"),
    ).select(
        "activity_name",
        "active",
        "mei",
        (F.col("mei").cast(T.DoubleType()) / F.col("active")).alias("mei_share"),
    )


def active_share_by_municipality(wide: DataFrame) -> DataFrame:
    """Per municipality name (NULL included): wide rows, active rows and the
    active share, a measure of how many registered businesses still run."""
    return wide.groupBy("municipality_name").agg(
        F.count(F.lit(1)).alias("establishments"),
        F.count(F.when(F.col("status_code") == ACTIVE_STATUS, 1)).alias("active"),
    ).withColumn("active_share", F.col("active").cast(T.DoubleType()) / F.col("establishments"))


def active_by_activity_division(wide: DataFrame) -> DataFrame:
    """Active wide rows per state and two-digit activity division (the first
    two digits of the seven-digit activity code); unknown codes form a NULL
    division."""
    code = F.col("activity_code")
    division = F.when(code.between(0, 9_999_999), F.floor(code / 100_000).cast(T.IntegerType()))
    return (
        wide.where(F.col("status_code") == ACTIVE_STATUS)
        .groupBy("state", division.alias("activity_division"))
        .agg(F.count(F.lit(1)).alias("active_establishments"))
    )


def shared_contact_emails(establishments: DataFrame, min_companies: int = 5) -> DataFrame:
    """Addresses used by at least ``min_companies`` companies (accounting
    offices and the like), with their company and establishment counts."""
    rows = establishments.where(F.col("company_id").isNotNull()).select(
        normalize_email("email").alias("email_norm"), "company_id", "branch_no"
    ).where(F.col("email_norm").isNotNull())
    per_company = rows.distinct().groupBy("email_norm", "company_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_company.groupBy("email_norm")
        .agg(F.count(F.lit(1)).alias("company_count"), F.sum("n").alias("establishment_count"))
        .where(F.col("company_count") >= min_companies)
    )
