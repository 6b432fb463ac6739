"""Joining the cleaned entities into the wide registry table.

Join graph::

    establishments -+- municipality_code -> municipalities   (left, broadcast)
                    +- activity_code ----> activities        (left, broadcast)
                    +- company_id -------> company profile   (inner, shuffle)

    company profile = companies of an allowed legal nature
                      x legal_natures (inner, broadcast)
                      + tax_regime flags (left, shuffle on company_id)

Lookups carry no broadcast hint: Spark broadcasts them when its size
estimate is under ``spark.sql.autoBroadcastJoinThreshold`` (and adaptive
execution re-checks the real size at run time), and joins them by shuffle
beyond it.  The establishment to company join salts companies with very many
establishments (one company can hold a large share of all rows), so their
rows spread over many tasks instead of one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizreg.functions.columns import allowed_legal_nature, default_flag
from bizreg.functions.layouts import (
    ALLOWED_LEGAL_NATURES,
    COMPANY_COLUMNS,
    WIDE_COLUMNS,
)
from bizreg.operators.conform import (
    clean_companies,
    clean_establishments,
    clean_tax_regime,
    distinct_rows,
)

# A join key holding at least this many fact rows is salted.
HOT_KEY_ROWS = 200_000
# The hottest keys that are salted.  A key outside this list holds less than
# one part in MAX_HOT_KEYS of all rows, which a single task can take.
MAX_HOT_KEYS = 10_000
# Rows without a key match nothing; they are dealt over this many salts.
NULL_KEY_SALTS = 4_096


def hot_keys(fact: DataFrame, key: str, hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """The hottest keys with at least ``hot_key_rows`` rows, and the number of
    salts each needs (one per ``hot_key_rows`` rows).

    The list has at most ``MAX_HOT_KEYS`` rows whatever the input size.  The
    count is a partial aggregate per task, so counting a hot key is itself
    spread over all tasks.
    """
    return (
        fact.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") >= hot_key_rows)
        .orderBy(F.desc("_rows"), key)
        .limit(MAX_HOT_KEYS)
        .select(key, F.ceil(F.col("_rows") / F.lit(hot_key_rows)).cast(T.LongType()).alias("_salts"))
    )


def salted_join(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    how: str,
    hot_key_rows: int = HOT_KEY_ROWS,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Equi-join ``fact`` to ``dim`` on ``key`` without overloading one task.

    Fact rows of a hot key get a salt in ``[0, salts)``, computed from the
    row itself (deterministic, so a recomputed task gives the same salt), and
    the dim rows of that key are repeated once per salt; all other rows use
    salt 0.  Fact rows without a key are spread by row hash alone.  The join
    on (key, salt) is exactly the plain join (inner, left, semi or anti), but
    a key with r rows is spread over about ``r / hot_key_rows`` tasks.  Only
    the hot-key list, bounded by ``MAX_HOT_KEYS`` rows, is broadcast; a caller
    joining the same fact keys repeatedly can pass it as ``hot``.
    """
    hot = F.broadcast(hot if hot is not None else hot_keys(fact, key, hot_key_rows))
    row_hash = F.xxhash64(*fact.columns)
    zero = F.lit(0).cast(T.LongType())
    salted_fact = fact.join(hot, key, "left").select(
        *fact.columns,
        F.when(F.col(key).isNull(), F.pmod(row_hash, F.lit(NULL_KEY_SALTS)))
        .otherwise(F.coalesce(F.pmod(row_hash, F.col("_salts")), zero))
        .alias("_salt"),
    )
    salted_dim = dim.join(hot, key, "left").select(
        *dim.columns,
        F.explode(
            F.when(F.col("_salts").isNotNull(), F.sequence(zero, F.col("_salts") - 1)).otherwise(F.array(zero))
        ).alias("_salt"),
    )
    return salted_fact.join(salted_dim, [key, "_salt"], how).drop("_salt")


def _lookup_side(lookup: DataFrame, code: str, label: str, key_type: T.DataType) -> DataFrame:
    return lookup.select(F.col(code).cast(key_type).alias(code), F.col(label))


def join_municipality(establishments: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Add the municipality name; codes compare as integers, a code with two
    labels gives two rows, and rows without a match keep a NULL name."""
    m = _lookup_side(distinct_rows(municipalities), "municipality_code", "municipality_name", T.IntegerType())
    return establishments.join(m, "municipality_code", "left")


def join_activity(establishments: DataFrame, activities: DataFrame) -> DataFrame:
    """Add the main activity's description, keeping rows without a match."""
    a = _lookup_side(distinct_rows(activities), "activity_code", "activity_name", T.IntegerType())
    return establishments.join(a, "activity_code", "left")


def join_company(establishments: DataFrame, companies: DataFrame) -> DataFrame:
    """Add legal name, size and legal nature (one row per company version)."""
    return salted_join(establishments, companies, "company_id", "left")


def join_legal_nature(companies: DataFrame, legal_natures: DataFrame) -> DataFrame:
    """Keep companies whose legal nature exists in the lookup, once per
    lookup row of that code; only the company columns are returned."""
    n = distinct_rows(legal_natures).select(F.col("legal_nature_code").cast(T.IntegerType()).alias("legal_nature_code"))
    return companies.join(n, "legal_nature_code", "inner").select(*COMPANY_COLUMNS)


def filter_legal_nature(companies_with_nature: DataFrame) -> DataFrame:
    """Keep rows whose (lookup-side) legal nature is an allowed business code."""
    return companies_with_nature.where(allowed_legal_nature("legal_nature_code"))


def join_tax_regime(establishments: DataFrame, tax_regime: DataFrame) -> DataFrame:
    """Attach the raw tax flags by integer company id; no defaults applied."""
    return salted_join(establishments, tax_regime, "company_id", "left")


@dataclass(frozen=True)
class BuildInputs:
    """Delivered rows of one snapshot that a registry build reads."""

    establishments: DataFrame
    companies: DataFrame
    tax_regime: DataFrame
    municipalities: DataFrame
    activities: DataFrame
    legal_natures: DataFrame


def company_profile(companies: DataFrame, legal_natures: DataFrame, tax_regime: DataFrame) -> DataFrame:
    """One row per (company version, legal-nature label, tax row) of allowed
    companies, with flags defaulted to 'N'.

    The allow-list is applied to the company scan before the joins (it is the
    same test as on the lookup side, because the join is an equality), so the
    filter reaches the Parquet reader.
    """
    allowed = clean_companies(companies).where(allowed_legal_nature("legal_nature_code"))
    natures = (
        distinct_rows(legal_natures)
        .select(F.col("legal_nature_code").cast(T.IntegerType()).alias("legal_nature_code"))
        .where(F.col("legal_nature_code").isin(list(ALLOWED_LEGAL_NATURES)))
    )
    kept = allowed.join(natures, "legal_nature_code", "inner").select(*COMPANY_COLUMNS)
    flags = clean_tax_regime(tax_regime)
    return kept.join(flags, "company_id", "left").select(
        *COMPANY_COLUMNS,
        default_flag("simples_flag").alias("simples_flag"),
        default_flag("mei_flag").alias("mei_flag"),
    )


def registry_wide(inputs: BuildInputs, hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """The 23-column wide registry table of one snapshot.

    Cleaned establishments joined to their company profile (which drops
    establishments whose company is missing or not of an allowed legal
    nature), then to municipality and activity names, which keep unmatched
    rows with NULL names.  Rows may repeat when a dimension carries two
    versions of a key; that multiplicity is part of the result.
    """
    municipalities = _lookup_side(
        distinct_rows(inputs.municipalities), "municipality_code", "municipality_name", T.IntegerType()
    )
    activities = _lookup_side(distinct_rows(inputs.activities), "activity_code", "activity_name", T.IntegerType())
    profile = company_profile(inputs.companies, inputs.legal_natures, inputs.tax_regime)
    est = clean_establishments(inputs.establishments)
    # Hot companies are counted on the delivered rows (copies included), so
    # the count runs beside the removal of repeated rows, not after it.
    hot = hot_keys(inputs.establishments.select("company_id"), "company_id", hot_key_rows)
    wide = salted_join(est, profile, "company_id", "inner", hot=hot)
    wide = wide.join(municipalities, "municipality_code", "left")
    wide = wide.join(activities, "activity_code", "left")
    return wide.select(*WIDE_COLUMNS)
