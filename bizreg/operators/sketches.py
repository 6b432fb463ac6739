"""Approximate and heavy-hitter aggregates.

Quantiles use Spark's mergeable quantile sketch (``percentile_approx``):
every task summarises its rows and the summaries merge, so a legal nature
holding most companies never has its values sorted in one task.  Heavy
hitters are counted exactly with a partial aggregate per task, which is both
cheaper than a second sketch pass and within any approximation bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizreg.functions.columns import normalize_email

# Sketch size: rank error of at most 1 / QUANTILE_ACCURACY of the group size.
QUANTILE_ACCURACY = 100_000


def capital_quantiles(companies: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per legal nature (NULL its own group): companies with a share capital
    and the approximate median and 90th percentile of that capital."""
    values = (
        companies.where(F.col("share_capital").isNotNull())
        .select("legal_nature_code", "company_id", "share_capital")
        .distinct()
    )
    quantiles = F.percentile_approx("share_capital", [0.5, 0.9], accuracy)
    return values.groupBy("legal_nature_code").agg(
        F.count(F.lit(1)).alias("companies"), quantiles.alias("q")
    ).select(
        "legal_nature_code",
        "companies",
        F.col("q")[0].cast(T.DoubleType()).alias("p50"),
        F.col("q")[1].cast(T.DoubleType()).alias("p90"),
    )


def heavy_hitter_emails(establishments: DataFrame, share: float = 0.001) -> DataFrame:
    """Normalized addresses used by at least ``share`` of the rows that have
    an address, with their row counts.

    The total is one scalar computed first; the per-address counts are a
    partial-then-final aggregate, so a hot address costs one row per task.
    """
    rows = establishments.select(normalize_email("email").alias("email_norm")).where(
        F.col("email_norm").isNotNull()
    )
    total = rows.agg(F.count(F.lit(1))).first()[0]
    counts = rows.groupBy("email_norm").agg(F.count(F.lit(1)).cast(T.DoubleType()).alias("est_rows"))
    return counts.where(F.col("est_rows") >= F.lit(share * total))
