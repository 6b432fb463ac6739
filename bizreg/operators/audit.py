"""Audits of the delivered data and of build results: row counts, key
violations, conflicting lookup labels, orphans and late loads.

Every audit is an aggregate over the data it checks, so it scales with the
tables and returns small reports; none of them collects rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizreg.functions.columns import snapshot_window_close
from bizreg.operators.conform import distinct_rows, lookup_entries


def row_counts(tables: dict[str, DataFrame], name_column: str = "table_name") -> DataFrame:
    """One row per named DataFrame with its row count (repeated rows included).

    The counts are independent aggregates combined into one small report.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias(name_column), "row_count")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def key_violations(df: DataFrame, table_name: str, keys: list[str]) -> DataFrame:
    """Key values held by more than one distinct row, plus the NULL key.

    Rows are deduplicated first, so repeated identical rows are no violation.
    key_value is the key columns as text joined by '|', NULL when any key
    column is NULL (all such rows form one group, reported whenever present).
    """
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    key_value = F.when(~any_null, F.concat_ws("|", *[F.col(k).cast("string") for k in keys]))
    counted = (
        distinct_rows(df)
        .select(key_value.alias("key_value"))
        .groupBy("key_value")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    return counted.where(F.col("key_value").isNull() | (F.col("row_count") > 1)).select(
        F.lit(table_name).alias("table_name"), "key_value", "row_count"
    )


def lookup_label_conflicts(lookups: dict[str, DataFrame]) -> DataFrame:
    """Lookup codes carrying more than one distinct label (NULL counts as a
    label), with the smallest and largest non-NULL label by code point."""
    entries = reduce(DataFrame.unionByName, [lookup_entries(n, df) for n, df in lookups.items()])
    return (
        distinct_rows(entries)
        .where(F.col("code").isNotNull())
        .groupBy("lookup", "code")
        .agg(
            F.count(F.lit(1)).alias("label_count"),
            F.min("label").alias("first_label"),
            F.max("label").alias("last_label"),
        )
        .where(F.col("label_count") > 1)
    )


def orphan_establishments(establishments: DataFrame, companies: DataFrame) -> DataFrame:
    """Distinct (snapshot, company_id, branch_no) of establishments whose
    company has no row in the company file of the same snapshot.

    Both sides are deduplicated before the anti-join, so a company appears at
    most once per branch number (four digits) and once in the company keys.
    """
    est = (
        establishments.where(F.col("company_id").isNotNull())
        .select("snapshot", "company_id", "branch_no")
        .distinct()
    )
    known = companies.where(F.col("company_id").isNotNull()).select("snapshot", "company_id").distinct()
    return est.join(known, ["snapshot", "company_id"], "left_anti")


def late_rows_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and snapshot: rows, rows loaded at or after the snapshot's
    delivery window closed, and the last load time."""
    parts = []
    for name, df in tables.items():
        close = snapshot_window_close("snapshot")
        late = F.coalesce(F.col("landed_at") >= close, F.lit(False))
        parts.append(
            df.groupBy("snapshot")
            .agg(
                F.count(F.lit(1)).alias("rows"),
                F.count(F.when(late, 1)).alias("late_rows"),
                F.max("landed_at").alias("last_landed"),
            )
            .select(F.lit(name).alias("table_name"), "snapshot", "rows", "late_rows", "last_landed")
        )
    return reduce(DataFrame.unionByName, parts)


def distinct_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Per entity, the number of distinct rows (NULLs equal)."""
    parts = [
        distinct_rows(df).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("entity"), "row_count")
        for n, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)
