"""How far the values of delivered columns shift between two snapshots."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizreg.session import shared_dir

# Set by the load, not delivered.
LOAD_COLUMNS = ("snapshot", "landed_at")


def _as_text(name: str, kind: str) -> Column:
    """A column as text, equal exactly where the values are equal."""
    # Adding zero turns -0.0 into 0.0.
    return (F.col(name) + F.lit(0.0) if kind in ("double", "float") else F.col(name)).cast("string")


def _values(name: str, table: DataFrame, before: str, after: str) -> DataFrame:
    """(table_name, column_name, value, is_after) for each value of each distinct row."""
    delivered = table.where(F.col("snapshot").isin(before, after)).drop("landed_at").distinct()
    columns = F.array(*[
        F.struct(F.lit(c).alias("column_name"), _as_text(c, kind).alias("value"))
        for c, kind in table.dtypes if c not in LOAD_COLUMNS
    ])
    return delivered.select(F.lit(name).alias("table_name"), (F.col("snapshot") == after).alias("is_after"), F.inline(columns))


def column_drift(tables: dict[str, DataFrame], before: str, after: str) -> DataFrame:
    """Per table and delivered column: how much is filled in each snapshot, and ``shift``.

    ``shift`` is half the sum, over all values, of the difference between a
    value's share of the distinct rows before and after: 0 for equal shares, 1
    where no value is common to both.  NULL is a value too.  Where one of the
    snapshots has no rows, its share and the shift are NULL.

    Values are counted in partial aggregates before they are shuffled, so a
    value that most rows share is one row per task.
    """
    spark = next(iter(tables.values())).sparkSession
    shared_dir(spark)
    values = reduce(DataFrame.unionByName, [_values(n, t, before, after) for n, t in tables.items()])
    # Both the totals and the shares read the counts.
    counts = values.groupBy("table_name", "column_name", "value").agg(
        F.count_if(~F.col("is_after")).alias("n_before"), F.count_if("is_after").alias("n_after")
    ).checkpoint()
    key = ["table_name", "column_name"]
    filled = lambda n: F.sum(F.when(F.col("value").isNotNull(), F.col(n)).otherwise(0))
    totals = counts.groupBy(*key).agg(
        F.sum("n_before").alias("all_before"), F.sum("n_after").alias("all_after"),
        filled("n_before").alias("some_before"), filled("n_after").alias("some_after"),
    )
    # One row per column of the layouts.
    shares = counts.join(F.broadcast(totals), key).groupBy(*key).agg(
        *[F.try_divide(F.first(f"some_{s}"), F.first(f"all_{s}")).alias(f"filled_{s}") for s in ("before", "after")],
        (F.sum(F.abs(F.try_divide("n_before", "all_before") - F.try_divide("n_after", "all_after"))) / 2).alias("shift"),
    )
    names = [(n, c) for n, t in tables.items() for c in t.columns if c not in LOAD_COLUMNS]
    return spark.createDataFrame(names, "table_name string, column_name string").join(shares, key, "left")
