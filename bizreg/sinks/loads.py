"""The record of delivery files that a lake holds.

One row per loaded file, kept in ``<lake_root>/loaded_files``: which file (path
and landing time), where its rows went, and how many they are.  A load adds the
rows first and records them afterwards, so a recorded file is always complete.
Whoever needs to know what is loaded reads this small table and not the lake.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizreg.session import path_exists
from bizreg.sinks.lake import read_lake_dataset

RECORD = "loaded_files"
SCHEMA = (
    "source_file string, landed_at timestamp, snapshot string, entity string, rows long, corrupt_rows long, "
    "recorded_at timestamp, replaces boolean"
)


class LandedFile(NamedTuple):
    """A delivery file and where its rows belong; ``entity`` is None without a layout."""

    source_file: str
    landed_at: datetime
    snapshot: str
    entity: str | None

    @property
    def key(self) -> tuple[str, datetime]:
        return self.source_file, self.landed_at


def loaded_files(spark: SparkSession, lake_root: str) -> DataFrame:
    """The files whose rows the lake holds; a reloaded snapshot forgets earlier ones."""
    path = f"{lake_root.rstrip('/')}/{RECORD}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], SCHEMA)
    own = Window.partitionBy("entity", "snapshot")
    last_reload = F.max(F.when(F.col("replaces"), F.col("recorded_at"))).over(own)
    return (
        spark.read.schema(SCHEMA).parquet(path).withColumn("last_reload", last_reload)
        .where("last_reload is null or recorded_at >= last_reload").drop("last_reload")
    )


def held_by_lake(spark: SparkSession, lake_root: str, entity: str, files: list[LandedFile]) -> set[tuple[str, datetime]]:
    """Which of ``files`` have rows in the lake, recorded or not.

    Only the snapshots of these files are read, and of them only the parts that
    may hold one of the files.
    """
    path = f"{lake_root.rstrip('/')}/{entity}"
    if not files or not path_exists(spark, path):
        return set()
    wanted = F.col("snapshot").isin(sorted({f.snapshot for f in files})) & F.col("source_file").isin([f.source_file for f in files])
    found = read_lake_dataset(spark, path, entity).where(wanted).select("source_file", "landed_at").distinct().collect()
    return {tuple(r) for r in found} & {f.key for f in files}


def record_loads(spark: SparkSession, lake_root: str, files: list[LandedFile], replaces: bool = False) -> None:
    """Count the rows of newly loaded files in the lake and record the files."""
    if not files:
        return
    loaded = spark.createDataFrame(files, "source_file string, landed_at timestamp, snapshot string, entity string")
    counts = []
    for entity in sorted({f.entity for f in files}):
        path, own = f"{lake_root.rstrip('/')}/{entity}", [f for f in files if f.entity == entity]
        if not path_exists(spark, path):
            continue  # none of its files had any row
        stored = read_lake_dataset(spark, path, entity).where(
            F.col("snapshot").isin(sorted({f.snapshot for f in own})) & F.col("source_file").isin([f.source_file for f in own]))
        counts.append(stored.groupBy("source_file", "landed_at").agg(
            F.count(F.lit(1)).alias("rows"), F.count("corrupt_line").alias("corrupt_rows")))
    if counts:
        loaded = loaded.join(reduce(DataFrame.unionByName, counts), ["source_file", "landed_at"], "left")
    else:
        loaded = loaded.withColumns({"rows": F.lit(0), "corrupt_rows": F.lit(0)})
    loaded.select(
        "source_file", "landed_at", "snapshot", "entity",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("rows", "corrupt_rows")],
        F.lit(datetime.now()).alias("recorded_at"), F.lit(replaces).alias("replaces"),
    ).coalesce(1).write.mode("append").parquet(f"{lake_root.rstrip('/')}/{RECORD}")
