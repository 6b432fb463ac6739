"""Writing entity datasets and table versions.

Entity datasets are Parquet partitioned by ``snapshot``.  A new delivery is
appended; reloading a snapshot replaces that snapshot's partition only
(dynamic partition overwrite, set on the write itself so no session setting
is needed).  Tables that are rewritten as a whole (merged state, ledger
versions) are written to a new path per version and never overwritten in
place, because a Parquet path cannot safely be rewritten while it is read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from bizreg.functions.layouts import LAYOUTS, table_schema


def append_snapshot(df: DataFrame, path: str) -> None:
    """Append rows (with a ``snapshot`` column) to a snapshot-partitioned dataset."""
    df.write.mode("append").partitionBy("snapshot").parquet(path)


def reload_snapshot(df: DataFrame, path: str) -> None:
    """Replace exactly the snapshots present in ``df``; others stay untouched."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("snapshot")
        .parquet(path)
    )


def read_entity(spark: SparkSession, entity: str, path: str) -> DataFrame:
    """Read an entity dataset with its stored schema (snapshot stays text)."""
    return spark.read.schema(table_schema(entity)).parquet(path)


def lake_schema(entity: str) -> T.StructType:
    """Schema of a converted dataset: the layout, the file each row came
    from, when that file landed, the raw text of corrupt rows, the snapshot."""
    return T.StructType(
        list(LAYOUTS[entity].fields)
        + [
            T.StructField("source_file", T.StringType(), True),
            T.StructField("landed_at", T.TimestampType(), True),
            T.StructField("corrupt_line", T.StringType(), True),
            T.StructField("snapshot", T.StringType(), True),
        ]
    )


def read_lake_dataset(spark: SparkSession, path: str, entity: str) -> DataFrame:
    """Read a converted dataset; snapshot tags stay text ('0113' is not 113)."""
    return spark.read.schema(lake_schema(entity)).parquet(path)


def write_version(df: DataFrame, base: str) -> str:
    """Write ``df`` as a new version below ``base`` and return its path."""
    path = f"{base.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(path)
    return path
