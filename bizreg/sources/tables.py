"""Reading stored registry datasets and choosing the snapshot a job works on.

A registry root holds one Parquet dataset per entity.  Entity datasets carry a
``snapshot`` column (a partition column in a lake written by this library, a
plain column elsewhere); lookups have none.  Reads use the fixed schema of the
entity so that snapshot tags stay text ('0113' is not the number 113) and
filters on ``snapshot`` prune partitions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizreg.functions.layouts import LAYOUTS, UNTAGGED, table_schema


@dataclass(frozen=True)
class RegistryTables:
    """Entity datasets below one root, ``<root>/<name><suffix>``.

    In a lake written by the delivery conversion every dataset, lookups
    included, is partitioned by snapshot (``lookups_by_snapshot``); in a
    registry root lookups are plain tables.
    """

    spark: SparkSession
    root: str
    suffix: str = ".parquet"
    lookups_by_snapshot: bool = False

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}{self.suffix}"

    def read(self, name: str) -> DataFrame:
        """All rows of a dataset, with the entity's stored schema."""
        reader = self.spark.read
        if name in LAYOUTS:
            schema = table_schema(name)
            if self.lookups_by_snapshot and "snapshot" not in schema.fieldNames():
                schema = schema.add("snapshot", "string")
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def snapshot(self, name: str, snapshot: str) -> DataFrame:
        """Rows of one snapshot of an entity dataset (partition-pruned)."""
        return self.read(name).where(F.col("snapshot") == F.lit(snapshot))

    def lookup(self, name: str, snapshot: str) -> DataFrame:
        """A lookup as the build of ``snapshot`` uses it (code and label only)."""
        rows = self.snapshot(name, snapshot) if self.lookups_by_snapshot else self.read(name)
        return rows.select(*LAYOUTS[name].fieldNames())


def select_snapshot(df: DataFrame, snapshot: str | None) -> tuple[DataFrame, str]:
    """Choose the rows of one snapshot; never guess the latest.

    With a named snapshot, its rows are used, or the 'untagged' rows when the
    dataset has none of it.  Without a name, a dataset holding one snapshot
    uses it and one holding several is an error.  Returns the rows and the
    snapshot used.  The checks read at most two snapshot values.
    """
    if snapshot is not None:
        chosen = df.where(F.col("snapshot") == F.lit(snapshot))
        if chosen.isEmpty():
            return df.where(F.col("snapshot") == F.lit(UNTAGGED)), UNTAGGED
        return chosen, snapshot
    found = [r[0] for r in df.select("snapshot").distinct().limit(2).collect()]
    if len(found) > 1:
        raise ValueError("several snapshots are stored and none was named")
    if not found:
        raise ValueError("the dataset holds no snapshot")
    return df.where(F.col("snapshot") == F.lit(found[0])), found[0]
