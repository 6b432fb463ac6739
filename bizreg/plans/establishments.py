"""Jobs on establishments and companies as a whole: activities, survival,
version history and nested company records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizreg.functions.columns import snapshot_window_close
from bizreg.functions.layouts import CURRENT_SNAPSHOT
from bizreg.operators import establishments as ops
from bizreg.operators import records
from bizreg.session import scratch_dir
from bizreg.sinks.lake import write_version
from bizreg.sources.tables import RegistryTables


def _declared(tables: RegistryTables, snapshot: str) -> DataFrame:
    return ops.declared_activities(tables.snapshot("establishments", snapshot), tables.snapshot("secondary_activities", snapshot))


def establishment_activities(spark: SparkSession, root: str, snapshot: str = CURRENT_SNAPSHOT) -> DataFrame:
    """Every activity an establishment declares, main or secondary, with its description."""
    tables = RegistryTables(spark, root)
    names = records.smallest_labels(tables.lookup("activities", snapshot))
    return _declared(tables, snapshot).join(names, "activity_code", "left").select(
        "company_id", "branch_no", "activity_code", "is_main", "activity_name")


def related_activities(spark: SparkSession, root: str, snapshot: str = CURRENT_SNAPSHOT) -> DataFrame:
    """Activities declared together, and how much more often than chance."""
    return ops.related_activities(_declared(RegistryTables(spark, root), snapshot))


def establishment_survival(spark: SparkSession, root: str, snapshot: str = CURRENT_SNAPSHOT) -> DataFrame:
    """Share of each year's openings still open after so many years, up to
    the last full year before ``snapshot``."""
    return ops.survival(RegistryTables(spark, root).snapshot("establishments", snapshot), 1999 + int(snapshot[:2]))


def establishment_version_history(spark: SparkSession, root: str, history_dir: str | None = None) -> DataFrame:
    """Versions of each establishment over all snapshots, as stored.

    The states of rows that landed in time are written first; late rows then
    correct them in a new version of the table, from which the history is
    derived and written.  Both live below ``history_dir`` (by default a fresh
    folder in the session's shared folder).
    """
    base = history_dir or scratch_dir(spark, "history")
    rows = RegistryTables(spark, root).read("establishments")
    late = F.coalesce(F.col("landed_at") > snapshot_window_close("snapshot"), F.lit(False))
    stored = spark.read.parquet(write_version(ops.snapshot_states(rows.where(~late)), f"{base}/states"))
    states = ops.snapshot_states(stored.unionByName(rows.where(late).select(*stored.columns)))
    corrected = spark.read.parquet(write_version(states, f"{base}/states"))
    return spark.read.parquet(write_version(ops.versions(corrected), f"{base}/versions"))


def company_records(spark: SparkSession, root: str, snapshot: str = CURRENT_SNAPSHOT) -> DataFrame:
    """One nested record per company: names, establishments, partners, tax options."""
    tables = RegistryTables(spark, root)
    entities = [tables.snapshot(t, snapshot) for t in ("companies", "establishments", "partners", "tax_regime")]
    return records.company_records(*entities, *[tables.lookup(t, snapshot) for t in ("municipalities", "activities", "qualifications")])
