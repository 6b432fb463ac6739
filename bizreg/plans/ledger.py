"""Load-ledger jobs over a registry root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bizreg.operators import ledger as operators_ledger
from bizreg.operators.ledger import STATE_SCHEMA, fold_events, ledger_view
from bizreg.session import scratch_dir
from bizreg.sinks.lake import write_version
from bizreg.sources.tables import RegistryTables


def empty_ledger(spark: SparkSession) -> DataFrame:
    """A ledger state table without rows."""
    return spark.createDataFrame([], STATE_SCHEMA)


def update_ledger(spark: SparkSession, ledger_path: str | None, events: DataFrame, ledger_dir: str) -> str:
    """Fold a batch of events into the ledger stored at ``ledger_path`` (or an
    empty one) and write the result as a new version; returns its path."""
    current = spark.read.schema(STATE_SCHEMA).parquet(ledger_path) if ledger_path else empty_ledger(spark)
    return write_version(fold_events(current, events), ledger_dir)


def ledger_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Months of the ledger's span with no downloaded load, as folded from
    the download log."""
    events = RegistryTables(spark, root).read("ledger_events")
    return operators_ledger.ledger_gaps(ledger_view(fold_events(empty_ledger(spark), events)))


def load_ledger(spark: SparkSession, root: str, ledger_dir: str | None = None) -> DataFrame:
    """Fold the download log into the ledger, then apply the same log again
    (which must change nothing) and return the stored ledger."""
    events = RegistryTables(spark, root).read("ledger_events")
    base = ledger_dir or scratch_dir(spark, "ledger")
    first = update_ledger(spark, None, events, base)
    second = update_ledger(spark, first, events, base)
    return ledger_view(spark.read.schema(STATE_SCHEMA).parquet(second))
