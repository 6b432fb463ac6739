"""Stateful streams over arriving establishment rows.

Both streams are streaming aggregations: Spark keeps one state row per group
in its checkpointed state store, combines each micro-batch partially on every
task before the shuffle, and emits the groups a batch changed ("update"
mode).  Those changes are appended to a change log, one folder per batch id
(rewritten, not duplicated, if a batch is retried), and the current result is
the latest version of each group in the log.  A restart continues from the
checkpoint, so state and log stay consistent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bizreg.functions.columns import snapshot_window_close

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_STATE_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def municipality_counts(rows: DataFrame) -> DataFrame:
    """Running rows per (snapshot, municipality_code): on-time rows counted,
    rows landed at or after their snapshot's window close kept apart as late
    and dropped from the count."""
    late = F.coalesce(F.col("landed_at") >= snapshot_window_close("snapshot"), F.lit(False))
    return rows.groupBy("snapshot", "municipality_code").agg(
        F.count(F.when(~late, 1)).alias("rows"), F.count(F.when(late, 1)).alias("late_rows")
    )


def _earliest(value: str) -> Column:
    # Earliest landed_at first; among rows landed together, the smallest value
    # with NULL last.
    return F.min(F.struct("landed_at", F.col(value).isNull().alias("_null"), F.col(value).alias("v")))


def first_arrivals(rows: DataFrame) -> DataFrame:
    """One row per (company_id, branch_no, snapshot): its earliest arrival.

    Later rows of a key never replace it; rows of the earliest landed_at
    each contribute their smallest status_code and e-mail.  Rows without a
    company id or branch are dropped.
    """
    keyed = rows.where(F.col("company_id").isNotNull() & F.col("branch_no").isNotNull())
    return keyed.groupBy("company_id", "branch_no", "snapshot").agg(
        _earliest("status_code").alias("_status"), _earliest("email").alias("_email")
    ).select(
        "company_id",
        "branch_no",
        "snapshot",
        F.col("_status.landed_at").alias("landed_at"),
        F.col("_status.v").alias("status_code"),
        F.col("_email.v").alias("email"),
    )


def start_change_log(
    updates: DataFrame,
    log_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Run a streaming aggregation in update mode, appending each batch's
    changed groups under ``<log_dir>/batch=<id>``.

    There may be a group for nearly every row, so their state is kept on the
    executors' disks, unless the session names a state store itself.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{log_dir.rstrip('/')}/batch={batch_id}")

    writer = updates.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    conf = updates.sparkSession.conf
    if conf.get(_STATE_STORE, None) is not None:
        return writer.start()
    # A query copies the session's settings when it starts.
    conf.set(_STATE_STORE, _STATE_ON_DISK)
    try:
        return writer.start()
    finally:
        conf.unset(_STATE_STORE)


def latest_versions(spark: SparkSession, log_dir: str, keys: list[str]) -> DataFrame:
    """Current result of a change log: the newest version of every group."""
    log = spark.read.parquet(log_dir)
    values = [c for c in log.columns if c not in keys and c != "batch"]
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_v"))
    return newest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
