"""The load ledger: one row per reference month of the feed, with a
surrogate id, the latest download date and the load state.

The ledger is folded from a log of events.  For every date and field it
keeps the value of the latest event (by recorded_at, then event_id) that set
that field, together with that event's position, so folding is an aggregate
of ``max`` over structs: applying events in any batches, in any order, or
twice gives the same ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

LEDGER_COLUMNS = ["load_id", "ref_date", "download_date", "load_state"]
STATE_SCHEMA = (
    "load_id int, ref_date int, download_date int, load_state string, "
    "download_date_at struct<recorded_at: timestamp, event_id: bigint>, "
    "load_state_at struct<recorded_at: timestamp, event_id: bigint>"
)


def _versioned(value: str, at: str | None = None) -> F.Column:
    if at is None:
        stamp_time, stamp_id = F.col("recorded_at"), F.col("event_id")
    else:
        stamp_time, stamp_id = F.col(f"{at}.recorded_at"), F.col(f"{at}.event_id")
    return F.when(
        F.col(value).isNotNull(),
        F.struct(stamp_time.alias("recorded_at"), stamp_id.alias("event_id"), F.col(value).alias("value")),
    )


def fold_events(ledger: DataFrame, events: DataFrame) -> DataFrame:
    """Upsert a batch of download events into a ledger state table.

    Events with a NULL ref_date are rejected.  Per date, download_date and
    load_state take the value of the latest event that set them (NULL leaves
    the earlier value); load_state is trimmed of spaces.  Dates already in
    the ledger keep their id; new dates get ids above all existing ones, in
    ascending date order.  The ledger holds one row per reference month, so
    numbering the new dates in one ordered window is bounded by the calendar.
    """
    incoming = events.where(F.col("ref_date").isNotNull()).select(
        F.lit(None).cast(T.IntegerType()).alias("load_id"),
        F.col("ref_date").cast(T.IntegerType()).alias("ref_date"),
        _versioned("download_date").alias("dd"),
        _versioned("load_state").alias("ls"),
    ).withColumn("ls", F.col("ls").withField("value", F.trim(F.col("ls.value"))))
    stored = ledger.select(
        "load_id",
        "ref_date",
        _versioned("download_date", "download_date_at").alias("dd"),
        _versioned("load_state", "load_state_at").alias("ls"),
    )
    folded = incoming.unionByName(stored).groupBy("ref_date").agg(
        F.max("load_id").alias("load_id"), F.max("dd").alias("dd"), F.max("ls").alias("ls")
    )
    top_id = ledger.agg(F.coalesce(F.max("load_id"), F.lit(0)).alias("top_id")).first()["top_id"]
    new_dates = folded.where(F.col("load_id").isNull())
    numbered = new_dates.withColumn(
        "load_id", (F.lit(top_id) + F.row_number().over(Window.orderBy("ref_date"))).cast(T.IntegerType())
    )
    kept = folded.where(F.col("load_id").isNotNull())
    return kept.unionByName(numbered).select(
        "load_id",
        "ref_date",
        F.col("dd.value").cast(T.IntegerType()).alias("download_date"),
        F.col("ls.value").cast(T.StringType()).alias("load_state"),
        F.struct(F.col("dd.recorded_at").alias("recorded_at"), F.col("dd.event_id").alias("event_id")).alias(
            "download_date_at"
        ),
        F.struct(F.col("ls.recorded_at").alias("recorded_at"), F.col("ls.event_id").alias("event_id")).alias(
            "load_state_at"
        ),
    )


def ledger_view(state: DataFrame) -> DataFrame:
    """The ledger's published columns."""
    return state.select(*LEDGER_COLUMNS)


def ledger_gaps(ledger: DataFrame, downloaded: str = "1") -> DataFrame:
    """Reference months between the ledger's first and last month that have
    no downloaded load: missing from the ledger, or in another state.

    The month range comes from the ledger itself (one row per month of the
    calendar between its bounds), so it grows only with the years covered.
    """
    def as_date(value: F.Column) -> F.Column:
        return F.to_date(F.try_to_timestamp(value.cast(T.StringType()), F.lit("yyyyMMdd")))

    bounds = ledger.agg(as_date(F.min("ref_date")).alias("first"), as_date(F.max("ref_date")).alias("last"))
    months = bounds.select(
        F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month")
    ).select(F.date_format("month", "yyyyMMdd").cast(T.IntegerType()).alias("ref_date"))
    known = ledger.select("ref_date", "load_state")
    return (
        months.join(known, "ref_date", "left")
        .where(F.col("load_state").isNull() | (F.col("load_state") != downloaded))
        .select("ref_date", "load_state")
    )


def ledger_contains(dates: DataFrame, events: DataFrame, date_column: str = "ref_date") -> DataFrame:
    """For each row of ``dates``, ``in_ledger``: 1 when its date is a recorded
    reference date (whatever its state), 0 when not, NULL for a NULL date."""
    known = (
        events.where(F.col("ref_date").isNotNull())
        .select(F.col("ref_date").cast(T.IntegerType()).alias("_known"))
        .distinct()
    )
    joined = dates.join(known, F.col(date_column) == F.col("_known"), "left")
    return joined.select(
        *dates.columns,
        F.when(F.col(date_column).isNull(), F.lit(None).cast(T.IntegerType()))
        .when(F.col("_known").isNotNull(), F.lit(1))
        .otherwise(F.lit(0))
        .alias("in_ledger"),
    )
