"""Refreshing the published registry whenever a delivery is marked complete.

Whoever delivers files sets a marker for a folder once it is complete.  Each
marker starts one run: load what is new in that folder, and publish the snapshot
again if the lake holds all that the build needs.  What earlier runs loaded is
kept in the lake's record of loaded files, so markers may be set, or this job
run, any number of times.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizreg.functions.layouts import BUILD_INPUTS
from bizreg.plans.delivery import lake_tables, landed_files, load_files
from bizreg.plans.publishing import DEFAULT_DATABASE, build_and_publish
from bizreg.sinks.loads import loaded_files
from bizreg.sinks.publish import WIDE_TABLE

log = logging.getLogger(__name__)

RUNS = "marker_id long, files_loaded long, rows_loaded long, published boolean, wide_rows long"


def refresh_marked(
    spark: SparkSession, landing_root: str, lake_root: str, folder: str, marked_at: datetime, snapshot: str,
    database: str = DEFAULT_DATABASE,
) -> tuple[int, int, bool, int | None]:
    """One run, for a ``folder`` (relative to the landing root) marked complete.

    Loads the files lying directly in the folder that landed by ``marked_at``
    and that the lake does not hold; later ones wait for the next marker.  Then
    ``snapshot`` is built from all its rows in the lake and published, unless it
    lacks an input, in which case the earlier publication stays.  Returns the
    files and rows loaded, whether it published, and the rows of the published
    wide table (None before any publication).
    """
    marked = [f for f in landed_files(spark, landing_root)
              if f.source_file.rpartition("/")[0] == folder.strip("/") and f.landed_at <= marked_at]
    new = {f.key for f in load_files(spark, landing_root, lake_root, marked)}
    held = loaded_files(spark, lake_root).collect()
    rows = sum(f["rows"] for f in held if (f["source_file"], f["landed_at"]) in new)
    missing = set(BUILD_INPUTS) - {f["entity"] for f in held if f["snapshot"] == snapshot and f["rows"]}
    if missing:
        log.warning("snapshot %s is not published; no rows for: %s", snapshot, ", ".join(sorted(missing)))
    else:
        build_and_publish(lake_tables(spark, lake_root), snapshot, database)
    published = f"`{database}`.`{WIDE_TABLE}`"
    wide_rows = spark.table(published).count() if spark.catalog.tableExists(published) else None
    return len(new), rows, not missing, wide_rows


def refresh_on_arrival(
    spark: SparkSession, landing_root: str, lake_root: str, markers: DataFrame, snapshot: str, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """A run for each marker (marker_id, delivery_folder, marked_at), in the
    order they were set; stops with an error at the first run that fails."""
    runs = [
        (m["marker_id"], *refresh_marked(spark, landing_root, lake_root, m["delivery_folder"], m["marked_at"], snapshot, database))
        for m in markers.select("marker_id", "delivery_folder", F.col("marked_at").cast("timestamp").alias("marked_at"))
        .orderBy("marked_at", "marker_id").collect()
    ]
    return spark.createDataFrame(runs, RUNS)
