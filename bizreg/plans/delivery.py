"""Delivery jobs: discovering and routing landed files, converting them into
the snapshot-partitioned lake, and the monthly refresh from landing to
published tables.

Routing jobs work on file paths only.  They take the paths either from a
landing folder (``list_files``) or from the landing log table
``landing_lines`` (one row per landed line, with its file's path), which is
how the registry root records a delivery.
"""

from __future__ import annotations

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizreg.functions import routing
from bizreg.functions.columns import valid_yyyymmdd
from bizreg.functions.layouts import BUILD_INPUTS, LAYOUTS
from bizreg.operators.ledger import ledger_contains
from bizreg.plans.publishing import DEFAULT_DATABASE, build_and_publish
from bizreg.session import run_concurrently
from bizreg.sinks.lake import append_snapshot, reload_snapshot
from bizreg.sinks.loads import LandedFile, held_by_lake, loaded_files, record_loads
from bizreg.sources import landing
from bizreg.sources.tables import RegistryTables

log = logging.getLogger(__name__)


def landed_paths(spark: SparkSession, root: str) -> DataFrame:
    """Distinct landed file paths recorded in the landing log."""
    return RegistryTables(spark, root).read("landing_lines").select(F.col("source_file").alias("path")).distinct()


def source_file_discovery(spark: SparkSession, root: str) -> DataFrame:
    """The files a load would take, with name and parent folder."""
    files = landing.discovered(landed_paths(spark, root))
    return files.select(
        F.col("source_file").alias("path"),
        routing.file_name("source_file").alias("file_name"),
        routing.parent_folder("source_file").alias("parent_folder"),
    )


def route_tagged_filename(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot tag and entity token of file names of the tagged form."""
    paths = landed_paths(spark, root)
    return paths.where(routing.is_tagged("path")).select(
        F.col("path").alias("source_file"),
        routing.tagged_snapshot("path").alias("snapshot"),
        routing.tagged_token("path").alias("token"),
    )


def route_fallback_filename(spark: SparkSession, root: str) -> DataFrame:
    """Entity token of file names without the tagged form (snapshot 'untagged')."""
    paths = landed_paths(spark, root)
    return paths.where(~routing.is_tagged("path")).select(
        F.col("path").alias("source_file"),
        F.lit("untagged").alias("snapshot"),
        routing.fallback_token("path").alias("token"),
    )


def source_schema_dispatch(spark: SparkSession, root: str) -> DataFrame:
    """The load manifest: each discovered file with snapshot, entity and width."""
    return landing.manifest(landed_paths(spark, root)).select("source_file", "snapshot", "entity", "field_count")


def completeness(routed: DataFrame, needed: tuple[str, ...] = BUILD_INPUTS) -> DataFrame:
    """Per snapshot of a manifest, the build inputs it lacks (sorted, joined
    by ',') and whether it is complete."""
    present = routed.where(F.col("entity").isNotNull()).groupBy("snapshot").agg(
        F.collect_set("entity").alias("present")
    )
    missing = F.array_join(F.array_sort(F.array_except(F.array(*[F.lit(n) for n in needed]), F.col("present"))), ",")
    return present.select("snapshot", missing.alias("missing")).withColumn("complete", F.col("missing") == "")


def snapshot_completeness_check(spark: SparkSession, root: str) -> DataFrame:
    """Per delivered snapshot, the build inputs it lacks."""
    return completeness(landing.manifest(landed_paths(spark, root)))


def require_complete(routed: DataFrame, snapshot: str) -> None:
    """Fail before building a snapshot that lacks a build input."""
    rows = completeness(routed).where(F.col("snapshot") == snapshot).collect()
    if not rows:
        raise ValueError(f"no delivery file of snapshot {snapshot}")
    if not rows[0]["complete"]:
        raise ValueError(f"snapshot {snapshot} is incomplete; missing: {rows[0]['missing']}")


def reference_month(path_column: str) -> F.Column:
    """yyyymm01 of a file name starting with a valid yyyymmdd and '_', else NULL."""
    digits = F.regexp_extract(routing.file_name(path_column), r"^([0-9]{8})_", 1)
    as_int = F.when(digits != "", digits.cast(T.IntegerType()))
    return F.when(valid_yyyymmdd(as_int), (F.floor(as_int / 100) * 100 + 1).cast(T.IntegerType()))


def delivery_reference_dates_check(spark: SparkSession, root: str) -> DataFrame:
    """For each landed file, its reference month and whether the load ledger
    already holds that month."""
    files = landed_paths(spark, root).select(
        F.col("path").alias("source_file"), reference_month("path").alias("ref_date")
    )
    events = RegistryTables(spark, root).read("ledger_events")
    return ledger_contains(files, events).select("source_file", "ref_date", "in_ledger")


def scan_entity(
    spark: SparkSession, landing_root: str, entity: str, snapshot: str | None = None, keep_corrupt_line: bool = True
) -> DataFrame:
    """Typed rows of the discovered files of one entity (optionally one
    snapshot) below a landing folder, with their source file."""
    routed = landing.manifest(landing.list_files(spark, landing_root))
    if snapshot is not None:
        routed = routed.where(F.col("snapshot") == snapshot)
    files = landing.entity_files(routed.where(F.col("entity") == entity)).get(entity, [])
    if not files:
        raise ValueError(f"no {entity} file in {landing_root}")
    rows = landing.entity_rows(spark, landing_root, files, entity)
    columns = LAYOUTS[entity].fieldNames() + ["source_file"] + (["corrupt_line"] if keep_corrupt_line else [])
    return rows.select(*columns)


def delivery_losses(spark: SparkSession, landing_root: str) -> DataFrame:
    """Per entity and column, delivered values lost by typing, over every
    routable file below a landing folder."""
    routed = landing.manifest(landing.list_files(spark, landing_root))
    parts = [
        landing.typing_losses(landing.split_fields(landing.read_lines(spark, landing_root, files), entity), entity)
        for entity, files in landing.entity_files(routed).items()
    ]
    return reduce(DataFrame.unionByName, parts)


def landed_files(spark: SparkSession, landing_root: str) -> list[LandedFile]:
    """The delivery files below a landing folder, each routed once by its name."""
    listing = landing.list_files(spark, landing_root)
    landed = {r["path"]: r["landed_at"] for r in listing.collect()}
    return sorted(
        LandedFile(r["source_file"], landed[r["source_file"]], r["snapshot"], r["entity"])
        for r in landing.manifest(listing).collect()
    )


def load_files(
    spark: SparkSession, landing_root: str, lake_root: str, files: list[LandedFile], reload: bool = False
) -> list[LandedFile]:
    """Add the rows of landed files to the lake, each file once; returns those
    that were new.

    Files without a layout are logged before anything is written and are not
    loaded.  Each entity is one append to ``<lake_root>/<entity>``, partitioned
    by snapshot.  A file counts as loaded once the lake's record names it; where
    a load broke off before that, what it had written is found in the lake and
    only recorded.  With ``reload`` all files are loaded, and the snapshots
    present are replaced.  Input files are never moved or deleted.
    """
    unroutable = [f.source_file for f in files if f.entity is None]
    if unroutable:
        log.warning("files without a layout, not loaded: %s", ", ".join(sorted(unroutable)))
    new = [f for f in files if f.entity is not None]
    if not reload:
        recorded = {tuple(r) for r in loaded_files(spark, lake_root).select("source_file", "landed_at").collect()}
        new = [f for f in new if f.key not in recorded]

    def load(entity: str) -> None:
        own = [f for f in new if f.entity == entity]
        written = set() if reload else held_by_lake(spark, lake_root, entity, own)
        own = [f for f in own if f.key not in written]
        if own:
            rows = snapshot_rows(spark, landing_root, own, entity)
            (reload_snapshot if reload else append_snapshot)(rows, f"{lake_root.rstrip('/')}/{entity}")

    # Entities are independent: their scans and writes run side by side.
    run_concurrently({entity: partial(load, entity) for entity in {f.entity for f in new}})
    record_loads(spark, lake_root, new, replaces=reload)
    return new


def snapshot_rows(spark: SparkSession, landing_root: str, files: list[LandedFile], entity: str) -> DataFrame:
    """Typed rows of an entity's files, with the snapshot each file belongs to."""
    parts = [
        landing.entity_rows(spark, landing_root, [f.source_file for f in files if f.snapshot == snapshot], entity)
        .withColumn("snapshot", F.lit(snapshot))
        for snapshot in sorted({f.snapshot for f in files})
    ]
    return reduce(DataFrame.unionByName, parts)


def convert_delivery(spark: SparkSession, landing_root: str, lake_root: str, reload: bool = False) -> DataFrame:
    """Convert a landed delivery into per-entity Parquet datasets.

    Adds all files that the lake does not hold yet, see ``load_files``.  Running
    a conversion again adds nothing, and a later delivery leaves earlier rows in
    place.  Returns one row per (snapshot, entity) of this delivery with its
    files, rows and corrupt rows in the lake; the entity is NULL for files
    without a layout.
    """
    files = landed_files(spark, landing_root)
    if not files:
        raise ValueError(f"no delivery file below {landing_root}")
    load_files(spark, landing_root, lake_root, files, reload)
    delivered = spark.createDataFrame(files, "source_file string, landed_at timestamp, snapshot string, entity string")
    held = loaded_files(spark, lake_root).select("source_file", "landed_at", "rows", "corrupt_rows")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).alias(c)
    return delivered.join(held, ["source_file", "landed_at"], "left").groupBy("snapshot", "entity").agg(
        F.count_distinct("source_file").alias("files"), total("rows"), total("corrupt_rows"))


def lake_tables(spark: SparkSession, lake_root: str) -> RegistryTables:
    """The converted lake as registry tables (every dataset by snapshot)."""
    return RegistryTables(spark, lake_root, suffix="", lookups_by_snapshot=True)


def refresh_registry(
    spark: SparkSession,
    landing_root: str,
    lake_root: str,
    snapshot: str,
    database: str = DEFAULT_DATABASE,
) -> DataFrame:
    """Monthly refresh: check the delivery is complete, convert it into the
    lake, then build and publish ``snapshot`` reading only the lake.

    Stops at the first failing step; nothing is published unless the
    conversion succeeded and the snapshot holds every build input.
    """
    require_complete(landing.manifest(landing.list_files(spark, landing_root)), snapshot)
    convert_delivery(spark, landing_root, lake_root)
    return build_and_publish(lake_tables(spark, lake_root), snapshot, database)
