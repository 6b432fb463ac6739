"""Loading delivery files as they land, with Structured Streaming.

One streaming query per entity reads the landing folder as a file stream
(recursively, preselecting file names that may carry the entity), keeps the
rows of files that discovery and routing assign to that entity, types them
exactly as the batch conversion does and stores each micro-batch in the
entity's Parquet dataset, partitioned by snapshot and then by batch id.
Each query's checkpoint records which files it has processed, so every file
is loaded exactly once across restarts (a retried batch overwrites its own
folder); input files are never moved or deleted.  A delivery file whose name
Spark skips is an error, as in the batch conversion.  ``availableNow`` runs
process what has landed and stop, which suits a scheduled refresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from bizreg.functions import routing
from bizreg.functions.layouts import LAYOUTS
from bizreg.session import path_exists
from bizreg.sinks.lake import lake_schema
from bizreg.sources import landing

# Spark ignores files older than this, relative to the newest file seen; a
# span that reaches back before any file system makes it load them all.
MAX_FILE_AGE = "100000d"


def entity_stream(spark: SparkSession, landing_root: str, entity: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Typed rows of one entity's files as they land, with their snapshot."""
    reader = (
        spark.readStream.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", landing.token_glob(entity))
        .option("maxFileAge", MAX_FILE_AGE)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = landing.with_file_columns(reader.text(landing_root), landing_root)
    typed = landing.type_rows(landing.split_fields(lines, entity), entity)
    # Files present now are routed once each; only the rows of files that land
    # later are routed one by one.
    routes = landing.manifest(landing.list_files(spark, landing_root)).select(
        "source_file", F.struct(F.coalesce("entity", F.lit("")).alias("entity"), "snapshot").alias("route"))
    later = F.when(
        routing.is_delivery_file("source_file"),
        F.struct(routing.token_entity(routing.route_token("source_file")).alias("entity"), routing.route_snapshot("source_file").alias("snapshot")))
    routed = typed.join(routes, "source_file", "left").withColumn("route", F.when(F.col("route").isNull(), later).otherwise(F.col("route")))
    return routed.where(F.col("route.entity") == F.lit(entity)).select(*typed.columns, F.col("route.snapshot").alias("snapshot"))


def _batch_writer(path: str):
    """Write each micro-batch below ``snapshot=<tag>/batch=<id>``.

    Dynamic partition overwrite replaces only the folders of this batch, so a
    retried batch is never stored twice, other batches stay untouched, and
    the checkpoint guarantees no batch is skipped.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch", F.lit(batch_id).cast(T.LongType()))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("snapshot", "batch")
            .parquet(path)
        )

    return write


def start_ingest(
    spark: SparkSession,
    landing_root: str,
    lake_root: str,
    checkpoint_root: str,
    entities: tuple[str, ...] = tuple(LAYOUTS),
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Start one availableNow stream per entity into ``<lake_root>/<entity>``."""
    queries = []
    for entity in entities:
        query = (
            entity_stream(spark, landing_root, entity, max_files_per_trigger)
            .writeStream.foreachBatch(_batch_writer(f"{lake_root.rstrip('/')}/{entity}"))
            .option("checkpointLocation", f"{checkpoint_root.rstrip('/')}/{entity}")
            .trigger(availableNow=True)
            .start()
        )
        queries.append(query)
    return queries


def read_ingested(spark: SparkSession, lake_root: str, entity: str) -> DataFrame:
    """All rows an ingest stream stored for an entity, with their batch id."""
    schema = lake_schema(entity).add("batch", T.LongType())
    return spark.read.schema(schema).parquet(f"{lake_root.rstrip('/')}/{entity}")


def ingest_available(
    spark: SparkSession,
    landing_root: str,
    lake_root: str,
    checkpoint_root: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Load every landed file not loaded before, then stop; raises if any
    entity's stream failed."""
    queries = start_ingest(spark, landing_root, lake_root, checkpoint_root, max_files_per_trigger=max_files_per_trigger)
    for query in queries:
        query.awaitTermination()
    failed = [q.exception() for q in queries if q.exception() is not None]
    if failed:
        raise RuntimeError(f"ingest failed: {failed[0]}")


def ingested_counts(spark: SparkSession, lake_root: str, entities: tuple[str, ...] = tuple(LAYOUTS)) -> DataFrame:
    """Rows and corrupt rows per (snapshot, entity) in the ingested datasets."""
    parts = []
    for entity in entities:
        if not path_exists(spark, f"{lake_root.rstrip('/')}/{entity}"):
            continue
        stored = read_ingested(spark, lake_root, entity)
        parts.append(
            stored.groupBy("snapshot").agg(
                F.count(F.lit(1)).alias("rows"), F.count("corrupt_line").alias("corrupt_rows")
            ).select("snapshot", F.lit(entity).alias("entity"), "rows", "corrupt_rows")
        )
    if not parts:
        return spark.createDataFrame([], "snapshot string, entity string, rows bigint, corrupt_rows bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
