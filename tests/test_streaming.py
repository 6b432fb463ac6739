from __future__ import annotations

import os

from pyspark.sql import functions as F

from bizreg.functions.layouts import table_schema
from bizreg.plans import delivery
from bizreg.sources.tables import RegistryTables
from bizreg.streaming import ingest, registry_stream
from tests.conftest import spark_rows
from tests.test_landing import COMPANY_LINES, _write


def test_ingest_loads_each_file_once_across_restarts(spark, tmp_path):
    landing, lake, checkpoints = (str(tmp_path / p) for p in ("landing", "lake", "checkpoints"))
    _write(landing, "CNPJ_2403/20240312_2403_EMPRESAS0.CSV", COMPANY_LINES[:5])
    ingest.ingest_available(spark, landing, lake, checkpoints)
    first = {(r[0], r[1]): (r[2], r[3]) for r in ingest.ingested_counts(spark, lake).collect()}
    assert first == {("2403", "companies"): (5, 3)}
    ingest.ingest_available(spark, landing, lake, checkpoints)
    assert {(r[0], r[1]): (r[2], r[3]) for r in ingest.ingested_counts(spark, lake).collect()} == first
    _write(landing, "CNPJ_2403/20240312_2403_EMPRESAS1.csv", COMPANY_LINES[5:])
    _write(landing, "CNPJ_X/CNPJ_SIMPLES.CSV", ['"00000007";"S";"20200101";"00000000";"N";"";""'])
    ingest.ingest_available(spark, landing, lake, checkpoints)
    final = {(r[0], r[1]): (r[2], r[3]) for r in ingest.ingested_counts(spark, lake).collect()}
    converted = {
        (r[0], r[1]): (r[3], r[4])
        for r in delivery.convert_delivery(spark, landing, str(tmp_path / "batch-lake")).collect()
        if r[1] is not None
    }
    assert final == converted == {("2403", "companies"): (8, 5), ("untagged", "tax_regime"): (1, 0)}
    assert os.path.exists(os.path.join(landing, "CNPJ_2403/20240312_2403_EMPRESAS0.CSV"))


def test_lookups_are_ingested_after_a_lake_was_read(spark, tmp_path):
    landing, lake, checkpoints = (str(tmp_path / p) for p in ("landing", "lake", "checkpoints"))
    _write(landing, "CNPJ_2403/20240312_2403_MUNICIPIOS0.CSV", ['"0001";"GUAJARA-MIRIM"'])
    delivery.convert_delivery(spark, landing, str(tmp_path / "batch-lake"))
    stored = RegistryTables(spark, str(tmp_path / "batch-lake"), suffix="", lookups_by_snapshot=True)
    assert stored.read("municipalities").columns[-1] == "snapshot"
    ingest.ingest_available(spark, landing, lake, checkpoints)
    assert [tuple(r) for r in ingest.ingested_counts(spark, lake).collect()] == [("2403", "municipalities", 1, 0)]


def _rows(spark):
    # Made-up establishment arrivals: repeats, ties on landed_at, a late row
    # (2401 loaded after its window closed) and a row without a branch.
    data = [
        (1, 1, 2, 10, "B@X", "2401", "2024-01-13 10:00:00"),
        (1, 1, 8, 10, "a@x", "2401", "2024-01-13 10:00:00"),
        (1, 1, 2, 10, "A@X", "2401", "2024-01-20 10:00:00"),
        (1, 1, None, 10, None, "2401", "2024-01-13 10:00:00"),
        (1, 2, 2, None, None, "2401", "2024-01-25 09:00:00"),
        (1, 1, 2, 20, "c@x", "2402", "2024-02-12 08:00:00"),
        (2, None, 2, 20, "d@x", "2402", "2024-02-12 08:00:00"),
        (2, 1, 4, 20, None, "2402", "2024-02-23 00:00:00"),
    ]
    schema = table_schema("establishments")
    base = spark.createDataFrame(
        data, "company_id long, branch_no short, status_code tinyint, municipality_code int, email string, snapshot string, ts string"
    ).withColumn("landed_at", F.to_timestamp("ts"))
    return base.select(*[F.col(f.name) if f.name in base.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def _stream_in_arrivals(spark, tmp_path, rows, build, keys, splits):
    landing, log_dir, checkpoint = (str(tmp_path / p) for p in ("in", "log", "ckpt"))
    ordered = rows.orderBy("landed_at").collect()
    schema = table_schema("establishments")
    bounds = [0] + splits + [len(ordered)]
    for n, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        part = spark.createDataFrame(ordered[lo:hi], schema)
        part.coalesce(1).write.mode("overwrite").parquet(f"{landing}/arrival={n}")
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(f"{landing}/arrival=*")
        registry_stream.start_change_log(build(stream.drop("arrival")), log_dir, checkpoint).awaitTermination()
    return registry_stream.latest_versions(spark, log_dir, keys)


def test_stream_counts_equal_batch_counts_for_any_split(spark, tmp_path):
    rows = _rows(spark)
    want = spark_rows(registry_stream.municipality_counts(rows))
    for i, splits in enumerate(([3], [1, 4, 6])):
        got = _stream_in_arrivals(
            spark, tmp_path / str(i), rows, registry_stream.municipality_counts, ["snapshot", "municipality_code"], splits
        )
        assert spark_rows(got.select("snapshot", "municipality_code", "rows", "late_rows")) == want
    counts = {(r[0], r[1]): (r[2], r[3]) for r in registry_stream.municipality_counts(rows).collect()}
    # 2401 closes at 2024-01-23 00:00 UTC and 2402 at 2024-02-23 00:00 UTC.
    assert counts[("2401", 10)] == (4, 0) and counts[("2401", None)] == (0, 1)
    assert counts[("2402", 20)] == (2, 1)


def test_stream_keeps_first_arrival_per_key(spark, tmp_path):
    rows = _rows(spark)
    keys = ["company_id", "branch_no", "snapshot"]
    got = _stream_in_arrivals(spark, tmp_path, rows, registry_stream.first_arrivals, keys, [2, 5])
    out = {(r["company_id"], r["branch_no"], r["snapshot"]): (r["status_code"], r["email"]) for r in got.collect()}
    assert out[(1, 1, "2401")] == (2, "B@X")
    assert out[(1, 1, "2402")] == (2, "c@x")
    assert (2, None, "2402") not in out and len(out) == 4


def test_stream_keeps_its_groups_on_disk(spark, tmp_path):
    landing, log_dir, checkpoint = (str(tmp_path / p) for p in ("in", "log", "ckpt"))
    _rows(spark).write.parquet(landing)
    stream = spark.readStream.schema(table_schema("establishments")).parquet(landing)
    query = registry_stream.start_change_log(registry_stream.first_arrivals(stream), log_dir, checkpoint)
    query.awaitTermination()
    state = query.recentProgress[0].stateOperators[0]
    assert state.numRowsTotal == 4
    assert state.customMetrics["rocksdbSstFileSize"] > 0
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
