"""Nothing delivered or published may get lost: odd lines, odd file names, old
files, second deliveries, failed publishes and respelt ids.

The deliveries are made up for the tests.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from bizreg.plans import delivery, history
from bizreg.sinks.lake import read_lake_dataset
from bizreg.sources import landing
from bizreg.streaming import ingest


def land(root, name: str, *lines: str) -> str:
    path = root / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\r\n" for line in lines).encode("cp1252"))
    return str(path)


def countries(spark, lake: str) -> list:
    rows = read_lake_dataset(spark, f"{lake}/countries", "countries")
    return sorted((r["snapshot"], r["country_name"] or "") for r in rows.collect())


def test_lines_of_blanks_are_rows(spark, tmp_path):
    land(tmp_path, "CNPJ_1/20240101_2401_PAISES.CSV", '"1";"A – €"', "   ", "", '"2";"B"')
    rows = landing.entity_rows(spark, str(tmp_path), ["CNPJ_1/20240101_2401_PAISES.CSV"], "countries").collect()
    assert sorted((r["country_name"] or "", r["corrupt_line"]) for r in rows) == [("", "   "), ("A – €", None), ("B", None)]


def test_delivery_files_spark_would_skip_are_an_error(spark, tmp_path):
    land(tmp_path, "CNPJ_1/_2401_PAISES.CSV", '"1";"A"')
    with pytest.raises(ValueError, match="_2401_PAISES"):
        delivery.convert_delivery(spark, str(tmp_path), str(tmp_path / "lake"))


def test_old_files_are_streamed(spark, tmp_path):
    args = (spark, str(tmp_path / "in"), str(tmp_path / "lake"), str(tmp_path / "state"))
    land(tmp_path / "in", "CNPJ_1/20240101_2401_PAISES.CSV", '"1";"A"')
    ingest.ingest_available(*args)
    os.utime(land(tmp_path / "in", "CNPJ_1/20240101_2401_PAISES2.CSV", '"2";"B"'), (600_000_000, 600_000_000))
    ingest.ingest_available(*args)
    assert ingest.read_ingested(spark, str(tmp_path / "lake"), "countries").count() == 2


def test_a_second_delivery_keeps_the_first(spark, tmp_path):
    lake = str(tmp_path / "lake")
    land(tmp_path / "one", "CNPJ_1/X_PAISES.CSV", '"1";"A"')
    land(tmp_path / "one", "CNPJ_1/20240101_2401_PAISES1.CSV", '"2";"B"')
    land(tmp_path / "two", "CNPJ_2/X_PAISES.CSV", '"3";"C"')
    land(tmp_path / "two", "CNPJ_2/20240101_2401_PAISES2.CSV", '"4";"D"')
    for root in ("one", "two", "two", "one"):
        report = delivery.convert_delivery(spark, str(tmp_path / root), lake).collect()
        assert sorted((r["snapshot"], r["files"], r["rows"]) for r in report) == [("2401", 1, 1), ("untagged", 1, 1)]
    assert countries(spark, lake) == [("2401", "B"), ("2401", "D"), ("untagged", "A"), ("untagged", "C")]
    delivery.convert_delivery(spark, str(tmp_path / "two"), lake, reload=True)
    assert countries(spark, lake) == [("2401", "D"), ("untagged", "C")]


def test_a_respelt_tax_id_is_a_change(spark, small_dir, tmp_path):
    """A company whose tax row is delivered under a second spelling gets a second wide row."""
    for name in ("municipalities", "activities", "legal_natures"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    for name in ("establishments", "companies", "tax_regime"):
        now = spark.read.parquet(f"{small_dir}/{name}.parquet").where("snapshot = '2402'")
        both = now.unionByName(now.withColumn("snapshot", F.lit("2401")))
        if name == "tax_regime":
            one = now.where("company_id rlike '^0[0-9]{7}$'").orderBy("company_id").limit(20)
            both = both.unionByName(one.withColumn("company_id", F.regexp_replace("company_id", "^0+", "")))
        both.write.parquet(f"{tmp_path}/{name}.parquet")
    from bizreg.plans.build import registry_wide
    from tests.conftest import spark_rows

    assert spark_rows(history.registry_wide_incremental(spark, str(tmp_path))) == spark_rows(registry_wide(spark, str(tmp_path)))
