"""Refreshing a stored table for some keys only."""

from __future__ import annotations

from pathlib import Path

import pytest

from bizreg.plans import history
from bizreg.sinks.layers import LayeredTable
from tests.conftest import spark_rows


def _rows(spark, rows):
    return spark.createDataFrame(rows, "company_id long, name string")


def _keys(spark, *keys):
    return spark.createDataFrame([(k,) for k in keys], "company_id long")


def test_later_layers_replace_their_keys_and_leave_files_alone(spark, tmp_path):
    table = LayeredTable(spark, str(tmp_path / "table"), "company_id")
    with pytest.raises(ValueError):
        table.read()
    table.store(_rows(spark, [(1, "a"), (1, "a"), (2, "b"), (3, "c"), (None, "x")]))
    stored = {p: p.stat().st_mtime_ns for p in Path(tmp_path).rglob("rows/**/*.parquet")}
    table.replace(_keys(spark, 1, 2), _rows(spark, [(1, "a2"), (1, "a3")]))
    assert sorted(spark_rows(table.read()).elements(), key=str) == [(1, "a2"), (1, "a3"), (3, "c"), (None, "x")]
    table.replace(_keys(spark, 1, 4, None), _rows(spark, [(1, "a4"), (4, "d")]))
    assert sorted(spark_rows(table.read()).elements(), key=str) == [(1, "a4"), (3, "c"), (4, "d"), (None, "x")]
    assert all(p.stat().st_mtime_ns == t for p, t in stored.items())
    before = spark_rows(table.read())
    table.store(table.read())
    assert spark_rows(table.read()) == before


def test_refresh_writes_rows_of_changed_companies_only(spark, small_dir, tmp_path):
    """The later snapshot equals the earlier one but for one company's size."""
    for name in ("establishments", "companies", "tax_regime"):
        old = spark.read.parquet(f"{small_dir}/{name}.parquet").where("snapshot = '2402'")
        if name == "companies":
            changed = old.where("legal_nature_code = 2062").join(
                spark.read.parquet(f"{small_dir}/establishments.parquet").where("snapshot = '2402'"), "company_id", "left_semi").first()["company_id"]
            new = old.selectExpr(*[f"CAST(if(company_id = {changed}, 99, size_code) AS SMALLINT) AS size_code" if c == "size_code" else c for c in old.columns])
        else:
            new = old
        old.selectExpr(*["'2401' AS snapshot" if c == "snapshot" else c for c in old.columns]).unionByName(new).write.parquet(f"{tmp_path}/{name}.parquet")
    for name in ("municipalities", "activities", "legal_natures"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    table = history.registry_wide_incremental(spark, str(tmp_path), table_dir=str(tmp_path / "wide"))
    layers = [spark.read.parquet(str(p)) for p in (tmp_path / "wide" / "rows").iterdir()]
    small, large = sorted(layers, key=lambda t: t.count())
    assert {r["company_id"] for r in small.select("company_id").distinct().collect()} == {changed}
    assert table.count() == large.count()
    assert table.where("size_code = 99").count() == small.count() > 0
