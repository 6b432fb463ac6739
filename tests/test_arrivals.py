"""Refreshes started by completion markers, on deliveries made up for the tests."""

from __future__ import annotations

import os
from datetime import datetime, timezone

import pytest

from bizreg.functions.layouts import LAYOUTS
from bizreg.plans import arrivals, delivery
from bizreg.sinks import loads
from bizreg.sinks.lake import read_lake_dataset

TOKENS = {"companies": "EMPRESAS", "establishments": "ESTABELECIMENTOS", "tax_regime": "SIMPLES", "partners": "SOCIOS",
          "municipalities": "MUNICIPIOS", "activities": "CNAES", "legal_natures": "NATUREZAS"}
VALUES = {"company_id": "7", "branch_no": "1", "check_digits": "1", "status_code": "2", "legal_nature_code": "2062",
          "legal_nature_name": "LTDA", "municipality_code": "3", "municipality_name": "CIDADE", "activity_code": "9",
          "activity_name": "LOJA", "email": "A@B.C"}


def instant(hour: int) -> datetime:
    return datetime(2024, 3, 1, hour, tzinfo=timezone.utc)


def land(root, folder: str, entity: str, shard: int, hour: int, **values: str) -> None:
    """One line of an entity in a file of its own that lands at an hour."""
    path = root / folder / f"20240301_2403_{TOKENS.get(entity, entity)}{shard}.CSV"
    path.parent.mkdir(parents=True, exist_ok=True)
    fields = LAYOUTS[entity].fieldNames() if entity in LAYOUTS else ["x"]
    line = ";".join(f'"{ {**VALUES, **values}.get(f, "")}"' for f in fields)
    path.write_text(line + "\r\n")
    os.utime(path, (instant(hour).timestamp(),) * 2)


@pytest.fixture()
def landing(tmp_path):
    root = tmp_path / "landing"
    for entity in TOKENS:
        land(root, "CNPJ_A", entity, 0, 12 if entity == "partners" else 8)
    land(root, "CNPJ_A", "establishments", 1, 20, branch_no="2")
    land(root, "CNPJ_A/CNPJ_B", "establishments", 2, 8, branch_no="3")
    land(root, "CNPJ_A", "UNKNOWN", 0, 8)
    return root


def test_markers_load_what_is_new_and_publish_when_complete(spark, landing, tmp_path):
    lake = str(tmp_path / "lake")
    markers = spark.createDataFrame(
        [(5, "CNPJ_A", instant(21)), (3, "CNPJ_A", instant(13)), (1, "CNPJ_A", instant(9)), (4, "CNPJ_A", instant(13)),
         (6, "CNPJ_NONE", instant(22)), (7, "CNPJ_A/CNPJ_B", instant(23))],
        "marker_id long, delivery_folder string, marked_at timestamp")
    run = lambda: [tuple(r) for r in arrivals.refresh_on_arrival(spark, str(landing), lake, markers, "2403", "arrivals").collect()]
    assert run() == [
        (1, 6, 6, False, None),  # the partners have not landed yet
        (3, 1, 1, True, 1),
        (4, 0, 0, True, 1),  # set again with nothing new
        (5, 1, 1, True, 2),  # a late shard
        (6, 0, 0, True, 2),
        (7, 1, 1, True, 3),
    ]
    assert run() == [(marker, 0, 0, True, 3) for marker in (1, 3, 4, 5, 6, 7)]
    assert spark.table("arrivals.mailing_list").count() == 3
    assert len(list(landing.rglob("*.CSV"))) == 10


def test_a_load_that_broke_off_is_not_repeated(spark, landing, tmp_path, monkeypatch):
    lake = str(tmp_path / "lake")

    def fail(*args, **kwargs):
        raise RuntimeError("lost")

    monkeypatch.setattr(delivery, "record_loads", fail)
    with pytest.raises(RuntimeError, match="lost"):
        delivery.convert_delivery(spark, str(landing), lake)
    monkeypatch.undo()
    report = {r["entity"]: (r["files"], r["rows"]) for r in delivery.convert_delivery(spark, str(landing), lake).collect()}
    assert report["establishments"] == (3, 3) and report["companies"] == (1, 1) and report[None] == (1, 0)
    assert read_lake_dataset(spark, f"{lake}/establishments", "establishments").count() == 3


def test_a_file_without_rows_is_loaded_once(spark, tmp_path):
    path = tmp_path / "in" / "CNPJ_A" / "20240301_2403_PAISES.CSV"
    path.parent.mkdir(parents=True)
    path.write_text("\r\n")
    files = delivery.landed_files(spark, str(tmp_path / "in"))
    lake = str(tmp_path / "lake")
    assert len(delivery.load_files(spark, str(tmp_path / "in"), lake, files)) == 1
    assert delivery.load_files(spark, str(tmp_path / "in"), lake, files) == []
    assert [r["rows"] for r in loads.loaded_files(spark, lake).collect()] == [0]
