"""Company search, past states of the registry, and drift between snapshots."""

from __future__ import annotations

from datetime import datetime

import pytest

from bizreg.operators import drift, name_search
from bizreg.operators.history import states_as_known
from bizreg.plans import analytics, analytics_sql, history, history_sql, quality, quality_sql
from tests.conftest import assert_same

CASES = [
    (analytics.company_name_search, analytics_sql.COMPANY_NAME_SEARCH_SQL),
    (history.registry_as_known, history_sql.REGISTRY_AS_KNOWN_SQL),
    (quality.snapshot_drift_report, quality_sql.SNAPSHOT_DRIFT_SQL),
]


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, request, job, sql, tables):
    folder = request.getfixturevalue(tables)
    assert_same(job(spark, folder), sql, folder)


def test_late_rows_count_from_the_day_they_landed(spark):
    rows = [
        ("2401", 1, 2, 10), ("2401", 1, 2, 10),
        ("2401", 3, None, 11),  # a late row of a snapshot that still counts
        ("2402", 5, 8, 10), ("2401", 7, 4, 99),  # the last one is overtaken
        ("untagged", 9, 4, 99),
    ]
    est = spark.createDataFrame(
        [(1, 1, s, datetime(2024, 1, day), status, 6, town) for s, day, status, town in rows],
        "company_id long, branch_no short, snapshot string, landed_at timestamp, status_code tinyint, activity_code int, municipality_code int")
    found = sorted((r["known_from"].day, r["known_until"] and r["known_until"].day, r["status_code"], r["municipality_code"])
                   for r in states_as_known(est).collect())
    assert found == [(1, 3, 2, 10), (3, 5, 2, 11), (5, None, 8, 10)]


def test_index_answers_later_searches(spark, tmp_path):
    companies = spark.createDataFrame(
        [(1, "Padaria São João LTDA"), (2, "PADARIA CENTRAL LTDA"), (3, None), (None, "Padaria"), (4, "...")], "company_id long, legal_name string")
    establishments = spark.createDataFrame([(3, "Pão do João"), (2, None)], "company_id long, trade_name string")
    name_search.write_index(companies, establishments, f"{tmp_path}/index")
    found = lambda text: [(r["company_id"], r["legal_name"]) for r in name_search.search(spark, f"{tmp_path}/index", [text]).orderBy("rank").collect()]
    assert found("joao pao") == [(3, None), (1, "Padaria São João LTDA")]
    assert found("padaria, PADARIA") == [(2, "PADARIA CENTRAL LTDA"), (1, "Padaria São João LTDA")]
    assert found("unknown") == found("") == []


def test_drift_of_equal_disjoint_and_missing_values(spark):
    rows = [("2401", 1, "a", None), ("2401", 2, "b", None), ("2402", 1, "c", None), ("2402", 2, None, None), ("2402", 2, None, None)]
    table = spark.createDataFrame(rows, "snapshot string, same int, other string, empty double").selectExpr("*", "now() AS landed_at")
    found = {r["column_name"]: (r["filled_before"], r["filled_after"], r["shift"]) for r in drift.column_drift({"t": table}, "2401", "2402").collect()}
    assert found == {"same": (1, 1, 0), "other": (1, 0.5, 1), "empty": (0, 0, 0)}
    alone = drift.column_drift({"t": table}, "2401", "2403").where("column_name = 'same'").first()
    assert (alone["filled_before"], alone["filled_after"], alone["shift"]) == (1, None, None)
