from __future__ import annotations

import pytest

from bizreg.operators import history
from bizreg.plans import history as jobs
from bizreg.plans import history_sql
from tests.conftest import assert_same, spark_rows

CASES = [
    (jobs.snapshot_diff, history_sql.SNAPSHOT_DIFF_SQL),
    (jobs.new_companies_since, history_sql.NEW_COMPANIES_SINCE_SQL),
    (jobs.simples_members_on_date, history_sql.SIMPLES_MEMBERS_ON_DATE_SQL),
    (jobs.registry_current_state_merge, history_sql.REGISTRY_CURRENT_STATE_MERGE_SQL),
    (jobs.registry_wide_incremental, history_sql.REGISTRY_WIDE_INCREMENTAL_SQL),
    (jobs.establishment_moves, history_sql.ESTABLISHMENT_MOVES_SQL),
    (jobs.company_profile_changes, history_sql.COMPANY_PROFILE_CHANGES_SQL),
    (jobs.dormant_companies, history_sql.DORMANT_COMPANIES_SQL),
    (jobs.mei_transitions, history_sql.MEI_TRANSITIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_history_job_matches_sql(spark, small_dir, job, sql):
    assert_same(job(spark, small_dir), sql, small_dir)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_history_job_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), sql, odd_dir)


def test_merge_is_idempotent(spark, small_dir):
    from bizreg.sources.tables import RegistryTables

    est = RegistryTables(spark, small_dir).snapshot("establishments", "2402")
    once = history.initial_state(est, "2402")
    twice = history.merge_state(once, est, "2402")
    assert spark_rows(once) == spark_rows(twice)


def test_merge_ties_take_largest_values(spark):
    rows = [
        (1, 1, "2402", "2024-02-10 00:00:00", 2, 10, "a@x"),
        (1, 1, "2402", "2024-02-10 00:00:00", None, 30, None),
        (1, 1, "2402", "2024-02-09 00:00:00", 8, 99, "z@x"),
        (1, 1, "2401", "2024-03-01 00:00:00", 8, 99, "z@x"),
        (2, 1, "2401", "2024-01-10 00:00:00", 4, 5, None),
    ]
    df = spark.createDataFrame(
        rows,
        "company_id long, branch_no short, snapshot string, landed_at string, status_code tinyint, "
        "municipality_code int, email string",
    ).selectExpr("company_id", "branch_no", "snapshot", "CAST(landed_at AS TIMESTAMP) AS landed_at",
                 "status_code", "municipality_code", "email")
    out = {(r[0], r[1]): (r[2], r[4], r[5], r[6], r[7]) for r in history.initial_state(df, "2402").collect()}
    assert out[(1, 1)] == ("2402", 2, 30, "a@x", True)
    assert out[(2, 1)] == ("2401", 4, 5, None, False)
