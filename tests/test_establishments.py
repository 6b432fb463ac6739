"""Jobs on activities, survival, versions and company records."""

from __future__ import annotations

import pytest

from bizreg.operators import establishments as ops
from bizreg.plans import establishments as jobs
from bizreg.plans import establishments_sql as sql
from bizreg.plans import ownership, ownership_sql
from tests.conftest import assert_same


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize(("job", "statement"), [
    (jobs.establishment_activities, sql.ESTABLISHMENT_ACTIVITIES_SQL),
    (jobs.related_activities, sql.RELATED_ACTIVITIES_SQL),
    (jobs.establishment_survival, sql.ESTABLISHMENT_SURVIVAL_SQL),
    (jobs.establishment_version_history, sql.ESTABLISHMENT_VERSION_HISTORY_SQL),
    (ownership.ultimate_beneficial_owners, ownership_sql.ULTIMATE_BENEFICIAL_OWNERS_SQL),
])
def test_job_equals_sql(spark, request, which, job, statement):
    root = request.getfixturevalue(which)
    result = job(spark, root)
    assert result.count() > 0
    assert_same(result, statement, root)


def test_versions_end_at_changes_and_gaps(spark):
    rows = [(1, 1, m, s, None, 5) for m, s in (("2401", 2), ("2402", 2), ("2403", 8), ("2405", 8))] + [(2, 1, "2404", 2, 7, 5)]
    schema = "company_id long, branch_no short, snapshot string, status_code byte, activity_code int, municipality_code int"
    found = ops.versions(ops.snapshot_states(spark.createDataFrame(rows, schema)))
    assert sorted(tuple(r)[:6] for r in found.collect()) == [
        (1, 1, "2401", "2402", False, 2), (1, 1, "2403", "2403", False, 8), (1, 1, "2405", "2405", True, 8), (2, 1, "2404", "2404", False, 2)]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_company_records_hold_every_entry_once(spark, request, which):
    root = request.getfixturevalue(which)
    records = {r.company_id: r for r in jobs.company_records(spark, root).collect()}
    read = lambda name: spark.read.parquet(f"{root}/{name}.parquet").where("snapshot = '2402' and company_id is not null").collect()
    companies, establishments, partners = read("companies"), read("establishments"), read("partners")
    assert set(records) == {r.company_id for rows in (companies, establishments, partners) for r in rows}
    names, labels, branches = {}, {}, {}
    for r in companies:
        names.setdefault(r.company_id, set()).update({r.legal_name} - {None})
    for r in spark.read.parquet(f"{root}/activities.parquet").where("activity_code is not null and activity_name is not null").collect():
        labels.setdefault(r.activity_code, set()).add(r.activity_name)
    for r in establishments:
        label = min(labels[r.activity_code]) if labels.get(r.activity_code) else None
        branches.setdefault(r.company_id, set()).add((r.branch_no, r.check_digits, r.trade_name, r.status_code, r.start_date, label, r.state))
    for company, record in records.items():
        assert record.legal_names == sorted(names.get(company, ()))
        entries = [(e.branch_no, e.check_digits, e.trade_name, e.status_code, e.start_date, e.activity_name, e.state) for e in record.establishments]
        assert set(entries) == branches.get(company, set())
        assert len(set(record.establishments)) == len(record.establishments)
        held = {(p.partner_name, p.partner_tax_id) for p in record.partners}
        assert held == {(p.partner_name, p.partner_tax_id) for p in partners if p.company_id == company}
