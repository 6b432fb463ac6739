from __future__ import annotations

import pytest

from bizreg.plans import build, build_sql, quality, quality_sql
from tests.conftest import assert_same

CASES = [
    (quality.audit_output_counts, quality_sql.AUDIT_OUTPUT_COUNTS_SQL),
    (quality.audit_input_counts, quality_sql.AUDIT_INPUT_COUNTS_SQL),
    (quality.check_unique_keys, quality_sql.CHECK_UNIQUE_KEYS_SQL),
    (quality.lookup_label_conflicts, quality_sql.LOOKUP_LABEL_CONFLICTS_SQL),
    (quality.orphan_establishments, quality_sql.ORPHAN_ESTABLISHMENTS_SQL),
    (quality.late_shard_report, quality_sql.LATE_SHARD_REPORT_SQL),
    (quality.head_office_consistency, quality_sql.HEAD_OFFICE_CONSISTENCY_SQL),
    (quality.establishment_branch_counts, quality_sql.ESTABLISHMENT_BRANCH_COUNTS_SQL),
    (quality.openings_by_month, quality_sql.OPENINGS_BY_MONTH_SQL),
    (quality.closures_by_month, quality_sql.CLOSURES_BY_MONTH_SQL),
    (quality.status_profile, quality_sql.STATUS_PROFILE_SQL),
    (quality.net_openings_by_municipality, quality_sql.NET_OPENINGS_BY_MUNICIPALITY_SQL),
    (quality.company_size_profile, quality_sql.COMPANY_SIZE_PROFILE_SQL),
    (quality.postal_code_quality, quality_sql.POSTAL_CODE_QUALITY_SQL),
    (quality.phone_normalization, quality_sql.PHONE_NORMALIZATION_SQL),
    (quality.registry_number_check_digits, quality_sql.REGISTRY_NUMBER_CHECK_DIGITS_SQL),
    (quality.source_snapshot_select, quality_sql.SOURCE_SNAPSHOT_SELECT_SQL),
    (quality.source_parquet_views, quality_sql.SOURCE_PARQUET_VIEWS_SQL),
    (build.shared_contact_emails, build_sql.SHARED_CONTACT_EMAILS_SQL),
    (build.mailing_list_unique_emails, build_sql.MAILING_LIST_UNIQUE_EMAILS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_quality_job_matches_sql(spark, small_dir, job, sql):
    assert_same(job(spark, small_dir), sql, small_dir)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_quality_job_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), sql, odd_dir)


def test_snapshot_select_refuses_to_guess(spark, small_dir):
    from bizreg.sources.tables import RegistryTables, select_snapshot

    companies = RegistryTables(spark, small_dir).read("companies")
    with pytest.raises(ValueError):
        select_snapshot(companies, None)


def test_snapshot_select_falls_back_to_untagged(spark):
    from bizreg.sources.tables import select_snapshot

    df = spark.createDataFrame([(1, "untagged"), (2, "untagged")], "id int, snapshot string")
    rows, used = select_snapshot(df, "2402")
    assert used == "untagged" and rows.count() == 2
