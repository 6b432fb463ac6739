from __future__ import annotations

import pytest

from bizreg.plans import build, build_sql
from tests.conftest import assert_same

CASES = [
    (build.registry_wide, build_sql.REGISTRY_WIDE_SQL),
    (build.mailing_list, build_sql.MAILING_LIST_SQL),
    (build.count_by_municipality, build_sql.COUNT_BY_MUNICIPALITY_SQL),
    (build.count_by_activity, build_sql.COUNT_BY_ACTIVITY_SQL),
    (build.top_municipalities, build_sql.TOP_MUNICIPALITIES_SQL),
    (build.top_activities, build_sql.TOP_ACTIVITIES_SQL),
    (build.company_partners, build_sql.COMPANY_PARTNERS_SQL),
    (build.distinct_establishments, build_sql.DISTINCT_ESTABLISHMENTS_SQL),
    (build.coerce_join_key, build_sql.COERCE_JOIN_KEY_SQL),
    (build.distinct_lookup, build_sql.DISTINCT_LOOKUP_SQL),
    (build.default_tax_flags, build_sql.DEFAULT_TAX_FLAGS_SQL),
    (build.join_tax_regime, build_sql.JOIN_TAX_REGIME_SQL),
    (build.join_municipality, build_sql.JOIN_MUNICIPALITY_SQL),
    (build.join_activity, build_sql.JOIN_ACTIVITY_SQL),
    (build.join_company, build_sql.JOIN_COMPANY_SQL),
    (build.join_legal_nature, build_sql.JOIN_LEGAL_NATURE_SQL),
    (build.filter_legal_nature, build_sql.FILTER_LEGAL_NATURE_SQL),
    (build.top_municipalities_by_state, build_sql.TOP_MUNICIPALITIES_BY_STATE_SQL),
    (build.mei_share_by_activity, build_sql.MEI_SHARE_BY_ACTIVITY_SQL),
    (build.segment_contact_list, build_sql.SEGMENT_CONTACT_LIST_SQL),
    (build.project_establishments, build_sql.PROJECT_ESTABLISHMENTS_SQL),
    (build.project_companies, build_sql.PROJECT_COMPANIES_SQL),
    (build.project_tax_regime, build_sql.PROJECT_TAX_REGIME_SQL),
    (build.project_partners, build_sql.PROJECT_PARTNERS_SQL),
    (build.active_with_email, build_sql.ACTIVE_WITH_EMAIL_SQL),
    (build.lower_email_addresses, build_sql.LOWER_EMAIL_SQL),
    (build.active_by_activity_division, build_sql.ACTIVE_BY_ACTIVITY_DIVISION_SQL),
    (build.active_share_by_municipality, build_sql.ACTIVE_SHARE_BY_MUNICIPALITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_build_job_matches_sql(spark, small_dir, job, sql):
    assert_same(job(spark, small_dir), sql, small_dir)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_build_job_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), sql, odd_dir)


def test_salted_company_join_gives_the_same_rows(spark, odd_dir):
    from bizreg.operators import enrich
    from bizreg.sources.tables import RegistryTables

    # A threshold of 2 makes every company with two or more establishments hot.
    inputs = build.build_inputs(RegistryTables(spark, odd_dir))
    assert_same(enrich.registry_wide(inputs, hot_key_rows=2), build_sql.REGISTRY_WIDE_SQL, odd_dir)


def test_lookups_are_broadcast_and_filters_reach_the_scan(spark, small_dir):
    plan = build.registry_wide(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(snapshot), EqualTo(snapshot,2402)" in plan
    assert "CartesianProduct" not in plan and "BatchEvalPython" not in plan


def test_rankings_use_top_k(spark, small_dir):
    plan = build.top_municipalities(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "Sort" in plan and "GlobalLimit 50" in plan
