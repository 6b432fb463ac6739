"""Physical-plan checks: jobs stay inside the JVM, never form Cartesian
products, push snapshot filters into the Parquet scan and rank with top-k."""

from __future__ import annotations

import pytest

from bizreg.plans import analytics, build, delivery, history, ownership, quality

READ_ONLY_JOBS = [
    build.registry_wide, build.project_establishments, build.distinct_establishments, build.company_partners,
    build.distinct_lookup, build.coerce_join_key, build.default_tax_flags, build.lower_email_addresses,
    build.join_municipality, build.join_activity, build.join_company, build.join_legal_nature,
    build.filter_legal_nature, build.join_tax_regime, build.mailing_list, build.count_by_municipality,
    build.top_municipalities, build.top_activities, build.top_municipalities_by_state, build.mei_share_by_activity,
    build.mailing_list_unique_emails, build.segment_contact_list, build.shared_contact_emails,
    quality.audit_output_counts, quality.audit_input_counts, quality.check_unique_keys,
    quality.lookup_label_conflicts, quality.orphan_establishments, quality.late_shard_report,
    quality.registry_number_check_digits, quality.head_office_consistency, quality.establishment_branch_counts,
    quality.openings_by_month, quality.closures_by_month, quality.status_profile, quality.company_size_profile,
    quality.postal_code_quality, quality.phone_normalization, quality.net_openings_by_municipality,
    ownership.partner_portfolio, ownership.partner_qualification_profile, ownership.foreign_partners_by_country,
    ownership.approx_distinct_partners_by_state, ownership.partner_changes,
    history.snapshot_diff, history.new_companies_since, history.simples_members_on_date,
    history.establishment_moves, history.company_profile_changes, ownership.partner_age_profile,
    history.dormant_companies, history.mei_transitions, history.registry_as_known,
    build.active_share_by_municipality, build.active_by_activity_division,
    delivery.source_file_discovery, delivery.route_tagged_filename, delivery.route_fallback_filename,
    delivery.source_schema_dispatch, delivery.snapshot_completeness_check, delivery.delivery_reference_dates_check,
    analytics.approx_capital_quantiles_by_nature, analytics.similar_company_names,
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", READ_ONLY_JOBS, ids=[f"{j.__module__.rsplit('.', 1)[-1]}.{j.__name__}" for j in READ_ONLY_JOBS])
def test_plan_stays_in_the_jvm_without_cartesian_products(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    for operator in FORBIDDEN:
        assert operator not in plan, operator


def test_snapshot_filter_and_columns_reach_the_scan(spark, small_dir):
    plan = _plan(build.registry_wide(spark, small_dir))
    assert "PushedFilters: [IsNotNull(snapshot), EqualTo(snapshot,2402)" in plan
    # The 32-column establishments file is read for the 16 kept columns only.
    scan = next(line for line in plan.splitlines() if "establishments.parquet" in line)
    assert "head_office_flag" not in scan and "street_name" not in scan and "email" in scan


def test_mailing_filter_reaches_the_establishment_scan(spark, small_dir):
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        plan = _plan(build.mailing_list(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)
    scan = next(line for line in plan.splitlines() if "establishments.parquet" in line and "email" in line)
    assert "EqualTo(status_code,2)" in scan and "IsNotNull(email)" in scan


def test_allowed_legal_natures_reach_the_company_scan(spark, small_dir):
    plan = _plan(build.registry_wide(spark, small_dir))
    scan = next(line for line in plan.splitlines() if "companies.parquet" in line)
    assert "In(legal_nature_code" in scan


def test_rankings_are_top_k(spark, small_dir):
    for job in (build.top_municipalities, build.top_activities, quality.establishment_branch_counts):
        assert "TakeOrderedAndProject" in _plan(job(spark, small_dir))


def test_small_lookups_are_broadcast(spark, small_dir):
    df = build.registry_wide(spark, small_dir)
    df.write.format("noop").mode("overwrite").save()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert final.count("BroadcastHashJoin") >= 3
