from __future__ import annotations

import pytest

from bizreg.operators import graph
from bizreg.plans import ownership, ownership_sql
from tests.conftest import assert_same, duck_rows

CASES = [
    (ownership.corporate_groups, ownership_sql.CORPORATE_GROUPS_SQL),
    (ownership.ownership_chains, ownership_sql.OWNERSHIP_CHAINS_SQL),
    (ownership.partner_portfolio, ownership_sql.PARTNER_PORTFOLIO_SQL),
    (ownership.partner_qualification_profile, ownership_sql.PARTNER_QUALIFICATION_PROFILE_SQL),
    (ownership.foreign_partners_by_country, ownership_sql.FOREIGN_PARTNERS_BY_COUNTRY_SQL),
    (ownership.partner_changes, ownership_sql.PARTNER_CHANGES_SQL),
    (ownership.partner_age_profile, ownership_sql.PARTNER_AGE_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_ownership_job_matches_sql(spark, small_dir, job, sql):
    assert_same(job(spark, small_dir), sql, small_dir)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_ownership_job_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), sql, odd_dir)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_distinct_partner_estimate_within_five_percent(spark, request, which):
    root = request.getfixturevalue(which)
    got = {r[0]: r[1] for r in ownership.approx_distinct_partners_by_state(spark, root).collect()}
    exact = {k[0]: k[1] for k in duck_rows(ownership_sql.EXACT_DISTINCT_PARTNERS_BY_STATE_SQL, root)}
    assert set(got) == set(exact)
    for state, value in exact.items():
        assert abs(got[state] - value) <= 0.05 * value, (state, got[state], value)


def test_components_and_chains_on_small_graph(spark):
    # A chain 1 <- 2 <- 3, a cycle 4 <-> 5, a self-edge 6 and a repeated edge.
    edges = spark.createDataFrame(
        [(2, 1), (3, 2), (3, 2), (5, 4), (4, 5), (6, 6), (1, 7)], "owner_id long, company_id long"
    )
    groups = {r[0]: (r[1], r[2]) for r in graph.connected_components(edges, hot_key_rows=2).collect()}
    assert groups == {
        1: (1, 4), 2: (1, 4), 3: (1, 4), 7: (1, 4), 4: (4, 2), 5: (4, 2), 6: (6, 1),
    }
    chains = {(r[0], r[1]): r[2] for r in graph.ownership_closure(edges, hot_key_rows=1).collect()}
    assert chains == {
        (1, 2): 1, (1, 3): 2, (2, 3): 1, (7, 1): 1, (7, 2): 2, (7, 3): 3, (4, 5): 1, (5, 4): 1,
    }


def test_long_chain_is_one_group(spark):
    """Ids in the order 1, 300, 299, ... 2: the worst order for passing on the smallest id."""
    order = [1, *range(300, 1, -1)]
    edges = spark.createDataFrame(list(zip(order, order[1:], strict=False)), "owner_id long, company_id long")
    groups = graph.connected_components(edges).collect()
    assert len(groups) == 300 and {(r[1], r[2]) for r in groups} == {(1, 300)}


def test_one_task_merges_what_it_can_hold(spark, monkeypatch):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 40) if i % 10], "owner_id long, company_id long")
    want = {(i, (i - 1) // 10 * 10 + 1, 10) for i in range(1, 41)}
    digest, looks = graph._edge_digest, []
    monkeypatch.setattr(graph, "_edge_digest", lambda edges: looks.append(1) or digest(edges))
    assert {tuple(r) for r in graph.connected_components(edges).collect()} == want
    assert len(looks) == 1
    # Larger graphs are merged in rounds, with and without nodes of many edges.
    monkeypatch.setattr(graph, "MERGED_NODES", 1)
    for rows in (2, 1000):
        looks.clear()
        assert {tuple(r) for r in graph.connected_components(edges, hot_key_rows=rows).collect()} == want
        assert len(looks) > 1


def test_deep_chain_lists_every_owner(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(12)], "owner_id long, company_id long")
    chains = {(r[0], r[1]): r[2] for r in graph.ownership_closure(edges).collect()}
    assert chains == {(c, o): c - o for c in range(13) for o in range(c)}


def test_owner_id_is_an_integer_quotient(spark):
    partners = spark.createDataFrame([(1, -5), (2, 8999999999999999999), (3, 12345678000199)], "company_id long, partner_tax_id long")
    owners = {r[1]: r[0] for r in graph.ownership_edges(partners).collect()}
    assert owners == {1: 0, 2: 8999999999999, 3: 12345678}
