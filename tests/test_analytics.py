from __future__ import annotations

import math
from collections import defaultdict

import pytest

from bizreg.operators import models
from bizreg.plans import analytics, build
from tests.conftest import data_root


def _exact_quantile(values: list[float], q: float) -> float:
    ordered = sorted(values)
    need = q * len(ordered)
    for i, v in enumerate(ordered, start=1):
        if i >= need - 1e-9:
            return v
    return ordered[-1]


@pytest.mark.parametrize("which", ["small_dir", "mid_dir", "odd_dir"])
def test_capital_quantiles_within_one_percent(spark, request, which):
    import duckdb

    root = request.getfixturevalue(which)
    rows = duckdb.sql(
        f"SELECT DISTINCT legal_nature_code, company_id, share_capital FROM '{root}/companies.parquet' "
        "WHERE snapshot = '2402' AND share_capital IS NOT NULL"
    ).fetchall()
    groups: dict = defaultdict(list)
    for code, _, capital in rows:
        groups[code].append(capital)
    got = {r[0]: r for r in analytics.approx_capital_quantiles_by_nature(spark, root).collect()}
    assert set(got) == set(groups)
    for code, values in groups.items():
        _, n, p50, p90 = got[code]
        assert n == len(values)
        for q, value in ((0.5, p50), (0.9, p90)):
            exact = _exact_quantile(values, q)
            assert abs(value - exact) <= 0.01 * abs(exact) + 1e-9, (code, q, value, exact)


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_heavy_hitters_meet_the_bounds(spark, request, which):
    import duckdb

    root = request.getfixturevalue(which)
    counts = dict(
        duckdb.sql(
            f"SELECT lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS e, count(*) FROM '{root}/establishments.parquet' "
            "WHERE snapshot = '2402' AND email IS NOT NULL GROUP BY e HAVING e <> ''"
        ).fetchall()
    )
    total = sum(counts.values())
    got = {r[0]: r[1] for r in analytics.approx_heavy_hitter_emails(spark, root).collect()}
    for address, n in counts.items():
        if n >= 0.001 * total:
            assert address in got
    for address, estimate in got.items():
        assert counts[address] >= 0.0008 * total
        assert abs(estimate - counts[address]) <= 0.0002 * total


def test_similar_names_count_companies_of_equal_and_similar_keys(spark, small_dir):
    rows = analytics.similar_company_names(spark, small_dir).collect()
    by_key: dict = defaultdict(set)
    for row in rows:
        by_key[row["name_key"]].add(row["company_id"])
    assert any(row["group_companies"] > 1 for row in rows) and any(row["similar"] for row in rows)
    for row in rows:
        assert row["group_companies"] == len(by_key[row["name_key"]])
        assert row["group_companies"] > 1 or row["similar"]
        assert all(s["companies"] == len(by_key[s["other_key"]]) for s in row["similar"])


def test_similar_names_find_typos_order_and_abbreviations(spark):
    from itertools import combinations

    from bizreg.operators import names

    # Made-up company names, each with a damaged form, and some that only look alike.
    keys = [
        "PADARIA JARDIM AZUL", "PADARIA JADRIM AZUL", "PADARIA JARDIN AZUL", "PADARIA JARDIMM AZUL", "AZUL PADARIA JARDIM",
        "COMERCIO DE ALIMENTOS SILVA", "COM ALIM SILVA", "COMERCIO ALIMENTAR SILVA", "BOA VISTA MOTORES", "BOAVISTA MOTORES",
        "LOJA 1 CENTRO", "LOJA 2 CENTRO", "ANA LIMA", "ANE LIMA", "DE", "ESTRELA", "ESTRALA", "A A B", "A B B",
    ]
    found = {(r[0], r[1]): r[2] for r in names.similar_keys(spark.createDataFrame([(k,) for k in keys], "name_key string")).collect()}
    pairs = spark.createDataFrame([p for a, b in combinations(keys, 2) for p in ((a, b), (b, a))], "a string, b string")
    every = {(r[0], r[1]): r[2] for r in pairs.select("a", "b", names.difference("a", "b")).collect() if r[2]}
    assert found == every
    assert found["PADARIA JARDIM AZUL", "PADARIA JADRIM AZUL"] == found["ESTRALA", "ESTRELA"] == "typo"
    assert found["AZUL PADARIA JARDIM", "PADARIA JARDIM AZUL"] == "order"
    assert found["COM ALIM SILVA", "COMERCIO DE ALIMENTOS SILVA"] == "abbreviation"
    assert found["BOA VISTA MOTORES", "BOAVISTA MOTORES"] == "spacing"
    assert not {("LOJA 1 CENTRO", "LOJA 2 CENTRO"), ("ANA LIMA", "ANE LIMA")} & set(found)


def test_name_key_ignores_accents_case_punctuation_and_legal_form(spark):
    from bizreg.operators.names import name_key

    # Made-up company names for the test.
    df = spark.createDataFrame(
        [("Açaí Brasil Ltda.",), ("ACAI BRASIL  LTDA",), ("AÇAÍ-BRASIL S/A",), ("LTDA",), (" – ",)], "n string"
    )
    keys = [r[0] for r in df.select(name_key("n")).collect()]
    # A name that is only a legal form keeps it; a name of punctuation has no key.
    assert keys == ["ACAI BRASIL"] * 3 + ["LTDA", None]


def _auc(labels: list[float], scores: list[float]) -> float:
    order = sorted(range(len(scores)), key=lambda i: scores[i])
    ranks = [0.0] * len(scores)
    i = 0
    while i < len(order):
        j = i
        while j + 1 < len(order) and scores[order[j + 1]] == scores[order[i]]:
            j += 1
        for k in range(i, j + 1):
            ranks[order[k]] = (i + j) / 2 + 1
        i = j + 1
    pos = [r for r, y in zip(ranks, labels) if y == 1]
    n1, n0 = len(pos), len(labels) - len(pos)
    return (sum(pos) - n1 * (n1 + 1) / 2) / (n1 * n0)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_closure_model_ranks_held_out_establishments(spark, scale):
    root = f"{data_root()}/{scale}"
    scored = analytics.closure_risk_model(spark, root)
    labels = models.closure_examples(build.registry_wide(spark, root)).select("company_id", "branch_no", "label")
    rows = scored.join(labels, ["company_id", "branch_no"]).collect()
    assert all(0.0 <= r["p_closed"] <= 1.0 for r in rows)
    assert all(r["company_id"] % 10 == 0 for r in rows)
    assert _auc([r["label"] for r in rows], [r["p_closed"] for r in rows]) >= 0.66


def test_activity_suggestions_beat_the_majority_code(spark):
    root = f"{data_root()}/sf0.1"
    est = build.project_establishments(spark, root).where("trade_name IS NOT NULL AND activity_code IS NOT NULL")
    train = est.where("company_id % 10 <> 0")
    top = train.groupBy("activity_code").count().orderBy("count", ascending=False).first()[0]
    rows = analytics.activity_from_trade_name(spark, root).collect()
    seen = {r[0] for r in train.select("activity_code").distinct().collect()}
    assert all(r["predicted_activity_code"] in seen for r in rows)
    accuracy = sum(r["predicted_activity_code"] == r["activity_code"] for r in rows) / len(rows)
    baseline = sum(r["activity_code"] == top for r in rows) / len(rows)
    assert accuracy >= 0.25 and accuracy >= 3 * baseline and not math.isnan(accuracy)
