"""Patterns of ownership against plain Python, on random holdings made up here."""

from __future__ import annotations

import random

import pytest

from bizreg.operators import holdings

PAIRS = "owner_id long, company_id long"


def random_pairs(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    pairs = [(rng.randrange(40), rng.randrange(40)) for _ in range((110, 55)[seed])]
    pairs += [(99, i) for i in range(0, 40, 2)] + [(i, 99) for i in range(1, 9)]  # a hub
    ring = list(range(200, 205))
    pairs += list(zip(ring, ring[1:] + ring[:1])) + [(300, 301), (301, 302), (5, 5), (None, 3), (3, None)]
    return pairs + pairs[:10]


@pytest.mark.parametrize("seed", [0, 1])
def test_patterns_equal_plain_python(spark, seed):
    rows = random_pairs(seed)
    table = spark.createDataFrame(rows, PAIRS)
    pairs = {(a, b) for a, b in rows if a is not None and b is not None and a != b}
    nodes = {n for p in pairs for n in p}

    triples = {(a, b, c) for a, b in pairs for b2, c in pairs if b2 == b and c != a and (a, c) in pairs}
    got = [tuple(r) for r in holdings.doubly_held(table).collect()]
    assert len(got) == len(set(got)) and set(got) == triples

    owners = {n: sum(c == n for _, c in pairs) for n in nodes}
    want = dict.fromkeys(nodes, 1.0)
    for _ in range(120):
        want = {n: 1 + sum(0.85 * want[c] / owners[c] for o, c in pairs if o == n) for n in nodes}
    found = {r[0]: r[1] for r in holdings.influence(table, settled=1e-4).collect()}
    assert found == pytest.approx(want, abs=1e-2)

    reach = {n: {c for o, c in pairs if o == n} for n in nodes}
    for via in nodes:
        for n in nodes:
            if via in reach[n]:
                reach[n] |= reach[via]
    circle = {n: {m for m in nodes if m in reach[n] and n in reach[m]} | {n} for n in nodes}
    assert {tuple(r) for r in holdings.circles(table).collect()} == {(n, min(c), len(c)) for n, c in circle.items() if len(c) > 1}


def test_no_holdings(spark):
    table = spark.createDataFrame([(1, 1), (None, 2)], PAIRS)
    assert [f(table).count() for f in (holdings.doubly_held, holdings.influence, holdings.circles)] == [0, 0, 0]
