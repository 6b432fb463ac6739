from __future__ import annotations

import pytest

from bizreg.operators.enrich import hot_keys, salted_join
from tests.conftest import spark_rows


@pytest.fixture(scope="module")
def skewed(spark):
    # Made-up rows: key 1 holds most fact rows (with copies), key 2 a few,
    # key 3 has no dim row, key NULL never matches; the dim has two versions
    # of key 1 and a key without facts.
    fact = spark.createDataFrame(
        [(1, i % 7) for i in range(60)] + [(2, 0), (2, 1), (3, 0), (None, 0), (None, 1)], "k long, v long"
    )
    dim = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (4, "d"), (None, "e")], "k long, name string")
    return fact, dim


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("threshold", [1, 5, 1000])
def test_salted_join_equals_plain_join(spark, skewed, how, threshold):
    fact, dim = skewed
    want = spark_rows(fact.join(dim, "k", how))
    got = spark_rows(salted_join(fact, dim, "k", how, hot_key_rows=threshold))
    assert got == want


def test_hot_keys_get_salts_in_proportion(spark, skewed):
    fact, _ = skewed
    salts = {r[0]: r[1] for r in hot_keys(fact, "k", hot_key_rows=2).collect()}
    assert salts == {1: 30, 2: 1}


def test_rows_without_a_key_are_spread(spark):
    """A dominant missing key must not become one partition of the join."""
    fact = spark.range(4000).selectExpr("if(id % 10 = 0, id, null) AS k", "id AS v")
    dim = spark.range(0, 4000, 20).selectExpr("id AS k", "-id AS w")
    seen = {}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = salted_join(fact, dim, "k", "left")
        for part, key in joined.selectExpr("spark_partition_id() AS p", "k").collect():
            if key is None:
                seen[part] = seen.get(part, 0) + 1
        assert spark_rows(joined) == spark_rows(fact.join(dim, "k", "left"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert sum(seen.values()) == 3600 and max(seen.values()) < 900
