"""Whitening against a dense solver, and the algebra of fingerprints.

All vectors and texts are made up for the tests.
"""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from bizreg.llm import fingerprints, whitening

VECTORS = "vec_id long, embedding array<float>, n string"


def test_leading_components_equal_a_dense_solver():
    rng = np.random.default_rng(2)
    for width, rank in ((1, 1), (3, 3), (12, 5), (64, 64)):
        points = rng.standard_normal((200, rank)) @ rng.standard_normal((rank, width)) * 50
        matrix = np.cov(points.T, bias=True).reshape(width, width)
        values, vectors = whitening.leading_components(matrix)
        want = np.linalg.eigvalsh(matrix)[::-1][: min(8, rank)]
        assert np.allclose(values, want, rtol=1e-10)
        assert np.allclose(matrix @ vectors, vectors * values, atol=1e-8 * want[0])
        assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-10)


def test_one_great_variance_above_many_close_ones():
    rng = np.random.default_rng(5)
    turn = np.linalg.qr(rng.standard_normal((64, 64)))[0]
    spread = np.sort(np.append(15_000 + 1_000 * rng.random(63), 230_000))[::-1]
    matrix = turn * spread @ turn.T
    values, vectors = whitening.leading_components((matrix + matrix.T) / 2)
    assert np.allclose(values, spread[:8], rtol=1e-12)
    assert np.allclose(np.abs(vectors.T @ turn[:, :8]), np.eye(8), atol=1e-8)


def test_equal_and_missing_variances():
    values, vectors = whitening.leading_components(np.eye(20) * 3)
    assert np.allclose(values, 3) and vectors.shape == (20, 8)
    assert len(whitening.leading_components(np.zeros((4, 4)))[0]) == 0
    assert whitening.eigenvalues_above(np.diag([1.0, 2.0, 3.0]), 1.5) == 2


def test_whitened_vectors(spark):
    rng = np.random.default_rng(3)
    points = (rng.standard_normal((300, 10)) @ rng.standard_normal((10, 10))).astype(np.float32)
    rows = [(i, [float(x) for x in p], "clash") for i, p in enumerate(points)]
    rows += [(None, rows[0][1], "x"), (0, rows[1][1], "x")]
    odd = [(900, None, "x"), (901, [], "x"), (902, [1.0, None] * 5, "x"), (903, [float("nan")] * 10, "x"),
           (904, [float("inf")] * 10, "x"), (905, [1.0], "x"), (906, [1e30] * 10, "x")]
    got = whitening.whiten(spark.createDataFrame(rows + odd, VECTORS).repartition(4)).toPandas()
    fixed = np.floor(np.array([r[1] for r in rows]) * 1024).astype(int)
    n, sums = len(fixed), fixed.sum(axis=0)
    assert len(got) == 8 * n and set(got["n"]) == {n} and got["identity_error"].max() < 1e-9
    assert sorted(got[got.component == 1].deviation) == sorted(((fixed * n - sums) ** 2).sum(axis=1))
    values, vectors = np.linalg.eigh(np.cov(fixed.T, bias=True))
    want = (fixed - sums / n) @ vectors[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    for component in range(8):
        mine = got[got.component == component + 1].sort_values("whitened").whitened.to_numpy()
        theirs = np.sort(want[:, component])
        assert np.allclose(mine, theirs, atol=1e-8) or np.allclose(mine, -theirs[::-1], atol=1e-8)


def test_vectors_without_variance_have_no_components(spark):
    assert whitening.whiten(spark.createDataFrame([], VECTORS)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0], "x")] * 3, VECTORS)).count() == 0


def test_great_deviations_are_exact_or_null():
    entries = np.array([[1 << 39, 0], [0, 1]])
    assert whitening._deviations(entries, 2, [1 << 39, 1]) == [None, None]
    assert whitening._deviations(entries >> 10, 2, [1 << 29, 0]) == [1 << 58, 1 << 58]


def test_fingerprints_add_up(spark):
    rng = random.Random(6)
    line = lambda: " ".join(rng.choice(["ba", "ke", "li", "mo"]) + str(rng.randrange(90)) for _ in range(rng.randrange(1, 40)))
    left, right = [line() for _ in range(9)], [line() for _ in range(7)] + ["", ""]
    mixed = left + right
    rng.shuffle(mixed)
    table = spark.createDataFrame([("\n".join(left), "\n".join(right), "\n".join(mixed))], "a string, b string, both string")
    a, b, both = map(fingerprints.fingerprint, ("a", "b", "both"))
    row = table.select(
        (fingerprints.combined(a, b) == both).alias("added"), (fingerprints.without(both, b) == a).alias("taken"),
        (a == b).alias("equal"), fingerprints.likeness(a, both).alias("part"), fingerprints.likeness(a, b).alias("other"),
        fingerprints.as_text(both).alias("text")).first()
    assert row["added"] and row["taken"] and not row["equal"]
    assert 0.4 < row["part"] < 1 and row["other"] < 0.4
    assert len(row["text"]) == 15 * (fingerprints.IDENTITY + 1 + fingerprints.COUNTS)


def test_fingerprints_of_odd_texts(spark):
    texts = [None, "", " ", "\n", "a", "a\na", "a a", "ß 你好", "word " * 200_000]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    vector = fingerprints.fingerprint("t")
    rows = table.withColumn("v", vector).select(
        "i", fingerprints.as_text(F.col("v")).alias("f"), fingerprints.likeness(F.col("v"), F.col("v")).alias("self"),
        fingerprints.likeness(F.col("v"), fingerprints.fingerprint(F.lit(""))).alias("empty")).orderBy("i").collect()
    assert rows[0]["f"] == rows[1]["f"]
    assert len({r["f"] for r in rows}) == len(texts) - 1
    assert all(r["self"] == 1 for r in rows) and [r["empty"] for r in rows[:2]] == [1, 1] and rows[8]["empty"] == 0
