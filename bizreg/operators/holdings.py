"""Patterns in who owns whom: circles, influence and companies held twice.

All take holdings, a table of (owner_id, company_id) pairs.  Pairs of a company
with itself, pairs with a null and repeated pairs play no part.  The steps are
joins and aggregates over the pairs; joins on a company that may have very many
owners or holdings are salted.  What repeats is cut from its lineage by a
checkpoint in each round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizreg.operators.enrich import HOT_KEY_ROWS, salted_join
from bizreg.session import shared_dir

# Share of a company's influence that passes to its owners.
PASSED_ON = 0.85
# Influence is settled once no value changes by more.
SETTLED = 1e-9


def _distinct(holdings: DataFrame) -> DataFrame:
    shared_dir(holdings.sparkSession)
    return holdings.where("owner_id != company_id").select("owner_id", "company_id").distinct().checkpoint()


def _joined(rows: DataFrame, other: DataFrame, key: str, size: int) -> DataFrame:
    """Inner join of ``size`` rows; so few that no key can be hot need no salt."""
    return salted_join(rows, other, key, "inner") if size >= HOT_KEY_ROWS else rows.join(other, key)


def doubly_held(holdings: DataFrame) -> DataFrame:
    """(owner_id, via_id, company_id): the owner holds the company directly and
    through another one.

    Such three companies are a triangle, and each triangle is looked for from
    its company with the fewest links.  That one has few links even where
    another is linked with a great part of the registry, so hubs stay cheap.
    """
    pairs = _distinct(holdings)
    # One row for two linked companies, whoever owns the other.
    links = pairs.groupBy(F.least("owner_id", "company_id").alias("a"), F.greatest("owner_id", "company_id").alias("b")).agg(
        F.max(F.col("owner_id") < F.col("company_id")).alias("a_owns"), F.max(F.col("owner_id") > F.col("company_id")).alias("b_owns"))
    ends = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    degree = ends.groupBy("a").agg(F.count(F.lit(1)).alias("links"))
    size = pairs.count()
    ranked = _joined(links, degree.withColumnRenamed("links", "a_links"), "a", size)
    ranked = _joined(ranked, degree.select(F.col("a").alias("b"), F.col("links").alias("b_links")), "b", size)
    turned = F.struct("a_links", "a") > F.struct("b_links", "b")
    either = lambda one, other: F.when(turned, F.col(other)).otherwise(F.col(one))
    outward = ranked.select(
        either("a", "b").alias("least"), either("b", "a").alias("end"),
        either("a_owns", "b_owns").alias("owns"), either("b_owns", "a_owns").alias("owned")).checkpoint()
    first = outward.select("least", F.col("end").alias("a"), F.col("owns").alias("owns_a"), F.col("owned").alias("a_owns_it"))
    second = outward.select("least", F.col("end").alias("b"), F.col("owns").alias("owns_b"), F.col("owned").alias("b_owns_it"))
    triangles = first.join(second, "least").where("a < b").join(links, ["a", "b"])
    # Who owns whom among the three, and every order in which they fit.
    owns = {("least", "a"): "owns_a", ("a", "least"): "a_owns_it", ("least", "b"): "owns_b", ("b", "least"): "b_owns_it",
            ("a", "b"): "a_owns", ("b", "a"): "b_owns"}
    orders = [(x, y, z) for x in ("least", "a", "b") for y in ("least", "a", "b") for z in ("least", "a", "b") if len({x, y, z}) == 3]
    fits = F.array(*[
        F.when(F.col(owns[x, y]) & F.col(owns[y, z]) & F.col(owns[x, z]),
               F.struct(F.col(x).alias("owner_id"), F.col(y).alias("via_id"), F.col(z).alias("company_id")))
        for x, y, z in orders])
    return triangles.select(F.explode(F.filter(fits, lambda f: f.isNotNull())).alias("found")).select("found.*")


def influence(holdings: DataFrame, settled: float = SETTLED) -> DataFrame:
    """(company_id, influence) of every company in a holding.

    A company counts 1, plus 0.85 of the influence of each company it owns,
    shared equally among that one's owners.  Values are passed on along the
    holdings until none changes by more than ``settled``.  That takes as many
    rounds as the longest chain, or about 130 where companies own each other.
    """
    pairs = _distinct(holdings)
    owners = pairs.groupBy("company_id").agg((F.lit(PASSED_ON) / F.count(F.lit(1))).alias("share"))
    size = pairs.count()
    shares = _joined(pairs, owners, "company_id", size).select("owner_id", "company_id", "share").checkpoint()
    every = pairs.select(F.explode(F.array("owner_id", "company_id")).alias("company_id")).distinct().checkpoint()
    values = every.withColumns({"influence": F.lit(1.0), "change": F.lit(1.0)})
    while True:
        # Only what changed is passed on, so settled parts cost nothing.
        moved = values.where(F.col("change") > settled).select("company_id", "change")
        if moved.isEmpty():
            return values.select("company_id", "influence")
        added = _joined(shares, moved, "company_id", size).groupBy(F.col("owner_id").alias("company_id")).agg(
            F.sum(F.col("share") * F.col("change")).alias("added"))
        change = F.coalesce("added", F.lit(0.0))
        values = values.drop("change").join(added, "company_id", "left").select(
            "company_id", (F.col("influence") + change).alias("influence"), change.alias("change")).checkpoint()


def _within_circles(pairs: DataFrame) -> DataFrame:
    """Drop companies that no other owns or that own no other, until all have both."""
    size = pairs.count()
    while size:
        owned, owning = pairs.select(F.col("company_id").alias("owner_id")).distinct(), pairs.select(F.col("owner_id").alias("company_id")).distinct()
        pairs = _joined(_joined(pairs, owned, "owner_id", size), owning, "company_id", size).select("owner_id", "company_id").checkpoint()
        before, size = size, pairs.count()
        if size == before:
            break
    return pairs


def _reached(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """(node, label) with the smallest label from which each node is reached
    over ``pairs`` (source, target)."""
    fresh, size = labels, pairs.count()
    while not fresh.isEmpty():
        offered = _joined(pairs, fresh.withColumnRenamed("node", "source"), "source", size).groupBy(
            F.col("target").alias("node")).agg(F.min("label").alias("offered"))
        joined = labels.join(offered, "node", "full").select(
            "node", F.least("label", "offered").alias("label"),
            F.coalesce(F.col("offered") < F.col("label"), F.col("label").isNull()).alias("fresh")).checkpoint()
        labels, fresh = joined.select("node", "label"), joined.where("fresh").select("node", "label")
    return labels


def circles(holdings: DataFrame) -> DataFrame:
    """(company_id, circle_id, circle_size) of companies that own each other,
    directly or through others.

    Each round hands every company the smallest id among those that own it.
    Companies with one such id that also own its bearer are its circle, and are
    taken out; holdings between different ids lie in no circle.
    """
    pairs, found = _within_circles(_distinct(holdings)), None
    while not pairs.isEmpty():
        down = pairs.select(F.col("owner_id").alias("source"), F.col("company_id").alias("target"))
        nodes = pairs.select(F.col("owner_id").alias("node")).distinct()
        top = _reached(down, nodes.withColumn("label", F.col("node")))
        known = lambda c, name: top.select(F.col("node").alias(c), F.col("label").alias(name))
        size = pairs.count()
        inside = _joined(_joined(pairs, known("owner_id", "top"), "owner_id", size), known("company_id", "other"), "company_id", size)
        inside = inside.where("top = other").select("owner_id", "company_id").checkpoint()
        up = inside.select(F.col("company_id").alias("source"), F.col("owner_id").alias("target"))
        circle = _reached(up, top.where("node = label"))
        found = circle if found is None else found.unionByName(circle)
        left = lambda c: circle.select(F.col("node").alias(c))
        pairs = _within_circles(inside.join(left("owner_id"), "owner_id", "left_anti").join(left("company_id"), "company_id", "left_anti").checkpoint())
    if found is None:
        return holdings.sparkSession.createDataFrame([], "company_id long, circle_id long, circle_size long")
    sizes = found.groupBy("label").agg(F.count(F.lit(1)).alias("circle_size")).where("circle_size > 1")
    return salted_join(found, sizes, "label", "inner").select(F.col("node").alias("company_id"), F.col("label").alias("circle_id"), "circle_size")
