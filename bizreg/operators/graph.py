"""Ownership graph of the registry: companies linked by partner companies.

A partner company's 14-digit tax id divided by 1,000,000 is its 8-digit base
id, so every partner row with a tax id is an edge ``owner -> company``.

Both algorithms are iterative DataFrame jobs.  Each round is a few joins and
aggregates over edge and label tables; the state of a round is cut from its
lineage with a reliable ``checkpoint()`` in the session's checkpoint folder,
so a lost executor recomputes at most one round, and plans stay small.  The
only values the driver sees per round are a row count used to stop.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizreg.operators.enrich import HOT_KEY_ROWS, hot_keys, salted_join
from bizreg.session import scratch_dir, shared_dir

# Nodes that one task keeps in memory while it merges its edges.
MERGED_NODES = 1_000_000


def ownership_edges(partners: DataFrame) -> DataFrame:
    """Distinct (owner_id, company_id) edges from partner rows with a tax id."""
    return (
        partners.where(F.col("company_id").isNotNull() & F.col("partner_tax_id").isNotNull())
        .select(
            F.expr("partner_tax_id div 1000000").alias("owner_id"),
            F.col("company_id").cast(T.LongType()).alias("company_id"),
        )
        .distinct()
    )


def _checkpointed(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def connected_components(
    edges: DataFrame, src: str = "owner_id", dst: str = "company_id", hot_key_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Connected components of an undirected graph given as an edge list.

    Returns (node, group_id, group_size) with group_id the smallest node id of
    the component.  Self-edges only add their node.  Each round rewires the
    edges twice: every node hands its larger neighbours, then its smaller
    ones, to the smallest node it knows.  Both steps keep the components and
    never add edges, and the rounds end when every node hangs directly below
    the smallest one of its component, which takes a number of rounds that
    grows with the logarithm of the longest chain.  Nodes with very many
    edges are salted in the joins.  Once the edges left fit one task, it merges
    them without further rounds.
    """
    labels = component_labels(edges, src, dst, hot_key_rows)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return salted_join(labels, sizes, "label", "inner", hot_key_rows).select(
        "node", F.col("label").alias("group_id"), "group_size"
    )


def component_labels(edges: DataFrame, src: str, dst: str, hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """(node, label) for every node of an edge list; see ``connected_components``."""
    ends = edges.select(
        F.greatest(src, dst).cast(T.LongType()).alias("high"), F.least(src, dst).cast(T.LongType()).alias("low")
    )
    # Edges met in one task are merged there first, which leaves at most one
    # edge per node and task (self-edges keep lone nodes and the roots).
    current = _checkpointed(ends.mapInArrow(_merge_within_task, "high long, low long").distinct())
    nodes = current.select(F.col("high").alias("node")).distinct()
    current = current.where(F.col("high") != F.col("low"))
    before = None
    while (state := _edge_digest(current)) != before:
        before = state
        if 2 * state[0] <= MERGED_NODES:
            # One task can hold all that is left, and merges it for good.
            merged = current.coalesce(1).mapInArrow(_merge_within_task, "high long, low long")
            current = _checkpointed(merged.where(F.col("high") != F.col("low")))
            break
        # With fewer edges than a hot key has, no key can be hot.
        join = partial(salted_join, hot_key_rows=hot_key_rows) if state[0] >= hot_key_rows else DataFrame.join
        current = _checkpointed(_to_smallest_below(_to_smallest_above(current, join), join))
    return nodes.join(
        current.select(F.col("high").alias("node"), F.col("low").alias("label")), "node", "left"
    ).select("node", F.coalesce("label", "node").alias("label"))


def _merge_within_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Union-find over bounded runs of edges: every node with its smallest known peer."""
    parent: dict[int, int] = {}

    def root(node: int) -> int:
        above = parent.setdefault(node, node)
        while above != node:
            parent[node] = node = parent[above]
            above = parent[node]
        return node

    def merged() -> pa.RecordBatch:
        nodes = list(parent)
        out = pa.RecordBatch.from_arrays(
            [pa.array(nodes, pa.int64()), pa.array(map(root, nodes), pa.int64())], ["high", "low"]
        )
        parent.clear()
        return out

    for batch in batches:
        for high, low in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            a, b = root(high), root(low)
            if a != b:
                parent[max(a, b)] = min(a, b)
        if len(parent) >= MERGED_NODES:
            yield merged()
    if parent:
        yield merged()


def _edge_digest(edges: DataFrame) -> tuple:
    """Number of edges and an order-free checksum, to tell when nothing moved."""
    checksum = F.sum(F.xxhash64("high", "low").cast(T.DecimalType(38, 0)))
    return tuple(edges.agg(F.count(F.lit(1)), checksum).first())


def _to_smallest_above(edges: DataFrame, join: Callable[..., DataFrame]) -> DataFrame:
    """Link the larger neighbours of every node to its smallest neighbour or itself."""
    known = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
        edges.select(F.col("low").alias("node"), F.col("high").alias("other"))
    )
    smallest = known.groupBy("node").agg(F.least("node", F.min("other")).alias("smallest"))
    larger = known.where(F.col("other") > F.col("node"))
    return (
        join(larger, smallest, "node", "inner")
        .select(F.col("other").alias("high"), F.col("smallest").alias("low"))
        .distinct()
    )


def _to_smallest_below(edges: DataFrame, join: Callable[..., DataFrame]) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    moved = join(edges, smallest, "high", "inner").where(F.col("low") != F.col("smallest"))
    return (
        moved.select(F.col("low").alias("high"), F.col("smallest").alias("low"))
        .unionByName(smallest.select("high", F.col("smallest").alias("low")))
        .distinct()
    )


def ownership_closure(edges: DataFrame, hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Every (company_id, owner_id) pair where the owner reaches the company
    through one or more ownership edges, with the shortest chain length.

    Breadth-first from all companies at once: round d extends the pairs first
    found at depth d - 1 by one edge upwards and keeps only pairs not seen
    before, so each pair is produced at its shortest depth and cycles end.
    """
    spark = edges.sparkSession
    pair = ["company_id", "owner_id"]
    folder = scratch_dir(spark, "ownership-chains")
    schema = "company_id long, owner_id long, depth int"
    # owner -> its own owners, keyed by the owned company for the next hop.
    upward = edges.select(F.col("company_id").alias("via"), F.col("owner_id").alias("next_owner"))
    depth = 1
    step = edges.where(F.col("owner_id") != F.col("company_id")).select(*pair)
    while True:
        # Each depth is written once to its own folder; the pairs found so
        # far are those folders read together.
        path = f"{folder}/step-{depth}"
        step.select(*pair, F.lit(depth).alias("depth")).write.parquet(path)
        new = spark.read.schema(schema).parquet(path)
        if new.isEmpty():
            break
        found = spark.read.schema(schema).parquet(*[f"{folder}/step-{d}" for d in range(1, depth + 1)])
        hop = salted_join(
            new.select("company_id", F.col("owner_id").alias("via")), upward, "via", "inner", hot_key_rows
        )
        step = (
            hop.select("company_id", F.col("next_owner").alias("owner_id"))
            .where(F.col("owner_id") != F.col("company_id"))
            .distinct()
            .join(found.select(*pair), pair, "left_anti")
        )
        depth += 1
    return spark.read.schema(schema).parquet(*[f"{folder}/step-{d}" for d in range(1, depth + 1)])
