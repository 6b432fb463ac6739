"""A text quality classifier learned from labelled documents.

A document is the average of learned vectors: one for every hashed word, word
pair and run of four bytes of its whole text (runs span blanks, so beginnings
and ends of words count).  A softmax layer over the average gives the classes.
Vectors and layer are trained together by stochastic gradient descent, on
shards of the examples side by side.

The layer is linear in the average, so for scoring each hashed feature needs
only one number, its vector's pull towards the better class.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizreg.llm.text import LOWER_BYTES, SPACE_WORDS, byte_blocks, hash_words, mix
from bizreg.llm.workers import leaving_no_memory, release_memory

#: Hash buckets of each of the three kinds of features.
BUCKETS = 1 << 16
KINDS = 3
#: Learned numbers that are averaged in one group.
PART = 1 << 12


@dataclass
class QualityModel:
    """Pull of every hashed feature towards the better class, and the base."""

    pulls: np.ndarray
    base: float


def _features(first: int, data: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each kind of feature of a block: buckets, and where each text's begin.

    The length of a text, in powers of two, counts as one more word, and a word
    said twice in a row is the same pair whatever the word.
    """
    words = hash_words(first, data, ends, SPACE_WORDS, lower=True)
    counts = words.counts
    sizes = np.uint64(BUCKETS)
    lengths = (mix(np.log2(counts + 1).astype(np.uint64)) % sizes).astype(np.int64)
    single = (words.codes % sizes).astype(np.int64)
    yield np.insert(single, words.starts[:-1], lengths), words.starts + np.arange(len(words.starts))
    at, starts = _runs_within(words.starts, 2)
    left, right = words.codes[at], words.codes[at + 1]
    pairs = (mix(left * np.uint64(3) + right) % sizes).astype(np.int64)
    pairs[left == right] = 0
    yield pairs, starts
    small = LOWER_BYTES[data].astype(np.uint32)
    at, starts = _runs_within(ends, 4)
    runs = (small[:-3] | small[1:-2] << 8 | small[2:-1] << 16 | small[3:] << 24)[at]
    yield (runs * np.uint32(2654435761) >> 16).astype(np.int64), starts


def _runs_within(starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of ``size`` items begin that end in the same text, and which
    of them is each text's first."""
    counts = np.diff(starts)
    last = np.repeat(starts[1:], counts) - size
    return np.flatnonzero(np.arange(len(last)) <= last), np.append(0, np.cumsum(np.maximum(counts - size + 1, 0)))


def _bag(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of one text and their weights, which sum to 1 per kind."""
    ((_, data, ends),) = byte_blocks(pa.array([text], pa.large_string()))
    found, weights = [], []
    for kind, (buckets, _) in enumerate(_features(0, data, ends)):
        distinct, counts = np.unique(buckets, return_counts=True)
        found.append(distinct + kind * BUCKETS)
        weights.append(counts / max(1, counts.sum()) / KINDS)
    return np.concatenate(found).astype(np.int32), np.concatenate(weights).astype(np.float32)


def train(
    documents: DataFrame, labels: DataFrame, label: str = "quality", shard_examples: int = 4000,
    dimensions: int = 8, passes: int = 8, rate: float = 10.0, seed: int = 7,
) -> QualityModel:
    """Learn from all documents that ``labels`` (doc_id and a 0/1 column) marks.

    They are dealt by their id into shards of about ``shard_examples``, each
    with its whole texts.  One task trains a model on each shard, and as scores
    are linear in what a model has learned, the models are averaged.  Rows
    without a label are not used.  With no labelled document every text scores
    0.5.  Texts are shuffled once: they meet their labels in their shard.
    """
    labelled = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max(label).cast("int").alias("label"))
    )
    shards = max(1, -(-labelled.count() // shard_examples))
    examples = _dealt(documents, labelled, shards)

    def fit(examples: pa.Table) -> pa.Table:
        shard = examples["shard"][0].as_py()
        bags = []
        for batch in examples.to_batches():
            columns = (batch.column(c).to_pylist() for c in ("doc_id", "label", "text"))
            bags.extend((doc_id, y, *_bag(text)) for doc_id, y, text in zip(*columns, strict=True))
        bags.sort(key=lambda bag: bag[0])
        model = _descend([bag[1:] for bag in bags], dimensions, passes, rate, np.random.default_rng(seed))
        learned = np.append(model.pulls.astype(np.float64), model.base)
        parts = [learned[at : at + PART].tobytes() for at in range(0, len(learned), PART)]
        out = pa.table({
            "part": pa.array(range(len(parts)), pa.int32()), "shard": pa.array([shard] * len(parts), pa.int64()),
            "examples": pa.array([len(bags)] * len(parts), pa.int64()), "learned": pa.array(parts, pa.binary())})
        del examples, bags
        release_memory()
        return out

    models = examples.groupBy("shard").applyInArrow(fit, "part int, shard long, examples long, learned binary")
    means = models.groupBy("part").applyInArrow(_mean, "part int, learned binary").collect()
    if not means:
        return QualityModel(np.zeros(KINDS * BUCKETS, dtype=np.float32), 0.0)
    learned = np.frombuffer(b"".join(r["learned"] for r in sorted(means, key=lambda r: r["part"])))
    return QualityModel(learned[:-1].astype(np.float32), float(learned[-1]))


def _dealt(documents: DataFrame, labelled: DataFrame, shards: int) -> DataFrame:
    """Labelled texts, each shard in a partition of its own, after one shuffle."""
    texts = documents.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.lit(None).cast("int").alias("label"), F.coalesce("text", F.lit("")).alias("text"))
    rows = texts.unionByName(labelled.withColumn("text", F.lit(None).cast("string")))
    dealt = rows.withColumn("shard", F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int")).repartitionById(shards, "shard")
    return dealt.withColumn("label", F.max("label").over(Window.partitionBy("shard", "doc_id"))).where("label is not null and text is not null")


def _mean(models: pa.Table) -> pa.Table:
    """One part of all models, averaged by their numbers of examples."""
    models = models.sort_by("shard")
    total = sum(n * np.frombuffer(part) for n, part in zip(models["examples"].to_pylist(), models["learned"].to_pylist(), strict=True))
    mean = total / sum(models["examples"].to_pylist())
    return pa.table({"part": models["part"][:1], "learned": pa.array([mean.tobytes()], pa.binary())})


def _descend(examples: list, dimensions: int, passes: int, rate: float, rng: np.random.Generator) -> QualityModel:
    vectors = rng.uniform(-1, 1, (KINDS * BUCKETS, dimensions)).astype(np.float32) / dimensions
    layer = np.zeros((2, dimensions), dtype=np.float32)
    bias = np.zeros(2, dtype=np.float32)
    steps = max(1, passes * len(examples))
    done = 0
    for _ in range(passes):
        for i in rng.permutation(len(examples)):
            label, features, weights = examples[i]
            slope = rate * (1 - done / steps)
            mean = weights @ vectors[features]
            out = layer @ mean + bias
            share = np.exp(out - out.max())
            share /= share.sum()
            share[label] -= 1
            back = share @ layer
            layer -= 0.05 * slope * np.outer(share, mean)
            bias -= 0.002 * slope * share
            vectors[features] -= slope * weights[:, None] * back
            done += 1
    return QualityModel(vectors @ (layer[1] - layer[0]) / KINDS, float(bias[1] - bias[0]))


def score(documents: DataFrame, model: QualityModel) -> DataFrame:
    """All columns of ``documents`` and ``quality_score``, from 0 to 1.

    Only ``text`` is looked at, as a whole; a null or empty text gets the
    score that the model has learned for texts without words.
    """
    fields = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in documents.schema if f.name != "quality_score")
    kept = [c for c in documents.columns if c != "quality_score"]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            scores = scores_of(table.column("text").combine_chunks(), model)
            yield from table.append_column("quality_score", pa.array(scores)).to_batches()

    return documents.select(*[F.col(f"`{c}`") for c in kept]).mapInArrow(leaving_no_memory(scored), f"{fields}, quality_score double")


def scores_of(texts: pa.Array, model: QualityModel) -> np.ndarray:
    """Chance of the better class for every text of an Arrow column."""
    out = np.full(len(texts), model.base)
    for first, data, ends in byte_blocks(texts):
        for kind, (buckets, starts) in enumerate(_features(first, data, ends)):
            pulls = np.concatenate([[0], np.cumsum(model.pulls[kind * BUCKETS :][:BUCKETS][buckets], dtype=np.float64)])
            counts = np.diff(starts)
            out[first : first + len(counts)] += np.diff(pulls[starts]) / np.maximum(counts, 1)
    return 1 / (1 + np.exp(-out))
