"""Passages that repeat an earlier document, removed from the later ones.

Documents are factored relative to all earlier ones: a factor is a stretch of
words that also stands in a document with a smaller id, and factors of at
least ``WINDOW`` words are duplicates.  Such a factor is made of windows of that
many words, and every window is filed under its anchor, the smallest code among
the short word runs within it.  Equal windows have equal anchors, so the
reference is indexed in blocks of anchors, each document is factored against
the blocks that its own anchors name, and a window across the boundary of two
factors is looked up like any other.  A short phrase that very many documents
hold is the anchor of as many different windows, so windows of common anchors are
filed under their own code: equal ones still meet, and the others spread out.

1. Anchors that only one document has are set aside (most of them).
2. Windows of the other anchors are compared within each task, then the first
   of each kind with those of other tasks, block by block.
3. The found stretches are cut out of the whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizreg.llm.text import Words, minimum_of_runs, runs_of_words, word_blocks
from bizreg.operators.enrich import HOT_KEY_ROWS, salted_join

WINDOW = 50
ANCHOR_WORDS = 8
#: Windows compared at once: within a task, and in one block of the reference.
TASK_WINDOWS = 1 << 21
BLOCK_WINDOWS = 1 << 20

_PART = "block int, doc_id long, start long, stop long, codes binary"
_PART_FIELDS = pa.schema([("block", pa.int32()), ("doc_id", pa.int64()), ("start", pa.int64()), ("stop", pa.int64()), ("codes", pa.binary())])
#: Blocks of anchors; several make one group when there is little to compare.
BLOCKS = 1 << 16
#: Places of an anchor from which on its windows are filed one by one.  With up
#: to 43 windows each, fewer fill a small part of a block.
COMMON_ANCHOR = 1 << 12


def _windows(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code, first word and anchor of every window of a block of texts."""
    codes, at = runs_of_words(words, window)
    if not len(at):
        return codes, at, codes
    span = min(ANCHOR_WORDS, window)
    return codes, at, minimum_of_runs(words, span, window - span + 1)[at]


def _anchors(window: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch.column(0).to_numpy(zero_copy_only=False)
            for words in word_blocks(batch.column(1)):
                _, at, anchors = _windows(words, window)
                if not len(at):
                    continue
                text = np.searchsorted(words.starts, at, side="right") - 1
                new = np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids[words.first + text[new]]), pa.array(anchors[new].view(np.int64))], ["doc_id", "anchor"])

    return find


def _stretches(doc_ids: np.ndarray, starts: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Where a new stretch begins: another document, group, or a gap."""
    return np.flatnonzero(np.concatenate(
        [[True], (doc_ids[1:] != doc_ids[:-1]) | (starts[1:] != starts[:-1] + 1) | (groups[1:] != groups[:-1])]))


def _repeats(codes: np.ndarray, doc_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Masks of windows that repeat a smaller document's, and of those that
    are the only or first of their kind."""
    order = np.lexsort((doc_ids, codes))
    ordered, docs = codes[order], doc_ids[order]
    new = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    smallest = docs[new][np.cumsum(new) - 1]
    repeats, first = np.zeros(len(codes), dtype=bool), np.zeros(len(codes), dtype=bool)
    repeats[order] = docs > smallest
    first[order] = docs == smallest
    return repeats, first


def _parts(doc_ids: np.ndarray, starts: np.ndarray, blocks: np.ndarray, codes: np.ndarray | None, window: int) -> pa.RecordBatch:
    """Stretches of windows as rows; with codes if they are still to compare."""
    begins = _stretches(doc_ids, starts, blocks)
    ends = np.append(begins[1:], len(starts))
    packed = None if codes is None else [codes[a:b].tobytes() for a, b in zip(begins.tolist(), ends.tolist(), strict=True)]
    columns = [blocks[begins].astype(np.int32), doc_ids[begins], starts[begins], starts[ends - 1] + window]
    return pa.RecordBatch.from_arrays(
        [*map(pa.array, columns), pa.array(packed, pa.binary()) if packed else pa.nulls(len(begins), pa.binary())], schema=_PART_FIELDS)


def _among(anchors: np.ndarray, lists: pa.ListArray) -> np.ndarray:
    """Which anchors any of the lists holds."""
    return np.isin(anchors, lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64))


def _compare_in_task(window: int):
    """Windows of shared anchors: stretches already known to repeat, and the
    first of each kind to be compared with other tasks'."""

    def compare(held: list[tuple]) -> Iterator[pa.RecordBatch]:
        doc_ids, starts, blocks, codes = (np.concatenate(c) for c in zip(*held, strict=True))
        repeats, first = _repeats(codes, doc_ids)
        if repeats.any():
            yield _parts(doc_ids[repeats], starts[repeats], np.full(repeats.sum(), -1), None, window)
        yield _parts(doc_ids[first], starts[first], blocks[first], codes[first], window)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            doc_ids = batch.column(0).to_numpy(zero_copy_only=False)
            for words in word_blocks(batch.column(1)):
                codes, at, anchors = _windows(words, window)
                if not len(at):
                    continue
                text = np.searchsorted(words.starts, at, side="right") - 1
                shared, common = (batch.column(c).slice(words.first, len(words.counts)) for c in (2, 3))
                kept = _among(anchors, shared)
                text, at, anchors, codes = text[kept], at[kept], anchors[kept], codes[kept]
                filed = np.where(_among(anchors, common), codes, anchors) % np.uint64(BLOCKS)
                held.append((doc_ids[words.first + text], at - words.starts[text], filed.astype(np.int64), codes))
                size += len(at)
                if size >= TASK_WINDOWS:
                    yield from compare(held)
                    held, size = [], 0
        if size:
            yield from compare(held)

    return run


def _compare_in_block(window: int):
    def compare(group: pa.Table) -> pa.Table:
        packed = group["codes"].to_pylist()
        lengths = np.array([len(c) // 8 for c in packed])
        codes = np.frombuffer(b"".join(packed), dtype=np.uint64)
        doc_ids = np.repeat(group["doc_id"].to_numpy(), lengths)
        within = np.arange(len(codes)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        starts = np.repeat(group["start"].to_numpy(), lengths) + within
        repeats, _ = _repeats(codes, doc_ids)
        if not repeats.any():
            return _PART_FIELDS.empty_table()
        return pa.Table.from_batches([_parts(doc_ids[repeats], starts[repeats], np.full(repeats.sum(), -1), None, window)])

    return compare


def _filed_windows(texts: DataFrame, window: int) -> DataFrame:
    """Stretches of windows whose anchors several documents have: known to
    repeat, or with codes and the block in which to compare them."""
    anchors = texts.mapInArrow(_anchors(window), "doc_id long, anchor long").checkpoint()
    shared = anchors.groupBy("anchor").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count(F.lit(1)).alias("n")
    ).where("first < last").checkpoint()
    hot = shared.where(F.col("n") >= HOT_KEY_ROWS).orderBy(F.desc("n")).limit(10_000).select(
        "anchor", F.ceil(F.col("n") / HOT_KEY_ROWS).cast("long").alias("_salts"))
    named = shared.select("anchor", (F.col("n") >= COMMON_ANCHOR).alias("common"))
    wanted = salted_join(anchors, named, "anchor", "inner", hot=hot).groupBy("doc_id").agg(
        F.collect_set("anchor").alias("anchors"), F.collect_set(F.when(F.col("common"), F.col("anchor"))).alias("common"))
    return texts.join(wanted, "doc_id").select("doc_id", "text", "anchors", "common").mapInArrow(_compare_in_task(window), _PART)


def find_repeats(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, start, stop): word ranges, possibly overlapping, that repeat a
    document with a smaller id for at least ``window`` words.

    Words are runs of anything but ASCII white space in the whole text.  Rows
    with equal ``doc_id`` don't repeat each other; null texts have no words.
    """
    texts = documents.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), "text")
    parts = _filed_windows(texts, window).checkpoint()
    asked = parts.where("codes is not null")
    windows = asked.agg(F.sum(F.length("codes")) / 8).first()[0] or 0
    groups = min(BLOCKS, max(64, int(windows // BLOCK_WINDOWS)))
    answered = asked.groupBy(F.pmod("block", F.lit(groups))).applyInArrow(_compare_in_block(window), _PART)
    return parts.where("codes is null").unionByName(answered).select("doc_id", "start", "stop")


def remove_repeats(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, text, n_words, n_removed) for every row of ``documents``: what
    is left of each text, its words joined by single blanks."""
    spans = find_repeats(documents, window).groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    rows = documents.select(F.col("doc_id").cast("long"), "text").join(spans, "doc_id", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, totals, removed = [], [], []
            for text, found in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                words = (text or "").encode().split()
                totals.append(len(words))
                if found:
                    keep = np.ones(len(words), dtype=bool)
                    for span in found:
                        keep[span["start"] : span["stop"]] = False
                    words = [words[i] for i in np.flatnonzero(keep)]
                removed.append(totals[-1] - len(words))
                left.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(left, pa.string()), pa.array(totals, pa.int64()), pa.array(removed, pa.int64())],
                ["doc_id", "text", "n_words", "n_removed"])

    return rows.select("doc_id", "text", "spans").mapInArrow(cut, "doc_id long, text string, n_words long, n_removed long")
