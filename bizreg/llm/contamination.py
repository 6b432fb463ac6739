"""Benchmark passages in training documents, found with an FM-index per shard.

Each task indexes the documents it reads, shard by shard: a suffix array gives
the Burrows-Wheeler transform, whose ranks a wavelet matrix answers.  All test
phrases are then searched at once, last word first, and their occurrences are
located by walking to the nearest sampled suffix position.

Only stretches that can hold a phrase are indexed: consecutive words that all
occur in the benchmark, as many as the shortest phrase has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizreg.llm.text import ALNUM_WORDS, word_blocks
from bizreg.session import shared_dir

PHRASE_WORDS = 13
SAMPLED_EVERY = 16
#: Words of one index; a longer document makes a longer index.
SHARD_WORDS = 1 << 21
#: Characters of benchmark text searched in one pass over the documents.
BLOCK_CHARS = 32 << 20
#: Stands for the id of items that have none.
NO_ITEM = -(1 << 63)

_RESULT = "doc_id long, n_words long, spans array<struct<start: long, stop: long>>, items array<long>"
_FIELDS = pa.schema([
    ("doc_id", pa.int64()), ("n_words", pa.int64()),
    ("spans", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))), ("items", pa.list_(pa.int64())),
])


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order, by doubling the compared length."""
    size, step = len(text), 1
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    while True:
        key = rank * (size + 1)
        key[:-step] += rank[step:] + 1
        order = np.argsort(key, kind="stable")
        key = key[order]
        rank[order] = np.concatenate([[0], np.cumsum(key[1:] != key[:-1])])
        if rank[order[-1]] == size - 1:
            return order
        step *= 2


class WaveletMatrix:
    """Counts a symbol in any prefix of a sequence of small integers."""

    def __init__(self, sequence: np.ndarray) -> None:
        self._levels = []
        for shift in reversed(range(max(1, int(sequence.max(initial=0)).bit_length()))):
            bits = (sequence >> shift & 1).astype(bool)
            ones = np.concatenate([[0], np.cumsum(bits)])
            self._levels.append((shift, ones, len(bits) - int(ones[-1])))
            sequence = np.concatenate([sequence[~bits], sequence[bits]])

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each end."""
        begins = np.zeros_like(ends)
        for shift, ones, zeros in self._levels:
            high = (symbols >> shift & 1).astype(bool)
            begins = np.where(high, zeros + ones[begins], begins - ones[begins])
            ends = np.where(high, zeros + ones[ends], ends - ones[ends])
        return ends - begins


class FmIndex:
    """Backward search over a sequence of symbols from 1 upwards."""

    def __init__(self, text: np.ndarray) -> None:
        text = np.append(text, 0)  # smaller than all, and only here
        order = suffix_array(text)
        self._last = text[order - 1]
        self._ranks = WaveletMatrix(self._last)
        self._before = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self._sampled = order % SAMPLED_EVERY == 0
        self._samples = order[self._sampled]
        self._sample_at = np.cumsum(self._sampled) - 1

    def _back(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return self._before[symbols] + self._ranks.rank(symbols, rows)

    def locate(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every occurrence of each row of ``phrases``: row number and position."""
        low = np.zeros(len(phrases), dtype=np.int64)
        high = np.full(len(phrases), len(self._last), dtype=np.int64)
        alive = np.flatnonzero((phrases < len(self._before) - 1).all(axis=1))
        for column in reversed(range(phrases.shape[1])):
            symbols = phrases[alive, column]
            low[alive], high[alive] = self._back(symbols, low[alive]), self._back(symbols, high[alive])
            alive = alive[low[alive] < high[alive]]
        counts = high[alive] - low[alive]
        found = np.repeat(alive, counts)
        rows = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(low[alive], counts)
        places = np.zeros(len(rows), dtype=np.int64)
        walking = np.arange(len(rows))
        steps = 0
        while len(walking):
            at = rows[walking]
            done = self._sampled[at]
            places[walking[done]] = self._samples[self._sample_at[at[done]]] + steps
            walking = walking[~done]
            rows[walking] = self._back(self._last[rows[walking]], rows[walking])
            steps += 1
        return found, places


class Phrases:
    """Test phrases of one block of benchmark items as symbols from 2 upwards."""

    def __init__(self, items: list[tuple[int, str | None]], size: int) -> None:
        codes, ids = [], [i for i, _ in items]
        for words in word_blocks(pa.array([t for _, t in items], pa.large_string()), ALNUM_WORDS, lower=True):
            codes += np.split(words.codes, words.starts[1:-1])
        self.vocabulary = np.unique(np.concatenate([*codes, np.zeros(0, np.uint64)]))
        by_size: dict[int, list] = {}
        for item, words in zip(ids, codes, strict=True):
            if len(words):
                width = min(size, len(words))
                runs = np.lib.stride_tricks.sliding_window_view(self.symbols(words), width)
                by_size.setdefault(width, []).append((np.full(len(runs), item, dtype=np.int64), runs))
        self.by_size = {n: (np.concatenate([a for a, _ in x]), np.concatenate([b for _, b in x])) for n, x in by_size.items()}
        self.shortest = min(self.by_size, default=0)

    def symbols(self, codes: np.ndarray) -> np.ndarray:
        """2 and more for words of the benchmark, 1 for all others."""
        at = np.minimum(np.searchsorted(self.vocabulary, codes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == codes, at + 2, 1)

    def find(self, codes: np.ndarray, text_of: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(item, first word, word after the last) of every phrase in a shard.

        ``text_of`` tells which text each word belongs to.
        """
        nothing = np.zeros(0, dtype=np.int64)
        if not len(codes) or not self.by_size:
            return nothing, nothing, nothing
        symbols = self.symbols(codes)
        known = symbols > 1
        begins = known & np.concatenate([[True], ~known[:-1] | (text_of[1:] != text_of[:-1])])
        starts = np.flatnonzero(begins)
        run = np.cumsum(begins) - 1
        lengths = np.bincount(run[known], minlength=len(starts)) if len(starts) else starts
        kept = np.flatnonzero(known & (lengths[run] >= self.shortest)) if len(starts) else starts
        if not len(kept):
            return nothing, nothing, nothing
        # A separator stands before every stretch.
        stretch = np.concatenate([[True], run[kept][1:] != run[kept][:-1]])
        at = np.arange(len(kept)) + np.cumsum(stretch)
        text = np.ones(at[-1] + 1, dtype=np.int64)
        text[at] = symbols[kept]
        word_of = np.zeros(len(text), dtype=np.int64)
        word_of[at] = kept
        index = FmIndex(text)
        items, places, sizes = [], [], []
        for size, (ids, phrases) in self.by_size.items():
            found, where = index.locate(phrases)
            items.append(ids[found])
            places.append(word_of[where])
            sizes.append(np.full(len(found), size))
        first = np.concatenate(places)
        return np.concatenate(items), first, first + np.concatenate(sizes)


def merge_spans(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Union of spans, in order; touching spans become one."""
    if not len(starts):
        return starts, stops
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(stops[order])
    first = np.concatenate([[True], starts[1:] > reach[:-1]])
    return starts[first], reach[np.append(np.flatnonzero(first)[1:] - 1, len(reach) - 1)]


def find_contamination(documents: DataFrame, benchmark: DataFrame, phrase_words: int = PHRASE_WORDS) -> DataFrame:
    """Benchmark phrases in every whole text of ``documents``.

    A phrase is ``phrase_words`` consecutive words of an item, or all words of
    a shorter one.  Returns (doc_id, n_words, spans, items) per document row:
    merged word ranges to remove, and the distinct items found.  Words are
    lower-cased runs of ASCII letters, digits and non-ASCII characters.  Null
    or empty texts have no words; items without words match nothing; repeated
    items or documents are treated alike; items without an id count as one,
    whose id is null in ``items``; other columns are ignored.

    The benchmark is searched in blocks of bounded size, one pass over the
    documents for each.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text")
    chars, nameless = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0)), F.count_if(F.col("item_id").isNull())).first()
    if nameless:
        found = find_contamination(documents, items.fillna(NO_ITEM, ["item_id"]), phrase_words)
        return found.withColumn("items", F.transform("items", lambda i: F.nullif(i, F.lit(NO_ITEM))))
    blocks = -(-chars // BLOCK_CHARS) or 1
    rows = documents.select(F.col("doc_id").cast("long"), "text")
    if blocks > 1:
        # What the passes find is put together by row, not by an id that rows may share or lack.
        shared_dir(rows.sparkSession)
        numbered = rows.withColumn("row", F.monotonically_increasing_id()).checkpoint()
        rows = numbered.select("row", "text")
    found = []
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        phrases = Phrases([tuple(r) for r in part.collect()], phrase_words)
        found.append(rows.mapInArrow(_finder(phrases), _RESULT))
    if blocks == 1:
        return found[0]
    merged = found[0]
    for other in found[1:]:
        merged = merged.unionByName(other)
    whole = merged.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"), F.flatten(F.collect_list("spans")).alias("spans"),
        F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"),
    ).mapInArrow(_remerge, _RESULT)
    return whole.withColumnRenamed("doc_id", "row").join(numbered.select("row", "doc_id"), "row").select("doc_id", "n_words", "spans", "items")


def _remerge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.to_pylist()
        for row in rows:
            spans = np.array([(s["start"], s["stop"]) for s in row["spans"]], dtype=np.int64).reshape(-1, 2)
            row["spans"] = _span_list(*merge_spans(spans[:, 0], spans[:, 1]))
        yield pa.RecordBatch.from_pylist(rows, schema=_FIELDS)


def _span_list(starts: np.ndarray, stops: np.ndarray) -> list[dict[str, int]]:
    return [{"start": a, "stop": b} for a, b in zip(starts.tolist(), stops.tolist(), strict=True)]


def _finder(phrases: Phrases):
    def shard(ids: list, codes: list[np.ndarray], counts: list[np.ndarray]) -> pa.RecordBatch:
        sizes = np.concatenate(counts)
        text_of = np.repeat(np.arange(len(sizes)), sizes)
        begins = np.cumsum(sizes) - sizes
        items, first, after = phrases.find(np.concatenate(codes), text_of)
        texts = text_of[first]
        starts, stops = merge_spans(first + texts, after + texts)  # apart by one between texts
        spans_of = np.searchsorted(begins + np.arange(len(begins)), starts, side="right") - 1
        spans: list[list] = [[] for _ in ids]
        for text, a, b in zip(spans_of.tolist(), starts.tolist(), stops.tolist(), strict=True):
            shift = int(begins[text]) + text
            spans[text].append({"start": a - shift, "stop": b - shift})
        held: list[list] = [[] for _ in ids]
        for text, item in np.unique(np.stack([texts, items], axis=1), axis=0).tolist():
            held[text].append(item)
        columns = [ids, sizes.tolist(), spans, held]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _FIELDS, strict=True)], schema=_FIELDS)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, codes, counts, held = [], [], [], 0
        for batch in batches:
            doc_ids = batch.column(0).to_pylist()
            for words in word_blocks(batch.column(1), ALNUM_WORDS, lower=True):
                ids += doc_ids[words.first : words.first + len(words.counts)]
                codes.append(words.codes)
                counts.append(words.counts)
                held += len(words.codes)
                if held >= SHARD_WORDS:
                    yield shard(ids, codes, counts)
                    ids, codes, counts, held = [], [], [], 0
        if ids:
            yield shard(ids, codes, counts)

    return find
