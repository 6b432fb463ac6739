"""Exact Jaccard join of documents on their word shingles.

The Jaccard distance is a metric, which the join uses twice:

* Voronoi regions.  Documents that share one of their rarest shingles fall into
  one region, whose first document is its pivot.  Documents within reach of the
  pivot are linked with it and need no comparison among themselves.
* Windows.  A region that is still in several parts is cut around further
  pivots.  A linked pair differs by at most ``r``, so a document whose distance
  from a pivot is up to ``2 r`` larger than from its nearest one is copied to
  that pivot's region as well; no pair is lost, and regions are joined
  recursively until they are small or pivots no longer part them.

Before that, two exact filters leave only documents that can have a link.
Equal shingle sets are one class.  And since a linked document shares all but a
quarter of its shingles, it must share most of those with the smallest codes;
checking these needs no more than 40 % of all shingles and no pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizreg.llm.sizing import tasks_for
from bizreg.llm.text import Words, mix, runs_of_words, word_blocks
from bizreg.llm.workers import leaving_no_memory
from bizreg.operators.enrich import salted_join
from bizreg.operators.graph import component_labels

SHINGLE_WORDS = 5
#: Linked: 100 * shared shingles >= SIMILARITY * all shingles of the two.
SIMILARITY = 75
#: Shingles of one task that are compared there before they are sent on.
TASK_SHINGLES = 1 << 20
#: Bytes of documents for each block of shingle codes.
BLOCK_BYTES = 8 << 20
#: Documents of a region that meet in one task: all, and those not linked yet.
REGION_BLOCK, OPEN_BLOCK = 1024, 512
PIVOTS, SMALL_REGION = 8, 64
#: Stands for a missing ``doc_id``; greater than any other, so never chosen.
NO_ID = (1 << 63) - 1

_FILED = "block long, batch long, codes binary, owners binary, sets binary"
_FILED_FIELDS = pa.schema([("block", pa.int64()), ("batch", pa.int64()), ("codes", pa.binary()), ("owners", pa.binary()), ("sets", pa.binary())])
_SETS = "doc_id long, n_shingles long, set_key binary, may_link boolean"


def shingle_sets(words: Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of a block of texts: text and code, in this order.

    A text with fewer words than ``size`` has all of them as its one shingle.
    """
    codes, at = runs_of_words(words, size)
    texts = np.searchsorted(words.starts, at, side="right") - 1
    counts = words.counts
    for length in range(1, size):
        short = np.flatnonzero(counts == length)
        if len(short):
            code = np.full(len(short), length, dtype=np.uint64)
            for i in range(length):
                code = mix(code * np.uint64(11) + words.codes[words.starts[short] + i])
            texts, codes = np.concatenate([texts, short]), np.concatenate([codes, code])
    order = np.lexsort((codes, texts))
    texts, codes = texts[order], codes[order]
    new = np.ones(len(codes), dtype=bool)
    new[1:] = (codes[1:] != codes[:-1]) | (texts[1:] != texts[:-1])
    return texts[new], codes[new]


def _missing(n: np.ndarray) -> np.ndarray:
    """Most shingles of a set that a linked one may lack."""
    return n * (100 - SIMILARITY) // 100


def _checked(n: np.ndarray) -> np.ndarray:
    """How many of the smallest codes of a set are checked."""
    return np.minimum(n, _missing(n) + 1 + n * 15 // 100)


def _file_sets(blocks: int):
    """Per batch of documents: what its sets are, and their smallest codes by block.

    Codes that several sets of the batch share are counted here and sent once.
    """

    def batch_rows(number: int, doc_ids: list, sizes: list, keys: list, texts: list, codes: list) -> pa.RecordBatch:
        doc_ids, n, keys = np.concatenate(doc_ids), np.concatenate(sizes), np.concatenate(keys)
        owner, code = np.concatenate(texts), np.concatenate(codes)
        place = np.arange(len(owner)) - np.searchsorted(owner, owner)
        _, first = np.unique(keys, axis=0, return_index=True)
        leads = np.zeros(len(n), dtype=bool)
        leads[first] = True
        low = (place < _checked(n)[owner]) & leads[owner]
        owner, code = owner[low], code[low]
        order = np.argsort(code)
        owner, code = owner[order], code[order]
        new = np.ones(len(code), dtype=bool)
        new[1:] = code[1:] != code[:-1]
        begins = np.flatnonzero(new)
        held_by = np.diff(np.append(begins, len(code)))
        shared_here = np.bincount(owner[np.repeat(held_by > 1, held_by)], minlength=len(n))
        asks = np.where(held_by > 1, -1, owner[begins]).astype(np.int32)
        code = code[begins]
        block = (code % np.uint64(blocks)).astype(np.int64)
        order = np.argsort(block, kind="stable")
        cuts = np.searchsorted(block[order], np.arange(blocks + 1))
        rows = [(number % blocks, number, None, None,
                 np.column_stack([doc_ids, n, keys.view(np.int64), leads, shared_here]).astype(np.int64).tobytes())]
        for b in np.flatnonzero(np.diff(cuts)).tolist():
            part = order[cuts[b] : cuts[b + 1]]
            rows.append((b, number, code[part].tobytes(), asks[part].tobytes(), None))
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), _FILED_FIELDS, strict=True)], schema=_FILED_FIELDS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        held, documents, size = ([], [], [], [], []), 0, 0
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for words in word_blocks(batch.column(1), lower=True):
                texts, codes = shingle_sets(words)
                n = np.bincount(texts, minlength=len(words.counts))
                keys = np.zeros((len(n), 2), dtype=np.uint64)
                np.add.at(keys[:, 0], texts, codes)
                np.add.at(keys[:, 1], texts, mix(codes))
                for part, value in zip(held, (ids[words.first : words.first + len(n)], n, keys, texts + documents, codes), strict=True):
                    part.append(value)
                documents += len(n)
                size += len(codes)
                if size >= TASK_SHINGLES:
                    yield batch_rows(number, *held)
                    number += 1
                    held, documents, size = ([], [], [], [], []), 0, 0
        if documents:
            yield batch_rows(number, *held)

    return run


def _answer(group: pa.Table) -> pa.Table:
    """Which of the codes in a block other batches have too; one row a batch."""
    asked = group.filter(pc.is_valid(group["codes"]))
    rows = [r for r in group.filter(pc.is_null(group["codes"])).to_pylist()]
    if len(asked):
        packed = asked["codes"].to_pylist()
        codes = np.frombuffer(b"".join(packed), dtype=np.uint64)
        owners = np.frombuffer(b"".join(asked["owners"].to_pylist()), dtype=np.int32)
        batch_of = np.repeat(np.arange(len(packed)), [len(c) // 8 for c in packed])
        order = np.argsort(codes)
        same = codes[order][1:] == codes[order][:-1]
        shared = np.zeros(len(codes), dtype=bool)
        shared[order[1:]] |= same
        shared[order[:-1]] |= same
        shared &= owners >= 0
        for i in np.unique(batch_of[shared]).tolist():
            found = owners[shared & (batch_of == i)]
            rows.append({"block": 0, "batch": asked["batch"][i].as_py(), "codes": None, "owners": found.tobytes(), "sets": None})
    return pa.Table.from_pylist(rows, schema=_FILED_FIELDS)


def _settle(group: pa.Table) -> pa.Table:
    """The sets of a batch, and whether each shares enough to have a link."""
    sets = np.frombuffer(next(s for s in group["sets"].to_pylist() if s is not None), dtype=np.int64).reshape(-1, 6)
    found = np.frombuffer(b"".join(o for o in group["owners"].to_pylist() if o), dtype=np.int32)
    n = sets[:, 1]
    shared = sets[:, 5] + np.bincount(found, minlength=len(sets))
    may_link = (n > 0) & (sets[:, 4] == 1) & (shared >= _checked(n) - _missing(n))
    keys = [k.tobytes() for k in np.ascontiguousarray(sets[:, 2:4])]
    return pa.table({"doc_id": sets[:, 0], "n_shingles": n, "set_key": pa.array(keys, pa.binary()), "may_link": may_link})


def _rows_of_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0).to_numpy()
        for words in word_blocks(batch.column(1), lower=True):
            texts, codes = shingle_sets(words)
            n = np.bincount(texts, minlength=len(words.counts))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[words.first + texts]), pa.array(n[texts]), pa.array(codes.view(np.int64))], ["class_id", "n", "code"])


def join_shingles(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``documents``.

    Words are runs of anything but ASCII white space in the whole text with
    A-Z lower-cased.  ``component_id`` is the smallest ``doc_id`` reachable
    over links, the document's own included.  Null texts and texts without
    words have no shingles and no links.  Different texts should have different
    ids; rows without one join the component of equal texts that have one, or
    get a null component.  Other columns are ignored.
    """
    texts = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
    blocks = max(64, tasks_for(texts, BLOCK_BYTES))
    sets = (
        texts.mapInArrow(leaving_no_memory(_file_sets(blocks)), _FILED)
        .groupBy("block").applyInArrow(_answer, _FILED)
        .groupBy("batch").applyInArrow(_settle, _SETS).checkpoint()
    )
    classes = sets.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("class_id"), F.max("may_link").alias("may_link"))
    classes = classes.checkpoint()
    labels = _link_classes(texts, classes.where("may_link").select(F.col("class_id").alias("doc_id")))
    placed = classes.join(labels, classes.class_id == labels.node, "left").select(
        "set_key", F.coalesce("label", "class_id").alias("component_id"))
    keyed = sets.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_key")).alias("set_key"))
    known = lambda c: F.nullif(c, F.lit(NO_ID))
    return salted_join(keyed, placed, "set_key", "left").select(
        known(F.col("doc_id")).alias("doc_id"), "n_shingles", known(F.coalesce("component_id", "doc_id")).alias("component_id"))


def _link_classes(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """(node, label): components of the given documents' links."""
    rows = texts.join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    held = rows.mapInArrow(leaving_no_memory(_rows_of_sets), "class_id long, n long, code long").checkpoint()
    frequencies = held.groupBy("code").agg(F.count(F.lit(1)).alias("held_by")).where("held_by > 1")
    least = F.ceil(F.col("n") * SIMILARITY / 100).cast("int")
    # Shared shingles, rarest first; all others can't count towards a link.
    members = (
        salted_join(held, frequencies, "code", "inner").groupBy("class_id")
        .agg(F.first("n").alias("n"), F.array_sort(F.collect_list(F.struct("held_by", "code"))).alias("shared"))
        .where(F.size("shared") >= least)
        .select("class_id", "n", F.col("shared.code").alias("codes"), (F.size("shared") - least + 1).alias("prefix"))
        .checkpoint()
    )
    # Of two linked documents' rarest shingles at least one is the same.
    filed = members.select("class_id", F.explode(F.slice("codes", F.lit(1), F.col("prefix"))).alias("code"))
    pivots = filed.groupBy("code").agg(F.min("class_id").alias("pivot"), F.count(F.lit(1)).alias("size")).where("size > 1")
    near = salted_join(filed, pivots.select("code", "pivot"), "code", "inner").where("class_id != pivot").select("class_id", "pivot").distinct().checkpoint()
    both = salted_join(
        near.join(members.select("class_id", "n", "codes"), "class_id"),
        members.select(F.col("class_id").alias("pivot"), F.col("n").alias("pivot_n"), F.col("codes").alias("pivot_codes")), "pivot", "inner")
    shared = F.size(F.array_intersect("codes", "pivot_codes"))
    links = both.where(100 * shared >= SIMILARITY * (F.col("n") + F.col("pivot_n") - shared)).select("class_id", "pivot").checkpoint()
    parts = component_labels(links, "class_id", "pivot")
    regions = component_labels(near, "class_id", "pivot")
    more = _join_regions(members, regions, parts)
    return component_labels(links.unionByName(more), "class_id", "pivot")


def _join_regions(members: DataFrame, regions: DataFrame, parts: DataFrame) -> DataFrame:
    """Links between the parts of regions that their first pivots left open."""
    placed = regions.select(F.col("node").alias("class_id"), F.col("label").alias("region")).join(
        parts.select(F.col("node").alias("class_id"), F.col("label").alias("part")), "class_id", "left"
    ).withColumn("part", F.coalesce("part", "class_id")).checkpoint()
    sizes = placed.groupBy("region", "part").agg(F.count(F.lit(1)).alias("size"))
    # Members of the largest part are linked already; all others are open.
    open_regions = sizes.groupBy("region").agg(
        F.max(F.struct("size", "part")).alias("largest"), F.sum("size").alias("size"), F.count(F.lit(1)).alias("parts")
    ).where("parts > 1").select(
        "region", F.col("largest.part").alias("largest"), F.ceil(F.col("size") / REGION_BLOCK).alias("blocks"),
        F.ceil((F.col("size") - F.col("largest.size")) / OPEN_BLOCK).alias("open_blocks"))
    asks = F.col("part") != F.col("largest")
    own = lambda n: F.pmod(F.xxhash64("class_id"), F.col(n))
    every = lambda n: F.sequence(F.lit(0).cast("long"), F.col(n) - 1)
    met = salted_join(placed, open_regions, "region", "inner").withColumn("at", F.concat(
        F.transform(every("open_blocks"), lambda b: F.struct(own("blocks").alias("block"), b.alias("open_block"))),
        F.when(asks, F.transform(every("blocks"), lambda b: F.struct(b.alias("block"), own("open_blocks").alias("open_block")))).otherwise(F.array()),
    )).select("class_id", "region", "part", F.explode(F.array_distinct("at")).alias("at"))
    return (
        met.join(members.select("class_id", "n", "codes"), "class_id")
        .groupBy("region", "at").applyInArrow(_join_region, "class_id long, pivot long")
    )


def _join_region(group: pa.Table) -> pa.Table:
    """Links that connect different parts among the documents of one task."""
    region = Region(
        group["class_id"].to_numpy(), group["part"].to_numpy(), group["n"].to_numpy(),
        group["codes"].combine_chunks().flatten().to_numpy(), pc.list_value_length(group["codes"]).to_numpy())
    region.join(np.arange(len(region.ids)))
    pairs = np.array(region.links, dtype=np.int64).reshape(-1, 2)
    return pa.table({"class_id": region.ids[pairs[:, 0]], "pivot": region.ids[pairs[:, 1]]})


class Region:
    """Documents joined around pivots until one part is left or all are compared."""

    def __init__(self, ids: np.ndarray, parts: np.ndarray, sizes: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> None:
        self.ids, self.sizes = ids, sizes
        self.parts = np.unique(parts, return_inverse=True)[1]
        distinct, self._codes = np.unique(codes, return_inverse=True)
        self._ends = np.concatenate([[0], np.cumsum(lengths)])
        self._marks = np.zeros(len(distinct), dtype=bool)
        self.links: list[tuple[int, int]] = []

    def similarity(self, pivot: int) -> np.ndarray:
        """Shared shingles over all shingles, of every document and a pivot."""
        own = self._codes[self._ends[pivot] : self._ends[pivot + 1]]
        self._marks[own] = True
        shared = np.add.reduceat(self._marks[self._codes], self._ends[:-1], dtype=np.int64)
        self._marks[own] = False
        total = self.sizes + self.sizes[pivot] - shared
        linked = 100 * shared >= SIMILARITY * total
        for other in np.flatnonzero(linked & (self.parts != self.parts[pivot])).tolist():
            if self.parts[other] != self.parts[pivot]:
                self.links.append((other, pivot))
                self.parts[self.parts == self.parts[other]] = self.parts[pivot]
        return shared / total

    def join(self, members: np.ndarray) -> None:
        """Connect all linked pairs among ``members``."""
        parts, counts = np.unique(self.parts[members], return_counts=True)
        if len(parts) < 2:
            return
        unlinked = members[self.parts[members] != parts[counts.argmax()]]
        if len(members) > SMALL_REGION and len(unlinked) > PIVOTS:
            pivots = unlinked[np.linspace(0, len(unlinked) - 1, PIVOTS).astype(int)]
            distance = np.stack([1 - self.similarity(p)[members] for p in pivots])
            # Whoever is linked with a document nearest to a pivot is at most
            # twice the linked distance farther from it than from its own.
            window = distance.min(axis=0) + 2 * (100 - SIMILARITY) / 100 + 1e-9
            regions = [members[near] for near in distance <= window]
            if max(map(len, regions)) <= 0.8 * len(members):
                for region in regions:
                    self.join(region)
                return
        for pivot in unlinked.tolist():
            self.similarity(pivot)
