"""Packing tokenised documents into training windows of equal length.

Documents gather in groups of about a hundred windows.  A group is divided by
Karmarkar-Karp multiway differencing: the two partial divisions with the
largest imbalance are merged, fullest window against emptiest, until one is
left.  Its windows are nearly equal, so nearly all of them fit.  What stands
over is cut off and fills the room left elsewhere; where cutting is not
wanted, the window count rises until everything fits.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizreg.llm.tokens import encoder
from bizreg.llm.workers import leaving_no_memory

WINDOW_TOKENS = 4096
GROUP_WINDOWS = 128

PIECE = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"


def divide(sizes: list[int], windows: int) -> list[list[int]]:
    """Indexes of ``sizes`` divided into ``windows`` lists of nearly equal sums."""
    heap = []
    for i, size in enumerate(sizes):
        heap.append((-size, i, [size, *[0] * (windows - 1)], [[i], *[[] for _ in range(windows - 1)]]))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, tie, sums, held = heapq.heappop(heap)
        _, _, other_sums, other_held = heapq.heappop(heap)
        merged = sorted(
            ((a + b, x + y) for a, b, x, y in
             zip(sums, reversed(other_sums), held, reversed(other_held), strict=True)),
            key=lambda w: -w[0],
        )
        least = merged[-1][0]
        sums = [s - least for s, _ in merged]
        heapq.heappush(heap, (-sums[0], tie, sums, [x for _, x in merged]))
    return heap[0][3] if heap else [[] for _ in range(windows)]


def fill_windows(sizes: list[int], capacity: int, cut: bool = True) -> list[list[tuple[int, int, int]]]:
    """Windows of (piece, start, length) that hold every piece of ``sizes``.

    No piece may be longer than ``capacity``.  With ``cut``, as few windows as
    the total needs are used and the parts beyond a full window move to others.
    """
    windows = -(-sum(sizes) // capacity)
    while True:
        filled = [[(i, 0, sizes[i]) for i in w] for w in divide(sizes, windows)]
        loads = [sum(n for _, _, n in w) for w in filled]
        if cut or max(loads, default=0) <= capacity:
            break
        windows += 1
    over = []
    for w, load in enumerate(loads):
        while load > capacity:
            piece, start, length = filled[w].pop()
            moved = min(length, load - capacity)
            if length > moved:
                filled[w].append((piece, start, length - moved))
            over.append((piece, start + length - moved, moved))
            load -= moved
        loads[w] = load
    for w, load in enumerate(loads):
        while over and load < capacity:
            piece, start, length = over.pop()
            placed = min(length, capacity - load)
            filled[w].append((piece, start, placed))
            if length > placed:
                over.append((piece, start + placed, length - placed))
            load += placed
    return filled


def pack_documents(
    documents: DataFrame, vocabulary: str, end_id: int, window_tokens: int = WINDOW_TOKENS, cut: bool = True,
    keep_words: bool = True,
) -> DataFrame:
    """Pieces of all documents with their place in the windows.

    Returns (doc_id, start, ids, doc_tokens, sequence_id, offset): ``ids`` are
    the piece's token ids as little-endian unsigned 32-bit integers, ``start``
    counts its document's ids before it and ``offset`` the window's.  A null
    or empty text is its end id alone; repeated rows are packed once each; an
    empty table gives no pieces.  Longer documents than a window are cut.
    Each task packs the rows it reads, so nothing is shuffled, and leaves less
    than one window of room.  Workers keep the ids of frequent words for their
    next task, which takes up to 80 MB each; ``keep_words=False`` frees them.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary, end_id).encode
        sequence = TaskContext.get().partitionId() << 32
        pool: list[tuple[int, int, bytes, int]] = []
        held = 0

        def packed(pool: list[tuple[int, int, bytes, int]]) -> pa.RecordBatch:
            nonlocal sequence
            rows = []
            for window in fill_windows([len(p[2]) // 4 for p in pool], window_tokens, cut):
                offset = 0
                for i, start, length in sorted(window):
                    doc_id, before, ids, total = pool[i]
                    part = ids[4 * start : 4 * (start + length)]
                    rows.append((doc_id, before + start, part, total, sequence, offset))
                    offset += length
                sequence += bool(window)
            return _piece_batch(rows)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids = encode(text)
                total = len(ids) // 4
                full = total - total % window_tokens
                whole = []
                for start in range(0, full, window_tokens):
                    whole.append((doc_id, start, ids[4 * start : 4 * (start + window_tokens)], total, sequence, 0))
                    sequence += 1
                if whole:
                    yield _piece_batch(whole)
                if total > full:
                    pool.append((doc_id, full, ids[4 * full :], total))
                    held += total - full
                if held >= GROUP_WINDOWS * window_tokens:
                    yield packed(pool)
                    pool, held = [], 0
        if pool:
            yield packed(pool)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces if keep_words else leaving_no_memory(pieces), PIECE)


def _piece_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    names = ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"]
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), types, strict=True)], names
    )
