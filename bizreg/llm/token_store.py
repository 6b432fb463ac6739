"""A corpus as token ids on disk, with access to any single token.

Ids are stored as directly addressable codes.  The lowest eight bits of every
id form the first level; a bitmap marks the ids that go on, and their next
eight bits form the following level, and so on.  Counts of marked ids before
every 512th bit (the rank directory) lead from a position in one level to its
place in the next, so one token is read with a few array look-ups and no
decoding of what lies before it.

A store is a folder of two Parquet datasets: ``shards``, each row holding the
codes of consecutive documents in ascending ``doc_id`` order, and ``parts``,
the position of the first token of every written part.  Both are committed by
Spark's writer, so a lost executor leaves no half-written file behind.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizreg.llm.sizing import tasks_for
from bizreg.llm.tokens import encoder

SHARD_TOKENS = 1 << 20
RANK_BITS = 512
TASK_BYTES = 64 << 20

_LEVEL = "struct<chunks: binary, more: binary, ranks: binary>"
_SHARD = f"part int, first_token long, n_tokens long, doc_ids array<long>, ends array<long>, levels array<{_LEVEL}>"


def encode_levels(ids: np.ndarray) -> list[dict[str, bytes]]:
    """Chunk levels of an array of unsigned 32-bit ids."""
    levels = []
    while True:
        more = ids > 0xFF
        marked = np.add.reduceat(more, np.arange(0, len(ids), RANK_BITS), dtype=np.int64) if len(ids) else ids[:0]
        levels.append({
            "chunks": ids.astype(np.uint8).tobytes(),
            "more": np.packbits(more, bitorder="little").tobytes(),
            "ranks": (np.cumsum(marked) - marked).astype("<u4").tobytes(),
        })
        if not more.any():
            return levels
        ids = ids[more] >> 8


def decode_levels(levels: list[dict[str, bytes]]) -> np.ndarray:
    """All ids of a shard."""
    below = np.zeros(0, dtype="<u4")
    for level in reversed(levels):
        ids = np.frombuffer(level["chunks"], dtype=np.uint8).astype("<u4")
        if len(below):
            more = np.unpackbits(np.frombuffer(level["more"], dtype=np.uint8), count=len(ids), bitorder="little")
            ids[more.astype(bool)] |= below << 8
        below = ids
    return below


def token_at(levels: list[dict[str, bytes]], position: int) -> int:
    """The id at one position, read without decoding any other."""
    value, shift = 0, 0
    for level in levels:
        value |= level["chunks"][position] << shift
        bits = level["more"]
        if not bits[position >> 3] >> (position & 7) & 1:
            return value
        block = position // RANK_BITS
        before = int.from_bytes(bits[block * RANK_BITS // 8 : position >> 3], "little").bit_count()
        before += (bits[position >> 3] & ((1 << (position & 7)) - 1)).bit_count()
        position = int.from_bytes(level["ranks"][4 * block : 4 * block + 4], "little") + before
        shift += 8
    raise ValueError("the last level marks an id that goes on")


def write_tokens(documents: DataFrame, path: str, vocabulary: str, end_id: int) -> None:
    """Encode every whole text and write the ids to a new store at ``path``.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    Each document ends with ``end_id``; a null or empty text is that id alone.
    Rows with the same ``doc_id`` stay apart.  An empty table gives an empty
    store.
    """
    rows = documents.select(F.col("doc_id").cast("long"), "text")
    ordered = rows.repartitionByRange(tasks_for(rows, TASK_BYTES), "doc_id").sortWithinPartitions("doc_id")

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary, end_id).encode
        part, first = TaskContext.get().partitionId(), 0
        doc_ids, ids, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                doc_ids.append(doc_id)
                ids.append(encode(text))
                held += len(ids[-1]) // 4
                if held >= SHARD_TOKENS:
                    yield _shard_row(part, first, doc_ids, ids)
                    first, doc_ids, ids, held = first + held, [], [], 0
        if doc_ids:
            yield _shard_row(part, first, doc_ids, ids)

    ordered.mapInArrow(shards, _SHARD).write.parquet(f"{path}/shards")
    spark = documents.sparkSession
    # One row for each task that wrote: what stands before it in the corpus.
    sizes = spark.read.parquet(f"{path}/shards").groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect()
    starts = np.cumsum([0, *(r["n"] for r in sizes)]).tolist()
    parts = [(r["part"], start) for r, start in zip(sizes, starts, strict=False)]
    spark.createDataFrame(parts, "part int, part_start long").coalesce(1).write.parquet(f"{path}/parts")


def _shard_row(part: int, first: int, doc_ids: list, ids: list[bytes]) -> pa.RecordBatch:
    tokens = np.frombuffer(b"".join(ids), dtype="<u4")
    ends = np.cumsum([len(x) // 4 for x in ids]).tolist()
    row = {"part": part, "first_token": first, "n_tokens": len(tokens), "doc_ids": doc_ids, "ends": ends,
           "levels": encode_levels(tokens)}
    level = pa.struct([("chunks", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())])
    schema = pa.schema([("part", pa.int32()), ("first_token", pa.int64()), ("n_tokens", pa.int64()),
                        ("doc_ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("levels", pa.list_(level))])
    return pa.RecordBatch.from_pylist([row], schema=schema)


def _placed(spark: SparkSession, path: str) -> DataFrame:
    """Shards with the corpus position of their first token."""
    shards = spark.read.parquet(f"{path}/shards")
    parts = spark.read.parquet(f"{path}/parts")
    return shards.join(parts, "part").withColumn("start", F.col("part_start") + F.col("first_token"))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids): each document's position in the corpus and its ids
    as little-endian unsigned 32-bit integers."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                tokens = decode_levels(row["levels"])
                starts = [0, *row["ends"][:-1]]
                ids = [tokens[a:b].tobytes() for a, b in zip(starts, row["ends"], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array([row["start"] + a for a in starts], pa.int64()),
                     pa.array(ids, pa.binary())], ["doc_id", "start", "ids"])

    return _placed(spark, path).select("start", "doc_ids", "ends", "levels").mapInArrow(
        documents, "doc_id long, start long, ids binary"
    )


def look_up_tokens(spark: SparkSession, path: str, positions: list[int]) -> DataFrame:
    """(position, token) for the given corpus positions; those outside the
    corpus are left out."""
    wanted = np.unique(np.array(positions, dtype=np.int64))

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, n_tokens, levels in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                here = wanted[(wanted >= start) & (wanted < start + n_tokens)].tolist()
                ids = [token_at(levels, p - start) for p in here]
                yield pa.RecordBatch.from_arrays([pa.array(here, pa.int64()), pa.array(ids, pa.int64())], ["position", "token"])

    return _placed(spark, path).select("start", "n_tokens", "levels").mapInArrow(tokens, "position long, token long")
