"""Web pages as WARC archives: sharded, deterministic and safe to rerun.

Pages are dealt to shards by ranges of ``page_id`` and written in that order.
Within a shard a new file begins whenever the compressed size passes a limit.
Every record is built anew from the page: length, SHA-1 digest, headers.  A
page whose payload equals an earlier one's becomes a ``revisit`` record that
refers to it and leaves the payload out.

A task writes each file under a temporary name and renames it when complete.
The manifest, committed last by Spark's writer, lists the files that count;
readers go by it.  The same pages give the same files, so a task that runs
again only replaces a file with its equal.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizreg.llm.sizing import MOST_TASKS
from bizreg.operators.enrich import salted_join

FILE_BYTES = 256 << 20
SHARD_BYTES = 64 << 20
#: Ranges of ids whose bytes are counted to cut shards of even size.
RANGES = 1 << 16
#: All records of an archive carry one date, so that files can be compared.
CRAWL_DATE = "2024-01-01T00:00:00Z"

_MANIFEST = "shard long, file string, n_records long, n_bytes long"
_FIELDS = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                     ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])
_RECORD = "page_id long, record_type string, refers_to long, payload binary, payload_bytes long, payload_digest string"


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _with_shard(pages: DataFrame, shard_bytes: int) -> tuple[DataFrame, int]:
    """Add ``shard``, a number that rises with ``page_id``; also tell how many there are.

    The ids' span is cut into at most ``RANGES`` equal ranges; the driver sees
    only the bytes of each.  Pages without an id are spread over all ranges.
    """
    low, high = pages.agg(F.min("page_id"), F.max("page_id")).first()
    width = max(1, -(-((high or 0) - (low or 0) + 1) // RANGES))
    within = F.coalesce(
        F.floor((F.col("page_id") - F.lit(low or 0)) / F.lit(width)).cast("long"), F.pmod(F.xxhash64("url", "payload"), F.lit(RANGES)))
    sizes = pages.groupBy(within.alias("_range")).agg(F.sum(F.length("payload") + 500).alias("n")).orderBy("_range")
    shards, total = [], 0
    for row in sizes.collect():
        shards.append((row["_range"], total // shard_bytes))
        total += row["n"]
    dealt = pages.sparkSession.createDataFrame(shards, "_range long, shard long")
    return pages.withColumn("_range", within).join(F.broadcast(dealt), "_range").drop("_range"), total // shard_bytes + 1


def write_warc(
    pages: DataFrame, folder: str, shard_bytes: int = SHARD_BYTES, file_bytes: int = FILE_BYTES,
    least_bytes: int = 0, date: str = CRAWL_DATE,
) -> None:
    """Write one record per page (page_id, url, html) below ``folder``.

    The payload is the whole html in UTF-8; a null is an empty payload and a
    null url an empty one.  Of equal payloads of at least ``least_bytes`` the
    page with the smallest ``page_id`` keeps it.  ``page_id`` must be unique
    where it is given; pages without one are always written in full and named
    by their place in the archive.  Other columns are ignored, and an empty
    table gives an archive without files.
    """
    rows = pages.select(
        F.col("page_id").cast("long"), F.coalesce("url", F.lit("")).alias("url"),
        F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"),
    )
    digests = rows.where(F.length("payload") >= least_bytes).select("page_id", F.unhex(F.sha1("payload")).alias("digest"))
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n"))
    repeated = first.where("n > 1").select("digest", "refers_to")
    revisits = salted_join(digests, repeated, "digest", "inner").where("page_id > refers_to")

    # A revisit's reference travels to the page's shard ahead of the page.
    shared, shards = _with_shard(rows, shard_bytes)
    places = shared.select("page_id", "shard")
    references = revisits.join(places, "page_id").select(
        "shard", "page_id", F.lit(0).alias("kind"), F.lit("").alias("url"), F.lit(b"").alias("payload"), "refers_to"
    )
    records = references.unionByName(
        shared.select("shard", "page_id", F.lit(1).alias("kind"), "url", "payload", F.lit(None).cast("long").alias("refers_to"))
    )
    ordered = records.repartition(min(MOST_TASKS, shards), "shard").sortWithinPartitions("shard", "page_id", "kind", "url", "payload")
    written = ordered.mapInArrow(_writer(folder, file_bytes, date), _MANIFEST)
    written.write.json(f"{folder}/manifest")


def _writer(folder: str, file_bytes: int, date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, refers_to = None, None
        for batch in batches:
            for shard, page_id, kind, url, payload, reference in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if kind == 0:
                    refers_to = (page_id, reference)
                    continue
                if file and (file.shard != shard or file.n_bytes >= file_bytes):
                    yield file.commit()
                    file = _File(folder, shard, file.number + 1 if file.shard == shard else 0)
                file = file or _File(folder, shard, 0)
                target = refers_to[1] if refers_to and refers_to[0] == page_id else None
                name = f"page:{page_id}" if page_id is not None else f"unnumbered:{shard}-{file.number}-{file.n_records}"
                file.add(zlib_member(record(name, url, payload, target, date)))
        if file:
            yield file.commit()

    return write


class _File:
    """An archive file that takes its final name only when it is complete."""

    def __init__(self, folder: str, shard: int, number: int) -> None:
        self._store, base = fs.FileSystem.from_uri(folder) if "://" in folder or ":/" in folder else (fs.LocalFileSystem(), folder)
        self.shard, self.number = shard, number
        self.name = f"pages-{shard:08d}-{number:05d}.warc.gz"
        self._final = f"{base}/data/{self.name}"
        self._temporary = f"{base}/data/.{self.name}.{uuid.uuid4().hex}"
        self._store.create_dir(f"{base}/data", recursive=True)
        self._out = self._store.open_output_stream(self._temporary, compression=None)
        self.n_records = self.n_bytes = 0

    def add(self, member: bytes) -> None:
        self._out.write(member)
        self.n_records += 1
        self.n_bytes += len(member)

    def commit(self) -> pa.RecordBatch:
        self._out.close()
        self._store.move(self._temporary, self._final)
        row = {"shard": self.shard, "file": f"data/{self.name}", "n_records": self.n_records, "n_bytes": self.n_bytes}
        return pa.RecordBatch.from_pylist([row])


def record(name: str, url: str, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One uncompressed WARC record with the page's HTTP response."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    lines = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:{name}>", f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~')}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}", f"WARC-Block-Digest: sha1:{payload_digest(block)}",
    ]
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: <urn:page:{refers_to}>"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def zlib_member(data: bytes) -> bytes:
    """One gzip member without a time stamp."""
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the files that the archive's manifest lists.

    Returns (page_id, record_type, refers_to, payload, payload_bytes,
    payload_digest).  A revisit has no payload of its own; its length and
    digest are those of the page it stands for.  A response whose payload
    doesn't match its digest is an error.
    """
    files = spark.read.schema(_MANIFEST).json(f"{folder}/manifest").select("file")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder) if "://" in folder or ":/" in folder else (fs.LocalFileSystem(), folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows, held = [], 0
                with store.open_input_stream(f"{base}/{name}", compression=None) as stream:
                    for data in gzip_members(stream):
                        rows.append(parse_record(data))
                        held += len(data)
                        if held > 8 << 20:
                            yield _batch(rows)
                            rows, held = [], 0
                if rows:
                    yield _batch(rows)

    # A stated number keeps Spark from putting the short list of names into one task.
    return files.repartition(min(MOST_TASKS, max(1, files.count()))).mapInArrow(records, _RECORD)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), _FIELDS, strict=True)]
    return pa.RecordBatch.from_arrays(columns, schema=_FIELDS)


def gzip_members(stream) -> Iterator[bytes]:
    """The content of each member of a gzip stream."""
    unpacker, parts = zlib.decompressobj(31), []
    rest = b""
    while data := rest or stream.read(1 << 20):
        parts.append(unpacker.decompress(data))
        rest = unpacker.unused_data
        if unpacker.eof:
            yield b"".join(parts)
            unpacker, parts = zlib.decompressobj(31), []
    if any(parts):
        raise ValueError("the archive ends within a record")


def parse_record(data: bytes) -> tuple:
    """One record as (page_id, type, refers_to, payload, payload bytes, digest)."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) if ": " in line else (line, "") for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    length = int(http.rpartition(b"Content-Length: ")[2])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    name = fields["WARC-Record-ID"].removeprefix("<urn:").removesuffix(">")
    page_id = int(name.removeprefix("page:")) if name.startswith("page:") else None
    if fields["WARC-Type"] == "revisit":
        return page_id, "revisit", int(fields["WARC-Refers-To"][10:-1]), None, length, digest
    if len(payload) != length or payload_digest(payload) != digest:
        raise ValueError(f"the payload of {name} doesn't match its record")
    return page_id, "response", None, payload, length, digest
