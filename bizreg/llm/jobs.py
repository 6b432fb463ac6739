"""Corpus jobs over a folder of tables, each taking ``(spark, root)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizreg.llm import contamination, embeddings, licenses, packing, quality, secrets, shingle_join, substrings, token_store, warc, whitening
from bizreg.llm.tokens import vocabulary_path
from bizreg.session import scratch_dir, shared_dir

END_ID = 2
#: One labelled document in so many is kept from training, to measure on.
HELD_OUT_PARTS = 5
#: Documents scoring less are taken for low quality.
LEAST_QUALITY = 0.3


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def token_positions(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus as a token store, read it back, and list each
    document's place, length and checksum in it."""
    path = scratch_dir(spark, "tokens")
    token_store.write_tokens(_table(spark, root, "documents"), path, vocabulary_path("byte_bpe_50k.json"), END_ID)
    stored = token_store.read_tokens(spark, path)
    return stored.select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def packed_windows(spark: SparkSession, root: str) -> DataFrame:
    """Pack the corpus into windows of 4096 tokens and list every piece."""
    pieces = packing.pack_documents(_table(spark, root, "documents"), vocabulary_path("word_bpe_49k.json"), END_ID)
    return pieces.select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset",
    )


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as WARC archives, read them back, and list each record."""
    folder = scratch_dir(spark, "warc")
    warc.write_warc(_table(spark, root, "pages"), folder)
    return warc.read_warc(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Learn text quality from four fifths of the labels and score the corpus."""
    documents = _table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % HELD_OUT_PARTS == 0
    model = quality.train(documents, _table(spark, root, "labels").where(~held_out))
    return quality.score(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= LEAST_QUALITY).cast("int").alias("predicted"),
    )


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats passages of the benchmark."""
    found = contamination.find_contamination(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    items = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.withColumn("n_hit", n_covered("spans")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        is_contaminated("n_hit", "n_words").alias("contaminated"),
    )


def n_covered(spans: str) -> Column:
    """Words within an array of disjoint (start, stop) spans."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda total, s: total + s["stop"] - s["start"])


def is_contaminated(n_hit: str, n_words: str) -> Column:
    """Whether benchmark passages make up at least a twentieth of the words."""
    return (F.col(n_hit) > 0) & (20 * F.col(n_hit) >= F.col(n_words))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    found = licenses.scan_licenses(_table(spark, root, "documents"))
    return found.withColumns({c: F.array_join(c, ",") for c in ("base_labels", "labels")})


def secret_findings(spark: SparkSession, root: str) -> DataFrame:
    """Possible credentials in the corpus and whether they are taken for real.

    The credential itself is not repeated, only its digest.
    """
    _shared(spark)
    return secrets.scan_secrets(_table(spark, root, "documents")).select(
        "doc_id", "word_no", "place", F.sha2("candidate", 256).alias("candidate_sha256"),
        F.length("candidate").alias("n_chars"), "score", "is_secret",
    )


def _shared(spark: SparkSession) -> None:
    """Make sure that checkpoints have a folder to go to."""
    shared_dir(spark)


def linked_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate vectors: links, component, and the one of each to keep."""
    _shared(spark)
    linked = embeddings.link_embeddings(_table(spark, root, "embeddings"))
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every vector on the eight components that vary most, in standard deviations."""
    return whitening.whiten(_table(spark, root, "embeddings"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without passages of earlier ones."""
    _shared(spark)
    return substrings.remove_repeats(_table(spark, root, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    )


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share most of their word shingles."""
    _shared(spark)
    return shingle_join.join_shingles(_table(spark, root, "documents"))
