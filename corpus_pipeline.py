"""From raw documents to packed training windows, one stage after another.

Each stage takes all documents that its predecessor kept, is written as
Parquet in the session's shared folder, and is read again by the next, so a
lost executor repeats one stage at most.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizreg.llm import contamination, packing, quality, secrets, shingle_join
from bizreg.llm.jobs import END_ID, LEAST_QUALITY, is_contaminated, n_covered
from bizreg.llm.tokens import vocabulary_path
from bizreg.session import scratch_dir, shared_dir


PLACE = "place_in_files"
#: More than the rows of any one file, and numbers that files are given.
FILE_ROWS, FILE_NUMBERS = 1 << 28, 1 << 35


def with_places(docs: DataFrame) -> DataFrame:
    """Add a number that is each stored row's own, and the same on every read."""
    path = F.col("_metadata.file_path")
    files = docs.select(path.alias("path")).distinct().checkpoint()
    number = lambda of, seed: F.pmod(F.xxhash64(of, F.lit(seed)), F.lit(FILE_NUMBERS))
    # The first seed that gives no two files the same number.
    seed = next(s for s in count() if files.select(number("path", s)).distinct().count() == files.count())
    return docs.select("*", (number(path, seed) * FILE_ROWS + F.col("_metadata.row_index")).alias(PLACE))


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, learned from the labels, rejects."""
    model = quality.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.score(docs, model).where(F.col("quality_score") >= LEAST_QUALITY).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates.

    Documents are told apart by their place in the files, so those without an
    id or with the id of another are treated like any other.
    """
    shared_dir(spark)
    placed = with_places(docs)
    texts = placed.select(F.col(PLACE).alias("doc_id"), "text")
    first = shingle_join.join_shingles(texts).where("doc_id = component_id").select(F.col("doc_id").alias(PLACE))
    return placed.join(first, PLACE, "left_semi").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more.

    As above, documents are told apart by their place, not by their id.
    """
    shared_dir(spark)
    placed = with_places(docs)
    texts = placed.select(F.col(PLACE).alias("doc_id"), "text")
    found = contamination.find_contamination(texts, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    found = found.withColumn("n_hit", n_covered("spans")).where(is_contaminated("n_hit", "n_words"))
    return placed.join(found.select(F.col("doc_id").alias(PLACE)), PLACE, "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials within the texts; every document stays."""
    shared_dir(spark)
    return secrets.mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in windows of equal length."""
    return packing.pack_documents(docs, vocabulary_path("word_bpe_49k.json"), END_ID, keep_words=False)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near-duplicate join", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("secret scan", mask_secrets),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir`` and return the windows."""
    folder = scratch_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
