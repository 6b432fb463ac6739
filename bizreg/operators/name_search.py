"""Searching companies by the words of their names, through a stored index.

The index has three tables: ``postings``, the companies of each word, sorted by
word so that a search reads only the files and row groups of its own words;
``words``, in how many companies each stands; and ``companies``, the name to
show.  Rare words count more than common ones.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizreg.operators.enrich import salted_join

# Latin letters with accents, and the same letters without.
_ACCENTED = "".join(c for c in map(chr, [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)]) if len(unicodedata.normalize("NFD", c)) > 1)
_PLAIN = "".join(unicodedata.normalize("NFD", c)[0] for c in _ACCENTED)

BEST = 10


def words_of(text: Column | str) -> Column:
    """Runs of letters and digits, in lower case and without accents."""
    plain = F.regexp_replace(F.translate(text, _ACCENTED, _PLAIN), r"\p{M}+", "")
    return F.regexp_extract_all(F.lower(plain), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))


def write_index(companies: DataFrame, establishments: DataFrame, folder: str) -> None:
    """Index legal and trade names below ``folder``, which must be new.

    A company has all words of its names, each once; names that are NULL or
    have no company id are left out.
    """
    spark = companies.sparkSession
    legal = companies.where("company_id is not null and legal_name is not null").select("company_id", F.col("legal_name").alias("name"))
    trade = establishments.where("company_id is not null and trade_name is not null").select("company_id", F.col("trade_name").alias("name"))
    pairs = legal.unionByName(trade).select("company_id", F.explode(F.array_distinct(words_of("name"))).alias("word")).distinct()
    pairs.write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    sizes = pairs.groupBy("company_id").agg(F.count(F.lit(1)).alias("n_words"))
    postings = salted_join(pairs, sizes, "company_id", "inner")
    # Ranges over both columns cut a word that very many companies have.
    postings.repartitionByRange("word", "company_id").sortWithinPartitions("word", "company_id").write.parquet(f"{folder}/postings")
    total = sizes.agg(F.count(F.lit(1)).alias("n_companies"))
    pairs.groupBy("word").agg(F.count(F.lit(1)).alias("n")).join(F.broadcast(total)).select(
        "word", F.ln(F.col("n_companies") / F.col("n")).alias("weight")
    ).repartitionByRange("word").sortWithinPartitions("word").write.parquet(f"{folder}/words")
    legal.groupBy("company_id").agg(F.min("name").alias("legal_name")).write.parquet(f"{folder}/companies")


def search(spark: SparkSession, folder: str, searches: list[str], best: int = BEST) -> DataFrame:
    """The ``best`` companies for each of ``searches``, numbered from 1.

    ``score`` is the sum of the weights of the different words that a company
    shares with the search.  Ties go to the company with fewer words, then to
    the smaller id.  A search without a known word finds nothing.
    """
    asked = spark.createDataFrame(list(enumerate(searches, 1)), "search_no int, text string")
    asked = asked.select("search_no", F.explode(F.array_distinct(words_of("text"))).alias("word"))
    # The words of the searches are few, and as constants they reach the scan.
    wanted = sorted({r["word"] for r in asked.collect()})
    found = lambda name: spark.read.parquet(f"{folder}/{name}").where(F.col("word").isin(wanted))
    weighted = found("words").join(asked, "word")
    scores = found("postings").join(F.broadcast(weighted), "word").groupBy("search_no", "company_id").agg(
        F.round(F.sum("weight"), 6).alias("score"), F.first("n_words").alias("n_words"))
    order = Window.partitionBy("search_no").orderBy(F.desc("score"), "n_words", "company_id")
    top = scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    names = spark.read.parquet(f"{folder}/companies")
    return names.join(F.broadcast(top), "company_id", "right").select("search_no", "rank", "company_id", "legal_name", "score")
