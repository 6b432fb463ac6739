"""Credentials in documents: candidates by form, false positives by forest.

A candidate is a long run of key characters with a digit among them, or any value
assigned to a credential's name.  Issued key forms are always secrets; for the
others a random forest decides which are secrets from their length, how often neighbouring
characters change kind, how much of them dictionary words cover, whether they
are part of a path, and the words around them.  It learns from labelled
findings; ``label_findings`` marks those whose form alone settles the matter.

Everything runs as DataFrame expressions and Spark ML, without Python workers.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{12,}={0,2}"
#: Words that introduce a credential.
NAMES = "token|secret|passw(?:or)?d|pwd|api_?key|access_?key|private_?key|credential|auth"
#: A credential's name up to where its value begins, and the value: what the
#: quotes hold, else all up to white space without closing punctuation.
NAMED = rf"(?i:(?:{NAMES})(?:orization)?(?:[0-9_-][A-Za-z0-9_-]{{0,40}})?[\"'\])]{{0,2}}[ \t]{{0,9}}(?:=>|:=|==?|:)[ \t]{{0,9}}(?:(?:bearer|basic)[ \t]+)?[\"'(]?)"
VALUE = r"(?:(?<=\")[^\"\n]*[^\"\s][^\"\n]*(?=\")|(?<=')[^'\n]*[^'\s][^'\n]*(?=')|[^\s\"'(]\S*?(?=[\"')\],;.]*(?:\s|$)))"
#: Forms that only issued keys have, also within a path.
ISSUED = r"(?<![0-9A-Za-z])(?:AKIA[0-9A-Z]{16}|gh[pousr]_[0-9A-Za-z]{36}|xox[abpr]-[0-9A-Za-z-]{10,})(?![0-9A-Za-z])"
LEAST_SCORE = 0.5
MASK = "[SECRET]"

_FEATURES = ["n_chars", "changes", "digits", "covered", "in_path", "named", "assigned", "given"]
# A text up to and with its next candidate: the value of a name, or a key.  Each
# begins where the last one ended, so what follows the last is read only once.
_PIECE = f"(?s)\\G.*?(?:{NAMED}({VALUE})|({KEY}))"


def _pieces(text: Column) -> Column:
    """The text up to its last candidate, as an array of (lead, given, key): what
    stands before each candidate, and the candidate as one of the two."""
    all_of = lambda group: F.regexp_extract_all(text, F.lit(_PIECE), F.lit(group))
    return F.transform(
        F.arrays_zip(all_of(0).alias("whole"), all_of(1).alias("given"), all_of(2).alias("key")),
        lambda p: F.struct(
            F.left(p["whole"], F.length(p["whole"]) - F.length(p["given"]) - F.length(p["key"])).alias("lead"),
            p["given"].alias("given"), p["key"].alias("key"),
        ),
    )


def find_candidates(documents: DataFrame) -> DataFrame:
    """Candidates in every whole text with the features of the forest.

    Returns (doc_id, text_hash, word_no, place, candidate, before, ...): the
    number of the word it begins in and its place there.  Null texts have none.
    """
    holding = documents.where(F.col("text").rlike(f"{NAMED}{VALUE}|{KEY}"))
    # The number only keeps the candidates of a row together until they are counted.
    spots = holding.select(
        "doc_id", F.sha2("text", 256).alias("text_hash"), F.monotonically_increasing_id().alias("_row"), F.posexplode(_pieces(F.col("text"))).alias("_at", "_piece")
    ).select("doc_id", "text_hash", "_row", "_at", "_piece.*").withColumn("candidate", F.concat("given", "key"))
    in_row = Window.partitionBy("_row").orderBy("_at")
    # White space within the candidates before this one counts as well.
    blanks = F.regexp_count("lead", F.lit(r"\s+")) + F.regexp_count("candidate", F.lit(r"\s+"))
    spots = spots.select(
        "*", (F.sum(blanks).over(in_row) - F.regexp_count("candidate", F.lit(r"\s+"))).cast("int").alias("word_no"),
        F.right(F.concat(F.coalesce(F.lag(F.concat("lead", "candidate")).over(in_row), F.lit("")), "lead"), F.lit(400)).alias("_lead"),
    )
    found = spots.withColumn("place", (F.row_number().over(Window.partitionBy("_row", "word_no").orderBy("_at")) - 1).cast("int"))
    near = F.regexp_extract("_lead", r"(?:\S+\s+){0,2}\S*$", 0)
    changes = sum((F.regexp_count("candidate", F.lit(p)) for p in ("[0-9](?=[^0-9])", "[^0-9](?=[0-9])", "[a-z](?=[A-Z])", "[A-Z](?=[a-z])")), F.lit(0))
    featured = found.withColumn("_near", near).select(
        "doc_id", "text_hash", "word_no", "place", "candidate", F.regexp_extract("_near", r"^(.*?)\s*\S*$", 1).alias("before"),
        F.length("candidate").cast("double").alias("n_chars"),
        (changes / F.length("candidate")).alias("changes"),
        (F.regexp_count("candidate", F.lit("[0-9]")) / F.length("candidate")).alias("digits"),
        F.concat(F.regexp_extract("_near", r"\S*$", 0), "candidate").rlike(r"://|^\.{0,2}/|/.*/").cast("double").alias("in_path"),
        F.col("_near").rlike(f"(?i)(?:{NAMES})").cast("double").alias("named"),
        F.col("_near").rlike(r"[=:]\s*[\"'(]*$").cast("double").alias("assigned"),
        (F.col("given") != "").cast("double").alias("given"),
    )
    return _with_coverage(featured, documents)


def _with_coverage(found: DataFrame, documents: DataFrame) -> DataFrame:
    """Add ``covered``: the share of a candidate that dictionary words make up.

    The dictionary holds the lower-case words of four letters or more that
    stand in at least two documents, with or without candidates.
    """
    words = F.regexp_extract_all("text", F.lit(r"(?<!\S)[a-z]{4,}+(?!\S)"), 0)
    dictionary = documents.select(F.explode(F.array_distinct(words)).alias("piece")).groupBy("piece").count().where("count > 1").select("piece")
    pieces = found.select("candidate").distinct().select("candidate", F.explode(F.regexp_extract_all(F.lower("candidate"), F.lit("[a-z]{4,}"), 0)).alias("piece"))
    covered = pieces.join(dictionary, "piece").groupBy("candidate").agg((F.sum(F.length("piece")) / F.length("candidate")).alias("covered"))
    return found.join(covered, "candidate", "left").withColumn("covered", F.least(F.coalesce("covered", F.lit(0.0)), F.lit(1.0)))


def label_findings(candidates: DataFrame) -> DataFrame:
    """Candidates whose form settles what they are, with ``label`` 1 or 0.

    Issued key forms and values assigned to a credential's name are secrets; plain numbers, parts of paths and strings made of words aren't.
    """
    mixed = F.col("candidate").rlike("[A-Za-z]")
    label = (
        F.when(F.col("candidate").rlike(ISSUED), 1)
        .when(F.col("given") == 1, 1)
        .when(mixed & (F.col("named") == 1) & (F.col("assigned") == 1), 1)
        .when(~mixed | (F.col("in_path") == 1) | (F.col("covered") > 0.5), 0)
    )
    return candidates.withColumn("label", label.cast("double")).where("label is not null")


def score_candidates(candidates: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add ``score``, the forest's chance that a candidate is a secret.

    ``labelled`` are candidates with a ``label``; all of them train the forest.
    Where they don't show both kinds there is nothing to tell apart, and every
    candidate scores 1.  So does every issued key form.
    """
    vector = VectorAssembler(inputCols=_FEATURES, outputCol="_features")
    # In an order of their own, so that the forest doesn't depend on how the texts are stored.
    dealt = labelled.select(*_FEATURES, "label", F.xxhash64("candidate", "doc_id", "word_no").alias("_order"))
    dealt = dealt.repartition("_order").sortWithinPartitions("_order", *_FEATURES)
    examples = vector.transform(dealt).select("_features", "label").checkpoint()
    if examples.select("label").distinct().count() < 2:
        return candidates.withColumn("score", F.lit(1.0))
    forest = RandomForestClassifier(featuresCol="_features", numTrees=20, maxDepth=5, seed=11).fit(examples)
    scored = forest.transform(vector.transform(candidates))
    score = F.when(F.col("candidate").rlike(ISSUED), 1.0).otherwise(vector_to_array("probability")[1])
    return scored.withColumn("score", score).select(*candidates.columns, "score")


def scan_secrets(documents: DataFrame) -> DataFrame:
    """All candidates of ``documents`` with their score and ``is_secret``."""
    # Both the forest and its use read the candidates; the texts are read once.
    candidates = find_candidates(documents).checkpoint()
    scored = score_candidates(candidates, label_findings(candidates))
    return scored.withColumn("is_secret", F.col("score") >= LEAST_SCORE)


def mask_secrets(documents: DataFrame) -> DataFrame:
    """``documents`` with every secret in ``text`` replaced by ``MASK``.

    All rows and columns stay.  What is secret depends on the text alone, so
    findings go back to their texts by hash, whatever the ids of the rows.
    Keys are replaced wherever they stand; other values, which may be common
    words, only where they are candidates.
    """
    found = scan_secrets(documents).where("is_secret").groupBy(F.col("text_hash").alias("_text_hash")).agg(F.collect_set("candidate").alias("_secrets"))
    pieces = _pieces(F.col("text"))
    cut = F.transform(pieces, lambda p: F.concat(p["lead"], F.when(F.array_contains("_secrets", F.concat(p["given"], p["key"])), F.lit(MASK)).otherwise(F.concat(p["given"], p["key"]))))
    n_cut = F.aggregate(pieces, F.lit(0), lambda n, p: n + F.length(p["lead"]) + F.length(p["given"]) + F.length(p["key"]))
    text = F.concat(F.array_join(cut, ""), F.substring("text", n_cut + 1, F.length("text")))
    # Longer keys go first, as a shorter one may be part of them.
    keys = F.array_sort(F.filter("_secrets", lambda s: s.rlike(f"^{KEY}$")), lambda a, b: F.length(b) - F.length(a))
    masked = F.aggregate(keys, text, lambda text, s: F.replace(text, s, F.lit(MASK)))
    columns = [F.when(F.col("_secrets").isNull(), F.col("text")).otherwise(masked).alias("text") if c == "text" else F.col(c) for c in documents.columns]
    return documents.withColumn("_text_hash", F.sha2("text", 256)).join(found, "_text_hash", "left").select(*columns)
