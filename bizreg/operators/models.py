"""Learned models over the registry, trained and applied with Spark ML.

* Closure risk: a random forest (Spark ML) on an establishment's profile
  (age, activity division, company size and legal nature, tax options,
  state, municipality, branch number) predicts whether it is closed.
* Activity from trade name: a word-to-activity table learned by aggregation
  suggests the main activity from the most telling word of the trade name.

Examples are split by company id (``company_id mod 10``), so all branches of
a company fall on the same side and the held-out score is honest.  Training
and scoring are distributed jobs; the driver holds only model parameters
and single scalars.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizreg.functions.columns import valid_yyyymmdd
from bizreg.functions.layouts import CLOSED_STATUS
from bizreg.operators.enrich import salted_join
from bizreg.operators.names import ACCENTED, PLAIN
from bizreg.session import shared_dir

TEST_FOLD = 0


def is_test(company_id: str = "company_id") -> F.Column:
    """True for held-out examples: company ids ending in 0."""
    return F.pmod(F.col(company_id), F.lit(10)) == TEST_FOLD


def closure_examples(wide: DataFrame) -> DataFrame:
    """One example per (company_id, branch_no) with a known status: label 1
    when some row of it is closed, and its profile features."""
    rows = wide.where(F.col("status_code").isNotNull())
    start_year = F.when(valid_yyyymmdd("start_date"), F.floor(F.col("start_date") / 10000))
    return rows.groupBy("company_id", "branch_no").agg(
        F.max((F.col("status_code") == CLOSED_STATUS).cast(T.DoubleType())).alias("label"),
        F.min(start_year).cast(T.DoubleType()).alias("start_year"),
        F.min(F.floor(F.col("activity_code") / 100000)).cast(T.DoubleType()).alias("activity_division"),
        F.min("size_code").cast(T.DoubleType()).alias("size_code"),
        F.min("legal_nature_code").cast(T.DoubleType()).alias("legal_nature_code"),
        F.max((F.col("simples_flag") == "S").cast(T.DoubleType())).alias("simples"),
        F.max((F.col("mei_flag") == "S").cast(T.DoubleType())).alias("mei"),
        F.min("state").alias("state"),
        F.min("municipality_code").cast(T.DoubleType()).alias("municipality_code"),
    )


def closure_risk(wide: DataFrame, seed: int = 7) -> DataFrame:
    """Train on the training folds and return (company_id, branch_no,
    p_closed) for the held-out examples."""
    examples = closure_examples(wide).fillna(-1.0, subset=[
        "start_year", "activity_division", "size_code", "legal_nature_code", "municipality_code"
    ])
    branch = F.log1p(F.col("branch_no").cast(T.DoubleType()))
    examples = examples.withColumn("branch_scale", F.coalesce(branch, F.lit(0.0)))
    # Training passes over the examples once per tree level; a reliable
    # checkpoint keeps them from re-running the wide-table joins each time.
    shared_dir(examples.sparkSession)
    examples = examples.checkpoint(eager=True)
    state = StringIndexer(inputCol="state", outputCol="state_index", handleInvalid="keep")
    features = VectorAssembler(
        inputCols=[
            "start_year",
            "activity_division",
            "size_code",
            "legal_nature_code",
            "simples",
            "mei",
            "state_index",
            "branch_scale",
            "municipality_code",
        ],
        outputCol="features",
    )
    trees = RandomForestClassifier(numTrees=30, maxDepth=6, maxBins=64, minInstancesPerNode=5, seed=seed)
    model = Pipeline(stages=[state, features, trees]).fit(examples.where(~is_test()))
    scored = model.transform(examples.where(is_test()))
    return scored.select(
        "company_id", "branch_no", vector_to_array("probability")[1].alias("p_closed")
    )


def normalized_text(column: str) -> F.Column:
    """Lower case, accents removed, surrounding spaces dropped."""
    return F.trim(F.lower(F.translate(F.col(column), ACCENTED, PLAIN)))


def activity_examples(establishments: DataFrame) -> DataFrame:
    """Distinct (company, branch, trade name, activity) examples with name and code present."""
    return (
        establishments.where(F.col("trade_name").isNotNull() & F.col("activity_code").isNotNull())
        .select("company_id", "branch_no", "trade_name", "activity_code")
        .distinct()
    )


def name_words(column: str = "trade_name") -> F.Column:
    """Distinct words of a normalized name."""
    words = F.split(normalized_text(column), "[^a-z0-9]+")
    return F.array_distinct(F.filter(words, lambda w: w != ""))


# Strength of the prior that pulls a word's activity toward activities that
# are common overall, in examples.
ACTIVITY_PRIOR = 10.0


def word_activity_model(train: DataFrame, prior: float = ACTIVITY_PRIOR) -> DataFrame:
    """Learn, for every word of the training trade names, the activity it
    points to and how concentrated its examples are on that activity.

    Per word: activity = argmax over activities of (examples with the word and
    the activity + prior x the activity's overall share); concentration =
    examples on the word's top activity / (examples with the word + 1).
    Product words ('joias', 'embalagens') concentrate on few activities;
    brand and filler words spread over many and score low.  Everything is an
    aggregate over (word, activity) pairs, computed partially per task.
    """
    total = train.agg(F.count(F.lit(1))).first()[0]
    shares = train.groupBy("activity_code").agg((F.count(F.lit(1)) / F.lit(total)).alias("share"))
    pairs = train.select("activity_code", F.explode(name_words()).alias("word"))
    counts = pairs.groupBy("word", "activity_code").agg(F.count(F.lit(1)).alias("n"))
    scored = counts.join(shares, "activity_code").withColumn("score", F.col("n") + F.lit(prior) * F.col("share"))
    return scored.groupBy("word").agg(
        F.max_by("activity_code", F.struct("score", F.col("activity_code") * -1)).alias("activity"),
        F.max("n").alias("top_n"),
        F.sum("n").alias("word_n"),
    ).select("word", "activity", (F.col("top_n") / (F.col("word_n") + 1)).alias("concentration"), "word_n")


def activity_from_trade_name(establishments: DataFrame, prior: float = ACTIVITY_PRIOR) -> DataFrame:
    """Train on the training folds and suggest an activity code for each
    held-out (company_id, branch_no, trade_name, activity_code) example.

    The suggestion is the activity of the example's most concentrated known
    word; an example without a known word gets the most frequent training
    activity, so every suggestion is a code seen in training.
    """
    examples = activity_examples(establishments)
    train = examples.where(~is_test())
    test = examples.where(is_test())
    model = word_activity_model(train, prior)
    fallback = (
        train.groupBy("activity_code")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc("activity_code"))
        .first()["activity_code"]
    )
    keys = ["company_id", "branch_no", "trade_name", "activity_code"]
    words = test.select(*keys, F.explode_outer(name_words()).alias("word"))
    matched = salted_join(words, model, "word", "left")
    best = matched.groupBy(*keys).agg(
        F.max_by("activity", F.struct("concentration", "word_n", F.col("word"))).alias("best")
    )
    return best.select(
        *keys, F.coalesce(F.col("best"), F.lit(fallback)).cast(T.IntegerType()).alias("predicted_activity_code")
    )
