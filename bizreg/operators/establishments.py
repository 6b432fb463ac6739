"""What establishments do and how long they last: declared activities,
activities declared together, survival by opening year, and versions over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizreg.functions.columns import valid_yyyymmdd
from bizreg.functions.layouts import CLOSED_STATUS

KEY = ["company_id", "branch_no"]
STATE = ["status_code", "activity_code", "municipality_code"]


def _keyed(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("company_id").isNotNull() & F.col("branch_no").isNotNull())


def declared_activities(establishments: DataFrame, secondary: DataFrame) -> DataFrame:
    """One row per establishment and activity code, with ``is_main``.

    Secondary codes are the positive integers among the comma-separated parts
    of ``activity_codes``; blanks and leading zeros don't matter.
    """
    main = _keyed(establishments).where("activity_code is not null").select(*KEY, "activity_code", F.lit(True).alias("is_main"))
    part = F.trim("part")
    others = (
        _keyed(secondary).select(*KEY, F.explode(F.split("activity_codes", ",")).alias("part"))
        .select(*KEY, F.when(part.rlike(r"^[0-9]+\z"), part.try_cast("int")).alias("activity_code"), F.lit(False).alias("is_main"))
        .where("activity_code > 0")
    )
    return main.unionByName(others).groupBy(*KEY, "activity_code").agg(F.bool_or("is_main").alias("is_main"))


def related_activities(declared: DataFrame) -> DataFrame:
    """Pairs of activities that establishments declare together, and their lift.

    Establishments with the same activities are counted first, so pairs are
    formed once per distinct combination and not once per establishment.
    """
    combinations = (
        declared.groupBy(*KEY).agg(F.sort_array(F.collect_set("activity_code")).alias("codes"))
        .groupBy("codes").agg(F.count(F.lit(1)).alias("n"))
    )
    total = combinations.agg(F.sum("n")).first()[0] or 0
    single = combinations.select(F.explode("codes").alias("code"), "n").groupBy("code").agg(F.sum("n").alias("n"))
    pairs = (
        combinations.select("n", "codes", F.posexplode("codes").alias("at", "activity_a"))
        .select("n", "activity_a", F.explode(F.slice("codes", F.col("at") + 2, F.size("codes"))).alias("activity_b"))
        .groupBy("activity_a", "activity_b").agg(F.sum("n").alias("together"))
    )
    expected = F.col("n_a").cast("double") * F.col("n_b")
    return (
        pairs.join(single.select(F.col("code").alias("activity_a"), F.col("n").alias("n_a")), "activity_a")
        .join(single.select(F.col("code").alias("activity_b"), F.col("n").alias("n_b")), "activity_b")
        .select("activity_a", "activity_b", "together", (F.col("together").cast("double") * total / expected).alias("lift"))
    )


def survival(establishments: DataFrame, last_year: int) -> DataFrame:
    """Share of the establishments opened in a year that is still open later.

    Counts only establishments with a valid opening date and, if closed, a
    valid closing date.  One row per opening year up to ``last_year`` and
    number of years that had passed by then.
    """
    closed = F.col("status_code") == CLOSED_STATUS
    year = lambda date, when: F.min(F.when(when & valid_yyyymmdd(date), F.floor(F.col(date) / 10000))).cast("int")
    lives = _keyed(establishments).groupBy(*KEY).agg(
        year("start_date", F.lit(True)).alias("opening_year"), year("status_date", closed).alias("closing_year"),
        F.coalesce(F.bool_or(closed), F.lit(False)).alias("closed"),
    )
    cohorts = (
        lives.where((F.col("opening_year") <= last_year) & (~F.col("closed") | F.col("closing_year").isNotNull()))
        .groupBy("opening_year", "closing_year").agg(F.count(F.lit(1)).alias("n"))
    )
    alive = F.col("closing_year").isNull() | (F.col("closing_year") > F.col("opening_year") + F.col("years"))
    return (
        cohorts.withColumn("years", F.explode(F.sequence(F.lit(0), F.lit(last_year) - F.col("opening_year"))))
        .groupBy("opening_year", "years")
        .agg(F.sum("n").alias("opened"), F.sum(F.when(alive, F.col("n")).otherwise(0)).alias("surviving"))
        .withColumn("survival_rate", F.col("surviving") / F.col("opened"))
    )


def snapshot_states(rows: DataFrame) -> DataFrame:
    """The largest value of each state column per establishment and snapshot.

    Takes establishment rows or earlier states, so states of late rows are
    merged by stacking both and calling this again.
    """
    return rows.where(F.col("snapshot").rlike(r"^[0-9]{4}\z")).groupBy(*KEY, "snapshot").agg(*[F.max(c).alias(c) for c in STATE])


def versions(states: DataFrame) -> DataFrame:
    """Runs of consecutive snapshots in which an establishment's state held."""
    # One value per month of deliveries.
    months = sorted(r[0] for r in states.select("snapshot").distinct().collect())
    place = F.array_position(F.array(*map(F.lit, months)).cast("array<string>"), F.col("snapshot"))
    by_key = Window.partitionBy(*KEY).orderBy("_place")
    before = F.lag(F.struct("_place", *STATE)).over(by_key)
    same = before["_place"].eqNullSafe(F.col("_place") - 1)
    for c in STATE:
        same &= before[c].eqNullSafe(F.col(c))
    return (
        _keyed(states).withColumn("_place", place).withColumn("_begins", (~same).cast("int"))
        .withColumn("_run", F.sum("_begins").over(by_key)).groupBy(*KEY, "_run", *STATE)
        .agg(F.min("snapshot").alias("valid_from"), F.max("snapshot").alias("valid_to"))
        .select(*KEY, "valid_from", "valid_to", (F.col("valid_to") == F.lit(months[-1] if months else None)).alias("is_current"), *STATE)
    )
