"""Telling people with the same name apart, across companies.

Persons are delivered without a usable number, so a name is all that links the
partners of different companies, and common names mislead.  Whether two
partners of one name are one person is judged by what else agrees: age band,
town, activity and e-mail address of the companies.  How much each of these
tells is learned from the data without labels: by how often it agrees between
any two partners, and how much more often between those of one name.

No pairs are formed.  How many pairs of a name agree on some attributes follows
from the sizes of the groups that share their values, and partners that agree
on enough form a group as a whole, so a very common name costs no more than
many rare ones.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizreg.functions.columns import normalize_email
from bizreg.operators.enrich import salted_join
from bizreg.operators.graph import component_labels
from bizreg.operators.name_search import words_of
from bizreg.operators.partners import INDIVIDUAL_KINDS
from bizreg.session import shared_dir

ATTRIBUTES = ("age_band_code", "town", "activity", "email")
MASKS = range(1 << len(ATTRIBUTES))
#: Two partners are one person from this chance on.
LEAST_CHANCE = 0.5
#: How often one person's age band agrees: always within a snapshot, but for errors.
SAME_AGE = 0.98


def person_records(partners: DataFrame, establishments: DataFrame) -> DataFrame:
    """One row per person's name and company: (name, company_id) and ``ATTRIBUTES``.

    Attributes of a company are those of its lowest branch; an unknown age
    (band 0) is NULL.  Partners without a name or company are left out.
    """
    place = establishments.where("company_id is not null").groupBy("company_id").agg(F.min(F.struct(
        "branch_no", F.col("municipality_code").alias("town"), F.col("activity_code").alias("activity"), normalize_email("email").alias("email"),
    )).alias("head")).select("company_id", "head.town", "head.activity", "head.email")
    people = (
        partners.where(F.col("partner_kind").isin(*INDIVIDUAL_KINDS) & F.col("company_id").isNotNull())
        .select(F.array_join(words_of("partner_name"), " ").alias("name"), "company_id", F.nullif("age_band_code", F.lit(0)).alias("age_band_code"))
        .where("name != ''").groupBy("name", "company_id").agg(F.max("age_band_code").alias("age_band_code"))
    )
    return salted_join(people, place, "company_id", "left").select("name", "company_id", *[F.col(a).cast("string").alias(a) for a in ATTRIBUTES])


def _shared_values(mask: Column) -> Column:
    """The values of the attributes in ``mask`` as one text; NULL if one is missing."""
    chosen = [F.when(mask.bitwiseAND(1 << i) == 0, F.lit("")).otherwise(F.col(a)) for i, a in enumerate(ATTRIBUTES)]
    return F.when(~F.exists(F.array(*chosen), lambda v: v.isNull()), F.to_json(F.array(*chosen)))


def _pairs() -> Column:
    """Pairs within groups of ``n`` records, summed."""
    return F.sum(F.col("n") * (F.col("n") - 1) / 2)


def agreement_by_chance(records: DataFrame) -> np.ndarray:
    """How often each attribute agrees between any two records."""
    total = records.count()
    values = records.select(F.posexplode(F.array(*ATTRIBUTES)).alias("attribute", "value")).where("value is not null")
    pairs = values.groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("n")).groupBy("attribute").agg(_pairs().alias("pairs")).collect()
    found = {r["attribute"]: r["pairs"] for r in pairs}
    rates = np.array([found.get(i, 0) for i in range(len(ATTRIBUTES))]) / max(1, total * (total - 1) / 2)
    return np.clip(rates, 1e-9, 1 - 1e-9)


def pairs_by_agreement(named: DataFrame) -> dict[int, np.ndarray]:
    """Per band of names: how many pairs of equal names agree on exactly each mask.

    ``named`` holds records with the ``band`` of their name.
    """
    masked = named.withColumn("mask", F.explode(F.array(*map(F.lit, MASKS)))).withColumn("values", _shared_values(F.col("mask")))
    groups = masked.where("values is not null").groupBy("band", "mask", "name", "values").agg(F.count(F.lit(1)).alias("n"))
    counts: dict[int, np.ndarray] = {}
    for row in groups.groupBy("band", "mask").agg(_pairs().alias("pairs")).collect():
        counts.setdefault(row["band"], np.zeros(len(MASKS)))[row["mask"]] = row["pairs"]
    for exact in counts.values():
        # So far a mask counts pairs that agree on more as well.
        for bit in range(len(ATTRIBUTES)):
            for mask in MASKS:
                if not mask >> bit & 1:
                    exact[mask] -= exact[mask | 1 << bit]
    return counts


def chances(pairs: dict[int, np.ndarray], by_chance: np.ndarray, rounds: int = 300) -> dict[int, np.ndarray]:
    """Per band, the chance that two records of one name that agree on exactly a mask are one person.

    Expectation maximisation: the share of same-person pairs is learned for
    each band, since common names belong to many people, and how often the
    companies of one person agree for all bands together.  An attribute that
    agrees no more often than by chance ends up telling nothing.
    """
    if not pairs:
        return {}
    counts = np.stack(list(pairs.values()))
    agrees = np.array([[mask >> i & 1 for i in range(len(ATTRIBUTES))] for mask in MASKS], dtype=float)
    likelihood = lambda rates: np.exp(agrees @ np.log(rates) + (1 - agrees) @ np.log(1 - rates))
    # As if every other pair of equal names were one person's.
    within, share = 2 * (counts.sum(0) @ agrees) / max(1, counts.sum()) - by_chance, np.full((len(counts), 1), 0.5)
    for _ in range(rounds):
        within[0] = SAME_AGE
        same = share * likelihood(np.clip(within, by_chance, 1 - 1e-9))
        chance = same / (same + (1 - share) * likelihood(by_chance))
        matched = counts * chance
        share = (matched.sum(1, keepdims=True) + 1) / (counts.sum(1, keepdims=True) + 2)
        within = matched.sum(0) @ agrees / max(matched.sum(), 1e-9)
    return dict(zip(pairs, chance, strict=True))


def sufficient_masks(chance: np.ndarray, least: float = LEAST_CHANCE) -> list[int]:
    """The smallest masks whose agreement is enough; agreeing on more never lowers a chance."""
    enough = [m for m in MASKS if chance[m] >= least]
    return [m for m in enough if not any(o != m and o & m == o for o in enough)]


def same_people(partners: DataFrame, establishments: DataFrame, least_chance: float = LEAST_CHANCE) -> DataFrame:
    """Which partners of different companies are the same person.

    Returns one row per person's name (lower case, no accents) and company:
    ``first_company_id``, the smallest company of the same person, tells people
    of one name apart, and ``n_companies`` counts the person's companies.
    People are joined through chains: if A is B and B is C, A is C.
    """
    spark = partners.sparkSession
    shared_dir(spark)
    records = person_records(partners, establishments).withColumn("record", F.monotonically_increasing_id()).checkpoint()
    names = records.groupBy("name").agg(F.floor(F.log2(F.count(F.lit(1)))).cast("int").alias("band")).where("band > 0")
    named = salted_join(records, names, "name", "inner").checkpoint()
    learned = chances(pairs_by_agreement(named), agreement_by_chance(records))
    rules = [(band, mask) for band, chance in learned.items() for mask in sufficient_masks(chance, least_chance)]
    # At most a few rules for each power of two.
    ruled = named.join(F.broadcast(spark.createDataFrame(rules, "band int, mask int")), "band")
    grouped = ruled.withColumn("values", _shared_values(F.col("mask"))).where("values is not null").select(
        "record", F.to_json(F.struct("name", "mask", "values")).alias("group"))
    roots = grouped.groupBy("group").agg(F.min("record").alias("root"), F.count(F.lit(1)).alias("n")).where("n > 1").select("group", "root")
    labels = component_labels(salted_join(grouped, roots, "group", "inner"), "record", "root").withColumnRenamed("node", "record")
    people = records.select("record", "name", "company_id").join(labels, "record", "left").withColumn("person", F.coalesce("label", "record")).drop("label")
    sizes = people.groupBy("person").agg(F.min("company_id").alias("first_company_id"), F.count(F.lit(1)).alias("n_companies"))
    return salted_join(people, sizes, "person", "inner").select("name", "company_id", "first_company_id", "n_companies")
