"""Reports over the published partner list.

A partner is identified by its tax id when it has one (partner companies),
else by its trimmed, upper-cased name (persons, whose numbers arrive masked,
and foreigners), so same-named persons merge.  Counts of distinct companies
are computed by aggregating per (partner, company) first and per partner
second; a holding that is partner of many companies is then one partial row
per task, not one task's worth of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizreg.functions.columns import strip_whitespace
from bizreg.functions.layouts import RANKING_SIZE
from bizreg.operators.enrich import salted_join

#: Kinds of partners that are not companies: persons and foreign partners.
INDIVIDUAL_KINDS = (2, 3)


def partner_key() -> Column:
    """Tax id as text when present, else the trimmed, upper-cased name."""
    name = F.upper(strip_whitespace("partner_name"))
    return F.coalesce(F.col("partner_tax_id").cast("string"), name)


def partner_portfolio(company_partners: DataFrame, k: int = RANKING_SIZE) -> DataFrame:
    """The ``k`` partners present in the most companies, with a representative
    name (smallest by code point); ties broken by partner key."""
    keyed = company_partners.where(F.col("company_id").isNotNull()).select(
        partner_key().alias("partner_key"), "company_id", "partner_name"
    ).where(F.col("partner_key").isNotNull())
    per_company = keyed.groupBy("partner_key", "company_id").agg(F.min("partner_name").alias("partner_name"))
    per_partner = per_company.groupBy("partner_key").agg(
        F.min("partner_name").alias("partner_name"), F.count(F.lit(1)).alias("company_count")
    )
    return per_partner.orderBy(F.desc("company_count"), F.asc("partner_key")).limit(k)


def age_profile(partners: DataFrame, qualifications: DataFrame) -> DataFrame:
    """Distinct (company, partner) pairs per age band and qualification, with
    the qualification's smallest label; a partner with two bands or
    qualifications in one company counts under each."""
    pairs = (
        partners.where(F.col("company_id").isNotNull())
        .select("company_id", partner_key().alias("partner_key"), "age_band_code", "qualification_code")
        .where(F.col("partner_key").isNotNull())
        .distinct()
    )
    counts = pairs.groupBy("age_band_code", "qualification_code").agg(F.count(F.lit(1)).alias("partners"))
    labels = smallest_label(qualifications, "qualification_code", "qualification_name")
    return counts.join(labels, "qualification_code", "left").select(
        "age_band_code", "qualification_code", "qualification_name", "partners"
    )


def partner_changes(partners: DataFrame, before: str, after: str) -> DataFrame:
    """Partners that joined or left each company between two snapshots.

    A partner is its partner key (tax id, else trimmed upper-case name);
    'joined' when the (company, partner) pair is delivered only in ``after``,
    'left' when only in ``before``.  One aggregate over the pairs of both
    snapshots, no join.
    """
    pairs = partners.where(F.col("company_id").isNotNull() & F.col("snapshot").isin(before, after)).select(
        "company_id", partner_key().alias("partner_key"), "partner_name", "snapshot"
    ).where(F.col("partner_key").isNotNull())
    seen = pairs.groupBy("company_id", "partner_key").agg(
        F.max(F.col("snapshot") == before).alias("in_before"),
        F.max(F.col("snapshot") == after).alias("in_after"),
        F.min("partner_name").alias("partner_name"),
    )
    change = F.when(F.col("in_after") & ~F.col("in_before"), "joined").when(
        F.col("in_before") & ~F.col("in_after"), "left"
    )
    return seen.select("company_id", "partner_key", "partner_name", change.alias("change")).where(
        F.col("change").isNotNull()
    )


def smallest_label(lookup: DataFrame, code: str, label: str) -> DataFrame:
    """One row per lookup code with its smallest non-NULL label."""
    return lookup.where(F.col(code).isNotNull()).groupBy(code).agg(F.min(label).alias(label))


def qualification_profile(company_partners: DataFrame, qualifications: DataFrame) -> DataFrame:
    """Partner rows per qualification code (NULL included), with its label."""
    counts = company_partners.groupBy("qualification_code").agg(F.count(F.lit(1)).alias("partner_rows"))
    labels = smallest_label(qualifications, "qualification_code", "qualification_name")
    return counts.join(labels, "qualification_code", "left").select(
        "qualification_code", "qualification_name", "partner_rows"
    )


def foreign_partners_by_country(partners: DataFrame, countries: DataFrame) -> DataFrame:
    """Foreign partners (kind 3) per country: distinct (company, name) pairs
    and distinct companies, with the country name."""
    triples = (
        partners.where(F.col("partner_kind") == 3)
        .select("country_code", "company_id", "partner_name")
        .distinct()
    )
    per_company = triples.groupBy("country_code", "company_id").agg(F.count(F.lit(1)).alias("pairs"))
    counts = per_company.groupBy("country_code").agg(
        F.sum("pairs").alias("partner_count"), F.count("company_id").alias("company_count")
    )
    labels = smallest_label(countries, "country_code", "country_name")
    return counts.join(labels, "country_code", "left").select(
        "country_code", "country_name", "partner_count", "company_count"
    )


def approx_distinct_partners_by_state(
    establishments: DataFrame, company_partners: DataFrame, relative_error: float = 0.01
) -> DataFrame:
    """Estimated distinct partners of the companies with establishments in
    each state (HyperLogLog++, mergeable partial sketches per task).

    States whose companies have no partner estimate 0.
    """
    states = establishments.select("state", "company_id").distinct()
    keys = (
        company_partners.where(F.col("company_id").isNotNull())
        .select("company_id", partner_key().alias("partner_key"))
        .where(F.col("partner_key").isNotNull())
        .distinct()
    )
    # A company has at most one row per state but may have very many partners,
    # so the partner side is the one salted.
    matched = salted_join(keys, states, "company_id", "inner")
    with_partners = matched.select("state", "partner_key")
    without = states.join(keys.select("company_id").distinct(), "company_id", "left_anti").select(
        "state", F.lit(None).cast(T.StringType()).alias("partner_key")
    )
    joined = with_partners.unionByName(without)
    return joined.groupBy("state").agg(
        F.approx_count_distinct("partner_key", relative_error).cast("double").alias("approx_partners")
    )


def individuals(partners: DataFrame) -> DataFrame:
    """Distinct (company_id, person_name) of persons and foreign partners."""
    name = F.upper(F.trim("partner_name"))
    return (
        partners.where(F.col("company_id").isNotNull() & F.col("partner_kind").isin(*INDIVIDUAL_KINDS))
        .select("company_id", name.alias("person_name")).where("person_name != ''").distinct()
    )


def beneficial_owners(people: DataFrame, chains: DataFrame) -> DataFrame:
    """Individuals of each company itself (depth 0) or of its owners, each at
    the smallest depth.  An owner of very many companies is salted."""
    through_owners = salted_join(
        chains, people.withColumnRenamed("company_id", "owner_id"), "owner_id", "inner"
    ).select("company_id", "person_name", "depth")
    return (
        people.withColumn("depth", F.lit(0)).unionByName(through_owners)
        .groupBy("company_id", "person_name").agg(F.min("depth").alias("depth"))
    )
