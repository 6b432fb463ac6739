"""One nested record per company, for look-ups by company number."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizreg.functions.columns import coerce_company_id, strip_whitespace


def smallest_labels(lookup: DataFrame) -> DataFrame:
    """A (code, label) lookup with one row per code: its smallest label."""
    code, label = lookup.columns[:2]
    return lookup.where(F.col(code).isNotNull()).groupBy(code).agg(F.min(label).alias(label))


def company_records(
    companies: DataFrame, establishments: DataFrame, partners: DataFrame, tax_regime: DataFrame,
    municipalities: DataFrame, activities: DataFrame, qualifications: DataFrame,
) -> DataFrame:
    """Names, establishments, partners and tax options of every company.

    Entries of all tables are stacked and gathered in one aggregate.  Lists
    are sorted, complete and free of repeats.
    """
    branches = (
        establishments.join(smallest_labels(municipalities), "municipality_code", "left")
        .join(smallest_labels(activities), "activity_code", "left")
        .select("company_id", F.struct("branch_no", "check_digits", "trade_name", "status_code", "start_date",
                                       "activity_name", "municipality_name", "state").alias("establishment"))
    )
    people = partners.join(smallest_labels(qualifications), "qualification_code", "left").select(
        "company_id", F.struct("partner_name", "partner_tax_id", "qualification_name").alias("partner"))
    options = tax_regime.select(
        coerce_company_id("company_id").alias("company_id"), _chosen("simples_flag").alias("simples"), _chosen("mei_flag").alias("mei"))
    listed = F.lit(True).alias("listed")
    entries = (
        companies.select("company_id", "legal_name", listed)
        .unionByName(branches.select("*", listed), allowMissingColumns=True)
        .unionByName(people.select("*", listed), allowMissingColumns=True)
        .unionByName(options, allowMissingColumns=True)
    )
    gathered = entries.where("company_id is not null").groupBy("company_id").agg(
        *[F.sort_array(F.collect_set(c)).alias(name) for c, name in
          (("legal_name", "legal_names"), ("establishment", "establishments"), ("partner", "partners"))],
        *[F.coalesce(F.bool_or(c), F.lit(False)).alias(f"in_{c}") for c in ("simples", "mei")],
        F.bool_or("listed").alias("listed"),
    )
    return gathered.where("listed").drop("listed")


def _chosen(flag: str) -> Column:
    return F.upper(strip_whitespace(flag)) == "S"
