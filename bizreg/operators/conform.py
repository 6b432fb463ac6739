"""Cleaning the delivered entities before they are joined.

Each entity is projected to the columns the build uses and then stripped of
rows that are equal after that projection (NULL equal to NULL).  The
projection comes first on purpose: it also defines what counts as a repeated
delivery, and it lets the scan read only those columns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizreg.functions.columns import coerce_company_id
from bizreg.functions.layouts import (
    COMPANY_COLUMNS,
    ESTABLISHMENT_COLUMNS,
    LOOKUP_COLUMNS,
    PARTNER_COLUMNS,
    TAX_REGIME_COLUMNS,
)


def project_establishments(establishments: DataFrame) -> DataFrame:
    """Identifiers, trade name, status, dates, main activity, part of the
    address, first phone and e-mail (16 columns), repeated rows kept."""
    return establishments.select(*ESTABLISHMENT_COLUMNS)


def project_companies(companies: DataFrame) -> DataFrame:
    """Company id, legal name, size code and legal nature."""
    return companies.select(*COMPANY_COLUMNS)


def project_tax_regime(tax_regime: DataFrame) -> DataFrame:
    """Company id as delivered text, Simples flag and MEI flag."""
    return tax_regime.select(*TAX_REGIME_COLUMNS)


def project_partners(partners: DataFrame) -> DataFrame:
    """Company id, partner name, partner tax id and qualification."""
    return partners.select(*PARTNER_COLUMNS)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Whole-row distinct; NULLs compare equal and text compares exactly.

    Spark plans this as a partial aggregate before the shuffle, so repeated
    deliveries collapse on the map side and a heavily repeated row never
    reaches one task in full.
    """
    return df.distinct()


def clean_establishments(establishments: DataFrame) -> DataFrame:
    """Projected establishments with repeated rows removed."""
    return distinct_rows(project_establishments(establishments))


def clean_companies(companies: DataFrame) -> DataFrame:
    """Projected companies with repeated rows removed (company versions kept)."""
    return distinct_rows(project_companies(companies))


def clean_partners(partners: DataFrame) -> DataFrame:
    """The published partner list: distinct projected partner rows."""
    return distinct_rows(project_partners(partners))


def clean_tax_regime(tax_regime: DataFrame) -> DataFrame:
    """Distinct tax rows, deduplicated as delivered text, then keyed by the
    integer company id (an unreadable id becomes NULL and matches nothing)."""
    return distinct_rows(project_tax_regime(tax_regime)).select(
        coerce_company_id("company_id").alias("company_id"), "simples_flag", "mei_flag"
    )


def company_id_readings(tax_regime: DataFrame) -> DataFrame:
    """Each distinct delivered company id text with the integer it reads as."""
    return (
        tax_regime.select(F.col("company_id").alias("company_id_text"))
        .distinct()
        .select("company_id_text", coerce_company_id("company_id_text").alias("company_id"))
    )


def lookup_entries(name: str, lookup: DataFrame) -> DataFrame:
    """A lookup as (lookup, code, label) rows, repeated rows kept."""
    code, label = LOOKUP_COLUMNS[name]
    return lookup.select(
        F.lit(name).alias("lookup"),
        F.col(code).cast(T.IntegerType()).alias("code"),
        F.col(label).alias("label"),
    )


def distinct_lookups(lookups: dict[str, DataFrame]) -> DataFrame:
    """Distinct (lookup, code, label) rows over several lookups.

    Codes with two labels keep both rows; an all-NULL row appears once.
    """
    parts = [lookup_entries(name, df) for name, df in lookups.items()]
    return distinct_rows(reduce(DataFrame.unionByName, parts))
