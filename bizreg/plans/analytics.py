"""Analytic jobs over a registry root: approximate aggregates, near-duplicate
names and learned models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bizreg.functions.layouts import CURRENT_SNAPSHOT
from bizreg.operators import enrich, models, name_search, names, sketches
from bizreg.plans.build import build_inputs
from bizreg.session import scratch_dir
from bizreg.sources.tables import RegistryTables

# Searches with accents, repeated and unknown words, and without any word.
SEARCHES = (
    "aurora magazine", "Móveis Ipê", "IPE moveis MOVEIS", "oficina bicicletas farol ltda", "Antônio Araujo",
    "holding boreal", "loja xyzzy", "???",
)


def _tables(spark: SparkSession, root: str) -> RegistryTables:
    return RegistryTables(spark, root)


def approx_capital_quantiles_by_nature(spark: SparkSession, root: str, snapshot: str = CURRENT_SNAPSHOT) -> DataFrame:
    """Median and 90th percentile of share capital per legal nature (mergeable sketch)."""
    return sketches.capital_quantiles(_tables(spark, root).snapshot("companies", snapshot))


def approx_heavy_hitter_emails(spark: SparkSession, root: str, snapshot: str = CURRENT_SNAPSHOT) -> DataFrame:
    """Addresses used by at least 0.1% of the snapshot's establishment rows."""
    return sketches.heavy_hitter_emails(_tables(spark, root).snapshot("establishments", snapshot))


def similar_company_names(spark: SparkSession, root: str, snapshot: str = CURRENT_SNAPSHOT) -> DataFrame:
    """Companies whose legal name is the same as, or much like, another company's."""
    return names.similar_names(_tables(spark, root).snapshot("companies", snapshot))


def company_name_search(
    spark: SparkSession, root: str, searches: tuple[str, ...] = SEARCHES, snapshot: str = CURRENT_SNAPSHOT, index_dir: str | None = None
) -> DataFrame:
    """Index the companies of a snapshot by name and answer ``searches`` from it.

    The index stays below ``index_dir`` (by default a fresh folder in the
    session's shared folder), where later searches can use it.
    """
    tables = _tables(spark, root)
    folder = index_dir or scratch_dir(spark, "name-index")
    name_search.write_index(tables.snapshot("companies", snapshot), tables.snapshot("establishments", snapshot), folder)
    return name_search.search(spark, folder, list(searches))


def closure_risk_model(spark: SparkSession, root: str, snapshot: str = CURRENT_SNAPSHOT) -> DataFrame:
    """Held-out establishments scored with their learned chance of being closed."""
    wide = enrich.registry_wide(build_inputs(_tables(spark, root), snapshot))
    return models.closure_risk(wide)


def activity_from_trade_name(spark: SparkSession, root: str, snapshot: str = CURRENT_SNAPSHOT) -> DataFrame:
    """Held-out establishments with an activity suggested from their trade name."""
    return models.activity_from_trade_name(_tables(spark, root).snapshot("establishments", snapshot))
