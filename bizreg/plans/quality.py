"""Audit and profile jobs over a registry root.

These answer the questions a data team asks before and after a build: how
many rows went in and came out, which keys are broken, which lookups carry
conflicting labels, which rows arrived late, and how the current snapshot
looks by status, size, month, phone and postal code.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizreg.functions.layouts import (
    CURRENT_SNAPSHOT,
    ENTITY_TABLES,
    LAYOUTS,
    LOOKUP_COLUMNS,
    LOOKUP_TABLES,
    PREVIOUS_SNAPSHOT,
)
from bizreg.operators import audit, conform, drift, enrich, profiles, reports
from bizreg.plans.build import build_inputs
from bizreg.sources.tables import RegistryTables, select_snapshot


def _tables(spark: SparkSession, root: str) -> RegistryTables:
    return RegistryTables(spark, root)


def build_results(spark: SparkSession, root: str, snapshot: str = CURRENT_SNAPSHOT) -> dict[str, DataFrame]:
    """The four results a build publishes, by their published names."""
    tables = _tables(spark, root)
    wide = enrich.registry_wide(build_inputs(tables, snapshot))
    return {
        "registry_wide": wide,
        "company_partners": conform.clean_partners(tables.snapshot("partners", snapshot)),
        "top_municipalities": reports.top_municipalities(wide),
        "top_activities": reports.top_activities(wide),
    }


def audit_output_counts(spark: SparkSession, root: str, snapshot: str = CURRENT_SNAPSHOT) -> DataFrame:
    """Row counts of the four build results."""
    return audit.row_counts(build_results(spark, root, snapshot))


def audit_input_counts(spark: SparkSession, root: str, snapshot: str = CURRENT_SNAPSHOT) -> DataFrame:
    """Distinct projected rows of each cleaned build input (lookups whole)."""
    tables = _tables(spark, root)
    inputs = {
        "establishments": conform.project_establishments(tables.snapshot("establishments", snapshot)),
        "companies": conform.project_companies(tables.snapshot("companies", snapshot)),
        "tax_regime": conform.project_tax_regime(tables.snapshot("tax_regime", snapshot)),
        "partners": conform.project_partners(tables.snapshot("partners", snapshot)),
    }
    inputs.update({name: tables.read(name) for name in LOOKUP_TABLES})
    return audit.distinct_row_counts(inputs)


# Implied unique keys of the tables the build joins.
UNIQUE_KEYS: dict[str, list[str]] = {
    "establishments": ["company_id", "branch_no"],
    "companies": ["company_id"],
    "tax_regime": ["company_id"],
    **{name: [LOOKUP_COLUMNS[name][0]] for name in LOOKUP_TABLES},
}


def check_unique_keys(spark: SparkSession, root: str, snapshot: str = CURRENT_SNAPSHOT) -> DataFrame:
    """Key values that break the implied unique keys (or are NULL)."""
    tables = _tables(spark, root)
    parts = []
    for name, keys in UNIQUE_KEYS.items():
        df = tables.snapshot(name, snapshot) if name in ENTITY_TABLES else tables.read(name)
        parts.append(audit.key_violations(df, name, keys))
    return reduce(DataFrame.unionByName, parts)


def lookup_label_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Lookup codes that carry more than one label."""
    tables = _tables(spark, root)
    return audit.lookup_label_conflicts({name: tables.read(name) for name in LOOKUP_TABLES})


def orphan_establishments(
    spark: SparkSession, root: str, snapshots: tuple[str, ...] = (PREVIOUS_SNAPSHOT, CURRENT_SNAPSHOT)
) -> DataFrame:
    """Establishments whose company is missing from the same snapshot."""
    tables = _tables(spark, root)
    keep = F.col("snapshot").isin(list(snapshots))
    return audit.orphan_establishments(
        tables.read("establishments").where(keep), tables.read("companies").where(keep)
    )


def late_shard_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows loaded after their snapshot's delivery window, per table and snapshot."""
    tables = _tables(spark, root)
    return audit.late_rows_report({name: tables.read(name) for name in ("establishments", "companies", "partners", "tax_regime")})


def registry_number_check_digits(spark: SparkSession, root: str) -> DataFrame:
    """Registry numbers checked against their modulo-11 digits."""
    return profiles.check_digit_report(_tables(spark, root).read("establishments"))


def head_office_consistency(spark: SparkSession, root: str, snapshot: str = CURRENT_SNAPSHOT) -> DataFrame:
    """Companies without exactly one head office in the snapshot."""
    return profiles.head_office_consistency(_tables(spark, root).snapshot("establishments", snapshot))


def establishment_branch_counts(spark: SparkSession, root: str, snapshot: str = CURRENT_SNAPSHOT) -> DataFrame:
    """The 50 companies with the most establishments."""
    return profiles.branch_counts(_tables(spark, root).snapshot("establishments", snapshot))


def openings_by_month(spark: SparkSession, root: str, snapshot: str = CURRENT_SNAPSHOT) -> DataFrame:
    """Establishment openings per month of the snapshot."""
    return profiles.openings_by_month(_tables(spark, root).snapshot("establishments", snapshot))


def branch_openings_by_company_size(spark: SparkSession, root: str, snapshot: str = CURRENT_SNAPSHOT) -> DataFrame:
    """Establishment openings per month and company size class."""
    tables = _tables(spark, root)
    return profiles.openings_by_company_size(
        tables.snapshot("establishments", snapshot), tables.snapshot("companies", snapshot)
    )


def closures_by_month(spark: SparkSession, root: str, snapshot: str = CURRENT_SNAPSHOT) -> DataFrame:
    """Establishment closures per month of the snapshot."""
    return profiles.closures_by_month(_tables(spark, root).snapshot("establishments", snapshot))


def net_openings_by_municipality(spark: SparkSession, root: str, snapshot: str = CURRENT_SNAPSHOT) -> DataFrame:
    """Openings, closures and their difference per municipality and month."""
    tables = _tables(spark, root)
    return profiles.net_openings_by_municipality(
        tables.snapshot("establishments", snapshot), tables.read("municipalities")
    )


def status_profile(spark: SparkSession, root: str, snapshot: str = CURRENT_SNAPSHOT) -> DataFrame:
    """Establishments per registration status, labelled."""
    return profiles.status_profile(_tables(spark, root).snapshot("establishments", snapshot), spark)


def company_size_profile(spark: SparkSession, root: str, snapshot: str = CURRENT_SNAPSHOT) -> DataFrame:
    """Companies per size class, labelled."""
    return profiles.company_size_profile(_tables(spark, root).snapshot("companies", snapshot), spark)


def postal_code_quality(spark: SparkSession, root: str, snapshot: str = CURRENT_SNAPSHOT) -> DataFrame:
    """Missing, short, valid and invalid postal codes per state."""
    return profiles.postal_code_quality(_tables(spark, root).snapshot("establishments", snapshot))


def phone_normalization(spark: SparkSession, root: str) -> DataFrame:
    """Distinct first phones classified and written in international form."""
    return profiles.phone_normalization(_tables(spark, root).read("establishments"))


# Datasets exposed to SQL as views: every stored entity except partners.
VIEW_TABLES = tuple(name for name in LAYOUTS if name != "partners")


def register_views(tables: RegistryTables, names: tuple[str, ...] = VIEW_TABLES) -> list[str]:
    """Register each dataset as a temporary view named after it."""
    for name in names:
        tables.read(name).createOrReplaceTempView(name)
    return list(names)


def source_parquet_views(spark: SparkSession, root: str) -> DataFrame:
    """Each exposed view with its width and its row count as SQL sees it."""
    names = register_views(_tables(spark, root))
    parts = [
        spark.sql(f"SELECT count(*) AS row_count FROM {name}").select(
            F.lit(name).alias("view_name"),
            F.lit(len(spark.table(name).columns)).cast(T.IntegerType()).alias("column_count"),
            "row_count",
        )
        for name in names
    ]
    return reduce(DataFrame.unionByName, parts)


def source_snapshot_select(spark: SparkSession, root: str, snapshot: str | None = CURRENT_SNAPSHOT) -> DataFrame:
    """For each entity table, the snapshot used and its row count."""
    tables = _tables(spark, root)
    parts = []
    for name in ("establishments", "companies", "tax_regime", "partners"):
        rows, used = select_snapshot(tables.read(name), snapshot)
        parts.append(
            rows.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("entity"), F.lit(used).alias("snapshot"), "row_count"
            )
        )
    return reduce(DataFrame.unionByName, parts)


def snapshot_drift_report(
    spark: SparkSession, root: str, before: str = PREVIOUS_SNAPSHOT, after: str = CURRENT_SNAPSHOT
) -> DataFrame:
    """How far the values of every delivered column shifted between snapshots."""
    tables = _tables(spark, root)
    return drift.column_drift({name: tables.read(name) for name in ENTITY_TABLES}, before, after)
