"""Snapshot history jobs over a registry root: change data, new companies,
the keyed current-state table, incremental refresh of the wide table and
tax-regime membership on a date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bizreg.functions.columns import coerce_company_id
from bizreg.functions.layouts import CURRENT_SNAPSHOT, PREVIOUS_SNAPSHOT
from bizreg.operators import enrich, history
from bizreg.plans.build import build_inputs
from bizreg.session import scratch_dir
from bizreg.sinks.lake import write_version
from bizreg.sinks.layers import LayeredTable
from bizreg.sources.tables import RegistryTables


def _tables(spark: SparkSession, root: str) -> RegistryTables:
    return RegistryTables(spark, root)


def snapshot_diff(
    spark: SparkSession, root: str, before: str = PREVIOUS_SNAPSHOT, after: str = CURRENT_SNAPSHOT
) -> DataFrame:
    """Establishments added, removed or changed between two snapshots."""
    return history.snapshot_diff(_tables(spark, root).read("establishments"), before, after)


def new_companies_since(
    spark: SparkSession, root: str, before: str = PREVIOUS_SNAPSHOT, after: str = CURRENT_SNAPSHOT
) -> DataFrame:
    """Companies delivered in the later snapshot but not the earlier one."""
    tables = _tables(spark, root)
    return history.new_companies(tables.read("companies"), tables.read("establishments"), before, after)


def establishment_moves(
    spark: SparkSession, root: str, before: str = PREVIOUS_SNAPSHOT, after: str = CURRENT_SNAPSHOT
) -> DataFrame:
    """Establishments whose municipality or postal code changed between snapshots."""
    return history.establishment_moves(_tables(spark, root).read("establishments"), before, after)


def company_profile_changes(
    spark: SparkSession, root: str, before: str = PREVIOUS_SNAPSHOT, after: str = CURRENT_SNAPSHOT
) -> DataFrame:
    """Companies whose size, legal nature or share capital changed between snapshots."""
    return history.company_profile_changes(_tables(spark, root).read("companies"), before, after)


def dormant_companies(spark: SparkSession, root: str, snapshot: str = CURRENT_SNAPSHOT) -> DataFrame:
    """Companies still delivered whose every establishment is closed."""
    tables = _tables(spark, root)
    return history.dormant_companies(tables.snapshot("establishments", snapshot), tables.snapshot("companies", snapshot))


def mei_transitions(
    spark: SparkSession, root: str, before: str = PREVIOUS_SNAPSHOT, after: str = CURRENT_SNAPSHOT
) -> DataFrame:
    """Companies that entered or left the MEI regime between snapshots."""
    return history.mei_transitions(_tables(spark, root).read("tax_regime"), before, after)


def simples_exclusions(
    spark: SparkSession, root: str, before: str = PREVIOUS_SNAPSHOT, after: str = CURRENT_SNAPSHOT
) -> DataFrame:
    """Companies whose Simples option ended between snapshots."""
    return history.simples_exclusions(_tables(spark, root).read("tax_regime"), before, after)


def simples_members_on_date(
    spark: SparkSession, root: str, on_date: int = 20240131, snapshot: str = CURRENT_SNAPSHOT
) -> DataFrame:
    """Companies enrolled in the Simples regime on a date."""
    return history.simples_members(_tables(spark, root).snapshot("tax_regime", snapshot), on_date)


def registry_current_state_merge(
    spark: SparkSession,
    root: str,
    initial: str = PREVIOUS_SNAPSHOT,
    update: str = CURRENT_SNAPSHOT,
    state_dir: str | None = None,
) -> DataFrame:
    """Build the keyed state from ``initial``, merge ``update`` into it and
    return the merged table as stored.

    Each version of the state is written to a new path below ``state_dir``
    (by default a fresh folder in the session's shared folder).
    """
    tables = _tables(spark, root)
    base = state_dir or scratch_dir(spark, "current-state")
    first = write_version(history.initial_state(tables.snapshot("establishments", initial), update), base)
    stored = spark.read.parquet(first)
    merged = history.merge_state(stored, tables.snapshot("establishments", update), update)
    return spark.read.parquet(write_version(merged, base))


def registry_wide_incremental(
    spark: SparkSession,
    root: str,
    before: str = PREVIOUS_SNAPSHOT,
    after: str = CURRENT_SNAPSHOT,
    table_dir: str | None = None,
) -> DataFrame:
    """Refresh a stored wide table of ``before`` to ``after``, rebuilding only
    the rows of companies whose inputs changed.

    The wide table of ``before`` is stored first.  The refresh adds the changed
    companies' ``after`` rows as a layer; files with rows of other companies
    stay as they are.  The result equals a full rebuild because the wide rows
    of a company depend only on its own inputs and the lookups.
    """
    tables = _tables(spark, root)
    base = table_dir or scratch_dir(spark, "wide-incremental")
    table = LayeredTable(spark, base, "company_id")
    table.store(enrich.registry_wide(build_inputs(tables, before)))
    changed = history.changed_companies(
        tables.read("establishments"), tables.read("companies"), tables.read("tax_regime"), before, after
    )
    # The list restricts three inputs and the stored table; it is made once.
    changed = spark.read.parquet(write_version(changed, f"{base}/changed"))
    inputs = build_inputs(tables, after)
    inputs = enrich.BuildInputs(
        establishments=enrich.salted_join(inputs.establishments, changed, "company_id", "left_semi"),
        companies=inputs.companies.join(changed, "company_id", "left_semi"),
        tax_regime=inputs.tax_regime.withColumn("_id", coerce_company_id("company_id"))
        .join(changed.withColumnRenamed("company_id", "_id"), "_id", "left_semi").drop("_id"),
        municipalities=inputs.municipalities,
        activities=inputs.activities,
        legal_natures=inputs.legal_natures,
    )
    table.replace(changed, enrich.registry_wide(inputs))
    return table.read()


def registry_as_known(spark: SparkSession, root: str) -> DataFrame:
    """What the registry said about each establishment at any past moment."""
    return history.states_as_known(_tables(spark, root).read("establishments"))
