"""Partner and ownership jobs over a registry root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizreg.functions.layouts import CURRENT_SNAPSHOT, PREVIOUS_SNAPSHOT
from bizreg.operators import conform, graph, holdings, partners, people
from bizreg.sources.tables import RegistryTables


def _tables(spark: SparkSession, root: str) -> RegistryTables:
    return RegistryTables(spark, root)


def corporate_groups(spark: SparkSession, root: str, snapshot: str = CURRENT_SNAPSHOT) -> DataFrame:
    """Companies grouped into connected components of the ownership graph."""
    edges = graph.ownership_edges(_tables(spark, root).snapshot("partners", snapshot))
    return graph.connected_components(edges).select(
        F.col("node").alias("company_id"), "group_id", "group_size"
    )


def ownership_chains(spark: SparkSession, root: str, snapshot: str = CURRENT_SNAPSHOT) -> DataFrame:
    """All direct and indirect owners of every company, with the shortest depth."""
    edges = graph.ownership_edges(_tables(spark, root).snapshot("partners", snapshot))
    return graph.ownership_closure(edges)


def ownership_influence(spark: SparkSession, root: str, snapshot: str = CURRENT_SNAPSHOT) -> DataFrame:
    """How many companies each company controls, shared and indirect ones in part."""
    return holdings.influence(graph.ownership_edges(_tables(spark, root).snapshot("partners", snapshot)))


def ultimate_beneficial_owners(spark: SparkSession, root: str, snapshot: str = CURRENT_SNAPSHOT) -> DataFrame:
    """Persons and foreign partners of every company and of all its owners."""
    rows = _tables(spark, root).snapshot("partners", snapshot)
    return partners.beneficial_owners(partners.individuals(rows), graph.ownership_closure(graph.ownership_edges(rows)))


def partner_portfolio(spark: SparkSession, root: str, snapshot: str = CURRENT_SNAPSHOT) -> DataFrame:
    """The 50 partners present in the most companies."""
    published = conform.clean_partners(_tables(spark, root).snapshot("partners", snapshot))
    return partners.partner_portfolio(published)


def partner_qualification_profile(spark: SparkSession, root: str, snapshot: str = CURRENT_SNAPSHOT) -> DataFrame:
    """Published partner rows per qualification, with its label."""
    tables = _tables(spark, root)
    published = conform.clean_partners(tables.snapshot("partners", snapshot))
    return partners.qualification_profile(published, tables.read("qualifications"))


def foreign_partners_by_country(spark: SparkSession, root: str, snapshot: str = CURRENT_SNAPSHOT) -> DataFrame:
    """Foreign partners and their companies per country of origin."""
    tables = _tables(spark, root)
    return partners.foreign_partners_by_country(tables.snapshot("partners", snapshot), tables.read("countries"))


def partner_age_profile(spark: SparkSession, root: str, snapshot: str = CURRENT_SNAPSHOT) -> DataFrame:
    """Partners of the snapshot per age band and qualification, labelled."""
    tables = _tables(spark, root)
    return partners.age_profile(tables.snapshot("partners", snapshot), tables.read("qualifications"))


def partner_changes(
    spark: SparkSession, root: str, before: str = PREVIOUS_SNAPSHOT, after: str = CURRENT_SNAPSHOT
) -> DataFrame:
    """Partners that joined or left each company between two snapshots."""
    return partners.partner_changes(_tables(spark, root).read("partners"), before, after)


def approx_distinct_partners_by_state(spark: SparkSession, root: str, snapshot: str = CURRENT_SNAPSHOT) -> DataFrame:
    """Estimated distinct partners of the companies present in each state."""
    tables = _tables(spark, root)
    published = conform.clean_partners(tables.snapshot("partners", snapshot))
    return partners.approx_distinct_partners_by_state(tables.snapshot("establishments", snapshot), published)


def same_person_across_companies(spark: SparkSession, root: str, snapshot: str = CURRENT_SNAPSHOT) -> DataFrame:
    """Partners of different companies grouped by person, where names alone mislead."""
    tables = _tables(spark, root)
    return people.same_people(tables.snapshot("partners", snapshot), tables.snapshot("establishments", snapshot))
