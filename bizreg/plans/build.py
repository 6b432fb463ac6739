"""Jobs of the registry build over a registry root.

Each function reads the datasets it needs below ``root`` (see
``RegistryTables``), selects one snapshot of the entity tables and returns a
lazy DataFrame; nothing is collected.  ``snapshot`` defaults to the current
delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizreg.functions.columns import default_flag, lower_email
from bizreg.functions.layouts import CURRENT_SNAPSHOT, LOOKUP_TABLES
from bizreg.operators import conform, enrich, reports
from bizreg.operators.enrich import BuildInputs
from bizreg.sources.tables import RegistryTables


def build_inputs(tables: RegistryTables, snapshot: str = CURRENT_SNAPSHOT) -> BuildInputs:
    """The snapshot's entity rows and the lookups a build reads."""
    return BuildInputs(
        establishments=tables.snapshot("establishments", snapshot),
        companies=tables.snapshot("companies", snapshot),
        tax_regime=tables.snapshot("tax_regime", snapshot),
        municipalities=tables.lookup("municipalities", snapshot),
        activities=tables.lookup("activities", snapshot),
        legal_natures=tables.lookup("legal_natures", snapshot),
    )


def _tables(spark: SparkSession, root: str) -> RegistryTables:
    return RegistryTables(spark, root)


def registry_wide(spark: SparkSession, root: str, snapshot: str = CURRENT_SNAPSHOT) -> DataFrame:
    """The wide registry table of one snapshot (23 columns)."""
    return enrich.registry_wide(build_inputs(_tables(spark, root), snapshot))


def project_establishments(spark: SparkSession, root: str, snapshot: str = CURRENT_SNAPSHOT) -> DataFrame:
    """Establishments of a snapshot with the 16 columns the build uses."""
    return conform.project_establishments(_tables(spark, root).snapshot("establishments", snapshot))


def project_companies(spark: SparkSession, root: str, snapshot: str = CURRENT_SNAPSHOT) -> DataFrame:
    """Companies of a snapshot with id, legal name, size and legal nature."""
    return conform.project_companies(_tables(spark, root).snapshot("companies", snapshot))


def project_tax_regime(spark: SparkSession, root: str, snapshot: str = CURRENT_SNAPSHOT) -> DataFrame:
    """Tax-regime rows of a snapshot: id as delivered text and the two flags."""
    return conform.project_tax_regime(_tables(spark, root).snapshot("tax_regime", snapshot))


def project_partners(spark: SparkSession, root: str, snapshot: str = CURRENT_SNAPSHOT) -> DataFrame:
    """Partners of a snapshot with the four published columns."""
    return conform.project_partners(_tables(spark, root).snapshot("partners", snapshot))


def distinct_establishments(spark: SparkSession, root: str, snapshot: str = CURRENT_SNAPSHOT) -> DataFrame:
    """Establishment rows that are equal after projection counted once."""
    return conform.clean_establishments(_tables(spark, root).snapshot("establishments", snapshot))


def company_partners(spark: SparkSession, root: str, snapshot: str = CURRENT_SNAPSHOT) -> DataFrame:
    """The published partner list of a snapshot (not filtered by legal nature)."""
    return conform.clean_partners(_tables(spark, root).snapshot("partners", snapshot))


def distinct_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (lookup, code, label) rows of the six lookups."""
    tables = _tables(spark, root)
    return conform.distinct_lookups({name: tables.read(name) for name in LOOKUP_TABLES})


def coerce_join_key(spark: SparkSession, root: str) -> DataFrame:
    """Each delivered tax-regime company id text with the integer it reads as."""
    return conform.company_id_readings(_tables(spark, root).read("tax_regime"))


def default_tax_flags(spark: SparkSession, root: str, snapshot: str = CURRENT_SNAPSHOT) -> DataFrame:
    """Simples and MEI flags of each establishment's company, 'N' by default."""
    tables = _tables(spark, root)
    ids = (
        tables.snapshot("establishments", snapshot)
        .select("company_id")
        .where(F.col("company_id").isNotNull())
        .distinct()
    )
    flags = conform.clean_tax_regime(tables.snapshot("tax_regime", snapshot))
    return ids.join(flags, "company_id", "left").select(
        "company_id",
        default_flag("simples_flag").alias("simples_flag"),
        default_flag("mei_flag").alias("mei_flag"),
    )


def lower_email_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct delivered e-mail with its lower-cased mailing form."""
    return (
        _tables(spark, root)
        .read("establishments")
        .select("email")
        .where(F.col("email").isNotNull())
        .distinct()
        .select("email", lower_email("email").alias("email_lower"))
    )


def _clean_establishments(tables: RegistryTables, snapshot: str) -> DataFrame:
    return conform.clean_establishments(tables.snapshot("establishments", snapshot))


def join_municipality(spark: SparkSession, root: str, snapshot: str = CURRENT_SNAPSHOT) -> DataFrame:
    """Cleaned establishments with their municipality name (unmatched kept)."""
    tables = _tables(spark, root)
    joined = enrich.join_municipality(_clean_establishments(tables, snapshot), tables.read("municipalities"))
    return joined.select("company_id", "branch_no", "municipality_code", "municipality_name")


def join_activity(spark: SparkSession, root: str, snapshot: str = CURRENT_SNAPSHOT) -> DataFrame:
    """Cleaned establishments with their main activity's description (unmatched kept)."""
    tables = _tables(spark, root)
    joined = enrich.join_activity(_clean_establishments(tables, snapshot), tables.read("activities"))
    return joined.select("company_id", "branch_no", "activity_code", "activity_name")


def join_company(spark: SparkSession, root: str, snapshot: str = CURRENT_SNAPSHOT) -> DataFrame:
    """Cleaned establishments with their company's name, size and legal nature."""
    tables = _tables(spark, root)
    companies = conform.clean_companies(tables.snapshot("companies", snapshot))
    est = _clean_establishments(tables, snapshot).select("company_id", "branch_no")
    joined = enrich.join_company(est, companies)
    return joined.select("company_id", "branch_no", "legal_name", "size_code", "legal_nature_code")


def join_legal_nature(spark: SparkSession, root: str, snapshot: str = CURRENT_SNAPSHOT) -> DataFrame:
    """Cleaned companies whose legal nature exists in the lookup."""
    tables = _tables(spark, root)
    companies = conform.clean_companies(tables.snapshot("companies", snapshot))
    return enrich.join_legal_nature(companies, tables.read("legal_natures"))


def filter_legal_nature(spark: SparkSession, root: str, snapshot: str = CURRENT_SNAPSHOT) -> DataFrame:
    """Cleaned companies of an allowed legal nature, as found in the lookup."""
    return enrich.filter_legal_nature(join_legal_nature(spark, root, snapshot))


def join_tax_regime(spark: SparkSession, root: str, snapshot: str = CURRENT_SNAPSHOT) -> DataFrame:
    """Cleaned establishments with the raw tax flags of their company."""
    tables = _tables(spark, root)
    flags = conform.clean_tax_regime(tables.snapshot("tax_regime", snapshot))
    est = _clean_establishments(tables, snapshot).select("company_id", "branch_no")
    joined = enrich.join_tax_regime(est, flags)
    return joined.select("company_id", "branch_no", "simples_flag", "mei_flag")


def active_with_email(spark: SparkSession, root: str, snapshot: str = CURRENT_SNAPSHOT) -> DataFrame:
    """Wide rows that can be mailed: active, with an e-mail."""
    return reports.active_with_email(registry_wide(spark, root, snapshot))


def mailing_list(spark: SparkSession, root: str, snapshot: str = CURRENT_SNAPSHOT) -> DataFrame:
    """The 19-column mailing list of a snapshot."""
    return reports.mailing_list(registry_wide(spark, root, snapshot))


def count_by_municipality(spark: SparkSession, root: str, snapshot: str = CURRENT_SNAPSHOT) -> DataFrame:
    """Wide rows per municipality name."""
    return reports.count_by_municipality(registry_wide(spark, root, snapshot))


def count_by_activity(spark: SparkSession, root: str, snapshot: str = CURRENT_SNAPSHOT) -> DataFrame:
    """Wide rows per activity description."""
    return reports.count_by_activity(registry_wide(spark, root, snapshot))


def top_municipalities(spark: SparkSession, root: str, snapshot: str = CURRENT_SNAPSHOT) -> DataFrame:
    """The 50 municipality names with the most wide rows."""
    return reports.top_municipalities(registry_wide(spark, root, snapshot))


def top_activities(spark: SparkSession, root: str, snapshot: str = CURRENT_SNAPSHOT) -> DataFrame:
    """The 50 activity descriptions with the most wide rows."""
    return reports.top_activities(registry_wide(spark, root, snapshot))


def top_municipalities_by_state(spark: SparkSession, root: str, snapshot: str = CURRENT_SNAPSHOT) -> DataFrame:
    """Per state, the five municipality names with the most wide rows."""
    return reports.top_municipalities_by_state(registry_wide(spark, root, snapshot))


def mei_share_by_activity(spark: SparkSession, root: str, snapshot: str = CURRENT_SNAPSHOT) -> DataFrame:
    """Per activity, active rows, MEI rows and their share."""
    return reports.mei_share_by_activity(registry_wide(spark, root, snapshot))


def active_share_by_municipality(spark: SparkSession, root: str, snapshot: str = CURRENT_SNAPSHOT) -> DataFrame:
    """Wide rows, active rows and active share per municipality name."""
    return reports.active_share_by_municipality(registry_wide(spark, root, snapshot))


def active_by_activity_division(spark: SparkSession, root: str, snapshot: str = CURRENT_SNAPSHOT) -> DataFrame:
    """Active wide rows per state and two-digit activity division."""
    return reports.active_by_activity_division(registry_wide(spark, root, snapshot))


def mailing_list_unique_emails(spark: SparkSession, root: str, snapshot: str = CURRENT_SNAPSHOT) -> DataFrame:
    """One mailing entry per trimmed address with a fixed representative."""
    return reports.mailing_list_unique_emails(mailing_list(spark, root, snapshot))


def segment_contact_list(spark: SparkSession, root: str, snapshot: str = CURRENT_SNAPSHOT) -> DataFrame:
    """The mailing segment of small retail businesses in one state."""
    return reports.segment_contact_list(mailing_list(spark, root, snapshot))


def shared_contact_emails(spark: SparkSession, root: str, snapshot: str = CURRENT_SNAPSHOT) -> DataFrame:
    """Addresses shared by at least five companies."""
    return reports.shared_contact_emails(_tables(spark, root).snapshot("establishments", snapshot))

