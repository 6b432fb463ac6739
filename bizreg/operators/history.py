"""Comparing and merging monthly snapshots.

Set comparisons between snapshots are done by grouping on the whole row and
recording in which snapshots it occurs, then summarising per key.  That is
two aggregations and no join; repeated rows collapse in the map-side partial
aggregate, and no key's rows are ever sorted or collected together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizreg.functions.columns import coerce_company_id, strip_whitespace, valid_yyyymmdd
from bizreg.functions.layouts import (
    CLOSED_STATUS,
    COMPANY_COLUMNS,
    ESTABLISHMENT_COLUMNS,
    TAX_REGIME_COLUMNS,
)

_STATE_COLUMNS = ("status_code", "municipality_code", "email")


def _presence(df: DataFrame, keys: list[str], columns: list[str], before: str, after: str) -> DataFrame:
    """Per key: number of distinct rows before, after and in both snapshots."""
    by_row = df.groupBy(*keys, *[c for c in columns if c not in keys]).agg(
        F.max(F.col("snapshot") == before).alias("_in_before"),
        F.max(F.col("snapshot") == after).alias("_in_after"),
    )
    return by_row.groupBy(*keys).agg(
        F.count(F.when(F.col("_in_before"), 1)).alias("n_before"),
        F.count(F.when(F.col("_in_after"), 1)).alias("n_after"),
        F.count(F.when(F.col("_in_before") & F.col("_in_after"), 1)).alias("n_both"),
    )


def snapshot_diff(establishments: DataFrame, before: str, after: str) -> DataFrame:
    """Establishments added, removed or changed between two snapshots.

    An establishment is keyed by (company_id, branch_no); its content is the
    set of its distinct rows over all delivered columns.  Unchanged keys are
    left out.  status_before/after are the largest status in each snapshot.
    """
    rows = establishments.where(
        F.col("company_id").isNotNull()
        & F.col("branch_no").isNotNull()
        & F.col("snapshot").isin(before, after)
    ).drop("landed_at")
    columns = [c for c in rows.columns if c != "snapshot"]
    keys = ["company_id", "branch_no"]
    by_row = rows.groupBy(*columns).agg(
        F.max(F.col("snapshot") == before).alias("_in_before"),
        F.max(F.col("snapshot") == after).alias("_in_after"),
    )
    per_key = by_row.groupBy(*keys).agg(
        F.count(F.when(F.col("_in_before"), 1)).alias("n_before"),
        F.count(F.when(F.col("_in_after"), 1)).alias("n_after"),
        F.count(F.when(F.col("_in_before") & F.col("_in_after"), 1)).alias("n_both"),
        F.max(F.when(F.col("_in_before"), F.col("status_code"))).alias("status_before"),
        F.max(F.when(F.col("_in_after"), F.col("status_code"))).alias("status_after"),
    )
    change = (
        F.when(F.col("n_before") == 0, "added")
        .when(F.col("n_after") == 0, "removed")
        .when((F.col("n_both") != F.col("n_before")) | (F.col("n_both") != F.col("n_after")), "changed")
    )
    return per_key.select(*keys, change.alias("change"), "status_before", "status_after").where(
        F.col("change").isNotNull()
    )


def _values_by_snapshot(
    df: DataFrame, keys: list[str], columns: list[str], before: str, after: str
) -> DataFrame:
    """Per key present in both snapshots, the largest value of each column in
    each snapshot (one aggregate, no join)."""
    rows = df.where(F.col("snapshot").isin(before, after))
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    aggs = []
    for c in columns:
        aggs.append(F.max(F.when(F.col("snapshot") == before, F.col(c))).alias(f"{c}_before"))
        aggs.append(F.max(F.when(F.col("snapshot") == after, F.col(c))).alias(f"{c}_after"))
    present = [
        F.max((F.col("snapshot") == before).cast("int")).alias("_in_before"),
        F.max((F.col("snapshot") == after).cast("int")).alias("_in_after"),
    ]
    grouped = rows.groupBy(*keys).agg(*aggs, *present)
    return grouped.where((F.col("_in_before") == 1) & (F.col("_in_after") == 1)).drop("_in_before", "_in_after")


def _any_differs(columns: list[str]) -> F.Column:
    return reduce(lambda a, b: a | b, [~F.col(f"{c}_before").eqNullSafe(F.col(f"{c}_after")) for c in columns])


def establishment_moves(establishments: DataFrame, before: str, after: str) -> DataFrame:
    """Establishments delivered in both snapshots whose municipality or postal
    code (largest value per snapshot) changed, with both values."""
    columns = ["municipality_code", "postal_code"]
    both = _values_by_snapshot(establishments, ["company_id", "branch_no"], columns, before, after)
    return both.where(_any_differs(columns))


def company_profile_changes(companies: DataFrame, before: str, after: str) -> DataFrame:
    """Companies delivered in both snapshots whose size, legal nature or share
    capital (largest value per snapshot) changed, with both values."""
    columns = ["size_code", "legal_nature_code", "share_capital"]
    both = _values_by_snapshot(companies, ["company_id"], columns, before, after)
    return both.where(_any_differs(columns))


def dormant_companies(establishments: DataFrame, companies: DataFrame) -> DataFrame:
    """Companies still delivered whose every establishment is closed.

    A branch is closed when it has a row with status 8; a company is dormant
    when it has a company row and at least one branch, and all its branches
    are closed.  Two aggregates (per branch, then per company) and one join
    with the distinct company ids.
    """
    per_branch = (
        establishments.where(F.col("company_id").isNotNull() & F.col("branch_no").isNotNull())
        .groupBy("company_id", "branch_no")
        .agg(F.max(F.coalesce(F.col("status_code") == CLOSED_STATUS, F.lit(False))).alias("closed"))
    )
    per_company = per_branch.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("establishments"), F.count(F.when(F.col("closed"), 1)).alias("closed")
    )
    names = (
        companies.where(F.col("company_id").isNotNull())
        .groupBy("company_id")
        .agg(F.min("legal_name").alias("legal_name"))
    )
    return (
        per_company.where(F.col("establishments") == F.col("closed"))
        .join(names, "company_id", "inner")
        .select("company_id", "legal_name", "establishments")
    )


def mei_transitions(tax_regime: DataFrame, before: str, after: str) -> DataFrame:
    """Companies that entered or left the MEI regime between two snapshots.

    Per integer company id and snapshot, the company is in MEI when some row
    has the flag 'S' (trimmed, upper case).  'entered' when in MEI only in
    ``after`` and delivered in both; 'left' when only in ``before``.
    """
    rows = tax_regime.where(F.col("snapshot").isin(before, after)).select(
        coerce_company_id("company_id").alias("company_id"),
        "snapshot",
        (F.upper(strip_whitespace("mei_flag")) == "S").alias("mei"),
    ).where(F.col("company_id").isNotNull())
    per_company = rows.groupBy("company_id").agg(
        F.max(F.when(F.col("snapshot") == before, F.coalesce(F.col("mei"), F.lit(False)))).alias("mei_before"),
        F.max(F.when(F.col("snapshot") == after, F.coalesce(F.col("mei"), F.lit(False)))).alias("mei_after"),
    )
    change = F.when(~F.col("mei_before") & F.col("mei_after"), "entered").when(
        F.col("mei_before") & ~F.col("mei_after"), "left"
    )
    return per_company.select("company_id", change.alias("change")).where(F.col("change").isNotNull())


def simples_exclusions(tax_regime: DataFrame, before: str, after: str) -> DataFrame:
    """Companies enrolled in Simples in ``before`` and delivered, but no longer
    enrolled, in ``after``, with the latest valid end date delivered there.

    A company is enrolled in a snapshot when some row of it there has the flag
    'S' (trimmed, upper case).
    """
    end = F.when(F.col("simples_end_date").rlike("^[0-9]{8}$"), F.col("simples_end_date").try_cast("int"))
    rows = tax_regime.where(F.col("snapshot").isin(before, after)).select(
        coerce_company_id("company_id").alias("company_id"),
        "snapshot",
        F.coalesce(F.upper(strip_whitespace("simples_flag")) == "S", F.lit(False)).alias("enrolled"),
        F.when(valid_yyyymmdd(end), end).alias("end"),
    ).where(F.col("company_id").isNotNull())
    return (
        rows.groupBy("company_id")
        .agg(
            F.max(F.when(F.col("snapshot") == before, F.col("enrolled"))).alias("enrolled_before"),
            F.max(F.when(F.col("snapshot") == after, F.col("enrolled"))).alias("enrolled_after"),
            F.max(F.when(F.col("snapshot") == after, F.col("end"))).alias("ended_on"),
        )
        .where(F.col("enrolled_before") & ~F.col("enrolled_after"))
        .select("company_id", "ended_on")
    )


def changed_companies(
    establishments: DataFrame, companies: DataFrame, tax_regime: DataFrame, before: str, after: str
) -> DataFrame:
    """Company ids whose build inputs differ between two snapshots.

    The inputs are what the wide table reads: projected establishments,
    projected companies and tax rows keyed by their integer id.  A company is
    changed when, for any of the three, its set of distinct rows differs.
    """
    keep = F.col("snapshot").isin(before, after)
    tax = tax_regime.where(keep).select(
        *[coerce_company_id("company_id").alias("company_id") if c == "company_id" else F.col(c) for c in TAX_REGIME_COLUMNS],
        # Two spellings of one id are two rows of the build.
        F.col("company_id").alias("delivered_id"),
        "snapshot",
    )
    parts = [
        _presence(establishments.where(keep).select(*ESTABLISHMENT_COLUMNS, "snapshot"), ["company_id"], ESTABLISHMENT_COLUMNS, before, after),
        _presence(companies.where(keep).select(*COMPANY_COLUMNS, "snapshot"), ["company_id"], COMPANY_COLUMNS, before, after),
        _presence(tax, ["company_id"], [*TAX_REGIME_COLUMNS, "delivered_id"], before, after),
    ]
    differs = (F.col("n_both") != F.col("n_before")) | (F.col("n_both") != F.col("n_after"))
    return (
        reduce(DataFrame.unionByName, [p.where(differs).select("company_id") for p in parts])
        .where(F.col("company_id").isNotNull())
        .distinct()
    )


def new_companies(companies: DataFrame, establishments: DataFrame, before: str, after: str) -> DataFrame:
    """Companies delivered in ``after`` but not in ``before``, with their
    smallest legal name and number of distinct branches in ``after``."""
    current = (
        companies.where((F.col("snapshot") == after) & F.col("company_id").isNotNull())
        .groupBy("company_id")
        .agg(F.min("legal_name").alias("legal_name"))
    )
    previous = companies.where(F.col("snapshot") == before).select("company_id")
    fresh = current.join(previous, "company_id", "left_anti")
    branches = (
        establishments.where((F.col("snapshot") == after) & F.col("branch_no").isNotNull())
        .select("company_id", "branch_no")
        .distinct()
        .groupBy("company_id")
        .agg(F.count(F.lit(1)).alias("establishment_count"))
    )
    return fresh.join(branches, "company_id", "left").select(
        "company_id", "legal_name", F.coalesce("establishment_count", F.lit(0)).alias("establishment_count")
    )


def state_versions(establishments: DataFrame) -> DataFrame:
    """Establishment rows reduced to the columns the keyed state keeps."""
    return establishments.where(F.col("company_id").isNotNull() & F.col("branch_no").isNotNull()).select(
        "company_id", "branch_no", "snapshot", "landed_at", *_STATE_COLUMNS
    )


def merge_state(stored: DataFrame, updates: DataFrame, current: str) -> DataFrame:
    """Upsert establishment versions into the keyed state table.

    Per (company_id, branch_no) the newest version wins: later snapshot, then
    later landed_at; among versions still tied, status, municipality and
    e-mail each take their largest value (NULL lowest).  Keys missing from
    the updates stay, with in_current false unless they already were current.
    Each winner is one aggregate of structs ordered by version first, which
    Spark combines partially on every task.  Merging the same rows again
    changes nothing.
    """
    candidates = stored.select("company_id", "branch_no", "snapshot", "landed_at", *_STATE_COLUMNS).unionByName(
        state_versions(updates)
    )
    aggs = [
        F.max(F.struct("snapshot", "landed_at", c)).alias(f"_{c}") for c in _STATE_COLUMNS
    ]
    merged = candidates.groupBy("company_id", "branch_no").agg(
        *aggs, F.max(F.col("snapshot") == current).alias("in_current")
    )
    return merged.select(
        "company_id",
        "branch_no",
        F.col("_status_code.snapshot").alias("snapshot"),
        F.col("_status_code.landed_at").alias("landed_at"),
        *[F.col(f"_{c}.{c}").alias(c) for c in _STATE_COLUMNS],
        "in_current",
    )


def initial_state(establishments: DataFrame, current: str) -> DataFrame:
    """Keyed state built from one batch of establishment rows."""
    empty = state_versions(establishments).limit(0)
    return merge_state(empty, establishments, current)


def simples_members(tax_regime: DataFrame, on_date: int) -> DataFrame:
    """Companies enrolled in the Simples regime on a date, with the earliest
    covering start date and whether some row covers the date for MEI."""

    def covers(flag: str, start: str, end: str) -> F.Column:
        start_int = F.when(F.col(start).rlike(r"^[0-9]{8}$"), F.col(start).cast(T.IntegerType()))
        end_text = F.col(end)
        end_int = F.when(end_text.rlike(r"^[0-9]{8}$"), end_text.cast(T.IntegerType()))
        open_end = end_text.isNull() | (end_text == "00000000") | (end_int > on_date)
        return (
            (F.upper(strip_whitespace(flag)) == "S")
            & valid_yyyymmdd(start_int)
            & (start_int <= on_date)
            & F.coalesce(open_end, F.lit(False))
        )

    rows = tax_regime.select(
        coerce_company_id("company_id").alias("company_id"),
        F.when(
            F.coalesce(covers("simples_flag", "simples_start_date", "simples_end_date"), F.lit(False)),
            F.col("simples_start_date").cast(T.IntegerType()),
        ).alias("simples_start"),
        F.coalesce(covers("mei_flag", "mei_start_date", "mei_end_date"), F.lit(False)).alias("mei_covers"),
    ).where(F.col("company_id").isNotNull())
    return (
        rows.groupBy("company_id")
        .agg(F.min("simples_start").alias("simples_since"), F.max("mei_covers").alias("mei_on_date"))
        .where(F.col("simples_since").isNotNull())
    )


def states_as_known(establishments: DataFrame) -> DataFrame:
    """What was known about each establishment at any moment.

    At a moment, rows that had landed by then are known, and the highest
    snapshot among them counts, with the largest value of each column.  Returns
    one row per longest span of equal state: ``known_from``, ``known_until``
    (the first moment after it, NULL for the last) and the state.  Rows without
    a key or a four-digit snapshot are left out.

    Repeated rows collapse before the shuffle; what is ordered per
    establishment is one row for each snapshot and landing time it has.
    """
    state = ["status_code", "activity_code", "municipality_code"]
    key = ["company_id", "branch_no"]
    landed = (
        establishments.where("company_id is not null and branch_no is not null").where(F.col("snapshot").rlike("^[0-9]{4}\\z"))
        .groupBy(*key, "snapshot", "landed_at").agg(*[F.max(c).alias(c) for c in state])
    )
    in_snapshot = Window.partitionBy(*key, "snapshot").orderBy("landed_at")
    so_far = Window.partitionBy(*key).orderBy("landed_at")
    # Of one snapshot, the latest landing carries the largest values so far.
    grown = landed.select(*key, "snapshot", "landed_at", *[F.max(c).over(in_snapshot).alias(c) for c in state])
    known = grown.select(*key, "landed_at", F.max(F.struct("snapshot", "landed_at", *state)).over(so_far).alias("top"))
    known = known.select(*key, "landed_at", F.struct(*[F.col(f"top.{c}") for c in state]).alias("state"))
    changes = known.withColumn("earlier", F.lag("state").over(so_far)).where(~F.col("state").eqNullSafe(F.col("earlier")))
    return changes.select(
        *key, F.col("landed_at").alias("known_from"), F.lead("landed_at").over(so_far).alias("known_until"), "state.*"
    )
