"""Property tests on generated registries: repeated deliveries and
re-sharding never change the wide table, unique dimension keys never
multiply rows, and the salted join always equals the plain join."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from bizreg.functions.layouts import LAYOUTS, table_schema
from bizreg.operators import enrich
from bizreg.operators.enrich import BuildInputs
from tests.conftest import spark_rows

COMPANY_IDS = st.integers(min_value=1, max_value=6)
NATURES = st.sampled_from([2062, 2135, 1015, 2305, None])

establishment = st.tuples(
    COMPANY_IDS, st.integers(1, 3), st.sampled_from([2, 8, None]), st.sampled_from([10, 20, 99, None]),
    st.sampled_from([100, 200, None]), st.sampled_from(["a@x", "B@X", None, " "]),
)
company = st.tuples(COMPANY_IDS, st.sampled_from(["ACME", "ACME LTDA", None]), NATURES, st.sampled_from([1, 3, None]))
tax = st.tuples(
    st.sampled_from(["00000001", "2", " 3", "x4", None, "00000005"]), st.sampled_from(["S", "N", None]),
    st.sampled_from(["S", "N", None]),
)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frame(spark, entity, rows, fill):
    """Rows of an entity with the given columns set and the rest NULL."""
    schema = table_schema(entity)
    data = []
    for row in rows:
        values = dict.fromkeys(schema.fieldNames())
        values.update(fill(row))
        values["snapshot"] = "2402"
        data.append(tuple(values[n] for n in schema.fieldNames()))
    return spark.createDataFrame(data, schema)


def _inputs(spark, ests, comps, taxes, copies=1, shards=1):
    def e(r):
        return {"company_id": r[0], "branch_no": r[1], "status_code": r[2], "municipality_code": r[3],
                "activity_code": r[4], "email": r[5]}

    def c(r):
        return {"company_id": r[0], "legal_name": r[1], "legal_nature_code": r[2], "size_code": r[3]}

    def t(r):
        return {"company_id": r[0], "simples_flag": r[1], "mei_flag": r[2]}

    lookups = {
        "municipalities": [(10, "SAO PAULO"), (10, "SAO PAULO"), (20, "BOM JESUS"), (30, "BOM JESUS")],
        "activities": [(100, "Padaria"), (200, "Software")],
        "legal_natures": [(2062, "A"), (2135, "B"), (1015, "C")],
    }

    def lookup(name):
        return spark.createDataFrame(lookups[name] * copies, LAYOUTS[name]).repartition(shards)

    return BuildInputs(
        establishments=_frame(spark, "establishments", ests * copies, e).repartition(shards),
        companies=_frame(spark, "companies", comps * copies, c).repartition(shards),
        tax_regime=_frame(spark, "tax_regime", taxes * copies, t).repartition(shards),
        municipalities=lookup("municipalities"),
        activities=lookup("activities"),
        legal_natures=lookup("legal_natures"),
    )


@SETTINGS
@given(st.lists(establishment, max_size=12), st.lists(company, max_size=6), st.lists(tax, max_size=5))
def test_repeats_and_shards_do_not_change_the_wide_table(spark, ests, comps, taxes):
    once = spark_rows(enrich.registry_wide(_inputs(spark, ests, comps, taxes)))
    repeated = spark_rows(enrich.registry_wide(_inputs(spark, ests, comps, taxes, copies=3, shards=3)))
    salted = spark_rows(enrich.registry_wide(_inputs(spark, ests, comps, taxes), hot_key_rows=2))
    assert once == repeated == salted


@SETTINGS
@given(st.lists(establishment, max_size=12, unique_by=lambda r: r[:2]), st.lists(company, max_size=6, unique_by=lambda r: r[0]))
def test_unique_dimension_keys_never_multiply_rows(spark, ests, comps):
    wide = enrich.registry_wide(_inputs(spark, ests, comps, []))
    # Allowed natures present in the lookup; 2305 is allowed but absent, 1015 present but not allowed.
    allowed = {r[0] for r in comps if r[2] in (2062, 2135)}
    assert wide.count() == sum(1 for r in ests if r[0] in allowed)
    assert wide.select("company_id", "branch_no").distinct().count() == wide.count()
