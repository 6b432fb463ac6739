"""A small made-up delivery with expected results worked out by hand."""

from __future__ import annotations

import pytest

from bizreg.functions.layouts import LAYOUTS, table_schema
from bizreg.plans import build

# Made-up registry rows (all invented for the test).
ESTABLISHMENTS = [
    # company, branch, status, activity, municipality, e-mail
    (1, 1, 2, 100, 10, "Vendas@Example.COM"),  # everything matches
    (1, 1, 2, 100, 10, "Vendas@Example.COM"),  # repeated delivery
    (1, 2, 8, 100, 20, "old@example.com"),  # closed: ranked, not mailed
    (2, 1, 2, 200, 30, None),  # active without e-mail
    (2, 2, 2, 999, 99, "JOÃO@EXAMPLE.COM"),  # both lookups miss
    (3, 1, 2, 100, 10, "a@example.com"),  # legal nature not allowed
    (4, 1, 2, 100, 10, "b@example.com"),  # allowed nature missing from the lookup
    (5, 1, 2, 100, 10, "c@example.com"),  # no company
    (6, 1, 4, 200, 10, None),  # two company versions, no tax row
]
COMPANIES = [
    (1, "AÇÚCAR LTDA", 2062, 10.0),
    (1, "AÇÚCAR LTDA", 2062, 20.0),
    (2, "JOÃO ME", 2135, None),
    (3, "ÓRGÃO", 1015, None),
    (4, "SEM NATUREZA", 2305, None),
    (6, "NOME ANTIGO", 2062, None),
    (6, "NOME NOVO", 2062, None),
]
TAX_REGIME = [("00000001", "S", None), ("00000002", "S", "S")]
MUNICIPALITIES = [(10, "SÃO PAULO"), (10, "SÃO PAULO"), (20, "BOM JESUS"), (30, "BOM JESUS")]
ACTIVITIES = [(100, "Padaria"), (200, "Software")]
LEGAL_NATURES = [(2062, "SOCIEDADE LIMITADA"), (2135, "EMPRESARIO"), (1015, "ORGAO PUBLICO")]
PARTNERS = [(1, "ANA", 111, 49), (1, "ANA", 111, 49), (1, "RUI", None, 22), (3, "EVA", 333, 10)]


def _write(spark, root, entity, columns, rows):
    schema = table_schema(entity)
    data = []
    for row in rows:
        values = dict.fromkeys(schema.fieldNames())
        values.update(zip(columns, row))
        if "snapshot" in values:
            values["snapshot"] = "2402"
        data.append(tuple(values[n] for n in schema.fieldNames()))
    spark.createDataFrame(data, schema).write.parquet(f"{root}/{entity}.parquet")


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("golden"))
    _write(spark, root, "establishments",
           ["company_id", "branch_no", "status_code", "activity_code", "municipality_code", "email"], ESTABLISHMENTS)
    _write(spark, root, "companies", ["company_id", "legal_name", "legal_nature_code", "share_capital"], COMPANIES)
    _write(spark, root, "tax_regime", ["company_id", "simples_flag", "mei_flag"], TAX_REGIME)
    _write(spark, root, "partners", ["company_id", "partner_name", "partner_tax_id", "qualification_code"], PARTNERS)
    for name, rows in (("municipalities", MUNICIPALITIES), ("activities", ACTIVITIES), ("legal_natures", LEGAL_NATURES)):
        _write(spark, root, name, LAYOUTS[name].fieldNames(), rows)
    return root


def test_wide_table(spark, golden):
    rows = build.registry_wide(spark, golden).select(
        "company_id", "branch_no", "legal_name", "simples_flag", "mei_flag", "municipality_name", "activity_name"
    )
    assert sorted(map(tuple, rows.collect()), key=repr) == sorted(
        [
            (1, 1, "AÇÚCAR LTDA", "S", "N", "SÃO PAULO", "Padaria"),
            (1, 2, "AÇÚCAR LTDA", "S", "N", "BOM JESUS", "Padaria"),
            (2, 1, "JOÃO ME", "S", "S", "BOM JESUS", "Software"),
            (2, 2, "JOÃO ME", "S", "S", None, None),
            (6, 1, "NOME ANTIGO", "N", "N", "SÃO PAULO", "Software"),
            (6, 1, "NOME NOVO", "N", "N", "SÃO PAULO", "Software"),
        ],
        key=repr,
    )


def test_rankings(spark, golden):
    assert list(map(tuple, build.top_municipalities(spark, golden).collect())) == [
        ("SÃO PAULO", 3), ("BOM JESUS", 2), (None, 0)
    ]
    assert list(map(tuple, build.top_activities(spark, golden).collect())) == [
        ("Software", 3), ("Padaria", 2), (None, 0)
    ]


def test_mailing_list_and_partners(spark, golden):
    mailing = build.mailing_list(spark, golden).select("company_id", "branch_no", "email").collect()
    assert sorted(map(tuple, mailing)) == [(1, 1, "vendas@example.com"), (2, 2, "joão@example.com")]
    partners = build.company_partners(spark, golden).collect()
    assert sorted(r["partner_name"] for r in partners) == ["ANA", "EVA", "RUI"]
