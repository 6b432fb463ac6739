"""Reading delivery files that the tests write themselves, compared with a
plain-Python reading of the same bytes."""

from __future__ import annotations

import csv
import io
import os
import re

import pytest

from bizreg.functions.layouts import LAYOUTS
from bizreg.plans import delivery
from bizreg.sinks.lake import read_lake_dataset
from bizreg.sources import landing

# Made-up delivery lines for the tests, in Windows-1252, including odd rows:
# doubled quotes and ';' inside a name, a trailing backslash, '–' and '€',
# masked and malformed numbers, short and long lines, an empty line and a
# repeated line.
COMPANY_LINES = [
    '"00000007";"AÇÚCAR – LTDA";"2062";"49";"1000.50";"01";""',
    '"00000008";"A ""B"" ; C";"2135";"49";"1000,50";"03";""',
    '"00000009";"ABC\\";"2062";"49";"";"05";"SP"',
    '"+0000010";" espaço € ";"2062";" 12 ";"7";"00";""',
    '"00000011";"CURTA"',
    '"00000012";"LONGA";"2062";"49";"1.5";"01";"";"extra"',
    '',
    '"00000007";"AÇÚCAR – LTDA";"2062";"49";"1000.50";"01";""',
    '"300";"STATUS";"99999999999";"40000";"1e3";"1";"x"',
]


def _write(folder: str, relative: str, lines: list[str]) -> None:
    path = os.path.join(folder, relative)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as handle:
        for line in lines:
            handle.write(line.encode("cp1252") + b"\r\n")


RANGES = {"ByteType": 2**7, "ShortType": 2**15, "IntegerType": 2**31, "LongType": 2**63}


def _expected(lines: list[str], entity: str):
    """Plain-Python reading with the feed's rules."""
    fields = LAYOUTS[entity].fields
    out = []
    for line in lines:
        if line == "":
            continue
        tokens = next(csv.reader(io.StringIO(line), delimiter=";", quotechar='"', doublequote=True))
        corrupt = len(tokens) != len(fields)
        row = []
        for i, f in enumerate(fields):
            text = tokens[i] if i < len(tokens) else ""
            kind = type(f.dataType).__name__
            if text == "":
                value = None
            elif kind in RANGES:
                value = int(text) if re.fullmatch(r"[+-]?[0-9]+", text) else None
                if value is not None and not -RANGES[kind] <= value < RANGES[kind]:
                    value = None
            elif kind == "DoubleType":
                value = float(text) if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", text) else None
            else:
                value = text
            if text != "" and value is None:
                corrupt = True
            row.append(value)
        out.append(tuple(row) + (line if corrupt else None,))
    return sorted(out, key=repr)


@pytest.fixture()
def landing_dir(tmp_path):
    folder = str(tmp_path / "landing")
    _write(folder, "CNPJ_2403/20240312_2403_EMPRESAS0.CSV", COMPANY_LINES[:5])
    _write(folder, "CNPJ_2403/20240312_2403_EMPRESAS1.csv", COMPANY_LINES[5:])
    _write(folder, "CNPJ_2403/20240312_2403_OUTROS.CSV", ['"1";"2"'])
    _write(folder, "CNPJ_2403/sub/20240312_2403_EMPRESAS2.CSV", COMPANY_LINES)
    _write(folder, "outros/20240312_2403_EMPRESAS3.CSV", COMPANY_LINES)
    _write(folder, "CNPJ_X/CNPJ_SIMPLES.CSV", ['"00000007";"S";"20200101";"00000000";"N";"";""'])
    return folder


def test_company_files_parse_like_plain_python(spark, landing_dir):
    rows = delivery.scan_entity(spark, landing_dir, "companies", "2403")
    got = sorted((tuple(r[:-2]) + (r[-1],) for r in rows.collect()), key=repr)
    assert got == _expected(COMPANY_LINES, "companies")


# Made-up partner lines: a kind out of the tinyint range, a masked person
# number, leading zeros, an empty field and a line with one field too few.
PARTNER_LINES = [
    '"00000007";"300";"ANA";"***123456**";"49";"20200101";"";"";"";"00";"3"',
    '"00000007";"1";"HOLDING SA";"00168658000107";"22";"19990101";"007";"0";"";"00";"0"',
    '"00000008";"2";"RUI";"";"10";"00000000";"";"";"";"";"9"',
    '"00000009";"3";"EVA";"";"37";"20240101";"105";"";"";"";',
]


def test_partner_files_parse_like_plain_python(spark, tmp_path):
    folder = str(tmp_path / "landing")
    _write(folder, "CNPJ_2403/20240312_2403_SOCIOS0.CSV", PARTNER_LINES)
    rows = delivery.scan_entity(spark, folder, "partners")
    got = sorted((tuple(r[:-2]) + (r[-1],) for r in rows.collect()), key=repr)
    assert got == _expected(PARTNER_LINES, "partners")
    kinds = {r["partner_name"]: (r["partner_kind"], r["corrupt_line"] is not None) for r in rows.collect()}
    assert kinds["ANA"] == (None, True) and kinds["HOLDING SA"] == (1, False) and kinds["EVA"][1] is False


def test_losses_are_counted_per_column(spark, landing_dir):
    got = {(r[0], r[1]): r[2] for r in delivery.delivery_losses(spark, landing_dir).collect()}
    assert got == {
        ("companies", "(field count)"): 2,
        ("companies", "share_capital"): 1,
        ("companies", "legal_nature_code"): 1,
        ("companies", "officer_qualification_code"): 2,
    }


def test_conversion_writes_only_routable_files_and_is_repeatable(spark, landing_dir, tmp_path):
    lake = str(tmp_path / "lake")
    first = sorted(map(tuple, delivery.convert_delivery(spark, landing_dir, lake).collect()), key=repr)
    again = sorted(map(tuple, delivery.convert_delivery(spark, landing_dir, lake).collect()), key=repr)
    assert first == again
    assert ("2403", None, 1, 0, 0) in first
    assert ("2403", "companies", 2, 8, 5) in first
    assert ("untagged", "tax_regime", 1, 1, 0) in first
    stored = read_lake_dataset(spark, f"{lake}/companies", "companies")
    assert stored.count() == 8 and {r[0] for r in stored.select("snapshot").distinct().collect()} == {"2403"}
    assert os.path.exists(os.path.join(landing_dir, "CNPJ_2403/20240312_2403_EMPRESAS0.CSV"))


def test_manifest_from_folder_listing(spark, landing_dir):
    routed = {r[0]: (r[1], r[3]) for r in landing.manifest(landing.list_files(spark, landing_dir)).collect()}
    assert routed == {
        "CNPJ_2403/20240312_2403_EMPRESAS0.CSV": ("2403", "companies"),
        "CNPJ_2403/20240312_2403_EMPRESAS1.csv": ("2403", "companies"),
        "CNPJ_2403/20240312_2403_OUTROS.CSV": ("2403", None),
        "CNPJ_X/CNPJ_SIMPLES.CSV": ("untagged", "tax_regime"),
    }


def test_paths_with_spaces_plus_and_percent_keep_their_names(spark, tmp_path):
    folder = str(tmp_path / "landing with space")
    # Made-up folder and file names with characters that URIs encode.
    _write(folder, "CNPJ_A B+C/20240101_2401_PAISES1%.CSV", ['"1";"BRASIL"'])
    rows = delivery.scan_entity(spark, folder, "countries").collect()
    assert [(r["country_code"], r["country_name"], r["source_file"]) for r in rows] == [
        (1, "BRASIL", "CNPJ_A B+C/20240101_2401_PAISES1%.CSV")
    ]


def test_refresh_refuses_an_incomplete_snapshot(spark, landing_dir, tmp_path):
    with pytest.raises(ValueError, match="incomplete"):
        delivery.refresh_registry(spark, landing_dir, str(tmp_path / "lake"), "2403", database="refused")
