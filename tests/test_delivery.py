from __future__ import annotations

import re
from datetime import date

import pytest

from bizreg.functions import routing
from bizreg.plans import delivery, ledger, ledger_sql
from tests.conftest import assert_same, duck_rows

TOKENS = {
    "ESTABELECIMENTOS": "establishments", "EMPRESAS": "companies", "SOCIOS": "partners", "SIMPLES": "tax_regime",
    "MUNICIPIOS": "municipalities", "CNAES": "activities", "NATUREZAS": "legal_natures", "PAISES": "countries",
    "QUALIFICACOES": "qualifications", "MOTIVOS": "status_reasons",
}
WIDTHS = {"establishments": 30, "companies": 7, "partners": 11, "tax_regime": 7}


def _route(path: str) -> tuple[str, str]:
    """Brute-force routing of a file name, written independently of the job."""
    name = path.rsplit("/", 1)[-1].upper()
    for i, ch in enumerate(name):
        if ch != "_":
            continue
        j = i + 1
        while j < len(name) and j - i - 1 < 4 and name[j].isdigit():
            j += 1
        for digits_end in range(j, i, -1):
            if digits_end < len(name) and name[digits_end] == "_" and digits_end + 1 < len(name):
                rest = name[digits_end + 1:]
                if rest[0].isdigit() or "." not in rest[1:]:
                    continue
                run = re.match(r"\D+", rest).group(0)
                token = run
                cut = re.match(r"[^0-9]*", rest).group(0)
                if "." not in rest[len(cut):]:
                    token = run[: run.rfind(".")]
                else:
                    token = cut
                tag = name[i + 1:digits_end]
                return (tag or "untagged", token)
    token = name.rsplit("_", 1)[-1]
    return ("untagged", token[:-4] if token.endswith(".CSV") else token)


def _discovered(path: str) -> bool:
    parts = path.split("/")
    return len(parts) >= 2 and parts[-2].startswith("CNPJ") and parts[-1].lower().endswith(".csv")


@pytest.fixture(scope="module")
def landed(small_dir):
    return sorted({r[0] for r in duck_rows("SELECT DISTINCT source_file FROM landing_lines", small_dir)})


def test_routing_matches_brute_force(spark, small_dir, landed):
    tagged = {r[0]: (r[1], r[2]) for r in delivery.route_tagged_filename(spark, small_dir).collect()}
    fallback = {r[0]: (r[1], r[2]) for r in delivery.route_fallback_filename(spark, small_dir).collect()}
    assert set(tagged) | set(fallback) == set(landed) and not set(tagged) & set(fallback)
    for path in landed:
        assert (tagged.get(path) or fallback.get(path)) == _route(path), path


def test_routing_examples(spark):
    # Made-up file names covering each routing rule.
    names = [
        "20240212_2402_EMPRESAS0.CSV", "20240212_2402_EMPRESAS1.csv", "20240113_0113_CNAES.CSV", "CNPJ__PAISES.CSV",
        "CNPJ_SIMPLES.CSV", "CNPJ_202402_SOCIOS.CSV", "CNPJ_SIMPLES.csv", "CNPJ_OUTROS.CSV", "X_12_AB.C1D",
        "LEIAME.txt",
    ]
    df = spark.createDataFrame([(n,) for n in names], "p string")
    got = [(r[0], r[1]) for r in df.select(routing.route_snapshot("p"), routing.route_token("p")).collect()]
    assert got == [_route(n) for n in names]
    assert got[:8] == [
        ("2402", "EMPRESAS"), ("2402", "EMPRESAS"), ("0113", "CNAES"), ("untagged", "PAISES"),
        ("untagged", "SIMPLES"), ("untagged", "SOCIOS"), ("untagged", "SIMPLES"), ("untagged", "OUTROS"),
    ]


def test_discovery_and_dispatch(spark, small_dir, landed):
    found = {r[0]: (r[1], r[2]) for r in delivery.source_file_discovery(spark, small_dir).collect()}
    assert set(found) == {p for p in landed if _discovered(p)}
    for path, (name, parent) in found.items():
        assert name == path.split("/")[-1] and parent == path.split("/")[-2]
    dispatch = {r[0]: (r[1], r[2], r[3]) for r in delivery.source_schema_dispatch(spark, small_dir).collect()}
    assert set(dispatch) == set(found)
    for path, (snapshot, entity, width) in dispatch.items():
        tag, token = _route(path)
        assert snapshot == tag and entity == TOKENS.get(token)
        assert width == (None if entity is None else WIDTHS.get(entity, 2))


def test_discovery_rules_on_made_up_paths(spark):
    # Made-up paths: only files directly in CNPJ* folders with a .csv suffix count.
    paths = ["CNPJ_a/x.CSV", "deep/CNPJ_b/y.csv", "CNPJ_a/z.txt", "other/x.CSV", "cnpj_a/x.CSV", "CNPJ_a/sub/x.CSV"]
    df = spark.createDataFrame([(p,) for p in paths], "path string")
    assert sorted(r[0] for r in delivery.landing.discovered(df).collect()) == ["CNPJ_a/x.CSV", "deep/CNPJ_b/y.csv"]


def test_completeness(spark, small_dir, landed):
    got = {r[0]: (r[1], r[2]) for r in delivery.snapshot_completeness_check(spark, small_dir).collect()}
    needed = {"establishments", "companies", "tax_regime", "partners", "municipalities", "activities", "legal_natures"}
    present: dict = {}
    for path in landed:
        if _discovered(path):
            tag, token = _route(path)
            if TOKENS.get(token):
                present.setdefault(tag, set()).add(TOKENS[token])
    assert set(got) == set(present)
    for tag, entities in present.items():
        missing = ",".join(sorted(needed - entities))
        assert got[tag] == (missing, missing == "")


def test_reference_dates(spark, small_dir, landed):
    known = {r[0] for r in duck_rows("SELECT DISTINCT ref_date FROM ledger_events WHERE ref_date IS NOT NULL", small_dir)}
    got = {r[0]: (r[1], r[2]) for r in delivery.delivery_reference_dates_check(spark, small_dir).collect()}
    assert set(got) == set(landed)
    for path in landed:
        name = path.split("/")[-1]
        ref = None
        m = re.match(r"^(\d{4})(\d{2})(\d{2})_", name)
        if m:
            try:
                date(int(m[1]), int(m[2]), int(m[3]))
                ref = int(m[1] + m[2] + "01")
            except ValueError:
                ref = None
        assert got[path] == (ref, None if ref is None else int(ref in known))


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_load_ledger_matches_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(ledger.load_ledger(spark, root), ledger_sql.LOAD_LEDGER_SQL, root)
    assert_same(ledger.ledger_gaps(spark, root), ledger_sql.LEDGER_GAPS_SQL, root)


def test_ledger_upserts_keep_ids_and_ignore_replays(spark):
    from bizreg.operators.ledger import fold_events, ledger_view

    first = spark.sql(
        "SELECT * FROM VALUES (1L, 20240101, 20240113, '1', TIMESTAMP'2024-01-13 00:00:00'), "
        "(2L, 20240201, NULL, '0', TIMESTAMP'2024-02-01 00:00:00') AS t(event_id, ref_date, download_date, load_state, recorded_at)"
    )
    second = spark.sql(
        "SELECT * FROM VALUES (3L, 20240201, 20240214, '1', TIMESTAMP'2024-02-14 00:00:00'), "
        "(4L, 20240301, NULL, '0', TIMESTAMP'2024-03-01 00:00:00'), "
        "(5L, NULL, 20240301, '1', TIMESTAMP'2024-03-02 00:00:00') AS t(event_id, ref_date, download_date, load_state, recorded_at)"
    )
    empty = ledger.empty_ledger(spark)
    v1 = fold_events(empty, first).checkpoint()
    v2 = fold_events(v1, second).checkpoint()
    v3 = fold_events(v2, second).checkpoint()
    want = [(1, 20240101, 20240113, "1"), (2, 20240201, 20240214, "1"), (3, 20240301, None, "0")]
    assert sorted(map(tuple, ledger_view(v2).collect())) == want
    assert sorted(map(tuple, ledger_view(v3).collect())) == want
