from __future__ import annotations

from datetime import date, datetime

from bizreg.functions import columns as C


def _one_column(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr).collect()]


def test_coerce_company_id(spark):
    # Made-up delivered id texts.
    values = ["00000007", " 7", "7 ", "+7", "-7", "7.0", "x4", "", " ", None, "99999999999999999999", "0"]
    got = _one_column(spark, values, "t string", C.coerce_company_id("t"))
    assert got == [7, 7, 7, 7, -7, None, None, None, None, None, None, 0]


def test_valid_dates_and_months(spark):
    values = [20240229, 20230229, 20241301, 20240100, 0, 10000101, 99991231, None, -20240101]
    got = _one_column(spark, values, "d int", C.valid_yyyymmdd("d"))
    want = []
    for v in values:
        try:
            ok = v is not None and v > 0 and bool(date(v // 10000, v // 100 % 100, v % 100))
        except ValueError:
            ok = False
        want.append(ok)
    assert got == want
    assert _one_column(spark, values[:3], "d int", C.yyyymm_of("d")) == [202402, None, None]


def test_window_close_of_odd_tags(spark):
    got = _one_column(spark, ["2402", "2312", "untagged", "2413", "24", None], "s string", C.snapshot_window_close("s"))
    assert got[:2] == [datetime(2024, 2, 23), datetime(2023, 12, 23)]
    assert got[2:] == [None, None, None, None]


def _check_digits(base: int, branch: int) -> int:
    digits = [int(c) for c in f"{base:08d}{branch:04d}"]

    def one(ds, weights):
        r = sum(d * w for d, w in zip(ds, weights)) % 11
        return 0 if r < 2 else 11 - r

    first = one(digits, [5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2])
    second = one(digits + [first], [6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2])
    return first * 10 + second


def test_check_digits_and_format(spark):
    # Made-up base ids and branches.
    pairs = [(11222333, 1), (0, 1), (7, 2), (99999999, 9999), (12345678, 42)]
    df = spark.createDataFrame(pairs, "b long, r short")
    got = [r[0] for r in df.select(C.expected_check_digits("b", "r")).collect()]
    assert got == [_check_digits(b, r) for b, r in pairs]
    assert got[0] == 81  # 11.222.333/0001-81 is the usual worked example
    formatted = df.select(C.registry_number("b", "r", C.expected_check_digits("b", "r"))).first()[0]
    assert formatted == "11.222.333/0001-81"
    wide = spark.createDataFrame([(-1, 1), (123456789, 1), (1, 10000)], "b long, r int")
    assert [r[0] for r in wide.select(C.expected_check_digits("b", "r")).collect()] == [None, None, None]


def test_email_forms(spark):
    # Made-up addresses.
    values = [" JOÃO@Example.COM ", "a at b", "  ", None]
    assert _one_column(spark, values, "e string", C.lower_email("e")) == [" joão@example.com ", "a at b", "  ", None]
    assert _one_column(spark, values, "e string", C.normalize_email("e")) == ["joão@example.com", "a at b", None, None]
