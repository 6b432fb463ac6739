"""Column expressions used across the registry jobs.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizreg.functions.layouts import ALLOWED_LEGAL_NATURES

_DECIMAL_INTEGER = r"^[+-]?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def coerce_company_id(text: Column | str) -> Column:
    """Read a company id delivered as text as a 64-bit integer.

    Leading and trailing spaces are ignored and leading zeros never matter, so
    '00000007' and ' 7' both give 7.  Anything that is not a decimal integer
    with an optional sign, or that overflows 64 bits, gives NULL instead of
    failing the job.
    """
    trimmed = F.trim(_col(text))
    return F.when(trimmed.rlike(_DECIMAL_INTEGER), trimmed.try_cast(T.LongType()))


def default_flag(flag: Column | str) -> Column:
    """A tax-regime flag that is missing, or has no matching row, reads as 'N'."""
    return F.coalesce(_col(flag), F.lit("N"))


def lower_email(email: Column | str) -> Column:
    """Unicode lower case of an e-mail address, without trimming or validation."""
    return F.lower(_col(email))


def strip_whitespace(text: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(text), r"^\s+|\s+$", "")


def normalize_email(email: Column | str) -> Column:
    """Trimmed, lower-cased address; NULL when nothing is left."""
    norm = F.lower(strip_whitespace(email))
    return F.when(norm != "", norm)


def allowed_legal_nature(code: Column | str) -> Column:
    """True for the legal natures of private businesses kept in the wide table."""
    return _col(code).isin(list(ALLOWED_LEGAL_NATURES))


def valid_yyyymmdd(value: Column | str) -> Column:
    """True when an integer yyyymmdd is a real calendar date (years 1 to 9999)."""
    d = _col(value).cast(T.LongType())
    year = F.floor(d / 10000).cast(T.IntegerType())
    month = (F.floor(d / 100) % 100).cast(T.IntegerType())
    day = (d % 100).cast(T.IntegerType())
    in_range = d.between(10000101, 99991231) & month.between(1, 12) & (day >= 1)
    month_days = F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
    return F.coalesce(F.when(in_range, day <= month_days), F.lit(False))


def yyyymm_of(value: Column | str) -> Column:
    """The month yyyymm of a valid yyyymmdd integer, else NULL."""
    d = _col(value)
    return F.when(valid_yyyymmdd(d), F.floor(d.cast(T.LongType()) / 100).cast(T.IntegerType()))


def snapshot_window_close(snapshot: Column | str) -> Column:
    """When the delivery window of snapshot 'YYMM' closes: day 22 of 20YY-MM, 24:00 UTC.

    Tags that are not four digits, or name no month, have no window (NULL).
    """
    s = _col(snapshot)
    year = F.lit(2000) + F.substring(s, 1, 2).try_cast(T.IntegerType())
    month = F.substring(s, 3, 2).try_cast(T.IntegerType())
    ok = s.rlike(r"^[0-9]{4}$") & month.between(1, 12)
    return F.when(
        ok,
        F.make_timestamp(year, month, F.lit(22), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
        + F.expr("INTERVAL 1 DAY"),
    )


def registry_number(company_id: Column | str, branch_no: Column | str, check_digits: Column | str) -> Column:
    """Format the 14-digit registry number as 'NN.NNN.NNN/NNNN-NN'.

    NULL when the base id is negative or wider than 8 digits, the branch wider
    than 4 digits or the check digits wider than 2.
    """
    cid, br, cd = _col(company_id), _col(branch_no), _col(check_digits)
    base = F.lpad(cid.cast("string"), 8, "0")
    ok = cid.between(0, 99_999_999) & br.between(0, 9_999) & cd.between(0, 99)
    text = F.concat(
        F.substring(base, 1, 2),
        F.lit("."),
        F.substring(base, 3, 3),
        F.lit("."),
        F.substring(base, 6, 3),
        F.lit("/"),
        F.lpad(br.cast("string"), 4, "0"),
        F.lit("-"),
        F.lpad(cd.cast("string"), 2, "0"),
    )
    return F.when(ok, text)


# Modulo-11 weights of the first and second check digit.
_FIRST_WEIGHTS = (5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)
_SECOND_WEIGHTS = (6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)


def expected_check_digits(company_id: Column | str, branch_no: Column | str) -> Column:
    """The two modulo-11 check digits of base id and branch, as a number 0-99.

    NULL for a negative or too-wide base id or branch number.
    """
    cid, br = _col(company_id), _col(branch_no)
    # The 12 digits of base id and branch, as one number: digit i (from the
    # left, 0-based) is (number / 10^(11 - i)) mod 10.
    number = cid.cast(T.LongType()) * 10_000 + br.cast(T.LongType())
    digits = [F.floor(number / 10 ** (11 - i)) % 10 for i in range(12)]

    def check(ds: list[Column], weights: tuple[int, ...]) -> Column:
        total = ds[0] * weights[0]
        for d, w in zip(ds[1:], weights[1:]):
            total = total + d * w
        r = total % 11
        return F.when(r < 2, F.lit(0)).otherwise(F.lit(11) - r)

    first = check(digits, _FIRST_WEIGHTS)
    second = check(digits + [first], _SECOND_WEIGHTS)
    ok = cid.between(0, 99_999_999) & br.between(0, 9_999)
    return F.when(ok, (first * 10 + second).cast(T.ShortType()))
