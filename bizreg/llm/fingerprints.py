"""Document fingerprints that can be added, subtracted and compared.

A text is taken as a multiset of paragraphs (its lines).  Each paragraph is
hashed to a wide vector, and a fingerprint is the sum of the vectors, every
entry modulo 2^60.  So the order of paragraphs plays no part, and a paragraph is
added to or taken from a fingerprint without reading the rest of the text.

The first entries are hashes of whole paragraphs: fingerprints are equal if the
texts have the same paragraphs.  The others count, for each bit of a hash, in how
many runs of up to three words of the paragraph it is set, three counts to an
entry.  Texts that share runs have similar counts, which gives their likeness.

Everything is an expression over columns; a fingerprint needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Entries that tell texts apart, and entries that count bits.
IDENTITY, COUNTS = 4, 20
#: Entries are sums modulo 2^60, which no addition of two of them overflows.
MODULUS_MASK = (1 << 60) - 1
#: Three counts of 20 bits in each entry.
COUNT_BITS = 20
ONE_OF_EACH = 1 | 1 << COUNT_BITS | 1 << 2 * COUNT_BITS
#: Up to five words, counted from the start of a paragraph.
RUNS = r"[^ \t\r\f\x0B]+(?:[ \t\r\f\x0B]+[^ \t\r\f\x0B]+){0,4}"


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _total(values: Column, entry, mask: int = MODULUS_MASK) -> Column:
    """Sum of the ``mask`` bits of ``entry(value)``, modulo 2^60."""
    return F.aggregate(
        values, F.lit(0).cast("long"), lambda total, v: (total + entry(v).bitwiseAND(F.lit(mask))).bitwiseAND(F.lit(MODULUS_MASK)))


def _shifted(bits: int):
    return lambda code: F.shiftright(code, bits) if bits else code


def fingerprint(text: Column | str) -> Column:
    """The fingerprint of a text as an array of longs; null counts as empty."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    paragraphs = F.split(text, "\n")
    runs = F.flatten(F.transform(paragraphs, lambda p: F.regexp_extract_all(p, F.lit(RUNS), F.lit(0))))
    seeds = F.array(*[F.lit(i) for i in range(IDENTITY)])
    identity = _let(paragraphs, lambda all_of: F.transform(seeds, lambda seed: _total(all_of, lambda p: F.xxhash64(seed, p))))
    counts = _let(F.transform(runs, lambda run: F.xxhash64(run)), lambda codes: F.concat(
        F.array(F.size(codes).cast("long")),
        F.array(*[_total(codes, _shifted(i), ONE_OF_EACH) for i in range(COUNTS)])))
    return F.concat(identity, counts)


def combined(left: Column, right: Column) -> Column:
    """Fingerprint of the paragraphs of both."""
    return F.zip_with(left, right, lambda a, b: (a + b).bitwiseAND(F.lit(MODULUS_MASK)))


def without(whole: Column, part: Column) -> Column:
    """Fingerprint of ``whole`` once the paragraphs of ``part`` are taken out."""
    return F.zip_with(whole, part, lambda a, b: (a - b).bitwiseAND(F.lit(MODULUS_MASK)))


def as_text(vector: Column) -> Column:
    """A fingerprint as hexadecimal digits, 15 for each entry."""
    return F.array_join(F.transform(vector, lambda entry: F.lpad(F.lower(F.hex(entry)), 15, "0")), "")


def _leanings(vector: Column) -> Column:
    """For every counted bit, runs that have it set less runs that have not."""
    runs = F.get(vector, F.lit(IDENTITY))
    packed = F.slice(vector, IDENTITY + 2, COUNTS)
    one = F.lit((1 << COUNT_BITS) - 1)
    return F.flatten(F.transform(packed, lambda entry: F.array(
        *[(2 * F.shiftright(entry, COUNT_BITS * i).bitwiseAND(one) - runs).cast("double") for i in range(3)])))


def _product(left: Column, right: Column) -> Column:
    return F.aggregate(F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda total, x: total + x)


def likeness(left: Column, right: Column) -> Column:
    """How much two texts share, from 0 to 1, estimated from their fingerprints.

    It estimates the cosine of their counts of word runs: 1 for equal
    fingerprints, about a half when half of the runs are shared, and near 0 for
    unrelated texts.  The standard error is about 0.13 at most.  Texts of more
    than a million runs are compared less well.
    """
    def compare(pair: Column) -> Column:
        a, b = F.get(pair, F.lit(0)), F.get(pair, F.lit(1))
        cosine = F.try_divide(_product(a, b), F.sqrt(_product(a, a) * _product(b, b)))
        return F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(cosine, F.lit(0.0))))

    return F.when(left == right, 1.0).otherwise(_let(F.array(_leanings(left), _leanings(right)), compare))
