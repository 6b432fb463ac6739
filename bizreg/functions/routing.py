"""Routing of delivery files by name: which files a load takes, and which
snapshot and entity each one carries.

The feed names its shards like ``20240212_2402_EMPRESAS0.CSV``: a date, a
snapshot tag of up to four digits, the entity token and a shard number.  Files
that do not follow that form are routed by the text after their last
underscore and land in the ``untagged`` snapshot.  Everything here is a
column expression over a path column, so routing runs as part of a scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizreg.functions.layouts import LAYOUTS, TOKEN_TO_ENTITY, UNTAGGED

# A delivery file: ends in .csv in any case, directly inside a folder whose
# name starts with 'CNPJ' (exact case), at any depth.
DELIVERY_PATH = r"(^|/)CNPJ[^/]*/[^/]+\.[cC][sS][vV]$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_name(path: Column | str) -> Column:
    """The part of a path after its last '/'."""
    return F.substring_index(_col(path), "/", -1)


def parent_folder(path: Column | str) -> Column:
    """The name of the folder directly holding a file ('' at the root)."""
    return F.regexp_extract(_col(path), r"([^/]*)/[^/]*$", 1)


def is_delivery_file(path: Column | str) -> Column:
    """True for CSV files lying directly in a folder named CNPJ*."""
    return _col(path).rlike(DELIVERY_PATH)


def _tag_and_rest(path: Column | str) -> Column:
    """The tag of a tagged name and the text after it, else NULL.

    The name is cut at its underscores.  A part between two of them is a tag
    when it is at most four digits long, possibly empty, and the text behind
    it starts with a non-digit and has a '.' after that; the first one counts.
    """
    parts = F.split(F.upper(file_name(path)), "_")
    cuts = F.transform(
        parts,
        lambda part, i: F.struct(
            i.alias("at"), part.alias("tag"), F.array_join(F.slice(parts, i + 2, F.size(parts)), "_").alias("rest")
        ),
    )
    digits_only = lambda text: F.translate(text, "0123456789", "") == ""
    return F.get(
        F.filter(
            cuts,
            lambda c: (c["at"] > 0)
            & (F.length(c["tag"]) <= 4)
            & digits_only(c["tag"])
            & ~digits_only(F.left(c["rest"], F.lit(1)))
            & F.contains(F.substring(c["rest"], 2, 1_000_000), F.lit(".")),
        ),
        F.lit(0),
    )


def is_tagged(path: Column | str) -> Column:
    """True when the upper-cased file name has the tagged form."""
    return F.coalesce(_tag_and_rest(path).isNotNull(), F.lit(False))


def tagged_snapshot(path: Column | str) -> Column:
    """Snapshot tag of a tagged name: its digits, or 'untagged' when empty."""
    digits = _tag_and_rest(path)["tag"]
    return F.when(digits == "", F.lit(UNTAGGED)).otherwise(digits)


def tagged_token(path: Column | str) -> Column:
    """Entity token of a tagged name: the text after the tag up to its first
    digit, or up to the last '.' when none follows that digit."""
    rest = _tag_and_rest(path)["rest"]
    digits = F.translate(rest, "123456789", "000000000")
    letters = F.substring_index(digits, "0", 1)
    behind = F.length(F.substring_index(letters, ".", -1)) + 1
    dot_follows = F.contains(F.substr(digits, F.length(letters) + 1), F.lit("."))
    return F.when(dot_follows, letters).otherwise(F.left(letters, F.length(letters) - behind))


def fallback_token(path: Column | str) -> Column:
    """Token of an untagged name: text after the last '_', without a final '.CSV'."""
    last = F.substring_index(F.upper(file_name(path)), "_", -1)
    return F.regexp_replace(last, r"\.CSV$", "")


def route_snapshot(path: Column | str) -> Column:
    """Snapshot a delivery file belongs to (tagged form first, then fallback)."""
    return F.when(is_tagged(path), tagged_snapshot(path)).otherwise(F.lit(UNTAGGED))


def route_token(path: Column | str) -> Column:
    """Entity token of a delivery file (tagged form first, then fallback)."""
    return F.when(is_tagged(path), tagged_token(path)).otherwise(fallback_token(path))


def token_entity(token: Column | str) -> Column:
    """Entity carried by a file token, NULL for tokens the feed does not define."""
    mapping = F.create_map(*[x for kv in TOKEN_TO_ENTITY.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    return mapping[_col(token)]


def entity_field_count(entity: Column | str) -> Column:
    """Number of fields in an entity's layout, NULL for no entity."""
    counts = F.create_map(
        *[x for name, layout in LAYOUTS.items() for x in (F.lit(name), F.lit(len(layout.fields)))]
    )
    return counts[_col(entity)].cast(T.IntegerType())
