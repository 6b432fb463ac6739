"""Reading a landed delivery: which files it holds, how each is routed, and
its typed rows.

A delivery is a folder tree of headerless, ';'-separated, Windows-1252 CSV
shards.  The file manifest is a DataFrame built from a folder listing that
never reads file contents.  Rows are read in two steps inside one scan:
Spark's text reader returns the bytes of each line (splitting lines in parallel
across file splits), which are decoded, and ``from_csv`` splits that
text into the entity's fields, every field as text.  Typing then follows the
feed's rules exactly, with Spark expressions:

* an empty field is NULL;
* an integer field is an optional sign and digits, in the type's range
  (leading zeros are fine, spaces are not);
* a decimal field uses '.' as its decimal point;
* a row is corrupt when a non-empty field fails its type or the number of
  fields differs from the layout (missing fields are NULL, extra ones are
  dropped); corrupt rows are kept, with their raw text in ``corrupt_line``.

Keeping the raw line next to its fields makes losses visible: every corrupt
row carries its original text, and per-column losses can be counted.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizreg.functions import routing
from bizreg.functions.charset import decode_cp1252
from bizreg.functions.layouts import LAYOUTS, TOKEN_TO_ENTITY

CORRUPT_RECORD = "_corrupt_record"

# The feed's field syntax: ';'-separated, double-quoted fields, a doubled
# quote inside quotes is one quote, and a backslash is an ordinary character.
FIELD_OPTIONS = {
    "sep": ";",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_RECORD,
}

_INTEGER_TEXT = r"^[+-]?[0-9]+$"
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def text_schema(entity: str) -> T.StructType:
    """The entity's layout with every field as text, plus the corrupt record."""
    fields = [T.StructField(f.name, T.StringType(), True) for f in LAYOUTS[entity].fields]
    return T.StructType(fields + [T.StructField(CORRUPT_RECORD, T.StringType(), True)])


def relative_path(path: Column, root: str) -> Column:
    """A file URI made relative to the landing root."""
    root_path = re.sub(r"^file:/*", "/", root.rstrip("/"))
    return F.regexp_replace(path, "^.*?" + re.escape(root_path) + "/", "")


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file below ``root``: its path relative to it, and when it landed.

    Spark skips files whose names start with '_' or '.'.  A delivery file of
    such a name would be lost, so it is an error.
    """
    folder = spark._jvm.org.apache.hadoop.fs.Path(root)
    store = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    base = store.getFileStatus(folder).getPath().toUri().getPath().rstrip("/") + "/"
    files, found = [], store.listFiles(folder, True)
    while found.hasNext():
        status = found.next()
        files.append((status.getPath().toUri().getPath().removeprefix(base), status.getModificationTime()))
    listing = spark.createDataFrame(files, "path string, landed_ms long")
    hidden = listing.where(routing.is_delivery_file("path") & routing.file_name("path").rlike("^[_.]")).collect()
    if hidden:
        raise ValueError("delivery files Spark does not read, rename them: " + ", ".join(sorted(r["path"] for r in hidden)))
    return listing.select("path", F.timestamp_millis("landed_ms").alias("landed_at"))


def discovered(paths: DataFrame, path_column: str = "path") -> DataFrame:
    """The delivery files among ``paths``: CSV (any case) lying directly in a
    folder whose name starts with 'CNPJ', at any depth."""
    return (
        paths.select(F.col(path_column).alias("source_file"))
        .where(routing.is_delivery_file("source_file"))
        .distinct()
    )


def manifest(paths: DataFrame, path_column: str = "path") -> DataFrame:
    """Route every delivery file among ``paths``: its snapshot, entity token,
    entity (NULL when the token names no layout) and layout width."""
    files = discovered(paths, path_column)
    routed = files.select(
        "source_file",
        routing.route_snapshot("source_file").alias("snapshot"),
        routing.route_token("source_file").alias("token"),
    )
    return routed.select(
        "source_file",
        "snapshot",
        "token",
        routing.token_entity("token").alias("entity"),
    ).withColumn("field_count", routing.entity_field_count("entity"))


def _typed(text: Column, data_type: T.DataType) -> Column:
    if isinstance(data_type, T.StringType):
        return text
    if isinstance(data_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return F.when(text.rlike(_INTEGER_TEXT), text.try_cast(data_type))
    if isinstance(data_type, T.DoubleType):
        return F.when(text.rlike(_DECIMAL_TEXT), text.try_cast(data_type))
    return text.try_cast(data_type)


def read_lines(spark: SparkSession, root: str, files: list[str]) -> DataFrame:
    """Decoded lines of the given files (paths relative to ``root``), with the
    file each came from.  Empty lines are skipped."""
    full = [f"{root.rstrip('/')}/{f}" for f in files]
    return with_file_columns(spark.read.text(full), root)


def scanned_file_path() -> Column:
    """Path of the file a scanned row came from, as plain text.

    Spark reports it as a URI with special characters percent-encoded (a
    space as %20); a literal '+' is protected so decoding keeps it.
    """
    return F.url_decode(F.regexp_replace(F.col("_metadata.file_path"), r"\+", "%2B"))


def with_file_columns(raw_lines: DataFrame, root: str) -> DataFrame:
    """Decode the raw lines of a text scan, drop empty ones, and add the
    source file and the time it landed.  Lines of blanks stay."""
    return raw_lines.where(F.length("value") > 0).select(
        decode_cp1252(F.col("value").cast("binary")).alias("line"),
        relative_path(scanned_file_path(), root).alias("source_file"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
    )


def split_fields(lines: DataFrame, entity: str) -> DataFrame:
    """Each line split into the entity's fields as text, keeping the line."""
    ddl = ", ".join(f"`{f.name}` STRING" for f in text_schema(entity).fields)
    parsed = F.from_csv(F.col("line"), ddl, FIELD_OPTIONS)
    return lines.select("line", "source_file", "landed_at", parsed.alias("f")).select(
        "line", "source_file", "landed_at", "f.*"
    )


def type_rows(fields: DataFrame, entity: str) -> DataFrame:
    """Typed layout columns, ``source_file`` and ``corrupt_line`` (the raw
    line of a corrupt row, else NULL)."""
    layout = LAYOUTS[entity]
    lost = [
        F.col(f.name).isNotNull() & _typed(F.col(f.name), f.dataType).isNull()
        for f in layout.fields
        if not isinstance(f.dataType, T.StringType)
    ]
    bad_field = reduce(lambda a, b: a | b, lost) if lost else F.lit(False)
    corrupt = F.col(CORRUPT_RECORD).isNotNull() | bad_field
    return fields.select(
        *[_typed(F.col(f.name), f.dataType).alias(f.name) for f in layout.fields],
        "source_file",
        "landed_at",
        F.when(corrupt, F.col("line")).alias("corrupt_line"),
    )


def typing_losses(fields: DataFrame, entity: str) -> DataFrame:
    """Per column, rows whose delivered value was non-empty but typed to NULL;
    '(field count)' counts rows with the wrong number of fields."""
    layout = LAYOUTS[entity]
    checks = [
        (f.name, F.col(f.name).isNotNull() & _typed(F.col(f.name), f.dataType).isNull())
        for f in layout.fields
        if not isinstance(f.dataType, T.StringType)
    ]
    checks.append(("(field count)", F.col(CORRUPT_RECORD).isNotNull()))
    counts = fields.agg(*[F.count(F.when(cond, 1)).alias(f"c{i}") for i, (_, cond) in enumerate(checks)])
    stacked = counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("column_name"), F.col(f"c{i}").alias("lost_values"))
                    for i, (name, _) in enumerate(checks)
                ]
            )
        ).alias("x")
    )
    return stacked.select(F.lit(entity).alias("entity"), "x.column_name", "x.lost_values").where(
        F.col("lost_values") > 0
    )


def entity_rows(spark: SparkSession, root: str, files: list[str], entity: str) -> DataFrame:
    """Typed rows of the files of one entity."""
    return type_rows(split_fields(read_lines(spark, root, files), entity), entity)


def entity_files(routed: DataFrame) -> dict[str, list[str]]:
    """Files per entity from a manifest.

    This collects file paths only (one short string per file, like Spark's
    own file listing), never file contents.
    """
    files: dict[str, list[str]] = {}
    for row in routed.where(F.col("entity").isNotNull()).select("entity", "source_file").collect():
        files.setdefault(row["entity"], []).append(row["source_file"])
    return {k: sorted(v) for k, v in files.items()}


def token_glob(entity: str) -> str:
    """File-name glob that preselects files which may carry an entity."""
    token = next(t for t, e in TOKEN_TO_ENTITY.items() if e == entity)
    letters = "".join(f"[{c.lower()}{c.upper()}]" if c.isalpha() else c for c in token)
    return f"*{letters}*.[cC][sS][vV]"
