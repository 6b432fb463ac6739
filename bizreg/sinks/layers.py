"""Stored tables that are refreshed for some keys without being rewritten.

A table is a stack of layers.  The first holds all rows.  A refresh adds a
layer with the keys it replaces and their new rows; files of earlier layers
stay as they are.  Readers leave out rows that a later layer replaces.  A layer
counts once it is named in the table's log, which is written last, so a refresh
that fails half-way changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizreg.operators.enrich import salted_join
from bizreg.session import path_exists
from bizreg.sinks.lake import write_version

_LOG = "number int, rows string, keys string"


class LayeredTable:
    """A table below ``path`` whose rows are replaced by the values of ``key``.

    One refresh at a time may write; any number of jobs may read.  Every layer
    makes reading a little dearer: ``store(table.read())`` puts them together.
    """

    def __init__(self, spark: SparkSession, path: str, key: str) -> None:
        self._spark, self._path, self._key = spark, path.rstrip("/"), key

    def store(self, rows: DataFrame) -> None:
        """Make ``rows`` the whole content of the table."""
        self._log(write_version(rows, f"{self._path}/rows"), None)

    def replace(self, keys: DataFrame, rows: DataFrame) -> None:
        """Replace all rows of ``keys`` (one column, named like the key) by ``rows``.

        ``rows`` must hold rows of these keys only.  Keys without new rows
        vanish from the table; a null key matches nothing.
        """
        if not self._layers():
            raise ValueError(f"nothing is stored in {self._path} yet")
        kept_keys = write_version(keys.select(self._key).distinct(), f"{self._path}/keys")
        self._log(write_version(rows, f"{self._path}/rows"), kept_keys)

    def read(self) -> DataFrame:
        """The current rows."""
        layers = self._layers()
        if not layers:
            raise ValueError(f"nothing is stored in {self._path} yet")
        read = self._spark.read.parquet
        newest = read(layers[-1]["rows"])
        if len(layers) == 1:
            return newest
        union = lambda parts: reduce(DataFrame.unionByName, parts)
        older = union([read(x["rows"]).withColumn("_layer", F.lit(x["number"])) for x in layers[:-1]])
        replaced = union([read(x["keys"]).withColumn("_since", F.lit(x["number"])) for x in layers[1:]])
        replaced = replaced.groupBy(self._key).agg(F.max("_since").alias("_since"))
        current = F.col("_since").isNull() | (F.col("_layer") >= F.col("_since"))
        return salted_join(older, replaced, self._key, "left").where(current).select(*newest.columns).unionByName(newest)

    def _log(self, rows: str, keys: str | None) -> None:
        entries = self._entries()
        number = entries[-1]["number"] + 1 if entries else 0
        self._spark.createDataFrame([(number, rows, keys)], _LOG).coalesce(1).write.mode("append").json(f"{self._path}/log")

    def _entries(self) -> list:
        """One entry per refresh since the table was made."""
        log = f"{self._path}/log"
        return self._spark.read.schema(_LOG).json(log).orderBy("number").collect() if path_exists(self._spark, log) else []

    def _layers(self) -> list:
        """The last layer that holds the whole table, and those above it."""
        entries = self._entries()
        whole = [i for i, x in enumerate(entries) if x["keys"] is None]
        return entries[whole[-1]:] if whole else []
