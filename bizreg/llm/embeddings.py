"""Near-duplicate embeddings through an inverted index with quantised residuals.

Vectors are scaled to length 1 and filed in coarse lists, each under its
nearest centre.  What the centre leaves over is cut into subspaces and stored
as one code for each (product quantisation).  A vector looks for neighbours in
every list whose border it is close to: a table of distances from its own
residual to all codes gives an estimate for each filed vector, and because the
error of a filed vector is stored with it, the estimate never rules out a true
neighbour.  What remains is compared by exact cosine in double precision.

Centres and codes are learned from a bounded sample; every vector is filed and
every vector searches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizreg.operators.enrich import salted_join
from bizreg.operators.graph import component_labels

LEAST_COSINE = 0.93
#: Vectors the centres and codes are learned from.
SAMPLE = 20_000
#: Vectors per coarse list to aim for, and the most lists.
LIST_VECTORS, MOST_LISTS = 256, 4096
SUBSPACES, CODES = 8, 64
#: How far beyond the border of its own list a vector still looks, in units of
#: distance.  A neighbour's offset is spread over all directions, so few lie
#: farther across any one border.
BORDER = 0.15
#: Filed vectors and searching vectors that meet in one task.
FILED_BLOCK, SEARCH_BLOCK = 8192, 32768


@dataclass
class VectorIndex:
    """Coarse centres and, per subspace, the residual each code stands for."""

    centres: np.ndarray
    codebooks: np.ndarray

    def near_lists(self, vectors: np.ndarray, border: float) -> tuple[np.ndarray, np.ndarray]:
        """The own list of each vector, and a mask of the lists to search."""
        squares = (self.centres**2).sum(1) - 2 * vectors @ self.centres.T
        own = squares.argmin(1)
        apart = np.sqrt(np.maximum(((self.centres[:, None] - self.centres[None]) ** 2).sum(2), 0)) if len(self.centres) <= 64 else np.sqrt(
            np.maximum((self.centres**2).sum(1)[:, None] + (self.centres**2).sum(1) - 2 * self.centres @ self.centres.T, 0))
        gap = squares - squares[np.arange(len(vectors)), own][:, None]
        return own, gap <= 2 * border * apart[own]

    def encode(self, residuals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of residuals, and how far each lies from what they stand for."""
        parts = residuals.reshape(len(residuals), len(self.codebooks), -1)
        codes = np.stack([_nearest(parts[:, m], book) for m, book in enumerate(self.codebooks)], axis=1)
        stood_for = np.stack([book[codes[:, m]] for m, book in enumerate(self.codebooks)], axis=1)
        return codes.astype(np.uint8), np.sqrt(((parts - stood_for) ** 2).sum((1, 2)))

    def estimates(self, residuals: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Squared distances from exact residuals to encoded ones."""
        parts = residuals.reshape(len(residuals), len(self.codebooks), -1)
        total = np.zeros((len(residuals), len(codes)), dtype=np.float32)
        for m, book in enumerate(self.codebooks):
            table = ((parts[:, m, None] - book[None]) ** 2).sum(2).astype(np.float32)
            total += table[:, codes[:, m]]
        return total


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(1) - 2 * points @ centres.T).argmin(1)


def _centres(points: np.ndarray, count: int, rng: np.random.Generator, rounds: int = 8) -> np.ndarray:
    centres = points[rng.permutation(len(points))[:count]].copy()
    for _ in range(rounds):
        own = _nearest(points, centres)
        counts = np.bincount(own, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, own, points)
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


def learn_index(sample: np.ndarray, lists: int, seed: int = 5) -> VectorIndex:
    """Centres and codebooks of unit vectors; their width must divide by ``SUBSPACES``."""
    rng = np.random.default_rng(seed)
    centres = _centres(sample, max(1, min(lists, len(sample))), rng)
    residuals = (sample - centres[_nearest(sample, centres)]).reshape(len(sample), SUBSPACES, -1)
    books = [_centres(residuals[:, m], min(CODES, len(sample)), rng) for m in range(SUBSPACES)]
    return VectorIndex(centres, np.stack(books))


def link_embeddings(embeddings: DataFrame, least_cosine: float = LEAST_COSINE, border: float = BORDER) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``least_cosine``.

    Takes (vec_id, embedding, label) and returns (vec_id, n_links,
    component_id) for every row.  Null labels and vectors that are null,
    empty, zero or hold a null or non-finite component link with nothing, and
    only vectors of equal length are compared.  Equal vectors are searched
    once for all and count as links of each other.  Rows without an id, or with
    the id of another, are compared like any other; a component in which no row
    has an id gets none.  Other columns are ignored.
    """
    spark = embeddings.sparkSession
    rows = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"), "label")
    sound = F.coalesce(
        F.col("label").isNotNull() & (F.size("vector") > 0)
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
        & F.exists("vector", lambda x: x != 0), F.lit(False))
    kind = F.concat_ws("/", F.col("label").cast("string"), F.size("vector").cast("string"))
    copy_key = F.sha2(F.concat_ws(",", kind, F.col("vector").cast("array<string>")), 256)
    keyed = rows.withColumn("copy_key", F.when(sound, copy_key)).withColumn("kind", kind)
    classes = keyed.where("copy_key is not null").groupBy("copy_key").agg(
        F.min("vec_id").alias("least_id"), F.count(F.lit(1)).alias("copies"),
        F.first("vector").alias("vector"), F.first("kind").alias("kind"),
    ).withColumn("class_id", F.monotonically_increasing_id()).checkpoint()
    totals = classes.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    if not totals[0]:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    width = -(-totals[1] // SUBSPACES) * SUBSPACES
    chosen = classes.orderBy(F.xxhash64("copy_key")).limit(SAMPLE).select("vector").toPandas()["vector"]
    index = learn_index(_units(list(chosen), width), min(MOST_LISTS, -(-totals[0] // LIST_VECTORS)))

    found = _search(classes, index, width, least_cosine, border).checkpoint()
    edges = found.where("class_id != root").select("class_id", "root")
    labels = component_labels(edges, "class_id", "root").withColumnRenamed("node", "class_id").join(classes.select("class_id", "least_id"), "class_id")
    named = salted_join(labels.select("class_id", "label"), labels.groupBy("label").agg(F.min("least_id").alias("component_id")), "label", "inner")
    counts = found.groupBy("class_id").agg(F.sum("n_links").alias("others"))
    per_class = (
        classes.select("copy_key", "class_id", "least_id", "copies").join(counts, "class_id", "left").join(named, "class_id", "left")
        .select("copy_key", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
                F.coalesce("component_id", "least_id").alias("component_id"))
    )
    return salted_join(keyed.select("vec_id", "copy_key"), per_class, "copy_key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )


def _units(vectors: list, width: int) -> np.ndarray:
    """Vectors scaled to length 1 and filled up with zeros."""
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors, strict=True):
        row[: len(vector)] = vector
    out /= np.abs(out).max(axis=1, keepdims=True)  # very large and very small components stay finite
    return out / np.linalg.norm(out, axis=1, keepdims=True)


_PLACED = "kind string, list int, searches boolean, class_id long, copies long, vector binary"
_FOUND = "class_id long, n_links long, root long"


def _search(classes: DataFrame, index: VectorIndex, width: int, least_cosine: float, border: float) -> DataFrame:
    """(class_id, n_links, root) for every vector that found a neighbour in a
    block: how many, and the smallest id it is connected with there."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, copies, vectors, kinds = (c.to_pylist() for c in batch.columns)
            for at in range(0, len(ids), 1024):
                units = _units(vectors[at : at + 1024], width)
                own, near = index.near_lists(units, border)
                near[np.arange(len(own)), own] = True
                row, found = np.nonzero(near)
                row, found = np.concatenate([np.arange(len(own)), row]), np.concatenate([own, found])
                packed = [u.tobytes() for u in units]
                yield pa.RecordBatch.from_arrays([
                    pa.array([kinds[at + r] for r in row]), pa.array(found, pa.int32()), pa.array(np.arange(len(row)) >= len(own)),
                    pa.array([ids[at + r] for r in row], pa.int64()), pa.array([copies[at + r] for r in row], pa.int64()),
                    pa.array([packed[r] for r in row], pa.binary())], ["kind", "list", "searches", "class_id", "copies", "vector"])

    placed = classes.select("class_id", "copies", "vector", "kind").mapInArrow(place, _PLACED).checkpoint()
    # Large lists are cut into blocks; each searching block meets each filed one.
    sizes = placed.groupBy("kind", "list").agg(
        F.ceil(F.count_if(~F.col("searches")) / FILED_BLOCK).alias("filed"),
        F.ceil(F.count_if("searches") / SEARCH_BLOCK).alias("searching"),
    ).where("filed > 0")
    part = F.xxhash64("class_id")
    one, all_of = (lambda n: F.array(F.pmod(part, F.col(n)))), (lambda n: F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    blocks = (
        placed.join(sizes, ["kind", "list"])
        .withColumn("filed_block", F.explode(F.when(F.col("searches"), all_of("filed")).otherwise(one("filed"))))
        .withColumn("search_block", F.explode(F.when(F.col("searches"), one("searching")).otherwise(all_of("searching"))))
    )

    def compare(group: pa.Table) -> pa.Table:
        searches = group["searches"].to_numpy(zero_copy_only=False)
        ids, copies = group["class_id"].to_numpy(), group["copies"].to_numpy()
        vectors = np.frombuffer(b"".join(group["vector"].to_pylist()), dtype=np.float64).reshape(len(ids), -1)
        filed, asking = np.flatnonzero(~searches), np.flatnonzero(searches)
        centre = index.centres[group["list"][0].as_py()]
        residuals = vectors[filed] - centre
        codes, errors = index.encode(residuals)
        reach = (np.sqrt(2 - 2 * least_cosine) + errors) ** 2 + 1e-4
        counts = np.zeros(len(asking), dtype=np.int64)
        root = {int(i): int(i) for i in ids}

        def top(node: int) -> int:
            while root[node] != node:
                root[node] = node = root[root[node]]
            return node

        for at in range(0, len(asking), 512):
            some = asking[at : at + 512]
            row, column = np.nonzero(index.estimates(vectors[some] - centre, codes) <= reach)
            cosine = np.einsum("ij,ij->i", vectors[some[row]], vectors[filed[column]])
            linked = (cosine >= least_cosine) & (ids[some[row]] != ids[filed[column]])
            row, column = row[linked], column[linked]
            np.add.at(counts, at + row, copies[filed[column]])
            for a, b in zip(ids[some[row]].tolist(), ids[filed[column]].tolist(), strict=True):
                a, b = top(a), top(b)
                root[max(a, b)] = min(a, b)
        linked = {int(i): 0 for i in ids if top(int(i)) != i}
        for i, n in zip(ids[asking].tolist(), counts.tolist(), strict=True):
            if n:
                linked[i] = n
        return pa.table({"class_id": pa.array(linked.keys(), pa.int64()), "n_links": pa.array(linked.values(), pa.int64()),
                         "root": pa.array([top(i) for i in linked], pa.int64())})

    return blocks.groupBy("kind", "list", "filed_block", "search_block").applyInArrow(compare, _FOUND)
