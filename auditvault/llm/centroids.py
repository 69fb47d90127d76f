"""k-means on whole numbers, with most centroids ruled out before a distance is worked out.

Vectors are scaled and floored to integers, so sums, means and distances are exact and do not depend on
how the work was split.  Beside each vector its leading coordinates along the principal axes are stored,
and the length of what they leave out.  The distance between two such short forms is never more than the
true one: centroids whose short form is already farther than a known distance are passed over, and the
others are compared in integers.

Defined results: vectors that are NULL, of another length, or hold NULL, non-finite or very large
components (a scaled size of `LARGEST` or more, whose squares would not fit) are left out; repeated rows
count each by itself; of centroids at one distance the one with the smaller number wins; a centroid that
loses all its vectors stays where it is; fewer vectors than clusters make fewer clusters.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from auditvault.session import saved

#: Principal axes whose coordinates are stored.
LEADING = 12
LARGEST = 1 << 26
#: Numbers held at a time while distances are compared.
ROOM = 1 << 21
#: What rounding may add to a bound, as a share of the squared lengths involved.
ROUNDING = 1e-9


class Axes(NamedTuple):
    """A centre and orthonormal columns."""

    mean: np.ndarray
    basis: np.ndarray

    def short(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Leading coordinates of each row, and the length of the rest."""
        centred = vectors - self.mean
        lead = centred @ self.basis
        return lead, np.sqrt(np.maximum((centred**2).sum(axis=1) - (lead**2).sum(axis=1), 0))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def integers(vectors: DataFrame, id_column: str, vector: str, width: int, scale: int) -> DataFrame:
    """`id` and `v`, the scaled and floored components, of all vectors that can be clustered."""
    scaled = F.transform(F.col(f"`{vector}`"), lambda x: x.cast("double") * scale)
    rows = vectors.select(F.col(f"`{id_column}`").alias("id"), scaled.alias("v"))
    good = F.forall("v", lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))
    return rows.where((F.size("v") == width) & good).select("id", F.transform("v", lambda x: F.floor(x).cast("int")).alias("v"))


def principal_axes(rows: DataFrame, width: int, leading: int = LEADING) -> Axes:
    """Mean and principal axes of all vectors, from sums of products; (width + 1) squared numbers leave each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1))
        for batch in batches:
            one = np.insert(_matrix(batch.column("v"), width).astype(np.float64), 0, 1, axis=1)
            total += one.T @ one
        yield pa.RecordBatch.from_pydict({"cell": np.arange(total.size), "total": total.ravel()})

    cells = rows.select("v").mapInArrow(run, "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total"))
    moments = np.zeros((width + 1) ** 2)
    for cell, total in cells.collect():
        moments[cell] = total
    moments = moments.reshape(width + 1, -1) / max(moments[0], 1)
    mean = moments[0, 1:]
    _, basis = np.linalg.eigh(moments[1:, 1:] - np.outer(mean, mean))
    return Axes(mean, basis[:, ::-1][:, :leading])


def with_short_form(rows: DataFrame, axes: Axes, width: int) -> DataFrame:
    """Add `lead` and `rest`, a vector's leading rotated coordinates and the length of what they leave out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lead, rest = axes.short(_matrix(batch.column("v"), width))
            ends = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * lead.shape[1])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, pa.array(lead.ravel())), pa.array(rest)], names=schema.names)

    schema = T.StructType([*rows.schema.fields, *T.StructType.fromDDL("lead array<double>, rest double").fields])
    return rows.mapInArrow(run, schema)


def nearest(vectors: np.ndarray, lead: np.ndarray, rest: np.ndarray, centroids: np.ndarray, axes: Axes) -> tuple[np.ndarray, np.ndarray, int]:
    """Number and squared distance of each vector's nearest centroid, and how many distances that took."""
    c_lead, c_rest = axes.short(centroids)
    lengths = (lead**2).sum(axis=1) + rest**2
    bound = ((lead[:, None] - c_lead) ** 2).sum(axis=2) + (rest[:, None] - c_rest) ** 2
    bound -= ROUNDING * (lengths[:, None] + (c_lead**2).sum(axis=1) + c_rest**2 + 1)
    likely = bound.argmin(axis=1)
    known = ((vectors - centroids[likely]) ** 2).sum(axis=1)
    row, other = np.nonzero(bound <= known[:, None])
    exact = np.full(bound.shape, np.iinfo(np.int64).max)
    exact[row, other] = ((vectors[row] - centroids[other]) ** 2).sum(axis=1)
    best = exact.argmin(axis=1)
    return best, exact[np.arange(len(best)), best], len(row)


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, axes: Axes) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Parts of the batches with their vectors, clusters and distances."""
    width = centroids.shape[1]
    rows = max(1, ROOM // centroids.size)
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            part = batch.slice(start, rows)
            vectors = _matrix(part.column("v"), width).astype(np.int64)
            lead = _matrix(part.column("lead"), axes.basis.shape[1])
            yield part, vectors, *nearest(vectors, lead, part.column("rest").to_numpy(), centroids, axes)[:2]


def moved(rows: DataFrame, centroids: np.ndarray, axes: Axes) -> np.ndarray:
    """The floored mean of each centroid's vectors; clusters times components numbers leave each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
        for _, vectors, cluster, _ in _assigned(batches, centroids, axes):
            np.add.at(sums, cluster, np.insert(vectors, 0, 1, axis=1))
        yield pa.RecordBatch.from_pydict({"cell": np.arange(sums.size), "total": sums.ravel()})

    total = F.sum(F.col("total").cast("decimal(38,0)")).alias("total")
    cells = {r.cell: int(r.total) for r in rows.mapInArrow(run, "cell long, total long").groupBy("cell").agg(total).collect()}
    out, width = centroids.copy(), centroids.shape[1] + 1
    for cluster in range(len(centroids)):
        if n := cells.get(cluster * width, 0):
            out[cluster] = [cells[cluster * width + 1 + i] // n for i in range(width - 1)]
    return out


def _by_hash(seed: int) -> Column:
    return F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)


def clustered(
    vectors: DataFrame,
    clusters: int = 16,
    rounds: int = 3,
    width: int = 64,
    scale: int = 64,
    seed: int = 1,
    vector: str = "embedding",
    id_column: str = "vec_id",
) -> tuple[DataFrame, DataFrame]:
    """The vectors (`id`, `cluster`, squared `distance`) and the centroids (`cluster`, `centroid`, a list of longs).

    Clusters start from the vectors whose hash of seed and id is least, and move `rounds` times.
    """
    spark = vectors.sparkSession
    plain = saved(integers(vectors, id_column, vector, width, scale))
    axes = principal_axes(plain, width)
    rows = saved(with_short_form(plain, axes, width))
    first = [r.v for r in rows.orderBy(_by_hash(seed), "v").select("v").limit(clusters).collect()]
    centroids = np.array(first, np.int64).reshape(-1, width)
    for _ in range(rounds if first else 0):
        centroids = moved(rows, centroids, axes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, cluster, distance in _assigned(batches, centroids, axes):
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(cluster, pa.int32()), pa.array(distance)], names=schema.names)

    schema = T.StructType([rows.schema["id"], T.StructField("cluster", T.IntegerType()), T.StructField("distance", T.LongType())])
    placed = saved(rows.select("id", "v", "lead", "rest").mapInArrow(run, schema) if first else spark.createDataFrame([], schema))
    return placed, spark.createDataFrame(list(enumerate(centroids.tolist())), "cluster int, centroid array<long>")
