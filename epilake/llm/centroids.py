"""k-means over whole-number vectors, with bounds that save distance computations.

Every vector remembers its cluster and, for each centroid, a lower bound of its distance.
When centroids move, the bounds have to be loosened, by no more than a centroid can have
come nearer.  The vectors of a cluster lie in a sphere around its old centroid.  In the
plane through that centroid and a moved one, the angle between the movement and the edge
of the sphere limits how much nearer the moved centroid can be to anything inside: often
less than the way it moved.  Only centroids whose bound doesn't exceed the distance to the
vector's own centroid are in question, and these are compared exactly.

Rounds are Spark jobs over a stored table.  Sums per cluster are combined before the
shuffle, and only they reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epilake.llm.common import new_folder, remove_folder

#: Whole numbers beyond this can't be compared exactly in double precision.
LARGEST = 1 << 19
#: Bounds are compared with this much room for rounding errors.
ROOM = 1e-6


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, size: int, scale: int) -> DataFrame:
    """Vectors (id, vector) of ``size`` finite components, as floor(scale * component)."""
    given = F.col(vector_col)
    finite = F.forall(given, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform(given, lambda x: F.floor(x.cast("double") * scale))
    fitting = F.forall("vector", lambda x: F.abs(x) <= LARGEST)
    return (vectors.where((F.size(given) == size) & finite).select(F.col(id_col).alias("id"), scaled.alias("vector"))
            .withColumn("vector", F.when(fitting, F.col("vector").cast("array<int>"))
                        .otherwise(F.raise_error(F.lit(f"a scaled component is beyond {LARGEST}")).cast("array<int>"))))


def loosening(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """By how much, at most, each centroid (column) came nearer to any vector of each cluster (row).

    Seen from the middle of its way, a centroid that moves by d comes nearer to a point
    by less than d times the cosine of the angle between the way and the point.
    """
    way, middle = new - old, (new + old) / 2
    moved = np.linalg.norm(way, axis=1)
    nearer = np.tile(moved, (len(old), 1))
    for own, centre in enumerate(old):
        sight = centre - middle
        far = np.linalg.norm(sight, axis=1)
        outside = (far > radius[own]) & (moved > 0)
        angle = np.arccos(np.clip((sight[outside] * way[outside]).sum(1) / (far[outside] * moved[outside]), -1, 1))
        edge = np.maximum(angle - np.arcsin(radius[own] / far[outside]), 0)
        nearer[own, outside] *= np.maximum(np.cos(edge), 0)
    return nearer


@dataclass
class Assignment:
    """Finds the nearest centroid of vectors that come with their last cluster and bounds."""

    centroids: np.ndarray
    loosening: np.ndarray

    def __call__(self, vectors: np.ndarray, own: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
        """Cluster, squared distance and new bounds of each vector, and how many centroids it was compared with."""
        row, bounds = np.arange(len(own)), bounds - self.loosening[own]
        squares = np.full(bounds.shape, np.inf)
        squares[row, own] = ((vectors - self.centroids[own]) ** 2).sum(1)
        in_question = bounds <= np.sqrt(squares[row, own])[:, None] + ROOM
        in_question[row, own] = False
        for number, centroid in enumerate(self.centroids):
            some = np.flatnonzero(in_question[:, number])
            squares[some, number] = ((vectors[some] - centroid) ** 2).sum(1)
        nearest = squares.argmin(1)
        known = np.isfinite(squares)
        bounds[known] = np.sqrt(squares[known])
        return nearest, squares[row, nearest].astype(np.int64), bounds, known.sum(1)


STATE = "vector array<int>, cluster int, distance long, bounds array<double>, comparisons int"


def assign(state: DataFrame, assignment: Assignment) -> DataFrame:
    """The next state of every vector: (id, vector, cluster, distance, bounds, comparisons)."""
    def matrix(column: pa.Array) -> np.ndarray:
        return column.flatten().to_numpy().astype(float).reshape(len(column), -1)

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found, square, bounds, compared = assignment(
                    matrix(batch.column("vector")), batch.column("cluster").to_numpy(), matrix(batch.column("bounds")))
                yield pa.record_batch({
                    "id": batch.column("id"), "vector": batch.column("vector"), "cluster": pa.array(found, pa.int32()),
                    "distance": pa.array(square), "bounds": pa.array(list(bounds), pa.list_(pa.float64())),
                    "comparisons": pa.array(batch.column("comparisons").to_numpy() + compared, pa.int32())})

    return state.mapInArrow(step, f"id {state.schema['id'].dataType.simpleString()}, {STATE}")


def cluster_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", clusters: int = 16,
                    rounds: int = 3, size: int = 64, scale: int = 64, seed: int = 1) -> DataFrame:
    """One row per vector: id, cluster, distance (squared), cluster_inertia, inertia, centroid, comparisons.

    Vectors of another size, or with NULL or non-finite components, take no part.  The
    first centroids are the vectors with the smallest hashes of seed and id.  After each
    assignment a centroid moves to the floor of its vectors' mean, and stays if it has
    none; ties go to the smaller number.  All sums and distances are exact.
    ``comparisons`` counts the distances computed for a vector in all rounds.  Repeated
    rows count one by one; no vectors give an empty result.
    """
    spark = vectors.sparkSession
    whole = whole_vectors(vectors, id_col, vector_col, size, scale)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = whole.orderBy(order.asc_nulls_last(), "vector").limit(clusters).collect()
    centroids = np.array([r["vector"] for r in first], float).reshape(-1, size)
    state = whole.select("*", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"),
                         F.array_repeat(F.lit(0.0), len(first)).alias("bounds"), F.lit(0).alias("comparisons"))
    loose, last, sums = np.zeros((len(first), len(first))), None, {}
    for turn in range(rounds + 1):
        path = new_folder(spark, "clusters")
        assigned = assign(state, Assignment(centroids, loose))
        assigned.write.parquet(path)
        if last:
            remove_folder(spark, last)
        state, last = spark.read.schema(assigned.schema).parquet(path), path
        sums = {r["cluster"]: r for r in state.groupBy("cluster").agg(
            F.count("*").alias("n"), F.sum("distance").alias("inertia"), F.max("distance").alias("farthest"),
            F.array(*(F.sum(F.get("vector", F.lit(i))) for i in range(size))).alias("total")).collect()}
        if turn < rounds:
            moved = centroids.copy()
            for number, found in sums.items():
                moved[number] = [total // found["n"] for total in found["total"]]
            radius = np.array([np.sqrt(sums[c]["farthest"]) if c in sums else 0.0 for c in range(len(first))])
            centroids, loose = moved, loosening(centroids, moved, radius + ROOM)
    inertia = sum(r["inertia"] for r in sums.values())
    figures = spark.createDataFrame(
        [(c, r["inertia"], inertia, centroids[c].astype(int).tolist()) for c, r in sums.items()],
        "cluster int, cluster_inertia long, inertia long, centroid array<int>")
    return (state.join(F.broadcast(figures), "cluster")
            .select(F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid", "comparisons"))
