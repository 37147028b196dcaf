"""Centroid clustering of whole-number vectors, in which few-bit approximations settle most distances."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .search import whole_numbers
from .tables import read_table, saved


class Approximation:
    """Cells of equal width between the least and the greatest value of each component, numbered in `bits` bits."""

    def __init__(self, low: list[int], high: list[int], bits: int):
        self.low, self.cells = np.array(low, np.int64), 1 << bits
        self.step = (np.array(high, np.int64) - self.low) // self.cells + 1

    def cell_column(self):
        lows, steps = F.lit(self.low.tolist()), F.lit(self.step.tolist())
        return F.transform("vector", lambda x, i: F.floor((x - F.get(lows, i)) / F.get(steps, i)).cast("tinyint"))

    def bounds(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest squared distance to each centroid that a component in each cell can add:
        tables by component, cell and centroid."""
        first = (self.low[:, None] + self.step[:, None] * np.arange(self.cells))[:, :, None]
        last = first + self.step[:, None, None] - 1
        middle = centroids.T[:, None, :]
        least = np.maximum(np.maximum(first - middle, middle - last), 0) ** 2
        return least, np.maximum(np.abs(first - middle), np.abs(last - middle)) ** 2


class NearestCentroid:
    """Finds the nearest centroid of many vectors; of equally near ones, the one with the smallest number."""

    def __init__(self, approximation: Approximation, centroids: np.ndarray):
        self.centroids = centroids
        self.least, self.most = approximation.bounds(centroids)

    def of(self, cells: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(nearest centroid, whether the vector itself had to be looked at). A centroid is a candidate if its interval of
        distances reaches down to the smallest upper end; full vectors are read only where several are."""
        least = np.zeros((len(cells), len(self.centroids)), np.int64)
        most = np.zeros_like(least)
        for component, cell in enumerate(cells.T):
            least += self.least[component][cell]
            most += self.most[component][cell]
        candidates = least <= most.min(axis=1, keepdims=True)
        nearest, open_ = candidates.argmax(axis=1), candidates.sum(axis=1) > 1
        rows, numbers = np.nonzero(candidates & open_[:, None])
        exact = np.full(least.shape, np.iinfo(np.int64).max)
        exact[rows, numbers] = ((vectors[rows] - self.centroids[numbers]) ** 2).sum(axis=1)
        nearest[open_] = exact[open_].argmin(axis=1)
        return nearest, open_


def matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def blocks(batches: Iterator[pa.RecordBatch], width: int, rows: int = 4096) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """(ids, cells, vectors) of at most `rows` rows each, so that the tables of distances stay small."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            part = batch.slice(at, rows)
            yield part.column(0), matrix(part.column(1), width), matrix(part.column(2), width)


def moved_centroids(rows: DataFrame, approximation: Approximation, centroids: np.ndarray) -> np.ndarray:
    """Every centroid moved to the mean of the vectors nearest to it, rounded down; one without vectors stays.

    Each task returns one sum per centroid and component, so the driver gets a few numbers, however many vectors there are.
    """
    width = centroids.shape[1]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search, sums = NearestCentroid(approximation, centroids), np.zeros((len(centroids), width + 1), np.int64)
        for _, cells, vectors in blocks(batches, width):
            nearest, _ = search.of(cells, vectors)
            for number in np.unique(nearest):
                mine = vectors[nearest == number]
                sums[number] += np.append(mine.sum(axis=0), len(mine))
        number, component = np.nonzero(sums)
        yield pa.RecordBatch.from_pydict({"number": number, "component": component, "total": sums[number, component]})

    totals = (rows.mapInArrow(add, "number long, component long, total long")
              .groupBy("number", "component").agg(F.sum("total").alias("total")).collect())
    sums = np.zeros((len(centroids), width + 1), np.int64)
    for r in totals:
        sums[r["number"], r["component"]] = r["total"]
    counts = sums[:, width:]
    return np.where(counts > 0, sums[:, :width] // np.maximum(counts, 1), centroids)


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, width: int = 64, scale: int = 64, seed: int = 1,
                    bits: int = 6) -> DataFrame:
    """vec_id, cluster, distance (squared), cluster_inertia, inertia and the cluster's centroid, for every usable vector.

    Vectors take part as floor(scale * x) if they have an id and exactly `width` components, all finite numbers. The first
    centroids are the vectors whose ids come first in a seeded order. Each round moves them to the mean of their vectors;
    then all are assigned once more. A repeated row counts as often as it occurs, and with fewer vectors than `clusters`
    there are fewer centroids. Other columns are ignored.
    """
    numbers = saved(whole_numbers(vectors, scale).filter(F.size("vector") == width), "whole-vectors")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = numbers.orderBy(order, "vector").limit(clusters).select("vector").collect()
    centroids = np.array([r["vector"] for r in first], np.int64).reshape(-1, width)
    component = [F.get("vector", F.lit(i)) for i in range(width)]
    ends = numbers.agg(F.array(*map(F.min, component)).alias("low"), F.array(*map(F.max, component)).alias("high")).first()
    approximation = Approximation(*([x or 0 for x in end] for end in ends), bits)
    rows = saved(numbers.select("vec_id", approximation.cell_column().alias("cells"), "vector"), "approximated-vectors")
    for _ in range(rounds):
        centroids = moved_centroids(rows, approximation, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = NearestCentroid(approximation, centroids)
        for ids, cells, vectors in blocks(batches, width):
            nearest, _ = search.of(cells, vectors)
            away = ((vectors - centroids[nearest]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays([ids, pa.array(nearest.astype(np.int32)), pa.array(away)], ["vec_id", "cluster", "distance"])

    assigned = saved(rows.mapInArrow(assign, "vec_id long, cluster int, distance long"), "assigned-vectors")
    inertia = (assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
               .withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy())))
    named = vectors.sparkSession.createDataFrame([(i, c.tolist()) for i, c in enumerate(centroids)], "cluster int, centroid array<long>")
    return (assigned.join(F.broadcast(inertia.join(named, "cluster")), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"))


def cluster_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cluster of every vector of 64 components, with a digest of its centroid."""
    found = cluster_vectors(read_table(spark, base_dir, "embeddings"))
    return found.withColumn("centroid", F.sha2(F.array_join("centroid", ","), 256)).withColumnRenamed("centroid", "centroid_sha256")
