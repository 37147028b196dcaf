"""Exact top-k search by integer inner product over blocks of vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import read_table, saved

BLOCK_ROWS = 256
RANGE_ROWS = 8192
QUERY_ROWS = 1024


def whole_numbers(vectors: DataFrame, scale: int) -> DataFrame:
    """vec_id and floor(scale * x) of each component; vectors that are null or hold null, NaN or infinity are left out."""
    x = F.col("embedding")
    finite = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf"))
    return (vectors.filter(F.col("vec_id").isNotNull() & x.isNotNull() & (F.size(x) > 0) & F.forall(x, finite))
            .select(F.col("vec_id").cast("long"), F.transform(x, lambda v: F.floor(v.cast("double") * scale)).alias("vector")))


def bundled(vectors: DataFrame, rows: int) -> DataFrame:
    """Ranges of up to `rows` vectors each, in order of vec_id: their `ids`, and their components as a `matrix` of `width`
    columns, both as bytes of 64-bit integers. Shorter vectors are filled up with zeros. Of rows with the same vec_id, the
    one with the smallest vector is taken."""
    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, parts, last = [], [], None

        def packed() -> pa.RecordBatch:
            matrix = np.zeros((len(ids[:rows]), max(map(len, parts[:rows]))), np.int64)
            for i, part in enumerate(parts[:rows]):
                matrix[i, :len(part)] = part
            return pa.RecordBatch.from_pydict({"ids": [np.array(ids[:rows], np.int64).tobytes()],
                                               "matrix": [matrix.tobytes()], "width": [matrix.shape[1]]})

        for batch in batches:
            for name, part in zip(batch.column(0).to_pylist(), batch.column(1).to_numpy(zero_copy_only=False)):
                if name != last:
                    ids.append(name)
                    parts.append(part)
                    last = name
            while len(ids) >= rows:
                yield packed()
                ids, parts = ids[rows:], parts[rows:]
        if ids:
            yield packed()

    return (vectors.repartitionByRange("vec_id").sortWithinPartitions("vec_id", "vector")
            .mapInArrow(bundle, "ids binary, matrix binary, width long"))


def top_of_range(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, matrix: np.ndarray, k: int):
    """(query number, vec_id, score) of each query's k best vectors in one range; of equal scores the smaller ids.

    The range is cut into blocks of neighbours. With the greatest and least value of each component in a block, no vector
    of it can score above the sum of the greater products. Each query visits the blocks in order of this bound, and
    stops at the first whose bound is below its k-th score so far.
    """
    width = max(queries.shape[1], matrix.shape[1])
    queries, matrix = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (queries, matrix))
    if float(np.abs(queries).max(initial=0)) * float(np.abs(matrix).max(initial=0)) * width < 2**53:
        queries, matrix = queries.astype(float), matrix.astype(float)
    edges = np.arange(0, len(ids), BLOCK_ROWS)
    highest, lowest = np.maximum.reduceat(matrix, edges), np.minimum.reduceat(matrix, edges)
    bounds = np.maximum(queries, 0) @ highest.T + np.minimum(queries, 0) @ lowest.T
    order = np.argsort(-bounds, axis=1)
    none = np.iinfo(np.int64).min
    best, owner = np.full((len(queries), k), none), np.full((len(queries), k), np.iinfo(np.int64).max)
    asking = np.arange(len(queries))
    for visit in range(len(edges)):
        block = order[asking, visit]
        useful = bounds[asking, block] >= best[asking, -1]
        asking, block = asking[useful], block[useful]
        if not len(asking):
            break
        for b in np.unique(block):
            some, rows = asking[block == b], slice(edges[b], edges[b] + BLOCK_ROWS)
            scores = (queries[some] @ matrix[rows].T).astype(np.int64)
            scores[query_ids[some][:, None] == ids[rows]] = none
            scores = np.concatenate((best[some], scores), axis=1)
            names = np.concatenate((owner[some], np.broadcast_to(ids[rows], (len(some), len(ids[rows])))), axis=1)
            first = np.lexsort((names, -np.maximum(scores, none + 1)), axis=1)[:, :k]
            best[some], owner[some] = np.take_along_axis(scores, first, 1), np.take_along_axis(names, first, 1)
    query, place = np.nonzero(best > none)
    return query, owner[query, place], best[query, place]


def nearest(vectors: DataFrame, query_every: int = 50, k: int = 5, scale: int = 256) -> DataFrame:
    """query_id, rank, vec_id and score of the k best partners of every vector whose id is divisible by `query_every`.

    Scores are inner products of floor(scale * x). Equal scores are ranked by vec_id. Vectors with a null id, or that are
    null, empty or not finite, take no part. A shorter vector counts as filled up with zeros. A repeated id counts once, as
    a query and as a partner; if its vectors differ, the smallest counts, compared component by component.

    Bundles of queries meet bundles of vectors, a few megabytes each, and every meeting leaves at most k rows per query.
    """
    numbers = saved(whole_numbers(vectors, scale), "whole-vectors")
    ranges = bundled(numbers, RANGE_ROWS)
    queries = bundled(numbers.filter(F.col("vec_id") % query_every == 0), QUERY_ROWS)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query_ids, asked, asked_width, ids, matrix, width in zip(*(c.to_pylist() for c in batch.columns)):
                query_ids, ids = np.frombuffer(query_ids, np.int64), np.frombuffer(ids, np.int64)
                query, found, score = top_of_range(
                    query_ids, np.frombuffer(asked, np.int64).reshape(-1, asked_width),
                    ids, np.frombuffer(matrix, np.int64).reshape(-1, width), k)
                yield pa.RecordBatch.from_pydict({"query_id": query_ids[query], "vec_id": found, "score": score})

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    queries = queries.toDF("query_ids", "asked", "asked_width")
    return (saved(queries, "query-bundles").crossJoin(saved(ranges, "vector-bundles"))
            .mapInArrow(search, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest vectors to one vector in fifty."""
    return nearest(read_table(spark, base_dir, "embeddings"))
