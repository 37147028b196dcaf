"""Near-duplicate documents by SimHash fingerprints within a few bits of each other."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from .tables import read_table, saved

LEAF = 512
SMALL_CELL = 16


def fingerprint(text: bytes | None, shingle_words: int = 4, seed: int = 42) -> int:
    """The 64-bit SimHash of a text's word shingles: a bit is set if over half of the shingles' hashes have it set."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = zip(*[words[i:] for i in range(shingle_words)]) if len(words) >= shingle_words else [words]
    hashes = np.array([xxh64_intdigest(b" ".join(s), seed) for s in shingles], "<u8")
    set_in = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8), bitorder="little")
        set_in += bits.reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * set_in > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """doc_id, row keys and fingerprint, as a signed long, of every row."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t, shingle_words) for t in batch.column(3).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(values.view(np.int64))],
                                             ["doc_id", "row_key", "text_key", "fingerprint"])

    return (docs.select(F.col("doc_id").cast("long"), *row_keys(), F.col("text").cast("binary"))
            .mapInArrow(hashed, "doc_id long, row_key long, text_key long, fingerprint long"))


def shared_blocks(value: Column, distance: int) -> Column:
    """Keys of which two values within `distance` bits share at least one.

    The 64 bits are cut into distance + 2 blocks. At most `distance` of them differ, so two blocks at least are equal:
    there is a key for every pair of blocks. With 4 bits these are 15 keys of about 21 bits.
    """
    edges = np.linspace(0, 64, distance + 3).astype(int)
    blocks = [F.shiftrightunsigned(value, int(a)).bitwiseAND(F.lit((1 << int(b - a)) - 1)) for a, b in zip(edges, edges[1:])]
    pairs = list(combinations(range(len(blocks)), 2))
    return F.array(*[F.xxhash64(F.lit(k), blocks[i], blocks[j]) for k, (i, j) in enumerate(pairs)])


def joined(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merges the groups of left[i] and right[i] in `roots`, which leads each element to the smallest of its group."""
    while True:
        a, b = roots[left], roots[right]
        apart = a != b
        if not apart.any():
            return
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def link_within(values: np.ndarray, distance: int) -> np.ndarray:
    """For each value, the smallest index of the group that links of at most `distance` bits connect it with.

    A vantage-point tree answers all range queries at once. Each node measures everything from a vantage point and
    splits the points at the median distance. By the triangle inequality, a query within `distance` of the border may
    have partners on both sides and goes down both; any other query goes down one.
    """
    roots = np.arange(len(values))
    nodes = [(roots.copy(), roots.copy())]
    while nodes:
        points, queries = nodes.pop()
        if not len(points) or not len(queries):
            continue
        away = np.bitwise_count(values[points] ^ values[points[0]]).astype(np.int64)
        border = np.partition(away, len(away) // 2)[len(away) // 2]
        if border == away.max():
            border -= 1
        inner = away <= border
        if len(points) <= LEAF or not inner.any():
            for at in range(0, len(queries), LEAF):
                some = queries[at:at + LEAF]
                for to in range(0, len(points), LEAF):
                    part = points[to:to + LEAF]
                    i, j = np.nonzero(np.bitwise_count(values[some][:, None] ^ values[part]) <= distance)
                    joined(roots, some[i], part[j])
            continue
        asked = np.bitwise_count(values[queries] ^ values[points[0]]).astype(np.int64)
        nodes.append((points[inner], queries[asked <= border + distance]))
        nodes.append((points[~inner], queries[asked > border - distance]))
    return roots


def near_links(cells: DataFrame, distance: int) -> DataFrame:
    """Links (fingerprint, to) that connect all fingerprints of one `cell` within `distance` bits, directly or through
    others. `cells` holds each cell in one partition."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        received = [b for b in batches if b.num_rows]
        if not received:
            return
        rows = pa.Table.from_batches(received)
        cell, value = rows["cell"].to_numpy(), rows["fingerprint"].to_numpy().view(np.uint64)
        order = np.lexsort((value, cell))
        cell, value = cell[order], value[order]
        starts = np.concatenate(([0], np.flatnonzero(cell[1:] != cell[:-1]) + 1, [len(cell)]))
        sizes = np.diff(starts)
        roots = np.arange(len(cell))
        small = np.repeat(sizes <= SMALL_CELL, sizes)
        for step in range(1, SMALL_CELL):
            near = ((cell[step:] == cell[:-step]) & small[step:]
                    & (np.bitwise_count(value[step:] ^ value[:-step]) <= distance))
            later = np.flatnonzero(near) + step
            joined(roots, later, later - step)
        for start, size in zip(starts[:-1][sizes > SMALL_CELL], sizes[sizes > SMALL_CELL]):
            roots[start:start + size] = link_within(value[start:start + size], distance) + start
        linked = np.flatnonzero(roots != np.arange(len(roots)))
        links = np.unique(np.stack((value[linked], value[roots[linked]])), axis=1).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(links[0]), pa.array(links[1])], ["fingerprint", "to"])

    return cells.mapInArrow(search, "fingerprint long, to long").distinct()


def connected(links: DataFrame) -> DataFrame:
    """(node, root) for every node of undirected links (node, to): the smallest node reachable.

    Each round hangs a node's larger neighbours, then its smaller ones, onto its smallest neighbour. The links become
    stars after a few rounds, without any node's neighbours being gathered in one place.
    """
    links = saved(links.filter("node != to").select(F.greatest("node", "to").alias("node"), F.least("node", "to").alias("to"))
                  .distinct(), "links")

    def state(rows: DataFrame) -> tuple:
        return tuple(rows.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "to").cast("decimal(20,0)"))).first())

    before = state(links)
    while before[0]:
        both = links.union(links.select("to", "node"))
        least = both.groupBy("node").agg(F.min(F.least("node", "to")).alias("_least"))
        large = (both.filter("to > node").join(least, "node").select(F.col("to").alias("node"), F.col("_least").alias("to"))
                 .filter("node != to").distinct())
        large = saved(large, "links")
        least = large.groupBy("node").agg(F.min("to").alias("_least"))
        small = large.join(least, "node")
        links = saved(small.select(F.col("to").alias("node"), F.col("_least").alias("to"))
                      .union(least.select("node", "_least")).filter("node != to").distinct(), "links")
        after = state(links)
        if after == before:
            break
        before = after
    return links.select("node", F.col("to").alias("root"))


def row_keys() -> list[Column]:
    """Two numbers, never null, that tell rows with another doc_id or text apart."""
    return [F.xxhash64("doc_id", "text").alias("row_key"), F.coalesce(F.crc32("text"), F.lit(-1)).alias("text_key")]


def near_groups(docs: DataFrame, shingle_words: int, distance: int) -> DataFrame:
    """Every row's doc_id, row keys and fingerprint, with its group: `root`, and `component_id`."""
    prints = saved(fingerprints(docs, shingle_words), "fingerprints")
    values = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")), "distinct-fingerprints")
    cells = (values.select("fingerprint", F.explode(shared_blocks(F.col("fingerprint"), distance)).alias("cell"))
             .repartition("cell"))
    links = near_links(cells, distance).withColumnRenamed("fingerprint", "node")
    placed = (values.join(connected(links).withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .withColumn("root", F.coalesce("root", "fingerprint")))
    components = placed.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    return prints.join(placed.select("fingerprint", "root").join(components, "root"), "fingerprint")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """doc_id, fingerprint (signed long) and component_id: the smallest doc_id that links of at most `distance` differing
    bits lead to, the row's own included.

    Equal fingerprints are searched for as one. Texts without words have fingerprint 0 and are linked like any other.
    Repeated rows stay; null ids take part, and only a component of null ids has a null component_id. Other columns are
    ignored.
    """
    return near_groups(docs, shingle_words, distance).select("doc_id", "fingerprint", "component_id")


def keep_first_copies(docs: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """One row, with all its columns, of every group of near-duplicates: the one with the smallest doc_id, then with the
    smallest hash of its text. Null ids come last, of fully repeated rows one stays, and columns may have any names."""
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key", "text_key")).alias("_first")
    kept = (near_groups(docs, shingle_words, distance).groupBy("root").agg(first)
            .select("_first.row_key", "_first.text_key"))
    same = Window.partitionBy("row_key", "text_key").orderBy("row_key")
    return (docs.select(*row_keys(), F.struct("*").alias("document"))
            .join(kept, ["row_key", "text_key"], "left_semi")
            .withColumn("repeat", F.row_number().over(same)).filter("repeat = 1")
            .select("document.*"))


def simhash_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The SimHash of every document and the group of near-duplicates it belongs to."""
    return (near_duplicates(read_table(spark, base_dir, "documents"))
            .withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")))
