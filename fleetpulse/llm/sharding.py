"""Dealing documents to shards of near-equal size while equal texts stay together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import numbered, read_table, saved


class Capacities:
    """Bins by remaining capacity in a balanced binary tree: the leaves are all capacities, and a node holds the number
    of bins below it. Finding the tightest bin that fits takes one walk down and up the tree."""

    def __init__(self, largest: int):
        self.depth = max(1, largest.bit_length())
        self.count: dict[int, int] = {}
        self.bins: dict[int, list[int]] = {}

    def _change(self, capacity: int, by: int) -> None:
        node = (1 << self.depth) | capacity
        while node:
            self.count[node] = self.count.get(node, 0) + by
            node >>= 1

    def put(self, capacity: int, number: int) -> None:
        self.bins.setdefault(capacity, []).append(number)
        self._change(capacity, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Removes and returns (capacity, number) of the bin with the least capacity of `size` or more."""
        node = (1 << self.depth) | size
        if not self.count.get(node):
            while node > 1 and (node & 1 or not self.count.get(node | 1)):
                node >>= 1
            if node <= 1:
                return None
            node |= 1
            while node < 1 << self.depth:
                node = 2 * node if self.count.get(2 * node) else 2 * node + 1
        capacity = node - (1 << self.depth)
        self._change(capacity, -1)
        return capacity, self.bins[capacity].pop()


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[int]:
    """The bin of each size, filling as few bins of `capacity` as best fit finds, the largest sizes first."""
    free, chosen, opened = Capacities(capacity), [0] * len(sizes), 0
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        found = free.take(sizes[i])
        if found is None:
            found, opened = (capacity, opened), opened + 1
        chosen[i] = found[1]
        free.put(found[0] - sizes[i], found[1])
    return chosen


def fit_into(sizes: list[int], shards: int) -> list[int]:
    """The shard of each size, with the least capacity found for which `shards` bins are enough."""
    if not sizes:
        return []
    low = max(max(sizes), -(-sum(sizes) // shards))
    high, best = low, best_fit_decreasing(sizes, low)
    while max(best) >= shards:
        low, high = high + 1, high + max(1, high // 64)
        best = best_fit_decreasing(sizes, high)
    while high - low > high // 10_000:
        middle = (low + high) // 2
        tried = best_fit_decreasing(sizes, middle)
        if max(tried) < shards:
            best, high = tried, middle
        else:
            low = middle + 1
    return best


def balanced_shards(docs: DataFrame, shards: int = 16, grains: int = 256) -> DataFrame:
    """Deals all documents to shards 0 to `shards` - 1 whose sizes in bytes are nearly equal; equal texts share a shard.

    Best fit needs every size in one place. A group of equal texts counts on its own from a `grains`-th of a shard on:
    there are at most shards x grains of those. Smaller groups are bundled by hash into as many parcels. So at most
    2 x shards x grains sizes are packed, however large the corpus is. A group larger than a shard's fair part has a
    shard alone, and the rest is balanced around it.

    A null text counts as an empty one of size 1. `slot` numbers the rows of a shard from 0.
    """
    text = F.coalesce("text", F.lit(""))
    rows = saved(docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                             F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("_group")), "shard-sizes")
    total = rows.agg(F.sum("size")).first()[0] or 0
    groups = rows.groupBy("_group").agg(F.sum("size").alias("size"))
    own = F.col("size") * shards * grains >= F.lit(total)
    parcel = F.pmod("_group", F.lit(shards * grains))
    items = (groups.groupBy(own.alias("own"), F.when(own, F.col("_group")).otherwise(parcel).alias("item"))
             .agg(F.sum("size").alias("size")).orderBy("own", "item").collect())
    places = fit_into([r["size"] for r in items], shards)

    spark = docs.sparkSession
    large = spark.createDataFrame([(r["item"], p) for r, p in zip(items, places) if r["own"]], "_group long, _own int")
    small = spark.createDataFrame([(r["item"], p) for r, p in zip(items, places) if not r["own"]], "_parcel long, _shared int")
    dealt = (rows.join(F.broadcast(large), "_group", "left")
             .withColumn("_parcel", parcel)
             .join(F.broadcast(small), "_parcel", "left")
             .withColumn("shard", F.coalesce("_own", "_shared")))
    return (numbered(dealt, "shard", ["doc_id", "text_crc32"], ["doc_id", "text_crc32", "size"], "slot")
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def shard_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shard and the place in it of every document, for 16 shards of near-equal bytes."""
    return balanced_shards(read_table(spark, base_dir, "documents"))
