"""Lines that many documents share, left in one of them only."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_table, saved

KEY_BYTES = 16
CHUNK_BYTES = 1 << 16
#: The largest filter has 2^29 bits, which is 64 MB.
MOST_BITS = 29
SALTS = 32
NO_ID = -2**63


def line_keys(text: bytes, least: int) -> list[bytes | None]:
    """A digest of each line without white space around it and in lower case; None for a line of under `least` characters.

    The digests are cryptographic, so equal ones mean equal lines.
    """
    keys = []
    for line in text.lower().split(b"\n"):
        line = line.strip()
        enough = len(line) >= least and (line.isascii() or len(line) >= 4 * least or len(line.decode(errors="replace")) >= least)
        keys.append(blake2b(line, digest_size=KEY_BYTES).digest() if enough else None)
    return keys


class SeenFilters:
    """Two Bloom filters: for keys seen at least once, and for keys that may have been seen twice.

    Filters of different rows merge without losing a repeat: a key that is in both has all its bits set in both `once`.
    """

    def __init__(self, bits: int):
        self.mask = np.uint64((1 << bits) - 1)
        self.once, self.twice = (np.zeros(1 << (bits - 3), np.uint8) for _ in range(2))

    def places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Two bits for each key: the byte's position, and the bit in it. A key's first half is already random."""
        at = np.stack((keys & self.mask, (keys >> np.uint64(32)) & self.mask))
        return (at >> np.uint64(3)).astype(np.int64), np.left_shift(1, at & np.uint64(7), dtype=np.uint64).astype(np.uint8)

    def add(self, keys: np.ndarray) -> None:
        keys, times = np.unique(keys, return_counts=True)
        at, bit = self.places(keys)
        again = (times > 1) | ((self.once[at] & bit) > 0).all(axis=0)
        np.bitwise_or.at(self.twice, at[:, again], bit[:, again])
        np.bitwise_or.at(self.once, at, bit)

    def suspects(self, keys: np.ndarray) -> np.ndarray:
        at, bit = self.places(keys)
        return ((self.twice[at] & bit) > 0).all(axis=0)


def keys_of(digests: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The digests of a batch of documents as rows of bytes, and the document each belongs to."""
    parts = digests.to_pylist()
    owner = np.repeat(np.arange(len(parts)), [len(p) // KEY_BYTES for p in parts])
    return np.frombuffer(b"".join(parts), np.uint8).reshape(-1, KEY_BYTES), owner


def halves(digests: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(digests[:, :8]).view(np.uint64).ravel()


def keyed_documents(docs: DataFrame, least: int) -> DataFrame:
    """doc_id and the different line keys of every row, one after the other."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [b"".join(set(line_keys(t, least)) - {None}) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(keys, pa.binary())], ["doc_id", "keys"])

    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"),
                       F.coalesce("text", F.lit("")).cast("binary")).mapInArrow(read, "doc_id long, keys binary")


def seen_filters(keyed: DataFrame, bits: int) -> SeenFilters:
    """The filters over all keys. Each task fills its own pair, and pieces of them are merged by position.

    Only the filter of repeats comes to the driver: at most 64 MB, whatever the corpus.
    """
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = SeenFilters(bits)
        for batch in batches:
            filters.add(halves(keys_of(batch.column(1))[0]))
        for at in range(0, len(filters.once), CHUNK_BYTES):
            once = filters.once[at:at + CHUNK_BYTES]
            if once.any():
                yield pa.RecordBatch.from_pydict({"at": [at], "once": [once.tobytes()],
                                                  "twice": [filters.twice[at:at + CHUNK_BYTES].tobytes()]})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for at, *both in zip(*(c.to_pylist() for c in batch.columns)):
                once, twice = (np.frombuffer(b, np.uint8) for b in both)
                if at in pieces:
                    before, repeats = pieces[at]
                    once, twice = once | before, twice | repeats | (once & before)
                pieces[at] = once, twice
        for at, (_, twice) in pieces.items():
            yield pa.RecordBatch.from_pydict({"at": [at], "twice": [twice.tobytes()]})

    tasks = keyed.sparkSession.sparkContext.defaultParallelism
    merged = (keyed.coalesce(tasks).mapInArrow(fill, "at long, once binary, twice binary")
              .repartition("at").mapInArrow(merge, "at long, twice binary"))
    filters = SeenFilters(bits)
    for row in merged.toLocalIterator():
        piece = np.frombuffer(row["twice"], np.uint8)
        filters.twice[row["at"]:row["at"] + len(piece)] = piece
    return filters


def suspected_lines(keyed: DataFrame) -> DataFrame:
    """(doc_id, key) of the lines that may occur in several documents: all that do, and a few others.

    The filters have 8 bits or more for each key up to 2^26 keys. Beyond that more lines are suspected, and none is missed.
    """
    n_keys = keyed.agg(F.sum(F.octet_length("keys"))).first()[0] or 0
    bits = min(MOST_BITS, max(16, int(n_keys // KEY_BYTES * 8).bit_length()))
    filters = seen_filters(keyed, bits)
    filters.once = None

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, owner = keys_of(batch.column(1))
            found = filters.suspects(halves(digests))
            keys = pa.FixedSizeBinaryArray.from_buffers(pa.binary(KEY_BYTES), int(found.sum()), [None, pa.py_buffer(digests[found].tobytes())])
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner[found])), keys.cast(pa.binary())], ["doc_id", "key"])

    return keyed.mapInArrow(look_up, "doc_id long, key binary")


def shared_lines(docs: DataFrame, documents: int = 5, least: int = 40) -> DataFrame:
    """doc_id and `dropped`, the keys of the lines it loses: those of at least `least` characters that at least `documents`
    documents hold, one with a larger id among them.

    Only suspected repeats are shuffled. A key that very many documents hold is counted by partial sums, and dealt over
    SALTS tasks when its documents are looked up again.
    """
    keyed = saved(keyed_documents(docs, least), "line-keys")
    suspects = saved(suspected_lines(keyed).distinct(), "suspected-lines")
    shared = (suspects.groupBy("key").agg(F.count(F.lit(1)).alias("held"), F.max("doc_id").alias("keeper"))
              .filter(F.col("held") >= documents).select("key", "keeper"))
    salted = saved(shared, "shared-lines").withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return (suspects.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int"))
            .join(salted, ["key", "salt"]).filter("doc_id < keeper")
            .groupBy("doc_id").agg(F.collect_list("key").alias("dropped")))


def without_lines(least: int):
    """A function of texts and line keys that takes the lines with these keys out: the text left, and how many lines went."""
    @F.arrow_udf("text string, n_dropped long")
    def cut(texts: pa.Array, dropped: pa.Array) -> pa.Array:
        kept, counts = [], []
        for text, keys in zip(texts.to_pylist(), dropped.to_pylist()):
            if text is None:
                kept.append(None)
                counts.append(0)
                continue
            keys, lines = set(keys), text.split(b"\n")
            left = [line for line, key in zip(lines, line_keys(text, least)) if key not in keys]
            kept.append(b"\n".join(left))
            counts.append(len(lines) - len(left))
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64())], ["text", "n_dropped"])

    return cut


def drop_shared_lines(docs: DataFrame, documents: int = 5, least: int = 40) -> DataFrame:
    """doc_id, text, n_lines (before) and n_dropped of every row, without the lines that it shares with many documents.

    Lines are compared without ASCII white space around them and with A-Z in lower case. One of at least `least` characters
    that at least `documents` documents hold stays only in the document with the largest id, there as often as it occurs.
    A null or empty text is one empty line. Rows with one doc_id count as one document, and so do all without an id, which
    comes before all others. Other columns are ignored.
    """
    # Dealing texts and losses by id costs one shuffle of the texts, at every size alike.
    losses = saved(shared_lines(docs, documents, least), "lost-lines").withColumnRenamed("doc_id", "loser").hint("merge")
    text = F.coalesce("text", F.lit(""))
    rows = (docs.select("doc_id", text.alias("text"))
            .join(losses, F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)) == F.col("loser"), "left"))
    # Only texts that lose lines go through Python.
    losing = F.when(F.col("dropped").isNotNull(), F.col("text")).cast("binary")
    return (rows.withColumn("cut", without_lines(least)(losing, "dropped"))
            .select("doc_id", F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.col("cut.text")).alias("text"),
                    (F.regexp_count("text", F.lit("\n")) + 1).cast("long").alias("n_lines"), "cut.n_dropped"))


def line_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many lines each document shares with many others, and a digest of its text without them."""
    kept = drop_shared_lines(read_table(spark, base_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
