"""Fingerprints of texts that stay alike under edits, and the search for texts within a few edits of each other."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType
from xxhash import xxh64_intdigest

from .simhash import connected, joined
from .tables import saved

#: The walk's random moves repeat after so many steps.
PERIOD = 1024
#: Steps 0 to SAMPLES - 1 are all kept, and as many of every later range of steps that is twice as long as the one before.
SAMPLES = 32


class Walk:
    """Random walks that all texts share.

    At each step the walk writes the character it stands on, and moves to the next one if the step's random bit for that
    character says so. Two texts that differ by an edit fall out of step there and soon meet again, so few of the
    written characters differ: edit distance becomes Hamming distance. Characters fall into four classes with a bit each.

    `moves` does four characters at once: for each quadruple of classes and each step modulo PERIOD, it holds the step at
    which the walk has left the last of them.
    """

    def __init__(self, seed: int = 5):
        random = np.random.default_rng(seed)
        goes = random.integers(0, 2, (4, PERIOD), dtype=np.int64).astype(bool)
        self.single = np.zeros((4, PERIOD), np.int64)
        for c in range(4):
            free = np.flatnonzero(np.tile(goes[c], 2))
            self.single[c] = free[np.searchsorted(free, np.arange(PERIOD))] - np.arange(PERIOD) + 1
        steps = np.tile(np.arange(PERIOD), (256, 1))
        gone = np.zeros_like(steps)
        for shift in (6, 4, 2, 0):
            more = self.single[(np.arange(256) >> shift & 3)[:, None], steps]
            gone, steps = gone + more, (steps + more) % PERIOD
        self.gone = gone
        self.moves = ((steps << 8).ravel(order="F")).tolist()
        self.symbols = random.integers(0, 16, (1 << 12, 256), dtype=np.uint8)
        ranges = [SAMPLES << level for level in range(30)]
        self.sampled = np.concatenate([np.arange(SAMPLES)] + [
            first + np.sort(random.choice(first, SAMPLES, replace=False)) for first in ranges])

    def fingerprint(self, text: str) -> str:
        """One hexadecimal digit for each sampled step that the walk over the text takes."""
        if not text:
            return ""
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        mixed = codes * np.uint32(2654435761)
        classes = np.pad((mixed >> np.uint32(30)).astype(np.int64), (0, -len(codes) % 4))
        quads = classes[0::4] << 6 | classes[1::4] << 4 | classes[2::4] << 2 | classes[3::4]
        at, moves = 0, self.moves
        reached = np.array([at := moves[at + q] for q in quads.tolist()], np.int64) >> 8
        phase = np.concatenate(([0], reached[:-1]))
        ends = np.cumsum(self.gone[quads, phase])
        starts = ends - self.gone[quads, phase]
        wanted = self.sampled[:np.searchsorted(self.sampled, ends[-1])]
        quad = np.searchsorted(ends, wanted, side="right")
        step, place = starts[quad], 4 * quad
        for _ in range(3):
            after = step + self.single[classes[place], step % PERIOD]
            on = after <= wanted
            step, place = np.where(on, after, step), place + on
        inside = place < len(codes)
        wanted, place = wanted[inside], place[inside]
        digits = self.symbols[np.arange(len(wanted)) % (1 << 12), mixed[place] >> np.uint32(24)]
        return digits.tobytes().translate(HEX).decode("ascii")


#: Four bands of six samples from each run of SAMPLES samples.
BANDS = np.array([np.random.default_rng(i).choice(SAMPLES, 6, replace=False) + i // 4 * SAMPLES for i in range(4 * 31)])
#: Short fingerprints have few of these, so they get twelve more for each of the lengths here that is near their own.
SHORT = [5, 6, 7, 8, 10, 12, 15, 18, 22, 27, 33, 41, 51, 63]
#: Texts that share a band meet in one task up to this number; more are dealt to several tasks.
PART = 4096
HEX = bytes(b"0123456789abcdef"[i % 16] for i in range(256))
WALK: list[Walk] = []


def shared_walk() -> Walk:
    if not WALK:
        WALK.append(Walk())
    return WALK[0]


@F.pandas_udf(StringType())
def edit_fingerprint(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """The fingerprint of a text. Equal texts have equal ones; an empty or null text has an empty one."""
    walk = shared_walk()
    for batch in texts:
        yield batch.map(lambda t: walk.fingerprint(t or ""), na_action=None).astype(object)


@cache
def bands_of(n: int) -> list[tuple[int, np.ndarray]]:
    """Number and places of each band of a fingerprint of n digits.

    Fingerprints that are alike differ in length by a quarter at most, so two short ones have the bands of a length in common.
    """
    bands = [(i, band) for i, band in enumerate(BANDS) if band.max() < n]
    for length in SHORT:
        if length <= n <= length * 1.6:
            width = min(6, (length + 1) // 2)
            random = np.random.default_rng(length)
            bands += [(1000 * length + i, np.sort(random.choice(length, width, replace=False))) for i in range(12)]
    return bands or [(-1, np.arange(n))]


def alike(left: str, right: str) -> float:
    """The share of the walks' steps, estimated from the samples, on which two texts write the same character.

    All samples count, whether or not the texts share a band. Each sample stands for the steps of its range, and steps that
    only the longer text has count as different. One digit in 16 agrees by chance, which is taken off.
    """
    if left == right:
        return 1.0
    a, b = (np.frombuffer(x.encode("ascii"), np.uint8) for x in (left, right))
    n, most = min(len(a), len(b)), max(len(a), len(b))
    equal = a[:n] == b[:n]
    weights = 2.0 ** np.maximum(np.arange(most) // SAMPLES - 1, 0)
    same = float(weights[:n][equal].sum() / weights.sum())
    return min(1.0, max(0.0, (same - 1 / 16) / (1 - 1 / 16)))


@F.pandas_udf(DoubleType())
def likeness(left: pd.Series, right: pd.Series) -> pd.Series:
    """How alike the texts of two fingerprints are, from 0 to 1."""
    return pd.Series([alike(a or "", b or "") for a, b in zip(left, right)], dtype=float)


@F.pandas_udf(ArrayType(LongType()))
def band_keys(prints: pd.Series) -> pd.Series:
    """A number for each band of a fingerprint, with its digits there; one for the whole of a fingerprint too short for a band."""
    def keys(text: str) -> list[int]:
        digits = np.frombuffer(text.encode("ascii"), np.uint8)
        return list({xxh64_intdigest(digits[band].tobytes(), i + 1) - 2**63 for i, band in bands_of(len(digits))})

    return prints.map(keys)


def alike_groups(prints: list[str], least: float) -> np.ndarray:
    """For each fingerprint, the smallest index of the group that links of likeness `least` or more (see `alike`) connect it with."""
    lengths = np.array([len(p) for p in prints])
    digits = np.zeros((len(prints), lengths.max()), np.uint8)
    for row, text in zip(digits, prints):
        row[:len(text)] = np.frombuffer(text.encode("ascii"), np.uint8)
    weights = 2.0 ** np.maximum(np.arange(digits.shape[1]) // SAMPLES - 1, 0)
    whole = np.concatenate(([0], np.cumsum(weights)))
    roots = np.arange(len(prints))
    for i in range(1, len(prints)):
        n = lengths[i]
        same = (digits[:i, :n] == digits[i, :n]) @ weights[:n]
        near = np.flatnonzero(same / np.maximum(whole[np.maximum(lengths[:i], n)], 1) >= (least * 15 + 1) / 16)
        if len(near):
            joined(roots, np.full(len(near), i), near)
    return roots


def meeting_places(texts: DataFrame, part: int = PART) -> DataFrame:
    """node and print of each text at every `place` where it is compared: texts that share a band meet at one place at least.

    A band of more than `part` texts has a place for every two of its parts, so a very common one spreads over many tasks.
    """
    cells = texts.select("node", "print", F.explode(band_keys("print")).alias("cell"))
    common = cells.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / part).alias("parts")).where("parts > 1")
    parts = F.coalesce("parts", F.lit(1))
    dealt = cells.join(common, "cell", "left").select(
        "node", "print", "cell", F.pmod("node", parts).alias("mine"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
    return dealt.select("node", "print", F.xxhash64("cell", F.least("mine", "other"), F.greatest("mine", "other")).alias("place"))


def similar_texts(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """doc_id and class_id: the smallest doc_id that links of likeness `least` or more lead to, the row's own included.

    Equal fingerprints are searched for as one. Those that share a band meet in one task, which compares them and
    returns no more links than connect them. Null and empty texts form one class. Other columns are ignored.
    """
    prints = saved(docs.select("doc_id", edit_fingerprint("text").alias("print")), "edit-prints")
    texts = saved(prints.groupBy("print").agg(F.min("doc_id").alias("first_doc")).withColumn("node", F.xxhash64("print")), "edit-texts")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        received = [b for b in batches if b.num_rows]
        if not received:
            return
        rows = pa.Table.from_batches(received).sort_by("place")
        place, node, text = rows["place"].to_numpy(), rows["node"].to_numpy(), rows["print"]
        starts = np.concatenate(([0], np.flatnonzero(place[1:] != place[:-1]) + 1, [len(place)]))
        for start, end in zip(starts[:-1], starts[1:]):
            if end - start > 1:
                roots = alike_groups(text.slice(start, end - start).to_pylist(), least)
                linked = np.flatnonzero(roots != np.arange(len(roots)))
                if len(linked):
                    yield pa.RecordBatch.from_arrays([pa.array(node[start + linked]), pa.array(node[start + roots[linked]])], ["node", "to"])

    links = meeting_places(texts).repartition("place").mapInArrow(search, "node long, to long")
    placed = (texts.join(connected(links), "node", "left")
              .withColumn("root", F.coalesce("root", "node")))
    classes = placed.groupBy("root").agg(F.min("first_doc").alias("class_id"))
    return prints.join(placed.select("print", "root").join(classes, "root").drop("root"), "print").select("doc_id", "class_id")
