"""Passages that repeat themselves inside a text: every maximal run of words with a period."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Periods below this are found by comparing the text with itself at each distance.
SMALL_PERIODS = 8
BLOCK_WORDS = 1 << 20
MIX = np.uint64(0x9E3779B97F4A7C15)


def scrambled(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def over_windows(choose: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The least (or greatest) of every `width` neighbours, a power of two, by joining windows of half the width."""
    step = 1
    while step < width:
        values = choose(values[:-step], values[step:])
        step *= 2
    return values


class Runs:
    """All maximal runs in a sequence of word numbers: stretches whose smallest period fits into them twice.

    Periods below SMALL_PERIODS are found directly. Longer ones are looked for at dyadic scales. At scale m, each window of
    m positions selects those whose context, the m words from there on, has the least hash. What a window selects depends
    on its words alone, so a run with a period from 2m up to 4m selects the same positions one period later, and two
    selected positions with equal contexts propose their distance as a period. Contexts that have a period of m / 3 or
    less themselves are left out, or they would fill whole stretches. A run that consists of them only is a highly
    periodic region that breaks off and starts again; those regions are known from smaller scales, and the distances at
    which they fit onto each other propose the periods left out. Every proposal is checked and extended word by word.
    """

    def __init__(self, words: np.ndarray, lengths: np.ndarray):
        """`words` holds several texts, the longest first, each followed by a number that occurs nowhere else."""
        self.words = words
        self.ends = np.cumsum(lengths + 1)
        self.lengths = lengths
        self.period: dict[tuple[int, int], int] = {}
        self.search()

    def keep(self, start: int, end: int, period: int) -> None:
        """A stretch that also has a multiple of its smallest period is one run."""
        if end - start >= 2 * period:
            self.period[start, end] = min(period, self.period.get((start, end), period))

    def search(self) -> None:
        for period in range(1, SMALL_PERIODS):
            same = np.concatenate(([False], self.words[:-period] == self.words[period:], [False]))
            edges = np.flatnonzero(same[1:] != same[:-1])
            starts, ends = edges[::2], edges[1::2]
            for start, end in zip(*(e[ends - starts >= period].tolist() for e in (starts, ends))):
                self.keep(start, end + period, period)
        self.propose_from_regions(1, SMALL_PERIODS)
        context, scale = scrambled((self.words.astype(np.uint64) + np.uint64(1)) * MIX), 1
        while True:
            longer = self.ends[self.lengths >= 4 * scale]  # a run at this scale has 4 * scale words at least
            if not len(longer):
                return
            context = context[:longer[-1]]
            if 2 * scale >= SMALL_PERIODS:
                self.propose_from_contexts(context, scale)
                self.propose_from_regions(2 * scale, 4 * scale)
            context = scrambled(context[:-scale] * MIX + context[scale:])
            scale *= 2

    def propose_from_contexts(self, context: np.ndarray, scale: int) -> None:
        if len(context) < 2 * scale:
            return
        order = context | np.uint64(1)
        for (start, end), period in self.period.items():
            if 3 * period <= scale <= end - start:
                order[start:end - scale + 1] = np.iinfo(np.uint64).max
        least = over_windows(np.minimum, order, scale)
        padded = np.concatenate((np.zeros(scale - 1, np.uint64), least, np.zeros(scale - 1, np.uint64)))
        selected = np.flatnonzero((over_windows(np.maximum, padded, scale) == order) & (order != np.iinfo(np.uint64).max))
        selected = selected[np.argsort(context[selected], kind="stable")]
        equal, near = context[selected], len(selected)
        found = []
        for step in range(1, 13):  # a context without a small period recurs at most 12 times within 4 * scale words
            away = selected[step:] - selected[:-step]
            pairs = np.flatnonzero((equal[step:] == equal[:-step]) & (away < 4 * scale))
            if not len(pairs):
                break
            pairs = pairs[away[pairs] >= 2 * scale]
            found.append(np.stack((away[pairs], selected[pairs])))
        if found:
            last, covered = 0, 0
            pairs = np.concatenate(found, axis=1)
            for period, at in pairs[:, np.lexsort(pairs[::-1])].T.tolist():
                if period != last or at >= covered:
                    last, covered = period, self.extend(at, period)

    def propose_from_regions(self, low: int, high: int) -> None:
        """Looks at regions of six or more periods from `low` up to `high` that meet the next region with this period."""
        regions = sorted((period, start, end) for (start, end), period in self.period.items()
                         if max(low, 2) <= period < high and end - start >= 6 * period)
        for (period, start, end), (other, start_2, end_2) in zip(regions, regions[1:]):
            if other != period or start_2 > end:
                continue
            at = end - 2 * period
            shifted = np.lib.stride_tricks.sliding_window_view(self.words[start_2:start_2 + 2 * period - 1], period)
            fits = np.flatnonzero((shifted == self.words[at:at + period]).all(axis=1))
            if len(fits):
                first = start_2 + int(fits[0]) - at
                for distance in range(first, min(end - start, end_2 - start_2) + 1, period):
                    if distance >= 6 * period:
                        self.extend(at, distance)

    def extend(self, at: int, period: int) -> int:
        """Keeps the run with this period around the word `at`, if there is one. Returns where its last period begins."""
        words, step, last = self.words, 16, len(self.words) - period
        right = at
        while right < last:
            differ = words[right:min(right + step, last)] != words[right + period:min(right + step, last) + period]
            if differ.any():
                right += int(differ.argmax())
                break
            right, step = right + len(differ), 4 * step
        left, step = at, 16
        while left > 0:
            from_ = max(0, left - step)
            differ = (words[from_:left] != words[from_ + period:left + period])[::-1]
            if differ.any():
                left -= int(differ.argmax())
                break
            left, step = from_, 4 * step
        self.keep(left, right + period, period)
        return right


def repeated_runs(texts: list[list[bytes]], least: int) -> list[list[tuple[int, int, int]]]:
    """(start, length, period) of every run of at least `least` words in each text, by start and period."""
    order = sorted((i for i, t in enumerate(texts) if len(t) >= least), key=lambda i: -len(texts[i]))
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    if not order:
        return found
    numbers: dict[bytes, int] = {}
    parts = []
    for n, i in enumerate(order):
        parts.append(np.array([numbers.setdefault(w, len(numbers)) for w in texts[i]] + [-1 - n], np.int64))
    runs = Runs(np.concatenate(parts), np.array([len(texts[i]) for i in order]))
    places = np.array(list(runs.period), np.int64).reshape(-1, 2)
    owner = np.searchsorted(runs.ends, places[:, 0], side="right")
    begin = runs.ends - runs.lengths - 1
    for (start, end), n, period in zip(places.tolist(), owner.tolist(), runs.period.values()):
        if end - start >= least:
            found[order[n]].append((start - int(begin[n]), end - start, period))
    for runs_of_text in found:
        runs_of_text.sort(key=lambda r: (r[0], r[2]))
    return found


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The text with the first period of each run only."""
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return b" ".join([w for w, inside in zip(words, np.cumsum(change[:-1]).tolist()) if not inside])


def in_blocks(texts: list[bytes | None]) -> Iterator[list[list[bytes]]]:
    """The words of the texts, in groups that hold about BLOCK_WORDS words or one longer text."""
    group, held = [], 0
    for text in texts:
        words = (text or b"").split()
        if group and held + len(words) > BLOCK_WORDS:
            yield group
            group, held = [], 0
        group.append(words)
        held += len(words)
    if group:
        yield group


def repeated_passages(docs: DataFrame, least: int = 12) -> DataFrame:
    """doc_id, `runs` and `collapsed` of every row.

    `runs` lists start (word number), length and period, in words, of every stretch of at least `least` words that repeats
    its first `period` words at least once in full and can't be extended, ordered by start. `collapsed` is the text without the
    repetitions: its words joined by one space, each run cut to its first period. Words are separated by ASCII white space. A
    null or empty text has no words and no runs. Repeated rows and null ids stay; other columns are ignored.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in in_blocks(batch.column(1).to_pylist()):
                found = repeated_runs(texts, least)
                flat = np.array([r for runs in found for r in runs], np.int64).reshape(-1, 3)
                offsets = np.concatenate(([0], np.cumsum([len(runs) for runs in found])))
                items = pa.StructArray.from_arrays([pa.array(c) for c in flat.T], fields=list(run))
                left = pa.array([collapsed(t, r) for t, r in zip(texts, found)], pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items), left],
                    ["doc_id", "runs", "collapsed"])
                at += len(texts)

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
            .mapInArrow(search, "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string"))


def greatest_run() -> Column:
    """The longest run; of equally long ones the first, then the one with the smallest period."""
    keyed = F.transform("runs", lambda r: F.struct(-r["length"], r["start"], r["period"]))
    return F.array_min(keyed)


def repeat_digests(passages: DataFrame) -> DataFrame:
    """One row per document of `repeated_passages`: how many runs, the greatest of them, and digests of all of them and of
    the collapsed text."""
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, F.lit("\n")).otherwise(F.lit("")))
    top = passages.withColumn("top", greatest_run()).withColumn("length", -F.col("top.col1"))
    return top.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("top.start").alias("start"), "length", F.col("top.period").alias("period"),
        F.floor(F.lit(1000) * F.col("length") / F.col("top.period")).cast("long").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
