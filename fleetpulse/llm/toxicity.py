"""Toxicity of whole texts: logistic regression over hashed word n-grams, learned by FTRL-proximal."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_table

SAMPLE_ROWS = 4000
SLICE_BYTES = 1_000_000
STEM_BYTES = 4
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
#: ASCII letters and digits, lower-cased, and all bytes of other characters make words; 0 marks what separates them.
FOLDED = np.array([b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 0 for b in range(256)], np.uint8)


def scrambled(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def hashed_terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(text number, hash) of every word, of its stem, of pairs of neighbours and of pairs with one word between, repeats
    included. A stem is the first STEM_BYTES bytes of a longer word, so that its inflected forms teach each other."""
    lengths = np.array([len(t) for t in texts], np.int64)
    data = FOLDED[np.frombuffer(b"\0".join(texts) + b"\0", np.uint8)]
    inside = np.concatenate(([False], data > 0, [False]))
    begins, ends = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(inside[:-1] & ~inside[1:])
    powers = np.full(len(data), BASE, np.uint64)
    powers[0] = 1
    np.cumprod(powers, out=powers)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(data * powers, dtype=np.uint64)))
    powers[1:] = BASE_INVERSE
    np.cumprod(powers, out=powers)
    words = scrambled((sums[ends] - sums[begins]) * powers[begins])
    cut = begins + STEM_BYTES < ends
    stems = scrambled((sums[begins[cut] + STEM_BYTES] - sums[begins[cut]]) * powers[begins[cut]] + np.uint64(1))
    owner = np.searchsorted(np.cumsum(lengths + 1), begins, side="right")
    near, far = owner[1:] == owner[:-1], owner[2:] == owner[:-2]
    pairs = scrambled(words[:-1] * np.uint64(3) + words[1:])[near]
    skips = scrambled(words[:-2] * np.uint64(5) + words[2:])[far]
    return (np.concatenate((owner, owner[cut], owner[1:][near], owner[2:][far])),
            np.concatenate((words, stems, pairs, skips)))


def sliced(texts: list[bytes | None]) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of whole texts of about SLICE_BYTES, each with the number of its first text."""
    first, run, size = 0, [], 0
    for i, text in enumerate(texts):
        run.append(text or b"")
        size += len(run[-1])
        if size >= SLICE_BYTES:
            yield first, run
            first, run, size = i + 1, [], 0
    if run:
        yield first, run


def distinct_terms(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text number, hash) of the terms of each text, once per text and in order, a slice of the texts at a time."""
    for first, run in sliced(texts):
        owner, term = hashed_terms(run)
        order = np.lexsort((term, owner))
        owner, term = owner[order] + first, term[order]
        new = np.ones(len(owner), bool)
        new[1:] = (owner[1:] != owner[:-1]) | (term[1:] != term[:-1])
        yield owner[new].astype(np.int32), term[new]


@dataclass(frozen=True)
class ToxicityModel:
    """The terms that L1 regularisation left a weight, sorted by hash; a few hundred numbers that travel with each task."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: list[bytes | None]) -> np.ndarray:
        total = np.full(len(texts), self.bias)
        if len(self.terms):
            likely = np.zeros(1 << 20, bool)
            likely[self.terms >> np.uint64(44)] = True
            for first, run in sliced(texts):
                owner, terms = hashed_terms(run)
                some = np.flatnonzero(likely[terms >> np.uint64(44)])
                place = np.minimum(np.searchsorted(self.terms, terms[some]), len(self.terms) - 1)
                known = self.terms[place] == terms[some]
                hits = np.unique(np.stack((owner[some][known], place[known])), axis=1)
                total[first:first + len(run)] += np.bincount(hits[0], self.weights[hits[1]], len(run))
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def fit(texts: list[bytes], toxic: np.ndarray, rate: float = 10.0, smoothing: float = 1.0, l1: float = 4.0,
        l2: float = 0.1, epochs: int = 10, least_texts: int = 3) -> ToxicityModel:
    """FTRL-proximal over presence of terms: each coordinate has its own learning rate, and the L1 term keeps a weight at
    zero until its gradients add up to more than `l1`. Terms of fewer than `least_texts` texts are left out: a first pass
    counts texts by part of the hash, so that the many terms of one text are never held at once."""
    seen = np.zeros(1 << 24, np.uint16)
    for _, term in distinct_terms(texts):
        np.add.at(seen, term >> np.uint64(40), 1)
    frequent = [(owner[kept], term[kept]) for owner, term in distinct_terms(texts)
                if len(kept := np.flatnonzero(seen[term >> np.uint64(40)] >= least_texts))]
    owner = np.concatenate([np.zeros(0, np.int32), *(o for o, _ in frequent)])
    term = np.concatenate([np.zeros(0, np.uint64), *(t for _, t in frequent)])
    names, count = np.unique(term, return_counts=True)
    names = names[count >= least_texts]
    if len(names):
        place = np.minimum(np.searchsorted(names, term), len(names) - 1)
        known = names[place] == term
        owner, place = owner[known], place[known]
    else:
        owner, place = owner[:0], np.zeros(0, np.int64)
    edges = np.searchsorted(owner, np.arange(len(texts) + 1))
    pull, squares = np.zeros(len(names)), np.zeros(len(names))
    bias_pull, bias_squares, bias = 0.0, 0.0, 0.0
    for _ in range(epochs):
        for i, label in enumerate(toxic):
            at = place[edges[i]:edges[i + 1]]
            z, n = pull[at], squares[at]
            root = np.sqrt(n)
            w = np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((smoothing + root) / rate + l2))
            g = 1 / (1 + np.exp(-np.clip(w.sum() + bias, -500, 500))) - label
            pull[at] = z + g - (np.sqrt(n + g * g) - root) / rate * w
            squares[at] = n + g * g
            step = (np.sqrt(bias_squares + g * g) - np.sqrt(bias_squares)) / rate
            bias_pull, bias_squares = bias_pull + g - step * bias, bias_squares + g * g
            bias = -bias_pull * rate / (smoothing + np.sqrt(bias_squares))
    weights = np.where(np.abs(pull) <= l1, 0.0, (np.sign(pull) * l1 - pull) / ((smoothing + np.sqrt(squares)) / rate + l2))
    kept = weights != 0
    return ToxicityModel(names[kept], weights[kept], float(bias))


def held_out():
    """One document in five, by its id, is never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def train_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learns `labels.toxic` from at most `sample_rows` labelled documents, drawn by a hash of their id.

    The bound keeps the one task that fits the model small: 4,000 texts hold hundreds of toxic ones, and the weights
    stop changing well before. Without any labelled document the model has no weights and calls nothing toxic.
    """
    drawn = (labels.filter(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
             .groupBy("doc_id").agg(F.max("toxic").alias("_toxic"))
             .withColumn("_draw", F.xxhash64("doc_id")).orderBy("_draw", "doc_id").limit(sample_rows))
    sample = (docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
              .join(F.broadcast(drawn), "doc_id").drop("doc_id")
              .orderBy("_draw", "text").limit(sample_rows).repartition(1))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        received = [b for b in batches if b.num_rows]
        if received:
            rows = pa.Table.from_batches(received).sort_by([("_draw", "ascending"), ("text", "ascending")])
            texts, toxic = rows["text"].to_pylist(), rows["_toxic"].to_numpy()
            del received, rows  # two more copies of all texts
            model = fit(texts, toxic)
            yield pa.RecordBatch.from_pydict({"term": np.append(model.terms.view(np.int64), 0),
                                              "weight": np.append(model.weights, model.bias),
                                              "is_bias": np.append(np.zeros(len(model.terms), bool), True)})

    learned = sample.mapInArrow(learn, "term long, weight double, is_bias boolean").collect()
    bias = next((r["weight"] for r in learned if r["is_bias"]), -500.0)
    pairs = sorted((r["term"] % 2**64, r["weight"]) for r in learned if not r["is_bias"])
    return ToxicityModel(np.array([t for t, _ in pairs], np.uint64), np.array([w for _, w in pairs], float), bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, held_out, score and predicted of every row. A null text scores like an empty one; repeated rows and null
    ids stay; other columns are ignored."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(model.scores(batch.column(2).to_pylist()))],
                ["doc_id", "held_out", "score"])

    rows = docs.select(F.col("doc_id").cast("long"), held_out().alias("held_out"), F.col("text").cast("binary"))
    return (rows.mapInArrow(score, "doc_id long, held_out boolean, score double")
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows, with all their columns, whose score is below 0.5."""
    text = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text).cast(pa.binary()).to_pylist()
            yield batch.filter(pa.array(model.scores(texts) < 0.5))

    return docs.mapInArrow(keep, docs.schema)


def toxicity_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The toxicity score of every document, by a model learned from the labelled four fifths."""
    docs = read_table(spark, base_dir, "documents")
    return score_toxicity(docs, train_toxicity(docs, read_table(spark, base_dir, "labels")))
