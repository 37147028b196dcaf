"""Packing tokenised documents into sequences of fixed length with as little padding as possible."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import normalize
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import numbered, read_table, saved

CACHED = 600_000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def stays_letters(word: str) -> bool:
    """Whether a word is all letters, also in the lower-case, composed form in which the tokenizer splits it."""
    return word.isalpha() and (word.isascii() or normalize("NFC", word).lower().isalpha())


class WordIds:
    """Token ids of texts under a tokenizer that drops white space and never merges across it: each word's ids come from
    the library once and are kept. Texts with the separators U+001C to U+001F, which the tokenizer keeps and str.split()
    drops, go to the library as a whole."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.library = Tokenizer.from_file(tokenizer_file)
        self.merge = self.library.model.tokenize
        self.bytes_of = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.known: dict[str, bytes] = {}

    def encoded(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_new(self, words: list[str]) -> None:
        """Words of small Latin letters are neither changed nor split before merging, so they go to the library's merging
        step at once, which takes half the time."""
        others = []
        for word in words:
            if word.isalpha() and word.islower() and max(word) < "\u0250":
                merged = self.merge(word if word.isascii() else self.bytes_of(word)[0][0])
                self.known[word] = array("I", [token.id for token in merged]).tobytes()
            else:
                others.append(word)
        self.known.update(zip(others, self.encoded(others)))

    def learn(self, words: set[str]) -> None:
        """A word of letters is encoded in lower case and without the comma or full stop after it, as the tokenizer
        itself separates them; so its forms share one call. Some letters become a letter and a mark when the tokenizer
        normalises them, and it joins such a mark to what follows; those words stay whole."""
        parts = {}
        for word in words:
            stem, end = (word[:-1], word[-1]) if word[-1] in ",." and stays_letters(word[:-1]) else (word, "")
            parts[word] = (stem.lower() if stem.isalpha() and "Σ" not in stem and "İ" not in stem else stem, end)
        new = list({p for pair in parts.values() for p in pair if p and p not in self.known})
        self.encode_new(new)
        self.known.update({word: self.known[stem] + (self.known[end] if end else b"") for word, (stem, end) in parts.items()})

    def ids(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit numbers."""
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):
            return self.encoded([text])[0]
        words = text.split()
        missing = {w for w in words if w not in self.known}
        if missing:
            if len(self.known) > CACHED:
                self.known.clear()
                missing = set(words)
            self.learn(missing)
        return b"".join(map(self.known.__getitem__, words))


@lru_cache(maxsize=2)
def word_ids(tokenizer_file: str) -> WordIds:
    return WordIds(tokenizer_file)


def token_pieces(docs: DataFrame, tokenizer_file: str, length: int, end_id: int) -> DataFrame:
    """Every document's ids and `end_id`, cut into pieces of `length` if there are more."""
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source = word_ids(tokenizer_file)
        for batch in batches:
            rows, pieces, sizes, sums = [], [], [], []
            for row, text in enumerate(batch.column(1).to_pylist()):
                ids = source.ids(text or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * length)):
                    part = ids[at:at + 4 * length]
                    rows.append(row)
                    pieces.append(piece)
                    sizes.append(len(part) // 4)
                    sums.append(crc32(part))
            piece = np.array(pieces, np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(piece), pa.array(piece.astype(np.int64) * length),
                 pa.array(sizes, pa.int64()), pa.array(sums, pa.int64())],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def fullest_sets(counts: dict[int, int], capacity: int) -> Iterator[tuple[dict[int, int], int]]:
    """Yields (lengths with how many of each, number of sequences filled that way) until no piece is left.

    Each sequence starts with the longest piece left. Bit s of `sums` says whether lengths can add up to s; adding a
    length ors the bits with themselves shifted by it. The highest bit within the room that is left is the fullest
    combination. Once a combination is found, it is used as often as its lengths last.
    """
    left = {k: n for k, n in sorted(counts.items(), reverse=True) if n}
    while left:
        longest = next(iter(left))
        room = capacity - longest
        mask, sums, steps = (2 << room) - 1, 1, []
        for size, n in left.items():
            if size > room:
                continue
            n, take = min(n - (size == longest), room // size), 1
            while n > 0 and not sums >> room & 1:
                take = min(take, n)
                steps.append((size, take, sums))
                sums = (sums | sums << size * take) & mask
                n, take = n - take, 2 * take
            if sums >> room & 1:
                break
        filled, chosen = sums.bit_length() - 1, {longest: 1}
        for size, take, before in reversed(steps):
            if not before >> filled & 1:
                chosen[size] = chosen.get(size, 0) + take
                filled -= size * take
        times = min(left[size] // n for size, n in chosen.items())
        yield chosen, times
        for size, n in chosen.items():
            left[size] -= n * times
            if not left[size]:
                del left[size]


def packing_plan(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """For runs of equally long pieces, in order of their number among pieces of that length: the sequence of the first,
    how many share a sequence, and their place in it."""
    used, rows, sequence = dict.fromkeys(counts, 0), [], 0
    for chosen, times in fullest_sets(counts, capacity):
        place = 0
        for size, n in chosen.items():
            rows.append((size, used[size], used[size] + n * times, n, sequence, place))
            used[size] += n * times
            place += n * size
        sequence += times
    return pd.DataFrame(rows, columns=["length", "_first", "_last", "_each", "_sequence", "_place"], dtype="int64")


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = 4096, end_id: int = 1) -> DataFrame:
    """Packs all documents into sequences of at most `length` tokens; one row per piece.

    Only how many pieces there are of each length goes to the driver: at most `length` numbers, whatever the corpus.
    The plan made from them says which sequence the n-th piece of a length goes to, so it is small enough to broadcast.
    A null text is an empty one, which is the end id alone. Repeated rows are packed as often as they occur.
    """
    pieces = saved(token_pieces(docs, tokenizer_file, length, end_id), "token-pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = docs.sparkSession.createDataFrame(
        packing_plan(counts, length),
        "length long, _first long, _last long, _each long, _sequence long, _place long")
    ranked = numbered(pieces, "length", ["doc_id", "piece"], ["doc_id", "piece", "ids_crc32"], "_rank")
    nth = F.col("_rank") - F.col("_first")
    return (ranked.join(F.broadcast(plan.withColumnRenamed("length", "_length")),
                        (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("_first"))
                        & (F.col("_rank") < F.col("_last")))
            .select("doc_id", "piece", "start", "length", "ids_crc32",
                    (F.col("_sequence") + F.floor(nth / F.col("_each"))).cast("long").alias("sequence_id"),
                    (F.col("_place") + nth % F.col("_each") * F.col("length")).cast("long").alias("offset")))


def packing_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 4096."""
    return pack_documents(read_table(spark, base_dir, "documents"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
