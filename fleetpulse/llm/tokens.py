"""Exact token counts of whole texts under a sentencepiece BPE vocabulary."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_table

#: A run of spaces with the word after it, a line break, or spaces before a line break or the end.
PRE_TOKEN = re.compile(r" *[^ \n]+|\n| +")
CACHED = 300_000


class TokenCounter:
    """Counts tokens from pre-tokens: no vocabulary string has a space after another character or holds a line break, so
    merges never cross the borders of PRE_TOKEN and each pre-token counts alone.

    `whole` is found once per process: the vocabulary strings that the library encodes as one token. A pre-token among
    them counts 1 without merging. Others are merged by the library, and the latest results are kept.
    """

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_file=model_file)
        pieces = [self.library.id_to_piece(i).replace("▁", " ") for i in range(self.library.get_piece_size())
                  if not (self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i))]
        if any(" " in p.lstrip(" ") or "\n" in p for p in pieces):
            raise ValueError("the vocabulary has strings that cross words or lines; count with the library itself")
        self.line = len(self.library.encode("\n")) - 1
        self.whole = {p: 1 for p, n in zip(pieces, self.merged(pieces)) if n == 1}
        self.known = dict(self.whole)

    def merged(self, pre_tokens: list[str]) -> list[int]:
        """Token counts by the library. It puts a space before every text: that is a word's own first space, or else stands
        before a line break, whose tokens are taken off again."""
        own = [p[0] == " " and p.strip(" ") != "" for p in pre_tokens]
        texts = [p[1:] if first else "\n" + p for p, first in zip(pre_tokens, own)]
        extra = [0 if first else 1 + self.line for first in own]
        return [len(ids) - n for ids, n in zip(self.library.encode(texts, num_threads=1), extra)]

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        pre_tokens = PRE_TOKEN.findall(" " + text.replace("▁", " "))
        rest = list({p for p in pre_tokens if p not in self.known})
        if rest:
            if len(self.known) > CACHED:
                self.known = dict(self.whole)
                rest = list({p for p in pre_tokens if p not in self.known})
            self.known.update(zip(rest, self.merged(rest)))
        return sum(map(self.known.__getitem__, pre_tokens))


@lru_cache(maxsize=2)
def token_counter(model_file: str) -> TokenCounter:
    return TokenCounter(model_file)


def count_tokens(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit of every row, without begin, end or added tokens. A null text counts as
    empty, with no tokens. `model_file` has the same path on every executor. Other columns are ignored."""
    @F.pandas_udf("long")
    def tokens(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = token_counter(model_file)
        for batch in texts:
            yield batch.map(counter.count, na_action=None).astype("int64")

    text = F.coalesce("text", F.lit(""))
    return (docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), tokens(text).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))


def token_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4096 tokens."""
    return count_tokens(read_table(spark, base_dir, "documents"),
                        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
