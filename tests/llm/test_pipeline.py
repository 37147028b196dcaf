"""The whole corpus pipeline on made-up documents: what it drops, repeats and packs."""

from __future__ import annotations

import os
import random
import tempfile
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np

import corpus_pipeline


def test_pipeline_packs_clean_documents_once_per_group(spark):
    """Texts, insults and the columns named like the stages' helpers are made up for this test."""
    from tokenizers import Tokenizer

    rng = random.Random(11)
    words = ["".join(rng.choice("abcdefg") for _ in range(5)) for _ in range(500)]
    rows, labels = [], []
    for i in range(600):
        toxic = int(i % 5 == 0)
        text = [rng.choice(words) for _ in range(rng.randrange(20, 400))] + ["Flumhead!", "grotling,"] * toxic
        rng.shuffle(text)
        rows.append((i, " ".join(text), "xx", "ab"[i % 2], 0))
        labels.append((i, 1, toxic))
    copied = rows[1][1]
    rows += [(700 + i, copied, "xx", "a", 0) for i in range(40)] + [(800, copied.upper(), "xx", "b", 0), (900, None, "xx", "a", 0), (901, "", "xx", "a", 0)]
    extra = ["_plan", "_copy", "_row_key", "document"]
    folder = tempfile.mkdtemp(prefix="corpus-pipeline-")
    spark.createDataFrame([(*r, *extra) for r in rows], "doc_id long, text string, lang string, source string, n_chars long"
                          + "".join(f", {c} string" for c in extra)).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    packed = corpus_pipeline.run(spark, folder).collect()

    kept, texts = {r["doc_id"] for r in packed}, {r[0]: r[1] or "" for r in rows}
    assert not any(i < 600 and i % 5 == 0 for i in kept)
    assert not kept & set(range(700, 801)) and 901 not in kept  # copies: the smallest id stands for them
    copies = Counter(r["doc_id"] for r in packed if r["piece"] == 0)
    assert max(copies.values()) <= 3
    # One source weighs 5 and the other 2, so nearly all of the first is taken at least once.
    of_a = [i for i in range(600) if i % 2 == 0 and i % 5]
    assert len(kept.intersection(of_a)) == len(of_a)
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    held = defaultdict(int)
    for r in packed:
        ids = np.array(library.encode(texts[r["doc_id"]], add_special_tokens=False).ids + [1], "<u4")[r["start"]:r["start"] + r["length"]]
        assert r["ids_crc32"] == crc32(ids.tobytes()) and len(ids) == r["length"]
        held[r["sequence_id"]] += r["length"]
    assert max(held.values()) <= 4096 and len(held) <= 1 + -(-sum(held.values()) // 4096)
