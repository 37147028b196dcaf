"""Corpus operators against plain Python on small made-up rows: nulls, empty and long texts, ties and repeated rows."""

from __future__ import annotations

import hashlib
import os
import random
from itertools import combinations
import re
import unicodedata
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
import xxhash

from fleetpulse.llm import chats, edits, mixing, packing, search, sharding, simhash, tokens, toxicity, urls

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = ["sol", "luna", "mar", "Été", "straße", "ΣΑΣ", "x1", "don't", "a,b", "end.", "(so)", "日本語", "<|endoftext|>", " ", "▁"]


def invented(seed: int, n: int) -> list[tuple]:
    """Made-up texts from few words, with copies, odd white space, empty, null and one very long text."""
    rng = random.Random(seed)
    texts = ["".join(rng.choice(WORDS) + rng.choice([" ", "  ", "\n", " \n", "\t", "\x1f"] if rng.random() < 0.1 else [" "])
                     for _ in range(rng.choice([1, 3, 30, 200]))) for _ in range(n - 7)]
    texts += [texts[0], texts[0], "", None, None, " ", "long text, " * 40_000]
    return [(i, t, "xx", rng.choice(["b", "a", "ä", None]), 0) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = invented(3, 60)
    return spark.createDataFrame(rows + rows[:2], DOCS), rows + rows[:2]


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def test_mix_follows_weights_within_limits(docs, no_docs):
    frame, rows = docs
    size = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    of_source = Counter()
    for r in rows:
        of_source[r[3]] += size(r[1])
    names = sorted((s for s in of_source if s is not None), key=lambda s: s.encode()) + [None]
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    free, target, left = set(names), {}, sum(of_source.values())
    while free:
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        above = {s for s in free if share[s] > 3 * of_source[s]}
        if not above:
            target |= share
            break
        target |= {s: 3 * of_source[s] for s in above}
        left -= sum(target[s] for s in above)
        free -= above
    source = {r[0]: r[3] for r in rows}
    got = mixing.mixed_sizes(frame).collect()
    assert len(got) == len(rows)
    taken, largest = Counter(), Counter()
    for r in got:
        s = source[r["doc_id"]]
        assert r["source_size"] == of_source[s] and r["target"] == pytest.approx(target[s])
        assert r["size"] == 0 or (r["taken"] % r["size"] == 0 and r["taken"] <= 3 * r["size"])
        taken[s] += r["taken"]
        largest[s] = max(largest[s], 2 * r["size"])
    for s in names:
        assert abs(taken[s] - target[s]) <= largest[s] / 2 + 1
    assert sorted(got) == sorted(mixing.mixed_sizes(frame.repartition(3)).collect())
    copies = Counter(r["doc_id"] for r in mixing.mix_documents(frame).collect())
    assert all(copies[r["doc_id"]] * r["size"] % max(r["taken"], 1) == 0 for r in got if r["size"])
    assert mixing.mixed_sizes(no_docs).count() == 0 and mixing.mix_documents(no_docs).count() == 0


def test_mix_takes_no_empty_text_more_often_than_the_limit(spark):
    rows = [(i, "" if i % 2 else "a b c", "xx", "small", 0) for i in range(40)]
    rows += [(100 + i, "d e f g " * 20, "xx", "zlarge", 0) for i in range(40)]
    copies = Counter(r["doc_id"] for r in mixing.mix_documents(spark.createDataFrame(rows, DOCS)).collect())
    assert {copies[i] for i in range(40)} == {3}


def test_caller_columns_of_any_name_survive(spark):
    """The documents, and columns named like the steps' helpers, are made up for this test."""
    names = ["_plan", "_copy", "_row_key", "_repeat", "_right_source", "document", "row_key", "text_key", "draw", "whole", "last_draw",
             "_first", "root", "repeat"]
    frame = spark.createDataFrame([(i, f"word{i} and more of it {i}", "xx", "ab"[i % 2], 0, *[f"{n}{i}" for n in names]) for i in range(30)],
                                  DOCS + "".join(f", {n} string" for n in names))
    once = simhash.keep_first_copies(frame)
    assert once.columns == frame.columns and sorted(once.collect()) == sorted(frame.collect())
    mixed = mixing.mix_documents(frame)
    assert mixed.columns == frame.columns and {tuple(r) for r in mixed.collect()} <= {tuple(r) for r in frame.collect()}


def test_toxicity_finds_held_out_insults(spark, no_docs):
    """The insults are made up for this test."""
    rng = random.Random(1)
    clean = ["".join(rng.choice("abcdefg") for _ in range(4)) for _ in range(400)]
    rows, labels = [], []
    for i in range(600):
        toxic = int(i % 5 == 0)
        words = [rng.choice(clean) for _ in range(rng.choice([5, 40, 400]))] + ["Flumhead!", "grotling,"] * toxic
        rng.shuffle(words)
        rows.append((i, " ".join(words), "xx", "s", 0))
        labels.append((i, 1, toxic))
    rows += [(None, None, None, None, None), (700, "", "xx", "s", 0), (0, rows[0][1], "xx", "s", 0)]
    frame = spark.createDataFrame(rows, DOCS)
    model = toxicity.train_toxicity(frame, spark.createDataFrame(labels + [(None, 1, 1), (5, 1, None)], "doc_id long, quality int, toxic int"))
    scored = toxicity.score_toxicity(frame, model).collect()
    assert len(scored) == len(rows) and len(model.terms) < 100
    assert all(r["held_out"] == (r["doc_id"] is not None and crc32(str(r["doc_id"]).encode()) % 5 == 0) for r in scored)
    wrong = [r for r in scored if r["predicted"] != int(r["doc_id"] is not None and r["doc_id"] < 600 and r["doc_id"] % 5 == 0)]
    assert not wrong
    assert toxicity.drop_toxic(frame, model).count() == len(rows) - 121
    untaught = toxicity.train_toxicity(frame, spark.createDataFrame([], "doc_id long, toxic int"))
    assert {r["predicted"] for r in toxicity.score_toxicity(frame, untaught).collect()} == {0}
    assert toxicity.score_toxicity(no_docs, model).count() == 0


def walked(walk: edits.Walk, text: str) -> str:
    """The fingerprint by taking one step at a time."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32) * np.uint32(2654435761)
    written, at, step = [], 0, 0
    while at < len(codes):
        written.append(at)
        at += walk.single[int(codes[at]) >> 30, step % edits.PERIOD] == 1
        step += 1
    kept = [s for s in walk.sampled if s < len(written)]
    return "".join("%x" % walk.symbols[i, codes[written[s]] >> 24] for i, s in enumerate(kept))


def test_edit_fingerprint_walks_and_survives_edits():
    walk, rng = edits.Walk(), random.Random(2)
    for n in (1, 2, 5, 33, 700, 5000):
        text = "".join(rng.choice("abcdefgh ijkä") for _ in range(n))
        assert walk.fingerprint(text) == walked(walk, text)
    other = "".join(rng.choice("abcdefgh ijkä") for _ in range(5000))
    changed = text[:900] + "xy" + text[900:3000] + text[3004:]
    assert edits.alike(walk.fingerprint(text), walk.fingerprint(changed)) > 0.8
    assert edits.alike(walk.fingerprint(text), walk.fingerprint(other)) < 0.2
    assert walk.fingerprint("") == "" and edits.alike("", "") == 1 and edits.alike("", walk.fingerprint(text)) == 0


def test_texts_a_few_edits_apart_share_a_class(spark, no_docs):
    rng = random.Random(11)
    rows, expected = [(900, "", "", "", 0), (901, None, "", "", 0)], {900: 900, 901: 900}
    for group in range(8):
        text = "".join(rng.choice("abcdefgh ijkä") for _ in range(rng.choice([900, 4000])))
        for copy in range(5):
            at = rng.randrange(len(text))
            rows.append((10 * group + copy, text if copy < 2 else text[:at] + rng.choice(["", "z"]) + text[at + 1:], "", "", 0))
            expected[10 * group + copy] = 10 * group
    got = edits.similar_texts(spark.createDataFrame(rows, DOCS), least=0.6).collect()
    assert {r["doc_id"]: r["class_id"] for r in got} == expected
    assert edits.similar_texts(no_docs).count() == 0


def test_short_texts_an_edit_apart_share_a_band():
    walk, rng = edits.shared_walk(), random.Random(8)
    alike, missed = 0, 0
    for _ in range(3000):
        text = "".join(rng.choice("abcdefgh ijkä") for _ in range(rng.randint(3, 120)))
        at = rng.randrange(len(text))
        prints = [walk.fingerprint(t) for t in (text, text[:at] + rng.choice(["", "z"]) + text[at + 1:])]
        if edits.alike(*prints) >= 0.8:
            left, right = ({(i, "".join(p[k] for k in band)) for i, band in edits.bands_of(len(p))} for p in prints)
            alike, missed = alike + 1, missed + (not left & right)
    assert alike > 1000 and missed < alike / 100


def test_groups_of_alike_fingerprints_equal_comparing_all_pairs():
    walk, rng = edits.shared_walk(), random.Random(4)
    texts = ["".join(rng.choice("ab") for _ in range(rng.choice([1, 4, 9, 60]))) for _ in range(120)]
    texts += [t[:len(t) // 2] + "b" + t[len(t) // 2:] for t in texts] + [""]
    prints = sorted({walk.fingerprint(t) for t in texts})
    group = list(range(len(prints)))
    for i, j in combinations(range(len(prints)), 2):
        if edits.alike(prints[i], prints[j]) >= 0.8 and group[i] != group[j]:
            low, high = sorted((group[i], group[j]))
            group = [low if g == high else g for g in group]
    assert edits.alike_groups(prints, 0.8).tolist() == group and len(set(group)) < len(prints)


def test_texts_of_a_common_band_meet_though_split_over_places(spark):
    prints = [(i, "0123456789abcdef" * 4 + "%04x" % (i * 37)) for i in range(40)]
    places = edits.meeting_places(spark.createDataFrame(prints, "node long, print string"), part=7).collect()
    at = {}
    for r in places:
        at.setdefault(r["place"], set()).add(r["node"])
    assert max(map(len, at.values())) < 40
    assert {pair for nodes in at.values() for pair in combinations(sorted(nodes), 2)} == set(combinations(range(40), 2))


def test_url_rules_and_host_reputation(spark):
    rows = [(1, "http://A.example.ORG/es/1?x"), (2, "https://example.org/en/12#t"), (3, "https://example.org/en/2"), (4, "https://b.com/fr/"),
            (5, "ftp://b.com"), (6, None), (7, "no scheme/fr/"), (8, "http://notexample.org/es/"), (9, "http://x.org?a=/es/"), (None, "http://É.com/de/://z")]
    rows += [(100 + i, f"http://bad.com/de/{i}") for i in range(40)] + [(200, "http://bad.com/en/"), (201, "http://new.net/")]
    rows += [(300 + i, f"http://good{i % 7}.org/en/{i}") for i in range(60)]
    frame = spark.createDataFrame([(*r, "html", "clash") for r in rows], "page_id long, url string, html string, host string")
    got = {r["page_id"]: tuple(r)[1:] for r in urls.filter_urls(frame).collect()}
    assert got[1] == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert got[2] == ("example.org", "/en/12", "example.org/en/1", "block")
    assert got[3] == ("example.org", "/en/2", "org/", "allow")
    assert got[4] == ("b.com", "/fr/", "com/fr/", "allow")
    assert got[5][:3] == ("b.com", "", None) and got[6][:3] == ("", "", None) and got[7][:3] == ("", "", None)
    assert got[8] == ("notexample.org", "/es/", "org/", "allow") and got[9][:3] == ("x.org", "", None)
    assert got[None] == ("É.com", "/de/://z", "com/de/", "block")
    assert got[200] == ("bad.com", "/en/", None, "block") and got[201] == ("new.net", "/", None, "allow")
    assert urls.filter_urls(frame.limit(0)).count() == 0


def test_shards_keep_equal_texts_together(docs, no_docs):
    frame, rows = docs
    got = sharding.balanced_shards(frame.filter("n_chars = 0 and length(text) < 5000 or text is null"), shards=4).collect()
    assert len(got) == len(rows) - 1
    text = {r[0]: r[1] or "" for r in rows}
    shard, slots, sizes = {}, defaultdict(list), Counter()
    for r in got:
        data = text[r["doc_id"]].encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 1, crc32(data))
        assert shard.setdefault(data, r["shard"]) == r["shard"]
        slots[r["shard"]].append(r["slot"])
        sizes[r["shard"]] += r["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) == {0, 1, 2, 3}
    assert max(sizes.values()) < 1.1 * min(sizes.values())
    assert sharding.balanced_shards(no_docs).count() == 0


def test_best_fit_takes_the_tightest_bin():
    rng = random.Random(4)
    sizes = [rng.randint(0, 60) for _ in range(300)]
    free, expected = [], []
    for i in sorted(range(300), key=lambda i: -sizes[i]):
        fits = [b for b in free if b >= sizes[i]]
        if fits:
            free.remove(min(fits))
        free.append((min(fits) if fits else 100) - sizes[i])
    chosen = sharding.best_fit_decreasing(sizes, 100)
    filled = Counter()
    for b, s in zip(chosen, sizes):
        filled[b] += s
    assert sorted(100 - f for f in filled.values()) == sorted(free)


def naive_simhash(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values: list[int], distance: int) -> list[int]:
    root = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if (values[i] ^ values[j]).bit_count() <= distance and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


def test_simhash_groups_equal_brute_force(docs, no_docs):
    frame, rows = docs
    prints = [naive_simhash(r[1]) for r in rows]
    roots = components(prints, 4)
    group = defaultdict(list)
    for r, root in zip(rows, roots):
        group[root].append(r[0])
    expected = sorted((r[0], p, min(group[root])) for r, p, root in zip(rows, prints, roots))
    got = sorted((r["doc_id"], r["fingerprint"] % 2**64, r["component_id"]) for r in simhash.near_duplicates(frame).collect())
    assert got == expected
    assert sorted(r["doc_id"] for r in simhash.keep_first_copies(frame).collect()) == sorted(min(g) for g in group.values())
    assert simhash.near_duplicates(no_docs).count() == 0 and simhash.keep_first_copies(no_docs).count() == 0


def test_vantage_point_tree_finds_every_link(monkeypatch):
    monkeypatch.setattr(simhash, "LEAF", 8)
    rng = random.Random(6)
    centres = [rng.getrandbits(64) for _ in range(12)]
    values = [rng.choice(centres) ^ sum(1 << b for b in rng.sample(range(64), rng.choice([0, 1, 3, 6]))) for _ in range(400)]
    assert simhash.link_within(np.array(values, np.uint64), 4).tolist() == components(values, 4)


def test_links_become_components(spark):
    rng = random.Random(7)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [(i, i + 1) for i in range(1000, 1040)]
    root = {n: n for pair in links for n in pair}
    for a, b in links:
        low, high = sorted((root[a], root[b]))
        root = {n: low if r == high else r for n, r in root.items()}
    got = simhash.connected(spark.createDataFrame(links, "node long, to long"))
    assert {r["node"]: r["root"] for r in got.collect()} == {n: r for n, r in root.items() if n != r}


def test_chat_examples_read_back_exactly(spark):
    """The chats, with marks of chat templates in them, are made up for this test."""
    odd = "\\### Assistant: </turn> ok"
    rows = [(1, 0, "system", "s"), (1, 1, "user", odd), (1, 2, "assistant", odd), (1, 3, "user", None), (1, 4, "assistant", "\\l\\b<>\\"), (1, 5, "user", "last"),
            (2, 0, "user", "only"), (3, 0, "assistant", ""), (None, None, None, None), (4, 1, "assistant", "b"), (4, 1, "assistant", "a"), (4, 1, "assistant", "a")]
    frame = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id long, turn long, role string, text string, turns string")
    examples = chats.format_replies(frame)
    got = {r["conv_id"]: r for r in chats.conversation_digests(examples).collect()}
    by = defaultdict(list)
    for conv, turn, role, text in rows:
        by[conv].append((turn or 0, role or "", text or ""))
    for conv, turns in by.items():
        turns.sort()
        whole, loss = "".join(f"{r}\n{t}\n" for _, r, t in turns), "".join(t for _, r, t in turns if r == "assistant")
        sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
        assert tuple(got[conv])[:5] == (conv, len(turns), sha(whole), len(loss), sha(loss))
    one = sorted((r for r in examples.collect() if r["conv_id"] == 1), key=lambda r: r["example"])
    assert [r["loss_chars"] > 0 for r in one] == [True, True, False] and one[1]["text"].startswith(one[0]["text"])
    assert chats.conversation_digests(chats.format_replies(frame.limit(0))).count() == 0


def test_token_counts_equal_the_library(docs, no_docs):
    from sentencepiece import SentencePieceProcessor

    frame, rows = docs
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=file)
    expected = sorted((r[0], len((r[1] or "").encode()), len(library.encode(r[1] or ""))) for r in rows)
    got = tokens.count_tokens(frame, file, limit=100).collect()
    assert sorted(tuple(r)[:3] for r in got) == expected
    assert all(r["over_limit"] == (r["n_tokens"] > 100) for r in got)
    assert tokens.count_tokens(no_docs, file).count() == 0


def test_packed_sequences_hold_every_token(docs, no_docs):
    from tokenizers import Tokenizer

    frame, rows = docs
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(file)
    expected = []
    for r in rows:
        ids = np.array(library.encode(r[1] or "", add_special_tokens=False).ids + [1], "<u4")
        expected += [(r[0], i // 256, i, len(ids[i:i + 256]), crc32(ids[i:i + 256].tobytes())) for i in range(0, len(ids), 256)]
    got = packing.pack_documents(frame, file, length=256).collect()
    assert sorted(tuple(r)[:5] for r in got) == sorted(expected)
    held = defaultdict(list)
    for r in got:
        held[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in held.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 256
    assert len(held) <= 1 + -(-sum(e[3] for e in expected) // 256)
    assert packing.pack_documents(no_docs, file).count() == 0


def test_letters_that_normalise_to_marks_keep_their_punctuation():
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, words = Tokenizer.from_file(file), packing.word_ids(file)
    letters = [c for c in map(chr, range(0x110000)) if c.isalpha() and unicodedata.normalize("NFC", c).lower() != c.lower()]
    letters += ["İ", "Σ", "é", "\u095c", "ﬁ", "ſ"]
    assert len(letters) > 60
    for text in [form for c in letters for form in (f"{c}.", f"a{c},", f"{c}b.", c)]:
        assert words.ids(text) == np.array(library.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), ascii(text)


def test_fullest_set_leaves_least_room():
    rng = random.Random(8)
    for _ in range(60):
        counts = {rng.randint(1, 40): rng.randint(1, 3) for _ in range(5)}
        chosen, _ = next(packing.fullest_sets(counts, 50))
        assert all(counts[k] >= n for k, n in chosen.items())
        sums = {max(counts)}
        for size, n in counts.items():
            n -= size == max(counts)
            sums = {s + i * size for s in sums for i in range(n + 1) if s + i * size <= 50}
        assert sum(k * n for k, n in chosen.items()) == max(sums)


def test_top_k_equals_brute_force(spark):
    rng = random.Random(9)
    rows = [(i, [rng.choice([-0.5, 0.25, 0.1, 1.0]) for _ in range(6)], 0) for i in range(-20, 700)]
    rows += [(800, None, 0), (850, [1.0, None], 0), (900, [float("nan")] * 6, 0), (950, [float("inf")] * 6, 0), (1000, [], 0),
             (1050, [1.0, 1.0], 0), (None, [1.0] * 6, 0)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score int")
    usable = {r[0]: np.floor(np.array(r[1], np.float32).astype(float) * 256).astype(int) for r in rows
              if r[0] is not None and r[1] and None not in r[1] and np.isfinite(r[1]).all()}
    expected = []
    for q in usable:
        if q % 50 == 0:
            scores = sorted((-sum(int(a) * int(b) for a, b in zip(usable[q], v)), i) for i, v in usable.items() if i != q)
            expected += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:5])]
    assert sorted(map(tuple, search.nearest(frame).collect())) == sorted(expected)
    assert search.nearest(frame.limit(0)).count() == 0
    assert len(search.nearest(frame.filter("vec_id in (0, 1, 2)")).collect()) == 2


def test_top_k_counts_a_repeated_id_once(spark):
    rows = [(i, [1.0, i / 64]) for i in range(60)]
    once = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    repeated = spark.createDataFrame(rows + rows[50:] + [(0, [1.0, 0.0]), (50, [2.0, 0.0]), (59, [9.0, 9.0])], once.schema)
    expected = sorted(map(tuple, search.nearest(once).collect()))
    assert [r[:3] for r in expected if r[0] == 50] == [(50, rank, vec) for rank, vec in enumerate([59, 58, 57, 56, 55], 1)]
    assert sorted(map(tuple, search.nearest(repeated).collect())) == expected
