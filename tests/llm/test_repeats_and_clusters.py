"""Shared lines, repeated passages and centroid clusters against plain Python, on small made-up rows."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from fleetpulse.llm import centroids, lines, repeats

DOCS = "doc_id long, text string, keys string, dropped string, runs string"
WHITE = b" \t\n\v\f\r"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def frame_of(spark, rows):
    return spark.createDataFrame([(i, t, "clash", "clash", "clash") for i, t in rows], DOCS)


def key_of(line: str, least: int) -> bytes | None:
    key = line.encode().strip(WHITE).lower()
    return key if len(key.decode()) >= least else None


def without_shared_lines(rows, documents, least):
    """The same result by holding every line in memory."""
    held = defaultdict(set)
    number = lambda i: lines.NO_ID if i is None else i
    for i, text in rows:
        for line in (text or "").split("\n"):
            held[key_of(line, least)].add(number(i))
    keeper = {k: max(ids) for k, ids in held.items() if k is not None and len(ids) >= documents}
    for i, text in rows:
        all_lines = (text or "").split("\n")
        left = [x for x in all_lines if keeper.get(key_of(x, least), number(i)) == number(i)]
        yield i, "\n".join(left), len(all_lines), len(all_lines) - len(left)


def test_shared_lines_stay_in_the_last_document_only(spark):
    rng = random.Random(4)
    common = [f"line {i} that several documents have in common" for i in range(12)] + ["ä" * 39, "ä" * 40, "Été " * 10, "short"]
    rows = []
    for i in range(80):
        text = [rng.choice([str.upper, str.lower, str])(rng.choice(common)) + rng.choice(["", " ", "\t\r", "\x1f"]) for _ in range(rng.randrange(9))]
        rows.append((i, "\n".join(text + [f"a line that document {i} alone contains, whole"] * rng.randrange(3))))
    rows += [(90, None), (91, ""), (92, "\n\n"), (None, common[0]), (None, "\n".join(common)), rows[3], rows[3], (93, "\n".join(common * 3000))]
    rng.shuffle(rows)
    order = lambda r: (r[0] is None, r[0] or 0, *r[1:])
    for documents in (2, 5):
        got = [tuple(r) for r in lines.drop_shared_lines(frame_of(spark, rows), documents).collect()]
        assert sorted(got, key=order) == sorted(without_shared_lines(rows, documents, 40), key=order)
    assert lines.drop_shared_lines(frame_of(spark, rows).limit(0)).count() == 0


def test_filters_miss_no_repeat_when_merged_or_full():
    """Also with far more keys than the filter has room for."""
    rng = np.random.default_rng(5)
    keys = rng.integers(0, 2**63, 3000).astype(np.uint64)
    for bits in (16, 8):
        filters = lines.SeenFilters(bits)
        filters.add(keys[:2000])
        filters.add(keys[1500:])
        assert filters.suspects(keys[1500:2000]).all()
    sparse = lines.SeenFilters(20)
    sparse.add(keys)
    assert sparse.suspects(keys).mean() < 0.01


def all_runs(words: list, least: int) -> list[tuple[int, int, int]]:
    """Every distance in turn, extended as far as words agree."""
    smallest: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - at >= period:
                smallest.setdefault((at, end + period), period)
            at = max(end, at + 1)
    return sorted((s, e - s, p) for (s, e), p in smallest.items() if e - s >= least)


def periodic(rng: random.Random) -> list[bytes]:
    """Few different words in a row: random, looped, looped loops, or a Fibonacci word, which is full of repetitions."""
    kind = rng.randrange(4)
    if kind == 0:
        return [rng.choice([b"a", b"b"]) for _ in range(rng.randrange(160))]
    if kind == 1:
        a, b = [b"a"], [b"a", b"b"]
        while len(b) < 250:
            a, b = b, b + a
        return b[rng.randrange(9):]
    unit, text = [rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randrange(1, 40))], []
    for _ in range(rng.randrange(1, 5)):
        loop = unit * rng.randrange(1, 9)
        text += loop[rng.randrange(len(unit)):] + ([b"z"] if kind == 2 else [])
    return text * rng.choice([1, 2, 3])


def test_runs_equal_brute_force():
    rng = random.Random(6)
    for _ in range(60):
        texts = [periodic(rng) for _ in range(rng.randrange(1, 8))]
        for least in (2, 12):
            assert repeats.repeated_runs(texts, least) == [all_runs(t, least) for t in texts]


def test_highly_periodic_regions_propose_the_periods_between_them():
    """Both halves repeat `a b`, so every context of four words and more has a small period of its own."""
    text = [b"a", b"b"] * 40 + [b"a"]
    runs = repeats.repeated_runs([text + text], 2)[0]
    assert runs == all_runs(text + text, 2) and (0, 162, 81) in runs


def test_repeated_passages_and_their_digests(spark):
    looped = "one two three four five six " * 4
    rows = [(1, f"before {looped}after"), (2, None), (3, ""), (4, "nothing here repeats"), (None, looped), (1, f"before {looped}after"),
            (5, "a b " * 50_000), (6, "x " * 11), (7, " \n".join(["y"] * 12)), (8, "p q\x1f r " * 4 + "s " + "t " * 12)]
    got = repeats.repeated_passages(frame_of(spark, rows)).collect()
    digests = repeats.repeat_digests(repeats.repeated_passages(frame_of(spark, rows))).collect()
    assert len(got) == len(digests) == len(rows)
    texts = dict(rows)
    for r, d in zip(got, digests):
        words = (texts[r["doc_id"]] or "").encode().split()
        expected = [(0, len(words), 2)] if r["doc_id"] == 5 else all_runs(words, 12)
        gone = {i for s, n, p in expected for i in range(s + p, s + n)}
        assert [tuple(run) for run in r["runs"]] == expected
        assert r["collapsed"] == b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
        top = min(expected, key=lambda x: (-x[1], x[0], x[2]), default=(None,) * 3)
        assert tuple(d) == (r["doc_id"], len(expected), *top, expected and 1000 * top[1] // top[2] or None,
                            sha("".join("%d,%d,%d\n" % x for x in expected)), sha(r["collapsed"]))
    assert repeats.repeated_passages(frame_of(spark, rows).limit(0)).count() == 0


def clustered(usable: list[tuple[int, np.ndarray]], clusters: int, rounds: int) -> list[tuple]:
    first = sorted(usable, key=lambda r: (sha(f"1:{r[0]}"), r[1].tolist()))[:clusters]
    middles, vectors = np.array([v for _, v in first]), np.array([v for _, v in usable])
    for turn in range(rounds + 1):
        away = ((vectors[:, None] - middles) ** 2).sum(2)
        nearest = away.argmin(1)
        if turn < rounds:
            middles = np.array([vectors[nearest == k].sum(0) // (nearest == k).sum() if (nearest == k).any() else m for k, m in enumerate(middles)])
    away = away.min(1)
    inertia = np.bincount(nearest, away)
    return sorted((i, int(k), int(a), int(inertia[k]), int(away.sum()), middles[k].tolist()) for (i, _), k, a in zip(usable, nearest, away))


@pytest.mark.parametrize("bits", [2, 6])
def test_clusters_equal_exact_k_means(spark, bits):
    rng = np.random.default_rng(7)
    centres = rng.normal(0, 2, (5, 8))
    rows = [(i, (centres[i % 5] + rng.normal(0, 0.3, 8)).tolist(), 0) for i in range(-9, 300)]
    rows += [(400, [0.5] * 8, 0), (401, [0.5] * 8, 0), rows[0], rows[0]]
    odd = [(500, None, 0), (501, [], 0), (502, [1.0] * 7, 0), (503, [1.0] * 7 + [None], 0), (504, [float("nan")] * 8, 0), (505, [float("inf")] * 8, 0),
           (None, [1.0] * 8, 0)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, cluster int")
    usable = [(i, np.floor(np.array(v, np.float32).astype(float) * 64).astype(int)) for i, v, _ in rows]
    for clusters in (6, 400):
        got = centroids.cluster_vectors(frame, clusters, rounds=2, width=8, bits=bits).collect()
        assert sorted(tuple(r) for r in got) == clustered(usable, clusters, 2)
    assert centroids.cluster_vectors(frame.limit(0), width=8).count() == 0


def test_cells_settle_well_separated_vectors():
    """Full vectors are looked at only where the intervals of several centroids overlap."""
    rng = np.random.default_rng(8)
    middles = rng.integers(-500, 500, (6, 16))
    vectors = middles[rng.integers(0, 6, 2000)] + rng.integers(-20, 21, (2000, 16))
    cells = centroids.Approximation(vectors.min(0).tolist(), vectors.max(0).tolist(), 4)
    nearest, looked_at = centroids.NearestCentroid(cells, middles).of((vectors - cells.low) // cells.step, vectors)
    assert (nearest == ((vectors[:, None] - middles) ** 2).sum(2).argmin(1)).all()
    assert looked_at.mean() < 0.05
