"""Vector and phrase operators against plain versions of themselves, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from shopfloor.llm import phrases, similar_vectors, vector_codes

VECTORS = "vec_id long, embedding array<float>, label int, hash_a string, links int, part int"


def with_extras(rows):
    return [(*row, "extra", 7, 3) for row in rows]


@pytest.fixture(scope="module")
def vectors():
    """Groups of near copies, equal vectors, and odd rows."""
    random = np.random.default_rng(3)
    rows, number = [], 0
    for label in (0, 1, None):
        for center in random.normal(size=(12, 16)):
            for spread in (0.0, 0.0, 0.02, 0.05, 0.07, 0.2):
                rows.append((number, (center + spread * random.normal(size=16)).astype(np.float32).tolist(), label))
                number += 1
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [math.nan] + [1.0] * 15, [math.inf] + [1.0] * 15]
    rows += [(number + i, v, 0) for i, v in enumerate(odd)]
    return [*rows, (number + 50, rows[0][1], 1), rows[3], (None, rows[3][1], 0), (number + 51, [1e-30] * 16, 1), (number + 52, [2e30] * 16, 1)]


def sound(vector) -> bool:
    return bool(vector) and all(x is not None and math.isfinite(x) for x in vector)


def linked_by_hand(rows, least):
    usable = [sound(v) and any(v) and label is not None for _, v, label in rows]
    links = defaultdict(set)
    for i, (_, a, label) in enumerate(rows):
        for j, (_, b, other) in enumerate(rows[:i]):
            if usable[i] and usable[j] and label == other and len(a) == len(b):
                x, y = np.array(a, float), np.array(b, float)
                if x @ y / (np.linalg.norm(x) * np.linalg.norm(y)) >= least:
                    links[i].add(j)
                    links[j].add(i)
    expected = []
    for i, row in enumerate(rows):
        reached, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - reached
            reached |= new
            todo += new
        smallest = min((rows[k][0] for k in reached if rows[k][0] is not None), default=None)
        expected.append((row[0], len(links[i]), smallest, smallest is None or row[0] == smallest))
    return expected


@pytest.mark.parametrize("block", [4096, 7])
def test_similar_vectors(spark, vectors, monkeypatch, block):
    monkeypatch.setattr(similar_vectors, "BLOCK", block)
    found = similar_vectors.find_similar_vectors(spark.createDataFrame(with_extras(vectors), VECTORS)).collect()
    expected = linked_by_hand(vectors, similar_vectors.SIMILARITY)
    assert Counter(map(tuple, found)) == Counter(expected)
    assert any(n > 2 for _, n, *_ in expected)


def test_rounding_bounds_hold_for_long_vectors():
    random = np.random.default_rng(0)
    left = random.normal(size=(300, 1500))
    right = left + random.normal(size=left.shape) * np.linspace(0.1, 0.3, 300)[:, None]
    a, b = similar_vectors.Codes(left), similar_vectors.Codes(right)
    cosines = (left / np.linalg.norm(left, axis=1)[:, None]) @ (right / np.linalg.norm(right, axis=1)[:, None]).T
    assert (similar_vectors.linked_pairs(a, b, 0.98) == (cosines >= 0.98)).all()


def codes_by_hand(rows):
    kept = [(i, [math.floor(4096 * x) for x in v], label) for i, v, label in rows if sound(v)]
    order = sorted(kept, key=lambda r: (r[0] is None, r[0] or 0))
    width = len(order[0][1]) // 8
    cut = lambda v, p: v[p * width : (p + 1) * width]
    books = [[cut(v, p) for _, v, _ in order[:16]] for p in range(8)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    best = lambda v, p: min((far(cut(v, p), e), k) for k, e in enumerate(books[p]))
    for _ in range(6):
        groups = defaultdict(list)
        for _, v, _ in kept:
            for p in range(8):
                groups[p, best(v, p)[1]].append(cut(v, p))
        for (p, k), members in groups.items():
            books[p][k] = [sum(column) // len(members) for column in zip(*members)]
    found = [(i, "".join(f"{best(v, p)[1]:02x}" for p in range(8)), sum(best(v, p)[0] for p in range(8)), label) for i, v, label in kept]
    total = Counter()
    for _, _, error, label in found:
        total[label] += error
    sha = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    return [(i, code, error, total[label], sha) for i, code, error, label in found]


@pytest.mark.parametrize("block", [512, 3])
def test_vector_codes(spark, vectors, monkeypatch, block):
    monkeypatch.setattr(vector_codes, "BLOCK", block)
    rows = [r for r in vectors if not (sound(r[1]) and max(map(abs, r[1])) > 100)]
    got = vector_codes.compress_vectors(spark.createDataFrame(with_extras(rows), VECTORS)).collect()
    assert Counter(map(tuple, got)) == Counter(codes_by_hand(rows))


def test_vector_codes_of_few_and_of_unfit_vectors(spark):
    few = [(i, [float(i), 0.0] * 4, None) for i in range(3)]
    got = vector_codes.compress_vectors(spark.createDataFrame(with_extras(few + [(9, [1.0], 1)]), VECTORS)).collect()
    assert Counter(map(tuple, got)) == Counter(codes_by_hand(few))
    for unfit in ([1.0] * 7, [1e30] * 8):
        with pytest.raises(ValueError):
            vector_codes.compress_vectors(spark.createDataFrame(with_extras([(1, unfit, 1)]), VECTORS))


@pytest.mark.parametrize("axes, bits", [(2, 4), (3, 3), (5, 2)])
def test_neighbours_on_the_curve_touch(axes, bits):
    cells = np.array(np.meshgrid(*[range(2**bits)] * axes)).reshape(axes, -1).T
    places = vector_codes.hilbert_places(cells, bits)
    assert len(set(places)) == len(cells)
    walk = cells[sorted(range(len(cells)), key=places.__getitem__)]
    assert (np.abs(np.diff(walk, axis=0)).sum(axis=1) == 1).all()


def phrases_by_hand(rows, least, most):
    total, times = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for size in range(1, 6):
                for i in range(len(words) - size + 1):
                    times[lang, tuple(words[i : i + size])] += 1
    strong = defaultdict(list)
    candidates = {k: a for k, a in times.items() if a >= least and len(k[1]) > 1}
    for (lang, words), a in candidates.items():
        cut = min((1000 * a * total[lang] // (times[lang, words[:k]] * times[lang, words[k:]]), k) for k in range(1, len(words)))
        inside = any(
            other == lang and len(longer) > len(words) and b >= a
            and any(longer[i : i + len(words)] == words for i in range(len(longer) - len(words) + 1))
            for (other, longer), b in candidates.items()
        )
        if not inside:
            strong[lang].append((-cut[0], -a, " ".join(words), times[lang, words[: cut[1]]], times[lang, words[cut[1] :]]))
    return [
        (lang, rank, phrase, -a, l, r, total[lang], -score)
        for lang, found in strong.items()
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found, key=lambda f: (f[0], f[1], f[2].encode()))[:most], 1)
    ]


def test_phrases(spark, monkeypatch):
    monkeypatch.setattr(phrases, "CAPACITY", 50)
    monkeypatch.setattr(phrases, "_BYTES_AT_ONCE", 200)
    monkeypatch.setattr(phrases, "_BYTES_PER_SLOT", 5000)
    random = np.random.default_rng(5)
    words = ["The", "old", "mill", "été", "by\x0bthe", "river,", "Z\x1c", "stands.", "a", "a\ta", "b", "\U0001f600", "still", " ", "c  d"]
    weights = np.arange(len(words), 0, -1.0) ** 1.5
    texts = [" ".join(random.choice(words, random.integers(0, 60), p=weights / weights.sum())) for _ in range(150)]
    rows = [(random.choice(["en", "fr", None]), t) for t in texts] + [("en", None), ("de", ""), ("es", "a b"), (None, "old mill " * 40)]
    docs = spark.createDataFrame([(None if i == 3 else i, l, t, 1, 2) for i, (l, t) in enumerate(rows)], "doc_id long, lang string, text string, n int, size int")
    found = phrases.find_phrases(docs, threshold=8, most=25).collect()
    expected = phrases_by_hand(rows, 8, 25)
    assert len(expected) > 40
    assert sorted(map(tuple, found)) == sorted(expected)


def test_every_frequent_hash_survives():
    random = np.random.default_rng(1)
    often = np.repeat(np.arange(300), random.integers(30, 200, 300))
    drawn = random.permutation(np.concatenate([often, random.integers(300, 10**6, 200_000)])).astype(np.uint64)
    enough = len(drawn) // 50 + 1
    summary = phrases.Summary(threshold=50, capacity=enough)
    for part in np.array_split(drawn, 300):
        summary.add(*np.unique(part, return_counts=True))
    hashes, counts = np.unique(drawn, return_counts=True)
    assert set(hashes[counts >= 50]) <= set(summary.frequent())
    assert summary.capacity == enough and len(summary.hashes) <= enough < len(hashes) / 30


def test_empty_tables(spark):
    for operator in (similar_vectors.find_similar_vectors, vector_codes.compress_vectors):
        assert operator(spark.createDataFrame([], VECTORS)).count() == 0
    assert phrases.find_phrases(spark.createDataFrame([], "doc_id long, lang string, text string")).count() == 0
