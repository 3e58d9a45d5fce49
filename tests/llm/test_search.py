"""Lexical and vector search against brute-force versions."""

from __future__ import annotations

import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockroom.llm import lexical_search, vector_search

DOCUMENTS = "doc_id long, text string, score string, rank int"


def _expected(documents, items, k=10):
    """Every document scored for every item by the formula."""
    lower = lambda t: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or "")
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(t))
    held = [(i, terms(t)) for i, t in documents if terms(t)]
    n, length = len(held), sum(len(t) for _, t in held)
    sets = [set(t) for _, t in held]
    result = []
    for item, text in items:
        scores = []
        for doc_id, words in held:
            m = 100 - 90 + 90 * len(words) * n // length
            score = 0
            for t in set(terms(text)):
                tf, df = words.count(t), sum(t in s for s in sets)
                if tf:
                    w = math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1)))
                    score += w * (1_000_000_000 * tf // (1000 * tf + 8 * m))
            scores.append((-score, doc_id))
        result += [(item, rank + 1, doc_id, -s) for rank, (s, doc_id) in enumerate(sorted(scores)[:k]) if s < 0]
    return result


def test_lexical_ranks_equal_brute_force(spark):
    rng = random.Random(7)
    words = [f"w{i}" for i in range(150)] + ["ÑandÚ", "Año2", "x"]
    text = lambda n: " ".join(rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=n))
    texts = [text(rng.randrange(1, 120)) for _ in range(400)] + [text(15).upper()] * 25 + [text(20_000)]
    texts += [None, "", " .,-\n", "W1/w2_w3", "w1 " * 500]
    documents = [(1000 - i, t) for i, t in enumerate(texts)] + [(7, "w9 w9")] * 3
    items = [(i, text(rng.randrange(1, 30))) for i in range(30)] + [(90, ""), (91, None), (92, "unknown"), (93, "W5, w5")]
    rows = spark.createDataFrame([(i, t, "extra", 0) for i, t in documents], DOCUMENTS).repartition(3)
    asked = spark.createDataFrame(items, "item_id long, text string")
    found = lexical_search.search_documents(rows, asked).collect()
    assert sorted(map(tuple, found)) == sorted(_expected(documents, items))


def test_lexical_search_in_blocks_and_without_rows(spark, monkeypatch):
    documents = spark.createDataFrame([(1, "a b"), (2, "a"), (None, "a"), (3, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c"), (None, "a")], "item_id long, text string")
    whole = sorted(map(tuple, lexical_search.search_documents(documents, items).collect()))
    assert [row[:3] for row in whole] == [(1, 1, 2), (1, 2, 1), (2, 1, 1)]
    monkeypatch.setattr(lexical_search, "QUERY_CHARACTERS", 1)
    assert sorted(map(tuple, lexical_search.search_documents(documents, items).collect())) == whole
    assert lexical_search.search_documents(documents.limit(0), items).count() == 0
    assert lexical_search.search_documents(documents, items.limit(0)).count() == 0


def test_pair_bounds_are_tighter_than_single_maxima_and_hold():
    places, terms = np.array([0, 1, 1, 2]), np.array([0, 0, 1, 1])
    impacts = np.array([9, 2, 1, 8])
    segment = lexical_search.Segment(np.arange(3), terms, impacts, places, {(0, 1), (0, 0)}, 2)
    assert segment.bounds[0, 1] == 9 and segment.bounds[0, 0] == 9  # the maxima add up to 17
    assert segment.search([(0, 1)], 8)[0].tolist() == [0, 2]
    assert segment.search([(0, 1)], 10)[0].tolist() == []


VECTORS = "vec_id long, embedding array<double>, score string, size string"


def _nearest(vectors, ids, k):
    """All candidates of each query in order of exact products."""
    matrix, result = np.array(vectors), {}
    for i in ids:
        scores = (matrix * matrix[i]).sum(1)
        order = [j for j in np.lexsort((np.arange(len(scores)), -scores)) if j != i][:k]
        result[i] = [(j, scores[j]) for j in order]
    return result


@pytest.mark.parametrize("lengths", ["equal", "mixed"])
def test_nearest_vectors_against_brute_force(spark, monkeypatch, lengths):
    monkeypatch.setattr(vector_search, "PIECE", 500)
    monkeypatch.setattr(vector_search, "QUERIES", 40)
    rng = np.random.default_rng(11)
    centres = rng.normal(size=(40, 24))
    points = centres[rng.integers(0, 40, 3000)] + rng.normal(scale=0.5, size=(3000, 24))
    points[500:1500] = points[500]  # a third are copies
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    if lengths == "mixed":
        points *= rng.uniform(0.2, 3, size=(3000, 1)).round(1)
    vectors = points.tolist()
    rows = [(i, v, "extra", "extra") for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [float("inf")] * 24, [None] * 24]
    rows += [(20 * (i + 200), v, None, None) for i, v in enumerate(odd)] + [(None, vectors[0], None, None), rows[20]]
    found = vector_search.nearest_vectors(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 20 == 0).collect()
    expected = _nearest(vectors, range(0, 3000, 20), 20)
    got = {}
    for row in sorted(found, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(row.query_id, []).append((row.vec_id, row.score))
        assert row.rank == len(got[row.query_id])
        assert row.score == pytest.approx(float(np.dot(points[row.query_id], points[row.vec_id])))
    assert got.keys() == expected.keys() and all(len(x) == 20 for x in got.values())
    assert all(x == sorted(x, key=lambda hit: (-hit[1], hit[0])) for x in got.values())
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in expected[q]}) for q in expected)
    assert hits >= 0.95 * 20 * len(expected)
    if lengths == "equal":
        assert [i for i, _ in got[600]] == list(range(500, 520))  # ties go to the smaller ids


def test_few_or_no_vectors(spark):
    rows = [(0, [1.0, 0.0], "", ""), (20, [2.0, 1.0], "", ""), (3, [-1.0, 0.0], "", ""), (40, [1.0], "", "")]
    table = spark.createDataFrame(rows, VECTORS)
    found = vector_search.nearest_vectors(table, F.col("vec_id") % 20 == 0).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 20, 2.0), (0, 2, 3, -1.0), (20, 1, 0, 2.0), (20, 2, 3, -2.0)]
    assert vector_search.nearest_vectors(table.limit(0), F.lit(True)).count() == 0


def test_chi_square_equals_simulation():
    drawn = (np.random.default_rng(2).normal(size=(200_000, vector_search.AXES)) ** 2).sum(1)
    for x in (2.0, 8.0, 16.0):
        assert vector_search.chi_square(x) == pytest.approx((drawn < x).mean(), abs=0.005)
