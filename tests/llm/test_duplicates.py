"""Near duplicates of texts and vectors against brute-force versions."""

from __future__ import annotations

import os
import random

import numpy as np
import pandas as pd

from stockroom.llm import near_duplicates, vector_duplicates

TEXTS = "doc_id long, text string, lang string, value long, place long"


def _components(ids, linked):
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def _shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _texts():
    """Made-up texts: a group of edited copies, a chain, shared passages, odd rows."""
    rng = random.Random(3)
    words = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    origin, passage = words(120), words(60)
    texts = [" ".join(origin)] * 5
    for edits in [1] * 25 + [2] * 15 + [4] * 10:
        copy = list(origin)
        for _ in range(edits):
            copy[rng.randrange(120)] = f"edit{rng.randrange(10**6)}"
        texts.append(" ".join(copy))
    chain = list(words(100))
    for i in range(6):  # each is like the one before, the ends are not alike
        chain = chain[4:] + words(4)
        texts.append(" ".join(chain))
    texts += [" ".join(words(40) + passage) for _ in range(30)]
    return texts + [None, "", " \n\t", "One two", "one TWO", "one two three", "x " * 3000, "y" * 100_000]


def test_text_components_equal_brute_force(spark):
    texts = _texts()
    rows = [(i, t, None, 1, 2) for i, t in enumerate(texts)]
    sets = [_shingles(t) for t in texts]
    for percent in (80, 85):
        linked = [(a, b) for a in range(len(sets)) for b in range(a)
                  if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
        expected = _components(range(len(texts)), linked)
        found = near_duplicates.near_duplicates(spark.createDataFrame(rows, TEXTS), percent).collect()
        assert {r.doc_id: r.component_id for r in found} == expected
        assert all(r.n_shingles == len(sets[r.doc_id]) and r.kept == (r.doc_id == r.component_id) for r in found)


def test_repeated_and_unnamed_texts(spark):
    text = "a b c d e f g"
    rows = [(4, text), (4, text), (None, text), (None, "only here"), (5, None)]
    documents = spark.createDataFrame([(i, t, None, 0, 0) for i, t in rows], TEXTS)
    found = near_duplicates.near_duplicates(documents).collect()
    assert sorted(((r.doc_id, r.component_id, r.kept) for r in found), key=str) == sorted(
        [(4, 4, True), (4, 4, True), (None, 4, False), (None, None, True), (5, 5, True)], key=str)
    kept = near_duplicates.without_near_duplicates(documents.where("doc_id is not null"))
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == [4, 5]
    assert near_duplicates.near_duplicates(documents.limit(0)).count() == 0


def test_equal_ids_of_different_texts_stay_apart(spark):
    one, two = "a b c d e f g h", "k l m n o p q r"
    rows = [(1, one), (1, two), (2, two), (3, one), (3, "unlike all others"), (None, "no id"), (None, "nor this")]
    documents = spark.createDataFrame([(i, t, None, 0, 0) for i, t in rows], TEXTS)
    kept = near_duplicates.without_near_duplicates(documents).collect()
    assert sorted(((r.doc_id, r.text) for r in kept), key=str) == sorted(
        [(1, one), (1, two), (3, "unlike all others"), (None, "no id"), (None, "nor this")], key=str)


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(40, 12))
    near = np.repeat(base[:8], 12, 0) + rng.normal(scale=0.12, size=(96, 12))
    vectors = [list(map(float, v)) for v in np.r_[base, near, base[:3], base[:3] * 1e-200]]
    rows = [(i, v, i % 2 if i < 40 else 0) for i, v in enumerate(vectors)]
    n = len(rows)
    odd = [None, [], [0.0] * 12, [float("nan")] * 12, [None] * 12, [1.0] * 8]
    rows += [(n + i, v, 0) for i, v in enumerate(odd)] + [(n + 6, vectors[0], None)]
    unit = np.array(vectors)
    unit /= np.abs(unit).max(1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows[:n]])
    links = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(links, False)
    assert links.sum() > 100
    roots = _components(range(len(rows)), np.argwhere(links).tolist())
    expected = {i: (int(links[i].sum()) if i < n else 0, roots[i]) for i in range(len(rows))}
    schema = "vec_id long, embedding array<double>, label int"
    found = vector_duplicates.near_duplicate_vectors(spark.createDataFrame(rows, schema)).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == expected
    assert vector_duplicates.near_duplicate_vectors(spark.createDataFrame([], schema)).count() == 0


def test_vectors_are_dealt_once_for_each_piece(spark, monkeypatch):
    rng = np.random.default_rng(8)
    base = rng.normal(size=(60, 16)).astype("float32")
    vectors = np.r_[base, np.repeat(base[:20], 6, 0) + rng.normal(scale=0.08, size=(120, 16)).astype("float32")]
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    links = unit @ unit.T >= 0.98
    np.fill_diagonal(links, False)
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)],
                                  "vec_id long, embedding array<float>, label int")
    dealt, deal = [], vector_duplicates.meetings
    monkeypatch.setattr(vector_duplicates, "meetings", lambda rows: dealt.append(deal(rows)) or dealt[-1])
    for piece, pieces in ((vector_duplicates.PIECE, 1), (60, 3)):
        monkeypatch.setattr(vector_duplicates, "PIECE", piece)
        found = vector_duplicates.near_duplicate_vectors(table).collect()
        assert {r.vec_id: r.n_links for r in found} == dict(enumerate(links.sum(1).tolist()))
        assert {r.vec_id: r.component_id for r in found} == _components(range(180), np.argwhere(links).tolist())
        assert dealt[-1].count() == pieces * 180


def test_vector_blocks_find_all_links_with_few_cosines():
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    table = pd.read_parquet(f"{folder}/embeddings.parquet").dropna()
    budget, pairs, taken = 0.04, 0, 0
    for _, rows in table.groupby("label"):
        x = np.stack(rows["embedding"]).astype(float)
        x = x[np.isfinite(x).all(1) & x.any(1)]
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        turned = x @ vector_duplicates.rotation(x.shape[1])
        found = []
        for number in range(vector_duplicates.BLOCKS):
            part = turned[:, 8 * number : 8 * number + 8]
            taken += len(vector_duplicates.near_pairs(part, part, budget / 8)[0])
            found += zip(*vector_duplicates.linked_pairs(x, x, number, budget, 0.98))
        assert sorted(found) == list(zip(*np.nonzero(x @ x.T >= 0.98)))
        pairs += len(x) ** 2
    assert taken < pairs / 5
