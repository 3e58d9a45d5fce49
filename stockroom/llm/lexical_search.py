"""Ranked lexical search of documents, with bounds for pairs of terms (pair-bound MaxScore).

A document scores the sum of its impacts, one for each query term that it holds.  Documents are
read in segments.  A segment's index has, for each query term, the documents that hold it and
their impacts; and for pairs of terms that a query uses together, the highest impact that one
document has from both.  That joint maximum is often well below the sum of the two terms'
maxima, because few documents have both at their best.

A query's pairs are put in order of their bounds.  The weakest pairs whose bounds together stay
below the score of the tenth best document so far can't bring in a document alone, so only
documents of the other pairs are scored; and these are dropped as soon as what is left can't
lift them into the best ten.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.llm.texts import read_table, saved, small

#: A term is a run of characters other than ASCII controls, spaces and punctuation.
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Only these letters are lower-cased.
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
#: Characters of queries that are answered in one pass over the documents.
QUERY_CHARACTERS = 20_000_000
#: Documents of a segment.
SEGMENT = 4_096


def _terms(text: str) -> list[str]:
    return TERM.findall(text.translate(LOWER))


def _postings(documents: DataFrame, terms) -> DataFrame:
    """For each document with a term: ``doc_id``, ``size`` (all its terms, with repeats) and the
    numbers and occurrences of query terms, ``terms`` and ``counts``."""
    names = ["doc_id", "size", "terms", "counts"]
    kinds = [pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64())]

    def run(batches):
        number = terms.value
        for batch in small(batches):
            rows = []
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                words = _terms(text)
                held = Counter(words)
                known = [w for w in held if w in number]
                if words:
                    rows.append((doc_id, len(words), [number[w] for w in known], [held[w] for w in known]))
            columns = zip(*rows) if rows else ([] for _ in kinds)
            yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds)], names)

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where(
        "doc_id is not null and text is not null").mapInArrow(
        run, "doc_id long, size long, terms array<int>, counts array<long>")


def pairs_of(terms: list[int], weights: np.ndarray) -> list[tuple[int, int]]:
    """A query's terms in pairs of neighbours by weight; an odd one is paired with itself."""
    terms = sorted(terms, key=lambda t: (weights[t], t))
    return [(terms[i], terms[min(i + 1, len(terms) - 1)]) for i in range(0, len(terms), 2)]


class Segment:
    """Index of some documents: terms' documents and impacts, and joint maxima of pairs."""

    def __init__(self, ids, terms, impacts, places, pairs, n_terms: int):
        self.ids = ids
        order = np.argsort(terms, kind="stable")
        self.places, self.impacts = places[order], impacts[order]
        self.starts = np.searchsorted(terms[order], np.arange(n_terms + 1))
        own = np.zeros(len(ids), np.int64)
        self.bounds = {}
        for a, b in pairs:
            (at_a, from_a), (at_b, from_b) = self.postings(a), self.postings(b)
            own[at_a] = from_a
            joint = own[at_b] + from_b if a != b else from_b
            self.bounds[a, b] = max(from_a.max(initial=0), joint.max(initial=0))
            own[at_a] = 0

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        span = slice(self.starts[term], self.starts[term + 1])
        return self.places[span], self.impacts[span]

    def search(self, pairs: list[tuple[int, int]], least: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of all documents that score ``least`` (1 or more) or higher."""
        bounds = sorted((self.bounds[p], p) for p in pairs if self.bounds[p])
        below = np.cumsum([0, *(b for b, _ in bounds)])
        scores, found = np.zeros(len(self.ids), np.int64), None
        for k in range(len(bounds) - 1, -1, -1):
            if below[k + 1] < least and found is None:  # the rest can't bring in a document alone
                found = np.nonzero(scores)[0]
            if found is not None:
                found = found[scores[found] + below[k + 1] >= least]
                if not len(found):
                    return found, found
            for term in set(bounds[k][1]):
                at, impacts = self.postings(term)
                scores[at] += impacts
        found = np.nonzero(scores)[0] if found is None else found
        found = found[scores[found] >= least]
        return found, scores[found]


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _ranked(postings: DataFrame, queries, k: int) -> DataFrame:
    """The ``k`` best documents of each query among those that a task reads."""
    def run(batches):
        items, pairs, weights, n_docs, n_terms = queries.value
        wanted = set().union(*pairs)
        best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in items]
        for batch in batches:
            for i in range(0, batch.num_rows, SEGMENT):
                ids, sizes, terms, counts = batch.slice(i, SEGMENT).columns
                places = np.repeat(np.arange(len(ids)), np.diff(terms.offsets.to_numpy()))
                terms, counts = terms.flatten().to_numpy(), counts.flatten().to_numpy()
                length = 10 + 90 * sizes.to_numpy() * n_docs // n_terms
                impacts = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * length[places]))
                segment = Segment(ids.to_numpy(), terms, impacts, places, wanted, len(weights))
                for q, (held, scores) in enumerate(best):
                    at, found = segment.search(pairs[q], max(1, scores[-1] if len(scores) == k else 1))
                    if len(at):
                        best[q] = _best(np.r_[held, segment.ids[at]], np.r_[scores, found], k)
        rows = [(item, d, s) for item, (ids, scores) in zip(items, best) for d, s in zip(ids, scores)]
        yield pa.RecordBatch.from_arrays([pa.array(list(c), pa.int64()) for c in zip(*rows)] if rows else
                                         [pa.array([], pa.int64())] * 3, ["item_id", "doc_id", "score"])

    return postings.mapInArrow(run, "item_id long, doc_id long, score long")


def search_documents(documents: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents (``doc_id``, ``text``) that score highest for each item (``item_id``, ``text``).

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``; equal scores rank by doc_id, and
    documents that share no term with an item aren't listed.  Scores are whole numbers: rare terms
    weigh more, and occurrences count less the more there are and the longer the document is.

    Rows without id are left out, and NULL and empty texts have no terms.  Repeated rows of
    documents are documents of their own; of items with equal ids, the first text by order counts.
    Items are answered in blocks of bounded size, with a pass over the documents for each.
    """
    spark = documents.sparkSession
    items = items.where("item_id is not null").groupBy(F.col("item_id").cast("long").alias("item_id")).agg(
        F.coalesce(F.min("text"), F.lit("")).alias("text"))
    characters = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = characters // QUERY_CHARACTERS + 1
    result = None
    for block in range(blocks):
        texts = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id").collect()
        sets = [set(_terms(row["text"])) for row in texts]
        terms = {t: i for i, t in enumerate(sorted(set().union(*sets)))}
        postings = saved(_postings(documents, spark.sparkContext.broadcast(terms)), "postings")
        n_docs, n_terms = postings.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
        weights = np.zeros(len(terms), np.int64)
        for term, n in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1)))
        pairs = [pairs_of([terms[t] for t in held], weights) for held in sets]
        queries = spark.sparkContext.broadcast(([row["item_id"] for row in texts], pairs, weights, n_docs, n_terms))
        found = _ranked(postings, queries, k)
        result = found if result is None else result.union(found)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (result.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for each item of ``benchmark``."""
    return search_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
