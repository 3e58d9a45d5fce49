"""Near-duplicate documents by bottom-k sketches of their word shingles.

One hash function orders the shingles of all texts.  The k smallest hashes of a text are
its sketch.

1. Texts with equal shingle sets form a class; one text stands for each class.
2. Inverted lists of the retained hashes show how much of each sketch occurs in other
   sketches.  Similar texts share most of their sketches, so a text whose sketch is mostly
   its own has no partner and goes no further.
3. The remaining texts get inverted lists of their rarest shingles, as many as two texts
   cannot both lack if they are similar.  First each text is compared with the leader of
   each of its lists; that already joins most groups of copies.  Then only texts that are
   still in different components are compared, so that a large group does not give all
   its pairs.
4. The sketch of a candidate pair's union, made of its two sketches, estimates its
   similarity.  Pairs that may be similar are then compared on their full sets.
"""

from __future__ import annotations

import math

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.llm.graph import components
from stockroom.llm.texts import map_texts, read_table, saved, word_hashes

#: Odd 64-bit multipliers for the words of a shingle, from the golden ratio's digits.
_STEP = 0x9E3779B97F4A7C15
#: Ids that may be broadcast: at 16 bytes each, 32 MB.
BROADCAST_IDS = 2_000_000


def shingle_hasher(width: int):
    """Function from UTF-8 text to the sorted distinct 64-bit hashes of its shingles."""
    hashes = word_hashes()
    factors = [np.uint64(_STEP * (2 * i + 1) % 2**64) for i in range(width)]

    def shingles(text: bytes) -> np.ndarray:
        words = text.lower().split()
        if not words:
            return np.empty(0, np.int64)
        h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
        k = min(width, len(h))
        n = len(h) - k + 1
        mixed = np.full(n, k, np.uint64)
        for i in range(k):
            mixed += h[i : i + n] * factors[i]
        mixed ^= mixed >> np.uint64(31)
        mixed *= np.uint64(0xBF58476D1CE4E5B9)
        mixed ^= mixed >> np.uint64(32)
        return np.unique(mixed.view(np.int64))

    return shingles


def _sketches(documents: DataFrame, width: int, k: int) -> DataFrame:
    def start():
        shingles = shingle_hasher(width)

        def sketch(text):
            s = shingles(text)
            return len(s), xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None, s[:k]

        return sketch

    return map_texts(documents, start, "n long, content binary, sketch array<long>", binary=True)


def _full_sets(documents: DataFrame, width: int) -> DataFrame:
    """Shingle sets with a 256-bit signature: bit i is the parity of the hashes that fall on it."""
    def start():
        shingles = shingle_hasher(width)

        def full(text):
            s = shingles(text)
            parity = np.bincount(s & 255, minlength=256).astype(np.uint8) & 1
            return len(s), s, *np.packbits(parity).view(np.int64).tolist()

        return full

    return map_texts(documents, start, "n long, shingles array<long>, "
                     "p0 long, p1 long, p2 long, p3 long", binary=True)


def _possible(percent: int):
    """Whether rows x and y of one inverted list can belong to similar sets.

    Sizes and the places of the shared shingle bound the overlap from above; the parity
    signatures bound the number of differing shingles from below.
    """
    total = F.col("x.n") + F.col("y.n")
    overlap = F.least(F.col("x.n") - F.col("x.place"), F.col("y.n") - F.col("y.place"))
    differing = sum(F.bit_count(F.col(f"x.p{i}").bitwiseXOR(F.col(f"y.p{i}"))) for i in range(4))
    return ((100 + percent) * overlap >= percent * total) & (
        (100 + percent) * differing <= (100 - percent) * total)


def _likely(k: int, share: float) -> Column:
    """Whether the sketches of sets sa and sb hold ``share`` or more of their union's sketch in common.

    The k smallest hashes of both sketches are the sketch of the union, a random sample of it.
    """
    a, b = F.slice("sa", 1, k), F.slice("sb", 1, k)
    union = F.slice(F.sort_array(F.array_union(a, b)), 1, k)
    common = F.size(F.array_intersect(union, F.array_intersect(a, b)))
    return common >= F.floor(share * F.size(union))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int, k: int, share: float) -> DataFrame:
    """Pairs (a, b) that are likely by their sketches and whose full sets are similar."""
    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"s{name}"))
    common = F.size(F.array_intersect("sa", "sb"))
    return (pairs.distinct().join(side("a"), "a").join(side("b"), "b")
            .where(_likely(k, share))
            .where(100 * common >= percent * (F.size("sa") + F.size("sb") - common))
            .select("a", "b").distinct())


def near_duplicates(documents: DataFrame, percent: int = 80, width: int = 5,
                    k: int = 64) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns one row for each row of ``documents``: ``doc_id``, ``n_shingles``,
    ``component_id`` (smallest doc_id that links reach) and ``kept`` (it is that document).
    Words are lower-cased in ASCII; a text with fewer than ``width`` words is one shingle.

    A text that is NULL or has no words has no shingles and links with nothing.  Rows that
    repeat a doc_id and its text get the same result each.  A row without doc_id joins its
    exact copies only; without any it has a NULL component and is kept.

    All similar pairs are confirmed on full sets.  A pair is missed only if its sketches
    overlap six standard deviations less than expected, about once in a million pairs
    that lie right at the threshold.
    """
    similarity = percent / 100
    share = similarity - 6 * math.sqrt(similarity * (1 - similarity) / k)
    sketches = saved(_sketches(documents, width, k), "near_duplicates")

    classes = (sketches.where("content is not null").groupBy("content")
               .agg(F.min("doc_id").alias("leader"), F.first("sketch").alias("sketch")))
    classes = classes.where("leader is not null")
    retained = classes.select("leader", F.size("sketch").alias("size"), F.explode("sketch").alias("value"))
    shared = retained.groupBy("value").agg(F.count("*").alias("texts")).where("texts > 1")
    suspects = (retained.join(shared, "value").groupBy("leader", "size").count()
                .where(F.col("count") >= F.greatest(F.lit(1), F.floor(share * F.col("size"))))
                .select(F.col("leader").alias("doc_id")).distinct())
    suspects = saved(suspects, "near_duplicates")
    if suspects.count() <= BROADCAST_IDS:
        suspects = F.broadcast(suspects)
    sets = saved(_full_sets(documents.select("doc_id", "text").join(suspects, "doc_id", "left_semi"), width),
                 "near_duplicates")

    links = _links(sets, percent, k, share)
    roots = components(links)
    own = (sketches.where("content is not null").groupBy("content").agg(F.min("doc_id").alias("leader"))
           .join(roots.withColumnRenamed("node", "leader"), "leader", "left")
           .select("content", F.coalesce("root", "leader").alias("found")))
    component = F.when(F.col("content").isNull(), F.col("doc_id")).otherwise(F.col("found"))
    return (sketches.select("doc_id", "n", "content").join(own, "content", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def without_near_duplicates(documents: DataFrame, percent: int = 80) -> DataFrame:
    """Rows of ``documents`` without near copies: of each group the smallest doc_id stays.

    Of rows that repeat both doc_id and text, one stays.  Rows with equal doc_id and different
    texts, or without doc_id, are documents of their own.  All columns are kept.
    """
    key = F.xxhash64("doc_id", "text", F.md5("text"))
    keyed = documents.select(F.col("doc_id").alias("_doc"), key.alias("doc_id"), "text")
    groups = near_duplicates(keyed, percent).select("doc_id", "component_id").distinct()
    # Each group's first document; NULL comes last.
    first = F.min(F.struct(F.col("_doc").isNull().alias("unnamed"), "_doc", "doc_id"))["doc_id"]
    kept = (keyed.drop("text").join(groups, "doc_id").groupBy("component_id").agg(first.alias("_key"))
            .select("_key"))
    same = Window.partitionBy("_key").orderBy("_key")
    return (documents.withColumn("_key", key).join(kept, "_key", "left_semi")
            .withColumn("_copy", F.row_number().over(same)).where("_copy = 1").select(documents.columns))


def _links(sets: DataFrame, percent: int, k: int, share: float) -> DataFrame:
    """Links that connect all similar sets: not every pair, but every component."""
    values = sets.select("doc_id", "n", F.explode("shingles").alias("value"))
    shared = values.groupBy("value").agg(F.count("*").alias("texts")).where("texts > 1")
    by_text = Window.partitionBy("doc_id", "n")
    rare = by_text.orderBy("texts", "value")
    # Shingles of one text only come first; they are counted, not listed.
    place = F.col("n") - F.count("*").over(by_text) + F.row_number().over(rare) - 1
    needed = F.floor((F.col("n") * (100 - percent)) / 100) + 1
    lists = (values.join(shared, "value").withColumn("place", place).where(F.col("place") < needed)
             .select("doc_id", "n", "value", "place"))
    lists = saved(lists.join(sets.drop("shingles"), ["doc_id", "n"]), "near_duplicates")

    leaders = lists.groupBy("value").agg(F.min(F.struct(
        "place", "doc_id", "n", "p0", "p1", "p2", "p3")).alias("l")).select("value", "l.*")
    pairs = (lists.alias("x").join(leaders.alias("y"), "value")
             .where((F.col("x.doc_id") != F.col("y.doc_id")) & _possible(percent))
             .select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")))
    first = saved(_confirmed(pairs, sets, percent, k, share), "near_duplicates")
    roots = components(first)

    placed = lists.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
        "root", F.coalesce("root", "doc_id"))
    main = placed.groupBy("value").agg(F.min_by("root", F.struct("place", "doc_id")).alias("main"),
                                       F.min("root").alias("low"), F.max("root").alias("high"))
    placed = saved(placed.join(main.where("low <> high").select("value", "main"), "value"),
                   "near_duplicates")
    x, y = placed.where("root <> main").alias("x"), placed.alias("y")
    apart = (F.col("x.root") != F.col("y.root")) & (
        (F.col("y.root") == F.col("y.main")) | (F.col("x.doc_id") < F.col("y.doc_id")))
    pairs = x.join(y, (F.col("x.value") == F.col("y.value")) & apart & _possible(percent)).select(
        F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b"))
    return first.union(_confirmed(pairs, sets, percent, k, share))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of ``documents`` at a similarity of 0.85 over 5-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), percent=85)
