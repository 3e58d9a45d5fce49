"""Near-duplicate vectors by a pigeonhole join over subspaces.

The squared distance of two unit vectors is 2 - 2 cos.  After a rotation, their coordinates
are split into blocks.  If the distance is within a budget, then in at least one block it is
within that block's share of the budget.  So a range join over each block finds all pairs:
with vectors in the order of the block's first coordinate, each meets only those within range.
The distance in the block picks the pairs whose cosine is then taken.

Each label's vectors are dealt into large pieces, and each two pieces meet in one task, which
joins them over all blocks.  So a vector is shuffled once for each piece of its label.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockroom.llm.graph import components
from stockroom.llm.texts import read_table, saved

BLOCKS = 8
#: Vectors of a piece: what a task holds of one side, packed.
PIECE = 131_072
#: Vectors of one side that are compared at a time.
COMPARED = 1_024
#: Pairs whose cosines are taken at a time.
VERIFIED = 65_536
#: Links that a task keeps before it reduces them to one for each vector.
KEPT_LINKS = 2_000_000


@cache
def rotation(size: int) -> np.ndarray:
    """A fixed random rotation; spreads differences evenly over the blocks."""
    q, r = np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))
    return q * np.sign(np.diag(r))


def _blocks(size: int) -> list[slice]:
    edges = np.linspace(0, size, min(BLOCKS, size) + 1).astype(int)
    return [slice(a, b) for a, b in zip(edges, edges[1:])]


def _unit(x: np.ndarray) -> np.ndarray:
    x = x.astype(np.float64)
    x /= np.abs(x).max(1, keepdims=True)  # squares of very large or small values stay finite
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def near_pairs(p: np.ndarray, q: np.ndarray, budget: float) -> tuple[np.ndarray, np.ndarray]:
    """Places of the rows of ``p`` and ``q`` whose squared distance is within ``budget``."""
    one = lambda x: np.ones((len(x), 1))
    square = lambda x: (x * x).sum(1, keepdims=True)
    apart = np.hstack([p, square(p), one(p)]) @ np.hstack([-2 * q, one(q), square(q)]).T
    return np.divmod(np.flatnonzero(apart <= budget), max(1, len(q)))


def _share(block: slice, size: int, budget: float) -> float:
    return budget * (block.stop - block.start) / size + 1e-9


def linked_pairs(x: np.ndarray, y: np.ndarray, number: int, budget: float,
                 least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of unit vectors with a cosine of ``least`` or more that block ``number`` is the
    first to find.  Only pairs within the block's share of the budget have their cosine taken."""
    size = x.shape[1]
    *earlier, own = _blocks(size)[: number + 1]
    turn = rotation(size)
    # A little wider, as the loop below decides all blocks by the same arithmetic.
    found = near_pairs(x @ turn[:, own], y @ turn[:, own], _share(own, size, budget) + 1e-9)
    linked = []
    for start in range(0, len(found[0]), VERIFIED):
        a, b = (places[start : start + VERIFIED] for places in found)
        linking = np.einsum("ij,ij->i", x[a], y[b]) >= least
        a, b = a[linking], b[linking]
        apart = ((x[a] - y[b]) @ turn) ** 2
        near = lambda block: apart[:, block].sum(1) <= _share(block, size, budget)
        new = near(own)
        for block in earlier:
            new &= ~near(block)
        linked.append((a[new], b[new]))
    none = np.zeros(0, np.int64)
    return tuple(np.concatenate([none, *side]) for side in zip(*linked)) if linked else (none, none)


def joined_pairs(x: np.ndarray, y: np.ndarray | None, budget: float, least: float):
    """Places of all linked vectors of ``x`` and ``y``, or within ``x``, each pair once, some at a time."""
    within, size = y is None, x.shape[1]
    y = x if within else y
    for number, block in enumerate(_blocks(size)):
        axis = rotation(size)[:, block.start]
        first = lambda z: np.concatenate([_unit(z[i : i + PIECE // 8]) @ axis for i in range(0, len(z), PIECE // 8)])
        p, q = first(x), first(y)
        left, right = np.argsort(p, kind="stable"), np.argsort(q, kind="stable")
        p, q = p[left], q[right]
        reach = np.sqrt(_share(block, size, budget)) + 1e-6
        for i in range(0, len(p), COMPARED):
            rows = left[i : i + COMPARED]
            units = _unit(x[rows])
            low, high = np.searchsorted(q, [p[i] - reach, p[i + len(rows) - 1] + reach])
            for j in range(i if within else low, high, COMPARED):
                others = right[j : min(j + COMPARED, high)]
                a, b = linked_pairs(units, _unit(y[others]), number, budget, least)
                if within and i == j:
                    a, b = a[a < b], b[a < b]
                if len(a):
                    yield rows[a], others[b]


def _stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Link each node to the least one that it reaches over the links ``a`` to ``b``."""
    nodes, places = np.unique(np.r_[a, b], return_inverse=True)
    one, two, root = places[: len(a)], places[len(a):], np.arange(len(nodes))
    while True:
        least = root.copy()
        np.minimum.at(least, one, root[two])
        np.minimum.at(least, two, root[one])
        if (least == root).all():
            return nodes, nodes[root]
        root = least[least]


def _compare(kind: str, budget: float, least: float):
    def compare(key, rows: pd.DataFrame) -> pd.DataFrame:
        size, i, j = (int(k) for k in key[1:])
        ids, copies = rows["vec_id"].to_numpy(), rows["copies"].to_numpy()
        vectors = np.frombuffer(b"".join(rows["vector"]), kind).reshape(len(rows), -1)
        one, two = (np.flatnonzero(rows["piece"] == piece) for piece in (i, j))
        links, nodes, roots, waiting = np.zeros(len(ids), np.int64), [], [], 0
        for a, b in joined_pairs(vectors[one], None if i == j else vectors[two], budget, least):
            a, b = one[a], two[b]
            other = ids[a] != ids[b]
            a, b = a[other], b[other]
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            node, root = _stars(ids[a], ids[b])
            nodes, roots, waiting = [*nodes, node], [*roots, root], waiting + len(node)
            if waiting > KEPT_LINKS:
                node, root = _stars(np.concatenate(nodes), np.concatenate(roots))
                nodes, roots, waiting = [node], [root], 0
        none = np.zeros(0, np.int64)
        node, root = _stars(np.concatenate([none, *nodes]), np.concatenate([none, *roots]))
        linked = links > 0
        return pd.DataFrame({"vec_id": np.r_[node, ids[linked]], "root": np.r_[root, ids[linked]],
                             "links": np.r_[np.zeros(len(node), np.int64), links[linked]]})

    return compare


def meetings(vectors: DataFrame) -> DataFrame:
    """Each vector once for every piece that its own piece meets, in the group of both (``i`` and ``j``).

    ``vectors`` has, besides the columns kept, the number of ``pieces`` of its label.
    """
    dealt = vectors.withColumn("piece", F.pmod(F.xxhash64("vec_id"), "pieces").cast("int"))
    return dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))).select(
        "label", "size", F.least("piece", "other").alias("i"), F.greatest("piece", "other").alias("j"),
        "piece", "vec_id", "copies", "vector")


def near_duplicate_vectors(embeddings: DataFrame, cosine: float = 0.98) -> DataFrame:
    """Link vectors with equal labels whose cosine is ``cosine`` or more.

    ``embeddings`` has ``vec_id``, ``embedding`` and ``label``.  Returns one row for each of its
    rows: ``vec_id``, ``n_links`` (other rows linked directly), ``component_id`` (smallest vec_id
    that links reach) and ``kept`` (it is that vector).  All links are found and counted; cosines
    are computed in double precision.

    Vectors that are NULL, empty or zero, or hold NULL or non-finite components, and vectors
    without label link with nothing, and so do vectors of different lengths.  Repeated rows count
    as other vectors.  Rows without vec_id are counted as links of others, but have no component
    of their own unless an exact copy has one.
    """
    # Single precision is kept as it is, which halves what is shuffled.
    single = embeddings.schema["embedding"].dataType == T.ArrayType(T.FloatType(), True)
    kind = "<f4" if single else "<f8"
    embedding = F.col("embedding").cast("array<float>" if single else "array<double>")
    sound = (F.col("label").isNotNull() & F.coalesce(F.forall(
        embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
        & F.coalesce(F.exists(embedding, lambda x: x != 0), F.lit(False)))

    @F.pandas_udf("binary")
    def packed(values: pd.Series) -> pd.Series:
        # Adding 0 makes negative zeros equal to others.
        return values.map(lambda v: None if v is None else (np.asarray(v, kind) + 0).tobytes())

    rows = embeddings.select("vec_id", "label", packed(F.when(sound, embedding)).alias("vector"))
    # What tells vectors apart where they themselves are not needed.
    contents = rows.select("vec_id", "label", F.unhex(F.sha2("vector", 256)).alias("content"),
                           (F.length("vector") / np.dtype(kind).itemsize).cast("int").alias("size"))
    contents = saved(contents, "vector_duplicates")
    same = ["label", "content"]
    classes = contents.where("content is not null").groupBy(*same, "size").agg(
        F.min("vec_id").alias("class_id"), F.count("*").alias("copies")).where("class_id is not null")
    classes = saved(classes, "vector_duplicates")

    pieces = classes.groupBy("label", "size").agg(F.ceil(F.count("*") / PIECE).cast("int").alias("pieces"))
    vectors = rows.where("vector is not null").groupBy("label", "vector").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")).where("vec_id is not null").withColumn(
        "size", (F.length("vector") / np.dtype(kind).itemsize).cast("int"))
    met = meetings(vectors.join(saved(pieces, "vector_duplicates"), ["label", "size"]))
    found = met.groupBy("label", "size", "i", "j").applyInPandas(
        _compare(kind, 2 - 2 * cosine, cosine), "vec_id long, links long, root long")
    found = saved(found.groupBy("vec_id", "root").agg(F.sum("links").alias("links")), "vector_duplicates")

    roots = components(found.where("vec_id <> root").select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    results = (classes.join(counts.withColumnRenamed("vec_id", "class_id"), "class_id", "left")
               .join(roots.withColumnRenamed("node", "class_id"), "class_id", "left")
               .select(*same, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("root", "class_id").alias("component_id")))
    return (contents.join(results, same, "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate vectors of ``embeddings`` at a cosine of 0.98 within each label."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
