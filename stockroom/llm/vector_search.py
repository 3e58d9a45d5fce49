"""Nearest vectors by stable projections and kd-trees.

Random projections with normal coefficients are stable: the squared distance of two projected
vectors, over that of the vectors themselves, has a chi-square distribution.  So a few
projected coordinates, which a kd-tree can index, tell how likely it is that vectors further
off in the projection are still among the nearest.  A query verifies its projected neighbours
from near to far with exact inner products, and stops once that chance is small.

The largest inner product becomes the smallest distance by one more coordinate, which brings
all vectors to the same length.  The upper levels of the kd-tree come from a bounded sample of
vectors and deal all vectors into cells; a query first looks into its own cell and then, with
the distance found there, into the cells that the test does not rule out.  Large cells are
searched in pieces, each with a kd-tree of its own.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.llm.texts import read_table, saved

#: Projected coordinates; even, so that the chi-square distribution has a closed form.
AXES = 8
#: Chance, for each of the nearest vectors, that the search gets to it before it stops.
CONFIDENCE = 0.95
#: Vectors whose projections fit the tree's upper levels, and the number of these at most.
SAMPLE, LEVELS = 65_536, 10
#: Vectors of a piece, of a leaf of its tree, and queries that are searched together.
PIECE, LEAF, QUERIES = 4_096, 64, 2_048


def chi_square(x: np.ndarray) -> np.ndarray:
    """The chance that a chi-square variable with AXES degrees of freedom is below ``x``."""
    half = np.minimum(np.asarray(x, float) / 2, 700)
    term, total = np.ones_like(half), np.ones_like(half)
    for i in range(1, AXES // 2):
        term = term * half / i
        total = total + term
    return 1 - np.exp(-half) * total


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors).astype(np.float64, copy=False)


def _level(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors over the longest one's length, with a coordinate that brings them all to length 1."""
    scaled = vectors / longest
    rest = np.sqrt(np.maximum(0, 1 - (scaled * scaled).sum(1)))
    return np.c_[scaled, rest]


def _directions(queries: np.ndarray) -> np.ndarray:
    unit = queries / np.abs(queries).max(1, keepdims=True)
    return np.c_[unit / np.linalg.norm(unit, axis=1, keepdims=True), np.zeros(len(queries))]


def _project(points: np.ndarray) -> np.ndarray:
    return points @ np.random.default_rng(points.shape[1]).normal(size=(points.shape[1], AXES))


class Tree:
    """Upper levels of a kd-tree: halves of a sample, cut along the widest coordinate."""

    def __init__(self, points: np.ndarray, depth: int):
        self.depth = depth
        self.axes, self.cuts = np.zeros(2**depth, int), np.zeros(2**depth)
        self.low, self.high = np.full((2, 2 ** (depth + 1), points.shape[1]), [[[-np.inf]], [[np.inf]]])
        held = {1: points}
        for node in range(1, 2**depth):
            part = held.pop(node)
            axis = int(np.argmax(np.ptp(part, axis=0))) if len(part) else 0
            cut = float(np.median(part[:, axis])) if len(part) else 0.0
            self.axes[node], self.cuts[node] = axis, cut
            for side, child in ((part[:, axis] < cut, 2 * node), (part[:, axis] >= cut, 2 * node + 1)):
                held[child] = part[side]
                self.low[child], self.high[child] = self.low[node], self.high[node]
            self.high[2 * node, axis] = self.low[2 * node + 1, axis] = cut

    def cells(self, points: np.ndarray) -> np.ndarray:
        node = np.ones(len(points), int)
        for _ in range(self.depth):
            node = 2 * node + (points[np.arange(len(points)), self.axes[node]] >= self.cuts[node])
        return node

    def apart(self, points: np.ndarray) -> np.ndarray:
        """Squared distance of each point to each cell; the first cell is 2 ** depth."""
        return _apart(points, self.low[2**self.depth:], self.high[2**self.depth:])


def _apart(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    total = np.zeros((len(points), len(low)))
    for axis in range(points.shape[1]):
        x = points[:, axis, None]
        # Equal vectors may differ in the last digits of their projections.
        total += np.maximum(0, np.maximum(low[:, axis] - x, x - high[:, axis]) - 1e-9) ** 2
    return total


def _leaves(points: np.ndarray) -> list[np.ndarray]:
    """Rows of the leaves of a balanced kd-tree."""
    whole, leaves = [np.arange(len(points))], []
    while whole:
        rows = whole.pop()
        if len(rows) <= LEAF:
            leaves.append(rows)
            continue
        axis = np.argmax(np.ptp(points[rows], axis=0))
        rows = rows[np.argpartition(points[rows, axis], len(rows) // 2)]
        whole += [rows[:len(rows) // 2], rows[len(rows) // 2:]]
    return leaves


def _products(q: np.ndarray, x: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of rows ``a`` of ``q`` and ``b`` of ``x``, each summed in the same order."""
    step = max(1, 1_000_000 // q.shape[1])
    return np.concatenate([(q[a[i:i + step]] * x[b[i:i + step]]).sum(1) for i in range(0, len(a), step)])


def _search(queries: pd.DataFrame, vectors: pd.DataFrame, k: int, longest: float) -> pd.DataFrame:
    """The ``k`` nearest verified vectors of each query, or fewer if none may be nearer than ``bound``."""
    # Of equal vectors, only the first k + 1 can be among the k nearest and not the query itself.
    vectors = vectors.sort_values("vec_id")
    vectors = vectors[vectors.groupby(vectors["vector"].map(lambda v: v.tobytes())).cumcount() <= k]
    x, ids = _matrix(vectors["vector"]), vectors["vec_id"].to_numpy()
    q, own = _matrix(queries["vector"]), queries["vec_id"].to_numpy()
    points, directions = _project(_level(x, longest)), _directions(q)
    asked, length = _project(directions), (q * directions[:, :-1]).sum(1)
    leaves = _leaves(points)
    apart = _apart(asked, *(np.stack([f(points[rows], axis=0) for rows in leaves]) for f in (np.min, np.max)))
    order = np.argsort(apart, axis=1, kind="stable")
    # Squared distance to the k-th nearest so far; 2 - 2 cos for vectors of length 1.
    far = queries["bound"].to_numpy(copy=True)
    hits, scores = np.full((len(q), k), -1), np.full((len(q), k), -np.inf)
    going = np.arange(len(q))
    for step in range(len(leaves)):
        leaf = order[going, step]
        with np.errstate(divide="ignore", invalid="ignore"):
            ratio = np.nan_to_num(apart[going, leaf] / far[going], nan=0.0)
        going = going[chi_square(ratio) < CONFIDENCE]
        if not len(going):
            break
        leaf = order[going, step]
        for one in np.unique(leaf):
            some, rows = going[leaf == one], leaves[one]
            least = np.maximum(scores[some, -1], length[some] * longest * (1 - far[some] / 2))
            # Products of matrices may differ in the last digits; the scores that count don't.
            slack = 1e-9 * length[some] * longest
            a, b = np.nonzero(q[some] @ x[rows].T >= (least - slack)[:, None])
            apart_ids = own[some[a]] != ids[rows[b]]
            a, b = a[apart_ids], b[apart_ids]
            if not len(a):
                continue
            exact = _products(q, x, some[a], rows[b])
            touched = np.unique(a)
            who = np.r_[np.repeat(touched, k), a]
            what = np.r_[hits[some[touched]].ravel(), ids[rows[b]]]
            score = np.r_[scores[some[touched]].ravel(), exact]
            ranked = np.lexsort((what, -score, who))
            first = np.searchsorted(who[ranked], touched)
            best = ranked[first[:, None] + np.arange(k)]
            hits[some[touched]], scores[some[touched]] = what[best], score[best]
            reach = 2 - 2 * score[best][:, -1] / (length[some[touched]] * longest)
            far[some[touched]] = np.minimum(far[some[touched]], np.maximum(0, reach))
    a, b = np.nonzero(np.isfinite(scores))
    return pd.DataFrame({"query_id": own[a], "vec_id": hits[a, b], "score": scores[a, b], "far": far[a]})


def _pieces(table: DataFrame, size: int, name: str) -> DataFrame:
    return table.groupBy("size", "cell").agg(F.ceil(F.count("*") / size).cast("int").alias(name))


def _dealt(table: DataFrame, trees, near: bool) -> DataFrame:
    """Rows with their cells: the one that holds the vector, or with ``near`` all cells in which the
    query may still find nearer ones."""
    def deal(batches):
        for rows in batches:
            for size, part in rows.groupby("size"):
                longest, tree = trees.value[size]
                vectors = _matrix(part["vector"])
                if "bound" not in part:
                    yield part.assign(cell=tree.cells(_project(_level(vectors, longest))))
                    continue
                asked = _project(_directions(vectors))
                if not near:
                    yield part.assign(cell=tree.cells(asked))
                    continue
                with np.errstate(divide="ignore", invalid="ignore"):
                    ratio = np.nan_to_num(tree.apart(asked) / part["bound"].to_numpy()[:, None], nan=0.0)
                row, cell = np.nonzero(chi_square(ratio) < CONFIDENCE)
                yield part.iloc[row].assign(cell=cell + 2**tree.depth)

    return table.mapInPandas(deal, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in table.schema)
                             + ", cell long")


def _projected(longest: float):
    def project(batches):
        for rows in batches:
            if len(rows):
                yield pd.DataFrame({"point": list(_project(_level(_matrix(rows["vector"]), longest)))})

    return project


def nearest_vectors(embeddings: DataFrame, queries: Column, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each row of ``embeddings`` that ``queries`` picks.

    ``embeddings`` has ``vec_id`` and ``embedding``.  Returns ``query_id``, ``rank`` (from 1), ``vec_id``
    and ``score``, the inner product of the two vectors in double precision; equal scores rank by
    vec_id.  A query's own row isn't listed.  The search finds each of the nearest with a chance of at least
    CONFIDENCE; those it lists have exact scores.

    Vectors that are NULL, empty or zero, or hold NULL or non-finite components take no part, nor do
    rows without vec_id.  Of rows with equal vec_id, the vector that comes first by order counts.
    Vectors are compared with those of the same number of components only.
    """
    spark = embeddings.sparkSession
    vector = F.col("embedding").cast("array<double>")
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"),
                              F.coalesce(queries, F.lit(False)).alias("asked"))
            .where(F.col("vec_id").isNotNull() & sound & F.exists("vector", lambda x: x != 0))
            .groupBy("vec_id").agg(F.min("vector").alias("vector"), F.max("asked").alias("asked"))
            .withColumn("size", F.size("vector").cast("long")))
    rows = saved(rows, "vector_search")
    trees = {}
    most = F.array_max(F.transform("vector", F.abs))
    length = most * F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + (x / most) * (x / most)))
    for size, count, longest in rows.groupBy("size").agg(F.count("*"), F.max(length)).collect():
        sample = rows.where(F.col("size") == size).orderBy(F.xxhash64("vec_id")).limit(SAMPLE)
        points = sample.mapInPandas(_projected(longest), "point array<double>").toPandas()["point"]
        trees[size] = longest, Tree(_matrix(points), min(math.ceil(math.log2(max(1, count / PIECE))), LEVELS))
    trees = spark.sparkContext.broadcast(trees)

    vectors = saved(_dealt(rows.drop("asked"), trees, False), "vector_search")
    asked = rows.where("asked").drop("asked").withColumn("bound", F.lit(float("inf")))
    place = ["size", "cell"]

    def found(queries: DataFrame, pieces: DataFrame) -> DataFrame:
        """Search the cells of ``queries``, each group of queries in each piece of its cell."""
        plan = pieces.join(_pieces(queries, QUERIES, "n"), place)
        spread = lambda own, other, part, copy: (F.pmod(F.xxhash64("vec_id"), F.col(own)).alias(part),
                                                 F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(copy))
        left = queries.join(plan, place).select(*place, "vec_id", "vector", "bound", *spread("n", "m", "j", "i"))
        right = vectors.join(plan, place).select(*place, "vec_id", "vector", *spread("m", "n", "i", "j"))
        keys = [*place, F.col("i").cast("long"), F.col("j").cast("long")]

        def search(key, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
            if left.empty or right.empty:
                return pd.DataFrame({"query_id": [], "vec_id": [], "score": [], "far": []})
            return _search(left, right, k, trees.value[key[0]][0])

        return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(
            search, "query_id long, vec_id long, score double, far double")

    pieces = saved(_pieces(vectors, PIECE, "m"), "vector_search")
    bounds = found(_dealt(asked, trees, False), pieces).groupBy("query_id").agg(F.min("far").alias("far"))
    asked = asked.join(bounds, asked["vec_id"] == bounds["query_id"], "left").select(
        "vec_id", "vector", "size", F.coalesce("far", "bound").alias("bound"))
    near = saved(_dealt(asked, trees, True), "vector_search")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found(near, pieces).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors by inner product for each vector whose vec_id 20 divides."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
