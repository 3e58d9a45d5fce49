"""The distributed ranking equals a per-group row_number, for skewed groups too."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from stockroom.functions.ranking import rank_all, top_k


def test_rank_all_equals_row_number(spark):
    rng = random.Random(3)
    # One hot group holds most rows; values repeat so the key breaks ties.
    rows = [("hot" if rng.random() < 0.7 else rng.choice("abcde"), i, rng.randint(0, 20),
             rng.choice([None, "x", "y"])) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, id bigint, v int, s string").repartition(5)
    order = [F.col("v").desc(), F.col("s").asc_nulls_last(), F.col("id")]
    got = {(r.g, r.id): r.rank for r in rank_all(df, ["g"], order).collect()}
    w = Window.partitionBy("g").orderBy(*order)
    want = {(r.g, r.id): r.rank for r in df.withColumn("rank", F.row_number().over(w)).collect()}
    assert got == want


def test_top_k_pages(spark):
    df = spark.createDataFrame([("t", i) for i in range(50)], "tenant_code string, id bigint")
    page = top_k(df, ["tenant_code"], [F.col("id").desc()], limit=5, offset=10).collect()
    assert sorted(r.rank for r in page) == [11, 12, 13, 14, 15]
    assert sorted(r.id for r in page) == [35, 36, 37, 38, 39]
    tail = top_k(df, ["tenant_code"], [F.col("id")], offset=45).collect()
    assert sorted(r.rank for r in tail) == [46, 47, 48, 49, 50]


def test_limited_rank_uses_group_limit(spark):
    df = spark.createDataFrame([("t", i) for i in range(50)], "tenant_code string, id bigint")
    plan = top_k(df, ["tenant_code"], [F.col("id")], limit=3)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_running_totals_equal_window_sums(spark):
    from stockroom.functions.ranking import running_totals

    rng = random.Random(5)
    rows = [("hot" if rng.random() < 0.6 else rng.choice("abc"), i, rng.randint(-5, 9))
            for i in range(2000)]
    df = spark.createDataFrame(rows, "k string, seq bigint, q int").repartition(4)
    got = running_totals(df, ["k"], [F.col("seq").desc()],
                         {"incl": (F.col("q"), True), "excl": (F.col("q"), False),
                          "n": (F.lit(1), True)}, -F.floor(F.col("seq") / 64))
    w = Window.partitionBy("k").orderBy(F.col("seq").desc())
    want = df.withColumns({
        "incl": F.sum("q").over(w.rowsBetween(Window.unboundedPreceding, 0)),
        "excl": F.coalesce(F.sum("q").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        "n": F.row_number().over(w),
    })
    key = lambda r: (r.k, r.seq)
    assert {key(r): (r.incl, r.excl, r.n) for r in got.collect()} == {
        key(r): (r.incl, r.excl, r.n) for r in want.collect()}


def test_previous_value_across_chunks(spark):
    from stockroom.functions.ranking import previous_value

    rng = random.Random(11)
    rows = [("hot" if rng.random() < 0.6 else "b", i, rng.randint(0, 99)) for i in range(1500)]
    df = spark.createDataFrame(rows, "k string, seq bigint, v int")
    got = previous_value(df, ["k"], ["seq"], "v", "prev", F.floor(F.col("seq") / 50))
    w = Window.partitionBy("k").orderBy("seq")
    want = df.withColumn("prev", F.lag("v").over(w))
    assert {(r.k, r.seq): r.prev for r in got.collect()} == {
        (r.k, r.seq): r.prev for r in want.collect()}
