"""Each insight stream, run over the whole table, equals the same computation in
batch; a restarted stream delivers nothing twice."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import data_root
from stockroom.sources import tables
from stockroom.streaming import streams


def _data():
    return os.path.join(data_root(), "sf0.001")


def test_feed_once_and_restart(spark, tmp_path):
    state = str(tmp_path / "feed")
    first = streams.stream_insight_feed(spark, _data(), state_dir=state)
    keys = [(r.tenant_code, r.id) for r in first.collect()]
    assert len(keys) == len(set(keys))
    batch = {(r.tenant_code, r.id) for r in tables(spark, _data()).scoped("insights").collect()}
    assert set(keys) == batch
    again = streams.stream_insight_feed(spark, _data(), state_dir=state).count()
    assert again == len(keys)


def test_stats_equal_batch(spark):
    got = {r.tenant_code: r for r in streams.stream_insight_stats(spark, _data()).collect()}
    ins = tables(spark, _data()).scoped("insights")
    want = ins.groupBy("tenant_code").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("priority") == "critical").alias("critical"),
        F.round(F.avg(F.col("confidence").cast("double")), 3).alias("avg_confidence"),
        F.max("created_at").alias("latest"),
    ).collect()
    assert {r.tenant_code for r in want} == set(got)
    for r in want:
        g = got[r.tenant_code]
        assert (g.total, g.critical, g.avg_confidence, g.latest) == (
            r.total, r.critical, r.avg_confidence, r.latest)
        assert g.total == g.critical + g.high + g.medium + g.low + g.other_priority


def test_recent_equal_batch(spark):
    got = {(r.tenant_code, r.id): (r.rank, r.match_count) for r in
           streams.stream_recent_insights(spark, _data(), priority="high").collect()}
    ins = tables(spark, _data()).scoped("insights")
    newest = Window.partitionBy("tenant_code").orderBy(
        F.col("created_at").desc_nulls_last(), F.col("id").desc())
    kept = ins.withColumn("_n", F.row_number().over(newest)).filter(F.col("_n") <= 100)
    hits = kept.filter(F.col("priority") == "high")
    counts = hits.groupBy("tenant_code").agg(F.count(F.lit(1)).alias("match_count"))
    ranked = hits.withColumn("rank", F.row_number().over(newest)).filter(F.col("rank") <= 20)
    want = {(r.tenant_code, r.id): (r.rank, r.match_count)
            for r in ranked.join(counts, "tenant_code").collect()}
    assert got == want


def test_stats_and_recent_resume_from_checkpoint(spark, tmp_path):
    s1 = sorted(streams.stream_insight_stats(spark, _data(), state_dir=str(tmp_path / "s")).collect())
    s2 = sorted(streams.stream_insight_stats(spark, _data(), state_dir=str(tmp_path / "s")).collect())
    assert s1 == s2 and s1
    r1 = sorted(streams.stream_recent_insights(spark, _data(), state_dir=str(tmp_path / "r")).collect())
    r2 = sorted(streams.stream_recent_insights(spark, _data(), state_dir=str(tmp_path / "r")).collect())
    assert r1 == r2 and r1


def test_recent_insights_arrive_in_many_batches(spark, make_tables):
    start = datetime(2025, 6, 1)
    rows = [dict(tenant_code="acme", id=i, insight_id=f"i{i}", priority="high", title="t", triggered_by="x",
                 type="t", description="d", created_at=start + timedelta(minutes=(37 * i) % 500)) for i in range(500)]
    root = make_tables(insights=rows + rows[:50])
    found = streams.stream_recent_insights(spark, root, max_files=1).collect()
    newest = sorted(rows, key=lambda r: (r["created_at"], r["id"]), reverse=True)[:20]
    assert [r.id for r in sorted(found, key=lambda r: r.rank)] == [r["id"] for r in newest]
    assert {r.match_count for r in found} == {100}


def test_ledger_goes_on_from_the_balances_of_earlier_batches(spark, make_tables, tmp_path):
    request = lambda seq, kind, n, product=1: dict(
        tenant_code="acme", seq=seq, product_id=product, movement_type=kind, quantity=n, received_at=datetime(2025, 6, 1))
    products = [dict(tenant_code="acme", id=1, current_stock=10), dict(tenant_code="acme", id=2, current_stock=1)]
    first = [request(1, "salida", 4), request(5, "salida", 9), request(6, "entrada", 2)]
    second = [request(1, "salida", 4), request(3, "entrada", 50), request(7, "salida", 8), request(8, "salida", 1),
              request(9, "salida", 1, 2)]
    root, later = make_tables(products=products, movement_requests=first), make_tables(movement_requests=second)
    state = str(tmp_path / "ledger")
    streams.stream_stock_ledger(spark, root, state_dir=state)
    spark.read.parquet(f"{later}/movement_requests.parquet").write.mode("append").parquet(f"{root}/movement_requests.parquet")
    found = streams.stream_stock_ledger(spark, root, state_dir=state).collect()
    assert sorted((r.seq, r.reason, r.previous_stock, r.new_stock) for r in found) == [
        (1, None, 10, 6), (3, "late_or_repeated", None, None), (5, "insufficient_stock", None, None),
        (6, None, 6, 8), (7, None, 8, 0), (8, "insufficient_stock", None, None), (9, None, 1, 0)]
