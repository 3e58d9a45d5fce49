"""Written rows, restarts and reports on small tables, with values worked out by hand."""

from __future__ import annotations

import os
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stockroom.operators import clients, insights, inventory, products, tenants
from stockroom.plans import insight_jobs
from stockroom.sources import schemas, tables
from stockroom.sources.sinks import RunFolder
from stockroom.streaming import streams

D = Decimal
T0 = datetime(2025, 6, 20)


def _receipt(id, units, cost, at):
    return dict(tenant_code="acme", id=id, product_id=1, movement_type="entrada", quantity=units,
                cost_per_unit=D(cost), created_at=at)


def test_undated_receipts_are_the_oldest_layers(spark, make_tables):
    root = make_tables(
        products=[dict(tenant_code="acme", id=1, current_stock=12, cost_price=D("9"))],
        inventory_movements=[_receipt(1, 10, "2", None), _receipt(2, 5, "4", T0)],
    )
    # Newest first: 5 at 4, then 7 at 2.
    assert inventory.fifo_valuation(spark, root).first().fifo_value == D("34.00")
    layers = inventory.cost_layers(spark, root).orderBy("layer_no").collect()
    assert [(x.movement_id, x.remaining) for x in layers] == [(1, 10), (2, 2)]
    layers = inventory.cost_layers(spark, root, keep="newest").orderBy("layer_no").collect()
    assert [(x.movement_id, x.remaining) for x in layers] == [(1, 7), (2, 5)]


def _written(spark, out, job, name):
    return spark.read.parquet(f"{out}/{job}/*/{name}")


@pytest.mark.parametrize("stream, folder", [(streams.stream_insight_stats, "totals"),
                                            (streams.stream_recent_insights, "buffers")])
def test_stream_ignores_a_half_written_attempt(spark, make_tables, tmp_path, stream, folder):
    insights = [dict(tenant_code="acme", id=i, insight_id=f"i{i}", priority="high", created_at=T0)
                for i in range(4)]
    root = make_tables(insights=insights)
    expected = sorted(map(str, stream(spark, root, state_dir=str(tmp_path / "whole")).collect()))
    # What a crash in the first attempt may leave: some rows of the epoch.
    spark.read.parquet(str(tmp_path / "whole" / folder)).drop("epoch", "attempt").limit(0).write.parquet(
        str(tmp_path / "crashed" / folder / "epoch=0" / "attempt=1"))
    assert sorted(map(str, stream(spark, root, state_dir=str(tmp_path / "crashed")).collect())) == expected


def test_registry_follows_request_order(spark, make_tables):
    registry = tables(spark, make_tables()).raw("tenants")
    requests = spark.createDataFrame(
        [(1, "deactivate", "new_one"), (2, "create", "new_one"), (3, "create", "other"),
         (4, "deactivate", "other"), (5, "deactivate", "acme"), (6, "create", "Bad Code")],
        "seq long, action string, tenant_code string")
    active = {r.tenant_code: r.active for r in tenants.tenant_registry(registry, requests).collect()}
    assert active == {"acme": False, "beta": True, "gone": False, "empty": True, "new_one": True, "other": False}


def test_insight_store_belongs_to_its_tables(spark, make_tables, tmp_path):
    low = [dict(tenant_code="acme", id=i, current_stock=0) for i in range(1, 8)]
    one, two = make_tables(products=low), make_tables(products=low)
    run = lambda root: [r.appended for r in insight_jobs.insights_generate_all(
        spark, root, out_dir=str(tmp_path)).collect()]
    first = run(one)
    assert first and all(first)
    assert not any(run(one))
    assert all(run(two))
    assert insight_jobs.insight_store(spark, one, str(tmp_path)).count() == len(first)
    assert insights.insight_list(spark, one).count() == 0
    assert insights.insight_list(spark, insight_jobs.with_findings(spark, one, str(tmp_path))).count() == len(first)


def test_rules_find_the_same_in_their_shared_inputs(spark, tmp_path):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    inputs = insight_jobs.rule_inputs(spark, folder, None, RunFolder(spark, "rules", str(tmp_path)))
    families = (*insight_jobs.DEFAULT_FAMILIES, "legacy")
    direct, shared = (sorted(insight_jobs.rule_findings(spark, source, families=families).collect(), key=str)
                      for source in (folder, inputs))
    assert len(direct) > 20 and direct == shared


def test_new_products_need_a_name_and_a_price(spark):
    stored = spark.createDataFrame([], schemas.ddl("products"))
    requests = spark.createDataFrame(
        [("acme", 1, "A", None, D("1")), ("acme", 2, "A", "first", D("1")), ("acme", 3, "A", "second", D("1")),
         ("acme", 4, "B", "free", None)],
        "tenant_code string, seq long, sku string, name string, selling_price decimal(15,2)")
    for column in ("current_stock int", "min_stock_threshold int", "max_stock_threshold int",
                   "unit_of_measure string", "cost_price decimal(15,2)", "active boolean"):
        name, kind = column.split(" ", 1)
        requests = requests.withColumn(name, F.lit(None).cast(kind))
    new, rejected = products.product_insert(requests, stored)
    assert [(r.name, r.created_at) for r in new.collect()] == [("first", datetime(2025, 7, 1))]
    assert {r.seq: r.reason for r in rejected.collect()} == {
        1: "missing_field", 3: "duplicate_key", 4: "missing_field"}


def test_paid_share_rounds_exactly(spark, make_tables):
    root = make_tables(buyers=[dict(tenant_code="acme", id=1)], invoices=[
        dict(tenant_code="acme", id=i, sale_date=T0, payment_status="pagado" if i < 23 else "pendiente")
        for i in range(40)])
    assert clients.client_activity(spark, root).first().payment_rate == 58  # 57.5


def test_receivables_by_days_late(spark, make_tables):
    due = [(date(2025, 7, 1), "pendiente"), (date(2025, 6, 1), "parcial"), (date(2025, 5, 31), "vencido"),
           (date(2025, 3, 1), "vencido"), (None, "pendiente"), (date(2025, 6, 1), "pagado")]
    root = make_tables(invoices=[
        dict(tenant_code="acme", id=i, client_id=9, due_date=d, payment_status=s, total_amount=D(10 ** i))
        for i, (d, s) in enumerate(due)])
    row = clients.receivables_ageing(spark, root).first()
    assert row.business_name is None and row.open_invoices == 5 and row.total_open == D(11111)
    assert (row.not_due, row.late_1_30, row.late_31_60, row.late_61_90, row.late_over_90, row.no_due_date) == (
        1, 10, 100, 0, 1000, 10000)
    assert row.oldest_due_date == date(2025, 3, 1)


def test_stock_cover(spark, make_tables):
    out = lambda id, product, units, at: dict(tenant_code="acme", id=id, product_id=product, movement_type="salida",
                                              quantity=-units, created_at=at)
    root = make_tables(
        products=[dict(tenant_code="acme", id=i, current_stock=s) for i, s in ((1, 45), (2, 0), (3, 5))],
        inventory_movements=[out(1, 1, 90, T0), out(1, 1, 90, T0), out(2, 1, 10, datetime(2025, 4, 10)),
                             out(3, 1, 99, datetime(2025, 1, 1))])
    rows = {r.id: tuple(r)[5:] for r in inventory.stock_cover_forecast(spark, root).collect()}
    assert rows == {1: (D("3.00"), D("1.11"), 15, 41), 2: (D("0.00"), D("0.00"), 0, 0), 3: (D("0.00"), D("0.00"), None, None)}
