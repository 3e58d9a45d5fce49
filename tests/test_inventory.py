"""Hand-computed cases for valuation, turnover and stock alerts."""

from __future__ import annotations

import os
from datetime import datetime
from decimal import Decimal

from stockroom.operators import inventory
from stockroom.plans import summaries

D = Decimal


def _layers(product_id: int, first_id: int):
    """Receipts 10@1, 10@2, 10@3, oldest first."""
    return [
        dict(tenant_code="acme", id=first_id + i, product_id=product_id, movement_type="entrada",
             quantity=10, cost_per_unit=D(str(i + 1)), created_at=datetime(2024, 1, 1 + i))
        for i in range(3)
    ]


def test_fifo_valuation_examples(spark, make_tables):
    stocks = {1: 0, 2: 5, 3: 15, 4: 30, 5: 40}
    products = [dict(tenant_code="acme", id=p, current_stock=s, cost_price=D("4.00"))
                for p, s in stocks.items()]
    products.append(dict(tenant_code="acme", id=6, current_stock=5, cost_price=D("4.00")))
    moves = []
    for p in stocks:
        moves += _layers(p, p * 10)
    # An outbound row and a zero-quantity receipt are not layers.
    moves.append(dict(tenant_code="acme", id=99, product_id=6, movement_type="salida",
                      quantity=-3, created_at=datetime(2024, 2, 1)))
    root = make_tables(products=products, inventory_movements=moves)
    got = {r.id: r.fifo_value for r in inventory.fifo_valuation(spark, root).collect()}
    assert got == {1: D("0.00"), 2: D("15.00"), 3: D("40.00"), 4: D("60.00"),
                   5: D("100.00"), 6: D("20.00")}


def test_cost_layers_keep_oldest(spark, make_tables):
    products = [dict(tenant_code="acme", id=1, current_stock=15, cost_price=D("4.00")),
                dict(tenant_code="acme", id=2, current_stock=40, cost_price=D("4.00"))]
    root = make_tables(products=products, inventory_movements=_layers(1, 10) + _layers(2, 20))
    layers = sorted(
        (r.product_id, r.layer_no, r.remaining, r.value)
        for r in inventory.cost_layers(spark, root).collect()
    )
    assert layers[:2] == [(1, 1, 10, D("10.00")), (1, 2, 5, D("10.00"))]
    rollup = {(r.level, r.product_id): r.total_value
              for r in inventory.cost_layer_rollup(spark, root).collect()}
    assert rollup[("product", 1)] == D("20.00")
    assert rollup[("product", 2)] == D("60.00")
    assert rollup[("tenant", None)] == D("80.00")


def test_turnover_example(spark, make_tables):
    products = [dict(tenant_code="acme", id=1, current_stock=30, cost_price=D("2.00"))]
    moves = [dict(tenant_code="acme", id=i, product_id=1, movement_type="salida", quantity=-9,
                  created_at=datetime(2025, 6, 1 + i)) for i in range(10)]
    root = make_tables(products=products, inventory_movements=moves)
    (row,) = inventory.inventory_turnover(spark, root).collect()
    assert (row.units_sold, row.turnover_ratio, row.cover_days, row.turnover_class) == (
        90, D("12.17"), 30, "normal")


def test_inventory_status_at_maximum(spark, make_tables):
    products = [dict(tenant_code="acme", id=1, current_stock=1000, max_stock_threshold=1000)]
    root = make_tables(products=products)
    (row,) = inventory.inventory_summary(spark, root).collect()
    assert row.stock_status == "sobrestockado"


def test_fifo_as_written_and_newest_layers(spark, make_tables):
    stocks = {1: 0, 2: 5, 3: 15, 4: 30, 5: 40}
    products = [dict(tenant_code="acme", id=p, current_stock=s, cost_price=D("4.00"))
                for p, s in stocks.items()]
    products.append(dict(tenant_code="acme", id=6, current_stock=5, cost_price=D("4.00")))
    moves = []
    for p in stocks:
        moves += _layers(p, p * 10)
    root = make_tables(products=products, inventory_movements=moves)
    got = {r.id: r.fifo_value for r in
           inventory.fifo_valuation(spark, root, method="as_written").collect()}
    assert got == {1: D("0.00"), 2: D("0.00"), 3: D("10.00"), 4: D("60.00"),
                   5: D("60.00"), 6: D("20.00")}
    newest = {(r.level, r.product_id): r.total_value
              for r in inventory.cost_layer_rollup(spark, root, keep="newest").collect()}
    assert newest[("product", 3)] == D("40.00")
    assert newest[("product", 2)] == D("15.00")


def test_stock_value_by_months_equals_the_walk_over_all_receipts(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    by_months = summaries.stock_value_by_months(spark, folder)
    walked = inventory.fifo_valuation(spark, folder)
    assert by_months.columns == walked.columns
    assert sorted(by_months.collect(), key=lambda r: r[:2]) == sorted(walked.collect(), key=lambda r: r[:2])
