"""Plan checks: no cartesian product or row-at-a-time Python UDF in the read queries,
and filters reach the Parquet scan."""

from __future__ import annotations

import os

import pytest

from conftest import data_root
from stockroom.functions import ranking
from stockroom.operators import clients, inventory, products, sales
from stockroom.plans import dashboards

QUERIES = [
    products.product_stats, clients.client_activity, clients.overdue_clients,
    sales.top_products, sales.sales_by_period, inventory.high_movement_products,
    inventory.inventory_turnover,
    dashboards.dashboard_overview, dashboards.dashboard_inventory,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", QUERIES, ids=lambda f: f.__name__)
def test_no_cartesian_or_row_udf(spark, fn):
    plan = _plan(fn(spark, os.path.join(data_root(), "sf0.001")))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan


def test_date_window_reaches_scan(spark):
    df = inventory.high_movement_products(spark, os.path.join(data_root(), "sf0.001"))
    plan = _plan(df)
    assert "GreaterThanOrEqual(created_at" in plan


@pytest.mark.parametrize(("query", "unused"), [
    (inventory.movement_list, {"notes"}),
    (inventory.movement_valued, {"notes", "previous_stock", "new_stock", "sku"}),
])
def test_ranked_rows_hold_only_columns_of_the_list(spark, monkeypatch, query, unused):
    ranked, pinned = [], ranking.pinned
    monkeypatch.setattr(ranking, "pinned", lambda df: ranked.append(set(df.columns)) or pinned(df))
    query(spark, os.path.join(data_root(), "sf0.001"))
    assert len(ranked) == 1 and not unused & ranked[0]
