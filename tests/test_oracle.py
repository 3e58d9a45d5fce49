"""Each query with a DuckDB statement of its result is compared with it on the
sf0.01 tables: same rows, same values (decimals compared in cents)."""

from __future__ import annotations

import os
from datetime import date, datetime, time
from decimal import Decimal

import duckdb
import pandas as pd
import pytest

from conftest import data_root
from stockroom.operators import clients, insights, inventory, products, reconciliation, sales, tenants
from stockroom.plans import summaries

CASES = {
    "top_products": (sales.top_products, sales.TOP_PRODUCTS_SQL),
    "sales_stats": (sales.sales_stats, sales.SALES_STATS_SQL),
    "top_clients": (sales.top_clients, sales.TOP_CLIENTS_SQL),
    "overdue_sales": (sales.overdue_sales, sales.OVERDUE_SALES_SQL),
    "product_stats": (products.product_stats, products.PRODUCT_STATS_SQL),
    "product_low_stock": (products.product_low_stock, products.PRODUCT_LOW_STOCK_SQL),
    "client_sales_summary": (clients.client_sales_summary, clients.CLIENT_SALES_SUMMARY_SQL),
    "overdue_clients": (clients.overdue_clients, clients.OVERDUE_CLIENTS_SQL),
    "client_activity": (clients.client_activity, clients.CLIENT_ACTIVITY_SQL),
    "client_stats": (clients.client_stats, clients.CLIENT_STATS_SQL),
    "movement_stats": (inventory.movement_stats, inventory.MOVEMENT_STATS_SQL),
    "stock_totals": (inventory.stock_totals, inventory.STOCK_TOTALS_SQL),
    "fifo_valuation": (inventory.fifo_valuation, inventory.FIFO_VALUATION_SQL),
    "shortage_alerts": (inventory.shortage_alerts, inventory.SHORTAGE_ALERTS_SQL),
    "most_moved_products": (inventory.most_moved_products, inventory.MOST_MOVED_PRODUCTS_SQL),
    "table_counts": (tenants.table_counts, tenants.TABLE_COUNTS_SQL),
    "tenant_usage": (tenants.tenant_usage, tenants.TENANT_USAGE_SQL),
    "insight_stats": (insights.insight_stats, insights.INSIGHT_STATS_SQL),
    "sales_by_period": (sales.sales_by_period, sales.SALES_BY_PERIOD_SQL),
    "sales_trend": (sales.sales_trend, sales.SALES_TREND_SQL),
    "sales_collection_stats": (sales.sales_collection_stats, sales.SALES_COLLECTION_STATS_SQL),
    "client_lifetime": (clients.client_lifetime, clients.CLIENT_LIFETIME_SQL),
    "client_top_products": (clients.client_top_products, clients.CLIENT_TOP_PRODUCTS_SQL),
    "inventory_turnover": (inventory.inventory_turnover, inventory.INVENTORY_TURNOVER_SQL),
    "dormant_alerts": (inventory.dormant_alerts, inventory.DORMANT_ALERTS_SQL),
    "overstock_alerts": (inventory.overstock_alerts, inventory.OVERSTOCK_ALERTS_SQL),
    "cost_layers": (inventory.cost_layers, inventory.COST_LAYERS_SQL),
    "high_movement_products": (inventory.high_movement_products, inventory.HIGH_MOVEMENT_PRODUCTS_SQL),
    "product_affinity": (sales.product_affinity, sales.PRODUCT_AFFINITY_SQL),
    "sales_reconciliation": (reconciliation.sales_reconciliation, reconciliation.SALES_RECONCILIATION_SQL),
    "stock_history": (reconciliation.stock_history, reconciliation.STOCK_HISTORY_SQL),
    "sales_cube": (summaries.sales_cube, summaries.SALES_CUBE_SQL),
}


def _norm(v):
    if v is None:
        return None
    if not isinstance(v, (list, tuple, dict)) and pd.isna(v):
        return None
    if isinstance(v, (Decimal, float)):
        return round(float(v), 2)
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if isinstance(v, date) and not isinstance(v, datetime):
        return datetime.combine(v, time())
    if isinstance(v, (int, str, bool, date)):
        return v
    return v


def _rows(records, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in records), key=repr)


@pytest.fixture(scope="module")
def duck():
    folder = os.path.join(data_root(), "sf0.01")
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(
                f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')"
            )
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, duck, name):
    fn, sql = CASES[name]
    got = fn(spark, os.path.join(data_root(), "sf0.01"))
    columns = got.columns
    expected = duck.execute(sql).fetchdf()
    assert set(columns) <= set(expected.columns), set(columns) - set(expected.columns)
    exp = _rows(expected.to_dict("records"), columns)
    act = _rows([r.asDict() for r in got.collect()], columns)
    assert len(act) > 0
    assert len(act) == len(exp)
    assert act == exp
