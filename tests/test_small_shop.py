"""Reports over one small shop, with values worked out by hand."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal as D

import pytest

from stockroom.operators import clients, insights, inventory, products, sales
from stockroom.plans import dashboards
from stockroom.sources import loads

NOW = datetime(2025, 7, 1)
ago = lambda days: NOW - timedelta(days=days)


def _rows(columns, *values, **shared):
    return [dict(zip(columns.split(), v), tenant_code="acme", **shared) for v in values]


@pytest.fixture(scope="module")
def shop():
    """Three products, three clients, four sales; one line and one ledger row are there twice."""
    line, move = (5, 4, 2, 4, D("2.00"), D("8.00")), (6, 3, "ajuste", 900, D("2.00"), None, None, ago(3))
    return dict(
        products=_rows("id name category cost_price selling_price current_stock min_stock_threshold max_stock_threshold",
                       (1, "Saw", "Tools", D(4), D(10), 0, 5, 100), (2, "Nail", "Parts", D(1), D(2), 4, 10, 100),
                       (3, "Glue", "Parts", D(2), D(3), 900, 10, 100)),
        buyers=_rows("id business_name city client_type payment_terms active", (1, "Ana", "Leon", "mayorista", 30, True),
                     (2, "Ben", "Leon", "detallista", 10, True), (3, "Cy", "Puebla", "mayorista", 30, False)),
        invoices=_rows("id client_id sale_date due_date total_amount payment_status",
                       (1, 1, ago(100), ago(70).date(), D(100), "vencido"), (2, 1, ago(20), ago(-10).date(), D(50), "pagado"),
                       (3, 2, ago(40), ago(30).date(), D(30), "pendiente"), (4, 3, ago(5), None, D(8), "pagado")),
        invoice_lines=_rows("id sale_id product_id quantity unit_price line_total", (1, 1, 1, 10, D(10), D(100)),
                            (2, 2, 2, 25, D(2), D(50)), (3, 3, 3, 10, D(3), D(30)), line, line),
        inventory_movements=_rows("id product_id movement_type quantity cost_per_unit reference_type reference_id created_at",
                                  (1, 1, "entrada", 10, D(4), "compra", 77, ago(120)), (2, 1, "salida", -10, None, "venta", 1, ago(20)),
                                  (3, 2, "entrada", 33, D(1), "compra", 78, ago(50)), (4, 2, "salida", -25, D(1), "venta", 2, ago(19)),
                                  (5, 2, "salida", -4, D(1), "venta", 4, ago(5)), move, move),
        insights=_rows("id insight_id type category priority is_active created_at expires_at",
                       (1, "i1", "stock", "inventory", "critical", True, ago(1), ago(-5)),
                       (2, "i2", "sales", "sales", "high", True, ago(40), ago(10)), (3, "i3", "sales", None, "low", False, ago(2), None),
                       triggered_by="rule", title="t", description="d", status="generated"),
        stock_counts=_rows("seq product_id external_stock counted_at", (1, 1, 3, ago(1)), (2, 3, 3, ago(1))),
        order_requests=_rows("seq received_at client_id sale_number", (1, ago(1), 1, "new")),
    )


EXPECTED = [
    (inventory.movement_valued, "id abs_quantity total_value document_number rank", [
        (6, 900, D(1800), None, 1), (5, 4, D(4), "INV-4", 2), (4, 25, D(25), "INV-2", 3), (2, 10, None, "INV-1", 4),
        (3, 33, D(33), "COMPRA-78", 5), (1, 10, D(40), "COMPRA-77", 6)]),
    (inventory.product_history, "product_id rank id document_number", [
        (1, 1, 2, "INV-1"), (1, 2, 1, "COMPRA-77"), (2, 1, 5, "INV-4"), (2, 2, 4, "INV-2"), (2, 3, 3, "COMPRA-78"),
        (3, 1, 6, "AJUSTE MANUAL")]),
    (inventory.movement_list, "id name rank", [(6, "Glue", 1), (5, "Nail", 2), (4, "Nail", 3), (2, "Saw", 4), (3, "Nail", 5), (1, "Saw", 6)]),
    (clients.client_lookup, "id total_sales total_revenue avg_sale overdue_count overdue_amount", [(1, 2, D(150), D(75), 1, D(100))]),
    (products.product_lookup, "id current_stock profit_margin_percent stock_status", [(1, 0, D(60), "low"), (3, 900, D("33.33"), "high")]),
    (clients.sales_by_client_type, "client_type clients orders revenue rank", [("mayorista", 1, 2, D(150), 1), ("detallista", 1, 1, D(30), 2)]),
    (clients.overdue_clients_flagged, "id overdue_count overdue_amount days_oldest", [(1, 1, D(100), 100)]),
    (clients.client_monthly_pattern, "client_id month sales_count monthly_revenue", [
        (1, 3, 1, D(100)), (1, 6, 1, D(50)), (2, 5, 1, D(30)), (3, 6, 1, D(8))]),
    (clients.client_payment_pattern, "client_id payment_status orders_count total_amount avg_days_since_sale", [
        (1, "pagado", 1, D(50), 20), (2, "pendiente", 1, D(30), 40), (3, "pagado", 1, D(8), 5)]),
    (sales.sales_list, "id business_name client_type rank", [
        (4, "Cy", "mayorista", 1), (2, "Ana", "mayorista", 2), (3, "Ben", "detallista", 3), (1, "Ana", "mayorista", 4)]),
    (sales.sales_enriched, "id city items_count total_units days_overdue", [
        (4, "Puebla", 1, 4, 0), (2, "Leon", 1, 25, 0), (3, "Leon", 1, 10, 30), (1, "Leon", 1, 10, 70)]),
    (insights.insight_flags, "insight_id is_active is_expired is_recent", [
        ("i1", True, False, True), ("i2", True, True, False), ("i3", False, False, False)]),
    (insights.insight_summary, "total active critical high expired categories newest_active", [(3, 2, 1, 1, 1, 2, ["i1"])]),
    (dashboards.inventory_by_category, "category products total_value low_or_empty", [("Parts", 2, D(1804), 1), ("Tools", 1, D(0), 1)]),
    (dashboards.payment_performance, "total_overdue_amount overdue_client_count avg_days_overdue", [(D(30), 1, 40)]),
    (dashboards.dashboard_alerts, "severity source item_count examples severity_count", [
        ("critical", "insight", 1, [], 2), ("critical", "out_of_stock", 1, [1], 2), ("high", "overdue_clients", 1, [2], 1),
        ("medium", "low_stock", 2, [1, 2], 1)]),
]


def test_reports(spark, make_tables, shop):
    root = make_tables(**shop)
    for query, columns, expected in EXPECTED:
        found = query(spark, root).where("tenant_code = 'acme'").select(*columns.split()).collect()
        assert sorted(map(tuple, found), key=str) == sorted(expected, key=str), query.__name__


def test_purge_needs_confirmation(spark, make_tables, shop):
    root = make_tables(**shop)
    removed = lambda **how: {r.table_name: (r.removed_rows, r.remaining_rows) for r in loads.tenant_purge(
        spark, root, tenant_codes=("acme", "gone"), **how).where("tenant_code = 'acme'").collect()}
    assert removed() == {"products": (3, 0), "buyers": (3, 0), "invoices": (4, 0), "invoice_lines": (5, 0),
                         "inventory_movements": (7, 0), "insights": (3, 0)}
    assert removed(confirm=False)["inventory_movements"] == (0, 7)
