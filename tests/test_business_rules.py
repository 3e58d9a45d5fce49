"""Hand-computed cases for client scoring, sales buckets, rules and insights."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

from stockroom.operators import clients, insights, products, sales, tenants
from stockroom.plans import dashboards

D = Decimal
AS_OF = datetime(2025, 7, 1)


def test_margin_and_zero_price(spark, make_tables):
    root = make_tables(products=[
        dict(tenant_code="acme", id=1, cost_price=D("6.00"), selling_price=D("8.00")),
        dict(tenant_code="acme", id=2, cost_price=D("6.00"), selling_price=D("0.00")),
    ])
    got = {r.id: r.profit_margin_percent for r in products.product_list(spark, root).collect()}
    assert got == {1: D("25.00"), 2: None}


def test_overdue_clients_grace(spark, make_tables):
    buyers = [dict(tenant_code="acme", id=1, payment_terms=30)]
    inv = [dict(tenant_code="acme", id=i, client_id=1, payment_status="pendiente",
                sale_date=AS_OF - timedelta(days=d), total_amount=D("10.00"))
           for i, d in ((1, 31), (2, 32))]
    root = make_tables(buyers=buyers, invoices=inv)
    (row,) = clients.overdue_clients(spark, root).collect()
    assert (row.overdue_count, row.overdue_amount, row.avg_days_overdue) == (1, D("10.00"), 32)


def test_loyalty_example_and_client_without_sales(spark, make_tables):
    buyers = [dict(tenant_code="acme", id=1), dict(tenant_code="acme", id=2)]
    inv = [dict(tenant_code="acme", id=i, client_id=1, sale_date=AS_OF - timedelta(days=10 + i),
                total_amount=D("833.33") if i < 5 else D("833.35"),
                payment_status="pagado" if i < 3 else "pendiente") for i in range(6)]
    root = make_tables(buyers=buyers, invoices=inv)
    got = {r.id: r.loyalty_score for r in clients.client_loyalty(spark, root).collect()}
    assert got == {1: 50, 2: 0}
    risk = {r.id: (r.risk_level, r.risk_factors) for r in clients.client_risk(spark, root).collect()}
    assert risk[2] == ("low", [])
    assert risk[1][0] == "high"  # 3 of 6 pending is over 30%
    nxt = {r.id: (r.next_order_in_days, r.likelihood_score)
           for r in clients.client_next_order(spark, root).collect()}
    assert nxt[2] == (None, 0.4)


def test_week_buckets_use_iso_year(spark, make_tables):
    inv = [dict(tenant_code="acme", id=1, sale_date=datetime(2024, 12, 30, 10)),
           dict(tenant_code="acme", id=2, sale_date=datetime(2025, 1, 2, 10))]
    root = make_tables(invoices=inv)
    rows = sales.sales_by_period(spark, root, period="week").collect()
    assert [(r.label, r.sales_count) for r in rows] == [("2025-01", 2)]


def test_empty_and_inactive_tenants(spark, make_tables):
    root = make_tables(products=[dict(tenant_code="gone", id=1),
                                 dict(tenant_code="acme", id=1, current_stock=0)])
    assert {r.tenant_code for r in tenants.tenant_scan(spark, root).collect()} == {"acme"}
    rows = {r.tenant_code: r for r in dashboards.dashboard_overview(spark, root).collect()}
    assert set(rows) == {"acme", "beta", "empty"}
    empty = rows["empty"].asDict()
    assert all(v == 0 for k, v in empty.items() if k != "tenant_code")


def test_results_do_not_depend_on_partitioning(spark, make_tables):
    inv = [dict(tenant_code=t, id=i, client_id=i % 3, sale_date=datetime(2025, 1, 1 + i % 20),
                total_amount=D(i)) for t in ("acme", "beta") for i in range(1, 60)]
    root = make_tables(invoices=inv)
    before = sorted(sales.sales_by_period(spark, root).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        after = sorted(sales.sales_by_period(spark, root).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


def _sale(i, client, day, lines=()):
    return dict(tenant_code="acme", id=i, client_id=client, sale_date=day,
                total_amount=D("100.00")), [
        dict(tenant_code="acme", id=i * 10 + k, sale_id=i, product_id=p, quantity=q,
             unit_price=D("1.00"), line_total=D(q)) for k, (p, q) in enumerate(lines)]


def test_overview_equals_its_parts(spark):
    import os

    from conftest import data_root
    from stockroom.functions import clock
    from stockroom.operators import inventory

    src = os.path.join(data_root(), "sf0.001")
    overview = {r.tenant_code: r for r in dashboards.dashboard_overview(spark, src).collect()}
    recent = {r.tenant_code: r for r in
              sales.sales_stats(spark, src, date_from=clock.days_before(None, 30)).collect()}
    low = {r.tenant_code: r["count"] for r in
           products.product_low_stock(spark, src).groupBy("tenant_code").count().collect()}
    overdue = {r.tenant_code: r["count"] for r in
               clients.overdue_clients(spark, src).groupBy("tenant_code").count().collect()}
    for code, row in overview.items():
        assert row.sales_30d == recent[code].total_sales
        assert row.low_stock_products == low.get(code, 0)
        assert row.overdue_clients == overdue.get(code, 0)
    totals = {r.tenant_code: r.total_alerts for r in inventory.inventory_alert_summary(spark, src).collect()}
    assert set(totals) == set(overview)
