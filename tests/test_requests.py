"""New records, edited insights and the refreshed insight store, with values worked out by hand."""

from __future__ import annotations

import os
from datetime import date, datetime
from decimal import Decimal as D

import pytest

from stockroom.operators import creations, reconciliation, sales
from stockroom.plans import insight_jobs, stock_jobs

T0 = datetime(2025, 6, 20)
NOW = datetime(2025, 7, 1)


def _written(spark, out, job, name):
    return spark.read.parquet(f"{out}/{job}/*/{name}")


def test_create_requests(spark, make_tables, tmp_path):
    # Made-up requests for the test.
    item = {"sku": "A", "name": "oil", "cost_price": "1.50", "selling_price": "2"}
    note = {"triggered_by": "x", "type": "alert", "priority": "high", "title": "t", "description": "d",
            "confidence": "0.9"}
    requests = [
        ("fresh", "product", item, "unknown_tenant", None),  # comes before its tenant
        ("fresh", "tenant", {"company_name": "Fresh"}, None, None),
        ("fresh", "product", item | {"colour": "red"}, None, 1),
        ("fresh", "product", item, "duplicate", None),
        ("fresh", "tenant", {"company_name": "Again"}, "duplicate", None),
        ("Bad Code", "tenant", {"company_name": "Bad"}, "bad_code", None),
        ("acme", "product", item | {"sku": "SKU-7"}, "duplicate", None),
        ("acme", "product", item | {"name": ""}, "missing_field", None),
        ("acme", "product", item | {"current_stock": "twelve"}, "bad_value", None),
        ("acme", "product", item, None, 8),
        ("acme", "client", {"client_code": "C", "business_name": "Shop", "active": "false"}, None, 1),
        ("acme", "insight", note, None, 1),
        ("acme", "insight", note | {"confidence": None}, "missing_field", None),
        ("gone", "client", {"client_code": "C", "business_name": "Shop"}, "unknown_tenant", None),
        ("acme", "order", {}, "unsupported", None),
    ]
    rows = [dict(tenant_code=t, seq=i, received_at=T0, entity=e, fields=list(f.items()))
            for i, (t, e, f, _, _) in enumerate(requests)]
    root = make_tables(products=[dict(tenant_code="acme", id=7)], create_requests=rows + rows[:3])
    found = {r.seq: (r.reason, r.record_id) for r in creations.create_requests_apply(
        spark, root, out_dir=str(tmp_path)).collect()}
    assert found == {i: r[3:] for i, r in enumerate(requests)}
    products = {(r.tenant_code, r.id): r for r in _written(spark, tmp_path, "create_requests_apply", "products").collect()}
    assert set(products) == {("acme", 7), ("acme", 8), ("fresh", 1)}
    new = products["acme", 8]
    assert (new.cost_price, new.current_stock, new.unit_of_measure, new.created_at) == (D("1.50"), 0, "unidad", NOW)
    tenant = _written(spark, tmp_path, "create_requests_apply", "tenants").where("tenant_code = 'fresh'").first()
    assert (tenant.id, tenant.plan, tenant.max_users, tenant.active) == (5, "basic", 5, True)
    insight = _written(spark, tmp_path, "create_requests_apply", "insights").first()
    assert (insight.channels, insight.data, insight.status) == (["dashboard"], "{}", "generated")


def test_refreshed_insights_stay_the_same(spark, make_tables, tmp_path):
    stored = [dict(tenant_code=t, id=i, insight_id=f"{t}{i}", priority="low", expires_at=e, created_at=T0)
              for t, i, e in (("acme", 4, None), ("acme", 9, T0), ("acme", 3, NOW), ("gone", 1, T0))]
    empty = [dict(tenant_code="acme", id=i, current_stock=0) for i in range(1, 8)]
    root = make_tables(insights=stored, products=empty)
    first = insight_jobs.insights_refresh(spark, root, out_dir=str(tmp_path / "one")).orderBy("rank").collect()
    assert [(r.id, r.triggered_by) for r in first[:1]] == [(10, "inventory_monitor")]
    assert first[-1].id == 4 and [r.id for r in first].count(3) == 0
    table = _written(spark, tmp_path / "one", "insights_refresh", "insights")
    assert {(r.tenant_code, r.id) for r in table.collect()} == {("acme", r.id) for r in first} | {
        ("acme", 3), ("gone", 1)}  # expires right now; belongs to an inactive tenant
    again = make_tables(products=empty, insights=[r.asDict() for r in table.collect()])
    second = insight_jobs.insights_refresh(spark, again, out_dir=str(tmp_path / "two")).orderBy("rank").collect()
    assert second == first
    report = _written(spark, tmp_path / "one", "insights_refresh", "report").where("tenant_code = 'acme'").first()
    assert (report.removed, report.added) == (1, len(first) - 1)


def test_pairs_of_products(spark, make_tables):
    baskets = {1: [1, 2, 2], 2: [1, 2, 3], 3: [3], 4: [1]}
    lines = [dict(tenant_code="acme", id=10 * s + i, sale_id=s, product_id=p)
             for s, ps in baskets.items() for i, p in enumerate(ps)]
    found = {(r.product_a, r.product_b): tuple(r)[3:] for r in sales.product_affinity(
        spark, make_tables(invoice_lines=lines + lines[:2])).collect()}
    assert found == {(1, 2): (2, 3, 2, pytest.approx(4 / 3)), (1, 3): (1, 3, 2, pytest.approx(2 / 3)),
                     (2, 3): (1, 2, 2, 1.0)}


def test_sales_that_disagree(spark, make_tables):
    line = lambda id, sale, product, n: dict(tenant_code="acme", id=id, sale_id=sale, product_id=product, quantity=n,
                                             line_total=D(n))
    issue = lambda id, sale, product, n: dict(tenant_code="acme", id=id, reference_type="venta", reference_id=sale,
                                              product_id=product, quantity=-n)
    header = lambda id, total: dict(tenant_code="acme", id=id, subtotal=D(5), total_amount=D(total))
    root = make_tables(
        invoices=[header(1, 5), header(2, 5), header(3, 6)],
        invoice_lines=[line(1, 1, 1, 2), line(2, 1, 2, 3), line(3, 2, 1, 5), line(4, 3, 1, 5)],
        inventory_movements=[issue(1, 1, 1, 2), issue(2, 1, 3, 3), issue(3, 2, 1, 5), issue(4, 3, 1, 5), issue(5, 8, 1, 1)])
    found = {r.sale_id: tuple(r)[2:] for r in reconciliation.sales_reconciliation(spark, root).collect()}
    assert found == {1: ("INV-1", 0, 0, 5, 5, 2), 3: ("INV-3", 1, 0, 5, 5, 0), 8: (None, 0, 0, 0, 1, 1)}


def test_stock_at_the_end_of_each_month(spark, make_tables):
    move = lambda id, kind, n, at: dict(tenant_code="acme", id=id, product_id=1, movement_type=kind, quantity=n, created_at=at)
    root = make_tables(
        products=[dict(tenant_code="acme", id=1, current_stock=10, cost_price=D(2)), dict(tenant_code="acme", id=2, cost_price=None)],
        inventory_movements=[move(1, "entrada", 4, T0), move(2, "salida", -1, T0), move(3, "ajuste", -2, datetime(2025, 4, 30)),
                             move(4, "entrada", 3, NOW), move(5, "entrada", 50, None)])
    found = {(r.product_id, r.month.month): tuple(r)[3:] for r in reconciliation.stock_history(spark, root).collect()}
    assert found == {(1, 4): (0, 2, 4, D(8)), (1, 5): (0, 0, 4, D(8)), (1, 6): (4, 1, 7, D(14)),
                     **{(2, m): (0, 0, 0, None) for m in (4, 5, 6)}}
    assert reconciliation.stock_history(spark, root).agg({"month": "min"}).first()[0] == date(2025, 4, 1)


def test_one_ledger_for_all_logs(spark, make_tables, tmp_path):
    root = make_tables(
        products=[dict(tenant_code="acme", id=1, current_stock=5)], buyers=[dict(tenant_code="acme", id=1)],
        invoices=[dict(tenant_code="acme", id=3, payment_status="pendiente")],
        invoice_lines=[dict(tenant_code="acme", id=i, sale_id=3, product_id=p, quantity=1, unit_price=D(1))
                       for i, p in ((1, 1), (2, 1), (3, 99))],
        inventory_movements=[dict(tenant_code="acme", id=20, product_id=1, movement_type="entrada", quantity=5)],
        change_requests=[dict(tenant_code="acme", seq=4, entity="sale", action="cancel", target_id=3)],
        order_requests=[dict(tenant_code="acme", seq=i, sale_number=f"N{i}", client_id=1, sale_date=T0, details=[(1, n, None)])
                        for i, n in ((1, 6), (2, 2))],
        stock_counts=[dict(tenant_code="acme", seq=1, product_id=1, external_stock=4)])
    rows = stock_jobs.stock_posting(spark, root, out_dir=str(tmp_path)).orderBy("posting_no").collect()
    assert [tuple(r)[2:] for r in rows] == [
        (1, "cancel", 4, "entrada", 1, 5, 6), (2, "cancel", 4, "entrada", 1, 6, 7),
        (3, "order", 1, "salida", -6, 7, 1), (4, "count", 1, "sincronizacion", 3, 1, 4)]
    assert _written(spark, tmp_path, "stock_posting", "products").first().current_stock == 4
    assert {r.id: r.payment_status for r in _written(spark, tmp_path, "stock_posting", "invoices").collect()} == {
        3: "cancelado", 4: "pendiente"}
    assert [tuple(r)[:3] for r in _written(spark, tmp_path, "stock_posting", "rejected").select(
        "source", "seq", "reason").collect()] == [("order", 2, "insufficient_stock")]
    ids = [r.id for r in _written(spark, tmp_path, "stock_posting", "ledger_append").collect()]
    assert len(set(ids)) == 4 and min(ids) > 20


def test_balances_run_through_all_logs(spark, tmp_path):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = stock_jobs.stock_posting(spark, root, out_dir=str(tmp_path)).collect()
    key = lambda r: (r.tenant_code, r.product_id)
    stock = {(r.tenant_code, r.id): r.current_stock or 0 for r in spark.read.parquet(f"{root}/products.parquet").collect()}
    number = dict.fromkeys(map(key, rows), 0)
    for r in sorted(rows, key=lambda r: r.posting_no):
        number[key(r)] += 1
        assert (r.posting_no, r.previous_stock, r.new_stock) == (number[key(r)], stock[key(r)], stock[key(r)] + r.quantity)
        stock[key(r)] = r.new_stock
    assert {r.source for r in rows} == set(stock_jobs.JOBS)
    final = {(r.tenant_code, r.id): r.current_stock or 0 for r in _written(spark, tmp_path, "stock_posting", "products").collect()}
    assert final == stock
