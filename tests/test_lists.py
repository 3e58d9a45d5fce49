"""Hand-computed cases for lists, searches, documents, receipts and stock settings."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal as D

import pytest

from stockroom.operators import clients, products, sales


@pytest.fixture
def root(make_tables):
    acme = lambda rows: [dict(r, tenant_code="acme") for r in rows]
    sold = datetime(2025, 6, 1)
    return make_tables(
        products=acme([
            dict(id=1, name="Leche entera", current_stock=0),
            dict(id=2, name="Queso", category="Leches", current_stock=5),
            dict(id=3, name="Leche vieja", current_stock=0, active=False),
            dict(id=4, name="Pan", current_stock=3, active=None),
        ]),
        buyers=acme([
            dict(id=1, business_name="Bodega Sur", city="Lima"),
            dict(id=2, business_name="Alfa", city="", email="compras@bodega.test"),
            dict(id=3, business_name="Cerrado", city="Lima", active=False),
        ]),
        invoices=acme([
            dict(id=10, client_id=1, sale_date=sold, total_amount=D("100.00")),
            dict(id=11, client_id=1, sale_date=sold, total_amount=D("50.00")),
            dict(id=12, client_id=2, sale_date=sold, total_amount=D("30.00")),
        ]),
        invoice_lines=acme([
            dict(id=2, sale_id=10, product_id=1, quantity=3, line_total=D("30.00")),
            dict(id=1, sale_id=10, product_id=2, quantity=1, line_total=D("70.00")),
            dict(id=3, sale_id=11, product_id=1, quantity=5, line_total=D("50.00")),
        ]),
        receipt_requests=acme([
            dict(seq=1, items=[(1, 5, D("2.00")), (1, 2, None)]),
            dict(seq=2, items=[(4, 1, None)]),
            dict(seq=3, items=[(1, 1, None), (9, 1, None)]),
            dict(seq=4, items=[]),
            dict(seq=5, items=[(1, 0, None)]),
        ]),
        stock_counts=acme([
            dict(seq=1, product_id=2, external_stock=8),
            dict(seq=2, product_id=2, external_stock=6),
            dict(seq=3, product_id=9, external_stock=1),
            dict(seq=4, product_id=2, external_stock=-1),
        ]),
    )


def test_lists_and_searches(spark, root):
    by_rank = lambda df, *names: [tuple(r[n] for n in names) for r in df.orderBy("rank").collect()]
    assert by_rank(clients.client_list(spark, root), "rank", "id") == [(1, 2), (2, 1), (3, 3)]
    assert by_rank(clients.client_search(spark, root), "id", "hit_class") == [(1, 1), (2, 2)]
    assert by_rank(products.product_search(spark, root), "id", "hit_class") == [(1, 1), (2, 2)]
    assert by_rank(sales.top_products_by_revenue(spark, root), "product_id", "revenue", "units_sold",
                   "sales_count") == [(1, D("80.00"), 8, 2), (2, D("70.00"), 1, 1)]
