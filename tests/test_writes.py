"""Write jobs checked by invariants and exact round trips."""

from __future__ import annotations

import os
from datetime import datetime
from decimal import Decimal

from conftest import data_root
from stockroom.sources import loads

D = Decimal
T0 = datetime(2025, 6, 20)


def test_report_export_reads_back(spark):
    src = os.path.join(data_root(), "sf0.001")
    manifest = {r.tenant_code: r.row_count for r in loads.report_export(spark, src).collect()}
    from stockroom.sources import tables

    expected = {r.tenant_code: r["count"] for r in
                tables(spark, src).scoped("invoices").groupBy("tenant_code").count().collect()}
    assert manifest == expected


def test_json_load_fills_only_missing_fields(spark, tmp_path):
    # Made-up records for the test.
    products = tmp_path / "p.json"
    products.write_text(
        '{"tenant_code":"acme","id":1,"sku":"A","name":"n","selling_price":2.5}\n'
        '{"tenant_code":"acme","id":2,"sku":"B","name":"m","selling_price":1,'
        '"current_stock":0,"active":false,"unit_of_measure":""}\n'
    )
    buyers = tmp_path / "b.json"
    buyers.write_text('{"tenant_code":"acme","id":1,"client_code":"C","business_name":"b"}\n')
    rows = {r.id: r for r in loads.load_json_records(spark, str(products), str(buyers),
                                                      out_dir=str(tmp_path / "out")).collect()}
    assert (rows[1].current_stock, rows[1].min_stock_threshold, rows[1].max_stock_threshold,
            rows[1].unit_of_measure, rows[1].cost_price, rows[1].active) == (
        0, 10, 1000, "unidad", D("0.00"), True)
    assert (rows[2].current_stock, rows[2].active, rows[2].unit_of_measure) == (0, False, "")


def _change(seq, entity, action, target, changes_=(), reason=None):
    return dict(tenant_code="acme", seq=seq, received_at=T0, entity=entity, action=action,
                target_id=target, changes=[dict(field=f, value=v) for f, v in changes_],
                reason=reason)
