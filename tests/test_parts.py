"""Larger tables are shuffled into more parts, so that a task's memory stays bounded."""

from __future__ import annotations

import re
import sys
from decimal import Decimal

import pytest

from stockroom.operators.reconciliation import sales_reconciliation
from stockroom.plans import summaries
from stockroom.sources import tables

PARTS = "spark.sql.shuffle.partitions"


@pytest.fixture
def stored(spark, make_tables, monkeypatch):
    lines = [dict(tenant_code="acme", id=i, sale_id=i // 3, product_id=i % 5, quantity=1, unit_price=Decimal(1), line_total=Decimal(1))
             for i in range(120)]
    root = make_tables(invoice_lines=lines, invoices=[dict(tenant_code="acme", id=i) for i in range(40)])
    monkeypatch.setattr(sys.modules["stockroom.sources.tables"], "TASK_ROWS", 10)
    return tables(spark, root)


def test_sales_meet_their_lines_and_issues_in_many_parts(spark, stored):
    parts = stored.parts("invoice_lines", "inventory_movements", "invoices")
    assert parts > 12 > int(spark.conf.get(PARTS))
    plan = sales_reconciliation(spark, stored)._jdf.queryExecution().executedPlan().toString()
    assert {int(n) for n in re.findall(r"Exchange hashpartitioning\(.*?, (\d+)\)", plan)} == {parts}


def test_sales_cube_is_summed_in_many_parts(spark, stored, monkeypatch, tmp_path):
    used, before, write = [], spark.conf.get(PARTS), summaries.RunFolder.write
    monkeypatch.setattr(summaries.RunFolder, "write", lambda *args: used.append(int(spark.conf.get(PARTS))) or write(*args))
    assert summaries.sales_cube(spark, stored, out_dir=str(tmp_path)).count() > 0
    assert used == [stored.parts("invoice_lines", "invoices")] * 2 and used[0] >= 12
    assert spark.conf.get(PARTS) == before
