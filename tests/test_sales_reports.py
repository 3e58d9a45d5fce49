"""First-in-first-out profit, the sales cube and weekly spikes by hand-computed cases and replays."""

from __future__ import annotations

import os
import random
from datetime import date, datetime, timedelta
from decimal import Decimal as D
from itertools import combinations

from pyspark.sql import functions as F

from conftest import data_root
from stockroom.operators import forecast, profit, sales, tenants
from stockroom.plans import summaries
from stockroom.sources import tables
from stockroom.streaming import streams

T0 = datetime(2025, 1, 6)


def _move(i, kind, quantity, cost=None, sale=None, product=1, at=None):
    return dict(tenant_code="acme", id=i, product_id=product, movement_type=kind, quantity=quantity, cost_per_unit=cost,
                reference_type="venta" if sale else None, reference_id=sale, created_at=at or T0 + timedelta(hours=i))


def test_units_sold_before_they_came_in_cost_the_later_receipt(spark, make_tables):
    products = [dict(tenant_code="acme", id=1, cost_price=D("4.00"))]
    moves = [_move(1, "entrada", 10, D("1.00")), _move(2, "salida", 12, sale=1),
             _move(3, "entrada", 10, D("2.00")), _move(4, "salida", -10, sale=2)]
    invoices = [dict(tenant_code="acme", id=1, total_amount=D("116.00"), tax_amount=D("16.00")),
                dict(tenant_code="acme", id=2), dict(tenant_code="acme", id=3, total_amount=D("5.00"))]
    root = make_tables(products=products, invoices=invoices, inventory_movements=moves)
    found = {r.sale_id: tuple(r)[2:] for r in profit.sale_profit(spark, root).collect()}
    assert found == {1: (12, D(100), D(14), D(86)), 2: (10, D(100), D(24), D(76)), 3: (0, D(5), D(0), D(5))}


def test_profit_equals_a_replay_unit_by_unit(spark, make_tables, monkeypatch):
    monkeypatch.setattr(profit, "UNITS", 50)
    rng = random.Random(3)
    products = [dict(tenant_code="acme", id=p, cost_price=c) for p, c in ((1, D("7.50")), (2, None))]
    moves = []
    for i in range(1, 400):
        kind = rng.choice(["entrada", "salida", "salida", "ajuste"])
        moves.append(_move(i, kind, rng.randrange(-9, 10), rng.choice([None, D(rng.randrange(1, 900)) / 100]),
                           rng.randrange(1, 30) if kind == "salida" else None, rng.choice([1, 1, 2, 3]),
                           T0 + timedelta(days=rng.randrange(0, 40))))
    moves[5]["created_at"] = moves[9]["created_at"] = None
    root = make_tables(products=products, invoices=[dict(tenant_code="acme", id=i) for i in range(1, 30)],
                       inventory_movements=moves + moves[:40])
    costs, price = {}, {1: D("7.50")}
    for p in (1, 2, 3):
        rows = sorted((m for m in moves if m["product_id"] == p), key=lambda m: (m["created_at"] or datetime.max, m["id"]))
        flow = lambda m: {"entrada": abs(m["quantity"]), "salida": -abs(m["quantity"])}.get(m["movement_type"], m["quantity"])
        came = [m["cost_per_unit"] or price.get(p, D(0)) for m in rows for _ in range(flow(m))]
        out = 0
        for m in rows:
            for _ in range(-flow(m)):
                if m["reference_id"]:
                    n, total = costs.get(m["reference_id"], (0, D(0)))
                    costs[m["reference_id"]] = n + 1, total + (came[out] if out < len(came) else price.get(p, D(0)))
                out += 1
    found = {r.sale_id: (r.units, r.cost) for r in profit.sale_profit(spark, root).collect()}
    assert found == {i: costs.get(i, (0, D(0))) for i in range(1, 30)}


def test_cube_counts_ids_once_in_every_subtotal(spark, make_tables):
    line = lambda i, sale, product, n: dict(tenant_code="acme", id=i, sale_id=sale, product_id=product, quantity=n,
                                            unit_price=D(1), line_total=D(n))
    lines = [line(1, 1, 1, 5), line(2, 1, 2, 1), line(3, 2, 1, 2), line(4, 3, 9, 4), line(5, 99, 1, 7)]
    invoices = [dict(tenant_code="acme", id=i, client_id=c, sale_date=datetime(2025, m, 9)) for i, c, m in
                ((1, 1, 1), (2, 1, 2), (3, 8, 2))]
    root = make_tables(products=[dict(tenant_code="acme", id=1, category="Tools"), dict(tenant_code="acme", id=2, category="")],
                       buyers=[dict(tenant_code="acme", id=1, state="Jalisco")], invoices=invoices, invoice_lines=lines + lines[:2])
    rows = {tuple(r)[1:5]: tuple(r)[5:] for r in summaries.sales_cube(spark, root).collect()}
    assert rows[None, None, None, None] == (3, 2, 3, 12, D(12))
    assert rows[None, "Tools", None, None] == (2, 1, 1, 7, D(7))
    assert rows[None, "uncategorised", None, None] == (2, 2, 2, 5, D(5))
    assert rows[date(2025, 2, 1), None, None, None] == (2, 2, 2, 6, D(6))
    assert rows[date(2025, 2, 1), "uncategorised", "unspecified", "unspecified"] == (1, 1, 1, 4, D(4))
    assert rows[None, None, "mayorista", "Jalisco"] == (2, 1, 2, 8, D(8))


def test_ids_are_split_in_one_shuffle_without_keeping_split_rows(spark):
    rng = random.Random(8)
    names, free = ["tenant_code", "month", "category", "client_type", "state", "product_id"], ["month", "client_type", "state"]
    rows = {("acme", rng.choice([1, 2, None]), rng.choice("xy"), rng.choice("ab"), rng.choice("cde"), rng.choice([1, 2, 3, None]))
            for _ in range(90)}
    df = spark.createDataFrame(list(rows), "tenant_code string, month int, category string, client_type string, state string, product_id bigint")
    split = summaries._split_once(df, "product_id", free).select(*names)
    want = {tuple(v if c not in free or c in some else None for c, v in zip(names, r, strict=True)) + (tuple(some),)
            for r in rows for n in range(4) for some in combinations(free, n)}
    assert sorted((tuple(r) for r in split.collect()), key=str) == sorted((w[:-1] for w in want), key=str)
    plan = split._jdf.queryExecution().executedPlan().toString().partition("== Initial Plan ==")[0]
    assert "ReusedExchange" in plan and "Aggregate" not in plan


def test_spikes_need_four_weeks_before_and_late_lines_correct_them(spark, make_tables, tmp_path):
    def lines(start, units):
        return [dict(tenant_code="acme", id=start + i, sale_id=1, product_id=1, quantity=n, created_at=T0 + timedelta(weeks=w, days=2))
                for i, (w, n) in enumerate(units)]

    first = lines(1, [(0, 4), (2, 8), (3, 4), (4, 10)]) + [dict(tenant_code="acme", id=50, product_id=1, quantity=900)]
    root = make_tables(products=[dict(tenant_code="acme", id=1, category="Tools")], invoice_lines=first)
    state = str(tmp_path / "spikes")
    found = streams.stream_sales_spikes(spark, root, state_dir=state).collect()
    assert [tuple(r) for r in found] == [("acme", "Tools", date(2025, 2, 3), 10, 4.0, 150.0)]
    later = make_tables(invoice_lines=first[:2] + lines(90, [(1, 1)]))  # two lines again and a late one
    spark.read.parquet(f"{later}/invoice_lines.parquet").write.mode("append").parquet(f"{root}/invoice_lines.parquet")
    assert streams.stream_sales_spikes(spark, root, state_dir=state).count() == 0


def test_merged_days_equal_statistics_of_the_invoices(spark):
    folder = os.path.join(data_root(), "sf0.001")
    days = summaries.daily_sales(spark, folder)
    active = tables(spark, folder).active_tenants()
    for span in ({}, {"date_from": "2025-03-01", "date_to": "2025-03-31"}, {"date_from": "2031-01-01"}):
        merged = summaries.merged_days(days, **span)
        for report, query in ((sales.stats_report, sales.sales_stats), (sales.collection_report, sales.sales_collection_stats)):
            assert sorted(report(active, merged).collect(), key=str) == sorted(query(spark, folder, **span).collect(), key=str)
    assert days.count() == days.select("tenant_code", "day").distinct().count()


def test_codes_of_new_tenants_have_no_line_break(spark, make_tables):
    registry = tables(spark, make_tables()).tenants()
    requests = spark.createDataFrame([(1, "create", "new_one"), (2, "create", "broken\n"), (3, "create", "Upper")],
                                     "seq long, action string, tenant_code string")
    codes = {r.tenant_code for r in tenants.tenant_registry(registry, requests).collect()}
    assert codes == {"acme", "beta", "gone", "empty", "new_one"}


def test_forecast_learns_from_the_past_only(spark, make_tables):
    as_of = datetime(2025, 6, 1)
    # Product p sells p units in each 30 days; from the clock on, everything changes.
    moves = [dict(tenant_code="acme", id=100 * p + k, product_id=p, movement_type="salida", quantity=-p if k else -500,
                  created_at=as_of - timedelta(days=30 * k - 10)) for p in range(1, 40) for k in range(14)]
    moves += [dict(tenant_code="acme", id=9001, product_id=1, movement_type="salida", quantity=7, created_at=as_of - timedelta(days=30)),
              dict(tenant_code="acme", id=9002, product_id=1, movement_type="salida", quantity=9, created_at=as_of)]
    products = [dict(tenant_code="acme", id=p) for p in range(1, 42)]
    known = make_tables(products=products, inventory_movements=moves)
    before = make_tables(products=products, inventory_movements=[m for m in moves if m["created_at"] < as_of])
    found, past = ({r.product_id: r for r in forecast.demand_forecast(spark, root).collect()} for root in (known, before))
    assert len(found) == 41 and (found[1].units_before, found[1].actual_units) == (8, 509)
    assert (found[41].units_before, found[41].actual_units) == (0, 0)
    assert all(abs(found[p].forecast - past[p].forecast) < 1e-6 and past[p].actual_units == 0 for p in found)
    assert all(abs(found[p].forecast - p) < 1 for p in range(2, 40))


def test_forecast_beats_the_last_period(spark):
    rows = forecast.demand_forecast(spark, os.path.join(data_root(), "sf0.1"))
    off = lambda c: F.sum(F.abs(F.col(c) - F.col("actual_units")))
    ours, last, share = rows.agg(off("forecast"), off("units_before"), F.sum("forecast") / F.sum("actual_units")).first()
    assert ours <= 0.87 * last and 0.7 <= share <= 1.3
