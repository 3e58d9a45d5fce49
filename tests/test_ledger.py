"""Order-dependent stock changes against hand-computed sequences and a brute-force
replay, including the stream, which must equal the batch job."""

from __future__ import annotations

import random
from datetime import datetime
from decimal import Decimal
from stockroom.streaming import streams

D = Decimal
T0 = datetime(2025, 6, 20)


def _mreq(seq, product_id, mtype, qty, tenant="acme"):
    return dict(tenant_code=tenant, seq=seq, received_at=T0, product_id=product_id,
                movement_type=mtype, quantity=qty)


def _replay(opening: dict, reqs: list[dict]) -> dict:
    """Brute-force sequential application, the definition of the rules."""
    bal = dict(opening)
    out = {}
    for r in sorted({(r["tenant_code"], r["seq"]): r for r in reqs}.values(), key=lambda r: r["seq"]):
        key = (r["tenant_code"], r["product_id"])
        t, q = r["movement_type"], r["quantity"]
        if key not in bal:
            out[r["seq"]] = (False, "not_found", None)
            continue
        if t not in ("entrada", "salida", "ajuste", "sincronizacion"):
            out[r["seq"]] = (False, "bad_type", None)
            continue
        if q is None or q == 0:
            out[r["seq"]] = (False, "bad_quantity", None)
            continue
        d = abs(q) if t == "entrada" else -abs(q) if t == "salida" else q
        if t in ("salida", "ajuste") and bal[key] + d < 0:
            out[r["seq"]] = (False, "insufficient_stock", None)
            continue
        bal[key] += d
        out[r["seq"]] = (True, None, bal[key])
    return out


def test_stream_restart_does_not_reapply(spark, make_tables, tmp_path):
    products = [dict(tenant_code="acme", id=1, current_stock=10)]
    root = make_tables(products=products, movement_requests=[_mreq(1, 1, "salida", 4)])
    state = str(tmp_path / "ledger_state")
    first = streams.stream_stock_ledger(spark, root, state_dir=state).collect()
    again = streams.stream_stock_ledger(spark, root, state_dir=state).collect()
    assert len(first) == 1 and len(again) == 1 and again[0].new_stock == 6


def _order(seq, number, lines, tenant="acme", client=1):
    return dict(tenant_code=tenant, seq=seq, received_at=T0, sale_number=number,
                client_id=client, sale_date=T0,
                details=[dict(product_id=p, quantity=q, unit_price=D(price) if price else None)
                         for p, q, price in lines])
