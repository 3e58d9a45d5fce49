"""Claims settled in rounds against a replay one by one."""

from __future__ import annotations

import random

import pytest

from stockroom.functions.claims import settle_claims

CLAIMS = "tenant_code string, seq long, resource string, demand long, capacity long"


def _replayed(claims):
    orders, left, result = {}, {}, {}
    for tenant, seq, resource, demand, capacity in claims:
        orders.setdefault((tenant, seq), []).append(((tenant, resource), demand))
        left[tenant, resource] = capacity
    for key in sorted(orders):
        result[key] = all(left[r] >= d for r, d in orders[key])
        for r, d in orders[key] if result[key] else ():
            left[r] -= d
    return result


@pytest.mark.parametrize("replayed", [0, 40, 100_000])
def test_settled_claims_equal_a_replay(spark, replayed):
    rng = random.Random(9)
    claims = []
    for tenant, n in (("busy", 3000), ("quiet", 40)):
        capacity = {f"p{i}": rng.randrange(0, 4000) for i in range(12)} | {f"n{i}": 1 for i in range(60)}
        for seq in range(n):
            # Nearly every order of the busy tenant wants the first product.
            wanted = {"p0"} | set(rng.sample(sorted(capacity), 2))
            claims += [(tenant, 7 * seq, r, 1 if r[0] == "n" else rng.randrange(0, 9), capacity[r]) for r in wanted]
    found = settle_claims(spark.createDataFrame(claims, CLAIMS), replayed).collect()
    expected = _replayed(claims)
    assert 0 < sum(expected.values()) < len(expected) == len(found)
    assert {(r.tenant_code, r.seq): r.accepted for r in found} == expected


def test_no_claims(spark):
    assert settle_claims(spark.createDataFrame([], CLAIMS)).count() == 0
