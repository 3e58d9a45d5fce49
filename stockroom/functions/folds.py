"""Ordered folds over sorted partitions, run inside ``mapInPandas``.

These kernels carry a small state (a balance, a set of sale numbers) from row to
row of a key, batch by batch, so a key's rows are never held in memory at once.
The module holds only these kernels and is pickled by value, so executors run
them without the package being installed on them.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fold_movements(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    key, balance = None, 0
    for pdf in batches:
        n = len(pdf)
        accepted, reason, prev, new = [None] * n, [None] * n, [None] * n, [None] * n
        tenants, products = pdf["tenant_code"].to_numpy(), pdf["product_id"].to_numpy()
        opening, delta, checked = pdf["opening"].to_numpy(), pdf["delta"].to_numpy(), pdf["checked"].to_numpy()
        for i in range(n):
            k = (tenants[i], products[i])
            if k != key:
                key, balance = k, int(opening[i]) if not pd.isna(opening[i]) else 0
            after = balance + int(delta[i])
            if checked[i] and after < 0:
                accepted[i], reason[i] = False, "insufficient_stock"
            else:
                accepted[i], prev[i], new[i] = True, balance, after
                balance = after
        yield pd.DataFrame(
            {
                "tenant_code": pdf["tenant_code"],
                "seq": pdf["seq"],
                "accepted": accepted,
                "reason": reason,
                "previous_stock": pd.array(prev, dtype="Int32"),
                "new_stock": pd.array(new, dtype="Int32"),
            }
        )


def fold_claims(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    tenant, taken = None, {}
    for pdf in batches:
        accepted = []
        for row in pdf.itertuples(index=False):
            if row.tenant_code != tenant:
                tenant, taken = row.tenant_code, {}
            claims = list(zip(row.resource, row.demand, row.free))
            fits = all(taken.get(r, 0) + d <= free for r, d, free in claims)
            accepted.append(fits)
            if fits:
                for r, d, _ in claims:
                    taken[r] = taken.get(r, 0) + d
        yield pdf[["tenant_code", "seq"]].assign(accepted=accepted)
