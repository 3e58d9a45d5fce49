"""Grant claims on limited stock in order, spread over many tasks.

Each order claims amounts of one or more resources and gets all of them or nothing, after all
earlier orders of its tenant.  That is a chain of decisions, but most of it can be told
from running sums: an order that fits even if every earlier order still open is granted
is granted, and one that does not fit even if all of those are refused is refused.  Each round
of sums settles more orders, and what one round settles makes the next round's sums
sharper.  Only a small rest is replayed one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.functions import folds
from stockroom.functions.ranking import block_chunk, running_totals
from stockroom.sources.sinks import RunFolder

#: Open orders that are replayed in order instead of in further rounds.
REPLAYED = 20_000
ORDER = ["tenant_code", "seq"]


def settle_claims(claims: DataFrame, replayed: int = REPLAYED) -> DataFrame:
    """Whether each order gets what it claims: ``tenant_code``, ``seq`` and ``accepted``.

    ``claims`` has one row for each order and resource: ``tenant_code``, ``seq``, ``resource``,
    ``demand`` (0 or more) and ``capacity``, the stock of that resource before the first order.
    Rounds go on until at most ``replayed`` orders are open, or a round settles less than a tenth of them.
    """
    run = RunFolder(claims.sparkSession, "claims")
    state = claims.select(*ORDER, "resource", F.col("demand").cast("bigint"), F.col("capacity").cast("bigint"),
                          F.lit(None).cast("boolean").alias("accepted"))
    round_, before = 0, None
    while True:
        # Amounts that earlier orders take for sure, and at most.
        sums = running_totals(state, ["tenant_code", "resource"], [F.col("seq")], {
            "_sure": (F.when(F.col("accepted"), F.col("demand")), False),
            "_most": (F.when(F.coalesce("accepted", F.lit(True)), F.col("demand")), False),
        }, block_chunk(F.col("seq")))
        told = sums.groupBy(*ORDER).agg(
            F.when(F.every(F.col("capacity") - F.col("_most") >= F.col("demand")), True)
            .when(F.some(F.col("capacity") - F.col("_sure") < F.col("demand")), False).alias("_told"))
        state = run.write(sums.drop("_sure", "_most").join(told, ORDER).withColumn(
            "accepted", F.coalesce("accepted", "_told")).drop("_told"), f"round{round_}")
        open_orders = state.where("accepted is null").select(*ORDER).distinct().count()
        if open_orders <= replayed or (before and open_orders > 0.9 * before):
            break
        round_, before = round_ + 1, open_orders
    settled = state.where("accepted is not null").select(*ORDER, "accepted").distinct()
    if not open_orders:
        return settled
    # What is free for an open order, but for what open orders before it get.
    sharper = running_totals(state, ["tenant_code", "resource"], [F.col("seq")], {
        "_sure": (F.when(F.col("accepted"), F.col("demand")), False)}, block_chunk(F.col("seq")))
    rest = sharper.where("accepted is null").groupBy(*ORDER).agg(
        F.collect_list(F.struct("resource", "demand", (F.col("capacity") - F.col("_sure")).alias("free"))).alias("c"))
    rest = rest.select(*ORDER, "c.resource", "c.demand", "c.free")
    parts = int(claims.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    replay = rest.repartition(parts, "tenant_code").sortWithinPartitions(*ORDER).mapInPandas(
        folds.fold_claims, "tenant_code string, seq bigint, accepted boolean")
    # Written, so that the replay runs once whatever reads its outcome.
    return run.write(settled.unionByName(replay), "settled")
