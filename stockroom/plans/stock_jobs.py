"""Posting of a whole period: all request logs that move stock, in one ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.functions.ranking import block_chunk, running_totals
from stockroom.operators import changes, ledger
from stockroom.sources import schemas, tables
from stockroom.sources.sinks import RunFolder

# Jobs in posting order, by the source that their ledger rows name.
JOBS = {
    "cancel": changes.sales_cancel,
    "receipt": ledger.goods_receipt,
    "order": ledger.sales_post,
    "movement": ledger.movements_apply,
    "count": ledger.inventory_sync,
}


def stock_posting(
    spark: SparkSession, data_dir: str, *, as_of=None, out_dir: str | None = None
) -> DataFrame:
    """Post cancellations, receipts, orders, movements and counts with one running balance.

    Each job starts from the balances, invoices and ledger that the one before it wrote.
    Returns one row per posted movement, numbered per product.  Writes the ledger rows, all
    invoices, the new invoice lines, the final balances and the rejected requests.
    """
    t = tables(spark, data_dir)
    run = RunFolder(spark, "stock_posting", out_dir)
    postings, rejected = None, None
    for place, (source, job) in enumerate(JOBS.items()):
        folder = run.location(source)

        def written(name: str, table: str, extra: str = "", folder=folder) -> DataFrame:
            return spark.read.schema(schemas.ddl(table) + extra).parquet(f"{folder}/*/*/{name}")

        decided = job(spark, t, as_of=as_of, out_dir=folder)
        if source == "count":
            refused = decided.filter(F.col("outcome") == "error").withColumn("reason", F.col("outcome"))
        else:
            refused = decided.filter(~F.col("accepted"))
        refused = refused.select("tenant_code", F.lit(source).alias("source"), "seq", "reason")
        # A returned line of an unknown product has no balance and is not posted.
        moves = written("ledger_append", "inventory_movements", ", request_seq bigint").filter(
            F.col("new_stock").isNotNull())
        own = moves.withColumns({"source": F.lit(source), "_place": F.lit(place)})
        postings = own if postings is None else postings.unionByName(own)
        rejected = refused if rejected is None else rejected.unionByName(refused)
        t = t.replaced(
            products=written("products", "products"),
            inventory_movements=t.raw("inventory_movements").unionByName(moves.drop("request_seq")))
        if source == "cancel":
            t = t.replaced(invoices=written("invoices", "invoices"))
        elif source == "order":
            t = t.replaced(invoices=t.raw("invoices").unionByName(written("invoices_append", "invoices")))
            run.write(written("lines_append", "invoice_lines"), "lines_append")
    # Within a source, ids follow the requests and the places of their lines.  No log has 2^40 blocks.
    chunk = F.col("_place").cast("bigint") * F.lit(2**40) + block_chunk(F.col("request_seq"))
    postings = run.write(running_totals(
        postings, ["tenant_code", "product_id"], [F.col("_place"), F.col("id")],
        {"posting_no": (F.lit(1), True)}, chunk).drop("_place"), "ledger_append")
    run.write(t.raw("invoices"), "invoices")
    run.write(t.raw("products"), "products")
    run.write(rejected, "rejected")
    return postings.select(
        "tenant_code", "product_id", F.col("posting_no").cast("int").alias("posting_no"), "source",
        F.col("request_seq").alias("source_seq"), "movement_type", "quantity", "previous_stock", "new_stock")
