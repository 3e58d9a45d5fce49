"""Profit of sales, with goods costed first in, first out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.functions.ranking import block_chunk, running_totals
from stockroom.sources import tables

PRODUCT = ["tenant_code", "product_id"]
#: Units of a product that are costed in one task.
UNITS = 65_536


def _flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows with the units each brings in or takes out, and those moved before it."""
    quantity, kind = F.col("quantity").cast("bigint"), F.col("movement_type")
    moved = tables(spark, data_dir).scoped("inventory_movements").select(
        *PRODUCT, "id", "created_at", "cost_per_unit", "reference_id",
        ((kind == "salida") & F.coalesce(F.col("reference_type") == "venta", F.lit(False))).alias("sold"),
        F.when(kind == "entrada", F.abs(quantity)).when(kind == "salida", -F.abs(quantity)).otherwise(quantity).alias("flow"),
    )
    day = F.coalesce(F.datediff("created_at", F.lit("1970-01-01").cast("date")), F.lit(10_000_000))
    return running_totals(moved, PRODUCT, [F.col("created_at").asc_nulls_last(), F.col("id")], {
        "in_before": (F.greatest("flow", F.lit(0)), False),
        "out_before": (F.greatest(-F.col("flow"), F.lit(0)), False)}, day)


def sale_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units, revenue, first-in-first-out cost and profit of every sale.

    The k-th unit of a product that goes out is the k-th that ever came in.  What the first x units
    cost is a broken line: its slope changes where one receipt ends and the next begins.  So it
    is a running sum of slopes over the product's units, and a sale's cost is the
    difference between two of its points.  No sale has to be joined with receipts.
    """
    t = tables(spark, data_dir)
    prices = t.scoped("products").select(
        "tenant_code", F.col("id").alias("product_id"), F.coalesce("cost_price", F.lit(0)).alias("price"))
    flows = _flows(spark, data_dir).join(prices, PRODUCT, "left").withColumn("price", F.coalesce("price", F.lit(0)))
    cost = F.coalesce("cost_per_unit", "price").cast("decimal(15,2)")
    none = F.lit(None).cast("bigint")
    point = lambda at, slope, sale=none, sign=none: F.struct(
        at.cast("bigint").alias("at"), slope.cast("decimal(15,2)").alias("slope"),
        sale.alias("sale_id"), sign.cast("bigint").alias("sign"))
    sold = F.col("sold") & F.col("reference_id").isNotNull()
    taken = F.col("out_before") - F.col("flow")
    points = flows.select(*PRODUCT, F.explode(
        F.when(F.col("flow") > 0, F.array(point(F.col("in_before"), cost), point(F.col("in_before") + F.col("flow"), -cost)))
        .when((F.col("flow") < 0) & sold, F.array(
            point(F.col("out_before"), F.lit(0), F.col("reference_id"), F.lit(-1)),
            point(taken, F.lit(0), F.col("reference_id"), F.lit(1))))).alias("p")).select(*PRODUCT, "p.*")
    # Units beyond all that came in cost the product's price.
    beyond = flows.groupBy(*PRODUCT).agg(F.sum(F.greatest("flow", F.lit(0))).alias("at"), F.max("price").alias("slope"))
    points = points.unionByName(beyond.select(
        *PRODUCT, "at", F.col("slope").cast("decimal(15,2)").alias("slope"), none.alias("sale_id"), none.alias("sign")))
    slope, at = F.col("slope"), F.col("at").cast("decimal(18,0)")
    summed = running_totals(points, PRODUCT, [F.col("at")], {"_slope": (slope, True), "_shift": (slope * at, True)},
                            block_chunk(F.col("at"), UNITS))
    sales = summed.where("sale_id is not null").groupBy("tenant_code", "sale_id").agg(
        F.sum(F.col("sign") * F.col("at")).alias("units"),
        F.sum(F.col("sign").cast("decimal(1,0)") * (F.col("_slope").cast("decimal(19,2)") * at - F.col("_shift")).cast(
            "decimal(36,2)")).alias("cost"))
    money = lambda c: c.cast("decimal(25,2)")
    revenue = F.coalesce("total_amount", F.lit(0)) - F.coalesce("tax_amount", F.lit(0))
    return (t.scoped("invoices").select("tenant_code", F.col("id").alias("sale_id"), money(revenue).alias("revenue"))
            .join(sales, ["tenant_code", "sale_id"], "left")
            .select("tenant_code", "sale_id", F.coalesce("units", F.lit(0)).cast("bigint").alias("units"), "revenue",
                    money(F.coalesce("cost", F.lit(0))).alias("cost"))
            .withColumn("profit", money(F.col("revenue") - F.col("cost"))))
