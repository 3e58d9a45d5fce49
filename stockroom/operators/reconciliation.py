"""Checks of the books against each other: sales against their lines and stock issues,
and past stock levels rebuilt from the ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.functions import clock
from stockroom.functions.exprs import MONEY, eq
from stockroom.sources import tables
from stockroom.sources.tables import only_active


def sales_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales whose header, lines and stock issues disagree, with the size of each gap.

    Lines and issues meet per sale and product, so that a sale with equal totals but other
    products is found too.  Missing parts and NULL amounts count as 0.
    """
    t = tables(spark, data_dir)
    zero = lambda c: F.coalesce(c, F.lit(0))
    lines = only_active(t.raw("invoice_lines"), t).select(
        "tenant_code", "id", "sale_id", "product_id", F.col("quantity").alias("sold"), F.lit(0).alias("issued"),
        "line_total", F.lit("line").alias("kind"))
    issues = only_active(t.raw("inventory_movements").filter(F.col("reference_type") == "venta"), t).select(
        "tenant_code", "id", F.col("reference_id").alias("sale_id"), "product_id", F.lit(0).alias("sold"),
        (-F.col("quantity")).alias("issued"), F.lit(None).cast("decimal(15,2)").alias("line_total"),
        F.lit("issue").alias("kind"))
    # Everything about a sale meets in one shuffle, also copies of its rows.
    by_sale_id = (t.parts("invoice_lines", "inventory_movements", "invoices"), "tenant_code", "sale_id")
    rows = lines.unionByName(issues).filter(F.col("sale_id").isNotNull()).repartition(*by_sale_id)
    if not t.distinct:
        rows = rows.dropDuplicates(["tenant_code", "sale_id", "kind", "id"])
    by_product = rows.groupBy("tenant_code", "sale_id", "product_id").agg(
        *(zero(F.sum(c)).alias(c) for c in ("sold", "issued", "line_total")))
    by_sale = by_product.groupBy("tenant_code", "sale_id").agg(
        F.sum("sold").alias("units_sold"), F.sum("issued").alias("units_issued"),
        F.count_if(F.col("sold") != F.col("issued")).alias("products_off"), F.sum("line_total").alias("_lines"))
    headers = t.scoped("invoices").select(
        "tenant_code", F.col("id").alias("sale_id"), "sale_number", "subtotal",
        (zero(F.col("total_amount")) - (zero(F.col("subtotal")) + zero(F.col("tax_amount"))
                                        - zero(F.col("discount_amount")))).alias("_gap")).repartition(*by_sale_id)
    compared = headers.join(by_sale, ["tenant_code", "sale_id"], "full").select(
        "tenant_code", "sale_id", "sale_number", zero(F.col("_gap")).cast(MONEY).alias("header_gap"),
        (zero(F.col("subtotal")) - zero(F.col("_lines"))).cast(MONEY).alias("lines_gap"),
        *(zero(F.col(c)).cast("bigint").alias(c) for c in ("units_sold", "units_issued", "products_off")))
    return compared.filter("header_gap <> 0 or lines_gap <> 0 or products_off > 0")


def stock_history(spark: SparkSession, data_dir: str, *, as_of=None) -> DataFrame:
    """Month-end stock and value of every product, worked back from today's balance.

    Months run from a tenant's first dated movement to the last month that has ended.
    """
    t = tables(spark, data_dir)
    units = F.col("quantity").cast("bigint")
    change = (F.when(eq(F.col("movement_type"), "entrada"), F.abs(units))
              .when(eq(F.col("movement_type"), "salida"), -F.abs(units)).otherwise(units))
    # All later changes count in the current month, which has not ended and is not listed.
    current = F.trunc(clock.dt(clock.today(as_of)), "month")
    monthly = (t.scoped("inventory_movements", where=F.col("created_at").isNotNull())
               .withColumn("month", F.least(F.trunc(F.to_date("created_at"), "month"), current))
               .groupBy("tenant_code", "product_id", "month")
               .agg(F.sum(F.when(change > 0, change)).alias("units_in"),
                    F.sum(F.when(change < 0, -change)).alias("units_out")))
    span = monthly.groupBy("tenant_code").agg(F.min("month").alias("_first")).filter(F.col("_first") < current)
    products = t.scoped("products").select("tenant_code", F.col("id").alias("product_id"), "current_stock", "cost_price")
    months = F.explode(F.sequence("_first", current, F.expr("interval 1 month")))
    rows = (products.join(span, "tenant_code").withColumn("month", months)
            .join(monthly, ["tenant_code", "product_id", "month"], "left")
            .withColumns({c: F.coalesce(c, F.lit(0)).cast("bigint") for c in ("units_in", "units_out")}))
    later = Window.partitionBy("tenant_code", "product_id").orderBy(F.col("month").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    changed_later = F.coalesce(F.sum(F.col("units_in") - F.col("units_out")).over(later), F.lit(0))
    rows = rows.withColumn("closing_stock", F.coalesce("current_stock", F.lit(0)).cast("bigint") - changed_later)
    return rows.filter(F.col("month") < current).select(
        "tenant_code", "product_id", "month", "units_in", "units_out", "closing_stock",
        (F.col("closing_stock").cast("decimal(20,0)") * F.col("cost_price")).cast(MONEY).alias("stock_value"))


# DuckDB statement of sales_reconciliation's result.
SALES_RECONCILIATION_SQL = """
WITH live AS (SELECT tenant_code FROM tenants WHERE active),
l AS (SELECT DISTINCT ON (tenant_code, id) * FROM invoice_lines),
m AS (SELECT DISTINCT ON (tenant_code, id) * FROM inventory_movements WHERE reference_type = 'venta'),
sold AS (SELECT tenant_code, sale_id, product_id, SUM(quantity) AS n FROM l GROUP BY ALL),
issued AS (SELECT tenant_code, reference_id AS sale_id, product_id, -SUM(quantity) AS n FROM m GROUP BY ALL),
ids AS (SELECT tenant_code, id AS sale_id FROM invoices UNION SELECT tenant_code, sale_id FROM l
        UNION SELECT tenant_code, reference_id FROM m),
off AS (SELECT tenant_code, sale_id, COUNT(*) AS n FROM sold FULL JOIN issued USING (tenant_code, sale_id, product_id)
        WHERE COALESCE(sold.n, 0) <> COALESCE(issued.n, 0) GROUP BY ALL),
r AS (
  SELECT d.tenant_code, d.sale_id, i.sale_number,
    COALESCE(i.total_amount, 0) - COALESCE(i.subtotal, 0) - COALESCE(i.tax_amount, 0)
      + COALESCE(i.discount_amount, 0) AS header_gap,
    COALESCE(i.subtotal, 0) - COALESCE((SELECT SUM(line_total) FROM l
      WHERE l.tenant_code = d.tenant_code AND l.sale_id = d.sale_id), 0) AS lines_gap,
    COALESCE((SELECT SUM(n) FROM sold s WHERE s.tenant_code = d.tenant_code AND s.sale_id = d.sale_id), 0) AS units_sold,
    COALESCE((SELECT SUM(n) FROM issued s WHERE s.tenant_code = d.tenant_code AND s.sale_id = d.sale_id), 0) AS units_issued,
    COALESCE(off.n, 0) AS products_off
  FROM ids d LEFT JOIN invoices i ON i.tenant_code = d.tenant_code AND i.id = d.sale_id
  LEFT JOIN off ON off.tenant_code = d.tenant_code AND off.sale_id = d.sale_id
  WHERE d.tenant_code IN (FROM live) AND d.sale_id IS NOT NULL)
SELECT * FROM r WHERE header_gap <> 0 OR lines_gap <> 0 OR products_off > 0
"""

# DuckDB statement of stock_history's result (as_of 2025-07-01).
STOCK_HISTORY_SQL = """
WITH m AS (
  SELECT tenant_code, product_id, created_at,
    CASE WHEN movement_type = 'entrada' THEN ABS(quantity) WHEN movement_type = 'salida' THEN -ABS(quantity)
      ELSE quantity END AS change
  FROM (SELECT DISTINCT ON (tenant_code, id) * FROM inventory_movements) WHERE created_at IS NOT NULL),
months AS (
  SELECT tenant_code, UNNEST(generate_series(date_trunc('month', MIN(created_at)), TIMESTAMP '2025-06-01',
    INTERVAL 1 MONTH))::DATE AS month
  FROM m GROUP BY tenant_code)
SELECT p.tenant_code, p.id AS product_id, s.month,
  COALESCE(SUM(change) FILTER (WHERE change > 0 AND m.created_at < s.month + INTERVAL 1 MONTH), 0) AS units_in,
  COALESCE(-SUM(change) FILTER (WHERE change < 0 AND m.created_at < s.month + INTERVAL 1 MONTH), 0) AS units_out,
  COALESCE(ANY_VALUE(p.current_stock), 0)
    - COALESCE(SUM(change) FILTER (WHERE m.created_at >= s.month + INTERVAL 1 MONTH), 0) AS closing_stock,
  (COALESCE(ANY_VALUE(p.current_stock), 0)
    - COALESCE(SUM(change) FILTER (WHERE m.created_at >= s.month + INTERVAL 1 MONTH), 0)) * ANY_VALUE(p.cost_price)
    AS stock_value
FROM products p JOIN months s USING (tenant_code)
LEFT JOIN m ON m.tenant_code = p.tenant_code AND m.product_id = p.id AND m.created_at >= s.month
WHERE p.tenant_code IN (SELECT tenant_code FROM tenants WHERE active)
GROUP BY p.tenant_code, p.id, s.month
"""
