"""Catalogue queries: lists, lookups, search, low stock and catalogue figures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.functions.exprs import margin_pct
from stockroom.functions.ranking import top_k
from stockroom.sources import tables


def stock_status(stock: Column, low: Column, high: Column) -> Column:
    """'low' at or below the minimum, 'high' at or above the maximum, else 'normal'."""
    return (
        F.when(F.coalesce(stock <= low, F.lit(False)), "low")
        .when(F.coalesce(stock >= high, F.lit(False)), "high")
        .otherwise("normal")
    )


def _with_margin_and_status(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "profit_margin_percent": margin_pct(F.col("selling_price"), F.col("cost_price")).cast(
                "decimal(38,2)"
            ),
            "stock_status": stock_status(
                F.col("current_stock"), F.col("min_stock_threshold"), F.col("max_stock_threshold")
            ),
        }
    )


def product_list(
    spark: SparkSession,
    data_dir: str,
    *,
    category: str | None = None,
    brand: str | None = None,
    active: bool | None = None,
    low_stock: bool = False,
    limit: int | None = None,
    offset: int = 0,
) -> DataFrame:
    """Filtered catalogue with profit margin and stock status, ranked by name per tenant."""
    df = tables(spark, data_dir).scoped("products")
    if category is not None:
        df = df.filter(F.col("category") == category)
    if brand is not None:
        df = df.filter(F.col("brand") == brand)
    if active is not None:
        df = df.filter(F.col("active") == F.lit(active))
    if low_stock:
        df = df.filter(F.col("current_stock") <= F.col("min_stock_threshold"))
    df = _with_margin_and_status(df)
    df = top_k(df, ["tenant_code"], [F.col("name").asc(), F.col("id").asc()], limit, offset)
    return df.select(
        "tenant_code", "id", "sku", "name", "category", "brand", "cost_price",
        "selling_price", "current_stock", "active", "profit_margin_percent",
        "stock_status", "rank",
    )


def product_lookup_keys(keys: DataFrame, spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue rows (margin, stock status) for given (tenant_code, id) keys."""
    products = tables(spark, data_dir).scoped("products")
    keys = keys.select("tenant_code", F.col("id")).dropna().distinct()
    df = _with_margin_and_status(products.join(keys, ["tenant_code", "id"], "left_semi"))
    return df.select(
        "tenant_code", "id", "sku", "name", "selling_price", "current_stock", "active",
        "profit_margin_percent", "stock_status",
    )


def product_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the products named by the external stock counts, inactive ones too."""
    counts = tables(spark, data_dir).raw("stock_counts")
    keys = counts.select("tenant_code", F.col("product_id").alias("id"))
    return product_lookup_keys(keys, spark, data_dir)


def product_search(
    spark: SparkSession, data_dir: str, *, term: str = "leche", limit: int = 20
) -> DataFrame:
    """Active products whose name, sku, category or brand contains the term (ILIKE)."""
    pattern = f"%{term}%"
    df = tables(spark, data_dir).scoped("products").filter(F.col("active"))
    name_hit = F.coalesce(F.col("name").ilike(pattern), F.lit(False))
    any_hit = name_hit
    for c in ("sku", "category", "brand"):
        any_hit = any_hit | F.coalesce(F.col(c).ilike(pattern), F.lit(False))
    df = df.filter(any_hit).withColumn("hit_class", F.when(name_hit, 1).otherwise(2))
    df = top_k(
        df, ["tenant_code"], [F.col("hit_class"), F.col("name"), F.col("id")], limit
    )
    return df.select(
        "tenant_code", "id", "sku", "name", "category", "brand", "selling_price",
        "current_stock", "hit_class", "rank",
    )


def low_stock_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active products of active tenants at or below their minimum stock."""
    return (
        tables(spark, data_dir)
        .scoped("products")
        .filter(F.col("active") & (F.col("current_stock") <= F.col("min_stock_threshold")))
    )


def product_low_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products at or below minimum with units needed, most depleted first."""
    df = low_stock_products(spark, data_dir).withColumns(
        {
            "units_needed": F.col("min_stock_threshold") - F.col("current_stock"),
            "stock_ratio": F.try_divide(
                F.col("current_stock").cast("double"), F.col("min_stock_threshold").cast("double")
            ),
        }
    )
    df = df.withColumn(
        "stock_ratio",
        F.when(F.col("min_stock_threshold") == 0, F.lit(None).cast("double")).otherwise(
            F.col("stock_ratio")
        ),
    )
    df = top_k(df, ["tenant_code"], [F.col("stock_ratio").asc_nulls_last(), F.col("id")])
    return df.select(
        "tenant_code", "id", "sku", "name", "current_stock", "min_stock_threshold",
        "units_needed", "stock_ratio", "rank",
    )


def product_figures(products: DataFrame) -> DataFrame:
    """Per-tenant catalogue aggregate over the given products (one partial-agg pass)."""
    margin = F.try_divide(
        (F.col("selling_price") - F.col("cost_price")) * F.lit(100), F.col("selling_price")
    )
    has_margin = (F.col("selling_price") > 0) & F.col("cost_price").isNotNull()
    stock_value = F.col("current_stock").cast("decimal(10,0)") * F.col("cost_price")
    return products.groupBy("tenant_code").agg(
        F.count(F.lit(1)).alias("total_products"),
        F.count_if(F.col("active")).alias("active_products"),
        F.count_if(F.col("current_stock") <= F.col("min_stock_threshold")).alias("low_stock"),
        F.count_if(F.col("current_stock") == 0).alias("zero_stock"),
        F.count_distinct("category").alias("categories"),
        F.count_distinct("brand").alias("brands"),
        F.sum("selling_price").alias("_price_sum"),
        F.count("selling_price").alias("_price_n"),
        F.sum(stock_value).alias("stock_value"),
        F.avg(F.when(has_margin, margin.cast("double"))).alias("_avg_margin"),
    )


def product_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per active tenant: product counts, low and empty stock, distinct categories and
    brands, mean price, stock value at cost and mean margin."""
    t = tables(spark, data_dir)
    agg = product_figures(t.scoped("products"))
    out = t.active_tenants().join(agg, "tenant_code", "left")
    return out.select(
        "tenant_code",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("total_products", "active_products", "low_stock", "zero_stock",
                    "categories", "brands")],
        F.round(F.try_divide(F.col("_price_sum"), F.col("_price_n")), 2)
        .cast("decimal(38,2)").alias("avg_price"),
        F.col("stock_value").cast("decimal(38,2)").alias("stock_value"),
        F.round(F.col("_avg_margin"), 2).alias("avg_margin"),
    )


def product_insert(requests: DataFrame, stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add products from create requests; a known SKU (exact) is rejected.

    Returns (new product rows with ids and defaults, rejected requests with reason).
    """
    from stockroom.sources.loads import PRODUCT_DEFAULTS, insert_new

    return insert_new(requests, stored, "sku", PRODUCT_DEFAULTS, required=("name", "selling_price"))


# DuckDB statement of product_stats' result.
PRODUCT_STATS_SQL = """
SELECT t.tenant_code,
  COUNT(p.id) AS total_products,
  COUNT(*) FILTER (WHERE p.active) AS active_products,
  COUNT(*) FILTER (WHERE p.current_stock <= p.min_stock_threshold) AS low_stock,
  COUNT(*) FILTER (WHERE p.current_stock = 0) AS zero_stock,
  COUNT(DISTINCT p.category) AS categories,
  COUNT(DISTINCT p.brand) AS brands,
  ROUND(AVG(p.selling_price), 2) AS avg_price,
  SUM(p.current_stock * p.cost_price) AS stock_value,
  ROUND(AVG((p.selling_price - p.cost_price) * 100.0 / p.selling_price)
        FILTER (WHERE p.selling_price > 0 AND p.cost_price IS NOT NULL), 2) AS avg_margin
FROM tenants t LEFT JOIN products p ON p.tenant_code = t.tenant_code
WHERE t.active
GROUP BY t.tenant_code
"""

# DuckDB statement of product_low_stock's result.
PRODUCT_LOW_STOCK_SQL = """
WITH low AS (
  SELECT tenant_code, id, sku, name, current_stock, min_stock_threshold,
         min_stock_threshold - current_stock AS units_needed,
         CASE WHEN min_stock_threshold = 0 THEN NULL
              ELSE current_stock::DOUBLE / min_stock_threshold END AS stock_ratio
  FROM products
  WHERE active AND current_stock <= min_stock_threshold
    AND tenant_code IN (SELECT tenant_code FROM tenants WHERE active))
SELECT *, ROW_NUMBER() OVER (PARTITION BY tenant_code ORDER BY stock_ratio ASC NULLS LAST, id)
  AS rank FROM low
"""
