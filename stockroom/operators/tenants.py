"""Tenant-wide jobs: scoped scans, row counts per table and usage figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.functions.exprs import MONEY, eq
from stockroom.sources import schemas, tables


def tenant_scan(
    spark: SparkSession, data_dir: str, *, table: str = "products", tenant_codes=None
) -> DataFrame:
    """A table's stored rows for the chosen tenants; unknown or inactive ones see nothing."""
    t = tables(spark, data_dir)
    allowed = t.active_tenants()
    if tenant_codes is not None:
        allowed = allowed.filter(F.col("tenant_code").isin(list(tenant_codes)))
    return t.raw(table).join(F.broadcast(allowed), "tenant_code", "left_semi")


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct keys per (active tenant, business table), zero where a tenant has none."""
    t = tables(spark, data_dir)
    counts = None
    for name in schemas.STORED_TABLES:
        c = t.clean(name).groupBy("tenant_code").agg(F.count(F.lit(1)).alias("row_count"))
        c = c.withColumn("table_name", F.lit(name))
        counts = c if counts is None else counts.unionByName(c)
    # One row per (active tenant, table): the fixed table list is exploded per tenant.
    names = F.array(*[F.lit(n) for n in schemas.STORED_TABLES])
    grid = t.active_tenants().select("tenant_code", F.explode(names).alias("table_name"))
    df = grid.join(counts, ["tenant_code", "table_name"], "left")
    return df.select(
        "tenant_code",
        "table_name",
        F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
    )


def tenant_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per registry row: active products, clients, insights; sales; stock value; quota."""
    t = tables(spark, data_dir)
    products = t.clean("products").groupBy("tenant_code").agg(
        F.count_if(F.col("active")).alias("active_products"),
        F.sum(
            F.when(F.col("active"), F.col("current_stock").cast("decimal(10,0)") * F.col("cost_price"))
        ).alias("_value"),
    )
    clients = t.clean("buyers").groupBy("tenant_code").agg(
        F.count_if(F.col("active")).alias("active_clients")
    )
    insights = t.clean("insights").groupBy("tenant_code").agg(
        F.count_if(F.col("is_active")).alias("active_insights")
    )
    sales = t.clean("invoices").groupBy("tenant_code").agg(
        F.count(F.lit(1)).alias("total_sales"),
        F.sum(F.when(eq(F.col("payment_status"), "pagado"), F.col("total_amount"))).alias("_paid"),
    )
    df = (
        t.tenants()
        .select("tenant_code", "max_products")
        .join(products, "tenant_code", "left")
        .join(clients, "tenant_code", "left")
        .join(insights, "tenant_code", "left")
        .join(sales, "tenant_code", "left")
    )
    zero = F.lit(0).cast(MONEY)
    active_products = F.coalesce(F.col("active_products"), F.lit(0)).cast("bigint")
    return df.select(
        "tenant_code",
        active_products.alias("active_products"),
        F.coalesce(F.col("active_clients"), F.lit(0)).cast("bigint").alias("active_clients"),
        F.coalesce(F.col("active_insights"), F.lit(0)).cast("bigint").alias("active_insights"),
        F.coalesce(F.col("total_sales"), F.lit(0)).cast("bigint").alias("total_sales"),
        F.coalesce(F.col("_value").cast(MONEY), zero).alias("inventory_value"),
        F.coalesce(F.col("_paid").cast(MONEY), zero).alias("paid_revenue"),
        F.round(
            F.try_divide(active_products.cast("double") * 100, F.col("max_products").cast("double")), 2
        ).alias("product_quota_pct"),
    )


CODE_PATTERN = r"\A[a-z0-9_]+\z"
# Plan defaults for a new tenant.
TENANT_DEFAULTS = {"plan": "basic", "max_users": 5, "max_products": 1000}


def tenant_registry(registry: DataFrame, requests: DataFrame, *, as_of=None) -> DataFrame:
    """Apply create and deactivate requests to the tenant registry.

    ``requests`` has ``seq``, ``action`` ('create' or 'deactivate'), ``tenant_code`` and
    optional registry columns.  A create needs a new code of lower-case letters, digits and ``_``
    and takes plan defaults; a deactivate is a soft delete of a code
    that is known when its turn comes: one before the code's creation has no effect.
    Returns the registry after the requests, ranked newest first.
    """
    from pyspark.sql import Window

    from stockroom.functions import clock

    now = clock.ts(clock.parse_as_of(as_of))
    known = registry.select("tenant_code", F.lit(True).alias("_known"))
    creates = requests.filter(F.col("action") == "create").join(known, "tenant_code", "left")
    first = Window.partitionBy("tenant_code").orderBy("seq")
    creates = creates.withColumn("_first", F.row_number().over(first) == 1)
    ok = creates.filter(
        F.col("_known").isNull() & F.col("_first") & F.col("tenant_code").rlike(CODE_PATTERN)
    )
    top = registry.agg(F.max("id").alias("_max"))
    added = ok.join(F.broadcast(top), how="left").withColumn(
        "id", F.coalesce(F.col("_max"), F.lit(0)) + F.row_number().over(Window.orderBy("seq"))
    )
    cols = {}
    for c in registry.columns:
        if c in TENANT_DEFAULTS:
            cols[c] = F.coalesce(F.col(c), F.lit(TENANT_DEFAULTS[c])) if c in added.columns else F.lit(TENANT_DEFAULTS[c])
        elif c == "active":
            cols[c] = F.lit(True)
        elif c in ("created_at", "updated_at"):
            cols[c] = now
        elif c in added.columns:
            cols[c] = F.col(c)
        else:
            cols[c] = F.lit(None)
    added = added.select(*[v.cast(registry.schema[c].dataType).alias(c) for c, v in cols.items()])
    merged = registry.unionByName(added)
    since = known.select("tenant_code", F.lit(None).cast("bigint").alias("_since")).unionByName(
        ok.select("tenant_code", F.col("seq").alias("_since"))
    )
    off = (
        requests.filter(F.col("action") == "deactivate").join(since, "tenant_code")
        .filter(F.col("_since").isNull() | (F.col("seq") > F.col("_since")))
        .select("tenant_code").distinct().withColumn("_off", F.lit(True))
    )
    merged = merged.join(off, "tenant_code", "left").withColumns(
        {
            "active": F.when(F.col("_off").isNotNull(), F.lit(False)).otherwise(F.col("active")),
            "updated_at": F.when(F.col("_off").isNotNull(), now).otherwise(F.col("updated_at")),
        }
    ).select(*registry.columns)
    rank = F.row_number().over(Window.orderBy(F.col("created_at").desc(), F.col("tenant_code")))
    return merged.withColumn("rank", rank)


# DuckDB statement of table_counts' result.
TABLE_COUNTS_SQL = """
WITH c AS (
  SELECT tenant_code, 'products' AS table_name, COUNT(DISTINCT id) AS n FROM products GROUP BY 1
  UNION ALL SELECT tenant_code, 'buyers', COUNT(DISTINCT id) FROM buyers GROUP BY 1
  UNION ALL SELECT tenant_code, 'invoices', COUNT(DISTINCT id) FROM invoices GROUP BY 1
  UNION ALL SELECT tenant_code, 'invoice_lines', COUNT(DISTINCT id) FROM invoice_lines GROUP BY 1
  UNION ALL SELECT tenant_code, 'inventory_movements', COUNT(DISTINCT id)
    FROM inventory_movements GROUP BY 1
  UNION ALL SELECT tenant_code, 'insights', COUNT(DISTINCT id) FROM insights GROUP BY 1),
grid AS (
  SELECT t.tenant_code, x.table_name FROM tenants t,
    (VALUES ('products'), ('buyers'), ('invoices'), ('invoice_lines'),
            ('inventory_movements'), ('insights')) x(table_name)
  WHERE t.active)
SELECT g.tenant_code, g.table_name, COALESCE(c.n, 0) AS row_count
FROM grid g LEFT JOIN c USING (tenant_code, table_name)
"""

# DuckDB statement of tenant_usage's result.
TENANT_USAGE_SQL = """
SELECT t.tenant_code,
  (SELECT COUNT(*) FROM products p WHERE p.tenant_code = t.tenant_code AND p.active)
    AS active_products,
  (SELECT COUNT(*) FROM buyers b WHERE b.tenant_code = t.tenant_code AND b.active)
    AS active_clients,
  (SELECT COUNT(*) FROM insights i WHERE i.tenant_code = t.tenant_code AND i.is_active)
    AS active_insights,
  (SELECT COUNT(*) FROM invoices i WHERE i.tenant_code = t.tenant_code) AS total_sales,
  COALESCE((SELECT SUM(p.current_stock * p.cost_price) FROM products p
            WHERE p.tenant_code = t.tenant_code AND p.active), 0) AS inventory_value,
  COALESCE((SELECT SUM(i.total_amount) FROM invoices i
            WHERE i.tenant_code = t.tenant_code AND i.payment_status = 'pagado'), 0)
    AS paid_revenue,
  ROUND((SELECT COUNT(*) FROM products p WHERE p.tenant_code = t.tenant_code AND p.active)
        * 100.0 / NULLIF(t.max_products, 0), 2) AS product_quota_pct
FROM tenants t
"""
