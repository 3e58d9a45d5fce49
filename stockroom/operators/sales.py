"""Sales queries: invoice lists, documents, statistics, time buckets and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.functions import clock
from stockroom.functions.exprs import MONEY, eq, money
from stockroom.functions.ranking import top_k
from stockroom.sources import tables


def sold_lines(spark: SparkSession, data_dir: str, date_from=None, date_to=None) -> DataFrame:
    """Invoice lines of active tenants joined to their invoice (date-filtered).

    The invoice filter runs before the join and is pushed into the Parquet scan.
    """
    t = tables(spark, data_dir)
    invoices = t.scoped("invoices").filter(clock.day_range("sale_date", date_from, date_to))
    return t.lines_of(
        invoices.select("tenant_code", F.col("id").alias("sale_id"), "client_id", "sale_date")
    )


def product_sales(lines: DataFrame) -> DataFrame:
    """Per (tenant, product): units, revenue, distinct sales and mean unit price.

    Partial aggregation runs before the shuffle, so a product that carries a large
    share of all lines still leaves each task as a single row.
    """
    return lines.groupBy("tenant_code", "product_id").agg(
        F.sum("quantity").cast("bigint").alias("units_sold"),
        F.sum("line_total").alias("revenue"),
        F.count_distinct("sale_id").alias("sales_count"),
        F.sum("unit_price").alias("_price_sum"),
        F.count("unit_price").alias("_price_n"),
    )


def top_products(
    spark: SparkSession, data_dir: str, *, date_from=None, date_to=None, limit: int = 20
) -> DataFrame:
    """Per tenant the best-selling products by units in a date range."""
    t = tables(spark, data_dir)
    agg = product_sales(sold_lines(spark, data_dir, date_from, date_to))
    products = t.scoped("products").select(
        "tenant_code", F.col("id").alias("product_id"), "sku", "name"
    )
    df = agg.join(products, ["tenant_code", "product_id"]).withColumns(
        {
            "revenue": F.col("revenue").cast(MONEY),
            "avg_unit_price": money(F.try_divide(F.col("_price_sum"), F.col("_price_n"))),
            "revenue_per_unit": money(F.try_divide(F.col("revenue"), F.col("units_sold"))),
        }
    )
    df = top_k(
        df, ["tenant_code"], [F.col("units_sold").desc(), F.col("product_id")], limit
    )
    return df.select(
        "tenant_code", "product_id", "sku", "name", "units_sold", "revenue",
        "sales_count", "avg_unit_price", "revenue_per_unit", "rank",
    )


def _headers_with_client(spark, data_dir, *, client_id=None, payment_status=None,
                         date_from=None, date_to=None, min_amount=None, max_amount=None):
    t = tables(spark, data_dir)
    df = t.scoped("invoices").filter(clock.day_range("sale_date", date_from, date_to))
    if client_id is not None:
        df = df.filter(F.col("client_id") == client_id)
    if payment_status is not None:
        df = df.filter(F.col("payment_status") == payment_status)
    if min_amount is not None:
        df = df.filter(F.col("total_amount") >= F.lit(min_amount))
    if max_amount is not None:
        df = df.filter(F.col("total_amount") <= F.lit(max_amount))
    clients = t.scoped("buyers").select(
        "tenant_code", F.col("id").alias("client_id"), "client_code", "business_name",
        "client_type", "city", "state",
    )
    return df.join(clients, ["tenant_code", "client_id"])


def sales_list(
    spark: SparkSession,
    data_dir: str,
    *,
    client_id=None,
    payment_status=None,
    date_from=None,
    date_to=None,
    min_amount=None,
    limit: int | None = None,
    offset: int = 0,
) -> DataFrame:
    """Filtered invoice headers with client name, code and type, newest first."""
    df = _headers_with_client(
        spark, data_dir, client_id=client_id, payment_status=payment_status,
        date_from=date_from, date_to=date_to, min_amount=min_amount,
    )
    df = top_k(
        df, ["tenant_code"], [F.col("sale_date").desc(), F.col("id").desc()], limit, offset
    )
    return df.select(
        "tenant_code", "id", "sale_number", "sale_date", "total_amount", "payment_status",
        "client_id", "client_code", "business_name", "client_type", "rank",
    )


def sales_enriched(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of=None,
    client_id=None,
    payment_status=None,
    date_from=None,
    date_to=None,
    min_amount=None,
    max_amount=None,
    limit: int | None = None,
    offset: int = 0,
) -> DataFrame:
    """Invoice headers with client location, line count, units and days past due."""
    today = clock.dt(clock.today(as_of))
    df = _headers_with_client(
        spark, data_dir, client_id=client_id, payment_status=payment_status,
        date_from=date_from, date_to=date_to, min_amount=min_amount, max_amount=max_amount,
    )
    per_sale = (
        tables(spark, data_dir)
        .scoped("invoice_lines")
        .groupBy("tenant_code", F.col("sale_id").alias("id"))
        .agg(F.count(F.lit(1)).alias("items_count"), F.sum("quantity").cast("bigint").alias("total_units"))
    )
    df = df.join(per_sale, ["tenant_code", "id"], "left")
    late = (F.col("payment_status") != "pagado") & (F.col("due_date") < today)
    df = df.withColumns(
        {
            "items_count": F.coalesce(F.col("items_count"), F.lit(0)).cast("bigint"),
            "days_overdue": F.when(
                F.coalesce(late, F.lit(False)), F.datediff(today, F.col("due_date"))
            ).otherwise(0),
        }
    )
    df = top_k(
        df, ["tenant_code"], [F.col("sale_date").desc(), F.col("id").desc()], limit, offset
    )
    return df.select(
        "tenant_code", "id", "sale_number", "sale_date", "due_date", "total_amount",
        "payment_status", "client_id", "business_name", "city", "state", "items_count",
        "total_units", "days_overdue", "rank",
    )


def sale_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """One nested document per invoice: header, client contact and sorted lines.

    Lines are grouped per invoice (a few dozen at most) and sorted by line id
    inside the aggregate; no invoice-spanning collection happens.
    """
    t = tables(spark, data_dir)
    products = t.scoped("products").select(
        "tenant_code", F.col("id").alias("product_id"), "sku", "name",
        F.col("current_stock").alias("available_stock"),
    )
    lines = t.scoped("invoice_lines").join(products, ["tenant_code", "product_id"], "left")
    line = F.struct(
        F.col("id").alias("line_id"), "product_id", "sku", "name", "quantity", "unit_price",
        "discount_amount", "line_total", "available_stock",
    )
    per_sale = lines.groupBy("tenant_code", F.col("sale_id").alias("id")).agg(
        F.sort_array(F.collect_list(line)).alias("lines"),
        F.sum("line_total").cast(MONEY).alias("lines_total"),
    )
    clients = t.scoped("buyers").select(
        "tenant_code", F.col("id").alias("client_id"), "business_name", "email", "phone"
    )
    df = (
        t.scoped("invoices")
        .join(clients, ["tenant_code", "client_id"], "left")
        .join(per_sale, ["tenant_code", "id"], "left")
    )
    return df.select(
        "tenant_code", "id", "sale_number", "sale_date", "due_date", "subtotal",
        "tax_amount", "discount_amount", "total_amount", "payment_status", "business_name",
        "email", "phone",
        F.coalesce(F.col("lines"), F.array().cast(per_sale.schema["lines"].dataType)).alias("lines"),
        "lines_total",
    )


def status_figures(invoices: DataFrame, *by: str) -> DataFrame:
    """Sale counts by status and revenue figures per tenant, and ``by`` (one aggregate pass)."""
    st = F.col("payment_status")
    return invoices.groupBy("tenant_code", *by).agg(
        F.count(F.lit(1)).alias("total_sales"),
        F.count_if(eq(st, "pendiente")).alias("pending_count"),
        F.count_if(eq(st, "parcial")).alias("partial_count"),
        F.count_if(eq(st, "pagado")).alias("paid_count"),
        F.count_if(eq(st, "vencido")).alias("overdue_count"),
        F.count_if(eq(st, "cancelado")).alias("cancelled_count"),
        F.sum("total_amount").alias("total_revenue"),
        F.sum(F.when(eq(st, "pagado"), F.col("total_amount"))).alias("paid_revenue"),
        F.sum(F.when(st.isin("pendiente", "parcial"), F.col("total_amount"))).alias(
            "pending_revenue"
        ),
        F.sum(F.col("total_amount")).alias("_total"),
        F.count("total_amount").alias("_n"),
        F.sum("subtotal").alias("total_subtotal"),
        F.sum("tax_amount").alias("total_tax"),
        F.sum(F.when(st.isNotNull() & (st != "pagado"), F.col("total_amount"))).alias(
            "uncollected"
        ),
        F.max("total_amount").alias("max_sale"),
        F.min("total_amount").alias("min_sale"),
        *(() if by else (F.count_distinct("client_id").alias("unique_clients"),)),
    )


def sales_stats(
    spark: SparkSession, data_dir: str, *, date_from=None, date_to=None
) -> DataFrame:
    """Per active tenant sale counts by status, revenue figures and distinct clients."""
    t = tables(spark, data_dir)
    inv = t.scoped("invoices").filter(clock.day_range("sale_date", date_from, date_to))
    return stats_report(t.active_tenants(), status_figures(inv))


def stats_report(tenants: DataFrame, figures: DataFrame) -> DataFrame:
    """The columns of ``sales_stats`` from figures per tenant, zero where a tenant has none."""
    df = tenants.join(figures, "tenant_code", "left")
    counts = ["total_sales", "pending_count", "partial_count", "paid_count", "overdue_count",
              "cancelled_count"]
    return df.select(
        "tenant_code",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
        F.col("total_revenue").cast(MONEY),
        F.col("paid_revenue").cast(MONEY),
        F.col("pending_revenue").cast(MONEY),
        money(F.try_divide(F.col("total_revenue"), F.col("total_sales"))).alias("avg_sale"),
        F.coalesce(F.col("unique_clients"), F.lit(0)).cast("bigint").alias("unique_clients"),
    )


def sales_collection_stats(
    spark: SparkSession, data_dir: str, *, date_from=None, date_to=None
) -> DataFrame:
    """Per active tenant status counts, sums, collected/uncollected and sale extremes."""
    t = tables(spark, data_dir)
    inv = t.scoped("invoices").filter(clock.day_range("sale_date", date_from, date_to))
    return collection_report(t.active_tenants(), status_figures(inv))


def collection_report(tenants: DataFrame, figures: DataFrame) -> DataFrame:
    """The columns of ``sales_collection_stats`` from figures per tenant."""
    df = tenants.join(figures, "tenant_code", "left")
    counts = ["total_sales", "paid_count", "pending_count", "partial_count", "overdue_count"]
    return df.select(
        "tenant_code",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
        F.col("_total").cast(MONEY).alias("total_amount"),
        F.col("total_subtotal").cast(MONEY),
        F.col("total_tax").cast(MONEY),
        F.col("paid_revenue").cast(MONEY).alias("collected"),
        F.col("uncollected").cast(MONEY),
        money(F.try_divide(F.col("_total"), F.col("total_sales"))).alias("avg_sale"),
        "max_sale",
        "min_sale",
        F.coalesce(F.col("unique_clients"), F.lit(0)).cast("bigint").alias("unique_clients"),
    )


_LABELS = {
    "hour": "yyyy-MM-dd HH:00",
    "day": "yyyy-MM-dd",
    "month": "yyyy-MM",
    "year": "yyyy",
}


def _bucket(period: str):
    if period not in ("hour", "day", "week", "month", "year"):
        raise ValueError(f"unknown period {period!r}")
    start = F.date_trunc(period, F.col("sale_date").cast("timestamp")).cast("timestamp_ntz")
    if period == "week":
        label = F.format_string(
            "%d-%02d",
            F.expr("extract(YEAROFWEEK FROM sale_date)"),
            F.weekofyear("sale_date"),
        )
    else:
        label = F.date_format(start, _LABELS[period])
    return start, label


def sales_by_period(
    spark: SparkSession,
    data_dir: str,
    *,
    period: str = "day",
    date_from=None,
    date_to=None,
    limit: int = 50,
) -> DataFrame:
    """Per tenant and time bucket: count, revenue, mean sale, distinct clients; oldest first."""
    start, label = _bucket(period)
    inv = tables(spark, data_dir).scoped("invoices").filter(
        clock.day_range("sale_date", date_from, date_to)
    )
    agg = inv.groupBy("tenant_code", start.alias("bucket_start")).agg(
        F.first(label).alias("label"),
        F.count(F.lit(1)).alias("sales_count"),
        F.sum("total_amount").alias("_rev"),
        F.count_distinct("client_id").alias("unique_clients"),
    )
    agg = agg.withColumns(
        {
            "revenue": F.col("_rev").cast(MONEY),
            "avg_sale": money(F.try_divide(F.col("_rev"), F.col("sales_count"))),
        }
    )
    agg = top_k(agg, ["tenant_code"], [F.col("bucket_start")], limit)
    return agg.select(
        "tenant_code", "bucket_start", "label", "sales_count", "revenue", "avg_sale",
        "unique_clients", "rank",
    )


def sales_trend(
    spark: SparkSession, data_dir: str, *, as_of=None, period: str = "month", periods: int = 12
) -> DataFrame:
    """Per tenant and period label: sales measures and units over the last n periods."""
    if period == "day":
        start = clock.days_before(as_of, periods)
        label = F.date_format("sale_date", "yyyy-MM-dd")
    elif period == "week":
        start = clock.days_before(as_of, 7 * periods)
        label = F.format_string(
            "%d-W%02d",
            F.year("sale_date"),
            F.floor((F.dayofyear("sale_date") - 1) / 7).cast("int") + 1,
        )
    elif period == "month":
        start = clock.months_before(as_of, periods)
        label = F.date_format("sale_date", "yyyy-MM")
    elif period == "year":
        start = clock.years_before(as_of, periods)
        label = F.date_format("sale_date", "yyyy")
    else:
        raise ValueError(f"unknown period {period!r}")
    t = tables(spark, data_dir)
    inv = t.scoped("invoices").filter(F.col("sale_date") >= clock.ts(start))
    units = (
        t.scoped("invoice_lines")
        .groupBy("tenant_code", F.col("sale_id").alias("id"))
        .agg(F.sum("quantity").alias("units"))
    )
    # Lines are pre-aggregated per invoice before the join, so each header joins once.
    df = inv.join(units, ["tenant_code", "id"], "left")
    agg = df.groupBy("tenant_code", label.alias("label")).agg(
        F.count(F.lit(1)).alias("sales_count"),
        F.sum("total_amount").alias("_rev"),
        F.count_distinct("client_id").alias("unique_clients"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units_sold"),
    )
    return agg.select(
        "tenant_code",
        "label",
        "sales_count",
        F.col("_rev").cast(MONEY).alias("revenue"),
        money(F.try_divide(F.col("_rev"), F.col("sales_count"))).alias("avg_sale"),
        "unique_clients",
        "units_sold",
    )


def top_products_by_revenue(
    spark: SparkSession, data_dir: str, *, date_from=None, date_to=None, limit: int = 10
) -> DataFrame:
    """Per tenant the products with the highest line revenue."""
    t = tables(spark, data_dir)
    agg = product_sales(sold_lines(spark, data_dir, date_from, date_to))
    products = t.scoped("products").select("tenant_code", F.col("id").alias("product_id"), "name")
    df = agg.join(products, ["tenant_code", "product_id"]).withColumn(
        "revenue", F.col("revenue").cast(MONEY)
    )
    df = top_k(df, ["tenant_code"], [F.col("revenue").desc(), F.col("product_id")], limit)
    return df.select(
        "tenant_code", "product_id", "name", "revenue", "units_sold", "sales_count", "rank"
    )


def top_clients(
    spark: SparkSession, data_dir: str, *, date_from=None, date_to=None, limit: int = 10
) -> DataFrame:
    """Per tenant the clients with the highest spend."""
    t = tables(spark, data_dir)
    inv = t.scoped("invoices").filter(clock.day_range("sale_date", date_from, date_to))
    agg = inv.groupBy("tenant_code", "client_id").agg(
        F.sum("total_amount").alias("_spent"), F.count(F.lit(1)).alias("sales_count")
    )
    clients = t.scoped("buyers").select(
        "tenant_code", F.col("id").alias("client_id"), "business_name", "client_type",
        "city", "state",
    )
    df = agg.join(clients, ["tenant_code", "client_id"]).withColumns(
        {
            "total_spent": F.col("_spent").cast(MONEY),
            "avg_sale": money(F.try_divide(F.col("_spent"), F.col("sales_count"))),
        }
    )
    df = top_k(df, ["tenant_code"], [F.col("total_spent").desc(), F.col("client_id")], limit)
    return df.select(
        "tenant_code", "client_id", "business_name", "client_type", "city", "state",
        "sales_count", "total_spent", "avg_sale", "rank",
    )


def overdue_sales(
    spark: SparkSession, data_dir: str, *, as_of=None, min_days: int = 0
) -> DataFrame:
    """Open or overdue invoices past due by at least ``min_days``, earliest due first."""
    t = tables(spark, data_dir)
    today = clock.dt(clock.today(as_of))
    inv = t.scoped("invoices").filter(
        F.col("payment_status").isin("pendiente", "parcial", "vencido")
        & (F.col("due_date") < today)
        & (F.datediff(today, F.col("due_date")) >= min_days)
    )
    clients = t.scoped("buyers").select(
        "tenant_code", F.col("id").alias("client_id"), "business_name", "contact_person",
        "phone", "email",
    )
    df = inv.join(clients, ["tenant_code", "client_id"], "left").withColumn(
        "days_overdue", F.datediff(today, F.col("due_date"))
    )
    df = top_k(df, ["tenant_code"], [F.col("due_date"), F.col("id")])
    return df.select(
        "tenant_code", "id", "sale_number", "client_id", "business_name", "contact_person",
        "phone", "email", "due_date", "total_amount", "payment_status", "days_overdue", "rank",
    )


# DuckDB statement of top_products' result over the stored tables (default parameters).
TOP_PRODUCTS_SQL = """
WITH lines AS (SELECT DISTINCT * FROM invoice_lines),
act AS (SELECT tenant_code FROM tenants WHERE active),
agg AS (
  SELECT l.tenant_code, l.product_id, p.sku, p.name,
         SUM(l.quantity) AS units_sold, SUM(l.line_total) AS revenue,
         COUNT(DISTINCT l.sale_id) AS sales_count,
         ROUND(SUM(l.unit_price) * 100 / COUNT(l.unit_price)) / 100 AS avg_unit_price,
         ROUND(SUM(l.line_total) * 100 / NULLIF(SUM(l.quantity), 0)) / 100 AS revenue_per_unit
  FROM lines l
  JOIN invoices i ON i.tenant_code = l.tenant_code AND i.id = l.sale_id
  JOIN products p ON p.tenant_code = l.tenant_code AND p.id = l.product_id
  WHERE l.tenant_code IN (SELECT tenant_code FROM act)
  GROUP BY ALL)
SELECT * FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY tenant_code ORDER BY units_sold DESC, product_id) AS rank
  FROM agg) WHERE rank <= 20
"""

# DuckDB statement of sales_stats' result (no date range).
SALES_STATS_SQL = """
SELECT t.tenant_code,
  COUNT(i.id) AS total_sales,
  COUNT(*) FILTER (WHERE i.payment_status = 'pendiente') AS pending_count,
  COUNT(*) FILTER (WHERE i.payment_status = 'parcial') AS partial_count,
  COUNT(*) FILTER (WHERE i.payment_status = 'pagado') AS paid_count,
  COUNT(*) FILTER (WHERE i.payment_status = 'vencido') AS overdue_count,
  COUNT(*) FILTER (WHERE i.payment_status = 'cancelado') AS cancelled_count,
  SUM(i.total_amount) AS total_revenue,
  SUM(i.total_amount) FILTER (WHERE i.payment_status = 'pagado') AS paid_revenue,
  SUM(i.total_amount) FILTER (WHERE i.payment_status IN ('pendiente', 'parcial')) AS pending_revenue,
  ROUND(SUM(i.total_amount) * 100 / NULLIF(COUNT(i.id), 0)) / 100 AS avg_sale,
  COUNT(DISTINCT i.client_id) AS unique_clients
FROM tenants t LEFT JOIN invoices i ON i.tenant_code = t.tenant_code
WHERE t.active
GROUP BY t.tenant_code
"""

# DuckDB statement of top_clients' result (no date range).
TOP_CLIENTS_SQL = """
WITH agg AS (
  SELECT i.tenant_code, i.client_id, b.business_name, b.client_type, b.city, b.state,
         COUNT(*) AS sales_count, SUM(i.total_amount) AS total_spent,
         ROUND(SUM(i.total_amount) * 100 / COUNT(*)) / 100 AS avg_sale
  FROM invoices i JOIN buyers b ON b.tenant_code = i.tenant_code AND b.id = i.client_id
  WHERE i.tenant_code IN (SELECT tenant_code FROM tenants WHERE active)
  GROUP BY ALL)
SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY tenant_code
  ORDER BY total_spent DESC, client_id) AS rank FROM agg) WHERE rank <= 10
"""

# DuckDB statement of overdue_sales' result (as_of 2025-07-01, min_days 0).
OVERDUE_SALES_SQL = """
WITH od AS (
  SELECT i.tenant_code, i.id, i.sale_number, i.client_id, b.business_name, b.contact_person,
         b.phone, b.email, i.due_date, i.total_amount, i.payment_status,
         DATE '2025-07-01' - i.due_date AS days_overdue
  FROM invoices i LEFT JOIN buyers b ON b.tenant_code = i.tenant_code AND b.id = i.client_id
  WHERE i.tenant_code IN (SELECT tenant_code FROM tenants WHERE active)
    AND i.payment_status IN ('pendiente', 'parcial', 'vencido')
    AND i.due_date < DATE '2025-07-01')
SELECT *, ROW_NUMBER() OVER (PARTITION BY tenant_code ORDER BY due_date, id) AS rank FROM od
"""

# DuckDB statement of sales_by_period's result (period day, no range, limit 50).
SALES_BY_PERIOD_SQL = """
WITH b AS (
  SELECT tenant_code, date_trunc('day', sale_date) AS bucket_start,
         strftime(date_trunc('day', sale_date), '%Y-%m-%d') AS label,
         COUNT(*) AS sales_count, SUM(total_amount) AS revenue,
         ROUND(SUM(total_amount) * 100 / COUNT(*)) / 100 AS avg_sale,
         COUNT(DISTINCT client_id) AS unique_clients
  FROM invoices WHERE tenant_code IN (SELECT tenant_code FROM tenants WHERE active)
  GROUP BY ALL)
SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY tenant_code ORDER BY bucket_start)
  AS rank FROM b) WHERE rank <= 50
"""

# DuckDB statement of sales_trend's result (month, 12 periods, as_of 2025-07-01).
SALES_TREND_SQL = """
WITH i AS (SELECT * FROM invoices WHERE sale_date >= TIMESTAMP '2024-07-01'
             AND tenant_code IN (SELECT tenant_code FROM tenants WHERE active)),
u AS (SELECT tenant_code, sale_id, SUM(quantity) AS units
      FROM (SELECT DISTINCT * FROM invoice_lines) GROUP BY ALL)
SELECT i.tenant_code, strftime(i.sale_date, '%Y-%m') AS label, COUNT(*) AS sales_count,
  SUM(i.total_amount) AS revenue, ROUND(SUM(i.total_amount) * 100 / COUNT(*)) / 100 AS avg_sale,
  COUNT(DISTINCT i.client_id) AS unique_clients, COALESCE(SUM(u.units), 0) AS units_sold
FROM i LEFT JOIN u ON u.tenant_code = i.tenant_code AND u.sale_id = i.id
GROUP BY ALL
"""

# DuckDB statement of sales_collection_stats' result (no date range).
SALES_COLLECTION_STATS_SQL = """
SELECT t.tenant_code, COUNT(i.id) AS total_sales,
  COUNT(*) FILTER (WHERE i.payment_status = 'pagado') AS paid_count,
  COUNT(*) FILTER (WHERE i.payment_status = 'pendiente') AS pending_count,
  COUNT(*) FILTER (WHERE i.payment_status = 'parcial') AS partial_count,
  COUNT(*) FILTER (WHERE i.payment_status = 'vencido') AS overdue_count,
  SUM(i.total_amount) AS total_amount, SUM(i.subtotal) AS total_subtotal,
  SUM(i.tax_amount) AS total_tax,
  SUM(i.total_amount) FILTER (WHERE i.payment_status = 'pagado') AS collected,
  SUM(i.total_amount) FILTER (WHERE i.payment_status IS NOT NULL
                                AND i.payment_status <> 'pagado') AS uncollected,
  ROUND(SUM(i.total_amount) * 100 / NULLIF(COUNT(i.id), 0)) / 100 AS avg_sale,
  MAX(i.total_amount) AS max_sale, MIN(i.total_amount) AS min_sale,
  COUNT(DISTINCT i.client_id) AS unique_clients
FROM tenants t LEFT JOIN invoices i ON i.tenant_code = t.tenant_code
WHERE t.active GROUP BY t.tenant_code
"""


def product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products sold together: joint sales and their lift over chance.

    Every pair that shares a sale is listed.  Pairs are made within a sale, whose size does not
    grow with the data, and are counted before they are shuffled.
    """
    baskets = tables(spark, data_dir).scoped("invoice_lines").select("tenant_code", "sale_id", "product_id").distinct()
    a = baskets.withColumnRenamed("product_id", "product_a")
    b = baskets.withColumnRenamed("product_id", "product_b")
    pairs = (a.join(b, ["tenant_code", "sale_id"]).filter("product_a < product_b")
             .groupBy("tenant_code", "product_a", "product_b").agg(F.count("*").alias("joint_sales")))
    sales_of = baskets.groupBy("tenant_code", "product_id").agg(F.count("sale_id").alias("n"))
    totals = baskets.groupBy("tenant_code", "sale_id").agg(F.lit(1).alias("_one")).groupBy("tenant_code").agg(
        F.count("sale_id").alias("_all"))
    for side in ("a", "b"):
        pairs = pairs.join(sales_of.select("tenant_code", F.col("product_id").alias(f"product_{side}"),
                                           F.col("n").alias(f"sales_{side}")), ["tenant_code", f"product_{side}"])
    lift = F.col("joint_sales").cast("double") * F.col("_all") / (F.col("sales_a").cast("double") * F.col("sales_b"))
    return pairs.join(totals, "tenant_code").select(
        "tenant_code", "product_a", "product_b", "joint_sales", "sales_a", "sales_b", lift.alias("lift"))


# DuckDB statement of product_affinity's result.
PRODUCT_AFFINITY_SQL = """
WITH b AS (SELECT DISTINCT tenant_code, sale_id, product_id FROM invoice_lines
           WHERE tenant_code IN (SELECT tenant_code FROM tenants WHERE active)),
n AS (SELECT tenant_code, product_id, COUNT(*) AS sales FROM b GROUP BY ALL),
s AS (SELECT tenant_code, COUNT(DISTINCT sale_id) AS sales FROM b GROUP BY ALL),
p AS (SELECT x.tenant_code, x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS joint_sales
      FROM b x JOIN b y ON x.tenant_code = y.tenant_code AND x.sale_id = y.sale_id AND x.product_id < y.product_id
      GROUP BY ALL)
SELECT p.*, na.sales AS sales_a, nb.sales AS sales_b, joint_sales * s.sales / (na.sales * nb.sales)::DOUBLE AS lift
FROM p JOIN s USING (tenant_code)
JOIN n na ON na.tenant_code = p.tenant_code AND na.product_id = product_a
JOIN n nb ON nb.tenant_code = p.tenant_code AND nb.product_id = product_b
"""
