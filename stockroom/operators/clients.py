"""Client queries: lists, lifetime sales, overdue receivables and client scoring.

The scoring queries (activity, loyalty, risk, next order) share one windowed
aggregate of invoices per client, computed with a single partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.functions import clock
from stockroom.functions.exprs import MONEY, eq, elapsed_days, money, whole
from stockroom.functions.ranking import top_k
from stockroom.sources import tables

PENDING = ("pendiente", "parcial")

# Advice text per risk level.
RISK_ADVICE = {
    "high": "Ask for payment of pending invoices before granting more credit.",
    "medium": "Follow up on overdue invoices and recent inactivity.",
    "low": "Keep the usual credit terms and contact schedule.",
}


def client_list(
    spark: SparkSession,
    data_dir: str,
    *,
    client_type: str | None = None,
    city: str | None = None,
    state: str | None = None,
    active: bool | None = None,
    limit: int | None = None,
    offset: int = 0,
) -> DataFrame:
    """Filtered clients ranked by business name per tenant."""
    df = tables(spark, data_dir).scoped("buyers")
    if client_type is not None:
        df = df.filter(F.col("client_type") == client_type)
    if active is not None:
        df = df.filter(F.col("active") == F.lit(active))
    if city is not None:
        df = df.filter(F.col("city").ilike(f"%{city}%"))
    if state is not None:
        df = df.filter(F.col("state").ilike(f"%{state}%"))
    df = top_k(df, ["tenant_code"], [F.col("business_name"), F.col("id")], limit, offset)
    return df.select(
        "tenant_code", "id", "client_code", "business_name", "client_type", "city",
        "state", "email", "credit_limit", "payment_terms", "active", "rank",
    )


def invoice_totals_by_client(invoices: DataFrame) -> DataFrame:
    """Lifetime figures per (tenant, client) from invoice headers."""
    return invoices.groupBy("tenant_code", F.col("client_id").alias("id")).agg(
        F.count(F.lit(1)).alias("total_sales"),
        F.sum("total_amount").alias("total_revenue"),
        F.max("sale_date").alias("last_sale_date"),
        F.count_if(eq(F.col("payment_status"), "vencido")).alias("overdue_count"),
        F.sum(F.when(eq(F.col("payment_status"), "vencido"), F.col("total_amount"))).alias(
            "overdue_amount"
        ),
    )


def _sales_summary(clients: DataFrame, invoices: DataFrame) -> DataFrame:
    agg = invoice_totals_by_client(invoices)
    df = clients.select("tenant_code", "id", "business_name").join(
        agg, ["tenant_code", "id"], "left"
    )
    zero = F.lit(0).cast(MONEY)
    return df.select(
        "tenant_code",
        "id",
        "business_name",
        F.coalesce(F.col("total_sales"), F.lit(0)).cast("bigint").alias("total_sales"),
        F.coalesce(F.col("total_revenue").cast(MONEY), zero).alias("total_revenue"),
        F.coalesce(money(F.try_divide(F.col("total_revenue"), F.col("total_sales"))), zero).alias(
            "avg_sale"
        ),
        "last_sale_date",
        F.coalesce(F.col("overdue_count"), F.lit(0)).cast("bigint").alias("overdue_count"),
        F.coalesce(F.col("overdue_amount").cast(MONEY), zero).alias("overdue_amount"),
    )


def client_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client lifetime sale count, revenue, mean sale, last sale and overdue figures."""
    t = tables(spark, data_dir)
    return _sales_summary(t.scoped("buyers"), t.scoped("invoices"))


def client_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime sales figures for the clients named in the order log."""
    t = tables(spark, data_dir)
    keys = (
        t.raw("order_requests")
        .select("tenant_code", F.col("client_id").alias("id"))
        .dropna()
        .distinct()
    )
    clients = t.scoped("buyers").join(keys, ["tenant_code", "id"], "left_semi")
    invoices = t.scoped("invoices").join(
        keys.withColumnRenamed("id", "client_id"), ["tenant_code", "client_id"], "left_semi"
    )
    return _sales_summary(clients, invoices)


def client_search(
    spark: SparkSession, data_dir: str, *, term: str = "bodega", limit: int = 20,
    legacy: bool = False,
) -> DataFrame:
    """Active clients matching a term (ILIKE) on name, code, contact, city or email
    (``legacy=True``: state instead of email)."""
    pattern = f"%{term}%"
    df = tables(spark, data_dir).scoped("buyers").filter(F.col("active"))
    name_hit = F.coalesce(F.col("business_name").ilike(pattern), F.lit(False))
    hit = name_hit
    for c in ("client_code", "contact_person", "city", "state" if legacy else "email"):
        hit = hit | F.coalesce(F.col(c).ilike(pattern), F.lit(False))
    df = df.filter(hit).withColumn("hit_class", F.when(name_hit, 1).otherwise(2))
    df = top_k(
        df, ["tenant_code"], [F.col("hit_class"), F.col("business_name"), F.col("id")], limit
    )
    return df.select(
        "tenant_code", "id", "client_code", "business_name", "contact_person", "city",
        "email", "hit_class", "rank",
    )


def client_stats(spark: SparkSession, data_dir: str, *, legacy: bool = False) -> DataFrame:
    """Per active tenant client counts by status and type, distinct places, mean terms
    (``legacy=True``: mean payment terms rounded to whole days, as the older report)."""
    t = tables(spark, data_dir)
    agg = t.scoped("buyers").groupBy("tenant_code").agg(
        F.count(F.lit(1)).alias("total_clients"),
        F.count_if(F.col("active")).alias("active_clients"),
        F.count_if(eq(F.col("client_type"), "mayorista")).alias("wholesale"),
        F.count_if(eq(F.col("client_type"), "detallista")).alias("retail"),
        F.count_if(eq(F.col("client_type"), "corporativo")).alias("corporate"),
        F.count_distinct("city").alias("cities"),
        F.count_distinct("state").alias("states"),
        F.sum("credit_limit").alias("_credit_sum"),
        F.count("credit_limit").alias("_credit_n"),
        F.avg(F.col("payment_terms").cast("double")).alias("_terms"),
    )
    out = t.active_tenants().join(agg, "tenant_code", "left")
    counts = ["total_clients", "active_clients", "wholesale", "retail", "corporate",
              "cities", "states"]
    return out.select(
        "tenant_code",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
        money(F.try_divide(F.col("_credit_sum"), F.col("_credit_n"))).alias("avg_credit_limit"),
        F.round(F.col("_terms"), 0 if legacy else 2).alias("avg_payment_terms"),
    )


def sales_by_client_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client type over active clients: clients, orders, revenue and mean order."""
    t = tables(spark, data_dir)
    clients = t.scoped("buyers").filter(F.col("active"))
    per_client = invoice_totals_by_client(t.scoped("invoices"))
    df = clients.select("tenant_code", "id", "client_type").join(
        per_client.select("tenant_code", "id", "total_sales", "total_revenue"),
        ["tenant_code", "id"],
        "left",
    )
    agg = df.groupBy("tenant_code", "client_type").agg(
        F.count(F.lit(1)).alias("clients"),
        F.coalesce(F.sum("total_sales"), F.lit(0)).cast("bigint").alias("orders"),
        F.sum("total_revenue").alias("_revenue"),
    )
    agg = agg.withColumns(
        {
            "revenue": F.coalesce(F.col("_revenue"), F.lit(0)).cast(MONEY),
            "avg_order": money(F.try_divide(F.col("_revenue"), F.col("orders"))),
        }
    )
    agg = top_k(
        agg, ["tenant_code"], [F.col("revenue").desc(), F.col("client_type").asc_nulls_last()]
    )
    return agg.select(
        "tenant_code", "client_type", "clients", "orders", "revenue", "avg_order", "rank"
    )


def overdue_figures(spark: SparkSession, data_dir: str, as_of=None, days_overdue: int = 1) -> DataFrame:
    """The rows of ``overdue_clients`` without their rank, for totals over them."""
    t = tables(spark, data_dir)
    today = clock.today(as_of)
    clients = t.scoped("buyers").filter(F.col("active")).select(
        "tenant_code", F.col("id").alias("client_id"), "business_name", "payment_terms"
    )
    invoices = t.scoped("invoices").filter(F.col("payment_status").isin(*PENDING))
    # Cut-off depends on each client's terms: an equi-join with a date residual.
    cutoff = F.date_sub(clock.dt(today), F.col("payment_terms") + F.lit(days_overdue))
    df = invoices.join(clients, ["tenant_code", "client_id"]).filter(
        F.col("sale_date") < cutoff.cast("timestamp_ntz")
    )
    agg = df.groupBy("tenant_code", "client_id", "business_name", "payment_terms").agg(
        F.count(F.lit(1)).alias("overdue_count"),
        F.sum("total_amount").cast(MONEY).alias("overdue_amount"),
        F.min("sale_date").alias("oldest_sale_date"),
        F.avg(F.datediff(clock.dt(today), F.to_date("sale_date")).cast("double")).alias("_age"),
    )
    return agg.withColumn("avg_days_overdue", whole(F.col("_age"))).drop("_age").withColumnRenamed("client_id", "id")


def overdue_clients(
    spark: SparkSession, data_dir: str, *, as_of=None, days_overdue: int = 1
) -> DataFrame:
    """Active clients with pending or part-paid sales older than terms plus a grace."""
    rows = overdue_figures(spark, data_dir, as_of, days_overdue)
    return top_k(rows, ["tenant_code"], [F.col("overdue_amount").desc(), F.col("id")]).select(
        "tenant_code", "id", "business_name", "payment_terms", "overdue_count", "overdue_amount",
        "oldest_sale_date", "avg_days_overdue", "rank",
    )


def overdue_clients_flagged(
    spark: SparkSession, data_dir: str, *, as_of=None, min_days: int = 0
) -> DataFrame:
    """Active clients with sales flagged 'vencido' at least ``min_days`` old."""
    t = tables(spark, data_dir)
    today = clock.today(as_of)
    clients = t.scoped("buyers").filter(F.col("active")).select(
        "tenant_code", F.col("id").alias("client_id"), "business_name"
    )
    invoices = t.scoped("invoices").filter(
        (F.col("payment_status") == "vencido")
        & (F.datediff(clock.dt(today), F.to_date("sale_date")) >= min_days)
    )
    agg = (
        invoices.join(clients, ["tenant_code", "client_id"])
        .groupBy("tenant_code", "client_id", "business_name")
        .agg(
            F.count(F.lit(1)).alias("overdue_count"),
            F.sum("total_amount").cast(MONEY).alias("overdue_amount"),
            F.min("sale_date").alias("oldest_sale_date"),
            F.max("sale_date").alias("latest_sale_date"),
        )
        .withColumn("days_oldest", F.datediff(clock.dt(today), F.to_date("oldest_sale_date")))
    )
    agg = top_k(
        agg,
        ["tenant_code"],
        [F.col("days_oldest").desc(), F.col("overdue_amount").desc(), F.col("client_id")],
    )
    return agg.select(
        "tenant_code", F.col("client_id").alias("id"), "business_name", "overdue_count",
        "overdue_amount", "oldest_sale_date", "latest_sale_date", "days_oldest", "rank",
    )


def _window_invoices(spark, data_dir, as_of, days) -> DataFrame:
    start = clock.days_before(as_of, days)
    return tables(spark, data_dir).scoped("invoices").filter(F.col("sale_date") >= clock.ts(start))


def activity_figures(spark: SparkSession, data_dir: str, as_of=None, days: int = 90) -> DataFrame:
    """Per client of an active tenant: windowed sale figures (one row per client)."""
    t = tables(spark, data_dir)
    agg = _window_invoices(spark, data_dir, as_of, days).groupBy(
        "tenant_code", F.col("client_id").alias("id")
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("total_amount").alias("revenue"),
        F.min("sale_date").alias("first_sale_date"),
        F.max("sale_date").alias("last_sale_date"),
        F.count_if(eq(F.col("payment_status"), "pagado")).alias("paid"),
        F.count_if(eq(F.col("payment_status"), "pendiente")).alias("pending"),
        F.count_if(eq(F.col("payment_status"), "vencido")).alias("overdue"),
    )
    df = t.scoped("buyers").select("tenant_code", "id").join(agg, ["tenant_code", "id"], "left")
    zero = F.lit(0).cast(MONEY)
    return df.select(
        "tenant_code",
        "id",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("total_sales"),
        F.coalesce(F.col("revenue").cast(MONEY), zero).alias("total_revenue"),
        F.coalesce(money(F.try_divide(F.col("revenue"), F.col("n"))), zero).alias("avg_sale"),
        "first_sale_date",
        "last_sale_date",
        F.coalesce(F.col("paid"), F.lit(0)).cast("bigint").alias("paid_sales"),
        F.coalesce(F.col("pending"), F.lit(0)).cast("bigint").alias("pending_sales"),
        F.coalesce(F.col("overdue"), F.lit(0)).cast("bigint").alias("overdue_sales"),
    )


def client_activity(spark: SparkSession, data_dir: str, *, as_of=None, days: int = 90) -> DataFrame:
    """Per client sales in the recent window, with paid percentage."""
    df = activity_figures(spark, data_dir, as_of, days)
    rate = F.when(
        F.col("total_sales") > 0,
        whole(F.col("paid_sales").cast("double") * 100 / F.col("total_sales")),
    ).otherwise(0)
    return df.withColumn("payment_rate", rate.cast("int"))


def loyalty_score(days: int) -> Column:
    """Loyalty 0-100 from activity figures over ``days``."""
    n = F.col("total_sales").cast("double")
    freq = F.least(n / F.lit(days / 30.0) * 10, F.lit(40.0))
    value = F.least(F.col("total_revenue").cast("double") / 10000 * 30, F.lit(30.0))
    paid = F.when(n > 0, F.col("paid_sales").cast("double") / n * 30).otherwise(0.0)
    return F.floor(freq + value + paid + F.lit(0.5)).cast("int")


def client_loyalty(spark: SparkSession, data_dir: str, *, as_of=None, days: int = 90) -> DataFrame:
    """Loyalty 0-100 from recent frequency (40), revenue (30) and paid share (30)."""
    return activity_figures(spark, data_dir, as_of, days).select(
        "tenant_code", "id", "total_sales", "total_revenue", "paid_sales",
        loyalty_score(days).alias("loyalty_score"),
    )


def with_risk(activity: DataFrame, as_of=None) -> DataFrame:
    """Add risk level, factors and advice to activity figures."""
    now = clock.ts(clock.parse_as_of(as_of))
    overdue = F.col("overdue_sales") > 0
    pending_share = (F.col("total_sales") > 0) & (
        F.try_divide(F.col("pending_sales").cast("double") * 100, F.col("total_sales")) > 30
    )
    idle = F.col("last_sale_date").isNotNull() & (elapsed_days(F.col("last_sale_date"), now) > 60)
    idle = F.coalesce(idle, F.lit(False))
    factors = F.array_compact(
        F.array(
            F.when(overdue, F.lit("overdue_payments")),
            F.when(pending_share, F.lit("high_pending_share")),
            F.when(idle, F.lit("no_recent_purchases")),
        )
    )
    level = F.when(pending_share, "high").when(overdue | idle, "medium").otherwise("low")
    advice = F.create_map(*[F.lit(x) for kv in RISK_ADVICE.items() for x in kv])
    return activity.withColumns({"risk_level": level, "risk_factors": factors}).withColumn(
        "recommendation", advice[F.col("risk_level")])


def client_risk(spark: SparkSession, data_dir: str, *, as_of=None, days: int = 90) -> DataFrame:
    """Risk level, factors and advice from overdue sales, pending share and inactivity."""
    return with_risk(activity_figures(spark, data_dir, as_of, days), as_of).select(
        "tenant_code", "id", "risk_level", "risk_factors", "recommendation")


def client_top_products(
    spark: SparkSession, data_dir: str, *, as_of=None, days: int = 90, k: int | None = None,
    legacy: bool = False,
) -> DataFrame:
    """Per client the ``k`` products (5 by default) it spent most on in the recent window.

    ``legacy=True`` gives the older report: the top 10 by default, with distinct orders
    and the mean unit price added.
    """
    if k is None:
        k = 10 if legacy else 5
    t = tables(spark, data_dir)
    start = clock.days_before(as_of, days)
    invoices = t.scoped("invoices").filter(F.col("sale_date") >= clock.ts(start)).select(
        "tenant_code", F.col("id").alias("sale_id"), "client_id"
    )
    lines = t.lines_of(invoices)
    agg = lines.groupBy("tenant_code", "client_id", "product_id").agg(
        F.count(F.lit(1)).alias("purchase_count"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.sum("line_total").cast(MONEY).alias("total_spent"),
        F.count_distinct("sale_id").alias("order_count"),
        money(F.try_divide(F.sum("unit_price"), F.count("unit_price"))).alias("avg_unit_price"),
    )
    products = t.scoped("products").select(
        "tenant_code", F.col("id").alias("product_id"), "name", "category", "brand"
    )
    df = agg.join(products, ["tenant_code", "product_id"])
    df = top_k(
        df, ["tenant_code", "client_id"], [F.col("total_spent").desc(), F.col("product_id")], k
    )
    extra = ["order_count", "avg_unit_price"] if legacy else []
    return df.select(
        "tenant_code", "client_id", "product_id", "name", "category", "brand",
        "purchase_count", "total_quantity", "total_spent", *extra, "rank",
    )


def client_monthly_pattern(spark: SparkSession, data_dir: str, *, as_of=None) -> DataFrame:
    """Per client sale count and revenue by month number over the last twelve months."""
    start = clock.months_before(as_of, 12)
    df = tables(spark, data_dir).scoped("invoices").filter(F.col("sale_date") >= clock.ts(start))
    return df.groupBy("tenant_code", "client_id", F.month("sale_date").alias("month")).agg(
        F.count(F.lit(1)).alias("sales_count"),
        F.sum("total_amount").cast(MONEY).alias("monthly_revenue"),
    )


def lifetime_figures(spark, data_dir, as_of=None, days: int = 90) -> DataFrame:
    midnight = clock.ts(clock.midnight(clock.today(as_of)))
    df = _window_invoices(spark, data_dir, as_of, days)
    agg = df.groupBy("tenant_code", "client_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("total_amount").cast(MONEY).alias("total_spent"),
        F.min("sale_date").alias("first_order"),
        F.max("sale_date").alias("last_order"),
        F.count_distinct(F.month("sale_date")).alias("active_months"),
        F.avg(elapsed_days(F.col("sale_date"), midnight).cast("double")).alias("_age"),
    )
    return agg.select(
        "tenant_code",
        "client_id",
        "total_orders",
        "total_spent",
        money(F.try_divide(F.col("total_spent"), F.col("total_orders"))).alias("avg_order_value"),
        "first_order",
        "last_order",
        elapsed_days(F.col("first_order"), F.col("last_order")).alias("lifetime_days"),
        "active_months",
        whole(F.col("_age")).alias("avg_order_age_days"),
    )


def client_lifetime(spark: SparkSession, data_dir: str, *, as_of=None, days: int = 90) -> DataFrame:
    """Per client in the window: orders, spend, first/last order, active months, mean age."""
    return lifetime_figures(spark, data_dir, as_of, days)


def client_payment_pattern(
    spark: SparkSession, data_dir: str, *, as_of=None, days: int = 90
) -> DataFrame:
    """Per client and payment status in the window: orders, amount and mean age."""
    midnight = clock.ts(clock.midnight(clock.today(as_of)))
    df = _window_invoices(spark, data_dir, as_of, days)
    agg = df.groupBy("tenant_code", "client_id", "payment_status").agg(
        F.count(F.lit(1)).alias("orders_count"),
        F.sum("total_amount").cast(MONEY).alias("total_amount"),
        F.avg(elapsed_days(F.col("sale_date"), midnight).cast("double")).alias("_age"),
    )
    return agg.select(
        "tenant_code", "client_id", "payment_status", "orders_count", "total_amount",
        whole(F.col("_age")).alias("avg_days_since_sale"),
    )


def client_next_order(
    spark: SparkSession, data_dir: str, *, as_of=None, days: int = 90
) -> DataFrame:
    """Predicted days to next order, likelihood and payment risk per client."""
    now = clock.ts(clock.parse_as_of(as_of))
    summary = client_sales_summary(spark, data_dir)
    life = lifetime_figures(spark, data_dir, as_of, days).select(
        "tenant_code", F.col("client_id").alias("id"), "avg_order_age_days"
    )
    df = summary.join(life, ["tenant_code", "id"], "left")
    last_days = elapsed_days(F.col("last_sale_date"), now)
    base = F.when(
        F.col("avg_order_age_days").isNull() | (F.col("avg_order_age_days") == 0), F.lit(30)
    ).otherwise(F.col("avg_order_age_days"))
    df = df.withColumn("last_order_days", last_days).withColumn(
        "next_order_in_days",
        F.when(
            F.col("last_order_days").isNotNull(),
            F.greatest(F.lit(0), base - F.col("last_order_days")),
        ).cast("int"),
    )
    return df.select(
        "tenant_code",
        "id",
        "last_order_days",
        "next_order_in_days",
        F.when(F.coalesce(F.col("next_order_in_days") <= 7, F.lit(False)), 0.8)
        .otherwise(0.4)
        .alias("likelihood_score"),
        F.when(F.col("overdue_amount") > 0, "high").otherwise("low").alias("risk_level"),
    )


def client_insert(requests: DataFrame, stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add clients from create requests; a known client code (exact) is rejected.

    Defaults: type mayorista, credit 0, terms 30, active.  Returns (new rows,
    rejected requests with reason).
    """
    from stockroom.sources.loads import BUYER_DEFAULTS, insert_new

    return insert_new(requests, stored, "client_code", BUYER_DEFAULTS, required=("business_name",))


def receivables_ageing(spark: SparkSession, data_dir: str, *, as_of=None) -> DataFrame:
    """Per client the open invoice amounts by how many days they are past due.

    Open invoices are pending, part-paid or overdue; their totals count in full.  Clients
    that are inactive or not on file are listed too, the latter without a name.
    """
    t = tables(spark, data_dir)
    late = F.datediff(clock.dt(clock.today(as_of)), F.col("due_date"))
    buckets = {
        "not_due": late <= 0,
        "late_1_30": late.between(1, 30),
        "late_31_60": late.between(31, 60),
        "late_61_90": late.between(61, 90),
        "late_over_90": late > 90,
        "no_due_date": F.col("due_date").isNull(),
    }
    amount = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)
    open_invoices = t.scoped("invoices", where=F.col("payment_status").isin("pendiente", "parcial", "vencido"))
    sums = open_invoices.groupBy("tenant_code", "client_id").agg(
        F.count("*").alias("open_invoices"), amount("total_amount").alias("total_open"),
        *(amount(F.when(c, F.col("total_amount"))).alias(n) for n, c in buckets.items()),
        F.min("due_date").alias("oldest_due_date"),
    )
    names = t.scoped("buyers").select("tenant_code", F.col("id").alias("client_id"), "business_name")
    return sums.join(names, ["tenant_code", "client_id"], "left").select(
        "tenant_code", "client_id", "business_name", "open_invoices", "total_open", *buckets, "oldest_due_date")


# DuckDB statement of client_sales_summary's result.
CLIENT_SALES_SUMMARY_SQL = """
SELECT b.tenant_code, b.id, b.business_name,
  COUNT(i.id) AS total_sales,
  COALESCE(SUM(i.total_amount), 0) AS total_revenue,
  COALESCE(ROUND(SUM(i.total_amount) * 100 / NULLIF(COUNT(i.id), 0)) / 100, 0) AS avg_sale,
  MAX(i.sale_date) AS last_sale_date,
  COUNT(*) FILTER (WHERE i.payment_status = 'vencido') AS overdue_count,
  COALESCE(SUM(i.total_amount) FILTER (WHERE i.payment_status = 'vencido'), 0) AS overdue_amount
FROM buyers b
LEFT JOIN invoices i ON i.tenant_code = b.tenant_code AND i.client_id = b.id
WHERE b.tenant_code IN (SELECT tenant_code FROM tenants WHERE active)
GROUP BY b.tenant_code, b.id, b.business_name
"""

# DuckDB statement of overdue_clients' result (as_of 2025-07-01, days_overdue 1).
OVERDUE_CLIENTS_SQL = """
WITH od AS (
  SELECT b.tenant_code, b.id, b.business_name, b.payment_terms,
         COUNT(*) AS overdue_count, SUM(i.total_amount) AS overdue_amount,
         MIN(i.sale_date) AS oldest_sale_date,
         ROUND(AVG(DATE '2025-07-01' - CAST(i.sale_date AS DATE)))::INT AS avg_days_overdue
  FROM buyers b JOIN invoices i ON i.tenant_code = b.tenant_code AND i.client_id = b.id
  WHERE b.active AND b.tenant_code IN (SELECT tenant_code FROM tenants WHERE active)
    AND i.payment_status IN ('pendiente', 'parcial')
    AND i.sale_date < DATE '2025-07-01' - (b.payment_terms + 1) * INTERVAL 1 DAY
  GROUP BY ALL)
SELECT *, ROW_NUMBER() OVER (PARTITION BY tenant_code ORDER BY overdue_amount DESC, id) AS rank
FROM od
"""

# DuckDB statement of client_activity's result (as_of 2025-07-01, 90 days).
CLIENT_ACTIVITY_SQL = """
WITH w AS (SELECT * FROM invoices WHERE sale_date >= TIMESTAMP '2025-04-02 00:00:00')
SELECT b.tenant_code, b.id,
  COUNT(w.id) AS total_sales,
  COALESCE(SUM(w.total_amount), 0) AS total_revenue,
  COALESCE(ROUND(SUM(w.total_amount) * 100 / NULLIF(COUNT(w.id), 0)) / 100, 0) AS avg_sale,
  MIN(w.sale_date) AS first_sale_date, MAX(w.sale_date) AS last_sale_date,
  COUNT(*) FILTER (WHERE w.payment_status = 'pagado') AS paid_sales,
  COUNT(*) FILTER (WHERE w.payment_status = 'pendiente') AS pending_sales,
  COUNT(*) FILTER (WHERE w.payment_status = 'vencido') AS overdue_sales,
  CASE WHEN COUNT(w.id) = 0 THEN 0 ELSE ROUND(
    (COUNT(*) FILTER (WHERE w.payment_status = 'pagado'))::DOUBLE * 100 / COUNT(w.id))::INT END
    AS payment_rate
FROM buyers b LEFT JOIN w ON w.tenant_code = b.tenant_code AND w.client_id = b.id
WHERE b.tenant_code IN (SELECT tenant_code FROM tenants WHERE active)
GROUP BY b.tenant_code, b.id
"""

# DuckDB statement of client_stats' result.
CLIENT_STATS_SQL = """
SELECT t.tenant_code,
  COUNT(b.id) AS total_clients,
  COUNT(*) FILTER (WHERE b.active) AS active_clients,
  COUNT(*) FILTER (WHERE b.client_type = 'mayorista') AS wholesale,
  COUNT(*) FILTER (WHERE b.client_type = 'detallista') AS retail,
  COUNT(*) FILTER (WHERE b.client_type = 'corporativo') AS corporate,
  COUNT(DISTINCT b.city) AS cities, COUNT(DISTINCT b.state) AS states,
  ROUND(AVG(b.credit_limit), 2) AS avg_credit_limit,
  ROUND(AVG(b.payment_terms), 2) AS avg_payment_terms
FROM tenants t LEFT JOIN buyers b ON b.tenant_code = t.tenant_code
WHERE t.active GROUP BY t.tenant_code
"""


def client_profile(spark: SparkSession, data_dir: str, *, as_of=None, days: int = 90) -> DataFrame:
    """One nested record per client: master data, recent activity, loyalty, risk, top
    products, monthly pattern and next-order prediction.

    Every part is a per-client aggregate keyed by (tenant_code, id); nested lists are
    built per client from at most k ranked rows (top products) or twelve months.
    """
    t = tables(spark, data_dir)
    master = t.scoped("buyers").select(
        "tenant_code", "id", "client_code", "business_name", "client_type", "city", "state",
        "email", "phone", "credit_limit", "payment_terms", "active",
    )
    # Loyalty and risk read the same figures, so the invoices are aggregated once for all three.
    activity = with_risk(client_activity(spark, data_dir, as_of=as_of, days=days), as_of).withColumn(
        "loyalty_score", loyalty_score(days))
    nxt = client_next_order(spark, data_dir, as_of=as_of, days=days).select(
        "tenant_code", "id", "next_order_in_days", "likelihood_score",
        F.col("risk_level").alias("payment_risk"),
    )
    top = client_top_products(spark, data_dir, as_of=as_of, days=days).groupBy(
        "tenant_code", F.col("client_id").alias("id")
    ).agg(
        F.sort_array(
            F.collect_list(F.struct("rank", "product_id", "name", "purchase_count",
                                    "total_quantity", "total_spent"))
        ).alias("top_products")
    )
    monthly = client_monthly_pattern(spark, data_dir, as_of=as_of).groupBy(
        "tenant_code", F.col("client_id").alias("id")
    ).agg(
        F.sort_array(F.collect_list(F.struct("month", "sales_count", "monthly_revenue"))).alias(
            "monthly_pattern"
        )
    )
    df = (
        master.join(activity, ["tenant_code", "id"], "left")
        .join(nxt, ["tenant_code", "id"], "left")
        .join(top, ["tenant_code", "id"], "left")
        .join(monthly, ["tenant_code", "id"], "left")
    )
    top_type = top.schema["top_products"].dataType
    month_type = monthly.schema["monthly_pattern"].dataType
    return df.select(
        "tenant_code",
        "id",
        F.struct("client_code", "business_name", "client_type", "city", "state", "email",
                 "phone", "credit_limit", "payment_terms", "active").alias("client"),
        F.struct("total_sales", "total_revenue", "avg_sale", "first_sale_date", "last_sale_date",
                 "paid_sales", "pending_sales", "overdue_sales", "payment_rate").alias("sales_summary"),
        "loyalty_score",
        F.struct("risk_level", "risk_factors", "recommendation").alias("risk"),
        F.struct("next_order_in_days", "likelihood_score", "payment_risk").alias("prediction"),
        F.coalesce(F.col("top_products"), F.array().cast(top_type)).alias("top_products"),
        F.coalesce(F.col("monthly_pattern"), F.array().cast(month_type)).alias("monthly_pattern"),
    )

# DuckDB statement of client_lifetime's result (as_of 2025-07-01, 90 days).
CLIENT_LIFETIME_SQL = """
SELECT tenant_code, client_id, COUNT(*) AS total_orders, SUM(total_amount) AS total_spent,
  ROUND(SUM(total_amount) * 100 / COUNT(*)) / 100 AS avg_order_value,
  MIN(sale_date) AS first_order, MAX(sale_date) AS last_order,
  FLOOR(EPOCH(MAX(sale_date) - MIN(sale_date)) / 86400)::INT AS lifetime_days,
  COUNT(DISTINCT month(sale_date)) AS active_months,
  ROUND(AVG(FLOOR(EPOCH(TIMESTAMP '2025-07-01' - sale_date) / 86400)))::INT AS avg_order_age_days
FROM invoices
WHERE sale_date >= TIMESTAMP '2025-04-02'
  AND tenant_code IN (SELECT tenant_code FROM tenants WHERE active)
GROUP BY tenant_code, client_id
"""

# DuckDB statement of client_top_products' result (as_of 2025-07-01, 90 days, k 5).
CLIENT_TOP_PRODUCTS_SQL = """
WITH l AS (
  SELECT l.tenant_code, i.client_id, l.product_id, COUNT(*) AS purchase_count,
         SUM(l.quantity) AS total_quantity, SUM(l.line_total) AS total_spent
  FROM (SELECT DISTINCT * FROM invoice_lines) l
  JOIN invoices i ON i.tenant_code = l.tenant_code AND i.id = l.sale_id
  WHERE i.sale_date >= TIMESTAMP '2025-04-02'
    AND l.tenant_code IN (SELECT tenant_code FROM tenants WHERE active)
  GROUP BY ALL),
j AS (SELECT l.*, p.name, p.category, p.brand FROM l
      JOIN products p ON p.tenant_code = l.tenant_code AND p.id = l.product_id)
SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY tenant_code, client_id
  ORDER BY total_spent DESC, product_id) AS rank FROM j) WHERE rank <= 5
"""
