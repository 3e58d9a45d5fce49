"""Dashboard panels: compositions of the catalogue, client, sales, inventory and
insight queries into one row per active tenant.

Every panel is one lazy plan.  The parts are per-tenant aggregates (a handful of
rows each), so the final joins on ``tenant_code`` are between tiny inputs; lists
inside a panel are ranked with a group limit before ``collect_list``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.functions import clock
from stockroom.functions.exprs import MONEY
from stockroom.functions.ranking import top_k
from stockroom.operators import clients as cl
from stockroom.operators import insights as ins
from stockroom.operators import inventory as inv
from stockroom.operators import products as pr
from stockroom.operators import sales as sa
from stockroom.sources import tables


def _count(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy("tenant_code").agg(F.count(F.lit(1)).alias(name))


def _zero(c: str, typ: str = "bigint"):
    return F.coalesce(F.col(c), F.lit(0)).cast(typ).alias(c)


def _sorted_list(df: DataFrame, name: str, fields: list, typ: str) -> DataFrame:
    """Per tenant a sorted array of structs (first field is the sort key)."""
    return df.groupBy("tenant_code").agg(
        F.sort_array(F.collect_list(F.struct(*fields))).cast(typ).alias(name)
    )


def dashboard_overview(spark: SparkSession, data_dir: str, *, as_of=None) -> DataFrame:
    """Sixteen headline measures per active tenant, NULL shown as 0."""
    t = tables(spark, data_dir)
    p = pr.product_stats(spark, data_dir).select(
        "tenant_code", "total_products", "active_products", "low_stock",
        F.col("stock_value").alias("inventory_value"), "avg_margin",
    )
    c = cl.client_stats(spark, data_dir).select("tenant_code", "total_clients", "active_clients")
    s = sa.sales_stats(spark, data_dir, date_from=clock.days_before(as_of, 30)).select(
        "tenant_code",
        F.col("total_sales").alias("sales_30d"),
        F.col("total_revenue").alias("revenue_30d"),
        F.col("pending_revenue").alias("pending_revenue_30d"),
        F.col("avg_sale").alias("avg_sale_30d"),
    )
    i = ins.insight_stats(spark, data_dir, as_of=as_of).select(
        "tenant_code", F.col("unexpired").alias("active_insights"),
        F.col("critical").alias("critical_insights"),
    )
    low = _count(pr.low_stock_products(spark, data_dir), "low_stock_products")
    od = cl.overdue_figures(spark, data_dir, as_of=as_of, days_overdue=1).groupBy(
        "tenant_code"
    ).agg(
        F.count(F.lit(1)).alias("overdue_clients"),
        F.sum("overdue_amount").alias("overdue_amount"),
    )
    df = t.active_tenants()
    for part in (p, c, s, i, low, od):
        df = df.join(part, "tenant_code", "left")
    return df.select(
        "tenant_code",
        _zero("total_products"), _zero("active_products"), _zero("low_stock"),
        _zero("inventory_value", "decimal(38,2)"), _zero("avg_margin", "double"),
        _zero("total_clients"), _zero("active_clients"), _zero("sales_30d"),
        _zero("revenue_30d", MONEY), _zero("pending_revenue_30d", MONEY),
        _zero("avg_sale_30d", MONEY), _zero("active_insights"), _zero("critical_insights"),
        _zero("low_stock_products"), _zero("overdue_clients"), _zero("overdue_amount", MONEY),
    )


_TREND = "array<struct<label:string,sales_count:bigint,revenue:decimal(25,2),avg_sale:decimal(25,2),unique_clients:bigint>>"
_TOP = "array<struct<rank:int,product_id:bigint,name:string,units_sold:bigint,revenue:decimal(25,2)>>"


def dashboard_sales_trends(
    spark: SparkSession, data_dir: str, *, as_of=None, period: str = "day", days: int = 30
) -> DataFrame:
    """Daily sales series of the last ``days`` days and the ten best sellers, per tenant."""
    start = clock.days_before(as_of, days)
    trend = sa.sales_by_period(spark, data_dir, period=period, date_from=start, limit=days)
    trend = trend.groupBy("tenant_code").agg(
        F.sort_array(
            F.collect_list(
                F.struct("bucket_start", "label", "sales_count", "revenue", "avg_sale",
                         "unique_clients")
            )
        ).alias("_t")
    ).select(
        "tenant_code",
        F.transform(
            "_t",
            lambda x: F.struct(
                x["label"].alias("label"), x["sales_count"].alias("sales_count"),
                x["revenue"].alias("revenue"), x["avg_sale"].alias("avg_sale"),
                x["unique_clients"].alias("unique_clients"),
            ),
        ).alias("trend"),
    )
    top = sa.top_products(spark, data_dir, date_from=start, limit=10)
    top = _sorted_list(top, "top_products",
                       ["rank", "product_id", "name", "units_sold", "revenue"], _TOP)
    df = tables(spark, data_dir).active_tenants().join(trend, "tenant_code", "left").join(
        top, "tenant_code", "left"
    )
    return df.select(
        "tenant_code",
        F.coalesce(F.col("trend"), F.array().cast(_TREND)).alias("trend"),
        F.coalesce(F.col("top_products"), F.array().cast(_TOP)).alias("top_products"),
    )


def category_rows(summary: DataFrame) -> DataFrame:
    cat = F.when(
        F.col("category").isNull() | (F.col("category") == ""), F.lit("uncategorised")
    ).otherwise(F.col("category"))
    return summary.groupBy("tenant_code", cat.alias("category")).agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("stock_value").cast(MONEY).alias("total_value"),
        F.count_if(F.col("stock_status").isin("sin_stock", "stock_bajo")).alias("low_or_empty"),
    )


def inventory_by_category(spark: SparkSession, data_dir: str, *, as_of=None) -> DataFrame:
    """Per tenant and category: product count, stock value and low-or-empty count."""
    return category_rows(inv.summary_rows(spark, data_dir, as_of))


_SUMMARY = "array<struct<rank:int,product_id:bigint,stock_status:string,stock_value:decimal(25,2)>>"
_CATS = "array<struct<category:string,products:bigint,total_value:decimal(25,2),low_or_empty:bigint>>"
_BUSY = "array<struct<rank:int,product_id:bigint,movement_count:bigint>>"


def dashboard_inventory(spark: SparkSession, data_dir: str, *, as_of=None) -> DataFrame:
    """Inventory panel: summary head, categories, FIFO total, busiest products, 30-day moves."""
    t = tables(spark, data_dir)
    summary = inv.inventory_summary(spark, data_dir, as_of=as_of, limit=50).select(
        "tenant_code", "rank", F.col("id").alias("product_id"), "stock_status", "stock_value"
    )
    summary = _sorted_list(summary, "summary",
                           ["rank", "product_id", "stock_status", "stock_value"], _SUMMARY)
    cats = _sorted_list(
        category_rows(inv.summary_rows(spark, data_dir, as_of)), "categories",
        ["category", "products", "total_value", "low_or_empty"], _CATS,
    )
    fifo = inv.fifo_valuation(spark, data_dir).groupBy("tenant_code").agg(
        F.sum("fifo_value").alias("total_fifo_value")
    )
    busy = inv.high_movement_products(spark, data_dir, as_of=as_of, days=30, limit=10)
    busy = _sorted_list(busy, "busiest", ["rank", "product_id", "movement_count"], _BUSY)
    moves = inv.movement_stats(spark, data_dir, date_from=clock.days_before(as_of, 30)).select(
        "tenant_code", "total_movements", "units_in", "units_out"
    )
    df = t.active_tenants()
    for part in (summary, cats, fifo, busy, moves):
        df = df.join(part, "tenant_code", "left")
    return df.select(
        "tenant_code",
        F.coalesce(F.col("summary"), F.array().cast(_SUMMARY)).alias("summary"),
        F.coalesce(F.col("categories"), F.array().cast(_CATS)).alias("categories"),
        F.coalesce(F.col("total_fifo_value"), F.lit(0)).cast("decimal(38,2)").alias(
            "total_fifo_value"
        ),
        F.coalesce(F.col("busiest"), F.array().cast(_BUSY)).alias("busiest"),
        "total_movements",
        "units_in",
        "units_out",
    )


def clients_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tenant and city: active clients and their lifetime revenue."""
    summary = cl.client_sales_summary(spark, data_dir)
    active = tables(spark, data_dir).scoped("buyers").filter(F.col("active")).select(
        "tenant_code", "id", "city"
    )
    df = active.join(summary.select("tenant_code", "id", "total_revenue"), ["tenant_code", "id"])
    city = F.when(F.col("city").isNull() | (F.col("city") == ""), F.lit("unspecified")).otherwise(
        F.col("city")
    )
    return df.groupBy("tenant_code", city.alias("city")).agg(
        F.count(F.lit(1)).alias("clients"),
        F.coalesce(F.sum("total_revenue"), F.lit(0)).cast(MONEY).alias("revenue"),
    )


def payment_performance(spark: SparkSession, data_dir: str, *, as_of=None) -> DataFrame:
    """Per tenant overdue amount, overdue client count and mean overdue age."""
    od = cl.overdue_figures(spark, data_dir, as_of=as_of, days_overdue=1).groupBy(
        "tenant_code"
    ).agg(
        F.sum("overdue_amount").alias("_amount"),
        F.count(F.lit(1)).alias("_n"),
        F.avg(F.col("avg_days_overdue").cast("double")).alias("_age"),
    )
    df = tables(spark, data_dir).active_tenants().join(od, "tenant_code", "left")
    return df.select(
        "tenant_code",
        F.coalesce(F.col("_amount"), F.lit(0)).cast(MONEY).alias("total_overdue_amount"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("overdue_client_count"),
        F.coalesce(F.round(F.col("_age"), 0), F.lit(0)).cast("int").alias("avg_days_overdue"),
    )


_CITIES = "array<struct<city:string,clients:bigint,revenue:decimal(25,2)>>"
_TOPC = "array<struct<rank:int,client_id:bigint,business_name:string,total_revenue:decimal(25,2)>>"


def dashboard_clients(spark: SparkSession, data_dir: str, *, as_of=None) -> DataFrame:
    """Client panel: counts, overdue figures, cities, payment performance, top clients."""
    t = tables(spark, data_dir)
    stats = cl.client_stats(spark, data_dir).select("tenant_code", "total_clients", "active_clients")
    perf = payment_performance(spark, data_dir, as_of=as_of)
    cities = _sorted_list(clients_by_city(spark, data_dir), "cities",
                          ["city", "clients", "revenue"], _CITIES)
    active_ids = t.scoped("buyers").filter(F.col("active")).select("tenant_code", "id")
    top = cl.client_sales_summary(spark, data_dir).join(
        active_ids, ["tenant_code", "id"], "left_semi"
    ).filter(F.col("total_revenue") > 0)
    top = top_k(top, ["tenant_code"], [F.col("total_revenue").desc(), F.col("id")], 10)
    top = _sorted_list(
        top.withColumnRenamed("id", "client_id"), "top_clients",
        ["rank", "client_id", "business_name", "total_revenue"], _TOPC,
    )
    df = t.active_tenants()
    for part in (stats, perf, cities, top):
        df = df.join(part, "tenant_code", "left")
    return df.select(
        "tenant_code",
        "total_clients",
        "active_clients",
        F.col("overdue_client_count").alias("overdue_clients"),
        F.col("total_overdue_amount").alias("overdue_amount"),
        F.coalesce(F.col("cities"), F.array().cast(_CITIES)).alias("cities"),
        F.struct("total_overdue_amount", "overdue_client_count", "avg_days_overdue").alias(
            "payment"
        ),
        F.coalesce(F.col("top_clients"), F.array().cast(_TOPC)).alias("top_clients"),
    )


def dashboard_alerts(spark: SparkSession, data_dir: str, *, as_of=None) -> DataFrame:
    """Alert feed by severity: out of stock, critical new insights, overdue, low stock."""
    now = clock.ts(clock.parse_as_of(as_of))
    t = tables(spark, data_dir)

    def grouped(df: DataFrame, severity: str, source: str) -> DataFrame:
        return df.groupBy("tenant_code").agg(
            F.count(F.lit(1)).alias("item_count"),
            F.slice(F.sort_array(F.collect_list("item_id")), 1, 5).alias("examples"),
        ).select(
            "tenant_code", F.lit(severity).alias("severity"), F.lit(source).alias("source"),
            F.lit(None).cast("string").alias("insight_id"), "item_count", "examples",
        )

    # The example ids are the five lowest; a per-tenant top-5 before collecting keeps
    # the collected list bounded however many items match.
    def lowest5(df: DataFrame) -> DataFrame:
        return top_k(df, ["tenant_code"], [F.col("item_id")], 5).drop("rank")

    products = t.scoped("products").filter(F.col("active"))
    oos = products.filter(F.col("current_stock") <= 0).select(
        "tenant_code", F.col("id").alias("item_id")
    )
    overdue = cl.overdue_figures(spark, data_dir, as_of=as_of, days_overdue=1).select(
        "tenant_code", F.col("id").alias("item_id")
    )
    low = pr.low_stock_products(spark, data_dir).select("tenant_code", F.col("id").alias("item_id"))

    def branch(df, severity, source):
        counts = df.groupBy("tenant_code").agg(F.count(F.lit(1)).alias("item_count"))
        ex = grouped(lowest5(df), severity, source).drop("item_count")
        return counts.join(ex, "tenant_code")

    insight_rows = top_k(
        t.scoped("insights").filter(
            (F.col("priority") == "critical")
            & (F.col("status") == "generated")
            & (F.col("expires_at").isNull() | (F.col("expires_at") > now))
        ),
        ["tenant_code"],
        [F.col("created_at").desc(), F.col("id")],
        10,
    ).select(
        "tenant_code", F.lit("critical").alias("severity"), F.lit("insight").alias("source"),
        "insight_id", F.lit(1).cast("bigint").alias("item_count"),
        F.array().cast("array<bigint>").alias("examples"),
    )
    cols = ["tenant_code", "severity", "source", "insight_id", "item_count", "examples"]
    rows = (
        branch(oos, "critical", "out_of_stock").select(*cols)
        .unionByName(insight_rows.select(*cols))
        .unionByName(branch(overdue, "high", "overdue_clients").select(*cols))
        .unionByName(branch(low, "medium", "low_stock").select(*cols))
    )
    sev = rows.groupBy("tenant_code", "severity").agg(F.count(F.lit(1)).alias("severity_count"))
    return rows.join(sev, ["tenant_code", "severity"]).select(
        "tenant_code", "severity", "source", "insight_id", "item_count", "examples",
        "severity_count",
    )
