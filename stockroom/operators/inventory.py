"""Stock ledger and inventory queries: ledger lists, FIFO valuation, cost layers,
movement statistics, turnover and stock alerts.

Ledger aggregates are computed per (tenant, product) with partial aggregation
before the shuffle, then joined to the (much smaller) catalogue.  Filters on
``created_at`` are literals, so they reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.functions import clock
from stockroom.functions.exprs import MONEY, eq, money
from stockroom.functions.ranking import day_chunk, running_totals, top_k
from stockroom.sources import tables

IN, OUT, ADJUST, SYNC = "entrada", "salida", "ajuste", "sincronizacion"


def _stock_value() -> Column:
    return (F.col("current_stock").cast("decimal(10,0)") * F.col("cost_price")).cast(MONEY)


def _abs_value() -> Column:
    return F.abs(F.col("quantity").cast("decimal(10,0)") * F.col("cost_per_unit"))


def _ledger(spark, data_dir, date_from=None, date_to=None, since=None) -> DataFrame:
    """Ledger rows of active tenants, each once, filtered before de-duplication."""
    cond = clock.day_range("created_at", date_from, date_to)
    if since is not None:
        cond = cond & (F.col("created_at") >= clock.ts(since))
    return tables(spark, data_dir).scoped("inventory_movements", where=cond)


def active_products(spark, data_dir) -> DataFrame:
    return tables(spark, data_dir).scoped("products").filter(F.col("active"))


def movement_list(
    spark: SparkSession,
    data_dir: str,
    *,
    product_id=None,
    movement_type=None,
    reference_type=None,
    date_from=None,
    date_to=None,
    limit: int | None = None,
    offset: int = 0,
) -> DataFrame:
    """Filtered stock ledger with product details, newest first."""
    columns = [
        "tenant_code", "id", "product_id", "sku", "name", "movement_type", "quantity",
        "previous_stock", "new_stock", "cost_per_unit", "reference_type", "reference_id",
        "created_at",
    ]
    return _movements(
        spark, data_dir, columns, product_id, movement_type, reference_type, date_from, date_to,
        limit, offset,
    ).select(*columns, "rank")


def _movements(spark, data_dir, columns, product_id=None, movement_type=None, reference_type=None,
               date_from=None, date_to=None, limit=None, offset=0) -> DataFrame:
    """The given columns of the filtered ledger with its products, and ``rank``.

    Ranking writes its rows, so columns dropped only after it would be read, shuffled and written.
    """
    cond = clock.day_range("created_at", date_from, date_to)
    if product_id is not None:
        cond = cond & (F.col("product_id") == product_id)
    if movement_type is not None:
        cond = cond & (F.col("movement_type") == movement_type)
    if reference_type is not None:
        cond = cond & (F.col("reference_type") == reference_type)
    df = tables(spark, data_dir).scoped("inventory_movements", where=cond)
    products = tables(spark, data_dir).scoped("products").select(
        "tenant_code", F.col("id").alias("product_id"), "sku", "name"
    )
    df = df.join(products, ["tenant_code", "product_id"]).select(*columns)
    return top_k(
        df, ["tenant_code"], [F.col("created_at").desc(), F.col("id").desc()], limit, offset
    )


def _document_number(spark, data_dir, df: DataFrame) -> DataFrame:
    """Attach the source document: invoice number for sales, COMPRA-<id> for purchases."""
    invoices = tables(spark, data_dir).scoped("invoices").select(
        "tenant_code", F.col("id").alias("_sale_id"), F.col("sale_number").alias("_sale_number")
    )
    is_sale = F.col("reference_type") == "venta"
    # Other rows get a key that no invoice has, each its own, so that they spread over tasks.
    df = df.withColumn("_sale_id", F.when(is_sale, F.col("reference_id")).otherwise(-1 - F.col("id")))
    df = df.join(invoices, ["tenant_code", "_sale_id"], "left")
    doc = F.when(is_sale, F.col("_sale_number")).when(
        (F.col("reference_type") == "compra") & F.col("reference_id").isNotNull(),
        F.concat(F.lit("COMPRA-"), F.col("reference_id").cast("string")),
    )
    return df.withColumns(
        {
            "abs_quantity": F.abs(F.col("quantity")),
            "total_value": _abs_value().cast(MONEY),
            "document_number": doc,
        }
    )


def movement_valued(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    """Ledger rows with absolute quantity, value and source document number."""
    columns = [
        "tenant_code", "id", "product_id", "name", "movement_type", "quantity", "cost_per_unit",
        "reference_type", "reference_id", "created_at",
    ]
    df = _document_number(spark, data_dir, _movements(spark, data_dir, columns, **filters))
    return df.select(
        "tenant_code", "id", "product_id", "name", "movement_type", "quantity",
        "abs_quantity", "cost_per_unit", "total_value", "reference_type", "reference_id",
        "document_number", "created_at", "rank",
    )


def product_history(spark: SparkSession, data_dir: str, *, n: int = 50) -> DataFrame:
    """The latest ``n`` valued movements of every product."""
    t = tables(spark, data_dir)
    products = t.scoped("products").select("tenant_code", F.col("id").alias("product_id"))
    df = t.scoped("inventory_movements").join(products, ["tenant_code", "product_id"], "left_semi")
    df = top_k(
        df, ["tenant_code", "product_id"], [F.col("created_at").desc(), F.col("id").desc()], n
    )
    df = _document_number(spark, data_dir, df).withColumn(
        "document_number", F.coalesce(F.col("document_number"), F.lit("AJUSTE MANUAL"))
    )
    return df.select(
        "tenant_code", "product_id", "id", "movement_type", "quantity", "abs_quantity",
        "cost_per_unit", "total_value", "document_number", "created_at", "rank",
    )


def inventory_status(stock: Column, low: Column, high: Column) -> Column:
    """sin_stock <= 0, stock_bajo <= min, sobrestockado >= max, else normal."""
    return (
        F.when(F.coalesce(stock <= 0, F.lit(False)), "sin_stock")
        .when(F.coalesce(stock <= low, F.lit(False)), "stock_bajo")
        .when(F.coalesce(stock >= high, F.lit(False)), "sobrestockado")
        .otherwise("normal")
    )


def summary_rows(spark, data_dir, as_of=None, category=None, brand=None,
                 low_stock_only=False) -> DataFrame:
    """Active products with stock value, 30-day movement count and status (unranked)."""
    start = clock.days_before(as_of, 30)
    df = active_products(spark, data_dir)
    if category is not None:
        df = df.filter(F.col("category") == category)
    if brand is not None:
        df = df.filter(F.col("brand") == brand)
    recent = (
        _ledger(spark, data_dir, since=start)
        .groupBy("tenant_code", F.col("product_id").alias("id"))
        .agg(F.count(F.lit(1)).alias("movements_30d"))
    )
    df = df.join(recent, ["tenant_code", "id"], "left").withColumns(
        {
            "stock_value": _stock_value(),
            "movements_30d": F.coalesce(F.col("movements_30d"), F.lit(0)).cast("bigint"),
            "stock_status": inventory_status(
                F.col("current_stock"), F.col("min_stock_threshold"), F.col("max_stock_threshold")
            ),
        }
    )
    if low_stock_only:
        df = df.filter(F.col("stock_status").isin("sin_stock", "stock_bajo"))
    return df


def inventory_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of=None,
    category=None,
    brand=None,
    low_stock_only: bool = False,
    limit: int = 100,
) -> DataFrame:
    """Active products by stock status (empty, low, rest), then name; first ``limit``."""
    df = summary_rows(spark, data_dir, as_of, category, brand, low_stock_only)
    group = F.when(F.col("stock_status") == "sin_stock", 0).when(
        F.col("stock_status") == "stock_bajo", 1
    ).otherwise(2)
    df = top_k(df, ["tenant_code"], [group, F.col("name"), F.col("id")], limit)
    return df.select(
        "tenant_code", "id", "sku", "name", "category", "current_stock",
        "min_stock_threshold", "max_stock_threshold", "stock_value", "movements_30d",
        "stock_status", "rank",
    )


def receipt_layers(spark, data_dir, products: DataFrame) -> DataFrame:
    """Inbound layers (entrada, quantity > 0) of the given products, with layer cost."""
    layers = (
        tables(spark, data_dir)
        .scoped("inventory_movements",
                where=(F.col("movement_type") == IN) & (F.col("quantity") > 0))
        .select("tenant_code", "product_id", F.col("id").alias("movement_id"), "quantity",
                "cost_per_unit", "created_at")
    )
    prods = products.select(
        "tenant_code", F.col("id").alias("product_id"), "current_stock", "cost_price"
    )
    return layers.join(prods, ["tenant_code", "product_id"]).withColumn(
        "layer_cost", F.coalesce(F.col("cost_per_unit"), F.col("cost_price"))
    )


def fifo_valuation(spark: SparkSession, data_dir: str, *, method: str = "fifo") -> DataFrame:
    """First-in-first-out value of each active product's stock.

    The stock on hand is taken to be the newest units received: walking receipt
    layers from newest, each covers what is still uncovered; units beyond all
    layers are valued at the product's cost price.

    ``method='as_written'`` reproduces the source system's own valuation instead:
    it keeps only layers whose running units (newest first, inclusive) exceed
    total received minus stock, and values units beyond the layers at 0.
    """
    if method not in ("fifo", "as_written"):
        raise ValueError("method must be 'fifo' or 'as_written'")
    products = active_products(spark, data_dir)
    layers = receipt_layers(spark, data_dir, products)
    # Units received by newer layers, per product (parallel even for a hot product).
    layers = running_totals(
        layers,
        ["tenant_code", "product_id"],
        [F.col("created_at").desc(), F.col("movement_id").desc()],
        {"newer": (F.col("quantity").cast("bigint"), False)},
        day_chunk(F.col("created_at"), descending=True),
    )
    covered = F.least(
        F.col("quantity").cast("bigint"),
        F.greatest(F.lit(0).cast("bigint"), F.col("current_stock") - F.col("newer")),
    )
    if method == "as_written":
        kept = (F.col("newer") + F.col("quantity")) > (F.col("_received") - F.col("current_stock"))
        layers = layers.join(
            layers.groupBy("tenant_code", "product_id").agg(F.sum("quantity").alias("_received")),
            ["tenant_code", "product_id"],
        )
        covered = F.when(kept, covered).otherwise(F.lit(0).cast("bigint"))
    per_product = (
        layers.withColumn("covered", covered)
        .groupBy("tenant_code", "product_id")
        .agg(
            F.sum(F.col("covered").cast("decimal(20,0)") * F.col("layer_cost")).alias("_layer_value"),
            F.sum("quantity").alias("_layer_units"),
        )
        .withColumnRenamed("product_id", "id")
    )
    return valued_stock(products, per_product, beyond_layers=method == "fifo")


def valued_stock(products: DataFrame, per_product: DataFrame, beyond_layers: bool = True) -> DataFrame:
    """Products with the value of their stock, given the value of the part that receipts cover
    (``_layer_value``) and all units received (``_layer_units``)."""
    df = products.join(per_product, ["tenant_code", "id"], "left")
    stock = F.col("current_stock")
    beyond = F.greatest(F.lit(0).cast("bigint"), stock - F.col("_layer_units"))
    beyond_value = F.coalesce(beyond.cast("decimal(20,0)") * F.col("cost_price"), F.lit(0))
    fifo = (
        F.when(stock <= 0, F.lit(0))
        .when(
            F.col("_layer_units").isNull(),
            F.coalesce(stock.cast("decimal(10,0)") * F.col("cost_price"), F.lit(0)),
        )
        .otherwise(
            F.coalesce(F.col("_layer_value"), F.lit(0))
            + (beyond_value if beyond_layers else F.lit(0))
        )
    )
    df = df.withColumns(
        {
            "fifo_value": money(fifo),
            "current_cost_value": money(stock.cast("decimal(10,0)") * F.col("cost_price")),
            "selling_value": money(stock.cast("decimal(10,0)") * F.col("selling_price")),
        }
    ).withColumn("potential_profit", money(F.col("selling_value") - F.col("fifo_value")))
    df = top_k(df, ["tenant_code"], [F.col("fifo_value").desc_nulls_last(), F.col("id")])
    return df.select(
        "tenant_code", "id", "sku", "name", "current_stock", "cost_price", "fifo_value",
        "current_cost_value", "selling_value", "potential_profit", "rank",
    )


def cost_layers(spark: SparkSession, data_dir: str, *, keep: str = "oldest") -> DataFrame:
    """Receipt layers still holding stock per product, numbered oldest first.

    ``keep='oldest'`` fills the stock from the oldest layers (the source system's
    own rule); ``keep='newest'`` fills it from the newest, as FIFO valuation does.
    """
    if keep not in ("oldest", "newest"):
        raise ValueError("keep must be 'oldest' or 'newest'")
    products = tables(spark, data_dir).scoped("products")
    layers = receipt_layers(spark, data_dir, products)
    oldest = [F.col("created_at"), F.col("movement_id")]
    totals = {"layer_no": (F.lit(1).cast("bigint"), True)}
    if keep == "oldest":
        totals["earlier"] = (F.col("quantity").cast("bigint"), False)
    layers = running_totals(
        layers, ["tenant_code", "product_id"], oldest, totals, day_chunk(F.col("created_at")),
    )
    if keep == "newest":
        layers = running_totals(
            layers, ["tenant_code", "product_id"],
            [F.col("created_at").desc(), F.col("movement_id").desc()],
            {"earlier": (F.col("quantity").cast("bigint"), False)},
            day_chunk(F.col("created_at"), descending=True),
        )
    df = layers.withColumns(
        {
            "layer_no": F.col("layer_no").cast("int"),
            "remaining": F.least(
                F.col("quantity").cast("bigint"),
                F.greatest(F.lit(0).cast("bigint"), F.col("current_stock") - F.col("earlier")),
            ).cast("int"),
        }
    ).filter(F.col("remaining") > 0)
    return df.select(
        "tenant_code",
        "product_id",
        "layer_no",
        "movement_id",
        "remaining",
        F.col("layer_cost").alias("cost"),
        (F.col("remaining").cast("decimal(10,0)") * F.col("layer_cost")).cast(MONEY).alias("value"),
        F.col("created_at").alias("received_at"),
    )


def cost_layer_rollup(spark: SparkSession, data_dir: str, *, keep: str = "oldest") -> DataFrame:
    """Cost layers rolled up per product and per tenant."""
    layers = cost_layers(spark, data_dir, keep=keep)
    stock = tables(spark, data_dir).scoped("products").select(
        "tenant_code", F.col("id").alias("product_id"), "current_stock"
    )
    per_product = layers.groupBy("tenant_code", "product_id").agg(
        F.count(F.lit(1)).alias("layers"),
        F.sum("value").alias("_value"),
        F.sum("remaining").cast("bigint").alias("units"),
    )
    product_rows = per_product.join(stock, ["tenant_code", "product_id"]).select(
        "tenant_code",
        F.lit("product").alias("level"),
        "product_id",
        "layers",
        F.col("_value").cast(MONEY).alias("total_value"),
        "units",
        money(F.try_divide(F.col("_value"), F.col("current_stock"))).alias("unit_cost"),
    )
    tenant_rows = per_product.groupBy("tenant_code").agg(
        F.sum("layers").alias("layers"),
        F.sum("_value").alias("_value"),
        F.sum("units").alias("units"),
    ).select(
        "tenant_code",
        F.lit("tenant").alias("level"),
        F.lit(None).cast("bigint").alias("product_id"),
        F.col("layers").cast("bigint"),
        F.col("_value").cast(MONEY).alias("total_value"),
        F.col("units").cast("bigint"),
        money(F.try_divide(F.col("_value"), F.col("units"))).alias("unit_cost"),
    )
    return product_rows.unionByName(tenant_rows)


def movement_figures(ledger: DataFrame) -> DataFrame:
    mt = F.col("movement_type")
    q = F.col("quantity")
    return ledger.groupBy("tenant_code").agg(
        F.count(F.lit(1)).alias("total_movements"),
        F.count_if(eq(mt, IN)).alias("entradas"),
        F.count_if(eq(mt, OUT)).alias("salidas"),
        F.count_if(eq(mt, ADJUST)).alias("ajustes"),
        F.count_if(eq(mt, SYNC)).alias("sincronizaciones"),
        F.sum(F.when(eq(mt, IN), q)).cast("bigint").alias("units_in"),
        F.sum(F.when(eq(mt, OUT), F.abs(q))).cast("bigint").alias("units_out"),
        F.count_distinct("product_id").alias("products_moved"),
        F.round(F.avg(F.abs(q).cast("double")), 2).alias("avg_abs_quantity"),
    )


def movement_stats(
    spark: SparkSession, data_dir: str, *, date_from=None, date_to=None
) -> DataFrame:
    """Per active tenant ledger counts by type, units in and out, distinct products."""
    t = tables(spark, data_dir)
    agg = movement_figures(_ledger(spark, data_dir, date_from, date_to))
    df = t.active_tenants().join(agg, "tenant_code", "left")
    counts = ["total_movements", "entradas", "salidas", "ajustes", "sincronizaciones"]
    return df.select(
        "tenant_code",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
        "units_in",
        "units_out",
        F.coalesce(F.col("products_moved"), F.lit(0)).cast("bigint").alias("products_moved"),
        "avg_abs_quantity",
    )


def movement_value_stats(
    spark: SparkSession, data_dir: str, *, date_from=None, date_to=None
) -> DataFrame:
    """Per active tenant inbound/outbound counts, units and value; reference counts."""
    t = tables(spark, data_dir)
    mt, rt = F.col("movement_type"), F.col("reference_type")
    aq = F.abs(F.col("quantity"))
    agg = _ledger(spark, data_dir, date_from, date_to).groupBy("tenant_code").agg(
        F.count_if(eq(mt, IN)).alias("inbound_count"),
        F.count_if(eq(mt, OUT)).alias("outbound_count"),
        F.sum(F.when(eq(mt, IN), aq)).cast("bigint").alias("inbound_units"),
        F.sum(F.when(eq(mt, OUT), aq)).cast("bigint").alias("outbound_units"),
        F.sum(F.when(eq(mt, IN), _abs_value())).cast(MONEY).alias("inbound_value"),
        F.sum(F.when(eq(mt, OUT), _abs_value())).cast(MONEY).alias("outbound_value"),
        F.count_distinct("product_id").alias("products_moved"),
        F.count_if(eq(rt, "venta")).alias("sale_refs"),
        F.count_if(eq(rt, "compra")).alias("purchase_refs"),
        F.count_if(eq(rt, "ajuste")).alias("adjustment_refs"),
    )
    df = t.active_tenants().join(agg, "tenant_code", "left")
    counts = ["inbound_count", "outbound_count"]
    tail = ["products_moved", "sale_refs", "purchase_refs", "adjustment_refs"]
    return df.select(
        "tenant_code",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
        "inbound_units", "outbound_units", "inbound_value", "outbound_value",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in tail],
    )


def high_movement_products(
    spark: SparkSession, data_dir: str, *, as_of=None, days: int = 30, limit: int = 10
) -> DataFrame:
    """Per tenant the active products with the most recent stock movements."""
    start = clock.days_before(as_of, days)
    q = F.col("quantity")
    agg = (
        _ledger(spark, data_dir, since=start)
        .groupBy("tenant_code", "product_id")
        .agg(
            F.count(F.lit(1)).alias("movement_count"),
            F.sum(F.abs(q)).cast("bigint").alias("units_moved"),
            F.coalesce(F.sum(F.when(q > 0, q)), F.lit(0)).cast("bigint").alias("units_in"),
            F.coalesce(F.sum(F.when(q < 0, -q)), F.lit(0)).cast("bigint").alias("units_out"),
            F.round(F.avg(F.abs(q).cast("double")), 2).alias("avg_size"),
            F.max("created_at").alias("last_movement"),
        )
    )
    products = active_products(spark, data_dir).select(
        "tenant_code", F.col("id").alias("product_id"), "sku", "name"
    )
    df = agg.join(products, ["tenant_code", "product_id"])
    df = top_k(
        df,
        ["tenant_code"],
        [F.col("movement_count").desc(), F.col("units_moved").desc(), F.col("product_id")],
        limit,
    )
    return df.select(
        "tenant_code", "product_id", "sku", "name", "movement_count", "units_moved",
        "units_in", "units_out", "avg_size", "last_movement", "rank",
    )


def most_moved_products(
    spark: SparkSession, data_dir: str, *, date_from=None, date_to=None, limit: int = 10
) -> DataFrame:
    """Per tenant the most-moved products over a date range, inactive included."""
    agg = (
        _ledger(spark, data_dir, date_from, date_to)
        .groupBy("tenant_code", "product_id")
        .agg(
            F.count(F.lit(1)).alias("movement_count"),
            F.sum(F.abs(F.col("quantity"))).cast("bigint").alias("units_moved"),
            F.sum(_abs_value()).cast(MONEY).alias("value_moved"),
        )
    )
    products = tables(spark, data_dir).scoped("products").select(
        "tenant_code", F.col("id").alias("product_id"), "sku", "name", "active"
    )
    df = agg.join(products, ["tenant_code", "product_id"])
    df = top_k(
        df,
        ["tenant_code"],
        [F.col("movement_count").desc(), F.col("units_moved").desc(), F.col("product_id")],
        limit,
    )
    return df.select(
        "tenant_code", "product_id", "sku", "name", "active", "movement_count",
        "units_moved", "value_moved", "rank",
    )


def stock_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per active tenant totals over active products."""
    t = tables(spark, data_dir)
    agg = active_products(spark, data_dir).groupBy("tenant_code").agg(
        F.count(F.lit(1)).alias("product_count"),
        F.sum("current_stock").cast("bigint").alias("total_units"),
        F.sum(F.col("current_stock").cast("decimal(10,0)") * F.col("cost_price"))
        .cast(MONEY).alias("total_value"),
        F.count_if(F.col("current_stock") <= F.col("min_stock_threshold")).alias("low_stock"),
        F.count_if(F.col("current_stock") == 0).alias("zero_stock"),
        F.round(F.avg(F.col("current_stock").cast("double")), 2).alias("avg_stock"),
    )
    df = t.active_tenants().join(agg, "tenant_code", "left")
    return df.select(
        "tenant_code",
        F.coalesce(F.col("product_count"), F.lit(0)).cast("bigint").alias("product_count"),
        "total_units",
        "total_value",
        F.coalesce(F.col("low_stock"), F.lit(0)).cast("bigint").alias("low_stock"),
        F.coalesce(F.col("zero_stock"), F.lit(0)).cast("bigint").alias("zero_stock"),
        "avg_stock",
    )


def inventory_turnover(
    spark: SparkSession, data_dir: str, *, as_of=None, days: int = 90
) -> DataFrame:
    """Per active product: units sold and received, turnover, cover days and class."""
    start = clock.days_before(as_of, days)
    mt = F.col("movement_type")
    agg = (
        _ledger(spark, data_dir, since=start)
        .groupBy("tenant_code", F.col("product_id").alias("id"))
        .agg(
            F.sum(F.when(eq(mt, OUT), F.abs(F.col("quantity")))).alias("_sold"),
            F.sum(F.when(eq(mt, IN), F.abs(F.col("quantity")))).alias("_received"),
        )
    )
    df = active_products(spark, data_dir).join(agg, ["tenant_code", "id"], "left")
    sold = F.coalesce(F.col("_sold"), F.lit(0)).cast("bigint")
    stock = F.col("current_stock")
    df = df.withColumns(
        {"units_sold": sold, "units_received": F.coalesce(F.col("_received"), F.lit(0)).cast("bigint")}
    )
    sold, stock_d = F.col("units_sold").cast("double"), stock.cast("double")
    cover = F.when(F.col("units_sold") != 0, F.lit(float(days)) * stock_d / sold)
    df = df.withColumns(
        {
            "turnover_ratio": F.when(
                (F.col("units_sold") > 0) & (stock > 0),
                F.round(sold / F.lit(days / 365.0) / stock_d, 2),
            ).otherwise(0.0).cast(MONEY),
            "cover_days": F.round(cover, 0).cast("bigint"),
            "inventory_value": _stock_value(),
            "turnover_class": F.when((stock > 0) & (F.col("units_sold") == 0), "no_movement")
            .when(stock == 0, "no_stock")
            .when((F.col("units_sold") > 0) & (cover < 30), "fast")
            .when(cover < 90, "normal")
            .otherwise("slow"),
        }
    )
    return df.select(
        "tenant_code", "id", "sku", "name", "current_stock", "units_sold", "units_received",
        "turnover_ratio", "cover_days", "inventory_value", "turnover_class",
    )


def shortage_matches(spark, data_dir) -> DataFrame:
    df = active_products(spark, data_dir).filter(
        F.col("current_stock") <= F.col("min_stock_threshold")
    )
    units = F.col("min_stock_threshold") - F.col("current_stock")
    return df.withColumns(
        {
            "shortage_units": units,
            "shortage_pct": F.round(
                F.try_divide(units.cast("double") * 100, F.col("min_stock_threshold").cast("double")), 1
            ),
        }
    ).withColumn(
        "shortage_pct",
        F.when(F.col("min_stock_threshold") == 0, F.lit(None).cast("double")).otherwise(
            F.col("shortage_pct")
        ),
    )


def shortage_alerts(spark: SparkSession, data_dir: str, *, limit: int = 20) -> DataFrame:
    """Per tenant the active products furthest below their minimum."""
    df = top_k(
        shortage_matches(spark, data_dir),
        ["tenant_code"],
        [F.col("shortage_pct").desc_nulls_last(), F.col("id")],
        limit,
    )
    return df.select(
        "tenant_code", "id", "sku", "name", "current_stock", "min_stock_threshold",
        "shortage_units", "shortage_pct", "rank",
    )


def stock_cover_forecast(spark: SparkSession, data_dir: str, *, as_of=None) -> DataFrame:
    """Days until each active product runs out at its mean daily outflow of 30 and 90 days.

    Empty stock covers 0 days; stock without outflow has no end and gives NULL.
    """
    out = F.abs(F.col("quantity").cast("bigint"))
    ledger = tables(spark, data_dir).scoped("inventory_movements", where=(F.col("movement_type") == OUT) & (
        F.col("created_at") >= clock.ts(clock.days_before(as_of, 90))))
    recent = F.col("created_at") >= clock.ts(clock.days_before(as_of, 30))
    flows = ledger.groupBy("tenant_code", F.col("product_id").alias("id")).agg(
        F.sum(F.when(recent, out)).alias("_30"), F.sum(out).alias("_90"))
    df = active_products(spark, data_dir).join(flows, ["tenant_code", "id"], "left").fillna(0, ["_30", "_90"])
    # Whole numbers round exactly: a / b to the nearest is (2a + b) div 2b.
    daily = lambda n: (F.expr(f"(200 * _{n} + {n}) div {2 * n}").cast("decimal(25,2)") / 100).cast("decimal(25,2)")
    cover = lambda n: F.when(F.col("current_stock") <= 0, F.lit(0)).when(
        F.col(f"_{n}") > 0, F.expr(f"(2L * current_stock * {n} + _{n}) div (2 * _{n})")).cast("bigint")
    return df.select(
        "tenant_code", "id", "sku", "name", "current_stock",
        *(daily(n).alias(f"daily_outflow_{n}") for n in (30, 90)), *(cover(n).alias(f"cover_days_{n}") for n in (30, 90)))


def dormant_matches(spark, data_dir, as_of=None, idle_days: int = 60) -> DataFrame:
    """Stocked active products with no movement since ``today - idle_days``."""
    today = clock.today(as_of)
    # Copies of a row do not change the latest time, so the raw ledger serves.
    last = (
        tables(spark, data_dir).raw("inventory_movements")
        .groupBy("tenant_code", F.col("product_id").alias("id"))
        .agg(F.max("created_at").alias("_last"))
    )
    df = (
        active_products(spark, data_dir)
        .filter(F.col("current_stock") > 0)
        .join(last, ["tenant_code", "id"], "left")
        .withColumn("last_activity", F.coalesce(F.col("_last"), F.col("created_at")))
        .filter(F.col("last_activity") < clock.ts(clock.days_before(as_of, idle_days)))
    )
    return df.withColumns(
        {
            "days_idle": F.datediff(clock.dt(today), F.to_date("last_activity")),
            "tied_capital": _stock_value(),
        }
    )


def dormant_alerts(
    spark: SparkSession, data_dir: str, *, as_of=None, idle_days: int = 60, limit: int = 15
) -> DataFrame:
    """Per tenant the idle stocked products holding the most capital."""
    df = top_k(
        dormant_matches(spark, data_dir, as_of, idle_days),
        ["tenant_code"],
        [F.col("tied_capital").desc_nulls_last(), F.col("id")],
        limit,
    )
    return df.select(
        "tenant_code", "id", "sku", "name", "current_stock", "tied_capital",
        "last_activity", "days_idle", "rank",
    )


def overstock_matches(spark, data_dir) -> DataFrame:
    df = active_products(spark, data_dir).filter(
        F.col("current_stock") > F.col("max_stock_threshold")
    )
    excess = F.col("current_stock") - F.col("max_stock_threshold")
    pct = F.round(F.try_divide(excess.cast("double") * 100, F.col("max_stock_threshold").cast("double")), 1)
    return df.withColumns(
        {
            "excess_units": excess,
            "excess_pct": F.when(F.col("max_stock_threshold") == 0, F.lit(None).cast("double"))
            .otherwise(pct),
            "excess_value": (excess.cast("decimal(10,0)") * F.col("cost_price")).cast(MONEY),
        }
    )


def overstock_alerts(spark: SparkSession, data_dir: str, *, limit: int = 15) -> DataFrame:
    """Per tenant the active products most above their maximum."""
    df = top_k(
        overstock_matches(spark, data_dir),
        ["tenant_code"],
        [F.col("excess_pct").desc_nulls_last(), F.col("id")],
        limit,
    )
    return df.select(
        "tenant_code", "id", "sku", "name", "current_stock", "max_stock_threshold",
        "excess_units", "excess_pct", "excess_value", "rank",
    )


def suspicious_matches(spark, data_dir, as_of=None) -> DataFrame:
    start = clock.days_before(as_of, 7)
    ratio = F.abs(F.col("quantity").cast("double") / F.col("previous_stock").cast("double"))
    df = (
        _ledger(spark, data_dir, since=start)
        .filter(F.col("previous_stock") > 0)
        .withColumn("change_ratio", ratio)
        .filter(F.col("change_ratio") > 0.5)
    )
    products = tables(spark, data_dir).scoped("products").select(
        "tenant_code", F.col("id").alias("product_id"), "sku", "name"
    )
    return df.join(products, ["tenant_code", "product_id"])


def suspicious_movements(
    spark: SparkSession, data_dir: str, *, as_of=None, limit: int = 10
) -> DataFrame:
    """Per tenant the recent movements that changed stock most relative to stock before."""
    df = top_k(
        suspicious_matches(spark, data_dir, as_of),
        ["tenant_code"],
        [F.col("change_ratio").desc(), F.col("id")],
        limit,
    )
    return df.select(
        "tenant_code", "id", "product_id", "sku", "name", "movement_type", "quantity",
        "previous_stock", "new_stock", "created_at", "change_ratio", "rank",
    )


def inventory_alert_summary(spark: SparkSession, data_dir: str, *, as_of=None) -> DataFrame:
    """Per active tenant alert counts, capped as listed and in full."""
    t = tables(spark, data_dir)
    parts = {
        "low_stock": (shortage_matches(spark, data_dir), 20),
        "no_movement": (dormant_matches(spark, data_dir, as_of, 60), 15),
        "overstock": (overstock_matches(spark, data_dir), 15),
        "suspicious": (suspicious_matches(spark, data_dir, as_of), 10),
    }
    counts = None
    for name, (df, cap) in parts.items():
        c = df.groupBy("tenant_code").agg(F.count(F.lit(1)).alias(f"{name}_matches"))
        counts = c if counts is None else counts.join(c, "tenant_code", "full")
    df = t.active_tenants().join(counts, "tenant_code", "left")
    cols = {}
    for name, (_, cap) in parts.items():
        m = F.coalesce(F.col(f"{name}_matches"), F.lit(0)).cast("bigint")
        cols[f"{name}_matches"] = m
        cols[f"{name}_alerts"] = F.least(m, F.lit(cap).cast("bigint"))
    df = df.withColumns(cols)
    total = sum((F.col(f"{n}_alerts") for n in parts), F.lit(0).cast("bigint"))
    return df.select(
        "tenant_code",
        "low_stock_alerts",
        "no_movement_alerts",
        "overstock_alerts",
        F.col("suspicious_alerts"),
        total.alias("total_alerts"),
        "low_stock_matches",
        "no_movement_matches",
        "overstock_matches",
        "suspicious_matches",
    )


# DuckDB statement of movement_stats' result (no date range).
MOVEMENT_STATS_SQL = """
WITH m AS (SELECT DISTINCT * FROM inventory_movements)
SELECT t.tenant_code,
  COUNT(m.id) AS total_movements,
  COUNT(*) FILTER (WHERE m.movement_type = 'entrada') AS entradas,
  COUNT(*) FILTER (WHERE m.movement_type = 'salida') AS salidas,
  COUNT(*) FILTER (WHERE m.movement_type = 'ajuste') AS ajustes,
  COUNT(*) FILTER (WHERE m.movement_type = 'sincronizacion') AS sincronizaciones,
  SUM(m.quantity) FILTER (WHERE m.movement_type = 'entrada') AS units_in,
  SUM(ABS(m.quantity)) FILTER (WHERE m.movement_type = 'salida') AS units_out,
  COUNT(DISTINCT m.product_id) AS products_moved,
  ROUND(AVG(ABS(m.quantity)), 2) AS avg_abs_quantity
FROM tenants t LEFT JOIN m ON m.tenant_code = t.tenant_code
WHERE t.active GROUP BY t.tenant_code
"""

# DuckDB statement of stock_totals' result.
STOCK_TOTALS_SQL = """
SELECT t.tenant_code,
  COUNT(p.id) AS product_count, SUM(p.current_stock) AS total_units,
  SUM(p.current_stock * p.cost_price) AS total_value,
  COUNT(*) FILTER (WHERE p.current_stock <= p.min_stock_threshold) AS low_stock,
  COUNT(*) FILTER (WHERE p.current_stock = 0) AS zero_stock,
  ROUND(AVG(p.current_stock), 2) AS avg_stock
FROM tenants t LEFT JOIN products p ON p.tenant_code = t.tenant_code AND p.active
WHERE t.active GROUP BY t.tenant_code
"""

# DuckDB statement of fifo_valuation's result: each layer covers what newer layers
# leave uncovered; units beyond all layers are valued at the product's cost.
FIFO_VALUATION_SQL = """
WITH m AS (SELECT DISTINCT * FROM inventory_movements),
p AS (SELECT * FROM products WHERE active
      AND tenant_code IN (SELECT tenant_code FROM tenants WHERE active)),
layers AS (
  SELECT m.tenant_code, m.product_id, m.quantity, COALESCE(m.cost_per_unit, p.cost_price) AS cost,
         COALESCE(SUM(m.quantity) OVER (PARTITION BY m.tenant_code, m.product_id
           ORDER BY m.created_at DESC, m.id DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
           AS newer,
         p.current_stock
  FROM m JOIN p ON p.tenant_code = m.tenant_code AND p.id = m.product_id
  WHERE m.movement_type = 'entrada' AND m.quantity > 0),
per AS (
  SELECT tenant_code, product_id, SUM(quantity) AS units,
         SUM(LEAST(quantity, GREATEST(0, current_stock - newer)) * cost) AS layer_value
  FROM layers GROUP BY ALL),
v AS (
  SELECT p.tenant_code, p.id, p.sku, p.name, p.current_stock, p.cost_price,
    ROUND(CASE WHEN p.current_stock <= 0 THEN 0
         WHEN per.units IS NULL THEN COALESCE(p.current_stock * p.cost_price, 0)
         ELSE COALESCE(per.layer_value, 0)
              + COALESCE(GREATEST(0, p.current_stock - per.units) * p.cost_price, 0) END, 2)
      AS fifo_value,
    ROUND(p.current_stock * p.cost_price, 2) AS current_cost_value,
    ROUND(p.current_stock * p.selling_price, 2) AS selling_value
  FROM p LEFT JOIN per ON per.tenant_code = p.tenant_code AND per.product_id = p.id)
SELECT *, selling_value - fifo_value AS potential_profit,
  ROW_NUMBER() OVER (PARTITION BY tenant_code ORDER BY fifo_value DESC NULLS LAST, id) AS rank
FROM v
"""

# DuckDB statement of shortage_alerts' result.
SHORTAGE_ALERTS_SQL = """
WITH s AS (
  SELECT tenant_code, id, sku, name, current_stock, min_stock_threshold,
    min_stock_threshold - current_stock AS shortage_units,
    CASE WHEN min_stock_threshold = 0 THEN NULL ELSE
      ROUND((min_stock_threshold - current_stock)::DOUBLE * 100 / min_stock_threshold, 1) END
      AS shortage_pct
  FROM products WHERE active AND current_stock <= min_stock_threshold
    AND tenant_code IN (SELECT tenant_code FROM tenants WHERE active))
SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY tenant_code
  ORDER BY shortage_pct DESC NULLS LAST, id) AS rank FROM s) WHERE rank <= 20
"""

# DuckDB statement of most_moved_products' result (no date range).
MOST_MOVED_PRODUCTS_SQL = """
WITH m AS (SELECT DISTINCT * FROM inventory_movements),
agg AS (
  SELECT m.tenant_code, m.product_id, p.sku, p.name, p.active, COUNT(*) AS movement_count,
    SUM(ABS(m.quantity)) AS units_moved, SUM(ABS(m.quantity * m.cost_per_unit)) AS value_moved
  FROM m JOIN products p ON p.tenant_code = m.tenant_code AND p.id = m.product_id
  WHERE m.tenant_code IN (SELECT tenant_code FROM tenants WHERE active)
  GROUP BY ALL)
SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY tenant_code
  ORDER BY movement_count DESC, units_moved DESC, product_id) AS rank FROM agg) WHERE rank <= 10
"""

# DuckDB statement of inventory_turnover's result (as_of 2025-07-01, 90 days).
INVENTORY_TURNOVER_SQL = """
WITH m AS (SELECT DISTINCT * FROM inventory_movements WHERE created_at >= TIMESTAMP '2025-04-02'),
a AS (SELECT tenant_code, product_id,
        SUM(ABS(quantity)) FILTER (WHERE movement_type = 'salida') AS sold,
        SUM(ABS(quantity)) FILTER (WHERE movement_type = 'entrada') AS received
      FROM m GROUP BY ALL),
p AS (SELECT p.*, COALESCE(a.sold, 0) AS units_sold, COALESCE(a.received, 0) AS units_received
      FROM products p LEFT JOIN a ON a.tenant_code = p.tenant_code AND a.product_id = p.id
      WHERE p.active AND p.tenant_code IN (SELECT tenant_code FROM tenants WHERE active))
SELECT tenant_code, id, sku, name, current_stock, units_sold, units_received,
  CASE WHEN units_sold > 0 AND current_stock > 0
       THEN ROUND(units_sold / (90 / 365.0) / current_stock, 2) ELSE 0 END AS turnover_ratio,
  CASE WHEN units_sold <> 0 THEN ROUND(90.0 * current_stock / units_sold) END AS cover_days,
  ROUND(current_stock * cost_price, 2) AS inventory_value,
  CASE WHEN current_stock > 0 AND units_sold = 0 THEN 'no_movement'
       WHEN current_stock = 0 THEN 'no_stock'
       WHEN units_sold > 0 AND 90.0 * current_stock / units_sold < 30 THEN 'fast'
       WHEN units_sold <> 0 AND 90.0 * current_stock / units_sold < 90 THEN 'normal'
       ELSE 'slow' END AS turnover_class
FROM p
"""

# DuckDB statement of dormant_alerts' result (as_of 2025-07-01, 60 idle days).
DORMANT_ALERTS_SQL = """
WITH last AS (SELECT tenant_code, product_id, MAX(created_at) AS l
              FROM inventory_movements GROUP BY ALL),
d AS (
  SELECT p.tenant_code, p.id, p.sku, p.name, p.current_stock,
         p.current_stock * p.cost_price AS tied_capital,
         COALESCE(last.l, p.created_at) AS last_activity
  FROM products p LEFT JOIN last ON last.tenant_code = p.tenant_code AND last.product_id = p.id
  WHERE p.active AND p.current_stock > 0
    AND p.tenant_code IN (SELECT tenant_code FROM tenants WHERE active)),
k AS (SELECT *, (DATE '2025-07-01' - CAST(last_activity AS DATE))::INT AS days_idle FROM d
      WHERE last_activity < TIMESTAMP '2025-05-02')
SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY tenant_code
  ORDER BY tied_capital DESC NULLS LAST, id) AS rank FROM k) WHERE rank <= 15
"""

# DuckDB statement of overstock_alerts' result.
OVERSTOCK_ALERTS_SQL = """
WITH o AS (
  SELECT tenant_code, id, sku, name, current_stock, max_stock_threshold,
    current_stock - max_stock_threshold AS excess_units,
    CASE WHEN max_stock_threshold = 0 THEN NULL ELSE
      ROUND((current_stock - max_stock_threshold)::DOUBLE * 100 / max_stock_threshold, 1) END
      AS excess_pct,
    (current_stock - max_stock_threshold) * cost_price AS excess_value
  FROM products WHERE active AND current_stock > max_stock_threshold
    AND tenant_code IN (SELECT tenant_code FROM tenants WHERE active))
SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY tenant_code
  ORDER BY excess_pct DESC NULLS LAST, id) AS rank FROM o) WHERE rank <= 15
"""

# DuckDB statement of cost_layers' result.
COST_LAYERS_SQL = """
WITH p AS (SELECT * FROM products WHERE tenant_code IN (SELECT tenant_code FROM tenants WHERE active)),
l AS (
  SELECT m.tenant_code, m.product_id, m.id AS movement_id, m.quantity, m.created_at,
    COALESCE(m.cost_per_unit, p.cost_price) AS cost, p.current_stock,
    ROW_NUMBER() OVER (PARTITION BY m.tenant_code, m.product_id ORDER BY m.created_at, m.id)
      AS layer_no,
    COALESCE(SUM(m.quantity) OVER (PARTITION BY m.tenant_code, m.product_id
      ORDER BY m.created_at, m.id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS earlier
  FROM (SELECT DISTINCT * FROM inventory_movements) m
  JOIN p ON p.tenant_code = m.tenant_code AND p.id = m.product_id
  WHERE m.movement_type = 'entrada' AND m.quantity > 0),
r AS (SELECT *, LEAST(quantity, GREATEST(0, current_stock - earlier)) AS remaining FROM l)
SELECT tenant_code, product_id, layer_no, movement_id, remaining, cost,
  remaining * cost AS value, created_at AS received_at
FROM r WHERE remaining > 0
"""

# DuckDB statement of high_movement_products' result (as_of 2025-07-01, 30 days, 10).
HIGH_MOVEMENT_PRODUCTS_SQL = """
WITH a AS (
  SELECT m.tenant_code, m.product_id, p.sku, p.name, COUNT(*) AS movement_count,
    SUM(ABS(m.quantity)) AS units_moved,
    COALESCE(SUM(m.quantity) FILTER (WHERE m.quantity > 0), 0) AS units_in,
    COALESCE(SUM(-m.quantity) FILTER (WHERE m.quantity < 0), 0) AS units_out,
    ROUND(AVG(ABS(m.quantity)), 2) AS avg_size, MAX(m.created_at) AS last_movement
  FROM (SELECT DISTINCT * FROM inventory_movements) m
  JOIN products p ON p.tenant_code = m.tenant_code AND p.id = m.product_id AND p.active
  WHERE m.created_at >= TIMESTAMP '2025-06-01'
    AND m.tenant_code IN (SELECT tenant_code FROM tenants WHERE active)
  GROUP BY ALL)
SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY tenant_code
  ORDER BY movement_count DESC, units_moved DESC, product_id) AS rank FROM a) WHERE rank <= 10
"""
