"""Summary tables behind sales reports."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.functions import clock
from stockroom.functions.ranking import day_chunk, running_totals
from stockroom.operators import inventory
from stockroom.operators.sales import status_figures
from stockroom.sources import tables
from stockroom.sources.sinks import RunFolder
from stockroom.sources.tables import shuffled_into

SPLITS = ["month", "category", "client_type", "state"]
#: What is counted once, by its id, and the columns that may differ between lines of one id.
COUNTED = {"sales": ("sale_id", ["category"]), "clients": ("client_id", ["month", "category"]),
           "products": ("product_id", ["month", "client_type", "state"])}

SALES_CUBE_SQL = """
WITH lines AS (SELECT DISTINCT ON (tenant_code, id) * FROM invoice_lines)
SELECT l.tenant_code, month, category, client_type, state, count(DISTINCT l.sale_id) AS sales,
       count(DISTINCT client_id) AS clients, count(DISTINCT product_id) AS products,
       sum(quantity)::BIGINT AS units, sum(line_total)::DECIMAL(25,2) AS revenue
FROM (
    SELECT l.*, i.client_id, date_trunc('month', i.sale_date)::DATE AS month,
           coalesce(nullif(p.category, ''), 'uncategorised') AS category,
           coalesce(nullif(b.client_type, ''), 'unspecified') AS client_type,
           coalesce(nullif(b.state, ''), 'unspecified') AS state
    FROM lines l
    JOIN tenants t ON t.tenant_code = l.tenant_code AND t.active
    JOIN invoices i ON i.tenant_code = l.tenant_code AND i.id = l.sale_id
    LEFT JOIN products p ON p.tenant_code = l.tenant_code AND p.id = l.product_id
    LEFT JOIN buyers b ON b.tenant_code = l.tenant_code AND b.id = i.client_id
) l
GROUP BY l.tenant_code, CUBE (month, category, client_type, state)
"""


def _named(column: str, missing: str):
    return F.when(F.col(column) != "", F.col(column)).otherwise(missing).alias(column)


def _split(by: list[str], some: list[str]):
    """Values of ``by`` where a row is split by ``some`` of them; the others are NULL."""
    return F.struct(*(F.when(F.lit(c in some), F.col(c)).alias(c) for c in by))


def _every_split(df: DataFrame, by: list[str]) -> DataFrame:
    """Each row once for every choice of columns of ``by`` to split by; the others are NULL."""
    splits = F.array(*(_split(by, some) for n in range(len(by) + 1) for some in combinations(by, n)))
    rest = [c for c in df.columns if c not in by]
    return df.select(*rest, F.explode(splits).alias("_split")).select(*rest, "_split.*")


def _split_once(rows: DataFrame, column: str, free: list[str]) -> DataFrame:
    """Distinct rows split in every way by up to three ``free`` columns, each id of ``column`` once in each part.

    All rows of an id meet in one task; they are no more than the combinations of values that it has.
    Sorted there, the first row of each part stands for it, so split rows are neither kept in memory nor shuffled.
    """
    rest = [c for c in rows.columns if c not in free]
    key = [column, *(c for c in rest if c != column)]  # ids first, as they tell most rows apart when sorting
    rows = rows.repartition("tenant_code", column)  # all sorts read this one shuffle
    found, seen = [], set()
    for start in range(len(free)):
        # One sort serves every choice that begins with this column and takes the others in turn.
        turn = free[start:] + free[:start]
        splits = []
        for n in range(len(turn) + 1):
            if frozenset(turn[:n]) not in seen:
                seen.add(frozenset(turn[:n]))
                part = Window.partitionBy(*key, *turn[:n]).orderBy(*(turn[n:] or [column]))
                splits.append(F.when(F.row_number().over(part) == 1, _split(free, turn[:n])))
        found.append(rows.select(*rest, F.array(*splits).alias("_splits")))
    return reduce(DataFrame.unionByName, found).select(*rest, F.explode("_splits").alias("_split")).where(
        "_split is not null").select(*rest, "_split.*")


def sales_cube(spark: SparkSession, data_dir: str, *, out_dir: str | None = None) -> DataFrame:
    """Write sales figures by month, category, client type and state, with every subtotal.

    Sums of subtotals come from the sums of their parts.  Distinct counts do so only along
    columns that an id has one value of: a product has one category, but is sold in many
    months.  So ids are counted once for each split by the other columns, and then summed.
    """
    t = tables(spark, data_dir)
    invoices = t.scoped("invoices").select(
        "tenant_code", F.col("id").alias("sale_id"), "client_id", F.trunc("sale_date", "month").alias("month"))
    products = t.scoped("products").select(
        "tenant_code", F.col("id").alias("product_id"), _named("category", "uncategorised"))
    clients = t.scoped("buyers").select("tenant_code", F.col("id").alias("client_id"),
                                        _named("client_type", "unspecified"), _named("state", "unspecified"))
    lines = (t.lines_of(invoices).join(products, ["tenant_code", "product_id"], "left")
             .join(clients, ["tenant_code", "client_id"], "left")
             .fillna("uncategorised", ["category"]).fillna("unspecified", ["client_type", "state"]))
    run = RunFolder(spark, "sales_cube", out_dir)
    ids = [column for column, _ in COUNTED.values()]
    with shuffled_into(spark, t.parts("invoice_lines", "invoices")):
        # Every figure comes from these rows.  Few lines share a sale and product, so summing them would only take memory.
        cells = run.write(lines.select("tenant_code", *SPLITS, *ids, F.col("quantity").alias("units"),
                                       F.col("line_total").alias("revenue")), "cells")

        group = ["tenant_code", *SPLITS]
        sums = cells.groupBy(*group).agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
        parts = _every_split(sums, SPLITS)
        for name, (column, free) in COUNTED.items():
            once = _split_once(cells.select(*group, column).distinct(), column, free)
            counts = once.groupBy(*group).agg(F.count("*").alias(name))
            parts = parts.unionByName(_every_split(counts, [c for c in SPLITS if c not in free]), allowMissingColumns=True)
        cube = parts.groupBy(*group).agg(*(F.sum(c).cast("bigint").alias(c) for c in (*COUNTED, "units")),
                                         F.sum("revenue").cast("decimal(25,2)").alias("revenue"))
        return run.write(cube, "sales_cube")


def daily_sales(spark: SparkSession, data_dir: str, *, out_dir: str | None = None) -> DataFrame:
    """Write the figures behind sales statistics by tenant and day, in a form that can be merged.

    ``clients`` holds each day's distinct clients exactly: a bitmap for each block of client ids.
    Days merge into any range of dates by ``merged_days``, without reading an invoice again.
    """
    invoices = tables(spark, data_dir).scoped("invoices").withColumn("day", F.to_date("sale_date"))
    blocks = invoices.groupBy("tenant_code", "day", F.bitmap_bucket_number("client_id").alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("client_id")).alias("ids"))
    clients = blocks.where("block is not null").groupBy("tenant_code", "day").agg(
        F.collect_list(F.struct("block", "ids")).alias("clients"))
    days = status_figures(invoices, "day").join(clients, ["tenant_code", "day"], "left")
    return RunFolder(spark, "daily_sales", out_dir).write(days, "daily_sales", partition_by=())


def merged_days(days: DataFrame, date_from=None, date_to=None) -> DataFrame:
    """Figures per tenant over a range of days, for ``stats_report`` and ``collection_report``."""
    days = days.filter(clock.day_range("day", date_from, date_to))
    merge = {"max_sale": F.max, "min_sale": F.min}
    figures = [c for c in days.columns if c not in ("tenant_code", "day", "clients")]
    sums = days.groupBy("tenant_code").agg(*(merge.get(c, F.sum)(c).alias(c) for c in figures))
    blocks = days.select("tenant_code", F.explode("clients").alias("c")).groupBy("tenant_code", "c.block").agg(
        F.bitmap_count(F.bitmap_or_agg("c.ids")).alias("n"))
    clients = blocks.groupBy("tenant_code").agg(F.sum("n").alias("unique_clients"))
    return sums.join(clients, "tenant_code", "left")


def monthly_receipts(spark: SparkSession, data_dir: str, *, out_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Write the goods received in folders by month, and the sums of each product's months.

    Returns both.  Undated receipts form a month before all others.
    """
    dated = F.coalesce(F.trunc("created_at", "month"), F.lit("0001-01-01").cast("date"))
    received = tables(spark, data_dir).scoped(
        "inventory_movements", where=(F.col("movement_type") == inventory.IN) & (F.col("quantity") > 0)
    ).select("tenant_code", "product_id", F.col("id").alias("movement_id"), "quantity", "cost_per_unit", "created_at",
             dated.alias("month"))
    run = RunFolder(spark, "monthly_receipts", out_dir)
    # Rebalanced, so that a month has few files and a busy one is still written by many tasks.
    receipts = run.write(received.hint("rebalance", "month"), "receipts", ("month",))
    units = F.col("quantity").cast("decimal(20,0)")
    months = receipts.groupBy("tenant_code", "product_id", "month").agg(
        F.sum("quantity").alias("units"), F.sum(units * F.col("cost_per_unit")).alias("value"),
        F.sum(F.when(F.col("cost_per_unit").isNull(), units)).alias("unpriced_units"))
    return receipts, run.write(months, "months", ())


def stock_value(products: DataFrame, receipts: DataFrame, months: DataFrame) -> DataFrame:
    """First-in-first-out value of products' stock from the tables of ``monthly_receipts``.

    Stock is the newest goods received.  Months that are all in stock count by their sums; single
    receipts are read only for the month in which a product's stock began to come in.
    """
    key = ["tenant_code", "product_id"]
    stock = products.select("tenant_code", F.col("id").alias("product_id"), "current_stock", "cost_price")
    newer = Window.partitionBy(*key).orderBy(F.col("month").desc()).rowsBetween(Window.unboundedPreceding, -1)
    months = months.join(stock, key).withColumn(
        "left", F.col("current_stock") - F.coalesce(F.sum("units").over(newer), F.lit(0)))
    sums = F.coalesce("value", F.lit(0)) + F.coalesce(F.col("unpriced_units") * F.col("cost_price"), F.lit(0))
    whole = months.select(*key, "units", F.when(F.col("units") <= F.col("left"), sums).alias("value"))

    begun = months.where("left > 0 and units > left").select(*key, "month", "left", "cost_price")
    single = running_totals(receipts.join(begun, [*key, "month"]), key,
                            [F.col("created_at").desc(), F.col("movement_id").desc()],
                            {"newer": (F.col("quantity").cast("bigint"), False)},
                            day_chunk(F.col("created_at"), descending=True))
    covered = F.least("quantity", F.greatest(F.lit(0), F.col("left") - F.col("newer"))).cast("decimal(20,0)")
    part = single.select(*key, F.lit(0).alias("units"),
                         (covered * F.coalesce("cost_per_unit", "cost_price")).alias("value"))
    per_product = whole.unionByName(part).groupBy("tenant_code", F.col("product_id").alias("id")).agg(
        F.sum("value").alias("_layer_value"), F.sum("units").alias("_layer_units"))
    return inventory.valued_stock(products, per_product)


def stock_value_by_months(spark: SparkSession, data_dir: str, *, out_dir: str | None = None) -> DataFrame:
    """Value of each active product's stock, with the monthly receipts written for later runs."""
    return stock_value(inventory.active_products(spark, data_dir),
                       *monthly_receipts(spark, data_dir, out_dir=out_dir))
