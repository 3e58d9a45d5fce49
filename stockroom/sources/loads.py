"""Loading and exporting records: JSON loads with defaults, idempotent inserts by
natural key, per-tenant JSON export and tenant purge."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.functions import clock
from stockroom.functions.ranking import rank_all
from stockroom.sources import schemas, tables
from stockroom.sources.sinks import RunFolder

# Defaults for fields missing from loaded records.
PRODUCT_DEFAULTS = {
    "current_stock": 0,
    "min_stock_threshold": 10,
    "max_stock_threshold": 1000,
    "unit_of_measure": "unidad",
    "cost_price": Decimal("0.00"),
    "active": True,
}
BUYER_DEFAULTS = {
    "client_type": "mayorista",
    "credit_limit": Decimal("0.00"),
    "payment_terms": 30,
    "active": True,
}


def with_defaults(df: DataFrame, defaults: dict) -> DataFrame:
    """Fill missing (NULL) fields with their defaults; 0, false and '' are kept."""
    return df.withColumns(
        {c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType)) for c, v in defaults.items()}
    )


def load_json_records(
    spark: SparkSession, products_json: str, buyers_json: str, *, out_dir: str | None = None
) -> DataFrame:
    """Load product and buyer JSON lines with declared schemas and defaults; write both
    partitioned by tenant and return the loaded products."""
    run = RunFolder(spark, "bulk_load", out_dir)
    products = with_defaults(
        spark.read.schema(schemas.ddl("products")).json(products_json), PRODUCT_DEFAULTS
    )
    buyers = with_defaults(spark.read.schema(schemas.ddl("buyers")).json(buyers_json), BUYER_DEFAULTS)
    run.write(buyers, "buyers")
    loaded = run.write(products, "products")
    return loaded.select(
        "tenant_code", "id", "sku", "name", "cost_price", "selling_price", "current_stock",
        "min_stock_threshold", "max_stock_threshold", "unit_of_measure", "active",
    )


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ordered sale headers by natural key; a stored number or an earlier request wins."""
    t = tables(spark, data_dir)
    # A number stored more than once (a broken unique rule) still gives one header:
    # the row with the lowest id.
    stored = (
        t.clean("invoices")
        .groupBy("tenant_code", "sale_number")
        .agg(F.min_by(F.struct("client_id", "sale_date"), "id").alias("_s"))
        .select(
            "tenant_code", "sale_number", F.lit("existing").alias("source"),
            F.lit(None).cast("bigint").alias("seq"), F.col("_s.client_id").alias("client_id"),
            F.col("_s.sale_date").alias("sale_date"),
        )
    )
    req = t.clean("order_requests").filter(F.col("sale_number").isNotNull())
    first = req.groupBy("tenant_code", "sale_number").agg(
        F.min_by(F.struct("seq", "client_id", "sale_date"), "seq").alias("_w")
    )
    new = first.join(stored.select("tenant_code", "sale_number"), ["tenant_code", "sale_number"],
                     "left_anti").select(
        "tenant_code", "sale_number", F.lit("inserted").alias("source"),
        F.col("_w.seq").alias("seq"), F.col("_w.client_id").alias("client_id"),
        F.col("_w.sale_date").alias("sale_date"),
    )
    return stored.unionByName(new)


def report_export(
    spark: SparkSession, data_dir: str, *, as_of=None, out_dir: str | None = None
) -> DataFrame:
    """Export invoices of active tenants as JSON lines per tenant with a manifest."""
    run = RunFolder(spark, "report_export", out_dir)
    inv = tables(spark, data_dir).scoped("invoices")
    written = run.write(inv, "invoices", fmt="json")
    manifest = written.groupBy("tenant_code").agg(
        F.count(F.lit(1)).alias("row_count")
    ).withColumn("generated_at", clock.ts(clock.parse_as_of(as_of)))
    return run.write(manifest, "manifest", partition_by=())


def tenant_purge(
    spark: SparkSession,
    data_dir: str,
    *,
    tenant_codes=("surtidora_olmo",),
    confirm: bool = True,
    out_dir: str | None = None,
) -> DataFrame:
    """Remove every row of chosen active tenants from all business tables (confirmed only)."""
    t = tables(spark, data_dir)
    codes = list(tenant_codes)
    requested = spark.createDataFrame([(c,) for c in codes], "tenant_code string")
    purge = requested.join(t.active_tenants(), "tenant_code", "left_semi")
    if not confirm:
        purge = purge.limit(0)
    run = RunFolder(spark, "tenant_purge", out_dir)
    purge = run.write(purge, "purged_tenants", partition_by=())
    results = []
    for name in schemas.STORED_TABLES:
        raw = t.raw(name)
        kept = run.write(raw.join(F.broadcast(purge), "tenant_code", "left_anti"), name)
        removed = raw.join(F.broadcast(purge), "tenant_code", "left_semi").groupBy("tenant_code").agg(
            F.count(F.lit(1)).alias("removed_rows")
        )
        remaining = kept.agg(F.count(F.lit(1)).alias("remaining_rows")).withColumn(
            "table_name", F.lit(name)
        )
        results.append(
            requested.join(removed, "tenant_code", "left")
            .withColumn("table_name", F.lit(name))
            .join(F.broadcast(remaining), "table_name")
            .select(
                "tenant_code", F.lit(name).alias("table_name"),
                F.coalesce(F.col("removed_rows"), F.lit(0)).cast("bigint").alias("removed_rows"),
                "remaining_rows",
            )
        )
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def insert_new(
    requests: DataFrame, stored: DataFrame, natural_key: str, defaults: dict, order: str = "seq",
    required: tuple[str, ...] = (), as_of=None,
) -> tuple[DataFrame, DataFrame]:
    """Insert requests whose natural key is unknown; (accepted rows, rejected requests).

    New ids are the tenant's highest id plus the request's rank; among complete requests
    for the same new key the first in ``order`` wins.  A request is incomplete if its key or
    a ``required`` field is missing or empty.  New rows are created at ``as_of`` unless the
    request gives a time.
    """
    missing = F.lit(False)
    for field in (natural_key, *required):
        value = F.col(field) if field in requests.columns else F.lit(None)
        missing = missing | F.coalesce(F.trim(value.cast("string")) == "", F.lit(True))
    requests = requests.withColumn("_missing", missing)
    known = stored.select("tenant_code", natural_key).distinct()
    w_key = Window.partitionBy("tenant_code", natural_key, "_missing").orderBy(order)
    req = requests.withColumn("_first_request", F.row_number().over(w_key) == 1)
    req = req.join(known.withColumn("_known", F.lit(True)), ["tenant_code", natural_key], "left")
    reason = F.when(F.col("_missing"), "missing_field").when(
        F.col("_known").isNotNull() | ~F.col("_first_request"), "duplicate_key"
    )
    req = req.withColumn("reason", reason)
    ok = with_defaults(req.filter(F.col("reason").isNull()), defaults)
    now = clock.ts(clock.parse_as_of(as_of))
    for stamp in {"created_at", "updated_at"} & set(stored.columns):
        ok = ok.withColumn(stamp, F.coalesce(F.col(stamp), now) if stamp in ok.columns else now)
    top = stored.groupBy("tenant_code").agg(F.max("id").alias("_max"))
    ok = rank_all(ok.join(top, "tenant_code", "left"), ["tenant_code"], [F.col(order)], "_new")
    ok = ok.withColumn("id", F.coalesce(F.col("_max"), F.lit(0)) + F.col("_new"))
    cols = [c for c in stored.columns if c in ok.columns]
    return ok.select(*cols), req.filter(F.col("reason").isNotNull())
