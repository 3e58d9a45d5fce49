"""Insight generation: run the rules for every tenant, give each finding a stable
id and append new findings to the insight store idempotently.

The store is the stored ``insights`` table plus an append-only dataset under the
output root.  A finding's id is a hash of (tenant, rule, as_of), so a second run
with the same clock finds every id already stored and appends nothing.
"""

from __future__ import annotations

import hashlib
from datetime import timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.functions import clock
from stockroom.operators import insights
from stockroom.operators import rules as R
from stockroom.sources import schemas, tables
from stockroom.sources.sinks import RunFolder, output_root
from stockroom.sources.tables import Tables, only_active

DEFAULT_FAMILIES = ("inventory", "sales", "opportunities")

# Rules that keep the store current, in the order of their findings' ids, with the
# monitor that a stored finding names as its trigger.
MONITORS = {
    "rule_out_of_stock": "inventory_monitor",
    "rule_low_stock": "inventory_monitor",
    "rule_overstock": "inventory_monitor",
    "rule_sales_trend": "sales_trend_analysis",
    "rule_overdue_payments": "payment_monitor",
    "rule_star_products": "opportunity_analysis",
}


def _payload(df: DataFrame) -> F.Column:
    """Rule-specific evidence as a JSON object."""
    common = {"tenant_code", "insight_type", "category", "priority", "confidence", "channels",
              "expires_at", "title", "description"}
    fields = [c for c in df.columns if c not in common]
    return F.to_json(F.struct(*fields))


def rule_inputs(spark: SparkSession, data_dir: str, as_of, run: RunFolder) -> Tables:
    """What the rules read, written once: products, clients, recent or unpaid sales and their
    lines, with only the columns that rules use.

    Every rule then reads these small tables, so a stored table is scanned once for all rules.
    The stock ledger is left where it is, as one rule alone reads it.
    """
    t = tables(spark, data_dir)
    # The longest spans that rules look back on sales and on their lines.
    sales_from, lines_from = (clock.ts(clock.months_before(as_of, months)) for months in (6, 3))
    products = t.scoped("products").filter("active").select(
        "tenant_code", "id", "current_stock", "min_stock_threshold", "max_stock_threshold", "cost_price",
        "selling_price", "active", "created_at")
    clients = t.scoped("buyers").select("tenant_code", "id", "payment_terms", "active")
    invoices = run.write(t.scoped("invoices", (F.col("sale_date") >= sales_from) | F.col("payment_status").isin(*R.UNPAID)).select(
        "tenant_code", "id", "client_id", "sale_date", "total_amount", "payment_status"), "invoices", ())
    recent = invoices.filter(F.col("sale_date") >= lines_from).select("tenant_code", F.col("id").alias("sale_id"))
    lines = t.raw("invoice_lines").select("tenant_code", "id", "sale_id", "product_id", "quantity", "line_total").join(
        recent, ["tenant_code", "sale_id"], "left_semi")
    return t.replaced(products=run.write(products, "products", ()), buyers=run.write(clients, "buyers", ()),
                      invoices=invoices, invoice_lines=run.write(lines, "invoice_lines", ()))


def rule_findings(spark: SparkSession, data_dir: str, as_of=None,
                  families=DEFAULT_FAMILIES, rule_names=None) -> DataFrame:
    """Union of the selected rules' findings in one insight-shaped frame."""
    stamp = clock.parse_as_of(as_of).strftime("%Y-%m-%d %H:%M:%S")
    parts = []
    for name, (fn, family) in R.RULES.items():
        if rule_names is not None and name not in rule_names:
            continue
        if rule_names is None and family not in families:
            continue
        df = fn(spark, data_dir, as_of=as_of)
        cols = set(df.columns)
        parts.append(
            df.select(
                "tenant_code",
                F.lit(name).alias("rule"),
                "insight_type",
                (F.col("category") if "category" in cols else F.lit(None).cast("string")).alias("category"),
                "priority",
                "confidence",
                (F.col("channels") if "channels" in cols else F.lit(None).cast("array<string>")).alias("channels"),
                "expires_at",
                (F.col("total_matches") if "total_matches" in cols else F.lit(None).cast("bigint")).alias("total_matches"),
                "title",
                "description",
                _payload(df).alias("data"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    key = F.concat_ws("|", F.col("tenant_code"), F.col("rule"), F.lit(stamp))
    return out.withColumn("insight_id", F.concat(F.lit("ins_"), F.sha2(key, 256)))


def store_path(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> str:
    """Folder of the findings appended for the tables of ``data_dir``.

    It lies in ``out_dir``, else in ``spark.stockroom.output.dir``, else in the folder that
    ``spark.checkpoint.dir`` names, so that later sessions find it.
    """
    root = out_dir or spark.conf.get("spark.stockroom.output.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None) or output_root(spark)
    tables_id = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()
    return f"{root.rstrip('/')}/insight_store/{tables_id}"


def insight_store(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stored insights plus every insight appended by earlier runs."""
    base = tables(spark, data_dir).clean("insights")
    try:
        extra = spark.read.schema(schemas.ddl("insights")).parquet(store_path(spark, data_dir, out_dir))
        extra = extra.select(*base.columns)
    except AnalysisException:
        return base
    return base.unionByName(extra)


def with_findings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> Tables:
    """The tables of ``data_dir`` with the appended findings among their insights.

    Every query takes them in place of the folder, so lists and statistics show new findings.
    """
    return tables(spark, data_dir).replaced(insights=insight_store(spark, data_dir, out_dir))


def _stored_rows(findings: DataFrame, trigger: F.Column, now: F.Column) -> DataFrame:
    """Findings with an ``id`` as rows of the insights table."""
    return findings.select(
        "tenant_code", "id", "insight_id", trigger.alias("triggered_by"),
        F.col("insight_type").alias("type"), "category", "priority", "title", "description",
        F.lit(None).cast("string").alias("recommendation"),
        F.lit(None).cast("string").alias("business_impact"), "confidence", "channels",
        F.lit("generated").alias("status"), "data", "expires_at", F.lit(True).alias("is_active"),
        now.alias("created_at"), now.alias("updated_at"),
    )


def insights_generate_all(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of=None,
    families=DEFAULT_FAMILIES,
    legacy: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    """Run the rules for every tenant and append new findings to the store."""
    fams = tuple(families) + (("legacy",) if legacy else ())
    run = RunFolder(spark, "insights_generate_all", out_dir)
    # Written first: the rules run once, and the ids are then compared with the store.
    inputs = rule_inputs(spark, data_dir, as_of, run)
    found = run.write(rule_findings(spark, inputs, as_of, fams), "findings")
    store = insight_store(spark, data_dir, out_dir)
    known = store.select("tenant_code", "insight_id", F.lit(True).alias("_known")).distinct()
    found = found.join(known, ["tenant_code", "insight_id"], "left").withColumn(
        "appended", F.col("_known").isNull()).drop("_known")
    found = run.write(found, "compared")
    now = clock.ts(clock.parse_as_of(as_of))
    new = found.filter(F.col("appended"))
    top = store.groupBy("tenant_code").agg(F.max("id").alias("_max"))
    w = Window.partitionBy("tenant_code").orderBy("rule")
    new = new.join(top, "tenant_code", "left").withColumn(
        "id", F.coalesce(F.col("_max"), F.lit(0)) + F.row_number().over(w)
    )
    rows = _stored_rows(new, F.col("rule"), now)
    rows.write.mode("append").partitionBy("tenant_code").parquet(store_path(spark, data_dir, out_dir))
    return found.select(
        "tenant_code", "rule", "insight_id", "insight_type", "priority", "total_matches", "appended"
    )


def insights_refresh(
    spark: SparkSession, data_dir: str, *, as_of=None, out_dir: str | None = None
) -> DataFrame:
    """Clear expired insights, add the rules' current findings and list the store by priority.

    Writes the new insights table and a report of removed and added rows per tenant.  A finding
    that the table already holds is not added again, so a second run changes nothing.
    """
    t = tables(spark, data_dir)
    run = RunFolder(spark, "insights_refresh", out_dir)
    now = clock.ts(clock.parse_as_of(as_of))
    stored = t.clean("insights")
    inputs = rule_inputs(spark, data_dir, as_of, run)
    found = run.write(rule_findings(spark, inputs, as_of, rule_names=tuple(MONITORS)), "findings")
    # A tenant has at most one finding of each rule.
    place = F.array_position(F.array(*map(F.lit, MONITORS)), F.col("rule"))
    top = stored.groupBy("tenant_code").agg(F.max("id").alias("_top"))
    found = found.join(top, "tenant_code", "left").withColumn(
        "id", F.coalesce("_top", F.lit(0))
        + F.row_number().over(Window.partitionBy("tenant_code").orderBy(place)))
    found = found.join(stored.select("tenant_code", "insight_id"), ["tenant_code", "insight_id"], "left_anti")
    monitor = F.create_map(*(F.lit(x) for pair in MONITORS.items() for x in pair))
    active = F.broadcast(t.active_tenants().withColumn("_live", F.lit(True)))
    expired = F.coalesce(F.col("_live") & (F.col("expires_at") < now), F.lit(False))
    marked = stored.join(active, "tenant_code", "left").withColumn("_change", F.when(expired, "removed")).drop("_live")
    added = _stored_rows(found, monitor[F.col("rule")], now).withColumn("_change", F.lit("added"))
    both = marked.unionByName(added)
    snapshot = run.write(both.filter(~F.col("_change").eqNullSafe("removed")).drop("_change"), "insights")
    run.write(both.groupBy("tenant_code").agg(
        *(F.count_if(F.col("_change").eqNullSafe(c)).alias(c) for c in ("removed", "added"))), "report", ())
    return insights.ranked(only_active(snapshot, t).filter(insights.unexpired(now))).select(
        "tenant_code", "id", "triggered_by", "type", "priority", "created_at", "expires_at",
        "priority_rank", "rank")


def insights_suppress_repeats(spark: SparkSession, data_dir: str, *, as_of=None) -> DataFrame:
    """Keep a legacy-rule finding unless an active insight of the same type and category
    was stored in the last 24 hours."""
    as_of_dt = clock.parse_as_of(as_of)
    found = rule_findings(spark, data_dir, as_of, families=("legacy",))
    recent = (
        tables(spark, data_dir)
        .clean("insights")
        .filter(
            F.col("is_active")
            & (F.col("created_at") >= clock.ts(as_of_dt - timedelta(hours=24)))
            & F.col("category").isNotNull()
        )
        .select("tenant_code", F.col("type").alias("insight_type"), "category")
        .distinct()
        .withColumn("_recent", F.lit(True))
    )
    df = found.join(recent, ["tenant_code", "insight_type", "category"], "left")
    return df.select(
        "tenant_code", "rule", "insight_type", "category",
        F.col("_recent").isNull().alias("kept"),
    )
