"""Insight store queries: filtered lists, flags and per-tenant summaries."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.functions import clock
from stockroom.functions.exprs import eq
from stockroom.functions.ranking import rank_all, top_k
from stockroom.sources import tables


def priority_rank(priority: Column) -> Column:
    """critical 1, high 2, medium 3, low 4, anything else (or NULL) 5."""
    return (
        F.when(eq(priority, "critical"), 1)
        .when(eq(priority, "high"), 2)
        .when(eq(priority, "medium"), 3)
        .when(eq(priority, "low"), 4)
        .otherwise(5)
    )


def unexpired(now: Column) -> Column:
    return F.col("expires_at").isNull() | (F.col("expires_at") > now)


def ranked(df: DataFrame, limit=None, offset=0) -> DataFrame:
    """Number each tenant's insights by priority, then newest first."""
    df = df.withColumn("priority_rank", priority_rank(F.col("priority")))
    return top_k(
        df,
        ["tenant_code"],
        [F.col("priority_rank"), F.col("created_at").desc(), F.col("id").desc()],
        limit,
        offset,
    )


def insight_list(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of=None,
    type=None,
    priority=None,
    status=None,
    active_only: bool = True,
    date_from=None,
    date_to=None,
    limit: int | None = None,
    offset: int = 0,
) -> DataFrame:
    """Filtered stored insights (unexpired by default) by priority rank, then newest."""
    now = clock.ts(clock.parse_as_of(as_of))
    df = tables(spark, data_dir).scoped("insights").filter(
        clock.day_range("created_at", date_from, date_to)
    )
    for col, value in (("type", type), ("priority", priority), ("status", status)):
        if value is not None:
            df = df.filter(F.col(col) == value)
    if active_only:
        df = df.filter(unexpired(now))
    df = ranked(df, limit, offset)
    return df.select(
        "tenant_code", "id", "insight_id", "type", "category", "priority", "status",
        "title", "confidence", "expires_at", "created_at", "priority_rank", "rank",
    )


def insight_flags(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of=None,
    is_active: bool | None = None,
    category=None,
    type=None,
    priority=None,
) -> DataFrame:
    """Stored insights filtered on the stored flag, category or type, with expiry flags."""
    as_of_dt = clock.parse_as_of(as_of)
    now = clock.ts(as_of_dt)
    df = tables(spark, data_dir).scoped("insights")
    if is_active is not None:
        df = df.filter(F.col("is_active") == F.lit(is_active))
    for col, value in (("category", category), ("type", type), ("priority", priority)):
        if value is not None:
            df = df.filter(F.col(col) == value)
    df = df.withColumns(
        {
            "is_expired": F.coalesce(F.col("expires_at") < now, F.lit(False)),
            "is_recent": F.coalesce(
                F.col("created_at") >= clock.ts(as_of_dt - timedelta(hours=24)), F.lit(False)
            ),
        }
    )
    df = ranked(df)
    return df.select(
        "tenant_code", "id", "insight_id", "type", "category", "priority", "is_active",
        "is_expired", "is_recent", "created_at", "rank",
    )


def insight_figures(spark, data_dir, as_of=None) -> DataFrame:
    as_of_dt = clock.parse_as_of(as_of)
    now = clock.ts(as_of_dt)
    df = tables(spark, data_dir).scoped("insights").filter(
        F.col("created_at") >= clock.ts(as_of_dt - timedelta(days=30))
    )
    return df.groupBy("tenant_code").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(unexpired(now)).alias("unexpired"),
        F.count_if(eq(F.col("priority"), "critical")).alias("critical"),
        F.count_if(eq(F.col("priority"), "high")).alias("high"),
        F.count_if(eq(F.col("type"), "alert")).alias("alerts"),
        F.count_if(eq(F.col("type"), "opportunity")).alias("opportunities"),
        F.count_if(eq(F.col("status"), "generated")).alias("generated"),
        F.count_if(eq(F.col("status"), "read")).alias("read"),
        F.count_if(eq(F.col("status"), "acted")).alias("acted"),
        F.round(F.avg(F.col("confidence").cast("double")), 3).alias("avg_confidence"),
    )


def insight_stats(spark: SparkSession, data_dir: str, *, as_of=None) -> DataFrame:
    """Per active tenant insight counts over the last 30 days."""
    t = tables(spark, data_dir)
    df = t.active_tenants().join(insight_figures(spark, data_dir, as_of), "tenant_code", "left")
    counts = ["total", "unexpired", "critical", "high", "alerts", "opportunities",
              "generated", "read", "acted"]
    return df.select(
        "tenant_code",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
        "avg_confidence",
    )


def insight_summary(spark: SparkSession, data_dir: str, *, as_of=None) -> DataFrame:
    """Per active tenant all-time summary, counts per category, five newest active ids."""
    as_of_dt = clock.parse_as_of(as_of)
    now = clock.ts(as_of_dt)
    t = tables(spark, data_dir)
    ins = t.scoped("insights")
    pr = F.col("priority")
    agg = ins.groupBy("tenant_code").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("is_active")).alias("active"),
        F.count_if(pr.isin("critical", "critico")).alias("critical"),
        F.count_if(pr.isin("high", "alto")).alias("high"),
        F.count_if(F.col("created_at") >= clock.ts(as_of_dt - timedelta(hours=24))).alias("recent"),
        F.count_if(F.col("expires_at") < now).alias("expired"),
        F.count_distinct("category").alias("categories"),
        F.round(F.avg(F.col("confidence").cast("double")), 2).alias("avg_confidence"),
        F.max("created_at").alias("latest"),
    )
    by_cat = (
        ins.filter(F.col("category").isNotNull())
        .groupBy("tenant_code", "category")
        .agg(F.count(F.lit(1)).alias("count"))
        .groupBy("tenant_code")
        .agg(F.sort_array(F.collect_list(F.struct("category", "count"))).alias("by_category"))
    )
    newest = top_k(
        ins.filter(F.col("is_active") & ~F.coalesce(F.col("expires_at") < now, F.lit(False))),
        ["tenant_code"],
        [F.col("created_at").desc(), F.col("id").desc()],
        5,
    ).groupBy("tenant_code").agg(
        F.sort_array(F.collect_list(F.struct("rank", "insight_id"))).alias("_newest")
    )
    df = (
        t.active_tenants()
        .join(agg, "tenant_code", "left")
        .join(by_cat, "tenant_code", "left")
        .join(newest, "tenant_code", "left")
    )
    counts = ["total", "active", "critical", "high", "recent", "expired", "categories"]
    empty_cat = F.array().cast("array<struct<category:string,count:bigint>>")
    return df.select(
        "tenant_code",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
        "avg_confidence",
        "latest",
        F.coalesce(F.col("by_category"), empty_cat).alias("by_category"),
        F.coalesce(F.col("_newest.insight_id"), F.array().cast("array<string>")).alias(
            "newest_active"
        ),
    )


def insight_append(requests: DataFrame, stored: DataFrame, *, as_of=None) -> DataFrame:
    """Append caller-supplied insights with generated ids and defaults.

    ``requests`` carries ``tenant_code``, ``seq`` and any insight columns; the id is a
    hash of (tenant, seq, as_of), so resubmitting the same batch yields the same ids.
    Missing channels, payload, status, priority and confidence take their defaults
    (dashboard, ``{}``, generated, medium, 0.50); expiry stays open.
    """
    stamp = clock.parse_as_of(as_of).strftime("%Y-%m-%d %H:%M:%S")
    now = clock.ts(clock.parse_as_of(as_of))
    key = F.concat_ws("|", F.col("tenant_code"), F.col("seq").cast("string"), F.lit(stamp))
    defaults = {
        "channels": F.array(F.lit("dashboard")),
        "data": F.lit("{}"),
        "status": F.lit("generated"),
        "priority": F.lit("medium"),
        "confidence": F.lit(0.5).cast("decimal(3,2)"),
        "is_active": F.lit(True),
        "created_at": now,
        "updated_at": now,
    }
    for col in stored.columns:
        if col not in requests.columns and col not in defaults and col not in ("id", "insight_id"):
            requests = requests.withColumn(col, F.lit(None).cast(stored.schema[col].dataType))
    req = requests.withColumns(
        {c: F.coalesce(F.col(c), v) if c in requests.columns else v for c, v in defaults.items()}
    ).withColumn("insight_id", F.concat(F.lit("ins_"), F.sha2(key, 256)))
    req = req.join(stored.select("tenant_code", "insight_id"), ["tenant_code", "insight_id"], "left_anti")
    top = stored.groupBy("tenant_code").agg(F.max("id").alias("_max"))
    req = rank_all(req.join(top, "tenant_code", "left"), ["tenant_code"], [F.col("seq")], "_new")
    req = req.withColumn("id", F.coalesce(F.col("_max"), F.lit(0)) + F.col("_new"))
    return req.select(*stored.columns)


# DuckDB statement of insight_stats' result (as_of 2025-07-01).
INSIGHT_STATS_SQL = """
WITH w AS (SELECT * FROM insights WHERE created_at >= TIMESTAMP '2025-06-01 00:00:00')
SELECT t.tenant_code,
  COUNT(w.id) AS total,
  COUNT(*) FILTER (WHERE w.id IS NOT NULL
    AND (w.expires_at IS NULL OR w.expires_at > TIMESTAMP '2025-07-01')) AS unexpired,
  COUNT(*) FILTER (WHERE w.priority = 'critical') AS critical,
  COUNT(*) FILTER (WHERE w.priority = 'high') AS high,
  COUNT(*) FILTER (WHERE w.type = 'alert') AS alerts,
  COUNT(*) FILTER (WHERE w.type = 'opportunity') AS opportunities,
  COUNT(*) FILTER (WHERE w.status = 'generated') AS generated,
  COUNT(*) FILTER (WHERE w.status = 'read') AS read,
  COUNT(*) FILTER (WHERE w.status = 'acted') AS acted,
  ROUND(AVG(w.confidence), 3) AS avg_confidence
FROM tenants t LEFT JOIN w ON w.tenant_code = t.tenant_code
WHERE t.active GROUP BY t.tenant_code
"""
