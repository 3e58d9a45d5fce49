"""Structured Streaming jobs over the insight log and the stock movement feed.

Each job reads its source as a stream with a declared schema, keeps its state in
the checkpoint folder and writes to a checkpointed sink, so a restart resumes
from the last committed micro-batch without losing or repeating output.  The
functions run the stream with an ``availableNow`` trigger (process what has
arrived, then stop) and return the sink's contents; pass the same ``state_dir``
to resume a previous run.

State sizes: the feed and ledger de-duplicate on their keys (state grows with
the number of distinct keys; use the RocksDB state store provider on a cluster),
the recent-insights buffer holds at most ``buffer`` rows per tenant and the
ledger holds one (balance, last seq) pair per product.  These two are tables that each
micro-batch reads and writes anew, so no key's rows have to meet in one task.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockroom.operators.ledger import decide_movements, opening_stock
from stockroom.sources import schemas, tables
from stockroom.sources.sinks import RunFolder

#: Columns of the stores that streams keep.
RECENT = ("tenant_code string, id bigint, insight_id string, priority string, title string, "
          "created_at timestamp_ntz")
BALANCES = "tenant_code string, product_id bigint, balance int, last_seq bigint"
MOVEMENTS = ("tenant_code string, seq bigint, product_id bigint, accepted boolean, reason string, "
             "delta int, previous_stock int, new_stock int")
WEEKS = ("tenant_code string, category string, week date, units bigint, usual_units double, "
         "increase_percent double, spike boolean")
FEED_COLUMNS = ["tenant_code", "id", "insight_id", "type", "category", "priority", "title",
                "confidence", "channels", "created_at", "expires_at"]


def _source(spark: SparkSession, data_dir: str, name: str, max_files: int | None) -> DataFrame:
    """A table read as a stream: a folder of Parquet files, or a single local file
    (watched through its folder with a pattern that matches only that file)."""
    path = tables(spark, data_dir).path(name)
    reader = spark.readStream.schema(schemas.ddl(name))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in local and os.path.isfile(local):
        folder, file_name = os.path.split(local)
        stem, ext = os.path.splitext(file_name)
        return reader.option("basePath", folder).parquet(os.path.join(folder, f"{stem}[.]{ext[1:]}"))
    return reader.parquet(path)


def _folder(spark, job, state_dir):
    if state_dir:
        return state_dir.rstrip("/")
    return RunFolder(spark, job).path


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_insight_feed(
    spark: SparkSession, data_dir: str, *, state_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Deliver each new insight of an active tenant downstream exactly once."""
    base = _folder(spark, "stream_insight_feed", state_dir)
    active = tables(spark, data_dir).active_tenants()
    stream = (
        _source(spark, data_dir, "insights", max_files)
        .join(F.broadcast(active), "tenant_code", "left_semi")
        .dropDuplicates(["tenant_code", "id"])
        .select(*FEED_COLUMNS)
    )
    q = (
        stream.writeStream.format("parquet")
        .option("path", f"{base}/delivered")
        .option("checkpointLocation", f"{base}/checkpoint")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
    return spark.read.schema(stream.schema).parquet(f"{base}/delivered")


def _write_epoch(df: DataFrame, path: str, epoch: int) -> None:
    """Write an attempt at an epoch to a folder of its own.

    An epoch is repeated after a restart unless its first attempt ended, so the latest
    attempt is whole, whatever a crash left of the ones before.
    """
    df.write.parquet(f"{path}/epoch={epoch}/attempt={time.time_ns()}")


def _epochs(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """Rows of all epochs, or those before one, each in its latest attempt, with column ``epoch``."""
    rows = spark.read.schema(f"{schema}, epoch bigint, attempt bigint").parquet(path)
    if before is not None:
        rows = rows.where(F.col("epoch") < before)
    latest = rows.groupBy("epoch").agg(F.max("attempt").alias("attempt"))
    return rows.join(F.broadcast(latest), ["epoch", "attempt"]).select(*T.StructType.fromDDL(schema).names, "epoch")


def _last_epoch(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """Rows of the last epoch, or of the last before one.  Each epoch writes all that holds after it."""
    rows = _epochs(spark, path, schema, before)
    last = rows.agg(F.max("epoch").alias("epoch"))
    return rows.join(F.broadcast(last), "epoch").drop("epoch")


def _start_store(spark: SparkSession, path: str, schema: str) -> None:
    """An empty epoch before the first, so that there is always something to read."""
    _write_epoch(spark.createDataFrame([], schema), path, -1)


def stream_insight_stats(
    spark: SparkSession, data_dir: str, *, state_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Running per-tenant insight totals by priority, mean confidence and latest time."""
    base = _folder(spark, "stream_insight_stats", state_dir)
    active = tables(spark, data_dir).active_tenants()
    pr = F.col("priority")
    stream = (
        _source(spark, data_dir, "insights", max_files)
        .join(F.broadcast(active), "tenant_code", "left_semi")
        .dropDuplicates(["tenant_code", "id"])
        .groupBy("tenant_code")
        .agg(
            F.count(F.lit(1)).alias("total"),
            F.count_if(pr == "critical").alias("critical"),
            F.count_if(pr == "high").alias("high"),
            F.count_if(pr == "medium").alias("medium"),
            F.count_if(pr == "low").alias("low"),
            F.sum(F.col("confidence").cast("double")).alias("_conf_sum"),
            F.count("confidence").alias("_conf_n"),
            F.max("created_at").alias("latest"),
        )
    )
    q = (
        stream.writeStream.foreachBatch(lambda batch, epoch: _write_epoch(batch, f"{base}/totals", epoch))
        .option("checkpointLocation", f"{base}/checkpoint")
        .outputMode("complete")
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
    totals = spark.read.parquet(f"{base}/totals")
    last = totals.agg(F.max(F.struct("epoch", "attempt")).alias("last")).select("last.*")
    df = totals.join(F.broadcast(last), ["epoch", "attempt"])
    return df.select(
        "tenant_code", "total", "critical", "high", "medium", "low",
        (F.col("total") - F.col("critical") - F.col("high") - F.col("medium") - F.col("low"))
        .alias("other_priority"),
        F.round(F.try_divide(F.col("_conf_sum"), F.col("_conf_n")), 3).alias("avg_confidence"),
        "latest",
    )


def stream_recent_insights(
    spark: SparkSession,
    data_dir: str,
    *,
    priority: str | None = None,
    limit: int = 20,
    buffer: int = 100,
    state_dir: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Keep the newest ``buffer`` insights per tenant; list the newest matching ones."""
    base = _folder(spark, "stream_recent_insights", state_dir)
    active = tables(spark, data_dir).active_tenants()
    stream = (
        _source(spark, data_dir, "insights", max_files)
        .join(F.broadcast(active), "tenant_code", "left_semi")
        .select(*T.StructType.fromDDL(RECENT).names)
    )
    newest = Window.partitionBy("tenant_code").orderBy(F.col("created_at").desc(), F.col("id").desc())
    store = f"{base}/buffers"
    _start_store(spark, store, RECENT)

    def merge(batch: DataFrame, epoch: int) -> None:
        stored = _last_epoch(batch.sparkSession, store, RECENT, before=epoch)
        both = batch.union(stored).groupBy("tenant_code", "id").agg(
            F.first(F.struct("insight_id", "priority", "title", "created_at")).alias("v"))
        kept = both.select("tenant_code", "id", "v.*").withColumn("_n", F.row_number().over(newest))
        _write_epoch(kept.where(F.col("_n") <= buffer).drop("_n"), store, epoch)

    q = (
        stream.writeStream.foreachBatch(merge)
        .option("checkpointLocation", f"{base}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
    kept = _last_epoch(spark, store, RECENT)
    if priority is not None:
        kept = kept.filter(F.col("priority") == priority)
    counts = kept.groupBy("tenant_code").agg(F.count(F.lit(1)).alias("match_count"))
    ranked = kept.withColumn("rank", F.row_number().over(newest)).filter(F.col("rank") <= limit)
    return ranked.join(counts, "tenant_code").select(
        "tenant_code", "id", "insight_id", "priority", "title", "created_at", "rank", "match_count"
    )


def weekly_changes(weeks: DataFrame, least_increase: float) -> DataFrame:
    """Compare each category's weeks with the four weeks before.

    ``weeks`` has ``units`` by ``tenant_code``, ``category`` and ``week`` (its Monday); weeks without
    lines may be absent.  A week that sells at least ``least_increase`` percent more than usual is a
    ``spike``, but never one of a category's first four calendar weeks.
    """
    own = Window.partitionBy("tenant_code", "category")
    rows = weeks.withColumn("_day", F.datediff("week", F.lit("1970-01-05").cast("date")))
    usual = F.coalesce(F.sum("units").over(own.orderBy("_day").rangeBetween(-28, -1)), F.lit(0)) / 4
    rows = rows.withColumn("usual_units", usual.cast("double"))
    rows = rows.withColumn("increase_percent", F.try_divide(
        F.col("units") - F.col("usual_units"), F.col("usual_units")) * 100)
    spike = (F.col("increase_percent") >= least_increase) & (F.col("usual_units") > 0) & (
        F.col("_day") >= F.min("_day").over(own) + 28)
    return rows.withColumn("spike", F.coalesce(spike, F.lit(False))).drop("_day")


def stream_sales_spikes(
    spark: SparkSession, data_dir: str, *, least_increase: float = 150.0, state_dir: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Watch sale lines as they come in and report categories whose week sells far more than usual.

    Every micro-batch writes all weeks as they stand after it, with their spikes, also the running
    week; late lines correct earlier weeks.
    """
    base = _folder(spark, "stream_sales_spikes", state_dir)
    t = tables(spark, data_dir)
    categories = t.scoped("products").select(
        "tenant_code", F.col("id").alias("product_id"), F.when(F.col("category") != "", F.col("category")).alias("category"))
    weeks = (
        _source(spark, data_dir, "invoice_lines", max_files)
        .where("created_at is not null")
        .join(F.broadcast(t.active_tenants()), "tenant_code", "left_semi")
        .dropDuplicates(["tenant_code", "id"])
        .join(categories, ["tenant_code", "product_id"], "left")
        .groupBy("tenant_code", F.coalesce("category", F.lit("uncategorised")).alias("category"),
                 F.trunc("created_at", "week").alias("week"))
        .agg(F.sum("quantity").alias("units"))
    )
    store = f"{base}/weeks"
    _start_store(spark, store, WEEKS)
    q = (
        weeks.writeStream.foreachBatch(
            lambda batch, epoch: _write_epoch(weekly_changes(batch, least_increase), store, epoch))
        .option("checkpointLocation", f"{base}/checkpoint")
        .outputMode("complete")
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
    return _last_epoch(spark, store, WEEKS).where("spike").drop("spike")


def stream_stock_ledger(
    spark: SparkSession, data_dir: str, *, state_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Apply an unbounded feed of stock movements to a running balance per product.

    Each micro-batch is decided by the rules of the batch job, starting from the balances that
    the one before it wrote, so a busy product's movements are spread over many tasks.
    """
    base = _folder(spark, "stream_stock_ledger", state_dir)
    active = tables(spark, data_dir).active_tenants()
    opening = opening_stock(spark, data_dir)
    stream = (
        _source(spark, data_dir, "movement_requests", max_files)
        .join(F.broadcast(active), "tenant_code", "left_semi")
        .dropDuplicates(["tenant_code", "seq"])
        .select("tenant_code", "seq", "product_id", "movement_type", "quantity")
    )
    request = "tenant_code string, seq bigint, product_id bigint, movement_type string, quantity int"
    for name, schema in (("balances", BALANCES), ("movements", MOVEMENTS)):
        _start_store(spark, f"{base}/{name}", schema)

    def apply(batch: DataFrame, epoch: int) -> None:
        # Written first, so that the stream's own state is read and kept once.
        _write_epoch(batch, f"{base}/requests", epoch)
        requests = _epochs(spark, f"{base}/requests", request).where(F.col("epoch") == epoch).drop("epoch")
        balances = _last_epoch(spark, f"{base}/balances", BALANCES, before=epoch)
        product = ["tenant_code", "product_id"]
        known = requests.join(balances, product, "left")
        late = F.coalesce(F.col("seq") <= F.col("last_seq"), F.lit(False))
        stock = opening.join(balances, product, "left").withColumn(
            "opening", F.coalesce("balance", "opening")).drop("balance", "last_seq")
        # Late requests are decided by the rules too, but only for what they would have moved.
        on_time = decide_movements(known.where(~late).select(requests.columns), stock)
        refused = decide_movements(known.where(late).select(requests.columns), stock).withColumns({
            "accepted": F.lit(False), "reason": F.lit("late_or_repeated"),
            "previous_stock": F.lit(None).cast("int"), "new_stock": F.lit(None).cast("int")})
        _write_epoch(on_time.unionByName(refused), f"{base}/movements", epoch)

        decided = _epochs(spark, f"{base}/movements", MOVEMENTS).where(
            (F.col("epoch") == epoch) & ~F.col("reason").eqNullSafe("late_or_repeated") & F.col("product_id").isNotNull())
        moved = decided.groupBy(*product).agg(
            F.max_by("new_stock", F.when(F.col("accepted"), F.col("seq"))).alias("_balance"), F.max("seq").alias("_seq"))
        merged = balances.join(moved, product, "full").join(opening.select(*product, "opening"), product, "left")
        _write_epoch(merged.select(*product, F.coalesce("_balance", "balance", "opening", F.lit(0)).alias("balance"),
                                   F.coalesce("_seq", "last_seq").alias("last_seq")), f"{base}/balances", epoch)

    q = (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", f"{base}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
    return _epochs(spark, f"{base}/movements", MOVEMENTS).drop("epoch")
