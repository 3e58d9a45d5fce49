"""Per-tenant ranking, top-k, paging and running sums.

Every order ends with a key, so ranks are exact and deterministic.

* ``top_k`` with a limit numbers rows with ``row_number`` and keeps ranks up to
  the limit.  Spark plans it as a ``WindowGroupLimit``: each task keeps only its
  local top k before the shuffle, so a large tenant never sends all its rows to
  one task.
* Without a limit (full ranked lists), ``rank_all`` avoids a window over the
  tenant alone, which would put a whole tenant in one task.  Rows are range
  partitioned on (tenant, order) -- a large tenant spreads over many partitions
  -- sorted within each partition and numbered there with
  ``monotonically_increasing_id`` (partition index in the upper bits, row number
  below).  That numbered table is checkpointed, so the per-partition offsets and
  the rows read the very same partitioning.  The offsets table has at most
  (partitions + tenants) rows, so broadcasting it is bounded by configuration,
  not by data size.
* ``running_totals`` computes running sums per key in chunks defined by the data
  (for example the day of a timestamp, or a block of sequence numbers), so a hot
  key is spread over many window partitions and the result does not depend on
  how any stage was partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def pinned(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the session's checkpoint folder (a shared file system on
    a cluster) and cut its lineage, so every later use reads the same rows."""
    from stockroom.sources.sinks import checkpoint_root

    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def rank_all(df: DataFrame, by: Sequence[str], order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Number every row from 1 per ``by`` in ``order`` without a per-group window."""
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc_nulls_first() for c in by] + list(order)
    ranged = pinned(
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_rk_mid", F.monotonically_increasing_id())
        .withColumn("_rk_pid", F.shiftright(F.col("_rk_mid"), 33))
    )
    runs = ranged.groupBy("_rk_pid", *by).agg(
        F.min("_rk_mid").alias("_rk_first"), F.count(F.lit(1)).alias("_rk_n")
    )
    before = Window.partitionBy(*by).orderBy("_rk_pid").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_rk_offset", F.coalesce(F.sum("_rk_n").over(before), F.lit(0))).drop("_rk_n")
    out = ranged.join(F.broadcast(runs), ["_rk_pid", *by])
    return out.withColumn(
        name, (F.col("_rk_offset") + F.col("_rk_mid") - F.col("_rk_first") + 1).cast("int")
    ).drop("_rk_mid", "_rk_pid", "_rk_first", "_rk_offset")


def top_k(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    limit: int | None = None,
    offset: int = 0,
    name: str = "rank",
) -> DataFrame:
    """Number rows from 1 per ``by`` in ``order``; keep ranks offset+1..offset+limit."""
    if limit is None:
        out = rank_all(df, by, order, name)
    else:
        w = Window.partitionBy(*by).orderBy(*order)
        out = df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= offset + limit)
    if offset:
        out = out.filter(F.col(name) > offset)
    return out


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    totals: dict[str, tuple[Column, bool]],
    chunk: Column,
) -> DataFrame:
    """Running sums per ``by`` in ``order`` that stay parallel for a hot key.

    ``totals`` maps an output name to (value, inclusive): inclusive sums include the
    row itself, exclusive ones only the rows before it.  ``chunk`` is a column whose
    ascending order agrees with ``order`` (rows of an earlier chunk come first); it
    and the keys must not be NULL.
    Sums run inside each (key, chunk) and each chunk adds the totals of the key's
    earlier chunks, so one key's rows are spread over as many tasks as it has
    chunks instead of landing in one.
    """
    data = df.withColumn("_chunk", chunk)
    local_w = Window.partitionBy(*by, "_chunk").orderBy(*order)
    before_w = Window.partitionBy(*by).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    local = data
    for name, (value, inclusive) in totals.items():
        frame = local_w.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
        local = local.withColumn(f"_local_{name}", F.coalesce(F.sum(value).over(frame), F.lit(0)))
    runs = data.groupBy(*by, "_chunk").agg(
        *[F.sum(value).alias(f"_run_{name}") for name, (value, _) in totals.items()]
    )
    runs = runs.select(
        *by, "_chunk",
        *[F.coalesce(F.sum(f"_run_{name}").over(before_w), F.lit(0)).alias(f"_off_{name}")
          for name in totals],
    )
    out = local.join(runs, [*by, "_chunk"])
    for name in totals:
        out = out.withColumn(name, F.col(f"_off_{name}") + F.col(f"_local_{name}"))
    return out.drop("_chunk", *[f"_local_{n}" for n in totals], *[f"_off_{n}" for n in totals])


def day_chunk(ts: Column, descending: bool = False) -> Column:
    """Chunk rows by calendar day of a timestamp (negated for a descending order).

    Rows without a time form the oldest chunk, where the order of rows puts them too.
    """
    days = F.coalesce(F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")), F.lit(-10_000_000))
    return -days if descending else days


def block_chunk(seq: Column, size: int = 4096) -> Column:
    """Chunk rows by blocks of ``size`` consecutive sequence numbers; NULL comes first."""
    return F.coalesce(F.floor(seq / F.lit(size)), F.lit(-1))


def previous_value(
    df: DataFrame, by: Sequence[str], order: Sequence[str], value: str, name: str, chunk: Column
) -> DataFrame:
    """The ``value`` of the previous row of the same key, ordered ascending by the
    ``order`` columns (NULL for the first row).

    Computed per (key, chunk), with each chunk's first row taking the last value
    of the key's previous chunk, so a hot key is not one window partition.
    ``chunk`` must ascend with ``order``.
    """
    data = df.withColumn("_chunk", chunk)
    inner = Window.partitionBy(*by, "_chunk").orderBy(*order)
    data = data.withColumn("_prev_in_chunk", F.lag(value).over(inner)).withColumn(
        "_first_in_chunk", F.row_number().over(inner) == 1
    )
    lasts = data.groupBy(*by, "_chunk").agg(
        F.max_by(F.col(value), F.struct(*order)).alias("_last")
    )
    lasts = lasts.withColumn(
        "_prev_chunk_last", F.lag("_last").over(Window.partitionBy(*by).orderBy("_chunk"))
    ).drop("_last")
    out = data.join(lasts, [*by, "_chunk"])
    return out.withColumn(
        name,
        F.when(F.col("_first_in_chunk"), F.col("_prev_chunk_last")).otherwise(F.col("_prev_in_chunk")),
    ).drop("_chunk", "_prev_in_chunk", "_first_in_chunk", "_prev_chunk_last")
