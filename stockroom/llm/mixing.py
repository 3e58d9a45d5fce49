"""Mix the sources of a corpus to target weights with a curriculum over training time.

A source's weight may change while training runs.  The integral of its weight over the
whole run sets its share of the words, and the integral up to a time sets how many of its
words have been read by then.  Inverting that demand gives every document the time at which
it is read.  All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.llm.texts import WORD, read_table, saved

#: Weight of the n-th source at the start and the end of training, linear in between;
#: repeats after the last.  The means are 5, 2 and 1: large weights fade, small ones grow.
CURRICULUM = ((6.0, 4.0), (2.0, 2.0), (0.5, 1.5))
#: Most passes over one source.
MAX_PASSES = 3
#: Parts of a source whose sizes are summed on their own, then put one after the other.
PARTS = 1024


def source_targets(sizes: DataFrame, curriculum=CURRICULUM, max_passes: int = MAX_PASSES) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has ``source`` and ``source_size``.  The targets add up to all words of the
    corpus, in proportion to the sources' mean weights; a target stops at ``max_passes``
    times its source, and the other sources share the rest by weight.  The result adds
    ``start`` and ``end`` (weights) and ``target``.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    pick = lambda i: F.element_at(
        F.array(*(F.lit(float(w[i])) for w in curriculum)), (F.col("place") % len(curriculum) + 1).cast("int"))
    weighed = (sizes.withColumn("place", place).withColumn("start", pick(0)).withColumn("end", pick(1))
               .withColumn("weight", (F.col("start") + F.col("end")) / 2)
               .withColumn("most", F.col("source_size") * F.lit(float(max_passes))))
    # Sources reach their limit in the order of limit over weight.  The first one that does
    # not reach it, with what is left for it and all after it, fixes the level of the rest.
    order = Window.orderBy(F.col("most") / F.col("weight"), "place")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    level = left / F.sum("weight").over(after)
    free = F.when(F.col("level") * F.col("weight") <= F.col("most"),
                  F.struct(F.col("most") / F.col("weight"), "place", "level"))
    return (weighed.withColumn("level", level)
            .withColumn("level", F.min(free).over(everything)["level"])
            .withColumn("target", F.coalesce(F.least("most", F.col("level") * F.col("weight")), F.lit(0.0)))
            .select("source", "source_size", "start", "end", "target"))


def _read_at(share: Column) -> Column:
    """Training time (0 to 1) by which a source has given ``share`` of its target.

    Solves start * t + (end - start) * t^2 / 2 = share * (start + end) / 2 for t.
    """
    area = share * (F.col("start") + F.col("end"))
    slope = F.col("end") - F.col("start")
    return area / (F.col("start") + F.sqrt(F.col("start") * F.col("start") + slope * area))


def mix_sources(documents: DataFrame, curriculum=CURRICULUM, max_passes: int = MAX_PASSES) -> DataFrame:
    """Decide how many words of each document a training run reads, and when.

    Keeps all rows and columns of ``documents`` and adds ``size`` (words of the text, 0 for
    NULL), ``source_size``, ``target`` (words to take from its source), ``taken`` (words
    taken from this document, repeats counted), ``position`` (time from 0 to 1 at which it is
    first read; NULL if it is not) and ``positions`` (the times of all its readings).  Columns
    with these names are replaced.

    A source is read in the order of a hash of doc_id, pass after pass, until its target is
    reached; the last document is cut there.  So the taken words of a source are its target,
    rounded down.  NULL is a source of its own.  Rows with equal doc_id follow each other by
    a hash of the text.  The result depends on the rows only, not on their partitions.
    """
    names = ["size", "source_size", "target", "taken", "position", "positions"]
    documents = documents.drop(*names)
    return spread(_sized(documents), curriculum, max_passes).select(*documents.columns, *names)


def _sized(documents: DataFrame) -> DataFrame:
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return documents.withColumn("size", size).withColumn("_text", F.xxhash64("text"))


def spread(sized: DataFrame, curriculum=CURRICULUM, max_passes: int = MAX_PASSES) -> DataFrame:
    """``mix_sources`` for rows with ``size`` and ``_text`` (a hash that orders equal ids)."""
    # Rows meet their part of the plan by a key without NULL, so that one shuffle serves both.
    rows = (sized.withColumn("_order", F.xxhash64(F.lit(7), "doc_id"))
            .withColumn("_part", F.pmod(F.shiftright("_order", 40), F.lit(PARTS)))
            .withColumn("_key", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))))
    # At most PARTS rows a source; written, so that the texts are counted once for all of the plan.
    parts = saved(rows.groupBy("source", "_part").agg(F.sum("size").alias("part_size")), "mixing")
    in_source = Window.partitionBy("source").orderBy("_part")
    offsets = parts.withColumn("_offset", F.sum("part_size").over(in_source) - F.col("part_size"))
    targets = source_targets(parts.groupBy("source").agg(F.sum("part_size").alias("source_size")),
                             curriculum, max_passes)
    plan = offsets.alias("o").join(targets.alias("t"), F.col("o.source").eqNullSafe(F.col("t.source"))).select(
        F.coalesce(F.concat(F.lit("="), "o.source"), F.lit("")).alias("_key"), "_part", "_offset",
        "source_size", "start", "end", "target")
    in_part = Window.partitionBy("_key", "_part").orderBy("_order", "doc_id", "_text")
    rows = rows.withColumn("_before", F.sum("size").over(in_part.rowsBetween(
        Window.unboundedPreceding, Window.currentRow)) - F.col("size"))
    rows = rows.join(plan, ["_key", "_part"])
    before = F.col("_offset") + F.col("_before")
    words = F.floor("target")
    passes = F.floor(words / F.col("source_size"))
    rest = F.greatest(F.lit(0), F.least(F.col("size"), words - passes * F.col("source_size") - before))
    taken = F.when(F.col("source_size") > 0, passes * F.col("size") + rest).otherwise(0).cast("long")
    # Each pass goes on where the one before it has ended.
    last = F.ceil(F.col("taken") / F.col("size")) - 1
    positions = F.when(F.col("taken") > 0, F.transform(
        F.sequence(F.lit(0).cast("long"), last), lambda n: _read_at((n * F.col("source_size") + before) / F.col("target"))))
    return (rows.withColumn("taken", taken)
            .withColumn("position", F.when(F.col("taken") > 0, _read_at(before / F.col("target"))))
            .withColumn("positions", positions))


def training_rows(mixed: DataFrame) -> DataFrame:
    """One row for each time that a document is read, in training order.

    Takes the result of ``mix_sources``; a document read twice gives two rows, each with the whole
    text and the ``position`` of its own reading.  The reading that reaches a source's target
    counts if at least half of it is asked for.  Documents that are not taken give none.  Texts
    without words are neither taken nor asked for, so they are kept once, at the start.
    """
    times = F.when(F.col("size") == 0, 1).otherwise(F.round(F.col("taken") / F.col("size"))).cast("int")
    columns = [c for c in mixed.columns if c != "position"]
    rows = mixed.where(times > 0).select(*columns, F.explode(F.sequence(F.lit(0), times - 1)).alias("_reading"))
    rows = rows.withColumn("position", F.get("positions", F.col("_reading")))
    return rows.orderBy("position", "doc_id").select(mixed.columns)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken from each document of ``documents``, in training order."""
    sized = _sized(read_table(spark, data_dir, "documents")).select("doc_id", "source", "size", "_text")
    mixed = saved(spread(saved(sized, "mixing")).drop("positions"), "mixing")
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "position").orderBy(
        "position", "doc_id")
