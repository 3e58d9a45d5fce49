"""Helpers shared by the text operators: words, tables, per-text functions."""

from __future__ import annotations

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockroom.sources.sinks import RunFolder

#: A word is a run of characters other than the six ASCII white-space characters.
#: ``bytes.split()`` cuts UTF-8 text in just the same way.
WORD = r"[^\x20\x09-\x0D]+"

#: Distinct words whose values a task keeps; further words are worked out each time.
WORD_TABLE = 300_000

_ARROW = {
    T.LongType(): pa.int64(),
    T.IntegerType(): pa.int32(),
    T.DoubleType(): pa.float64(),
    T.BooleanType(): pa.bool_(),
    T.StringType(): pa.string(),
    T.BinaryType(): pa.binary(),
}


def _arrow(kind: T.DataType) -> pa.DataType:
    if isinstance(kind, T.ArrayType):
        return pa.list_(_arrow(kind.elementType))
    if isinstance(kind, T.StructType):
        return pa.struct([(f.name, _arrow(f.dataType)) for f in kind.fields])
    return _ARROW[kind]


class WordTable(dict):
    """Values of words, worked out once for each distinct word while the table has room."""

    def __init__(self, value):
        super().__init__()
        self.value = value

    def __missing__(self, word):
        value = self.value(word)
        if len(self) < WORD_TABLE and len(word) < 100:
            self[word] = value
        return value


def word_hashes() -> WordTable:
    """64-bit hashes of words given as UTF-8 bytes."""
    return WordTable(xxhash.xxh3_64_intdigest)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back.

    Cuts the lineage: what follows reads finished files, also after executors were lost.
    """
    return RunFolder(df.sparkSession, job).write(df, "rows", partition_by=())


def small(batches):
    """Arrow batches cut to a few hundred rows, which bounds what a task holds of long texts."""
    for batch in batches:
        for i in range(0, batch.num_rows, 500):
            yield batch.slice(i, 500)


def in_written_order(files: DataFrame, name: str) -> DataFrame:
    """Add the column ``name``: the place of each row, from 0, in the table as it was written.

    ``files`` is read from Parquet files of one Spark write.  Spark reads files in any order,
    but their names tell the order in which they were written.
    """
    files = files.withColumns({"_file": F.col("_metadata.file_name"), "_row": F.col("_metadata.row_index")})
    # A part may have several files; numbers in names get longer where their digits run out.
    order = Window.orderBy(F.split("_file", "-")[1].try_cast("long"), F.length("_file"), "_file")
    # One row for each file.
    before = files.groupBy("_file").agg(F.count("*").alias("_rows")).select(
        "_file", (F.sum("_rows").over(order) - F.col("_rows")).alias("_before"))
    return (files.join(F.broadcast(before), "_file").withColumn(name, F.col("_before") + F.col("_row"))
            .drop("_file", "_row", "_before"))


def map_texts(documents: DataFrame, start, schema: str, binary: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Apply a function to every whole text; returns ``doc_id``, the columns in ``keep`` and
    the function's values.

    ``start()`` runs once in each task and returns the function, so that a task keeps its
    models and word tables.  The function takes a text (UTF-8 bytes with ``binary``; empty
    for NULL) and returns one tuple with the columns of ``schema``.
    """
    fields = T.StructType.fromDDL(schema).fields
    kinds = [_arrow(f.dataType) for f in fields]
    names = ["doc_id", *keep, *(f.name for f in fields)]
    empty = b"" if binary else ""

    def run(batches):
        apply = start()
        for batch in small(batches):
            texts = batch.column(1).cast(pa.binary()) if binary else batch.column(1)
            rows = [apply(t.as_py() or empty) for t in texts]
            columns = zip(*rows) if rows else ([] for _ in kinds)
            arrays = [pa.array(list(c), k) for c, k in zip(columns, kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *batch.columns[2:], *arrays], names)

    ids = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *keep)
    return ids.mapInArrow(run, T.StructType([T.StructField("doc_id", T.LongType()), *ids.schema.fields[2:], *fields]))
