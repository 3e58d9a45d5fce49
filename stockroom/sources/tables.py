"""Access to the stored tables of all tenants.

``Tables`` reads each table once per session with its declared schema and hands
out three views of it:

* ``raw(name)``: rows exactly as stored (repeats kept);
* ``clean(name)``: each key once -- request logs and the two fact tables can hold
  exact copies of a row, which are dropped on the key (a map-side partial
  de-duplication followed by one shuffle on a near-unique key, so no hot key);
* ``scoped(name)``: ``clean`` restricted to active tenants through a broadcast
  semi-join with the tenant registry.  The registry is a fixed, small dimension
  (one row per customer company), so broadcasting it is safe at any data size.

Every key and join in the library includes ``tenant_code``: ids are serials inside
one tenant and repeat across tenants.
"""

from __future__ import annotations

import threading
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.sources import schemas

#: Rows of a table that a task of a large shuffle gets, which bounds its memory.
TASK_ROWS = 500_000

_CACHE: dict[tuple[int, str, str], "Tables"] = {}
_LOCK = threading.Lock()


class Tables:
    """The stored tables under one root folder, read with declared schemas."""

    #: Whether every table holds each key once.
    distinct = False

    def __init__(self, spark: SparkSession, root: str, layout: str = "{root}/{name}.parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.layout = layout
        self.frames: dict[str, DataFrame] = {}

    def replaced(self, **frames: DataFrame) -> "Tables":
        """The same tables with some of them replaced, for jobs that go on from new snapshots."""
        view = Tables(self.spark, self.root, self.layout)
        view.distinct = self.distinct
        view.frames = self.frames | frames
        return view

    def path(self, name: str) -> str:
        return self.layout.format(root=self.root, name=name)

    def raw(self, name: str) -> DataFrame:
        """Rows as stored, read with the declared schema."""
        if name in self.frames:
            return self.frames[name]
        return self.spark.read.schema(schemas.ddl(name)).parquet(self.path(name))

    def clean(self, name: str, where=None, before_dedupe=None) -> DataFrame:
        """Rows with each key once.

        Rows equal in key are exact copies, so keeping any one of them is exact, and
        a row filter (``where``) or a key-preserving semi-join (``before_dedupe``) may
        run before the de-duplication.  That order matters at scale: a filter on a
        non-key column cannot be pushed below the de-duplicating aggregate, so it
        is applied first and reaches the Parquet scan.
        """
        df = self.raw(name)
        if where is not None:
            df = df.filter(where)
        if before_dedupe is not None:
            df = before_dedupe(df)
        if self.distinct or name in schemas.KEY_UNIQUE:
            return df
        return df.dropDuplicates(schemas.key_of(name))

    def parts(self, *names: str) -> int:
        """Into how many parts to shuffle these tables together: more for larger tables.

        Parquet files know their number of rows, so counting them reads no data.
        """
        rows = sum(self.raw(name).count() for name in names)
        return max(int(self.spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // TASK_ROWS))

    def active_tenants(self) -> DataFrame:
        """Codes of tenants whose registry row is active."""
        return self.raw("tenants").filter(F.col("active")).select("tenant_code")

    def tenants(self) -> DataFrame:
        return self.raw("tenants")

    def scoped(self, name: str, where=None, before_dedupe=None) -> DataFrame:
        """``clean(name)`` for active tenants only (the tenant filter runs first too)."""
        def narrow(df: DataFrame) -> DataFrame:
            df = only_active(df, self)
            return before_dedupe(df) if before_dedupe is not None else df

        return self.clean(name, where, narrow)

    def lines_of(self, invoices: DataFrame) -> DataFrame:
        """Invoice lines (each key once) of the given invoices, joined to them.

        ``invoices`` must carry ``tenant_code``, ``sale_id`` and any header columns
        wanted on the lines.  The join runs before de-duplication, so only the
        lines of the selected invoices are shuffled.
        """
        return self.clean(
            "invoice_lines", before_dedupe=lambda df: df.join(invoices, ["tenant_code", "sale_id"])
        )


@contextmanager
def shuffled_into(spark: SparkSession, parts: int):
    """Shuffle into ``parts`` parts within the block; for jobs that write their results there."""
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, str(parts))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def only_active(df: DataFrame, t: Tables) -> DataFrame:
    """Keep rows of active tenants (broadcast semi-join with the registry)."""
    return df.join(F.broadcast(t.active_tenants()), "tenant_code", "left_semi")


def tables(spark: SparkSession, root: str | Tables) -> Tables:
    """The ``Tables`` of one root folder, shared by all queries of a session.

    ``Tables`` pass through, so every job that takes a folder also takes changed tables.
    """
    if isinstance(root, Tables):
        return root
    key = (id(spark), root.rstrip("/"), "{root}/{name}.parquet")
    with _LOCK:
        found = _CACHE.get(key)
        if found is None or found.spark is not spark:
            found = Tables(spark, root)
            _CACHE[key] = found
        return found
