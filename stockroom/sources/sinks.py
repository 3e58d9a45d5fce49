"""Where jobs write their outputs.

Write jobs never touch their inputs: each run writes new snapshots, appended
ledger rows and rejected requests into its own fresh folder under an output
root.  The root is ``spark.stockroom.output.dir`` when set, else a ``stockroom``
folder inside the cluster's shared ``spark.checkpoint.dir``.  A job's decision
is written once and read back, so every derived output comes from the same
materialised decision and a lost executor only recomputes from that file.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, also registered with the SparkContext.

    On a cluster this is the shared folder named by ``spark.checkpoint.dir``; it
    must be set.  Only a ``local`` master without one gets a fresh folder of its
    own under the system temporary directory.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        configured = tempfile.mkdtemp(prefix="run-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession, out_dir: str | None = None) -> str:
    if out_dir:
        return out_dir.rstrip("/")
    configured = spark.conf.get("spark.stockroom.output.dir", None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_root(spark).rstrip("/") + "/stockroom"


class RunFolder:
    """A fresh folder for one run of one job."""

    def __init__(self, spark: SparkSession, job: str, out_dir: str | None = None):
        self.spark = spark
        stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
        self.path = f"{output_root(spark, out_dir)}/{job}/run-{stamp}-{uuid.uuid4().hex[:8]}"

    def location(self, name: str) -> str:
        return f"{self.path}/{name}"

    def write(
        self,
        df: DataFrame,
        name: str,
        partition_by: tuple[str, ...] = ("tenant_code",),
        fmt: str = "parquet",
    ) -> DataFrame:
        """Write ``df`` and return it read back with the same column order."""
        path = self.location(name)
        writer = df.write.mode("errorifexists").format(fmt)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        back = self.spark.read.format(fmt).schema(df.schema).load(path)
        return back.select(*df.columns)
