"""Labelled documents for fitting classifiers, and the split that holds rows back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(folds: int, fold: int) -> Column:
    """Whether the CRC-32 of doc_id as text leaves ``fold`` when divided by ``folds``."""
    crc = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return F.coalesce(crc % folds == fold, F.lit(False))


def training_texts(documents: DataFrame, labels: DataFrame, column: str, held_out: Column,
                   rows: int) -> tuple[list[bytes], list[int]]:
    """Whole texts and labels of at most ``rows`` documents of each label, chosen by hash.

    Only this bounded sample comes to the driver.  Held-out documents, NULL labels and
    documents with contradicting labels are left out.
    """
    known = (labels.where(F.col(column).isin(0, 1) & ~held_out).groupBy("doc_id")
             .agg(F.min(column).alias("label"), F.max(column).alias("other")).where("label = other"))
    picked = None
    for label in (0, 1):
        part = known.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
        picked = part if picked is None else picked.union(part)
    texts = (documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
             .join(F.broadcast(picked.select("doc_id", "label")), "doc_id"))
    found = texts.toPandas().sort_values(["doc_id", "text"])
    return [t.encode() for t in found["text"]], [int(y) for y in found["label"]]
