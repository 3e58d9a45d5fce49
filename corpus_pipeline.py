"""From raw documents to token ids for training, in five stages.

Low-quality documents go, then near copies; secrets are masked; sources are mixed to their
target weights in training order; and the texts are encoded.  ``run`` writes what each stage
returns before the next one starts, so a lost executor costs no more than part of a stage.
Tables have no order of their own: ``place`` in the result gives that of training.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.mixing import mix_sources, training_rows
from stockroom.llm.near_duplicates import without_near_duplicates
from stockroom.llm.quality_classifier import good_documents
from stockroom.llm.secret_scan import redact_secrets
from stockroom.llm.sentencepieces import encode_texts, read_model
from stockroom.llm.texts import in_written_order, read_table, saved


def _measured(documents: DataFrame) -> DataFrame:
    """``documents`` with ``n_chars``, if they have it, set to the length of the changed text."""
    if "n_chars" not in documents.columns:
        return documents
    return documents.withColumn("n_chars", F.char_length("text").cast("long"))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier learnt from ``labels`` accepts."""
    return good_documents(docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return without_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts masked."""
    return _measured(redact_secrets(docs))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as training reads them, in that order."""
    # The documents' own columns may have names that mixing uses.
    own = F.struct(*(c for c in docs.columns if c != "text")).alias("own")
    mixed = training_rows(mix_sources(docs.select("doc_id", "source", "text", own)))
    return _measured(mixed.select("text", "own.*").select(docs.columns))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document: ``doc_id``, ``n_tokens``, ``ids`` and ``place``.

    ``docs`` is read from the files of the stage before; ``place`` counts its rows from 0 in the
    order in which they were written, which is that of training.
    """
    encoded = encode_texts(in_written_order(docs, "place"), read_model(), keep=("place",))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", "place")


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_to_weights),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"corpus_{name}")
    return docs
