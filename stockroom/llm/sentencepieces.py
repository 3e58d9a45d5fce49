"""Encode and decode texts with a SentencePiece model through a table of marked words.

SentencePiece replaces spaces by a marker and puts one in front of the text.  When no piece
has a marker after another character, no piece crosses from one marked word to the next.
Then each distinct marked word needs to be segmented once, and a text's ids are those of
its words in order.  Each task keeps its own table and starts it anew when it is full.
"""

from __future__ import annotations

import os
import re
from array import array

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from stockroom.llm.texts import map_texts, read_table, small

MARK = "▁"
MODEL = "piece_bpe_32k.model"
#: Characters of distinct words after which a task starts its table anew.
TABLE_CHARACTERS = 5_000_000
_WORDS = re.compile(" ( *[^ ]*)")


def read_model(path: str | None = None) -> bytes:
    """A model file's content; by default that of the folder in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        return file.read()


def check_pieces(model: sentencepiece.SentencePieceProcessor) -> None:
    """Raise ValueError if a piece has a marker after another character."""
    for i in range(model.get_piece_size()):
        if MARK in model.id_to_piece(i).lstrip(MARK):
            raise ValueError(f"piece {i} crosses a word's start; words can't be segmented apart")


def marked_words(text: str) -> list[str]:
    """Words of a text with the markers in front of them, each without its first marker.

    Markers are given as spaces; the library reads both alike.
    """
    text = " " + text.replace(MARK, " ")
    return _WORDS.findall(text) if "  " in text else text[1:].split(" ")


def encode_texts(documents: DataFrame, model: bytes, keep: tuple[str, ...] = ()) -> DataFrame:
    """Token ids of every whole text: ``doc_id``, the columns in ``keep`` and ``ids`` (array of int).

    Equal to the library's own encoding of the text without begin and end ids.  NULL and
    empty texts give no ids.  Repeated rows are encoded each.
    """
    check_pieces(sentencepiece.SentencePieceProcessor(model_proto=model))

    def start():
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        # The library puts the first marker back itself, but not in front of nothing.
        single = {"": array("i", [pieces.piece_to_id(MARK)]).tobytes()}
        table, held = dict(single), 0

        def encode(text: str):
            nonlocal table, held
            if not text:
                return (np.empty(0, np.int32),)
            if held > TABLE_CHARACTERS:
                table, held = dict(single), 0
            words = marked_words(text)
            new = [w for w in set(words) if w not in table]
            table.update(zip(new, (array("i", x).tobytes() for x in pieces.encode(new, num_threads=1))))
            held += sum(map(len, new))
            return (np.frombuffer(b"".join(map(table.__getitem__, words)), np.int32),)

        return encode

    return map_texts(documents, start, "ids array<int>", keep=keep)


def decode_ids(encoded: DataFrame, model: bytes) -> DataFrame:
    """Add ``text``, decoded from ``ids``, to rows of encoded texts; NULL ids give an empty text."""
    def run(batches):
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        for batch in small(batches):
            ids = batch.column(batch.schema.get_field_index("ids"))
            texts = [pieces.decode(x.values.to_numpy().tolist()) if x.is_valid and len(x) else "" for x in ids]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             [*batch.schema.names, "text"])

    encoded = encoded.drop("text")
    schema = StructType([*encoded.schema.fields, StructField("text", StringType())])
    return encoded.mapInArrow(run, schema)


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens, hash of the ids and hash of the decoded text for each document."""
    model = read_model()
    decoded = decode_ids(encode_texts(read_table(spark, data_dir, "documents"), model), model)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(ids, 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
