"""Align the tokens of two tokenizers and count which of their tokens meet.

Both tokenizers cut a text into pieces of its bytes.  Where either has a token's end, the text is
cut; each part then belongs to one token of both, which are linked.  Places where tokens of both
end cut the text into groups.

A pair of token ids counts once for each document that holds it linked.  The pairs are
numbered by a minimal perfect hash function; tasks add their counts up in dense vectors in
the order of these numbers, and the vectors are summed in a tree.  A second pass aligns the
documents again and looks the counts up.  Pairs are dealt with in ranges of token ids, each of
a bounded number of pairs, so that vectors fit in memory whatever the corpus holds.
"""

from __future__ import annotations

import hashlib
import json
import os
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.perfect_hash import PerfectHash
from stockroom.llm.texts import map_texts, read_table, saved

#: Pairs of token ids whose counts are held at a time (16 bytes each).
PAIRS = 4_000_000
#: Counts in one row of a vector; vectors that a task adds up.
ROW, FAN_IN = 8_192, 64
#: Tokens aligned at a time, but always whole texts; pairs with counts that a task holds.
TOKENS, PAIRS_HELD = 500_000, 1_000_000
#: Codes of pairs are first id * ID + second id.
ID = 1 << 20
#: How byte-level tokenizers split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
FIGURES = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


def byte_level_alphabet() -> dict[str, int]:
    """Characters that stand for the 256 bytes in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves, the other bytes for characters from 256 on.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def first_pieces(tokenizer: str) -> dict[bytes, int]:
    """Bytes and ids of a byte-level tokenizer's tokens, without special ones.

    Its merges must be in the order of ids, so that ids serve as their ranks.
    """
    model = json.loads(tokenizer)["model"]
    merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError("the tokenizer's merges aren't in the order of its ids")
    alphabet, known = byte_level_alphabet(), set(merged)
    return {bytes(alphabet[c] for c in token): i for token, i in model["vocab"].items()
            if i in known or token in alphabet}


def second_pieces(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """Bytes of a SentencePiece model's pieces, by id."""
    return [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode()
            for i in range(model.get_piece_size()) for p in [model.id_to_piece(i)]]


def _packed(ids, n_ids: int) -> bytes:
    return np.asarray(ids, np.min_scalar_type(n_ids - 1)).tobytes()


def _unpacked(column: pa.BinaryArray, n_ids: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of some texts, and how many each text has."""
    kind = np.dtype(np.min_scalar_type(n_ids - 1))
    ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1] // kind.itemsize
    ids = np.frombuffer(column.buffers()[2] or b"", kind)[ends[0]:ends[-1]]
    return ids.astype(np.int64), np.diff(ends)


def _encoded(documents: DataFrame, files, lengths) -> DataFrame:
    """Ids of both tokenizers for each text, ``a`` and ``b``, packed; none where the bytes differ."""
    n_first, n_second = map(len, lengths)

    def start():
        first, second = files.value
        first = tiktoken.Encoding("first", pat_str=SPLIT, mergeable_ranks=first_pieces(first), special_tokens={})
        second = sentencepiece.SentencePieceProcessor(model_proto=second)
        pieces = second_pieces(second)

        def encode(text: str):
            b = second.encode(text, num_threads=1) if text else []
            whole = " " + text
            if not text or b"".join([pieces[i] for i in b]) != whole.encode():
                return b"", b""
            return _packed(first.encode_to_numpy(whole, disallowed_special=()), n_first), _packed(b, n_second)

        return encode

    return map_texts(documents, start, "a binary, b binary")


@dataclass
class Aligned:
    """Texts aligned together: their tokens, and their links in the order of the texts.

    ``size_a``, ``size_b`` and ``links`` are the numbers of tokens and links of each text.  The other
    arrays have a value for each link: its code, whether its tokens end with it, and its group.
    """

    a: np.ndarray
    b: np.ndarray
    size_a: np.ndarray
    size_b: np.ndarray
    links: np.ndarray
    codes: np.ndarray
    on_a: np.ndarray
    on_b: np.ndarray
    group: np.ndarray

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sums of links' values for each text."""
        return np.diff(np.r_[0, np.cumsum(values)][np.r_[0, np.cumsum(self.links)]])


def token_lengths(first: str, second: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The number of bytes of each token, by id, for both tokenizers."""
    pieces = first_pieces(first)
    lengths = np.zeros(max(pieces.values()) + 1, np.int64)
    lengths[list(pieces.values())] = list(map(len, pieces))
    return lengths, np.array([len(p) for p in second_pieces(sentencepiece.SentencePieceProcessor(model_proto=second))])


def _aligned(batches, lengths):
    """Rows of encoded texts, in parts of a bounded number of tokens, and their alignment."""
    length_a, length_b = lengths
    for batch in batches:
        tokens = np.cumsum(pc.binary_length(batch.column("a")).to_numpy()) // 2
        cuts = np.flatnonzero(np.diff(tokens // TOKENS, prepend=0)) if len(tokens) else []
        for low, high in zip([0, *cuts], [*cuts, batch.num_rows]):
            if low == high:
                continue
            rows = batch.slice(low, high - low)
            a, size_a = _unpacked(rows.column("a"), len(length_a))
            b, size_b = _unpacked(rows.column("b"), len(length_b))
            end_a, end_b = np.cumsum(length_a[a]), np.cumsum(length_b[b])
            # A flag for each byte with a token's end; counts of flags before a byte number the tokens.
            at_a, at_b = np.zeros((2, end_a[-1] + 1 if len(a) else 1), bool)
            at_a[end_a] = at_b[end_b] = True
            ends = np.flatnonzero(at_a | at_b)
            on_a, on_b = at_a[ends], at_b[ends]
            codes = a[np.cumsum(on_a) - on_a] * ID + b[np.cumsum(on_b) - on_b]
            group = np.cumsum(on_a & on_b) - (on_a & on_b)
            last = np.r_[-1, np.flatnonzero(on_a)][np.cumsum(size_a)]  # each text's last link
            yield rows, Aligned(a, b, size_a, size_b, np.diff(last, prepend=-1), codes, on_a, on_b, group)


def _added(pairs: list[np.ndarray], docs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs with their counts added up."""
    pairs, docs = np.concatenate(pairs), np.concatenate(docs)
    order = np.argsort(pairs, kind="stable")
    starts = np.flatnonzero(np.diff(pairs[order], prepend=-1))
    return pairs[order][starts], np.add.reduceat(docs[order], starts) if len(starts) else docs


def _pair_counts(encoded: DataFrame, lengths) -> DataFrame:
    """Pairs and how many of some documents hold them linked, as arrays ``pairs`` and ``docs``."""
    def packed(columns):
        cuts = range(0, len(columns[0]), ROW)
        return pa.RecordBatch.from_arrays([pa.array([x[i:i + ROW] for i in cuts], pa.list_(pa.int64()))
                                           for x in columns], ["pairs", "docs"])

    def run(batches):
        pairs, docs = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for rows, found in _aligned(batches, lengths):
            text = np.repeat(np.arange(rows.num_rows), found.links)
            once = np.unique(text * np.int64(ID * ID) + found.codes) % (ID * ID)
            pairs.append(once)
            docs.append(np.ones(len(once), np.int64))
            if sum(map(len, pairs)) > PAIRS_HELD:
                pairs, docs = ([x] for x in _added(pairs, docs))
                if len(pairs[0]) > PAIRS_HELD // 2:
                    yield packed((pairs[0], docs[0]))
                    pairs, docs = [pairs[0][:0]], [docs[0][:0]]
        yield packed(_added(pairs, docs))

    return encoded.select("a", "b").mapInArrow(run, "pairs array<long>, docs array<long>")


def _sum_vectors(rows: pd.DataFrame) -> pd.DataFrame:
    return rows[:1].assign(counts=[np.sum(np.stack(rows["counts"]), 0)])


def _dense_counts(spark: SparkSession, counted: DataFrame, numbered) -> np.ndarray:
    """The summed count of each pair, by its number in the perfect hash."""
    def run(batches):
        pairs = numbered.value
        total = np.zeros(-(-len(pairs) // ROW) * ROW, np.int64)
        for batch in batches:
            keys, docs = (batch.column(i).flatten().to_numpy() for i in (0, 1))
            number = pairs.numbers(keys)
            np.add.at(total, number[number >= 0], docs[number >= 0])
        if total.any():
            rows = list(total.reshape(-1, ROW))
            lane = TaskContext.get().partitionId() // FAN_IN
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(rows)), pa.int64()), pa.array([lane] * len(rows), pa.int64()),
                 pa.array(rows, pa.list_(pa.int64()))], ["part", "lane", "counts"])

    schema = "part long, lane long, counts array<long>"
    vectors = counted.mapInArrow(run, schema)
    for level in (["part", "lane"], ["part"]):
        vectors = vectors.groupBy(*level).applyInPandas(_sum_vectors, schema)
    total = np.zeros(-(-len(numbered.value) // ROW) * ROW, np.int64)
    for part, counts in vectors.select("part", "counts").toLocalIterator():
        total[part * ROW:(part + 1) * ROW] = counts
    return total[:len(numbered.value)]


def _ranges(distinct: DataFrame, pairs: int) -> list[tuple[int, int]]:
    """Ranges of first ids with at most ``pairs`` pairs, or one id, in each."""
    sizes = distinct.groupBy(F.expr(f"pair div {ID}").alias("id")).count().orderBy("id").collect()
    ranges, held = [], pairs + 1
    for row in sizes:
        if held + row["count"] > pairs:
            ranges.append([row["id"], row["id"]])
            held = 0
        ranges[-1][1] = row["id"] + 1
        held += row["count"]
    return [tuple(r) for r in ranges] or [(0, 1)]


def _group_hashes(found: Aligned, names: pa.StringArray, n_first: int) -> list[str]:
    """The hash of each text's groups; ``names`` has every id followed by each of its separators."""
    group_a, group_b = found.group[found.on_a], found.group[found.on_b]
    # A token's place: those of its own side before it and those of the other side before its group's part.
    before_a, before_b = (np.cumsum(np.r_[0, np.bincount(g)]) for g in (group_a, group_b))
    place_a = np.arange(len(found.a)) + before_b[group_a]
    place_b = np.arange(len(found.b)) + before_a[group_b + 1]
    codes = np.empty(len(place_a) + len(place_b), np.int64)
    codes[place_a] = 2 * found.a + found.on_b[found.on_a]
    codes[place_b] = 2 * (found.b + n_first) + found.on_a[found.on_b]
    text = names.take(pa.array(codes))
    offsets, data = np.frombuffer(text.buffers()[1], np.int32), memoryview(text.buffers()[2] or b"")
    cuts = offsets[np.r_[0, np.cumsum(found.size_a + found.size_b)]].tolist()
    # Without the separator behind the last group.
    return [hashlib.sha256(data[i:j - 1]).hexdigest() if i < j else "" for i, j in zip(cuts, cuts[1:])]


def _look_up(encoded: DataFrame, lengths, numbered, counts) -> DataFrame:
    """Each document's figures, with ``n_best`` and ``count_sum`` over the numbered pairs."""
    def run(batches):
        pairs, count = numbered.value, np.r_[counts.value, 0]  # the last for pairs without number
        first = (pairs.keys // np.uint64(ID)).astype(np.int64)
        n_first, n_second = map(len, lengths)
        top = np.full(n_first, -1)
        np.maximum.at(top, first, counts.value)
        names = pa.array([f"{i}{end}" for n, ends in ((n_first, ",|"), (n_second, ",;")) for i in range(n) for end in ends])
        for rows, found in _aligned(batches, lengths):
            linked = count[pairs.numbers(found.codes)]
            figures = [found.size_a, found.size_b, found.sums(found.on_a & found.on_b), found.links,
                       found.sums(linked == top[found.codes // ID]), found.sums(linked)]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), *(pa.array(x, pa.int64()) for x in figures),
                 pa.array(_group_hashes(found, names, n_first), pa.string())], ["doc_id", *FIGURES, "groups_sha256"])

    return encoded.mapInArrow(run, f"doc_id long, {', '.join(f'{c} long' for c in FIGURES)}, groups_sha256 string")


def align_tokenizers(documents: DataFrame, first: str, second: bytes, pairs: int = PAIRS) -> DataFrame:
    """Align the tokens of ``first`` (JSON of a byte-level tokenizer) over a space and the text
    with those of ``second`` (a SentencePiece model that puts the space there itself).

    Returns for each row of ``documents`` (``doc_id``, ``text``): the numbers of tokens ``n_a`` and
    ``n_b``, of groups and of links; ``n_best``, the links whose pair is in more documents than any
    other pair of the same first id, ties included; ``count_sum``, the documents of each link's pair
    summed over links; and ``groups_sha256``, the hash of the groups as text (``a1,a2|b1;a3|b2``).

    NULL and empty texts, and texts that ``second`` doesn't give back byte for byte, have no
    tokens: all zeros and an empty hash.  (Byte-level tokenizers give all texts back.)  Repeated rows are documents of their own.
    """
    spark = documents.sparkSession
    files = spark.sparkContext.broadcast((first, second))
    lengths = token_lengths(first, second)
    encoded = saved(_encoded(documents, files, lengths), "token_pairs")
    counted = saved(_pair_counts(encoded, lengths), "token_pairs")
    distinct = saved(counted.select(F.explode("pairs").alias("pair")).distinct(), "token_pairs")
    result = None
    for low, high in _ranges(distinct, pairs):
        keys = distinct.where((F.col("pair") >= low * ID) & (F.col("pair") < high * ID)).toPandas()["pair"]
        numbered = spark.sparkContext.broadcast(PerfectHash(np.sort(keys.to_numpy(np.int64)).astype(np.uint64)))
        counts = spark.sparkContext.broadcast(_dense_counts(spark, counted, numbered))
        found = _look_up(encoded, lengths, numbered, counts)
        if result is None:
            result = found
            continue
        # Documents of equal id and groups have equal tokens, and so equal sums.
        same = ["doc_id", "groups_sha256"]
        more = found.select(F.struct(*same).alias("_same"), F.col("n_best").alias("_best"),
                            F.col("count_sum").alias("_sum")).dropDuplicates(["_same"])
        result = (result.join(more, F.struct(*same).eqNullSafe(F.col("_same")), "left")
                  .withColumns({"n_best": F.col("n_best") + F.col("_best"),
                                "count_sum": F.col("count_sum") + F.col("_sum")}).select(result.columns))
    return result


def read_tokenizers(folder: str | None = None) -> tuple[str, bytes]:
    """Both tokenizers' files; by default from the folder in TOKENIZER_DIR."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with (open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as first,
          open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as second):
        return first.read(), second.read()


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the byte-level tokenizer and the SentencePiece model over all of ``documents``."""
    return align_tokenizers(read_table(spark, data_dir, "documents"), *read_tokenizers())
