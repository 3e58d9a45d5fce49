"""Token alignment and perfect hashing against brute-force versions."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
import sentencepiece
from tokenizers import Tokenizer

from stockroom.llm import token_alignment
from stockroom.llm.perfect_hash import PerfectHash


def test_perfect_hash_numbers_members_and_knows_others():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**62, 50_000)).astype(np.uint64)
    members, others = keys[::2], keys[1::2]
    numbered = PerfectHash(members)
    assert sorted(numbered.numbers(members)) == list(range(len(members)))
    assert (numbered.numbers(others) == -1).all()
    assert (PerfectHash(members[:0]).numbers(others) == -1).all()


def _expected(texts):
    """Whole texts encoded by the libraries, with links from all pairs of byte ranges."""
    first, second = token_alignment.read_tokenizers()
    first, second = Tokenizer.from_str(first), sentencepiece.SentencePieceProcessor(model_proto=second)
    first.encode_special_tokens = True
    letters = token_alignment.byte_level_alphabet()
    names = {i: t for t, i in first.get_vocab().items()}
    found = []
    for text in texts:
        whole = (" " + text).encode() if text else b""
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        cut_a = [bytes(letters[c] for c in names[i]) for i in a]
        cut_b = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()
                 for i in b for p in [second.id_to_piece(i)]]
        if not text or b"".join(cut_a) != whole or b"".join(cut_b) != whole:
            found.append(([], [], [], ""))
            continue
        ends_a, ends_b = np.cumsum([len(x) for x in cut_a]), np.cumsum([len(x) for x in cut_b])
        starts_a, starts_b = ends_a - [len(x) for x in cut_a], ends_b - [len(x) for x in cut_b]
        links = [(a[i], b[j]) for i in range(len(a))
                 for j in np.nonzero((starts_b < ends_a[i]) & (ends_b > starts_a[i]))[0]]
        groups, low = [], 0
        for end in sorted(set(ends_a) & set(ends_b)):
            groups.append("|".join(",".join(str(i) for i, e in zip(ids, ends) if low < e <= end)
                                   for ids, ends in ((a, ends_a), (b, ends_b))))
            low = end
        found.append((a, b, links, ";".join(groups)))
    docs = Counter(pair for x in found for pair in set(x[2]))
    top = Counter()
    for (one, _), n in docs.items():
        top[one] = max(top[one], n)
    return [(len(a), len(b), len(groups.split(";")) if groups else 0, len(links),
             sum(docs[x] == top[x[0]] for x in links), sum(docs[x] for x in links),
             hashlib.sha256(groups.encode()).hexdigest() if groups else "") for a, b, links, groups in found]


@pytest.mark.parametrize("pairs", [token_alignment.PAIRS, 400])
def test_alignment_equals_brute_force(spark, pairs):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet")
    texts = pq.read_table(path, columns=["text"]).column(0).to_pylist()[:40]
    texts = [t and t[:1500] for t in texts]
    # Made-up odd texts: white space of all kinds, special strings, markers and rare characters.
    texts += [None, "", " ", "  ", "a", " a", "a ", "a  b   c", "a\n b \n c\t \td  e  f", "\n", "\r\n \r\n x",
              "<|endoftext|> <s> </s> <unk> <0x41>", "under▁score", "it's 'll x's 1234 5a6b", "日本語 テキスト 🙂🙂 é",
              "x" * 5000, "nul\x00l", "same same same", "same same same", "　wide  line \x1c \x85 ﻿ z"]
    rows = [(i % 75, t, "extra", 1) for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_a string, pair int")
    first, second = token_alignment.read_tokenizers()
    found = token_alignment.align_tokenizers(documents, first, second, pairs).collect()
    expected = [(row[0], *x) for row, x in zip(rows, _expected(texts))]
    assert sorted(map(tuple, found)) == sorted(expected)


def test_no_documents(spark):
    documents = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.align_tokenizers(documents, *token_alignment.read_tokenizers()).count() == 0
