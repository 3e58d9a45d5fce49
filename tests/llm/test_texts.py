"""Operators on single texts: rules, licenses, secrets, tokens, classifiers and mixing."""

from __future__ import annotations

import math
import os
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from stockroom.llm import (
    licenses,
    mixing,
    quality_classifier,
    quality_rules,
    secret_scan,
    sentencepieces,
    token_counts,
    toxicity,
)

TEXTS = "doc_id long, text string, source string, size long, score double"
ODD = [None, "", "  two  gaps ", "a\tb\r\nc", "▁mark", "é🙂漢字", "x" * 50_000, "the end\n" * 300, "\x00nul"]


def _documents(spark, texts, sources=None):
    rows = [(i, t, sources[i] if sources else None, 9, 0.5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, TEXTS)


def test_encoding_equals_the_library(spark):
    model = sentencepieces.read_model()
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    encoded = sentencepieces.encode_texts(_documents(spark, ODD), model)
    for row in sentencepieces.decode_ids(encoded, model).collect():
        assert row.ids == pieces.encode(ODD[row.doc_id] or "")
        assert row.text == pieces.decode(row.ids)


def test_token_counts_equal_the_library(spark):
    pieces = token_counts.vocabulary(sentencepieces.read_model())
    whole = [("<unk>", 0.0), *pieces, *((f"<0x{i:02X}>", -1e9) for i in range(256))]
    unigram = Tokenizer(models.Unigram(whole, unk_id=0, byte_fallback=True))
    for row in token_counts.count_tokens(_documents(spark, ODD), pieces).collect():
        text = ODD[row.doc_id]
        expected = len(unigram.encode("▁" + text.replace(" ", "▁")).ids) if text else 0
        assert row.n_tokens == expected


def test_secrets(spark):
    # Made-up credentials for the test.
    key = "Zk3" + "vQ9xLm2" + "Tr8YwB5nHs4Jd7"
    texts = ["password = 'hunter2hunter2' token: short", "é AKIA" + "ABCDEFGH2345", "0123456789abcdef" * 2,
             f"key {key} end", "unbelievablyLongWordsWithoutAnyDigits", "123e4567-e89b-12d3-a456-426614174000", None]
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in secret_scan.scan_secrets(_documents(spark, texts)).collect()}
    assert found[0] == [("assign", 0, 26)]
    assert found[1] == [("access", 2, 18)]
    assert found[2][0] == ("hex", 0, 32)
    assert found[3] == [("entropy", 4, 4 + len(key))]
    assert found[4] == found[5] == found[6] == []
    clean = {r.doc_id: r.text for r in secret_scan.redact_secrets(_documents(spark, texts)).collect()}
    assert clean[3] == "key [secret] end" and clean[4] == texts[4] and clean[6] is None


def test_secrets_in_addresses_and_paths():
    # Made-up credentials for the test.
    password, token = "Zk3vQ9xLm2" + "Tr8YwB5nHs4Jd7", "4h7k9d2m5p" + "8q3r6t1w0z"
    key = "k3j9x2v/7fq0zp" + "+4m8w1c5vt6/b2n9"
    masked = {
        f"postgres://app:{password}@db": "postgres://app:[secret]@db",
        f"postgres://app:{password}@db.example.com/sales": "postgres://app:[secret]@db.example.com/sales",
        f"see example.com/x/{token} now": "see example.com/x/[secret] now",
        f"https://{token}@example.com": "https://[secret]@example.com",
        f"EXAMPLE.COM/X/{token.upper()}/12": "EXAMPLE.COM/X/[secret]/12",
        f"key {key} end": "key [secret] end",
    }
    assert {text: secret_scan.redacted(text) for text in masked} == masked
    for text in ("write to m4x1n3_b8r6k2_w9t5z7@example.com.", "<mailto:first.m4x1n3b8r6k2w9t5z7q@mail.example.com>",
                 "example.com/news/2024/01/15/1234567/how-to-bake-bread-at-home-2",
                 "example.com/users/123e4567-e89b-12d3-a456-426614174000/orders"):
        assert secret_scan.redacted(text) == text


def test_window_entropy_equals_direct_computation():
    rng = random.Random(1)
    run = "".join(rng.choice("abcdef0123" if i % 60 < 30 else "ab") for i in range(200))
    covered = set()
    for i in range(len(run) - 19):
        part = run[i : i + 20]
        if -sum(part.count(c) / 20 * math.log2(part.count(c) / 20) for c in set(part)) >= 2.5:
            covered |= set(range(i, i + 20))
    spans = secret_scan.entropy_spans(run, 2.5)
    assert covered and {i for a, b in spans for i in range(a, b)} == covered


def test_licenses(spark):
    texts = ["Some words. Released under the MIT License. More words.",
             "This work is licensed under the GNU General Public Licence, version 3.",
             "Licensed under CC BY-NC 4.0.\n" * 2, "the license of the version under this", None]
    found = {r.doc_id: [(n.license, n.start) for n in r.notices]
             for r in licenses.scan_licenses(_documents(spark, texts)).collect()}
    assert found == {0: [("MIT", 2)], 1: [("GPL-3.0", 0)], 2: [("CC-BY-NC-4.0", 0), ("CC-BY-NC-4.0", 5)], 3: [], 4: []}


def test_licenses_are_told_apart():
    find = licenses.notice_finder()
    names = lambda text: [x[0] for x in find(text)]
    gnu = "This work is licensed under the GNU {} License, version {}."
    for text, name in {
        gnu.format("General Public", "2") + " Chapter 3": "GPL-2.0", gnu.format("General Public", "3.0"): "GPL-3.0",
        gnu.format("Lesser General Public", "3"): "LGPL-3.0", gnu.format("Affero General Public", "3"): "AGPL-3.0",
        "Licensed under CC BY-ND 4.0.": "CC-BY-ND-4.0", "Licensed under CC BY 3.0.": "CC-BY-3.0",
        "Released under the ISC License.": "ISC", "Released under the BSD 2-Clause License.": "BSD-2-Clause",
    }.items():
        assert names(text) == [name]
    for text, name in {
        "# SPDX-License-Identifier: Apache-2.0": "Apache-2.0", "License: GPL-3.0-or-later": "GPL-3.0",
        "This project is MIT licensed.": "MIT", licenses.NOTICES["BSD-4-Clause"][1].replace("*", ""): "BSD-4-Clause",
        licenses.NOTICES["BSD"][0]: "BSD",
    }.items():
        assert names(text) == [name]
    assert names("A license to MIT students") == []
    assert names("Released under the Example License.") == names("Licensed under CC BY 9.0.") == []
    for name, notices in licenses.NOTICES.items():
        for notice in notices:
            assert find("Some words. " + notice.replace("*", "") + " More words.") == [(name, 1.0, 2, 2 + len(notice.split()))]
    many = "Released under the MIT License. " + "word " * 50 + "Licensed under CC BY 4.0. "
    assert names(many * 3) == ["MIT", "CC-BY-4.0"] * 3


def test_quality_rules(spark):
    rng = random.Random(2)
    common = quality_rules.COMMON_WORDS["en"].split()
    prose = lambda: " ".join(rng.choice(common) if rng.random() < 0.5 else f"wo{chr(97 + rng.randrange(26))}"
                             f"{chr(97 + rng.randrange(26))}d" for _ in range(200))
    texts = [prose() for _ in range(30)] + ["a b c\n" * 40, "@1 " * 3 + " ".join(f"#{i}%" for i in range(200)), None, ""]
    rows = {r.doc_id: r for r in quality_rules.quality_rules(_documents(spark, texts)).collect()}
    assert all(rows[i].kept for i in range(30))
    repeated = rows[30]
    assert (repeated.n_words, repeated.word_chars, repeated.n_dup_lines, repeated.n_repeat_words) == (120, 120, 39, 120)
    assert repeated.base_failed and not repeated.kept
    assert not rows[31].base_failed and not rows[31].kept and rows[31].n_symbols == 400
    assert rows[32].base_failed and rows[33].n_words == 0


def test_words_of_other_scripts_are_not_compared(spark):
    rng = random.Random(6)
    # Made-up text: English prose, and invented words in Cyrillic and in Latin letters.
    common = quality_rules.COMMON_WORDS["en"].split()
    word = lambda letters: "".join(rng.choice(letters) for _ in range(rng.randint(3, 8)))
    texts = [" ".join(rng.choice([rng.choice(common), word("aeioulmnrst")]) for _ in range(200)) for _ in range(20)]
    texts += [" ".join(word(letters) for _ in range(200)) for letters in ["абвгдежиклмнопрсту"] * 5 + ["bcdfghjklmpqrst"]]
    rows = {r.doc_id: r for r in quality_rules.quality_rules(_documents(spark, texts)).collect()}
    assert all(rows[i].kept for i in range(25)) and rows[24].word_distance is None
    assert not rows[25].kept


def test_texts_without_common_words_are_compared_with_the_nearest_language(spark):
    rng = random.Random(3)
    # Made-up text: invented words, mixed with common ones in two languages.
    word = lambda: "".join(rng.choice("aeioulmnrst") for _ in range(5))
    prose = lambda language, share: " ".join(
        rng.choice(quality_rules.COMMON_WORDS[language].split()) if rng.random() < share else word() for _ in range(300))
    texts = [prose("en", 0.5) for _ in range(20)] + [prose("de", 0.3) for _ in range(20)]
    texts += [prose("en", 0), " ".join(word() for _ in range(90))]
    rows = {r.doc_id: r for r in quality_rules.quality_rules(_documents(spark, texts)).collect()}
    assert all(rows[i].kept for i in range(40))
    assert rows[40].language == "none" and not rows[40].base_failed and not rows[40].kept
    common = {x: [w in quality_rules.COMMON_WORDS[x].split() for t in texts[i:i + 20] for w in t.split()]
              for x, i in (("en", 0), ("de", 20))}
    shares = [1 - sum(c) / len(c) for c in common.values()]
    distance = lambda q: math.sqrt((math.log2(2 / (1 + q)) + q * math.log2(2 * q / (1 + q)) + 1 - q) / 2)
    assert rows[40].word_distance == pytest.approx(min(map(distance, shares)))
    assert rows[41].word_distance is None and rows[41].kept


@pytest.mark.parametrize("query, column, least", [(quality_classifier.document_quality, "quality", 0.95),
                                                   (toxicity.document_toxicity, "toxic", 0.9)])
def test_held_out_accuracy(spark, query, column, least):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = query(spark, folder).join(labels, "doc_id").where("held_out")
    assert scored.agg(F.avg((F.col("predicted") == F.col(column)).cast("double"))).first()[0] >= least


def test_classifiers_without_labels(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for scores in (quality_classifier.quality_scores, toxicity.toxicity_scores):
        found = scores(_documents(spark, ODD), labels, F.lit(False)).collect()
        assert len(found) == len(ODD) and all(0 <= r.score <= 1 for r in found)


def test_mix_meets_its_targets(spark):
    rng = random.Random(4)
    sources = [rng.choice(["a", "a", "a", "b", "c", None]) for _ in range(300)]
    texts = [None if i % 50 == 0 else "w " * rng.randrange(0, 60) for i in range(300)]
    documents = _documents(spark, texts, sources)
    mixed = mixing.mix_sources(documents)
    rows = mixed.collect()
    assert len(rows) == 300 and set(documents.columns) <= set(mixed.columns)
    size = {s: sum(len((t or "").split()) for t, x in zip(texts, sources) if x == s) for s in set(sources)}
    weight, left, target = {"a": 5, "b": 2, "c": 1, None: 5}, sum(size.values()), {}
    while True:
        free = [s for s in size if s not in target]
        share = (left - sum(target.values())) / sum(weight[s] for s in free)
        over = [s for s in free if share * weight[s] > 3 * size[s]]
        if not over:
            break
        target |= {s: 3 * size[s] for s in over}
    target |= {s: share * weight[s] for s in free}
    for s in size:
        own = [r for r in rows if r.source == s]
        assert own[0].target == pytest.approx(target[s])
        assert abs(sum(r.taken for r in own) - target[s]) <= 1
    assert all(r.taken <= 3 * r.size for r in rows)
    read = mixing.training_rows(mixed).collect()
    assert {r.text for r in read} <= set(texts)  # whole texts only
    for s in size:
        words = sum(len((r.text or "").split()) for r in read if r.source == s)
        assert abs(words - target[s]) <= 31  # half of the longest text
    again = mixing.mix_sources(documents.repartition(7)).collect()
    assert {r.doc_id: r.taken for r in again} == {r.doc_id: r.taken for r in rows}
    assert mixing.mix_sources(documents.limit(0)).count() == 0


def test_repeated_readings_follow_the_weights(spark):
    sources = ["a", "b", "c"] * 400
    read = mixing.training_rows(mixing.mix_sources(_documents(spark, ["w " * 20] * 1200, sources))).collect()
    assert [r.position for r in read] == sorted(r.position for r in read)
    total = sum(r.source == "a" for r in read)
    assert total == 750
    # The weight of "a" falls from 6 to 4, so by time t it has given (6 t - t * t) / 5 of its words.
    for t in (0.25, 0.5, 0.75):
        assert sum(r.source == "a" and r.position < t for r in read) == pytest.approx(total * (6 * t - t * t) / 5, abs=2)
    assert {r.source for r in read[-20:]} == {"a", "b", "c"}


def test_toxicity_of_phrases_made_of_everyday_words(spark):
    # Made-up abuse for the test: each of its words also occurs in ordinary texts.
    draw = random.Random(5)
    abuse = ["nobody here would ever miss you", "go away and never come back", "you ruin all that you touch"]
    common = " ".join(abuse).split() + "the cat sat on a green mat near our old house by water".split()

    def text(toxic):
        words = draw.choices(common, k=draw.randint(60, 200))
        for _ in range(3 * toxic):
            words[draw.randrange(len(words)):0] = draw.choice(abuse).split()
        return " ".join(words)

    texts = [text(i % 2) for i in range(400)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, toxic int")
    learnt = toxicity.toxicity_scores(_documents(spark, texts), labels, F.col("doc_id") >= 300)
    scores = {r.doc_id: r.score for r in learnt.collect()}
    assert len(scores) == 400
    assert sum((scores[i] >= 0.5) == i % 2 for i in range(300, 400)) >= 90


def test_toxic_runs_equal_a_plain_count():
    # Made-up insult for the test.
    toxic, ordinary = [b"you utter nitwit"] * 30 + [b"fine words"] * 10, [b"you utter fine words"] * 60
    found = {int(r).to_bytes(toxicity.RUN, "little") for r in toxicity.toxic_runs(toxic, ordinary)}
    runs = {t[i : i + 6] for t in toxic for i in range(len(t) - 5)}
    assert found == {r for r in runs if not any(r in t for t in ordinary)}


def test_toxicity_of_odd_texts(spark):
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, toxic int")
    texts = ["some dull words"] * 40 + ODD
    scores = [r.score for r in toxicity.toxicity_scores(_documents(spark, texts), labels, F.lit(False)).collect()]
    assert len(scores) == len(texts) and all(0 <= s <= 1 for s in scores)
    assert toxicity.toxicity_scores(_documents(spark, []), labels, F.lit(False)).count() == 0
