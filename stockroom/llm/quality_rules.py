"""Rule-based document quality: repetition, and divergence from a language's usual text.

The share of each character class and of each common word in a document is compared with
that of its language by Jensen-Shannon distance.  The language is that of the common words it
holds most of.  The reference of a language is counted over all documents of the corpus that
pass the basic rules.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.llm.texts import map_texts, read_table, saved, word_hashes

#: Common words of each language.  The languages share some of them.
COMMON_WORDS = {
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als",
    "en": "the of and to in a is that for it as was with be by on not he his but",
    "es": "de la que el en y a los se del las un por con no una su para es al",
    "fr": "de la le et les des en un du une que est pour qui dans a par plus pas au",
}
LANGUAGES = tuple(COMMON_WORDS)
#: Language of a text that holds no common word.  Its characters are compared with all texts, and
#: its words with the language that comes nearest, unless it is written in another script.
UNKNOWN = "none"
#: Symbols that clean prose hardly holds.
SYMBOLS = "#*$%&|<>"
CLASSES = ("lower", "upper", "digit", "space", "mark", "symbol", "other")
#: Largest distances (0 to 1) of a clean document, and the least sizes for which they count.
MOST_CLASS_DISTANCE, LEAST_CHARACTERS = 0.28, 200
MOST_WORD_DISTANCE, LEAST_WORDS = 0.28, 100


def _class_of_bytes() -> np.ndarray:
    """Class of each byte; letters beyond ASCII count as lower case, once for each byte."""
    kinds = np.full(256, CLASSES.index("other"))
    for c in range(256):
        s = chr(c)
        if c > 127 or s.islower():
            kinds[c] = 0
        elif s.isupper():
            kinds[c] = 1
        elif s.isdigit():
            kinds[c] = 2
        elif s.isspace():
            kinds[c] = 3
        elif s in ".,;:!?'\"()-":
            kinds[c] = 4
        elif s in SYMBOLS:
            kinds[c] = 5
    return kinds


def _measures():
    """Function from a UTF-8 text to its counts."""
    hashes, kinds = word_hashes(), _class_of_bytes()
    listed = [np.array([hashes[w.encode()] for w in COMMON_WORDS[x].split()], np.uint64) for x in LANGUAGES]
    order = [np.argsort(x) for x in listed]
    steps = [np.uint64(0x9E3779B97F4A7C15 * k % 2**64) for k in (1, 3, 5)]

    def common(h: np.ndarray, language: int) -> np.ndarray:
        words, places = listed[language], order[language]
        at = places[np.minimum(np.searchsorted(words, h, sorter=places), len(words) - 1)]
        counts = np.bincount(at[words[at] == h], minlength=len(words))
        return np.append(counts, len(h) - counts.sum())

    def repeated(h: np.ndarray) -> int:
        """Words inside three-word windows that the text holds twice or more."""
        if len(h) < 4:
            return 0
        windows = sum(h[i : len(h) - 2 + i] * steps[i] for i in range(3))
        _, which, counts = np.unique(windows, return_inverse=True, return_counts=True)
        twice = counts[which] > 1
        inside = np.zeros(len(h), bool)
        for i in range(3):
            inside[i : len(h) - 2 + i] |= twice
        return int(inside.sum())

    def measure(text: bytes):
        words = text.split()
        letters = np.frombuffer(text, np.uint8)
        by_byte = np.bincount(letters, minlength=256)
        points = len(letters) - int(by_byte[128:192].sum())
        spaces = int(by_byte[9:14].sum() + by_byte[32])
        h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
        seen, copies = set(), 0
        for line in text.split(b"\n"):
            if line in seen:
                copies += 1
            elif line.strip():
                seen.add(line)
        lower = np.fromiter(map(hashes.__getitem__, text.lower().split()), np.uint64, len(words))
        found = [common(lower, i) for i in range(len(LANGUAGES))]
        totals = [c[:-1].sum() for c in found]
        language = int(np.argmax(totals))
        symbols = int(sum(by_byte[ord(c)] for c in SYMBOLS))
        return (len(words), points - spaces, symbols, copies, repeated(h),
                LANGUAGES[language] if totals[language] else UNKNOWN, len(text),
                np.bincount(kinds, by_byte, len(CLASSES)), found[language].astype(float))

    return measure


def _distance(one: str, one_total: str, other: str, other_total: str, n: int) -> Column:
    """Jensen-Shannon distance of two arrays of ``n`` counts, read as shares of their totals."""
    share = lambda name, total: [F.get(name, F.lit(i)) / F.col(total) for i in range(n)]
    total = F.lit(0.0)
    for p, q in zip(share(one, one_total), share(other, other_total)):
        for x in (p, q):
            total = total + F.when(x > 0, x * F.log2(2 * x / (p + q))).otherwise(0.0)
    return F.sqrt(F.greatest(F.lit(0.0), total / 2))


def quality_rules(documents: DataFrame) -> DataFrame:
    """Apply the rules to every whole text; one row for each row of ``documents``.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` (fewer than 50 words, or more than half of them in
    repeated three-word windows), ``kept``, ``language``, ``class_distance`` and
    ``word_distance``.  A distance is NULL, and does not count against a document, if the
    document is too short for it or if no reference exists; the words of texts in other scripts
    than Latin have none.  NULL and empty texts fail.
    """
    schema = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
              "language string, n_bytes long, classes array<double>, words array<double>")
    counts = saved(map_texts(documents, _measures, schema, binary=True), "quality_rules")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counts = counts.withColumn("base_failed", failed)
    n_words = len(COMMON_WORDS["en"].split()) + 1
    add = lambda name, n: F.array(*(F.sum(F.get(name, F.lit(i))) for i in range(n)))
    usual = (counts.where(~F.col("base_failed") & (F.col("language") != UNKNOWN)).rollup("language")
             .agg(add("classes", len(CLASSES)).alias("usual_classes"), add("words", n_words).alias("usual_words"),
                  F.sum("n_bytes").alias("usual_bytes"), F.sum("n_words").alias("usual_n_words"))
             .withColumn("language", F.coalesce("language", F.lit(UNKNOWN))))
    # To a text of other words only, the language with the largest share of them is the nearest.
    others = F.get("usual_words", F.lit(n_words - 1)) / F.col("usual_n_words")
    nearest = F.max(F.when(F.col("language") != UNKNOWN, F.struct(others, "usual_words", "usual_n_words"))).over(
        Window.partitionBy())
    usual = usual.withColumn("_nearest", nearest).withColumns({
        c: F.when(F.col("language") == UNKNOWN, F.col("_nearest")[c]).otherwise(F.col(c))
        for c in ("usual_words", "usual_n_words")}).drop("_nearest")
    long_enough = F.col("n_bytes") >= LEAST_CHARACTERS
    # Bytes that only continue a character: one or two for each letter of scripts other than Latin.
    continued = F.col("n_bytes") - F.col("word_chars") - F.get("classes", F.lit(CLASSES.index("space")))
    other_script = (F.col("language") == UNKNOWN) & (2 * continued > F.col("word_chars"))
    # One row for each language in COMMON_WORDS and one for all.
    compared = (counts.join(F.broadcast(usual), "language", "left")
                .withColumn("class_distance", F.when(F.get("usual_classes", F.lit(0)).isNotNull() & long_enough, _distance(
                    "classes", "n_bytes", "usual_classes", "usual_bytes", len(CLASSES))))
                .withColumn("word_distance", F.when(
                    F.col("usual_words").isNotNull() & (F.col("n_words") >= LEAST_WORDS) & ~other_script, _distance(
                    "words", "n_words", "usual_words", "usual_n_words", n_words))))
    usual_text = (F.coalesce(F.col("class_distance") <= MOST_CLASS_DISTANCE, F.lit(True))
                  & F.coalesce(F.col("word_distance") <= MOST_WORD_DISTANCE, F.lit(True)))
    return compared.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & usual_text).alias("kept"), "language", "class_distance", "word_distance")


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality rules over ``documents``."""
    return quality_rules(read_table(spark, data_dir, "documents"))
