"""Secrets in texts: known forms and strings of high entropy.

Three patterns find assignments such as ``token = "..."``, access keys and long hexadecimal
numbers.  Besides, a window slides over every long run of key characters.  Its Shannon
entropy follows from character counts that change by one character in and one out at each
step.  Windows that look random for their class of characters are secrets, unless the run is
of a kind that is known to be harmless.
"""

from __future__ import annotations

import re
from math import log2

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.texts import map_texts, read_table

#: Kinds in the order in which spans with equal start are listed.
KINDS = ("assign", "access", "hex", "entropy")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_KEYWORD = re.compile(r"passw(?:or)?d|secret|token|api_?key", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")

WINDOW = 20
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % WINDOW)
#: Least entropy in bits a character of a window, by the characters of the whole run.  Runs of
#: letters only are words; in no class do they count.
CLASSES = (
    ("hexadecimal", re.compile(r"(?=.*[0-9])(?=.*[A-Fa-f])(?:[0-9a-f]+|[0-9A-F]+)"), 2.9),
    ("one case and digits", re.compile(r"(?=(?:.*[0-9]){3})(?=.*[A-Za-z])(?:[0-9a-z+/_=-]+|[0-9A-Z+/_=-]+)"), 3.6),
    ("both cases and digits", re.compile(r"(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])[A-Za-z0-9+/_=-]+"), 3.8),
)
#: Harmless runs: UUIDs, times and dates, file paths and names made of words, and alphabets.
ALLOWED = re.compile(
    r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
    r"|[0-9T:_-]+Z?"
    r"|/?(?:[A-Za-z]+[0-9]{0,4}[/_=-])+[A-Za-z]*[0-9]{0,4}/?"
    r"|.*(?:0123456789|abcdefghij|ABCDEFGHIJ).*")
#: Steps of a path that are made of words and numbers.
_STEP = re.compile(r"(?:[A-Za-z]*[0-9]*[_=-])*[A-Za-z]*[0-9]*")
#: An e-mail address: what stands before the @, from the last of ``_STOPS`` on, and its host.
_STOPS = re.compile(r"""[\s<>()\[\]{},;"'|]""")
_MAILBOX = re.compile(r"(?:(?:e-?)?mail(?:to)?[:=])?[A-Za-z0-9._%+-]{1,64}", re.I | re.A)
_HOST = re.compile(r"@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}")


def entropy_spans(run: str, least: float, window: int = WINDOW) -> list[tuple[int, int]]:
    """Parts of ``run`` covered by windows with at least ``least`` bits a character."""
    terms = [0.0] + [n * log2(n) for n in range(1, window + 1)]
    counts: dict[str, int] = {}
    total = 0.0  # sum of n * log2(n); the entropy is log2(window) - total / window
    spans: list[tuple[int, int]] = []
    most = (log2(window) - least) * window + 1e-9
    for i, c in enumerate(run):
        n = counts.get(c, 0)
        total += terms[n + 1] - terms[n]
        counts[c] = n + 1
        start = i + 1 - window
        if start > 0:
            old = run[start - 1]
            n = counts[old]
            total += terms[n - 1] - terms[n]
            counts[old] = n - 1
        if start >= 0 and total <= most:
            if spans and spans[-1][1] >= start:
                spans[-1] = (spans[-1][0], i + 1)
            else:
                spans.append((start, i + 1))
    return spans


def _in_address(text: str, end: int) -> bool:
    """Whether an e-mail address has its @ at ``end``; ``user:password@host`` is none."""
    return bool(_HOST.match(text, end) and _MAILBOX.fullmatch(_STOPS.split(text[max(0, end - 100) : end])[-1]))


def _stretches(run: str) -> list[tuple[int, str]]:
    """Parts of a run to measure, with their places.

    A run with letters of one case may be the path of a web address, which is cut at steps
    made of words and numbers.  All other steps stay together, as keys can hold / and +.
    """
    if not ("/" in run or "+" in run) or run not in (run.lower(), run.upper()):
        return [(0, run)]
    found, start, at = [], 0, 0
    for step in re.split("[/+]", run):
        if _STEP.fullmatch(step):
            found.append((start, run[start : max(start, at - 1)]))
            start = at + len(step) + 1
        at += len(step) + 1
    return [x for x in [*found, (start, run[start:])] if len(x[1]) >= WINDOW]


def secret_spans(text: str) -> list[tuple[str, int, int]]:
    """All secrets of a text as (kind, start, end), in order; end is exclusive.

    The three known forms are found leftmost first without overlap, each kind for itself.
    Spans of different kinds may overlap.
    """
    found = []
    if _KEYWORD.search(text):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    for m in _CANDIDATE.finditer(text):
        if ALLOWED.fullmatch(m[0]) or text[m.end() : m.end() + 1] == "@" and _in_address(text, m.end()):
            continue
        for at, run in _stretches(m[0]):
            least = next((bits for _, form, bits in CLASSES if form.fullmatch(run)), None)
            if least is not None and not ALLOWED.fullmatch(run):
                at += m.start()
                found += [("entropy", at + a, at + b) for a, b in entropy_spans(run, least)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def redacted(text: str, mask: str = "[secret]") -> str:
    """The text with every secret, or group of overlapping ones, replaced by ``mask``."""
    parts, done = [], 0
    for _, start, end in secret_spans(text):
        if start >= done:
            parts += [text[done:start], mask]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def scan_secrets(documents: DataFrame) -> DataFrame:
    """Secrets of every whole text: ``doc_id`` and ``spans``, an array of (kind, start, end).

    Places count code points.  NULL and empty texts have none.  Repeated rows are scanned each.
    """
    def start():
        names = ("kind", "start", "end")
        return lambda text: ([dict(zip(names, s)) for s in secret_spans(text)],)

    return map_texts(documents, start, "spans array<struct<kind: string, start: long, end: long>>")


def redact_secrets(documents: DataFrame) -> DataFrame:
    """``documents`` with all secrets in ``text`` replaced; other columns and NULL texts stay."""
    @F.pandas_udf("string")
    def clean(texts):
        return texts.map(redacted, na_action="ignore")

    return documents.withColumn("text", clean(F.col("text").cast("string"))).select(documents.columns)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of each document: counts by known form, and all spans as text."""
    spans = scan_secrets(read_table(spark, data_dir, "documents"))
    known = F.filter("spans", lambda s: s["kind"] != "entropy")
    listed = lambda c: F.array_join(F.transform(c, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return spans.select(
        "doc_id", *(number(k).alias(f"n_{k}") for k in KINDS[:3]),
        F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
