"""License notices in texts by patience alignment with known notices.

Words that occur once in a stretch of text and once in a notice are anchors.  The longest run
of anchors in the same order in both is kept, and the gaps between them are aligned in the same
way.  The share of the notice's words that find a partner is its coverage.
"""

from __future__ import annotations

import re
from bisect import bisect_left

from pyspark.sql import DataFrame, SparkSession

from stockroom.llm.texts import WordTable, map_texts, read_table

_PROGRAM = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the *GNU {} as published by the Free Software Foundation, either version *{} of the License, "
    "or (at your option) any later version.")
_OPENING = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met:")
_CLAUSES = _OPENING + (
    " Redistributions of source code must retain the "
    "above copyright notice, this list of conditions and the following disclaimer. Redistributions in "
    "binary form must reproduce the above copyright notice, this list of conditions and the following "
    "disclaimer in the documentation and/or other materials provided with the distribution.")
_NO_ENDORSEMENT = (
    " *Neither the name of the copyright holder nor the names of its contributors may be used "
    "to *endorse or promote products derived from this software without specific prior written permission.")


def _gnu(name: str, version: str) -> tuple[str, ...]:
    marked = name.replace(" ", " *").removesuffix("*License") + "License"
    return (f"This work is licensed under the *GNU *{marked}, version *{version}.",
            _PROGRAM.format(f"*{marked}", version))


def _creative_commons() -> dict[str, tuple[str, ...]]:
    kinds = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
             "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
             "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
    return {f"CC-{kind}-{version}": (
        f"Licensed under *CC *{kind} *{version}.",
        f"This work is licensed under a *Creative *Commons *{name} *{version} International License.")
        for kind, name in kinds.items() for version in ("2.0", "2.5", "3.0", "4.0")}


#: Notices by SPDX identifier, as authors put them into texts.  The words marked with * tell the
#: license from others: a notice without one of them is not of this license.
NOTICES = {
    "AGPL-3.0": _gnu("Affero General Public License", "3"),
    "Apache-2.0": (
        "Licensed under the *Apache License, Version *2.0.",
        "Licensed under the *Apache License, Version *2.0 (the \"License\"); you may not use this file "
        "except in compliance with the License.",
    ),
    "Artistic-2.0": ("Released under the *Artistic License *2.0.",),
    "BSD-2-Clause": (
        "Released under the *BSD *2-Clause License.", "Released under the *BSD *2 *Clause License.", _CLAUSES),
    "BSD-3-Clause": (
        "Released under the *BSD *3-Clause License.", "Released under the *BSD *3 *Clause License.",
        _CLAUSES + _NO_ENDORSEMENT),
    "BSD-4-Clause": (
        "Released under the *BSD *4-Clause License.",
        _CLAUSES + " All *advertising materials mentioning features or use of this software must display the "
        "following *acknowledgement: This product includes software developed by the organization." + _NO_ENDORSEMENT),
    # The opening that all these licenses share does not tell which one it is.
    "BSD": (_OPENING,),
    "BSL-1.0": ("Distributed under the *Boost Software License, Version *1.0.",),
    **_creative_commons(),
    "CC0-1.0": ("Released under *CC0 *1.0.",),
    "EPL-1.0": ("Released under the *Eclipse Public License, version *1.0.",),
    "EPL-2.0": ("Released under the *Eclipse Public License, version *2.0.",),
    "GPL-2.0": _gnu("General Public License", "2"),
    "GPL-3.0": _gnu("General Public License", "3"),
    "ISC": (
        "Released under the *ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
        "fee is hereby granted, provided that the above copyright notice and this permission notice appear "
        "in all copies.",
    ),
    "LGPL-2.1": _gnu("Lesser General Public License", "2.1"),
    "LGPL-3.0": _gnu("Lesser General Public License", "3"),
    "MIT": (
        "Released under the *MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
        "and associated documentation files (the \"Software\"), to deal in the Software without restriction",
    ),
    "MPL-2.0": (
        "Released under the *Mozilla Public License, version *2.0.",
        "This Source Code Form is subject to the terms of the *Mozilla Public License, v. *2.0.",
    ),
    "Unlicense": (
        "Released under the *Unlicense.",
        "This is free and *unencumbered software released into the public domain.",
    ),
    "Zlib": ("Released under the *zlib License.",),
}


def short_forms(name: str) -> list[str]:
    """Tags and phrases that state a license by its identifier."""
    names = [name, f"{name}-only", f"{name}-or-later"] if "GPL" in name else [name]
    forms = [f"*SPDX-License-Identifier: *{x}" for x in names] + [f"*{x} *licensed." for x in names]
    # Before a mere word, such as MIT, "license" says too little.
    return forms + [f"*License: *{x}" for x in names if any(map(str.isdigit, x))]


LEAST_COVERAGE = 0.8
_EDGES = ".,;:!?\"'()[]{}<>#*$%&|"


#: Version numbers, which people write as 3, 3.0, v3 or v3.0.
_VERSION = re.compile(r"v?([0-9]+(?:\.[0-9]+)*?)(?:\.0)?")


def _plain(word: str) -> str:
    word = word.lower().strip(_EDGES)
    version = _VERSION.fullmatch(word)
    return version[1] if version else word


def _increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Longest part of pairs, sorted by their first place, whose second places increase."""
    tops: list[int] = []  # last second place of the best run of each length
    ends: list[int] = []
    before = [-1] * len(pairs)
    for i, (_, b) in enumerate(pairs):
        k = bisect_left(tops, b)
        before[i] = ends[k - 1] if k else -1
        tops[k:k + 1], ends[k:k + 1] = [b], [i]
    chain, i = [], ends[-1] if ends else -1
    while i >= 0:
        chain.append(pairs[i])
        i = before[i]
    return chain[::-1]


def align(text: list[str], notice: list[str]) -> list[tuple[int, int]]:
    """Places (in text, in notice) of matching words, increasing in both."""
    matched, open_parts = [], [(0, len(text), 0, len(notice))]
    while open_parts:
        a, b, c, d = open_parts.pop()
        while a < b and c < d and text[a] == notice[c]:
            matched.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == notice[d - 1]:
            b, d = b - 1, d - 1
            matched.append((b, d))
        if a == b or c == d:
            continue
        once: dict[str, list[int]] = {}
        for i in range(a, b):
            once.setdefault(text[i], []).append(i)
        there: dict[str, list[int]] = {}
        for i in range(c, d):
            there.setdefault(notice[i], []).append(i)
        anchors = _increasing(sorted((p[0], there[w][0]) for w, p in once.items()
                                     if len(p) == 1 and len(there.get(w, ())) == 1))
        matched += anchors
        if anchors:
            edges = [(a - 1, c - 1), *anchors, (b, d)]
            open_parts += [(x + 1, y, u + 1, v) for (x, u), (y, v) in zip(edges, edges[1:])]
    return sorted(matched)


def _names_it(text: list[str], notice: list[str], marks: set[int], matched: list[tuple[int, int]]) -> bool:
    """Whether the words that tell the license are matched, the version without another before it."""
    if not marks <= {c for _, c in matched}:
        return False
    return not any(c in marks and notice[c][0].isdigit() and any(w[:1].isdigit() for w in text[before + 1 : a])
                   for (before, _), (a, c) in zip(matched, matched[1:]))


def notice_finder(least: float = LEAST_COVERAGE):
    """Function from a text to its notices: (license, coverage, first word, end word)."""
    notices = []
    for name, texts in NOTICES.items():
        for words in map(str.split, [*texts, *short_forms(name)]):
            notices.append((name, [_plain(w) for w in words], {i for i, w in enumerate(words) if w[0] == "*"}))
    vocabulary = {w for _, words, _ in notices for w in words}
    plain = WordTable(_plain)

    def find(text: str):
        words = [plain[w] for w in text.split()]
        places: dict[str, list[int]] = {}
        for i, w in enumerate(words):
            if w in vocabulary:
                places.setdefault(w, []).append(i)
        found = set()
        for name, notice, marks in notices:
            if any(notice[i] not in places for i in marks) or sum(w in places for w in notice) < least * len(notice):
                continue
            # A notice with enough coverage holds each marked word, and one of any few others; the rarest serve.
            spare = 1 if marks else int(len(notice) - least * len(notice)) + 1
            rare = sorted((len(places.get(notice[i], ())), i) for i in marks or range(len(notice)))[:spare]
            # An exact copy starts at the first of these places, one with other words in it maybe earlier.
            starts = {max(0, p - i - early) for _, i in rare for p in places.get(notice[i], ())
                      for early in (0, len(notice) // 4)}
            for start in starts:
                part = words[start : start + len(notice) + len(notice) // 2 + 1]
                matched = align(part, notice)
                if len(matched) >= least * len(notice) and _names_it(part, notice, marks, matched):
                    first, end = start + matched[0][0], start + matched[-1][0] + 1
                    found.add((-len(matched), end - first, len(notice), first, end, name))
        # Of notices on the same words, the one that explains more of them, then the tighter one.
        result: list[tuple] = []
        used = bytearray(len(words))
        for matches, _, length, first, end, name in sorted(found):
            if not any(used[first:end]):
                used[first:end] = b"\x01" * (end - first)
                result.append((name, -matches / length, first, end))
        return sorted(result, key=lambda x: x[2])

    return find


def scan_licenses(documents: DataFrame, least: float = LEAST_COVERAGE) -> DataFrame:
    """License notices of every whole text: ``doc_id`` and ``notices``.

    ``notices`` is an array of (license, coverage, start, end) in the order of the text; start
    and end count words.  All notices that do not overlap are listed, also of the same license.
    NULL and empty texts have none.  Repeated rows are scanned each.
    """
    def start():
        find = notice_finder(least)
        names = ("license", "coverage", "start", "end")
        return lambda text: ([dict(zip(names, x)) for x in find(text)],)

    return map_texts(documents, start,
                     "notices array<struct<license: string, coverage: double, start: long, end: long>>")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices of each document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
