"""Licence notices in texts, by likeness to templates.

Every stretch of a text's words is compared with licence templates by the Dice coefficient of
their sets of word bigrams: twice the number in common, divided by the sum of both numbers. The
words that tell licences apart (name, version, variant) must agree as well. Only texts that have
one of a template's rarest bigrams can be like it, so most texts are passed over quickly.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkqa.llm.support import table, utf8

LEAST_LIKENESS = 0.8

_GNU = [
    ("GPL", "General", "2.0"), ("GPL", "General", "3.0"), ("LGPL", "Library General", "2.0"), ("LGPL", "Lesser General", "2.1"),
    ("LGPL", "Lesser General", "3.0"), ("AGPL", "Affero General", "3.0"),
]
_NAMED = [
    ("MIT", "MIT License"), ("ISC", "ISC License"), ("BSD", "BSD License"), ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"), ("Apache-2.0", "Apache License, Version 2.0"),
    ("MPL-2.0", "Mozilla Public License, Version 2.0"), ("EPL-1.0", "Eclipse Public License, Version 1.0"),
    ("EPL-2.0", "Eclipse Public License, Version 2.0"), ("BSL-1.0", "Boost Software License, Version 1.0"), ("Zlib", "zlib License"),
    *((f"{short}-{v}", f"GNU {kind} Public License, version {v}") for short, kind, v in _GNU),
    *((f"{short}-{v}-or-later", f"GNU {kind} Public License, version {v} or later") for short, kind, v in _GNU),
]
_NOTICES = ["Released under the {}.", "Licensed under the {}.", "This project is licensed under the terms of the {}."]
_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public
    License as published by the Free Software Foundation, either version {} of the License"""
_CC = [
    ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
]
_CC_VERSIONS = [("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"), ("2.0", "Generic")]
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
    list of conditions and the following disclaimer in the documentation and/or other materials provided with the
    distribution."""

#: Notices by which a text names its licence, licence texts that are short enough to be quoted
#: whole, and the headings of long ones.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice shall be included in all copies
        or substantial portions of the Software."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0"""),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-or-later", """This program is free software: you can redistribute it and/or modify it under the terms of the
        GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or
        (at your option) any later version."""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
        MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
    ("BSD-2-Clause", _BSD),
    ("BSD-3-Clause", _BSD + """ Neither the name of the copyright holder nor the names of its contributors may be used to endorse
        or promote products derived from this software without specific prior written permission."""),
    ("MIT", "MIT License (MIT)"), ("MIT", "MIT licensed"), ("BSD", "BSD licensed"), ("Apache-2.0", "Apache 2.0 licensed"),
    ("GPL-2.0", "Licensed under the GPLv2."), ("GPL-3.0", "Licensed under the GPLv3."), ("LGPL-3.0", "Licensed under the LGPLv3."),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Zlib", """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held
        liable for any damages arising from the use of this software."""),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    *((name, notice.format(title)) for name, title in _NAMED for notice in _NOTICES),
    *((f"{short}-{v}", _GNU_NOTICE.format(kind, v)) for short, kind, v in _GNU),
    *((f"{short}-{v}-or-later", _GNU_NOTICE.format(kind, v) + ", or (at your option) any later version.") for short, kind, v in _GNU),
    *((f"CC-{short}-{v}", f"Licensed under CC {short} {v}.") for short, _ in _CC for v, _ in _CC_VERSIONS),
    *(
        (f"CC-{short}-{v}", f"This work is licensed under a Creative Commons {title} {v} {area} License.")
        for short, title in _CC for v, area in _CC_VERSIONS
    ),
]

TEMPLATES += [(name, f"SPDX-License-Identifier: {name}") for name in dict.fromkeys(n for n, _ in TEMPLATES)]

#: A licence identifier that leaves a choice or names several, and what follows its first.
_SEVERAL = re.compile(rb"(spdx-license-identifier:)[ \t(]*([\w.+-]+)((?:[ \t()]+(?:or|and)[ \t(]+[\w.+-]+)+)", re.IGNORECASE)
_NEXT = re.compile(rb"[ \t()](?:or|and)[ \t(]+([\w.+-]+)", re.IGNORECASE)
#: The same in prose, with a choice of two.
_EITHER = re.compile(rb"under\s+either\s+(?:of\s+)?(?:the\s+)?([^;]{3,80}?)\s+or\s+(?:the\s+)?", re.IGNORECASE)
_WORD, _ZERO = re.compile(rb"\d+(?:\.\d+)*|[^\W\d_]+|[\x80-\xff]+"), re.compile(rb"(?<=\d)\.0(?![\d.]*\d)")

#: Words that tell licences apart, with what they stand for. A number counts after one of them
#: or of _VERSION, or before "clause". A notice with "not" is none, unless the template has it too.
_MARKS = {
    b"mit": "mit", b"isc": "isc", b"bsd": "bsd", b"apache": "apache", b"mozilla": "mpl", b"mpl": "mpl", b"gnu": "gnu",
    b"lesser": "lesser", b"affero": "affero", b"cc": "cc", b"creative": "cc", b"sa": "sa", b"sharealike": "sa", b"alike": "sa",
    b"nc": "nc", b"noncommercial": "nc", b"commercial": "nc", b"nd": "nd", b"noderivatives": "nd", b"noderivs": "nd",
    b"gpl": "gnu", b"gplv": "gnu", b"lgpl": "gnu lesser", b"lgplv": "gnu lesser", b"agpl": "gnu affero", b"agplv": "gnu affero",
    b"eclipse": "epl", b"epl": "epl", b"boost": "bsl", b"bsl": "bsl", b"zlib": "zlib", b"not": "not", b"never": "not",
    b"derivatives": "nd", b"endorse": "endorse", b"later": "later", b"under": "under",
}
_DENIALS = {b"not", b"never"}
_VERSION = {b"version", b"v", b"license", b"licence", b"by", b"attribution"}


def words(text: bytes) -> list[bytes]:
    """Lower-case words and version numbers; 2.0 is 2. Several licences in one notice get a notice each."""
    if b"dentifier:" in text:
        text = _SEVERAL.sub(lambda m: b" ; ".join(m[1] + b" " + x for x in [m[2], *_NEXT.findall(m[3])]), text)
    if b"either" in text:
        text = _EITHER.sub(rb"under the \1; licensed under the ", text)
    return _WORD.findall(_ZERO.sub(b"", text.lower()))


def marks(part: list[bytes], after: list[bytes] = []) -> set[str]:
    """What names the licence, its version and variant in some words. Of the words ``after``
    them only "or (any) later" counts."""
    found = {mark for w in part if w in _MARKS for mark in _MARKS[w].split()}
    for before, word, then in zip([b"", *part], part, [*part[1:], b""]):
        if word[:1].isdigit() and (before in _MARKS or before in _VERSION or then == b"clause"):
            found.add(word.decode())
        if word == b"library" and before == b"gnu":
            found.add("lesser")
    if after[:1] == [b"or"] and b"later" in after:
        found.add("later")
    return found


class Templates:
    def __init__(self, templates: list[tuple[str, str]], least: float = LEAST_LIKENESS):
        self._least = least
        self._templates = []
        for name, text in dict.fromkeys(templates):
            own = words(text.encode())
            self._templates.append((name, set(zip(own, own[1:])), marks(own)))
        often = Counter(p for _, pairs, _ in self._templates for p in pairs)
        # a part that is like enough lacks so few bigrams that it has one of these
        self._rare: dict[tuple[bytes, bytes], list[int]] = defaultdict(list)
        for k, (_, pairs, _) in enumerate(self._templates):
            lacks = int(len(pairs) * (2 - 2 * least) / (2 - least) + 1e-9)
            for p in sorted(pairs, key=lambda p: (often[p], -len(p[0] + p[1]), p))[: lacks + 1]:
                self._rare[p].append(k)
        self._rare_pairs = set(self._rare)

    def find(self, text: bytes) -> dict[str, float]:
        """The licences that a text names, with the likeness of the part most like each."""
        own = words(text)
        grams = list(zip(own, own[1:]))
        different = set(grams)
        near = {k for p in different & self._rare_pairs for k in self._rare[p]}
        matches = [m for k in near for m in self._matches(k, own, grams)]
        found: dict[str, float] = {}
        taken: list[str | None] = [None] * len(grams)
        # where parts overlap, the one that explains most words names the licence
        for common, score, name, start, end in sorted(matches, key=lambda m: (-m[0], -m[1], m[2:])):
            if {None, name}.issuperset(taken[start : end + 1]):
                taken[start : end + 1] = [name] * (end + 1 - start)
                found[name] = max(score, found.get(name, 0.0))
        return found

    def _matches(self, k: int, own: list[bytes], grams: list[tuple[bytes, bytes]]) -> list[tuple[int, float, str, int, int]]:
        """The parts of a text that are like a template and agree in what tells licences apart."""
        name, pairs, wanted = self._templates[k]
        if len(pairs.intersection(grams)) < self._least / (2 - self._least) * len(pairs) - 1e-9:
            return []
        most = len(pairs) * (2 - self._least) / self._least
        likely = []
        for start in (i for i, p in enumerate(grams) if p in pairs):
            seen, common = set(), 0
            for end in range(start, min(len(grams), start + 2 * int(most) + 2)):
                p = grams[end]
                if p not in seen:
                    seen.add(p)
                    common += p in pairs
                    if len(seen) > most:
                        break
                    score = 2 * common / (len(pairs) + len(seen))
                    if p in pairs and score >= self._least:
                        likely.append((common, score, name, start, end))
        chosen, used = [], bytearray(len(grams))
        for m in sorted(likely, key=lambda m: (-m[1], m[3])):
            start, end = m[3], m[4]
            denied = _DENIALS.intersection(own[max(0, start - 2) : start])
            if not (used[start] or used[end] or denied) and marks(own[start : end + 2], own[end + 2 : end + 9]) == wanted:
                used[start : end + 1] = b"\1" * (end + 1 - start)
                chosen.append(m)
        return chosen


def find_licenses(
    docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, least: float = LEAST_LIKENESS,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """doc_id, license and likeness (of the part most like it) for each licence in each text.

    Texts without a notice, null and empty ones among them, give no row. Every row of ``docs`` is
    scanned for itself, so repeated rows give repeated results.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Templates(templates, least)
        for b in batches:
            rows, names, scores = [], [], []
            for i, text in enumerate(utf8(b.column(1))):
                best = known.find(text)
                for name in sorted(best):
                    rows.append(i)
                    names.append(name)
                    scores.append(best[name])
            yield pa.RecordBatch.from_arrays(
                [b.column(0).take(pa.array(rows, pa.int64())), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                names=["doc_id", "license", "likeness"],
            )

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(run, "doc_id long, license string, likeness double")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licences that documents name."""
    return find_licenses(table(spark, root, "documents"))
