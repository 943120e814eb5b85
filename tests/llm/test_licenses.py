import re
import time

from linkqa.llm import licenses


def words(text):
    return re.findall(r"[0-9]+(?:\.[0-9]+)*|[a-z]+", re.sub(r"([0-9])\.0\b", r"\1", text.lower()))


def likeness(a, b):
    a, b = (set(zip(w, w[1:])) for w in (a, b))
    return 2 * len(a & b) / (len(a) + len(b)) if a or b else 0.0


def expected(text, name):
    """The likeness of the part most like a licence's templates, of all parts with the same version."""
    own, best = words(text), 0.0
    for template in (words(t) for n, t in licenses.TEMPLATES if n == name):
        version = {w for w in template if w[0].isdigit()}
        parts = (own[i:j] for i in range(len(own)) for j in range(i + 2, len(own) + 1))
        best = max([best, *(likeness(part, template) for part in parts if version <= set(part))])
    return best


def found(df):
    out = {}
    for r in df.collect():
        out.setdefault(r.doc_id, {})[r.license] = r.likeness
    return out


def test_templates_and_changed_notices(spark):
    texts = [t for _, t in licenses.TEMPLATES]
    texts += [t.replace("\n", " ").replace("License", "Licence", 1) for t in texts]
    texts += [f"Some words first.\n\n{t}\n\nAnd some after." for t in texts[:9]]
    texts += ["", "the the the", "RELEASED under -- the MIT license!\nLicensed under CC BY-SA 4.0"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = found(licenses.find_licenses(df))
    assert all(score == expected(t, n) for i, t in enumerate(texts) if len(t) < 130 for n, score in got.get(i, {}).items())
    assert all(got[i] == {name: 1.0} for i, (name, _) in enumerate(licenses.TEMPLATES))
    first = 2 * len(licenses.TEMPLATES)
    assert all(got[first + i] == {name: 1.0} for i, (name, _) in enumerate(licenses.TEMPLATES[:9]))
    assert [set(got.get(len(texts) - 3 + i, {})) for i in range(3)] == [set(), set(), {"MIT", "CC-BY-SA-4.0"}]


def test_notices_within_lines_and_comments():
    known = licenses.Templates(licenses.TEMPLATES)
    assert known.find(b"Please send us patches. Released under the MIT License. See the website for more.") == {"MIT": 1.0}
    mit = next(t for n, t in licenses.TEMPLATES if n == "MIT" and t.startswith("Permission"))
    assert known.find(("/*\n * Copyright\n *\n * " + mit.replace("\n", "\n * ") + "\n *\n * No warranty.\n */").encode()) == {"MIT": 1.0}


def test_neighbouring_licenses_are_told_apart():
    gnu = """This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as
        published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."""
    cc = "This work is licensed under a Creative Commons Attribution-{} 4.0 International License."
    notices = {
        gnu.format("library", "Lesser General", "3"): "LGPL-3.0-or-later",
        gnu.format("library", "Lesser General", "2.1"): "LGPL-2.1-or-later",
        gnu.format("program", "Affero General", "3"): "AGPL-3.0-or-later",
        gnu.format("program", "General", "2"): "GPL-2.0-or-later",
        cc.format("ShareAlike"): "CC-BY-SA-4.0",
        cc.format("NoDerivatives"): "CC-BY-ND-4.0",
        "It is licensed under the terms of the BSD license.": "BSD",
    }
    known = licenses.Templates(licenses.TEMPLATES)
    assert {t: list(known.find(t.encode())) for t in notices} == {t: [name] for t, name in notices.items()}


def test_common_notices():
    texts = {
        "SPDX-License-Identifier: MIT": {"MIT"}, "# SPDX-License-Identifier: GPL-2.0-or-later": {"GPL-2.0-or-later"},
        "SPDX-License-Identifier: (MIT OR Apache-2.0)": {"MIT", "Apache-2.0"}, "It is MIT licensed.": {"MIT"},
        "The MIT License (MIT)": {"MIT"}, "Licensed under either of Apache License, Version 2.0 or MIT license at your option": {"Apache-2.0", "MIT"},
        "This is free and unencumbered software released into the public domain.": {"Unlicense"},
        "Released under the zlib License.": {"Zlib"}, "Licensed under the Boost Software License, Version 1.0.": {"BSL-1.0"},
        "Licensed under the Eclipse Public License, Version 2.0.": {"EPL-2.0"}, "CC0 1.0 Universal": {"CC0-1.0"},
        "This is not released under the MIT License.": set(), "This project is not licensed under the terms of the MIT license.": set(),
        "A kit, a hit and a license to be.": set(),
    }
    known = licenses.Templates(licenses.TEMPLATES)
    assert {t: set(known.find(t.encode())) for t in texts} == texts


def test_very_many_notices_in_a_text():
    """Time grows with the length, not with its square."""
    known, notice = licenses.Templates(licenses.TEMPLATES), b"Released under the MIT License. Some other words here. "
    started = time.process_time()
    assert known.find(notice * 100_000) == {"MIT": 1.0}
    assert time.process_time() - started < 120


def test_corpus(spark, small):
    got = found(licenses.document_licenses(spark, small))
    for doc_id, text in spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect():
        named = "icensed under" in text or "MIT License" in text
        assert bool(got.get(doc_id)) == named


def test_odd_rows(odd_docs, repeated_docs, no_docs):
    for docs in (odd_docs, repeated_docs, no_docs):
        assert licenses.find_licenses(docs).isEmpty()
