import hashlib
import os
import re
from collections import defaultdict
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from linkqa.llm import alignment
from linkqa.llm.bpe import pieces
from linkqa.llm.support import tokenizer_file


@pytest.fixture(scope="module")
def models():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return tokenizer_file("byte_bpe_50k.json"), f.read()


@lru_cache
def loaded(models):
    a = Tokenizer.from_str(models[0])
    a.encode_special_tokens = True
    return a, SentencePieceProcessor(model_proto=models[1]), pieces(models[0])


def tokens(models, text):
    """(id, start, end) by each tokenizer, from an encoding of the whole text."""
    a, b, bytes_a = loaded(models)
    ids = [a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)]
    names = [b.id_to_piece(i) for i in ids[1]]
    parts = [
        [bytes_a[i] for i in ids[0]],
        [bytes([int(n[3:5], 16)]) if re.fullmatch("<0x..>", n) else n.replace("▁", " ").encode() for n in names],
    ]
    if not text or any(b"".join(p) != (" " + text).encode() for p in parts):
        return [], []
    return [list(zip(i, [0, *(ends := list(accumulate(map(len, p))))], ends)) for i, p in zip(ids, parts)]


def expected(models, rows):
    docs, count = [], defaultdict(int)
    for i, text in rows:
        a, b = tokens(models, text or "")
        common = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = [
            ([i for i, s, e in a if start <= s and e <= end], [i for i, s, e in b if start <= s and e <= end])
            for start, end in zip([0, *common], common)
        ]
        links = [(x, y) for x, s, e in a for y, t, f in b if s < f and t < e]
        for pair in set(links):
            count[pair] += 1
        docs.append((i, len(a), len(b), groups, links))
    highest = defaultdict(int)
    for (x, _), n in count.items():
        highest[x] = max(highest[x], n)
    out = []
    for i, a, b, groups, links in docs:
        line = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        digest = hashlib.sha256(line.encode()).hexdigest() if line else ""
        best = sum(count[p] == highest[p[0]] for p in links)
        out.append((i, a, b, len(groups), len(links), best, sum(count[p] for p in links), digest))
    return out


def key(row):
    return tuple((x is None, x) for x in row)


def small(docs):
    """The rows whose texts are short enough to compare all their tokens with each other."""
    return docs.where("coalesce(length(text), 0) < 3000")


def check(models, docs):
    got = [tuple(r) for r in alignment.link_counts(docs, *models).collect()]
    assert sorted(got, key=key) == sorted(expected(models, docs.select("doc_id", "text").collect()), key=key)


def test_odd_texts(spark, models, odd_docs, repeated_docs, no_docs):
    check(models, small(odd_docs))
    check(models, small(repeated_docs))
    check(models, no_docs)


def test_white_space_and_foreign_signs(spark, models):
    texts = [
        " ", "  ", "\n", "a\n b", "a \n\n  b\t\tc ", "x▁y and more", "　wide  blank", "áé ﬁ ½", "你好 \U0001f600\U0001f600",
        "<s> </s> <unk> <0x41> <|endoftext|>", "don't  we'll 1234567", "a\x00b \x1c c\x85d", "träum eßen",
    ]
    check(models, spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2))


def test_small_slices_and_forgetting(models, monkeypatch, odd_docs):
    monkeypatch.setattr(alignment, "SLICE", 10)
    monkeypatch.setattr(alignment, "KEPT", 20)
    texts = [r.text or "" for r in small(odd_docs).collect()]
    known = alignment.Tokens(*models)
    for start, own in alignment._slices(pa.array(texts)):
        assert own == texts[start : start + len(own)]
        for ids, found in zip(zip(*(tokens(models, t) for t in own)), known(own)):
            assert [len(x) for x in ids] == found[1].tolist() and [i for x in ids for i, *_ in x] == found[0].tolist()


def test_long_text(spark, models):
    text = "word " * 200_000 + " " * 100_000 + "\n" * 100_000 + "x" * 10_000
    row = alignment.link_counts(spark.createDataFrame([(1, text)], "doc_id long, text string"), *models).first()
    assert row.n_a > 200_000 and row.n_links >= max(row.n_a, row.n_b) and row.n_groups >= 200_000


def test_groups_give_both_encodings(models, odd_docs):
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    for row in alignment.align(odd_docs, *models).collect():
        ids = [[i for i, *_ in t] for t in tokens(models, texts[row.doc_id])]
        assert [[i for g in row.groups for i in g[side]] for side in ("a", "b")] == ids


def test_search_finds_every_rank():
    rng = np.random.default_rng(1)
    for n, m in ((0, 5), (1, 1), (40, 700), (500, 500), (700, 30)):
        a, b = (np.unique(rng.integers(0, 3000, size)) for size in (n, m))
        assert (alignment.gallop(a, b, np.zeros(len(a))) == np.searchsorted(b, a)).all()


def test_corpus(spark, models, tiny):
    docs = small(spark.read.parquet(f"{tiny}/documents.parquet"))
    check(models, docs.limit(60))
    assert alignment.document_alignment(spark, tiny).count() == 200
