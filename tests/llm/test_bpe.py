import hashlib
import struct

import numpy as np
import pytest

from linkqa.llm import bpe
from linkqa.llm.support import tokenizer_file


@pytest.fixture(scope="module")
def tokenizer():
    return tokenizer_file("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(tokenizer):
    from tokenizers import Tokenizer

    return Tokenizer.from_str(tokenizer)


def test_odd_documents(odd_docs, tokenizer, library):
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    encoded = bpe.encode(odd_docs, tokenizer)
    assert {r.doc_id: r.ids for r in encoded.collect()} == {
        d: library.encode(t, add_special_tokens=False).ids for d, t in texts.items()
    }
    assert {r.doc_id: r.text for r in bpe.decode(encoded, tokenizer).collect()} == texts


def test_white_space_of_every_kind(library):
    for c in map(chr, [*range(0x250), *range(0x1680, 0x1681), *range(0x2000, 0x2070), 0x3000, 0xFEFF]):
        for t in (f"a{c}b", f"a {c} b", f"a{c}{c} b", f".{c}\n{c}b ", f"{c} {c}", f"1{c}'s"):
            words = bpe.WORD.findall(t)
            assert "".join(words) == t
            assert [i for w in words for i in library.encode(w).ids] == library.encode(t).ids


def test_every_id_decodes_as_in_the_library(tokenizer, library):
    pieces = np.array(bpe.pieces(tokenizer), object)
    for i in range(len(pieces)):
        assert bpe.decoded(np.array([i]), pieces).decode() == library.decode([i], skip_special_tokens=False)
    assert bpe.decoded(np.array([64, len(pieces) + 5, -1, 65]), pieces).decode() == library.decode([64, 65])
    cut = library.encode("é\U0001f600 ü").ids
    for s in range(len(cut)):
        for e in range(s, len(cut) + 1):
            assert bpe.decoded(np.array(cut[s:e], int), pieces).decode() == library.decode(cut[s:e], skip_special_tokens=False)


def test_corpus(spark, tiny, library):
    rows = {r[0]: tuple(r[1:]) for r in bpe.document_round_trip(spark, tiny).collect()}
    for doc_id, text in spark.read.parquet(f"{tiny}/documents.parquet").select("doc_id", "text").collect():
        ids = library.encode(text or "", add_special_tokens=False).ids
        back = library.decode(ids, skip_special_tokens=False)
        digests = [hashlib.sha256(x).hexdigest() for x in (struct.pack(f"<{len(ids)}I", *ids), back.encode())]
        assert rows.pop(doc_id) == (len(ids), *digests)
    assert not rows


def test_repeated_missing_and_no_rows(repeated_docs, no_docs, tokenizer):
    assert bpe.encode(repeated_docs, tokenizer).count() == repeated_docs.count()
    assert bpe.encode(no_docs, tokenizer).isEmpty()
