import struct
import zlib

import numpy as np
import pytest

from linkqa.llm import token_files
from linkqa.llm.support import tokenizer_file
from linkqa.session import fresh_path


@pytest.fixture(scope="module")
def tokenizer():
    return tokenizer_file("word_bpe_49k.json")


@pytest.fixture(scope="module")
def library(tokenizer):
    from tokenizers import Tokenizer

    return Tokenizer.from_str(tokenizer)


@pytest.mark.parametrize("ids", [[], [0], [255, 256, 65535, 65536, 2**24, 2**32 - 1, 7], list(range(0, 90_000, 13)), [300] * 1025])
def test_any_token_is_found_alone(ids):
    f = token_files.TokenFile(token_files.pack(np.array([3, 9]), np.array([len(ids), 0]), np.array(ids, "<u4")))
    assert f.all().tolist() == ids == [f[i] for i in range(len(ids))]
    assert f.doc_ids.tolist() == [3, 9] and f.starts.tolist() == [0, len(ids), len(ids)]
    with pytest.raises(IndexError):
        f[len(ids)]


def test_words_encode_as_in_whole_texts(tokenizer, library):
    encode = token_files.WordIds(tokenizer, most_words=100)
    for c in map(chr, [*range(0x300), 0x301, 0x3A3, 0x3C2, 0x130, 0x2003, 0x2028, 0x212B, 0x4E00, 0x1F600]):
        for t in (f"A{c}b,{c}", f" {c}", f"x {c}{c} 12{c}", f"IT'S{c}'LL e{c}"):
            assert np.frombuffer(encode(t), "<u4").tolist() == library.encode(t, add_special_tokens=False).ids, repr(t)


def expected(docs, library, end):
    at, out = 0, []
    for doc_id, text in sorted(docs):
        ids = library.encode(text or "", add_special_tokens=False).ids + end
        out.append((doc_id, at, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))))
        at += len(ids)
    return out


def test_corpus(spark, tiny, library):
    docs = spark.read.parquet(f"{tiny}/documents.parquet").select("doc_id", "text").collect()
    assert sorted(map(tuple, token_files.document_token_files(spark, tiny).collect())) == expected(docs, library, [2])


def test_odd_documents_in_many_files(spark, odd_docs, tokenizer, library):
    path = fresh_path(spark, "token-files-test")
    token_files.write_token_files(odd_docs, path, tokenizer, tokens_per_file=50)
    assert spark.read.format("binaryFile").load(path).count() > 5
    got = sorted(map(tuple, token_files.read_token_files(spark, path).collect()))
    assert got == expected(odd_docs.select("doc_id", "text").collect(), library, [])


def test_repeated_missing_and_no_rows(spark, repeated_docs, no_docs, tokenizer):
    path = fresh_path(spark, "token-files-test")
    named = repeated_docs.where("doc_id is not null")
    token_files.write_token_files(named, f"{path}/a", tokenizer)
    assert token_files.read_token_files(spark, f"{path}/a").count() == named.count()
    token_files.write_token_files(no_docs, f"{path}/b", tokenizer)
    assert token_files.read_token_files(spark, f"{path}/b").isEmpty()
    with pytest.raises(Exception, match="no id"):
        token_files.write_token_files(repeated_docs, f"{path}/c", tokenizer)
