import pytest

from linkqa.llm import token_counts
from linkqa.llm.support import tokenizer_file


@pytest.fixture(scope="module")
def ranks():
    return token_counts.rank_file("byte_bpe_50k.tiktoken")


def expected(text, spans):
    """Places from another library's character offsets."""
    from tokenizers import Tokenizer

    encoded = Tokenizer.from_str(tokenizer_file("byte_bpe_50k.json")).encode(text)
    out = [0] * len(spans)
    for s, e in encoded.offsets:
        inner = [i for i in range(s, e) if not text[i].isspace()]
        at = inner[0] if inner else s
        for i, (a, b) in enumerate(spans):
            out[i] += a <= at < b
    return out


def test_lines_of_a_corpus(spark, tiny, ranks):
    got = {}
    for r in token_counts.document_line_tokens(spark, tiny).collect():
        got.setdefault(r.doc_id, {})[r.section] = r.n_tokens
    docs = spark.read.parquet(f"{tiny}/documents.parquet").select("doc_id", "text").collect()
    assert got.keys() == {d for d, _ in docs}
    for doc_id, text in docs[:60]:
        spans = token_counts.lines(text)
        assert [got[doc_id][i] for i in range(len(spans))] == expected(text, spans)


def test_word_across_a_boundary_counts_where_it_begins(ranks):
    places, text = token_counts.Places(ranks), "ab hello  é\U0001f600 world"
    assert token_counts.count_in(places(text), text, [(0, 3), (3, 5), (5, len(text))])[:2] == [1, 1]
    assert token_counts.count_in(places("a hello"), "a hello", [(0, 2), (2, 7), (0, 7)]) == [1, 1, 2]


def test_odd_rows(odd_docs, repeated_docs, no_docs, ranks):
    places = token_counts.Places(ranks)
    for docs in (odd_docs, repeated_docs, no_docs):
        total = sum(len(places(r.text or "")) for r in docs.collect())
        assert sum(r.n_tokens for r in token_counts.count_by_section(docs, ranks).collect()) == total


def test_very_long_white_space(ranks):
    """Counted as the whole text gives them in another library."""
    from tokenizers import Tokenizer

    places, whole = token_counts.Places(ranks), Tokenizer.from_str(tokenizer_file("byte_bpe_50k.json"))
    for white in (" " * 1_500_000, "\n" * 1_200_000, " \n\t" * 5_000, "\u3000" * 20_000):
        for text in (white, "a" + white, white + "b", f"a b{white}c d", f"a{white}b{white}c{white}"):
            assert len(places(text)) == len(whole.encode(text, add_special_tokens=False).ids)


def test_fields_of_a_row(spark, ranks):
    rows = spark.createDataFrame([("A title", None, "Some text.", 1), ("", "x", "", 2)], "title string, note string, body string, tokens int")
    out = token_counts.count_by_field(rows, ranks, ["title", "note", "body"])
    assert out.columns == [*rows.columns, "tokens_"]
    assert [r.tokens_ for r in out.collect()] == [{"title": 3, "note": 1, "body": 3}, {"title": 1, "note": 2, "body": 0}]
