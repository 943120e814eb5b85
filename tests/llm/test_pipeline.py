import corpus_pipeline
from linkqa.llm.support import tokenizer_file


def test_stages_over_a_corpus(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, small))
        assert docs.columns == columns, name
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] == counts[3]
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(tokenizer_file("byte_bpe_50k.json"))
    want = sorted((r.doc_id, library.encode(r.text).ids) for r in docs.select("doc_id", "text").collect())
    assert sorted((r.doc_id, r.ids) for r in corpus_pipeline.encode_texts(spark, docs, small).collect()) == want


def test_odd_documents(spark, odd_docs, repeated_docs, no_docs, small):
    for docs in (odd_docs, repeated_docs, no_docs):
        for name, stage in corpus_pipeline.STAGES[1:-1]:
            docs = corpus_pipeline.stored(stage(spark, docs, small))
            assert docs.columns == no_docs.columns, name
