from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from linkqa.llm import mixing


def expected_targets(sizes):
    """Share out by weight, and share what is above a limit again."""
    names = sorted((s for s in sizes if s is not None), key=str.encode) + [s for s in sizes if s is None]
    weight = {s: (1, 2, 3)[i % 3] for i, s in enumerate(names)}
    target, rest, full = dict.fromkeys(names, 0.0), float(sum(sizes.values())), set()
    while rest > 1e-9:
        able = [s for s in names if s not in full]
        total = sum(weight[s] for s in able)
        for s in able:
            target[s] += rest * weight[s] / total
        rest = 0.0
        for s in able:
            if target[s] >= 3 * sizes[s]:
                rest, target[s] = rest + target[s] - 3 * sizes[s], 3.0 * sizes[s]
                full.add(s)
    return target


def check(docs, rows):
    sizes, taken, largest = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in rows:
        sizes[r.source] += r.size
        taken[r.source] += r.copies * r.size
        largest[r.source] = max(largest[r.source], r.size)
        assert 0 <= r.copies <= 3
    want = expected_targets(sizes)
    for r in rows:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
    for s in sizes:
        assert abs(taken[s] - want[s]) <= largest[s] / 2 + 1e-6
    assert len(rows) == docs.count()


def test_corpus(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    rows = mixing.mix(docs).collect()
    check(docs, rows)
    assert {r.doc_id: r.size for r in rows} == {r[0]: len((r[1] or "").encode().split()) for r in docs.select("doc_id", "text").collect()}
    assert sorted(rows) == sorted(mixing.mix(docs.repartition(5)).collect())


def test_small_sources_stop_at_their_limit(spark):
    docs = spark.range(600).selectExpr(
        "id doc_id", "case when id < 3 then 'a' when id < 10 then 'b' when id < 500 then 'c' end source", "repeat('x ', int(id % 9)) text"
    )
    check(docs, mixing.mix(docs).collect())


def test_odd_rows(odd_docs, repeated_docs, no_docs):
    for docs in (odd_docs, repeated_docs, no_docs):
        check(docs, mixing.mix(docs).collect())
        assert mixing.take_mix(docs).columns == docs.columns
    copies = {r.doc_id: r.copies for r in mixing.mix(odd_docs).collect()}
    assert {r[0]: r[1] for r in mixing.take_mix(odd_docs).groupBy("doc_id").count().collect()} == {d: n for d, n in copies.items() if n}


def test_preferred_documents_are_taken_more_often(spark):
    docs = spark.range(4000).selectExpr("id doc_id", "'s' source", "10L size", "if(id % 2 = 0, 3.0, 1.0) liked")
    targets = spark.createDataFrame([("s", 40_000, 20_000.0)], "source string, source_size long, target double")
    rows = mixing.sample_copies(docs, targets, preference_col="liked").collect()
    often, seldom = (sum(r.copies for r in rows if r.doc_id % 2 == i) for i in (0, 1))
    assert often + seldom == 2000 and 2.5 < often / seldom < 3.6
