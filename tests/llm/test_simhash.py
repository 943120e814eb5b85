import pytest
import xxhash
from pyspark.sql import functions as F

from linkqa.llm import simhash
from linkqa.session import stored


def expected(rows):
    """Fingerprints bit by bit, and groups by comparing all pairs."""
    prints = {}
    for doc_id, text in rows:
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = low.encode().split()
        runs = [words[i : i + 4] for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(b" ".join(r), 42) for r in runs]
        prints[doc_id] = sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))
    group = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if group[a] > group[b] and (prints[a] ^ prints[b]).bit_count() <= 4:
                    group[a], changed = group[b], True
    return {d: (f"{p:016x}", group[d]) for d, p in prints.items()}


def found(docs):
    out = simhash.near_duplicates(stored(simhash.fingerprints(docs)))
    return {r[0]: (f"{r[1] & (1 << 64) - 1:016x}", r[2]) for r in out.collect()}


def test_odd_documents(odd_docs):
    assert found(odd_docs) == expected(odd_docs.select("doc_id", "text").collect())


def test_corpus(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    got = simhash.document_near_duplicates(spark, tiny).collect()
    assert {r[0]: (r[1], r[2]) for r in got} == expected(docs.select("doc_id", "text").collect())


def test_spark_hash_is_the_same(spark):
    assert spark.range(1).select(F.xxhash64(F.lit("a b c d"))).first()[0] % (1 << 64) == xxhash.xxh64_intdigest(b"a b c d", 42)


def test_strips_and_tiles_lose_no_link(spark, monkeypatch):
    import random

    monkeypatch.setattr(simhash, "STRIP", 40)
    monkeypatch.setattr(simhash, "TILE", 8)
    rnd = random.Random(5)
    prints = [rnd.getrandbits(64) - (1 << 63) for _ in range(60)]
    for _ in range(140):
        p = rnd.choice(prints)
        for bit in rnd.sample(range(63), rnd.randint(0, 5)):
            p ^= 1 << bit
        prints.append(p)
    rows = list(enumerate(prints))
    group = dict(rows and ((i, i) for i, _ in rows))
    changed = True
    while changed:
        changed = False
        for a, p in rows:
            for b, q in rows:
                if group[a] > group[b] and ((p ^ q) & (1 << 64) - 1).bit_count() <= 4:
                    group[a], changed = group[b], True
    df = stored(spark.createDataFrame(rows, "doc_id long, fingerprint long"))
    assert {r[0]: r[2] for r in simhash.near_duplicates(df).collect()} == group


def test_repeated_and_missing_ids(repeated_docs):
    out = simhash.near_duplicates(stored(simhash.fingerprints(repeated_docs))).collect()
    assert len(out) == repeated_docs.count()
    assert all(r[2] is not None for r in out if r[0] is not None)


def test_empty(no_docs):
    assert found(no_docs) == {}


def test_one_document_of_each_group_stays(odd_docs, repeated_docs, no_docs):
    groups = expected(odd_docs.select("doc_id", "text").collect())
    kept = simhash.keep_one(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({g for _, g in groups.values()})
    # copies of a row become one; rows without an id all stay
    ids = [r.doc_id for r in simhash.keep_one(repeated_docs).collect()]
    named = [i for i in ids if i is not None]
    assert len(named) == len(set(named)) and ids.count(None) == repeated_docs.where("doc_id is null").count()
    assert simhash.keep_one(no_docs).isEmpty()
