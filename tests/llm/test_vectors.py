import math
import random

from linkqa.llm import vectors

SCHEMA = "vec_id long, embedding array<float>, rank string, shard int"


def expected(rows, every, k):
    usable = [
        (i, [math.floor(256 * x) for x in v]) for i, v in rows
        if i is not None and v and all(x is not None and math.isfinite(x) for x in v)
    ]
    out = set()
    for q, a in {(q, tuple(a)) for q, a in usable if q % every == 0}:
        scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in usable if i != q and len(a) == len(b))
        out |= {(q, r, i, -s) for r, (s, i) in enumerate(scores[:k], 1)}
    return out


def check(spark, rows, every=5, k=5):
    df = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], SCHEMA)
    got = [tuple(r) for r in vectors.nearest(df, every, k).collect()]
    kept = [(r.vec_id, r.embedding) for r in df.collect()]
    assert len(got) == len(set(got)) and set(got) == expected(kept, every, k)


def test_many_shards_and_ties(spark, monkeypatch):
    monkeypatch.setattr(vectors, "SHARD", 90)
    monkeypatch.setattr(vectors, "LEAF", 8)
    monkeypatch.setattr(vectors, "BLOCK", 20)
    monkeypatch.setattr(vectors, "PAGE", 2)
    rnd = random.Random(2)
    rows = [(i, [rnd.gauss(0, 0.2) for _ in range(6)]) for i in range(400)]
    rows += [(i, [0.25, -0.25, 0.5, 0.0, 0.0, 0.125]) for i in range(400, 600)]
    check(spark, rows)


def test_odd_vectors(spark):
    rows = [
        (0, None), (5, []), (10, [1.0, None]), (15, [1.0, float("nan")]), (20, [float("inf"), 1.0]), (25, [1.0, 2.0]),
        (30, [1.0, 2.0, 3.0]), (None, [1.0, 2.0]), (31, [-1.0, 0.5]), (32, [1.0, 2.0]), (35, [3e5, -2e5]), (36, [0.0, 0.0]),
        (-5, [1e-9, -1e-9]), (40, [1.0]),
    ]
    check(spark, rows)
    check(spark, [])


def test_repeated_queries_and_ids(spark):
    rows = [(i, [i / 9, 1 - i / 7, (i % 5) / 4]) for i in range(30)]
    check(spark, rows)
    df = spark.createDataFrame([(i, v, "x", 1) for i, v in [*rows, rows[10], (10, [3.0, 1.0, 2.0])]], SCHEMA)
    got = [tuple(r) for r in vectors.nearest(df, 10, 5).where("query_id = 10").collect()]
    assert sorted(r[1] for r in got) == [1, 1, 2, 2, 3, 3, 4, 4, 5, 5]


def test_numbers_beyond_a_double(spark):
    check(spark, [(i, [1e5 + i, 3e5 - i, 1.0 / (i + 1)]) for i in range(40)])


def test_corpus(spark, tiny):
    rows = [tuple(r) for r in spark.read.parquet(f"{tiny}/embeddings.parquet").select("vec_id", "embedding").collect()]
    assert {tuple(r) for r in vectors.nearest_embeddings(spark, tiny).collect()} == expected(rows, 50, 5)
