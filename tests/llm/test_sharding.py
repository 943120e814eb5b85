import random
import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from linkqa.llm import sharding


def check_slots(rows, shards):
    slots = defaultdict(list)
    for shard, slot in rows:
        slots[shard].append(slot)
    sizes = [len(slots[s]) for s in range(shards)]
    assert max(sizes) - min(sizes) <= 1 and set(slots) <= set(range(shards))
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())


def test_corpus(spark, small):
    docs = {r[0]: r[1] for r in spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect()}
    rows = sharding.document_shards(spark, small).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {
        d: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for d, t in docs.items()
    }
    check_slots([(r.shard, r.slot) for r in rows], 16)
    together = defaultdict(set)
    for r in rows:
        together[docs[r.doc_id]].add(r.shard)
    assert all(len(s) == 1 for s in together.values())


def test_large_group_fills_few_shards(spark):
    docs = spark.range(400).select("id", F.when(F.col("id") < 130, F.array(F.lit("hot"))).otherwise(F.array(F.col("id").cast("string"))).alias("links"))
    rows = sharding.assign_shards(docs, "links", shards=8).collect()
    check_slots([(r.shard, r.slot) for r in rows], 8)
    assert len({r.shard for r in rows if r.id < 130}) == 3


def test_small_groups_stay_together_beside_a_large_one(spark):
    """One group fills a shard and part of another; 100 pairs have room beside it."""
    links = ["hot"] * 250 + [str(i // 2) for i in range(200)] + [None] * 150
    random.Random(4).shuffle(links)
    docs = spark.createDataFrame([(i, [x]) for i, x in enumerate(links)], "id long, links array<string>")
    rows = sharding.assign_shards(docs, "links", shards=3, rounds=4).collect()
    check_slots([(r.shard, r.slot) for r in rows], 3)
    groups = defaultdict(set)
    for r in rows:
        groups[links[r.id]].add(r.shard)
    assert sum(len(s) > 1 for link, s in groups.items() if link not in ("hot", None)) <= 1


def test_chain_is_cut_less_than_at_random(spark):
    docs = spark.range(300).selectExpr("id", "array(id div 3, (id + 1) div 3 + 1000) links")
    rows = {r.id: r.shard for r in sharding.assign_shards(docs, "links", shards=4).collect()}
    assert Counter(rows.values()) == {s: 75 for s in range(4)}
    near = [(i, i + 1) for i in range(299)]
    assert sum(rows[a] != rows[b] for a, b in near) < 0.75 * 0.75 * len(near)  # three quarters of what chance gives


def test_odd_rows_all_come_back(odd_docs, repeated_docs, no_docs):
    for docs in (odd_docs, repeated_docs, no_docs):
        linked = docs.select("*", F.when(F.col("text") != "one", F.array("text", F.lit(None))).alias("links"))
        out = sharding.assign_shards(linked, "links", shards=5)
        assert out.columns[:-2] == docs.columns
        assert out.select(*docs.columns[:5]).exceptAll(docs.select(*docs.columns[:5])).isEmpty() and out.count() == docs.count()
        check_slots([(r[-2], r[-1]) for r in out.collect()], 5)


def test_columns_with_clashing_names(spark):
    rows = [(i, i // 2, "r", i) for i in range(40)]
    df = spark.createDataFrame(rows, "before long, link long, _range string, row long").withColumn("links", F.array("link")).drop("link")
    out = sharding.assign_shards(df, "links", shards=4)
    assert out.columns == ["before", "_range", "row", "shard", "slot"]
    assert sorted((r.before, r._range, r.row) for r in out.collect()) == [(i, "r", i) for i in range(40)]
