import pytest
from pyspark.sql import functions as F

from linkqa.plans import blocks as bp
from linkqa.session import fresh_path
from linkqa.sources import keyed
from linkqa.sources.tables import read_table

SCHEMA, OF_ROW = "id long, at long, v string", (["id"], ["at"])


def _rows(spark, path):
    return sorted(tuple(r) for r in keyed.read_latest(spark, path, SCHEMA, *OF_ROW).collect())


def _merge(spark, path, keys, at, batch):
    keyed.merge_latest(spark.createDataFrame([(k, at, f"v{at}") for k in keys], SCHEMA), path, batch, *OF_ROW)


def test_other_shuffle_partitions_keep_one_current_row(spark):
    path, before = fresh_path(spark, "keyed-test"), spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        _merge(spark, path, range(100), 1, 1)
        spark.conf.set("spark.sql.shuffle.partitions", "5")
        _merge(spark, path, range(50, 120), 2, 2)
        _merge(spark, path, range(100), 1, 3)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert _rows(spark, path) == [(k, 1, "v1") if k < 50 else (k, 2, "v2") for k in range(120)]


def test_stopped_merge_changes_nothing_and_can_run_again(spark):
    path = fresh_path(spark, "keyed-test")
    _merge(spark, path, range(40), 1, 1)
    breaks = spark.range(10).select("id", F.lit(2).alias("at"), F.when(F.col("id") == 9, F.raise_error(F.lit("stopped"))).otherwise("v2").alias("v"))
    with pytest.raises(Exception, match="stopped"):
        keyed.write_batch(breaks, path, 2)
    assert _rows(spark, path) == [(k, 1, "v1") for k in range(40)]
    for _ in range(2):
        _merge(spark, path, range(10), 2, 2)
        assert _rows(spark, path) == [(k, 2, "v2") if k < 10 else (k, 1, "v1") for k in range(40)]
        assert keyed.read_batches(spark, path, SCHEMA).count() == 50


def test_empty_updates_and_missing_table(spark):
    path = fresh_path(spark, "keyed-test")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        _rows(spark, path)
    _merge(spark, path, [], 1, 1)
    assert _rows(spark, path) == []
    _merge(spark, path, [7], 1, 2)
    assert _rows(spark, path) == [(7, 1, "v1")]


def test_deleted_member_stays_deleted_under_other_settings(spark, odd):
    feed, table = read_table(spark, odd, "block_feed"), fresh_path(spark, "keyed-test")
    bp.merge_feed(feed.where("batch_dt >= '2025-01-01'"), table, 1)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        bp.merge_feed(feed, table, 2)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    got, want = bp.read_members(spark, table), bp.current_blocks(spark, odd)
    assert got.count() == want.count() and got.exceptAll(want).isEmpty()
