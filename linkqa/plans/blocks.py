"""Blocking: current block membership, block counters and heavy blocking keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkqa.operators import blocks as bk
from linkqa.session import fresh_path, stored
from linkqa.sources.keyed import read_batches, write_batch
from linkqa.sources.tables import read_table

MEMBER_COLUMNS = [*bk.KEY, "identity_key", "data", "created", "modified"]


def merge_feed(events: DataFrame, table: str, batch: str | int) -> None:
    """Add feed events to the block table at ``table`` as one batch (deletes are kept, so
    late older events cannot revive a key)."""
    write_batch(bk.event_state(events), table, batch)


def read_members(spark: SparkSession, table: str) -> DataFrame:
    states = read_batches(spark, table, bk.STATE_SCHEMA)
    return bk.current_members(bk.merged_state(states)).select(*MEMBER_COLUMNS)


def current_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Which entity belongs to which group now."""
    table = fresh_path(spark, "blocks")
    merge_feed(read_table(spark, root, "block_feed"), table, "all")
    return read_members(spark, table)


def _members(spark: SparkSession, root: str) -> DataFrame:
    return bk.current_members(bk.event_state(read_table(spark, root, "block_feed")))


def block_counters(spark: SparkSession, root: str) -> DataFrame:
    """Per block: member records, distinct parcels and merged parcels."""
    return bk.counters(_members(spark, root))


def malformed_block_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Upsert events whose payload is missing, not a JSON object, or has no parcel."""
    feed = read_table(spark, root, "block_feed").where(F.col("op") == "U")
    return feed.select(*bk.KEY, "batch_dt", bk.payload_problem(F.col("data")).alias("reason")).where(
        F.col("reason").isNotNull()
    )


def largest_blocks(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The ``n`` biggest current blocks (top-n report; each task keeps only n rows)."""
    top = block_counters(spark, root).orderBy(
        F.col("num_records").desc(), "group_id", "group_type"
    ).limit(n)
    w = Window.orderBy(F.col("num_records").desc(), "group_id", "group_type")
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "group_id", "group_type", "num_records"
    )


def block_candidate_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of a side-A and a side-B deed that share current blocks, and how many they share."""
    members = stored(_members(spark, root).select("group_id", "group_type", "entity_id"))
    src = members.where(F.col("entity_id").startswith("A")).withColumnRenamed("entity_id", "src_deed_key")
    tgt = members.where(F.col("entity_id").startswith("B-")).withColumnRenamed("entity_id", "tgt_deed_key")
    pairs = src.join(tgt, ["group_id", "group_type"]).groupBy("src_deed_key", "tgt_deed_key")
    return pairs.agg(F.count(F.lit(1)).alias("shared_blocks"))


def approx_heavy_block_keys(spark: SparkSession, root: str) -> DataFrame:
    """Blocking keys proposing the most candidates, from a one-pass sketch.

    Reports keys with an estimated share of at least 0.15% of all candidates. The sketch
    tracks 10,000 keys, which keeps estimates within 0.03% of all rows of the exact count."""
    keys = read_table(spark, root, "candidate_pairs").where(F.col("block_key").isNotNull())
    top = keys.agg(F.expr("approx_top_k(block_key, 1000, 10000)").alias("top"), F.count(F.lit(1)).alias("rows"))
    found = top.select(F.explode("top").alias("t"), "rows").where(F.col("t.count") >= 0.0015 * F.col("rows"))
    return found.select(F.col("t.item").alias("block_key"), F.col("t.count").alias("est"))


_STATE = """
WITH w AS (
  SELECT *, min(batch_dt) OVER (PARTITION BY group_id, entity_id, group_type) AS created
  FROM block_feed
  QUALIFY row_number() OVER (PARTITION BY group_id, entity_id, group_type ORDER BY batch_dt DESC, op DESC, identity_key DESC NULLS LAST, data DESC NULLS LAST) = 1
), members AS (
  SELECT group_id, entity_id, group_type, identity_key, data, created, batch_dt AS modified
  FROM w WHERE op <> 'D'
)
"""

CURRENT_BLOCKS_SQL = _STATE + "SELECT * FROM members"

BLOCK_COUNTERS_SQL = _STATE + """
, p AS (
  SELECT group_id, group_type,
         CASE WHEN obj THEN json_extract_string(data, '$.apn') END AS apn,
         CASE WHEN obj AND json_type(data, '$.merged') = 'BOOLEAN'
              THEN CASE WHEN json_extract(data, '$.merged')::BOOLEAN THEN json_extract_string(data, '$.apn') END
         END AS merged_apn
  FROM (SELECT *, CASE WHEN json_valid(data) THEN json_type(data) = 'OBJECT' ELSE false END AS obj FROM members)
)
SELECT group_id, group_type, CAST(count(*) AS INTEGER) AS num_records,
       CAST(count(DISTINCT apn) AS INTEGER) AS num_parcels,
       CAST(count(DISTINCT merged_apn) AS INTEGER) AS num_merged_parcels
FROM p GROUP BY group_id, group_type
"""

MALFORMED_BLOCK_PAYLOADS_SQL = """
WITH p AS (
  SELECT *, CASE WHEN json_valid(data) THEN json_type(data) = 'OBJECT' ELSE false END AS obj
  FROM block_feed WHERE op = 'U'
), q AS (
  SELECT *, CASE WHEN obj THEN json_extract_string(data, '$.apn') END AS apn FROM p
)
SELECT group_id, entity_id, group_type, batch_dt,
       CASE WHEN data IS NULL THEN 'missing' WHEN NOT obj THEN 'invalid_json' ELSE 'no_apn' END AS reason
FROM q WHERE data IS NULL OR NOT obj OR apn IS NULL
"""

LARGEST_BLOCKS_SQL = "WITH c AS (" + BLOCK_COUNTERS_SQL + """)
SELECT CAST(row_number() OVER (ORDER BY num_records DESC, group_id, group_type) AS INTEGER) AS rank,
       group_id, group_type, num_records
FROM c ORDER BY rank LIMIT 20
"""

BLOCK_CANDIDATE_PAIRS_SQL = _STATE + """
SELECT a.entity_id AS src_deed_key, b.entity_id AS tgt_deed_key, CAST(count(*) AS BIGINT) AS shared_blocks
FROM members a JOIN members b USING (group_id, group_type)
WHERE a.entity_id LIKE 'A%' AND b.entity_id LIKE 'B-%' GROUP BY 1, 2
"""
