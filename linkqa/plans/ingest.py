"""Ingest of the scored-pair table: validation, quarantine and current versions.

Validation tags every row with the columns that make it unfit (a ratio outside
[0, 1] or NaN, a date flag other than 0 or 1) and writes accepted and rejected
rows in ONE pass, partitioned by status, so each input row lands in exactly one
of the two outputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkqa.functions.columns import batch_date, floor_label, utc_date
from linkqa.operators.versions import distinct_rows, latest_by_key
from linkqa.session import fresh_path
from linkqa.sources.schemas import DEED_PAIRS
from linkqa.sources.keyed import merge_latest, read_latest
from linkqa.sources.tables import read_table
from linkqa.spec import DATE_FLAG_COLUMNS, RATIO_COLUMNS

PAIR_KEY = ["pair_id", "scored_at"]


def _bad(c: str) -> Column:
    v = F.col(c)
    if c in RATIO_COLUMNS:
        return v.isNotNull() & (F.isnan(v) | (v < 0) | (v > 1))
    return v.isNotNull() & ~v.isin(0, 1)


def rejection_reason(columns=None) -> Column:
    """Offending column names in table order, joined by ','; '' for a fit row."""
    checked = [c for c in DEED_PAIRS.fieldNames() if c in RATIO_COLUMNS or c in DATE_FLAG_COLUMNS]
    return F.concat_ws(",", *[F.when(_bad(c), F.lit(c)) for c in (columns or checked)])


def validate_pairs(spark: SparkSession, pairs: DataFrame, out: str) -> str:
    """Write ``pairs`` to ``out`` partitioned by status 'accepted' / 'quarantined'."""
    reason = rejection_reason()
    tagged = pairs.withColumn("reason", reason).withColumn(
        "status", F.when(F.col("reason") == "", "accepted").otherwise("quarantined")
    )
    tagged.write.mode("overwrite").partitionBy("status").parquet(out)
    return out


def _validated(spark: SparkSession, out: str) -> DataFrame:
    schema = T.StructType(DEED_PAIRS.fields + [T.StructField("reason", T.StringType()), T.StructField("status", T.StringType())])
    return spark.read.schema(schema).parquet(out)


def scored_pairs_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Scored-pair rows fit for profiling and training (all columns unchanged)."""
    out = validate_pairs(spark, read_table(spark, root, "deed_pairs"), fresh_path(spark, "ingest"))
    return _validated(spark, out).where(F.col("status") == "accepted").select(*DEED_PAIRS.fieldNames())


def scored_pairs_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Scored-pair rows rejected at ingest, with the offending columns."""
    out = validate_pairs(spark, read_table(spark, root, "deed_pairs"), fresh_path(spark, "ingest"))
    return _validated(spark, out).where(F.col("status") == "quarantined").select("pair_id", "scored_at", "reason")


def current_pairs(pairs: DataFrame) -> DataFrame:
    """The latest scoring of each pair (greatest scored_at, then batch_id)."""
    return latest_by_key(pairs, ["pair_id"], ["scored_at", "batch_id"])


def upsert_current_pairs(spark: SparkSession, pairs: DataFrame, table: str, batch: str = "all") -> DataFrame:
    """Merge re-scored pairs into the table keyed by pair_id and return the table."""
    of_pair = (["pair_id"], ["scored_at", "batch_id"])
    merge_latest(pairs, table, batch, *of_pair)
    return read_latest(spark, table, pairs.schema, *of_pair)


def current_pair_scores(spark: SparkSession, root: str) -> DataFrame:
    """One row per pair: its latest scoring."""
    return upsert_current_pairs(spark, read_table(spark, root, "deed_pairs"), fresh_path(spark, "current_pairs"))


def rescored_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Pairs scored more than once, and whether their parcel-match label changed."""
    rows = distinct_rows(read_table(spark, root, "deed_pairs"), PAIR_KEY).select(
        "pair_id", "scored_at", floor_label("apn_lev_ratio_score").alias("label")
    )
    return (
        rows.groupBy("pair_id")
        .agg(
            F.count(F.lit(1)).alias("scorings"),
            F.min("scored_at").alias("first_at"),
            F.max("scored_at").alias("last_at"),
            F.min_by("label", "scored_at").alias("first_label"),
            F.max_by("label", "scored_at").alias("last_label"),
        )
        .where(F.col("scorings") >= 2)
        .withColumn("label_changed", F.col("first_label") != F.col("last_label"))
    )


def late_pair_rows(spark: SparkSession, root: str, max_lag_days: int = 2) -> DataFrame:
    """Rows loaded more than ``max_lag_days`` after they were scored."""
    pairs = read_table(spark, root, "deed_pairs")
    lag = F.datediff(batch_date("batch_id"), utc_date("scored_at"))
    return pairs.select("pair_id", "scored_at", "batch_id", lag.alias("lag_days")).where(
        F.col("lag_days") > max_lag_days
    )


_VALID = " AND ".join(
    [f"({c} IS NULL OR ({c} >= 0 AND {c} <= 1 AND NOT isnan({c})))" for c in RATIO_COLUMNS]
    + [f"({c} IS NULL OR {c} IN (0, 1))" for c in DATE_FLAG_COLUMNS]
)

SCORED_PAIRS_INGEST_SQL = f"SELECT * FROM deed_pairs WHERE {_VALID}"

SCORED_PAIRS_QUARANTINE_SQL = (
    "SELECT pair_id, scored_at, concat_ws(',', "
    + ", ".join(
        [f"CASE WHEN {c} < 0 OR {c} > 1 OR isnan({c}) THEN '{c}' END" for c in RATIO_COLUMNS]
        + [f"CASE WHEN {c} NOT IN (0, 1) THEN '{c}' END" for c in DATE_FLAG_COLUMNS]
    )
    + f") AS reason FROM deed_pairs WHERE NOT ({_VALID})"
)

CURRENT_PAIR_SCORES_SQL = """
SELECT * FROM deed_pairs
QUALIFY row_number() OVER (PARTITION BY pair_id ORDER BY scored_at DESC, batch_id DESC) = 1
"""

RESCORED_PAIRS_SQL = """
WITH d AS (
  SELECT DISTINCT pair_id, scored_at,
         coalesce(CAST(floor(1 - apn_lev_ratio_score) AS DOUBLE), 0.0) AS label
  FROM deed_pairs
)
SELECT pair_id, CAST(count(*) AS BIGINT) AS scorings, min(scored_at) AS first_at, max(scored_at) AS last_at,
       arg_min(label, scored_at) AS first_label, arg_max(label, scored_at) AS last_label,
       arg_min(label, scored_at) <> arg_max(label, scored_at) AS label_changed
FROM d GROUP BY pair_id HAVING count(*) >= 2
"""

LATE_PAIR_ROWS_SQL = """
SELECT pair_id, scored_at, batch_id,
       CAST(try_strptime(substr(batch_id, 2), '%Y%m%d')::DATE - CAST(scored_at AS DATE) AS INTEGER) AS lag_days
FROM deed_pairs
WHERE regexp_full_match(batch_id, 'b[0-9]{8}')
  AND try_strptime(substr(batch_id, 2), '%Y%m%d')::DATE - CAST(scored_at AS DATE) > 2
"""


def match_rate_by_county(spark: SparkSession, root: str) -> DataFrame:
    """Linkage rate per county over the latest scoring of each pair.

    compared_deeds = distinct side-A deeds compared; matched_deeds = those with at
    least one pair whose parcel numbers are identical (score exactly 0);
    ambiguous_deeds = matched deeds linked to more than one distinct side-B deed, a
    one-to-many link that a clean linkage should not produce.  Aggregated first
    per (county, deed), so a large county never lands whole in one task.
    """
    needed = ("pair_id", "scored_at", "batch_id", "county_code", "src_deed_key", "tgt_deed_key", "apn_lev_ratio_score")
    cur = current_pairs(read_table(spark, root, "deed_pairs").select(*needed))
    matched_tgt = F.when(F.col("apn_lev_ratio_score") == 0, F.col("tgt_deed_key"))
    per_deed = cur.groupBy("county_code", "src_deed_key").agg(
        F.count_distinct(matched_tgt).alias("links")
    )
    return per_deed.groupBy("county_code").agg(
        F.count(F.lit(1)).alias("compared_deeds"),
        F.count(F.when(F.col("links") > 0, 1)).alias("matched_deeds"),
        F.count(F.when(F.col("links") > 1, 1)).alias("ambiguous_deeds"),
    ).withColumn("match_rate", F.col("matched_deeds") / F.col("compared_deeds"))


MATCH_RATE_BY_COUNTY_SQL = """
WITH cur AS (
  SELECT * FROM deed_pairs
  QUALIFY row_number() OVER (PARTITION BY pair_id ORDER BY scored_at DESC, batch_id DESC) = 1
), per_deed AS (
  SELECT county_code, src_deed_key,
         count(DISTINCT CASE WHEN apn_lev_ratio_score = 0 THEN tgt_deed_key END) AS links
  FROM cur GROUP BY county_code, src_deed_key
)
SELECT county_code, CAST(count(*) AS BIGINT) AS compared_deeds,
       CAST(count(*) FILTER (WHERE links > 0) AS BIGINT) AS matched_deeds,
       CAST(count(*) FILTER (WHERE links > 1) AS BIGINT) AS ambiguous_deeds,
       count(*) FILTER (WHERE links > 0) / count(*) AS match_rate
FROM per_deed GROUP BY county_code
"""
