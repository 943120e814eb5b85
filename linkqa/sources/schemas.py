"""Explicit schemas of every table the jobs read or write.

Reading with a fixed schema means no inference pass over the files and a clear
error when a producer changes a column type.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, I = T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType()
TS, DT, B = T.TimestampType(), T.DateType(), T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


DEED_PAIRS = _struct(
    ("pair_id", L),
    ("src_deed_key", S),
    ("tgt_deed_key", S),
    ("county_code", S),
    ("apn_lev_ratio_score", D),
    ("addr_lev_ratio_score", D),
    ("buyer_lev_ratio_score", D),
    ("seller_lev_ratio_score", D),
    ("date_interval_match", I),
    ("date_exact_match", I),
    ("deed_date", DT),
    ("scored_at", TS),
    ("batch_id", S),
)

DEEDS = _struct(
    ("deed_id", L),
    ("apn", S),
    ("county_code", S),
    ("situs_address", S),
    ("buyer_name", S),
    ("seller_name", S),
    ("recording_date", DT),
    ("doc_type", S),
    ("sale_amount", T.DecimalType(14, 2)),
    ("updated_at", TS),
)

CANDIDATE_PAIRS = _struct(
    ("pair_id", L),
    ("src_deed_id", L),
    ("tgt_deed_id", L),
    ("block_key", S),
    ("created_at", TS),
)

CROSSWALK_RUNS = _struct(
    ("crosswalk_run_id", S),
    ("pair_id", L),
    ("src_deed_id", L),
    ("tgt_deed_id", L),
    ("votes_1", I),
    ("linked", B),
    ("scored_at", TS),
)

BLOCK_FEED = _struct(
    ("group_id", S),
    ("entity_id", S),
    ("group_type", S),
    ("identity_key", S),
    ("data", S),
    ("batch_dt", TS),
    ("op", S),
)

MATCH_PREDICTIONS = _struct(
    ("model_run_id", S),
    ("pair_id", L),
    ("label", D),
    ("prediction", D),
    ("probability", D),
    ("scored_at", TS),
)

SOURCE = _struct(("name", S), ("population", L), ("eligiblePopulation", L))

CHARACTERISTIC = _struct(
    ("name", S),
    ("hitScore", D),
    ("methodology", S),
    ("sample", L),
    ("hits", L),
    ("min", D),
    ("max", D),
    ("avg", D),
    ("mean", D),
    ("stddev", D),
)

PERFORMANCE = _struct(
    ("accuracy", D),
    ("precision", D),
    ("recall", D),
    ("f1", D),
    ("falsePositiveRate", D),
    ("labelPerformance", S),
    ("confusionMatrix", S),
    ("modelLocation", S),
)

# The report as the run log embeds it (times as text and epoch millis).
LOGGED_REPORT = _struct(
    ("name", S),
    ("version", S),
    ("methodology", S),
    ("timeStamp", S),
    ("timeZone", S),
    ("dateTimeMillis", L),
    ("source", SOURCE),
    ("target", SOURCE),
    ("label", CHARACTERISTIC),
    ("characteristics", T.ArrayType(CHARACTERISTIC)),
    ("performance", PERFORMANCE),
)

RUN_LOG = _struct(
    ("timeStamp", S),
    ("timeZone", S),
    ("dateTimeMillis", L),
    ("message", S),
    ("metric", LOGGED_REPORT),
)

LINKAGE_SPECS = _struct(
    ("spec_name", S),
    ("version", S),
    ("methodology", S),
    ("position", I),
    ("characteristic", S),
    ("hit_score", D),
    ("is_label", B),
    ("source_name", S),
    ("target_name", S),
)

# The report this library publishes: one row per run.
REPORT = _struct(
    ("name", S),
    ("version", S),
    ("methodology", S),
    ("run_time", TS),
    ("source", SOURCE),
    ("target", SOURCE),
    ("label", CHARACTERISTIC),
    ("characteristics", T.ArrayType(CHARACTERISTIC)),
    ("performance", PERFORMANCE),
)

TABLES: dict[str, T.StructType] = {
    "deed_pairs": DEED_PAIRS,
    "src_deeds": DEEDS,
    "tgt_deeds": DEEDS,
    "candidate_pairs": CANDIDATE_PAIRS,
    "crosswalk_runs": CROSSWALK_RUNS,
    "block_feed": BLOCK_FEED,
    "match_predictions": MATCH_PREDICTIONS,
    "run_log": RUN_LOG,
    "linkage_specs": LINKAGE_SPECS,
}
