"""Streaming queries run to completion over the tables below ``root``.

Each call starts its stream with a fresh checkpoint and sink under the session's
shared folder, processes every file available, and returns the sink's contents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkqa.plans.blocks import read_members
from linkqa.plans.deeds import read_deeds
from linkqa.session import fresh_path
from linkqa.streaming import streams as st


def _paths(spark: SparkSession, name: str) -> tuple[str, str]:
    base = fresh_path(spark, "streams", name)
    return f"{base}/out", f"{base}/checkpoint"


def candidate_scoring_stream(spark: SparkSession, root: str) -> DataFrame:
    """Candidate pairs scored as a stream; every pair exactly once."""
    out, ck = _paths(spark, "candidate_scoring")
    st.run(st.start_candidate_scoring(spark, root, out, ck))
    return st.read_candidate_scores(spark, out)[0]


def profile_stream(spark: SparkSession, root: str) -> DataFrame:
    """The score profile kept current by a stream over the scored pairs."""
    out, ck = _paths(spark, "profile")
    st.run(st.start_profile(spark, root, out, ck))
    return spark.read.parquet(out)


def block_membership_stream(spark: SparkSession, root: str) -> DataFrame:
    """Current block membership maintained from the streamed change feed."""
    out, ck = _paths(spark, "blocks")
    st.run(st.start_block_membership(spark, root, out, ck))
    return read_members(spark, out)


def deed_upsert_stream(spark: SparkSession, root: str) -> DataFrame:
    """Side-A deed table kept current from the streamed corrections."""
    out, ck = _paths(spark, "deeds")
    st.run(st.start_deed_upserts(spark, root, out, ck))
    return read_deeds(spark, out)


def prediction_metrics_stream(spark: SparkSession, root: str) -> DataFrame:
    """Live confusion counts of each model run."""
    out, ck = _paths(spark, "prediction_metrics")
    st.run(st.start_prediction_metrics(spark, root, out, ck))
    return st.read_prediction_metrics(spark, out)


def run_log_stream(spark: SparkSession, root: str) -> DataFrame:
    """The table of runs kept current as the run log is appended."""
    out, ck = _paths(spark, "run_log")
    st.run(st.start_run_log(spark, root, out, ck))
    return st.read_runs(spark, out)


def daily_scoring_volume(spark: SparkSession, root: str) -> DataFrame:
    """Scored pairs per day and county from a windowed stream."""
    out, ck = _paths(spark, "daily_volume")
    st.run(st.start_daily_volume(spark, root, out, ck))
    return st.read_daily_volume(spark, out)


DAILY_SCORING_VOLUME_SQL = """
SELECT CAST(scored_at AS DATE) AS day, county_code, CAST(count(*) AS BIGINT) AS pairs,
       CAST(count(*) FILTER (WHERE apn_lev_ratio_score IN (0, 1)) AS BIGINT) AS decisive,
       CAST(count(*) FILTER (WHERE apn_lev_ratio_score = 0) AS BIGINT) AS matches
FROM deed_pairs GROUP BY 1, 2
"""
