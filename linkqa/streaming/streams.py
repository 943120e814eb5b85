"""The streaming jobs and their sinks.

Each ``start_*`` function starts one stream reading the table's files below
``root`` and returns the running query; ``trigger`` defaults to processing all
available files and stopping (``availableNow``), and a processing-time trigger
keeps it running.  The matching ``read_*`` function reads the sink.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkqa.functions.columns import is_decisive, utc_date
from linkqa.operators import evaluation as ev
from linkqa.operators import profile as prof
from linkqa.operators import runlog as rl
from linkqa.operators.comparison import attach_deeds, missing_side, score_columns
from linkqa.plans.blocks import merge_feed
from linkqa.plans.deeds import COMPARED_FIELDS, SCORE_SCHEMA, latest_deeds, merge_deeds
from linkqa.sources.keyed import merge_latest, read_latest
from linkqa.sources.tables import read_table, stream_table
from linkqa.spec import DEED_MATCH_MODEL

Trigger = dict

# Tables that streams keep current: schema, key, and the columns that grow with each version.
PREDICTION_COUNTS = (
    "model_run_id string, label double, prediction double, n bigint", ["model_run_id", "label", "prediction"], ["n"],
)
RUNS = (
    "name string, run_ms bigint, version string, methodology string, messages bigint, first_ms bigint, last_ms bigint, "
    "complete boolean, model_location string",
    rl.RUN, ["messages", "last_ms"],
)
DAILY_VOLUME = ("day date, county_code string, pairs bigint, decisive bigint, matches bigint", ["day", "county_code"], ["pairs"])

# At most this many new files per micro-batch: a large backlog is processed in
# several bounded batches instead of one that must fit the cluster at once.
MAX_FILES_PER_TRIGGER = 1000


def _start(df: DataFrame, sink: Callable, checkpoint: str, mode: str, trigger: Trigger | None) -> StreamingQuery:
    w = df.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    w = w.trigger(**(trigger or {"availableNow": True}))
    return w.start()


def run(query: StreamingQuery) -> None:
    """Wait until a stream has processed its input (``availableNow``) or stops."""
    query.awaitTermination()


# --- candidate scoring ------------------------------------------------------

def start_candidate_scoring(
    spark: SparkSession, root: str, out: str, checkpoint: str, trigger: Trigger | None = None
) -> StreamingQuery:
    """Score candidates as they land against the deeds current at stream start.

    Every start writes the deed versions current then to a folder of its own, so a
    restart sees corrections and never a copy that an earlier start left unfinished.
    Each micro-batch overwrites its own ``batch=`` partition of scored pairs and
    orphans, so a replayed batch replaces rather than duplicates its rows."""
    copy = f"{out}/_deeds/{uuid.uuid4().hex}"
    for side in ("src_deeds", "tgt_deeds"):
        comparable = latest_deeds(read_table(spark, root, side), COMPARED_FIELDS)
        comparable.write.parquet(f"{copy}/{side}")

    def sink(batch: DataFrame, batch_id: int) -> None:
        src = spark.read.parquet(f"{copy}/src_deeds")
        tgt = spark.read.parquet(f"{copy}/tgt_deeds")
        joined = attach_deeds(batch, src, tgt)
        tagged = score_columns(joined.withColumn("missing", missing_side(joined)), keep=["missing"])
        (
            tagged.withColumn("outcome", F.when(F.col("missing").isNull(), "scored").otherwise("orphan"))
            .withColumn("batch", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch", "outcome")
            .parquet(f"{out}/pairs")
        )

    return _start(stream_table(spark, root, "candidate_pairs", MAX_FILES_PER_TRIGGER), sink, checkpoint, "append", trigger)


def read_candidate_scores(spark: SparkSession, out: str) -> tuple[DataFrame, DataFrame]:
    """(scored pairs, orphans) written by the candidate-scoring stream."""
    df = spark.read.parquet(f"{out}/pairs")
    scored = df.where(F.col("outcome") == "scored").select(*SCORE_SCHEMA.fieldNames())
    orphans = df.where(F.col("outcome") == "orphan").select("pair_id", "src_deed_id", "tgt_deed_id", "missing")
    return scored, orphans


# --- running score profile --------------------------------------------------

def start_profile(
    spark: SparkSession, root: str, out: str, checkpoint: str, trigger: Trigger | None = None
) -> StreamingQuery:
    """Keep the score profile of all pairs seen so far in the table at ``out``.

    The running aggregate lives in the stream's state store (checkpointed), so a
    restart resumes it without counting a row twice."""
    chars = DEED_MATCH_MODEL.characteristics
    wide = prof.profile_aggregate(stream_table(spark, root, "deed_pairs", MAX_FILES_PER_TRIGGER), chars)

    def sink(batch: DataFrame, batch_id: int) -> None:
        prof.unpivot_profile(batch, chars).write.mode("overwrite").parquet(out)

    return _start(wide, sink, checkpoint, "complete", trigger)


# --- keyed upserts ----------------------------------------------------------

def start_block_membership(
    spark: SparkSession, root: str, table: str, checkpoint: str, trigger: Trigger | None = None
) -> StreamingQuery:
    """Merge block-feed events into the block table as they arrive."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        merge_feed(batch, table, batch_id)

    return _start(stream_table(spark, root, "block_feed", MAX_FILES_PER_TRIGGER), sink, checkpoint, "append", trigger)


def start_deed_upserts(
    spark: SparkSession, root: str, table: str, checkpoint: str, name: str = "src_deeds",
    trigger: Trigger | None = None,
) -> StreamingQuery:
    """Merge deed corrections into the deed table keyed by deed_id."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        merge_deeds(batch, table, batch_id)

    return _start(stream_table(spark, root, name, MAX_FILES_PER_TRIGGER), sink, checkpoint, "append", trigger)


# --- live counts --------------------------------------------------------------

def start_prediction_metrics(
    spark: SparkSession, root: str, table: str, checkpoint: str, trigger: Trigger | None = None
) -> StreamingQuery:
    """Confusion counts per run, updated as predictions land.

    Copies of a prediction (same run, pair and scoring time) are dropped by the
    stream's deduplication state, however late they arrive; changed counts are
    merged into ``table`` (counts only grow, so the larger one is current)."""
    rows = stream_table(spark, root, "match_predictions", MAX_FILES_PER_TRIGGER).where(F.col("label").isNotNull())
    counts = (
        rows.dropDuplicates(["model_run_id", "pair_id", "scored_at"])
        .groupBy("model_run_id", "label", "prediction")
        .agg(F.count(F.lit(1)).alias("n"))
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        merge_latest(batch, table, batch_id, *PREDICTION_COUNTS[1:])

    return _start(counts, sink, checkpoint, "update", trigger)


def read_prediction_metrics(spark: SparkSession, table: str) -> DataFrame:
    """The live counts as a full confusion grid per run (empty cells as 0)."""
    return ev.zero_filled(read_latest(spark, table, *PREDICTION_COUNTS), ["model_run_id"])


def start_run_log(
    spark: SparkSession, root: str, table: str, checkpoint: str, trigger: Trigger | None = None
) -> StreamingQuery:
    """Keep the table of runs current as log lines are appended.

    Re-sent lines are dropped by the stream's deduplication state; each changed
    run replaces its row in ``table`` (a run's distinct message count only grows)."""
    lines = rl.log_lines(stream_table(spark, root, "run_log", MAX_FILES_PER_TRIGGER))
    runs = rl.runs(lines)

    def sink(batch: DataFrame, batch_id: int) -> None:
        merge_latest(batch, table, batch_id, *RUNS[1:])

    return _start(runs, sink, checkpoint, "update", trigger)


def read_runs(spark: SparkSession, table: str) -> DataFrame:
    """The table of runs kept by :func:`start_run_log`."""
    return read_latest(spark, table, *RUNS)


def start_daily_volume(
    spark: SparkSession, root: str, table: str, checkpoint: str, trigger: Trigger | None = None
) -> StreamingQuery:
    """Pairs per UTC day of scoring and county, with decisive and matching counts.

    No watermark: every row counts however late it arrives.  The state holds one
    row per (day, county)."""
    pairs = stream_table(spark, root, "deed_pairs", MAX_FILES_PER_TRIGGER)
    s = F.col("apn_lev_ratio_score")
    daily = pairs.groupBy(F.window("scored_at", "1 day").alias("w"), "county_code").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count(F.when(is_decisive(s), 1)).alias("decisive"),
        F.count(F.when(s == 0, 1)).alias("matches"),
    ).select(utc_date(F.col("w.start")).alias("day"), "county_code", "pairs", "decisive", "matches")

    def sink(batch: DataFrame, batch_id: int) -> None:
        merge_latest(batch, table, batch_id, *DAILY_VOLUME[1:])

    return _start(daily, sink, checkpoint, "update", trigger)


def read_daily_volume(spark: SparkSession, table: str) -> DataFrame:
    """The daily counts kept by :func:`start_daily_volume`."""
    return read_latest(spark, table, *DAILY_VOLUME)
