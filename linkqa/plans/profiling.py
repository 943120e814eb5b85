"""Profiles of the scored-pair table: the standard quality report and its variants.

Every profile is ONE aggregate over the pair table (all characteristics at once,
partially aggregated on the map side) followed by an unpivot of the few result
rows, so the pair table is scanned once however many columns are profiled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkqa.functions.columns import is_decisive, month_start, safe_div
from linkqa.operators import profile as prof
from linkqa.operators.report import performance_struct, report_columns, run_id_for
from linkqa.session import fresh_path, materialize
from linkqa.sources.sinks import append_new_groups, publish_reports, read_reports
from linkqa.sources.tables import read_table
from linkqa.spec import DEED_MATCH_MODEL, RATIO_COLUMNS, Characteristic, load_spec

MODEL_SPEC = "deed_match_model"
PROFILE_SPEC = "deed_score_profile"


def _spec(spark: SparkSession, root: str, name: str):
    return load_spec(read_table(spark, root, "linkage_specs"), name)


def score_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per characteristic of the model spec: sample, hits, mean, min, max, stddev.

    One scan of the pair table for all characteristics."""
    spec = _spec(spark, root, MODEL_SPEC)
    return prof.profile(read_table(spark, root, "deed_pairs"), spec.characteristics)


def profile_by_county(spark: SparkSession, root: str) -> DataFrame:
    """The score profile per county (NULL county is its own group)."""
    spec = _spec(spark, root, MODEL_SPEC)
    out = prof.profile(read_table(spark, root, "deed_pairs"), spec.characteristics, by=["county_code"])
    return out.drop("hit_score", "mean")


def build_profile_report(
    pairs: DataFrame,
    spec,
    run_time: dt.datetime | None = None,
    source: Column | None = None,
    target: Column | None = None,
) -> DataFrame:
    """The nested report of a profile run, with its ``run_id``; one scan of ``pairs``.

    ``run_time`` is the run's single instant, by default the time now.  ``source`` and
    ``target`` replace the bare side names, to state populations."""
    t = F.lit(run_time or dt.datetime.now(dt.timezone.utc))
    wide = prof.profile_aggregate(pairs, spec.characteristics)
    chars = prof.characteristic_structs(wide, spec.characteristics)
    cols = report_columns(spec, t, chars, performance_struct(None), source=source, target=target)
    return wide.select(*cols, run_id_for(spec, t).alias("run_id"))


def profile_report_job(
    spark: SparkSession, root: str, report_store: str, run_time: dt.datetime | None = None
) -> DataFrame:
    """Profile the pair table, publish the report to ``report_store``, return it as stored.

    The one-row report is checkpointed so publishing it and naming its run id do
    not scan the pair table twice."""
    spec = _spec(spark, root, PROFILE_SPEC)
    report = materialize(build_profile_report(read_table(spark, root, "deed_pairs"), spec, run_time))
    publish_reports(report, report_store)
    run_id = report.first()["run_id"]
    return read_reports(spark, report_store).where(F.col("run_id") == run_id)


def score_profile_report(spark: SparkSession, root: str) -> DataFrame:
    """Profile the four comparison ratios and publish one nested quality report."""
    store = fresh_path(spark, "reports")
    return profile_report_job(spark, root, store).drop("run_id")


def flat_reports(reports: DataFrame) -> DataFrame:
    """Reports as flat rows: one per report and characteristic, for dashboards."""
    return reports.select(
        "name", "version", "run_time", F.explode("characteristics").alias("c")
    ).select(
        "name",
        "version",
        "run_time",
        F.col("c.name").alias("characteristic"),
        F.col("c.sample").alias("sample"),
        F.col("c.hits").alias("hits"),
        F.col("c.avg").alias("avg"),
        F.col("c.min").alias("min"),
        F.col("c.max").alias("max"),
        F.col("c.stddev").alias("stddev"),
    )


def report_sink_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Publish the profile report to a fresh report store and read it back flat."""
    store = fresh_path(spark, "reports")
    profile_report_job(spark, root, store)
    return flat_reports(read_reports(spark, store))


def batch_profiles(pairs: DataFrame, characteristics) -> DataFrame:
    out = prof.profile(pairs, characteristics, by=["batch_id"])
    return out.select("batch_id", "name", "sample", "hits", "avg", "min", "max", "stddev")


def batch_score_profile_job(spark: SparkSession, root: str, sink: str) -> DataFrame:
    """Append the profile of every load batch not yet in ``sink``; return the sink.

    A rerun skips batches already written, so each batch is profiled once."""
    spec = _spec(spark, root, MODEL_SPEC)
    rows = batch_profiles(read_table(spark, root, "deed_pairs"), spec.characteristics)
    append_new_groups(spark, sink, rows, ["batch_id"])
    return spark.read.schema(rows.schema).parquet(sink)


def batch_score_profile(spark: SparkSession, root: str) -> DataFrame:
    """Profile each load batch once, appending per-batch rows."""
    return batch_score_profile_job(spark, root, fresh_path(spark, "batch_profiles"))


def histogram_bin(v) -> F.Column:
    """'zero', 'one', 'b0'..'b9' for (k/10, (k+1)/10], 'out' outside [0, 1] or NaN, 'null'."""
    k = sum((v > F.lit(j / 10)).cast("int") for j in range(1, 10))
    return (
        F.when(v.isNull(), "null")
        .when(F.isnan(v) | (v < 0) | (v > 1), "out")
        .when(v == 0, "zero")
        .when(v == 1, "one")
        .otherwise(F.concat(F.lit("b"), k.cast("string")))
    )


def score_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Ten equal bins per ratio column, plus exact hits (0), misses (1), out-of-range and NULL."""
    pairs = read_table(spark, root, "deed_pairs")
    binned = pairs.select(
        F.inline(
            F.array(
                *[F.struct(F.lit(c).alias("name"), histogram_bin(F.col(c)).alias("bin")) for c in RATIO_COLUMNS]
            )
        )
    )
    return binned.groupBy("name", "bin").agg(F.count(F.lit(1)).alias("n"))


def score_drift_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly mean and hit rate of each comparison column, and the change of the
    mean from the previous calendar month."""
    pairs = read_table(spark, root, "deed_pairs").withColumn("month", month_start("scored_at"))
    monthly = prof.profile(pairs, DEED_MATCH_MODEL.characteristics, by=["month"]).select(
        "month", "name", "sample", "avg", safe_div(F.col("hits"), F.col("sample")).alias("hit_rate")
    )
    # previous calendar month: a window over the (months x columns) summary rows
    w = Window.partitionBy("name").orderBy("month")
    prev_month = F.lag("month").over(w)
    prev_avg = F.when(prev_month == F.add_months("month", -1), F.lag("avg").over(w))
    return monthly.select(
        "month", "name", "sample", "avg", "hit_rate", (F.col("avg") - prev_avg).alias("avg_change")
    )


def score_distribution_by_label(spark: SparkSession, root: str) -> DataFrame:
    """Mean and hits of each feature among matches and among mismatches."""
    score = F.col("apn_lev_ratio_score")
    pairs = read_table(spark, root, "deed_pairs").where(is_decisive(score)).withColumn("label", 1.0 - score)
    feats = DEED_MATCH_MODEL.features
    wide = prof.profile_aggregate(pairs, feats, by=["label"], extra=[F.count(F.lit(1)).alias("_rows")])
    return prof.unpivot_profile(wide, feats, keep=["label", "_rows"]).select(
        "label",
        F.col("name").alias("feature"),
        F.col("_rows").alias("rows"),
        "sample",
        "mean",
        "hits",
    )


def label_balance_by_county(spark: SparkSession, root: str) -> DataFrame:
    """Clean matches, clean mismatches, partial and missing parcel scores per county."""
    s = F.col("apn_lev_ratio_score")
    out = read_table(spark, root, "deed_pairs").groupBy("county_code").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count(F.when(s == 0, 1)).alias("matches"),
        F.count(F.when(s == 1, 1)).alias("mismatches"),
        F.count(F.when((s > 0) & (s < 1), 1)).alias("partial"),
        F.count(F.when(s.isNull(), 1)).alias("missing"),
    )
    return out.withColumn(
        "match_share", safe_div(F.col("matches"), F.col("matches") + F.col("mismatches"))
    )


SWEEP_COLUMNS = ("addr_lev_ratio_score", "buyer_lev_ratio_score", "seller_lev_ratio_score")
SWEEP_THRESHOLDS = tuple(i / 20 for i in range(21))


def score_threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Precision and recall of the parcel match when a ratio below a threshold counts as a hit.

    All thresholds are counted in one aggregate. Threshold 0 is the exact hit."""
    apn = F.col("apn_lev_ratio_score")
    rows = read_table(spark, root, "deed_pairs").where(is_decisive(apn))
    cases = [(c, t, F.col(c) < t if t else F.col(c) == 0) for c in SWEEP_COLUMNS for t in SWEEP_THRESHOLDS]
    counts = [F.count_if(hit & (apn == 0)).alias(f"tp{i}") for i, (_, _, hit) in enumerate(cases)]
    counts += [F.count_if(hit).alias(f"hits{i}") for i, (_, _, hit) in enumerate(cases)]
    wide = rows.agg(F.count_if(apn == 0).alias("matches"), *counts)
    table = F.array(
        *[
            F.struct(F.lit(c).alias("name"), F.lit(t).alias("threshold"), F.col(f"hits{i}").alias("hits"), F.col(f"tp{i}").alias("tp"))
            for i, (c, t, _) in enumerate(cases)
        ]
    )
    return wide.select("matches", F.inline(table)).select(
        "name", "threshold", "hits", "tp",
        safe_div(F.col("tp"), F.col("hits")).alias("precision"), safe_div(F.col("tp"), F.col("matches")).alias("recall"),
    )


def sampled_score_profile(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 11) -> DataFrame:
    """A cheap profile of the ratio columns from a Bernoulli sample of the pairs."""
    pairs = read_table(spark, root, "deed_pairs").sample(withReplacement=False, fraction=fraction, seed=seed)
    chars = [Characteristic(c, 0.0) for c in RATIO_COLUMNS]
    wide = prof.profile_aggregate(pairs, chars, extra=[F.count(F.lit(1)).alias("sampled_rows")])
    scale = round(1 / fraction)
    return prof.unpivot_profile(wide, chars, keep=["sampled_rows"]).select(
        "name", "sampled_rows", "sample", "hits", "avg", (F.col("hits") * scale).cast("long").alias("est_hits")
    )


QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def approx_score_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of each ratio column (rank error at most 1/accuracy),
    all columns in one aggregate of mergeable quantile sketches."""
    pairs = read_table(spark, root, "deed_pairs")
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    wide = pairs.agg(*[F.percentile_approx(c, qs, accuracy).alias(c) for c in RATIO_COLUMNS])
    rows = F.array(
        *[
            F.struct(F.lit(c).alias("name"), F.lit(q).alias("q"), F.col(c)[i].alias("value"))
            for c in RATIO_COLUMNS
            for i, q in enumerate(QUANTILES)
        ]
    )
    return wide.select(F.inline(rows))


def approx_distinct_deeds_by_county(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Pairs and estimated distinct deeds of each side per county (HyperLogLog++)."""
    return read_table(spark, root, "deed_pairs").groupBy("county_code").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.approx_count_distinct("src_deed_key", rsd).alias("src_deeds_est"),
        F.approx_count_distinct("tgt_deed_key", rsd).alias("tgt_deeds_est"),
    )


def _profile_select(c: Characteristic, by: str = "") -> str:
    v = f"CAST({c.name} AS DOUBLE)"
    keys = f"{by}, " if by else ""
    return (
        f"SELECT {keys}'{c.name}' AS name, {float(c.hit_score)} AS hit_score, "
        f"CAST(count({v}) AS BIGINT) AS sample, "
        f"CAST(count(CASE WHEN {v} = {float(c.hit_score)} THEN 1 END) AS BIGINT) AS hits, "
        f"avg({v}) AS avg, avg({v}) AS mean, min({v}) AS min, max({v}) AS max, "
        f"stddev_samp({v}) AS stddev FROM deed_pairs" + (f" GROUP BY {by}" if by else "")
    )


SCORE_PROFILE_SQL = "\nUNION ALL\n".join(_profile_select(c) for c in DEED_MATCH_MODEL.characteristics)

PROFILE_BY_COUNTY_SQL = (
    "SELECT county_code, name, sample, hits, avg, min, max, stddev FROM (\n"
    + "\nUNION ALL\n".join(_profile_select(c, "county_code") for c in DEED_MATCH_MODEL.characteristics)
    + ")"
)

BATCH_SCORE_PROFILE_SQL = (
    "SELECT batch_id, name, sample, hits, avg, min, max, stddev FROM (\n"
    + "\nUNION ALL\n".join(_profile_select(c, "batch_id") for c in DEED_MATCH_MODEL.characteristics)
    + ")"
)

# all columns but the run's instant
REPORT_SINK_ROUNDTRIP_SQL = (
    "SELECT s.spec_name AS name, s.version, "
    "p.name AS characteristic, p.sample, p.hits, p.avg, p.min, p.max, p.stddev FROM (\n"
    + "\nUNION ALL\n".join(_profile_select(Characteristic(c, 0.0)) for c in RATIO_COLUMNS)
    + ") p JOIN linkage_specs s ON s.characteristic = p.name AND s.spec_name = 'deed_score_profile'"
)


def _bin_sql(c: str) -> str:
    k = " + ".join(f"CAST({c} > {j / 10} AS INTEGER)" for j in range(1, 10))
    return (
        f"SELECT '{c}' AS name, CASE WHEN {c} IS NULL THEN 'null' "
        f"WHEN isnan({c}) OR {c} < 0 OR {c} > 1 THEN 'out' WHEN {c} = 0 THEN 'zero' "
        f"WHEN {c} = 1 THEN 'one' ELSE 'b' || CAST({k} AS VARCHAR) END AS bin FROM deed_pairs"
    )


SCORE_HISTOGRAM_SQL = (
    "SELECT name, bin, CAST(count(*) AS BIGINT) AS n FROM (\n"
    + "\nUNION ALL\n".join(_bin_sql(c) for c in RATIO_COLUMNS)
    + ") GROUP BY name, bin"
)


def _drift_select(c: Characteristic) -> str:
    v = f"CAST({c.name} AS DOUBLE)"
    return (
        f"SELECT CAST(date_trunc('month', scored_at) AS DATE) AS month, '{c.name}' AS name, "
        f"CAST(count({v}) AS BIGINT) AS sample, avg({v}) AS avg, "
        f"count(CASE WHEN {v} = {float(c.hit_score)} THEN 1 END) / nullif(count({v}), 0) AS hit_rate "
        f"FROM deed_pairs GROUP BY 1"
    )


SCORE_DRIFT_BY_MONTH_SQL = (
    "WITH m AS (\n"
    + "\nUNION ALL\n".join(_drift_select(c) for c in DEED_MATCH_MODEL.characteristics)
    + ")\nSELECT m.month, m.name, m.sample, m.avg, m.hit_rate, m.avg - p.avg AS avg_change "
    "FROM m LEFT JOIN m p ON p.name = m.name AND p.month + INTERVAL 1 MONTH = m.month"
)


def _dist_select(c: Characteristic) -> str:
    v = f"CAST({c.name} AS DOUBLE)"
    return (
        f"SELECT 1 - apn_lev_ratio_score AS label, '{c.name}' AS feature, CAST(count(*) AS BIGINT) AS rows, "
        f"CAST(count({v}) AS BIGINT) AS sample, avg({v}) AS mean, "
        f"CAST(count(CASE WHEN {v} = {float(c.hit_score)} THEN 1 END) AS BIGINT) AS hits "
        f"FROM deed_pairs WHERE apn_lev_ratio_score IN (0, 1) GROUP BY 1"
    )


SCORE_DISTRIBUTION_BY_LABEL_SQL = "\nUNION ALL\n".join(_dist_select(c) for c in DEED_MATCH_MODEL.features)

LABEL_BALANCE_BY_COUNTY_SQL = """
SELECT county_code, CAST(count(*) AS BIGINT) AS pairs,
       CAST(count(*) FILTER (WHERE apn_lev_ratio_score = 0) AS BIGINT) AS matches,
       CAST(count(*) FILTER (WHERE apn_lev_ratio_score = 1) AS BIGINT) AS mismatches,
       CAST(count(*) FILTER (WHERE apn_lev_ratio_score > 0 AND apn_lev_ratio_score < 1) AS BIGINT) AS partial,
       CAST(count(*) FILTER (WHERE apn_lev_ratio_score IS NULL) AS BIGINT) AS missing,
       count(*) FILTER (WHERE apn_lev_ratio_score = 0)
         / nullif(count(*) FILTER (WHERE apn_lev_ratio_score IN (0, 1)), 0) AS match_share
FROM deed_pairs GROUP BY county_code
"""

SCORE_THRESHOLD_SWEEP_SQL = (
    "WITH d AS (SELECT * FROM deed_pairs WHERE apn_lev_ratio_score IN (0, 1)),\nv AS (\n"
    + "\nUNION ALL\n".join(f"SELECT '{c}' AS name, apn_lev_ratio_score = 0 AS match, {c} AS x FROM d" for c in SWEEP_COLUMNS)
    + """)
SELECT name, t / 20 AS threshold, CAST(count(*) FILTER (WHERE hit) AS BIGINT) AS hits,
       CAST(count(*) FILTER (WHERE hit AND match) AS BIGINT) AS tp,
       count(*) FILTER (WHERE hit AND match) / nullif(count(*) FILTER (WHERE hit), 0) AS precision,
       count(*) FILTER (WHERE hit AND match) / nullif(count(*) FILTER (WHERE match), 0) AS recall
FROM (SELECT *, coalesce(NOT isnan(x) AND CASE WHEN t = 0 THEN x = 0 ELSE x < t / 20 END, false) AS hit
      FROM v, range(21) AS r(t))
GROUP BY name, t
"""
)
