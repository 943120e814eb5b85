"""Queries over the run log: runs, metrics, matrices, checks and trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkqa.functions.columns import utc_date_of_millis
from linkqa.operators import runlog as rl
from linkqa.sources.tables import read_table

RUN = rl.RUN


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return rl.log_lines(read_table(spark, root, "run_log"))


def run_log_runs(spark: SparkSession, root: str) -> DataFrame:
    """One row per logged run: span, messages, completeness and model location."""
    return rl.runs(_lines(spark, root))


def run_log_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The metric lines of each run as typed rows."""
    return rl.metric_rows(_lines(spark, root))


def run_log_confusion(spark: SparkSession, root: str) -> DataFrame:
    """The logged confusion matrix of each run as cells."""
    return rl.matrix_cells(_lines(spark, root))


def incomplete_runs(spark: SparkSession, root: str) -> DataFrame:
    """Runs that never logged their model location, with their last message."""
    lines = _lines(spark, root)
    r = rl.runs(lines).where(~F.col("complete"))
    last = lines.join(r.select(*RUN, F.col("last_ms").alias("dateTimeMillis")), [*RUN, "dateTimeMillis"])
    last = last.groupBy(*RUN).agg(F.min("message").alias("last_message"))
    return r.join(last, RUN).select(*RUN, "messages", "last_message")


def _accuracy(metrics: DataFrame) -> DataFrame:
    return metrics.where((F.col("metric") == "accuracy") & F.col("label").isNull()).select(
        *RUN, F.col("value").alias("accuracy")
    )


def latest_model_per_version(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete run of each model name and version, to serve."""
    lines = _lines(spark, root)
    best = rl.runs(lines).where(F.col("complete")).groupBy("name", "version").agg(
        F.max(F.struct("run_ms", "model_location")).alias("w")
    ).select("name", "version", F.col("w.run_ms").alias("run_ms"), F.col("w.model_location").alias("model_location"))
    return best.join(_accuracy(rl.metric_rows(lines)), RUN, "left").select(
        "name", "version", "run_ms", "model_location", "accuracy"
    )


def accuracy_trend_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly count, mean, minimum and maximum of logged run accuracy."""
    lines = _lines(spark, root)
    acc = rl.runs(lines).join(_accuracy(rl.metric_rows(lines)), RUN).where(F.col("accuracy").isNotNull())
    return acc.groupBy("name", F.trunc(utc_date_of_millis("run_ms"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.avg("accuracy").alias("avg_accuracy"),
        F.min("accuracy").alias("min_accuracy"),
        F.max("accuracy").alias("max_accuracy"),
    )


def log_consistency_check(spark: SparkSession, root: str, tol: float = 1e-9) -> DataFrame:
    """Runs whose logged metrics contradict each other or the logged matrix."""
    return rl.consistency_failures(_lines(spark, root), tol)


def report_characteristics_flat(spark: SparkSession, root: str) -> DataFrame:
    """The report embedded in each run's log lines, one row per characteristic."""
    per_run = _lines(spark, root).groupBy(*RUN).agg(F.max_by("metric", "dateTimeMillis").alias("metric"))
    return per_run.select(
        *RUN, F.col("metric.label.name").alias("_label"), F.posexplode("metric.characteristics").alias("position", "c")
    ).select(
        *RUN,
        F.col("position").cast("int"),
        F.col("c.name").alias("characteristic"),
        F.col("c.hitScore").alias("hitScore"),
        F.col("c.sample").alias("sample"),
        F.col("c.hits").alias("hits"),
        F.col("c.min").alias("min"),
        F.col("c.max").alias("max"),
        F.col("c.avg").alias("avg"),
        F.col("c.stddev").alias("stddev"),
        F.coalesce(F.col("c.name") == F.col("_label"), F.lit(False)).alias("is_label"),
    )


_LINES = """
WITH lines AS (
  SELECT DISTINCT metric.name AS name, metric.dateTimeMillis AS run_ms, dateTimeMillis, timeStamp, timeZone, message,
         metric.version AS version, metric.methodology AS methodology
  FROM run_log
)"""

RUN_LOG_RUNS_SQL = _LINES + """
SELECT name, run_ms, max(version) AS version, max(methodology) AS methodology,
       CAST(count(*) AS BIGINT) AS messages, min(dateTimeMillis) AS first_ms, max(dateTimeMillis) AS last_ms,
       coalesce(bool_or(starts_with(message, 'storing model to: ')), false) AS complete,
       max(CASE WHEN starts_with(message, 'storing model to: ') THEN trim(substr(message, 19)) END) AS model_location
FROM lines GROUP BY name, run_ms
"""

_NUM = r"[-+]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?|NaN"

RUN_LOG_METRICS_SQL = _LINES + f"""
, parsed AS (
  SELECT name, run_ms, dateTimeMillis, trim(message) AS msg FROM lines
), typed AS (
  SELECT name, run_ms, dateTimeMillis,
    CASE WHEN regexp_full_match(msg, '(Precision|Recall|FPR|F1-Score)\\(({_NUM})\\) = ({_NUM})')
           THEN CASE regexp_extract(msg, '^(Precision|Recall|FPR|F1-Score)', 1)
                  WHEN 'Precision' THEN 'precision' WHEN 'Recall' THEN 'recall'
                  WHEN 'FPR' THEN 'fpr' ELSE 'f1' END
         WHEN regexp_full_match(msg, 'Test Error = ({_NUM})') THEN 'test_error'
         WHEN regexp_full_match(msg, 'Accuracy = ({_NUM})') THEN 'accuracy'
         WHEN regexp_full_match(msg, 'Weighted precision: ({_NUM})') THEN 'weighted_precision'
         WHEN regexp_full_match(msg, 'Weighted recall: ({_NUM})') THEN 'weighted_recall'
         WHEN regexp_full_match(msg, 'Weighted F1 score: ({_NUM})') THEN 'weighted_f1'
         WHEN regexp_full_match(msg, 'Weighted false positive rate: ({_NUM})') THEN 'weighted_fpr'
    END AS metric,
    CASE WHEN regexp_full_match(msg, '(Precision|Recall|FPR|F1-Score)\\(({_NUM})\\) = ({_NUM})')
         THEN nullif(regexp_extract(msg, '\\(([^)]*)\\)', 1), 'NaN')::DOUBLE END AS label,
    nullif(regexp_extract(msg, '({_NUM})$', 1), 'NaN')::DOUBLE AS value
  FROM parsed
)
SELECT name, run_ms, metric, label, arg_max(value, dateTimeMillis) AS value
FROM typed WHERE metric IS NOT NULL GROUP BY name, run_ms, metric, label
"""

INCOMPLETE_RUNS_SQL = "WITH r AS (" + RUN_LOG_RUNS_SQL + ")" + """
, l AS (SELECT DISTINCT metric.name AS name, metric.dateTimeMillis AS run_ms, dateTimeMillis, message FROM run_log)
SELECT r.name, r.run_ms, r.messages,
       (SELECT min(message) FROM l WHERE l.name = r.name AND l.run_ms = r.run_ms
                                     AND l.dateTimeMillis = r.last_ms) AS last_message
FROM r WHERE NOT r.complete
"""

LATEST_MODEL_PER_VERSION_SQL = "WITH r AS (" + RUN_LOG_RUNS_SQL + "), m AS (" + RUN_LOG_METRICS_SQL + """)
, best AS (
  SELECT * FROM r WHERE complete
  QUALIFY row_number() OVER (PARTITION BY name, version ORDER BY run_ms DESC, model_location DESC) = 1
)
SELECT b.name, b.version, b.run_ms, b.model_location, m.value AS accuracy
FROM best b LEFT JOIN m ON m.name = b.name AND m.run_ms = b.run_ms AND m.metric = 'accuracy' AND m.label IS NULL
"""

ACCURACY_TREND_BY_MONTH_SQL = "WITH m AS (" + RUN_LOG_METRICS_SQL + """)
SELECT name, CAST(date_trunc('month', make_timestamp(run_ms * 1000)) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS runs, avg(value) AS avg_accuracy, min(value) AS min_accuracy,
       max(value) AS max_accuracy
FROM m WHERE metric = 'accuracy' AND label IS NULL AND value IS NOT NULL
GROUP BY 1, 2
"""

REPORT_CHARACTERISTICS_FLAT_SQL = """
WITH r AS (
  SELECT metric.name AS name, metric.dateTimeMillis AS run_ms, arg_max(metric, dateTimeMillis) AS metric
  FROM run_log GROUP BY 1, 2
), e AS (
  SELECT name, run_ms, metric.label.name AS label_name,
         unnest(range(len(metric.characteristics))) AS position,
         unnest(metric.characteristics) AS c
  FROM r
)
SELECT name, run_ms, CAST(position AS INTEGER) AS position, c.name AS characteristic, c.hitScore AS hitScore,
       c.sample AS sample, c.hits AS hits, c.min AS min, c.max AS max, c.avg AS avg, c.stddev AS stddev,
       coalesce(c.name = label_name, false) AS is_label
FROM e
"""
