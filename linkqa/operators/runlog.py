"""Mining the append-only run log.

Every line carries the run's report, so a run is identified by the report's
name and instant (``metric.name``, ``metric.dateTimeMillis``).  Lines are
re-sent and arrive out of order: a line counts once however often it appears.
Metric lines are free text ('Accuracy = 0.87', 'Recall(1.0) = 0.9', ...); they are
parsed with regular expressions into typed rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUN = ["name", "run_ms"]
MODEL_PREFIX = "storing model to: "
NUM = r"[-+]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?|NaN"

# (pattern, metric name or None when the first group names it, has label)
_RUN_LEVEL = [
    (rf"^Test Error = ({NUM})$", "test_error"),
    (rf"^Accuracy = ({NUM})$", "accuracy"),
    (rf"^Weighted precision: ({NUM})$", "weighted_precision"),
    (rf"^Weighted recall: ({NUM})$", "weighted_recall"),
    (rf"^Weighted F1 score: ({NUM})$", "weighted_f1"),
    (rf"^Weighted false positive rate: ({NUM})$", "weighted_fpr"),
]
_PER_LABEL = rf"^(Precision|Recall|FPR|F1-Score)\(({NUM})\) = ({NUM})$"
_PER_LABEL_NAMES = {"Precision": "precision", "Recall": "recall", "FPR": "fpr", "F1-Score": "f1"}
COUNT = NUM.removesuffix("|NaN")
MATRIX = rf"^\s*(?:{COUNT})(?:\s+(?:{COUNT}))*\s*$"


def log_lines(log: DataFrame) -> DataFrame:
    """Distinct log lines with their run key."""
    return log.select(
        F.col("metric.name").alias("name"),
        F.col("metric.dateTimeMillis").alias("run_ms"),
        "dateTimeMillis",
        "timeStamp",
        "timeZone",
        "message",
        "metric",
    ).dropDuplicates(["name", "run_ms", "dateTimeMillis", "timeStamp", "timeZone", "message"])


def runs(lines: DataFrame) -> DataFrame:
    """One row per run: span, distinct messages, completeness and model location."""
    is_model = F.col("message").startswith(MODEL_PREFIX)
    return lines.groupBy(*RUN).agg(
        F.max("metric.version").alias("version"),
        F.max("metric.methodology").alias("methodology"),
        F.count(F.lit(1)).alias("messages"),
        F.min("dateTimeMillis").alias("first_ms"),
        F.max("dateTimeMillis").alias("last_ms"),
        F.coalesce(F.max(is_model), F.lit(False)).alias("complete"),
        F.max(F.when(is_model, F.trim(F.substring(F.col("message"), len(MODEL_PREFIX) + 1, 1 << 30)))).alias(
            "model_location"
        ),
    )


def _number(c: Column) -> Column:
    return F.when(c != "NaN", c.cast("double"))


def metric_rows(lines: DataFrame) -> DataFrame:
    """Typed metric rows (name, run_ms, metric, label, value); the later line wins."""
    msg = F.trim(F.col("message"))
    metric = F.lit(None).cast("string")
    value = F.lit(None).cast("string")
    for pattern, name in reversed(_RUN_LEVEL):
        metric = F.when(msg.rlike(pattern), F.lit(name)).otherwise(metric)
        value = F.when(msg.rlike(pattern), F.regexp_extract(msg, pattern, 1)).otherwise(value)
    kind = F.regexp_extract(msg, _PER_LABEL, 1)
    per_label = msg.rlike(_PER_LABEL)
    label_metric = F.create_map(*[x for k, v in _PER_LABEL_NAMES.items() for x in (F.lit(k), F.lit(v))])[kind]
    parsed = lines.select(
        *RUN,
        "dateTimeMillis",
        F.when(per_label, label_metric).otherwise(metric).alias("metric"),
        F.when(per_label, _number(F.regexp_extract(msg, _PER_LABEL, 2))).alias("label"),
        _number(F.when(per_label, F.regexp_extract(msg, _PER_LABEL, 3)).otherwise(value)).alias("value"),
    ).where(F.col("metric").isNotNull())
    return parsed.groupBy(*RUN, "metric", "label").agg(
        F.max(F.struct("dateTimeMillis", "value")).alias("w")
    ).select(*RUN, "metric", "label", F.col("w.value").alias("value"))


def matrix_cells(lines: DataFrame) -> DataFrame:
    """Cells of each run's logged confusion-matrix text (the latest such message)."""
    m = lines.where(F.col("message").rlike(MATRIX)).groupBy(*RUN).agg(
        F.max(F.struct("dateTimeMillis", "message")).alias("w")
    )
    rows = F.filter(F.split(F.col("w.message"), r"\r?\n"), lambda x: F.regexp_replace(x, r"\s+", "") != "")
    by_row = m.select(*RUN, F.posexplode(rows).alias("row_index", "line"))
    nums = F.filter(F.split(F.col("line"), r"\s+"), lambda x: x != "")
    return by_row.select(*RUN, "row_index", F.posexplode(nums).alias("col_index", "num")).select(
        *RUN,
        F.col("row_index").cast("int"),
        F.col("col_index").cast("int"),
        F.col("num").cast("double").cast("long").alias("count"),
    )


def consistency_failures(lines: DataFrame, tol: float = 1e-9) -> DataFrame:
    """(run, check, detail) for logged metrics that contradict each other or the
    logged 2x2 matrix: test error + accuracy != 1, weighted recall != accuracy,
    matrix diagonal share != accuracy."""
    m = metric_rows(lines).where(F.col("label").isNull())
    wide = m.groupBy(*RUN).agg(
        *[F.max(F.when(F.col("metric") == k, F.col("value"))).alias(k) for k in ("test_error", "accuracy", "weighted_recall")]
    )
    cells = matrix_cells(lines).groupBy(*RUN).agg(
        F.count(F.lit(1)).alias("cells"),
        F.max("row_index").alias("max_row"),
        F.max("col_index").alias("max_col"),
        F.sum(F.when(F.col("row_index") == F.col("col_index"), F.col("count"))).alias("diag"),
        F.sum("count").alias("total"),
    ).where((F.col("cells") == 4) & (F.col("max_row") == 1) & (F.col("max_col") == 1))
    j = wide.join(cells, RUN, "left")
    acc, err, wr = F.col("accuracy"), F.col("test_error"), F.col("weighted_recall")
    matrix_acc = F.col("diag") / F.col("total")

    def txt(c):
        return c.cast("string")

    checks = F.array(
        F.when(
            err.isNotNull() & acc.isNotNull() & (F.abs(err + acc - 1) > tol),
            F.struct(F.lit("error_plus_accuracy").alias("check"), F.concat(txt(err + acc), F.lit(" vs "), F.lit("1.0")).alias("detail")),
        ),
        F.when(
            wr.isNotNull() & acc.isNotNull() & (F.abs(wr - acc) > tol),
            F.struct(F.lit("weighted_recall").alias("check"), F.concat(txt(wr), F.lit(" vs "), txt(acc)).alias("detail")),
        ),
        F.when(
            F.col("total").isNotNull() & (F.col("total") > 0) & acc.isNotNull() & (F.abs(matrix_acc - acc) > tol),
            F.struct(F.lit("matrix_accuracy").alias("check"), F.concat(txt(matrix_acc), F.lit(" vs "), txt(acc)).alias("detail")),
        ),
    )
    return j.select(*RUN, F.explode(F.filter(checks, lambda x: x.isNotNull())).alias("c")).select(
        *RUN, "c.check", "c.detail"
    )
