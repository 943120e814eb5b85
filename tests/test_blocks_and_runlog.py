import pytest
from pyspark.sql import functions as F

from linkqa.plans import blocks as bp
from linkqa.plans import run_history as rh
from linkqa.session import fresh_path
from linkqa.sources.tables import read_table
from tests.oracle import assert_matches_sql, duckdb_rows

CASES = [
    (bp.current_blocks, bp.CURRENT_BLOCKS_SQL),
    (bp.block_counters, bp.BLOCK_COUNTERS_SQL),
    (bp.malformed_block_payloads, bp.MALFORMED_BLOCK_PAYLOADS_SQL),
    (bp.largest_blocks, bp.LARGEST_BLOCKS_SQL),
    (rh.run_log_runs, rh.RUN_LOG_RUNS_SQL),
    (rh.run_log_metrics, rh.RUN_LOG_METRICS_SQL),
    (rh.incomplete_runs, rh.INCOMPLETE_RUNS_SQL),
    (rh.latest_model_per_version, rh.LATEST_MODEL_PER_VERSION_SQL),
    (rh.accuracy_trend_by_month, rh.ACCURACY_TREND_BY_MONTH_SQL),
    (rh.report_characteristics_flat, rh.REPORT_CHARACTERISTICS_FLAT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["small", "odd"])
def test_matches_sql(spark, request, scale, query, sql):
    root = request.getfixturevalue(scale)
    assert_matches_sql(query(spark, root), root, sql)


def test_feed_merge_is_order_independent(spark, odd):
    feed = read_table(spark, odd, "block_feed")
    newer, older = feed.where("batch_dt >= '2025-01-01'"), feed.where("batch_dt < '2025-01-01'")
    t1, t2 = fresh_path(spark, "b1"), fresh_path(spark, "b2")
    bp.merge_feed(newer, t1, 1)
    bp.merge_feed(older, t1, 2)  # late, older events arrive after newer ones
    bp.merge_feed(feed, t2, 1)
    bp.merge_feed(feed, t2, 1)  # a replay changes nothing
    a = sorted(map(tuple, bp.read_members(spark, t1).collect()))
    b = sorted(map(tuple, bp.read_members(spark, t2).collect()))
    assert a == b


def test_heavy_keys_bounds(spark, small):
    got = {r.block_key: r.est for r in bp.approx_heavy_block_keys(spark, small).collect()}
    _, counts = duckdb_rows(small, "SELECT block_key, count(*) FROM candidate_pairs GROUP BY 1")
    n = sum(c for _, c in counts)
    exact = dict(counts)
    for k, c in exact.items():
        if c > 0.002 * n:
            assert k in got
        if c < 0.001 * n:
            assert k not in got
    for k, est in got.items():
        assert abs(est - exact[k]) <= 0.001 * n


def test_confusion_cells_and_consistency(spark, small):
    cells = rh.run_log_confusion(spark, small).collect()
    runs = {(r.name, r.run_ms) for r in cells}
    assert runs and all(r["count"] >= 0 for r in cells)
    checks = rh.log_consistency_check(spark, small).collect()
    assert all(c.check in ("error_plus_accuracy", "weighted_recall", "matrix_accuracy") and " vs " in c.detail for c in checks)


def test_metric_parsing_of_made_up_lines(spark):
    # log lines made up for this test
    from linkqa.operators import runlog as rl

    metric = {"name": "m", "dateTimeMillis": 5}
    rows = [
        ("Accuracy = 0.75", 1), ("Accuracy = 0.8", 2), ("Precision(1.0) = NaN ", 1),
        ("Weighted F1 score: 1.5E-3", 1), ("Confusion matrix:", 1), ("3.0  1.0\n\n 0.0 4.0\n", 1),
    ]
    df = spark.createDataFrame(
        [("t", "UTC", ms, m, metric) for m, ms in rows],
        "timeStamp string, timeZone string, dateTimeMillis long, message string, metric struct<name:string,dateTimeMillis:long>",
    )
    report = df.metric.withField("version", F.lit("1")).withField("methodology", F.lit("x"))
    lines = rl.log_lines(df.withColumn("metric", report))
    got = {(r.metric, r.label): r.value for r in rl.metric_rows(lines).collect()}
    assert got == {("accuracy", None): 0.8, ("precision", 1.0): None, ("weighted_f1", None): 0.0015}
    cells = sorted((r.row_index, r.col_index, r["count"]) for r in rl.matrix_cells(lines).collect())
    assert cells == [(0, 0, 3), (0, 1, 1), (1, 0, 0), (1, 1, 4)]


def test_consistency_checks_fire_on_made_up_contradictions(spark):
    # log lines made up for this test: every check contradicts
    from linkqa.operators import runlog as rl

    msgs = ["Test Error = 0.3", "Accuracy = 0.8", "Weighted recall: 0.7", "3 1\n0 4"]
    df = spark.createDataFrame(
        [("t", "UTC", i, m, {"name": "m", "dateTimeMillis": 9, "version": "1", "methodology": "x"}) for i, m in enumerate(msgs)],
        "timeStamp string, timeZone string, dateTimeMillis long, message string, "
        "metric struct<name:string,dateTimeMillis:long,version:string,methodology:string>",
    )
    got = {r.check: r.detail for r in rl.consistency_failures(rl.log_lines(df)).collect()}
    assert set(got) == {"error_plus_accuracy", "weighted_recall", "matrix_accuracy"}
    assert got["weighted_recall"] == "0.7 vs 0.8"
    assert got["matrix_accuracy"] == "0.875 vs 0.8"


def test_only_one_complete_object_is_a_payload(spark):
    from linkqa.operators.blocks import payload_problem

    cases = {
        '{"apn":"1"}': None, ' {"apn":"1"} ': None, '{"apn":"1"} x': "invalid_json", '{"apn":"1"}{"apn":"2"}': "invalid_json",
        '{"apn":"1"},{"apn":"2"}': "invalid_json", '{"apn":"1"}] x': "invalid_json", '{"apn":"1"': "invalid_json", "[1]": "invalid_json",
        '{"apn":null}': "no_apn", '{"merged":true}': "no_apn", None: "missing", "": "invalid_json",
    }
    rows = spark.createDataFrame([(d,) for d in cases], "data string")
    assert {r[0]: r[1] for r in rows.select("data", payload_problem(rows["data"])).collect()} == cases


def test_matrix_with_nan_is_no_matrix(spark):
    from linkqa.operators import runlog as rl

    lines = spark.createDataFrame(
        [("a", 1, 1, "3 NaN\n1 2"), ("b", 1, 1, "3 1\n1 2")], "name string, run_ms long, dateTimeMillis long, message string"
    )
    assert {r.name for r in rl.matrix_cells(lines).collect()} == {"b"}
