"""Invariants of the evaluation, labels and plans, on generated and hand-made rows."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linkqa.operators import evaluation as ev
from linkqa.operators import labels as lb
from linkqa.plans import stored_predictions as sp
from linkqa.sources.tables import read_table
from linkqa.spec import DEED_MATCH_MODEL
from tests.oracle import normalized

pairs_of_classes = st.lists(st.tuples(st.sampled_from([0.0, 1.0, 2.0]), st.sampled_from([0.0, 1.0, 2.0])), min_size=1, max_size=40)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=pairs_of_classes)
def test_metric_invariants(spark, rows):
    df = spark.createDataFrame(rows, "label double, prediction double")
    cells = ev.confusion_cells(df).collect()
    assert sum(c.n for c in cells) == len(rows)
    acc = ev.accuracy_and_error(ev.confusion_cells(df)).first()
    assert abs(acc.accuracy + acc.test_error - 1) < 1e-12
    pl = ev.per_label_metrics(ev.class_support(ev.confusion_cells(df)))
    w = ev.weighted_metrics(pl).first()
    assert abs(w.weighted_recall - w.accuracy) < 1e-12
    assert {r.label for r in pl.collect()} == {r[0] for r in rows}


def test_matches_multiclass_metrics(spark, small):
    from pyspark.mllib.evaluation import MulticlassMetrics

    rows = sp.evaluation_rows(spark, small)
    run = rows.groupBy("model_run_id").count().orderBy(F.col("count").desc()).first()["model_run_id"]
    one = rows.where(F.col("model_run_id") == run).select("prediction", "label")
    mm = MulticlassMetrics(one.rdd.map(tuple))
    w = {r.model_run_id: r for r in sp.weighted_metrics(spark, small).collect()}[run]
    assert abs(w.accuracy - mm.accuracy) < 1e-12
    assert abs(w.weighted_precision - mm.weightedPrecision) < 1e-12
    assert abs(w.weighted_f1 - mm.weightedFMeasure()) < 1e-12
    assert abs(w.weighted_fpr - mm.weightedFalsePositiveRate) < 1e-12
    for r in sp.per_label_metrics(spark, small).where(F.col("model_run_id") == run).collect():
        assert abs(r.precision - mm.precision(r.label)) < 1e-12
        assert abs(r.recall - mm.recall(r.label)) < 1e-12
        assert abs(r.f1 - mm.fMeasure(r.label)) < 1e-12


def test_missing_feature_policies(spark):
    # one made-up pair with missing address, seller and interval flag
    df = spark.createDataFrame(
        [(1, None, 0.0, None, 0.5, None, None, 1)],
        "pair_id long, scored_at long, apn_lev_ratio_score double, addr_lev_ratio_score double, "
        "buyer_lev_ratio_score double, seller_lev_ratio_score double, date_interval_match int, date_exact_match int",
    )
    feats = DEED_MATCH_MODEL.features
    zero = lb.decisive_examples(df, DEED_MATCH_MODEL.label, feats, "zero").first()
    mism = lb.decisive_examples(df, DEED_MATCH_MODEL.label, feats, "mismatch").first()
    assert [zero[c.name] for c in feats] == [0.0, 0.5, 0.0, 0.0, 1.0]
    assert [mism[c.name] for c in feats] == [1.0, 0.5, 1.0, 0.0, 1.0]
    assert lb.decisive_examples(df, DEED_MATCH_MODEL.label, feats, "drop").count() == 0


def test_plans_stay_in_the_jvm(spark, tiny):
    from linkqa.plans import blocks, deeds, ingest, profiling, run_history, training

    queries = [
        profiling.score_profile, profiling.profile_by_county, profiling.score_histogram,
        profiling.score_drift_by_month, training.feature_rows_zero_fill, training.keyed_train_test_split,
        ingest.current_pair_scores, ingest.rescored_pairs, deeds.orphan_candidates, deeds.registry_populations,
        blocks.block_counters, run_history.run_log_metrics, run_history.run_log_confusion, sp.roc_auc_by_run,
    ]
    for q in queries:
        plan = q(spark, tiny)._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "PythonUDF" not in plan, q.__name__


def test_hot_key_holding_a_third_of_rows(spark):
    import datetime as dt

    from linkqa.operators.versions import latest_by_key

    # made-up scorings: pair 1 is re-scored 600 times, 1200 other pairs once
    base = dt.datetime(2024, 1, 1)
    rows = [(1, base + dt.timedelta(minutes=i), f"b{i:04d}", i * 0.001) for i in range(600)]
    rows += [(100 + i, base, "b0000", 0.0) for i in range(1200)]
    df = spark.createDataFrame(rows, "pair_id long, scored_at timestamp, batch_id string, score double").repartition(8)
    cur = {r.pair_id: r for r in latest_by_key(df, ["pair_id"], ["scored_at", "batch_id"]).collect()}
    assert len(cur) == 1201 and cur[1].batch_id == "b0599"


def test_aggregates_combine_before_the_shuffle(spark, tiny):
    from linkqa.operators.versions import latest_by_key
    from linkqa.plans import ingest

    def plan(df):
        return df._jdf.queryExecution().executedPlan().toString()

    pairs = read_table(spark, tiny, "deed_pairs")
    assert "partial_max" in plan(latest_by_key(pairs, ["pair_id"], ["scored_at", "batch_id"]))
    assert "partial_count" in plan(ev.confusion_cells(sp.evaluation_rows(spark, tiny), ["model_run_id"]))
    assert "partial_min" in plan(ingest.rescored_pairs(spark, tiny))


def test_tables_in_other_file_formats(spark, tiny):
    import tempfile

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    pairs = read_table(spark, tiny, "deed_pairs")
    pairs.write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(f"{root}/deed_pairs.json")
    back = read_table(spark, root, "deed_pairs", fmt="json")
    assert back.schema == pairs.schema
    assert normalized(map(tuple, back.collect())) == normalized(map(tuple, pairs.collect()))
    via_options = read_table(spark, "", "deed_pairs", fmt="json", options={"path": f"{root}/deed_pairs.json"})
    assert via_options.count() == pairs.count()
