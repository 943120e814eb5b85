import pytest

from linkqa.plans import stored_predictions as sp
from tests.oracle import assert_matches_sql

CASES = [
    (sp.confusion_matrix, sp.CONFUSION_MATRIX_SQL),
    (sp.accuracy_and_error, sp.ACCURACY_AND_ERROR_SQL),
    (sp.class_support, sp.CLASS_SUPPORT_SQL),
    (sp.per_label_metrics, sp.PER_LABEL_METRICS_SQL),
    (sp.weighted_metrics, sp.WEIGHTED_METRICS_SQL),
    (sp.swapped_axis_metrics, sp.SWAPPED_AXIS_METRICS_SQL),
    (sp.performance_summary, sp.PERFORMANCE_SUMMARY_SQL),
    (sp.threshold_metrics, sp.THRESHOLD_METRICS_SQL),
    (sp.roc_auc_by_run, sp.ROC_AUC_BY_RUN_SQL),
    (sp.run_ranking, sp.RUN_RANKING_SQL),
    (sp.prediction_label_audit, sp.PREDICTION_LABEL_AUDIT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["tiny", "odd"])
def test_matches_sql(spark, request, scale, query, sql):
    root = request.getfixturevalue(scale)
    assert_matches_sql(query(spark, root), root, sql)
