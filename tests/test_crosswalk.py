import datetime as dt
import hashlib

from linkqa.plans import blocks, deeds, profiling, stored_predictions
from tests.oracle import assert_matches_sql

SQL = [
    (blocks.block_candidate_pairs, blocks.BLOCK_CANDIDATE_PAIRS_SQL),
    (stored_predictions.paired_run_comparison, stored_predictions.PAIRED_RUN_COMPARISON_SQL),
    (stored_predictions.model_drift_by_batch, stored_predictions.MODEL_DRIFT_BY_BATCH_SQL),
    (profiling.score_threshold_sweep, profiling.SCORE_THRESHOLD_SWEEP_SQL),
]


def test_match_sql(spark, tiny, odd):
    for query, sql in SQL:
        for root in (tiny, odd):
            assert_matches_sql(query(spark, root), root, sql)


def _deed(i, apn, at, name="A B"):
    return (i, apn, "06001", "1 MAIN ST", name, "C D", None, "DEED", None, at)
