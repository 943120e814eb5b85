"""Model queries over tables that leave nothing to learn from."""

import shutil

import pytest
from pyspark.sql import functions as F

from linkqa.plans import  training
from linkqa.sources.tables import read_table


@pytest.fixture(scope="module", params=["no pairs", "partial scores only"])
def root(request, spark, tiny, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    shutil.copy(f"{tiny}/linkage_specs.parquet", folder)
    pairs = read_table(spark, tiny, "deed_pairs").withColumn("apn_lev_ratio_score", F.lit(0.5))
    pairs.where(F.lit(request.param != "no pairs")).write.parquet(f"{folder}/deed_pairs.parquet")
    return str(folder)


def test_probabilities_are_a_half(spark, root):
    pairs = read_table(spark, root, "deed_pairs").count()
    rows = training.match_probabilities(spark, root).collect()
    assert len(rows) == pairs and {r.match_probability for r in rows} <= {0.5}
    assert [r.coefficient for r in training.logistic_coefficients(spark, root).collect()] == [0.0] * 5


@pytest.mark.parametrize(
    "query",
    [
        training.logistic_predictions, training.forest_hard_vote_predictions, training.forest_soft_vote_predictions,
        training.single_tree_predictions, training.saved_model_rescoring, training.forest_evaluation_by_county,
    ],
)
def test_no_test_rows_give_no_rows(spark, root, query):
    assert query(spark, root).collect() == []
