"""Match classifiers: logistic regression, random forest and a single tree.

Training uses ``pyspark.ml`` (distributed gradient and histogram aggregation).

* Logistic scoring is a plain SQL expression, ``1 / (1 + exp(-(w . x + b)))``.
* Tree scoring uses the model's own ``transform``, which gives the leaf that each tree
  reaches and the averaged class shares (the soft vote).  The hard (majority) vote looks
  the leaves' classes up in a table built from the saved nodes; its size is bounded by
  the model (trees x leaves), never by the data.

A model depends on its training rows and parameters only, not on the cluster: see
:func:`in_fixed_order`.

Without training rows a model knows nothing: the logistic weights are 0, so every probability is a
half, and every tree is one leaf that votes 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FEATURES = "features"


def assemble(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=list(feature_cols), outputCol=FEATURES).transform(df)


def in_fixed_order(df: DataFrame, rows: int, rows_per_partition: int = 100_000, least: int = 8) -> DataFrame:
    """The ``rows`` rows dealt out and sorted by their values, features apart.

    Bootstrap samples and split candidates are drawn by partition and row number, so a
    seed gives the same model only for the same partitions.  Their number follows from
    the number of rows, never from cores or session settings.  A forest keeps over a
    kilobyte for each row while it trains, so a partition holds at most 100,000.
    """
    columns = [c for c in df.columns if c != FEATURES]
    partitions = max(least, -(-rows // rows_per_partition))
    return df.repartition(partitions, *columns).sortWithinPartitions(*columns)


def training_data(train: DataFrame, feature_cols: Sequence[str]) -> tuple[DataFrame, int]:
    """The training rows with their features assembled, in a fixed order, and their number.

    If there are none, one row of class 0 with all features 0, from which nothing is learnt."""
    rows = train.count()
    if not rows:
        columns = ["label", *feature_cols]
        train = train.sparkSession.createDataFrame([(0.0,) * len(columns)], ", ".join(f"`{c}` double" for c in columns))
    return in_fixed_order(assemble(train, feature_cols), rows), rows


def train_logistic(
    train: DataFrame, feature_cols: Sequence[str], fit_intercept: bool = False
) -> LogisticRegressionModel:
    """Binary logistic regression, unregularised, L-BFGS, 100 iterations, tol 1e-6."""
    lr = LogisticRegression(
        featuresCol=FEATURES,
        labelCol="label",
        family="binomial",
        fitIntercept=fit_intercept,
        regParam=0.0,
        elasticNetParam=0.0,
        maxIter=100,
        tol=1e-6,
    )
    return lr.fit(training_data(train, feature_cols)[0])


def logistic_probability(model: LogisticRegressionModel, feature_cols: Sequence[str]) -> Column:
    """Probability of class 1 as a SQL expression of the feature columns."""
    margin = F.lit(float(model.intercept))
    for w, c in zip(model.coefficients.toArray(), feature_cols):
        margin = margin + F.lit(float(w)) * F.col(c)
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def train_forest_counted(
    train: DataFrame,
    feature_cols: Sequence[str],
    **params,
):
    """:func:`train_forest` that also returns the number of training rows."""
    return train_forest(train, feature_cols, _count=True, **params)


def train_forest(
    train: DataFrame,
    feature_cols: Sequence[str],
    num_trees: int = 256,
    max_depth: int = 4,
    max_bins: int = 32,
    seed: int = 11,
    bootstrap: bool = True,
    feature_subset: str = "auto",
    _count: bool = False,
):
    """Two-class Gini forest over continuous features.

    ``auto`` tries about sqrt(#features) features per split; a single tree with
    ``bootstrap=False`` and ``feature_subset="all"`` is a plain decision tree."""
    rf = RandomForestClassifier(
        featuresCol=FEATURES,
        labelCol="label",
        numTrees=num_trees,
        maxDepth=max_depth,
        maxBins=max_bins,
        impurity="gini",
        featureSubsetStrategy=feature_subset,
        bootstrap=bootstrap,
        seed=seed,
        # performance only: walk the trees again at each level, since node ids kept for
        # each row and tree would triple the memory, and grow more nodes per pass over the data
        cacheNodeIds=False,
        maxMemoryInMB=512,
    )
    data, rows = training_data(train, feature_cols)
    data = data.persist()
    try:
        model = rf.fit(data)
        return (model, rows) if _count else model
    finally:
        data.unpersist()


def train_single_tree(train: DataFrame, feature_cols: Sequence[str], max_depth: int = 4, max_bins: int = 32, seed: int = 11):
    """One unbagged tree using all features."""
    return train_forest(train, feature_cols, 1, max_depth, max_bins, seed, bootstrap=False, feature_subset="all")


def save_model(model, path: str) -> str:
    model.write().save(path)
    return path


def load_forest(path: str) -> RandomForestClassificationModel:
    return RandomForestClassificationModel.load(path)


def saved_max_depth(spark: SparkSession, model_path: str) -> int:
    """The ``maxDepth`` parameter recorded in a saved tree model's metadata."""
    meta = spark.read.json(model_path.rstrip("/") + "/metadata")
    return int(meta.select("paramMap.maxDepth").first()[0])


def saved_nodes(spark: SparkSession, model_path: str) -> DataFrame:
    """Every split and leaf of a saved forest as rows.

    Columns: tree_id, node_id, is_leaf, feature, threshold, left_child, right_child,
    prediction (leaves only; split fields NULL there) and class1_share (the leaf's share
    of class-1 training weight, 0 if training saw no such class).  Rows with a value
    ``<= threshold`` go to the left child.
    """
    raw = spark.read.parquet(model_path.rstrip("/") + "/data").select(
        F.col("treeID").alias("tree_id"), "nodeData.*"
    )
    is_leaf = F.col("leftChild") < 0
    stats = F.col("impurityStats")
    return raw.select(
        F.col("tree_id").cast("int"),
        F.col("id").cast("int").alias("node_id"),
        is_leaf.alias("is_leaf"),
        F.when(~is_leaf, F.col("split.featureIndex")).cast("int").alias("feature"),
        F.when(~is_leaf, F.get("split.leftCategoriesOrThreshold", F.lit(0))).alias("threshold"),
        F.when(~is_leaf, F.col("leftChild")).cast("int").alias("left_child"),
        F.when(~is_leaf, F.col("rightChild")).cast("int").alias("right_child"),
        F.when(is_leaf, F.col("prediction")).alias("prediction"),
        F.when(
            is_leaf,
            F.try_divide(
                F.coalesce(F.get(stats, F.lit(1)), F.lit(0.0)), F.aggregate(stats, F.lit(0.0), lambda a, x: a + x)
            ),
        ).alias("class1_share"),
    )


def node_table(spark: SparkSession, model_path: str) -> DataFrame:
    """:func:`saved_nodes` with each node's depth."""
    nodes = saved_nodes(spark, model_path)
    # walk down from the roots, one join per level of the model's maximum depth
    level = nodes.where(F.col("node_id") == 0).select("tree_id", "node_id", F.lit(0).alias("depth"))
    depths = level
    children = nodes.where(~F.col("is_leaf")).select(
        "tree_id", "node_id", F.explode(F.array("left_child", "right_child")).alias("child")
    )
    for _ in range(saved_max_depth(spark, model_path)):
        level = level.join(children, ["tree_id", "node_id"]).select(
            "tree_id", F.col("child").alias("node_id"), (F.col("depth") + 1).alias("depth")
        )
        depths = depths.unionByName(level)
    return nodes.join(depths, ["tree_id", "node_id"]).select(
        "tree_id", "node_id", "depth", *[c for c in nodes.columns if c not in ("tree_id", "node_id")]
    )


class ForestScorer:
    """Scores rows with a trained forest, keeping every step in the JVM.

    The model's compiled ``transform`` yields, per row, the index of the leaf each
    tree reaches (leaves numbered left to right) and the averaged class
    probabilities (the soft vote).  The hard vote looks every leaf up in a table
    of leaf classes built from the saved node table; that table is bounded by
    trees x leaves, never by the data.
    """

    def __init__(self, model, nodes: DataFrame, feature_cols: Sequence[str]):
        self.model = model
        self.feature_cols = list(feature_cols)
        trees: dict[int, dict[int, dict]] = {}
        for r in nodes.collect():
            trees.setdefault(r["tree_id"], {})[r["node_id"]] = r.asDict()
        self.trees = trees
        self.leaf_classes = [self._leaves_in_order(trees[t]) for t in sorted(trees)]

    @staticmethod
    def _leaves_in_order(nodes: dict[int, dict]) -> list[int]:
        out, stack = [], [0]
        while stack:
            n = nodes[stack.pop()]
            if n["is_leaf"]:
                out.append(1 if n["prediction"] == 1.0 else 0)
            else:
                stack.append(n["right_child"])
                stack.append(n["left_child"])
        return out

    @property
    def num_trees(self) -> int:
        return len(self.leaf_classes)

    def score(self, df: DataFrame) -> DataFrame:
        """``df`` plus votes_1 (trees voting 1), probability (soft vote) and
        prediction (hard vote: 1.0 when more than half the trees vote 1)."""
        from pyspark.ml.functions import vector_to_array

        m = self.model.copy()
        m.setFeaturesCol("_features").setLeafCol("_leaf").setProbabilityCol("_prob")
        m.setRawPredictionCol("_raw").setPredictionCol("_pred")
        assembled = VectorAssembler(inputCols=self.feature_cols, outputCol="_features").transform(df)
        lookup = F.array(*[F.array(*[F.lit(c) for c in classes]) for classes in self.leaf_classes])
        leaves = vector_to_array(F.col("_leaf"))
        votes = F.aggregate(
            F.zip_with(leaves, lookup, lambda leaf, table: F.element_at(table, leaf.cast("int") + 1)),
            F.lit(0),
            lambda acc, v: acc + v,
        )
        out = m.transform(assembled).select(
            *[F.col(c) for c in df.columns],
            votes.cast("int").alias("votes_1"),
            F.coalesce(F.get(vector_to_array(F.col("_prob")), F.lit(1)), F.lit(0.0)).alias("probability"),
        )
        return out.withColumn(
            "prediction", F.when(F.col("votes_1") * 2 > self.num_trees, 1.0).otherwise(0.0)
        )
