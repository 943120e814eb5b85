"""Clusters of deeds with identical parcel numbers, kept current while scored pairs stream in.

Two tables below ``out`` hold the state, one partition for each micro-batch: ``pairs``, the latest
scoring of each pair in the batch, and ``clusters``, the nodes whose cluster the batch changed.
A batch rebuilds only clusters that one of its pairs touches. It reads what earlier batches wrote
and replaces its own partitions, so a batch that runs again after a stop changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkqa.operators.graph import connected_components
from linkqa.operators.versions import latest_by_key
from linkqa.session import fresh_path, stored
from linkqa.sources.keyed import read_batches, read_latest, write_batch
from linkqa.sources.tables import stream_table
from linkqa.streaming import streams as st

PAIRS = "pair_id long, scored_at timestamp, batch_id string, score double, a string, b string, first_match timestamp, version long"
# A node that has left all clusters has no cluster_id.
CLUSTERS = "node string, linked_since timestamp, cluster_id string, cluster_size long, version long"


def latest_scorings(rows: DataFrame) -> DataFrame:
    """The latest scoring of each pair, with the earliest time of any that found equal parcel numbers."""
    first = rows.groupBy("pair_id").agg(F.min("first_match").alias("first_match"))
    return latest_by_key(rows.drop("first_match"), ["pair_id"], ["scored_at", "batch_id"]).join(first, "pair_id")


def clusters_of(edges: DataFrame) -> DataFrame:
    """node, linked_since, cluster_id and cluster_size for edges (a, b, first_match).

    A cluster is named after the node that was linked first, so it keeps its name as it grows."""
    ends = F.explode(F.array("a", "b")).alias("node")
    since = edges.select(ends, "first_match").groupBy("node").agg(F.min("first_match").alias("linked_since"))
    # both sides stored: the join of a very large cluster can then be split
    nodes = stored(connected_components(edges, "a", "b").join(since, "node"))
    named = stored(
        nodes.groupBy("component").agg(F.min(F.struct("linked_since", "node"))["node"].alias("cluster_id"), F.count(F.lit(1)).alias("cluster_size"))
    )
    return nodes.join(named, "component").select("node", "linked_since", "cluster_id", "cluster_size")


def merge_pairs(batch: DataFrame, batch_id: int, out: str) -> None:
    """Bring the clusters at ``out`` up to date with a batch of scored pairs."""
    spark, pairs, clusters = batch.sparkSession, f"{out}/pairs", f"{out}/clusters"
    score = F.col("apn_lev_ratio_score")
    rows = batch.select(
        "pair_id", "scored_at", "batch_id", score.alias("score"),
        F.concat(F.lit("A:"), "src_deed_key").alias("a"), F.concat(F.lit("B:"), "tgt_deed_key").alias("b"),
        F.when(score == 0, F.col("scored_at")).alias("first_match"), F.lit(batch_id).cast("long").alias("version"),
    )
    write_batch(latest_scorings(rows).select(*rows.columns), pairs, batch_id)

    known = read_batches(spark, pairs, PAIRS).where(F.col("version") <= batch_id)
    changed = known.where(F.col("version") == batch_id).select("pair_id")
    touched = known.join(changed, "pair_id", "left_semi").select(F.explode(F.array("a", "b")).alias("node")).distinct()
    if batch_id == 0:
        before = spark.createDataFrame([], CLUSTERS)
    else:
        earlier = read_batches(spark, clusters, CLUSTERS).where(F.col("version") < batch_id)
        before = latest_by_key(earlier, ["node"], ["version"]).where("cluster_id is not null")
    before = stored(before)
    broken = before.join(touched, "node", "left_semi").select("cluster_id").distinct()
    members = before.join(broken, "cluster_id", "left_semi").select("node")
    open_again = stored(touched.unionByName(members).distinct())

    # an edge at one of these nodes has both ends among them
    edges = latest_scorings(known).where("score = 0").join(open_again, F.col("a") == F.col("node"), "left_semi")
    now = clusters_of(stored(edges.select("a", "b", "first_match")))
    write_batch(open_again.join(now, "node", "left").withColumn("version", F.lit(batch_id).cast("long")), clusters, batch_id)


def start_parcel_clusters(
    spark: SparkSession, root: str, out: str, checkpoint: str, trigger: st.Trigger | None = None,
    max_files: int = st.MAX_FILES_PER_TRIGGER,
) -> StreamingQuery:
    """Keep the clusters at ``out`` current while scored pairs land; ``max_files`` bounds a batch."""
    return st._start(
        stream_table(spark, root, "deed_pairs", max_files), lambda batch, n: merge_pairs(batch, n, out), checkpoint, "append", trigger
    )


def read_parcel_clusters(spark: SparkSession, out: str) -> DataFrame:
    """Every linked node with its cluster."""
    return read_latest(spark, f"{out}/clusters", CLUSTERS, ["node"], ["version"]).where("cluster_id is not null").drop("version")


def parcel_clusters_stream(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of deeds with identical parcel numbers, maintained from the streamed scorings."""
    base = fresh_path(spark, "streams", "parcel_clusters")
    st.run(start_parcel_clusters(spark, root, f"{base}/out", f"{base}/checkpoint"))
    return read_parcel_clusters(spark, f"{base}/out")
