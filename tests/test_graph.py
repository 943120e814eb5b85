from pyspark.sql import functions as F

from linkqa.operators.graph import connected_components


def test_hub_chain_and_pairs(spark):
    hub = spark.range(1, 3000).select(F.lit(0).cast("long").alias("a"), F.col("id").alias("b"))
    chain = spark.range(5000, 5040).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    pairs = spark.createDataFrame([(9000, 9001), (9001, 9000), (9500, 9500), (2999, 7000)], "a long, b long")
    got = {r.node: r.component for r in connected_components(hub.union(chain).union(pairs), "a", "b").collect()}
    want = dict.fromkeys([*range(3000), 7000], 0) | dict.fromkeys(range(5000, 5041), 5000)
    assert got == want | {9000: 9000, 9001: 9000, 9500: 9500}
