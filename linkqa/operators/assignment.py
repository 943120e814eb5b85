"""The best one-to-one choice from weighted pairs, by an auction.

Bertsekas's auction algorithm, all bidders at once: every free left node bids for the right
node that leaves it the greatest profit (weight less price), and raises its price by what it
prefers it to its second choice, and a little more. A right node goes to its highest bidder and
frees the one before.

Prices bound the sum that any choice can reach: all prices, and the best profit of every left
node. The auction ends as soon as the links made come close enough to that bound, so how good
the result is doesn't depend on the data or on a number of rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkqa.session import stored


def best_one_to_one(pairs: DataFrame, least: float, shortfall: float = 0.04) -> DataFrame:
    """Pairs of which no two share an ``a`` or a ``b``, with nearly the greatest sum of ``weight``.

    ``pairs`` has unique (a, b), with a weight of ``least`` (above 0) or more. The best sum is at
    most 1 + ``shortfall`` times that of the result. A price rises by ``shortfall * least`` at least,
    so a small shortfall takes many rounds where more nodes compete than can be linked."""
    if least <= 0:
        raise ValueError("weights must have a lower bound above 0")
    # at most this much is lost for each link, which weighs at least ``least``
    raise_by = shortfall * least
    pairs = stored(pairs.select("a", "b", "weight"))
    # taken right nodes: who holds them, the weight of that pair, and the price
    held = pairs.select("b", F.col("a").alias("holder"), "weight", F.col("weight").alias("price")).limit(0)
    # equal profits: each left node has its own order, or all would bid for the same one
    by_profit = Window.partitionBy("a").orderBy(F.desc("profit"), F.xxhash64("a", "b"), "b")
    while True:
        priced = pairs.join(held.select("b", "price"), "b", "left").withColumn("price", F.coalesce("price", F.lit(0.0)))
        first_two = (
            priced.withColumn("profit", F.col("weight") - F.col("price")).withColumn("place", F.row_number().over(by_profit)).where("place <= 2")
        )
        best = F.max(F.when(F.col("place") == 1, F.struct("profit", "b", "weight", "price")))
        second = F.greatest(F.lit(0.0), F.max(F.when(F.col("place") == 2, F.col("profit"))))
        wishes = stored(
            first_two.groupBy("a").agg(best.alias("best"), second.alias("second")).where("best.profit > 0").select("a", "best.*", "second")
        )
        reached, prices = held.agg(F.coalesce(F.sum("weight"), F.lit(0.0)), F.coalesce(F.sum("price"), F.lit(0.0))).first()
        bound = prices + wishes.agg(F.coalesce(F.sum("profit"), F.lit(0.0))).first()[0]
        if bound <= reached * (1 + shortfall) + 1e-9:
            return held.select(F.col("holder").alias("a"), "b", "weight")
        bids = (
            wishes.join(held.select(F.col("holder").alias("a")), "a", "left_anti")
            .withColumn("price", F.col("price") + F.col("profit") - F.col("second") + raise_by)
            .groupBy("b").agg(F.max(F.struct("price", "a", "weight")).alias("won"))
            .select("b", F.col("won.a").alias("holder"), "won.weight", "won.price")
        )
        held = stored(held.join(bids, "b", "left_anti").unionByName(bids))
