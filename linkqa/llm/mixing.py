"""Mixtures of sources at given weights, by Pareto order sampling.

A source's share of the mixture gives each of its documents an expected number of copies. Its
whole part is taken for certain. The fraction that remains is an inclusion probability: the
documents are ranked by their random odds divided by their inclusion odds, and the first ones
are taken until the source has its size (Rosén, "On sampling with probability proportional to
size", 1997). Inclusion is unequal where documents have unequal preferences, and the size of
the sample is fixed, to within half a document.

The random number of a document comes from its id, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkqa.llm.support import WORD, table, unused
from linkqa.operators.running import running_totals
from linkqa.session import stored

#: No source is repeated more often than this.
MOST_COPIES = 3
WEIGHTS = (1, 2, 3)


def source_targets(sizes: DataFrame, weight: Column, most: float = MOST_COPIES) -> DataFrame:
    """Add target to source and source_size (one row a source).

    The targets add up to the size of all sources and stand in the ratio of their weights, but
    none is above ``most`` times its source's size; what a source can't take is shared among
    the others by weight, until none is above. So a level exists at which every source has
    weight x level or its limit: sources reach their limits in the order of limit / weight, and
    the level is found where the running sums meet the total.
    """
    everything = Window.partitionBy(F.lit(1))
    by_limit = everything.orderBy("full_at", F.col("source").asc_nulls_last())
    up_to = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(up_to), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(up_to), F.lit(0.0))
    )
    return (
        sizes.withColumn("weight", weight.cast("double"))
        .withColumn("most", F.col("source_size") * F.lit(float(most)))
        .withColumn("full_at", F.col("most") / F.col("weight"))
        .withColumn("level", level)
        # the first source that doesn't reach its limit sets the level; for those after it, it falls
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything))
        .select("source", "source_size", F.least("most", F.col("weight") * F.col("level")).alias("target"))
    )


def sample_copies(docs: DataFrame, targets: DataFrame, seed: int = 11, preference_col: str | None = None) -> DataFrame:
    """How many copies of each document the mixture takes.

    ``docs`` has doc_id, source and size; ``targets`` is the result of :func:`source_targets`.
    Returns ``docs`` with source_size, target and copies, one row for each row. Documents of size
    0 are taken like others. ``preference_col``, 1 if not given, multiplies a document's expected
    copies; null or negative counts as 0. No document gets more than MOST_COPIES.
    """
    liked = F.greatest(F.coalesce(F.col(preference_col), F.lit(0)), F.lit(0)) if preference_col else F.lit(1)
    docs = docs.withColumn("_liked", liked.cast("double"))
    shares = docs.groupBy(F.col("source").alias("_source")).agg(F.sum(F.col("_liked") * F.col("size")).alias("_size"))
    # stored, so that Spark can split the join for a source with very many rows
    shares = stored(shares.join(targets, F.col("_source").eqNullSafe(F.col("source"))).drop("source"))
    u = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) + 0.5) / (1 << 52)
    odds = lambda p: p / (1 - p)
    expected = F.least(F.coalesce(F.try_divide("target", "_size"), F.lit(1.0)) * F.col("_liked"), F.lit(float(MOST_COPIES)))
    drawn = (
        docs.join(shares, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("_expected", expected)
        .withColumn("_certain", F.floor("_expected"))
        .withColumn("_chance", F.col("_expected") - F.col("_certain"))
        .withColumn("_rank", F.when(F.col("_chance") > 0, odds(u) / odds(F.col("_chance"))))
        .drop("_liked", "_size", "_expected", "_source")
    )
    drawn = stored(drawn)
    wanted = drawn.groupBy(F.col("source").alias("_source")).agg(
        (F.first("target") - F.sum(F.col("_certain") * F.col("size"))).alias("_wanted")
    )
    ranked = stored(running_totals(drawn.where("_rank is not null"), ["source", "_rank", "doc_id"], "size"))
    firsts = ranked.groupBy(F.col("source").alias("_s")).agg(F.min("before").alias("_first"))
    wanted = stored(wanted.join(firsts, F.col("_source").eqNullSafe(F.col("_s"))).drop("_s"))
    # a document is taken if the size wanted reaches its middle
    taken = F.col("before") - F.col("_first") + F.col("size") / 2 <= F.col("_wanted")
    ranked = ranked.join(wanted, F.col("source").eqNullSafe(F.col("_source"))).withColumn(
        "copies", F.col("_certain") + taken.cast("int")
    )
    whole = drawn.where("_rank is null").withColumn("copies", F.col("_certain"))
    columns = [*(c for c in docs.columns if c != "_liked"), "source_size", "target", F.col("copies").cast("int")]
    return ranked.select(*columns).unionByName(whole.select(*columns))


def count_words(text_col: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")


def even_steps(sizes: DataFrame) -> Column:
    """The weights 1, 2, 3 in turn for the sources in the order of their names, a missing name last."""
    place = F.row_number().over(Window.partitionBy(F.lit(1)).orderBy(F.col("source").asc_nulls_last())) - 1
    return F.element_at(F.array(*map(F.lit, WEIGHTS)), place % len(WEIGHTS) + 1)


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """doc_id, source, size (words), source_size, target and copies for every row of ``docs``."""
    sized = stored(
        docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), count_words(text_col).alias("size"))
    )
    sizes = stored(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    return sample_copies(sized, source_targets(sizes, even_steps(sizes)))


def take_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mixture itself: the rows of ``docs``, each as often as it is taken. Rows with one id
    are taken alike, as often as the first of them; a row without an id is taken once."""
    copies, name, of = mix(docs, id_col, text_col, source_col), unused(docs, "copies"), unused(docs, "of")
    copies = copies.groupBy(F.col("doc_id").alias(of)).agg(F.min("copies").alias(name))
    many = docs.join(copies, F.col(id_col) == F.col(of), "left")
    return many.withColumn(name, F.explode(F.array_repeat(F.lit(1), F.coalesce(name, F.lit(1))))).select(*docs.columns)


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the mixture of all sources takes."""
    return mix(table(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )
