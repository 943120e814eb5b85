"""Pairs of records whose words are alike, where rare words count more.

A record's words are a set. A word weighs ln(D / d) for D records, d of which have it, and two
sets are as similar as the weight of their common words over the weight of all their words
(weighted Jaccard). Similar sets are found without comparing all of them:

1. Records with the same words form one class; only classes are compared. A class is named by the
   64-bit hash of its words, so each record knows its class without a shuffle. Two sets of words
   among ten million share a name once in 300,000 times.
2. Each class puts its words in an order drawn by weight: every word gets an exponential number,
   whose rate is its weight, from a hash, and the least comes first. The first words that weigh
   ln(D) together make a draw's key. Unrelated records share such words once in D times, so a
   record meets few by chance, however many there are. There are ``DRAWS`` orders, many of which
   start with the same words, and so give the same key. Words of a standard text come together, so its rarest word stands for the others, see :func:`implied_words`.
3. Classes whose words weigh too little for that draw minima instead: two classes draw the same
   least word with a probability equal to their similarity, and ``ROWS`` of them make one of
   ``BANDS`` keys. Classes near the limit, ``HEAVY`` times ln(D), have both kinds of keys.
4. Classes that agree in any key are compared exactly.

So no pair is returned that isn't similar enough, and classes are compared with themselves
always. Of light classes, a pair of different sets with similarity s is missed with probability
(1 - s^ROWS)^BANDS: 2% at 0.5, and less than 0.1% from 0.6 on.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkqa.session import stored

ROWS, BANDS = 4, 60
DRAWS, HEAVY = 24, 2.2
FREQUENT, FEW = 500, 200


def words_of(*texts: str | Column) -> Column:
    """The distinct runs of letters and decimal digits in the upper-cased texts, sorted."""
    return F.array_sort(F.array_distinct(F.regexp_extract_all(F.upper(F.concat_ws(" ", *texts)), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def band_keys(hashes: np.ndarray, weights: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The band keys (sets x BANDS) of sets that lie in a row, each from one of ``starts``.

    Equal words have equal weights everywhere, so a minimum names its word."""
    keys = np.zeros((len(starts), BANDS), np.uint64)
    for i in range(ROWS * BANDS):
        seed = np.uint64((i + 1) * 0x9E3779B97F4A7C15 % 2**64)
        drawn = (_mixed(hashes ^ seed) >> np.uint64(11)).astype(np.float64) + 0.5
        least = np.minimum.reduceat(-np.log(drawn * 2.0**-53) / weights, starts)
        keys[:, i // ROWS] = _mixed(keys[:, i // ROWS] + least.view(np.uint64) + seed)
    return keys


def draw_keys(hashes: np.ndarray, weights: np.ndarray, starts: np.ndarray, enough: float) -> np.ndarray:
    """The keys (sets x DRAWS) of the first words, in orders drawn by weight, that weigh ``enough``
    together. Four words always do, so that sets of many light words meet as well. A key names its
    words, whatever the order: the same words give the same key in every draw."""
    keys = np.empty((len(starts), DRAWS), np.uint64)
    sizes = np.diff(starts, append=len(hashes))
    names = _mixed(hashes)
    sets, place = np.repeat(np.arange(len(starts)), sizes), np.arange(len(hashes)) - np.repeat(starts, sizes)
    for i in range(DRAWS):
        drawn = _mixed(hashes ^ np.uint64((i + 1) * 0xD1342543DE82EF95 % 2**64))
        order = np.lexsort((-np.log(((drawn >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / weights, sets))
        before = np.zeros(len(hashes))
        taken = place < ROWS
        for k in range(1, ROWS):
            at = np.flatnonzero(place >= k)
            before[at] += weights[order[at - k]]
        keys[:, i] = np.add.reduceat(np.where(taken & (before < enough), names[order], np.uint64(0)), starts)
    return keys


def _keys_of(enough: float, least: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows (class, key), each once, for batches of classes with the hashes and weights of their words."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if not b.num_rows:
                continue
            total = b.column("total").to_numpy()
            # a set is never alike enough to one that weighs less than ``least`` times as much
            for chosen, keys_of in (
                (total >= HEAVY * enough * min(least, 1) * (1 - 1e-9), lambda *words: draw_keys(*words, enough)),
                (total < HEAVY * enough, band_keys),
            ):
                part = b.filter(pa.array(chosen))
                if part.num_rows:
                    sizes = pc.list_value_length(part.column("hashes")).to_numpy()
                    hashes, weights = (part.column(c).flatten().to_numpy() for c in ("hashes", "weights"))
                    keys = keys_of(hashes.view(np.uint64), weights, np.cumsum(sizes) - sizes)
                    # 40 bits tell keys apart well enough; as the last column they take the least room in a shuffle
                    short = np.sort(keys >> np.uint64(24), axis=1).view(np.int64)
                    new = np.diff(short, axis=1, prepend=-1) != 0
                    classes = np.repeat(part.column("class").to_numpy(), new.sum(axis=1))
                    yield pa.RecordBatch.from_arrays([pa.array(classes), pa.array(short[new])], names=["class", "key"])

    return keyed


def records_with(term: Column) -> Column:
    """How many records have the word of a term "word records"."""
    return F.substring_index(term, " ", -1).cast("double")


def implied_words(terms: DataFrame, total: int) -> DataFrame:
    """Rows (class, implied): the terms of a class that another of its words brings along.

    Of two words that one in ``FREQUENT`` records has, and more than ``FEW``, the rarer implies the other if it
    comes with it at least half of the time. The number of such words is bounded by ``FREQUENT``
    times the mean number of words in a record, whatever the number of records."""
    frequent = F.filter("terms", lambda t: records_with(t) > max(FEW, total / FREQUENT))
    sets = terms.select("n", F.array_sort(F.transform(frequent, lambda t: F.struct(records_with(t).alias("records"), t.alias("term")))).alias("words"))
    pairs = sets.select("n", "words", F.posexplode("words").alias("at", "rare")).select(
        "n", "rare", F.explode(F.expr("slice(words, at + 2, size(words))")).alias("other")
    )
    rules = pairs.groupBy("rare", "other").agg(F.sum("n").alias("together")).where(F.col("together") * 2 >= F.col("rare.records"))
    rules = F.broadcast(stored(rules.groupBy(F.col("rare.term").alias("term")).agg(F.collect_list("other.term").alias("implied"))))
    found = terms.select("class", F.explode("terms").alias("term")).join(rules, "term")
    return found.groupBy("class").agg(F.array_distinct(F.flatten(F.collect_list("implied"))).alias("implied"))


def similar_pairs(a: DataFrame, b: DataFrame, least: float) -> DataFrame:
    """id_a, id_b and similarity of every row of ``a`` and row of ``b`` that are similar enough.

    Both have the columns id and words (an array without repeats, sorted). Words are weighed over
    both tables. Rows without words, or whose words are in every row, have no partner."""
    sides = (rows.select(F.lit(is_a).alias("is_a"), "id", F.xxhash64("words").alias("class"), "words") for rows, is_a in ((a, True), (b, False)))
    records = stored(DataFrame.unionByName(*sides))
    total = records.count()
    words = records.select("class", "is_a", F.explode("words").alias("word"))
    counts = stored(words.groupBy("word").agg(F.count(F.lit(1)).alias("records")).where(F.col("records") < total))
    # a term is the text "word records": Spark looks up texts when it intersects arrays, but compares structs one by one
    term = F.concat_ws(" ", "word", F.col("records").cast("string"))
    # each of the n records of a class has each term once
    terms = stored(
        words.join(counts, "word").groupBy("class")
        .agg(F.array_sort(F.collect_set(term)).alias("terms"), F.count(F.lit(1)).alias("n"), F.max("is_a").alias("a"), F.max(~F.col("is_a")).alias("b"))
        .withColumn("n", (F.col("n") / F.size("terms")).cast("long"))
    )

    def weight_of(term: Column) -> Column:
        return F.log(F.lit(float(total)) / records_with(term))

    def weight(terms: str | Column) -> Column:
        return F.aggregate(terms, F.lit(0.0), lambda sum_, t: sum_ + weight_of(t))

    # stored, so that Spark knows its size and need not shuffle all terms for a few classes
    implied = stored(implied_words(terms, total))
    drawn = terms.join(implied, "class", "left").select(
        "class", "a", "b", F.array_except("terms", F.coalesce("implied", F.array().cast("array<string>"))).alias("drawn")
    )
    hashed = drawn.select(
        "class", "a", "b", F.transform("drawn", lambda t: F.xxhash64(t)).alias("hashes"),
        F.transform("drawn", weight_of).alias("weights"), weight("drawn").alias("total"),
    )
    keys_of = _keys_of(math.log(max(total, 2)), least)
    keys_a, keys_b = (
        hashed.where(side).drop("a", "b").mapInArrow(keys_of, "class long, key long").withColumnRenamed("class", f"class_{side}") for side in "ab"
    )
    # stored, so that the join of a class with very many partners can be split
    compared = stored(keys_a.join(keys_b, "key").select("class_a", "class_b").distinct())
    for side in "ab":
        compared = compared.join(terms.select(F.col("class").alias(f"class_{side}"), F.col("terms").alias(f"terms_{side}")), f"class_{side}")
    common = weight(F.array_intersect("terms_a", "terms_b"))
    similar = stored(
        compared.select("class_a", "class_b", common.alias("common"), (weight("terms_a") + weight("terms_b")).alias("both"))
        .select("class_a", "class_b", (F.col("common") / (F.col("both") - F.col("common"))).alias("similarity"))
        .where(F.col("similarity") >= least)
    )
    id_a = records.where("is_a").select(F.col("class").alias("class_a"), F.col("id").alias("id_a"))
    id_b = records.where("not is_a").select(F.col("class").alias("class_b"), F.col("id").alias("id_b"))
    return similar.join(id_a, "class_a").join(id_b, "class_b").select("id_a", "id_b", "similarity")
