"""Quality rules: texts that stand out among those of their language and source.

Five counts describe a text. Two plain rules reject texts that are very short or repeat
themselves. The others are judged by four transformed statistics whose usual values are
learnt for each language and source with a minimum covariance determinant (Rousseeuw and
Van Driessen, "A fast algorithm for the minimum covariance determinant estimator", 1999):
mean and covariance of the half of the texts that lies closest together, so that junk
doesn't shift what counts as usual, even if two fifths of a source are junk. A text is rejected
if its Mahalanobis distance from the mean is too large.

A source with few texts says little about what is usual in it. So each estimate is drawn towards
that of all texts in the language, which counts like PRIOR texts, and that of a language towards
the one of all texts. The farther a source lies from its language, the more texts it takes to be
believed: a small source of junk goes, a small source with a style of its own stays.

The estimate starts from medians and is improved by concentration steps; each step is two
aggregations over all texts, whatever the size of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkqa.llm.passages import run_hashes, word_hashes
from linkqa.llm.support import table, unused
from linkqa.session import stored

WHITE, SYMBOLS = " \t\n\v\f\r", "#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Base rules: fewest words, and the largest percentage of words in repeated runs of REPEAT words.
FEWEST_WORDS, MOST_REPEATED, REPEAT = 10, 20, 5
#: Spreads that are always taken for normal, for each of the statistics() below.
LEAST_SPREAD = (0.05, 0.1, 0.5, 0.15)
#: Share of a group's texts that the estimate rests on, and the factor by which the covariance
#: of the central share of a four-dimensional normal distribution falls short of the whole's.
CENTRAL, CONSISTENCY = 0.5, 2.11
STEPS = 6
#: Texts that the estimate for the language counts for beside those of a source.
PRIOR = 100
#: Largest squared distance: the chi-square distribution with four degrees of freedom has one
#: value in a million beyond it.
CUT = 33.4


def counts(text: str) -> tuple[int, int, int, int, int]:
    """The counts of COUNTS for a text."""
    words = word_hashes(text.encode())
    n = len(words)
    lines = [line for line in text.split("\n") if line.strip(WHITE)]
    repeated = 0
    runs = run_hashes(words, REPEAT)
    if len(runs) > 1:
        order = np.argsort(runs)
        equal = runs[order][1:] == runs[order][:-1]
        if equal.any():
            again = np.zeros(len(runs), bool)
            again[order[1:][equal]] = again[order[:-1][equal]] = True
            change = np.zeros(n + 1, np.int64)
            change[:-REPEAT] += again
            change[REPEAT:] -= again
            repeated = int((np.cumsum(change) > 0).sum())
    return (
        n, len(text) - sum(map(text.count, WHITE)), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated
    )


def with_counts(docs: DataFrame, text_col: str = "text") -> tuple[DataFrame, str]:
    """``docs`` with one more column, a struct of COUNTS, and that column's name. A null text is empty."""
    name = unused(docs, "counts")
    at = docs.columns.index(text_col)
    names = [*docs.columns, name]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [counts(t.as_py() or "") for t in b.column(at)]
            values = np.array(found, np.int64).reshape(-1, len(COUNTS))
            struct = pa.StructArray.from_arrays([pa.array(v) for v in values.T], names=COUNTS)
            yield pa.RecordBatch.from_arrays([*b.columns, struct], names=names)

    kind = "struct<" + ",".join(f"{c}:bigint" for c in COUNTS) + ">"
    schema = docs.withColumn(name, F.lit(None).cast(kind)).schema
    return docs.mapInArrow(run, schema), name


def base_failed(c: Column) -> Column:
    return (c["n_words"] < FEWEST_WORDS) | (100 * c["n_repeat_words"] > MOST_REPEATED * c["n_words"])


def statistics(c: Column) -> list[Column]:
    """Word length, symbols, repeated lines and repeated words, on scales where usual texts
    scatter evenly. Forty average words are added to a text, which steadies short ones."""
    words = c["n_words"] + 40
    return [
        F.log((c["word_chars"] + 200) / words),
        F.sqrt(c["n_symbols"] / words),
        F.log1p(c["n_dup_lines"].cast("double")),
        F.sqrt(c["n_repeat_words"] / words),
    ]


D = len(LEAST_SPREAD)
PAIRS = [(i, j) for i in range(D) for j in range(i, D)]


def _distance(x: list[Column], fit: Column) -> Column:
    """Squared Mahalanobis distance from a fit's centre."""
    away = [x[i] - fit["centre"][i] for i in range(D)]
    return sum((away[i] * away[j] * fit["inverse"][k] * (1 if i == j else 2) for k, (i, j) in enumerate(PAIRS)), F.lit(0.0))


def _inverted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row a group, with the inverse of the covariance matrix that its covariances make."""
    for b in batches:
        inverse = []
        for found in b["spread"]:
            m = np.diag(np.square(LEAST_SPREAD))
            for (i, j), v in zip(PAIRS, found):
                m[i, j] = m[j, i] = m[i, j] + CONSISTENCY * v
            inverse.append([float(np.linalg.inv(m)[i, j]) for i, j in PAIRS])
        yield b.assign(inverse=inverse)


FIT = "n long, centre array<double>, spread array<double>"


def _with_inverse(fits: DataFrame) -> DataFrame:
    """``fits`` (columns that name a group, then those of FIT), stored, as the name and a struct ``fit``."""
    names = [c for c in fits.columns if c not in ("n", "centre", "spread")]
    kinds = ", ".join(f"{c} {fits.schema[c].dataType.simpleString()}" for c in names)
    inverted = stored(fits.mapInPandas(_inverted, f"{kinds}, {FIT}, inverse array<double>"))
    return inverted.select(*names, F.struct("n", "centre", "spread", "inverse").alias("fit"))


def _drawn(own: str, prior: str) -> list[Column]:
    """The columns of FIT for an estimate that is drawn towards another."""
    weight = F.col(f"{own}.n") / (F.col(f"{own}.n") + PRIOR)
    mixed = [F.zip_with(f"{own}.{c}", f"{prior}.{c}", lambda x, y: weight * x + (1 - weight) * y).alias(c) for c in ("centre", "spread")]
    return [F.col(f"{own}.n").alias("n"), *mixed]


def fit_groups(counted: DataFrame, name: str, lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """The estimate for every language and source in ``counted``: lang, source, fit.

    Takes the stored result of :func:`with_counts`. A missing language or source is a value
    like any other. Languages and sources without a text that passes the base rules have none.
    """
    c = F.col(name)
    x = [F.col(f"x{i}") for i in range(D)]
    lang, source, no = F.col(lang_col).alias("lang"), F.col(source_col).alias("source"), F.lit(None).cast("string")
    # a text helps to estimate its source, its language and all texts
    places = F.array(
        *(F.struct(F.lit(i).alias("level"), l.alias("lang"), s.alias("source")) for i, (l, s) in enumerate([(no, no), (lang, no), (lang, source)]))
    )
    points = stored(
        counted.where(~base_failed(c)).select(F.explode(places).alias("place"), *(s.alias(f"x{i}") for i, s in enumerate(statistics(c))))
    )
    sizes = F.count("*").alias("n")
    medians = F.array(*(F.percentile_approx(v, 0.5, 10_000) for v in x)).alias("centre")
    fits = _with_inverse(points.groupBy("place").agg(sizes, medians, F.array(*(F.lit(0.0) for _ in PAIRS)).alias("spread")))
    for _ in range(STEPS):
        measured = points.join(fits, "place").withColumn("distance", _distance(x, F.col("fit")))
        reach = stored(measured.groupBy("place").agg(F.percentile_approx("distance", CENTRAL, 10_000).alias("reach")))
        fits = _with_inverse(
            measured.join(reach, "place").where("distance <= reach").groupBy("place").agg(
                F.max("fit.n").alias("n"), F.array(*(F.avg(v) for v in x)).alias("centre"),
                F.array(*(F.covar_pop(x[i], x[j]) for i, j in PAIRS)).alias("spread"),
            )
        )
    level = lambda i, fit: fits.where(F.col("place.level") == i).select("place.lang", "place.source", F.col("fit").alias(fit))
    whole = level(0, "fit").first()
    prior = F.struct(*(F.array(*map(F.lit, whole["fit"][c] if whole else [])).cast("array<double>").alias(c) for c in ("centre", "spread")))
    langs = level(1, "own").withColumn("prior", prior).select(F.col("lang").alias("l"), F.struct(*_drawn("own", "prior")).alias("prior"))
    groups = level(2, "own").join(langs, F.col("lang").eqNullSafe(F.col("l"))).select("lang", "source", *_drawn("own", "prior"))
    return _with_inverse(groups)


def judge(
    counted: DataFrame, name: str, fits: DataFrame, lang_col: str = "lang", source_col: str = "source"
) -> tuple[DataFrame, str]:
    """``counted`` with one more column, whether a text is kept, and that column's name."""
    kept, lang, source, fit = (unused(counted, n) for n in ("kept", "fit_lang", "fit_source", "fit"))
    named = fits.select(F.col("lang").alias(lang), F.col("source").alias(source), F.col("fit").alias(fit))
    c = F.col(name)
    near = F.coalesce(_distance(statistics(c), F.col(fit)) <= CUT, F.lit(True))
    return (
        counted.join(named, F.col(lang_col).eqNullSafe(F.col(lang)) & F.col(source_col).eqNullSafe(F.col(source)), "left")
        .withColumn(kept, ~base_failed(c) & near).drop(lang, source, fit),
        kept,
    )


def keep_good(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """The rows of ``docs`` that pass all rules, unchanged. Texts are counted twice, which is
    cheaper than to send them through a shuffle."""
    narrow = docs.select(text_col, lang_col, source_col)
    counted, name = with_counts(narrow, text_col)
    fits = fit_groups(stored(counted.drop(text_col)), name, lang_col, source_col)
    judged, kept = judge(*with_counts(docs, text_col), fits, lang_col, source_col)
    return judged.where(kept).select(*docs.columns)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The counts and the verdict for every document."""
    counted, name = with_counts(table(spark, root, "documents").select("doc_id", "text", "lang", "source"))
    counted = stored(counted.drop("text"))
    judged, kept = judge(counted, name, fit_groups(counted, name))
    return judged.select("doc_id", f"{name}.*", base_failed(F.col(name)).alias("base_failed"), F.col(kept).alias("kept"))
