"""Text quality from labelled examples: a conditional random field over the lines of a text.

A line on its own says little: a heading looks like junk, and junk may hold a clean sentence. So
lines are labelled together. Each line is described by the signs it is made of, and so are its two
neighbours; the field weighs these features and how often good and bad lines follow each other
(Lafferty, McCallum and Pereira, "Conditional random fields", 2001).

Training examples are labelled texts, whose lines all take the label of the text. Each step of the
training is one pass over them in Spark, which adds up likelihood and gradient; only the weights
are on the driver. For a text, the chances of all its lines to be good are found by sums over all
labellings (forward and backward) and averaged with the lines' lengths as weights.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkqa.llm.support import table, utf8
from linkqa.session import stored

#: Labelled texts that are learnt from at most, chosen by a hash of their ids.
EXAMPLES = 20_000
#: Penalty on squared weights, for each example; steps of the training at most, and the smallest
#: relative gain that is worth another.
PENALTY, STEPS, GAIN = 1e-4, 60, 1e-5
#: Bytes of text that are described at once.
SLICE = 1_000_000

#: Kinds of bytes. All others, lower-case letters among them, are of kind 0; bytes of other letters
#: than ASCII's are of the last kind.
KINDS = (b" \t\v\f\r", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'\"-()", b"!?", b"#*$%&|<>=+~^_@/\\{}[]`", bytes(range(0x80, 0x100)))
KIND = np.zeros(256, np.uint8)
for _k, _signs in enumerate(KINDS, 1):
    KIND[list(_signs)] = _k
#: Bytes of letters and digits.
LETTER = np.isin(KIND, (0, 2, 3, len(KINDS)))
#: Words of up to so many bytes are short; texts have many of them.
SHORT = 3
#: Random numbers that tell words apart.
MIX = np.random.default_rng(1).integers(1, 2**63, 256, np.uint64)
FEATURES = len(KINDS) + 8
#: Weights of a line's own features, of its neighbours', of being a line, and of two lines in a row.
WEIGHTS = 3 * FEATURES + 1 + 4


@dataclass
class Lines:
    """The lines of some texts: features, length in bytes, and the number of each text's lines."""

    features: np.ndarray
    sizes: np.ndarray
    counts: np.ndarray


def describe(texts: list[bytes]) -> Lines:
    """The lines of texts, given as UTF-8. An empty text has one empty line."""
    counts = np.array([t.count(b"\n") + 1 for t in texts], np.int64)
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    ends = np.flatnonzero(data == 10)
    starts = np.concatenate([[0], ends[:-1] + 1])
    sizes = ends - starts
    text = np.repeat(np.arange(len(texts)), counts)

    kinds = KIND[data]
    white = (kinds == 1) | (data == 10)
    filled = np.maximum(sizes, 1)
    shares = [np.add.reduceat(kinds == k, starts, dtype=np.int64) / filled for k in range(1, len(KINDS) + 1)]
    begins = np.flatnonzero(~white & np.concatenate([[True], white[:-1]]))
    lengths = np.flatnonzero(white & ~np.concatenate([[True], white[:-1]])) - begins
    line = np.searchsorted(ends, begins)
    words = np.bincount(line, minlength=len(ends))
    short = np.bincount(line[lengths <= SHORT], minlength=len(ends))
    # words that repeat the one before them in their line, and words without letters or digits
    if len(begins):
        letters = np.add.reduceat(LETTER[data] & ~white, begins, dtype=np.int64)
        signs = np.bincount(line[letters == 0], minlength=len(ends))
        place = np.arange(len(data)) - np.repeat([0, *begins], np.diff([0, *begins, len(data)]))
        sums = np.add.reduceat(np.where(white, 0, MIX[data] * (2 * place.astype(np.uint64) + 1)), begins)
        same = (sums[1:] == sums[:-1]) & (line[1:] == line[:-1])
        repeated = np.bincount(line[1:][same], minlength=len(ends))
    else:
        repeated = signs = words
    # lines that came earlier in the same text
    hashes = np.array([hash(x) for x in data.tobytes().split(b"\n")[:-1]], np.int64)
    order = np.lexsort((hashes, text))
    again = np.zeros(len(ends), bool)
    again[order[1:]] = (hashes[order][1:] == hashes[order][:-1]) & (text[order][1:] == text[order][:-1])
    some = np.maximum(words, 1)
    own = [
        *map(np.sqrt, shares), np.log1p(sizes) / 5, np.log1p(words) / 5, (1 - shares[0]) * sizes / some / 10,
        short / some, repeated / some, signs / some, again & (sizes > 0), sizes == 0,
    ]
    own = np.minimum(np.array(own, np.float32).T, 4)
    own = own.reshape(-1, FEATURES)
    first = np.zeros(len(own), bool)
    first[(np.cumsum(counts) - counts).astype(int)] = True
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[first] = 0
    after[np.roll(first, -1)] = 0
    return Lines(np.hstack([own, before, after, np.ones((len(own), 1), np.float32)]), sizes, counts)


def _chained(matrices: np.ndarray, place: np.ndarray, back: int) -> tuple[np.ndarray, np.ndarray]:
    """The products of all matrices from the start of each text to every line, and the logarithms of
    their scales. ``place`` counts the lines before; with ``back`` -1 all runs from the end."""
    scale, reach = np.zeros(len(matrices)), 1
    while reach <= place.max(initial=0):
        at = np.flatnonzero(place >= reach)
        earlier = at - reach * back
        new = matrices[earlier] @ matrices[at] if back > 0 else matrices[at] @ matrices[earlier]
        size = new.max(axis=(1, 2), keepdims=True)
        scale[at] += scale[earlier] + np.log(size[:, 0, 0])
        matrices[at] = new / size
        reach *= 2
    return matrices, scale


def infer(lines: Lines, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """By all labellings of each text: the chance of every line to be good, of every line and the one
    before it to have each pair of labels (none for a first line), each line's score for good, and the
    logarithm of each text's sum."""
    score = lines.features @ weights[:-4]
    n, ends = len(score), np.cumsum(lines.counts)
    place = np.arange(n) - np.repeat(ends - lines.counts, lines.counts)
    left = np.repeat(lines.counts, lines.counts) - 1 - place
    first = place == 0
    # scores are taken off the larger label, so that nothing overflows
    own = np.exp(np.stack([-np.maximum(score, 0), np.minimum(score, 0)], axis=1))
    follow = weights[-4:].reshape(2, 2)
    steps = np.exp(follow - follow.max()) * own[:, None, :]
    steps[first] = own[first][:, None, :]
    forward, scale = _chained(steps.copy(), place, 1)
    forward = forward[:, 0, :]
    later = np.roll(steps, -1, axis=0)
    later[left == 0] = np.eye(2)
    backward = _chained(later, left, -1)[0].sum(axis=2)
    good = forward * backward
    good = good[:, 1] / good.sum(axis=1)
    pairs = np.roll(forward, 1, axis=0)[:, :, None] * steps * backward[:, None, :]
    pairs /= pairs.sum(axis=(1, 2), keepdims=True)
    pairs[first] = 0
    taken = np.maximum(score, 0) + np.where(first, 0, follow.max())
    total = np.log(forward[ends - 1].sum(axis=1)) + scale[ends - 1] + np.add.reduceat(taken, ends - lines.counts)
    return good, pairs, score, total


def likelihood(lines: Lines, labels: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Minus the logarithm of the labels' likelihood, followed by its gradient."""
    good, pairs, score, total = infer(lines, weights)
    label = np.repeat(labels, lines.counts)
    pair = np.bincount(3 * labels, lines.counts - 1, 4)  # of two equal labels
    value = total.sum() - score[label == 1].sum() - pair @ weights[-4:]
    return np.concatenate([[value], lines.features.T @ (good - label), pairs.sum(axis=0).ravel() - pair])


def minimise(function: Callable[[np.ndarray], tuple[float, np.ndarray]], start: np.ndarray, kept: int = 10) -> np.ndarray:
    """The minimum of a smooth convex function that returns its value and gradient, by the L-BFGS
    method (Liu and Nocedal, 1989), with steps halved until they help."""
    x, (value, slope), moves = start, function(start), []
    for _ in range(STEPS):
        way, parts = -slope, []
        for step, change in reversed(moves):
            parts.append(step @ way / (step @ change))
            way = way - parts[-1] * change
        if moves:
            step, change = moves[-1]
            way = way * (step @ change) / (change @ change)
        else:
            way = way / max(1.0, np.linalg.norm(way))
        for (step, change), part in zip(moves, reversed(parts)):
            way = way + (part - change @ way / (step @ change)) * step
        size, down = 1.0, slope @ way
        while True:
            new_value, new_slope = function(x + size * way)
            if new_value <= value + 1e-4 * size * down or size < 1e-6:
                break
            size /= 2
        if new_value >= value:
            return x
        step, change = size * way, new_slope - slope
        if step @ change > 0:
            moves = [*moves, (step, change)][-kept:]
        gain = (value - new_value) / max(1e-12, abs(value))
        x, value, slope = x + step, new_value, new_slope
        if gain < GAIN:
            break
    return x


def _slices(b: pa.RecordBatch) -> Iterator[tuple[int, list[bytes]]]:
    """The texts of a batch's second column in runs of about SLICE bytes, with the first one's place."""
    texts, start, size = utf8(b.column(1)), 0, 0
    for i, t in enumerate(texts):
        size += len(t)
        if size >= SLICE or i == len(texts) - 1:
            yield start, texts[start : i + 1]
            start, size = i + 1, 0


def train(examples: DataFrame, label_col: str = "label", text_col: str = "text") -> np.ndarray:
    """The weights that explain the labels (1 good, 0 bad) of the texts best. Rows with another label
    are passed over; without any, all weights are zero and every text scores a half."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for start, texts in _slices(b):
                lines = describe(texts)
                labels = b.column(0)[start : start + len(texts)].to_numpy(zero_copy_only=False)
                row = (lines.features.tobytes(), lines.counts.astype("<i8").tobytes(), labels.astype("<i8").tobytes())
                yield pa.RecordBatch.from_pylist([dict(zip(("features", "counts", "labels"), row))])

    labelled = examples.where(F.col(label_col).isin(0, 1)).select(F.col(label_col).cast("int"), text_col)
    packed = stored(labelled.mapInArrow(pack, "features binary, counts binary, labels binary"))

    def total(weights: np.ndarray) -> tuple[float, np.ndarray]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = np.zeros(WEIGHTS + 2)
            for row in (r for b in batches for r in b.to_pylist()):
                counts, labels = np.frombuffer(row["counts"], "<i8"), np.frombuffer(row["labels"], "<i8")
                features = np.frombuffer(row["features"], np.float32).reshape(counts.sum(), -1)
                found[1:] += likelihood(Lines(features, np.zeros(0), counts), labels, weights)
                found[0] += len(counts)
            yield pa.RecordBatch.from_pydict({"i": np.arange(len(found)), "value": found})

        added = packed.mapInArrow(run, "i long, value double").groupBy("i").agg(F.sum("value")).collect()
        n, value, *slope = [v for _, v in sorted(added)] or [0.0] * (WEIGHTS + 2)
        n = max(n, 1.0)
        return value / n + PENALTY * weights @ weights, np.array(slope) / n + 2 * PENALTY * weights

    return minimise(total, np.zeros(WEIGHTS))


def score(docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and score (0 to 1, higher is better) for every row, from the whole text alone. A null
    text is empty, and an empty text has one empty line."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = []
            for _, texts in _slices(b):
                lines = describe(texts)
                good, weight, starts = infer(lines, weights)[0], lines.sizes + 1.0, np.cumsum(lines.counts) - lines.counts
                found.append(np.add.reduceat(good * weight, starts) / np.add.reduceat(weight, starts))
            values = np.clip(np.concatenate([*found, np.zeros(0)]), 0, 1)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(values)], names=["doc_id", "score"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(run, "doc_id long, score double")


def chosen_examples(docs: DataFrame, labels: DataFrame, most: int = EXAMPLES) -> DataFrame:
    """label and text of up to ``most`` rows of ``labels`` (doc_id, label), as a hash of the ids has it.
    A text with several labels comes once for each."""
    few = labels.where(F.col("label").isin(0, 1)).orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most)
    # at most ``most`` rows of two numbers
    return docs.select("doc_id", "text").join(F.broadcast(few), "doc_id").select("label", "text")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept for testing, and never learnt from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality, learnt from the labelled ones that aren't held out."""
    docs = table(spark, root, "documents")
    labels = table(spark, root, "labels").select("doc_id", F.col("quality").alias("label")).where(~held_out())
    scored = score(docs, train(chosen_examples(docs, labels)))
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted")
    )
