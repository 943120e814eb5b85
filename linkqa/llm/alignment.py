"""How the tokens of two tokenizers lie over each other, and which pairs belong together.

A byte-level tokenizer (A) and a piece tokenizer (B) cut the same text at different places. Where
both have a token's end, the text falls into groups; within a group, tokens whose bytes overlap are
linked.

1. Texts are encoded by both tokenizers. A run between two places where neither can join tokens is
   encoded once for each task and looked up from then on.
2. The ends of all tokens of a slice of texts make two rising lists. The shorter list is searched
   in the longer by galloping: steps that double until they pass the value, then halving within the
   last step (Bentley and Yao, "An almost optimal algorithm for unbounded searching", 1976). Ends
   found exactly cut the groups; the difference between the ranks of neighbouring ends is the range
   of tokens that overlap.
3. For every linked pair of ids, its documents are counted over the whole corpus. A task sums up a
   block of documents before anything is shuffled, so a frequent pair gives one row for each block.
4. The sums return to the blocks, where each document adds them up over its links.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkqa.llm.bpe import SPACE, pieces
from linkqa.llm.support import table, tokenizer_file
from linkqa.session import stored

#: A run that no token of either kind leaves: both start a new token at a blank behind anything
#: that isn't white space.
OTHER = SPACE.replace(" ", "")
RUN = re.compile(f"[{SPACE}]*[^{SPACE}]+(?:[{OTHER}][{SPACE}]*[^{SPACE}]*)*|[{SPACE}]+")
#: Bytes of text that are aligned at once, and runs whose tokens are remembered.
SLICE, KEPT = 1_000_000, 200_000
#: Every so many ends, the search starts from the first end; the others start from the last of these.
STRIDE = 32


def gallop(short: np.ndarray, long: np.ndarray, start: np.ndarray) -> np.ndarray:
    """For each value of ``short``, how many of the rising list ``long`` are smaller. At least
    ``start`` of them are known to be."""
    low, high, n = start.astype(np.int64), np.full(len(short), len(long)), len(long)
    going, step = np.arange(len(short)), 1
    while len(going):
        at = low[going] + step - 1
        smaller = at < n
        smaller[smaller] = long[at[smaller]] < short[going[smaller]]
        high[going[~smaller]] = np.minimum(at[~smaller], n)
        going = going[smaller]
        low[going] += step
        step *= 2
    going = np.flatnonzero(low < high)
    while len(going):
        middle = (low[going] + high[going]) // 2
        smaller = long[middle] < short[going]
        low[going[smaller]] = middle[smaller] + 1
        high[going[~smaller]] = middle[~smaller]
        going = going[low[going] < high[going]]
    return low


def overlaps(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For two rising lists of token ends over the same bytes: the places in a and in b of the ends
    that both have, and the places in a and in b of every pair of overlapping tokens."""
    if len(ends_b) < len(ends_a):
        common_b, common_a, link_b, link_a = overlaps(ends_b, ends_a)
        return common_a, common_b, link_a, link_b
    rough = gallop(ends_a[::STRIDE], ends_b, np.zeros(-(-len(ends_a) // STRIDE)))
    rank = gallop(ends_a, ends_b, np.repeat(rough, STRIDE)[: len(ends_a)])
    common = ends_b[rank] == ends_a
    # a token overlaps from the first end behind its own start to the first that reaches its end
    first = np.concatenate([[0], (rank + common)[:-1]])[: len(rank)]
    n = rank - first + 1
    before = np.cumsum(n) - n
    links = np.repeat(np.arange(len(n)), n)
    return np.flatnonzero(common), rank[common], links, np.arange(len(links)) + (first - before)[links]


class Tokens:
    """Token ids of texts by both tokenizers, and the number of bytes of each id."""

    def __init__(self, byte_tokenizer: str, piece_model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self._a = Tokenizer.from_str(byte_tokenizer)
        self._a.no_truncation()
        self._a.no_padding()
        self._a.encode_special_tokens = True
        self._b = SentencePieceProcessor(model_proto=piece_model)
        names = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        if any("▁" in name.lstrip("▁") for name in names):
            raise ValueError("The piece tokenizer has tokens that go on behind a blank.")
        byte = re.compile("<0x([0-9A-F]{2})>")
        self.bytes_a = pieces(byte_tokenizer)
        self.bytes_b = [bytes.fromhex(m[1]) if (m := byte.fullmatch(n)) else n.replace("▁", " ").encode() for n in names]
        self.sizes_a, self.sizes_b = (np.array([len(x) for x in t]) for t in (self.bytes_a, self.bytes_b))
        self._forget()

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        # all ids in a row, and where each run's ids end; a run that a tokenizer changes is bad
        self._ids, self._ends, self._bad = (array("i"), array("i")), (array("q", [0]), array("q", [0])), array("b")

    def _learn(self, runs: list[str]) -> None:
        of_a = [e.ids for e in self._a.encode_batch_fast(runs, add_special_tokens=False)]
        # the piece tokenizer adds the first blank itself, but not to an empty text
        of_b = self._b.encode([r[1:] for r in runs], num_threads=1)
        of_b = [[self._b.piece_to_id("▁")] if r == " " else ids for r, ids in zip(runs, of_b)]
        for run, a, b in zip(runs, of_a, of_b):
            own = run.encode()
            good = b"".join([self.bytes_a[i] for i in a]) == own == b"".join([self.bytes_b[i] for i in b])
            self._known[run] = len(self._bad)
            self._bad.append(not good)
            for ids, ends, new in zip(self._ids, self._ends, (a, b)):
                ids.extend(new)
                ends.append(len(ids))

    def __call__(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For A and for B, the ids of all texts in a row and the number of each text's. A text is
        read with a blank before it; if it is empty, or a tokenizer changes it, it has no tokens."""
        if len(self._known) > KEPT:
            self._forget()
        runs = [RUN.findall(" " + t) if t else [] for t in texts]
        new = list({r for own in runs for r in own if r not in self._known})
        for i in range(0, len(new), 1000):
            self._learn(new[i : i + 1000])
        counts = np.array([len(r) for r in runs], np.int64)
        at = np.fromiter((self._known[r] for own in runs for r in own), np.int64, counts.sum())
        text = np.repeat(np.arange(len(texts)), counts)
        changed = np.bincount(text, np.array(self._bad)[at], len(texts)) > 0
        at, text = at[~changed[text]], text[~changed[text]]
        out = []
        for ids, ends in zip(self._ids, self._ends):
            ends = np.array(ends)
            n = ends[at + 1] - ends[at]
            places = np.arange(n.sum()) + np.repeat(ends[at] - (np.cumsum(n) - n), n)
            out.append((np.array(ids)[places], np.bincount(text, n, len(texts)).astype(np.int64)))
        return out


@lru_cache(maxsize=1)
def _tokens(byte_tokenizer: str, piece_model: bytes) -> Tokens:
    """The tokenizers, which a Python worker keeps from task to task."""
    return Tokens(byte_tokenizer, piece_model)


def _slices(column: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """The texts of a column in runs of about SLICE bytes, each with the place of its first text. A
    null text is empty."""
    start = size = 0
    for i, n in enumerate(pc.binary_length(column).to_pylist()):
        size += n or 0
        if size >= SLICE or i == len(column) - 1:
            yield start, [t or "" for t in column[start : i + 1].to_pylist()]
            start, size = i + 1, 0


class _Aligned:
    """The groups and links of some texts."""

    def __init__(self, tokens: Tokens, texts: list[str]):
        (self.a, n_a), (self.b, n_b) = tokens(texts)
        common_a, common_b, self.link_a, self.link_b = overlaps(np.cumsum(tokens.sizes_a[self.a]), np.cumsum(tokens.sizes_b[self.b]))
        self.n_a, self.n_b = n_a, n_b
        self.ends_a, self.ends_b = common_a + 1, common_b + 1  # of the groups
        text = np.repeat(np.arange(len(texts)), n_a)
        self.n_groups = np.bincount(text[common_a], minlength=len(texts))
        self.link_text = text[self.link_a]

    def written(self, names: np.ndarray) -> list[bytes]:
        """The groups of each text as a1,a2|b1;a3|b2,b3. ``names`` holds the decimals of ids, followed
        by a comma, a bar and a semicolon in turn."""
        last_a, last_b = np.zeros(len(self.a), np.int64), np.zeros(len(self.b), np.int64)
        last_a[self.ends_a - 1], last_b[self.ends_b - 1] = 1, 2
        out = np.empty(len(self.a) + len(self.b), np.int64)
        group_a, group_b = (np.cumsum(x > 0) - (x > 0) for x in (last_a, last_b))
        out[np.arange(len(self.a)) + np.concatenate([[0], self.ends_b])[group_a]] = 3 * self.a + last_a
        out[np.arange(len(self.b)) + self.ends_a[group_b]] = 3 * self.b + last_b
        ends = np.cumsum(self.n_a + self.n_b).tolist()
        return [b"".join(names[out[s:e]].tolist())[:-1] for s, e in zip([0, *ends], ends)]


def align(docs: DataFrame, byte_tokenizer: str, piece_model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and groups: for every row, the smallest runs of text that both tokenizers cut out, as
    the ids that each has for them. A null or empty text has none, nor has a text that a tokenizer
    can't give back. Rows with equal or missing ids are aligned like others."""
    kind = "array<struct<a:array<int>,b:array<int>>>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _tokens(byte_tokenizer, piece_model)
        for batch in batches:
            for start, texts in _slices(batch.column(1)):
                x = _Aligned(tokens, texts)
                lists = [
                    pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(ids, pa.int32()))
                    for ids, ends in ((x.a, x.ends_a), (x.b, x.ends_b))
                ]
                offsets = pa.array(np.concatenate([[0], np.cumsum(x.n_groups)]), pa.int32())
                groups = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(lists, names=["a", "b"]))
                yield pa.RecordBatch.from_arrays([batch.column(0)[start : start + len(texts)], groups], names=["doc_id", "groups"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(run, f"doc_id long, groups {kind}")


_COUNTS = ("n_a", "n_b", "n_groups", "n_links")
_DOCUMENT = "doc_id long, " + ", ".join(f"{c} long" for c in _COUNTS)
_SUMMED = f"{_DOCUMENT}, n_best long, count_sum long, groups_sha256 string"


def link_counts(docs: DataFrame, byte_tokenizer: str, piece_model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each row of ``docs``, with the numbers of its tokens, groups and links and how
    well the links fit the corpus.

    A pair of ids counts the rows that link it anywhere. n_best is the number of links whose pair
    has the highest count of all pairs with its A id, ties included; count_sum adds up the counts
    over all links. groups_sha256 is the digest of the groups as text, empty without tokens. Texts
    without tokens are those of :func:`align`; rows with equal or missing ids count one by one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _tokens(byte_tokenizer, piece_model)
        n = max(len(tokens.sizes_a), len(tokens.sizes_b))
        names = np.array([b"%d%s" % (i, end) for i in range(n) for end in (b",", b"|", b";")], object)
        for number, batch in enumerate(batches):
            block = (TaskContext.get().partitionId() << 32) + number
            if not batch.num_rows:
                continue
            counts, digests, pairs, times, sizes = [], [], [], [], []
            for _, texts in _slices(batch.column(1)):
                x = _Aligned(tokens, texts)
                pair, at = np.unique(x.a[x.link_a].astype(np.int64) << 32 | x.b[x.link_b], return_inverse=True)
                own, n_times = np.unique(x.link_text * max(1, len(pair)) + at, return_counts=True)
                text, at = np.divmod(own, max(1, len(pair)))
                pairs.append(pair[at])
                times.append(n_times.astype(np.int32))
                sizes.append(np.bincount(text, minlength=len(texts)))
                counts.append(np.array([x.n_a, x.n_b, x.n_groups, np.bincount(x.link_text, minlength=len(texts))]))
                digests += [hashlib.sha256(g).hexdigest() if g else "" for g in x.written(names)]
            pair, at, in_docs = np.unique(np.concatenate(pairs), return_inverse=True, return_counts=True)
            offsets = pa.array(np.concatenate([[0], np.cumsum(np.concatenate(sizes))]), pa.int32())
            columns = {
                "block": pa.array(np.full(batch.num_rows, block)), "doc_id": batch.column(0),
                **{c: pa.array(v) for c, v in zip(_COUNTS, np.concatenate(counts, axis=1))}, "groups_sha256": pa.array(digests),
                "places": pa.ListArray.from_arrays(offsets, pa.array(at, pa.int32())),
                "times": pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(times), pa.int32())),
            }
            nothing = {"pair": pa.nulls(batch.num_rows, pa.int64()), "docs": pa.nulls(batch.num_rows, pa.int64())}
            yield pa.RecordBatch.from_pydict(columns | nothing)
            empty = {c: pa.nulls(len(pair), v.type) for c, v in columns.items()}
            yield pa.RecordBatch.from_pydict(empty | {"block": pa.array(np.full(len(pair), block)), "pair": pa.array(pair), "docs": pa.array(in_docs)})

    rows = stored(
        docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(
            run, f"block long, {_DOCUMENT}, groups_sha256 string, places array<int>, times array<int>, pair long, docs long"
        )
    )
    found = rows.where("pair IS NOT NULL").select("block", "pair", "docs")
    totals = stored(found.groupBy("pair").agg(F.sum("docs").alias("total")))
    id_a = F.shiftright("pair", 32).alias("a")
    highest = totals.groupBy(id_a).agg(F.max("total").alias("highest"))
    rated = stored(
        totals.withColumn("a", id_a).join(highest, "a").select("pair", "total", (F.col("total") == F.col("highest")).alias("best"))
    )
    known = found.join(rated, "pair").select(F.col("block").alias("of_block"), "pair", "total", "best")

    def add_up(documents: pa.Table, known: pa.Table) -> pa.Table:
        # places count the block's pairs from the smallest on
        known = known.sort_by("pair")
        total, best = (known[c].to_numpy().astype(np.int64) for c in ("total", "best"))
        places, times = (documents[c].combine_chunks() for c in ("places", "times"))
        text = np.repeat(np.arange(len(places)), places.value_lengths().to_numpy())
        at, times = places.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
        out = {c: documents[c] for c in ("doc_id", *_COUNTS)}
        for name, value in (("n_best", best), ("count_sum", total)):
            sums = np.zeros(len(places), np.int64)
            np.add.at(sums, text, value[at] * times)
            out[name] = pa.array(sums)
        return pa.table(out | {"groups_sha256": documents["groups_sha256"]})

    documents = rows.where("pair IS NULL").select("block", "doc_id", *_COUNTS, "groups_sha256", "places", "times")
    return documents.groupBy("block").cogroup(known.groupBy("of_block")).applyInArrow(add_up, _SUMMED)


def document_alignment(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """How the byte-level and the piece tokenizer agree on every document."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as f:
        return link_counts(table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json", folder), f.read())
