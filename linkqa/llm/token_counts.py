"""Token counts of the parts of a text, from one encoding of the whole.

Parts encoded one by one give other tokens than the whole text does: a token may lie across a
boundary. So a document is encoded once, every token gets its place in the text, and the places
are joined with the intervals of the parts.

The rule for tokens across a boundary: a token belongs to the part that holds the first of its
characters that isn't white space, or its first character if all are. Byte-level tokens carry
the white space before a word, so a word counts where it stands.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkqa.llm.bpe import SPACE
from linkqa.llm.support import table, unused

#: How the tokenizer cuts a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space that the pattern can't match, because it tries every length anew.
LONG = re.compile(f"[{SPACE}]{{10000,}}")

Spans = list[tuple[int, int]]


def rank_file(name: str, folder: str | None = None) -> dict[bytes, int]:
    """A file of tokens and their ranks, which are their ids."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


class Places:
    """Where the tokens of a text stand."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        import tiktoken

        self._encoding = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self._whole = tiktoken.Encoding("whole", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
        tokens = {i: t for t, i in ranks.items()}
        n = max(tokens, default=-1) + 1
        self._sizes = np.array([len(tokens.get(i, b"")) for i in range(n)], np.int64)
        white = [len(t) - len(t.lstrip()) for t in (tokens.get(i, b"") for i in range(n))]
        # a token of white space alone stands where it begins
        self._white = np.where(np.array(white, np.int64) < self._sizes, white, 0)

    def _ids(self, text: str) -> np.ndarray:
        """Where white space is very long, the text is cut as the pattern would cut it: all but the
        last sign belong together, or all if nothing follows."""
        parts, at = [], 0
        for run in LONG.finditer(text):
            end = run.end() - (run.end() < len(text))
            parts.append(self._encoding.encode_to_numpy(text[at : run.start()], disallowed_special=()))
            parts.append(self._whole.encode_to_numpy(text[run.start() : end], disallowed_special=()))
            at = end
        return np.concatenate([*parts, self._encoding.encode_to_numpy(text[at:], disallowed_special=())])

    def __call__(self, text: str) -> np.ndarray:
        """For every token, the UTF-8 byte of the text that decides which part it belongs to."""
        ids = self._ids(text)
        sizes = self._sizes[ids]
        return np.cumsum(sizes) - sizes + self._white[ids]


def count_in(places: np.ndarray, text: str, spans: Spans) -> list[int]:
    """Tokens in each of the spans, given in characters of the text; spans may overlap."""
    bounds = np.array(spans, np.int64).reshape(-1, 2)
    if not text.isascii():
        starts = np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80
        bounds = np.append(np.flatnonzero(starts), len(starts))[bounds]
    first, last = np.searchsorted(places, bounds).T
    return (last - first).tolist()


def lines(text: str) -> Spans:
    """The lines of a text, each with the line feed that ends it."""
    out, start = [], 0
    for line in text.split("\n"):
        end = min(start + len(line) + 1, len(text))
        out.append((start, end))
        start = end
    return out


def count_by_section(
    docs: DataFrame, ranks: dict[bytes, int], sections: Callable[[str], Spans] = lines,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """doc_id, section (from 0), and n_tokens for every section of every text.

    A null text is empty; an empty text has one empty line. The counts of a text's lines add up to
    the number of its tokens. Rows with equal or missing ids are counted one by one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = Places(ranks)
        for b in batches:
            found, numbers = [], []
            for x in b.column(1):
                text = x.as_py() or ""
                found.append(count_in(places(text), text, sections(text)))
                numbers.append(np.arange(len(found[-1]), dtype=np.int32))
            rows = np.repeat(np.arange(b.num_rows), [len(f) for f in found])
            yield pa.RecordBatch.from_arrays(
                [
                    b.column(0).take(pa.array(rows)), pa.array(np.concatenate([*numbers, np.zeros(0, np.int32)])),
                    pa.array([n for f in found for n in f], pa.int64()),
                ],
                names=["doc_id", "section", "n_tokens"],
            )

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(run, "doc_id long, section int, n_tokens long")


def count_by_field(rows: DataFrame, ranks: dict[bytes, int], fields: list[str], between: str = "\n") -> DataFrame:
    """``rows`` with the column tokens: a map from each of ``fields`` to its tokens in the text that
    the fields make together. A separator counts with the field before it; a null field is empty."""
    whole, name = unused(rows, "whole"), unused(rows, "tokens")
    names = [*rows.columns, name]
    joined = rows.withColumn(whole, F.array(*(F.coalesce(F.col(f).cast("string"), F.lit("")) for f in fields)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = Places(ranks)
        for b in batches:
            found = []
            for parts in b.column(b.num_columns - 1).to_pylist():
                ends = np.cumsum([len(p) + len(between) for p in parts])
                text = between.join(parts)
                ends = np.minimum(ends, len(text)).tolist()
                found.append(list(zip(fields, count_in(places(text), text, list(zip([0, *ends], ends))))))
            yield pa.RecordBatch.from_arrays([*b.columns[:-1], pa.array(found, pa.map_(pa.string(), pa.int64()))], names=names)

    schema = rows.withColumn(name, F.lit(None).cast("map<string,bigint>")).schema
    return joined.mapInArrow(run, schema)


def document_line_tokens(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every line of every document."""
    return count_by_section(table(spark, root, "documents"), rank_file("byte_bpe_50k.tiktoken", tokenizers))
