"""Helpers shared by the corpus operations."""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: One word: a run of characters other than the six ASCII white-space characters.
#: ``bytes.split()`` without an argument cuts UTF-8 text at the same characters.
WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow string column as UTF-8 bytes; null gives no bytes."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer's JSON file, read once by the driver and sent to the tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


#: Vectors are compared in whole steps of 1/STEPS.
STEPS = 256


def complete(vector: str) -> Column:
    """Whether an array column has numbers only: no null and nothing that isn't finite."""
    return F.forall(F.col(vector), lambda v: F.coalesce((F.abs(v) < float("inf")) & ~F.isnan(v), F.lit(False)))


def in_steps(vector: str) -> Column:
    """The components of an array column, as the number of whole steps below each."""
    return F.transform(F.col(vector), lambda v: F.floor(v.cast("double") * STEPS))


def unused(df: DataFrame, name: str) -> str:
    """A column name like ``name`` that ``df`` doesn't have."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
