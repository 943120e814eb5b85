"""Keyed tables: the current row of every key, from batches of changes.

A batch is one partition of the table, written by Spark's dynamic partition overwrite. It
becomes visible when its job commits, so one that stops changes nothing, and one that runs
again replaces itself. The current row of a key is chosen when the table is read, whatever
the order in which its versions arrived.

A batch holds one row for each key that it touches. When a table has so many batches that
reading them takes too long, write what :func:`read_latest` returns as the first batch of a
new table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linkqa.operators.versions import latest_by_key

BATCH = "_batch"


def write_batch(rows: DataFrame, path: str, batch: str | int) -> None:
    """Write ``rows`` as the batch named ``batch`` of the table at ``path``, in place of an earlier
    batch of that name."""
    (
        rows.withColumn(BATCH, F.lit(str(batch)))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(path)
    )


def read_batches(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The rows of all batches."""
    return spark.read.schema(schema).parquet(path).drop(BATCH)


def merge_latest(updates: DataFrame, path: str, batch: str | int, keys: Sequence[str], order: Sequence[str]) -> None:
    """Add ``updates`` to the table at ``path`` as one batch, with the greatest ``order`` columns
    for each key."""
    write_batch(latest_by_key(updates, keys, order), path, batch)


def read_latest(
    spark: SparkSession, path: str, schema: StructType | str, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """For each key the row with the greatest ``order`` columns of all batches."""
    return latest_by_key(read_batches(spark, path, schema), keys, order)
