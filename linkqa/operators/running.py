"""Running totals over a whole table, without one task for all rows."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from linkqa.session import stored


def running_totals(df: DataFrame, order: Sequence[str], value: str | None = None, name: str = "before") -> DataFrame:
    """``df`` with the column ``name``: the sum of ``value`` (default: the number of rows) over all rows
    that stand earlier in the ascending ``order``, nulls first.

    ``order`` should identify a row; equal rows follow each other in either order. Rows are
    range-partitioned, each task adds up its own range, and the ranges' totals (one row a
    task) are added in a second step, so no task sees more than its range.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    amount = F.coalesce(F.col(value), F.lit(0)).cast("long") if value else F.lit(1).cast("long")
    # names that the table doesn't have
    inner = "_" * (1 + max((len(c) - len(c.lstrip("_")) for c in df.columns), default=0))
    amounts, part, within, total_of, earlier_of = (inner + n for n in ("value", "range", "within", "sum", "earlier"))
    fields = [*ranged.schema.fields, *(StructField(n, LongType()) for n in (amounts, part, within))]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for b in batches:
            values = b.column(b.num_columns - 2).to_numpy()
            after = total + np.cumsum(values)
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(after - values)], names=[f.name for f in fields])
            total = int(after[-1]) if len(after) else total

    parts = stored(
        ranged.select("*", amount.alias(amounts), F.spark_partition_id().cast("long").alias(part))
        .mapInArrow(add_up, StructType(fields))
    )
    ranges = parts.groupBy(part).agg(F.sum(amounts).alias(total_of))
    earlier = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(part, F.coalesce(F.sum(total_of).over(earlier), F.lit(0)).alias(earlier_of))
    # one row a task: its size is bounded by the number of partitions
    return parts.join(F.broadcast(ranges), part).select(
        *df.columns, (F.col(earlier_of) + F.col(within)).alias(name)
    )
