"""Readers of the input tables, batch and streaming.

A table ``name`` lives at ``<root>/<name>.parquet`` by default; any Spark data
source can be used instead through ``fmt`` and ``options`` (for example a
connector-backed store), always with the table's explicit schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkqa.sources.schemas import TABLES


FILE_FORMATS = ("parquet", "orc", "json", "csv", "avro", "text")


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{name}.{fmt}"


def read_table(
    spark: SparkSession,
    root: str,
    name: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read table ``name`` with its explicit schema.

    File formats read ``<root>/<name>.<fmt>``; any other data source (a connector
    to a table store) is loaded from its ``options`` alone.
    """
    options = dict(options or {})
    reader = spark.read.schema(TABLES[name]).format(fmt).options(**options)
    if fmt in FILE_FORMATS and "path" not in options:
        return reader.load(table_path(root, name, fmt))
    return reader.load()


def stream_table(
    spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read table ``name`` as a stream of the files that land for it below ``root``.

    New files named ``<name>.parquet`` or placed in a folder ``<name>.parquet/``
    are picked up as they arrive; the source records which files it has read in
    the query's checkpoint.
    """
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(root, name)
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jvm_path) and fs.getFileStatus(jvm_path).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def sql_over(df: DataFrame, view: str, sql: str) -> DataFrame:
    """Name ``df`` as a temporary view and run Spark SQL over it."""
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(sql)
