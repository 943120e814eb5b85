"""Where a job keeps its durable state.

Checkpoints, sink tables, saved models and streaming progress live under the
shared folder named by the session's ``spark.checkpoint.dir``.  The library never
invents a machine-local folder: on a cluster that setting must point at storage
every executor can reach.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder of this session (``spark.checkpoint.dir``).

    A local-mode session without the setting (a developer's machine, a test) gets
    a fresh scratch folder; a cluster session without it is an error, because a
    machine-local folder is not visible to the executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="linkqa-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, e.g. ``work_path(spark, "reports")``."""
    return "/".join([work_root(spark), "linkqa", *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path below the shared folder, for one run of a job."""
    return work_path(spark, *parts, uuid.uuid4().hex[:12])


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and cut its lineage.

    Used for small intermediate results that several later steps read (confusion
    cells, one-row reports, sketch summaries) and for iterative algorithms; a lost
    executor then recomputes nothing before the checkpoint.
    """
    work_root(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as a new table below the shared folder and read it back.

    Like :func:`materialize`, for intermediate results that grow with the data: the
    files are columnar, and a later join reads them through a plain shuffle, which
    adaptive execution can split when one key holds many rows.
    """
    path = fresh_path(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
