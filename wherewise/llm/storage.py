"""Helpers for whole tables: reliable checkpoints, and rows carried as one column."""

from __future__ import annotations

import ctypes
import tempfile
import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_folder(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    A local session without one gets a folder of its own. A cluster without
    one is refused, as executors could not read each other's local folders.
    """
    context = spark.sparkContext
    folder = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="checkpoints-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder


def saved(table: DataFrame) -> DataFrame:
    """The table computed once, written to the shared folder and read from there."""
    checkpoint_folder(table.sparkSession)
    return table.checkpoint()


def new_folder(spark: SparkSession) -> str:
    """The path of a folder of its own under the shared checkpoint folder."""
    return f"{checkpoint_folder(spark).rstrip('/')}/stage-{uuid.uuid4().hex}"


def write_stage(table: DataFrame) -> str:
    """Write the table as Parquet to a new folder under the shared checkpoint folder, and return that folder."""
    path = new_folder(table.sparkSession)
    table.write.parquet(path)
    return path


def remove_stage(spark: SparkSession, path: str) -> None:
    """Remove a folder that write_stage made."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def releasing_memory(work: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """The task function work, after which the Python worker hands freed memory back to the system.

    Workers live on between tasks, and what they once needed would otherwise add up over the stages of a job.
    """
    def run(batches):
        yield from work(batches)
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # where the C library has it
        if trim:
            trim(0)

    return run


def packed_rows(table: DataFrame) -> DataFrame:
    """Each row as one struct ``row`` with fields c0, c1, ..., so that no added column can clash."""
    return table.select(F.struct(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(table.columns)]).alias("row"))


def unpacked_rows(table: DataFrame, columns: list[str]) -> DataFrame:
    """The rows of ``packed_rows`` under their own column names."""
    return table.select(*[F.col(f"row.c{i}").alias(c) for i, c in enumerate(columns)])
