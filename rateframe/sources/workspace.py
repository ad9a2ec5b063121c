"""Where jobs put intermediate and output tables when the caller names no folder.

Everything goes under the shared folder the cluster names in ``spark.checkpoint.dir``
(or the one set with ``SparkContext.setCheckpointDir``), inside a fresh per-run
subfolder, so concurrent runs never touch each other's files and lost executors can
re-read what was written.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


class NoSharedFolder(RuntimeError):
    """The session names no checkpoint folder and the caller gave no output path."""


def shared_root(spark: SparkSession) -> str:
    root = None
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:  # sessions without a local SparkContext (Spark Connect) use the conf
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise NoSharedFolder(
            "set spark.checkpoint.dir to a shared folder, or pass an explicit output path")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job``."""
    return f"{shared_root(spark)}/rateframe/{job}-{uuid.uuid4().hex[:12]}"


def output_folder(spark: SparkSession, job: str, path: str | None) -> str:
    return path.rstrip("/") if path else run_folder(spark, job)


def discard(spark: SparkSession, folder: str) -> None:
    """Remove a folder of ``run_folder`` once nothing reads it any more."""
    if not folder.startswith(f"{shared_root(spark)}/rateframe/"):
        raise ValueError(f"{folder} is no folder of this run")
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return a reader of the written table.

    Used to cut lineage at stage boundaries that several later actions share: the
    written table survives executor loss and is computed only once.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def one_file_a_task(spark: SparkSession) -> Iterator[None]:
    """Let jobs that run inside read each file that can't be split in a task of its own.

    Spark otherwise packs such files together, up to a size that grows with the table."""
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, "1b")
    try:
        yield
    finally:
        spark.conf.set(name, before)


@contextmanager
def open_writers(spark: SparkSession, count: int = 64) -> Iterator[None]:
    """Let a partitioned write keep up to ``count`` files open in each task.

    Spark otherwise sorts all rows of a task by partition first, which spills wide rows."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, str(count))
    try:
        yield
    finally:
        spark.conf.set(name, before)
