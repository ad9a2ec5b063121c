"""Stored tables whose partitions are replaced without a moment in which rows can be lost.

A table is a folder with ``data``, where every write has a folder of its own, and
``versions``, a small log that names the folder each partition is read from. ``replace``
writes the new files beside the current ones and then adds a single log file, which appears
whole or not at all. A job stopped at any point therefore leaves the table either as it was
or as it should become, and running the job again is safe.

One job may write a table at a time; any number may read it. Files that the same
``StoredTable`` wrote are removed one replacement after they went out of use, so readers
have that long to finish; files of earlier runs stay.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from rateframe.sources.workspace import open_writers

PART = "_part"
NO_VALUE = "none"
LOG = "version long, part string, path string, columns string"


def part_name(value: int | None) -> str:
    """The name of the partition that holds a whole number, or null."""
    return NO_VALUE if value is None else str(value)


class StoredTable:
    """A table at ``path``, split by a whole-number column or expression."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._written: set[str] = set()
        self._unused: list[str] = []

    def _current(self) -> dict[str | None, T.Row]:
        """Of each partition the latest log entry; the key None stands for the table itself."""
        try:
            log = self.spark.read.schema(LOG).parquet(f"{self.path}/versions")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        latest = log.groupBy("part").agg(F.max(F.struct("version", "path", "columns")).alias("entry"))
        return {row.part: row.entry for row in latest.collect()}  # one row per partition

    def exists(self) -> bool:
        return bool(self._current())

    def read(self, values: Collection[int | None] | None = None) -> DataFrame:
        """The table's rows, or only those of the partitions of ``values``."""
        current = self._current()
        if not current:
            raise FileNotFoundError(f"no stored table at {self.path}")
        schema = T.StructType.fromJson(json.loads(current.pop(None).columns))
        wanted = None if values is None else {part_name(value) for value in values}
        paths = sorted(entry.path for part, entry in current.items() if wanted is None or part in wanted)
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def replace(self, rows: DataFrame, partition: Column) -> None:
        """Put ``rows`` in place of all rows of the partitions that they belong to.

        Partitions without new rows stay as they are."""
        current = self._current()
        folder = f"{self.path}/data/{uuid.uuid4().hex}"
        parted = rows.withColumn(PART, F.coalesce(partition.cast("string"), F.lit(NO_VALUE)))
        with open_writers(self.spark):
            parted.write.partitionBy(PART).parquet(folder)
        parts = [row[PART] for row in self.spark.read.schema(parted.schema).parquet(folder).select(PART).distinct().collect()]
        version = current[None].version + 1 if current else 1
        entries = [(version, None, None, rows.schema.json())] + [(version, part, f"{folder}/{PART}={part}", None) for part in parts]
        self.spark.createDataFrame(entries, LOG).coalesce(1).write.mode("append").parquet(f"{self.path}/versions")
        self._remove_unused([current[part].path for part in parts if part in current])
        self._written.update(path for _, _, path, _ in entries[1:])

    def _remove_unused(self, replaced: list[str]) -> None:
        """Remove what this object wrote and the replacement before this one put out of use."""
        for folder in self._unused:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)
        self._unused = [path for path in replaced if path in self._written]
        self._written.difference_update(self._unused)
