"""Replacing partitions of a stored table, whole or stopped on the way."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateframe.sources.stored_tables import StoredTable
from rateframe.streaming.sources import upsert_latest


def _rows(df: DataFrame) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


def test_replace_changes_only_its_partitions(spark, scratch):
    table = StoredTable(spark, f"{scratch}/table")
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.createDataFrame([(2001, "a"), (2002, "b"), (None, "c")], "year int, name string"), F.col("year"))
    table.replace(spark.createDataFrame([(2002, "d"), (2002, "e")], "year int, name string"), F.col("year"))
    assert _rows(table.read()) == [(2001, "a"), (2002, "d"), (2002, "e"), (None, "c")]
    assert _rows(StoredTable(spark, f"{scratch}/table").read([None, 2001, 1999])) == [(2001, "a"), (None, "c")]


def test_an_empty_table_keeps_its_columns(spark, scratch):
    table = StoredTable(spark, f"{scratch}/table")
    table.replace(spark.createDataFrame([], "year int, name string"), F.col("year"))
    assert table.exists() and table.read().columns == ["year", "name"] and table.read().count() == 0


def test_a_stop_between_writing_and_switching_loses_nothing(spark, scratch, monkeypatch):
    path = f"{scratch}/table"
    first = spark.createDataFrame([(1, 1, "old"), (2, 1, "old")], "id long, at int, value string")
    second = spark.createDataFrame([(2, 2, "new"), (3, 2, "new")], "id long, at int, value string")
    upsert_latest(StoredTable(spark, path), first, "id", ["at"], 2)

    def stopped(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:  # the new files are written, the log entry is not
        patch.setattr(type(spark), "createDataFrame", stopped)
        with pytest.raises(KeyboardInterrupt):
            upsert_latest(StoredTable(spark, path), second, "id", ["at"], 2)
    assert len(os.listdir(f"{path}/data")) == 2
    assert _rows(StoredTable(spark, path).read()) == [(1, 1, "old"), (2, 1, "old")]
    for _ in range(2):  # the restart repeats the batch
        upsert_latest(StoredTable(spark, path), second, "id", ["at"], 2)
        assert _rows(StoredTable(spark, path).read()) == [(1, 1, "old"), (2, 2, "new"), (3, 2, "new")]


def test_files_out_of_use_go_one_replacement_later(spark, scratch):
    table = StoredTable(spark, f"{scratch}/table")
    for turn in range(4):
        table.replace(spark.createDataFrame([(1, turn)], "part int, turn int"), F.col("part"))
        before = table.read()
    assert _rows(before) == [(1, 3)]
    kept = [name for name in os.listdir(f"{scratch}/table/data") if os.path.isdir(f"{scratch}/table/data/{name}/_part=1")]
    assert len(kept) == 2
