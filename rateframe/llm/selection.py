"""Joining wide texts with sets of ids without shuffling the texts needlessly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateframe.sources.workspace import materialize, run_folder

#: Most ids that are sent to every task; above it texts and ids meet in a shuffle.
BROADCAST_IDS = 1_000_000


def stored_ids(ids: DataFrame) -> DataFrame:
    """Write a table of ids to the shared folder and mark it for broadcast if it has at most
    ``BROADCAST_IDS`` rows."""
    written = materialize(ids, run_folder(ids.sparkSession, "ids"))
    return F.broadcast(written) if written.count() <= BROADCAST_IDS else written


def drop_documents(documents: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """``documents`` without those whose ``key`` is in ``ids``; rows without a key stay."""
    return documents.join(stored_ids(ids.select(key).distinct()), key, "left_anti").select(documents.columns)
