"""A hash tree over a dataset, with which every row can be checked against one root.

The leaves of a group (say a source) are its rows' digests in the order of their keys. Runs
of three neighbours are hashed together, level by level, until one node remains, and the
groups' last nodes are joined in the same way to the root. A row is proved by the siblings
on its way up: hashed together again, they must give the root.

The tree is cut into superblocks of six levels. On the way up each superblock is reduced to
its top node, which is a leaf of the next tier. On the way down each superblock meets the few
nodes it needs from outside, and one task finishes its nodes, their proofs and the check. A
group of any size is many superblocks, so no task holds more than 729 of its rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rateframe.operators.joins import attach
from rateframe.operators.ordering import number_rows

RUN = 3
LEVELS = 6
BLOCK = RUN ** LEVELS
_OUTER = "tree long, place long, before array<string>, after array<string>, subroot string, root string"


def row_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 of the columns as lowercase hex; each counts with its length, a null as ``-``."""
    values = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-")) for value in values))
                  .cast("binary"), 256)


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _levels(nodes: list[str], size: int) -> tuple[list[tuple[list[str], list[str]]], str]:
    """Reduce a superblock of a tree of ``size`` nodes: what stands before and after every
    node within its run, level by level, and the top node."""
    found = []
    while size > 1 and len(found) < LEVELS:
        runs = [nodes[start:start + RUN] for start in range(0, len(nodes), RUN)]
        found.append((["".join(run[:place]) for run in runs for place in range(len(run))],
                      ["".join(run[place + 1:]) for run in runs for place in range(len(run))]))
        nodes, size = [_digest("".join(run)) for run in runs], -(-size // RUN)
    return found, nodes[0]


def _top(block: pd.DataFrame) -> pd.DataFrame:
    block, size = block.sort_values("place"), int(block["size"].iloc[0])
    top = _levels(list(block["node"]), size)[1]
    return pd.DataFrame({"tree": block["tree"].iloc[:1], "place": block["place"].iloc[0] // BLOCK, "size": -(-size // BLOCK), "node": top})


def _paths(block: pd.DataFrame, outer: pd.DataFrame) -> tuple[pd.DataFrame, list[list[str]], list[list[str]]]:
    """A superblock's nodes in order, and what stands before and after each on every level to the root."""
    block = block.sort_values("place")
    levels, _ = _levels(list(block["node"]), int(block["size"].iloc[0]))
    before, after = list(outer["before"].iloc[0]), list(outer["after"].iloc[0])
    return (block, *([[level[side][at // RUN ** height] for height, level in enumerate(levels)] + above for at in range(len(block))]
                     for side, above in enumerate((before, after))))


def _open_tier(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    block, before, after = _paths(block, outer)
    return pd.DataFrame({"tree": block["tree"], "place": block["place"], "before": before, "after": after,
                         "subroot": outer["subroot"].iloc[0], "root": outer["root"].iloc[0]})


def _prove(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    block, before, after = _paths(block, outer)
    folded = []
    for node, lefts, rights in zip(block["received"], before, after, strict=True):
        for left, right in zip(lefts, rights, strict=True):
            node = _digest(left + node + right)
        folded.append(node)
    proofs = [_digest("".join(left + right for left, right in zip(*path, strict=True))) for path in zip(before, after, strict=True)]
    return pd.DataFrame({"key": block["key"], "leaf": block["node"], "subroot": outer["subroot"].iloc[0],
                         "root": outer["root"].iloc[0], "proof_sha256": proofs, "folded_root": folded})


def _tiers(nodes: DataFrame, largest: int) -> list[DataFrame]:
    """The nodes and, tier by tier, the tops of their superblocks, until each tree has one node."""
    tiers = [nodes]
    while largest > 1:
        blocks = tiers[-1].groupBy("tree", F.expr(f"place div {BLOCK}").alias("block"))
        tiers.append(blocks.applyInPandas(_top, "tree long, place long, size long, node string").checkpoint())
        largest = -(-largest // BLOCK)
    return tiers


def _cogrouped(nodes: DataFrame, outer: DataFrame, finish, schema: str) -> DataFrame:
    """Bring every superblock together with the nodes it needs from outside."""
    blocks = nodes.withColumn("block", F.expr(f"place div {BLOCK}")).groupBy("tree", "block")
    return blocks.cogroup(outer.withColumnRenamed("place", "block").groupBy("tree", "block")).applyInPandas(finish, schema)


def prove_rows(rows: DataFrame, group: str, key: str, leaf: str, received: str) -> DataFrame:
    """Build the hash tree over the digests in ``leaf`` and check those in ``received`` with it.

    One row per row: ``key``, ``leaf``, ``subroot`` (of its group), ``root``, ``proof_sha256``
    (of all siblings up to the root, left to right), ``folded_root`` (from the received digest
    and the siblings) and ``verified``, whether that is the root.

    Groups are ordered by name, null first; rows of a group by key, null first, then digest,
    so equal rows are leaves of their own and the result does not depend on partitioning. A
    single leaf is its group's subroot. An empty table gives an empty result. Digests must not
    be null; other columns are not read."""
    kind = rows.schema[key].dataType
    taken = rows.select(F.col(group).alias("group"), F.col(key).alias("own_key"), F.col(leaf).alias("node"), F.col(received).alias("received"))
    leaves = number_rows(taken.checkpoint(), ["group", "own_key", "node", "received"], "number")
    groups = number_rows(leaves.groupBy("group").agg(F.count(F.lit(1)).alias("size"), F.min("number").alias("first")), ["group"], "tree")
    count, largest = groups.agg(F.count(F.lit(1)), F.coalesce(F.max("size"), F.lit(0))).first()
    nodes = attach(leaves, groups, ["group"]).select(
        "tree", (F.col("number") - F.col("first")).alias("place"), "size", "node", "received", F.col("own_key").cast("string").alias("key"))

    own = _tiers(nodes, largest)
    subroots = own[-1].select("tree", "node")
    between = _tiers(subroots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(count).alias("size"), "node"), count)
    nothing = F.array().cast("array<string>")
    outer = between[-1].select("tree", "place", nothing.alias("before"), nothing.alias("after"),
                               F.lit(None).cast("string").alias("subroot"), F.col("node").alias("root"))
    for tier in reversed(between[:-1]):
        outer = _cogrouped(tier, outer, _open_tier, _OUTER)
    outer = outer.select(F.col("place").alias("tree"), F.lit(0).cast("long").alias("place"), "before", "after", "root").join(
        subroots.withColumnRenamed("node", "subroot"), "tree").select("tree", "place", "before", "after", "subroot", "root")
    for tier in reversed(own[1:-1]):
        outer = _cogrouped(tier, outer, _open_tier, _OUTER)
    proved = _cogrouped(nodes, outer, _prove, "key string, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
    return proved.select(F.col("key").cast(kind).alias(key), "leaf", "subroot", "root", "proof_sha256", "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))


def verify_documents(documents: DataFrame, received: str) -> DataFrame:
    """Check a later copy of the texts, in column ``received``, against the documents' hash tree.

    documents: ``doc_id``, ``source``, ``lang``, ``n_chars``, ``text`` and the copy. See
    ``prove_rows`` for the result."""
    fields = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    rows = documents.select("doc_id", "source", row_digest([*fields, F.col("text")]).alias("leaf"),
                            row_digest([*fields, F.col(received)]).alias("received"))
    return prove_rows(rows, "source", "doc_id", "leaf", "received")
