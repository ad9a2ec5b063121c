"""Exact Jaccard join of documents by their word shingles, with a token-group matrix.

Two documents link if their shingle sets have a Jaccard similarity of at least
``PERCENT`` / 100. No link is lost, yet no group of copies is expanded into pairs:

1. Documents with equal sets are one set.
2. A partner holds all but a quarter of a set's shingles, so sets with too few shingles
   that occur elsewhere have none. This drops most texts in one pass.
3. Similar sets are put in groups: each is compared with the leaders of the groups that
   share a least hash with it, and what links is connected.
4. The matrix of groups and the shingles their members hold, each once a group, bounds how
   much of a set any other group can cover. Only groups that could cover enough are opened,
   and of their members those whose size fits that bound are compared one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rateframe.llm.components import connected_components
from rateframe.llm.selection import stored_ids
from rateframe.llm.shingles import SAMPLED, SHINGLE_WORDS, shared_shingles, shingle_profiles, shingle_sets
from rateframe.sources.tables import table_path
from rateframe.sources.workspace import materialize, run_folder

PERCENT = 75


def _spare(n: Column, percent: int) -> Column:
    """How many of a set's ``n`` shingles a linked set may lack."""
    return F.floor(n * (100 - percent) / 100)


def _spare_of_smaller(n: Column, percent: int) -> Column:
    """How many of a set's ``n`` shingles a linked set of the same size or larger may lack."""
    return F.floor(n * (100 - percent) / (100 + percent))


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose sets are similar enough, compared exactly."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("own"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("others"))
    common = F.size(F.array_intersect("own", "others"))
    both = pairs.join(left, "a").join(right, "b").select("a", "b", common.alias("common"), (F.size("own") + F.size("others")).alias("total"))
    return both.where(F.col("common") * 100 >= (F.col("total") - F.col("common")) * percent).select("a", "b")


def _leader_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links between sets and the leaders of the groups that share one of their least hashes.

    Edited copies resemble their original more than each other. What most copies kept is the
    original's, so the set whose shingles are commonest leads its group. With only two sets
    in a group it does not matter which one leads."""
    keys = sets.select("id", F.posexplode("least").alias("turn", "hash"))
    crowded = keys.groupBy("turn", "hash").agg(F.count("*").alias("times")).where("times > 2")
    several = keys.join(crowded, ["turn", "hash"]).select("id").distinct()
    held = sets.join(several, "id").select("id", F.explode("shingles").alias("shingle"))
    times = held.groupBy("shingle").agg(F.count("*").alias("times")).where("times > 1")
    standing = held.join(times, "shingle").groupBy("id").agg(F.sum("times").alias("standing"))
    keys = keys.join(standing, "id", "left")
    leaders = keys.groupBy("turn", "hash").agg(F.max(F.struct("standing", "id")).getField("id").alias("leader"))
    pairs = keys.join(leaders, ["turn", "hash"]).where("id <> leader")
    return _linked(pairs.select(F.least("leader", "id").alias("a"), F.greatest("leader", "id").alias("b")).distinct(), sets, percent)


def _found_elsewhere(sets: DataFrame, percent: int) -> DataFrame:
    """Sets that may have a partner in another group, with ``found``: their shingles that
    other groups hold too, each with the number of its groups, the rarest first."""
    held = sets.select("id", "group", "n", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    groups = held.groupBy("shingle").agg(F.min("group").alias("first"), F.max("group").alias("last"), F.approx_count_distinct("group").alias("groups"))
    elsewhere = held.join(groups.where("first <> last").select("shingle", "groups"), "shingle")
    rows = elsewhere.groupBy("id", "group", "n", "size").agg(F.array_sort(F.collect_list(F.struct("groups", "shingle"))).alias("found"))
    return rows.where(F.size("found") >= F.col("size") - _spare(F.col("n"), percent)).drop("size")


def _links_between_groups(sets: DataFrame, percent: int) -> DataFrame:
    """Links between members of different groups; sets: ``id``, ``shingles``, ``n``, ``group``."""
    folder = run_folder(sets.sparkSession, "groups")
    sampled = F.filter("shingles", lambda shingle: (shingle >= 0) & (shingle < int(SAMPLED)))
    some = sets.withColumn("shingles", sampled)
    likely = _found_elsewhere(some, percent).select("id")
    few = some.where(F.size("shingles") <= _spare(F.col("n"), percent)).select("id")
    left = materialize(sets.join(likely.union(few).distinct(), "id"), f"{folder}/left")
    open_sets = materialize(_found_elsewhere(left, percent), f"{folder}/open")

    # Order the shingles of all sets alike, those of no other group first, then those of few.
    # The first shingle that two similar sets share is among the first n / 4 + 1 of the larger
    # set and the first n / 7 + 1 of the smaller one, so only larger sets look for partners.
    # Copies with more edits than that begin with shingles of their own and meet nobody.
    absent = F.col("n") - F.size("found")
    first = lambda lacking: F.slice("found", F.lit(1), F.greatest(lacking + 1 - absent, F.lit(0)).cast("int"))
    probes = open_sets.select("id", "group", F.explode(first(_spare(F.col("n"), percent))).alias("probe")).select("id", "group", "probe.shingle")
    offered = open_sets.select(F.col("group").alias("other"), F.explode(first(_spare_of_smaller(F.col("n"), percent))).alias("offer"))
    candidates = (probes.join(offered.select("other", "offer.shingle").distinct(), "shingle")
                  .where("other <> group").select("id", "other").distinct())
    matrix = open_sets.select(F.col("group").alias("other"), F.explode("found.shingle").alias("shingle")).distinct()
    covered = (candidates.join(open_sets.select("id", "n", F.explode("found.shingle").alias("shingle")), "id")
               .join(matrix, ["other", "shingle"]).groupBy("id", "n", "other").agg(F.count("*").alias("covered")))
    opened = covered.where(F.col("covered") >= F.col("n") - _spare(F.col("n"), percent))
    members = open_sets.select(F.col("id").alias("member"), F.col("group").alias("other"), F.col("n").alias("size"))
    # What the group covers bounds the overlap with each member, and so the member's size.
    fitting = ((F.col("size") <= F.col("n")) & (F.col("size") * 100 >= F.col("n") * percent)
               & ((F.col("size") + F.col("n")) * percent <= F.col("covered") * (100 + percent)))
    pairs = opened.join(members, "other").where(fitting).select(F.least("id", "member").alias("a"), F.greatest("id", "member").alias("b"))
    return _linked(pairs.distinct(), sets, percent)


def near_duplicate_components(documents: DataFrame, key: str = "doc_id", text: str = "text", percent: int = PERCENT,
                              size: int = SHINGLE_WORDS) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` of every document: the smallest key that is
    reached from it over links, its own if there is none.

    Words are cut at blanks, tabs and line ends, with A to Z in lower case. A text of fewer
    than ``size`` words is one shingle; a null or empty one has none and links with nothing.
    Rows without a key are left out, and repeated rows count once. Other columns are not read."""
    spark = documents.sparkSession
    folder = run_folder(spark, "near-duplicates")
    texts = documents.where(F.col(key).isNotNull()).select(key, text)
    profiles = materialize(shingle_profiles(texts, key, text, size).distinct(), f"{folder}/profiles")
    first = profiles.where("n > 0").groupBy("digest", "other_digest", "n", "sampled").agg(F.min("id").alias("id"))
    shared = F.coalesce("shared", F.lit(0))
    kept = materialize(first.join(shared_shingles(texts, text, size), "digest", "left")
                       .where(F.col("sampled") - shared <= _spare(F.col("n"), percent)).select("id", "n"), f"{folder}/kept")
    ids = stored_ids(kept.select(F.col("id").alias(key)))
    sets = materialize(shingle_sets(texts.join(ids, key, "left_semi"), key, text, size).dropDuplicates(["id"]).join(kept, "id"), f"{folder}/sets")

    links = materialize(_leader_links(sets, percent), f"{folder}/leader-links")
    groups = connected_components(links)
    grouped = sets.join(groups, "id", "left").select("id", "shingles", "n", F.coalesce("component", "id").alias("group"))
    more = materialize(_links_between_groups(grouped, percent), f"{folder}/group-links")
    if not more.isEmpty():
        groups = connected_components(links.union(more))
    named = first.join(groups, "id", "left").select("digest", "other_digest", F.coalesce("component", "id").alias("component"))
    return profiles.join(named, ["digest", "other_digest"], "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return near_duplicate_components(spark.read.parquet(table_path(data_dir, "documents")))
