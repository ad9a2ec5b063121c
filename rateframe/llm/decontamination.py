"""Finding benchmark passages in documents with winnowed fingerprints.

Both sides are cut into words, and every run of ``GRAM`` words is hashed. Of each sliding
window of ten words only the least hash is kept. Equal windows have the same least hash,
so joining the fingerprints of documents and benchmark finds every shared window; a hit is
then extended to its whole window, whose words are compared. All of it runs as DataFrame
expressions in one pass over the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rateframe.sources.tables import table_path

WINDOW = 10
GRAM = 6
#: Most benchmark windows that are sent to every task at once; more go in several passes.
BROADCAST_WINDOWS = 200_000
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def item_words(text: Column) -> Column:
    """Words of letters, digits and non-ASCII characters, A to Z in lower case; none for null."""
    return F.array_remove(F.split(F.coalesce(F.translate(text, _UPPER, _LOWER), F.lit("")), _BETWEEN), "")


def _windows(rows: DataFrame, window: int, gram: int) -> DataFrame:
    """A row for every window of ``words``, with its position ``first`` (from 1) and its
    fingerprint ``least``, and one with position 0 and no fingerprint for every input row.

    Words are hashed once; a fingerprint is the least of the hashes of ``gram`` neighbours."""
    hashed = rows.withColumn("hashes", F.transform("words", lambda word: F.xxhash64(word)))
    placed = hashed.withColumn("first", F.explode(F.sequence(F.lit(0), F.greatest(F.size("hashes") - (window - 1), F.lit(0)))))
    grams = [F.xxhash64(*(F.get("hashes", F.col("first") + (start + step - 1)) for step in range(gram)))
             for start in range(window - gram + 1)]
    least = F.least(*grams) if len(grams) > 1 else grams[0]
    return placed.withColumn("least", F.when(F.col("first") > 0, least)).drop("hashes")


def _item_windows(items: DataFrame, window: int, gram: int, exact: bool) -> DataFrame:
    """Every window of the items: ``item_id``, its fingerprint ``least`` and its ``passage``.

    exact: only of items with just as many words, else of all long enough."""
    length = F.size("words")
    found = _windows(items.where(length == window if exact else length >= window), window, gram)
    return found.where(F.col("first") > 0).select("item_id", "least", F.slice("words", F.col("first"), window).alias("passage")).distinct()


def _matches(documents: DataFrame, windows: DataFrame, window: int, gram: int) -> DataFrame:
    """One row a document with its ``n_words``, and one for every window that an item
    shares, with the word positions it covers."""
    found = _windows(documents, window, gram).join(F.broadcast(windows), "least", "left")
    shared = F.slice("words", F.greatest("first", F.lit(1)), window) == F.col("passage")
    return found.where((F.col("first") == 0) | shared).select(
        "doc_id", "item_id", F.when(F.col("first") == 0, F.size("words")).alias("n_words"),
        F.when(F.col("first") > 0, F.sequence("first", F.col("first") + (window - 1))).alias("covered"))


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, gram: int = GRAM,
                            broadcast_windows: int = BROADCAST_WINDOWS) -> DataFrame:
    """For each ``doc_id``: ``n_words``, ``n_hit`` (words inside a window of an item) and the
    sorted ``items`` (ids as text) whose windows occur in it.

    documents: ``doc_id``, ``text``; benchmark: ``item_id``, ``text``; other columns are not
    read. An item of fewer than ``window`` words is one window of its own length. Null and
    empty texts have no words. Rows that share a ``doc_id`` count as versions of one
    document: hits of any of them count, and ``n_words`` is that of the longest."""
    words = documents.select("doc_id", item_words(F.col("text")).alias("words"))
    items = benchmark.select("item_id", item_words(F.col("text")).alias("words")).where(F.col("item_id").isNotNull())
    sizes = items.groupBy(F.least(F.size("words"), F.lit(window)).alias("words")).agg(
        F.sum(F.size("words")).alias("total")).collect()  # at most one row for each size up to the window
    found = []
    for size, total in sorted(((row.words, row.total) for row in sizes if row.words), reverse=True):
        own_gram = min(gram, size)
        windows = _item_windows(items, size, own_gram, exact=size < window)
        passes = 1 + total // broadcast_windows
        found += [_matches(words, windows.where(F.pmod("least", F.lit(passes)) == part), size, own_gram) for part in range(passes)]
    if not found:
        found = [words.select("doc_id", F.lit(None).cast(benchmark.schema["item_id"].dataType).alias("item_id"),
                              F.size("words").alias("n_words"), F.array().cast("array<int>").alias("covered"))]
    rows = found[0]
    for more in found[1:]:
        rows = rows.unionByName(more)
    merged = rows.groupBy("doc_id").agg(F.max("n_words").alias("n_words"), F.collect_set("item_id").alias("items"),
                                        F.array_distinct(F.flatten(F.collect_list("covered"))).alias("covered"))
    return merged.select("doc_id", F.col("n_words").cast("long"), F.size("covered").cast("long").alias("n_hit"),
                         F.array_sort(F.transform("items", lambda item: item.cast("string"))).alias("items"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which."""
    found = find_benchmark_passages(spark.read.parquet(table_path(data_dir, "documents")),
                                    spark.read.parquet(table_path(data_dir, "benchmark")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
