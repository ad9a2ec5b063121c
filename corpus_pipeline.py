"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir), where docs has the columns of the documents
table, and returns what the next one reads: the documents it keeps, with their texts as it
left them. The last returns the pieces of the packed sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateframe.llm.decontamination import WINDOW, find_benchmark_passages, item_words
from rateframe.llm.near_duplicates import near_duplicate_components
from rateframe.llm.packing import TOKENIZER, pack_documents
from rateframe.llm.personal import fit_field, mask_personal_data
from rateframe.llm.quality import fit_quality_model, score_quality
from rateframe.llm.selection import drop_documents
from rateframe.sources.tables import table_path
from rateframe.sources.workspace import materialize, run_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier finds likelier bad than good."""
    model = fit_quality_model(docs, spark.read.parquet(table_path(data_dir, "labels")))
    return score_quality(docs, model, score="quality_score").where(F.col("quality_score") >= 0.5).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of every group of near duplicates keep the document with the smallest id."""
    groups = near_duplicate_components(docs)
    return drop_documents(docs, groups.where("component_id <> doc_id"))


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a full window of words of a benchmark item.

    Shorter items, such as a one-word answer, also occur in clean documents and drop none."""
    benchmark = spark.read.parquet(table_path(data_dir, "benchmark"))
    found = find_benchmark_passages(docs, benchmark.where(F.size(item_words(F.col("text"))) >= WINDOW))
    return drop_documents(docs, found.where("n_hit > 0"))


def mask_private_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data and secrets in the texts by their kind."""
    masked = mask_personal_data(docs, fit_field(docs))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the texts and pack them into training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_copies),
    ("personal data", mask_private_data),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is stored before the next."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for place, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, data_dir), f"{folder}/{place}")
    return docs
