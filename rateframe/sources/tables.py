"""Loading the release tables under their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rateframe.sources.schemas import TABLE_SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table does not carry the declared column names and types."""


def _describe(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table with a declared schema, failing on any mismatch.

    The stored schema comes from the file footers only (no data pass). Spark would
    silently widen some types when given a user schema, so the comparison is explicit.
    """
    stored = spark.read.parquet(path).schema
    if _describe(stored) != _describe(schema):
        raise SchemaMismatch(
            f"{path}: stored columns {_describe(stored)} differ from declared {_describe(schema)}")
    return spark.read.schema(schema).parquet(path)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one release table (``survey_rates``, ``rate_revisions``, ...) from a folder."""
    path = table_path(data_dir, name)
    schema = TABLE_SCHEMAS.get(name)
    if schema is None:
        return spark.read.parquet(path)
    return read_declared(spark, path, schema)


def survey_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "survey_rates")


def rate_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rate_revisions")


def survey_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "survey_questions")


def survey_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "survey_locations")
