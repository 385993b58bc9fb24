"""Reading the staging tables, the API response log and the league configuration.

Every reader declares its schema, so nothing is inferred and a wrong file
fails at read time instead of producing silently different columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RESOURCES = ("matches", "teams", "scorers", "standings")

STAGING_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType(), False),
    T.StructField("ingestion_timestamp", T.TimestampType(), False),
    T.StructField("raw_data", T.StringType(), False),
])

FETCH_LOG_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("league", T.StringType()),
    T.StructField("season", T.IntegerType()),
    T.StructField("resource", T.StringType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("error", T.StringType()),
    T.StructField("reset_seconds", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

LEAGUE_CONFIG_SCHEMA = T.StructType([
    T.StructField("league", T.StringType()),
    T.StructField("seasons", T.ArrayType(T.IntegerType())),
    T.StructField("enabled", T.BooleanType()),
    T.StructField("added_at", T.TimestampType()),
])


def staging_path(root: str, resource: str) -> str:
    return f"{root}/{resource}_raw.parquet"


def read_staging(spark: SparkSession, root: str, resource: str) -> DataFrame:
    """One staging table (``matches``, ``teams``, ``scorers`` or ``standings``)."""
    if resource not in RESOURCES:
        raise ValueError(f"unknown staging resource {resource!r}")
    return spark.read.schema(STAGING_SCHEMA).parquet(staging_path(root, resource))


def read_all_staging(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {r: read_staging(spark, root, r) for r in RESOURCES}


def read_fetch_log(spark: SparkSession, root: str) -> DataFrame:
    """The log of recorded API responses."""
    return spark.read.schema(FETCH_LOG_SCHEMA).parquet(f"{root}/fetch_log.parquet")


def read_league_config(spark: SparkSession, root: str) -> DataFrame:
    """The configured leagues."""
    return spark.read.schema(LEAGUE_CONFIG_SCHEMA).parquet(f"{root}/league_config.parquet")
