"""Loading the landed tables of a deployment folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kicau import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def records(spark: SparkSession, folder: str) -> DataFrame:
    """Broker records (``tweet_records``) as a batch."""
    return spark.read.schema(schemas.RECORDS).parquet(table_path(folder, "tweet_records"))


def archive_lines(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(schemas.ARCHIVE_LINES).parquet(table_path(folder, "archive_lines"))


def account_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "account_reviews"))


def feed_configs(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "feed_configs"))
