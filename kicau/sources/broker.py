"""Broker records: a Kafka subscription, or record files landed in the broker layout.

Only the ``value`` column is decoded; the other record columns (topic,
partition, offset, timestamp) travel along for quarantine, de-duplication and
monitoring. A new Kafka query starts at the latest offset unless told
otherwise, as a live feed should; backfills and tests pass ``earliest``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from kicau import schemas

STARTING_POSITIONS = ("earliest", "latest")


def split_topics(topics: str | Iterable[str]) -> list[str]:
    """Topic names from a comma-separated string, without the spaces around them, or from a list, as they are."""
    names = [t.strip() for t in topics.split(",")] if isinstance(topics, str) else list(topics)
    names = [t for t in names if t]
    if not names:
        raise ValueError("at least one topic is required")
    return names


def kafka_reader(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: str | Iterable[str],
    starting: str = "latest",
    **options: str,
) -> DataStreamReader:
    """A configured Kafka stream reader (call ``.load()`` to get the stream).

    Needs the ``spark-sql-kafka-0-10`` package on the cluster's classpath.
    Pass ``minPartitions`` or ``maxOffsetsPerTrigger`` through ``options`` to
    size micro-batches.
    """
    if starting not in STARTING_POSITIONS:
        raise ValueError(f"starting position must be one of {STARTING_POSITIONS}")
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(split_topics(topics)))
        .option("startingOffsets", starting)
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader


def read_kafka(spark: SparkSession, bootstrap_servers: str, topics, starting: str = "latest", **options) -> DataFrame:
    """Subscribe to one or more topics; rows have the broker record layout."""
    return kafka_reader(spark, bootstrap_servers, topics, starting, **options).load()


def as_glob(path: str) -> str:
    # A file stream source lists a directory or a glob. Wrapping the last
    # character in a one-character class turns a plain path (file or folder)
    # into a glob that matches exactly that path.
    if any(ch in path for ch in "*?[{"):
        return path
    trimmed = path.rstrip("/")
    return f"{trimmed[:-1]}[{trimmed[-1]}]"


# The file source skips files older than its newest one by more than this; copied files keep old dates.
ANY_AGE = "36500d"


def landed_files(spark: SparkSession, schema, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream Parquet files as they appear, whatever their dates."""
    reader = spark.readStream.schema(schema).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(as_glob(path))


def landed_records_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream broker records landed as Parquet files (a file or a folder of files).

    Files are picked up as they appear; each file is processed once, and the
    sink's checkpoint remembers which ones were, so restarts neither lose nor
    repeat records.
    """
    return landed_files(spark, schemas.RECORDS, path, max_files_per_trigger)


def landed_records(spark: SparkSession, path: str) -> DataFrame:
    """Broker records landed as Parquet, read as a batch."""
    return spark.read.schema(schemas.RECORDS).parquet(path)


def select_topics(records: DataFrame, topics: str | Iterable[str]) -> DataFrame:
    """Records of the given topics only, names matched exactly."""
    return records.where(F.col("topic").isin(*split_topics(topics)))
