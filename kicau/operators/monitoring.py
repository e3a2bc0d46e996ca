"""How far the ingest has come, from the progress reports of its queries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kicau.functions.time import truncate_to

BLOCK = 4096


def progress_gap(reports: DataFrame) -> DataFrame:
    """Last offsets committed by each feed's edge and node query per partition, and how far they are apart."""
    last = lambda table: (F.max(F.when(F.col("table_name") == table, F.col("end_offset"))) - 1)
    return reports.where(F.col("table_name").isin("edges", "nodes")).groupBy("config_id", "topic", "partition").agg(
        last("edges").alias("edge_offset"), last("nodes").alias("node_offset")
    ).withColumn("gap", F.col("edge_offset") - F.col("node_offset"))


def freshness(records: DataFrame, reports: DataFrame) -> DataFrame:
    """Per feed table, topic and hour of arrival: records, those committed, and how long they waited.

    Offsets are compared block by block: a report is listed under each block of offsets it
    reaches into, so a record meets only the reports near it. The first commit counts.
    """
    tables = reports.select("config_id", "table_name", "topic").distinct()
    arrived = records.groupBy("topic", "partition", "offset", "timestamp").agg(F.count(F.lit(1)).alias("n"))
    expected = arrived.withColumn("block", F.floor(F.col("offset") / BLOCK)).join(tables, "topic")
    ranges = reports.where("end_offset > start_offset").select(
        "config_id", "table_name", "topic", "partition", "start_offset", "end_offset", "committed_at",
        F.explode(F.sequence(F.floor(F.col("start_offset") / BLOCK), F.floor((F.col("end_offset") - 1) / BLOCK))).alias("block"),
    ).distinct()
    key = ["config_id", "table_name", "topic", "partition", "block"]
    inside = ranges.select(*(F.col(k).alias(f"r_{k}") for k in key), "start_offset", "end_offset", "committed_at")
    same = [F.col(k) == F.col(f"r_{k}") for k in key]
    read = expected.join(inside, [*same, F.col("offset") >= F.col("start_offset"), F.col("offset") < F.col("end_offset")], "left").groupBy(
        "config_id", "table_name", "topic", "partition", "offset", "timestamp", "n"
    ).agg(F.min("committed_at").alias("committed_at"))
    wait = (F.unix_micros("committed_at") - F.unix_micros("timestamp")) / 1e6
    return read.withColumn("wait", wait).groupBy(
        "config_id", "table_name", "topic", truncate_to(F.col("timestamp"), 3600).alias("hour_start")
    ).agg(
        F.sum("n").alias("records"), F.coalesce(F.sum(F.when(F.col("wait").isNotNull(), F.col("n"))), F.lit(0)).alias("committed"),
        (F.sum(F.col("wait") * F.col("n")) / F.sum(F.when(F.col("wait").isNotNull(), F.col("n")))).alias("avg_wait_s"), F.max("wait").alias("max_wait_s"),
    )


def records_read(records: DataFrame, reports: DataFrame) -> DataFrame:
    """Per feed table, topic and partition: the offsets from the first to the last one read, and the records between them."""
    key = ["config_id", "table_name", "topic", "partition"]
    spans = reports.groupBy(*key).agg(F.min("start_offset").alias("start_offset"), F.max("end_offset").alias("end_offset"))
    # An offset is counted for each feed table that has read it, once; spans are few, so records are not shuffled for them.
    inside = records.select("topic", "partition", "offset").distinct().join(spans, ["topic", "partition"]).where(
        "offset >= start_offset and offset < end_offset"
    )
    return inside.groupBy(*key, "start_offset", "end_offset").agg(F.count("*").alias("records"))
