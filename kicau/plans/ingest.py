"""Streaming jobs over landed broker records and export files.

Each job streams the whole table from its first record, writes under a fresh
folder inside the shared work root, and returns what landed, read back from
the written files.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from kicau import schemas
from kicau.operators.posts import kept_posts
from kicau.operators.graph_tables import build_edges, build_nodes
from kicau.plans.tables import feed_configs, table_path
from kicau.session import new_run_dir
from kicau.sources.archive import clean_lines
from kicau.sources.broker import landed_files, landed_records_stream, select_topics
from kicau.streaming import feeds, stateful
from kicau.streaming.ingest import (
    Layout, await_all, drain, landed_summary, start_ingest,
)
from kicau.streaming.sinks import console_preview as console_sink, write_table_stream
from kicau.streaming.stored import read_table, write_table

DEFAULT_KEYWORD = "posts"


def record_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The landed ``tweet_records`` table, read as a stream from its first record."""
    return landed_records_stream(spark, table_path(folder, "tweet_records"))


def _stream_one(spark: SparkSession, folder: str, name: str) -> DataFrame:
    layout = Layout(new_run_dir(spark, f"stream_{name}"), DEFAULT_KEYWORD)
    posts = kept_posts(record_stream(spark, folder))
    table = build_edges(posts) if name == "edges" else build_nodes(posts)
    q = write_table_stream(table, layout.table(name), layout.checkpoint(name))
    await_all(spark, [q])
    return read_table(spark, layout.table(name), schemas.GRAPH_TABLES[name])


def stream_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Append the edge table from the record stream; returns the table read back."""
    return _stream_one(spark, folder, "edges")


def stream_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Append the node table from the record stream, with its own checkpoint."""
    return _stream_one(spark, folder, "nodes")


def run_graph_ingest(
    spark: SparkSession, folder: str, fmt: str = "parquet", keyword: str = DEFAULT_KEYWORD,
    trigger: str | None = None, base: str | None = None,
) -> DataFrame:
    """The whole ingest job over the record stream; returns rows per landed partition folder."""
    layout = Layout(base or new_run_dir(spark, f"graph_ingest_{fmt}"), keyword)
    queries = start_ingest(record_stream(spark, folder), layout, fmt, trigger)
    if trigger is None:
        await_all(spark, queries)
    else:
        drain(spark, queries)
    return landed_summary(spark, layout, fmt)


def graph_ingest_parquet(spark: SparkSession, folder: str) -> DataFrame:
    return run_graph_ingest(spark, folder, "parquet")


def graph_ingest_csv(spark: SparkSession, folder: str) -> DataFrame:
    return run_graph_ingest(spark, folder, "csv")


def periodic_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The ingest job on the write interval of the first enabled feed setting."""
    first = (
        feed_configs(spark, folder).where("enabled").orderBy("config_id")
        .select("trigger_every").first()
    )
    interval = first["trigger_every"] if first else "15 minutes"
    return run_graph_ingest(spark, folder, "parquet", trigger=interval)


def _write_read(spark: SparkSession, folder: str, fmt: str) -> DataFrame:
    path = f"{new_run_dir(spark, f'write_{fmt}')}/nodes"
    write_table(build_nodes(kept_posts(spark.read.schema(schemas.RECORDS).parquet(table_path(folder, "tweet_records")))), path, fmt)
    return read_table(spark, path, schemas.NODES, fmt)


def write_parquet_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Append the node table as day-partitioned Parquet and read it back."""
    return _write_read(spark, folder, "parquet")


def write_csv_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Append the node table as day-partitioned CSV with a header and read it back."""
    return _write_read(spark, folder, "csv")


def read_tweet_records(spark: SparkSession, folder: str, topics=None) -> DataFrame:
    """Subscribe to topics, all by default, from the first record; returns the raw records as delivered."""
    run = new_run_dir(spark, "read_tweet_records")
    records = record_stream(spark, folder)
    q = (
        (select_topics(records, topics) if topics else records)
        .writeStream.format("parquet").option("path", f"{run}/records")
        .option("checkpointLocation", f"{run}/_checkpoints/records")
        .trigger(availableNow=True).start()
    )
    await_all(spark, [q])
    return spark.read.schema(schemas.RECORDS).parquet(f"{run}/records")


def console_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Print the edge stream's micro-batches to the Spark driver's output; returns per-batch row counts."""
    edges = build_edges(kept_posts(record_stream(spark, folder)))
    q = console_sink(edges, trigger="1 minute")
    drain(spark, [q])
    progress = [(p["batchId"], p["numInputRows"]) for p in q.recentProgress]
    return spark.createDataFrame(progress, "batch_id long, input_rows long")


def archive_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Landed export lines, read as a stream and cleaned (BOM, CR, blank lines)."""
    return clean_lines(landed_files(spark, schemas.ARCHIVE_LINES, table_path(folder, "archive_lines")))


def archive_backfill(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Load export lines into the stream's edge and node tables; files that a former run has loaded are left out.

    Every run first notes the export files among the lines that are new to it. They count as loaded once both tables
    are written, so a run that fails in between is completed by the next one. A file counts by its ``file_path``, however
    often its lines are landed again.
    """
    layout = Layout(base or new_run_dir(spark, "archive_backfill"), DEFAULT_KEYWORD)
    lines = archive_stream(spark, folder)
    seen = stateful.BatchResults(layout.table("seen_files"), lambda rows: rows.select("file_path").distinct(), lambda rows: rows.distinct())
    await_all(spark, [stateful.start_merge_query(lines, seen, layout.checkpoint("seen_files"))])
    loaded = _loaded_files(spark, layout)
    await_all(spark, start_ingest(lines.join(loaded, "file_path", "left_anti"), layout, value="message"))
    seen.read(spark).join(loaded, "file_path", "left_anti").write.mode("append").parquet(layout.table("loaded_files"))
    return landed_summary(spark, layout)


def _loaded_files(spark: SparkSession, layout: Layout) -> DataFrame:
    try:
        return spark.read.schema("file_path string").parquet(layout.table("loaded_files"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "file_path string")


def multi_feed_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """One ingest per enabled feed setting, each under its own base path and keyword."""
    root = new_run_dir(spark, "multi_feed_ingest")
    configs = feed_configs(spark, folder).collect()
    return feeds.run_feeds(spark, configs, lambda: record_stream(spark, folder), root)


__all__ = [
    "stream_edges", "stream_nodes", "graph_ingest_parquet", "graph_ingest_csv", "periodic_ingest",
    "write_parquet_partitioned", "write_csv_partitioned", "read_tweet_records", "console_preview",
    "archive_backfill", "multi_feed_ingest",
]
