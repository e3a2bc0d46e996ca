"""Reports on how content spreads and how the ingest is doing, each (spark, folder) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from kicau import schemas
from kicau.operators import activity, bursts, campaigns, drift, monitoring
from kicau.operators.graph_tables import interactions
from kicau.operators.posts import kept_posts
from kicau.plans import core
from kicau.plans.ingest import record_stream
from kicau.plans.tables import feed_configs, records, table_path
from kicau.session import new_run_dir
from kicau.sources.broker import select_topics
from kicau.streaming import feeds
from kicau.streaming.ingest import await_all, drain, read_graph, stop_all
from kicau.streaming.progress import ProgressRecorder, with_ranges

PROGRESS_GAP_SQL = """
SELECT *, edge_offset - node_offset AS gap FROM (
  SELECT config_id, topic, "partition",
    max(end_offset) FILTER (table_name = 'edges') - 1 AS edge_offset,
    max(end_offset) FILTER (table_name = 'nodes') - 1 AS node_offset
  FROM ingest_progress WHERE table_name IN ('edges', 'nodes') GROUP BY ALL)
"""

FRESHNESS_SQL = """
WITH waits AS (
  SELECT t.config_id, t.table_name, r.topic, r."timestamp" AS arrived, (
    SELECT min(p.committed_at) FROM ingest_progress p
    WHERE p.config_id = t.config_id AND p.table_name = t.table_name AND p.topic = r.topic
      AND p."partition" = r."partition" AND r."offset" >= p.start_offset AND r."offset" < p.end_offset) AS committed_at
  FROM tweet_records r JOIN (SELECT DISTINCT config_id, table_name, topic FROM ingest_progress) t ON t.topic = r.topic)
SELECT config_id, table_name, topic, date_trunc('hour', arrived) AS hour_start, count(*) AS records,
  count(committed_at) AS committed, avg(epoch_us(committed_at) - epoch_us(arrived)) / 1e6 AS avg_wait_s,
  max(epoch_us(committed_at) - epoch_us(arrived)) / 1e6 AS max_wait_s
FROM waits GROUP BY ALL
"""


def coordinated_retweets(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of accounts that retweet the same originals within ten minutes of each other."""
    return campaigns.coordinated_pairs(activity.retweets_of_originals(interactions(core.kept(spark, folder))))


def hashtag_adoption(spark: SparkSession, folder: str) -> DataFrame:
    """Use of every hashtag by day, with the accounts that are new to it."""
    return campaigns.hashtag_adoption(core.kept(spark, folder))


def hashtag_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Periods of the year in which a hashtag was used far more than usual."""
    year = spark.read.schema(schemas.RECORDS).parquet(table_path(folder, "year_records"))
    return bursts.hashtag_bursts(kept_posts(year))


def community_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """How much communities interact with their own members and with others."""
    return campaigns.community_interactions(core.build_edges(spark, folder))


def reply_threads(spark: SparkSession, folder: str) -> DataFrame:
    """Root and depth in its thread of every post, by its first delivery."""
    place = F.struct("timestamp", "topic", "partition", "offset", F.col("post.InReplyToStatusId").alias("parent"))
    posts = core.messages(spark, folder).where("decoded and post.Id is not null").groupBy(F.col("post.Id").alias("TweetId")).agg(
        F.min(place).alias("first")
    )
    return campaigns.reply_threads(posts.select("TweetId", F.col("first.parent").alias("parent_id")))


def message_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Which keys and JSON types messages hold, and which of them the message schema has no place for."""
    return drift.schema_findings(records(spark, folder))


def ingest_progress_gap(spark: SparkSession, folder: str) -> DataFrame:
    """How far the edge and node queries of each feed are apart per partition."""
    return monitoring.progress_gap(spark.read.parquet(table_path(folder, "ingest_progress")))


def ingest_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """How long records waited until they were in each feed's tables, by hour of arrival."""
    return monitoring.freshness(records(spark, folder), spark.read.parquet(table_path(folder, "ingest_progress")))


def edges_by_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the edges into a table split by topic and day; returns the table read back.

    The folder name is a copy of the topic, so the topic itself is stored as it was sent.
    """
    run = new_run_dir(spark, "edges_by_topic")
    edges = interactions(kept_posts(record_stream(spark, folder))).select(
        "topic", F.col("ScreenName").alias("Source"), "Target", "Interaction", *schemas.PARTITION_COLUMNS, F.col("topic").alias("of_topic")
    )
    query = (
        edges.writeStream.format("parquet").partitionBy("of_topic", *schemas.PARTITION_COLUMNS)
        .option("path", f"{run}/edges").option("checkpointLocation", f"{run}/_checkpoints/edges")
        .trigger(availableNow=True).start()
    )
    await_all(spark, [query])
    fields = "topic string, Source string, Target string, Interaction string, of_topic string, Year string, Month string, Day string"
    return spark.read.schema(fields).parquet(f"{run}/edges").drop("of_topic")


def run_feeds_live(spark: SparkSession, folder: str) -> DataFrame:
    """Start every feed setting as a service, here over the landed records; returns what became of each."""
    running = feeds.start_feeds(
        spark, feed_configs(spark, folder).collect(), new_run_dir(spark, "feeds"),
        lambda config: select_topics(record_stream(spark, folder), config["topics"]),
    )
    rows = []
    for feed in running:
        if feed.queries:
            drain(spark, feed.queries)
        counts = {name: t.count() for name, t in read_graph(spark, feed.layout, feed.fmt).items()} if feed.queries else {}
        rows.append((feed.config_id, feed.status, feed.interval_seconds, feed.reason, counts.get("edges", 0), counts.get("nodes", 0)))
    return spark.createDataFrame(
        rows, "config_id long, status string, interval_seconds long, reason string, edge_rows long, node_rows long"
    )


def record_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Run every feed over the landed records while its progress is recorded; returns what was read by topic and partition.

    The gap and freshness reports are made from the recorded table and written beside it.
    """
    run = new_run_dir(spark, "record_progress")
    all_records = records(spark, folder)
    partitions = [tuple(r) for r in all_records.select("topic", "partition").distinct().collect()]
    recorder = ProgressRecorder(spark, f"{run}/progress")

    def source(config: Row) -> DataFrame:
        return with_ranges(select_topics(record_stream(spark, folder), config["topics"]), partitions)

    running = feeds.start_feeds(spark, feed_configs(spark, folder).collect(), f"{run}/feeds", source, recorder)
    try:
        feeds.keep_alive(running, source, recorder=recorder, until=feeds.all_caught_up)
    finally:
        queries = [q for feed in running for q in feed.queries]
        stop_all(queries)
        recorder.close(queries)
    reports = recorder.read()
    monitoring.progress_gap(reports).write.parquet(f"{run}/gap")
    monitoring.freshness(all_records, reports).write.parquet(f"{run}/freshness")
    return monitoring.records_read(all_records, reports)
