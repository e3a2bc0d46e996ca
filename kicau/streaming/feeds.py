"""Running one ingest per configured feed, and keeping it alive.

A feed setting names its broker, topics, output root, write interval, format
and keyword. Each enabled feed gets its own pair of streaming queries with
their own checkpoints; a topic read by two feeds feeds both. A feed with an
unknown format or interval is rejected before it writes anything, without
stopping the other feeds.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kicau.sources.broker import read_kafka, select_topics, split_topics
from kicau.streaming.ingest import Layout, caught_up, drain, landed_summary, start_ingest, stop_all
from kicau.streaming.progress import ProgressRecorder
from kicau.streaming.sinks import interval_seconds, parse_interval
from kicau.streaming.stored import check_format

log = logging.getLogger(__name__)


def feed_layout(config: Row, root: str | None = None) -> Layout:
    """Where a feed writes; ``root`` relocates every base path under one folder."""
    base = config["base_path"]
    if root is not None:
        base = f"{root.rstrip('/')}/{base.strip('/')}"
    return Layout(base, config["keyword"])


@dataclass
class Feed:
    """What became of one feed setting; ``queries`` are its running streams, edges first."""

    config_id: int
    status: str
    reason: str | None = None
    interval_seconds: int | None = None
    layout: Layout | None = None
    fmt: str | None = None
    queries: list[StreamingQuery] = field(default_factory=list)
    config: Row | None = None
    errors: list[str] = field(default_factory=list)
    pauses_ms: list[int] = field(default_factory=list)
    again_at: float = 0


Source = Callable[[Row], DataFrame]


def from_brokers(spark: SparkSession, config: Row) -> DataFrame:
    """The records of a feed's own brokers and topics, from their first on."""
    return read_kafka(spark, config["bootstrap_servers"], config["topics"], starting="earliest")


def checked_feed(config: Row, root: str | None = None) -> Feed:
    """A feed that is ready to start, or why it can't be used."""
    if not config["enabled"]:
        return Feed(config["config_id"], "disabled")
    try:
        if not any(b.strip() for b in (config["bootstrap_servers"] or "").split(",")):
            raise ValueError("no broker address")
        split_topics(config["topics"] or "")
        fmt, interval = check_format(config["output_format"]), parse_interval(config["trigger_every"])
    except ValueError as error:
        return Feed(config["config_id"], "rejected", str(error))
    return Feed(config["config_id"], "ready", None, interval_seconds(interval), feed_layout(config, root), fmt, config=config)


def start_feed(feed: Feed, source: Source, recorder: ProgressRecorder | None = None) -> None:
    """Start both queries of a feed from where they last committed. An error marks it as failed and stops nothing else."""
    try:
        feed.queries = start_ingest(source(feed.config), feed.layout, feed.fmt, feed.config["trigger_every"])
    except Exception as error:
        _failed(feed, error)
        return
    feed.status, feed.reason = "running", None
    for query, table in zip(feed.queries, ("edges", "nodes"), strict=True):
        if recorder:
            recorder.watch(query, feed.config_id, table)


def start_feeds(
    spark: SparkSession, configs: Iterable[Row], root: str | None = None, source: Source | None = None,
    recorder: ProgressRecorder | None = None,
) -> list[Feed]:
    """Start every enabled feed on its own interval and leave it running.

    ``source`` gives a feed's records (default: its own brokers). A setting that can't be used is
    rejected with a reason before anything is written, and a feed that fails while it starts is marked as failed; the
    other feeds start all the same.
    """
    found = [checked_feed(config, root) for config in sorted(configs, key=lambda r: r["config_id"])]
    for feed in found:
        if feed.status == "ready":
            start_feed(feed, source or (lambda config: from_brokers(spark, config)), recorder)
    return found


def _failed(feed: Feed, error: Exception) -> None:
    stop_all(feed.queries)
    feed.status, feed.reason = "failed", str(error)
    feed.errors.append(feed.reason)
    log.error("feed %s failed: %s", feed.config_id, feed.reason)


def check_feeds(feeds: Iterable[Feed]) -> list[Feed]:
    """Mark feeds of which a query has failed, and stop their other query; returns the ones that failed now.

    A service calls this now and then; feeds that are well go on undisturbed.
    """
    failed = []
    for feed in feeds:
        errors = [q.exception() for q in feed.queries if q.exception() is not None]
        if errors and feed.status == "running":
            _failed(feed, errors[0])
            failed.append(feed)
    return failed


def keep_alive(
    feeds: list[Feed], source: Source, first_pause_s: float = 10, growth: float = 2, recorder: ProgressRecorder | None = None,
    until: Callable[[list[Feed]], bool] = lambda feeds: False, poll_s: float = 0.2,
) -> None:
    """Watch over running feeds, and start those that fail again, each after a pause of its own.

    A feed's first pause lasts ``first_pause_s``; each later one is ``growth`` times as long as the one before. It
    goes on from its last committed batch, so nothing is lost or repeated. Other feeds neither stop nor wait. Returns when ``until``
    holds, which is asked after every look at the feeds; the feeds are left running.
    """
    if growth <= 1:
        raise ValueError("pauses must grow")
    while True:
        check_feeds(feeds)
        for feed in feeds:
            if feed.status == "failed" and len(feed.pauses_ms) < len(feed.errors):
                pause = max(1, round(1000 * first_pause_s * growth ** len(feed.pauses_ms)), *(p + 1 for p in feed.pauses_ms[-1:]))
                feed.pauses_ms.append(pause)
                feed.again_at = time.monotonic() + pause / 1000
            elif feed.status == "failed" and time.monotonic() >= feed.again_at:
                start_feed(feed, source, recorder)
        if recorder:
            recorder.write()
        if until(feeds):
            return
        time.sleep(poll_s)


def all_caught_up(feeds: list[Feed]) -> bool:
    """Whether every usable feed runs and has read all that there was when its last batch began."""
    used = [feed for feed in feeds if feed.config is not None]
    return all(feed.status == "running" and all(q.isActive and caught_up(q) for q in feed.queries) for feed in used)


def run_feeds(
    spark: SparkSession,
    configs: Iterable[Row],
    records: Callable[[], DataFrame],
    root: str | None = None,
) -> DataFrame:
    """Start every enabled feed over ``records()``, drain them, and summarise what landed.

    Returns rows per (config_id, table_name, Year, Month, Day) folder. Rejected settings are logged.
    """
    started = start_feeds(spark, configs, root, lambda config: select_topics(records(), config["topics"]))
    for feed in started:
        if feed.status == "rejected":
            log.warning("feed %s rejected: %s", feed.config_id, feed.reason)
        elif feed.status == "failed":
            stop_all(q for other in started for q in other.queries)
            raise RuntimeError(f"feed {feed.config_id} failed: {feed.reason}")
    running = [feed for feed in started if feed.queries]
    try:
        for feed in running:
            drain(spark, feed.queries)
    finally:
        for feed in running:
            stop_all(feed.queries)
    summaries = [
        landed_summary(spark, feed.layout, feed.fmt).select(F.lit(feed.config_id).cast("long").alias("config_id"), "*")
        for feed in running
    ]
    if not summaries:
        return spark.createDataFrame(
            [], "config_id long, table_name string, Year string, Month string, Day string, row_count long"
        )
    return reduce(DataFrame.unionByName, summaries)
