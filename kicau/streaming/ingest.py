"""The ingest job: one record stream feeding the edge and node tables.

Both tables are computed from the same records by two streaming queries,
each with its own checkpoint, so each table's output is exactly-once on its
own and the node table keeps its own progress. The queries are watched
together: when either fails, the other is stopped and the error is raised.
"""

from __future__ import annotations

import time
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kicau import schemas
from kicau.operators import quality
from kicau.operators.decode import decode_messages
from kicau.operators.graph_tables import build_edges, build_nodes
from kicau.operators.posts import kept_posts
from kicau.streaming.sinks import parse_interval, partition_summary, write_table_stream
from kicau.streaming.stored import check_format, read_table


@dataclass(frozen=True)
class Layout:
    """Folders of one feed: ``<base>/<keyword>/{edges,nodes}`` and their checkpoints.

    The keyword names a folder and filters nothing. Checkpoints live in
    ``<base>/<keyword>/_checkpoints/<table>``, outside the table folders.
    """

    base: str
    keyword: str

    @property
    def root(self) -> str:
        return f"{self.base.rstrip('/')}/{self.keyword}"

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"


def graph_tables(records: DataFrame, lang: str = "in", value: str = "value") -> dict[str, DataFrame]:
    """The edge and node tables over a record stream (or batch)."""
    posts = kept_posts(records, lang, value)
    return {"edges": build_edges(posts), "nodes": build_nodes(posts)}


def start_ingest(
    records: DataFrame,
    layout: Layout,
    fmt: str = "parquet",
    trigger: str | None = None,
    lang: str = "in",
    value: str = "value",
    quarantine: bool = False,
) -> list[StreamingQuery]:
    """Start the edge and node queries of one feed; returns their handles.

    With ``quarantine``, a third query appends every record whose message
    does not decode (position, raw bytes, reason) to ``<base>/<keyword>/
    quarantine`` as Parquet, with its own checkpoint.
    """
    fmt = check_format(fmt)
    if trigger is not None:
        parse_interval(trigger)
    started: list[StreamingQuery] = []
    try:
        for name, table in graph_tables(records, lang, value).items():
            started.append(
                write_table_stream(table, layout.table(name), layout.checkpoint(name), fmt, trigger)
            )
        if quarantine:
            bad = quality.quarantine(decode_messages(records, value))
            writer = (
                bad.writeStream.format("parquet").outputMode("append")
                .option("path", layout.table("quarantine"))
                .option("checkpointLocation", layout.checkpoint("quarantine"))
            )
            writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(
                processingTime=parse_interval(trigger))
            started.append(writer.start())
    except Exception:
        stop_all(started)
        raise
    return started


def stop_all(queries: Iterable[StreamingQuery]) -> None:
    for q in queries:
        if q.isActive:
            q.stop()


def await_all(spark: SparkSession, queries: list[StreamingQuery], poll_s: float = 0.5) -> None:
    """Wait until every query ends; when one fails, stop the others and raise its error.

    Only the given queries are watched, so failures of unrelated queries in
    the same session do not end this job.
    """
    try:
        while True:
            for q in queries:
                if q.exception() is not None:
                    raise q.exception()
            active = [q for q in queries if q.isActive]
            if not active:
                return
            active[0].awaitTermination(poll_s)
    except Exception:
        stop_all(queries)
        raise


def caught_up(query: StreamingQuery) -> bool:
    """Whether the last finished trigger reached every source's latest known offset.

    Sources that report their latest offset (Kafka) are compared with it. A
    file source reports none; without a per-trigger file cap it takes every
    file listed when the trigger starts, so one finished trigger suffices.
    """
    progress = query.lastProgress
    if not progress or query.status.get("isTriggerActive"):
        return False
    for source in progress.get("sources") or []:
        latest = source.get("latestOffset")
        if latest not in (None, "None", "null") and source.get("endOffset") != latest:
            return False
    return True


def drain(spark: SparkSession, queries: list[StreamingQuery], poll_s: float = 0.2) -> None:
    """Let running queries process everything available at start, then stop them.

    Unlike ``processAllAvailable``, this does not wait for a further trigger
    to confirm there is nothing new, so it returns promptly even when the
    write interval is long.
    """
    try:
        pending = list(queries)
        while pending:
            for q in pending:
                if q.exception() is not None:
                    raise q.exception()
            pending = [q for q in pending if q.isActive and not caught_up(q)]
            if pending:
                time.sleep(poll_s)
    finally:
        stop_all(queries)
    for q in queries:
        if q.exception() is not None:
            raise q.exception()


def read_graph(spark: SparkSession, layout: Layout, fmt: str = "parquet") -> dict[str, DataFrame]:
    """The edge and node tables of a feed, read back with their known schemas."""
    return {
        name: read_table(spark, layout.table(name), schema, fmt)
        for name, schema in schemas.GRAPH_TABLES.items()
    }


def landed_summary(spark: SparkSession, layout: Layout, fmt: str = "parquet") -> DataFrame:
    """Rows per (table_name, Year, Month, Day) folder of a feed's tables."""
    return partition_summary(read_graph(spark, layout, fmt))
