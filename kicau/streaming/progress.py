"""What each committed batch of an ingest has read, kept as a table of offset ranges."""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterable
from datetime import datetime, timezone
from threading import Lock

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import QueryProgressEvent, StreamingQueryListener

REPORTS = (
    "progress_id long, config_id long, table_name string, batch_id long, committed_at timestamp, "
    "topic string, partition int, start_offset long, end_offset long"
)
OBSERVED = "offsets_read"

Partition = tuple[str, int]
Ranges = dict[Partition, tuple[int, int]]


def with_ranges(records: DataFrame, partitions: Iterable[Partition]) -> DataFrame:
    """Let a stream of landed records report the offsets that each batch has read of the given partitions.

    A broker source reports its offsets by itself and needs none of this.
    """
    columns, known = [], F.lit(False)
    for k, (topic, partition) in enumerate(partitions):
        own = (F.col("topic") == topic) & (F.col("partition") == partition)
        known = known | own
        of = F.struct(
            F.lit(topic).alias("topic"), F.lit(partition).alias("partition"), F.min(F.when(own, F.col("offset"))).alias("first"),
            F.max(F.when(own, F.col("offset"))).alias("last"),
        )
        columns.append(of.alias(f"p{k}"))
    return records.observe(OBSERVED, F.count_if(~known).alias("others"), *columns)


def ranges_read(progress) -> Ranges:
    """First offset read and first one not read any more, by topic and partition, from a batch's progress report.

    The two are equal where a batch has read nothing.
    """
    observed = (progress.observedMetrics or {}).get(OBSERVED)
    if observed is not None:
        found = observed.asDict()
        if found.pop("others"):
            raise ValueError("a batch has read records of partitions that were not there when the feed started; start it again")
        return {(r["topic"], r["partition"]): (r["first"], r["last"] + 1) for r in found.values() if r["last"] is not None}
    ranges = {}
    for source in progress.sources:
        start, end = (json.loads(text) if text and text not in ("None", "null") else {} for text in (source.startOffset, source.endOffset))
        for topic, partitions in end.items():
            if isinstance(partitions, dict):
                for partition, last in partitions.items():
                    ranges[topic, int(partition)] = start.get(topic, {}).get(partition, 0), last
    return ranges


class ProgressRecorder(StreamingQueryListener):
    """Appends a row to the table at ``path`` for each committed batch, topic and partition of the watched queries.

    Reports come in on Spark's listener thread and are kept until ``write`` is called, which a service does now and then. If
    reports got lost in a crash, the next range of the partition starts where the last recorded one ended, so there are no gaps. (A
    broker source reports all partitions with every batch; landed records have a next range once another record of the partition comes.)
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.names: dict[str, tuple[int, str]] = {}
        self.waiting: list = []
        self.heard: dict[str, int] = {}
        self.lock = Lock()
        self.ends = {
            (r.config_id, r.table_name, r.topic, r.partition): r.end
            for r in self.read().groupBy("config_id", "table_name", "topic", "partition").agg(F.max("end_offset").alias("end")).collect()
        }
        spark.streams.addListener(self)

    def watch(self, query: StreamingQuery, config_id: int, table_name: str) -> None:
        self.names[str(query.id)] = config_id, table_name

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        with self.lock:
            self.waiting.append((datetime.now(timezone.utc), event.progress))
            self.heard[str(event.progress.runId)] = event.progress.batchId

    def write(self) -> None:
        """Store what has been reported of the watched queries since the last time."""
        with self.lock:
            ready = [(at, p) for at, p in self.waiting if str(p.id) in self.names]
            self.waiting = [(at, p) for at, p in self.waiting if str(p.id) not in self.names]
        rows = []
        for at, progress in ready:
            config, table = self.names[str(progress.id)]
            for (topic, partition), (first, end) in sorted(ranges_read(progress).items()):
                key = config, table, topic, partition
                first = self.ends.get(key, first)
                if end > first:
                    self.ends[key] = end
                    rows.append((uuid.uuid4().int >> 65, config, table, progress.batchId, at, topic, partition, first, end))
        if rows:
            self.spark.createDataFrame(rows, REPORTS).coalesce(1).write.mode("append").parquet(self.path)

    def close(self, queries: Iterable[StreamingQuery] = (), patience_s: float = 30) -> None:
        """Wait for the last reports of queries that have ended, store them and stop listening."""
        last = {str(q.runId): q.lastProgress["batchId"] for q in queries if q.lastProgress}
        until = time.monotonic() + patience_s
        while any(self.heard.get(run, -1) < batch for run, batch in last.items()) and time.monotonic() < until:
            time.sleep(0.1)
        self.write()
        self.spark.streams.removeListener(self)

    def read(self) -> DataFrame:
        try:
            return self.spark.read.schema(REPORTS).parquet(self.path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], REPORTS)
