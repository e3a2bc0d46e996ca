from types import SimpleNamespace

import pytest
from pyspark.sql import Row, Window
from pyspark.sql import functions as F

from kicau.operators import monitoring
from kicau.operators.graph_tables import build_edges, build_nodes
from kicau.operators.posts import kept_posts
from kicau.plans import core, ingest
from kicau.plans.tables import feed_configs, records
from kicau.sources.broker import landed_records_stream, select_topics, split_topics
from kicau.streaming import feeds
from kicau.streaming.ingest import Layout, await_all, read_graph, start_ingest, stop_all
from kicau.streaming.progress import ProgressRecorder, ranges_read, with_ranges
from tests.conftest import data_dir


def _rows(df):
    return sorted(tuple("" if v is None else str(v) for v in r) for r in df.collect())


@pytest.fixture(scope="module")
def whole(spark):
    return _rows(ingest.graph_ingest_parquet(spark, data_dir("sf0.001")))


def test_every_interval_lands_the_same_rows(spark, whole, scratch):
    folder = data_dir("sf0.001")
    intervals = {r.trigger_every for r in feed_configs(spark, folder).select("trigger_every").collect()}
    assert intervals
    for i, interval in enumerate(sorted(intervals)):
        got = ingest.run_graph_ingest(spark, folder, trigger=interval, base=f"{scratch}/{i}")
        assert _rows(got) == whole


def test_each_feed_lands_its_own_topics(spark):
    folder = data_dir("sf0.001")
    summary = ingest.multi_feed_ingest(spark, folder)
    configs = feed_configs(spark, folder).collect()
    enabled = {c.config_id for c in configs if c.enabled}
    assert {r.config_id for r in summary.select("config_id").distinct().collect()} <= enabled
    for c in configs:
        if not c.enabled:
            continue
        recs = records(spark, folder).where(F.col("topic").isin(*split_topics(c.topics)))
        posts = kept_posts(recs)
        mine = summary.where(F.col("config_id") == c.config_id)
        for name, table in (("edges", build_edges(posts)), ("nodes", build_nodes(posts))):
            total = mine.where(F.col("table_name") == name).agg(F.sum("row_count")).first()[0] or 0
            assert total == table.count()


def test_export_files_landed_again_are_not_loaded_again(spark, scratch):
    lines = spark.read.parquet(f"{data_dir('sf0.001')}/archive_lines.parquet")
    last = lines.agg(F.max("file_path")).first()[0]
    landing = f"{scratch}/landing/archive_lines.parquet"
    lines.where(F.col("file_path") != last).write.parquet(landing)
    first = _rows(ingest.archive_backfill(spark, f"{scratch}/landing", base=scratch))
    # The whole landing is written once more, now with one file that is new.
    lines.repartition(3).write.mode("append").parquet(landing)
    second = _rows(ingest.archive_backfill(spark, f"{scratch}/landing", base=scratch))
    assert first != second == _rows(ingest.archive_backfill(spark, data_dir("sf0.001"), base=f"{scratch}/once"))
    assert _rows(ingest.archive_backfill(spark, f"{scratch}/landing", base=scratch)) == second


def test_a_backfill_that_failed_is_completed(spark, scratch, monkeypatch):
    def fails(*args, **more):
        raise RuntimeError("made up")

    monkeypatch.setattr(ingest, "start_ingest", fails)
    with pytest.raises(RuntimeError, match="made up"):
        ingest.archive_backfill(spark, data_dir("sf0.001"), base=scratch)
    monkeypatch.undo()
    again = _rows(ingest.archive_backfill(spark, data_dir("sf0.001"), base=scratch))
    assert again == _rows(ingest.archive_backfill(spark, data_dir("sf0.001"), base=f"{scratch}/once")) != []


def test_unparseable_interval_writes_nothing(spark, scratch):
    with pytest.raises(ValueError):
        ingest.run_graph_ingest(spark, data_dir("sf0.001"), trigger="every now and then", base=scratch)
    import os

    assert not os.path.exists(f"{scratch}/{ingest.DEFAULT_KEYWORD}/edges")


def test_batch_and_plan_agree(spark):
    folder = data_dir("sf0.001")
    assert core.build_edges(spark, folder).count() == build_edges(kept_posts(records(spark, folder))).count()


def made_up_configs(spark, folder):
    """Two usable feed settings and one without a broker."""
    rows = [r.asDict() for r in feed_configs(spark, folder).where("enabled").orderBy("config_id").limit(2).collect()]
    return [Row(**r) for r in [*rows, {**rows[0], "config_id": 99, "bootstrap_servers": " "}]]


def test_failed_feeds_start_again_while_others_run_on(spark, scratch):
    folder = data_dir("sf0.001")
    configs = made_up_configs(spark, folder)
    failing, well = configs[0]["config_id"], configs[1]["config_id"]
    tries = {failing: 0, well: 0}

    def source(config):
        tries[config["config_id"]] += 1
        stream = select_topics(ingest.record_stream(spark, folder), config["topics"])
        if config["config_id"] == failing and tries[failing] == 1:
            raise RuntimeError("made-up fault at the start")
        if config["config_id"] == failing and tries[failing] < 4:
            return stream.withColumn("value", F.raise_error(F.lit("made-up fault in a batch")).cast("binary"))
        return stream

    running = feeds.start_feeds(spark, configs, scratch, source)
    assert [f.status for f in running] == ["failed", "running", "rejected"]
    others = running[1].queries
    try:
        feeds.keep_alive(running, source, first_pause_s=0.05, growth=1.5, until=feeds.all_caught_up)
        assert running[1].queries is others and all(q.isActive for q in others)
    finally:
        stop_all(q for feed in running for q in feed.queries)
    assert tries == {failing: 4, well: 1}
    assert len(running[0].errors) == 3 and "at the start" in running[0].errors[0] and "in a batch" in running[0].errors[2]
    pauses = running[0].pauses_ms
    assert len(pauses) == 3 and pauses == sorted(set(pauses))
    for feed, config in zip(running[:2], configs, strict=False):
        posts = kept_posts(select_topics(records(spark, folder), config["topics"]))
        tables = read_graph(spark, feed.layout, feed.fmt)
        assert (tables["edges"].count(), tables["nodes"].count()) == (build_edges(posts).count(), build_nodes(posts).count())


def test_progress_has_no_gap_after_a_restart_with_lost_reports(spark, scratch):
    recs = records(spark, data_dir("sf0.001"))
    partitions = [tuple(r) for r in recs.select("topic", "partition").distinct().collect()]
    thirds = Window.partitionBy("topic", "partition").orderBy("offset")
    recs = recs.withColumn("n", F.count("*").over(Window.partitionBy("topic", "partition"))).where("n >= 3").drop("n")
    parts = recs.withColumn("part", F.ntile(3).over(thirds))
    layout = Layout(f"{scratch}/out", "kw")
    for part in (1, 2, 3):
        parts.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        recorder = ProgressRecorder(spark, f"{scratch}/progress")
        queries = start_ingest(with_ranges(landed_records_stream(spark, f"{scratch}/landing"), partitions), layout)
        for query, name in zip(queries, ("edges", "nodes"), strict=True):
            if part != 2:  # the second run crashes before its reports are stored
                recorder.watch(query, 7, name)
        await_all(spark, queries)
        recorder.close(queries)
    reports = recorder.read()
    ranges = {}
    for r in reports.orderBy("start_offset").collect():
        key = r.table_name, r.topic, r.partition
        assert ranges.get(key, (0, r.start_offset))[1] == r.start_offset
        ranges[key] = ranges.get(key, (r.start_offset,))[0], r.end_offset
    spans = recs.groupBy("topic", "partition").agg(F.min("offset").alias("a"), F.max("offset").alias("b")).collect()
    assert ranges == {(name, s.topic, s.partition): (s.a, s.b + 1) for s in spans for name in ("edges", "nodes")}
    assert {r.gap for r in monitoring.progress_gap(reports).collect()} == {0}
    assert monitoring.records_read(recs, reports).agg(F.sum("records")).first()[0] == 2 * recs.count()


def test_ranges_of_a_broker_source():
    # Made-up progress of a batch that has read one topic further and begun another.
    source = SimpleNamespace(startOffset='{"a":{"0":5,"1":7}}', endOffset='{"a":{"0":9,"1":7},"b":{"2":3}}')
    assert ranges_read(SimpleNamespace(observedMetrics={}, sources=[source])) == {
        ("a", 0): (5, 9), ("a", 1): (7, 7), ("b", 2): (0, 3)}
