import glob
import os

import pytest
from pyspark.sql import functions as F

from kicau import schemas
from kicau.operators.graph_tables import build_edges
from kicau.operators.posts import kept_posts
from kicau.plans import core, ingest
from kicau.sources.broker import landed_records_stream
from kicau.streaming.ingest import Layout, await_all, landed_summary, start_ingest
from kicau.streaming.sinks import parse_interval
from kicau.streaming.stored import read_table, write_table
from tests.cases import payload, records_df
from tests.conftest import data_dir


def _multiset(df):
    return sorted(tuple("" if v is None else str(v) for v in r) for r in df.collect())


def test_stream_equals_batch(spark):
    folder = data_dir("sf0.001")
    assert _multiset(ingest.stream_edges(spark, folder)) == _multiset(core.build_edges(spark, folder))
    assert _multiset(ingest.stream_nodes(spark, folder)) == _multiset(core.build_nodes(spark, folder))


def test_stream_in_many_files_equals_batch(spark, scratch):
    folder = data_dir("sf0.001")
    recs = spark.read.schema(schemas.RECORDS).parquet(f"{folder}/tweet_records.parquet")
    recs.repartition(7).write.parquet(f"{scratch}/landing")
    stream = landed_records_stream(spark, f"{scratch}/landing", max_files_per_trigger=2)
    layout = Layout(f"{scratch}/out", "kw")
    await_all(spark, start_ingest(stream, layout))
    got = read_table(spark, layout.table("edges"), schemas.EDGES)
    assert _multiset(got) == _multiset(core.build_edges(spark, folder))


def test_restart_without_new_records_appends_nothing(spark, scratch):
    folder = data_dir("sf0.001")
    layout = Layout(scratch, "kw")
    first = ingest.run_graph_ingest(spark, folder, base=scratch, keyword="kw")
    before = _multiset(first)
    ingest.run_graph_ingest(spark, folder, base=scratch, keyword="kw")
    assert _multiset(landed_summary(spark, layout)) == before
    assert os.path.isdir(f"{scratch}/kw/edges/Year=2026")
    assert os.path.isdir(f"{scratch}/kw/_checkpoints/edges")


def test_late_record_lands_in_its_own_day(spark, scratch):
    # Made-up posts: one created on 2020-03-31, one on 2020-04-05.
    early = payload(Id="a", CreatedAt=1585699199000)
    later = payload(Id="b", CreatedAt=1586044800000)
    records_df(spark, [later]).write.parquet(f"{scratch}/landing/1")
    layout = Layout(f"{scratch}/out", "kw")
    def stream():
        return landed_records_stream(spark, f"{scratch}/landing/*/*.parquet")

    await_all(spark, start_ingest(stream(), layout))
    records_df(spark, [early]).write.parquet(f"{scratch}/landing/2")
    await_all(spark, start_ingest(stream(), layout))
    days = {(r.Year, r.Month, r.Day) for r in read_table(spark, layout.table("nodes"), schemas.NODES).collect()}
    assert days == {("2020", "03", "31"), ("2020", "04", "05")}


def test_csv_round_trip_keeps_texts(spark, scratch):
    # Made-up texts with the characters CSV has trouble with.
    texts = ['a, "b"', "line\nbreak", "  outer spaces  ", "emoji 🎉", 'only "quotes"', "\\back\\slash"]
    values = [payload(Id=str(i), Text=t) for i, t in enumerate(texts)]
    from kicau.operators.graph_tables import build_nodes

    table = build_nodes(kept_posts(records_df(spark, values)))
    write_table(table, f"{scratch}/nodes", "csv")
    back = read_table(spark, f"{scratch}/nodes", schemas.NODES, "csv")
    assert _multiset(back) == _multiset(table)
    files = glob.glob(f"{scratch}/nodes/**/*.csv", recursive=True)
    assert files and all(open(f).readline().startswith("CreatedAt,TweetId,Text") for f in files)


@pytest.mark.parametrize("text,want", [
    ("15 minutes", "15 minutes"), ("30 seconds", "30 seconds"), ("1 hour", "1 hours"),
    ("5", "5 minutes"), (" 2 Hours ", "2 hours"),
])
def test_interval_parsing(text, want):
    assert parse_interval(text) == want


@pytest.mark.parametrize("text", ["", "soon", "15 fortnights", "minutes 15", None])
def test_bad_interval_is_rejected(text):
    with pytest.raises(ValueError):
        parse_interval(text)


def test_failure_of_one_table_stops_the_other(spark, scratch):
    records_df(spark, [payload(Id="x")]).write.parquet(f"{scratch}/landing")
    stream = landed_records_stream(spark, f"{scratch}/landing")
    good = build_edges(kept_posts(stream)).writeStream.format("parquet").option(
        "path", f"{scratch}/good").option("checkpointLocation", f"{scratch}/ck1").trigger(
        processingTime="1 hour").start()
    bad = stream.select(F.raise_error(F.lit("boom")).alias("x")).writeStream.format("noop").option(
        "checkpointLocation", f"{scratch}/ck2").start()
    with pytest.raises(Exception):
        await_all(spark, [good, bad])
    assert not good.isActive and not bad.isActive


def test_streaming_analyses_equal_batch(spark):
    from kicau.functions.time import truncate_to
    from kicau.operators import activity
    from kicau.operators.graph_tables import interactions
    from kicau.plans import analytics

    folder = data_dir("sf0.001")
    kept = core.kept(spark, folder)
    edges = interactions(kept)
    assert _multiset(analytics.trending_targets(spark, folder)) == _multiset(activity.trending_targets(edges))

    windows = edges.where("CreatedAt is not null").groupBy(
        truncate_to(F.col("CreatedAt"), 900).alias("window_start"), "Interaction"
    ).agg(F.count(F.lit(1)).alias("edges"))
    got = analytics.windowed_interaction_counts(spark, folder).select("window_start", "Interaction", "edges")
    assert _multiset(got) == _multiset(windows)

    once = analytics.stream_dedupe_by_id(spark, folder)
    assert once.count() == once.select("TweetId").distinct().count()
    assert once.count() == kept.where("TweetId is not null").select("TweetId").distinct().count()

    counts = analytics.approx_stream_distinct_posts(spark, folder)
    decoded = core.messages(spark, folder).where("decoded and post.Id is not null")
    assert counts.agg(F.sum("records")).first()[0] == decoded.count()


def test_streamed_retweet_velocity_equals_batch(spark):
    from kicau.operators import activity
    from kicau.operators.graph_tables import interactions
    from kicau.plans import analytics

    for name in ("sf0.01", "odd"):
        folder = data_dir(name)
        batch = activity.retweet_velocity(activity.retweets_of_originals(interactions(core.kept(spark, folder))))
        got = analytics.retweet_velocity(spark, folder).select("original_id", "hour_start", "retweets", "retweeters")
        assert _multiset(got) == _multiset(batch)


def test_ingest_sets_bad_records_aside(spark, scratch):
    # Made-up records: two good posts and two damaged messages.
    values = [payload(Id="g1"), b'{"payload":{"Id":"b1","RetweetCount":"many"}}', payload(Id="g2"), b"\xff{"]
    records_df(spark, values).write.parquet(f"{scratch}/landing")
    layout = Layout(f"{scratch}/out", "kw")
    queries = start_ingest(landed_records_stream(spark, f"{scratch}/landing"), layout, quarantine=True)
    assert len(queries) == 3
    await_all(spark, queries)
    bad = spark.read.parquet(layout.table("quarantine")).orderBy("offset").collect()
    assert [r.offset for r in bad] == [1, 3] and all(r.reason for r in bad)
    nodes = read_table(spark, layout.table("nodes"), schemas.NODES)
    assert sorted(r.TweetId for r in nodes.collect()) == ["g1", "g2"]


def test_results_do_not_depend_on_how_the_input_arrives(spark, scratch):
    """Topics land one after the other; a made-up post is dated 40 days ahead and one file 400 days back."""
    from kicau.plans import analytics

    recs = spark.read.schema(schemas.RECORDS).parquet(f"{data_dir('sf0.01')}/tweet_records.parquet")
    ahead = records_df(spark, [payload(Id="ahead", CreatedAt=1778000000000, Lang="in", InReplyToScreenName="ana")])
    topics = sorted(r.topic for r in recs.select("topic").distinct().collect())
    parts = [ahead.select(*recs.columns), *(recs.where(F.col("topic") == t) for t in topics)]
    for k, part in enumerate(parts):
        part.coalesce(1).write.parquet(f"{scratch}/landing/{k}")
    for k, path in enumerate(sorted(glob.glob(f"{scratch}/landing/*/*.parquet"))):
        when = 1_790_000_000 + k - (400 * 86_400 if k == 2 else 0)
        os.utime(path, (when, when))

    def arriving():
        return landed_records_stream(spark, f"{scratch}/landing/*/*.parquet", max_files_per_trigger=1)

    whole = spark.read.schema(schemas.RECORDS).parquet(f"{scratch}/landing/*/*.parquet")
    whole.coalesce(1).write.parquet(f"{scratch}/whole")

    def at_once():
        return landed_records_stream(spark, f"{scratch}/whole/*.parquet")

    for job in (analytics.windowed_of, analytics.trending_of, analytics.velocity_of, analytics.distinct_posts_of,
                analytics.sessions_of):
        assert _multiset(job(spark, arriving())) == _multiset(job(spark, at_once()))
    ids = kept_posts(whole).where("TweetId is not null").select("TweetId").distinct()
    assert _multiset(analytics.deduplicated(spark, arriving()).select("TweetId")) == _multiset(ids)
