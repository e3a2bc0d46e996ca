import collections
import datetime as dt
import itertools

import duckdb
import pytest
import regex
from pyspark.sql import functions as F

from kicau.operators import campaigns
from kicau.operators.activity import retweets_of_originals
from kicau.operators.graph_tables import interactions
from kicau.plans import core, reports
from kicau.plans.tables import feed_configs
from kicau.sources.broker import landed_records_stream, split_topics
from kicau.streaming import feeds
from tests.cases import payload, records_df
from tests.conftest import data_dir


def rows(df):
    return collections.Counter(tuple(r) for r in df.collect())


def test_coordinated_pairs_match_all_pairs(spark):
    retweets = retweets_of_originals(interactions(core.kept(spark, data_dir("sf0.01"))))
    by_original = collections.defaultdict(set)
    for r in retweets.select("RetweetDF.Id", "user_id", F.unix_seconds("CreatedAt").alias("at")).dropna().collect():
        by_original[r.Id].add((r.user_id, r.at))
    for window in (600, 200_000):
        apart = {}
        for original, seen in by_original.items():
            for (a, s), (b, t) in itertools.combinations(seen, 2):
                if a != b and abs(s - t) <= window:
                    key = (*sorted((a, b)), original)
                    apart[key] = min(apart.get(key, window), abs(s - t))
        want = collections.defaultdict(list)
        for (a, b, _), gap in apart.items():
            want[a, b].append(gap)
        got = {(r.account_a, r.account_b): (r.originals, r.closest_s) for r in campaigns.coordinated_pairs(retweets, window).collect()}
        assert got == {k: (len(v), min(v)) for k, v in want.items()}
    assert got


def test_hashtags_match_a_plain_count(spark):
    # Made-up posts with tags in several scripts and forms that are no tags.
    day = 86_400_000
    texts = ["#Banjir, #banjir", "a#b #2026 ##Ayo", "#Über_1 #हिन्दी x", "#ayo", "#BANJIR"]
    values = [payload(Id=str(k), CreatedAt=1585699199000 + (k % 2) * day, Text=t, User={"Id": str(k % 3), "ScreenName": "x"}) for k, t in enumerate(texts)]
    kept = core.kept_posts(records_df(spark, [*values, values[0]]))
    uses = {}
    for r in kept.collect():
        for tag in regex.findall(r"(?<![\p{L}\p{Nd}_])#([\p{L}\p{M}\p{Nd}_]+)", r.Text):
            if regex.search(r"\p{L}", tag):
                uses.setdefault((tag.lower(), (r.created_ms // day)), set()).add((r.TweetId, r.user_id))
    want = collections.Counter()
    for (tag, when), seen in uses.items():
        users = {u for _, u in seen}
        before = {u for (t, w), s in uses.items() if t == tag and w < when for _, u in s}
        want[tag, dt.date(1970, 1, 1) + dt.timedelta(when), len({i for i, _ in seen}), len(users), len(users - before)] += 1
    assert rows(campaigns.hashtag_adoption(kept)) == want


def test_threads_of_any_depth_and_circles(spark):
    parents = {"a": None, "b": "a", "c": "b", "d": "gone", "e": "d", "x": "y", "y": "x", "z": "x", "s": "s"}
    parents |= {f"n{k}": f"n{k - 1}" if k else None for k in range(70)}
    posts = spark.createDataFrame(list(parents.items()), "TweetId string, parent_id string")
    got = {r.TweetId: (r.root_id, r.depth) for r in campaigns.reply_threads(posts).collect()}
    want = {"a": ("a", 0), "b": ("a", 1), "c": ("a", 2), "d": ("gone", 1), "e": ("gone", 2), **{k: (None, None) for k in "xyzs"}}
    assert got == want | {f"n{k}": ("n0", k) for k in range(70)}


def test_community_edges_add_up(spark):
    edges = core.build_edges(spark, data_dir("sf0.001")).where("Source is not null and Target is not null")
    found = campaigns.community_interactions(edges).collect()
    assert sum(r.edges for r in found) == edges.count()
    shares = collections.Counter()
    for r in found:
        shares[r.source_community, r.Interaction] += r.share
    assert all(abs(s - 1) < 1e-9 for s in shares.values())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_progress_reports_match_their_sql(spark, folder):
    con = duckdb.connect()
    for table in ("ingest_progress", "tweet_records"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{data_dir(folder)}/{table}.parquet'")
    assert rows(reports.ingest_progress_gap(spark, data_dir(folder))) == collections.Counter(con.execute(reports.PROGRESS_GAP_SQL).fetchall())
    got = {tuple(str(v)[:19] for v in r[:4]): tuple(r[4:]) for r in reports.ingest_freshness(spark, data_dir(folder)).collect()}
    want = {tuple(str(v)[:19] for v in r[:4]): r[4:] for r in con.execute(reports.FRESHNESS_SQL).fetchall()}
    assert set(got) == set(want)
    assert all(got[k][:2] == v[:2] and got[k][2:] == pytest.approx(v[2:], abs=1e-5) for k, v in want.items())


def test_edges_by_topic_keep_every_edge(spark):
    found = reports.edges_by_topic(spark, data_dir("sf0.001"))
    want = interactions(core.kept(spark, data_dir("sf0.001"))).select("topic", F.col("ScreenName").alias("Source"), "Target", "Interaction", "Year", "Month", "Day")
    assert found.columns == want.columns and rows(found) == rows(want)


def test_feeds_report_and_keep_running(spark, scratch):
    """Made-up settings: one good feed, one without a broker, one with a bad interval, one switched off."""
    fields = ["config_id", "bootstrap_servers", "topics", "base_path", "trigger_every", "output_format", "keyword", "enabled"]
    settings = [(1, "b:9092", "t", "/g", "1 second", "Parquet", "k", True), (2, " ", "t", "/g", "5", "csv", "k2", True),
                (3, "b:9092", "t", "/g", "soon", "csv", "k3", True), (4, "b:9092", "t", "/g", "5", "csv", "k4", False)]
    records_df(spark, [payload(Id="1")]).write.parquet(f"{scratch}/landing/1")
    configs = spark.createDataFrame(settings, fields).collect()
    started = feeds.start_feeds(spark, configs, scratch, lambda config: landed_records_stream(spark, f"{scratch}/landing/*/*.parquet"))
    try:
        assert [(f.config_id, f.status, f.interval_seconds) for f in started] == [(1, "running", 1), (2, "rejected", None), (3, "rejected", None), (4, "disabled", None)]
        running = started[0]
        for q in running.queries:
            q.processAllAvailable()
        records_df(spark, [payload(Id="2")]).write.parquet(f"{scratch}/landing/2")
        for q in running.queries:
            q.processAllAvailable()
        assert spark.read.parquet(running.layout.table("nodes")).count() == 2
        assert feeds.check_feeds(started) == [] and all(q.isActive for q in running.queries)
    finally:
        feeds.stop_all(started[0].queries)


def test_live_feeds_land_what_their_topics_hold(spark):
    folder = data_dir("sf0.001")
    found = {r.config_id: r for r in reports.run_feeds_live(spark, folder).collect()}
    for c in feed_configs(spark, folder).collect():
        assert (found[c.config_id].status == "disabled") == (not c.enabled)
        if found[c.config_id].status == "running":
            kept = core.kept(spark, folder).where(F.col("topic").isin(*split_topics(c.topics)))
            assert found[c.config_id].node_rows == kept.count()
