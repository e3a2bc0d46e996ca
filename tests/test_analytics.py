import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from kicau.operators import accounts, activity, approx
from kicau.plans import analytics, core, graphs
from tests.cases import payload, records_df
from tests.conftest import data_dir

UTC = dt.timezone.utc


def test_laws_of_the_graph_tables(spark):
    folder = data_dir("sf0.01")
    edges, nodes = core.build_edges(spark, folder), core.build_nodes(spark, folder)
    assert edges.count() <= nodes.count()
    assert edges.where("Interaction = 'tweet' or Interaction is null").count() == 0
    assert nodes.count() == core.filter_language(spark, folder).count()
    summary = analytics.daily_interaction_counts(spark, folder)
    assert summary.agg(F.sum("edges")).first()[0] == edges.count()
    weights = analytics.edge_weights(spark, folder)
    named = edges.where("Source is not null and Target is not null").count()
    assert weights.agg(F.sum("weight")).first()[0] == named


def test_current_verdicts(spark):
    def t(d):
        return dt.datetime(2026, 4, d, tzinfo=UTC)

    # Made-up reviews of made-up accounts.
    rows = [
        (1, "u1", "a", t(1), "organic", "manual", None),
        (2, "u1", "a", t(3), "automated", "sweep", None),
        (2, "u1", "a", t(3), "automated", "sweep", None),   # exported twice
        (3, "u1", "a", t(5), None, "appeal", None),          # null verdict ignored
        (4, "u2", "b", t(2), None, "manual", None),
        (5, "u3", "c", t(2), "organic", "manual", None),
        (6, "u3", "c", t(2), "automated", "manual", None),   # tie on time: larger id wins
    ]
    reviews = spark.createDataFrame(
        rows, "review_id long, user_id string, screen_name string, reviewed_at timestamp, "
              "verdict string, channel string, note string")
    got = {r.user_id: (r.verdict, r.reviews) for r in accounts.current_verdicts(reviews).collect()}
    assert got == {"u1": ("automated", 3), "u2": (None, 1), "u3": ("automated", 2)}


def test_latest_verdicts_matches_its_sql(spark):
    folder = data_dir("sf0.01")
    got = sorted(tuple(r) for r in analytics.latest_verdicts(spark, folder)
                 .select("user_id", "verdict", F.unix_micros("reviewed_at"), "reviews").collect())
    con = duckdb.connect()
    con.execute(f"CREATE VIEW account_reviews AS SELECT * FROM '{folder}/account_reviews.parquet'")
    want = sorted(
        tuple(row) for row in con.execute(
            f"SELECT user_id, verdict, epoch_us(reviewed_at), reviews FROM ({accounts.LATEST_VERDICTS_SQL})"
        ).fetchall()
    )
    assert got == want


def test_sessions_split_only_after_more_than_the_gap(spark):
    base = 1774656000000  # a made-up creation time, epoch ms
    gaps = [0, 1800, 3601, 5401, 7202]  # steps of 1800, 1801, 1800, 1801 seconds
    values = [payload(Id=f"p{i}", CreatedAt=base + g * 1000) for i, g in enumerate(gaps)]
    values.append(payload(Id="p0", CreatedAt=base))    # a repeated delivery counts once
    from kicau.operators.posts import kept_posts

    sessions = activity.activity_sessions(kept_posts(records_df(spark, values))).orderBy("session_start").collect()
    assert [r.posts for r in sessions] == [2, 2, 1]


def test_reciprocal_pairs_and_degrees(spark):
    # Made-up edges between made-up users.
    rows = [("a", "b"), ("a", "b"), ("b", "a"), ("a", "c"), ("c", "c"), ("d", None)]
    edges = spark.createDataFrame(
        [(s, t, "reply", "2026", "03", "28") for s, t in rows],
        "Source string, Target string, Interaction string, Year string, Month string, Day string")
    pairs = [tuple(r) for r in activity.reciprocal_pairs(edges).collect()]
    assert pairs == [("a", "b", 2, 1)]
    deg = {r.user: tuple(r)[1:] for r in activity.user_degrees(edges).collect()}
    assert deg == {"a": (3, 1, 2, 1), "b": (1, 2, 1, 1), "c": (1, 2, 1, 2)}


def test_trending_targets_rank_ten_with_name_ties(spark):
    ts = dt.datetime(2026, 3, 28, 10, 5, tzinfo=UTC)
    # Made-up retweets: 30 edges spread over 12 targets in one hour.
    rows = [(f"s{i}", f"t{i % 12}", "retweet", ts) for i in range(30)]
    edges = spark.createDataFrame(rows, "ScreenName string, Target string, Interaction string, CreatedAt timestamp")
    got = activity.trending_targets(edges).orderBy("rank").collect()
    assert [r.rank for r in got] == list(range(1, 11))
    assert [r.Target for r in got][:6] == ["t0", "t1", "t2", "t3", "t4", "t5"]
    assert got[0].edges == 3 and got[-1].edges == 2


def test_upsert_is_idempotent(spark):
    folder = data_dir("sf0.001")
    once = accounts.reduce_versions(accounts.merge_versions(None, accounts.stream_versions(core.kept(spark, folder))))
    twice_state = accounts.merge_versions(
        accounts.merge_versions(None, accounts.stream_versions(core.kept(spark, folder))),
        accounts.stream_versions(core.kept(spark, folder)))
    twice = accounts.reduce_versions(twice_state)
    def key(r):
        return tuple("" if v is None else str(v) for v in r)

    assert sorted(once.collect(), key=key) == sorted(twice.collect(), key=key)


def test_sketches_stay_within_bounds(spark):
    folder = data_dir("sf0.01")
    kept = core.kept(spark, folder)
    est = {r.day: r.authors for r in approx.distinct_authors_daily(kept).collect()}
    from kicau.functions.time import utc_date

    exact = {r.day: r.n for r in kept.where("ScreenName is not null and CreatedAt is not null")
             .groupBy(utc_date(F.col("CreatedAt")).alias("day")).agg(F.count_distinct("ScreenName").alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
    s1 = graphs.sampled_edges(spark, folder, 0.2, 7).collect()
    s2 = graphs.sampled_edges(spark, folder, 0.2, 7).collect()
    assert s1 == s2


@pytest.mark.parametrize("name", ["quarantine_bad_messages", "validate_posts", "topic_volume"])
def test_quality_views_agree(spark, name):
    folder = data_dir("odd")
    decoded = core.decode_messages(spark, folder)
    if name == "quarantine_bad_messages":
        assert analytics.quarantine_bad_messages(spark, folder).count() == decoded.where("not decoded").count()
    elif name == "validate_posts":
        rows = analytics.validate_posts(spark, folder).collect()
        assert {r.field for r in rows} <= {"CreatedAt", "Id", "Text"}
    else:
        vol = analytics.topic_volume(spark, folder)
        assert vol.agg(F.sum("records")).first()[0] == decoded.count()
        assert vol.agg(F.sum("decoded")).first()[0] == decoded.where("decoded").count()


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_messages_are_read_once_and_never_shuffled(spark):
    folder = data_dir("sf0.001")
    for job in (analytics.user_interaction_summary, analytics.user_degrees, analytics.dedupe_redeliveries,
                graphs.approx_distinct_targets_per_source, graphs.approx_top_targets):
        plan = _plan(job(spark, folder))
        assert plan.count("FileScan parquet") == 1, job
    first = analytics.dedupe_redeliveries(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    assert "count(distinct digest" in first


def test_heavy_targets_within_their_bounds(spark):
    edges = core.build_edges(spark, data_dir("sf0.01")).where("Target is not null")
    counts = {r[0]: r[1] for r in edges.groupBy("Target").count().collect()}
    total = sum(counts.values())
    found = {r.Target: r.est_edges for r in graphs.approx_top_targets(spark, data_dir("sf0.01")).collect()}
    assert {t for t, n in counts.items() if n >= 0.01 * total} <= set(found)
    assert all(counts[t] >= 0.005 * total and abs(n - counts[t]) <= 0.01 * counts[t] for t, n in found.items())


def test_distinct_targets_within_five_percent(spark):
    edges = core.build_edges(spark, data_dir("sf0.01")).where("Source is not null and Target is not null")
    exact = {r[0]: r[1] for r in edges.groupBy("Source").agg(F.count_distinct("Target")).collect()}
    found = {r.Source: r.est_targets for r in graphs.approx_distinct_targets_per_source(spark, data_dir("sf0.01")).collect()}
    assert set(found) == set(exact) and all(abs(found[s] - n) <= 0.05 * n for s, n in exact.items())


def test_the_sample_does_not_depend_on_file_splits(spark):
    found = []
    for size in ("4m", "64k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        found.append(sorted(map(str, graphs.sampled_edges(spark, data_dir("sf0.01"), 0.2, 7).collect())))
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found[0] == found[1] and found[0]
    assert found[0] != sorted(map(str, graphs.sampled_edges(spark, data_dir("sf0.01"), 0.2, 8).collect()))
