"""Jobs over a small folder of tables whose rows, all made up for these tests, have results that can be written out."""

import datetime as dt

import pytest

from kicau import schemas
from kicau.plans import analytics, core, graphs, ingest
from tests.cases import embedded, payload, records_df

NOON = dt.datetime(2020, 3, 31, 12, tzinfo=dt.timezone.utc)
MS = int(NOON.timestamp() * 1000)


def user(name):
    return {"Id": f"id-{name}", "ScreenName": name, "FollowersCount": len(name), "FriendsCount": 0, "FavouritesCount": 0, "StatusesCount": 0, "Verified": False}


def original(**changes):
    media = {"Id": "m", "Type": "video", "VideoDurationMillis": 3000, "VideoVariants": {"Url": "http://v", "Bitrate": 800}}
    links = [{"URL": "http://t.co/x", "ExpandedURL": "https://www.Kabar.id/a"}, {"URL": "http://t.co/y", "ExpandedURL": "https://www.kabar.id/b"}]
    return embedded(**{"Id": "o1", "CreatedAt": str(MS - 60_000), "MediaEntities": [media, {"Id": "p", "Type": "photo"}], "URLEntities": links} | changes)


def retweet(id, name, minutes, **changes):
    return payload(**{"Id": id, "User": user(name), "CreatedAt": MS + minutes * 60_000, "Retweet": True, "Text": "RT @budi: asli", "RetweetedStatus": original()} | changes)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("landed"))
    posts = [
        retweet("r1", "ana", 0), retweet("r1", "ana", 0), retweet("r2", "citra", 90),
        payload(Id="a1", User=user("ana"), CreatedAt=MS, InReplyToScreenName="dewi"),
        payload(Id="x1", User=user("eko"), CreatedAt=MS, Lang="en", InReplyToScreenName="ana"),
        b"broken", None,
    ]
    records_df(spark, posts).write.parquet(f"{root}/tweet_records.parquet")
    lines = ["﻿" + payload(Id="a1", Lang="en"), payload(Id="z9") + "\r", "  ", "\r", "junk"]
    spark.createDataFrame([("f", k + 1, line, NOON) for k, line in enumerate(lines)], schemas.ARCHIVE_LINES).write.parquet(f"{root}/archive_lines.parquet")
    reviews = [(1, "id-ana", " ANA", NOON, "organic"), (2, "id-ana", "x", NOON + dt.timedelta(1), "automated"), (3, "id-citra", "ana", NOON, None)]
    spark.createDataFrame(
        [(*r, "manual", None) for r in reviews],
        "review_id long, user_id string, screen_name string, reviewed_at timestamp, verdict string, channel string, note string",
    ).write.parquet(f"{root}/account_reviews.parquet")
    return root


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_archive_lines_and_their_sources(spark, folder):
    found = analytics.archive_decode_lines(spark, folder).select("line_no", "decoded", "TweetId", "Lang")
    assert rows(found) == [(1, True, "a1", "en"), (2, True, "z9", "in"), (5, False, None, None)]
    assert rows(analytics.reconcile_stream_archive(spark, folder)) == [
        ("a1", 1, 1, "both"), ("r1", 2, 0, "stream_only"), ("r2", 1, 0, "stream_only"), ("x1", 1, 0, "stream_only"), ("z9", 0, 1, "archive_only")]


def test_edges_carry_the_latest_verdict(spark, folder):
    day = ("2020", "03", "31")
    assert rows(analytics.edges_with_verdicts(spark, folder)) == [
        ("ana", "id-ana", "budi", "retweet", *day, "automated"), ("ana", "id-ana", "budi", "retweet", *day, "automated"),
        ("ana", "id-ana", "dewi", "reply", *day, "automated"), ("citra", "id-citra", "budi", "retweet", *day, None)]
    assert rows(analytics.automated_activity_share(spark, folder)) == [(*day, 4, 3, 0, 1, 0.75)]


def test_links_and_media_of_embedded_statuses(spark, folder):
    assert rows(analytics.top_link_domains(spark, folder)) == [("www.kabar.id", 6, 3)]
    assert rows(analytics.media_type_counts(spark, folder)) == [("photo", 3, 0, None, None, None), ("video", 3, 3, 3000.0, 800.0, 800)]


def test_cascade_of_an_original(spark, folder):
    found = analytics.retweet_cascades(spark, folder).selectExpr(
        "original_id", "author", "retweeters", "retweet_posts", "unix_seconds(first_retweet)", "unix_seconds(last_retweet)", "unix_seconds(original_created)")
    assert rows(found) == [("o1", "budi", 2, 2, MS // 1000, MS // 1000 + 5400, MS // 1000 - 60)]


def test_event_times_by_level(spark, folder):
    found = core.event_time(spark, folder).selectExpr("offset", "level", "raw", "unix_seconds(event_time)")
    assert (0, "retweeted", str(MS - 60_000), MS // 1000 - 60) in rows(found)
    assert [r[:2] for r in rows(found)] == [(0, "post"), (0, "retweeted"), (1, "post"), (1, "retweeted"), (2, "post"), (2, "retweeted"), (3, "post"), (4, "post")]


def test_records_of_chosen_topics(spark, folder):
    everything = rows(spark.read.schema(schemas.RECORDS).parquet(f"{folder}/tweet_records.parquet"))
    assert rows(ingest.read_tweet_records(spark, folder)) == everything and len(everything) == 7
    assert rows(ingest.read_tweet_records(spark, folder, ["t", " t"])) == everything
    assert rows(ingest.read_tweet_records(spark, folder, [" t"])) == []


def test_preview_goes_through_all_records(spark, folder):
    batches = ingest.console_preview(spark, folder)
    assert batches.agg({"input_rows": "sum"}).first()[0] == 7


def test_follower_quantiles_and_unanswered_interactions(spark, folder):
    assert rows(graphs.approx_follower_quantiles(spark, folder)) == [(0.5, 3.0, 2), (0.9, 5.0, 2), (0.99, 5.0, 2)]
    found = {(r.user, r.candidate): (r.score, r.received) for r in graphs.interaction_link_prediction(spark, folder).collect()}
    assert found == {("budi", "ana"): (2.0, 2), ("budi", "citra"): (1.0, 1), ("dewi", "ana"): (1.0, 1)}
