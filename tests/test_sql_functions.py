import pytest
from pyspark.sql import functions as F

from kicau.functions.sql import register_sql_functions
from kicau.operators.graph_tables import classify_interactions, extract_mentions, pack_embedded, with_date_parts
from kicau.plans import core
from kicau.sources.broker import kafka_reader, split_topics
from tests.conftest import data_dir


def test_sql_functions_equal_the_dataframe_rules(spark):
    folder = data_dir("odd")
    via_sql = {r.TweetId: tuple(r) for r in core.sql_functions(spark, folder).collect()}
    kept = core.kept(spark, folder)
    frame = with_date_parts(extract_mentions(classify_interactions(kept))).select(
        "TweetId", "Interaction", "Mention", "Year", "Month", "Day")
    assert via_sql == {r.TweetId: tuple(r) for r in frame.collect()}


def test_get_object_equals_packing(spark):
    register_sql_functions(spark)
    kept = core.kept(spark, data_dir("sf0.01"))
    packed = pack_embedded(kept).where("RetweetObject is not null").select("TweetId", "RetweetObject")
    args = ", ".join([
        "RetweetObject[0]", "RetweetDF.Id", "RetweetDF.Text", "RetweetDF.InReplyToScreenName",
        "RetweetDF.RetweetCount", "RetweetDF.FavoriteCount", "RetweetDF.Retweet", "RetweetDF.Lang",
        "RetweetDF.User.ScreenName", "RetweetDF.User.FollowersCount", "RetweetDF.User.FriendsCount",
        "RetweetDF.User.FavouritesCount", "RetweetDF.User.StatusesCount", "RetweetDF.User.Verified",
    ])
    joined = pack_embedded(kept).where("RetweetObject is not null").select(
        "TweetId", F.expr(f"getObject({args})").alias("o"))
    assert sorted(map(tuple, joined.collect())) == sorted(map(tuple, packed.collect()))


def test_sql_functions_take_nulls(spark):
    register_sql_functions(spark)
    row = spark.sql(
        "SELECT getInteraction(NULL, NULL, NULL) a, getMention(NULL) b, getPartition(NULL) c, "
        "getPartition('garbage') d, getObject(NULL, NULL, NULL, NULL, 1, 2, true, NULL, NULL, "
        "3, 4, 5, 6, false) e, getObject('x', 'i', 't', 'r', NULL, 2, true, 'l', 's', 3, 4, 5, 6, false) f"
    ).first()
    assert row.a is None and row.b is None and row.c is None and row.d is None
    assert row.e == [None, None, None, None, "1", "2", "true", None, None, "3", "4", "5", "6", "false"]
    assert row.f is None


def test_topics_and_starting_position(spark):
    assert split_topics(" a, b ,,c ") == ["a", "b", "c"]
    assert split_topics(["x"]) == ["x"]
    with pytest.raises(ValueError):
        split_topics(" , ")
    with pytest.raises(ValueError):
        kafka_reader(spark, "h:9092", "t", starting="middle")
    assert kafka_reader(spark, "h:9092", ["t1", "t2"], starting="earliest") is not None
