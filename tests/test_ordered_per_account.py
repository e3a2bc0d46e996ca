"""Two-phase (bucketed) per-account ordering equals a plain window over each account."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from kicau.operators import accounts, activity
from kicau.plans import core
from tests.conftest import data_dir


def _key(r):
    return tuple("" if v is None else str(v) for v in r)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def kept(spark, request):
    return core.kept(spark, data_dir(request.param)).cache()


def test_identity_history_equals_one_window_per_account(kept):
    ident = F.struct("ScreenName", "user_name", "Verified", "Protected")
    order = ["CreatedAt", "timestamp", "topic", "partition", "offset"]
    rows = kept.where("user_id is not null and CreatedAt is not null").select(
        "user_id", *order, ident.alias("ident"))
    w = Window.partitionBy("user_id").orderBy(*order)
    changes = rows.withColumn("prev", F.lag("ident").over(w)).where(
        F.col("prev").isNull() | ~F.col("prev").eqNullSafe(F.col("ident")))
    want = changes.select(
        "user_id", "ident.ScreenName", F.col("ident.user_name").alias("Name"), "ident.Verified",
        "ident.Protected", F.col("CreatedAt").alias("valid_from"),
        F.lead("CreatedAt").over(w).alias("valid_to"))
    for bucket in (1, 60, 3600):
        got = accounts.identity_history(kept, bucket_seconds=bucket)
        assert sorted(got.collect(), key=_key) == sorted(want.collect(), key=_key)


def test_sessions_equal_one_window_per_author(kept):
    posts = kept.where("ScreenName is not null and CreatedAt is not null").groupBy(
        "ScreenName", "TweetId").agg(F.min("CreatedAt").alias("t"))
    w = Window.partitionBy("ScreenName").orderBy("t")
    gap = F.unix_seconds("t") - F.unix_seconds(F.lag("t").over(w))
    marked = posts.withColumn("o", F.coalesce(gap > 1800, F.lit(True)).cast("int")).withColumn(
        "sid", F.sum("o").over(w))
    want = marked.groupBy("ScreenName", "sid").agg(
        F.min("t"), F.max("t"), F.count(F.lit(1))).drop("sid")
    for bucket in (1, 60, 3600):
        got = activity.activity_sessions(kept, bucket_seconds=bucket)
        assert sorted(got.collect(), key=_key) == sorted(want.collect(), key=_key)
