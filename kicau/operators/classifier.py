"""Scoring posting accounts for automation, learned from review verdicts.

Features are per-account aggregates of decoded posts (volume, spread over
hours and days, share of retweets, replies and links, repeated texts) and
the latest profile figures. A standardised logistic regression from Spark ML
is fitted on accounts whose current verdict is 'automated' (1) or 'organic'
(0) and scores every posting account. Training is deterministic, so the
same input gives the same scores.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kicau.session import work_root

FEATURES = [
    "log_posts", "log_active_hours", "posts_per_hour", "retweet_share", "reply_share",
    "quote_share", "link_share", "hashtag_share", "repeated_text_share", "mean_text_len",
    "log_followers", "log_friends", "log_statuses", "log_favourites", "friend_follower_ratio",
    "verified", "topic_count",
]


def log1p(c):
    return F.log1p(F.greatest(F.coalesce(c, F.lit(0)).cast("double"), F.lit(0.0)))


def account_features(posts: DataFrame) -> DataFrame:
    """One feature row per non-null author id among decoded posts (any language)."""
    p = posts.where(F.col("user_id").isNotNull())
    text = F.coalesce(F.col("Text"), F.lit(""))
    order = F.struct("CreatedAt", "timestamp", "topic", "partition", "offset")
    agg = p.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("posts"),
        F.approx_count_distinct(F.date_trunc("hour", "timestamp")).alias("active_hours"),
        F.avg(F.when(F.col("Retweet"), 1.0).otherwise(0.0)).alias("retweet_share"),
        F.avg(F.when(F.col("InReplyToScreenName").isNotNull(), 1.0).otherwise(0.0)).alias("reply_share"),
        F.avg(F.when(F.col("Quote"), 1.0).otherwise(0.0)).alias("quote_share"),
        F.avg(F.when(text.contains("http"), 1.0).otherwise(0.0)).alias("link_share"),
        F.avg(F.when(text.contains("#"), 1.0).otherwise(0.0)).alias("hashtag_share"),
        F.approx_count_distinct(F.xxhash64(text)).alias("distinct_texts"),
        F.avg(F.length(text)).alias("mean_text_len"),
        F.max_by(F.struct("FollowersCount", "FriendsCount", "StatusesCount", "FavouritesCount", "Verified"), order).alias("profile"),
        F.count_distinct("topic").alias("topic_count"),
    )
    return agg.select(
        "user_id",
        log1p(F.col("posts")).alias("log_posts"),
        log1p(F.col("active_hours")).alias("log_active_hours"),
        (F.col("posts") / F.greatest(F.col("active_hours"), F.lit(1))).alias("posts_per_hour"),
        "retweet_share", "reply_share", "quote_share", "link_share", "hashtag_share",
        (1.0 - F.least(F.col("distinct_texts") / F.col("posts"), F.lit(1.0))).alias("repeated_text_share"),
        F.coalesce("mean_text_len", F.lit(0.0)).alias("mean_text_len"),
        log1p(F.col("profile.FollowersCount")).alias("log_followers"),
        log1p(F.col("profile.FriendsCount")).alias("log_friends"),
        log1p(F.col("profile.StatusesCount")).alias("log_statuses"),
        log1p(F.col("profile.FavouritesCount")).alias("log_favourites"),
        (log1p(F.col("profile.FriendsCount")) - log1p(F.col("profile.FollowersCount"))).alias("friend_follower_ratio"),
        F.when(F.col("profile.Verified"), 1.0).otherwise(0.0).alias("verified"),
        F.col("topic_count").cast("double").alias("topic_count"),
    )


def labels_from_verdicts(verdicts: DataFrame) -> DataFrame:
    """1 for 'automated', 0 for 'organic'; other verdicts are unlabeled."""
    return verdicts.where(F.col("verdict").isin("automated", "organic")).select(
        "user_id", F.when(F.col("verdict") == "automated", 1.0).otherwise(0.0).alias("label")
    )


def score_accounts(features: DataFrame, labels: DataFrame, reg: float = 0.05) -> DataFrame:
    """Fit on labelled accounts and return p_automated for every account.

    The feature table (one row per account) is written once as a checkpoint:
    scaling, fitting and scoring all read it instead of re-aggregating posts.
    """
    work_root(features.sparkSession)
    features = features.checkpoint(eager=True)
    train = features.join(labels, "user_id")
    counts = {r["label"]: r["n"] for r in train.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(counts) < 2:
        prior = 1.0 if counts.get(1.0) else 0.0
        return features.select("user_id", F.lit(prior).alias("p_automated"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw", handleInvalid="keep"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=200),
    ])
    model = pipeline.fit(train)
    scored = model.transform(features.fillna(0.0, FEATURES))
    return scored.select("user_id", vector_to_array("probability")[1].alias("p_automated"))
