"""How content and groups spread: coordinated retweets, hashtags, communities and threads."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kicau.functions.time import utc_date
from kicau.operators.activity import named_edges
from kicau.operators.graph import label_propagation
from kicau.session import new_run_dir

# A '#' that no letter, digit or underscore touches from the left, and the run after it.
HASHTAG = r"(?<![\p{L}\p{Nd}_])#([\p{L}\p{M}\p{Nd}_]+)"

LETTER = r"\p{L}"


def coordinated_pairs(retweets: DataFrame, window_s: int = 600) -> DataFrame:
    """Pairs of accounts that retweeted the same originals at most ``window_s`` seconds apart.

    Times are dealt to buckets as long as the window. Each retweet looks for later ones in its
    own bucket and the next, so only retweets close in time ever meet.
    """
    seen = retweets.where(F.col("user_id").isNotNull() & F.col("CreatedAt").isNotNull()).select(
        F.col("RetweetDF.Id").alias("original"), F.col("user_id").alias("account"), F.unix_seconds("CreatedAt").alias("at")
    ).distinct()
    bucket = F.floor(F.col("at") / max(1, window_s))
    later = seen.select("original", F.col("account").alias("other"), F.col("at").alias("later"), bucket.alias("bucket"))
    pairs = (
        seen.withColumn("bucket", F.explode(F.array(bucket, bucket + 1)))
        .join(later, ["original", "bucket"])
        .where((F.col("account") != F.col("other")) & F.col("later").between(F.col("at"), F.col("at") + window_s))
    )
    return (
        pairs.groupBy(F.least("account", "other").alias("account_a"), F.greatest("account", "other").alias("account_b"), "original")
        .agg(F.min(F.col("later") - F.col("at")).alias("apart"))
        .groupBy("account_a", "account_b")
        .agg(F.count(F.lit(1)).alias("originals"), F.min("apart").alias("closest_s"))
    )


def hashtags(text: str = "Text") -> Column:
    """The distinct hashtags of a text, in small letters. One without a ``LETTER`` is a number, not a hashtag."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(HASHTAG), 1), F.lower))


def hashtag_adoption(kept: DataFrame) -> DataFrame:
    """Posts and accounts per hashtag and UTC day, and the accounts that used it for the first time."""
    uses = (
        kept.where("TweetId is not null and user_id is not null and CreatedAt is not null")
        .select(F.explode(hashtags()).alias("hashtag"), utc_date(F.col("CreatedAt")).alias("day"), "TweetId", "user_id")
        .where(F.col("hashtag").rlike(LETTER)).distinct()
    )
    first = F.min("day").over(Window.partitionBy("hashtag", "user_id"))
    return uses.withColumn("first", first).groupBy("hashtag", "day").agg(
        F.count_distinct("TweetId").alias("posts"), F.count_distinct("user_id").alias("accounts"),
        F.count_distinct(F.when(F.col("first") == F.col("day"), F.col("user_id"))).alias("new_accounts"),
    )


def community_interactions(edges: DataFrame) -> DataFrame:
    """Edges between and inside the communities that label propagation finds, by interaction type."""
    edges = named_edges(edges)
    community = label_propagation(edges)
    of = lambda end: community.select(F.col("user").alias(end), F.col("community").alias(f"{end.lower()}_community"))
    counts = edges.join(of("Source"), "Source").join(of("Target"), "Target").groupBy(
        "source_community", "target_community", "Interaction"
    ).agg(F.count(F.lit(1)).alias("edges"), F.count_distinct("Source").alias("sources"))
    total = F.sum("edges").over(Window.partitionBy("source_community", "Interaction"))
    return counts.withColumn("share", F.col("edges") / total)


def reply_threads(posts: DataFrame) -> DataFrame:
    """Thread root and depth of posts given as (TweetId, parent_id), one row per id.

    Every round, a post takes over what its ancestor knows, so known distances double. Posts on or
    before a circle of replies never get to a root: they are what is left when the distance
    exceeds the number of posts.
    """
    spark, folder = posts.sparkSession, new_run_dir(posts.sparkSession, "threads")
    ids = posts.select(F.col("TweetId").alias("up"), F.lit(True).alias("listed"))
    state = posts.withColumn("up", F.coalesce("parent_id", "TweetId")).join(ids, "up", "left").select(
        "TweetId", "parent_id", "up", F.when(F.col("parent_id").isNull(), 0).otherwise(1).cast("long").alias("depth"),
        (F.col("parent_id").isNull() | F.col("listed").isNull()).alias("done"),
    )
    step = 0
    while True:
        state.write.parquet(f"{folder}/{step}")
        state = spark.read.parquet(f"{folder}/{step}")
        total, left = state.agg(F.count("*"), F.count(F.when(~F.col("done"), 1))).first()
        if not left or step > math.log2(total) + 1:
            break
        above = state.select(F.col("TweetId").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"), F.col("done").alias("ended"))
        moved = state.where("not done").join(above, "up").select(
            "TweetId", "parent_id", F.col("next").alias("up"), (F.col("depth") + F.col("more")).alias("depth"), F.col("ended").alias("done")
        )
        state, step = state.where("done").unionByName(moved), step + 1
    known = lambda c: F.when(F.col("done"), F.col(c))
    return state.select("TweetId", "parent_id", known("up").alias("root_id"), known("depth").cast("int").alias("depth"))
