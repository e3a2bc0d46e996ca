"""Aggregations over the graph tables: weights, degrees, summaries, originals, rankings.

Everything is a grouping over edges or kept posts. Sums and counts are
partially aggregated before the shuffle, so a hot target (a viral account)
costs one partial row per task, not one row per edge. Distinct counts go
through Spark's expand-based plan, which also pre-aggregates per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kicau import schemas
from kicau.functions.rules import INTERACTIONS
from kicau.functions.time import truncate_to
from kicau.operators.graph_tables import classify_interactions, resolve_targets, with_date_parts

PARTS = schemas.PARTITION_COLUMNS


def named_edges(edges: DataFrame) -> DataFrame:
    """Edges whose Source and Target are both known."""
    return edges.where(F.col("Source").isNotNull() & F.col("Target").isNotNull())


def edge_day() -> Column:
    """The day that an edge's date parts name; null without them."""
    return F.when(F.col("Year").isNotNull(), F.to_date(F.concat_ws("-", *[F.col(c) for c in PARTS])))


def edge_weights(edges: DataFrame) -> DataFrame:
    """Weighted edges: how often each user replied to, retweeted or quoted each other user."""
    day = edge_day()
    return named_edges(edges).groupBy("Source", "Target", "Interaction").agg(
        F.count(F.lit(1)).alias("weight"), F.min(day).alias("first_day"), F.max(day).alias("last_day")
    )


def user_degrees(edges: DataFrame) -> DataFrame:
    """Interactions started and received per user, and distinct neighbours on each side.

    Each edge gives one row to either end, so the edges are computed once; a pair's edges
    are counted before the pairs are.
    """
    ends = named_edges(edges).select(F.inline(F.array(
        F.struct(F.col("Source").alias("user"), F.lit("out").alias("side"), F.col("Target").alias("other")),
        F.struct(F.col("Target").alias("user"), F.lit("in").alias("side"), F.col("Source").alias("other")),
    )))
    pairs = ends.groupBy("user", "side", "other").agg(F.count(F.lit(1)).alias("n"))
    of = lambda side, value: F.coalesce(F.sum(F.when(F.col("side") == side, value)), F.lit(0))
    return pairs.groupBy("user").agg(
        of("out", F.col("n")).alias("out_edges"), of("in", F.col("n")).alias("in_edges"),
        of("out", F.lit(1)).alias("out_neighbors"), of("in", F.lit(1)).alias("in_neighbors"),
    )


def reciprocal_pairs(edges: DataFrame) -> DataFrame:
    """Pairs of distinct users with edges both ways, with the count each way."""
    e = named_edges(edges).where(F.col("Source") != F.col("Target"))
    lo = F.least("Source", "Target")
    hi = F.greatest("Source", "Target")
    return (
        e.groupBy(lo.alias("user_a"), hi.alias("user_b"))
        .agg(
            F.count(F.when(F.col("Source") < F.col("Target"), 1)).alias("a_to_b"),
            F.count(F.when(F.col("Source") > F.col("Target"), 1)).alias("b_to_a"),
        )
        .where((F.col("a_to_b") > 0) & (F.col("b_to_a") > 0))
    )


def daily_interaction_counts(edges: DataFrame) -> DataFrame:
    """Edges per day and interaction type, with distinct sources."""
    return edges.groupBy(*PARTS, "Interaction").agg(
        F.count(F.lit(1)).alias("edges"), F.count_distinct("Source").alias("distinct_sources")
    )


def user_summary(kept: DataFrame) -> DataFrame:
    """Per user name: posts written, interactions sent by type, and times targeted.

    Each post gives one row to its author and, if it has one, to its target.
    """
    labelled = resolve_targets(classify_interactions(kept))
    target = F.when(F.col("Interaction").isin(*INTERACTIONS), F.col("Target"))
    roles = labelled.select(F.inline(F.array(
        F.struct(F.col("ScreenName").alias("user"), F.lit("author").alias("role"), F.col("Interaction").alias("sent")),
        F.struct(target.alias("user"), F.lit("target").alias("role"), F.lit(None).cast("string").alias("sent")),
    ))).where("user is not null")
    return roles.groupBy("user").agg(
        F.count(F.when(F.col("role") == "author", 1)).alias("posts"),
        *(F.count(F.when(F.col("sent") == kind, 1)).alias(name) for kind, name in (
            ("reply", "replies"), ("retweet", "retweets"), ("quote", "quotes"))),
        F.count(F.when(F.col("role") == "target", 1)).alias("targeted"),
    )


def mention_edges(kept: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """One edge per top-level user-mention entity of a kept post."""
    m = with_date_parts(kept, time_zone).select(
        F.col("ScreenName").alias("Source"), "TweetId", *PARTS, F.explode("mentions").alias("m")
    )
    return m.where(F.col("m.ScreenName").isNotNull()).select(
        "Source", F.col("m.ScreenName").alias("Target"), "TweetId", *PARTS
    )


def embedded_originals(kept: DataFrame) -> DataFrame:
    """One row per original post embedded (retweeted or quoted) by kept posts."""
    roles = F.array(
        F.struct(F.lit("retweet").alias("role"), F.col("RetweetDF").alias("s")),
        F.struct(F.lit("quote").alias("role"), F.col("QuotedDF").alias("s")),
    )
    rows = kept.select("CreatedAt", F.inline(roles)).where(
        F.col("s").isNotNull() & F.col("s.Id").isNotNull()
    )
    return rows.groupBy(F.col("s.Id").alias("original_id")).agg(
        F.max(F.col("s.User.ScreenName")).alias("author"),
        F.count(F.when(F.col("role") == "retweet", 1)).alias("times_retweeted"),
        F.count(F.when(F.col("role") == "quote", 1)).alias("times_quoted"),
        F.max("s.RetweetCount").alias("max_retweet_count"),
        F.max("s.FavoriteCount").alias("max_favorite_count"),
        F.min("CreatedAt").alias("first_seen"),
    )


def top_retweeted(originals: DataFrame, k: int = 20) -> DataFrame:
    """The k originals with the highest retweet count seen; a top-k report.

    The ranking is global, so it runs as a top-k (each task keeps its best k,
    then one small merge) rather than a full sort.
    """
    ranked = originals.where(
        F.col("max_retweet_count").isNotNull() & (F.col("times_retweeted") >= 1)
    ).orderBy(F.col("max_retweet_count").desc(), F.col("original_id").asc()).limit(k)
    w = Window.orderBy(F.col("max_retweet_count").desc(), F.col("original_id").asc())
    return ranked.select(
        F.row_number().over(w).alias("rank"), "original_id", "max_retweet_count", "times_retweeted"
    )


def link_domains(links: DataFrame) -> DataFrame:
    """Per link host: link rows and distinct records carrying one."""
    return links.where(F.col("host").isNotNull()).groupBy("host").agg(
        F.count(F.lit(1)).alias("links"),
        F.count_distinct("topic", "partition", "offset").alias("posts"),
    )


def media_types(media: DataFrame) -> DataFrame:
    """Per media type: items, items with a video, mean duration and bitrate, max bitrate."""
    return media.groupBy("media_type").agg(
        F.count(F.lit(1)).alias("items"),
        F.count("video_url").alias("with_video"),
        F.avg("duration_ms").alias("avg_duration_ms"),
        F.avg("video_bitrate").alias("avg_bitrate"),
        F.max("video_bitrate").alias("max_bitrate"),
    )


def verified_share(nodes: DataFrame) -> DataFrame:
    """Per day: posts, posts by verified accounts, unknown status, and the verified share."""
    return nodes.groupBy(*PARTS).agg(
        F.count(F.lit(1)).alias("posts"),
        F.count(F.when(F.col("Verified"), 1)).alias("verified_posts"),
        F.count(F.when(F.col("Verified").isNull(), 1)).alias("unknown"),
    ).withColumn("share", F.col("verified_posts") / F.col("posts"))


def verdict_share(tagged_edges: DataFrame) -> DataFrame:
    """Per day: edges, and those started by automated, organic and unreviewed accounts."""
    v = F.col("source_verdict")
    return tagged_edges.groupBy(*PARTS).agg(
        F.count(F.lit(1)).alias("edges"),
        F.count(F.when(v == "automated", 1)).alias("automated"),
        F.count(F.when(v == "organic", 1)).alias("organic"),
        F.count(F.when(v.isNull(), 1)).alias("unreviewed"),
    ).withColumn("share", F.col("automated") / F.col("edges"))


def retweets_of_originals(edges_with_posts: DataFrame) -> DataFrame:
    """Kept retweets whose parsed retweeted status has an id, with the original's fields."""
    return edges_with_posts.where(
        (F.col("Interaction") == "retweet") & F.col("RetweetDF").isNotNull()
        & F.col("RetweetDF.Id").isNotNull()
    )


def retweet_cascades(retweets: DataFrame) -> DataFrame:
    """Per retweeted original: its author, retweeters, retweeting posts and time span."""
    from kicau.functions.time import millis_text_to_timestamp

    return retweets.groupBy(F.col("RetweetDF.Id").alias("original_id")).agg(
        F.max("RetweetDF.User.ScreenName").alias("author"),
        F.count_distinct("ScreenName").alias("retweeters"),
        F.count_distinct("TweetId").alias("retweet_posts"),
        F.min("CreatedAt").alias("first_retweet"),
        F.max("CreatedAt").alias("last_retweet"),
        F.min(millis_text_to_timestamp(F.col("RetweetDF.CreatedAt"))).alias("original_created"),
    )


def retweet_velocity(retweets: DataFrame) -> DataFrame:
    """Retweets and distinct retweeters per original and hour of the retweeting post."""
    return (
        retweets.where(F.col("CreatedAt").isNotNull())
        .groupBy(F.col("RetweetDF.Id").alias("original_id"), truncate_to(F.col("CreatedAt"), 3600).alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("retweets"), F.count_distinct("ScreenName").alias("retweeters"))
    )


def hourly_target_counts(edges_with_time: DataFrame) -> DataFrame:
    """Edges per hour of event time and target (named targets with a time only)."""
    return (
        edges_with_time.where(F.col("Target").isNotNull() & F.col("CreatedAt").isNotNull())
        .groupBy(truncate_to(F.col("CreatedAt"), 3600).alias("hour_start"), "Target")
        .agg(F.count(F.lit(1)).alias("edges"))
    )


def top_targets_per_hour(counts: DataFrame, k: int = 10) -> DataFrame:
    """The k most targeted users of every hour (ties by name); a top-k report."""
    w = Window.partitionBy("hour_start").orderBy(F.col("edges").desc(), F.col("Target").asc())
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "hour_start", "rank", "Target", "edges"
    )


def trending_targets(edges_with_time: DataFrame, k: int = 10) -> DataFrame:
    """Per hour of event time, the k most targeted users (ties by name); a top-k report."""
    return top_targets_per_hour(hourly_target_counts(edges_with_time), k)


def activity_sessions(kept: DataFrame, gap_seconds: int = 1800, bucket_seconds: int = 60) -> DataFrame:
    """Sessions of each author's distinct posts, split by more than ``gap_seconds`` of silence.

    Two phases keep a very active author from landing in one task. First,
    posts are grouped into sub-sessions within (author, time bucket) with
    ``session_window``; buckets spread one author's posts over many tasks.
    Then the sub-sessions, far fewer than posts, are stitched per author: a
    sub-session continues the previous one unless more than the gap lies
    between them. A gap of exactly ``gap_seconds`` stays in the session
    (times are whole seconds; the window gap is one microsecond longer).
    """
    posts = (
        kept.where(F.col("ScreenName").isNotNull() & F.col("CreatedAt").isNotNull())
        .groupBy("ScreenName", "TweetId").agg(F.min("CreatedAt").alias("CreatedAt"))
        .withColumn("bucket", F.floor(F.unix_seconds("CreatedAt") / bucket_seconds))
    )
    gap = f"{gap_seconds} seconds 1 microsecond"
    parts = posts.groupBy("ScreenName", "bucket", F.session_window("CreatedAt", gap).alias("s")).agg(
        F.min("CreatedAt").alias("start"), F.max("CreatedAt").alias("end"),
        F.count(F.lit(1)).alias("posts"),
    )
    w = Window.partitionBy("ScreenName").orderBy("start", "end")
    silence = F.unix_seconds("start") - F.unix_seconds(F.lag("end").over(w))
    stitched = parts.withColumn("opens", F.coalesce(silence > gap_seconds, F.lit(True)).cast("int"))
    stitched = stitched.withColumn("session", F.sum("opens").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return stitched.groupBy("ScreenName", "session").agg(
        F.min("start").alias("session_start"), F.max("end").alias("session_end"),
        F.sum("posts").alias("posts"),
    ).select("ScreenName", "session_start", "session_end", F.col("posts").cast("long").alias("posts"))
