"""Account and post state: current verdicts, latest profiles, identity history, upserts.

"Latest" reductions use ``max_by`` over an ordering struct, a declarative
aggregate with map-side partial aggregation, so one very active account does
not pile its posts into a single task. The merges are associative, which is
what makes batch-by-batch upserts equal a single build.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROFILE_FIELDS = [
    "ScreenName", "FollowersCount", "FriendsCount", "FavouritesCount", "StatusesCount",
    "Verified", "Protected",
]
IDENTITY_FIELDS = ["ScreenName", "Name", "Verified", "Protected"]
VERSION_COLUMNS = ["TweetId", "ScreenName", "CreatedAt", "RetweetCount", "FavoriteCount"]


def current_verdicts(reviews: DataFrame) -> DataFrame:
    """Per reviewed account: the verdict of its latest non-null review and the review count.

    Repeated exports of a review (same review_id) count once. Ties on the
    review time go to the larger review id.
    """
    unique = reviews.dropDuplicates(["review_id"])
    order = F.when(F.col("verdict").isNotNull(), F.struct("reviewed_at", "review_id"))
    latest = F.max_by(F.struct("verdict", "reviewed_at"), order)
    return unique.groupBy("user_id").agg(
        latest.alias("latest"), F.count_distinct("review_id").alias("reviews")
    ).select(
        "user_id", F.col("latest.verdict").alias("verdict"),
        F.col("latest.reviewed_at").alias("reviewed_at"), "reviews",
    )


def _latest_order(posts: DataFrame) -> Column:
    # Greatest CreatedAt (nulls lowest), then record time, then position.
    return F.struct("CreatedAt", "timestamp", "topic", "partition", "offset")


def profile_state(posts: DataFrame) -> DataFrame:
    """Mergeable per-account state: latest profile, its ordering key and the post count."""
    order = _latest_order(posts)
    return (
        posts.where(F.col("user_id").isNotNull())
        .select("user_id", order.alias("order"), F.struct(*PROFILE_FIELDS).alias("profile"))
        .groupBy("user_id")
        .agg(
            F.max_by("profile", "order").alias("profile"),
            F.max("order").alias("order"),
            F.count(F.lit(1)).alias("posts"),
        )
    )


def merge_profile_state(old: DataFrame | None, new: DataFrame) -> DataFrame:
    """Combine two profile states (an upsert): later profile wins, counts add up."""
    if old is None:
        return new
    both = old.unionByName(new)
    return both.groupBy("user_id").agg(
        F.max_by("profile", "order").alias("profile"),
        F.max("order").alias("order"),
        F.sum("posts").cast("long").alias("posts"),
    )


def latest_profiles(state: DataFrame) -> DataFrame:
    """The public profiles table from a profile state."""
    return state.select(
        "user_id", *[F.col(f"profile.{f}").alias(f) for f in PROFILE_FIELDS],
        F.col("order.CreatedAt").alias("last_seen"), F.col("posts").cast("long").alias("posts"),
    )


def identity_history(posts: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """Versions of each account's identity (screen name, name, verified, protected).

    A version starts at the first post and at every post whose identity
    differs (null-safely) from the previous post's; it ends where the next
    version starts.

    Posts are ordered per account by (CreatedAt, record time, position). To
    keep a very active account from landing in one task, changes are first
    found within (account, time bucket) partitions; each bucket also reports
    its first and last identity, and a bucket whose first identity differs
    from the previous bucket's last one opens a version at its first post.
    Only those per-bucket summaries and the versions themselves are ordered
    per account.
    """
    order_cols = ["CreatedAt", "timestamp", "topic", "partition", "offset"]
    ident = F.struct(*[F.col(c) for c in ["ScreenName", "user_name", "Verified", "Protected"]])
    rows = posts.where(F.col("user_id").isNotNull() & F.col("CreatedAt").isNotNull()).select(
        "user_id", *order_cols, ident.alias("ident"),
        F.floor(F.unix_seconds("CreatedAt") / bucket_seconds).alias("bucket"),
    )
    order = F.struct(*order_cols)
    in_bucket = Window.partitionBy("user_id", "bucket").orderBy(*order_cols)
    inner = rows.withColumn("prev", F.lag("ident").over(in_bucket)).where(
        F.col("prev").isNotNull() & ~F.col("prev").eqNullSafe(F.col("ident"))
    ).select("user_id", order.alias("at"), "ident")
    ends = rows.groupBy("user_id", "bucket").agg(
        F.min(order).alias("first_at"), F.min_by("ident", order).alias("first"),
        F.max_by("ident", order).alias("last"),
    )
    by_bucket = Window.partitionBy("user_id").orderBy("bucket")
    opening = ends.withColumn("before", F.lag("last").over(by_bucket)).where(
        F.col("before").isNull() | ~F.col("before").eqNullSafe(F.col("first"))
    ).select("user_id", F.col("first_at").alias("at"), F.col("first").alias("ident"))
    versions = inner.unionByName(opening)
    nxt = Window.partitionBy("user_id").orderBy("at")
    return versions.select(
        "user_id",
        F.col("ident.ScreenName").alias("ScreenName"), F.col("ident.user_name").alias("Name"),
        F.col("ident.Verified").alias("Verified"), F.col("ident.Protected").alias("Protected"),
        F.col("at.CreatedAt").alias("valid_from"),
        F.lead("at.CreatedAt").over(nxt).alias("valid_to"),
    )


def stream_versions(stream_posts: DataFrame) -> DataFrame:
    """Versions of posts from the record stream, arriving at the record time."""
    return stream_posts.where(F.col("TweetId").isNotNull()).select(
        *VERSION_COLUMNS, F.col("timestamp").alias("arrival"), F.lit(0).alias("source_rank"),
        F.struct(F.col("topic").alias("a"), F.col("partition").alias("b"), F.col("offset").alias("c")).alias("pos_stream"),
        F.lit(None).cast("struct<a:string,b:int>").alias("pos_archive"),
    )


def archive_versions(archive_posts: DataFrame) -> DataFrame:
    """Versions of posts from export lines, arriving when their file landed."""
    return archive_posts.where(F.col("TweetId").isNotNull()).select(
        *VERSION_COLUMNS, F.col("landed_at").alias("arrival"), F.lit(1).alias("source_rank"),
        F.lit(None).cast("struct<a:string,b:int,c:bigint>").alias("pos_stream"),
        F.struct(F.col("file_path").alias("a"), F.col("line_no").alias("b")).alias("pos_archive"),
    )


def merge_versions(old: DataFrame | None, new: DataFrame) -> DataFrame:
    """Add versions not seen before; re-applying the same versions changes nothing."""
    ident = ["source_rank", "pos_stream", "pos_archive"]
    new = new.dropDuplicates(ident)
    if old is None:
        return new
    return old.unionByName(_anti(new, old, ident))


def _anti(new: DataFrame, old: DataFrame, ident: list[str]) -> DataFrame:
    key = F.xxhash64(*ident)
    o = old.select(key.alias("_k"), *[F.col(c).alias(f"_o_{c}") for c in ident])
    n = new.withColumn("_k", key)
    cond = [n["_k"] == o["_k"]] + [n[c].eqNullSafe(o[f"_o_{c}"]) for c in ident]
    return n.join(o, cond, "left_anti").drop("_k")


def reduce_versions(versions: DataFrame) -> DataFrame:
    """One row per post id: the latest-arrived version, with the number of versions."""
    w = Window.partitionBy("TweetId").orderBy(
        F.col("arrival").desc(), F.col("RetweetCount").desc_nulls_last(),
        F.col("FavoriteCount").desc_nulls_last(), F.col("source_rank").asc(),
        F.col("pos_stream").asc(), F.col("pos_archive").asc(),
    )
    ranked = versions.withColumn("_rank", F.row_number().over(w)).withColumn(
        "versions", F.count(F.lit(1)).over(Window.partitionBy("TweetId"))
    )
    return ranked.where("_rank = 1").select(
        "TweetId", "ScreenName", "CreatedAt", "RetweetCount", "FavoriteCount",
        F.col("arrival").alias("last_arrival"), F.col("versions").cast("long").alias("versions"),
    )


def source_presence(stream_ids: DataFrame, archive_ids: DataFrame) -> DataFrame:
    """Per post id: copies seen in the stream and in the export files, and where it was seen."""
    s = stream_ids.groupBy("TweetId").agg(F.count(F.lit(1)).alias("stream_copies"))
    a = archive_ids.groupBy("TweetId").agg(F.count(F.lit(1)).alias("archive_copies"))
    both = s.join(a, "TweetId", "full_outer").fillna(0, ["stream_copies", "archive_copies"])
    status = (
        F.when((F.col("stream_copies") > 0) & (F.col("archive_copies") > 0), "both")
        .when(F.col("stream_copies") > 0, "stream_only")
        .otherwise("archive_only")
    )
    return both.select(
        "TweetId", F.col("stream_copies").cast("long"), F.col("archive_copies").cast("long"),
        status.alias("status"),
    )


# The current verdict per account, stated in plain SQL over ``account_reviews``
# (used to cross-check ``current_verdicts`` with another engine).
LATEST_VERDICTS_SQL = """
WITH reviews AS (
  SELECT DISTINCT review_id, user_id, reviewed_at, verdict FROM account_reviews
),
ranked AS (
  SELECT user_id, verdict, reviewed_at,
         row_number() OVER (PARTITION BY user_id
                            ORDER BY reviewed_at DESC, review_id DESC) AS r
  FROM reviews WHERE verdict IS NOT NULL
)
SELECT u.user_id, k.verdict, CAST(k.reviewed_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS reviewed_at, u.reviews
FROM (SELECT user_id, count(DISTINCT review_id) AS reviews FROM reviews GROUP BY user_id) u
LEFT JOIN ranked k ON k.user_id = u.user_id AND k.r = 1
"""
