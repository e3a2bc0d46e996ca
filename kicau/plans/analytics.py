"""Analyses over the landed tables: quality, accounts, activity and streaming views.

Each function takes (spark, folder) and reads the whole of the tables it
needs. Streaming analyses run over the record table read as a stream and
return their final result, read back from what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kicau import schemas
from kicau.operators import accounts, activity, entities, quality
from kicau.operators.decode import decode_messages, decode_records
from kicau.operators.graph_tables import build_nodes as nodes_op, interactions
from kicau.operators.posts import filter_language, flatten_posts, kept_posts
from kicau.plans import core
from kicau.plans.ingest import record_stream
from kicau.plans.tables import account_reviews, archive_lines
from kicau.session import new_run_dir
from kicau.sources.archive import clean_lines
from kicau.streaming import stateful
from kicau.streaming.ingest import Layout, await_all, start_ingest
from kicau.streaming.sinks import write_table_stream
from kicau.streaming.stored import read_table


def _archive_decoded(spark: SparkSession, folder: str) -> DataFrame:
    return decode_records(clean_lines(archive_lines(spark, folder)), value="message")


def _archive_messages(spark: SparkSession, folder: str) -> DataFrame:
    return decode_messages(clean_lines(archive_lines(spark, folder)), value="message")


def archive_decode_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Export lines cleaned of marks and line ends, each decoded as a message."""
    d = _archive_messages(spark, folder)
    return d.select(
        "file_path", "line_no", "decoded", F.col("post.Id").alias("TweetId"),
        F.col("post.Lang").alias("Lang"), F.col("post.User.ScreenName").alias("ScreenName"),
        F.col("post.CreatedAt").alias("created_ms"),
    )


def quarantine_bad_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Run the ingest with bad records set aside in a table of their own; returns that table."""
    layout = Layout(new_run_dir(spark, "quarantine"), "posts")
    await_all(spark, start_ingest(record_stream(spark, folder), layout, quarantine=True))
    return spark.read.schema(
        "topic string, partition int, offset bigint, raw_value binary, reason string"
    ).parquet(layout.table("quarantine"))


def validate_posts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.missing_required(core.messages(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return quality.arrival_lateness(core.kept(spark, folder))


def dedupe_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    return quality.first_deliveries(core.messages(spark, folder))


def topic_volume(spark: SparkSession, folder: str) -> DataFrame:
    return quality.topic_hourly_volume(core.messages(spark, folder))


def language_mix(spark: SparkSession, folder: str) -> DataFrame:
    return quality.language_counts(core.messages(spark, folder))


def latest_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    return accounts.current_verdicts(account_reviews(spark, folder))


def latest_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert each micro-batch of kept posts into a profiles table keyed by user id."""
    run = new_run_dir(spark, "latest_profiles")
    table = stateful.BucketTable(f"{run}/profiles", "user_id", accounts.profile_state, accounts.merge_profile_state)
    q = stateful.start_merge_query(kept_posts(record_stream(spark, folder)), table, f"{run}/_checkpoints/profiles")
    await_all(spark, [q])
    return accounts.latest_profiles(table.read(spark))


def profile_history(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the history of account identities up to date with each micro-batch of kept posts."""
    run = new_run_dir(spark, "profile_history")
    history = stateful.IdentityHistory(f"{run}/history")
    q = stateful.start_merge_query(kept_posts(record_stream(spark, folder)), history, f"{run}/_checkpoints/history")
    await_all(spark, [q])
    found = history.read(spark)
    return accounts.identity_history(core.kept(spark, folder).limit(0)) if found is None else found


def _archive_kept(spark: SparkSession, folder: str) -> DataFrame:
    return filter_language(flatten_posts(_archive_decoded(spark, folder)))


def post_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge stream and export versions, and write the posts table they give, one row per post id.

    Versions are kept by their place in their source, so a source that is merged again adds nothing.
    """
    run = new_run_dir(spark, "post_upsert")
    table = stateful.BucketTable(f"{run}/versions", "TweetId", lambda versions: versions, accounts.merge_versions)
    sources = accounts.stream_versions(core.kept(spark, folder)), accounts.archive_versions(_archive_kept(spark, folder))
    for step, batch in enumerate(sources):
        table.apply(batch, step)
    state = table.read(spark)
    posts = accounts.reduce_versions(sources[0].limit(0) if state is None else state)
    posts.write.parquet(f"{run}/posts")
    return spark.read.schema(posts.schema).parquet(f"{run}/posts")


def reconcile_stream_archive(spark: SparkSession, folder: str) -> DataFrame:
    stream_ids = core.messages(spark, folder).where("decoded").select(F.col("post.Id").alias("TweetId"))
    archive_ids = _archive_messages(spark, folder).where("decoded").select(F.col("post.Id").alias("TweetId"))
    return accounts.source_presence(
        stream_ids.where(F.col("TweetId").isNotNull()), archive_ids.where(F.col("TweetId").isNotNull())
    )


def _edges_with_verdicts(posts: DataFrame, verdicts: DataFrame) -> DataFrame:
    e = interactions(posts).select(
        F.col("ScreenName").alias("Source"), F.col("user_id").alias("source_user_id"),
        "Target", "Interaction", *schemas.PARTITION_COLUMNS,
    )
    v = verdicts.select(F.col("user_id").alias("source_user_id"), F.col("verdict").alias("source_verdict"))
    return e.join(v, "source_user_id", "left").select(
        "Source", "source_user_id", "Target", "Interaction", *schemas.PARTITION_COLUMNS, "source_verdict"
    )


def edges_with_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the edges, tagging each with the current verdict on its source account."""
    run = new_run_dir(spark, "edges_with_verdicts")
    verdicts = accounts.current_verdicts(account_reviews(spark, folder))
    tagged = _edges_with_verdicts(kept_posts(record_stream(spark, folder)), verdicts)
    q = write_table_stream(tagged, f"{run}/edges", f"{run}/_checkpoints/edges")
    await_all(spark, [q])
    return read_table(spark, f"{run}/edges", schemas.EDGES_WITH_VERDICTS)


def automated_activity_share(spark: SparkSession, folder: str) -> DataFrame:
    verdicts = accounts.current_verdicts(account_reviews(spark, folder))
    return activity.verdict_share(_edges_with_verdicts(core.kept(spark, folder), verdicts))


def user_interaction_summary(spark: SparkSession, folder: str) -> DataFrame:
    return activity.user_summary(core.kept(spark, folder))


def embedded_originals(spark: SparkSession, folder: str) -> DataFrame:
    return activity.embedded_originals(core.kept(spark, folder))


def top_retweeted_originals(spark: SparkSession, folder: str) -> DataFrame:
    return activity.top_retweeted(activity.embedded_originals(core.kept(spark, folder)))


def top_link_domains(spark: SparkSession, folder: str) -> DataFrame:
    d = core.decoded(spark, folder).where(F.col("post.Lang") == "in")
    return activity.link_domains(entities.links(d))


def media_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    d = core.decoded(spark, folder).where(F.col("post.Lang") == "in")
    return activity.media_types(entities.media(d))


def verified_share_daily(spark: SparkSession, folder: str) -> DataFrame:
    return activity.verified_share(nodes_op(core.kept(spark, folder)))


def edge_weights(spark: SparkSession, folder: str) -> DataFrame:
    return activity.edge_weights(core.build_edges(spark, folder))


def user_degrees(spark: SparkSession, folder: str) -> DataFrame:
    return activity.user_degrees(core.build_edges(spark, folder))


def reciprocal_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return activity.reciprocal_pairs(core.build_edges(spark, folder))


def daily_interaction_counts(spark: SparkSession, folder: str) -> DataFrame:
    return activity.daily_interaction_counts(core.build_edges(spark, folder))


def mention_edges(spark: SparkSession, folder: str) -> DataFrame:
    return activity.mention_edges(core.kept(spark, folder))


def retweet_cascades(spark: SparkSession, folder: str) -> DataFrame:
    return activity.retweet_cascades(activity.retweets_of_originals(interactions(core.kept(spark, folder))))


def streamed(spark: SparkSession, name: str, rows: DataFrame, reduce, combine) -> DataFrame:
    """Reduce every micro-batch of a stream, and read back what they give together."""
    run = new_run_dir(spark, name)
    table = stateful.BatchResults(f"{run}/{name}", reduce, combine)
    await_all(spark, [stateful.start_merge_query(rows, table, f"{run}/_checkpoints/{name}")])
    return table.read(spark)


def retweet_velocity(spark: SparkSession, folder: str) -> DataFrame:
    """Stream retweet counts per original, hour and retweeter; sum them per original and hour."""
    return velocity_of(spark, record_stream(spark, folder))


def velocity_of(spark: SparkSession, records: DataFrame) -> DataFrame:
    retweets = activity.retweets_of_originals(interactions(kept_posts(records)))
    counts = streamed(
        spark, "retweet_velocity", retweets, stateful.retweets_per_retweeter_hour,
        stateful.summed(["hour_start", "original_id", "ScreenName"], "retweets"),
    )
    return counts.groupBy("original_id", "hour_start").agg(
        F.sum("retweets").alias("retweets"), F.count_distinct("ScreenName").alias("retweeters")
    )


def trending_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Stream hourly target counts, then rank each hour's top ten."""
    return trending_of(spark, record_stream(spark, folder))


def trending_of(spark: SparkSession, records: DataFrame) -> DataFrame:
    counts = streamed(
        spark, "trending_targets", interactions(kept_posts(records)), stateful.hourly_target_counts,
        stateful.summed(["hour_start", "Target"], "edges"),
    )
    return activity.top_targets_per_hour(counts)


def user_activity_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Stream each author's posts, once per post id, and split them into sessions."""
    return sessions_of(spark, record_stream(spark, folder))


def sessions_of(spark: SparkSession, records: DataFrame) -> DataFrame:
    return activity.activity_sessions(streamed(spark, "sessions", kept_posts(records), stateful.first_times, stateful.first_times))


def windowed_interaction_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream edge counts per 15-minute event-time window."""
    return windowed_of(spark, record_stream(spark, folder))


def windowed_of(spark: SparkSession, records: DataFrame) -> DataFrame:
    return streamed(
        spark, "windowed_counts", interactions(kept_posts(records)), stateful.windowed_counts,
        stateful.summed(["window_start", "window_end", "Interaction"], "edges"),
    )


def approx_stream_distinct_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream estimated distinct post ids per topic and arrival hour."""
    return distinct_posts_of(spark, record_stream(spark, folder))


def distinct_posts_of(spark: SparkSession, records: DataFrame) -> DataFrame:
    sketches = streamed(
        spark, "distinct_posts", decode_messages(records), stateful.post_id_sketches, stateful.merged_sketches
    )
    return sketches.select("topic", "hour_start", F.hll_sketch_estimate("posts").cast("double").alias("posts"), "records")


def stream_dedupe_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Stream kept posts once per post id."""
    return deduplicated(spark, record_stream(spark, folder))


def deduplicated(spark: SparkSession, records: DataFrame) -> DataFrame:
    run = new_run_dir(spark, "stream_dedupe_by_id")
    once = stateful.first_delivery_only(kept_posts(records)).select(
        "TweetId", "ScreenName", "CreatedAt", "Text"
    )
    q = (
        once.writeStream.format("parquet").option("path", f"{run}/posts")
        .option("checkpointLocation", f"{run}/_checkpoints/posts")
        .trigger(availableNow=True).start()
    )
    await_all(spark, [q])
    return spark.read.schema("TweetId string, ScreenName string, CreatedAt timestamp, Text string").parquet(f"{run}/posts")


__all__ = [
    "archive_decode_lines", "quarantine_bad_messages", "validate_posts", "late_arrivals",
    "dedupe_redeliveries", "topic_volume", "language_mix", "latest_verdicts", "latest_profiles",
    "profile_history", "post_upsert", "reconcile_stream_archive", "edges_with_verdicts",
    "automated_activity_share", "user_interaction_summary", "embedded_originals",
    "top_retweeted_originals", "top_link_domains", "media_type_counts", "verified_share_daily",
    "edge_weights", "user_degrees", "reciprocal_pairs", "daily_interaction_counts", "mention_edges",
    "retweet_cascades", "retweet_velocity", "trending_targets", "user_activity_sessions",
    "windowed_interaction_counts", "approx_stream_distinct_posts", "stream_dedupe_by_id",
]


# Plain-SQL statements of the edge aggregations over a ``tweet_records`` view,
# built on the edge table statement, for cross-checks with another engine.
_EDGES = f"({core.BUILD_EDGES_SQL})"

EDGE_WEIGHTS_SQL = f"""
SELECT "Source", "Target", "Interaction", count(*) AS weight,
       min(make_date(CAST("Year" AS INT), CAST("Month" AS INT), CAST("Day" AS INT))) AS first_day,
       max(make_date(CAST("Year" AS INT), CAST("Month" AS INT), CAST("Day" AS INT))) AS last_day
FROM {_EDGES} e
WHERE "Source" IS NOT NULL AND "Target" IS NOT NULL
GROUP BY ALL
"""

USER_DEGREES_SQL = f"""
WITH e AS (SELECT "Source" AS s, "Target" AS t FROM {_EDGES} x WHERE "Source" IS NOT NULL AND "Target" IS NOT NULL),
o AS (SELECT s AS "user", count(*) AS out_edges, count(DISTINCT t) AS out_neighbors FROM e GROUP BY s),
i AS (SELECT t AS "user", count(*) AS in_edges, count(DISTINCT s) AS in_neighbors FROM e GROUP BY t)
SELECT coalesce(o."user", i."user") AS "user", coalesce(out_edges, 0) AS out_edges,
       coalesce(in_edges, 0) AS in_edges, coalesce(out_neighbors, 0) AS out_neighbors,
       coalesce(in_neighbors, 0) AS in_neighbors
FROM o FULL OUTER JOIN i ON o."user" = i."user"
"""

RECIPROCAL_PAIRS_SQL = f"""
WITH e AS (SELECT "Source" AS s, "Target" AS t FROM {_EDGES} x
           WHERE "Source" IS NOT NULL AND "Target" IS NOT NULL AND "Source" <> "Target"),
c AS (SELECT least(s, t) AS user_a, greatest(s, t) AS user_b,
             count(*) FILTER (WHERE s < t) AS a_to_b, count(*) FILTER (WHERE s > t) AS b_to_a
      FROM e GROUP BY ALL)
SELECT * FROM c WHERE a_to_b > 0 AND b_to_a > 0
"""

DAILY_INTERACTION_COUNTS_SQL = f"""
SELECT "Year", "Month", "Day", "Interaction", count(*) AS edges, count(DISTINCT "Source") AS distinct_sources
FROM {_EDGES} e
GROUP BY ALL
"""

_KEPT = f"({core.KEPT_POSTS_SQL})"
_NODES = f"({core.BUILD_NODES_SQL})"

CLASSIFY_INTERACTIONS_SQL = f"""
SELECT p ->> '$.Id' AS "TweetId", screen_name AS "ScreenName",
       CASE WHEN retweet IS NULL THEN NULL
            WHEN reply_name IS NOT NULL THEN 'reply'
            WHEN retweet THEN 'retweet'
            WHEN quoted_ok THEN 'quote'
            ELSE 'tweet' END AS "Interaction"
FROM {_KEPT} k
"""

VERIFIED_SHARE_DAILY_SQL = f"""
SELECT "Year", "Month", "Day", count(*) AS posts,
       count(*) FILTER (WHERE "Verified") AS verified_posts,
       count(*) FILTER (WHERE "Verified" IS NULL) AS unknown,
       count(*) FILTER (WHERE "Verified") / count(*) AS share
FROM {_NODES} n
GROUP BY ALL
"""

USER_INTERACTION_SUMMARY_SQL = f"""
WITH e AS (SELECT * FROM {_EDGES} x),
names AS (
  SELECT screen_name AS "user" FROM {_KEPT} k WHERE screen_name IS NOT NULL
  UNION SELECT "Target" FROM e WHERE "Target" IS NOT NULL
),
posts AS (SELECT screen_name AS "user", count(*) AS n FROM {_KEPT} k GROUP BY 1),
sent AS (
  SELECT "Source" AS "user",
         count(*) FILTER (WHERE "Interaction" = 'reply') AS replies,
         count(*) FILTER (WHERE "Interaction" = 'retweet') AS retweets,
         count(*) FILTER (WHERE "Interaction" = 'quote') AS quotes
  FROM e GROUP BY 1
),
targeted AS (SELECT "Target" AS "user", count(*) AS n FROM e GROUP BY 1)
SELECT names."user", coalesce(posts.n, 0) AS posts, coalesce(replies, 0) AS replies,
       coalesce(retweets, 0) AS retweets, coalesce(quotes, 0) AS quotes, coalesce(targeted.n, 0) AS targeted
FROM names
LEFT JOIN posts ON posts."user" = names."user"
LEFT JOIN sent ON sent."user" = names."user"
LEFT JOIN targeted ON targeted."user" = names."user"
"""

MENTION_EDGES_SQL = f"""
WITH k AS (
  SELECT *, CASE WHEN created_ms IS NOT NULL
                  AND trunc(created_ms / 1000) BETWEEN -62135596800 AND 253402300799
                 THEN make_timestamp(CAST(trunc(created_ms / 1000) AS BIGINT) * 1000000) END AS created_utc
  FROM {_KEPT} x
),
m AS (SELECT k.*, unnest(json_extract(p, '$.UserMentionEntities[*]')) AS entity FROM k)
SELECT screen_name AS "Source", entity ->> '$.ScreenName' AS "Target", p ->> '$.Id' AS "TweetId",
       strftime(created_utc, '%Y') AS "Year", strftime(created_utc, '%m') AS "Month",
       strftime(created_utc, '%d') AS "Day"
FROM m
WHERE entity ->> '$.ScreenName' IS NOT NULL
"""

_DECODED = f"({core.DECODED_MESSAGES_SQL})"
_CREATED_DATE = (
    "CASE WHEN try_cast(p ->> '$.CreatedAt' AS BIGINT) IS NOT NULL "
    "AND trunc(try_cast(p ->> '$.CreatedAt' AS BIGINT) / 1000) BETWEEN -62135596800 AND 253402300799 "
    "THEN CAST(make_timestamp(CAST(trunc(try_cast(p ->> '$.CreatedAt' AS BIGINT) / 1000) AS BIGINT) * 1000000) AS DATE) END"
)
_ARRIVAL_UTC = """CAST("timestamp" AT TIME ZONE 'UTC' AS TIMESTAMP)"""

VALIDATE_POSTS_SQL = f"""
SELECT topic, "partition", "offset", f AS field
FROM {_DECODED} d, (VALUES ('CreatedAt'), ('Id'), ('Text')) required(f)
WHERE decoded AND coalesce(json_type(p, '$.' || f), 'NULL') = 'NULL'
"""

LANGUAGE_MIX_SQL = f"""
SELECT {_CREATED_DATE} AS day, p ->> '$.Lang' AS "Lang", count(*) AS posts,
       coalesce((p ->> '$.Lang') = 'in', false) AS kept
FROM {_DECODED} d
WHERE decoded
GROUP BY ALL
"""

TOPIC_VOLUME_SQL = f"""
SELECT topic, date_trunc('hour', {_ARRIVAL_UTC}) AS hour_start, count(*) AS records,
       count(*) FILTER (WHERE decoded) AS decoded,
       count(*) FILTER (WHERE decoded AND (p ->> '$.Lang') = 'in') AS kept,
       coalesce(sum(octet_length(value)), 0) AS bytes
FROM {_DECODED} d
GROUP BY ALL
"""

DEDUPE_REDELIVERIES_SQL = f"""
WITH d AS (
  SELECT p ->> '$.Id' AS "TweetId", topic, "partition", "offset", {_ARRIVAL_UTC} AS arrival, value
  FROM {_DECODED} x
  WHERE decoded AND p ->> '$.Id' IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY "TweetId" ORDER BY arrival, topic, "partition", "offset") AS r,
         count(*) OVER (PARTITION BY "TweetId") AS deliveries,
         count(DISTINCT value) OVER (PARTITION BY "TweetId") AS distinct_values
  FROM d
)
SELECT "TweetId", topic, "partition", "offset", arrival AS first_arrival, deliveries, distinct_values
FROM ranked WHERE r = 1
"""

LATE_ARRIVALS_SQL = f"""
WITH k AS (
  SELECT {_CREATED_DATE} AS created_date, CAST({_ARRIVAL_UTC} AS DATE) AS arrival_date
  FROM {_DECODED} d
  WHERE decoded AND (p ->> '$.Lang') = 'in'
)
SELECT created_date, arrival_date, CAST(date_diff('day', created_date, arrival_date) AS INTEGER) AS days_late,
       count(*) AS posts
FROM k WHERE created_date IS NOT NULL
GROUP BY ALL
"""

EMBEDDED_ORIGINALS_SQL = f"""
WITH k AS (
  SELECT *, CASE WHEN created_ms IS NOT NULL
                  AND trunc(created_ms / 1000) BETWEEN -62135596800 AND 253402300799
                 THEN make_timestamp(CAST(trunc(created_ms / 1000) AS BIGINT) * 1000000) END AS created_utc
  FROM {_KEPT} x
),
roles AS (
  SELECT 'retweet' AS role, retweeted AS s, created_utc FROM k WHERE retweeted_ok
  UNION ALL
  SELECT 'quote' AS role, quoted AS s, created_utc FROM k WHERE quoted_ok
)
SELECT s ->> '$.Id' AS original_id, max(s ->> '$.User.ScreenName') AS author,
       count(*) FILTER (WHERE role = 'retweet') AS times_retweeted,
       count(*) FILTER (WHERE role = 'quote') AS times_quoted,
       max(try_cast(s ->> '$.RetweetCount' AS INTEGER)) AS max_retweet_count,
       max(try_cast(s ->> '$.FavoriteCount' AS INTEGER)) AS max_favorite_count,
       min(created_utc) AS first_seen
FROM roles
WHERE s ->> '$.Id' IS NOT NULL
GROUP BY 1
"""

TOP_RETWEETED_ORIGINALS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY max_retweet_count DESC, original_id) AS INTEGER) AS rank,
       original_id, max_retweet_count, times_retweeted
FROM ({EMBEDDED_ORIGINALS_SQL}) o
WHERE max_retweet_count IS NOT NULL AND times_retweeted >= 1
ORDER BY rank
LIMIT 20
"""
