"""Batch jobs of the graph pipeline over a folder of landed tables.

Every job reads the whole ``tweet_records`` table and runs the same
operators the streaming jobs run, so a batch over the table and a stream
over the same records give the same rows.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kicau import schemas
from kicau.functions.sql import register_sql_functions
from kicau.functions.time import format_utc_seconds, millis_text_to_timestamp
from kicau.operators import entities
from kicau.operators.decode import decode_messages as decode_op
from kicau.operators.decode import decode_records
from kicau.operators.graph_tables import (
    build_edges as edges_op,
    build_nodes as nodes_op,
    classify_interactions as classify_op,
    extract_mentions as mentions_op,
    interactions,
    pack_embedded as pack_op,
    render_embedded as render_op,
    with_date_parts,
)
from kicau.operators.posts import FLAT_COLUMNS, flatten_posts as flatten_op, kept_posts
from kicau.plans.tables import records

KEY = ["topic", "partition", "offset"]

# Kept posts, the edge table and the node table in plain SQL over a
# ``tweet_records`` view, for cross-checks with another engine (DuckDB).
DECODED_MESSAGES_SQL = (Path(__file__).with_name("decoded_messages.sql")).read_text(encoding="utf-8")
KEPT_POSTS_SQL = (
    f"WITH decoded_messages AS ({DECODED_MESSAGES_SQL})\n"
    "SELECT * FROM (" + (Path(__file__).with_name("kept_posts.sql")).read_text(encoding="utf-8") + ") kept_posts"
)

BUILD_EDGES_SQL = f"""
WITH kept AS ({KEPT_POSTS_SQL}),
labelled AS (
  SELECT
    screen_name, created_ms,
    CASE
      WHEN retweet IS NULL THEN NULL
      WHEN reply_name IS NOT NULL THEN 'reply'
      WHEN retweet THEN 'retweet'
      WHEN quoted_ok THEN 'quote'
      ELSE 'tweet'
    END AS interaction,
    reply_name, retweeted_ok, retweeted_author, quoted_author,
    string_split(regexp_replace(split_part(text, ':', 1), '@+$', ''), '@')[2] AS mention
  FROM kept
),
timed AS (
  SELECT *,
    CASE WHEN created_ms IS NOT NULL
          AND trunc(created_ms / 1000) BETWEEN -62135596800 AND 253402300799
         THEN make_timestamp(CAST(trunc(created_ms / 1000) AS BIGINT) * 1000000) END AS created_utc
  FROM labelled
)
SELECT
  screen_name AS "Source",
  CASE interaction
    WHEN 'reply' THEN reply_name
    WHEN 'retweet' THEN CASE WHEN retweeted_ok THEN retweeted_author ELSE mention END
    WHEN 'quote' THEN quoted_author
  END AS "Target",
  interaction AS "Interaction",
  strftime(created_utc, '%Y') AS "Year",
  strftime(created_utc, '%m') AS "Month",
  strftime(created_utc, '%d') AS "Day"
FROM timed
WHERE interaction IN ('reply', 'retweet', 'quote')
"""


def _packed_sql(status: str, ok: str) -> str:
    # Fourteen strings of a parsed embedded status, null when a count, the
    # retweet flag or an author figure is missing; rendered as '[a, b,, d]'.
    def num(path: str) -> str:
        return f"CAST(try_cast({status} ->> '{path}' AS INTEGER) AS VARCHAR)"

    def flag(path: str) -> str:
        return f"CASE WHEN json_type({status}, '{path}') = 'BOOLEAN' THEN {status} ->> '{path}' END"

    created = (
        f"CASE WHEN regexp_full_match({status} ->> '$.CreatedAt', '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') "
        f"AND try_cast(trunc(try_cast({status} ->> '$.CreatedAt' AS DECIMAL(38,6)) / 1000) AS BIGINT) "
        f"BETWEEN -62135596800 AND 253402300799 "
        f"THEN strftime(make_timestamp(try_cast(trunc(try_cast({status} ->> '$.CreatedAt' AS DECIMAL(38,6)) / 1000) AS BIGINT) * 1000000), "
        f"'%Y-%m-%d %H:%M:%S') END"
    )
    items = [
        created, f"{status} ->> '$.Id'", f"{status} ->> '$.Text'", f"{status} ->> '$.InReplyToScreenName'",
        num("$.RetweetCount"), num("$.FavoriteCount"), flag("$.Retweet"), f"{status} ->> '$.Lang'",
        f"{status} ->> '$.User.ScreenName'", num("$.User.FollowersCount"), num("$.User.FriendsCount"),
        num("$.User.FavouritesCount"), num("$.User.StatusesCount"), flag("$.User.Verified"),
    ]
    required = " AND ".join(f"({items[i]}) IS NOT NULL" for i in (4, 5, 6, 9, 10, 11, 12, 13))
    packed = "[" + ", ".join(items) + "]"
    return (
        f"CASE WHEN {ok} AND {required} THEN '[' || coalesce(({packed})[1], '') || "
        f"array_to_string(list_transform(({packed})[2:14], lambda x: CASE WHEN x IS NULL THEN ',' "
        f"ELSE ', ' || x END), '') || ']' END"
    )


BUILD_NODES_SQL = f"""
WITH kept AS ({KEPT_POSTS_SQL}),
timed AS (
  SELECT *,
    CASE WHEN created_ms IS NOT NULL
          AND trunc(created_ms / 1000) BETWEEN -62135596800 AND 253402300799
         THEN make_timestamp(CAST(trunc(created_ms / 1000) AS BIGINT) * 1000000) END AS created_utc
  FROM kept
)
SELECT
  created_utc AS "CreatedAt",
  p ->> '$.Id' AS "TweetId",
  text AS "Text",
  screen_name AS "ScreenName",
  try_cast(p ->> '$.User.FollowersCount' AS INTEGER) AS "FollowersCount",
  try_cast(p ->> '$.User.FriendsCount' AS INTEGER) AS "FriendsCount",
  try_cast(p ->> '$.User.FavouritesCount' AS INTEGER) AS "FavouritesCount",
  try_cast(p ->> '$.User.StatusesCount' AS INTEGER) AS "StatusesCount",
  CASE WHEN json_type(p, '$.User.Verified') = 'BOOLEAN' THEN (p ->> '$.User.Verified') = 'true' END AS "Verified",
  p ->> '$.Lang' AS "Lang",
  {_packed_sql("retweeted", "retweeted_ok")} AS "RetweetObject",
  {_packed_sql("quoted", "quoted_ok")} AS "QuoteObject",
  strftime(created_utc, '%Y') AS "Year",
  strftime(created_utc, '%m') AS "Month",
  strftime(created_utc, '%d') AS "Day"
FROM timed
"""


def messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every record with its decoded message; embedded statuses stay text (cheaper)."""
    return decode_op(records(spark, folder))


def decoded(spark: SparkSession, folder: str) -> DataFrame:
    """Every record, decoded with its embedded statuses."""
    return decode_records(records(spark, folder))


def posts(spark: SparkSession, folder: str) -> DataFrame:
    """Flat posts of every decodable record, any language."""
    return flatten_op(decoded(spark, folder))


def kept(spark: SparkSession, folder: str, lang: str = "in") -> DataFrame:
    """Flat posts kept by the language filter."""
    return kept_posts(records(spark, folder), lang)


def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record: whether it decodes, and its typed payload and author fields."""
    df = decode_op(records(spark, folder))
    p, u = F.col("post"), F.col("post.User")
    ments = p["UserMentionEntities"]
    return df.select(
        *KEY, "decoded",
        p["CreatedAt"].alias("created_ms"),
        *[p[c].alias(c) for c in ("Id", "Text", "InReplyToStatusId", "InReplyToUserId",
                                  "InReplyToScreenName", "Favorited", "Retweeted",
                                  "FavoriteCount", "RetweetCount")],
        u["Id"].alias("user_id"), u["Name"].alias("user_name"),
        u["ScreenName"].alias("user_screen_name"), u["FollowersCount"].alias("user_followers"),
        u["FriendsCount"].alias("user_friends"), u["FavouritesCount"].alias("user_favourites"),
        u["StatusesCount"].alias("user_statuses"), u["Verified"].alias("user_verified"),
        u["Protected"].alias("user_protected"),
        p["QuoteStatus"].alias("QuoteStatus"), p["RetweetedStatus"].alias("RetweetedStatus"),
        p["Retweet"].alias("Retweet"),
        F.when(ments.isNotNull(), F.size(ments)).alias("mention_count"),
        p["CurrentUserRetweetId"].alias("CurrentUserRetweetId"), p["Lang"].alias("Lang"),
    )


def _embedded_rows(spark: SparkSession, folder: str, name: str) -> DataFrame:
    df = decoded(spark, folder).where(F.col("decoded") & F.col(f"{name}_raw").isNotNull())
    s = F.col(name)
    return df.select(
        *KEY, F.col(f"{name}_parsed").alias("parsed"),
        *[s[c].alias(c) for c in ("CreatedAt", "Id", "Text", "InReplyToScreenName",
                                  "FavoriteCount", "RetweetCount", "Retweet", "Lang")],
        s["User"]["ScreenName"].alias("screen_name"),
    )


def decode_quoted(spark: SparkSession, folder: str) -> DataFrame:
    """Quoted statuses of decoded posts, with whether each parsed."""
    return _embedded_rows(spark, folder, "quoted")


def decode_retweeted(spark: SparkSession, folder: str) -> DataFrame:
    """Retweeted statuses of decoded posts whose own retweet flag is true."""
    return _embedded_rows(spark, folder, "retweeted")


def decode_mentions(spark: SparkSession, folder: str) -> DataFrame:
    return entities.mentions(decoded(spark, folder))


def decode_links(spark: SparkSession, folder: str) -> DataFrame:
    return entities.links(decoded(spark, folder))


def decode_media(spark: SparkSession, folder: str) -> DataFrame:
    return entities.media(decoded(spark, folder))


def media_sizes(spark: SparkSession, folder: str) -> DataFrame:
    return entities.media_sizes(decoded(spark, folder))


def flatten_posts(spark: SparkSession, folder: str) -> DataFrame:
    return posts(spark, folder).select(*FLAT_COLUMNS)


def filter_language(spark: SparkSession, folder: str, lang: str = "in") -> DataFrame:
    return kept(spark, folder, lang).select(*FLAT_COLUMNS)


def event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Creation times of posts and of their parsed embedded statuses, as timestamps."""
    df = decoded(spark, folder).where("decoded")
    post_raw = F.col("post.CreatedAt").cast("string")
    levels = F.array(
        F.struct(F.lit("post").alias("level"), post_raw.alias("raw"),
                 F.lit(True).alias("present")),
        F.struct(F.lit("quoted").alias("level"), F.col("quoted.CreatedAt").alias("raw"),
                 F.col("quoted_parsed").alias("present")),
        F.struct(F.lit("retweeted").alias("level"), F.col("retweeted.CreatedAt").alias("raw"),
                 F.col("retweeted_parsed").alias("present")),
    )
    return (
        df.select(*KEY, F.inline(levels))
        .where("present")
        .select(*KEY, "level", "raw", millis_text_to_timestamp(F.col("raw")).alias("event_time"))
    )


def date_parts(spark: SparkSession, folder: str, time_zone: str = "UTC") -> DataFrame:
    return with_date_parts(kept(spark, folder), time_zone).select(
        "TweetId", "CreatedAt", *schemas.PARTITION_COLUMNS
    )


def classify_interactions(spark: SparkSession, folder: str) -> DataFrame:
    return classify_op(kept(spark, folder)).select("TweetId", "ScreenName", "Interaction")


def extract_mentions(spark: SparkSession, folder: str) -> DataFrame:
    return mentions_op(kept(spark, folder)).select("TweetId", "Text", "Mention")


def resolve_targets(spark: SparkSession, folder: str) -> DataFrame:
    return interactions(kept(spark, folder)).select("TweetId", "Interaction", "Target")


def build_edges(spark: SparkSession, folder: str) -> DataFrame:
    """The edge table over the whole record table, as a batch."""
    return edges_op(kept(spark, folder))


def build_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """The node table over the whole record table, as a batch."""
    return nodes_op(kept(spark, folder))


def pack_embedded(spark: SparkSession, folder: str) -> DataFrame:
    return pack_op(kept(spark, folder)).select("TweetId", "RetweetObject", "QuoteObject")


def render_embedded(spark: SparkSession, folder: str) -> DataFrame:
    return render_op(pack_op(kept(spark, folder))).select("TweetId", "RetweetObject", "QuoteObject")


SQL_OVER_POSTS = """
SELECT TweetId,
       getInteraction(InReplyToScreenName, Retweet, Quote) AS Interaction,
       getMention(Text) AS Mention,
       getPartition(CreatedAtText)[0] AS Year,
       getPartition(CreatedAtText)[1] AS Month,
       getPartition(CreatedAtText)[2] AS Day
FROM {view}
"""


def sql_functions(spark: SparkSession, folder: str, view: str = "kept_posts") -> DataFrame:
    """Register the rule functions, then classify kept posts with a SQL query calling them."""
    register_sql_functions(spark)
    flat = kept(spark, folder).withColumn("CreatedAtText", format_utc_seconds(F.col("CreatedAt")))
    flat.createOrReplaceTempView(view)
    return spark.sql(SQL_OVER_POSTS.format(view=view))


__all__ = [
    "decode_messages", "decode_quoted", "decode_retweeted", "decode_mentions", "decode_links",
    "decode_media", "media_sizes", "flatten_posts", "filter_language", "event_time", "date_parts",
    "classify_interactions", "extract_mentions", "resolve_targets", "build_edges", "build_nodes",
    "pack_embedded", "render_embedded", "sql_functions",
]


_KEPT = f"({KEPT_POSTS_SQL})"
_CREATED_UTC = (
    "CASE WHEN created_ms IS NOT NULL AND trunc(created_ms / 1000) BETWEEN -62135596800 AND 253402300799 "
    "THEN make_timestamp(CAST(trunc(created_ms / 1000) AS BIGINT) * 1000000) END"
)
_MENTION = "string_split(regexp_replace(split_part(text, ':', 1), '@+$', ''), '@')[2]"
_INTERACTION = (
    "CASE WHEN retweet IS NULL THEN NULL WHEN reply_name IS NOT NULL THEN 'reply' "
    "WHEN retweet THEN 'retweet' WHEN quoted_ok THEN 'quote' ELSE 'tweet' END"
)

FILTER_LANGUAGE_SQL = f"""
SELECT {_CREATED_UTC} AS "CreatedAt", p ->> '$.Id' AS "TweetId", text AS "Text",
       reply_name AS "InReplyToScreenName",
       try_cast(p ->> '$.RetweetCount' AS INTEGER) AS "RetweetCount",
       try_cast(p ->> '$.FavoriteCount' AS INTEGER) AS "FavoriteCount",
       screen_name AS "ScreenName",
       try_cast(p ->> '$.User.FollowersCount' AS INTEGER) AS "FollowersCount",
       try_cast(p ->> '$.User.FriendsCount' AS INTEGER) AS "FriendsCount",
       try_cast(p ->> '$.User.FavouritesCount' AS INTEGER) AS "FavouritesCount",
       try_cast(p ->> '$.User.StatusesCount' AS INTEGER) AS "StatusesCount",
       CASE WHEN json_type(p, '$.User.Verified') = 'BOOLEAN' THEN (p ->> '$.User.Verified') = 'true' END AS "Verified",
       CASE WHEN json_type(p, '$.User.Protected') = 'BOOLEAN' THEN (p ->> '$.User.Protected') = 'true' END AS "Protected",
       retweet AS "Retweet", retweeted_ok AS "IsRetweet", quoted_ok AS "Quote", p ->> '$.Lang' AS "Lang"
FROM {_KEPT} k
"""

DATE_PARTS_SQL = f"""
SELECT "TweetId", "CreatedAt", strftime("CreatedAt", '%Y') AS "Year",
       strftime("CreatedAt", '%m') AS "Month", strftime("CreatedAt", '%d') AS "Day"
FROM (SELECT p ->> '$.Id' AS "TweetId", {_CREATED_UTC} AS "CreatedAt" FROM {_KEPT} k) t
"""

EXTRACT_MENTIONS_SQL = f"""
SELECT p ->> '$.Id' AS "TweetId", text AS "Text", {_MENTION} AS "Mention" FROM {_KEPT} k
"""

RESOLVE_TARGETS_SQL = f"""
SELECT "TweetId", "Interaction",
       CASE "Interaction"
         WHEN 'reply' THEN reply_name
         WHEN 'retweet' THEN CASE WHEN retweeted_ok THEN retweeted_author ELSE mention END
         WHEN 'quote' THEN quoted_author
       END AS "Target"
FROM (SELECT k.*, p ->> '$.Id' AS "TweetId", {_INTERACTION} AS "Interaction", {_MENTION} AS mention
      FROM {_KEPT} k) t
WHERE "Interaction" IN ('reply', 'retweet', 'quote')
"""
