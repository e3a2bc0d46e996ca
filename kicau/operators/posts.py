"""Flat posts: status and author fields lifted out of decoded messages.

``flat_posts`` is the shared intermediate of every graph job. Besides the
public flat columns it carries the record coordinates, the author's id and
display name, and the parsed embedded statuses, so later operators can read
them without decoding again; Catalyst prunes whatever a job does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kicau import schemas
from kicau.functions.time import millis_to_timestamp
from kicau.operators.decode import decode_embedded, decode_messages, decode_records

FLAT_COLUMNS = schemas.FLAT_POSTS.fieldNames()

# Record columns carried along when the input has them.
RECORD_COLUMNS = ["topic", "partition", "offset", "timestamp"]


def flatten_posts(decoded: DataFrame) -> DataFrame:
    """Decoded records (see ``decode_records``) to flat posts, one per decoded record."""
    p = F.col("post")
    u = p["User"]
    carried = [c for c in decoded.columns if c in RECORD_COLUMNS or c in ("file_path", "line_no", "landed_at")]
    return decoded.where(F.col("decoded")).select(
        *carried,
        millis_to_timestamp(p["CreatedAt"]).alias("CreatedAt"),
        p["Id"].alias("TweetId"),
        p["Text"].alias("Text"),
        p["InReplyToScreenName"].alias("InReplyToScreenName"),
        p["RetweetCount"].alias("RetweetCount"),
        p["FavoriteCount"].alias("FavoriteCount"),
        u["ScreenName"].alias("ScreenName"),
        u["FollowersCount"].alias("FollowersCount"),
        u["FriendsCount"].alias("FriendsCount"),
        u["FavouritesCount"].alias("FavouritesCount"),
        u["StatusesCount"].alias("StatusesCount"),
        u["Verified"].alias("Verified"),
        u["Protected"].alias("Protected"),
        p["Retweet"].alias("Retweet"),
        F.col("retweeted_parsed").alias("IsRetweet"),
        F.col("quoted_parsed").alias("Quote"),
        p["Lang"].alias("Lang"),
        p["CreatedAt"].alias("created_ms"),
        u["Id"].alias("user_id"),
        u["Name"].alias("user_name"),
        p["InReplyToUserId"].alias("reply_user_id"),
        p["UserMentionEntities"].alias("mentions"),
        F.col("quoted").alias("QuotedDF"),
        F.col("retweeted").alias("RetweetDF"),
    )


def filter_language(posts: DataFrame, lang: str = "in") -> DataFrame:
    """Keep posts whose top-level ``Lang`` equals ``lang`` exactly (case and spaces count).

    The default is ``in``, the older code for Indonesian. Null never matches.
    """
    return posts.where(F.col("Lang") == F.lit(lang))


def posts_from_records(records: DataFrame, value: str = "value") -> DataFrame:
    """Raw records (broker layout or export lines) to flat posts."""
    return flatten_posts(decode_records(records, value))


def kept_posts(records: DataFrame, lang: str = "in", value: str = "value") -> DataFrame:
    """Raw records to the flat posts kept by the language filter.

    The language is checked right after the message is decoded, so embedded
    statuses are only parsed for posts that are kept.
    """
    messages = decode_messages(records, value)
    kept = messages.where(F.col("decoded") & (F.col("post.Lang") == F.lit(lang)))
    return filter_language(flatten_posts(decode_embedded(kept)), lang)
