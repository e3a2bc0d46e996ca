"""The two tables of the interaction graph: edges and nodes.

Both are narrow per-post transformations of the kept posts (no shuffle), so
the same functions serve a batch over a whole table and each micro-batch of a
stream. Nodes are posts, not users: one row per kept post.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kicau import schemas
from kicau.functions import rules
from kicau.functions.time import date_parts


def with_date_parts(posts: DataFrame, time_zone: str = "UTC", ts: str = "CreatedAt") -> DataFrame:
    """Add zero-padded ``Year``, ``Month``, ``Day`` strings; null parts for a null time."""
    year, month, day = date_parts(F.col(ts), time_zone)
    return posts.withColumns({"Year": year, "Month": month, "Day": day})


def classify_interactions(posts: DataFrame) -> DataFrame:
    """Add ``Interaction``: reply, retweet, quote or tweet (null when Retweet is null)."""
    return posts.withColumn(
        "Interaction",
        rules.interaction(F.col("InReplyToScreenName"), F.col("Retweet"), F.col("Quote")),
    )


def extract_mentions(posts: DataFrame) -> DataFrame:
    """Add ``Mention``, the user named by the text of a retweet (see ``rules.mention``)."""
    return posts.withColumn("Mention", rules.mention(F.col("Text")))


def resolve_targets(posts: DataFrame) -> DataFrame:
    """Add ``Target`` from ``Interaction`` (classify first) and the embedded authors."""
    if "Interaction" not in posts.columns:
        posts = classify_interactions(posts)
    return posts.withColumn(
        "Target",
        rules.target(
            F.col("Interaction"), F.col("InReplyToScreenName"), F.col("IsRetweet"),
            F.col("RetweetDF.User.ScreenName"), rules.mention(F.col("Text")),
            F.col("QuotedDF.User.ScreenName"),
        ),
    )


def interactions(posts: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Kept posts that are replies, retweets or quotes, with Target and date parts.

    Keeps every post column, so analyses can use the post's time and ids.
    """
    labelled = resolve_targets(classify_interactions(posts))
    labelled = labelled.where(F.col("Interaction").isin(*rules.INTERACTIONS))
    return with_date_parts(labelled, time_zone)


def build_edges(posts: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """The edge table: Source, Target, Interaction, Year, Month, Day.

    One edge per kept reply, retweet or quote. Repeated deliveries,
    self-loops and null or empty targets are all kept.
    """
    return interactions(posts, time_zone).select(
        F.col("ScreenName").alias("Source"), "Target", "Interaction", *schemas.PARTITION_COLUMNS
    )


def pack_embedded(posts: DataFrame) -> DataFrame:
    """Add ``RetweetObject`` and ``QuoteObject``: packed parsed statuses, as string arrays."""
    return posts.withColumns(
        {
            "RetweetObject": rules.pack_status(F.col("RetweetDF")),
            "QuoteObject": rules.pack_status(F.col("QuotedDF")),
        }
    )


def render_embedded(packed: DataFrame, columns=("RetweetObject", "QuoteObject")) -> DataFrame:
    """Replace packed arrays by their bracketed text, so the node table fits CSV."""
    return packed.withColumns({c: rules.render_packed(F.col(c)) for c in columns})


def build_nodes(posts: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """The node table: one row per kept post with its author's profile.

    Plain posts are nodes too, and nothing is de-duplicated.
    """
    nodes = with_date_parts(render_embedded(pack_embedded(posts)), time_zone)
    return nodes.select(*schemas.NODES.fieldNames())
