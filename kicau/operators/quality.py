"""Data-quality views of the record stream: quarantine, validation, lateness, volume.

All are single aggregations (or none) over decoded records; grouping keys are
days, hours, topics or languages, so partial aggregation before the shuffle
keeps even a very hot key cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kicau.functions.time import truncate_to, utc_date

KEY = ["topic", "partition", "offset"]
REQUIRED_FIELDS = ("CreatedAt", "Id", "Text")


def quarantine(decoded: DataFrame) -> DataFrame:
    """Records whose message does not decode, with their position, raw bytes and a reason."""
    return decoded.where(~F.col("decoded")).select(
        *KEY, F.col("value").alias("raw_value"), F.col("failure").alias("reason")
    )


def missing_required(decoded: DataFrame) -> DataFrame:
    """One row per decoded record and required payload field that is absent or null."""
    checks = F.array(
        *[F.when(F.col("post")[f].isNull(), F.lit(f)) for f in REQUIRED_FIELDS]
    )
    return (
        decoded.where("decoded")
        .select(*KEY, F.explode(F.filter(checks, lambda x: x.isNotNull())).alias("field"))
    )


def arrival_lateness(kept: DataFrame) -> DataFrame:
    """Kept posts counted by UTC creation day and UTC arrival day."""
    return (
        kept.where(F.col("CreatedAt").isNotNull())
        .select(
            utc_date(F.col("CreatedAt")).alias("created_date"),
            utc_date(F.col("timestamp")).alias("arrival_date"),
        )
        .groupBy("created_date", "arrival_date")
        .agg(F.count(F.lit(1)).alias("posts"))
        .select(
            "created_date", "arrival_date",
            F.datediff("arrival_date", "created_date").alias("days_late"), "posts",
        )
    )


def first_deliveries(decoded: DataFrame) -> DataFrame:
    """One row per post id: its first delivery, number of deliveries and distinct payloads."""
    first = F.min(F.struct("timestamp", "topic", "partition", "offset"))
    return (
        decoded.where(F.col("decoded") & F.col("post.Id").isNotNull())
        .select(F.col("post.Id").alias("TweetId"), "timestamp", *KEY, F.sha2("value", 256).alias("digest"))
        .groupBy("TweetId")
        .agg(
            first.alias("first"),
            F.count(F.lit(1)).alias("deliveries"),
            F.count_distinct("digest").alias("distinct_values"),
        )
        .select(
            "TweetId", F.col("first.topic").alias("topic"), F.col("first.partition").alias("partition"),
            F.col("first.offset").alias("offset"), F.col("first.timestamp").alias("first_arrival"),
            "deliveries", "distinct_values",
        )
    )


def topic_hourly_volume(decoded_posts: DataFrame, lang: str = "in") -> DataFrame:
    """Per topic and hour of arrival: records, decoded records, kept posts and bytes."""
    return (
        decoded_posts.groupBy("topic", truncate_to(F.col("timestamp"), 3600).alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count(F.when(F.col("decoded"), 1)).alias("decoded"),
            F.count(F.when(F.col("decoded") & (F.col("post.Lang") == lang), 1)).alias("kept"),
            F.coalesce(F.sum(F.length("value")), F.lit(0)).cast("long").alias("bytes"),
        )
    )


def language_counts(decoded: DataFrame, lang: str = "in") -> DataFrame:
    """Decoded posts per UTC day and language code, before the language filter."""
    from kicau.functions.time import millis_to_timestamp

    created = millis_to_timestamp(F.col("post.CreatedAt"))
    return (
        decoded.where("decoded")
        .groupBy(utc_date(created).alias("day"), F.col("post.Lang").alias("Lang"))
        .agg(F.count(F.lit(1)).alias("posts"))
        .select("day", "Lang", "posts", F.coalesce(F.col("Lang") == lang, F.lit(False)).alias("kept"))
    )
