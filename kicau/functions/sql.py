"""The post rules as SQL functions, so SQL over flat posts can call them by name.

``getInteraction``, ``getMention``, ``getObject`` and ``getPartition`` are SQL
(not Python) functions: Spark inlines their bodies, so they run as built-in
expressions in batch and streaming queries alike. Each body states the same
rule as the column expression in ``kicau.functions.rules``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

INTERACTION_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION getInteraction(
  reply_name STRING, retweet BOOLEAN, quote BOOLEAN)
RETURNS STRING
RETURN CASE
  WHEN retweet IS NULL THEN NULL
  WHEN reply_name IS NOT NULL THEN 'reply'
  WHEN retweet THEN 'retweet'
  WHEN quote THEN 'quote'
  ELSE 'tweet'
END
"""

MENTION_SQL = r"""
CREATE OR REPLACE TEMPORARY FUNCTION getMention(text STRING)
RETURNS STRING
RETURN get(split(regexp_replace(substring_index(text, ':', 1), '@+\\z', ''), '@'), 1)
"""

OBJECT_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION getObject(
  created STRING, id STRING, text STRING, reply_name STRING,
  retweet_count INT, favorite_count INT, retweet BOOLEAN, lang STRING,
  screen_name STRING, followers INT, friends INT, favourites INT,
  statuses INT, verified BOOLEAN)
RETURNS ARRAY<STRING>
RETURN CASE
  WHEN retweet_count IS NULL OR favorite_count IS NULL OR retweet IS NULL
    OR followers IS NULL OR friends IS NULL OR favourites IS NULL
    OR statuses IS NULL OR verified IS NULL THEN NULL
  ELSE array(created, id, text, reply_name, CAST(retweet_count AS STRING),
    CAST(favorite_count AS STRING), CAST(retweet AS STRING), lang, screen_name,
    CAST(followers AS STRING), CAST(friends AS STRING),
    CAST(favourites AS STRING), CAST(statuses AS STRING),
    CAST(verified AS STRING))
END
"""

PARTITION_SQL = r"""
CREATE OR REPLACE TEMPORARY FUNCTION getPartition(ts STRING)
RETURNS ARRAY<STRING>
RETURN CASE
  WHEN ts RLIKE '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\\z'
    THEN array(left(ts, 4), substring(ts, 6, 2), substring(ts, 9, 2))
END
"""

FUNCTIONS = {
    "getInteraction": INTERACTION_SQL,
    "getMention": MENTION_SQL,
    "getObject": OBJECT_SQL,
    "getPartition": PARTITION_SQL,
}


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Register the four rule functions as temporary SQL functions of this session."""
    for statement in FUNCTIONS.values():
        spark.sql(statement)
    return list(FUNCTIONS)
