"""The Spark graph tables and edge aggregations against plain-SQL statements run by DuckDB."""

import collections

import duckdb
import pytest

from kicau.plans import core
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("table", ["edges", "nodes"])
def test_graph_tables_match_their_sql(spark, folder, table):
    path = data_dir(folder)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW tweet_records AS SELECT * FROM '{path}/tweet_records.parquet'")
    sql = core.BUILD_EDGES_SQL if table == "edges" else core.BUILD_NODES_SQL
    job = core.build_edges if table == "edges" else core.build_nodes
    want = collections.Counter(con.execute(sql).fetchall())
    got = collections.Counter(tuple(r) for r in job(spark, path).collect())
    assert got == want


@pytest.mark.parametrize("name,sql", [
    ("edge_weights", "EDGE_WEIGHTS_SQL"), ("user_degrees", "USER_DEGREES_SQL"),
    ("reciprocal_pairs", "RECIPROCAL_PAIRS_SQL"), ("daily_interaction_counts", "DAILY_INTERACTION_COUNTS_SQL"),
    ("classify_interactions", "CLASSIFY_INTERACTIONS_SQL"), ("verified_share_daily", "VERIFIED_SHARE_DAILY_SQL"),
    ("user_interaction_summary", "USER_INTERACTION_SUMMARY_SQL"), ("mention_edges", "MENTION_EDGES_SQL"),
    ("filter_language", "FILTER_LANGUAGE_SQL"), ("date_parts", "DATE_PARTS_SQL"),
    ("extract_mentions", "EXTRACT_MENTIONS_SQL"), ("resolve_targets", "RESOLVE_TARGETS_SQL"),
    ("validate_posts", "VALIDATE_POSTS_SQL"), ("language_mix", "LANGUAGE_MIX_SQL"),
    ("topic_volume", "TOPIC_VOLUME_SQL"), ("dedupe_redeliveries", "DEDUPE_REDELIVERIES_SQL"),
    ("late_arrivals", "LATE_ARRIVALS_SQL"), ("embedded_originals", "EMBEDDED_ORIGINALS_SQL"),
    ("top_retweeted_originals", "TOP_RETWEETED_ORIGINALS_SQL"),
])
def test_edge_aggregations_match_their_sql(spark, name, sql):
    from kicau.plans import analytics

    path = data_dir("sf0.01")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW tweet_records AS SELECT * FROM '{path}/tweet_records.parquet'")
    want = collections.Counter(con.execute(getattr(analytics, sql, None) or getattr(core, sql)).fetchall())
    job = getattr(core, name) if name in core.__all__ else getattr(analytics, name)
    got = collections.Counter(tuple(r) for r in job(spark, path).collect())
    assert got == want
