"""Graph, sketch and model jobs over the edge table and the accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kicau.operators import accounts, approx, classifier, graph, growth, reach
from kicau.operators.graph_tables import build_edges
from kicau.operators.posts import kept_posts
from kicau.plans import core
from kicau.plans.analytics import streamed
from kicau.plans.ingest import record_stream
from kicau.plans.tables import account_reviews, records


def pagerank_users(spark: SparkSession, folder: str) -> DataFrame:
    return graph.pagerank(core.build_edges(spark, folder))


def connected_components(spark: SparkSession, folder: str) -> DataFrame:
    return graph.connected_components(core.build_edges(spark, folder))


def component_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the history of the graph's groups up to date as records arrive, and count the groups of every day."""
    return growth_of(spark, record_stream(spark, folder))


def growth_of(spark: SparkSession, records: DataFrame) -> DataFrame:
    edges = build_edges(kept_posts(records))
    return growth.growth_by_day(streamed(spark, "growth", edges, growth.history_of_edges, growth.merge_histories))


def strongly_connected_components(spark: SparkSession, folder: str) -> DataFrame:
    return graph.strongly_connected_components(core.build_edges(spark, folder))


def label_propagation_communities(spark: SparkSession, folder: str) -> DataFrame:
    return graph.label_propagation(core.build_edges(spark, folder), rounds=5)


def triangle_count(spark: SparkSession, folder: str) -> DataFrame:
    return graph.triangle_count(core.build_edges(spark, folder))


def k_core_decomposition(spark: SparkSession, folder: str) -> DataFrame:
    return graph.k_core(core.build_edges(spark, folder))


def hops_from_account(spark: SparkSession, folder: str, start: str | None = None) -> DataFrame:
    """Reachability from ``start``; by default from the account that started the most edges."""
    edges = core.build_edges(spark, folder)
    start = start if start is not None else graph.most_active_source(edges)
    return graph.hops_from(edges, start or "")


def hits_scores(spark: SparkSession, folder: str) -> DataFrame:
    return graph.hits(core.build_edges(spark, folder))


def influence_around_account(spark: SparkSession, folder: str, start: str | None = None, least: float = 1e-5) -> DataFrame:
    """Where walks from ``start`` end; by default from the user who started the most interactions with others."""
    return graph.influence(core.build_edges(spark, folder), start, least)


def two_hop_reach(spark: SparkSession, folder: str) -> DataFrame:
    return graph.two_hop_reach(core.build_edges(spark, folder))


def interaction_link_prediction(spark: SparkSession, folder: str) -> DataFrame:
    return graph.reciprocity_candidates(core.build_edges(spark, folder))


def approx_distinct_authors_daily(spark: SparkSession, folder: str) -> DataFrame:
    return approx.distinct_authors_daily(core.kept(spark, folder))


def approx_distinct_targets_per_source(spark: SparkSession, folder: str) -> DataFrame:
    return approx.distinct_targets_per_source(core.build_edges(spark, folder))


def approx_follower_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    profiles = accounts.latest_profiles(accounts.profile_state(core.kept(spark, folder)))
    return approx.follower_quantiles(profiles)


def approx_top_targets(spark: SparkSession, folder: str) -> DataFrame:
    return approx.heavy_targets(core.build_edges(spark, folder))


def sampled_edges(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    return build_edges(kept_posts(approx.sample_records(records(spark, folder), fraction, seed)))


def bot_account_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each posting account is automated, learned from review verdicts."""
    features = classifier.account_features(core.posts(spark, folder))
    labels = classifier.labels_from_verdicts(accounts.current_verdicts(account_reviews(spark, folder)))
    return classifier.score_accounts(features, labels)


def separation_degrees(spark: SparkSession, folder: str, max_hops: int = 10) -> DataFrame:
    """Estimate how many pairs of users are connected within each number of interactions; also writes each user's reach."""
    return reach.connected_pairs(reach.neighbourhood_sizes(core.build_edges(spark, folder), max_hops), max_hops)


__all__ = [
    "pagerank_users", "connected_components", "component_growth", "influence_around_account", "strongly_connected_components",
    "label_propagation_communities", "triangle_count", "k_core_decomposition", "hops_from_account",
    "hits_scores", "two_hop_reach", "interaction_link_prediction", "approx_distinct_authors_daily",
    "approx_distinct_targets_per_source", "approx_follower_quantiles", "approx_top_targets",
    "sampled_edges", "separation_degrees", "bot_account_classifier",
]
