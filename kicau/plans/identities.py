"""Interaction graphs between accounts instead of names, each (spark, folder) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kicau import schemas
from kicau.operators import identities
from kicau.operators.graph_tables import interactions
from kicau.operators.posts import kept_posts
from kicau.plans import core
from kicau.plans.tables import table_path
from kicau.session import new_run_dir


def account_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Write the weighted edges between account ids and the accounts beside them; returns the accounts."""
    run = new_run_dir(spark, "account_graph")
    edges = identities.account_edges(identities.edges_with_ids(interactions(core.kept(spark, folder))))
    edges.write.parquet(f"{run}/edges")
    identities.accounts(spark.read.parquet(f"{run}/edges")).write.parquet(f"{run}/accounts")
    return spark.read.parquet(f"{run}/accounts")


def account_name_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Write every edge of the year with the accounts behind its names; returns the names that accounts took over."""
    run = new_run_dir(spark, "name_changes")
    records = spark.read.schema(schemas.RECORDS).parquet(table_path(folder, "year_records"))
    identities.edges_with_ids(interactions(kept_posts(records))).where("CreatedAt is not null").write.parquet(f"{run}/edges")
    edges = spark.read.parquet(f"{run}/edges")
    identities.name_holders(edges).write.parquet(f"{run}/held_edges")
    return identities.shared_names(edges, spark.read.parquet(f"{run}/held_edges"))
