"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kicau.session import new_run_dir


def star_components(links: DataFrame, left: str = "left", right: str = "right") -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    Returns (node, component) for the nodes that occur in a link with another
    node. Each round hangs larger neighbours, then smaller ones, on the
    smallest node around ("large star" and "small star"), so a chain of n nodes
    ends in a few dozen rounds at most. Rounds join by sorting: broadcasts would pass through the driver each time. Rounds go on until the links stop
    changing; each is written to the shared work folder, so a lost executor costs one
    round and the lineage stays short. Links with a null end are ignored.
    """
    spark = links.sparkSession
    folder = new_run_dir(spark, "components")

    def written(rows: DataFrame, step: int) -> tuple[DataFrame, tuple]:
        rows.write.parquet(f"{folder}/{step}")
        table = spark.read.parquet(f"{folder}/{step}")
        mark = table.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        return table, tuple(mark)

    ends = links.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a <> b")
    table, mark = written(ends.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), 0)
    step = 0
    while mark[0]:
        step += 1
        table, now = written(_small_star(_large_star(table)), step)
        if now == mark:
            break
        mark = now
    return table.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        table.select("b", "b").distinct()
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the smallest node around it."""
    both = links.union(links.select("b", "a"))
    smallest = both.groupBy("a").agg(F.min("b").alias("m"))
    return (
        both.join(smallest.hint("merge"), "a")
        .where("b > a")
        .select(F.col("b").alias("a"), F.least("a", "m").alias("b"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    smallest = links.groupBy("a").agg(F.min("b").alias("m"))
    hung = links.join(smallest.hint("merge"), "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return hung.union(smallest).distinct()
