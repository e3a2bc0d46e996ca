"""How many users can be reached within a number of interactions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kicau.operators.graph import named_pairs, simple_arcs
from kicau.session import new_run_dir

# A full sketch has 2 to this power registers of one byte, and a standard error of 3.3% before it is scaled.
PRECISION = 10
# Smaller sets are held name by name, so their number is all but exact.
LISTED = 3 * 2**PRECISION // 32
# Of the users whose reach is also counted exactly, each has one bit in one of these columns.
MASKS = [f"from_{k}" for k in range(4)]


def neighbourhood_sizes(edges: DataFrame, max_hops: int = 10) -> DataFrame:
    """For each user and number of hops from 1 to ``max_hops``: the other users that a directed path of at most so many edges leads to.

    Each user has a distinct-count sketch of whom it reaches, itself included. In every round it takes in the sketches of
    those it points at, so a round moves about 1 KB for each arc at most, however many users lie behind it.

    Users who reach much the same people have much the same error, which doesn't cancel out in a sum. So the reach of 256 users is
    counted exactly as well, and all estimates for a number of hops are scaled by what the sketches of these users are off.
    Sums are then right to about half a percent. Small numbers are all but exact and stay as they are.
    """
    spark = edges.sparkSession
    folder = new_run_dir(spark, "reach")
    edges = named_pairs(edges)
    simple_arcs(edges).write.parquet(f"{folder}/arcs")
    arcs = spark.read.parquet(f"{folder}/arcs")
    _some_senders(arcs).write.parquet(f"{folder}/counted")
    counted = spark.read.parquet(f"{folder}/counted")
    exact = _exact_reach(arcs, counted, folder, max_hops)
    sizes = _sketched_reach(edges, arcs, folder, max_hops)
    rows = reduce(DataFrame.union, (
        sizes[min(hops, len(sizes) - 1)].select(
            F.col("id").alias("user"), F.lit(hops).alias("hops"), F.col("users").cast("double").alias("users"),
            F.lit(exact[min(hops, len(exact) - 1)]).alias("exact"),
        )
        for hops in range(1, max_hops + 1)
    ))
    listed = F.col("users") < LISTED
    scales = rows.join(counted.select(F.col("id").alias("user")), "user").groupBy("hops", "exact").agg(
        F.sum(F.when(listed, F.col("users")).otherwise(0)).alias("small"), F.sum(F.when(~listed, F.col("users"))).alias("large")
    ).select("hops", ((F.col("exact") - F.col("small")) / F.col("large")).alias("scale"))
    rows.join(F.broadcast(scales), "hops", "left").select(
        "user", "hops", F.when(listed, F.col("users")).otherwise(F.col("users") * F.coalesce("scale", F.lit(1.0))).alias("users")
    ).write.parquet(f"{folder}/sizes")
    return spark.read.parquet(f"{folder}/sizes")


def _sketched_reach(edges: DataFrame, arcs: DataFrame, folder: str, max_hops: int) -> list[DataFrame]:
    """Per number of hops from 0: each user's estimate, and the sketches of those whom others point at.

    Each round is written to the shared work folder, so a lost executor costs one round. The list ends once nothing grows.
    """
    spark = edges.sparkSession
    ends = edges.select(F.col("Source").alias("id"), F.lit(False).alias("followed")).union(
        edges.select("Target", F.col("Source") != F.col("Target"))
    )
    # The sketch passes over empty texts, so names go in with a mark in front.
    ends.groupBy("id").agg(
        F.bool_or("followed").alias("followed"), F.hll_sketch_agg(F.concat(F.lit("@"), "id"), PRECISION).alias("reached")
    ).withColumn("users", F.lit(0).cast("long")).write.parquet(f"{folder}/hops-0")
    start = spark.read.parquet(f"{folder}/hops-0")
    sizes, total = [start], 0
    for hops in range(1, max_hops + 1):
        state = sizes[-1].where("followed")
        taken = arcs.join(state.hint("merge"), arcs["dst"] == state["id"]).select(F.col("src").alias("id"), F.lit(False), "reached")
        merged = start.select("id", "followed", "reached").union(taken).groupBy("id").agg(
            F.bool_or("followed").alias("followed"), F.hll_union_agg("reached").alias("reached")
        )
        merged.select(
            "id", "followed", F.when(F.col("followed"), F.col("reached")).alias("reached"), (F.hll_sketch_estimate("reached") - 1).alias("users")
        ).write.option("compression", "zstd").parquet(f"{folder}/hops-{hops}")
        sizes.append(spark.read.parquet(f"{folder}/hops-{hops}"))
        now = sizes[-1].agg(F.sum("users")).first()[0]
        if now == total:
            break
        total = now
    return sizes


def _some_senders(arcs: DataFrame) -> DataFrame:
    """Users who point at others, picked by a hash of their names, each with a bit of its own in one of the masks."""
    picked = arcs.select(F.col("src").alias("id")).distinct().orderBy(F.xxhash64("id"), "id").limit(64 * len(MASKS))
    numbered = picked.withColumn("n", F.row_number().over(Window.orderBy("id")) - 1)
    return numbered.select("id", *(F.expr(f"if(n div 64 = {k}, shiftleft(1L, n % 64), 0L)").alias(m) for k, m in enumerate(MASKS)))


def _exact_reach(arcs: DataFrame, counted: DataFrame, folder: str, max_hops: int) -> list[int]:
    """Per number of hops from 0: how many others the counted users reach, summed over them.

    Every user has the bits of those who reach it, and hands them on along its arcs until nothing is new.
    """
    spark = arcs.sparkSession
    bits = F.sum(sum(F.bit_count(m) for m in MASKS))
    known, totals, own = counted, [0], counted.count()
    for hops in range(1, max_hops + 1):
        told = known.join(arcs.hint("merge"), known["id"] == arcs["src"]).select(F.col("dst").alias("id"), *MASKS)
        known.union(told).groupBy("id").agg(*(F.bit_or(m).alias(m) for m in MASKS)).write.parquet(f"{folder}/known-{hops}")
        known = spark.read.parquet(f"{folder}/known-{hops}")
        totals.append((known.agg(bits).first()[0] or 0) - own)
        if totals[-1] == totals[-2]:
            break
    return totals


def connected_pairs(sizes: DataFrame, max_hops: int = 10) -> DataFrame:
    """Ordered pairs of different users within each number of hops; an estimate is never below that for fewer hops."""
    pairs = sizes.groupBy("hops").agg(F.round(F.sum("users")).alias("found"))
    every = sizes.sparkSession.range(1, max_hops + 1).select(F.col("id").cast("int").alias("hops"))
    so_far = Window.orderBy("hops").rowsBetween(Window.unboundedPreceding, 0)  # a row for each number of hops
    return every.join(pairs, "hops", "left").select("hops", F.coalesce(F.max("found").over(so_far), F.lit(0.0)).alias("pairs"))
