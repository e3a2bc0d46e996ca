"""Approximate summaries with mergeable sketches.

HyperLogLog++ (``approx_count_distinct``) and the Greenwald-Khanna quantile
summary (``percentile_approx``) are partial aggregates: each task builds a
small sketch of its rows, and sketches merge after the shuffle, so the
figures do not depend on how the input was split and memory stays bounded
per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kicau.functions.time import utc_date
from kicau.operators.activity import named_edges

# Relative standard deviation of the distinct-count sketches. 1% keeps a
# 5% error bound about five standard deviations away.
DISTINCT_RSD = 0.01
# Accuracy of the quantile summary: rank error at most 1/accuracy.
QUANTILE_ACCURACY = 10_000


def distinct_authors_daily(kept: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct authors per UTC day of creation."""
    return (
        kept.where(F.col("ScreenName").isNotNull() & F.col("CreatedAt").isNotNull())
        .groupBy(utc_date(F.col("CreatedAt")).alias("day"))
        .agg(F.approx_count_distinct("ScreenName", rsd).cast("double").alias("authors"))
    )


def distinct_targets_per_source(edges: DataFrame, precision: int = 14) -> DataFrame:
    """Estimated distinct targets of every source; a source with few targets keeps a small sketch.

    The sketch passes over empty texts, so names go in with a mark in front.
    """
    return named_edges(edges).groupBy("Source").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("@"), "Target"), precision)).cast("double").alias("est_targets")
    )


def follower_quantiles(profiles: DataFrame, qs=(0.5, 0.9, 0.99), accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median and upper percentiles of follower counts, one value per account."""
    vals = profiles.where(F.col("FollowersCount").isNotNull())
    row = vals.agg(
        F.percentile_approx("FollowersCount", list(qs), accuracy).alias("v"),
        F.count(F.lit(1)).alias("n"),
    )
    return row.select(
        F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("value"))),
        F.col("n").alias("accounts"),
    ).select(F.col("q").cast("double").alias("q"), F.col("value").cast("double").alias("value"), "accounts")


def heavy_targets(edges: DataFrame, share: float = 0.01, tracked: int = 100_000) -> DataFrame:
    """Targets receiving at least ``share`` of all interactions, with estimated counts.

    One pass with a frequent-items sketch of ``tracked`` counters at most. A count is off by a few
    parts in ``tracked`` of all interactions, far less than the share that is asked for.
    """
    top = edges.where(F.col("Target").isNotNull()).agg(
        F.expr(f"approx_top_k(Target, {int(2 / share)}, {tracked})").alias("top"), F.count(F.lit(1)).alias("total")
    )
    return top.select("total", F.inline("top")).where(F.col("count") >= F.lit(0.99 * share) * F.col("total")).select(
        F.col("item").alias("Target"), F.col("count").cast("double").alias("est_edges")
    )


def sample_records(records: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each record with probability ``fraction``, drawn by a hash of its position and the seed.

    A record gives at most one edge, so this samples the edges before anything is decoded, and the
    sample doesn't depend on how the files are split.
    """
    draw = F.pmod(F.xxhash64("topic", "partition", "offset", F.lit(seed)), F.lit(1 << 40))
    return records.where(draw < F.lit(int(fraction * (1 << 40))))
