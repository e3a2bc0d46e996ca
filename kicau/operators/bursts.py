"""Periods of unusually frequent use of a hashtag, by a model with a calm and a bursting state."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kicau.functions.time import utc_date
from kicau.operators.campaigns import LETTER, hashtags

FOUND = "hashtag string, first_day date, last_day date, posts long, weight double"
SAME = 1e-9


def hashtag_bursts(kept: DataFrame) -> DataFrame:
    """Runs of days on which a hashtag was used far more than usual.

    Each day of a hashtag is calm or bursting. Calm days use it at its overall rate, bursting ones at twice that (at high rates:
    halfway to all posts). Of all ways to label the days, the one that explains the posts best holds, when each start of a burst costs
    the logarithm of the number of days; of equal ones, that with the fewest bursting days. ``weight`` says how much better the
    burst explains its days than calm does.

    Posts are counted by hashtag and day in Spark. The days themselves, one number for each, pass through the Spark driver.
    """
    posts = kept.where("TweetId is not null and Text is not null and CreatedAt is not null").select(
        utc_date(F.col("CreatedAt")).alias("day"), "TweetId", hashtags().alias("tags")
    )
    days = posts.groupBy("day").agg(F.count_distinct("TweetId").alias("posts")).orderBy("day").collect()
    used = posts.select("day", "TweetId", F.explode("tags").alias("hashtag")).where(F.col("hashtag").rlike(LETTER)).distinct()
    by_day = used.groupBy("hashtag", "day").agg(F.count("*").alias("posts"))
    uses = by_day.groupBy("hashtag").agg(F.collect_list(F.datediff("day", F.lit(date(1970, 1, 1)))).alias("days"), F.collect_list("posts").alias("posts"))
    numbers = np.array([(d.day - date(1970, 1, 1)).days for d in days], np.int64)
    totals = np.array([d.posts for d in days], np.float64)
    return uses.mapInPandas(lambda batches: _bursts(batches, numbers, totals), FOUND)


def _bursts(batches: Iterator[pd.DataFrame], days: np.ndarray, totals: np.ndarray) -> Iterator[pd.DataFrame]:
    for batch in batches:
        used = np.zeros((len(batch), len(days)))
        for row, (at, posts) in enumerate(zip(batch["days"], batch["posts"], strict=True)):
            used[row, np.searchsorted(days, at)] = posts
        calm, burst = day_costs(used, totals)
        found = []
        for row, state in enumerate(cheapest_states(calm, burst, np.log(len(days)))):
            edges = np.flatnonzero(np.diff(np.concatenate([[0], state, [0]])))
            for first, end in zip(edges[::2], edges[1::2], strict=True):
                span = slice(first, end)
                found.append((
                    batch["hashtag"].iloc[row], *(date(1970, 1, 1) + timedelta(int(days[k])) for k in (first, end - 1)),
                    int(used[row, span].sum()), float((calm - burst)[row, span].sum()),
                ))
        yield pd.DataFrame(found, columns=["hashtag", "first_day", "last_day", "posts", "weight"])


def day_costs(used: np.ndarray, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What each day costs a hashtag (a row) in either state: minus the log likelihood of its posts."""
    usual = used.sum(1, keepdims=True) / totals.sum()

    def cost(rate: np.ndarray) -> np.ndarray:
        log = lambda share, count: np.where(count > 0, count * np.log(np.where(share > 0, share, 1)), 0)
        return -(log(rate, used) + log(1 - rate, totals - used))

    return cost(usual), cost(np.minimum(2 * usual, (1 + usual) / 2))


def cheapest_states(calm: np.ndarray, burst: np.ndarray, start: float) -> np.ndarray:
    """The cheapest row of states for each row of costs: 1 in a burst, which costs ``start`` more to begin."""
    rows, days = calm.shape
    costs = np.stack([calm[:, 0], burst[:, 0] + start])
    bursting = np.stack([np.zeros(rows), np.ones(rows)])
    came_from = np.zeros((days, 2, rows), np.int8)
    for day in range(1, days):
        new_costs, new_bursting = np.empty_like(costs), np.empty_like(bursting)
        for state, own in enumerate((calm[:, day], burst[:, day])):
            ways = costs + np.array([[start if state else 0], [0]])
            from_burst = _better(ways[1], bursting[1], ways[0], bursting[0])
            came_from[day, state] = from_burst
            new_costs[state] = np.where(from_burst, ways[1], ways[0]) + own
            new_bursting[state] = np.where(from_burst, bursting[1], bursting[0]) + state
        costs, bursting = new_costs, new_bursting
    states = np.zeros((rows, days), np.int8)
    states[:, -1] = _better(costs[1], bursting[1], costs[0], bursting[0])
    for day in range(days - 1, 0, -1):
        states[:, day - 1] = came_from[day, states[:, day], np.arange(rows)]
    return states


def _better(cost: np.ndarray, bursting: np.ndarray, other: np.ndarray, other_bursting: np.ndarray) -> np.ndarray:
    return (cost < other - SAME) | ((cost <= other + SAME) & (bursting < other_bursting))
