import itertools
import math
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from kicau import schemas
from kicau.operators import reach
from kicau.operators.bursts import cheapest_states, day_costs, hashtag_bursts
from kicau.operators.posts import kept_posts
from kicau.plans import core, reports
from tests.cases import payload, records_df
from tests.conftest import data_dir


def test_states_are_the_cheapest_of_all_ways():
    rng = np.random.default_rng(1)
    for _ in range(30):
        totals = rng.integers(1, 30, 7).astype(float)
        used = np.minimum(totals, rng.integers(0, 12, (4, 7)) * rng.integers(0, 2, (4, 7)))
        used[0] = totals
        used[1, 0] += used[1].sum() == 0
        start = rng.choice([0.1, math.log(7)])
        calm, burst = day_costs(used, totals)
        for row, found in enumerate(cheapest_states(calm, burst, start)):
            def cost(states):
                begins = sum(s and not (k and states[k - 1]) for k, s in enumerate(states))
                return round(sum(np.where(states, burst[row], calm[row])) + start * begins, 7), sum(states)

            assert cost(tuple(found)) == min(map(cost, itertools.product([0, 1], repeat=7)))


def test_a_made_up_burst_is_found_with_its_days(spark):
    # Made-up posts: ten a day for forty days; #Banjir once a day, but eight times on days 20 to 23.
    day = 86_400_000
    values = []
    for k in range(40):
        for n in range(10):
            tagged = n < (8 if 20 <= k <= 23 else k % 2)
            values.append(payload(Id=f"{k}-{n}", CreatedAt=1_700_006_400_000 + k * day, Text="halo #Banjir #2024" if tagged else "halo"))
    rows = hashtag_bursts(kept_posts(records_df(spark, values + values[:50]))).collect()
    assert [(r.hashtag, (r.last_day - r.first_day).days, r.posts) for r in rows] == [("banjir", 3, 32)] and rows[0].weight > math.log(40)


def test_bursts_of_a_year(spark):
    found = reports.hashtag_bursts(spark, data_dir("sf0.01")).collect()
    assert found and all(r.first_day <= r.last_day and r.weight > 0 for r in found)
    by_tag = defaultdict(list)
    for r in found:
        by_tag[r.hashtag].append((r.first_day, r.last_day))
    for spans in by_tag.values():
        assert all(b[0] - a[1] >= timedelta(days=1) for a, b in itertools.pairwise(sorted(spans)))
    assert hashtag_bursts(kept_posts(spark.createDataFrame([], schemas.RECORDS))).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_connected_pairs_are_within_five_percent(spark, folder):
    edges = core.build_edges(spark, data_dir(folder))
    follows = defaultdict(set)
    for r in edges.collect():
        if r.Source is not None and r.Target is not None:
            follows[r.Source].add(r.Target)
    exact = Counter()
    for user in follows:
        seen, front = {user}, {user}
        for hops in range(1, 11):
            front = {b for a in front for b in follows.get(a, ())} - seen
            seen |= front
            exact[hops] += len(seen) - 1
    found = {r.hops: r.pairs for r in reach.connected_pairs(reach.neighbourhood_sizes(edges)).collect()}
    assert set(found) == set(range(1, 11))
    assert all(abs(found[h] - exact[h]) <= 0.05 * exact[h] for h in found)
    assert all(found[h] <= found[h + 1] for h in range(1, 10))


def test_a_graph_without_users(spark):
    found = reach.connected_pairs(reach.neighbourhood_sizes(spark.createDataFrame([(None, "a")], "Source string, Target string"), 3), 3)
    assert {(r.hops, r.pairs) for r in found.collect()} == {(1, 0), (2, 0), (3, 0)}


def test_sums_are_precise_though_sketches_stay_small(spark, tmp_path, monkeypatch):
    # A made-up graph in which most users reach most others, so that all their sketches are off in the same way.
    rng = np.random.default_rng(3)
    users = 3000
    arcs = [(a, int(b)) for a in range(users) for b in rng.integers(0, users, 1 + a % 3)]
    reached = np.eye(users, dtype=bool)
    exact = []
    for _ in range(10):
        further = reached.copy()
        for a, b in arcs:
            further[a] |= reached[b]
        reached = further
        exact.append(int(reached.sum()) - users)
    monkeypatch.setattr(reach, "new_run_dir", lambda _, name: f"{tmp_path}/{name}")
    edges = spark.createDataFrame([(f"u{a}", f"u{b}") for a, b in arcs], "Source string, Target string")
    sizes = reach.neighbourhood_sizes(edges)
    assert sizes.count() == 10 * users
    found = [r.pairs for r in reach.connected_pairs(sizes).orderBy("hops").collect()]
    assert found == pytest.approx(exact, rel=0.01)
    assert spark.read.parquet(f"{tmp_path}/reach/hops-9").selectExpr("max(length(reached))").first()[0] < 1100


def test_an_empty_name_is_a_user_like_others(spark):
    edges = spark.createDataFrame([("a", ""), ("", "b"), ("b", "b"), ("a", "")], "Source string, Target string")
    found = reach.connected_pairs(reach.neighbourhood_sizes(edges, 3), 3)
    assert {(r.hops, r.pairs) for r in found.collect()} == {(1, 2), (2, 3), (3, 3)}
