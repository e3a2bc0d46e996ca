"""The growth of the graph's groups against union-find over all edges of every day."""

import random
from datetime import date, timedelta

from kicau.operators import growth
from kicau.operators.graph import connected_components
from kicau.plans import core
from tests.conftest import data_dir

SCHEMA = "Source string, Target string, Interaction string, Year string, Month string, Day string"


def _by_day(edges):
    """day, users, components, largest, joined."""
    out, before = [], []
    for day in sorted({d for *_, d in edges}):
        group = {}
        for a, b, d in edges:
            if d <= day:
                one, two = group.setdefault(a, {a}), group.setdefault(b, {b})
                if one is not two:
                    one |= two
                    group.update(dict.fromkeys(two, one))
        now = {id(g): g for g in group.values()}.values()
        old = set().union(*before)
        out.append((day, len(group), len(now), max(map(len, now)), len(before) - sum(bool(g & old) for g in now)))
        before = [set(g) for g in now]
    return out


def _table(spark, edges):
    return spark.createDataFrame([(a, b, "reply", f"{d:%Y}", f"{d:%m}", f"{d:%d}") for a, b, d in edges], SCHEMA)


def _found(history):
    return [tuple(r) for r in growth.growth_by_day(history).orderBy("day").collect()]


def test_parts_in_any_order_equal_one_build(spark):
    rng = random.Random(1)
    # Sparse, so that groups keep joining on all days; with self-links and repeated edges.
    edges = [(f"u{rng.randrange(60)}", f"u{rng.randrange(60)}", date(2026, 1, 1) + timedelta(rng.randrange(6))) for _ in range(50)]
    edges += edges[:5] + [("z", "z", date(2025, 12, 1)), ("u1", "u1", date(2026, 3, 1))]
    expected = _by_day(edges)
    assert _found(growth.history_of_edges(_table(spark, edges))) == expected
    rng.shuffle(edges)
    parts = [growth.history_of_edges(_table(spark, edges[k::3])) for k in range(3)]
    merged = growth.merge_histories(parts[2].union(growth.merge_histories(parts[1].union(parts[0]))))
    assert _found(merged) == expected


def test_a_chain_that_joins_from_its_end(spark):
    edges = [(f"{k:02}", f"{k + 1:02}", date(2026, 1, 1) + timedelta(7 - k)) for k in range(8)]
    assert _found(growth.history_of_edges(_table(spark, edges))) == _by_day(edges)


def test_edges_without_a_name_or_day_and_no_edges(spark):
    rows = spark.createDataFrame([("a", None, "reply", "2026", "01", "01"), ("a", "b", "reply", None, None, None)], SCHEMA)
    assert _found(growth.history_of_edges(rows)) == []


def test_last_day_agrees_with_connected_components(spark):
    edges = core.build_edges(spark, data_dir()).where("Year is not null").cache()
    groups = connected_components(edges).collect()
    last = _found(growth.history_of_edges(edges))[-1]
    assert last[1:4] == (len(groups), len({r.component for r in groups}), max(r.component_size for r in groups))
