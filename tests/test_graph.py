"""Graph jobs against plain-Python versions of the same definitions."""

import math
from collections import defaultdict

import pytest

from kicau.operators import graph
from kicau.plans import core
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def edges(spark):
    return core.build_edges(spark, data_dir("sf0.01")).cache()


@pytest.fixture(scope="module")
def named(edges):
    return [(r.Source, r.Target) for r in edges.collect() if r.Source is not None and r.Target is not None]


def _vertices(named):
    return {x for e in named for x in e}


def _adj(named):
    adj = defaultdict(set)
    for a, b in named:
        if a != b:
            adj[a].add(b)
            adj[b].add(a)
    return adj


def test_pagerank(edges, named):
    vs = sorted(_vertices(named))
    n = len(vs)
    w = defaultdict(float)
    for a, b in named:
        if a != b:
            w[(a, b)] += 1
    out = defaultdict(float)
    for (a, _), x in w.items():
        out[a] += x
    pr = {v: 1.0 / n for v in vs}
    for _ in range(500):
        dangling = sum(pr[v] for v in vs if out[v] == 0)
        new = {v: 0.15 / n + 0.85 * dangling / n for v in vs}
        for (a, b), x in w.items():
            new[b] += 0.85 * pr[a] * x / out[a]
        pr = new
    got = {r.user: r.pagerank for r in graph.pagerank(edges).collect()}
    assert set(got) == set(vs)
    assert abs(sum(got.values()) - 1.0) < 1e-6
    assert max(abs(got[v] - pr[v]) / pr[v] for v in vs) < 1e-3


def _components(vs, neighbours):
    comp = {}
    for v in sorted(vs):
        if v in comp:
            continue
        stack, members = [v], {v}
        while stack:
            x = stack.pop()
            for y in neighbours(x):
                if y not in members:
                    members.add(y)
                    stack.append(y)
        for m in members:
            comp[m] = (min(members), len(members))
    return comp


def test_connected_components(edges, named):
    adj = _adj(named)
    want = _components(_vertices(named), lambda x: adj[x])
    got = {r.user: (r.component, r.component_size) for r in graph.connected_components(edges).collect()}
    assert got == want


def _reach(start, succ):
    seen, stack = {start}, [start]
    while stack:
        x = stack.pop()
        for y in succ[x]:
            if y not in seen:
                seen.add(y)
                stack.append(y)
    return seen


def test_strongly_connected_components(edges, named):
    succ, pred = defaultdict(set), defaultdict(set)
    for a, b in named:
        succ[a].add(b)
        pred[b].add(a)
    want = {}
    for v in _vertices(named):
        members = _reach(v, succ) & _reach(v, pred)
        want[v] = (min(members), len(members))
    got = {r.user: (r.component, r.component_size) for r in graph.strongly_connected_components(edges).collect()}
    assert got == want


def test_label_propagation(edges, named):
    w = defaultdict(int)
    for a, b in named:
        if a != b:
            w[tuple(sorted((a, b)))] += 1
    nb = defaultdict(list)
    for (a, b), x in w.items():
        nb[a].append((b, x))
        nb[b].append((a, x))
    label = {v: v for v in _vertices(named)}
    for _ in range(5):
        new = {}
        for v in label:
            if not nb[v]:
                new[v] = label[v]
                continue
            score = defaultdict(int)
            for u, x in nb[v]:
                score[label[u]] += x
            new[v] = min(score, key=lambda lab: (-score[lab], lab))
        label = new
    got = {r.user: r.community for r in graph.label_propagation(edges).collect()}
    assert got == label


def test_triangles_and_cores(edges, named):
    adj = _adj(named)
    vs = _vertices(named)
    tri = {v: sum(1 for a in adj[v] for b in adj[v] if a < b and b in adj[a]) for v in vs}
    got = {r.user: (r.degree, r.triangles) for r in graph.triangle_count(edges).collect()}
    assert got == {v: (len(adj[v]), tri[v]) for v in vs}
    # Peeling for core numbers.
    deg = {v: len(adj[v]) for v in vs}
    core, left, k = {}, set(vs), 0
    while left:
        k = max(k, min(deg[v] for v in left))
        peel = [v for v in left if deg[v] <= k]
        while peel:
            v = peel.pop()
            if v not in left:
                continue
            left.discard(v)
            core[v] = k
            for u in adj[v]:
                if u in left:
                    deg[u] -= 1
                    if deg[u] <= k:
                        peel.append(u)
    got_core = {r.user: r.core for r in graph.k_core(edges).collect()}
    assert got_core == core


def test_hops_and_two_hop(edges, named):
    succ = defaultdict(set)
    for a, b in named:
        if a != b:
            succ[a].add(b)
    start = graph.most_active_source(edges)
    dist, frontier = {start: 0}, [start]
    while frontier:
        nxt = []
        for x in frontier:
            for y in succ[x]:
                if y not in dist:
                    dist[y] = dist[x] + 1
                    nxt.append(y)
        frontier = nxt
    got = {r.user: r.hops for r in graph.hops_from(edges, start).collect()}
    assert got == dist
    assert graph.hops_from(edges, "no such user").count() == 0
    want2 = {}
    for v in _vertices(named):
        two = set(succ[v]) | {z for y in succ[v] for z in succ[y]}
        two.discard(v)
        want2[v] = (len(succ[v]), len(two))
    got2 = {r.user: (r.one_hop, r.two_hop) for r in graph.two_hop_reach(edges).collect()}
    assert got2 == want2


def test_hits(edges, named):
    _check_hits(edges, named)


def test_hits_of_users_far_from_the_centre(spark):
    """A chain that leads away from a dense centre, with ever smaller scores."""
    named = [(f"a{i}", f"b{j}") for i in range(7) for j in range(7)]
    named += [(f"a{k + 6}", f"b{k + 7}") for k in range(6)] + [(f"a{k + 7}", f"b{k + 7}") for k in range(6)]
    _check_hits(spark.createDataFrame(named, "Source string, Target string"), named)


def _check_hits(edges, named):
    arcs = {(a, b) for a, b in named if a != b}
    vs = sorted(_vertices(named))
    hub = {v: 1.0 for v in vs}
    for _ in range(2000):
        auth = {v: 0.0 for v in vs}
        for a, b in arcs:
            auth[b] += hub[a]
        na = math.sqrt(sum(x * x for x in auth.values())) or 1.0
        auth = {v: x / na for v, x in auth.items()}
        hub = {v: 0.0 for v in vs}
        for a, b in arcs:
            hub[a] += auth[b]
        nh = math.sqrt(sum(x * x for x in hub.values())) or 1.0
        hub = {v: x / nh for v, x in hub.items()}
    got = {r.user: (r.hub, r.authority) for r in graph.hits(edges).collect()}
    for v in vs:
        for g, w in zip(got[v], (hub[v], auth[v])):
            assert (w < 1e-9 and g < 2e-9) or abs(g - w) / w < 1e-3


def _ends_of_walks(named, start):
    """Influence by stepping through all walks until next to nothing is left of them."""
    weights = defaultdict(lambda: defaultdict(float))
    for a, b in named:
        if a != b:
            weights[a][b] += 1
    ended, now = defaultdict(float), {start: 1.0}
    for _ in range(400):
        after = defaultdict(float)
        for user, mass in now.items():
            ended[user] += 0.15 * mass
            out = weights.get(user) or {start: 1.0}
            for other, w in out.items():
                after[other] += 0.85 * mass * w / sum(out.values())
        now = after
    return ended


def test_influence(spark, edges, named):
    most = defaultdict(int)
    for a, b in named:
        most[a] += a != b
    start = min(most, key=lambda u: (-most[u], u))
    exact = _ends_of_walks(named, start)
    found = {r.user: r.influence for r in graph.influence(edges).collect()}
    assert {u for u, x in exact.items() if x > 1.01e-5} <= set(found) <= {u for u, x in exact.items() if x > 0.99e-5}
    assert all(math.isclose(x, exact[u], rel_tol=0.01) for u, x in found.items())


def test_influence_in_small_graphs(spark):
    table = spark.createDataFrame([("a", "b"), ("c", "c"), ("d", "a")], "Source string, Target string")
    found = {r.user: r.influence for r in graph.influence(table, "a").collect()}
    assert found == pytest.approx({"a": 0.15 / 0.2775, "b": 1 - 0.15 / 0.2775}, rel=0.01)
    assert {r.user: r.influence for r in graph.influence(table, "c").collect()} == {"c": 1.0}
    assert graph.influence(table, "nobody").count() == 0
    assert graph.influence(table.limit(0)).count() == 0


@pytest.mark.parametrize("job", [graph.k_core, graph.hits, graph.pagerank, graph.influence, graph.strongly_connected_components, graph.label_propagation])
def test_rounds_join_without_broadcasts(spark, monkeypatch, capsys, job):
    """Broadcasts would pass the users through the driver in every round."""
    settle = graph._Steps.settle
    monkeypatch.setattr(graph._Steps, "settle", lambda steps, state: state.explain() or settle(steps, state))
    links = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("c", "d")], "Source string, Target string")
    assert {r.user for r in job(links).collect()} == set("abcd")
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "Broadcast" not in plans
