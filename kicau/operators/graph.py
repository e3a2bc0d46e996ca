"""Graph analyses over the edge table, as iterative DataFrame jobs.

Vertices are user names (exact text); arcs come from edges whose Source and
Target are both known. Every algorithm first writes the named (Source,
Target) pairs once, so the records are decoded a single time, and then loops
over joins and groupings on vertex-keyed DataFrames.

Iteration state is written to the session's shared work folder after every
step and read back for the step's convergence aggregate (a count or a maximum:
the only thing that reaches the driver). Lineage therefore stays one step
long, and a lost executor costs at most that step.

Rounds join by sorting (``hint("merge")``). Left alone, Spark would broadcast
the smaller side for as long as it takes that for small, which passes it through the driver in
every round; over many rounds that adds up to far more than the graph.

Hot vertices (an account everyone retweets) would skew the per-vertex
groupings; all of them aggregate with partial (map-side) combining, and
triangle listing orients edges from lower to higher degree so that a hub
never has to pair up its own neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kicau.operators.activity import named_edges
from kicau.operators.components import star_components
from kicau.session import new_run_dir, work_root


def _cut(df: DataFrame) -> DataFrame:
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


class _Steps:
    """Iteration state, written after every step."""

    def __init__(self, spark: SparkSession):
        self.folder = new_run_dir(spark, "steps")
        self.done = 0

    def settle(self, state: DataFrame) -> DataFrame:
        """Compute a step's state once and read it back."""
        self.done += 1
        path = f"{self.folder}/{self.done}"
        state.write.parquet(path)
        return state.sparkSession.read.schema(state.schema).parquet(path)


def named_pairs(edges: DataFrame) -> DataFrame:
    """Source and Target of every edge with both names, written once."""
    return _cut(named_edges(edges).select("Source", "Target"))


def vertices(edges: DataFrame) -> DataFrame:
    """Every name appearing as Source or Target of a named edge."""
    e = named_edges(edges)
    return e.select(F.col("Source").alias("id")).union(e.select(F.col("Target").alias("id"))).distinct()


def weighted_arcs(edges: DataFrame) -> DataFrame:
    """Directed arcs src -> dst with the number of edges, self-loops dropped."""
    return (
        named_edges(edges).where(F.col("Source") != F.col("Target"))
        .groupBy(F.col("Source").alias("src"), F.col("Target").alias("dst"))
        .agg(F.count(F.lit(1)).alias("w"))
    )


def simple_arcs(edges: DataFrame) -> DataFrame:
    """Distinct directed arcs src -> dst, self-loops dropped."""
    return weighted_arcs(edges).select("src", "dst")


def undirected_pairs(edges: DataFrame) -> DataFrame:
    """Each adjacent pair of distinct users, once per direction (src, dst)."""
    a = simple_arcs(edges)
    return a.union(a.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-6, max_iter: int = 300) -> DataFrame:
    """Weighted PageRank with dangling mass spread evenly; scores sum to 1.

    Iterates until no score changes by more than ``tol`` relative to itself.
    """
    edges = named_pairs(edges)
    v = vertices(edges)
    n = v.count()
    if n == 0:
        return v.select(F.col("id").alias("user"), F.lit(0.0).alias("pagerank"))
    arcs = weighted_arcs(edges)
    out_w = arcs.groupBy("src").agg(F.sum("w").alias("out_weight"))
    trans = _cut(arcs.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_weight")).alias("p")))
    has_out = out_w.select(F.col("src").alias("id"), F.lit(True).alias("has_out"))
    ranks = _cut(v.join(has_out, "id", "left").select(
        "id", F.coalesce("has_out", F.lit(False)).alias("has_out"), F.lit(1.0 / n).alias("pr")
    ))
    dangling = ranks.where(~F.col("has_out")).agg(F.sum("pr")).first()[0] or 0.0
    steps = _Steps(edges.sparkSession)
    for _ in range(max_iter):
        contrib = ranks.join(trans.hint("merge"), ranks["id"] == trans["src"]).groupBy("dst").agg(
            F.sum(F.col("pr") * F.col("p")).alias("c")
        )
        base = (1.0 - damping) / n + damping * dangling / n
        new = steps.settle(ranks.join(contrib.hint("merge"), ranks["id"] == contrib["dst"], "left").select(
            "id", "has_out", (F.lit(base) + damping * F.coalesce("c", F.lit(0.0))).alias("pr"),
            F.col("pr").alias("old"),
        ))
        # One pass gives the convergence test and the next dangling mass.
        change, dangling = new.agg(
            F.max(F.abs(F.col("pr") - F.col("old")) / F.col("pr")),
            F.sum(F.when(~F.col("has_out"), F.col("pr"))),
        ).first()
        dangling = dangling or 0.0
        ranks = new.drop("old")
        if change is not None and change < tol:
            break
    else:
        raise RuntimeError(f"not converged after {max_iter} rounds")
    return ranks.select(F.col("id").alias("user"), F.col("pr").alias("pagerank"))


def influence(
    edges: DataFrame, start: str | None = None, least: float = 1e-5, end_chance: float = 0.15, precision: float = 0.005, max_iter: int = 1000
) -> DataFrame:
    """The chance that a walk from ``start`` ends at each user, where it is at least ``least``.

    At every user the walk ends with ``end_chance``; else it follows an arc, in proportion to weight, or returns to the
    start when there is none. The default start is the user with the most interactions towards others.

    Each round pushes on the mass that waits at users, so only users that the walk reaches are ever touched. Mass that comes
    back to the start waits there to the end: it would be spread just like all that set out before, so scaling the result
    up accounts for it. Rounds stop when what waits elsewhere can't change any reported value by more than ``precision``, relative to itself.
    """
    edges = named_pairs(edges)
    users = vertices(edges)
    arcs = _cut(weighted_arcs(edges))
    out_weights = arcs.groupBy("src").agg(F.sum("w").alias("out_weight"))
    if start is None:
        first = out_weights.orderBy(F.desc("out_weight"), "src").first() or users.orderBy("id").first()
        start = first[0] if first else ""
    moves = _cut(arcs.join(out_weights, "src").select("src", "dst", ((1 - end_chance) * F.col("w") / F.col("out_weight")).alias("chance")))
    elsewhere = F.col("id") != start
    state = _cut(
        users.where(~elsewhere).select("id", F.lit(end_chance).alias("ended"), F.lit(0.0).alias("waiting"))
        .union(moves.where(F.col("src") == start).select("dst", F.lit(0.0), "chance"))
    )
    count = users.count()
    sums = F.sum("ended"), F.coalesce(F.sum(F.when(elsewhere, F.col("waiting"))), F.lit(0.0))
    ended, waiting = state.agg(*sums).first()
    steps = _Steps(edges.sparkSession)
    for _ in range(max_iter):
        # ended + waiting is the share of walks that have not come back to the start.
        allowed = precision * least * ((ended or 1.0) + waiting)
        if waiting <= allowed:
            break
        pushed = elsewhere & (F.col("waiting") > allowed / count)
        arriving = state.where(pushed).join(moves.hint("merge"), F.col("id") == F.col("src")).select(
            F.col("dst").alias("id"), F.lit(0.0).alias("ended"), (F.col("waiting") * F.col("chance")).alias("waiting")
        )
        left = state.select(
            "id", (F.col("ended") + F.when(pushed, end_chance * F.col("waiting")).otherwise(0.0)).alias("ended"),
            F.when(pushed, 0.0).otherwise(F.col("waiting")).alias("waiting"),
        )
        state = steps.settle(left.union(arriving).groupBy("id").agg(F.sum("ended").alias("ended"), F.sum("waiting").alias("waiting")))
        ended, waiting = state.agg(*sums).first()
    else:
        raise RuntimeError(f"not converged after {max_iter} rounds")
    share = F.col("ended") / F.lit((ended or 1.0) + waiting)
    return state.select(F.col("id").alias("user"), share.alias("influence")).where(F.col("influence") >= least)


def _min_label_fixpoint(labels: DataFrame, arcs: DataFrame, max_iter: int = 10_000) -> DataFrame:
    """Repeat label(v) = min(label(v), label(u) for arcs u -> v) until nothing changes."""
    steps = _Steps(labels.sparkSession)
    for _ in range(max_iter):
        offered = (
            labels.join(arcs.hint("merge"), labels["id"] == arcs["src"])
            .groupBy(F.col("dst").alias("id")).agg(F.min("label").alias("offer"))
        )
        new = steps.settle(labels.join(offered.hint("merge"), "id", "left").select(
            "id", F.least("label", F.coalesce("offer", F.col("label"))).alias("label"),
            (F.col("offer") < F.col("label")).alias("moved"),
        ))
        moved = new.where("moved").count()
        labels = new.drop("moved")
        if moved == 0:
            break
    else:
        raise RuntimeError(f"not converged after {max_iter} rounds")
    return labels


def _with_sizes(labels: DataFrame) -> DataFrame:
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("id").alias("user"), F.col("label").alias("component"), "component_size"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Weakly connected components, labelled by their smallest name (code point order)."""
    edges = named_pairs(edges)
    linked = star_components(edges, "Source", "Target")
    return _with_sizes(vertices(edges).join(linked, F.col("id") == F.col("node"), "left").select(
        "id", F.coalesce("component", "id").alias("label")
    ))


def strongly_connected_components(edges: DataFrame, max_iter: int = 10_000) -> DataFrame:
    """Strongly connected components, labelled by their smallest name.

    Each round first trims vertices without in- or out-arcs among those left
    (each is its own component). When nothing can be trimmed, every vertex is
    coloured with the smallest name that reaches it; the vertices of colour c
    that reach c back form the component of c, and are removed.
    """
    edges = named_pairs(edges)
    remaining = _cut(vertices(edges))
    left = remaining.count()
    arcs = _cut(simple_arcs(edges))
    found = []
    for _ in range(max_iter):
        if left == 0:
            break
        live = _cut(
            arcs.join(remaining.select(F.col("id").alias("src")).hint("merge"), "src", "left_semi")
            .join(remaining.select(F.col("id").alias("dst")).hint("merge"), "dst", "left_semi")
        )
        has_in = live.select(F.col("dst").alias("id")).distinct()
        has_out = live.select(F.col("src").alias("id")).distinct()
        core = _cut(remaining.join(has_in.hint("merge"), "id", "left_semi").join(has_out.hint("merge"), "id", "left_semi"))
        in_core = core.count()
        if in_core < left:
            found.append(remaining.join(core.hint("merge"), "id", "left_anti").select("id", F.col("id").alias("label")))
            found[-1] = _cut(found[-1])
            remaining, left = core, in_core
            continue
        colour = _cut(_min_label_fixpoint(core.select("id", F.col("id").alias("label")), live))
        same = _cut(
            live.join(colour.select(F.col("id").alias("src"), F.col("label").alias("ls")).hint("merge"), "src")
            .join(colour.select(F.col("id").alias("dst"), F.col("label").alias("ld")).hint("merge"), "dst")
            .where(F.col("ls") == F.col("ld")).select("src", "dst")
        )
        steps = _Steps(edges.sparkSession)
        reached = steps.settle(colour.where(F.col("id") == F.col("label")))
        size = reached.count()
        while True:
            step = steps.settle(
                same.join(reached.select(F.col("id").alias("dst"), "label").hint("merge"), "dst")
                .select(F.col("src").alias("id"), "label")
                .join(reached.select("id").hint("merge"), "id", "left_anti").distinct()
            )
            grown = step.count()
            if grown == 0:
                break
            size += grown
            reached = steps.settle(reached.unionByName(step))
        found.append(reached)
        remaining = _cut(core.join(reached.hint("merge"), "id", "left_anti"))
        left = in_core - size
    else:
        raise RuntimeError(f"not converged after {max_iter} rounds")
    labels = found[0]
    for f in found[1:]:
        labels = labels.unionByName(f)
    return _with_sizes(labels)


def label_propagation(edges: DataFrame, rounds: int = 5) -> DataFrame:
    """Synchronous weighted label propagation; ties go to the smallest label."""
    e = named_pairs(edges).where(F.col("Source") != F.col("Target"))
    lo, hi = F.least("Source", "Target"), F.greatest("Source", "Target")
    pair_w = e.groupBy(lo.alias("a"), hi.alias("b")).agg(F.count(F.lit(1)).alias("w"))
    adj = _cut(pair_w.select(F.col("a").alias("src"), F.col("b").alias("dst"), "w").union(
        pair_w.select(F.col("b").alias("src"), F.col("a").alias("dst"), "w")
    ))
    labels = _cut(vertices(edges).select("id", F.col("id").alias("label")))
    steps = _Steps(edges.sparkSession)
    for _ in range(rounds):
        votes = (
            adj.join(labels.hint("merge"), adj["src"] == labels["id"])
            .groupBy(F.col("dst").alias("id"), "label").agg(F.sum("w").alias("score"))
        )
        best = votes.groupBy("id").agg(
            F.min(F.struct((-F.col("score")).alias("neg"), F.col("label").alias("label"))).alias("b")
        )
        labels = steps.settle(labels.join(best.hint("merge"), "id", "left").select(
            "id", F.coalesce(F.col("b.label"), F.col("label")).alias("label")
        ))
    return labels.select(F.col("id").alias("user"), F.col("label").alias("community"))


def _degrees(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("degree"))


def triangle_count(edges: DataFrame) -> DataFrame:
    """Per user: neighbours in the simple undirected graph, and triangles through it."""
    edges = named_pairs(edges)
    pairs = _cut(undirected_pairs(edges))
    deg = _cut(_degrees(pairs))
    ranked = (
        pairs.join(deg.select(F.col("id").alias("src"), F.col("degree").alias("ds")), "src")
        .join(deg.select(F.col("id").alias("dst"), F.col("degree").alias("dd")), "dst")
    )
    # Orient each edge from the lower (degree, name) end to the higher one.
    oriented = _cut(ranked.where(F.struct("ds", "src") < F.struct("dd", "dst")).select("src", "dst", "ds", "dd"))
    wedges = (
        oriented.alias("x").join(oriented.alias("y"), F.col("x.src") == F.col("y.src"))
        .where(F.struct("x.dd", "x.dst") < F.struct("y.dd", "y.dst"))
        .select(F.col("x.src").alias("u"), F.col("x.dst").alias("v"), F.col("y.dst").alias("w"))
    )
    closed = wedges.join(
        oriented.select(F.col("src").alias("v"), F.col("dst").alias("w")), ["v", "w"], "left_semi"
    )
    per_vertex = closed.select(F.explode(F.array("u", "v", "w")).alias("id")).groupBy("id").agg(
        F.count(F.lit(1)).alias("triangles")
    )
    return (
        vertices(edges).join(deg, "id", "left").join(per_vertex, "id", "left")
        .select(
            F.col("id").alias("user"), F.coalesce("degree", F.lit(0)).cast("long").alias("degree"),
            F.coalesce("triangles", F.lit(0)).cast("long").alias("triangles"),
        )
    )


def k_core(edges: DataFrame, max_iter: int = 10_000) -> DataFrame:
    """Core number of every user, by iterating the neighbourhood h-index from the degree."""
    edges = named_pairs(edges)
    pairs = _cut(undirected_pairs(edges))
    core = _cut(
        vertices(edges).join(_degrees(pairs), "id", "left")
        .select("id", F.coalesce("degree", F.lit(0)).alias("core"))
    )
    steps = _Steps(edges.sparkSession)
    for _ in range(max_iter):
        nb = (
            pairs.hint("merge").join(core.select(F.col("id").alias("dst"), F.col("core").alias("c")), "dst")
            .groupBy(F.col("src").alias("id"), "c").agg(F.count(F.lit(1)).alias("n"))
        )
        w = Window.partitionBy("id").orderBy(F.col("c").desc()).rowsBetween(Window.unboundedPreceding, 0)
        h = nb.withColumn("at_least", F.sum("n").over(w)).groupBy("id").agg(
            F.max(F.least("c", "at_least")).alias("h")
        )
        new = steps.settle(core.join(h.hint("merge"), "id", "left").select(
            "id", F.least("core", F.coalesce("h", F.lit(0))).alias("core"),
            (F.coalesce("h", F.lit(0)) < F.col("core")).alias("moved"),
        ))
        moved = new.where("moved").count()
        core = new.drop("moved")
        if moved == 0:
            break
    else:
        raise RuntimeError(f"not converged after {max_iter} rounds")
    return core.select(F.col("id").alias("user"), F.col("core").cast("int").alias("core"))


def hops_from(edges: DataFrame, start: str, max_iter: int = 10_000) -> DataFrame:
    """Users reachable from ``start`` along directed arcs, with the fewest hops."""
    edges = named_pairs(edges)
    arcs = _cut(simple_arcs(edges))
    seen = _cut(vertices(edges).where(F.col("id") == F.lit(start)).select("id", F.lit(0).alias("hops")))
    frontier = seen
    steps = _Steps(edges.sparkSession)
    for depth in range(1, max_iter + 1):
        frontier = steps.settle(
            frontier.join(arcs.hint("merge"), frontier["id"] == arcs["src"]).select(F.col("dst").alias("id")).distinct()
            .join(seen.hint("merge"), "id", "left_anti").select("id", F.lit(depth).alias("hops"))
        )
        if frontier.isEmpty():
            break
        seen = steps.settle(seen.unionByName(frontier))
    else:
        raise RuntimeError(f"not converged after {max_iter} rounds")
    return seen.select(F.col("id").alias("user"), F.col("hops").cast("int").alias("hops"))


def most_active_source(edges: DataFrame) -> str | None:
    """The name with the most outgoing named edges (ties by name); a default BFS start."""
    row = (
        named_edges(edges).groupBy("Source").agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("Source").asc()).first()
    )
    return row["Source"] if row else None


def hits(edges: DataFrame, tol: float = 2e-4, least: float = 1e-9, max_iter: int = 20_000) -> DataFrame:
    """Hub and authority scores of the simple directed graph, each scaled to unit length.

    Scaling the authorities before computing hubs only scales the hubs, so a
    round computes both unscaled and scales them afterwards. One aggregate
    per round gives both lengths and how far the previous round moved any
    scaled score, relative to itself. Moves shrink by a steady ratio, so the moves still to come
    add up to the last one times ratio / (1 - ratio); the loop ends when that is below ``tol``.
    Scores below ``least`` are reported as 0.
    """
    edges = named_pairs(edges)
    arcs = _cut(simple_arcs(edges))
    verts = _cut(vertices(edges))
    scores = _cut(verts.select(
        "id", F.lit(1.0).alias("hub"), F.lit(1.0).alias("auth"),
        F.lit(None).cast("double").alias("moved"),
    ))
    last = None
    steps = _Steps(edges.sparkSession)
    for _ in range(max_iter):
        auth = arcs.hint("merge").join(scores.select(F.col("id").alias("src"), "hub"), "src").groupBy(
            F.col("dst").alias("id")).agg(F.sum("hub").alias("a"))
        a = verts.join(auth.hint("merge"), "id", "left").select("id", F.coalesce("a", F.lit(0.0)).alias("a"))
        hub = arcs.hint("merge").join(a.select(F.col("id").alias("dst"), "a"), "dst").groupBy(
            F.col("src").alias("id")).agg(F.sum("a").alias("h"))
        raw = steps.settle(
            a.join(hub.hint("merge"), "id", "left")
            .join(scores.select("id", F.col("hub").alias("old_hub"), F.col("auth").alias("old_auth"), "moved").hint("merge"), "id")
            .select("id", "a", F.coalesce("h", F.lit(0.0)).alias("h"), "old_hub", "old_auth", "moved")
        )
        na, nh, moved = raw.agg(
            F.sqrt(F.sum(F.col("a") ** 2)), F.sqrt(F.sum(F.col("h") ** 2)), F.max("moved")
        ).first()
        hub_s = F.col("h") / F.lit(nh or 1.0)
        auth_s = F.col("a") / F.lit(na or 1.0)
        moves = [F.when(new >= least, F.abs(new - F.col(old)) / new).otherwise(0.0) for new, old in ((hub_s, "old_hub"), (auth_s, "old_auth"))]
        scores = raw.select("id", hub_s.alias("hub"), auth_s.alias("auth"), F.greatest(*moves).alias("moved"))
        if moved is not None:
            ratio = min(moved / last, 1 - 1e-9) if last else 0.0
            if moved == 0 or last is not None and moved * max(1.0, ratio / (1 - ratio)) < tol:
                break
            last = moved
    else:
        raise RuntimeError(f"not converged after {max_iter} rounds")
    shown = lambda score: F.when(F.col(score) >= least, F.col(score)).otherwise(0.0)
    return scores.select(F.col("id").alias("user"), shown("hub").alias("hub"), shown("auth").alias("authority"))


def two_hop_reach(edges: DataFrame) -> DataFrame:
    """Per user: distinct users one arc away, and distinct users within two arcs."""
    edges = named_pairs(edges)
    arcs = _cut(simple_arcs(edges))
    one = arcs.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("one_hop"))
    second = (
        arcs.alias("x").join(arcs.alias("y"), F.col("x.dst") == F.col("y.src"))
        .select(F.col("x.src").alias("src"), F.col("y.dst").alias("dst"))
        .where(F.col("src") != F.col("dst"))
    )
    within = arcs.union(second).distinct().groupBy(F.col("src").alias("id")).agg(
        F.count(F.lit(1)).alias("two_hop")
    )
    return (
        vertices(edges).join(one, "id", "left").join(within, "id", "left")
        .select(
            F.col("id").alias("user"), F.coalesce("one_hop", F.lit(0)).cast("long").alias("one_hop"),
            F.coalesce("two_hop", F.lit(0)).cast("long").alias("two_hop"),
        )
    )


def reciprocity_candidates(edges: DataFrame) -> DataFrame:
    """Predicted next interactions: users who were targeted but have not answered yet.

    For every arc v -> u with no arc u -> v, predict u -> v. The score is the
    number of edges v sent to u, recent ones counting more: an edge on the
    last day of the data counts 1, one a day older 0.9, and so on. Every
    candidate comes from one arc, so the work grows with the edges, not with
    pairs of neighbours.
    """
    e = named_edges(edges).where(F.col("Source") != F.col("Target"))
    day = F.to_date(F.concat_ws("-", "Year", "Month", "Day"))
    e = _cut(e.select("Source", "Target", F.when(F.col("Year").isNotNull(), day).alias("day")))
    last = e.agg(F.max("day")).first()[0]
    age = F.coalesce(F.datediff(F.lit(last), F.col("day")), F.lit(0)) if last else F.lit(0)
    incoming = e.groupBy(F.col("Target").alias("user"), F.col("Source").alias("candidate")).agg(
        F.sum(F.pow(F.lit(0.9), age)).alias("score"), F.count(F.lit(1)).alias("received"),
        F.max("day").alias("last_received"),
    )
    answered = e.select(F.col("Source").alias("user"), F.col("Target").alias("candidate")).distinct()
    return incoming.join(answered, ["user", "candidate"], "left_anti")
