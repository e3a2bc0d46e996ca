"""Hard negatives for contrastive training, found with an inverted multi-index."""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kicau.llm.texts import written

SHARD_ROWS = 1 << 14
BLOCK_ANCHORS = 1 << 12
HALF_CODES = 8
ROUNDS = 5
NEAR = "anchor long, anchor_label long, other long, score long"
HARD = "anchor long, positive long, positive_score long, negative long, negative_score long"


def hard_negatives(
    rows: DataFrame, anchors: Column, id: str = "vec_id", vector: str = "embedding", label: str = "label",
    positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90,
) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of other labels that score within a window.

    Scores are inner products of the components times 256, floored. An anchor's positives are its first
    ``positives`` other rows of the same label. The negatives of a positive are the first ``negatives`` rows of other
    labels that have ``least`` to ``most`` percent of its score. Higher scores come first, then smaller ids.

    Rows are dealt out to shards by their ids, so no label or cluster is too large for one. In each shard, two
    codebooks, one for each half of the vectors, form the cells of an inverted multi-index. Cells are visited in the order of
    the most that a row in them can score, by their centres and radii, until no cell left can change the result. All
    rows are indexed and the result is exact; codebooks are fitted on the shard's own rows. Anchors meet every shard in blocks.

    Rows without a label, a vector or any finite component take no part. A shorter vector counts as having zeros at its end. Of
    rows that repeat an id, the one with the smallest label, then the smallest vector stays. Components beyond 2^12 raise an error.
    """
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = rows.select(
        F.col(id).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).cast("array<double>").alias("vector"),
        anchors.alias("anchor"),
    ).where("id is not null and label is not null and size(vector) > 0").where(~bad)
    scaled = F.transform("vector", lambda x: F.when(F.abs(x) <= 1 << 12, F.floor(x * 256)).otherwise(
        F.raise_error(F.lit("components beyond 2^12 can't be scored exactly"))).cast("int"))
    one_each = usable.groupBy("id").agg(F.min(F.struct("label", scaled.alias("vector"), "anchor")).alias("row"))
    stored = written(one_each.select("id", "row.*"), "vectors")
    size = stored.agg(F.count("*"), F.count_if("anchor")).first()
    shards, blocks = -(-size[0] // SHARD_ROWS) or 1, -(-size[1] // BLOCK_ANCHORS) or 1

    index = stored.select(
        F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
        "id", "label", "vector",
    )
    asked = stored.where("anchor").select("id", "label", "vector", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).cast("int")).toDF(
        "id", "label", "vector", "at_block")
    every = F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("at_shard")

    def search(wanted: DataFrame, visit: Callable, result: str) -> DataFrame:
        def one(rows: pa.Table, anchors: pa.Table) -> pa.Table:
            return visit(MultiIndex(rows), anchors)

        return index.groupBy("shard", "block").cogroup(wanted.select("*", every).groupBy("at_shard", "at_block")).applyInArrow(one, result)

    best = lambda group, score, other: F.row_number().over(Window.partitionBy(*group).orderBy(F.desc(score), F.asc(other)))
    near = search(asked, lambda cells, wanted: _positives(cells, wanted, positives), NEAR)
    found = written(near.withColumn("place", best(["anchor"], "score", "other")).where(F.col("place") <= positives), "positives")
    windows = found.groupBy("anchor").agg(F.collect_list(F.struct("other", "score")).alias("positives"))
    with_windows = asked.join(windows, asked["id"] == windows["anchor"]).drop("anchor")
    hard = search(with_windows, lambda cells, wanted: _negatives(cells, wanted, negatives, least, most), HARD)
    return hard.withColumn("rank", best(["anchor", "positive"], "negative_score", "negative")).where(F.col("rank") <= negatives).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("negative").alias("negative_id"),
        "positive_score", "negative_score",
    )


class MultiIndex:
    """Rows in the cells of two half-space codebooks."""

    def __init__(self, rows: pa.Table):
        self.ids = rows.column("id").to_numpy()
        labels = rows.column("label").to_numpy()
        vectors = dense(rows.column("vector"))
        self.width = vectors.shape[1]
        self.half = self.width // 2
        codes, self.books = [], []
        for part in (vectors[:, : self.half], vectors[:, self.half :]):
            centres, code = _codebook(part)
            away = np.sqrt(((part - centres[code]) ** 2).sum(1))
            radii = np.zeros(len(centres))
            np.maximum.at(radii, code, away)
            self.books.append((centres, radii))
            codes.append(code)
        cells = codes[0] * HALF_CODES + codes[1]
        order = np.lexsort((self.ids, cells))
        self.ids, self.labels, self.vectors = self.ids[order], labels[order], vectors[order]
        self.ends = np.searchsorted(cells[order], np.arange(HALF_CODES**2 + 1))

    def visit(self, query: np.ndarray) -> Iterator[tuple[float, slice]]:
        """Cells with the most that a row in them can score, the highest bound first."""
        bounds = []
        for (centres, radii), part in zip(self.books, (query[: self.half], query[self.half :]), strict=True):
            bound = centres @ part + radii * np.sqrt(part @ part)
            order = np.argsort(-bound)
            bounds.append((bound[order].tolist(), order.tolist()))
        (first, left), (second, right) = bounds
        heap, row = [(-(first[0] + second[0]), 0, 0)], 1
        while heap:
            bound, i, j = heapq.heappop(heap)
            if j == 0 and row < len(first):
                heapq.heappush(heap, (-(first[row] + second[0]), row, 0))
                row += 1
            if j + 1 < len(second):
                heapq.heappush(heap, (-(first[i] + second[j + 1]), i, j + 1))
            cell = left[i] * HALF_CODES + right[j]
            if self.ends[cell] < self.ends[cell + 1]:
                yield 1 - bound, slice(self.ends[cell], self.ends[cell + 1])  # 1 more than the bound, for rounding


def dense(vectors: pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """Lists of numbers as rows of one matrix, with zeros where a list is shorter than the others or than ``width``."""
    lists = vectors.combine_chunks()
    lengths = np.asarray(lists.value_lengths())
    out = np.zeros((len(lengths), max(width, 2, int(lengths.max(initial=0)))))
    out[np.arange(out.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return out


def _codebook(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    centres = np.zeros((HALF_CODES, rows.shape[1]))
    some = rows[np.linspace(0, len(rows) - 1, HALF_CODES).astype(int)]
    centres[:] = some
    for _ in range(ROUNDS):
        code = np.argmin((centres**2).sum(1) - 2 * rows @ centres.T, axis=1)
        for k in np.unique(code):
            centres[k] = rows[code == k].mean(0)
    return centres, np.argmin((centres**2).sum(1) - 2 * rows @ centres.T, axis=1)


def _first(scores: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` highest scores; of equal scores the smallest ids."""
    if len(scores) > 4 * n:
        near = np.flatnonzero(scores >= np.partition(scores, len(scores) - n)[len(scores) - n])
        return near[np.lexsort((ids[near], -scores[near]))[:n]]
    return np.lexsort((ids, -scores))[:n]


def _wanted(cells: MultiIndex, anchors: pa.Table) -> Iterator[tuple[int, int, int, np.ndarray]]:
    for k, (anchor, label, query) in enumerate(zip(
        anchors.column("id").to_pylist(), anchors.column("label").to_pylist(), dense(anchors.column("vector"), cells.width), strict=True
    )):
        yield k, anchor, label, query[: cells.width]


def _positives(cells: MultiIndex, anchors: pa.Table, n: int) -> pa.Table:
    out = [[], [], [], []]
    for _, anchor, label, query in _wanted(cells, anchors) if len(cells.ids) and anchors.num_rows else ():
        scores, ids = np.zeros(0), np.zeros(0, np.int64)
        for bound, rows in cells.visit(query):
            if len(scores) == n and bound < scores[-1]:
                break
            own = (cells.labels[rows] == label) & (cells.ids[rows] != anchor)
            scores = np.append(scores, cells.vectors[rows][own] @ query)
            ids = np.append(ids, cells.ids[rows][own])
            first = _first(scores, ids, n)
            scores, ids = scores[first], ids[first]
        for column, values in zip(out, ([anchor] * len(ids), [label] * len(ids), ids, scores.astype(np.int64)), strict=True):
            column.extend(values)
    return pa.table({name: pa.array(v, pa.int64()) for name, v in zip(("anchor", "anchor_label", "other", "score"), out, strict=True)})


def _negatives(cells: MultiIndex, anchors: pa.Table, n: int, least: int, most: int) -> pa.Table:
    found = []
    positives = anchors.column("positives").to_pylist()
    for k, anchor, label, query in _wanted(cells, anchors) if len(cells.ids) and anchors.num_rows else ():
        # For each positive: the lowest and highest score that its negatives may have, and those found so far.
        open_windows = [
            (p["other"], p["score"], -(-least * p["score"] // 100), most * p["score"] // 100, [np.zeros(0), np.zeros(0, np.int64)])
            for p in positives[k]
        ]
        done = []
        for bound, rows in cells.visit(query):
            certain = [w for w in open_windows if bound < w[2] or (len(w[4][0]) == n and bound < w[4][0][-1])]
            if certain:
                done += certain
                open_windows = [w for w in open_windows if not any(w is c for c in certain)]
            if not open_windows:
                break
            other = cells.labels[rows] != label
            scores, ids = cells.vectors[rows][other] @ query, cells.ids[rows][other]
            for _, _, low, high, best in open_windows:
                inside = (scores >= max(low, best[0][-1] if len(best[0]) == n else low)) & (scores <= high)
                if inside.any():
                    joined, names = np.append(best[0], scores[inside]), np.append(best[1], ids[inside])
                    first = _first(joined, names, n)
                    best[:] = joined[first], names[first]
        for positive, score, _, _, (scores, ids) in done + open_windows:
            found.append(np.stack([*(np.full(len(ids), v) for v in (anchor, positive, score)), ids, scores.astype(np.int64)]))
    columns = np.concatenate(found, axis=1) if found else np.zeros((5, 0), np.int64)
    return pa.table(dict(zip(("anchor", "positive", "positive_score", "negative", "negative_score"), columns, strict=True)))
