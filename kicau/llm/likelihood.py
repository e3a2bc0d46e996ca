"""How likely texts are under a byte model learned from other texts, and under plain word counts."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kicau.llm.context_tree import END, Branch, Trunk, trunk, windows
from kicau.llm.quotient import counted
from kicau.llm.texts import pieces, planes, ragged, slices, unplanes, unzipped, whole, written, zipped
from kicau.llm.words import counted_words

SHARD_BYTES = 8 << 20
PIECE = 4 << 20
LOOK_UP = 1 << 17
PARTS = 128
FAN = 256
SHARDS = "shard long, ids array<long>, learned array<boolean>, lengths array<long>, text binary, words array<string>, counts array<long>"
GRAMS = "part int, shard long, keys binary, counts binary"
SCORES = "id long, learned boolean, n_tokens long, n_known long, base_score double, score double"

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def log_likelihood(docs: DataFrame, learn: Column, id: str = "doc_id", text: str = "text", depth: int = 5) -> DataFrame:
    """Score every whole text with a model of the texts for which ``learn`` holds.

    ``score`` is the log10 probability of the text's bytes and its end by context-tree weighting over 0 to ``depth``
    preceding bytes (see ``context_tree``). ``base_score`` is that of its words and its end by their counts, each half a count up.
    A-Z are read as a-z. Also returned: n_tokens (words and the end), n_known (those seen in learning), train_tokens and learned.

    Texts are gathered in shards, which count their distinct contexts and words. Contexts are merged by their last two bytes, so
    each of a fixed number of parts holds whole branches of the tree; only what all branches share, at most 65280 nodes, passes through the Spark driver.
    Every shard gets back the probabilities of its own contexts and the counts of its own words.

    Null texts count as empty. Repeated rows learn and are scored again, each with a row of its own. If no row is
    learned from, all bits are even chances. A null in ``learn`` counts as false.
    """
    if not 2 <= depth <= 6:
        raise ValueError("depth must be 2 to 6")
    rows = docs.select(F.col(id).cast("long").alias("id"), F.coalesce(learn, F.lit(False)).alias("learned"), whole(text).alias("text"))
    shards = written(rows.mapInArrow(_gather, SHARDS), "text-shards")

    words = counted_words(shards.select("shard", F.lit("").alias("lang"), "words", "counts"))
    ends = shards.agg(F.sum(F.size(F.filter("learned", lambda x: x)))).first()[0] or 0
    tokens, distinct = words.where("shard is null").agg(
        F.coalesce(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)), F.lit(0)) + ends,
        F.coalesce(F.sum(F.size("counts")), F.lit(0)) + int(ends > 0),
    ).first()
    seen = words.where("shard is not null").groupBy("shard").agg(F.collect_list(F.struct("places", "counts")).alias("seen"))

    grams = written(shards.select("shard", "learned", "lengths", "text").mapInArrow(lambda b: _count(b, depth), GRAMS), "text-contexts")
    count = shards.count()
    trees, groups = grams, count
    while groups > 1 or trees is grams:
        groups = -(-groups // FAN) or 1
        trees = trees.groupBy("part", F.pmod(F.xxhash64("shard"), F.lit(groups)).alias("group")).applyInArrow(_merge, GRAMS)
    trees = written(trees, "context-trees")
    tops = trees.mapInArrow(lambda b: _tops(b, depth), "place double, zeros double, ones double, longer double")
    shared = trunk(*_columns(tops.groupBy("place").agg(*(F.sum(c).alias(c) for c in ("zeros", "ones", "longer")))))
    groups = -(-count // FAN) or 1
    chances = trees.mapInArrow(lambda b: _chances(b, depth, shared), "part int, keys binary, chances binary").select(
        F.col("part").alias("of_part"), F.col("keys").alias("known"), "chances", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("of_group")
    )
    own = grams.select("part", "shard", "keys", F.pmod(F.xxhash64("shard"), F.lit(groups)).cast("int").alias("group"))
    gathered = own.groupBy("part", "group").cogroup(chances.groupBy("of_part", "of_group")).applyInArrow(
        _looked_up, "shard long, keys binary, chances binary"
    ).groupBy("shard").agg(F.collect_list(F.struct("keys", "chances")).alias("chances"))
    replies = gathered.join(seen, "shard", "left").toDF("owner", "chances", "seen")

    def score(shard: pa.Table, reply: pa.Table) -> pa.Table:
        return _score(shard, reply, depth, tokens, distinct, ends)

    scored = shards.select("shard", "ids", "learned", "lengths", "text").groupBy("shard").cogroup(replies.groupBy("owner")).applyInArrow(score, SCORES)
    return scored.select(
        F.col("id").alias(id), "learned", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def _columns(rows: DataFrame) -> list[np.ndarray]:
    place, *values = (c.to_numpy() for c in rows.toArrow().columns)
    return [place.astype(np.int64), *values]


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts in; shards of lower-cased texts with their distinct words and the words' counts in learned texts out."""
    shard = TaskContext.get().partitionId() << 32
    held, size = [], 0
    for batch in slices(batches, "text"):
        texts = [t.translate(_LOWER) for t in batch.column("text").cast(pa.binary()).to_pylist()]
        held += zip(batch.column("id").to_pylist(), batch.column("learned").to_pylist(), texts, strict=True)
        size += sum(map(len, texts))
        if size >= SHARD_BYTES:
            yield _shard(held, shard)
            held, size, shard = [], 0, shard + 1
    if held:
        yield _shard(held, shard)


def _shard(held: list[tuple], shard: int) -> pa.RecordBatch:
    ids, learned, texts = zip(*held, strict=True)
    known, codes, lengths = _words(texts)
    counts = np.bincount(codes, np.repeat(np.array(learned), lengths), len(known)).astype(np.int64)
    values = shard, ids, learned, [len(t) for t in texts], zipped(b"".join(texts)), [w.decode() for w in known], counts
    longs = pa.list_(pa.int64())
    kinds = pa.int64(), longs, pa.list_(pa.bool_()), longs, pa.binary(), pa.list_(pa.string()), longs
    names = "shard", "ids", "learned", "lengths", "text", "words", "counts"
    return pa.RecordBatch.from_arrays([pa.array([v], kind) for v, kind in zip(values, kinds, strict=True)], list(names))


def _words(texts: Iterable[bytes]) -> tuple[dict[bytes, int], np.ndarray, np.ndarray]:
    """Words numbered as they come, the texts as such numbers, and how many each text has."""
    known = defaultdict()
    known.default_factory = known.__len__
    codes, lengths = [np.zeros(0, np.int64)], []
    for text in texts:
        lengths.append(0)
        for piece in pieces(text):
            words = piece.split()
            lengths[-1] += len(words)
            codes.append(np.fromiter(map(known.__getitem__, words), np.int64, len(words)))
    return known, np.concatenate(codes), np.array(lengths, np.int64)


def _contexts(text: bytes, lengths: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts with ends between them, where each text's windows start, and which windows are of a text."""
    lengths = np.asarray(lengths, np.int64)
    ends = np.cumsum(lengths)
    pad = END * depth
    data = np.frombuffer(pad + pad.join(text[e - n : e] for e, n in zip(ends, lengths, strict=True)) + END, np.uint8)
    starts = ends - lengths + depth * np.arange(len(lengths))
    inside = np.ones(len(data) - depth, bool)
    inside[ragged(starts[:-1] + lengths[:-1] + 1, np.full(len(lengths) - 1, depth - 1))] = False
    return data, starts, inside


def _parts(keys: np.ndarray, depth: int) -> np.ndarray:
    """The part of the tree that a key belongs to, by its first two bytes."""
    return ((keys >> np.uint64(8 * (depth - 1))) * np.uint64(40503) & np.uint64(0xFFFF)).astype(np.int64) * PARTS >> 16


def _split(keys: np.ndarray, depth: int) -> Iterator[tuple[int, np.ndarray]]:
    """For every part that occurs in sorted keys, the places of its keys."""
    parts = _parts(keys, depth).astype(np.uint8)
    order = np.argsort(parts, kind="stable")
    starts = np.flatnonzero(np.diff(parts[order].astype(np.int64), prepend=-1))
    for start, stop in zip(starts, [*starts[1:], len(keys)], strict=True):
        yield int(parts[order[start]]), order[start:stop]


def _distinct(data: np.ndarray, inside: np.ndarray, learned: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys of the windows of texts, with how often each occurs in learned texts."""
    found = []
    for start in range(0, len(inside), PIECE):
        part = slice(start, start + PIECE)
        marked = (windows(data[start : start + PIECE + depth], depth) << np.uint64(1) | learned[part])[inside[part]]
        keys, counts = counted(marked)
        found.append((keys >> np.uint64(1), counts * (keys & np.uint64(1)).astype(np.int64)))
    return counted(*(np.concatenate(v) for v in zip(*found, strict=True)))


def _rows(rows: list[tuple], names: str, *kinds: pa.DataType) -> pa.Table:
    columns = list(zip(*rows, strict=True)) or [[]] * len(kinds)
    return pa.table({name: pa.array(c, kind) for name, c, kind in zip(names.split(), columns, kinds, strict=True)})


_GRAM_KINDS = pa.int32(), pa.int64(), pa.binary(), pa.binary()


def _count(batches: Iterator[pa.RecordBatch], depth: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            shard, learned, lengths, text = (batch.column(name)[row].as_py() for name in ("shard", "learned", "lengths", "text"))
            data, _, inside = _contexts(unzipped(text), lengths, depth)
            marks = np.repeat(np.array(learned, np.uint64), np.array(lengths) + depth)[: len(inside)]
            keys, counts = _distinct(data, inside, marks, depth)
            rows = [(part, shard, _sorted_keys(keys[at]), planes(counts[at].astype("<u4"))) for part, at in _split(keys, depth)]
            yield from _rows(rows, "part shard keys counts", *_GRAM_KINDS).to_batches()


def _sorted_keys(keys: np.ndarray) -> bytes:
    return planes(np.diff(keys, prepend=np.uint64(0)).astype("<u8"))


def _keys(data: bytes) -> np.ndarray:
    return np.cumsum(unplanes(data, "<u8"), dtype=np.uint64)


def _merge(rows: pa.Table) -> pa.Table:
    """Add up the contexts of many shards."""
    keys = np.concatenate([_keys(k.as_py()) for k in rows.column("keys")])
    keys, counts = counted(keys, np.concatenate([unplanes(c.as_py(), "<u4") for c in rows.column("counts")]).astype(np.int64))
    return _rows([(rows.column("part")[0].as_py(), rows.column("shard")[0].as_py(), _sorted_keys(keys), planes(counts.astype("<u4")))],
                 "part shard keys counts", *_GRAM_KINDS)


def _branches(batches: Iterator[pa.RecordBatch], depth: int) -> Iterator[tuple[int, bytes, Branch]]:
    for batch in batches:
        for part, keys, counts in zip(batch.column("part").to_pylist(), batch.column("keys"), batch.column("counts"), strict=True):
            yield part, keys.as_py(), Branch(_keys(keys.as_py()), unplanes(counts.as_py(), "<u4"), depth)


def _tops(batches: Iterator[pa.RecordBatch], depth: int) -> Iterator[pa.RecordBatch]:
    for _, _, branch in _branches(batches, depth):
        yield pa.RecordBatch.from_arrays([pa.array(v) for v in branch.top()], ["place", "zeros", "ones", "longer"])


def _chances(batches: Iterator[pa.RecordBatch], depth: int, shared: Trunk) -> Iterator[pa.RecordBatch]:
    for part, keys, branch in _branches(batches, depth):
        row = part, keys, planes(branch.log10_probabilities(shared).astype("<f4"))
        yield from _rows([row], "part keys chances", pa.int32(), pa.binary(), pa.binary()).to_batches()


class HashTable:
    """Places of distinct keys, for many look-ups in no order; every key looked up must be there."""

    def __init__(self, keys: np.ndarray):
        bits = len(keys).bit_length() + 1
        self.keys, self.shift, self.last = keys, np.uint64(64 - bits), (1 << bits) - 1
        self.slots = np.full(1 << bits, -1, np.int32)
        left, at = np.arange(len(keys)), self._first(keys)
        while len(left):
            free = self.slots[at] < 0
            self.slots[at[free]] = left[free]
            waiting = self.slots[at] != left
            left, at = left[waiting], (at[waiting] + 1) & self.last
        self.held = np.append(keys, np.uint64(0))[self.slots]

    def _first(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15) >> self.shift).astype(np.int64)

    def places(self, keys: np.ndarray) -> np.ndarray:
        at = self._first(keys)
        left = np.flatnonzero(self.held[at] != keys)
        while len(left):
            at[left] = (at[left] + 1) & self.last
            left = left[self.held[at[left]] != keys[left]]
        return self.slots[at]


def _looked_up(own: pa.Table, known: pa.Table) -> pa.Table:
    """Each shard's own contexts with their probabilities."""
    keys, chances = _keys(known.column("known")[0].as_py()), unplanes(known.column("chances")[0].as_py(), "<f4")
    rows = [
        (shard, mine.as_py(), planes(chances[np.searchsorted(keys, _keys(mine.as_py()))]))
        for shard, mine in zip(own.column("shard").to_pylist(), own.column("keys"), strict=True)
    ]
    return _rows(rows, "shard keys chances", pa.int64(), pa.binary(), pa.binary())


def _score(shard: pa.Table, reply: pa.Table, depth: int, tokens: int, distinct: int, ends: int) -> pa.Table:
    ids, learned, lengths, text, chances, seen = (
        table.column(name)[0].as_py()
        for table, names in ((shard, ("ids", "learned", "lengths", "text")), (reply, ("chances", "seen"))) for name in names
    )
    text, sizes = unzipped(text), np.array(lengths, np.int64)
    data, starts, inside = _contexts(text, lengths, depth)
    table = HashTable(np.concatenate([_keys(row["keys"]) for row in chances]))
    logs = np.concatenate([unplanes(row["chances"], "<f4") for row in chances])
    scores = np.zeros(len(inside))
    for start in range(0, len(inside), LOOK_UP):
        part = slice(start, start + LOOK_UP)
        own = windows(data[start : start + LOOK_UP + depth], depth)[inside[part]]
        scores[part][inside[part]] = logs[table.places(own)]

    ends_of = np.cumsum(sizes)
    known, codes, words = _words(text[e - n : e] for e, n in zip(ends_of, sizes, strict=True))
    counts = np.zeros(len(known) + 1)
    counts[-1] = ends
    for row in seen or ():
        counts[row["places"]] = row["counts"]
    logs = np.log10((counts + 0.5) / (tokens + 0.5 * (distinct + 1)))
    of_row = np.repeat(np.arange(len(sizes)), words)
    base = np.bincount(of_row, logs[codes], len(sizes)) + logs[-1]
    familiar = np.bincount(of_row, counts[codes] > 0, len(sizes)) + (ends > 0)
    columns = ids, learned, words + 1, familiar.astype(np.int64), base, np.add.reduceat(scores, starts)
    kinds = pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.float64()
    return pa.table([pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], ["id", "learned", "n_tokens", "n_known", "base_score", "score"])
