"""Near-duplicate documents by SimHash, compared bit plane by bit plane."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kicau.llm.texts import written
from kicau.operators.components import star_components

BITS = 64
BITS_OF_BYTES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
TILE = 1 << 16
PAIRS_AT_ONCE = 1 << 19


def fingerprint(text: bytes, words: int = 4, seed: int = 42) -> int:
    """SimHash of a UTF-8 text over its word shingles, as an unsigned 64-bit number.

    A-Z are lower-cased, words are split at ASCII white space. A bit is set if it is
    set in over half of the shingles' XXH64 hashes. Without a word it is 0.
    """
    parts = text.lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1)
    starts, stops = [0, *ends[:-1].tolist()], (ends - 1).tolist()[min(words, len(parts)) - 1 :]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], seed) for a, b in zip(starts, stops, strict=False)], np.uint64)
    places = hashes.astype("<u8").view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    counts = np.bincount(places.ravel(), minlength=2048).reshape(8, 256) @ BITS_OF_BYTES
    return int.from_bytes(np.packbits(counts.ravel() * 2 > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, id: str = "doc_id", text: str = "text", words: int = 4) -> DataFrame:
    """(id, bits) of every row; bits holds the fingerprint as a signed long. Null texts count as empty."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [fingerprint(x.as_buffer().to_pybytes() if x.is_valid else b"", words) for x in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.array(bits, np.uint64).view(np.int64))], ["id", "bits"]
            )

    rows = docs.select(F.col(id).cast("long").alias("id"), F.col(text).cast("binary").alias("text"))
    return rows.mapInArrow(sketch, "id long, bits long")


def near_duplicates(
    docs: DataFrame, id: str = "doc_id", text: str = "text", words: int = 4, radius: int = 4
) -> DataFrame:
    """Group documents whose fingerprints link up, at ``radius`` or fewer differing bits each.

    Returns (id, fingerprint, component_id) for every row: the fingerprint as 16
    hex digits and the smallest id that can be reached over links. Rows without
    a word have fingerprint 0 and are linked like any other. A row
    without an id joins the component of rows with its fingerprint; without any
    such row that has an id, its component is null.
    """
    sketched = written(fingerprints(docs, id, text, words), "simhash")
    distinct = sketched.groupBy("bits").agg(F.min("id").alias("first"))
    links = linked(distinct, radius)
    named = distinct.where("first is not null")
    a, b = (named.select(F.col("bits").alias(k), F.col("first").alias(f"{k}_id")) for k in "ab")
    classes = star_components(links.join(a, "a").join(b, "b"), "a_id", "b_id")
    labels = distinct.join(classes, F.col("first") == F.col("node"), "left").select(
        "bits", F.coalesce("component", "first").alias("component_id")
    )
    return sketched.join(labels, "bits").select(
        F.col("id").alias(id), F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"
    )


def without_near_duplicates(
    docs: DataFrame, id: str = "doc_id", text: str = "text", words: int = 4, radius: int = 4
) -> DataFrame:
    """The document with the smallest id of each group, with all its columns. Rows without an id stay."""
    dropped = near_duplicates(docs, id, text, words, radius).where(f"{id} <> component_id").select(F.col(id).alias("_dropped"))
    return docs.join(dropped, docs[id] == F.col("_dropped"), "left_anti")


def linked(distinct: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints within the radius of each other.

    With ``radius`` + 2 blocks of bits, two near fingerprints agree in two blocks at
    least, so only fingerprints that share a pair of blocks are compared. A
    group over TILE fingerprints is dealt out in tiles, each comparing two
    parts of it. Of a group's near pairs only a spanning forest is returned.
    """
    pairs = distinct.select("bits", F.explode(F.array(*_keys(radius + 2))).alias("key"))
    large = pairs.groupBy("key").count().where(F.col("count") > TILE)
    parts = F.coalesce(F.ceil(F.col("count") / TILE), F.lit(1)).cast("int")
    tiled = (
        pairs.join(large, "key", "left")
        .select("key", "bits", parts.alias("parts"))
        .withColumn("part", F.pmod(F.xxhash64("bits"), "parts").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("key", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "bits")
    )
    return (
        tiled.repartition("key", "low", "high")
        .sortWithinPartitions("key", "low", "high", "bits")
        .mapInArrow(lambda batches: _compare(batches, radius), "a long, b long")
        .distinct()
    )


def _keys(blocks: int) -> list[Column]:
    edges = [round(k * BITS / blocks) for k in range(blocks + 1)]
    parts = [F.shiftrightunsigned("bits", low).bitwiseAND((1 << high - low) - 1) for low, high in zip(edges, edges[1:], strict=False)]
    return [
        F.xxhash64(F.lit(k), parts[i], parts[j]) for k, (i, j) in enumerate(combinations(range(blocks), 2))
    ]


def _compare(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Compare the rows of each group; the last, perhaps unfinished group of a batch waits for the next."""
    held = [np.zeros((3, 0), np.int64), np.zeros(0, np.int64)]
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(k).to_numpy().astype(np.int64) for k in ("key", "low", "high")])
        keys, bits = np.hstack([held[0], keys]), np.concatenate([held[1], batch.column("bits").to_numpy()])
        done = int(np.argmax((keys == keys[:, -1:]).all(0)))
        held = [keys[:, done:], bits[done:]]
        yield _forest(keys[:, :done], bits[:done], radius)
    yield _forest(*held, radius)


def _forest(keys: np.ndarray, bits: np.ndarray, radius: int) -> pa.RecordBatch:
    """A spanning forest of the near pairs within each group of equal keys."""
    n = len(bits)
    new = np.ones(n, bool)
    new[1:] = (keys[:, 1:] != keys[:, :-1]).any(0)
    group = np.cumsum(new) - 1
    sizes = np.bincount(group, minlength=1)
    busy = sizes[group] > 1 if n else new
    bits, group = bits[busy].view(np.uint64), np.unique(group[busy], return_inverse=True)[1]
    root = np.arange(len(bits))
    if len(bits):
        for a, b in near_pairs(bits, group, radius):
            _unite(root, a, b)
        while (root[root] != root).any():
            root = root[root]
    child = np.flatnonzero(root != np.arange(len(root)))
    out = bits.view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(out[root[child]]), pa.array(out[child])], ["a", "b"])


def near_pairs(bits: np.ndarray, group: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows (a, b), a before b, of one group and within ``radius`` bits; groups are numbered in order.

    64 rows of a group share a word of each bit plane. A row is compared with
    all 64 at once: the planes' differences are added into three bitwise
    counters, and words in which every distance exceeds the radius are left.
    """
    sizes = np.bincount(group)
    first = np.cumsum(sizes) - sizes
    rank = np.arange(len(bits)) - first[group]
    words = (sizes + 63) // 64
    first_word = np.cumsum(words) - words
    word, lane = first_word[group] + rank // 64, (rank % 64).astype(np.uint64)
    heads = np.flatnonzero(rank % 64 == 0)
    one = np.uint64(1)
    planes = np.stack([np.bitwise_or.reduceat((bits >> np.uint64(k) & one) << lane, heads) for k in range(BITS)])
    valid = np.bitwise_or.reduceat(one << lane, heads)
    todo = first_word[group] + words[group] - word
    ends = np.cumsum(todo)
    start = 0
    while start < len(bits):
        stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + PAIRS_AT_ONCE, side="right")))
        row = np.repeat(np.arange(start, stop), todo[start:stop])
        offset = np.arange(len(row)) - np.repeat(ends[start:stop] - todo[start:stop] - (ends[start] - todo[start]), todo[start:stop])
        at = word[row] + offset
        after = np.where(offset == 0, ~((one << lane[row]) | ((one << lane[row]) - one)), ~np.uint64(0)) & valid[at]
        row, at, near = _within(bits, planes, row, at, after, radius)
        if len(row):
            hit, bit = np.nonzero(np.unpackbits(near.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            yield row[hit], heads[at[hit]] + bit
        start = stop


def _within(bits, planes, row, at, near, radius: int):
    """Keep the lanes of ``near`` whose distance to their row stays within the radius."""
    width = max(1, radius.bit_length())
    counter = [np.zeros(len(row), np.uint64) for _ in range(width)]
    one, zero = np.uint64(1), np.uint64(0)
    for k in range(BITS):
        carry = planes[k][at] ^ (zero - (bits[row] >> np.uint64(k) & one))
        for digit in counter:
            carry, digit[:] = digit & carry, digit ^ carry
        near = near & ~carry
        if k % 8 == 7:
            near = near & ~_exceeds(counter, radius)
            live = near != 0
            row, at, near, counter = row[live], at[live], near[live], [digit[live] for digit in counter]
            if not len(row):
                break
    return row, at, near


def _exceeds(counter: list[np.ndarray], radius: int) -> np.ndarray:
    """Lanes whose counted distance is larger than the radius."""
    above, equal = np.zeros_like(counter[0]), ~np.zeros_like(counter[0])
    for k in reversed(range(len(counter))):
        if radius >> k & 1:
            equal = equal & counter[k]
        else:
            above = above | equal & counter[k]
            equal = equal & ~counter[k]
    return above


def _unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Hang the trees that the pairs connect on the smaller root."""
    while len(a):
        a, b = _top(root, a), _top(root, b)
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))


def _top(root: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while True:
        up = root[nodes]
        if (up == nodes).all():
            return up
        nodes = up
