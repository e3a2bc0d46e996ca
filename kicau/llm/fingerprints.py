"""Document fingerprints that keep edit distance: random walks over characters, then Hamming sketches."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kicau.llm.passages import shingles
from kicau.llm.texts import slices, whole, written

BITS = 256
PERIOD = 4096
STOP = 255
SHORTEST = 4 * BITS
WORDS = BITS // 64
SLICE = 16 << 20


def shared_walk(seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """For every step and character class: whether the walk moves on, and what the step adds to its bit."""
    rng = np.random.default_rng(seed)
    moves = rng.integers(0, 2, (PERIOD, 256))
    adds = rng.integers(-(1 << 14), 1 << 14, (PERIOD, 256)).astype(np.int32)
    moves[:, STOP], adds[:, STOP] = 0, 0
    return moves, adds


MOVES, ADDS = shared_walk()


def classes(text: str) -> np.ndarray:
    """Characters as numbers 0 to 254."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    return ((points * np.uint32(2654435761) >> np.uint32(16)) % STOP).astype(np.uint8)


def embed(texts: list[np.ndarray]) -> np.ndarray:
    """Fingerprints (texts, BITS / 8) of texts given as character classes.

    All texts are walked with the same random choices: at every step, the character under the walk
    and the step's number decide whether it moves on. Two texts meet again
    soon after an edit, so the strings of characters read differ in few steps. Each bit is
    the sign of a random projection of its share of the steps. Short texts are
    read several times over; an empty text has no bit set.
    """
    texts = [np.tile(t, -(-SHORTEST // len(t))) if 0 < len(t) < SHORTEST else t for t in texts]
    lengths = np.array([len(t) for t in texts], np.int64)
    codes = np.full(int(lengths.sum()) + len(texts), STOP, np.uint8)
    starts = np.cumsum(lengths + 1) - lengths - 1
    for start, text in zip(starts, texts, strict=True):
        codes[start : start + len(text)] = text
    sums = np.zeros((BITS, len(texts)), np.int32)
    active, at, total, step = np.arange(len(texts)), starts.copy(), sums.copy(), 0
    while len(active):
        for bit in range(BITS):
            read = codes[at]
            total[bit] += ADDS[step].take(read)
            at += MOVES[step].take(read)
            step = (step + 1) % PERIOD
        live = codes[at] != STOP
        if not live.all():
            sums[:, active[~live]] = total[:, ~live]
            active, at, total = active[live], at[live], np.ascontiguousarray(total[:, live])
    return np.ascontiguousarray(np.packbits(sums.T > 0, axis=1))


def fingerprints(rows: DataFrame, *texts: str) -> DataFrame:
    """Replace each named text column with its fingerprint, an array of four longs.

    All other columns stay. Equal texts have equal fingerprints; null counts as the empty text, whose
    fingerprint is zero.
    """
    places = [rows.columns.index(t) for t in texts]
    filled = rows.withColumns({t: whole(t) for t in texts})

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, texts[0], SLICE):
            columns = batch.columns
            codes = [classes(t) for k in places for t in columns[k].to_pylist()]
            prints = embed(codes).view(">i8").astype(np.int64).reshape(len(places), -1)
            for k, values in zip(places, prints, strict=True):
                ends = pa.array(np.arange(batch.num_rows + 1) * WORDS, pa.int32())
                columns[k] = pa.ListArray.from_arrays(ends, pa.array(values))
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    kinds = [f"`{c}` {'array<long>' if c in texts else kind}" for c, kind in filled.dtypes]
    return filled.mapInArrow(sketch, ", ".join(kinds))


def likeness(a: str, b: str) -> Column:
    """How much of two fingerprints' walks agrees, from 0 (unrelated) to 1 (equal).

    Each differing bit adds to the angle between the projected strings; the likeness is its cosine.
    """
    apart = sum(F.bit_count(F.col(a)[k].bitwiseXOR(F.col(b)[k])) for k in range(WORDS))
    return F.greatest(F.cos(apart * (math.pi / BITS)), F.lit(0.0))


def as_hex(print: str) -> Column:
    return F.lower(F.concat(*(F.lpad(F.hex(F.col(print)[k]), 16, "0") for k in range(WORDS))))


def near_copies(
    docs: DataFrame, id: str = "doc_id", text: str = "text", bands: int = 32, least: float = 0.3, similarity: float = 0.8
) -> DataFrame:
    """Find documents that are another one with a few edits.

    Every band samples 63 of the fingerprint's bits in an order of its own and sorts the documents
    by them, so documents that agree in the first of these bits stand side by side, however many
    there are. Neighbours whose fingerprints are alike to ``least`` are candidates; their texts are
    compared, and at least ``similarity`` of the distinct five-word shingles must be shared.

    Texts are walked from either end, as a walk that an edit throws off keeps what lies before it.
    Equal texts count as one document, that with the smallest id. Null ids and texts without five
    words are left out. Returns (id, similar_id, similarity), the larger id first; a group
    of copies comes as links that connect it, not as all of its pairs.
    """
    rows = docs.where(F.col(id).isNotNull()).select(F.col(id).cast("long").alias("doc"), whole(text).alias("text"))
    both_ways = fingerprints(rows.withColumn("back", F.reverse("text")), "text", "back")
    prints = written(both_ways.groupBy("text", "back").agg(F.min("doc").alias("doc")), "near-copies")
    order = np.random.default_rng(29).permuted(np.tile(np.arange(BITS), (bands, 1)), axis=1)[:, :63]

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = _bits(batch.column("print"))
            for band, places in enumerate(order):
                keys = bits[:, places].astype(np.int64) @ (1 << np.arange(62, -1, -1, dtype=np.int64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(keys), band, np.int32)), pa.array(keys), *batch.columns], ["band", "key", "doc", "print"]
                )

    def candidates(print: str) -> DataFrame:
        return (
            prints.select("doc", F.col(print).alias("print"))
            .mapInArrow(sample, "band int, key long, doc long, print array<long>")
            .repartitionByRange("band", "key", "doc").sortWithinPartitions("band", "key", "doc")
            .mapInArrow(lambda batches: _neighbours(batches, least), "doc long, doc2 long")
        )

    pairs = candidates("text").union(candidates("back")).distinct()
    texts = rows.select(F.col("doc").alias("owner"), "text")
    both = (
        pairs.join(texts.withColumnRenamed("text", "text2"), F.col("doc2") == F.col("owner")).drop("owner")
        .join(texts, F.col("doc") == F.col("owner")).select("doc", "doc2", F.col("text").cast("binary"), F.col("text2").cast("binary"))
    )
    found = both.mapInArrow(_shared, "doc long, doc2 long, similarity double").where(F.col("similarity") >= similarity)
    return found.toDF(id, "similar_id", "similarity")


def _bits(prints: pa.Array) -> np.ndarray:
    values = prints.flatten().to_numpy().astype(">i8").view(np.uint8)
    return np.unpackbits(values.reshape(len(prints), -1), axis=1)


def _neighbours(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Documents next to each other in a band whose fingerprints are alike."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([*([held] if held else []), batch]).combine_chunks()
        doc, band = table.column("doc").to_numpy(), table.column("band").to_numpy()
        bits = _bits(table.column("print").chunk(0))
        alike = np.cos(np.pi * (bits[1:] != bits[:-1]).mean(1)) >= least
        near = np.flatnonzero(alike & (band[1:] == band[:-1]) & (doc[1:] != doc[:-1]))
        held = batch.slice(batch.num_rows - 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.maximum(doc[near], doc[near + 1])), pa.array(np.minimum(doc[near], doc[near + 1]))], ["doc", "doc2"]
        )


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The share of distinct five-word shingles that two texts have in common."""
    for batch in slices(batches, "text"):
        (a, ends, *_), (b, ends2, *_) = (shingles(batch.column(c)) for c in ("text", "text2"))
        found = []
        for k in range(batch.num_rows):
            own, other = np.unique(a[ends[k] : ends[k + 1]]), np.unique(b[ends2[k] : ends2[k + 1]])
            common = len(np.intersect1d(own, other, assume_unique=True))
            found.append(common / max(1, len(own) + len(other) - common))
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(found, pa.float64())], ["doc", "doc2", "similarity"])
