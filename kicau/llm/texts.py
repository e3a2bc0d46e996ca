"""What the corpus operators share: reading documents, Arrow text buffers, written intermediates."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kicau.session import new_run_dir

SLICE_BYTES = 4 << 20


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def whole(text: str) -> Column:
    """A text column with null read as the empty text."""
    return F.coalesce(F.col(text).cast("string"), F.lit(""))


def written(rows: DataFrame, name: str) -> DataFrame:
    """Write rows once to the shared work folder and read them back, which cuts their lineage."""
    path = new_run_dir(rows.sparkSession, name)
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def slices(batches: Iterator[pa.RecordBatch], text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of text, or a single longer row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        offsets = flat(batch.column(text))[1]
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
            stop = min(max(stop, start + 1), batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column and the offsets of its rows in them."""
    _, offsets, data = column.buffers()
    wide = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    offsets = np.frombuffer(offsets, wide)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), offsets


def pieces(text: bytes, limit: int = SLICE_BYTES) -> Iterator[bytes]:
    """Cut a text at spaces into parts of about ``limit`` bytes; a longer word stays whole."""
    start = 0
    while start < len(text):
        space = text.find(b" ", start + limit)
        stop = len(text) if space < 0 else space
        yield text[start:stop]
        start = stop


def zipped(data: bytes) -> bytes:
    return len(data).to_bytes(8, "little") + (pa.compress(data, codec="zstd", asbytes=True) if data else b"")


def unzipped(data: bytes) -> bytes:
    size = int.from_bytes(data[:8], "little")
    return pa.decompress(data[8:], size, codec="zstd", asbytes=True) if size else b""


def planes(numbers: np.ndarray) -> bytes:
    """Numbers compressed with their first bytes together, then their second bytes, and so on."""
    return zipped(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes())


def unplanes(data: bytes, kind: str) -> np.ndarray:
    """The numbers that ``planes`` has compressed."""
    table = np.frombuffer(unzipped(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(table.T).view(kind).ravel()


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every run, one run after the other."""
    if not len(lengths):
        return np.zeros(0, np.int64)
    ends = np.cumsum(lengths)
    return np.arange(ends[-1]) + np.repeat(starts - (ends - lengths), lengths)


class Ranges:
    """Sorted ranges of pairs of longs, cut from a sample so that each has about as many rows.

    Spark's own range partitioning would compute all rows twice, once for its sample. Rows of one very
    common first value are spread over several ranges by the second.
    """

    ROWS_EACH = 60
    DOCS_EACH = 40

    def __init__(self, docs: DataFrame, keys: Callable[[DataFrame], DataFrame], parts: int):
        """``keys`` makes the pairs from documents; it is applied to a sample of them here."""
        self.parts = parts
        share = min(1.0, self.DOCS_EACH * parts / max(1, docs.count()))
        pairs = keys(docs.sample(share, seed=5) if share < 1 else docs)
        few = F.pmod(F.xxhash64(*pairs.columns), F.lit(1000)) < F.lit(25 if share < 1 else 1000)
        found = pairs.where(few).limit(100 * self.ROWS_EACH * parts).toArrow()
        first, second = (c.to_numpy() for c in found.columns)
        order = np.lexsort((second, first))[np.linspace(0, len(first), parts + 1)[1:-1].astype(int)] if len(first) else np.zeros(0, int)
        self.first, self.second = first[order], second[order]

    def of(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The range of each pair."""
        low, high = (np.searchsorted(self.first, first, side) for side in ("left", "right"))
        for place in np.unique(low[high > low]):
            rows = np.flatnonzero((low == place) & (high > low))
            low[rows] += np.searchsorted(self.second[place : high[rows[0]]], second[rows], "right")
        return low
