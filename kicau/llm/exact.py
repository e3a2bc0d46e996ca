"""Exact de-duplication by sorting contents."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kicau.llm.texts import whole, written

PREFIX = 64
RUNS = "text_sha256 string, least long, most long, n long"


def exact_duplicates(
    docs: DataFrame, id: str = "doc_id", text: str = "text", keep: str = "smallest", normalised: Column | None = None
) -> DataFrame:
    """Find documents with equal contents; one of each group stays.

    Sampled splitters over (first characters, hash, id) deal the contents out to
    sorted ranges. Equal texts end up next to each other, and a very large
    group simply spans several ranges. Each range is sorted by content and
    every text is compared in full with its neighbour; only one small row for
    each run of equals leaves the range.

    ``keep`` is "smallest" or "largest", by id. ``normalised`` is the compared
    form of the text (default: the text as it is). Null texts equal the
    empty text. A null id loses to any other id; rows that repeat both id and
    text share one fate. Returns a row for every input row: id, keep_id,
    group_size, kept, text_sha256.
    """
    content = F.coalesce(normalised, F.lit("")) if normalised is not None else whole(text)
    rows = docs.select(F.col(id).cast("long").alias("id"), content.alias("text"))
    runs = (
        rows.repartitionByRange(F.substring("text", 1, PREFIX), F.xxhash64("text"), "id")
        .sortWithinPartitions("text", "id")
        .mapInArrow(_runs, RUNS)
    )
    groups = written(runs.groupBy("text_sha256").agg(
        (F.max("most") if keep == "largest" else F.min("least")).alias("keep_id"), F.sum("n").alias("group_size")
    ), "exact-groups")
    return (
        rows.select("id", F.sha2("text", 256).alias("text_sha256"))
        .join(groups, "text_sha256")
        .select(
            F.col("id").alias(id), "keep_id", "group_size",
            F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256",
        )
    )


def without_exact_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", keep: str = "smallest") -> DataFrame:
    """The documents that stay, with all their columns.

    Rows that repeat an id and its text become one row. Rows without an id can't be
    named as dropped, so one of each text among them stays too.
    """
    dropped = exact_duplicates(docs, id, text, keep).where("not kept").select(F.col(id).alias("_dropped"))
    return docs.join(dropped, docs[id] == F.col("_dropped"), "left_anti").dropDuplicates([id, text])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rows in; (digest, smallest id, largest id, rows) of each run of equal texts out."""
    last, ids, count = None, [], 0
    for batch in batches:
        found = []
        for doc, text in zip(batch.column("id").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist(), strict=True):
            if text != last:
                if last is not None:
                    found.append(_run(last, ids, count))
                last, ids, count = text, [], 0
            count += 1
            if doc is not None:
                ids = [ids[0] if ids else doc, doc]
        yield _table(found)
    if last is not None:
        yield _table([_run(last, ids, count)])


def _run(text: bytes, ids: list[int], count: int) -> tuple:
    return hashlib.sha256(text).hexdigest(), *(ids or (None, None)), count


def _table(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (("text_sha256", pa.string()), ("least", pa.int64()), ("most", pa.int64()), ("n", pa.int64()))
    return pa.RecordBatch.from_arrays(
        [pa.array([row[k] for row in rows], kind) for k, (_, kind) in enumerate(kinds)], [name for name, _ in kinds]
    )
