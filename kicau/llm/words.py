"""Corpus-wide counts of the words of many shards of text."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kicau.llm.texts import planes, unplanes, unzipped, written, zipped

PART_WORDS = 1 << 20
PIECES = "part int, shard long, lang string, words binary, places binary, counts binary"
FOUND = "part int, shard long, langs array<string>, words array<string>, places array<long>, ranks array<long>, counts array<long>"


def counted_words(shards: DataFrame, least: int = 1) -> DataFrame:
    """Add up the counts of equal words over all shards and tell each shard what became of its words.

    ``shards`` has shard, lang, words (distinct) and counts; words of different languages differ. Words are dealt out to
    parts by their hash, as compressed lists, and each part adds up its own. For every part there is a row without a shard that lists its words
    with ``least`` occurrences or more (langs, words, counts), and for every shard that has some of them a row with their
    places in the shard's list, their ranks in the part's list and their counts in all.
    """
    total = shards.agg(F.sum(F.size("words"))).first()[0] or 0
    parts = max(32, total // PART_WORDS)
    pieces = shards.select("shard", "lang", "words", "counts").mapInArrow(lambda batches: _dealt(batches, parts), PIECES)
    return written(pieces.groupBy("part").applyInArrow(lambda rows: _added(rows, least), FOUND), "word-counts")


def _dealt(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            shard, lang, words = (batch.column(name)[row].as_py() for name in ("shard", "lang", "words"))
            counts = batch.column("counts")[row].values.to_numpy()
            words = [w.encode() for w in words]
            part = np.fromiter((crc32(w) % parts for w in words), np.int64, len(words))
            order = np.argsort(part, kind="stable")
            starts = np.flatnonzero(np.diff(part[order], prepend=-1))
            rows = [order[a:b] for a, b in zip(starts, np.append(starts, len(order))[1:], strict=True)]
            columns = (
                part[order[starts]], [shard] * len(rows), [lang] * len(rows), [zipped(b" ".join(words[k] for k in at)) for at in rows],
                [planes(at.astype("<u4")) for at in rows], [planes(counts[at].astype("<i8")) for at in rows],
            )
            kinds = pa.int32(), pa.int64(), pa.string(), pa.binary(), pa.binary(), pa.binary()
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], ["part", "shard", "lang", "words", "places", "counts"])


def _added(rows: pa.Table, least: int) -> pa.Table:
    part = rows.column("part")[0].as_py()
    shards, langs = rows.column("shard").to_pylist(), rows.column("lang").to_pylist()
    totals: dict[str, dict[bytes, int]] = {}
    for lang, words, counts in zip(langs, rows.column("words"), rows.column("counts"), strict=True):
        total = totals.setdefault(lang, defaultdict(int))
        for word, count in zip(unzipped(words.as_py()).split(b" "), unplanes(counts.as_py(), "<i8").tolist(), strict=True):
            total[word] += count
    kept = [(lang, word, n) for lang, total in sorted(totals.items(), key=str) for word, n in total.items() if n >= least]
    ranks: dict[str, dict] = {lang: {} for lang in totals}
    for rank, (lang, word, _) in enumerate(kept):
        ranks[lang][word] = rank
    counts = np.array([n for _, _, n in kept], np.int64)
    found = [(part, None, [k for k, _, _ in kept], [w.decode() for _, w, _ in kept], None, None, counts)] if kept else []
    for shard, lang, words, places in zip(shards, langs, rows.column("words"), rows.column("places"), strict=True):
        own = np.array([ranks[lang].get(word, -1) for word in unzipped(words.as_py()).split(b" ")], np.int64)
        has = own >= 0
        if has.any():
            found.append((part, shard, None, None, unplanes(places.as_py(), "<u4")[has].astype(np.int64), own[has], counts[own[has]]))
    longs, texts = pa.list_(pa.int64()), pa.list_(pa.string())
    kinds = pa.int32(), pa.int64(), texts, texts, longs, longs, longs
    names = "part", "shard", "langs", "words", "places", "ranks", "counts"
    return pa.table({name: pa.array([row[k] for row in found], kind) for k, (name, kind) in enumerate(zip(names, kinds, strict=True))})
