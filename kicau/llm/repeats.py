"""Remove byte strings that occur more than once in the corpus.

Suffixes are compared by way of a sampled cover: in every string of ``length`` bytes one place is
chosen by the string's content alone, so two equal strings have their sampled places at the
same offset. Sampled places are sorted by the bytes after them, those without an equal drop out, and
all strings around the rest are merged and compared with their equals.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kicau.llm.texts import Ranges, flat, ragged, slices, whole

GRAM = 32
PLACE_BITS = np.uint64(28)
MIXERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)
CROWD = 100_000
SAMPLED = "id long, mark int, gram long, around long, start int, starts int"


def without_repeats(docs: DataFrame, length: int = 200, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove each byte that is covered by a ``length``-byte string that also starts anywhere else.

    Strings are judged on the input, lie within one text, and may overlap their equal. Null texts count as
    empty. Rows are told apart by id and content, so rows that repeat both count
    as copies of each other. Returns for every row: id, n_bytes, n_removed, n_spans
    (maximal removed runs), kept_sha256.
    """
    raw = whole(text).cast("binary")
    rows = docs.select(F.col(id).cast("long").alias("id"), F.hash(raw).alias("mark"), raw.alias("text"))
    found = covered(rows, length)
    spans = found.groupBy("id", "mark").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
    return _beside(rows, spans, "left").select("id", "text", "spans.start", "spans.stop").mapInArrow(
        _cut, "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    ).withColumnRenamed("id", id)


def _beside(rows: DataFrame, lists: DataFrame, how: str) -> DataFrame:
    """Texts with what was found for them; both uses in one plan share the shuffle of the texts."""
    keys = lists.withColumnsRenamed({"id": "_id", "mark": "_mark"})
    return rows.join(keys.hint("merge"), F.col("id").eqNullSafe(F.col("_id")) & (F.col("mark") == F.col("_mark")), how)


def covered(rows: DataFrame, length: int) -> DataFrame:
    """(id, mark, start, stop) of text that repeated strings cover; spans may overlap."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = Ranges(rows, lambda some: some.mapInArrow(lambda batches: map(_keys, _sample(batches, length)), "gram long, spread long"), parts)
    alike = (
        rows.mapInArrow(lambda batches: _dealt(_sample(batches, length), ranges), f"{SAMPLED}, part int")
        .repartitionById(parts, F.col("part")).drop("part")
        .sortWithinPartitions("gram", "around", "id")
        .mapInArrow(_alike, f"{SAMPLED}, settled boolean, shown boolean")
    )
    crowds = alike.where("shown").groupBy("gram").count().where(F.col("count") > CROWD).select("gram", F.lit(True).alias("crowd"))
    lists = alike.where("shown").join(crowds, "gram", "left").groupBy("id", "mark").agg(
        F.collect_list(F.struct("gram", "start", "starts", F.coalesce("crowd", F.lit(False)).alias("crowd"))).alias("places")
    )
    around = (
        _beside(rows, lists, "inner").select("id", "mark", "text", F.explode("places").alias("p"))
        .select("id", "mark", "p.*", F.expr(f"substring(text, p.start + 1, p.starts + {length - 1})").alias("text"))
    )
    settled = alike.where("settled").select("id", "mark", "start", (F.col("start") + F.col("starts") + length - 1).alias("stop"))
    compared = (
        around.where("not crowd").select("gram", "id", "mark", "start", "text")
        .repartition("gram").sortWithinPartitions("gram")
        .mapInArrow(lambda batches: _compare(batches, length), "id long, mark int, start int, stop int")
    )
    return settled.union(compared).union(_crowded(around.where("crowd"), length))


def _crowded(around: DataFrame, length: int) -> DataFrame:
    """The same comparison for places with very many different surroundings: string by string, in a plain count."""
    strings = around.select("id", "mark", "start", "text", F.explode(F.sequence(F.lit(0), F.col("starts") - 1)).alias("k")).select(
        "id", "mark", (F.col("start") + F.col("k")).alias("start"), F.expr(f"unhex(md5(substring(text, k + 1, {length})))").alias("string")
    )
    repeated = strings.groupBy("string").count().where("count > 1").select("string")
    return strings.join(repeated, "string").select("id", "mark", "start", (F.col("start") + length).alias("stop"))


def grams(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the GRAM bytes from every place on."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.empty(len(data), np.uint64)
    for k in range(8):
        part = words[k::8]
        part[:] = padded[k : k + 8 * len(part)].view(np.uint64)
    n = max(0, len(data) - GRAM + 1)
    found = words[:n] * MIXERS[0]
    for k in range(1, GRAM // 8):
        found ^= found >> np.uint64(29)
        found *= MIXERS[1]
        found += words[8 * k : 8 * k + n] * MIXERS[k]
    found ^= found >> np.uint64(32)
    found *= MIXERS[2]
    return found ^ found >> np.uint64(29)


def least(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` values in a row."""
    filled = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    filled[: len(values)] = values
    blocks = filled.reshape(-1, width)
    before = np.minimum.accumulate(blocks, 1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(after[: len(values) - width + 1], before[width - 1 : len(values)])


def strings(hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A hash of the ``sizes`` bytes from each start on, put together from those of its grams."""
    found = sizes.astype(np.uint64) * MIXERS[3] + hashes[starts + sizes - GRAM]
    for k in range(0, int(sizes.max(initial=0)) - GRAM, GRAM):
        found = np.where(k < sizes - GRAM, (found ^ found >> np.uint64(31)) * MIXERS[1] + hashes[np.minimum(starts + k, len(hashes) - 1)], found)
    return found


def _sample(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Each sampled place with the string starts that chose it, and a hash of all their bytes."""
    for batch in slices(batches, "text"):
        data, offsets = flat(batch.column("text"))
        data, offsets = data[offsets[0] : offsets[-1]], offsets - offsets[0]
        count = np.maximum(np.diff(offsets) - length + 1, 0)
        if not count.any():
            continue
        hashes = grams(data)
        places = np.arange(len(hashes), dtype=np.uint64)
        chosen = least(hashes >> PLACE_BITS << PLACE_BITS | places, length - GRAM + 1) & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))
        start, doc = ragged(offsets[:-1], count), np.repeat(np.arange(len(count)), count)
        place = chosen[start].astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], (place[1:] != place[:-1]) | (doc[1:] != doc[:-1])]))
        runs = np.diff(np.append(first, len(start)))
        around = strings(hashes, start[first], runs + length - 1) + (place[first] - start[first]).astype(np.uint64)
        at = pa.array(doc[first])
        yield pa.RecordBatch.from_arrays(
            [batch.column("id").take(at), batch.column("mark").take(at), pa.array(hashes[place[first]].view(np.int64)), pa.array(around.view(np.int64)),
             pa.array((start[first] - offsets[doc[first]]).astype(np.int32)), pa.array(runs.astype(np.int32))],
            [c.split()[0] for c in SAMPLED.split(", ")],
        )


def _keys(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Places by gram; those of one gram, which a single text can hold by the thousand, in random order."""
    place = batch.column("id").fill_null(0).to_numpy().view(np.uint64) * MIXERS[0] + batch.column("start").to_numpy().astype(np.uint64)
    place = (place ^ place >> np.uint64(29)) * MIXERS[1]
    return pa.RecordBatch.from_arrays([batch.column("gram"), pa.array((place ^ place >> np.uint64(32)).view(np.int64))], ["gram", "spread"])


def _dealt(batches: Iterator[pa.RecordBatch], ranges: Ranges) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        part = ranges.of(*(column.to_numpy() for column in _keys(batch).columns))
        yield batch.append_column("part", pa.array(part, pa.int32()))


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep sorted places whose gram occurs again.

    ``settled``: all bytes around are equal to those around another place. ``shown``: the first of such
    equals, and every other place, goes on to be compared. What touches a batch's edge may go on in
    the next one and is taken as occurring again, which costs a comparison only.
    """
    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        gram, around = batch.column("gram").to_numpy(), batch.column("around").to_numpy()
        same_gram = np.concatenate([[True], gram[1:] == gram[:-1], [True]])
        same = np.concatenate([[False], (gram[1:] == gram[:-1]) & (around[1:] == around[:-1]), [False]])
        edge = (gram == gram[0]) | (gram == gram[-1])
        again = same_gram[:-1] | same_gram[1:] | edge
        columns = [*batch.columns, pa.array(same[:-1] | same[1:]), pa.array(~same[:-1])]
        yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "settled", "shown"]).filter(pa.array(again))


def _compare(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Compare all strings around places with the same gram; a gram's last rows wait for the next batch."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        gram = batch.column("gram").to_numpy()
        done = int(np.searchsorted(gram == gram[-1], True))
        if done or held and held[-1].column("gram")[0].as_py() != gram[0]:
            yield _repeated([*held, batch.slice(0, done)], length)
            held = []
        held.append(batch.slice(done))
    if held:
        yield _repeated(held, length)


def _repeated(parts: list[pa.RecordBatch], length: int) -> pa.RecordBatch:
    table = pa.Table.from_batches(parts).combine_chunks()
    data, offsets = flat(table.column("text").chunk(0))
    data, offsets = data[offsets[0] : offsets[-1]], offsets - offsets[0]
    count = np.diff(offsets) - length + 1
    start, row = ragged(offsets[:-1], count), np.repeat(np.arange(len(count)), count)
    marks = strings(grams(data), start, np.full(len(start), length))
    order = np.argsort(marks)
    equal = np.concatenate([[False], marks[order][1:] == marks[order][:-1], [False]])
    again = np.zeros(len(start) + 1, bool)
    again[order] = equal[:-1] | equal[1:]
    again = again[:-1]
    opens = again & ~np.concatenate([[False], again[:-1] & (row[1:] == row[:-1])])
    closes = again & ~np.concatenate([again[1:] & (row[1:] == row[:-1]), [False]])
    at, base = row[opens], table.column("start").to_numpy()
    begin = base[at] + start[opens] - offsets[at]
    end = base[at] + start[closes] - offsets[at] + length
    columns = [table.column("id").take(pa.array(at)), table.column("mark").take(pa.array(at)), pa.array(begin, pa.int32()), pa.array(end, pa.int32())]
    return pa.table(columns, ["id", "mark", "start", "stop"]).combine_chunks().to_batches()[0] if len(at) else pa.RecordBatch.from_pylist(
        [], pa.schema([("id", pa.int64()), ("mark", pa.int32()), ("start", pa.int32()), ("stop", pa.int32())])
    )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, starts, stops in zip(*(batch.column(k).to_pylist() for k in ("text", "start", "stop")), strict=True):
            kept, at, spans = hashlib.sha256(), 0, 0
            last, removed = -1, 0
            for start, stop in sorted(zip(starts or (), stops or (), strict=True)):
                if start > last:
                    kept.update(text[at:start])
                    spans += 1
                    last = start
                removed += max(0, stop - max(start, last))
                last = at = max(last, stop)
            kept.update(text[at:])
            rows.append((len(text), removed, spans, kept.hexdigest()))
        columns = [pa.array([r[k] for r in rows], kind) for k, kind in enumerate([pa.int64()] * 3 + [pa.string()])]
        yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])
