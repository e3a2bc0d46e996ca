"""Phrases whose words stand together more often than their parts explain."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kicau.llm import quotient
from kicau.llm.texts import pieces, planes, slices, unplanes, whole, written
from kicau.llm.words import counted_words

SHARD_BYTES = 16 << 20
PART_KEYS = 1 << 21
SHARDS = "shard long, lang string, codes binary, words array<string>, counts array<long>, total long"
CODES = "shard long, codes binary, n long"
FOUND = "part int, shard long, keys array<long>, ranks array<long>, counts array<long>"

# Capitals become small letters; marks that end a piece become line ends.
_FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9)


def collocations(
    docs: DataFrame, lang: str = "lang", text: str = "text", least: int = 100, longest: int = 5, share: int = 100, top: int = 2000
) -> DataFrame:
    """Rank the phrases of 2 to ``longest`` words that occur ``least`` times or more, language by language.

    Texts fall into pieces at ``. , ; : ! ?`` and line ends, pieces into words at spaces and tabs; A-Z are read as
    a-z. A phrase is scored by its weakest cut in two: 1000 * its count * all words / (count of the first part *
    count of the rest), floored. A phrase inside a longer one that occurs at least ``share`` percent as often is
    left out. The ``top`` of each language are returned: lang, rank, phrase, a (its count), l and r (its parts'
    counts), n (all words of the language) and score.

    Phrases grow word by word: a phrase can only be frequent if it is so without its first and without its
    last word, so its key is that pair of numbers. Each shard of text counts its keys in quotient filters, and
    filters of the same range of permuted keys are merged. Shards get back the numbers of their frequent phrases only.

    Null texts count as empty, null languages as ``und``; repeated rows count again. Arithmetic is exact up to 10^16 words.
    Numbers of words and phrases have 32 bits; a corpus with more frequent ones of one length raises an error.
    """
    rows = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), whole(text).alias("text"))
    shards = written(rows.mapInArrow(_encode, SHARDS), "phrase-shards")
    totals = shards.groupBy("lang").agg(F.sum("total").alias("n"))
    words = counted_words(shards, least)
    numbered = words.join(_starts(words.where("shard is null").select("part", F.size("counts").alias("size")), "part", "size"), "part")
    levels = [written(numbered.where("shard is null").select("_start", F.posexplode(F.arrays_zip("langs", "words", "counts")).alias("place", "of")).select(
        _fits(F.col("_start") + F.col("place") + 1).alias("id"), F.col("of.langs").alias("lang"), F.col("of.words").alias("phrase"),
        F.col("of.words").alias("last"), F.col("of.counts").alias("n"),
    ), "frequent-words")]
    state = _next(shards.select("shard", "codes"), _replies(numbered, "places"), _named_words)
    while len(levels) < longest:
        codes = state.agg(F.sum("n")).first()[0]
        if not codes:
            break
        bits = max(16, levels[-1].agg(F.max("id")).first()[0].bit_length())
        pairs, replies = _frequent_pairs(state, codes, least, bits)
        levels.append(_phrases(pairs, levels[-1]))
        if len(levels) < longest:
            state = _next(state.select("shard", "codes"), replies, lambda codes, keys, ids: _named_pairs(codes, keys, ids, bits))
    return _ranked(levels, totals, share, top)


def _starts(sizes: DataFrame, part: str, size: str) -> DataFrame:
    """Where each part begins if parts follow each other; a row for each part, so a small table."""
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select(part, F.coalesce(F.sum(size).over(before), F.lit(0)).alias("_start"))


def _replies(rows: DataFrame, keys: str) -> DataFrame:
    """For each shard the numbers of what it has, by key."""
    known = F.zip_with(keys, "ranks", lambda key, rank: F.struct(key.alias("key"), (rank + F.col("_start") + 1).alias("id")))
    return rows.where("shard is not null").select("shard", known.alias("known"))


def _fits(number):
    return F.when(number < 1 << 32, number).otherwise(F.raise_error(F.lit("more than 2^32 frequent phrases of one length: raise least")))


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts in; for each shard and language its words and the text as their numbers, 0 for the end of a piece."""
    task, shard = TaskContext.get().partitionId() << 32, 0
    held: dict[str, tuple] = {}
    sizes = Counter()
    for batch in slices(batches, "text"):
        texts = defaultdict(list)
        for of, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist(), strict=True):
            texts[of].append(text)
        for of, parts in texts.items():
            if of not in held:
                known = defaultdict()
                known.default_factory = known.__len__
                known[b"."]  # no word has a full stop, so it stands for the end of a piece
                held[of] = known, []
            data = b"\n".join(parts)
            sizes[of] += len(data)
            for piece in pieces(data):
                tokens = piece.translate(_FOLD).replace(b"\n", b" . ").split()
                held[of][1].append(np.fromiter(map(held[of][0].__getitem__, tokens), np.uint32, len(tokens)))
            held[of][1].append(np.zeros(1, np.uint32))
        full = list(held) if sizes.total() >= 4 * SHARD_BYTES else [of for of in held if sizes[of] >= SHARD_BYTES]
        if full:
            yield _shards({of: held.pop(of) for of in full}, task + shard)
            shard += len(full)
            for of in full:
                del sizes[of]
    if held:
        yield _shards(held, task + shard)


def _shards(held: dict[str, tuple], first: int) -> pa.RecordBatch:
    rows = defaultdict(list)
    for k, (lang, (known, codes)) in enumerate(held.items()):
        codes = np.concatenate(codes)
        counts = np.bincount(codes, minlength=len(known))[1:]
        for name, value in (("shard", first + k), ("lang", lang), ("codes", _squeezed(codes)),
                            ("words", [w.decode() for w in known][1:]), ("counts", counts), ("total", int(counts.sum()))):
            rows[name].append(value)
    kinds = pa.int64(), pa.string(), pa.binary(), pa.list_(pa.string()), pa.list_(pa.int64()), pa.int64()
    return pa.RecordBatch.from_arrays([pa.array(v, kind) for v, kind in zip(rows.values(), kinds, strict=True)], list(rows))


def _squeezed(codes: np.ndarray) -> bytes:
    """Codes with runs of zeros cut to one, compressed."""
    return planes(codes[(codes != 0) | np.append(codes[1:] != 0, True)].astype("<u4"))


def _next(state: DataFrame, replies: DataFrame, renamed) -> DataFrame:
    """The shards with every frequent phrase as its number and anything else as 0."""

    def one(key: tuple, shard: pa.Table, known: pa.Table) -> pa.Table:
        found = []
        if shard.num_rows and known.num_rows:
            pairs = pa.concat_arrays(c.flatten() for c in known.column("known").chunks)
            keys, ids = (pairs.field(k).to_numpy().astype(np.uint64) for k in range(2))
            order = np.argsort(keys)
            codes = renamed(unplanes(shard.column("codes")[0].as_py(), "<u4"), keys[order], ids[order])
            if codes.any():
                found = [(key[0].as_py(), _squeezed(codes), int(np.count_nonzero(codes)))]
        kinds = (("shard", pa.int64()), ("codes", pa.binary()), ("n", pa.int64()))
        return pa.table({name: pa.array([row[k] for row in found], kind) for k, (name, kind) in enumerate(kinds)})

    known = replies.withColumnRenamed("shard", "owner")
    return written(state.groupBy("shard").cogroup(known.groupBy("owner")).applyInArrow(one, CODES), "phrase-codes")


def _named_words(codes: np.ndarray, places: np.ndarray, ids: np.ndarray) -> np.ndarray:
    names = np.zeros(max(int(codes.max(initial=0)), int(places[-1]) + 1) + 1, np.uint32)
    names[places + np.uint64(1)] = ids
    return names[codes]


def _pairs(codes: np.ndarray, bits: int) -> np.ndarray:
    """Each code with its successor, packed into one key; 0 where either is 0."""
    left, right = codes[:-1].astype(np.uint64), codes[1:].astype(np.uint64)
    return np.where((left > 0) & (right > 0), left << np.uint64(bits) | right, np.uint64(0))


def _named_pairs(codes: np.ndarray, keys: np.ndarray, ids: np.ndarray, bits: int) -> np.ndarray:
    pairs = _pairs(codes, bits)
    at = np.minimum(np.searchsorted(keys, pairs), len(keys) - 1)
    return np.where(keys[at] == pairs, ids[at], 0)


def _frequent_pairs(state: DataFrame, codes: int, least: int, bits: int) -> tuple[DataFrame, DataFrame]:
    """Neighbouring numbers that occur together often: (id, left, right, n), and what each shard has of them."""
    size, shared = 2 * bits, max(5, (codes // PART_KEYS).bit_length())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, data in zip(batch.column("shard").to_pylist(), batch.column("codes"), strict=True):
                keys = _pairs(unplanes(data.as_py(), "<u4"), bits)
                keys, counts = quotient.counted(quotient.permute(keys[keys > 0], size))
                if not len(keys):
                    continue
                parts = (keys >> np.uint64(size - shared)).astype(np.int64)
                starts = np.flatnonzero(np.diff(parts, prepend=-1))
                spans = list(zip(starts, np.append(starts[1:], len(keys)), strict=True))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(parts[starts], pa.int32()), pa.array([shard] * len(spans), pa.int64()),
                     pa.array([quotient.pack(keys[a:b], counts[a:b], size, shared) for a, b in spans], pa.binary())],
                    ["part", "shard", "filter"],
                )

    def merge(key: tuple, rows: pa.Table) -> pa.Table:
        part = key[0].as_py()
        filters = [quotient.unpack(f.as_py(), size, part, shared) for f in rows.column("filter")]
        keys, counts = quotient.counted(*(np.concatenate(v) for v in zip(*filters, strict=True)))
        keys, counts = keys[counts >= least], counts[counts >= least]
        found = [(part, None, quotient.restore(keys, size).astype(np.int64), None, counts)] if len(keys) else []
        for shard, (own, _) in zip(rows.column("shard").to_pylist() if found else [], filters, strict=False):
            at = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
            has = keys[at] == own
            if has.any():
                found.append((part, shard, quotient.restore(own[has], size).astype(np.int64), at[has], None))
        longs = pa.list_(pa.int64())
        kinds = (("part", pa.int32()), ("shard", pa.int64()), ("keys", longs), ("ranks", longs), ("counts", longs))
        return pa.table({name: pa.array([row[k] for row in found], kind) for k, (name, kind) in enumerate(kinds)})

    filters = state.select("shard", "codes").mapInArrow(count, "part int, shard long, filter binary")
    merged = written(filters.groupBy("part").applyInArrow(merge, FOUND), "phrase-pairs")
    ours = merged.where("shard is null")
    rows = merged.join(_starts(ours.select("part", F.size("keys").alias("size")), "part", "size"), "part")
    pairs = rows.where("shard is null").select("_start", F.posexplode(F.arrays_zip("keys", "counts")).alias("place", "of")).select(
        _fits(F.col("_start") + F.col("place") + 1).alias("id"), F.shiftrightunsigned("of.keys", bits).alias("left"),
        F.col("of.keys").bitwiseAND((1 << bits) - 1).alias("right"), F.col("of.counts").alias("n"),
    )
    return pairs, _replies(rows, "keys")


def _phrases(pairs: DataFrame, shorter: DataFrame) -> DataFrame:
    """Pairs of overlapping phrases as text."""
    left = shorter.select(F.col("id").alias("left"), "lang", F.col("phrase").alias("start"))
    right = shorter.select(F.col("id").alias("right"), "last")
    return written(pairs.join(left, "left").join(right, "right").select(
        "id", "lang", F.concat_ws(" ", "start", "last").alias("phrase"), "last", "n"
    ), "phrases")


def _ranked(levels: list[DataFrame], totals: DataFrame, share: int, top: int) -> DataFrame:
    counts = reduce(DataFrame.union, (level.select("lang", "phrase", "n") for level in levels))
    found = reduce(DataFrame.union, (
        level.select("lang", "phrase", F.col("n").alias("a"), F.lit(k + 1).alias("size")) for k, level in enumerate(levels)
    )).where("size > 1").withColumn("words", F.split("phrase", " "))
    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    inside = found.select("lang", "a", "words", "size", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("length")).where(
        "length between 2 and size - 1"
    ).select("lang", "a", "words", "length", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)).alias("start"))
    longer = inside.groupBy("lang", part(F.col("start"), F.col("length")).alias("phrase")).agg(F.max("a").alias("longer"))
    kept = found.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer").cast("decimal(20,0)") < share * F.col("a").cast("decimal(20,0)"))
    )
    cuts = kept.join(totals, "lang").select(
        "lang", "phrase", "a", "n", "words", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut")
    ).select("lang", "phrase", "a", "n", "cut", part(F.lit(1), F.col("cut")).alias("first"), part(F.col("cut") + 1, F.col("size")).alias("rest"))
    of = lambda name, count: counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    exact = "cast(1000 * cast(a as decimal(16,0)) * cast(n as decimal(16,0)) div (cast(l as decimal(16,0)) * cast(r as decimal(16,0))) as long)"
    weakest = cuts.join(of("first", "l"), ["lang", "first"]).join(of("rest", "r"), ["lang", "rest"]).groupBy("lang", "phrase", "a", "n").agg(
        F.min(F.struct(F.expr(exact).alias("score"), "cut", "l", "r")).alias("weakest")
    ).select("lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score")
    best = F.desc("score"), F.desc("a"), F.asc("phrase")
    spread = Window.partitionBy("lang", F.pmod(F.hash("phrase"), F.lit(64))).orderBy(*best)
    first = weakest.withColumn("_near", F.row_number().over(spread)).where(F.col("_near") <= top)
    return first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).where(
        F.col("rank") <= top
    ).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
