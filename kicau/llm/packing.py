"""Pack tokenised documents into training sequences that hold to the sources' proportions."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict, deque
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kicau.llm.texts import flat, ragged, slices, whole, written

LANE_TOKENS = 4_000_000
LEAST_PIECE = 256
KNOWN_WORDS = 2_000_000
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def pack(
    docs: DataFrame, tokenizer: str, end_id: int = 1, length: int = 2048,
    id: str = "doc_id", text: str = "text", source: str = "source",
) -> DataFrame:
    """Cut documents into pieces and pack them into sequences of at most ``length`` tokens.

    ``tokenizer`` is the path of a tokenizers file that every machine has. Documents are dealt out by
    hash to lanes of about LANE_TOKENS tokens. In a lane every source has a queue, and
    deficit round-robin fills each window: a source earns tokens by its share of the whole
    corpus, the source that is owed most is served next, and what stays owed goes on to the
    next window. What a lane starts with is what all lanes before it leave
    owed. Sequences are full; the rest of a lane is cut into sequences of
    powers of two, so ``length`` must be one and nothing needs padding.

    Every row is packed whole, each row on its own if ids repeat; null texts have only the end token,
    null sources share a queue. Returns one row for each piece: id, start and length in the document's
    ids, the ids' CRC-32, the document's tokens, sequence_id, and the offset in the sequence.
    """
    rows = docs.select(F.col(id).cast("long").alias("doc"), F.coalesce(F.col(source).cast("string"), F.lit("")).alias("queue"), whole(text).alias("text"))
    encoded = written(
        rows.mapInArrow(lambda batches: _encode(batches, tokenizer, end_id), "doc long, queue string, n long, ids binary"), "packing"
    )
    lanes = -(-(encoded.agg(F.sum("n")).first()[0] or 0) // LANE_TOKENS) or 1
    dealt = encoded.withColumn("lane", F.pmod(F.xxhash64("doc", "n", F.crc32("ids")), F.lit(lanes)))
    owed = _owed(dealt.groupBy("lane", "queue").agg(F.sum("n").alias("n")))
    packed = dealt.groupBy("lane").cogroup(owed.groupBy("at")).applyInArrow(
        lambda rows, owed: _pack_lane(rows, owed, length), PIECES
    )
    return packed.withColumnRenamed("doc_id", id)


def _owed(sizes: DataFrame) -> DataFrame:
    """(at, queue, share, owed) by lane: each queue's share of all tokens, and the tokens it is owed when a lane starts."""
    lanes = sizes.groupBy("lane").agg(F.sum("n").alias("lane_n"))
    before = Window.orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    lanes = lanes.select("lane", F.coalesce(F.sum("lane_n").over(before), F.lit(0)).alias("earlier"), F.sum("lane_n").over(Window.partitionBy()).alias("total"))
    queue = Window.partitionBy("queue")
    served = queue.orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select(
        "lane", "queue", F.sum("n").over(queue).alias("all"), F.coalesce(F.sum("n").over(served), F.lit(0)).alias("served")
    ).join(lanes, "lane").select(
        "lane", "queue", (F.col("all") / F.col("total")).alias("share"),
        (F.col("all") / F.col("total") * F.col("earlier") - F.col("served")).alias("owed"),
    ).toDF("at", "queue", "share", "owed")


class WordTokens:
    """A tokenizer whose tokens never span white space, with the ids of the words it has met.

    At most KNOWN_WORDS words are kept; then it starts anew.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.forget()

    def forget(self) -> None:
        self.words, self.ids, self.ends = pa.array([], pa.string()), np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def places(self, words: pa.Array) -> np.ndarray:
        """Where each of the distinct words stands in the list of known ones; new ones are encoded first."""
        found = pc.index_in(words, value_set=self.words)
        new = words.filter(found.is_null())
        if len(new):
            if len(self.words) + len(new) > KNOWN_WORDS and len(self.words):
                self.forget()
                return self.places(words)
            ids = [x.ids for x in self.library.encode_batch_fast(new.to_pylist(), add_special_tokens=False)]
            ends = np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids)))
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(ids), np.uint32, int(ends[-1]))])
            self.ends = np.concatenate([self.ends, self.ends[-1] + ends])
            found = found.fill_null(0).to_numpy().copy(), found.is_null().to_numpy(zero_copy_only=False)
            found[0][found[1]] = len(self.words) + np.arange(len(new))
            self.words = pa.concat_arrays([self.words, new])
            return found[0]
        return found.to_numpy()

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, each followed by the end token, and the offsets of the texts in them."""
        parts = pc.ascii_split_whitespace(texts)
        coded = parts.flatten().dictionary_encode()
        at = self.places(coded.dictionary)[coded.indices.to_numpy()]
        starts, sizes = self.ends[at], np.diff(self.ends)[at]
        ends = np.concatenate([[0], np.cumsum(sizes)])[parts.offsets.to_numpy() - parts.offsets[0].as_py()]
        lengths = np.diff(ends) + 1
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        ids = np.full(offsets[-1], end_id, np.uint32)
        inside = np.ones(len(ids), bool)
        inside[offsets[1:] - 1] = False
        ids[inside] = self.ids[ragged(starts, sizes)]
        return ids, offsets


_tokenizer = lru_cache(maxsize=1)(WordTokens)


def _encode(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", 16 << 20):
        ids, offsets = _tokenizer(tokenizer).encode(batch.column("text"), end_id)
        if _tokenizer(tokenizer).library.get_vocab_size() <= 1 << 16:
            ids = ids.astype("<u2")
        places = pa.array(offsets * ids.itemsize, pa.int32())
        binary = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, places.buffers()[1], pa.py_buffer(ids)])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc"), batch.column("queue"), pa.array(np.diff(offsets)), binary], ["doc", "queue", "n", "ids"]
        )


def _pack_lane(rows: pa.Table, owed: pa.Table, length: int) -> pa.Table:
    rows = rows.sort_by([("doc", "ascending"), ("n", "ascending")]).combine_chunks()
    sizes = rows.column("n").to_numpy()
    served = round_robin(
        sizes.tolist(), rows.column("queue").to_pylist(), length,
        {q: (share, start) for q, share, start in zip(*(owed.column(c).to_pylist() for c in ("queue", "share", "owed")), strict=True)},
    )
    doc, start, size = cut(np.array(served, np.int64).reshape(-1, 3), sequence_ends(int(sizes.sum()), length))
    ends = sequence_ends(int(sizes.sum()), length)
    place = np.cumsum(size) - size
    sequence = np.searchsorted(ends, place, side="right")
    data, offsets = flat(rows.column("ids").chunk(0)) if len(rows) else (np.zeros(0, np.uint8), np.zeros(1, np.int64))
    width = (offsets[-1] - offsets[0]) // max(1, int(sizes.sum()))
    ids = data[offsets[0] : offsets[-1]].view(f"<u{width or 4}").astype("<u4")
    first = (np.cumsum(sizes) - sizes)[doc] + start
    sums = [zlib.crc32(ids[a:b]) for a, b in zip(first.tolist(), (first + size).tolist(), strict=True)]
    lane = rows.column("lane")[0].as_py() if len(rows) else 0
    columns = [
        rows.column("doc").take(pa.array(doc)), pa.array(start), pa.array(size), pa.array(sums, pa.int64()), pa.array(sizes[doc]),
        pa.array((lane << 32) + sequence), pa.array(place - np.concatenate([[0], ends])[sequence]),
    ]
    return pa.table(columns, [c.split()[0] for c in PIECES.split(", ")])


def round_robin(sizes: list[int], queues: list[str], length: int, owed: dict[str, tuple[float, float]]) -> list[tuple[int, int, int]]:
    """Serve all documents as (row, start, tokens); ``owed`` has each queue's share and what it is owed at the start."""
    waiting: dict[str, deque] = defaultdict(deque)
    for row, (size, queue) in enumerate(zip(sizes, queues, strict=True)):
        waiting[queue].append((row, 0, size))
    names = sorted(waiting)
    share = np.array([owed[q][0] for q in names])
    credit = np.array([owed[q][1] for q in names])
    served, left = [], sum(sizes)
    while left:
        credit += share * length
        room = min(length, left)
        left -= room
        while room:
            k = int(credit.argmax())
            queue = waiting[names[k]]
            row, start, size = queue.popleft()
            take = min(room, size, max(LEAST_PIECE, int(credit[k])))
            if take < size:
                queue.appendleft((row, start + take, size - take))
            if served and served[-1][0] == row and served[-1][1] + served[-1][2] == start:
                served[-1] = (row, served[-1][1], served[-1][2] + take)
            else:
                served.append((row, start, take))
            room -= take
            credit[k] = credit[k] - take if queue else -np.inf
    return served


def sequence_ends(tokens: int, length: int) -> np.ndarray:
    """Where sequences end: full ones, then the binary digits of the rest."""
    rest = tokens % length
    sizes = [length] * (tokens // length) + [1 << k for k in reversed(range(length.bit_length())) if rest >> k & 1]
    return np.cumsum(np.array(sizes, np.int64))


def cut(served: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split (row, start, tokens) runs at the sequences' ends."""
    after = np.cumsum(served[:, 2])
    cuts = np.union1d(after, ends)
    size = np.diff(cuts, prepend=0)
    run = np.searchsorted(after, cuts, side="left")
    begin = cuts - size - (after - served[:, 2])[run]
    return served[run, 0], served[run, 1] + begin, size
