import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from kicau.llm import packing
from tests.llm.rows import ODD, SCHEMA, documents, prose


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_ids_match_the_library(tokenizer, monkeypatch):
    texts = [t or "" for t in ODD] + ["<|endoftext|> it's  Á b\x0b\x85c\x1cd", "́x ́y", prose(1, 500), "ΑΣ Σ"]
    library = Tokenizer.from_file(tokenizer)
    expected = [[*library.encode(t, add_special_tokens=False).ids, 1] for t in texts]
    for known in (10_000, 300):
        monkeypatch.setattr(packing, "KNOWN_WORDS", known)
        words = packing.WordTokens(tokenizer)
        for part in (slice(0, 9), slice(9, 30), slice(0, 30)):
            ids, offsets = words.encode(pa.array(texts[part]), 1)
            assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:], strict=False)] == expected[part]


def test_every_id_is_packed_once(spark, tokenizer, monkeypatch):
    monkeypatch.setattr(packing, "LANE_TOKENS", 40_000)
    texts = [*ODD, *[prose(k, 40 * (k % 7)) for k in range(80)]]
    docs = documents(spark, texts)
    library = Tokenizer.from_file(tokenizer)
    ids = {r.doc_id: [*library.encode(r.text or "", add_special_tokens=False).ids, 1] for r in docs.collect()}
    pieces = packing.pack(docs, tokenizer).collect()
    at, sequences = defaultdict(int), defaultdict(list)
    for r in sorted(pieces, key=lambda r: (r.doc_id, r.start)):
        assert r.start == at[r.doc_id] and r.length > 0 and r.doc_tokens == len(ids[r.doc_id])
        at[r.doc_id] += r.length
        assert r.ids_crc32 == zlib.crc32(np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4").tobytes())
        sequences[r.sequence_id].append((r.offset, r.length))
    assert at == {k: len(v) for k, v in ids.items()}
    for runs in sequences.values():
        runs.sort()
        ends = np.cumsum([n for _, n in runs])
        assert [o for o, _ in runs] == [0, *ends[:-1]]
        assert ends[-1] <= 2048 and ends[-1] & (ends[-1] - 1) == 0


def test_windows_hold_to_the_shares():
    rng = np.random.default_rng(0)
    queues = rng.choice(["a", "b", "c"], 900, p=[0.6, 0.3, 0.1]).tolist()
    sizes = rng.integers(1, 3000, 900).tolist()
    total = Counter()
    for q, n in zip(queues, sizes, strict=True):
        total[q] += n
    served = packing.round_robin(sizes, queues, 2048, {q: (n / sum(sizes), 0.0) for q, n in total.items()})
    so_far, done = Counter(), 0
    for row, _, n in served:
        so_far[queues[row]] += n
        done += n
        assert all(abs(so_far[q] - done * total[q] / sum(sizes)) < 3 * 2048 for q in total)
    assert so_far == total


def test_no_rows_clashing_names_and_repeated_ids(spark, tokenizer):
    assert packing.pack(spark.createDataFrame([], SCHEMA), tokenizer).count() == 0
    docs = documents(spark, ["a b", "a b", None], ids=[3, 3, None]).selectExpr("doc_id", "text", "cast(null as string) source", "1 as lane", "2 as ids", "3 as n")
    assert sum(r.length for r in packing.pack(docs, tokenizer).collect()) == 7
