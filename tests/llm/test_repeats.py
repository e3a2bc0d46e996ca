import hashlib
import random
from collections import Counter

import pytest

from kicau.llm import repeats
from tests.llm.rows import ODD, SCHEMA, documents, prose


def plain_cut(texts, length):
    seen = Counter(t[k : k + length] for t in texts for k in range(len(t) - length + 1))
    for text in texts:
        gone = bytearray(len(text))
        for k in range(len(text) - length + 1):
            if seen[text[k : k + length]] > 1:
                gone[k : k + length] = b"\1" * length
        spans = sum(gone[k] and not (k and gone[k - 1]) for k in range(len(text)))
        kept = bytes(b for b, g in zip(text, gone, strict=True) if not g)
        yield len(text), sum(gone), spans, hashlib.sha256(kept).hexdigest()


@pytest.mark.parametrize("crowd", [100_000, 3])
def test_cut_matches_a_count_of_all_strings(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    rng = random.Random(4)
    shared = [prose(900 + k, 60)[:size] for k, size in enumerate((199, 200, 201, 230, 300, 340))]
    texts = [t if t is None or len(t) < 10_000 else t[:3000] for t in ODD]
    for k in range(120):
        parts = [prose(k, rng.randrange(60)), *rng.sample(shared, rng.randrange(3)), prose(k + 500, rng.randrange(40))]
        texts.append("".join(parts))
    texts += [prose(7, 80)] * 5 + ["ab" * 150, "é" * 120, prose(8, 100) * 2]
    docs = documents(spark, texts, parts=4)
    expected = dict(zip((r.doc_id for r in docs.collect()), plain_cut([(r.text or "").encode() for r in docs.collect()], 200), strict=True))
    found = {r.doc_id: tuple(r)[1:] for r in repeats.without_repeats(docs).collect()}
    assert found == expected


def test_no_rows_repeated_ids_and_clashing_names(spark):
    assert repeats.without_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
    docs = documents(spark, [prose(1, 90)] * 3 + [prose(2, 90)], ids=[5, 5, None, None]).selectExpr("*", "1 as id", "2 as mark", "3 as gram")
    assert sorted(r.n_removed == r.n_bytes for r in repeats.without_repeats(docs).collect()) == [False, True, True, True]
