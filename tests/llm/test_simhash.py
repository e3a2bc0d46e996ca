import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from kicau.llm import simhash
from tests.llm.rows import ODD, SCHEMA, documents, prose


def plain_fingerprint(text):
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").replace("\x0b", " ").replace("\x0c", " ")
             .replace("\t", " ").replace("\n", " ").replace("\r", " ").split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, radius):
    root = {doc: doc for doc in prints}

    def top(x):
        while root[x] != x:
            x = root[x]
        return x

    docs = sorted(prints)
    for i, a in enumerate(docs):
        for b in docs[i + 1 :]:
            if (prints[a] ^ prints[b]).bit_count() <= radius:
                x, y = sorted((top(a), top(b)))
                root[y] = x
    return {doc: top(doc) for doc in docs}


def test_groups_match_all_pairs(spark):
    rng = random.Random(3)
    texts = list(ODD)
    for k in range(30):
        words = prose(k, 400).split()
        for _ in range(6):
            texts.append(" ".join(words))
            words[rng.randrange(400)] = "Changed"
    docs = documents(spark, texts)
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {r.doc_id: plain_fingerprint(r.text) for r in docs.collect()}
    assert {k: r.fingerprint for k, r in found.items()} == {k: f"{v:016x}" for k, v in prints.items()}
    parts = plain_components(prints, 4)
    assert {k: r.component_id for k, r in found.items()} == parts
    kept = {r.doc_id for r in simhash.without_near_duplicates(docs).collect()}
    assert kept == set(parts.values())


def test_bit_planes_match_counted_distances():
    rng = np.random.default_rng(1)
    group = np.sort(rng.integers(0, 12, 900))
    centre = rng.integers(0, 2**63, 12).astype(np.uint64)
    bits = centre[group]
    for _ in range(5):
        bits = bits ^ (np.uint64(1) << rng.integers(0, 64, 900).astype(np.uint64))
    for radius in (0, 3, 4, 9):
        found = {(a, b) for x, y in simhash.near_pairs(bits, group, radius) for a, b in zip(x.tolist(), y.tolist(), strict=True)}
        assert found == {
            (a, b) for a in range(900) for b in range(a + 1, 900)
            if group[a] == group[b] and int(bits[a] ^ bits[b]).bit_count() <= radius
        }


def test_large_groups_are_compared_in_tiles(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 20)
    prints = spark.range(120).select((F.pow(2, F.col("id") % 40) + F.col("id") * 0).cast("long").alias("bits")).distinct()
    links = simhash.linked(prints, 4)
    assert simhash.star_components(links, "a", "b").select("component").distinct().count() == 1


def test_no_rows_and_clashing_names(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    docs = documents(spark, ["a b c d", "a b c d", "e"], ids=[None, 5, 2]).selectExpr("*", "1 as bits", "2 as component_id", "3 as first")
    assert sorted(r.component_id for r in simhash.near_duplicates(docs).collect()) == [2, 5, 5]
    assert simhash.without_near_duplicates(docs).columns == docs.columns
