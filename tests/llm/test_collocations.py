import random
import re
from collections import Counter

import numpy as np

from kicau.llm import quotient
from kicau.llm.collocations import collocations
from tests.llm.rows import ODD, SCHEMA, documents


def expected(rows, least, longest, share, top):
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                for k in range(len(words) - size + 1):
                    counts.setdefault(lang, Counter())[tuple(words[k : k + size])] += 1
    out = []
    for lang, of in counts.items():
        found = {p: a for p, a in of.items() if len(p) > 1 and a >= least}
        inside = Counter()
        for p, a in found.items():
            for size in range(2, len(p)):
                for k in range(len(p) - size + 1):
                    inside[p[k : k + size]] = max(inside[p[k : k + size]], a)
        scored = []
        for p, a in found.items():
            if p in inside and 100 * inside[p] >= share * a:
                continue
            n = totals[lang]
            score, _, left, right = min((1000 * a * n // (of[p[:k]] * of[p[k:]]), k, of[p[:k]], of[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), left, right, n))
        for rank, (score, a, p, left, right, n) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, n, -score))
    return sorted(out)


def made_up(seed, texts):
    """Made-up texts over a few words, with phrases that repeat."""
    rng = random.Random(seed)
    words = ["The", "cat", "sat", "ÉTÉ", "on", "mat", "x\x1cy", " z"]
    found = []
    for _ in range(texts):
        parts = [rng.choice([rng.choice(words), "new york city hall", "a b a b a"]) for _ in range(rng.randint(0, 30))]
        found.append("".join(p + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\x0b"]) for p in parts))
    return found


def test_ranking_matches_brute_force_counts(spark):
    docs = documents(spark, ODD + made_up(1, 300), parts=4).selectExpr("*", "1 as shard", "2 as total").withColumnRenamed("source", "words")
    docs = docs.selectExpr("doc_id", "if(doc_id % 5 = 0, null, lang) as lang", "text", "shard", "total", "words")
    rows = [(r.lang, r.text) for r in docs.collect()]
    for least, share, top in ((3, 100, 2000), (10, 60, 7)):
        found = collocations(docs, least=least, share=share, top=top)
        assert sorted(map(tuple, found.collect())) == expected(rows, least, 5, share, top)


def test_no_rows_and_no_frequent_phrase(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert collocations(documents(spark, [None, "", "one two three"])).count() == 0
    assert collocations(documents(spark, ["one. one. one."]), least=2).count() == 0


def test_filters_restore_every_key_and_count():
    rng = np.random.default_rng(3)
    for size in (16, 34, 64):
        for n in (1, 2, 3, 50, 5000):
            keys = np.unique(np.append(rng.integers(0, 1 << (size - 1), n).astype(np.uint64), np.uint64(1)))
            mixed, counts = quotient.counted(quotient.permute(keys, size), rng.integers(1, 600, len(keys)))
            assert sorted(quotient.restore(mixed, size)) == sorted(keys)
            for shared in (0, 5):
                for part in range(1 << shared):
                    own = mixed >> np.uint64(size - shared) == part if shared else np.ones(len(mixed), bool)
                    back = quotient.unpack(quotient.pack(mixed[own], counts[own], size, shared), size, part, shared) if own.any() else (mixed[own], counts[own])
                    assert np.array_equal(back[0], mixed[own]) and np.array_equal(back[1], counts[own])
