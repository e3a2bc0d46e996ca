import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from kicau.llm import likelihood
from kicau.llm.context_tree import log_gamma
from kicau.llm.likelihood import log_likelihood
from tests.llm.rows import ODD, SCHEMA, documents, prose


class SlowTree:
    """The same mixture with one dictionary entry for each context and bit."""

    def __init__(self, texts, depth):
        self.depth = depth
        self.counts = defaultdict(lambda: [0, 0])
        for text in texts:
            for context, byte in self.steps(text):
                for bit in range(8):
                    for length in range(depth + 1):
                        self.counts[context[depth - length :], (1 << bit) | byte >> (8 - bit)][byte >> (7 - bit) & 1] += 1
        self.longer = defaultdict(float)
        for length in range(depth, 0, -1):
            for context, node in [k for k in self.counts if len(k[0]) == length]:
                self.longer[context[1:], node] += self.weighted(context, node)

    def steps(self, text):
        data = b"\xff" * self.depth + text + b"\xff"
        return [(data[i - self.depth : i], data[i]) for i in range(self.depth, len(data))]

    def own(self, context, node):
        a, b = self.counts.get((context, node), (0, 0))
        return math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)

    def weighted(self, context, node):
        own = self.own(context, node)
        return own if len(context) == self.depth else np.logaddexp(own, self.longer[context, node]) - math.log(2)

    def one(self, context, node, length):
        short = context[self.depth - length :]
        a, b = self.counts.get((short, node), (0, 0))
        likely = (b + 0.5) / (a + b + 1)
        if length == self.depth or sum(self.counts.get((context[self.depth - length - 1 :], node), (0, 0))) == 0:
            return likely
        weight = 1 / (1 + math.exp(min(700, self.longer[short, node] - self.own(short, node))))
        return weight * likely + (1 - weight) * self.one(context, node, length + 1)

    def log10(self, text):
        total = 0
        for context, byte in self.steps(text):
            for bit in range(8):
                one = self.one(context, (1 << bit) | byte >> (8 - bit), 0)
                total += math.log10(one if byte >> (7 - bit) & 1 else 1 - one)
        return total


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode()


def learned(doc):
    return zlib.crc32(str(doc).encode()) % 5 != 1


def learn():
    return F.crc32(F.col("doc_id").cast("string")) % 5 != 1


@pytest.mark.parametrize("depth", [2, 4])
def test_scores_equal_a_slow_tree_and_plain_counts(spark, monkeypatch, depth):
    monkeypatch.setattr(likelihood, "SHARD_BYTES", 600)
    monkeypatch.setattr(likelihood, "FAN", 3)
    texts = [None, "", " ", "a", "Ünïcödé ß 漢字 🎈", "\x00 zero", "The cat. THE CAT.", *(prose(k % 9, 12) for k in range(25))]
    docs = documents(spark, texts, parts=3).selectExpr("*", "1 as id", "2 as part", "3 as word")
    rows = [(r.doc_id, lowered(r.text)) for r in docs.collect()]
    tree = SlowTree([t for d, t in rows if learned(d)], depth)
    counts = Counter(w for d, t in rows if learned(d) for w in [*t.split(), None])
    n, v = counts.total(), len(counts)
    found = {r.doc_id: r for r in log_likelihood(docs, learn(), depth=depth).collect()}
    assert len(found) == len(rows)
    for doc, text in rows:
        words = [*text.split(), None]
        row = found[doc]
        assert (row.learned, row.n_tokens, row.n_known, row.train_tokens) == (learned(doc), len(words), sum(w in counts for w in words), n)
        assert row.base_score == pytest.approx(sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in words))
        assert row.score == pytest.approx(tree.log10(text), rel=1e-5)


def test_familiar_text_is_likelier_than_shuffled_letters(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choices(["the", "cat", "sat", "on", "mat", "mice"], k=200)) for _ in range(40)]
    mixed = ["".join(rng.sample(t, len(t))) for t in texts[:5]]
    docs = documents(spark, texts + mixed, ids=[*range(45)])
    scores = {r.doc_id: r.score for r in log_likelihood(docs, F.col("doc_id") < 30).collect()}
    assert max(scores[k] for k in range(40, 45)) < 2 * min(scores[k] for k in range(30, 40))


def test_odd_rows_nothing_learned_and_no_rows(spark):
    docs = documents(spark, ODD * 2, ids=[None, *range(1, 2 * len(ODD))])
    assert log_likelihood(docs, learn()).where("score <= 0 and base_score <= 0").count() == 2 * len(ODD)
    for row in log_likelihood(documents(spark, ["ab", None]), F.lit(None).cast("boolean")).collect():
        assert row.score == pytest.approx(-8 * math.log10(2) * (3 if row.n_tokens == 2 else 1)) and row.n_known == 0
    assert log_likelihood(spark.createDataFrame([], SCHEMA), learn()).count() == 0


def test_log_gamma():
    x = np.array([0.5, 1, 1.5, 2, 7.5, 100.5, 1e6])
    assert np.allclose(log_gamma(x), [math.lgamma(v) for v in x], rtol=1e-11, atol=1e-11)
