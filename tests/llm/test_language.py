import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kicau.llm import language
from tests.conftest import data_dir
from tests.llm.rows import ODD, SCHEMA, documents


def test_held_out_languages_are_recognised(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    network = language.train(docs.where(~language.held_out("doc_id")), sample=150)
    found = language.predict_languages(docs, network).join(docs, "doc_id").where(language.held_out("doc_id")).collect()
    assert len(found) > 200
    assert np.mean([r.lang_pred == r.lang for r in found]) > 0.95
    assert all(0 <= r.score <= 1 for r in found)


@pytest.mark.parametrize("left_out", ["de", "es", "fr"])
def test_texts_in_a_language_that_was_not_learned_are_rejected(spark, left_out):
    docs = spark.read.parquet(f"{data_dir('sf0.1')}/documents.parquet").where("lang is not null and length(text) > 0")
    learned = F.col("lang") != left_out
    network = language.train(docs.where(learned & ~language.held_out("doc_id")), with_unknown=True)
    shown = docs.where(language.held_out("doc_id"))
    counts = {r.learned: r["count"] for r in shown.groupBy(learned.alias("learned")).count().collect()}
    kept = {r.learned: r["count"] for r in language.in_known_language(shown, network).groupBy(learned.alias("learned")).count().collect()}
    assert kept[True] >= 0.99 * counts[True]
    assert kept.get(False, 0) <= 0.15 * counts[False]


def test_gradients_match_finite_differences():
    network = language.ByteNetwork(["a", "b", "c"])
    for k, v in network.weights.items():
        network.weights[k] = v.astype(np.float64)
    rng = np.random.default_rng(2)
    windows, target = rng.integers(0, 256, (5, language.WINDOW)).astype(np.uint8), np.array([0, 1, 2, 1, 0])
    loss = lambda: -np.log(language.softmax(network.scores(windows))[np.arange(5), target]).mean()
    found = network.gradients(windows, target)
    for name, gradient in found.items():
        for at in [tuple(rng.integers(0, n) for n in gradient.shape) for _ in range(6)]:
            weights = network.weights[name]
            weights[at] += 1e-5
            above = loss()
            weights[at] -= 2e-5
            assert abs((above - loss()) / 2e-5 - gradient[at]) < 1e-4
            weights[at] += 1e-5


def test_texts_without_letters_are_undetermined(spark):
    docs = documents(spark, [*ODD, "123 !!", "½ ²", "漢"])
    network = language.ByteNetwork(["de", "en"])
    found = {r.doc_id: r.lang_pred for r in language.predict_languages(docs, network).collect()}
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert all((found[k] == "und") == (not any(c.isalpha() for c in t or "")) for k, t in texts.items())
    kept = language.in_known_language(docs, network, least=0)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {k for k, v in found.items() if v != "und"}


def test_a_whole_text_counts_not_its_start():
    network = language.ByteNetwork(["x", "y"])
    text = "a" * 300 + "b" * 900
    windows = np.zeros((5, language.WINDOW), np.uint8)
    windows.reshape(-1)[: len(text)] = np.frombuffer(text.encode(), np.uint8)
    mean = (network.scores(windows) * [[256], [256], [256], [256], [176]]).sum(0) / len(text)
    assert np.allclose(network.predict(pa.array([text]))[1], language.softmax(mean[None]).max())


def test_nothing_to_learn(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert language.train(empty) is None
    docs = documents(spark, ["some text", None]).selectExpr("*", "1 as lang_pred", "2 as score", "3 as id", "4 as _draw")
    assert {r.lang_pred for r in language.predict_languages(docs, None).collect()} == {"und"}
    assert language.predict_languages(empty, None).count() == 0
    assert language.in_known_language(docs, None).count() == 0
    assert language.train(docs, sample=3).languages == ["de"]
