import numpy as np
import pytest
from pyspark.sql import functions as F

from kicau.llm import mixing
from tests.llm.rows import ODD, SCHEMA, documents, prose

TARGETS = {"calm": 0.8, "rude": 0.2}


@pytest.fixture(scope="module")
def half_rude(spark):
    """Made-up texts; half of them hold a few words that the others never have."""
    texts = [prose(k, 60) + (" grumble! Blarg" if k % 2 else "") for k in range(400)]
    docs = documents(spark, texts).cache()
    labelled = docs.where("doc_id % 3 = 0").select("doc_id", F.when(F.col("text").endswith("Blarg"), "rude").otherwise("calm").alias("domain"))
    return docs, labelled, mixing.learn_domains(docs, labelled)


def test_unseen_documents_get_their_domain(half_rude):
    docs, labelled, members = half_rude
    rows = docs.join(labelled, "doc_id", "left_anti").select("text").toArrow()
    chance = members.of(rows.column("text").combine_chunks())[1]
    rude = np.array([t.as_py().endswith("Blarg") for t in rows.column("text")])
    assert members.domains == ["calm", "rude"]
    assert np.mean((chance[:, 1] > 0.5) == rude) > 0.97


def plain_rates(parts, tokens, weight, most):
    """Projected gradient on all documents at once, run far past convergence."""
    expected = parts * tokens[:, None]
    goal = weight * (expected.sum() if most is None else most * min(expected.sum(0) / weight))
    inverse, rates = np.linalg.pinv(expected.T @ parts), np.ones(len(parts))
    for _ in range(3000):
        rates = np.clip(rates - parts @ (inverse @ (expected.T @ rates - goal)), 0, most)
    return rates, goal


def test_rates_reach_the_targets(half_rude):
    docs, _, members = half_rude
    for most in (None, 1.0):
        found = mixing.document_rates(docs, members, TARGETS, most, tolerance=1e-4).collect()
        parts = np.array([[r.membership["calm"], r.membership["rude"]] for r in found])
        tokens = np.array([r.n_tokens for r in found])
        rates, goal = plain_rates(parts, tokens, np.array([0.8, 0.2]), most)
        reached = (parts * tokens[:, None]).T @ [r.rate for r in found]
        assert np.allclose(reached, (parts * tokens[:, None]).T @ rates, rtol=0.02)
        assert np.allclose(reached, goal, rtol=1e-6 if most is None else 0.1)
        assert all(0 <= r.rate <= (most or r.rate) for r in found)


def test_ceilings_bind_only_domains_above_them():
    weight, ceiling = np.array([0.9, 0.09, 0.01]), np.array([False, True, True])
    for totals, goal in (
        ([990, 9, 1], [990, 9, 1]), ([900, 1000, 1], [900, 901 / 0.91 * 0.09, 1]), ([90, 500, 500], [90, 9, 1]), ([0, 5, 5], [0, 0, 0]),
    ):
        assert np.allclose(mixing._goal(np.array(totals, float), weight, 1.0, ceiling), goal)


def test_documents_are_used_by_their_rate(spark):
    docs = documents(spark, [*map(str, range(3000)), None]).selectExpr("*", "1 as _use", "2 as rate")
    rates = docs.select("doc_id", (F.col("doc_id") % 3 * 0.75).alias("rate"))
    used = mixing.mixed(docs, rates)
    assert used.columns == docs.columns
    counts = {r[0]: r[1] for r in used.groupBy(F.col("doc_id") % 3).count().collect()}
    assert 0 not in counts and 700 < counts[1] < 800 and 1400 < counts[2] < 1600


def test_odd_texts_and_nothing_to_learn(spark, half_rude):
    docs = documents(spark, ODD).selectExpr("*", "1 as id", "2 as part", "3 as domain")
    found = mixing.document_rates(docs, half_rude[2], TARGETS).collect()
    words = {r.doc_id: len((r.text or "").encode().split()) for r in docs.collect()}
    assert {r.doc_id: r.n_tokens for r in found} == words
    empty = spark.createDataFrame([], SCHEMA)
    assert mixing.learn_domains(docs, empty.selectExpr("doc_id", "lang as domain")) is None
    assert {r.rate for r in mixing.document_rates(docs, None, TARGETS).collect()} == {1.0}
    assert mixing.document_rates(empty, half_rude[2], TARGETS).count() == 0


def test_targets_are_reached_on_real_labels(spark):
    from kicau.llm import queries
    from kicau.llm.texts import documents as stored
    from tests.conftest import data_dir

    folder = data_dir("sf0.01")
    docs = stored(spark, folder)
    members = mixing.learn_domains(docs, queries.reviewed_domains(spark, folder))
    found = mixing.document_rates(docs, members, queries.DOMAIN_WEIGHTS).collect()
    tokens = {d: sum(r.rate * r.n_tokens * r.membership[d] for r in found) for d in queries.DOMAIN_WEIGHTS}
    for domain, weight in queries.DOMAIN_WEIGHTS.items():
        assert tokens[domain] / sum(tokens.values()) == pytest.approx(weight, rel=0.01)
