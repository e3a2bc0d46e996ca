import pytest

import corpus_pipeline
from tests.llm.rows import ODD, SCHEMA, documents, prose

LABELS = "doc_id long, quality int, toxic int"


def with_labels(spark, docs, folder):
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(r.doc_id, k % 3 and 1, int(k % 7 == 0)) for k, r in enumerate(docs.select("doc_id").collect())]
    spark.createDataFrame([*labels, (None, None, None)], LABELS).write.parquet(f"{folder}/labels.parquet")


def test_stages_keep_the_columns_and_clean_documents(spark, scratch):
    texts = [*ODD, *[prose(k % 90, 120) for k in range(120)], *[f"{prose(k, 300)} end {k}" for k in range(20)]]
    docs = documents(spark, texts).selectExpr("*", "1 as id", "2 as rate", "3 as kept")
    with_labels(spark, docs, scratch)
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, scratch)
        assert out.columns == docs.columns
        out.write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
        assert len(kept[name]) == docs.count()
    known, exact, near, mixed = kept.values()
    assert not {None, "", " ", "\n\t"} & set(known.values())
    assert {t for t in known.values()} == set(exact.values()) and len(exact) == len(set(exact.values()))
    assert set(near) <= set(exact) and len(near) >= len(exact) - 2
    assert set(mixed) <= set(near)
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, scratch)
    assert {r.doc_id for r in packed.collect()} == set(mixed)


@pytest.mark.parametrize("texts", [[], [None, "", "1 2 3"]])
def test_nothing_left_to_prepare(spark, scratch, texts):
    with_labels(spark, documents(spark, texts) if texts else spark.createDataFrame([], SCHEMA), scratch)
    assert corpus_pipeline.run(spark, scratch).count() == 0


def test_clean_documents_stay_when_toxic_text_is_rare(spark, scratch):
    """Made-up texts: one in a hundred is toxic, one in four poor, which is above its share."""
    marks = {"toxic": " grumble! Blarg", "poor": " buy now cheap", "good": ""}
    kinds = ["toxic" if k % 100 == 7 else "poor" if k % 4 == 0 else "good" for k in range(800)]
    docs = documents(spark, [prose(k, 60) + marks[kind] for k, kind in enumerate(kinds)])
    of = {7 * k + 1: kind for k, kind in enumerate(kinds)}
    labels = [(doc, int(kind == "good"), int(kind == "toxic")) for doc, kind in of.items()]
    spark.createDataFrame(labels, LABELS).write.parquet(f"{scratch}/labels.parquet")
    kept = [of[r.doc_id] for r in corpus_pipeline.target_mix(spark, docs, scratch).collect()]
    assert kept.count("good") > 0.9 * kinds.count("good")
    assert kept.count("poor") < 0.15 * len(kept)
