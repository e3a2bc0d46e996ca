import random

from kicau.llm.fingerprints import fingerprints, likeness, near_copies
from tests.llm.rows import ODD, SCHEMA, documents, prose


def test_likeness_follows_the_edits(spark):
    rng = random.Random(5)
    rows = []
    for k in range(24):
        text = prose(k, 300)
        edited = list(text)
        for _ in range((0, 2, 20)[k % 3]):
            place = rng.randrange(len(edited))
            edited[place : place + rng.randrange(2)] = "z" * rng.randrange(2)
        rows.append((k % 3, text, "".join(edited), prose(k + 100, 300)))
    table = fingerprints(spark.createDataFrame(rows, "edits int, text string, edited string, other string"), "text", "edited", "other")
    found = table.select("edits", likeness("text", "edited").alias("near"), likeness("text", "other").alias("far")).collect()
    mean = [sum(r.near for r in found if r.edits == k) / 8 for k in range(3)]
    assert all(r.near == 1 for r in found if r.edits == 0)
    assert mean[1] > 0.7 > 0.3 > sum(r.far for r in found) / 24
    assert mean[1] > mean[2] > 0.25


def test_equal_texts_have_equal_fingerprints(spark):
    docs = documents(spark, ODD * 3, parts=5).selectExpr("*", "text as copy", "1 as id")
    found = fingerprints(docs, "text")
    assert found.columns == docs.columns
    prints = {}
    for row in found.collect():
        prints.setdefault(row.copy or "", set()).add(tuple(row.text))
    assert all(len(p) == 1 for p in prints.values())
    assert prints[""] == {(0, 0, 0, 0)}
    assert len({p for s in prints.values() for p in s}) == len(prints)
    assert fingerprints(spark.createDataFrame([], SCHEMA), "text").count() == 0


def test_near_copies_are_linked(spark):
    rng = random.Random(8)
    texts, group = list(ODD), [None] * len(ODD)
    for k in range(40):
        words = prose(k, 400).split()
        for _ in range(4):
            texts.append(" ".join(words))
            group.append(k)
            words[rng.randrange(400)] = "changed"
    docs = documents(spark, texts + texts[-8:]).selectExpr("*", "1 as doc", "2 as print", "3 as owner")
    of = dict(zip(range(1, 7 * len(texts), 7), group, strict=True))
    found = near_copies(docs).collect()
    assert all(r.similarity >= 0.8 and of[r.doc_id] == of[r.similar_id] is not None for r in found)
    assert len({r.doc_id for r in found}) >= 0.95 * 40 * 3
    assert near_copies(spark.createDataFrame([], SCHEMA)).count() == 0
