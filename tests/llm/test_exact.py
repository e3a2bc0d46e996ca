import hashlib

from kicau.llm.exact import exact_duplicates, without_exact_duplicates
from tests.llm.rows import ODD, SCHEMA, documents, prose


def expected(rows, keep):
    groups = {}
    for doc, text in rows:
        groups.setdefault(text or "", []).append(doc)
    return sorted(
        (doc, keep(groups[text or ""]), len(groups[text or ""]), doc == keep(groups[text or ""]),
         hashlib.sha256((text or "").encode()).hexdigest())
        for doc, text in rows
    )


def test_groups_match_a_dictionary_of_texts(spark):
    texts = ODD + [prose(k % 20, 30) for k in range(60)] + ["same start " * 20 + str(k % 5) for k in range(40)] + ["hot"] * 300
    docs = documents(spark, texts, parts=5)
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    for keep, pick in (("smallest", min), ("largest", max)):
        assert sorted(map(tuple, exact_duplicates(docs, keep=keep).collect())) == expected(rows, pick)


def test_repeated_rows_become_one_also_without_id(spark):
    docs = documents(spark, ["a", "a", "a", "b", "b"], ids=[None, 4, 4, None, None])
    kept = without_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or -1, r.text) for r in kept.collect()) == [(-1, "a"), (-1, "b"), (4, "a")]


def test_clashing_names_and_no_rows(spark):
    docs = documents(spark, ["a", "a"]).selectExpr("*", "1 as keep_id", "2 as group_size", "3 as id", "4 as n", "5 as _dropped_")
    assert exact_duplicates(docs).where("kept").count() == 1
    assert without_exact_duplicates(docs).columns == docs.columns
    assert exact_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
