from pyspark.sql import functions as F

from kicau.functions import rules
from kicau.operators.graph_tables import build_nodes, interactions
from kicau.operators.posts import kept_posts
from tests.cases import CASES, NONE, case_value, records_df


def _kept(spark):
    return kept_posts(records_df(spark, [case_value(i) for i in sorted(CASES)]))


def test_edges_follow_the_decision_table(spark):
    got = {
        r["TweetId"]: (r["Interaction"], r["Target"])
        for r in interactions(_kept(spark)).select("TweetId", "Interaction", "Target").collect()
    }
    want = {cid: spec[2] for cid, spec in CASES.items() if spec[2] is not None}
    assert got == want


def test_nodes_follow_the_decision_table(spark):
    nodes = build_nodes(_kept(spark)).collect()
    got = {r["TweetId"]: (r["RetweetObject"], r["QuoteObject"]) for r in nodes}
    want = {cid: spec[3] for cid, spec in CASES.items() if spec[3] is not NONE}
    assert got == want
    base = [r for r in nodes if r["TweetId"] == "C01"][0]
    assert (base["Year"], base["Month"], base["Day"]) == ("2020", "03", "31")
    assert str(base["CreatedAt"]) == "2020-03-31 23:59:59"
    null_time = [r for r in nodes if r["TweetId"] == "C22"][0]
    assert null_time["CreatedAt"] is None and null_time["Year"] is None


def test_date_parts_follow_the_time_zone(spark):
    from kicau.operators.graph_tables import with_date_parts

    row = with_date_parts(_kept(spark).where("TweetId = 'C01'"), "Asia/Jakarta").first()
    assert (row["Year"], row["Month"], row["Day"]) == ("2020", "04", "01")


TEXTS = [
    ("RT @bob: hi", "bob"), ("@bob: hi", "bob"), ("RT @bob hi", "bob hi"),
    ("RT @a @b: x", "a "), ("RT @@bob: x", ""), ("mail a@b.c: x", "b.c"),
    ("RT @: x", None), ("see: @bob", None), ("hello", None), ("", None), (None, None),
    ("RT @bob\nline: x", "bob\nline"), ("@", None), ("RT @bob@: x", "bob"),
]


def test_mention_rule(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(TEXTS)], "i int, t string")
    got = dict(df.select("i", rules.mention(F.col("t")).alias("m")).collect())
    assert [got[i] for i in range(len(TEXTS))] == [m for _, m in TEXTS]


def test_render_writes_nulls_as_nothing(spark):
    df = spark.createDataFrame([(["a", None, "c"],), ([None, "b"],), (None,)], "a array<string>")
    got = [r[0] for r in df.select(rules.render_packed(F.col("a"))).collect()]
    assert got == ["[a,, c]", "[, b]", None]
