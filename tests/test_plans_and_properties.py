import contextlib
import io
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from kicau.operators.graph_tables import build_edges, build_nodes
from kicau.operators.posts import kept_posts
from kicau.plans import core
from tests.cases import BASE, records_df
from tests.conftest import data_dir


def _explained(df, mode):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_graph_table_plans_stay_narrow(spark):
    folder = data_dir("sf0.001")
    for df in (core.build_edges(spark, folder), core.build_nodes(spark, folder)):
        plan = _explained(df, "simple")
        assert "Exchange" not in plan
        assert "EvalPython" not in plan and "PythonUDF" not in plan
        assert plan.count("from_json(") <= 3
        assert "ReadSchema: struct<value:binary>" in _explained(df, "formatted")


json_values = st.recursive(
    st.none() | st.booleans() | st.integers(-(2**70), 2**70) | st.floats(allow_nan=False) | st.text(max_size=20),
    lambda children: st.lists(children, max_size=4) | st.dictionaries(st.text(max_size=8), children, max_size=4),
    max_leaves=12,
)
field_names = st.sampled_from(
    ["CreatedAt", "Id", "Text", "InReplyToScreenName", "Retweet", "RetweetCount", "FavoriteCount",
     "User", "QuoteStatus", "RetweetedStatus", "Lang", "UserMentionEntities", "Contributors"]
)


def _mutated(changes):
    payload = dict(BASE)
    payload.update(changes)
    return json.dumps({"payload": payload})


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    raw=st.lists(st.binary(max_size=60), max_size=20),
    mutations=st.lists(st.dictionaries(field_names, json_values, max_size=3), max_size=30),
)
def test_arbitrary_messages_never_fail(spark, raw, mutations):
    # Made-up messages: random bytes and base posts with random field values.
    values = list(raw) + [_mutated(m) for m in mutations] + [_mutated({"Lang": "in"})]
    posts = kept_posts(records_df(spark, values))
    edges, nodes = build_edges(posts), build_nodes(posts)
    n_edges, n_nodes = edges.count(), nodes.count()
    assert n_edges <= n_nodes
    assert n_nodes >= 1
    assert edges.where("Interaction = 'tweet'").count() == 0
