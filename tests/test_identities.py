from collections import defaultdict

import pytest

from kicau.operators import identities
from kicau.operators.graph_tables import build_edges, interactions
from kicau.operators.posts import kept_posts
from kicau.plans import identities as jobs
from tests.cases import embedded, payload, records_df
from tests.conftest import data_dir


def user(id, name):
    return {"Id": id, "ScreenName": name}


def test_ids_of_targets(spark):
    # Made-up posts, each with the id that its target should get.
    mentions = [user(None, "Dewi"), user("77", "DEWI"), user("78", "dewi")]
    status = embedded(User=user("55", "budi"))
    cases = {
        "r1": (dict(InReplyToScreenName="citra", InReplyToUserId="44"), "44"),
        "r2": (dict(InReplyToScreenName="citra"), None),
        "q1": (dict(QuoteStatus=status), "55"),
        "t1": (dict(Retweet=True, RetweetedStatus=status, Text="RT @dewi: x", UserMentionEntities=mentions), "55"),
        "t2": (dict(Retweet=True, Text="RT @dewi: x", UserMentionEntities=mentions), "77"),
        "t3": (dict(Retweet=True, Text="RT @eka: x", UserMentionEntities=mentions), None),
        "t4": (dict(Retweet=True, RetweetedStatus=embedded(User=None), Text="RT @dewi: x", UserMentionEntities=mentions), None),
    }
    posts = kept_posts(records_df(spark, [payload(Id=k, User=user(k, "ana"), **changes) for k, (changes, _) in cases.items()]))
    found = {r.source_id: r.target_id for r in identities.edges_with_ids(interactions(posts)).collect()}
    assert found == {k: want for k, (_, want) in cases.items()}


def test_a_renamed_account_stays_one(spark):
    # Made-up posts: account 1 writes as ana and as Anna, and is answered under a third spelling.
    values = [
        payload(Id="1", User=user("1", "ana"), InReplyToScreenName="budi", InReplyToUserId="2"),
        payload(Id="2", User=user("1", "Anna"), InReplyToScreenName="budi", InReplyToUserId="2"),
        payload(Id="3", User=user("2", "budi"), InReplyToScreenName="ANNA", InReplyToUserId="1"),
        payload(Id="4", User=user("2", "budi"), InReplyToScreenName="budi", InReplyToUserId="2"),
    ]
    edges = identities.account_edges(identities.edges_with_ids(interactions(kept_posts(records_df(spark, values)))))
    found = {(r.account_id, r.started, r.received, r.partners) for r in identities.accounts(edges).collect()}
    assert found == {("1", 2, 1, 1), ("2", 2, 3, 1)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_account_table_equals_plain_counts(spark, folder):
    from kicau.plans import core

    rows = [r for r in identities.edges_with_ids(interactions(core.kept(spark, data_dir(folder)))).collect()]
    assert len(rows) == build_edges(core.kept(spark, data_dir(folder))).count()
    want = defaultdict(lambda: [0, 0, set(), set()])
    for r in rows:
        if r.source_id is not None and r.target_id is not None:
            want[r.source_id][0] += 1
            want[r.target_id][1] += 1
            want[r.source_id][2].add(r.target_id)
            want[r.target_id][2].add(r.source_id)
            want[r.source_id][3].add(r.Source)
            want[r.target_id][3].add(r.Target)
    found = {r.account_id: r for r in jobs.account_graph(spark, data_dir(folder)).collect()}
    assert set(found) == set(want)
    for id, (started, received, others, names) in want.items():
        row = found[id]
        assert (row.started, row.received, row.partners) == (started, received, len(others - {id}))
        assert row.screen_name in names


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_shared_names_equal_a_plain_search(spark, folder):
    from kicau import schemas

    records = spark.read.schema(schemas.RECORDS).parquet(f"{data_dir(folder)}/year_records.parquet")
    rows = [r for r in identities.edges_with_ids(interactions(kept_posts(records))).collect() if r.CreatedAt is not None]
    shown = defaultdict(set)
    for r in rows:
        for name, id in ((r.Source, r.source_id), (r.Target, r.target_id)):
            if name and id is not None:
                shown[name.lower()].add((r.CreatedAt, id))
    counts = defaultdict(lambda: [0, 0])
    for r in rows:
        if r.Source and r.source_id is not None:
            counts[r.Source.lower(), r.source_id][0] += 1
        if r.Target:
            before = [(at, id) for at, id in shown[r.Target.lower()] if at <= r.CreatedAt] if r.target_id is None else []
            latest = max((at for at, _ in before), default=None)
            holder = r.target_id if r.target_id is not None else min((id for at, id in before if at == latest), default=None)
            counts[r.Target.lower(), holder][1] += 1
    want = set()
    for name, of in shown.items():
        for account in {id for _, id in of} if len({id for _, id in of}) > 1 else ():
            times = [at for at, id in of if id == account]
            later = min(((at, id) for at, id in of if at > max(times)), default=(None, None))[1]
            want.add((name, account, min(times), max(times), *counts[name, account], later))
    found = [tuple(r) for r in jobs.account_name_changes(spark, data_dir(folder)).collect()]
    assert set(found) == want and len(found) == len(want)
    assert folder == "sf0.001" or want
