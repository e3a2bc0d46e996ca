"""Findings about message keys against a plain reading of each message."""

import json
from collections import defaultdict

import pytest

from kicau.operators.drift import schema_findings
from kicau.plans.tables import records
from tests.cases import payload, records_df
from tests.conftest import data_dir


def _type(value):
    for kind, name in ((bool, "boolean"), ((int, float), "number"), (str, "string"), (dict, "object"), (list, "array")):
        if isinstance(value, kind):
            return name
    return "null"


def _pairs(value):
    try:
        message = json.loads(bytes(value).decode("utf-8"))
    except (TypeError, ValueError):
        return set()
    body = message.get("payload") if isinstance(message, dict) else None
    if not isinstance(body, dict):
        return set()
    found = {(k, _type(v)) for k, v in body.items()}
    if isinstance(body.get("User"), dict):
        found |= {(f"User.{k}", _type(v)) for k, v in body["User"].items()}
    mentions = body.get("UserMentionEntities")
    for mention in mentions if isinstance(mentions, list) else []:
        if isinstance(mention, dict):
            found |= {(f"UserMentionEntities.{k}", _type(v)) for k, v in mention.items()}
    return found


def test_counts_match_a_plain_reading(spark):
    rows = records(spark, data_dir("sf0.01"))
    seen = defaultdict(list)
    for r in rows.select("value", "timestamp").collect():
        for pair in _pairs(r.value) if r.value is not None else ():
            seen[pair].append(r.timestamp)
    found = {(r.path, r.json_type): (r.records, r.first_seen, r.last_seen) for r in schema_findings(rows).collect()}
    assert found == {pair: (len(times), min(times), max(times)) for pair, times in seen.items()}


@pytest.mark.parametrize("changes,path,json_type,finding", [
    ({"QuotedStatus": {"Id": "1"}}, "QuotedStatus", "object", "unknown"),
    ({"lang": "in"}, "lang", "string", "unknown"),
    ({"RetweetCount": "many"}, "RetweetCount", "string", "mismatch"),
    ({"RetweetCount": 1.5}, "RetweetCount", "number", "ok"),
    ({"Retweet": 1}, "Retweet", "number", "mismatch"),
    ({"Text": [1]}, "Text", "array", "ok"),
    ({"User": None}, "User", "null", "ok"),
    ({"User": "ana"}, "User", "string", "mismatch"),
    ({"User": {"Id": "1", "a.b": True}}, "User.a.b", "boolean", "unknown"),
    ({"UserMentionEntities": [3, {"Id": 1}, {"Id": 2}]}, "UserMentionEntities.Id", "number", "ok"),
])
def test_findings(spark, changes, path, json_type, finding):
    found = {(r.path, r.json_type): (r.finding, r.records) for r in schema_findings(records_df(spark, [payload(**changes)])).collect()}
    assert found[path, json_type] == (finding, 1)


def test_other_values_are_left_out(spark):
    # Values made up to be no JSON object with a payload object.
    values = [None, b"\xff", "", "[]", '{"payload":1}', '{"payload":{"Id":"1"}}]', '{"payload":{"Id":"1"}},{}', '{"payload":{"Id":"1"}} x', '{"Payload":{"Id":"1"}}']
    assert schema_findings(records_df(spark, values)).count() == 0
