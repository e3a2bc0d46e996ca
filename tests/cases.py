"""Small hand-built records for rule tests. All names and texts are made up for the tests."""

import datetime as dt
import json

from kicau import schemas

BASE = {
    "CreatedAt": 1585699199999, "Id": "1", "Text": "halo", "Retweet": False,
    "RetweetCount": 0, "FavoriteCount": 0, "Lang": "in",
    "User": {"ScreenName": "ana", "FollowersCount": 10, "FriendsCount": 20,
             "FavouritesCount": 30, "StatusesCount": 40, "Verified": False,
             "Protected": False},
}

EMBEDDED = {
    "CreatedAt": 1585612800000, "Id": "9", "Text": "asli", "Retweet": False,
    "RetweetCount": 5, "FavoriteCount": 6, "Lang": "en",
    "User": {"ScreenName": "budi", "FollowersCount": 1, "FriendsCount": 2,
             "FavouritesCount": 3, "StatusesCount": 4, "Verified": True},
}

OBJ = "[2020-03-31 00:00:00, 9, asli,, 5, 6, false, en, budi, 1, 2, 3, 4, true]"


def embedded(**changes):
    e = dict(EMBEDDED)
    e.update(changes)
    return e


def payload(**changes):
    p = dict(BASE)
    p.update(changes)
    return json.dumps({"payload": p})


def records_df(spark, values, topic="t"):
    """Broker-layout rows, one per value (str, bytes or None)."""
    ts = dt.datetime(2020, 4, 1, tzinfo=dt.timezone.utc)
    rows = []
    for i, v in enumerate(values):
        if isinstance(v, str):
            v = v.encode("utf-8")
        rows.append((None, v, topic, 0, i, ts, 0))
    return spark.createDataFrame(rows, schemas.RECORDS)


# Case id -> (payload changes, changes to the embedded status or None,
#             expected edge (Interaction, Target) or None,
#             expected node (RetweetObject, QuoteObject) or None when no node).
NONE = object()
CASES = {
    "C01": ({}, None, None, (None, None)),
    "C02": ({"InReplyToScreenName": "citra"}, None, ("reply", "citra"), (None, None)),
    "C03": ({"QuoteStatus": "E"}, None, ("quote", "budi"), (None, OBJ)),
    "C04": ({"Retweet": True, "RetweetedStatus": "E", "Text": "RT @dewi: x"}, None,
            ("retweet", "budi"), (OBJ, None)),
    "C05": ({"Retweet": True, "Text": "RT @dewi: x"}, None, ("retweet", "dewi"), (None, None)),
    "C06": ({"Retweet": True, "RetweetedStatus": "E", "QuoteStatus": "E"}, None,
            ("retweet", "budi"), (OBJ, OBJ)),
    "C07": ({"InReplyToScreenName": "citra", "Retweet": True, "RetweetedStatus": "E",
             "QuoteStatus": "E"}, None, ("reply", "citra"), (OBJ, OBJ)),
    "C08": ({"RetweetedStatus": "E"}, None, None, (None, None)),
    "C09": ({"InReplyToScreenName": "citra", "Retweet": None}, None, None, (None, None)),
    "C10": ({"InReplyToScreenName": "citra", "Lang": "id"}, None, None, NONE),
    "C11": ({"Lang": None}, None, None, NONE),
    "C12": ({"InReplyToScreenName": "ana"}, None, ("reply", "ana"), (None, None)),
    "C13": ({"InReplyToScreenName": ""}, None, ("reply", ""), (None, None)),
    "C14": ({"QuoteStatus": "E"}, {"FavoriteCount": None}, ("quote", "budi"), (None, None)),
    "C15": ({"QuoteStatus": {}}, None, ("quote", None), (None, None)),
    "C16": ({"QuoteStatus": "not json"}, None, None, (None, None)),
    "C17": ({"Retweet": True, "RetweetedStatus": "E", "Text": "RT @dewi: x"},
            {"MediaEntities": [{"VideoVariants": []}]}, ("retweet", "dewi"), (None, None)),
    "C18": ({"InReplyToScreenName": "citra", "RetweetCount": "many"}, None, None, NONE),
    "C19": ({"QuotedStatus": "E"}, None, None, (None, None)),
    "C20": ({"QuoteStatus": "E"}, {"MediaEntities": [{"Sizes": {"0": {"Width": 1}}}]},
            ("quote", "budi"), (None, OBJ)),
    "C21": ({"Retweet": True}, None, ("retweet", None), (None, None)),
    "C22": ({"InReplyToScreenName": "citra", "CreatedAt": None}, None, ("reply", "citra"),
            (None, None)),
}


def case_value(case_id):
    changes, emb_changes, _, _ = CASES[case_id]
    e = embedded(**(emb_changes or {}))
    resolved = {"Id": case_id}
    for k, v in changes.items():
        resolved[k] = e if v == "E" else v
    # C14 and C15 follow the object form; C03 sends the status as JSON text
    # to cover both encodings.
    if case_id == "C03":
        resolved["QuoteStatus"] = json.dumps(e)
    return payload(**resolved)
