import pytest
from pyspark.sql import functions as F

from kicau.operators.decode import decode_records
from kicau.plans.tables import records
from tests import brute
from tests.cases import payload, records_df
from tests.conftest import data_dir

DAMAGED = [
    None, b"", b"{}", b'{"payload":null}', b'{"payload":{"Id":"1"', b"\xff\xfe{}",
    b'{"payload":{"Id":"1","Text":"\xc3\x28"}}', b'[{"payload":{"Id":"1"}}]', b'"text"',
    b'{"payload":{"Id":"1","RetweetCount":"banyak"}}', b'{"payload":{"Id":"1","RetweetCount":1.5}}',
    b'{"payload":{"Id":"1","RetweetCount":3000000000}}', b'{"payload":{"Retweet":"true"}}',
    b'{"payload":{"User":"ana"}}', b'{"payload":{"Contributors":"x"}}', b'{"payload":[]}',
    b"{'payload':{'Id':'1'}}", b'{"payload":{"Id":"1"}} tail', b'{"payload":{"Id":"1"}}{"payload":{"Id":"2"}}',
    b'{"payload":{"Id":"1"}}}', b'{"payload":{"Id":"1"}},"more":1', b'{"payload":{"Id":"1"}}, {"payload":{"Id":"2"}}',
    b'{"payload":{"Id":"1"}}],"x":[1', b'{"payload":{"Id":"1"}},{"_digest_of_text":"0"}],"x":[1',
    b'{"payload":{"CreatedAt":NaN}}', b'{"payload":{"Other":Infinity}}', b'null', b'  ',
]


def test_damaged_messages_do_not_decode(spark):
    got = decode_records(records_df(spark, DAMAGED)).select("offset", "decoded").collect()
    assert [r["decoded"] for r in sorted(got)] == [False] * len(DAMAGED)


def test_embedded_statuses_must_be_whole_documents(spark):
    # Made-up quoted statuses: one whole, the others with something after them.
    quoted = ['{"Id":"9"}', '{"Id":"9"} tail', '{"Id":"9"}{"Id":"8"}', '{"Id":NaN}', "[]", "", '{"Id":"9"}],"x":[1']
    rows = decode_records(records_df(spark, [payload(Id=str(k), QuoteStatus=q) for k, q in enumerate(quoted)]))
    assert [r.quoted_parsed for r in rows.orderBy("offset").collect()] == [True] + [False] * 6


def _compare(spark, folder):
    df = decode_records(records(spark, folder)).select(
        "topic", "partition", "offset", "value", "decoded", F.col("post.Id").alias("Id"),
        "quoted_parsed", "retweeted_parsed", F.col("post.QuoteStatus").alias("qs"),
    )
    mismatches = []
    for r in df.collect():
        payload = brute.decode(r["value"])
        want_decoded = payload is not None
        got = (r["decoded"], r["Id"])
        want = (want_decoded, brute.as_text(payload.get("Id")) if payload else None)
        if want_decoded:
            q_ok, _ = brute.parse_embedded(brute.as_text(payload.get("QuoteStatus")))
            rt_text = brute.as_text(payload.get("RetweetedStatus")) if payload.get("Retweet") is True else None
            r_ok, _ = brute.parse_embedded(rt_text)
            got += (r["quoted_parsed"], r["retweeted_parsed"])
            want += (q_ok, r_ok)
        if got != want:
            mismatches.append((r["offset"], got, want))
    return mismatches


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_decoding_matches_the_brute_force_rules(spark, folder):
    assert _compare(spark, data_dir(folder)) == []
