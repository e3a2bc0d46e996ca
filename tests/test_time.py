import datetime as dt

from pyspark.sql import functions as F

from kicau.functions.time import (
    date_parts, format_utc_seconds, millis_text_to_timestamp, millis_to_timestamp, truncate_to,
)

UTC = dt.timezone.utc


def test_millis_to_whole_seconds(spark):
    values = [1585699199999, -1500, 0, 999, 253402300799999, 253402300800000, -62135596800000,
              -62135596801000, None, 9223372036854775807]
    df = spark.createDataFrame([(v,) for v in values], "ms bigint")
    got = [r[0] for r in df.select(F.unix_seconds(millis_to_timestamp(F.col("ms")))).collect()]
    assert got == [1585699199, -1, 0, 0, 253402300799, None, -62135596800, None, None, None]


def test_millis_text(spark):
    texts = ["1585612800000", "1585612800999.9", "+5000", "-1500", "1.5e12", "Sun Mar 29 11:57:53 +0000 2026",
             "", " 1000", None, "99999999999999999999999999999", "1585699199999.9999999", "1585699199000\n", ".5", "-.5", "7000."]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(F.unix_seconds(millis_text_to_timestamp(F.col("t")))).collect()]
    assert got == [1585612800, 1585612800, 5, -1, None, None, None, None, None, None, 1585699199, None, 0, 0, 7]


def test_parts_and_text_ignore_the_session_zone(spark):
    ts = dt.datetime(2020, 3, 31, 23, 59, 59, tzinfo=UTC)
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Jakarta", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            df = spark.createDataFrame([(ts,)], "ts timestamp")
            y, m, d = date_parts(F.col("ts"))
            row = df.select(y, m, d, format_utc_seconds(F.col("ts")),
                            F.unix_seconds(truncate_to(F.col("ts"), 3600))).first()
            assert tuple(row) == ("2020", "03", "31", "2020-03-31 23:59:59", 1585699200 - 3600)
            jy, jm, jd = date_parts(F.col("ts"), "Asia/Jakarta")
            assert tuple(df.select(jy, jm, jd).first()) == ("2020", "04", "01")
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
