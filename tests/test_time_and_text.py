"""Calendar parts, tokens, wire encoding and the locations file."""

import json

import pytest
from pyspark.sql import functions as F

from tallyshop import jobs
from tallyshop.functions.decode import decode_strict
from tallyshop.functions.text import space_tokens
from tallyshop.functions.time import calendar_parts

# (epoch ms, UTC parts, America/Los_Angeles parts) as (year, month, day, hour, minutes)
CALENDAR = [
    (-1, (1969, 12, 31, 23, 59), (1969, 12, 31, 15, 59)),
    (0, (1970, 1, 1, 0, 0), (1969, 12, 31, 16, 0)),
    (1456747200000, (2016, 2, 29, 12, 0), (2016, 2, 29, 4, 0)),
    (1509870600000, (2017, 11, 5, 8, 30), (2017, 11, 5, 1, 30)),
    (1509874200000, (2017, 11, 5, 9, 30), (2017, 11, 5, 1, 30)),
    (1514764799999, (2017, 12, 31, 23, 59), (2017, 12, 31, 15, 59)),
    (1514764800000, (2018, 1, 1, 0, 0), (2017, 12, 31, 16, 0)),
]


@pytest.mark.parametrize("session_tz", ["UTC", "Asia/Kolkata"])
def test_calendar_parts_do_not_depend_on_session_zone(spark, session_tz):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", session_tz)
    try:
        df = spark.createDataFrame([(ms,) for ms, _, _ in CALENDAR], "ms BIGINT").withColumn("ts", F.timestamp_millis("ms"))
        for tz, idx in (("UTC", 1), ("America/Los_Angeles", 2)):
            parts = calendar_parts(F.col("ts"), tz)
            got = {r.ms: (r.year, r.month, r.day, r.hour, r.minutes) for r in df.select(
                "ms", *[parts[p].alias(p) for p in ("year", "month", "day", "hour", "minutes")]).collect()}
            for case in CALENDAR:
                assert got[case[0]] == case[idx], (tz, case)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


TOKENS = [
    ("a b a", ["a", "b", "a"]),
    ("a  b ", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("", [""]),
    ("  ", []),
    ("a\tb\nc", ["a\tb\nc"]),
    (None, []),
]


def test_space_tokens(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(TOKENS)], "i INT, value STRING")
    got = {r.i: r.t for r in df.select("i", space_tokens(F.col("value")).alias("t")).collect()}
    for i, (_, expected) in enumerate(TOKENS):
        assert got[i] == expected, TOKENS[i]


def test_republished_messages_round_trip(spark, odd):
    raw = spark.read.parquet(f"{odd}/raw_events.parquet")
    values = jobs.republish_archive_events(spark, odd)
    assert values.count() == raw.count()
    sample = [r.value for r in values.collect()]
    order = ["messageId", "timestamp", "visitOrigin", "deviceType", "os", "location", "department", "productId",
             "quantity", "action", "transactionId", "paymentType", "shipmentType"]
    for v in sample:
        obj = json.loads(v)
        assert list(obj) == [k for k in order if k in obj]
        # Compact, literal non-ASCII, '/' and '&' unescaped: what a plain compact encoder writes.
        assert v == json.dumps(obj, separators=(",", ":"), ensure_ascii=False)
    # Rows without nulls decode strictly back to their 13 fields.
    full = raw.dropna()
    decoded = decode_strict(
        values.withColumn("topic", F.lit("t")).withColumn("kafka_partition", F.lit(0)).withColumn("kafka_offset", F.lit(0).cast("long"))
    )
    assert decoded.count() >= full.count()
    back = decoded.select("transactionId", "timestamp", "department", "quantity").collect()
    src = full.select("transaction_id", F.unix_millis("timestamp").alias("ms"), "department", "quantity").collect()
    assert set(tuple(r) for r in src) <= set(tuple(r) for r in back)


def test_load_locations(spark, sf001):
    rows = jobs.load_locations(spark, sf001).collect()
    assert len(rows) == 50 and len({r.location for r in rows}) == 50
    assert all(r.location == r.location.strip() and len(r.location) == 2 for r in rows)
    assert any(r.name == "New York" for r in rows)
    assert all("\r" not in r.name and "\r" not in r.location for r in rows)


def test_locations_file_with_bare_carriage_returns(spark, tmp_path):
    from tallyshop.sources.locations import load_locations

    # A made-up three-line file: bare CR line ends, padded fields.
    path = tmp_path / "states.csv"
    path.write_bytes(b"ALABAMA,Alabama,AL\rNEW YORK , New York, NY\r\tTEXAS,Texas,TX \r")
    rows = sorted(tuple(r) for r in load_locations(spark, str(path)).collect())
    assert rows == [("ALABAMA", "Alabama", "AL"), ("NEW YORK", "New York", "NY"), ("TEXAS", "Texas", "TX")]
