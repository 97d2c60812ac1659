"""Message decoding: the strict and lenient rules on chosen cases and on whole topic tables."""

import json

import pytest

from tallyshop import jobs
from tallyshop.functions.decode import decode_lenient, decode_strict
from tallyshop.schema import MESSAGE_FIELDS
from tests import lenient_reference as ref

# A made-up message used as the base of every case below.
SAMPLE = {
    "messageId": 1, "timestamp": 1514764799999, "visitOrigin": "app_ad", "deviceType": "phone", "os": "android",
    "location": "CA", "department": "TV & Video", "productId": 42, "quantity": 3, "action": "purchase",
    "transactionId": 137340575999990001, "paymentType": "gift card", "shipmentType": "pickup",
}


def _with(**changes):
    d = dict(SAMPLE)
    for k, v in changes.items():
        if v is _DROP:
            d.pop(k)
        else:
            d[k] = v
    return json.dumps(d, separators=(",", ":"), ensure_ascii=False)


_DROP = object()

# (case, value, strict accepts, lenient accepts)
CASES = [
    ("sample", _with(), True, True),
    ("unknown field", _with(extra="x"), True, True),
    ("quantity missing", _with(quantity=_DROP), False, True),
    ("quantity null", _with(quantity=None), False, True),
    ("os missing", _with(os=_DROP), False, True),
    ("location missing", _with(location=_DROP), False, True),
    ("quoted quantity", _with(quantity="3"), False, True),
    ("number location", _with(location=7), False, True),
    ("fraction", _with(quantity=3.5), False, False),
    ("whole decimal", _with().replace('"quantity":3', '"quantity":3.0'), False, False),
    ("exponent", _with().replace('"quantity":3', '"quantity":3e0'), False, False),
    ("quantity beyond 32 bits", _with(quantity=3000000000), False, False),
    ("zero quantity", _with(quantity=0), True, True),
    ("negative quantity", _with(quantity=-1), True, True),
    ("product id beyond 32 bits", _with(productId=3000000000), True, True),
    ("apostrophe", _with(department="Kid's"), True, True),
    ("single quotes", _with().replace('"', "'"), False, True),
    ("reordered with spaces", json.dumps(dict(reversed(list(SAMPLE.items())))), True, True),
    ("unicode escape", _with(department="Wearables – Fitness").replace("–", "\\u2013"), True, True),
    ("truncated", _with()[:-5], False, False),
    ("empty", "", False, False),
    ("blank", "   ", False, False),
    ("null", "null", False, False),
    ("array", "[" + _with() + "]", False, False),
    ("text after the object", _with() + " x", False, False),
    ("two objects", _with() + _with(), False, False),
    ("surrounding white space", "  " + _with() + "\n", True, True),
    ("repeated unknown field", _with(extra="x")[:-1] + ',"extra":1}', True, True),
]


@pytest.fixture(scope="module")
def cases(spark):
    rows = [("t", 0, i, v) for i, (_, v, _, _) in enumerate(CASES)]
    return spark.createDataFrame(rows, "topic STRING, kafka_partition INT, kafka_offset BIGINT, value STRING")


def test_strict_cases(cases):
    accepted = {r.kafka_offset for r in decode_strict(cases).collect()}
    for i, (name, _, strict, _) in enumerate(CASES):
        assert (i in accepted) == strict, name


def test_lenient_cases(cases):
    accepted = {r.kafka_offset for r in decode_lenient(cases).collect()}
    for i, (name, _, _, lenient) in enumerate(CASES):
        assert (i in accepted) == lenient, name


def test_strict_values_are_unescaped_and_typed(cases):
    row = decode_strict(cases).filter("kafka_offset = 18").first()
    assert row.department == "Wearables – Fitness"
    assert row.transactionId == 137340575999990001
    assert isinstance(row.quantity, int)


def test_lenient_defaults_and_texts(cases):
    got = {r.kafka_offset: r for r in decode_lenient(cases).collect()}
    assert got[2].quantity == 0 and got[3].quantity == 0
    assert got[4].os is None
    assert got[6].quantity == 3
    assert got[7].location == "7"
    assert got[16].department == "TV & Video"


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_split_rejects_matches_python_rules(spark, request, dataset):
    tables_dir = request.getfixturevalue(dataset)
    got = jobs.split_rejects(spark, tables_dir).collect()
    assert len(got) == spark.read.parquet(f"{tables_dir}/event_messages.parquet").count()
    for r in got:
        assert r.reject_reason == ref.reject_reason(r.value), r.value


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_decode_lenient_matches_python_rules(spark, request, dataset):
    tables_dir = request.getfixturevalue(dataset)
    messages = spark.read.parquet(f"{tables_dir}/event_messages.parquet").collect()
    expected = sorted(
        (m.kafka_partition, m.kafka_offset, tuple(d[n] for n, _ in MESSAGE_FIELDS))
        for m in messages
        if (d := ref.decode(m.value)) is not ref.MALFORMED
    )
    got = sorted(
        (r.kafka_partition, r.kafka_offset, tuple(r[n] for n, _ in MESSAGE_FIELDS))
        for r in jobs.decode_lenient(spark, tables_dir).collect()
    )
    assert got == expected


def test_reject_summary_counts_distinct_rejected_records(spark, sf001):
    messages = spark.read.parquet(f"{sf001}/event_messages.parquet").dropDuplicates(
        ["topic", "kafka_partition", "kafka_offset"]).collect()
    expected = {}
    for m in messages:
        reason = ref.reject_reason(m.value)
        if reason:
            key = (m.arrival_ts.date(), reason)
            expected[key] = expected.get(key, 0) + 1
    got = {(r.arrival_date, r.reject_reason): r.records for r in jobs.reject_summary(spark, sf001).collect()}
    assert got == expected


def test_facts_survive_a_timestamp_beyond_the_timestamp_range(spark):
    from tallyshop.operators.topic import hourly_facts

    # A made-up message whose timestamp is a valid 64-bit integer but no representable instant.
    value = _with(timestamp=9000000000000000000)
    df = spark.createDataFrame([("t", 0, 0, value)], "topic STRING, kafka_partition INT, kafka_offset BIGINT, value STRING")
    rows = hourly_facts(df).collect()
    assert len(rows) == 1 and rows[0].year is None and rows[0]["count"] == 3
