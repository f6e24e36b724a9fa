"""Decoding, acceptance and encoding on small hand-made messages."""

import datetime as dt

from pyspark.sql import functions as F

from repopulse.functions.codec import decode_value
from repopulse.functions.dates import creation_date, text_instant
from repopulse.operators.records import decode_messages, encode_messages, format_records, is_accepted, outcome
from repopulse.schema import CATALOG_SCHEMA

# Message values made up for the test, including broken ones.
CASES = [
    ('{"id":1,"stars":600,"language":"Go"}', 1, 600, "Go", True),
    ('{"id":2,"stars":600,"language":null}', 2, 600, None, False),
    ('{"id":3,"stars":600,"language":"Unknown"}', 3, 600, "Unknown", False),
    ('{"id":4,"stars":600,"language":"null"}', 4, 600, "null", False),
    ('{"id":5,"stars":600,"language":"unknown"}', 5, 600, "unknown", True),
    ('{"id":6,"stars":600,"language":""}', 6, 600, "", True),
    ('{"id":7,"stars":600,"Language":"Go"}', 7, 600, None, False),
    ('{"id":8,"stars":"600","language":"Go"}', 8, None, "Go", True),
    ('{"id":9,"stars":600,"language":7}', 9, 600, "7", True),
    ('{"id":10,"stars":600,"language":"Go","extra":1}', 10, 600, "Go", True),
    ('{"id":2147483648,"stars":600,"language":"Go"}', 2147483648, 600, "Go", True),
    ('{"stars":600,"language":"Go"}', None, 600, "Go", False),
    ('{"id":13,"language":"Go","stars":', None, None, None, False),
    ('[{"id":14,"stars":600,"language":"Go"}]', None, None, None, False),
    ("not json", None, None, None, False),
    ("", None, None, None, False),
    ('{"id":15,"language":" Unknown"}', 15, None, " Unknown", True),
    ('{"id":16,"language":"NULL"}', 16, None, "NULL", True),
]


def _topic(spark, values):
    rows = [(i, None if v is None else bytearray(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "offset long, value binary").withColumn("partition", F.lit(0))


def test_decode_and_accept(spark):
    topic = _topic(spark, [c[0].encode() for c in CASES])
    got = {
        r["offset"]: r
        for r in decode_messages(topic).withColumn("ok", is_accepted()).collect()
    }
    for i, (_, id_, stars, language, ok) in enumerate(CASES):
        row = got[i]
        assert (row["id"], row["stars"], row["language"], row["ok"]) == (id_, stars, language, ok), CASES[i]


def test_unreadable_values_decode_to_all_null(spark):
    # Invalid UTF-8 inside an otherwise valid object, and a NULL value: made up for the test.
    topic = _topic(spark, [b'{"id":24,"name":"bad\xff\xfe","language":"Go"}', None, b"<html></html>"])
    rows = decode_messages(topic).withColumn("outcome", outcome()).collect()
    assert [r["outcome"] for r in rows] == ["unreadable"] * 3
    assert all(r["id"] is None and r["name"] is None for r in rows)


def test_outcome_order(spark):
    topic = _topic(spark, [b'{"name":"x"}', b'{"id":1}', b'{"id":1,"language":"null"}', b'{"id":1,"language":"C"}', b"{}"])
    got = [r["outcome"] for r in decode_messages(topic).withColumn("outcome", outcome()).orderBy("offset").collect()]
    assert got == ["no_id", "no_language", "rejected_language", "accepted", "unreadable"]


def test_encode_round_trip(spark):
    # A catalog row made up for the test, with non-ASCII text, quotes and a NULL language.
    catalog = spark.createDataFrame(
        [
            (1, 'ow"ner/répo 🚀', 10, 2, None, dt.datetime(2026, 1, 2, 3, 4, 5, 678901), dt.datetime(2026, 1, 3), "u\\1"),
            (2, "a/b", 501, 0, "Go", dt.datetime(2026, 11, 1), dt.datetime(2026, 11, 2, 23, 59, 59), "https://x/a/b"),
        ],
        CATALOG_SCHEMA,
    )
    records = format_records(catalog)
    messages = encode_messages(records)
    first = messages.where("id = 1").first()
    assert first["key"] == b"1"
    text = bytes(first["value"]).decode("utf-8")
    assert text.startswith('{"id":1,"name":"ow\\"ner/répo 🚀","stars":10,"forks":2,"language":null,')
    assert '"created_at":"2026-01-02T03:04:05+00:00"' in text
    assert " " not in text.replace("répo 🚀", "")
    back = messages.select("id", decode_value(F.col("value")).alias("r")).select("r.*")
    assert sorted(back.collect()) == sorted(records.collect())


def test_creation_date_and_instants(spark):
    texts = [
        "2023-12-31T23:59:59+00:00",
        "2024-01-02T00:00:00",
        "2023-12-31T23:30:00-05:00",
        "soon",
        "2026-13-45T99:00:00",
        "",
        "2024-01-01T10:00:00Z",
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(creation_date(F.col("t")).alias("d"), text_instant(F.col("t")).alias("i")).collect()
    assert [r["d"] for r in rows] == [
        dt.date(2023, 12, 31), dt.date(2024, 1, 2), dt.date(2023, 12, 31), None, None, None, dt.date(2024, 1, 1)
    ]
    instants = [r["i"] for r in rows]
    assert instants[3] is None and instants[4] is None and instants[5] is None
    assert (instants[2] - instants[0]).total_seconds() == 5 * 3600 - 29 * 60 - 59
    assert (instants[6] - instants[1]).total_seconds() == -14 * 3600
