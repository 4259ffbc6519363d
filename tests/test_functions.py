from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from rillet.functions import (amount_and_malformed, decode_long_be, decode_utf8, encode_long_be,
                              encode_utf8, format_iso_instant, format_iso_local, lowercase,
                              parse_iso_local, reject_reason, split_first, split_keep_leading)


def one(spark, col, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(col.alias("r")).first()["r"]


@pytest.mark.parametrize("text,tokens", [
    (" a", ["", "a"]), ("a  b", ["a", "", "b"]), ("a b  ", ["a", "b"]), ("", [""]),
    (" ", []), ("   ", []), ("a\tb", ["a\tb"]), ("a\nb c", ["a\nb", "c"]),
    ("x,y", ["x,y"]), (None, None),
])
def test_split_like_jvm(spark, text, tokens):
    assert one(spark, split_keep_leading(F.col("v"), " "), text) == tokens


@pytest.mark.parametrize("text,fields", [
    ("b,red,x", ["b", "red", "x"]), ("b, Red", ["b", " Red"]), (",red", ["", "red"]),
    ("b,", ["b"]), ("b", ["b"]), ("b,,red", ["b", "", "red"]), ("", [""]), (",,", []),
])
def test_split_on_comma(spark, text, fields):
    assert one(spark, split_keep_leading(F.col("v"), ","), text) == fields


def test_split_first(spark):
    before, after = split_first(F.col("v"), ",")
    df = spark.createDataFrame([("a,b,c",), ("noseparator",), (",x",), ("x,",)], "v string")
    got = [(r[0], r[1]) for r in df.select(before, after).collect()]
    assert got == [("a", "b,c"), (None, None), ("", "x"), ("x", "")]


def test_lowercase_full_unicode(spark):
    assert one(spark, lowercase("v"), "İSTANBUL ǅ ﬁX Ž") == "i̇stanbul ǆ ﬁx ž"


# Transaction payloads made up for the test, one per lenient-reading rule.
@pytest.mark.parametrize("payload,amount,malformed", [
    ('{"amount": 7}', 7, False), ('{"amount": 7.9}', 7, False), ('{"amount": -3.5}', -3, False),
    ('{"amount": 5e2}', 500, False), ('{"amount": "7"}', 7, False), ('{"amount": "7.9"}', 7, False),
    ('{"amount": "1e3"}', 1000, False), ('{"amount": "-12.99"}', -12, False),
    ('{"amount": true}', 1, False), ('{"amount": false}', 0, False), ('{"amount": null}', 0, False),
    ('{"amount": "x"}', 0, False), ('{"amount": ""}', 0, False), ('{"amount": [1]}', 0, False),
    ('{"amount": {"a": 1}}', 0, False), ('{"name": "a"}', None, True), ('{"amount": 54, "', None, True),
    ('{"amount":5} junk', None, True), ('{"amount":5}],[1', None, True), ('{"amount":5}, {}', None, True),
    ('{"amount":1,"amount":2}', 2, False), ('{"amount":"7.99999999999999999999"}', 7, False),
    ('{"amount":5,"tags":["]"]}', 5, False),
    ("[1, 2]", None, True), ("7", None, True), ("not json", None, True), (None, None, True),
])
def test_lenient_amount(spark, payload, amount, malformed):
    a, m = amount_and_malformed(F.col("v"))
    row = spark.createDataFrame([(payload,)], "v string").select(a.alias("a"), m.alias("m")).first()
    assert (row["a"], row["m"]) == (amount, malformed)


# Records made up for the test, one per rejection reason.
@pytest.mark.parametrize("key,payload,reason", [
    (None, '{"amount": 1}', "null_key"), ("k", None, "bad_json"), ("k", "{broken", "bad_json"),
    ("k", "[1]", "bad_json"), ("k", '{"name": "k"}', "missing_amount"),
    ("k", '{"amount": null}', None), ("k", '{"amount": "x"}', None),
])
def test_reject_reason(spark, key, payload, reason):
    df = spark.createDataFrame([(key, payload)], "k string, v string")
    assert df.select(reject_reason(F.col("k"), F.col("v")).alias("r")).first()["r"] == reason


@pytest.mark.parametrize("text,parsed", [
    ("2021-01-01T10:15", datetime.datetime(2021, 1, 1, 10, 15)),
    ("2021-01-01T10:15:30", datetime.datetime(2021, 1, 1, 10, 15, 30)),
    ("2021-01-01T10:15:30.1", datetime.datetime(2021, 1, 1, 10, 15, 30, 100000)),
    ("2021-01-01T10:15:30.123456789", datetime.datetime(2021, 1, 1, 10, 15, 30, 123456)),
    ("2021-01-01", None), ("2021-01-01T10:15Z", None), ("2021-01-01 10:15", None),
    ("2021/01/01T10:15", None), (" 2021-01-01T10:15", None), ("2021-01-01T10:15 ", None),
    ("", None), ("2026-02-30T10:15", None), ("2021-01-01T24:00", None),
    ("2021-01-01T10:60", None), ("2021-01-01T1:15", None), ("2021-01-01T10:15\n", None),
    ("2021-01-01T10:15:30.", None), ("2021-01-01T10:15:30.1234567890", None),
])
def test_parse_iso_local_strict(spark, text, parsed):
    assert one(spark, parse_iso_local(F.col("v")), text) == parsed


@pytest.mark.parametrize("ts,local,instant", [
    ("2021-01-01 10:15:00", "2021-01-01T10:15", "2021-01-01T10:15:00Z"),
    ("2021-01-01 10:15:30.1", "2021-01-01T10:15:30.100", "2021-01-01T10:15:30.100Z"),
    ("2021-01-01 10:15:30.1234", "2021-01-01T10:15:30.123400", "2021-01-01T10:15:30.123400Z"),
    ("2021-01-01 10:15:00.5", "2021-01-01T10:15:00.500", "2021-01-01T10:15:00.500Z"),
    ("2021-01-01 00:00:07", "2021-01-01T00:00:07", "2021-01-01T00:00:07Z"),
])
def test_iso_rendering(spark, ts, local, instant):
    df = spark.createDataFrame([(ts,)], "v string").select(
        F.col("v").cast("timestamp_ntz").alias("n"), F.col("v").cast("timestamp").alias("t"))
    row = df.select(format_iso_local("n").alias("l"), format_iso_instant("t").alias("i")).first()
    assert (row["l"], row["i"]) == (local, instant)


def test_instant_rendering_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql("select timestamp_micros(1609496100000000) as t")
        assert df.select(format_iso_instant("t")).first()[0] == "2021-01-01T10:15:00Z"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("n", [0, 1, 255, 256, -1, -2, 2 ** 63 - 1, -(2 ** 63), 123456789012])
def test_wire_long_round_trip(spark, n):
    df = spark.createDataFrame([(n,)], "n long").select(encode_long_be("n").alias("b"))
    b = df.first()["b"]
    assert len(b) == 8 and bytes(b) == n.to_bytes(8, "big", signed=True)
    assert df.select(decode_long_be("b")).first()[0] == n


@pytest.mark.parametrize("text", ["", "word", "ﬁne", "i̇"])
def test_wire_text_round_trip(spark, text):
    df = spark.createDataFrame([(text,)], "v string").select(encode_utf8("v").alias("b"))
    assert bytes(df.first()["b"]) == text.encode("utf-8")
    assert df.select(decode_utf8("b")).first()[0] == text
