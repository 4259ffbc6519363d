"""Tables, regrouped counts, joins and their changelogs on small hand-built inputs."""

from __future__ import annotations


from comparison import rows
from rillet.operators.aggregates import count_by_key, table_group_count
from rillet.operators.records import parse_key_value
from rillet.operators.tables import lower_median, table_as_of, table_snapshot
from rillet.plans.words import count_words

SCHEMA = "seq long, key string, value string"


def test_word_tokens_keep_inner_empty_tokens(spark):
    lines = spark.createDataFrame([(1, None, "A  b "), (2, None, ""), (3, None, "   "),
                                   (4, None, None)], SCHEMA)
    assert rows(count_words(lines)) == [("", 2), ("a", 1), ("b", 1)]


def test_malformed_votes_and_odd_fields(spark):
    # Vote lines made up for the test, covering the malformed shapes.
    votes = spark.createDataFrame(
        [(1, None, "bob,red,x"), (2, None, "ann, Red"), (3, None, ",red"), (4, None, "bob"),
         (5, None, "bob,"), (6, None, ""), (7, None, None), (8, None, "cy,,red")], SCHEMA)
    good, bad = parse_key_value(votes.select("seq", "value"))
    assert rows(good) == [(1, "bob", "red"), (2, "ann", " Red"), (3, "", "red"), (8, "cy", "")]
    assert sorted(r["seq"] for r in bad.collect()) == [4, 5, 6]


def test_table_snapshot_deletes_and_ignores_null_keys(spark):
    df = spark.createDataFrame([(1, "k1", "a"), (2, "k1", None), (3, "k2", "b"), (4, "k2", ""),
                                (5, None, "x"), (6, "k3", None), (7, "k3", "c")], SCHEMA)
    assert rows(table_snapshot(df).select("key", "value", "seq")) == [("k2", "", 4), ("k3", "c", 7)]
    assert rows(table_as_of(df, 3).select("key", "value")) == [("k2", "b")]


def test_lower_median(spark):
    df = spark.createDataFrame([(s,) for s in [10, 2, 7, 40]], "seq long")
    assert spark.range(1).select(lower_median(df, "seq")).first()[0] == 7
    df2 = spark.createDataFrame([(s,) for s in [5, 1, 9]], "seq long")
    assert spark.range(1).select(lower_median(df2, "seq")).first()[0] == 5


# Two changelogs made up for the test, sharing one seq order (None deletes a key).
LEFT = [(1, "k1", "a"), (3, "k1", "b"), (6, "k2", "c"), (7, "k2", None)]
RIGHT = [(2, "k1", "x"), (4, "k2", "y"), (5, "k1", None)]


def test_count_by_key_skips_null_keys_and_values(spark):
    df = spark.createDataFrame([(1, "a", "x"), (2, "a", None), (3, None, "y"), (4, "b", "")], SCHEMA)
    assert rows(count_by_key(df)) == [("a", 1), ("b", 1)]
