"""The bucketed per-key helpers equal plain windows for any bucket width, hot keys included."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from comparison import rows
from rillet.operators.ordered import (carry_forward, latest_by_key, running_max_before,
                                     running_totals, seq_bucket)


def make_rows(n, seed):
    rnd = random.Random(seed)
    out = []
    for seq in rnd.sample(range(1, 10 * n), n):
        key = "hot" if rnd.random() < 0.4 else f"k{rnd.randint(0, 5)}"
        value = None if rnd.random() < 0.2 else rnd.choice(["a", "b", "", "c"])
        out.append((seq, key, value, rnd.randint(-50, 50)))
    return out


@pytest.mark.parametrize("width", [1, 3, 17, 1 << 20])
def test_running_totals_equal_plain_window(spark, width):
    df = spark.createDataFrame(make_rows(300, width), "seq long, key string, value string, amount long")
    got = running_totals(df, ["key"], [F.col("seq")], {"total": F.col("amount"), "n": F.lit(1)},
                         seq_bucket("seq", width))
    w = Window.partitionBy("key").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("*", F.sum("amount").over(w).alias("total"), F.count(F.lit(1)).over(w).alias("n"))
    cols = ["seq", "key", "total", "n"]
    assert rows(got.select(cols)) == rows(want.select(cols))


@pytest.mark.parametrize("width", [1, 4, 1 << 20])
def test_running_totals_descending(spark, width):
    df = spark.createDataFrame(make_rows(200, 7 + width), "seq long, key string, value string, amount long")
    got = running_totals(df, ["key"], [F.col("seq").desc()], {"total": F.col("amount")},
                         seq_bucket("seq", width), descending=True)
    w = Window.partitionBy("key").orderBy(F.col("seq").desc()).rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("*", F.sum("amount").over(w).alias("total"))
    assert rows(got.select("seq", "total")) == rows(want.select("seq", "total"))


@pytest.mark.parametrize("width", [1, 5, 1 << 20])
def test_carry_forward_equals_plain_window(spark, width):
    df = spark.createDataFrame(make_rows(300, 100 + width), "seq long, key string, value string, amount long")
    carried = F.when(F.col("amount") > 0, F.struct(F.col("value").alias("v")))
    got = carry_forward(df, ["key"], ["seq"], {"c": carried}, seq_bucket("seq", width))
    w = Window.partitionBy("key").orderBy("seq")
    want = df.select("*", F.last(carried, True).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("c"),
                     F.last(carried, True).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("c_before"))
    cols = ["seq", "c", "c_before"]
    assert rows(got.select(cols)) == rows(want.select(cols))


def test_latest_by_key(spark):
    df = spark.createDataFrame([(1, "a", "x"), (5, "a", None), (3, "b", "y")], "seq long, key string, value string")
    assert rows(latest_by_key(df, ["key"], "seq", ["value", "seq"])) == [("a", None, 5), ("b", "y", 3)]


@pytest.mark.parametrize("width", [1, 6, 1 << 20])
def test_running_max_before_equals_plain_window(spark, width):
    df = spark.createDataFrame(make_rows(250, 300 + width), "seq long, key string, value string, amount long")
    got = running_max_before(df, ["key"], [F.col("seq")], {"m": F.col("amount")}, seq_bucket("seq", width))
    w = Window.partitionBy("key").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    want = df.select("*", F.max("amount").over(w).alias("m"))
    assert rows(got.select("seq", "m")) == rows(want.select("seq", "m"))
