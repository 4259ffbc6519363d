"""Reports on hand-built topics: exact ranks, hot keys, late records, balances at a position."""

from __future__ import annotations

import datetime
import random

import pytest
from pyspark.sql import functions as F

from comparison import rows
from rillet.operators import positions as pos
from rillet.operators.tables import kth_smallest, lower_median
from rillet.plans import transactions


@pytest.mark.parametrize("spread", [1, 1 << 15, 1 << 33])
def test_kth_smallest_matches_sorting(spark, spread):
    rnd = random.Random(spread)
    values = [v * spread for v in rnd.sample(range(-500, 5000), 300)]
    df = spark.createDataFrame([(v,) for v in values], "seq long")
    ordered = sorted(values)
    for k in (1, 2, 150, 299, 300):
        got = spark.range(1).select(kth_smallest(df, "seq", F.lit(k))).first()[0]
        assert got == ordered[k - 1]
    assert spark.range(1).select(lower_median(df, "seq")).first()[0] == ordered[149]


REC = "topic string, partition int, offset long, key string, value string, ts timestamp"


def test_hot_keys_rank_by_records_then_key(spark):
    t0 = datetime.datetime(2026, 3, 2)
    data = [("t", 0, o, k, "v", t0) for o, k in enumerate(["b", "a", "b", "a", "c", None, None, None])]
    data += [("t", 0, 0, "b", "v", t0)]   # a redelivered copy counts once
    got = pos.hot_keys([spark.createDataFrame(data, REC)], k=3)
    assert [(r["rank"], r["key"], r["records"]) for r in got.orderBy("rank").collect()] == \
        [(1, None, 3), (2, "a", 2), (3, "b", 2)]
    assert got.filter(F.col("rank") == 1).first()["share"] == pytest.approx(3 / 8)


def test_late_records_against_newest_earlier_offset(spark):
    t0 = datetime.datetime(2026, 3, 2, 12)
    hours = [0, 2, 1, 3, 3, 0]     # offsets 2 and 5 arrive after newer records
    data = [("t", 0, o, "k", "v", t0 + datetime.timedelta(hours=h)) for o, h in enumerate(hours)]
    data += [("t", 1, 0, "k", "v", t0)]
    late = pos.late_records([spark.createDataFrame(data, REC)], width=2)
    assert sorted((r["offset"], r["lateness_seconds"]) for r in late.collect()) == \
        [(2, 3600.0), (5, 10800.0)]


def test_balance_as_of_explicit_cut(spark, scratch):
    # Transactions made up for the test, written as a small topic folder.
    txn = spark.createDataFrame(
        [(1, "txn_log", 0, 0, None, "a", '{"amount": 5}', 1),
         (2, "txn_log", 0, 1, None, "a", '{"amount": "2.9"}', 2),
         (3, "txn_log", 0, 2, None, "b", '{"amount": 1}', 3),
         (3, "txn_log", 0, 2, None, "b", '{"amount": 1}', 3),
         (4, "txn_log", 0, 3, None, "a", '{"amount": 100}', 4)],
        "seq long, topic string, partition int, offset long, ts timestamp, key string, "
        "value string, message_id long")
    txn.write.parquet(f"{scratch}/txn_log.parquet")
    assert rows(transactions.balance_as_of(spark, scratch, cut=3)) == [("a", 2, 7), ("b", 1, 1)]
    assert rows(transactions.balance_as_of(spark, scratch)) == [("a", 2, 7)]


def test_synced_copy_equals_the_table_and_the_next_run_has_no_changes(spark, sf001, scratch):
    from rillet.operators.tables import table_snapshot
    from rillet.plans import reports
    from rillet.sources.topics import read_topic
    places = {"copy": f"{scratch}/copy", "store": f"{scratch}/positions"}
    table = rows(table_snapshot(read_topic(spark, sf001, "join_left")).select("key", "value"))
    assert reports.sync_table_changes(spark, sf001, **places).count() > 0
    assert rows(reports.read_copy(spark, places["copy"])) == table
    assert reports.sync_table_changes(spark, sf001, **places).count() == 0
    reports.sync_table_changes(spark, sf001, copy=places["copy"], store=f"{scratch}/lost")  # positions were not stored
    assert rows(reports.read_copy(spark, places["copy"])) == table


def test_daily_top_words_follow_late_lines(spark, scratch):
    from rillet.session import fresh_app_id
    from rillet.sources.topics import RECORD_SCHEMA
    from rillet.streaming import apps
    day, app, d = datetime.datetime(2026, 3, 2, 12), fresh_app_id("top-words"), datetime.date(2026, 3, 2)
    for seq, (line, when) in enumerate([("b a b", day), ("c", day + datetime.timedelta(days=1)), ("C c c a", day)]):
        (spark.createDataFrame([(seq, "t", 0, seq, when, None, line)], RECORD_SCHEMA).write.mode("append")
         .parquet(f"{scratch}/topic"))
        apps.daily_top_words_app(spark, f"{scratch}/topic", f"{scratch}/out", app, words=2)
    got = rows(apps.read_daily_top_words(spark, f"{scratch}/out"))
    assert got == [(d, 1, "c", 3), (d, 2, "a", 2), (d + datetime.timedelta(days=1), 1, "c", 1)]
