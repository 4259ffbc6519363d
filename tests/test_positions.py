"""Reader positions and topic upkeep on small hand-built topics."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from comparison import rows
from rillet.operators import positions as pos
from rillet.plans.tables import copartition_violations

REC = "partition int, offset long, key string, value string"
POS = ("group_id string, topic string, partition int, committed_offset long, "
       "reset_policy string, committed_at timestamp")


def topic(spark):
    # Partition 0 holds offsets 0..4, partition 1 offsets 10..12, partition 2 offsets 3..3.
    data = [(0, o, f"k{o}", f"v{o}") for o in range(5)] + \
           [(1, o, None, None) for o in range(10, 13)] + [(2, 3, "x", "y")]
    return spark.createDataFrame(data, REC)


def positions(spark, policy="earliest"):
    return spark.createDataFrame(
        [("g", "t", 0, 2, policy, None),       # inside the partition: used as stored
         ("g", "t", 1, 99, policy, None),      # past the end: reset policy decides
         ("g", "other", 0, 0, policy, None)],  # another topic of the same group
        POS)


def starts(spark, group="g", policy="earliest", shift=0):
    s = pos.start_offsets(topic(spark), positions(spark, policy), group, "t", shift)
    return {r["partition"]: r["start"] for r in s.collect()}


def test_start_offsets_earliest(spark):
    assert starts(spark) == {0: 2, 1: 10, 2: 3}


def test_start_offsets_latest(spark):
    assert starts(spark, policy="latest") == {0: 2, 1: 13, 2: 4}


def test_unknown_group_reads_from_latest(spark):
    assert starts(spark, group="nobody") == {0: 5, 1: 13, 2: 4}


def test_shift_does_not_go_before_first(spark):
    assert starts(spark, shift=100) == {0: 0, 1: 10, 2: 3}
    assert starts(spark, shift=1) == {0: 1, 1: 10, 2: 3}


def test_read_from_and_next_positions(spark):
    recs = topic(spark)
    s = pos.start_offsets(recs, positions(spark), "g", "t")
    got = pos.read_from(recs, s)
    assert sorted((r["partition"], r["offset"]) for r in got.collect()) == \
        [(0, 2), (0, 3), (0, 4), (1, 10), (1, 11), (1, 12), (2, 3)]
    nxt = pos.next_positions(s, "g", "t", F.current_timestamp())
    assert sorted((r["partition"], r["committed_offset"]) for r in nxt.collect()) == [(0, 5), (1, 13), (2, 4)]


def test_a_large_partition_is_received_by_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(pos, "RECORDS_PER_TASK", 250)
    recs = spark.range(2000).selectExpr("0 AS partition", "id AS offset", "'k' AS key", "string(id) AS value")
    recs = recs.unionByName(recs.where("offset < 100"))  # copies
    s = pos.start_offsets(recs, spark.createDataFrame([("g", "t", 0, 0, "earliest", None)], POS), "g", "t").checkpoint()
    got = pos.receive(recs, s).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in got) == 2000
    assert max(r["count"] for r in got) < 500


def test_consumer_lag_is_not_clamped(spark):
    recs = topic(spark).withColumn("topic", F.lit("t"))
    lag = pos.consumer_lag(positions(spark), [recs])
    got = {(r["topic"], r["partition"]): (r["end_offset"], r["lag"]) for r in lag.collect()}
    assert got == {("t", 0): (5, 3), ("t", 1): (13, -86), ("other", 0): (None, None)}


def test_partition_stats_counts_each_offset_once(spark):
    recs = topic(spark).unionByName(topic(spark)).withColumn("topic", F.lit("t"))
    stats = {r["partition"]: tuple(r)[2:] for r in pos.partition_stats([recs]).collect()}
    assert stats[0] == (0, 5, 5, 0, 0, 20)
    assert stats[1] == (10, 13, 3, 3, 3, 0)


def test_compaction_keeps_last_record_and_young_tombstones(spark):
    t0 = datetime.datetime(2026, 3, 1, 12, 0, 0)
    ms = datetime.timedelta(milliseconds=1)
    log = spark.createDataFrame(
        [(0, 0, "a", "1", t0), (0, 1, "a", "2", t0 + ms), (0, 2, "b", "x", t0),
         (0, 3, "b", None, t0 + 50 * ms),      # old tombstone: dropped
         (1, 0, "c", "z", t0), (1, 1, "c", None, t0 + 1000 * ms),   # young tombstone: kept
         (1, 2, None, "n", t0 + 1000 * ms)],   # null key: dropped
        "partition int, offset long, key string, value string, ts timestamp")
    once = pos.compact_by_key(log)
    assert rows(once.select("partition", "offset", "key", "value")) == \
        [(0, 1, "a", "2"), (1, 1, "c", None)]
    twice = pos.compact_by_key(once, as_of=log.select(F.max("ts")).scalar())
    assert rows(twice) == rows(once)


def test_retention_keeps_newest_within_budget(spark):
    t0 = datetime.datetime(2026, 3, 20)
    data = [(0, o, "k", "v" * 9, t0) for o in range(10)]           # 10 bytes each
    data += [(0, 10, "k", "v" * 9, t0 - datetime.timedelta(days=30))]  # newest but too old
    recs = spark.createDataFrame(data, "partition int, offset long, key string, value string, ts timestamp")
    kept = pos.apply_retention(recs, "168 hours", 35, width=3)
    assert sorted(r["offset"] for r in kept.collect()) == [8, 9]


def test_copartition_violations(spark):
    left = spark.createDataFrame([("a", 0), ("a", 0), ("b", 1), ("c", 0), ("c", 2), (None, 5)],
                                 "key string, partition int")
    right = spark.createDataFrame([("a", 0), ("b", 2), ("d", 3)], "key string, partition int")
    got = {r["key"]: (r["left_partitions"], r["right_partitions"])
           for r in copartition_violations(left, right).collect()}
    assert got == {"b": ([1], [2]), "c": ([0, 2], [])}
