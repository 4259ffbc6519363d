"""Record transforms, message publishing and Avro customers on small hand-built rows."""

from __future__ import annotations

import os
import shutil


from comparison import rows
from rillet.operators.records import (drop_redelivered, expand_by_count, filter_key_prefix,
                                      first_per_id, hoist_field, insert_field, merge_streams,
                                      observe_records)
from rillet.plans.customers import conform, write_by_writer_schema
from rillet.plans.messages import publish
from rillet.sources import avro


def test_expand_by_count(spark):
    specs = spark.createDataFrame([(1, "key1", 2), (2, None, 1), (3, "x", 0), (4, "y", -2), (5, "z", None)],
                                  "spec_id long, key_root string, times int")
    assert rows(expand_by_count(specs)) == [(1, 1, "key1-1", "value-1"), (1, 2, "key1-2", "value-2"),
                                            (2, 1, "null-1", "value-1")]


def test_prefix_filter_is_exact(spark):
    df = spark.createDataFrame([("key1-1",), ("key10-3",), ("key1x-2",), ("Key1-1",), (" key1-1",),
                                ("kéy1-1",), (None,)], "key string")
    assert sorted(r[0] for r in filter_key_prefix(df, "key1").collect()) == ["key1-1", "key10-3", "key1x-2"]


def test_publish_receipts_equal_rows(spark, scratch):
    df = spark.createDataFrame([(i, f"k{i}", "v") for i in range(7)], "spec_id long, key string, value string")
    assert publish(df, f"{scratch}/topic") == 7
    assert spark.read.parquet(f"{scratch}/topic").count() == 7


def test_hoist_and_insert_keep_null_values(spark):
    df = spark.createDataFrame([(1, None, "a b"), (2, "k", None)], "seq long, key string, value string")
    tagged = insert_field(hoist_field(df, "line"), "data_source", "word_lines")
    got = [(r["seq"], r["value"]["line"], r["value"]["data_source"]) for r in tagged.orderBy("seq").collect()]
    assert got == [(1, "a b", "word_lines"), (2, None, "word_lines")]


def test_merge_keeps_every_record(spark):
    a = spark.createDataFrame([(1, "x")], "seq long, value string")
    b = spark.createDataFrame([(1, "x"), (2, "y")], "seq long, value string")
    merged = merge_streams({"a": a, "b": b}, ["seq", "value"])
    assert rows(merged) == [("a", 1, "x"), ("b", 1, "x"), ("b", 2, "y")]


def test_observe_counts_without_changing_rows(spark, scratch):
    df = spark.createDataFrame([(None, "ab"), ("k", None), ("k", "é")], "key string, value string")
    observed, metrics = observe_records(df)
    observed.write.parquet(f"{scratch}/out")
    assert metrics.get == {"records": 3, "null_keys": 1, "null_values": 1, "value_bytes": 4}
    assert rows(spark.read.parquet(f"{scratch}/out")) == rows(df)


def test_retries_and_redelivery(spark):
    # Messages made up for the test: id 1 retried with the same payload, id 2 redelivered.
    df = spark.createDataFrame([(1, 10, "a", "p"), (1, 12, "a", "p"), (2, 11, "b", "p"), (2, 11, "b", "p"),
                                (3, 13, "a", "p")], "message_id long, seq long, key string, value string")
    assert rows(first_per_id(df, "message_id", "seq", ["seq", "key", "value"])) == \
        [(1, 10, "a", "p"), (2, 11, "b", "p"), (3, 13, "a", "p")]
    assert drop_redelivered(df).count() == 4


CUSTOMER = ("seq long, ts timestamp, key string, writer_schema string, first_name string, "
            "last_name string, middle_name string, age int, height double, weight double, "
            "email_enabled boolean")


def test_conform_fills_defaults_and_rejects_missing(spark):
    # Customer rows made up for the test.
    df = spark.createDataFrame([
        (1, None, "c1", "CustomerV1", "Ann", "Lee", None, 42, 190.0, 79.0, None),
        (2, None, "c2", "Customer", "Name", "Surname", None, 21, 34.0, 5.0, None),
        (3, None, "c3", "CustomerV1", "Bo", "Ek", "M", None, 1.8, 70.5, False),
        (4, None, "c4", "CustomerV1", None, "Ek", None, -1, 180.1, 70.0, True)], CUSTOMER)
    accepted, rejected = conform(df, "CustomerV1")
    got = {r["seq"]: (r["email_enabled"], r["height"]) for r in accepted.collect()}
    assert got == {1: (True, 190.0), 2: (True, 34.0)}
    assert {r["seq"]: r["missing"] for r in rejected.collect()} == {3: ["age"], 4: ["first_name"]}


def test_evolve_schema_reads_both_writers_with_defaults(spark, scratch):
    df = spark.createDataFrame([
        (1, None, "c1", "CustomerV1", "Ann", "Lee", "Q", 42, 190.0, 79.0, False),
        (2, None, "c2", "Customer", "Name", "Surname", None, 21, 34.0, 5.0, False)], CUSTOMER)
    write_by_writer_schema(df, f"{scratch}/files")
    got = avro.flatten_messages(avro.read_messages(spark, f"{scratch}/files/*", "CustomerV1"))
    assert {r["seq"]: (r["middle_name"], r["email_enabled"]) for r in got.collect()} == \
        {1: ("Q", False), 2: (None, True)}


def test_topic_path_for_files_and_folders(spark, scratch):
    from rillet.sources.topics import topic_path
    spark.range(3).write.parquet(f"{scratch}/folder.parquet")
    spark.range(3).coalesce(1).write.parquet(f"{scratch}/tmp")
    part = [f for f in os.listdir(f"{scratch}/tmp") if f.endswith(".parquet")][0]
    shutil.copy(f"{scratch}/tmp/{part}", f"{scratch}/single.parquet")
    assert topic_path(scratch, "folder", spark) == f"{scratch}/folder.parquet"
    assert topic_path(scratch, "single", spark) == f"{scratch}/single.parque[t]"
    assert spark.read.parquet(topic_path(scratch, "single", spark)).count() == 3
