"""Streaming applications: batch equals stream, restarts and failed commits count nothing twice."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comparison import rows
from rillet.operators import ordered
from rillet.plans import colours, streams, tables, transactions, words
from rillet.session import fresh_app_id
from rillet.sources.topics import RECORD_SCHEMA, TXN_SCHEMA, read_topic
from rillet.streaming import apps
from rillet.streaming.changelogs import changelog_writer
from rillet.streaming.sinks import compact_upserts, read_update_stream, read_upserts, upsert_writer


def split_topic(spark, sf001, name, folder, parts, schema):
    """Copy a topic into ``parts`` files by seq range, returning a writer for each arrival."""
    df = read_topic(spark, sf001, name, schema)
    bounds = df.select(F.min("seq"), F.max("seq")).first()
    lo, hi = bounds[0], bounds[1] + 1
    step = (hi - lo) // parts + 1

    def arrive(i):
        df.filter((F.col("seq") >= lo + i * step) & (F.col("seq") < lo + (i + 1) * step)) \
            .coalesce(1).write.mode("append").parquet(folder)
    return arrive


def drop_last_commit(checkpoint):
    """Make the last micro-batch look uncommitted: its output was written, its commit was not.

    Stands in for a crash between the sink write and the commit; the checkpoint was made
    by this test.
    """
    commits = sorted(glob.glob(f"{checkpoint}/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def test_word_count_stream_restarts_over_arriving_files(spark, sf001, scratch):
    arrive = split_topic(spark, sf001, "word_lines", f"{scratch}/topic", 3, RECORD_SCHEMA)
    app = fresh_app_id("wc-test")
    for i in range(3):
        arrive(i)
        apps.word_count_app(spark, f"{scratch}/topic", f"{scratch}/out", app)
    assert rows(apps.read_word_counts(spark, f"{scratch}/out")) == rows(words.word_count_batch(spark, sf001))


def test_exactly_once_balance_survives_failed_commit(spark, sf001, scratch):
    arrive = split_topic(spark, sf001, "txn_log", f"{scratch}/topic", 2, TXN_SCHEMA)
    app = fresh_app_id("eo-test")
    arrive(0)
    apps.exactly_once_balance_app(spark, f"{scratch}/topic", f"{scratch}/out", app)
    arrive(1)
    apps.exactly_once_balance_app(spark, f"{scratch}/topic", f"{scratch}/out", app)
    from rillet.session import app_dir
    drop_last_commit(f"{app_dir(spark, app)}/checkpoints/messages")
    apps.exactly_once_balance_app(spark, f"{scratch}/topic", f"{scratch}/out", app)
    assert rows(apps.read_balances(spark, f"{scratch}/out")) == rows(expected_balances(spark, sf001))


def expected_balances(spark, sf001):
    """Batch balances over one record per message id, the one with the smallest seq."""
    from rillet.operators.records import first_per_id
    txn = read_topic(spark, sf001, "txn_log")
    return transactions.balances(first_per_id(txn, "message_id", "seq", ["seq", "key", "value"]))


def test_exactly_once_balance_over_one_run(spark, sf001, scratch):
    app = fresh_app_id("eo-fast")
    from rillet.sources.topics import topic_path
    apps.exactly_once_balance_app(spark, topic_path(sf001, "txn_log", spark), f"{scratch}/out", app)
    assert rows(apps.read_balances(spark, f"{scratch}/out")) == rows(expected_balances(spark, sf001))


def test_earlier_copies_that_differ_correct_balances(spark, scratch):
    """Copies of a message that differ in account and amount, one micro-batch each, made up for the test."""
    arrivals = [[(1, 9, "a", 5), (2, 3, "b", 7)], [(1, 4, "c", 6), (1, 5, "b", 1)], [(1, 8, "a", 5), (3, 10, "b", 1)],
                [(2, 2, None, None)]]
    expected = [[("a", 1, 5), ("b", 1, 7)], [("b", 1, 7), ("c", 1, 6)], [("b", 2, 8), ("c", 1, 6)],
                [("b", 1, 1), ("c", 1, 6)]]
    app = fresh_app_id("late-copies")
    for arrived, want in zip(arrivals, expected):
        spark.createDataFrame([(s, "t", 0, s, None, k, None if n is None else f'{{"amount": {n}}}', i)
                               for i, s, k, n in arrived], TXN_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/topic")
        apps.exactly_once_balance_app(spark, f"{scratch}/topic", f"{scratch}/out", app)
        assert rows(apps.correct_balances(spark, f"{scratch}/topic", f"{scratch}/out")) == want


def test_favourite_colours_stream_equals_batch(spark, sf001, scratch):
    arrive = split_topic(spark, sf001, "colour_lines", f"{scratch}/topic", 2, RECORD_SCHEMA)
    app = fresh_app_id("fc-test")
    for i in range(2):
        arrive(i)
        apps.favorite_colors_app(spark, f"{scratch}/topic", f"{scratch}/by-user",
                                 f"{scratch}/out", app)
    assert rows(apps.read_colour_counts(spark, f"{scratch}/out")) == \
        rows(colours.favorite_colors_batch(spark, sf001))
    users = apps.read_user_colours(spark, apps.default_user_table(spark, app))
    good, _ = colours.parse_votes(colours.votes(spark, sf001))
    assert users.count() == good.select("key").distinct().count()


def test_word_count_changes_come_from_the_state_and_end_at_the_count(spark, sf001, scratch):
    arrive = split_topic(spark, sf001, "word_lines", f"{scratch}/topic", 3, RECORD_SCHEMA)
    app = fresh_app_id("wc-changes")
    for i in range(3):
        arrive(i)
        apps.word_count_app(spark, f"{scratch}/topic", f"{scratch}/out", app)
    changes = apps.read_word_count_changes(spark, app)
    assert rows(changes) == rows(read_update_stream(spark, f"{scratch}/out", apps.WORD_COUNT_SCHEMA).select(*changes.columns))
    last = changes.groupBy("word").agg(F.max_by("count", "batch_id").alias("count"))
    assert rows(last) == rows(words.word_count_batch(spark, sf001))


def test_join_stream_final_state_equals_batch_table(spark, sf001, scratch):
    left = split_topic(spark, sf001, "join_left", f"{scratch}/left", 2, RECORD_SCHEMA)
    right = split_topic(spark, sf001, "join_right", f"{scratch}/right", 2, RECORD_SCHEMA)
    app = fresh_app_id("join-test")
    for i in range(2):
        left(i)
        right(i)
        apps.join_changelog_app(spark, f"{scratch}/left", f"{scratch}/right", f"{scratch}/out",
                                app, "left")
    log = apps.read_changelog(spark, f"{scratch}/out")
    from rillet.operators.tables import table_snapshot
    final = table_snapshot(log).select("key", "value")
    assert rows(final) == rows(tables.table_left_join(spark, sf001))
    batch = tables.left_join_updates(spark, sf001)
    assert rows(log) == rows(batch)


def test_balance_store_is_readable_and_restored(spark, sf001, scratch):
    arrive = split_topic(spark, sf001, "txn_log", f"{scratch}/topic", 2, TXN_SCHEMA)
    app = fresh_app_id("store-test")
    arrive(0)
    apps.balance_store_app(spark, f"{scratch}/topic", "balances", f"{scratch}/out", app, f"{scratch}/rejected")
    between = apps.read_balance_store(spark, app, "balances").count()
    arrive(1)
    apps.balance_store_app(spark, f"{scratch}/topic", "balances", f"{scratch}/out", app, f"{scratch}/rejected")
    store = apps.read_balance_store(spark, app, "balances").select("account", "count", "balance")
    want = transactions.balances(transactions.transactions(spark, sf001))
    assert 0 < between <= store.count()
    assert rows(store) == rows(want)
    assert rows(apps.read_rejected(spark, f"{scratch}/rejected")) == rows(transactions.transaction_quarantine(spark, sf001))


def test_copy_stream_twice_writes_each_row_once(spark, sf001, scratch):
    arrive = split_topic(spark, sf001, "word_lines", f"{scratch}/topic", 2, RECORD_SCHEMA)
    app = fresh_app_id("copy-test")
    arrive(0)
    apps.copy_stream_app(spark, f"{scratch}/topic", RECORD_SCHEMA, f"{scratch}/out", app)
    arrive(1)
    apps.copy_stream_app(spark, f"{scratch}/topic", RECORD_SCHEMA, f"{scratch}/out", app)
    apps.copy_stream_app(spark, f"{scratch}/topic", RECORD_SCHEMA, f"{scratch}/out", app)
    out = spark.read.schema(RECORD_SCHEMA).parquet(f"{scratch}/out")
    assert out.count() == out.select("seq").distinct().count() == read_topic(spark, sf001, "word_lines").count()


def test_avro_publish_stream_round_trip(spark, sf001, scratch):
    from rillet.plans.customers import conform, customers
    from rillet.sources import avro
    app = fresh_app_id("avro-stream")
    from rillet.sources.topics import topic_path
    apps.avro_publish_app(spark, topic_path(sf001, "customer_records", spark), f"{scratch}/topic", app,
                          quarantine=f"{scratch}/rejects")
    got = avro.flatten_messages(avro.read_messages(spark, f"{scratch}/topic"))
    accepted, rejected = conform(customers(spark, sf001), "Customer")
    assert rows(got) == rows(accepted)
    assert spark.read.parquet(f"{scratch}/rejects").count() == rejected.count()


def test_keyed_lines_stream(spark, scratch):
    # Lines made up for the test, including ones without a separator.
    spark.createDataFrame([("a,1",), ("b,2,3",), ("noseparator",), (",x",), ("y,",)], "value string") \
        .coalesce(1).write.text(f"{scratch}/text")
    app = fresh_app_id("keyed-lines")
    apps.keyed_lines_to_topic_app(spark, f"{scratch}/text", f"{scratch}/topic", app,
                                  quarantine=f"{scratch}/rejects")
    got = spark.read.parquet(f"{scratch}/topic")
    assert rows(got.select("key", "value")) == [("", "x"), ("a", "1"), ("b", "2,3"), ("y", "")]
    assert [r[0] for r in spark.read.parquet(f"{scratch}/rejects").collect()] == ["noseparator"]


def test_console_reader_resumes(spark, sf001, scratch):
    arrive = split_topic(spark, sf001, "word_lines", f"{scratch}/topic", 2, RECORD_SCHEMA)
    arrive(0)
    q1 = apps.console_reader_app(spark, f"{scratch}/topic", RECORD_SCHEMA, "printer", f"{scratch}/readers")
    first = sum(p.numInputRows for p in q1.recentProgress)
    arrive(1)
    q2 = apps.console_reader_app(spark, f"{scratch}/topic", RECORD_SCHEMA, "printer", f"{scratch}/readers")
    second = sum(p.numInputRows for p in q2.recentProgress)
    assert first > 0 and second > 0
    assert first + second == read_topic(spark, sf001, "word_lines").count()


def test_dedupe_retries_stream_equals_batch_across_restart(spark, sf001, scratch):
    arrive = split_topic(spark, sf001, "txn_log", f"{scratch}/topic", 2, TXN_SCHEMA)
    app = fresh_app_id("dedupe-stream")
    for i in range(2):
        arrive(i)
        apps.dedupe_retries_app(spark, f"{scratch}/topic", f"{scratch}/out", app)
    got = apps.read_first_messages(spark, f"{scratch}/out", f"{scratch}/topic")
    assert rows(got) == rows(transactions.dedupe_retries(spark, sf001))


def test_stream_rejects_files_not_matching_declared_schema(spark, scratch):
    from rillet.sources.topics import stream_topic
    # A topic file made up for the test, with seq written as text.
    spark.createDataFrame([("1", "t", 0, 0, None, "k", "v")],
                          "seq string, topic string, partition int, offset long, ts timestamp, "
                          "key string, value string").write.parquet(f"{scratch}/topic")
    stream = stream_topic(spark, f"{scratch}/topic", RECORD_SCHEMA)
    with pytest.raises(Exception):
        apps.run(stream.writeStream.format("parquet").option("path", f"{scratch}/out")
                 .option("checkpointLocation", f"{scratch}/cp"))


def _stream_equals_batch(spark, sf001, scratch, table, schema, app_fn, read, batch_rows, parts=3, **kw):
    arrive = split_topic(spark, sf001, table, f"{scratch}/topic", parts, schema)
    app = fresh_app_id("changelog")
    for i in range(parts):
        arrive(i)
        app_fn(spark, f"{scratch}/topic", f"{scratch}/out", app, **kw)
    app_fn(spark, f"{scratch}/topic", f"{scratch}/out", app, **kw)   # restart without new input
    assert rows(read(spark, f"{scratch}/out")) == batch_rows


@pytest.mark.parametrize("partitions", ["8", "200"])
def test_changelogs_are_exact_when_files_arrive_out_of_order(spark, sf001, scratch, partitions):
    """Four files in no seq order, one per micro-batch; the two sides of the join differ in files."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        for table, files in (("txn_log", 4), ("colour_lines", 4), ("join_left", 4), ("join_right", 1)):
            (read_topic(spark, sf001, table).withColumn("file", F.pmod(F.xxhash64("seq"), F.lit(files)))
             .repartition(files, "file").drop("file").write.parquet(f"{scratch}/{table}"))
        app, each = fresh_app_id("unordered"), {"max_files_per_trigger": 1}
        apps.bank_balance_updates_app(spark, f"{scratch}/txn_log", f"{scratch}/balances", app, **each)
        assert rows(apps.read_balance_updates(spark, f"{scratch}/balances")) == \
            rows(transactions.bank_balance_updates(spark, sf001))
        for how, expected in (("inner", tables.inner_join_updates), ("left", tables.left_join_updates)):
            apps.join_changelog_app(spark, f"{scratch}/join_left", f"{scratch}/join_right", f"{scratch}/{how}", app,
                                    how, verify_copartitioning=True, **each)
            assert rows(apps.read_changelog(spark, f"{scratch}/{how}")) == rows(expected(spark, sf001))
        apps.group_count_updates_app(spark, f"{scratch}/colour_lines", f"{scratch}/colours", app, votes=True, **each)
        assert rows(apps.read_group_counts(spark, f"{scratch}/colours")) == \
            rows(colours.favorite_colors_updates(spark, sf001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def _one_by_one(spark, scratch, log, records, width):
    """Publish records one per micro-batch, every third one replayed; returns the changes."""
    write = changelog_writer(f"{scratch}/out", log, f"{scratch}/latest", width=width)
    for batch, record in enumerate(records):
        for _ in range(1 + (batch % 3 == 2)):
            write(spark.createDataFrame([record], log.record_schema), batch)
    return rows(apps.read_changes(spark, f"{scratch}/out", log))


def test_changes_are_worked_out_from_the_range_of_a_record_on(spark, scratch):
    """Ranges of four records; the last record comes late."""
    log, amounts = apps.BALANCE_UPDATES, [(seq, "ab"[seq % 2], seq) for seq in range(1, 9)]
    found = _one_by_one(spark, scratch, log, [*amounts[:4], *amounts[5:], amounts[4]], 4)
    expected = [(s, k, sum(x[1] == k for x in amounts[:s]), sum(x[2] for x in amounts[:s] if x[1] == k))
                for s, k, _ in amounts]
    assert found == rows(spark.createDataFrame(expected, log.result_schema))


def test_a_range_that_loses_its_changes_has_none(spark, scratch):
    """A late record moves the end of a match before the range that held it."""
    records = [(1, "k", "x", "L", 0), (2, "k", "y", "R", 0), (11, "k", None, "L", 0), (5, "k", None, "L", 0)]
    found = _one_by_one(spark, scratch, apps.join_updates("inner"), records, 10)
    assert found == [(2, "k", "x-y"), (5, "k", None)]


def test_word_count_updates_stream(spark, sf001, scratch):
    _stream_equals_batch(spark, sf001, scratch, "word_lines", RECORD_SCHEMA, apps.word_count_updates_app,
                         lambda s, path: apps.read_changes(s, path, apps.WORD_UPDATES),
                         rows(words.word_count_updates(spark, sf001)))


def test_bank_balance_updates_stream(spark, sf001, scratch):
    _stream_equals_batch(spark, sf001, scratch, "txn_log", TXN_SCHEMA, apps.bank_balance_updates_app,
                         apps.read_balance_updates,
                         rows(transactions.bank_balance_updates(spark, sf001)))


def test_favourite_colour_updates_stream(spark, sf001, scratch):
    _stream_equals_batch(spark, sf001, scratch, "colour_lines", RECORD_SCHEMA, apps.group_count_updates_app,
                         apps.read_group_counts,
                         rows(colours.favorite_colors_updates(spark, sf001)), votes=True)


def test_table_group_count_updates_stream(spark, sf001, scratch):
    _stream_equals_batch(spark, sf001, scratch, "join_left", RECORD_SCHEMA, apps.group_count_updates_app,
                         apps.read_group_counts,
                         rows(tables.table_group_count_updates(spark, sf001)))


def test_join_app_fails_when_topics_are_not_copartitioned(spark, scratch):
    # Two tiny topics made up for the test: key "a" sits in partition 0 on the left and 1 on the right.
    rec = "seq long, topic string, partition int, offset long, ts timestamp, key string, value string"
    spark.createDataFrame([(2, "l", 0, 0, None, "a", "x")], rec).write.parquet(f"{scratch}/left")
    spark.createDataFrame([(3, "r", 1, 0, None, "a", "y")], rec).write.parquet(f"{scratch}/right")
    with pytest.raises(Exception, match="not partitioned alike"):
        apps.join_changelog_app(spark, f"{scratch}/left", f"{scratch}/right", f"{scratch}/out",
                                fresh_app_id("copart"), verify_copartitioning=True)


def test_forwarded_and_receipt_counts_equal_rows(spark, sf001):
    from rillet.plans import messages
    forwarded = messages.filter_and_transform(spark, sf001)
    assert forwarded.schema["value"].metadata["forwarded"] == forwarded.count() > 0
    published = messages.keyed_message_publish(spark, sf001)
    assert published.schema["value"].metadata["receipt_total"] == published.count() > 0


def test_compacted_upsert_log_equals_its_table(spark, scratch):
    write = upsert_writer(f"{scratch}/log")
    write(spark.createDataFrame([("a", 1), ("b", 1)], "word string, count long"), 0)
    write(spark.createDataFrame([("a", 2)], "word string, count long"), 1)
    write(spark.createDataFrame([("a", 2)], "word string, count long"), 1)  # batch 1 replayed
    write(spark.createDataFrame([("a", 3), ("c", 1)], "word string, count long"), 2)
    table = read_upserts(spark, f"{scratch}/log", ["word"], apps.WORD_COUNT_SCHEMA)
    assert rows(table) == [("a", 3), ("b", 1), ("c", 1)]
    updates = read_update_stream(spark, f"{scratch}/log", apps.WORD_COUNT_SCHEMA)
    assert rows(updates) == [("a", 1, 0), ("a", 2, 1), ("a", 3, 2), ("b", 1, 0), ("c", 1, 2)]
    compact_upserts(spark, f"{scratch}/log", ["word"], apps.WORD_COUNT_SCHEMA, f"{scratch}/snapshot")
    assert rows(spark.read.parquet(f"{scratch}/snapshot")) == rows(table)


def test_join_app_over_backlog_in_bounded_micro_batches(spark, sf001, scratch):
    left = split_topic(spark, sf001, "join_left", f"{scratch}/left", 3, RECORD_SCHEMA)
    right = split_topic(spark, sf001, "join_right", f"{scratch}/right", 3, RECORD_SCHEMA)
    for i in range(3):
        left(i)
        right(i)
    query = apps.join_changelog_app(spark, f"{scratch}/left", f"{scratch}/right", f"{scratch}/out",
                                    fresh_app_id("backlog"), "inner", max_files_per_trigger=1)
    assert sum(1 for p in query.recentProgress if p.numInputRows) == 3
    assert rows(apps.read_changelog(spark, f"{scratch}/out")) == rows(tables.inner_join_updates(spark, sf001))


def test_small_files_share_an_update_of_the_word_count(spark, scratch):
    lines = [(i, "word_lines", 0, i, None, None, "one two") for i in range(6)]
    spark.createDataFrame(lines, RECORD_SCHEMA).repartition(6).write.parquet(f"{scratch}/word_lines.parquet")
    updates = streams.table_to_stream(spark, scratch)
    assert rows(updates.select("batch_id", "word", "count")) == [(0, "one", 6), (0, "two", 6)]


def test_word_updates_use_as_many_tasks_as_their_tokens_ask_for(spark, monkeypatch):
    monkeypatch.setattr(ordered, "ROWS_PER_TASK", 100)
    lines = spark.createDataFrame([(s, " ".join(f"w{s}-{i}" for i in range(40))) for s in range(100)], "seq long, value string")
    none = spark.createDataFrame([], apps.WORD_UPDATES.result_schema)
    updates = apps.WORD_UPDATES.results(lines, none)
    tasks = [r["count"] for r in updates.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(tasks) == 4000 and max(tasks) < 200


def test_reading_changes_neither_moves_nor_sorts_rows(spark, tmp_path):
    changelog_writer(str(tmp_path), apps.WORD_UPDATES, f"{tmp_path}/latest")(
        spark.createDataFrame([(1, "a b a")], "seq long, value string"), 0)
    changes = apps.read_changes(spark, str(tmp_path), apps.WORD_UPDATES)
    assert rows(changes) == rows(spark.createDataFrame([(1, 0, "a", 1), (1, 1, "b", 1), (1, 2, "a", 2)], changes.schema))
    plan = changes._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "SortAggregate" not in plan
