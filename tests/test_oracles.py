"""Every job with reference SQL equals that SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime
import decimal
import glob
import os

import duckdb
import pytest

from rillet.plans import accounts, colours, customers, messages, positions, reports, streams, tables, transactions, words

CASES = [
    (words.word_count_batch, words.WORD_COUNT_SQL),
    (words.word_count_updates, words.WORD_COUNT_UPDATES_SQL),
    (words.split_tokens, words.SPLIT_TOKENS_SQL),
    (words.wire_encode, words.WIRE_ENCODE_SQL),
    (words.wire_decode, words.WIRE_DECODE_SQL),
    (words.map_values, words.MAP_VALUES_SQL),
    (words.flat_map_values, words.FLAT_MAP_VALUES_SQL),
    (words.hoist, words.HOIST_FIELD_SQL),
    (words.insert_tag, words.INSERT_FIELD_SQL),
    (words.merge_line_topics, words.MERGE_STREAMS_SQL),
    (colours.favorite_colors_batch, colours.FAVORITE_COLORS_SQL),
    (colours.favorite_colors_updates, colours.FAVORITE_COLORS_UPDATES_SQL),
    (colours.map_key_value, colours.VOTES_SQL),
    (colours.keyed_line_source, colours.KEYED_LINE_SOURCE_SQL),
    (tables.table_source, tables.TABLE_SOURCE_SQL),
    (tables.table_snapshot_as_of, tables.TABLE_SNAPSHOT_AS_OF_SQL),
    (tables.table_group_count, tables.TABLE_GROUP_COUNT_SQL),
    (tables.table_group_count_updates, tables.TABLE_GROUP_COUNT_UPDATES_SQL),
    (tables.table_inner_join, tables.TABLE_INNER_JOIN_SQL),
    (tables.table_left_join, tables.TABLE_LEFT_JOIN_SQL),
    (tables.inner_join_updates, tables.INNER_JOIN_UPDATES_SQL),
    (tables.left_join_updates, tables.LEFT_JOIN_UPDATES_SQL),
    (tables.copartition_check, tables.COPARTITION_CHECK_SQL),
    (transactions.bank_balance, transactions.BANK_BALANCE_SQL),
    (transactions.bank_balance_updates, transactions.BANK_BALANCE_UPDATES_SQL),
    (transactions.bank_balance_typed, transactions.BANK_BALANCE_TYPED_SQL),
    (transactions.aggregate_by_key, transactions.AGGREGATE_BY_KEY_SQL),
    (transactions.count_by_key, transactions.COUNT_BY_KEY_SQL),
    (transactions.json_extract, transactions.JSON_EXTRACT_SQL),
    (transactions.json_encode, transactions.JSON_ENCODE_SQL),
    (transactions.format_datetime, transactions.FORMAT_DATETIME_SQL),
    (transactions.transaction_quarantine, transactions.TRANSACTION_QUARANTINE_SQL),
    (transactions.parse_datetime, transactions.PARSE_DATETIME_SQL),
    (transactions.select_key_by_name, transactions.SELECT_KEY_SQL),
    (transactions.filter_records, transactions.FILTER_RECORDS_SQL),
    (transactions.dedupe_retries, transactions.DEDUPE_RETRIES_SQL),
    (transactions.dedupe_redelivered, transactions.DEDUPE_REDELIVERED_SQL),
    (positions.consume_from, positions.CONSUME_FROM_SQL),
    (positions.replay_records, positions.REPLAY_RECORDS_SQL),
    (positions.console_consume, positions.CONSOLE_CONSUME_SQL),
    (positions.consumer_lag, positions.CONSUMER_LAG_SQL),
    (positions.partition_stats, positions.PARTITION_STATS_SQL),
    (positions.compact_by_key, positions.COMPACT_BY_KEY_SQL),
    (positions.apply_retention, positions.APPLY_RETENTION_SQL),
    (positions.hot_keys, positions.HOT_KEYS_SQL),
    (positions.late_records, positions.LATE_RECORDS_SQL),
    (transactions.balance_as_of, transactions.BALANCE_AS_OF_SQL),
    (customers.conform_to_schema, customers.CONFORM_TO_SCHEMA_SQL),
    (customers.customer_rejects, customers.CUSTOMER_REJECTS_SQL),
    (colours.vote_quarantine, colours.VOTE_QUARANTINE_SQL),
    (colours.keyed_line_rejects, colours.KEYED_LINE_REJECTS_SQL),
    (customers.customer_table, customers.CUSTOMER_TABLE_SQL),
    (customers.customer_avro_publish, customers.CUSTOMER_AVRO_PUBLISH_SQL),
    (customers.customer_avro_file_roundtrip, customers.CUSTOMER_AVRO_FILE_ROUNDTRIP_SQL),
    (customers.evolve_schema, customers.EVOLVE_SCHEMA_SQL),
    (messages.expand_by_count, messages.EXPAND_BY_COUNT_SQL),
    (messages.keyed_message_publish, messages.KEYED_MESSAGE_PUBLISH_SQL),
    (messages.filter_and_transform, messages.FILTER_AND_TRANSFORM_SQL),
    (streams.word_count, words.WORD_COUNT_SQL),
    (streams.favorite_colors, colours.FAVORITE_COLORS_SQL),
    (streams.exactly_once_balance, transactions.EXACTLY_ONCE_BALANCE_SQL),
    (streams.materialized_state, streams.MATERIALIZED_STATE_SQL),
    (streams.stream_source, streams.STREAM_SOURCE_SQL),
    (streams.stream_sink, streams.STREAM_SINK_SQL),
    (streams.file_sink_connector, streams.FILE_SINK_CONNECTOR_SQL),
    (streams.inner_join_updates, tables.INNER_JOIN_UPDATES_SQL),
    (streams.left_join_updates, tables.LEFT_JOIN_UPDATES_SQL),
    (streams.customer_avro_consume, streams.CUSTOMER_AVRO_CONSUME_SQL),
    (streams.stream_to_table, streams.STREAM_TO_TABLE_SQL),
    (streams.peek_metrics, streams.PEEK_METRICS_SQL),
    (streams.bank_balance, transactions.BANK_BALANCE_SQL),
    (streams.bank_balance_updates, transactions.BANK_BALANCE_UPDATES_SQL),
    (streams.favorite_colors_updates, colours.FAVORITE_COLORS_UPDATES_SQL),
    (streams.table_group_count_updates, tables.TABLE_GROUP_COUNT_UPDATES_SQL),
    (streams.transaction_quarantine, transactions.TRANSACTION_QUARANTINE_SQL),
    (streams.replay_records, positions.REPLAY_RECORDS_SQL),
    (streams.console_consume, positions.CONSOLE_CONSUME_SQL),
    (streams.customer_table, customers.CUSTOMER_TABLE_SQL),
    (streams.map_key_value, colours.VOTES_SQL),
    (streams.keyed_line_source, colours.KEYED_LINE_SOURCE_SQL),
    (streams.dedupe_retries, transactions.DEDUPE_RETRIES_SQL),
    (reports.account_statements, reports.ACCOUNT_STATEMENTS_SQL),
    (reports.customer_history, reports.CUSTOMER_HISTORY_SQL),
    (reports.sync_table_changes, reports.SYNC_TABLE_CHANGES_SQL),
    (reports.daily_top_words, reports.DAILY_TOP_WORDS_SQL),
    (reports.commit_positions, reports.COMMIT_POSITIONS_SQL),
    (accounts.enrich_transactions, accounts.ENRICH_TRANSACTIONS_SQL),
    (accounts.overdraft_periods, accounts.OVERDRAFT_PERIODS_SQL),
    (accounts.payload_profile, accounts.PAYLOAD_PROFILE_SQL),
    (colours.colour_trend, colours.COLOUR_TREND_SQL),
]


def norm(v):
    if isinstance(v, float):
        return round(v, 4)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def ordered(rs):
    return sorted((tuple(norm(x) for x in r) for r in rs),
                  key=lambda t: tuple((x is None, str(x)) for x in t))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request, data_root):
    folder = f"{data_root}/{request.param}"
    con = duckdb.connect()
    con.execute("set timezone='UTC'")
    for f in glob.glob(f"{folder}/*.parquet"):
        con.execute(f"create view {os.path.basename(f)[:-len('.parquet')]} as select * from '{f}'")
    return folder, con


@pytest.mark.parametrize("job,sql", CASES, ids=[f"{j.__module__.split('.')[-1]}.{j.__name__}" for j, _ in CASES])
def test_job_matches_reference_sql(spark, dataset, job, sql):
    folder, con = dataset
    got = ordered(job(spark, folder).collect())
    want = ordered(con.execute(sql).fetchall())
    assert len(got) == len(want)
    assert got == want


CHANGELOG_CASES = [
    (words.word_count_updates, words.WORD_COUNT_UPDATES_SQL),
    (colours.favorite_colors_updates, colours.FAVORITE_COLORS_UPDATES_SQL),
    (tables.table_group_count_updates, tables.TABLE_GROUP_COUNT_UPDATES_SQL),
    (tables.inner_join_updates, tables.INNER_JOIN_UPDATES_SQL),
    (tables.left_join_updates, tables.LEFT_JOIN_UPDATES_SQL),
    (transactions.bank_balance_updates, transactions.BANK_BALANCE_UPDATES_SQL),
    (positions.late_records, positions.LATE_RECORDS_SQL),
    (accounts.overdraft_periods, accounts.OVERDRAFT_PERIODS_SQL),
]


@pytest.mark.parametrize("job,sql", CHANGELOG_CASES, ids=[j.__name__ for j, _ in CHANGELOG_CASES])
def test_changelogs_across_many_buckets(spark, data_root, monkeypatch, job, sql):
    """With narrow seq buckets every hot key spans many buckets; results must not change."""
    import rillet.operators.ordered as ordered_helpers
    monkeypatch.setattr(ordered_helpers, "DEFAULT_BUCKET_WIDTH", 97)
    folder = f"{data_root}/sf0.01"
    con = duckdb.connect()
    con.execute("set timezone='UTC'")
    for f in glob.glob(f"{folder}/*.parquet"):
        con.execute(f"create view {os.path.basename(f)[:-len('.parquet')]} as select * from '{f}'")
    got = ordered(job(spark, folder).collect())
    assert got and got == ordered(con.execute(sql).fetchall())
