"""Physical plans: batch jobs stay on the JVM, scans are pruned, changelog inputs are read once."""

from __future__ import annotations

import re

import pytest

from rillet.plans import colours, positions, tables, transactions, words

BATCH_JOBS = [
    words.word_count_batch, words.word_count_updates, words.split_tokens, words.wire_decode,
    colours.favorite_colors_batch, colours.favorite_colors_updates,
    tables.table_source, tables.table_group_count, tables.table_group_count_updates,
    tables.table_inner_join, tables.table_left_join, tables.inner_join_updates,
    tables.left_join_updates, tables.copartition_check,
    transactions.bank_balance, transactions.bank_balance_updates, transactions.bank_balance_typed,
    transactions.json_extract, transactions.json_encode, transactions.transaction_quarantine,
    transactions.dedupe_retries, positions.consume_from, positions.partition_stats,
    positions.compact_by_key, positions.apply_retention, positions.consumer_lag,
]


def final_plan(df) -> str:
    """The executed adaptive plan (its final part) after running the query."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "isFinalPlan=true" in plan or "AdaptiveSparkPlan" not in plan
    return plan.split("== Initial Plan ==")[0]


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_batch_jobs_run_without_python(spark, data_root, job):
    plan = final_plan(job(spark, f"{data_root}/sf0.001"))
    assert not re.search(r"Python|ArrowEval|InPandas", plan)


def test_prefix_filter_and_projection_reach_the_scan(spark, data_root):
    plan = final_plan(transactions.filter_records(spark, f"{data_root}/sf0.001"))
    assert "StringStartsWith(key,AC-00-00001)" in plan
    assert "ReadSchema: struct<seq:bigint,key:string,value:string>" in plan


@pytest.mark.parametrize("job,scans", [
    (transactions.bank_balance_updates, 1), (words.word_count_updates, 1),
    (colours.favorite_colors_updates, 1), (tables.table_group_count_updates, 1),
    (tables.inner_join_updates, 2), (tables.left_join_updates, 2),
], ids=lambda x: getattr(x, "__name__", str(x)))
def test_changelog_inputs_are_scanned_once(spark, data_root, job, scans):
    plan = final_plan(job(spark, f"{data_root}/sf0.001"))
    assert plan.count("FileScan parquet") == scans
    assert "ReusedExchange" in plan


def test_balances_parse_payloads_once(spark, data_root):
    for job in (transactions.bank_balance, transactions.bank_balance_updates, transactions.json_encode):
        plan = final_plan(job(spark, f"{data_root}/sf0.001"))
        assert sum(1 for line in plan.splitlines() if "parseJson" in line) == 1, job.__name__
