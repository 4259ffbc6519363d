"""Aggregates over streams (only growing) and over tables (with retractions)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.operators.tables import table_snapshot


def count_by_key(df: DataFrame, key: str = "key", value: str | None = "value",
                 out: str = "count") -> DataFrame:
    """Records per key, skipping null keys and (when ``value`` is given) null values.

    Partial counts are combined map-side, so a hot key costs one row per map task.
    """
    kept = df.filter(F.col(key).isNotNull())
    if value:
        kept = kept.filter(F.col(value).isNotNull())
    return kept.groupBy(key).agg(F.count(F.lit(1)).alias(out))


def fold_count_and_sum(df: DataFrame, key: str, amount: Column | str,
                       count_out: str = "count", sum_out: str = "balance") -> DataFrame:
    """Fold each key's records from zero: count plus one and sum plus amount.

    Sums are exact longs; under ANSI mode an overflow fails the job instead of wrapping.
    """
    a = F.col(amount) if isinstance(amount, str) else amount
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(count_out),
                               F.sum(a).cast("long").alias(sum_out))


def table_group_count(changelog: DataFrame, key: str = "key", value: str = "value",
                      order: str = "seq", group_out: str | None = None,
                      out: str = "count") -> DataFrame:
    """Regroup a table by its value and count current members per value.

    Every non-null value that ever occurred (with a non-null key) is a group; groups whose
    members all left stay with count 0. Computed as one aggregate over the union of the
    current members (weight 1) and every group ever seen (weight 0), so no join is needed.
    """
    g = group_out or value
    rows = changelog.filter(F.col(key).isNotNull())
    members = table_snapshot(rows, key, value, order).select(
        F.col(value).alias(g), F.lit(1).alias("_rillet_w"))
    seen = rows.filter(F.col(value).isNotNull()).select(
        F.col(value).alias(g), F.lit(0).alias("_rillet_w"))
    return (members.unionByName(seen).groupBy(g)
            .agg(F.sum("_rillet_w").cast("long").alias(out)))
