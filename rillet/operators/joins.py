"""Joins of two tables on the record key, as they are now or as they were at a row's time."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.operators.changelogs import inner_result, join_changelog, left_result
from rillet.operators.ordered import carry_forward, seq_bucket
from rillet.operators.tables import table_snapshot


def table_join(left: DataFrame, right: DataFrame, how: str = "inner",
               key: str = "key", value: str = "value", seq: str = "seq",
               joiner: Callable[[Column, Column], Column] | None = None) -> DataFrame:
    """Current join of two changelog tables: one row per key with a result.

    ``inner`` gives ``left-right`` for keys live on both sides; ``left`` gives every live
    left key, with ``left-empty`` where the right side has no live value. ``joiner`` makes
    another result of the two values; the right one is null where it is missing. Both snapshots
    are aggregates hash-partitioned on the key, so the join adds no further shuffle.
    """
    lt = table_snapshot(left, key, value, seq).select(key, F.col(value).alias("_rillet_lv"))
    rt = table_snapshot(right, key, value, seq).select(key, F.col(value).alias("_rillet_rv"))
    if how == "inner":
        joined, result = lt.join(rt, key, "inner"), inner_result
    elif how == "left":
        joined, result = lt.join(rt, key, "left"), left_result
    else:
        raise ValueError(f"unsupported table join: {how}")
    result = joiner or result
    return joined.select(key, result(F.col("_rillet_lv"), F.col("_rillet_rv")).alias(value))


def table_join_changelog(left: DataFrame, right: DataFrame, how: str = "inner",
                         key: str = "key", value: str = "value", seq: str = "seq") -> DataFrame:
    """Changelog of ``table_join``: see ``rillet.operators.changelogs.join_changelog``."""
    joiner = {"inner": inner_result, "left": left_result}[how]
    return join_changelog(left, right, joiner, key, value, seq)


def with_details(row: Column, match: Column) -> list[Column]:
    """Every field of the row, then the match as ``details``."""
    return [row["*"], match.alias("details")]


def as_of_join(left: DataFrame, right: DataFrame, key: str = "key", time: str = "ts", left_id: str = "seq", right_id: str = "seq",
               combine: Callable[[Column, Column], list[Column]] = with_details, bucket_seconds: int = 600) -> DataFrame:
    """Every left row with the right row of its key that was current at its time.

    That is the one with the greatest ``time`` not after the left row's, then the greatest
    ``right_id``. ``combine`` gets both rows as structs, the right one null if there is none, and
    returns the output columns. A null key or time on the left has no match; on the right it is
    never one. ``left_id`` must tell the left rows of a key and time apart.

    Both sides are put in one order per key, cut into buckets of time, so that a hot key is
    spread over tasks and no row meets more than one other.
    """
    nothing = F.lit(None)
    matched = F.col(key).isNotNull() & F.col(time).isNotNull()
    row_type, match_type = left.schema, right.schema

    def side(df: DataFrame, number: int, id_col: str) -> DataFrame:
        row = F.struct(*[F.col(f"`{c}`") for c in df.columns])
        return df.select(F.col(key).alias("_key"), F.unix_micros(time).alias("_time"), F.lit(number).alias("_side"),
                         F.col(id_col).cast("long").alias("_id"),
                         (row if number else nothing.cast(row_type)).alias("_row"),
                         (nothing.cast(match_type) if number else row).alias("_match"))

    both = side(right.where(matched), 0, right_id).unionByName(side(left.where(matched), 1, left_id))
    carried = carry_forward(both, ["_key"], ["_time", "_side", "_id"], {"_found": F.col("_match")},
                            seq_bucket("_time", bucket_seconds * 1_000_000)).where("_side = 1").select("_row", "_found")
    alone = side(left.where(~matched), 1, left_id).select("_row", F.col("_match").alias("_found"))
    return carried.unionByName(alone).select(*combine(F.col("_row"), F.col("_found")))
