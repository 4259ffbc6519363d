"""Tables: the latest value per key of a changelog, where a null value deletes the key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.operators.ordered import latest_by_key


def table_snapshot(changelog: DataFrame, key: str = "key", value: str = "value",
                   order: str = "seq", extra: list[str] | None = None) -> DataFrame:
    """One row per live key: its latest value and the ``order`` of that record.

    Null keys are skipped; the record with the largest ``order`` wins; when that record
    is a tombstone (null value) the key is deleted. Empty strings are live values. The
    result does not depend on the order in which rows are read.
    """
    cols = [value, order, *(extra or [])]
    latest = latest_by_key(changelog.filter(F.col(key).isNotNull()), [key], order, cols)
    return latest.filter(F.col(value).isNotNull())


def table_as_of(changelog: DataFrame, cut: Column | int, key: str = "key",
                value: str = "value", order: str = "seq") -> DataFrame:
    """The table as it stood after the records with ``order <= cut``."""
    c = cut if isinstance(cut, Column) else F.lit(cut)
    return table_snapshot(changelog.filter(F.col(order) <= c), key, value, order)


def kth_smallest(df: DataFrame, col: str, k: Column) -> Column:
    """Scalar subquery: the ``k``-th smallest value (1-based) of a long column, exactly.

    Values are counted in ranges, the running total finds the range that holds rank ``k``,
    and that range is searched again in ranges of its own: 2**32 values wide, then 2**16,
    then single values. No step orders more than some 65,000 counts.
    """
    values = df.select(F.col(col).alias("v")).filter(F.col("v").isNotNull())
    for width in (1 << 32, 1 << 16, 1):
        counts = values.groupBy(F.expr(f"v div {width}").alias("b")).agg(F.count(F.lit(1)).alias("c"))
        upto = counts.withColumn("upto", F.sum("c").over(Window.orderBy("b")))
        found = upto.filter((F.col("upto") - F.col("c") < k) & (F.col("upto") >= k)).select(
            F.struct("b", (k - F.col("upto") + F.col("c")).alias("k"))).scalar()
        values, k = values.filter(F.expr(f"v div {width}") == found["b"]), found["k"]
    return found["b"]


def lower_median(df: DataFrame, col: str) -> Column:
    """Scalar subquery: the lower middle value of a long column (exact)."""
    n = df.filter(F.col(col).isNotNull()).select(F.count(F.lit(1))).scalar()
    k = F.floor((n + F.lit(1)) / F.lit(2)).cast("long")
    return kth_smallest(df, col, k)
