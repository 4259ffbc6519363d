"""Gapless positions within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one task sorts to number them.
PART_ROWS = 20_000


def running_total(rows: DataFrame, group: str, order: list[str], amount: Column, out: str) -> DataFrame:
    """``rows`` with the sum of ``amount`` over all earlier rows of the same group in ``out``.

    Rows of a group are split by a hash of the order columns into parts; sums run inside
    each part and start at the total of the parts before it. So a group that holds most
    rows still spreads over many tasks. Rows equal in all order columns follow each other
    in any order. A null group is a group.
    """
    parts = rows.count() // PART_ROWS + 1
    rows = rows.withColumns({"_part": F.pmod(F.xxhash64(*order), F.lit(parts)), "_amount": amount.cast("long")})
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(group, "_part").agg(F.sum("_amount").alias("_total"))
              .select(F.col(group).alias("_group"), F.col("_part").alias("_of"),
                      F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_start")))
    inside = Window.partitionBy(group, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("_inside", F.coalesce(F.sum("_amount").over(inside), F.lit(0)))
            .join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_of")))
            .withColumn(out, F.col("_start") + F.col("_inside"))
            .drop("_part", "_amount", "_inside", "_group", "_of", "_start"))
