"""Order-dependent per-key computations that stay balanced when one key is hot.

A running total or a carried-forward value per key is naturally a window over the
key ordered by ``seq``. A plain ``Window.partitionBy(key)`` puts a whole key on one
task, so a key holding a third of a 100 TB topic would stall the job. Instead the
rows of a key are cut into buckets of consecutive ``seq`` (``seq div width``):

1. rows are hash-partitioned once on (key, bucket) and the window runs per
   (key, bucket), so no task holds more than ``width`` rows of one key;
2. a small aggregate per (key, bucket), over that same partitioning (no second
   shuffle of the rows, and the input is read once), gives each bucket's total or
   last value;
3. a window over those bucket rows per key carries earlier buckets' state into
   each bucket (a key has at most ``seq range / width`` buckets);
4. an equi-join on (key, bucket) adds that carried state to every row. The row side
   keeps the partitioning of step 1, so only the small side moves.

Keys must be non-null; callers drop null keys first.

The result equals the unbucketed window for any ``width``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Rows of one key per task in the worst case. Large enough that a bucket's window
#: amortizes its sort, small enough that a hot key spreads over many tasks.
DEFAULT_BUCKET_WIDTH = 1 << 20

#: Rows that one task holds at once, where the caller knows how many there are.
ROWS_PER_TASK = 1 << 20

_B = "_rillet_bucket"


def tasks_for(spark: SparkSession, rows: int) -> int:
    """Tasks for so many rows, and one for each core at least.

    Adaptive execution goes by bytes, and short sorted rows compress so well that it would put
    many millions of them into one task.
    """
    return max(spark.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))


def seq_bucket(seq_col: str = "seq", width: int | None = None) -> Column:
    """Bucket of consecutive sequence numbers; non-decreasing in ``seq``.

    ``width`` defaults to ``DEFAULT_BUCKET_WIDTH`` as set when the job is built.
    """
    return F.expr(f"`{seq_col}` div {int(width or DEFAULT_BUCKET_WIDTH)}")


def _partitioned(df: DataFrame, keys: Sequence[str], bucket: Column, tasks: int | None = None) -> DataFrame:
    """Rows with their bucket, hash-partitioned on (keys, bucket), exact copies dropped.

    Both the row window and the bucket aggregate consume this one exchange, so the
    input is read and shuffled once. Rows are unique by (keys, order) for these
    helpers, so the ``distinct`` only removes exact copies (a record delivered twice
    is one record); it runs inside the partitioning without a shuffle of its own, and
    because it needs every column it also keeps both consumers of the exchange
    identical, which lets adaptive execution reuse the shuffle instead of recomputing it.
    """
    src = df.withColumn(_B, bucket)
    # The join back infers these predicates for the row side only; stating them here
    # keeps both consumers of the exchange identical.
    present = F.col(_B).isNotNull()
    for k in keys:
        present = present & F.col(k).isNotNull()
    return src.filter(present).repartition(*([tasks] if tasks else []), *keys, _B).distinct()


def _join_back(rows: DataFrame, per_bucket: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Equi-join on keys and bucket. Keys must be non-null: plain equality keeps the
    join keys equal to the window's partitioning, so the row side is not shuffled again."""
    return rows.join(per_bucket, [*keys, _B], "inner")


def running_totals(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                   totals: dict[str, Column], bucket: Column,
                   descending: bool = False, tasks: int | None = None) -> DataFrame:
    """Add, per key, the running sum of each ``totals`` column up to and including the row.

    ``order`` must sort rows within a key the same way ``bucket`` does (ascending,
    or descending when ``descending``), with no ties. Sums overflow with an error.
    Exact duplicate rows count once. The rows are dealt out to so many ``tasks``, if given.
    """
    src = _partitioned(df, keys, bucket, tasks)
    part = [*keys, _B]
    w_in = (Window.partitionBy(*part).orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    inner = src.select("*", *[F.sum(c).over(w_in).alias(f"_rillet_in_{n}")
                              for n, c in totals.items()])
    per_bucket = src.groupBy(*part).agg(*[F.sum(c).alias(f"_rillet_bt_{n}")
                                          for n, c in totals.items()])
    border = F.col(_B).desc() if descending else F.col(_B).asc()
    w_b = Window.partitionBy(*keys).orderBy(border).rowsBetween(Window.unboundedPreceding, -1)
    before = per_bucket.select(*part, *[
        F.coalesce(F.sum(f"_rillet_bt_{n}").over(w_b), F.lit(0)).alias(f"_rillet_pb_{n}")
        for n in totals])
    out = _join_back(inner, before, keys)
    for n in totals:
        out = out.withColumn(n, F.col(f"_rillet_in_{n}") + F.col(f"_rillet_pb_{n}"))
    return out.drop(_B, *[f"_rillet_in_{n}" for n in totals],
                    *[f"_rillet_pb_{n}" for n in totals])


@dataclass(frozen=True)
class Aggregator:
    """How the rows of a key are folded: an aggregate over some rows, and how two results in a
    row become one. Folding in parts must give the same as folding at once."""

    over_rows: Callable[[Column], Column] = F.sum
    merge: Callable[[Column, Column], Column] = lambda before, now: before + now


def running_fold(df: DataFrame, keys: Sequence[str], order: Sequence[Column], value: Column, initial: Column,
                 aggregator: Aggregator, bucket: Column, name: str = "state") -> DataFrame:
    """Add, per key, the fold of ``value`` from ``initial`` on: ``name`` up to and including the
    row, ``name_before`` without it. Null values change nothing. Same ordering rules as
    ``running_totals``.
    """
    src = _partitioned(df.withColumn("_rillet_v", value), keys, bucket)
    part = [*keys, _B]
    over = Window.partitionBy(*part).orderBy(*order)
    inner = src.select(
        "*", aggregator.over_rows(F.col("_rillet_v")).over(over.rowsBetween(Window.unboundedPreceding, 0)).alias("_rillet_in"),
        aggregator.over_rows(F.col("_rillet_v")).over(over.rowsBetween(Window.unboundedPreceding, -1)).alias("_rillet_ex"))
    earlier = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    before = src.groupBy(*part).agg(aggregator.over_rows(F.col("_rillet_v")).alias("_rillet_b")).select(
        *part, aggregator.over_rows(F.col("_rillet_b")).over(earlier).alias("_rillet_pb"))

    def merged(state: Column, now: str) -> Column:
        return F.when(F.col(now).isNull(), state).otherwise(aggregator.merge(state, F.col(now)))
    start = merged(initial, "_rillet_pb")
    return (_join_back(inner, before, keys)
            .withColumns({name: merged(start, "_rillet_in"), f"{name}_before": merged(start, "_rillet_ex")})
            .drop(_B, "_rillet_v", "_rillet_in", "_rillet_ex", "_rillet_pb"))


def running_max_before(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                       values: dict[str, Column], bucket: Column) -> DataFrame:
    """Add, per key, the maximum of each ``values`` column over the rows strictly before
    each row (null for a key's first row). Same ordering rules as ``running_totals``.
    """
    src = _partitioned(df, keys, bucket)
    part = [*keys, _B]
    w_in = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inner = src.select("*", *[F.max(c).over(w_in).alias(f"_rillet_in_{n}")
                              for n, c in values.items()])
    per_bucket = src.groupBy(*part).agg(*[F.max(c).alias(f"_rillet_bm_{n}")
                                          for n, c in values.items()])
    w_b = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    before = per_bucket.select(*part, *[F.max(f"_rillet_bm_{n}").over(w_b).alias(f"_rillet_pb_{n}")
                                        for n in values])
    out = _join_back(inner, before, keys)
    for n in values:
        out = out.withColumn(n, F.greatest(F.col(f"_rillet_in_{n}"), F.col(f"_rillet_pb_{n}")))
    return out.drop(_B, *[f"_rillet_in_{n}" for n in values], *[f"_rillet_pb_{n}" for n in values])


def carry_forward(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  values: dict[str, Column], bucket: Column, tasks: int | None = None) -> DataFrame:
    """Add, per key, the latest non-null value of each ``values`` column.

    For each name two columns are added: ``name`` (latest at or before the row) and
    ``name_before`` (latest strictly before it). Wrap a nullable payload in a struct to
    carry an explicit "deleted" state, e.g. ``when(side == 'L', struct(value))``:
    the struct is non-null even when its field is null. ``order`` names ascending,
    tie-free ordering columns whose first entry defines ``bucket``. Exact duplicate
    rows count once. The rows are dealt out to so many ``tasks``, if given.
    """
    for n, c in values.items():
        df = df.withColumn(f"_rillet_v_{n}", c)
    src = _partitioned(df, keys, bucket, tasks)
    part = [*keys, _B]
    w = Window.partitionBy(*part).orderBy(*order)
    w_incl = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_excl = w.rowsBetween(Window.unboundedPreceding, -1)
    cols = []
    for n in values:
        v = F.col(f"_rillet_v_{n}")
        cols.append(F.last(v, ignorenulls=True).over(w_incl).alias(f"_rillet_ii_{n}"))
        cols.append(F.last(v, ignorenulls=True).over(w_excl).alias(f"_rillet_ie_{n}"))
    inner = src.select("*", *cols)
    ordering = F.struct(*[F.col(o) for o in order])
    per_bucket = src.groupBy(*part).agg(*[
        F.max_by(F.col(f"_rillet_v_{n}"),
                 F.when(F.col(f"_rillet_v_{n}").isNotNull(), ordering)).alias(f"_rillet_bl_{n}")
        for n in values])
    w_b = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    before = per_bucket.select(*part, *[
        F.last(f"_rillet_bl_{n}", ignorenulls=True).over(w_b).alias(f"_rillet_pb_{n}")
        for n in values])
    out = _join_back(inner, before, keys)
    for n in values:
        out = (out.withColumn(n, F.coalesce(F.col(f"_rillet_ii_{n}"), F.col(f"_rillet_pb_{n}")))
               .withColumn(f"{n}_before",
                           F.coalesce(F.col(f"_rillet_ie_{n}"), F.col(f"_rillet_pb_{n}"))))
    drop = [_B]
    for n in values:
        drop += [f"_rillet_v_{n}", f"_rillet_ii_{n}", f"_rillet_ie_{n}", f"_rillet_pb_{n}"]
    return out.drop(*drop)


def latest_by_key(df: DataFrame, keys: Sequence[str], order: str,
                  columns: Sequence[str]) -> DataFrame:
    """One row per key: ``columns`` of the row with the largest ``order`` value.

    An aggregate, not a window: partial aggregation combines each key map-side
    before the shuffle, so a hot key costs one row per map task.
    """
    latest = F.max_by(F.struct(*[F.col(c) for c in columns]), F.col(order)).alias("_rillet_l")
    return df.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_rillet_l.{c}").alias(c)
                                                          for c in columns])
