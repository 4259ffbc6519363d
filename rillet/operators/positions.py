"""Read positions of named readers, and maintenance of record topics.

Per-partition bounds and reader positions have one row per topic partition, a count
fixed by the topic's configuration (thousands at most, never growing with the data), so
they are broadcast to the record scan. A shuffled join would put a whole topic partition
into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.functions import utf8_length
from rillet.operators.ordered import latest_by_key, running_max_before, running_totals


#: Records that one task holds while it drops copies.
RECORDS_PER_TASK = 1 << 19


def partition_bounds(records: DataFrame, by: Sequence[str] = ("partition",)) -> DataFrame:
    """partition, first (smallest offset), end (largest offset + 1), records (copies included)."""
    return records.groupBy(*by).agg(F.min("offset").alias("first"), (F.max("offset") + 1).alias("end"),
                                    F.count("*").alias("records"))


def start_offsets(records: DataFrame, positions: DataFrame, group: str, topic: str,
                  shift: int = 0) -> DataFrame:
    """partition, start: where a named reader begins reading each partition.

    The stored ``committed_offset`` is used when it lies within [first, end]; otherwise
    the reader's reset policy decides: ``earliest`` gives first, ``latest`` gives end. A
    partition without a stored row has no position; a reader without any row uses
    ``latest``. Of several stored rows the newest counts. With ``shift`` n, reading starts n
    offsets earlier, but not before first.
    """
    mine = positions.filter(F.col("group_id") == group)
    group_policy = mine.select(F.min("reset_policy")).scalar()
    newest = F.max_by(F.struct("committed_offset", "reset_policy"), F.struct("committed_at", "committed_offset"))
    stored = (mine.filter(F.col("topic") == topic).groupBy("partition").agg(newest.alias("p"))
              .select("partition", F.col("p.committed_offset").alias("committed"), F.col("p.reset_policy").alias("policy")))
    b = partition_bounds(records).join(stored, "partition", "left")
    committed, first, end = F.col("committed"), F.col("first"), F.col("end")
    policy = F.coalesce(F.col("policy"), group_policy, F.lit("latest"))
    position = (F.when(committed.isNotNull() & (committed >= first) & (committed <= end), committed)
                .when(policy == "earliest", first)
                .otherwise(end))
    start = F.greatest(first, position - F.lit(shift)) if shift else position
    return b.select("partition", "first", "end", "records", start.alias("start"), policy.alias("policy"))


def read_from(records: DataFrame, starts: DataFrame) -> DataFrame:
    """Records at or after each partition's start offset.

    The smallest start also filters the scan, so files that hold only older records are skipped.
    ``starts`` of several topics also have the ``topic``.
    """
    by = [c for c in ("topic", "partition") if c in starts.columns]
    return (records.filter(F.col("offset") >= starts.select(F.min("start")).scalar())
            .join(F.broadcast(starts.select(*by, "start")), by, "inner")
            .filter(F.col("offset") >= F.col("start")).drop("start"))


def receive(records: DataFrame, starts: DataFrame) -> DataFrame:
    """What ``read_from`` gives, each record once.

    Records are dealt out by their offset, to as many tasks as their number asks for. ``starts``
    has to be checkpointed, as it is read at once.
    """
    share = F.expr("records * ((end - start) / (end - first))")
    expected = starts.select(F.ceil(F.sum(share) / RECORDS_PER_TASK)).first()[0] or 0
    place = [c for c in ("topic", "partition", "offset") if c in records.columns]
    return read_from(records, starts).repartition(max(expected, 1), *place).distinct()


def next_positions(starts: DataFrame, group: str, topic: str, committed_at: Column) -> DataFrame:
    """The positions a reader stores after consuming up to each partition's end."""
    return starts.select(F.lit(group).alias("group_id"), F.lit(topic).alias("topic"),
                         "partition", F.col("end").alias("committed_offset"),
                         F.col("policy").alias("reset_policy"), committed_at.alias("committed_at"))


def end_offsets(topics: Sequence[DataFrame]) -> DataFrame:
    """topic, partition, end_offset over several record topics."""
    parts = [t.select("topic", "partition", "offset") for t in topics]
    allrec = parts[0]
    for p in parts[1:]:
        allrec = allrec.unionByName(p)
    return allrec.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))


def consumer_lag(positions: DataFrame, topics: Sequence[DataFrame]) -> DataFrame:
    """Per stored position: the partition's end offset and the lag (unclamped)."""
    ends = end_offsets(topics)
    joined = positions.join(ends, ["topic", "partition"], "left")
    return joined.select("group_id", "topic", "partition", "committed_offset", "end_offset",
                         (F.col("end_offset") - F.col("committed_offset")).alias("lag"))


def partition_stats(topics: Sequence[DataFrame]) -> DataFrame:
    """Per topic partition: offsets, record count, null keys, tombstones and bytes.

    Records are reduced to fixed-width facts before de-duplicating by
    (topic, partition, offset), so the shuffle carries no payload text.
    """
    facts = None
    for t in topics:
        f = t.select("topic", "partition", "offset",
                     F.col("key").isNull().alias("null_key"),
                     F.col("value").isNull().alias("tombstone"),
                     (utf8_length("key") + utf8_length("value")).alias("bytes"))
        facts = f if facts is None else facts.unionByName(f)
    recs = facts.distinct()
    return recs.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"), (F.max("offset") + 1).alias("end_offset"),
        F.count(F.lit(1)).alias("records"),
        F.count_if("null_key").alias("null_keys"), F.count_if("tombstone").alias("tombstones"),
        F.sum("bytes").cast("long").alias("bytes"))


def compact_by_key(changelog: DataFrame, tombstone_retention: str = "100 milliseconds",
                   as_of: Column | None = None) -> DataFrame:
    """Log compaction: each key's last record (largest offset), offsets unchanged.

    A last record that is a tombstone is kept only while younger than the retention,
    measured back from ``as_of`` (default: the newest ``ts`` in the topic). Compacting
    the result again changes nothing.
    """
    as_of = as_of if as_of is not None else changelog.select(F.max("ts")).scalar()
    last = latest_by_key(changelog.filter(F.col("key").isNotNull()), ["key"], "offset",
                         ["partition", "offset", "value", "ts"])
    keep = F.col("value").isNotNull() | (
        F.col("ts") >= as_of - F.expr(f"INTERVAL {tombstone_retention}"))
    return last.filter(keep).select("partition", "offset", "key", "value", "ts")


def apply_retention(records: DataFrame, retention: str = "168 hours",
                    retention_bytes: int = 65536, as_of: Column | None = None,
                    width: int = 1 << 16) -> DataFrame:
    """Topic retention: drop records older than ``retention`` or beyond the byte budget.

    Within each partition, records are taken newest first (descending offset) and a
    record is kept while the running size (UTF-8 bytes of key and value) stays within
    ``retention_bytes`` and its ``ts`` is within ``retention`` of ``as_of``. Whole
    buckets of offsets lying entirely beyond the budget are pruned from bucket totals
    before any row-level window, so the window only sees the newest records.
    """
    as_of = as_of if as_of is not None else records.select(F.max("ts")).scalar()
    recs = records.select("partition", "offset", "ts",
                          (utf8_length("key") + utf8_length("value")).alias("size")).distinct()
    bucket = F.expr(f"offset div {int(width)}")
    b = recs.withColumn("_rillet_ob", bucket)
    totals = b.groupBy("partition", "_rillet_ob").agg(F.sum("size").alias("_rillet_bs"))
    newer = Window.partitionBy("partition").orderBy(F.col("_rillet_ob").desc()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    live_buckets = (totals.withColumn("_rillet_newer", F.coalesce(F.sum("_rillet_bs").over(newer),
                                                                  F.lit(0)))
                    .filter(F.col("_rillet_newer") <= retention_bytes)
                    .select("partition", "_rillet_ob"))
    candidates = b.join(live_buckets, ["partition", "_rillet_ob"], "left_semi").drop("_rillet_ob")
    run = running_totals(candidates, ["partition"], [F.col("offset").desc()],
                         {"_rillet_run": F.col("size")}, bucket, descending=True)
    keep = (F.col("_rillet_run") <= retention_bytes) & (
        F.col("ts") >= as_of - F.expr(f"INTERVAL {retention}"))
    return run.filter(keep).select("partition", "offset", "ts")


def hot_keys(topics: Sequence[DataFrame], k: int = 5) -> DataFrame:
    """Per topic, the ``k`` keys holding the most records (ties broken by key), with
    their record count, payload bytes and share of the topic's records.

    Counts are aggregates combined map-side; the per-topic ranking sees one row per
    distinct key, and the top-k limit is applied inside each partition before the
    final ranking (Spark's window group limit).
    """
    facts = None
    for t in topics:
        f = t.select("topic", "partition", "offset", "key",
                     (utf8_length("key") + utf8_length("value")).alias("bytes"))
        facts = f if facts is None else facts.unionByName(f)
    recs = facts.distinct()
    per_key = recs.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("records"),
                                               F.sum("bytes").cast("long").alias("bytes"))
    totals = recs.groupBy("topic").agg(F.count(F.lit(1)).alias("_rillet_total"))
    rank = F.row_number().over(Window.partitionBy("topic").orderBy(
        F.col("records").desc(), F.col("key").asc_nulls_first()))
    top = per_key.withColumn("rank", rank).filter(F.col("rank") <= k)
    return top.join(totals, "topic").select(
        "topic", "rank", "key", "records", "bytes",
        (F.col("records") / F.col("_rillet_total")).alias("share"))


def late_records(topics: Sequence[DataFrame], width: int = 1 << 16) -> DataFrame:
    """Records older than a record already appended before them in their topic partition.

    Per topic partition in offset order, ``newest_before`` is the largest ``ts`` of the
    records at smaller offsets; a record is late when its ``ts`` is older than that, by
    ``lateness_seconds``. The running maximum is bucketed by offset, so a large partition
    is spread over many tasks. One row per late record (copies counted once).
    """
    facts = None
    for t in topics:
        f = t.select("topic", "partition", "offset", "ts")
        facts = f if facts is None else facts.unionByName(f)
    newest = running_max_before(facts, ["topic", "partition"], [F.col("offset")],
                                {"newest_before": F.col("ts")},
                                F.expr(f"offset div {int(width)}"))
    late = newest.filter(F.col("ts") < F.col("newest_before"))
    seconds = (F.unix_micros("newest_before") - F.unix_micros("ts")) / F.lit(1_000_000.0)
    return late.select("topic", "partition", "offset", "ts", "newest_before",
                       seconds.alias("lateness_seconds"))