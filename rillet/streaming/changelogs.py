"""Changelogs that stay exact whatever order records arrive in.

A changelog says what changed with every record, in ``seq`` order, but a stream delivers
records in micro-batches that may be out of that order. Records and changes are plain
Parquet, partitioned by ranges of ``seq``. A micro-batch appends its records, works out the
changes with the batch operators from the start of its lowest range on, and appends these
too; of each range, the newest version counts. So records in order cost their own range, and
late ones also correct the ranges after theirs.

Ranges before the lowest one are not read again. What they lead to, the latest row per key,
is the state of a streaming aggregate over them.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rillet.operators.ordered import latest_by_key
from rillet.streaming.sinks import read_parquet_or_empty, read_state, run, upsert_writer

#: Values of ``seq`` in a range. Many ranges make many folders, wide ones are worked out anew
#: more often; a topic of a trillion records wants some 2 ** 26.
RANGE_WIDTH = 1 << 20

_RANGE, _VERSION = "seq_range", "version"


@dataclass(frozen=True)
class Changelog:
    """How changes follow from records; both have a ``seq``.

    ``results(records, earlier)`` gets the records from the start of a range on and, of all
    that lie before it, each key's latest row: of the records, or with ``from_results`` of the
    results. ``order`` orders the results. They lead to a table: per ``table_keys``, the last one.
    """
    record_schema: str
    result_schema: str
    keys: Sequence[str]
    table_keys: Sequence[str]
    results: Callable[[DataFrame, DataFrame], DataFrame]
    order: Sequence[str] = ("seq",)
    from_results: bool = False


def _schema(ddl: str, *partitions: str) -> T.StructType:
    schema = T.StructType.fromDDL(ddl)
    for name in partitions:
        schema = schema.add(name, T.StringType() if name == _VERSION else T.LongType())
    return schema


def _range(width: int):
    return F.expr(f"seq div {int(width)}")


def _results(spark: SparkSession, path: str, log: Changelog) -> DataFrame:
    """The newest version of every range, with ``seq_range``."""
    rows = read_parquet_or_empty(spark, f"{path}/results", _schema(log.result_schema, _VERSION, _RANGE))
    # An aggregate would sort all rows to find the largest text; the window gets only the different versions.
    versions, newest = rows.select(_RANGE, _VERSION).distinct(), F.max(_VERSION).over(Window.partitionBy(_RANGE))
    newest = F.broadcast(versions.withColumn("newest", newest).where(F.col(_VERSION) == F.col("newest")))
    return rows.join(newest, [_RANGE, _VERSION], "left_semi").where("seq IS NOT NULL").drop(_VERSION)


def _latest_before(spark: SparkSession, path: str, log: Changelog, low: int, checkpoint: str) -> DataFrame:
    """The latest row of each key in the ranges before ``low``.

    All micro-batches that reach there are finished, so it doesn't matter how often this runs.
    """
    source, schema, order = (("results", log.result_schema, [_VERSION, *log.order]) if log.from_results
                             else ("records", log.record_schema, ["seq"]))
    columns = _schema(schema).names
    partitions = [_VERSION, _RANGE] if log.from_results else [_RANGE]
    before = read_parquet_or_empty(spark, f"{path}/{source}", _schema(schema, *partitions)).where(F.col(_RANGE) < low)
    if before.isEmpty():
        return before.select(*columns)
    rows = spark.readStream.schema(_schema(schema, *partitions)).parquet(f"{path}/{source}").where("seq IS NOT NULL")
    latest = rows.groupBy(*[F.col(k).alias(f"_{k}") for k in log.keys], _RANGE).agg(
        F.max_by(F.struct(*columns), F.struct(*order)).alias("row"))
    run(latest.writeStream.format("noop").outputMode("update").option("checkpointLocation", checkpoint))
    state = read_state(spark, checkpoint).where(F.col(_RANGE) < low)
    held = state.select(F.col("valueWithExtremumOrdering").alias("row"))
    return held.groupBy(*[F.col(f"row.{k}").alias(f"_{k}") for k in log.keys]).agg(
        F.max_by("row", F.struct(*[f"row.{c}" for c in (log.order if log.from_results else ["seq"])])).alias("row")
    ).select("row.*")


def _delete_folder(spark: SparkSession, path: str) -> None:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def _last_changes(changes: DataFrame, log: Changelog) -> DataFrame:
    """The last change of each table key."""
    others = [c for c in changes.columns if c not in log.table_keys]
    return latest_by_key(changes.withColumn("_order", F.struct(*log.order)), log.table_keys, "_order", others)


def changelog_writer(path: str, log: Changelog, checkpoint: str, width: int | None = None,
                     table: str | None = None, compact_upto: int | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that publishes the changes of each micro-batch of records.

    ``checkpoint`` is for the latest rows. The changes are also upserted into ``table``. With
    ``compact_upto``, only each table key's last change up to that ``seq`` stays once later
    records come; versions replaced by this are deleted if this run wrote them, and otherwise
    only left unread. A late record restores the changes, which are then compacted again.
    """
    width, own, compacted = width or RANGE_WIDTH, {}, [False]

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, arrived, published = batch.sparkSession, Observation(), Observation()
        (batch.withColumn(_RANGE, _range(width))
         .observe(arrived, F.min(_RANGE).alias("low"), F.min("seq").alias("first"))
         .write.mode("append").partitionBy(_RANGE).parquet(f"{path}/records"))
        low, first = arrived.get["low"], arrived.get["first"]
        if low is None:
            return
        records = (spark.read.schema(_schema(log.record_schema, _RANGE)).parquet(f"{path}/records")
                   .where(F.col(_RANGE) >= low))
        earlier = _latest_before(spark, path, log, low, checkpoint)
        changes = (log.results(records.drop(_RANGE), earlier).withColumn(_RANGE, _range(width))
                   .where(F.col(_RANGE) >= low))
        ranges, replaced = records.select(_RANGE), []
        if compact_upto is not None and first <= compact_upto:
            compacted[0] = False
        elif compact_upto is not None and (not compacted[0] or low <= compact_upto // width):
            last, early = compact_upto // width, F.col("seq") <= compact_upto
            held = _results(spark, path, log).where((F.col(_RANGE) < low) & (F.col(_RANGE) <= last))
            ranges, changes = ranges.union(held.select(_RANGE)), changes.unionByName(held)
            changes = changes.where(~early).unionByName(_last_changes(changes.where(early), log))
            compacted[0], replaced = True, [v for v, top in own.items() if top <= last or low <= last + 1]
        # A range that no longer has changes is replaced by a row without a seq.
        gone = ranges.distinct().select(*[F.lit(None).alias(c) for c in _schema(log.result_schema).names], _RANGE)
        version = f"{path}/results/{_VERSION}={batch_id:012d}.{time.time_ns():020d}"
        (changes.unionByName(gone).observe(published, F.max(_RANGE).alias("top"))
         .write.partitionBy(_RANGE).parquet(version))
        own[version] = published.get["top"]
        if table:
            rows = spark.read.schema(_schema(log.result_schema)).parquet(version).where("seq IS NOT NULL")
            upsert_writer(table)(_last_changes(rows, log), batch_id)
        for old in replaced:
            del own[old]
            _delete_folder(spark, old)
    return write


def publish_changelog(records: DataFrame, log: Changelog, destination: str, checkpoint: str,
                      trigger: dict | None = None, **options) -> StreamingQuery:
    """Keep the changelog of a stream of records in the folder ``destination``."""
    write = changelog_writer(destination, log, f"{checkpoint}-latest", **options)
    return run(records.select(*_schema(log.record_schema).names).writeStream
               .option("checkpointLocation", checkpoint).foreachBatch(write), trigger)


def read_changes(spark: SparkSession, destination: str, log: Changelog) -> DataFrame:
    """All changes published so far, each once and as last corrected."""
    return _results(spark, destination, log).drop(_RANGE)
