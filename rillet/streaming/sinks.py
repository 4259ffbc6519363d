"""Streaming sinks that stay exact across restarts and failures, and reading streaming state.

An updating result (an aggregate in ``update`` mode) is kept as an upsert log: every
micro-batch appends the rows it changed with its ``batch_id``, and the table is the latest
row per key. A micro-batch replayed after a failure appends the same rows again, which
changes nothing. The aggregate itself stays in the streaming query's state store, which can
be read from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rillet.operators.ordered import latest_by_key

BATCH_COL = "batch_id"


def upsert_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each micro-batch's changed rows to an upsert log."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH_COL, F.lit(batch_id).cast("long")).write.mode("append").parquet(path)
    return write


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(BATCH_COL, T.LongType())])


def read_upserts(spark: SparkSession, path: str, keys: Sequence[str], schema: T.StructType) -> DataFrame:
    """The current table of an upsert log: per key, the row from the latest batch.

    ``schema`` lists the written columns (keys included); an empty log gives no rows.
    """
    names = [f.name for f in schema.fields]
    log = read_parquet_or_empty(spark, path, _with_batch(schema))
    return latest_by_key(log, list(keys), BATCH_COL, [n for n in names if n not in keys]).select(*names)


def read_update_stream(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every update record of an upsert log, tagged with its ``batch_id``."""
    return spark.read.schema(_with_batch(schema)).parquet(path).distinct()


def compact_upserts(spark: SparkSession, path: str, keys: Sequence[str], schema: T.StructType, out: str) -> None:
    """Write the table of an upsert log to a new folder ``out``."""
    read_upserts(spark, path, keys, schema).write.mode("errorifexists").parquet(out)


def read_state(spark: SparkSession, checkpoint: str, batch_id: int | None = None) -> DataFrame:
    """Keys and values of a streaming query's last stateful operator, straight from its state
    store: as of its latest micro-batch, or of the one given."""
    reader = spark.read.format("statestore")
    if batch_id is not None:
        reader = reader.option("batchId", batch_id)
    return reader.load(checkpoint).select("key.*", "value.*")


def read_state_changes(spark: SparkSession, checkpoint: str) -> DataFrame:
    """``batch_id``, key and new value of every change of that state, from the first batch on.

    With the RocksDB store, the query has to run with its changelog checkpoints enabled.
    """
    changes = (spark.read.format("statestore").option("readChangeFeed", True).option("changeStartBatchId", 0)
               .load(checkpoint))
    return changes.where("change_type = 'update'").select("batch_id", "key.*", "value.*")


def run(writer: DataStreamWriter, trigger: dict | None = None) -> StreamingQuery:
    """Start a streaming query and, for finite triggers, wait for it to finish.

    The default trigger processes everything available now in as many micro-batches as
    the source limits allow, then stops; the checkpoint records the progress so the
    next run resumes after it. Pass ``{"processingTime": "10 seconds"}`` to keep the
    query running; it is then returned while still active.
    """
    trig = trigger or {"availableNow": True}
    query = writer.trigger(**trig).start()
    if "availableNow" in trig or "once" in trig:
        query.awaitTermination()
        err = query.exception()
        if err is not None:
            raise RuntimeError(f"streaming query failed: {err}")
    return query


def read_parquet_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by a file sink; no rows when nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as e:
        if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):  # known to be empty when plans are made
            return spark.range(1).where(F.lit(False)).select(
                *[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
        raise

