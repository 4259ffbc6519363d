"""Give a topic more partitions while its readers go on where they stopped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators.ordered import running_totals, seq_bucket
from rillet.plans.positions import POSITION_SCHEMA
from rillet.session import app_dir, fresh_app_id
from rillet.sources.topics import read_topic


def split_partitions(records: DataFrame, partitions: int) -> DataFrame:
    """Records over twice as many partitions, renumbered from 0; ``old_offset`` keeps the old number.

    A partition keeps half of its keys and gives the rest to the one ``partitions`` further on,
    so that the records of a key stay together and in order. Null keys stay.
    """
    gives = F.coalesce(F.crc32("key") % (2 * partitions) >= partitions, F.lit(False))
    moved = (records.withColumn("partition", F.col("partition") + F.when(gives, partitions).otherwise(0))
             .withColumnRenamed("offset", "old_offset"))
    numbered = running_totals(moved, ["partition"], [F.col("old_offset"), F.col("seq")], {"n": F.lit(1).cast("long")},
                              seq_bucket("old_offset"))
    return numbered.withColumn("offset", F.col("n") - 1).drop("n")


def split_positions(positions: DataFrame, old: DataFrame, new: DataFrame, topic: str, partitions: int) -> DataFrame:
    """Stored positions for the split topic; those of other topics stay as they are.

    A position becomes the number of records before it in each of the two partitions. One outside
    of the old partition becomes null, so that the reader's reset policy decides as before.
    """
    bounds = old.groupBy("partition").agg(F.min("offset").alias("first"), (F.max("offset") + 1).alias("end"))
    mine = (positions.where(F.col("topic") == topic).join(bounds, "partition", "left")
            .withColumn("upto", F.expr("CASE WHEN committed_offset BETWEEN first AND end THEN committed_offset END"))
            .withColumn("partition", F.explode(F.array(F.col("partition"), F.col("partition") + partitions))))
    wanted = mine.where("upto IS NOT NULL").select("partition", "upto").distinct()
    before = (new.select("partition", "old_offset").join(wanted, "partition").where("old_offset < upto")
              .groupBy("partition", "upto").agg(F.count("*").alias("before")))
    moved = mine.join(before, ["partition", "upto"], "left").withColumn(
        "committed_offset", F.when(F.col("upto").isNotNull(), F.coalesce("before", F.lit(0))))
    return moved.select(*positions.columns).unionByName(positions.where(F.col("topic") != topic))


def add_partitions(spark: SparkSession, data_dir: str, topic: str = "txn_log", partitions: int = 12,
                   out: str | None = None, store: str | None = None) -> DataFrame:
    """Double a topic's ``partitions`` and return the new topic.

    The topic is written to ``out`` first; the readers' new positions are written to ``store``
    once it is complete. Both are new folders.
    """
    base = app_dir(spark, fresh_app_id("partitions"))
    out, store = out or f"{base}/topic", store or f"{base}/positions"
    records = read_topic(spark, data_dir, topic)
    split_partitions(records, partitions).write.parquet(out)
    new = spark.read.parquet(out)
    positions = read_topic(spark, data_dir, "reader_positions").select(*[c.split()[0] for c in POSITION_SCHEMA.split(", ")])
    split_positions(positions, records, new, topic, partitions).write.parquet(store)
    return new.select("partition", "offset", *[c for c in records.columns if c not in ("partition", "offset", "topic")])
