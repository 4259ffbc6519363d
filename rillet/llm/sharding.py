"""Assign records to weighted shards by rendezvous hashing.

Every shard scores a record from a hash of the record's key and the shard's number, and the
highest score wins. A new shard therefore takes records only into itself, and none moves
between the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.numbering import running_total
from rillet.llm.text import read_table

SHARDS = 40


def rendezvous_shard(key: Column, weights: list[float]) -> Column:
    """Number of the shard that holds ``key``; shard i gets a share of weights[i] / sum(weights).

    Keys are compared by value, so equal keys meet and null is a key. Only ``key`` and the
    weights decide. A weight must be positive.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("at least one shard is needed, and weights must be positive")

    def score(shard: int, weight: float) -> Column:
        chance = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + 0.5) / F.lit(float(1 << 53))
        return F.struct((F.lit(-float(weight)) / F.ln(chance)).alias("score"), F.lit(shard).alias("shard"))
    return F.array_max(F.array(*[score(i, w) for i, w in enumerate(weights)]))["shard"]


def shard_records(records: DataFrame, weights: list[float], key_col: str = "doc_id", text_col: str = "text",
                  columns: tuple[str, str] = ("shard", "slot")) -> DataFrame:
    """``records`` with their shard and a gapless slot from 0 within it, named by ``columns``.

    Slots follow no meaningful order; records equal in key and text may swap slots. Every
    row is kept, repeated ones too. Columns already named like the new ones are replaced.
    """
    shard, slot = columns
    records = records.drop(shard, slot).withColumns({
        shard: rendezvous_shard(F.col(key_col), weights), "_key": F.col(key_col),
        "_text": F.xxhash64(text_col)})
    return running_total(records, shard, ["_key", "_text"], F.lit(1), slot).drop("_key", "_text")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 equal shards, and where each would be with one shard more."""
    docs = read_table(spark, data_dir, "documents")
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
                        F.crc32(text.cast("binary")).alias("text_crc32"))
    return (shard_records(sized, [1.0] * SHARDS, text_col="text_crc32")
            .select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
                    rendezvous_shard(F.col("doc_id"), [1.0] * (SHARDS + 1)).alias("grown_shard")))
