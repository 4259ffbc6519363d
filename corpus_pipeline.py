"""Turn raw documents into a sharded training corpus.

Five stages, each on what the one before kept: toxic documents go, one document of each
group of near duplicates stays, documents with benchmark text go, sources are mixed to
their target weights, and the mix is dealt to shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm import decontamination, mixing, sharding, simhash, toxicity
from rillet.llm.text import read_table
from rillet.session import app_dir, fresh_app_id


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a model trained on the labelled ones scores below one half."""
    model = toxicity.train(docs, read_table(spark, data_dir, "labels"))
    return docs.where(model.score(F.col("text")) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near duplicates, one row: that with the smallest id, then row hash.

    Rows without an id come last. Repeated rows count as copies of each other.
    """
    # Hashes skip nulls, so where they stand is hashed too.
    row_hash = F.xxhash64(*docs.columns, *[F.col(c).isNull() for c in docs.columns])
    rows = docs.select("text", F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"),
                                        row_hash.alias("hash")).alias("_row"))
    copies = (simhash.near_duplicates(rows, id_col="_row")
              .groupBy(F.col("_row.id").alias("_id"), F.col("_row.hash").alias("_hash"))
              .agg(F.count("*").alias("_n"), F.min("component_id.hash").alias("_kept"))
              .where("_n > 1 OR _hash <> _kept").checkpoint())
    hashed = docs.withColumn("_row_hash", row_hash)
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_row_hash") == F.col("_hash"))
    repeated = hashed.join(copies.where("_hash = _kept"), same, "left_semi").dropDuplicates(["doc_id", "_row_hash"])
    return hashed.join(copies, same, "left_anti").union(repeated).select(*docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text; they stay unchanged."""
    found = decontamination.find_benchmark_text(docs, read_table(spark, data_dir, "benchmark"), column="_found")
    return found.where(~decontamination.is_contaminated("_found")).select(*docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The passages that a mix of all sources takes, as often as it takes them."""
    return mixing.mixed_texts(docs)


def deal_to_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents with their shard and their slot in it."""
    return sharding.shard_records(docs, [1.0] * sharding.SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_text),
    ("source_mix", mix_by_source),
    ("sharding", deal_to_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written under ``spark.checkpoint.dir``."""
    folder = app_dir(spark, fresh_app_id("corpus"))
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
