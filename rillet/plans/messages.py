"""Publishing keyed test messages requested in ``message_specs``, and forwarding them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.operators.records import expand_by_count as expand
from rillet.session import app_dir, fresh_app_id
from rillet.sources.topics import read_topic
from rillet.streaming.apps import forward_filtered_app

TOPIC = "message_specs"

MESSAGE_SCHEMA = T.StructType([T.StructField("spec_id", T.LongType()),
                               T.StructField("n", T.IntegerType()),
                               T.StructField("key", T.StringType()),
                               T.StructField("value", T.StringType())])

# Reference SQL (DuckDB), used by the tests.
EXPAND_BY_COUNT_SQL = """
select spec_id, n::int as n, coalesce(key_root, 'null') || '-' || n as key, 'value-' || n as value
from message_specs, range(1, times + 1) as t(n) where times >= 1
"""

KEYED_MESSAGE_PUBLISH_SQL = EXPAND_BY_COUNT_SQL

FILTER_AND_TRANSFORM_SQL = f"""
select spec_id, n, key, 'filtered: ' || value as value
from ({EXPAND_BY_COUNT_SQL}) where starts_with(key, 'key1')
"""


def expand_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each (key root, times) request expanded into its keyed messages."""
    return expand(read_topic(spark, data_dir, TOPIC))


def publish(df: DataFrame, topic_dir: str) -> int:
    """Append messages to a topic folder; returns the receipt total (messages written).

    The total is observed on the write itself, so no second pass over the data.
    """
    receipts = Observation("receipts")
    df.observe(receipts, F.count(F.lit(1)).alias("published")) \
        .write.mode("append").parquet(topic_dir)
    return int(receipts.get["published"])


def keyed_message_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """The requested messages published to a fresh topic folder and read back."""
    topic = f"{app_dir(spark, fresh_app_id('messages'))}/topic"
    total = publish(expand_by_count(spark, data_dir), topic)
    published = spark.read.schema(MESSAGE_SCHEMA).parquet(topic)
    return published.withMetadata("value", {"receipt_total": total})


def filter_and_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published messages with keys starting ``key1``, values prefixed ``filtered: ``.

    The messages are first published to a topic folder; a streaming application then
    forwards the matching ones to an output folder, observing how many it forwarded.
    It runs twice under one checkpoint: the restart forwards nothing again.
    """
    base = app_dir(spark, fresh_app_id("filter-transform"))
    publish(expand_by_count(spark, data_dir), f"{base}/messages")
    app = fresh_app_id("forward")
    forwarded = 0
    for _ in range(2):
        _, n = forward_filtered_app(spark, f"{base}/messages", f"{base}/forwarded", app)
        forwarded += n
    out = spark.read.schema(MESSAGE_SCHEMA).parquet(f"{base}/forwarded")
    return out.withMetadata("value", {"forwarded": forwarded})
