"""Topic folders: declared record schemas and batch or streaming readers.

A topic is stored as Parquet under a folder (or as files matched by a glob). Every
reader declares its schema, so nothing is inferred and a file that does not match
fails the read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: Layout shared by all record topics.
RECORD_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])

#: Transaction topics also carry the producer's message id.
TXN_SCHEMA = T.StructType(RECORD_SCHEMA.fields + [T.StructField("message_id", T.LongType())])

CUSTOMER_RECORD_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("key", T.StringType()),
    T.StructField("writer_schema", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("middle_name", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("height", T.DoubleType()),
    T.StructField("weight", T.DoubleType()),
    T.StructField("email_enabled", T.BooleanType()),
])

MESSAGE_SPEC_SCHEMA = T.StructType([
    T.StructField("spec_id", T.LongType()),
    T.StructField("key_root", T.StringType()),
    T.StructField("times", T.IntegerType()),
    T.StructField("requested_at", T.TimestampType()),
])

READER_POSITION_SCHEMA = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("committed_offset", T.LongType()),
    T.StructField("reset_policy", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
])

#: Declared schema per known topic or side table; other record topics use RECORD_SCHEMA.
SCHEMAS = {
    "txn_log": TXN_SCHEMA,
    "customer_records": CUSTOMER_RECORD_SCHEMA,
    "message_specs": MESSAGE_SPEC_SCHEMA,
    "reader_positions": READER_POSITION_SCHEMA,
}

#: The record topics of a data folder.
RECORD_TOPICS = ("txn_log", "word_lines", "colour_lines", "join_left", "join_right")


def schema_for(name: str) -> T.StructType:
    return SCHEMAS.get(name, RECORD_SCHEMA)


def topic_path(data_dir: str, name: str, spark: SparkSession | None = None) -> str:
    """Streaming location of topic ``name`` in ``data_dir``: a ``<name>.parquet`` folder,
    or a single file addressed with a one-entry glob (the streaming file source needs a
    folder or a glob). ``spark`` defaults to the active (else the default) session.
    """
    base = f"{data_dir.rstrip('/')}/{name}.parquet"
    session = spark or SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()
    if is_file(session, base):
        return base[:-1] + "[t]"
    return base


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a plain file on its (possibly remote) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def read_topic(spark: SparkSession, data_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read a topic or side table as a batch DataFrame under its declared schema."""
    location = f"{data_dir.rstrip('/')}/{name}.parquet"
    return spark.read.schema(schema or schema_for(name)).parquet(location)


def stream_topic(spark: SparkSession, path: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Read a topic folder as an unbounded stream under a declared schema.

    Files added while the query runs are picked up by later micro-batches. A micro-batch takes
    at most so many files, or files of so many bytes; give one of the two limits.
    """
    reader = spark.readStream.schema(schema)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def stream_named_topic(spark: SparkSession, data_dir: str, name: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream topic ``name`` of ``data_dir`` under its declared schema."""
    return stream_topic(spark, topic_path(data_dir, name, spark), schema_for(name),
                        max_files_per_trigger)
