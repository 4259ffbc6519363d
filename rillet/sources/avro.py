"""Avro container files: customer record schemas, keyed Avro topics, schema evolution.

A keyed Avro topic stores one Avro record per message: its ``seq``, its ``key`` and the
payload record as ``value``, so the payload stays exactly the published record schema.
Files embed their writer schema; readers may pass a reader schema, and Avro's schema
resolution then fills defaults for fields the writer did not have. Fields are matched
by name, even across record names.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: Spark's built-in Avro file format, addressed by class name so that it works without
#: registering the short name ``avro``.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

#: Fields of the six-field ``Customer`` record: name, Avro type and default.
CUSTOMER_FIELDS = [
    {"name": "first_name", "type": "string"},
    {"name": "last_name", "type": "string"},
    {"name": "middle_name", "type": ["null", "string"], "default": None},
    {"name": "age", "type": "int"},
    {"name": "height", "type": "float"},
    {"name": "weight", "type": "float"},
]

#: The seven-field ``CustomerV1`` record adds ``email_enabled`` with default true.
CUSTOMER_V1_FIELDS = CUSTOMER_FIELDS + [
    {"name": "email_enabled", "type": "boolean", "default": True},
]

#: Required fields: a row missing any of them cannot be written under either schema.
CUSTOMER_REQUIRED = ["first_name", "last_name", "age", "height", "weight"]

SCHEMA_FIELDS = {"Customer": CUSTOMER_FIELDS, "CustomerV1": CUSTOMER_V1_FIELDS}


def record_schema(name: str) -> dict:
    """The Avro record schema ``name`` (``Customer`` or ``CustomerV1``) as a dict."""
    return {"type": "record", "name": name, "fields": SCHEMA_FIELDS[name]}


def message_schema(value_record: str) -> str:
    """Avro schema JSON of a keyed message whose value is the record ``value_record``."""
    return json.dumps({
        "type": "record", "name": "KeyedMessage",
        "fields": [{"name": "seq", "type": "long"},
                   {"name": "key", "type": ["null", "string"], "default": None},
                   {"name": "value", "type": record_schema(value_record)}],
    })


def spark_value_type(value_record: str) -> T.StructType:
    """Spark struct of a customer record."""
    types = {"string": T.StringType(), "int": T.IntegerType(), "float": T.FloatType(),
             "boolean": T.BooleanType()}
    fields = []
    for f in SCHEMA_FIELDS[value_record]:
        t = f["type"]
        t = t[1] if isinstance(t, list) else t
        fields.append(T.StructField(f["name"], types[t]))
    return T.StructType(fields)


def spark_message_type(value_record: str) -> T.StructType:
    return T.StructType([T.StructField("seq", T.LongType()),
                         T.StructField("key", T.StringType()),
                         T.StructField("value", spark_value_type(value_record))])


def write_messages(df: DataFrame, path: str, value_record: str, mode: str = "append") -> None:
    """Write (seq, key, value struct) rows as Avro container files under a message schema.

    A null in a required field fails the write instead of being dropped.
    """
    (df.select("seq", "key", "value").write.format(AVRO_FORMAT)
     .option("avroSchema", message_schema(value_record)).mode(mode).save(path))


def read_messages(spark: SparkSession, path: str, reader_record: str | None = None) -> DataFrame:
    """Read keyed Avro messages, with the embedded schema or a reader schema."""
    reader = spark.read.format(AVRO_FORMAT)
    if reader_record:
        reader = reader.option("avroSchema", message_schema(reader_record))
    return reader.load(path)


def stream_messages(spark: SparkSession, path: str, reader_record: str) -> DataFrame:
    """Read a keyed Avro topic folder as a stream under a declared schema."""
    return (spark.readStream.format(AVRO_FORMAT).schema(spark_message_type(reader_record))
            .option("avroSchema", message_schema(reader_record)).load(path))


def flatten_messages(df: DataFrame) -> DataFrame:
    """seq, key and the payload fields as top-level columns."""
    return df.select("seq", "key", "value.*")
