"""Customer records: conforming to the Avro record schemas, publishing, reading, evolving."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators.tables import table_snapshot
from rillet.session import app_dir, fresh_app_id
from rillet.sources import avro
from rillet.sources.topics import read_topic

TOPIC = "customer_records"

# Reference SQL (DuckDB), used by the tests. Accepted rows have every required field.
_VALID = ("first_name is not null and last_name is not null and age is not null "
          "and height is not null and weight is not null")

CONFORM_TO_SCHEMA_SQL = f"""
select seq, key, first_name, last_name, middle_name, age, height::float as height,
       weight::float as weight, coalesce(email_enabled, true) as email_enabled
from customer_records where {_VALID}
"""

CUSTOMER_AVRO_PUBLISH_SQL = f"""
select seq, key, first_name, last_name, middle_name, age, height::float as height,
       weight::float as weight
from customer_records where {_VALID}
"""

CUSTOMER_REJECTS_SQL = """
select seq, key, list_filter(
         [case when first_name is null then 'first_name' end,
          case when last_name is null then 'last_name' end,
          case when age is null then 'age' end,
          case when height is null then 'height' end,
          case when weight is null then 'weight' end], lambda x: x is not null) as missing
from customer_records
where first_name is null or last_name is null or age is null or height is null or weight is null
"""

CUSTOMER_AVRO_CONSUME_SQL = CUSTOMER_AVRO_PUBLISH_SQL
CUSTOMER_AVRO_FILE_ROUNDTRIP_SQL = CONFORM_TO_SCHEMA_SQL
EVOLVE_SCHEMA_SQL = CONFORM_TO_SCHEMA_SQL

CUSTOMER_TABLE_SQL = f"""
select key, seq, first_name, last_name, middle_name, age, height, weight, email_enabled from (
  select *, row_number() over (partition by key order by seq desc) as rn
  from ({CONFORM_TO_SCHEMA_SQL})) where rn = 1
"""


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_topic(spark, data_dir, TOPIC)


def missing_fields(required: list[str] = avro.CUSTOMER_REQUIRED) -> Column:
    """Names of the required fields that are null, as an array (empty when none)."""
    return F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]),
                    lambda x: x.isNotNull())


def conform(df: DataFrame, record: str = "CustomerV1") -> tuple[DataFrame, DataFrame]:
    """Shape rows to a customer record schema: (accepted, rejected).

    Accepted rows keep seq and key, then the record's fields: doubles become the nearest
    float, a null ``email_enabled`` takes the default true. Values are otherwise kept as
    stored (no trimming, re-casing or range checks). Rejected rows carry ``missing``,
    the names of their null required fields.
    """
    miss = missing_fields()
    tagged = df.withColumn("missing", miss)
    ok = F.size("missing") == 0
    cols = [F.col("first_name"), F.col("last_name"), F.col("middle_name"),
            F.col("age").cast("int").alias("age"),
            F.col("height").cast("float").alias("height"),
            F.col("weight").cast("float").alias("weight")]
    if record == "CustomerV1":
        cols.append(F.coalesce(F.col("email_enabled"), F.lit(True)).alias("email_enabled"))
    accepted = tagged.filter(ok).select("seq", "key", *cols)
    rejected = tagged.filter(~ok)
    return accepted, rejected


def as_messages(accepted: DataFrame, record: str) -> DataFrame:
    """(seq, key, value struct) rows for an Avro customer topic."""
    fields = [f["name"] for f in avro.SCHEMA_FIELDS[record]]
    return accepted.select("seq", "key", F.struct(*fields).alias("value"))


def conform_to_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer rows conformed to CustomerV1 (rejected rows excluded)."""
    accepted, _ = conform(customers(spark, data_dir), "CustomerV1")
    return accepted


def customer_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer rows that miss required fields, with the missing field names."""
    _, rejected = conform(customers(spark, data_dir), "CustomerV1")
    return rejected.select("seq", "key", "missing")


def customer_table(spark: SparkSession, data_dir: str, table_out: str | None = None,
                   quarantine_out: str | None = None) -> DataFrame:
    """Each customer's latest valid record, conformed to CustomerV1.

    Invalid rows neither update nor delete; with ``quarantine_out`` they are written
    there, and with ``table_out`` (a new folder) the table is written hash-partitioned
    by customer.
    """
    accepted, rejected = conform(customers(spark, data_dir), "CustomerV1")
    fields = [f["name"] for f in avro.CUSTOMER_V1_FIELDS]
    packed = accepted.select("seq", "key", F.struct(*fields).alias("v"))
    table = table_snapshot(packed, "key", "v", "seq").select("key", "seq", "v.*")
    if quarantine_out:
        rejected.write.mode("append").parquet(quarantine_out)
    if table_out:
        table.repartition("key").write.mode("errorifexists").parquet(table_out)
        return spark.read.parquet(table_out)
    return table


def publish_customers(spark: SparkSession, df: DataFrame, topic_dir: str,
                      quarantine_dir: str | None = None, record: str = "Customer") -> None:
    """Publish customer rows as Avro messages keyed by customer id.

    Rows missing required fields are quarantined (with their missing field names) in
    ``quarantine_dir`` instead of being written.
    """
    accepted, rejected = conform(df, record)
    avro.write_messages(as_messages(accepted, record), topic_dir, record)
    if quarantine_dir:
        rejected.write.mode("append").parquet(quarantine_dir)


def customer_avro_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers published under the six-field Customer schema, read back from the topic."""
    base = app_dir(spark, fresh_app_id("customer-publish"))
    publish_customers(spark, customers(spark, data_dir), f"{base}/topic", f"{base}/rejects")
    return avro.flatten_messages(avro.read_messages(spark, f"{base}/topic"))


def customer_avro_file_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed customers written as CustomerV1 Avro container files and read back.

    The files embed their schema and are read with it; no reader schema is given.
    """
    base = app_dir(spark, fresh_app_id("customer-files"))
    publish_customers(spark, customers(spark, data_dir), f"{base}/files", f"{base}/rejects",
                      record="CustomerV1")
    return avro.flatten_messages(avro.read_messages(spark, f"{base}/files"))


def write_by_writer_schema(df: DataFrame, path: str) -> None:
    """Write each valid row under the schema it names in ``writer_schema``.

    ``Customer`` rows are written with the six-field schema, all others with CustomerV1,
    into sub-folders of ``path``.
    """
    six = df.filter(F.col("writer_schema") == "Customer")
    seven = df.filter((F.col("writer_schema") != "Customer") | F.col("writer_schema").isNull())
    for part, record in ((six, "Customer"), (seven, "CustomerV1")):
        accepted, _ = conform(part, record)
        avro.write_messages(as_messages(accepted, record), f"{path}/{record}", record)


def evolve_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer files of both writer schemas read as one table under CustomerV1.

    The reader schema fills ``email_enabled`` with its default (true) for records
    written without it.
    """
    base = app_dir(spark, fresh_app_id("customer-evolve"))
    write_by_writer_schema(customers(spark, data_dir), f"{base}/files")
    return avro.flatten_messages(
        avro.read_messages(spark, f"{base}/files/*", reader_record="CustomerV1"))
