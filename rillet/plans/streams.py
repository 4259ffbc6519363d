"""Jobs that run the streaming applications, or write their side outputs, and return results.

Each call uses a fresh application id (its own folder under ``spark.checkpoint.dir``).
Streaming jobs run their application until the available input is processed (most of
them twice, to show that a restart adds nothing) and return what it published. The
other jobs here also write what their step requires (quarantine folders, stored reader
positions, a keyed table) before returning their result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators.records import observe_records, split_key_value
from rillet.operators.tables import table_snapshot
from rillet.plans.colours import VOTES_SQL, parse_votes, votes
from rillet.plans.customers import CUSTOMER_AVRO_PUBLISH_SQL, customers, publish_customers
from rillet.plans import customers as customer_jobs
from rillet.plans import positions as position_jobs
from rillet.plans import transactions as transaction_jobs
from rillet.plans.transactions import BANK_BALANCE_SQL
from rillet.session import app_dir, fresh_app_id
from rillet.sources import avro
from rillet.sources.topics import RECORD_SCHEMA, TXN_SCHEMA, read_topic, topic_path
from rillet.streaming import apps

# Reference SQL (DuckDB), used by the tests: what each application publishes.
STREAM_SOURCE_SQL = """
select seq, topic, "partition", "offset", ts, key, value, message_id from txn_log
"""
STREAM_SINK_SQL = 'select seq, topic, "partition", "offset", ts, key, value from word_lines'
FILE_SINK_CONNECTOR_SQL = """
select unnest(string_split(coalesce(value, 'null'), chr(10))) as value from word_lines
"""
MATERIALIZED_STATE_SQL = f"""
select account, count, balance, '1970-01-01T00:00:00Z' as time from ({BANK_BALANCE_SQL})
"""
STREAM_TO_TABLE_SQL = f"""
select key as user, value as colour, seq from (
  select *, row_number() over (partition by key order by seq desc) as rn from ({VOTES_SQL}))
where rn = 1
"""
PEEK_METRICS_SQL = """
select count(*) as records, count(*) filter (where key is null) as null_keys,
       count(*) filter (where value is null) as null_values,
       coalesce(sum(strlen(value)), 0)::bigint as value_bytes
from word_lines
"""
CUSTOMER_AVRO_CONSUME_SQL = CUSTOMER_AVRO_PUBLISH_SQL


#: Bytes of topic files between two updates of the word count that ``table_to_stream`` publishes.
UPDATE_BYTES = 64 << 20


def _base(spark: SparkSession, name: str) -> tuple[str, str]:
    app = fresh_app_id(name)
    return app, app_dir(spark, app)


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running word count of ``word_lines``, run as a stream and restarted once.

    The second run resumes from the checkpoint with no new input, so the result table
    shows that a restart does not count anything twice.
    """
    app, base = _base(spark, "word-count")
    for _ in range(2):
        apps.word_count_app(spark, topic_path(data_dir, "word_lines", spark), f"{base}/result", app)
    return apps.read_word_counts(spark, f"{base}/result")


def table_to_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every update of the running word count: batch_id, word, count.

    Read from the change feed of the count's own state. Each micro-batch has the words whose
    count changed in it. It takes files of ``UPDATE_BYTES``: every micro-batch reports on all
    parts of the state to Spark's driver, so one for each small file would cost more than counting.
    """
    app, base = _base(spark, "word-updates")
    apps.word_count_app(spark, topic_path(data_dir, "word_lines", spark), f"{base}/updates", app,
                        max_bytes_per_trigger=UPDATE_BYTES)
    return apps.read_word_count_changes(spark, app)


def favorite_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per current colour, run as the streaming application (source, intermediate,
    destination, application id); colours that dropped to zero stay."""
    app, base = _base(spark, "favorite-colors")
    apps.favorite_colors_app(spark, topic_path(data_dir, "colour_lines", spark), f"{base}/by-user",
                             f"{base}/result", app)
    return apps.read_colour_counts(spark, f"{base}/result")


def exactly_once_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balances with each producer message counted once, run as a stream and restarted."""
    app, base = _base(spark, "exactly-once")
    for _ in range(2):
        apps.exactly_once_balance_app(spark, topic_path(data_dir, "txn_log", spark), f"{base}/result", app)
    return apps.correct_balances(spark, topic_path(data_dir, "txn_log", spark), f"{base}/result")


def bank_balance(spark: SparkSession, data_dir: str, store_name: str = "balances") -> DataFrame:
    """Balance documents per account from the streaming balance application.

    Started with source, store name, destination and application id; malformed records
    are quarantined with their seq; the totals live in the named store; the result
    is upserted by account. Run twice: the restart adds nothing.
    """
    app, base = _base(spark, "bank-balance")
    for _ in range(2):
        apps.balance_store_app(spark, topic_path(data_dir, "txn_log", spark), store_name,
                               f"{base}/result", app, quarantine=f"{base}/quarantine")
    return apps.read_balance_documents(spark, f"{base}/result")


def bank_balance_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-transaction balance changelog appended by the streaming application (run twice)."""
    app, base = _base(spark, "balance-updates")
    for _ in range(2):
        apps.bank_balance_updates_app(spark, topic_path(data_dir, "txn_log", spark),
                                      f"{base}/out", app)
    return apps.read_balance_updates(spark, f"{base}/out")


def word_count_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word's count after every token, kept by the streaming application (run twice)."""
    app, base = _base(spark, "word-updates")
    for _ in range(2):
        apps.word_count_updates_app(spark, topic_path(data_dir, "word_lines", spark), f"{base}/out", app)
    return apps.read_changes(spark, f"{base}/out", apps.WORD_UPDATES)


def favorite_colors_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Colour-count changelog appended by the streaming application (run twice)."""
    app, base = _base(spark, "colour-updates")
    for _ in range(2):
        apps.group_count_updates_app(spark, topic_path(data_dir, "colour_lines", spark),
                                     f"{base}/out", app, votes=True)
    return apps.read_group_counts(spark, f"{base}/out").withColumnRenamed("group", "colour")


def table_group_count_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regrouped-count changelog of ``join_left`` appended by the streaming application."""
    app, base = _base(spark, "group-updates")
    for _ in range(2):
        apps.group_count_updates_app(spark, topic_path(data_dir, "join_left", spark),
                                     f"{base}/out", app)
    return apps.read_group_counts(spark, f"{base}/out").withColumnRenamed("group", "value")


def materialized_state(spark: SparkSession, data_dir: str, store_name: str = "balances") -> DataFrame:
    """Content of the named balance store after the stream processed all input."""
    app, base = _base(spark, "balance-store")
    for _ in range(2):
        apps.balance_store_app(spark, topic_path(data_dir, "txn_log", spark), store_name,
                               f"{base}/result", app)
    return apps.read_balance_store(spark, app, store_name)


def dedupe_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message id once (its smallest seq), from the streaming de-duplicator run twice:
    the ids seen are kept across the restart."""
    app, base = _base(spark, "dedupe-retries")
    for _ in range(2):
        apps.dedupe_retries_app(spark, topic_path(data_dir, "txn_log", spark), f"{base}/out", app)
    return apps.read_first_messages(spark, f"{base}/out", topic_path(data_dir, "txn_log", spark))


def stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """``txn_log`` read as a stream under its declared schema, as delivered to a sink."""
    app, base = _base(spark, "stream-source")
    apps.copy_stream_app(spark, topic_path(data_dir, "txn_log", spark), TXN_SCHEMA, f"{base}/out", app)
    return spark.read.schema(TXN_SCHEMA).parquet(f"{base}/out")


def stream_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word_lines`` streamed into a topic folder in two runs under one checkpoint."""
    app, base = _base(spark, "stream-sink")
    for _ in range(2):
        apps.copy_stream_app(spark, topic_path(data_dir, "word_lines", spark), RECORD_SCHEMA,
                             f"{base}/out", app)
    return spark.read.schema(RECORD_SCHEMA).parquet(f"{base}/out")


def file_sink_connector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ``word_lines`` value written as text lines, read back one row per line."""
    app, base = _base(spark, "file-sink")
    for _ in range(2):
        apps.topic_to_lines_app(spark, topic_path(data_dir, "word_lines", spark), RECORD_SCHEMA,
                                f"{base}/text", app)
    return apps.read_lines(spark, f"{base}/text")


def inner_join_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner-join changelog of the two join topics, run as the streaming application."""
    app, base = _base(spark, "inner-join")
    apps.join_changelog_app(spark, topic_path(data_dir, "join_left", spark),
                            topic_path(data_dir, "join_right", spark), f"{base}/out", app, "inner",
                            verify_copartitioning=True)
    return apps.read_changelog(spark, f"{base}/out")


def left_join_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join changelog of the two join topics, run as the streaming application."""
    app, base = _base(spark, "left-join")
    apps.join_changelog_app(spark, topic_path(data_dir, "join_left", spark),
                            topic_path(data_dir, "join_right", spark), f"{base}/out", app, "left",
                            verify_copartitioning=True)
    return apps.read_changelog(spark, f"{base}/out")


def customer_avro_consume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published Avro customers read back as a stream of typed Customer rows."""
    app, base = _base(spark, "customer-consume")
    publish_customers(spark, customers(spark, data_dir), f"{base}/topic", f"{base}/rejects")
    for _ in range(2):
        stream = avro.flatten_messages(avro.stream_messages(spark, f"{base}/topic", "Customer"))
        apps.run(stream.writeStream.format("parquet").option("path", f"{base}/out")
                 .option("checkpointLocation", f"{base}/checkpoints/consume"))
    return spark.read.parquet(f"{base}/out")


def write_keyed_topic(records: DataFrame, path: str, partitions: int,
                      key: str = "key", order: str = "seq") -> DataFrame:
    """Write records to a topic folder partitioned by a hash of the key's bytes.

    ``partition`` = pmod(xxhash64(key), partitions): fixed per key in every run, so all
    records of a key share one topic partition. Files are range-partitioned on
    (partition, seq) and sorted within, so each partition's records are in ``seq``
    order without funnelling a topic partition through one task.
    """
    keyed = records.withColumn("partition", F.pmod(F.xxhash64(F.col(key)), F.lit(partitions))
                               .cast("int"))
    (keyed.repartitionByRange("partition", order).sortWithinPartitions("partition", order)
     .write.mode("append").partitionBy("partition").parquet(path))
    return keyed


def repartition_by_key(spark: SparkSession, data_dir: str, partitions: int = 4) -> DataFrame:
    """Parsed colour votes re-keyed by user into a topic folder partitioned by user."""
    _, base = _base(spark, "repartition")
    good, _ = parse_votes(votes(spark, data_dir))
    write_keyed_topic(good.select("seq", "key", "value"), f"{base}/by-user", partitions)
    return spark.read.parquet(f"{base}/by-user").select("seq", "key", "value", "partition")


def stream_to_table(spark: SparkSession, data_dir: str, partitions: int = 4) -> DataFrame:
    """Votes re-keyed by user into an intermediate topic, read back as the user table."""
    _, base = _base(spark, "stream-to-table")
    good, _ = parse_votes(votes(spark, data_dir))
    write_keyed_topic(good.select("seq", "key", "value"), f"{base}/by-user", partitions)
    topic = spark.read.parquet(f"{base}/by-user")
    return table_snapshot(topic).select(F.col("key").alias("user"),
                                        F.col("value").alias("colour"), "seq")


def peek_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics observed while ``word_lines`` passes unchanged into a forward topic folder."""
    _, base = _base(spark, "peek")
    observed, metrics = observe_records(read_topic(spark, data_dir, "word_lines"))
    observed.write.mode("append").parquet(f"{base}/forward")
    m = metrics.get
    row = [(int(m["records"]), int(m["null_keys"]), int(m["null_values"]), int(m["value_bytes"]))]
    return spark.createDataFrame(
        row, "records bigint, null_keys bigint, null_values bigint, value_bytes bigint")


def transaction_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected transaction records written to a quarantine folder, read back."""
    _, base = _base(spark, "txn-quarantine")
    transaction_jobs.transaction_quarantine(spark, data_dir).write.mode("append").parquet(f"{base}/quarantine")
    return spark.read.parquet(f"{base}/quarantine")


def replay_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records replayed for ``balance-app`` from 100 offsets back, its new positions stored."""
    _, base = _base(spark, "replay")
    return position_jobs.replay_records(spark, data_dir, positions_out=f"{base}/positions")


def console_consume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines printed for ``console-reader`` , its new positions stored."""
    _, base = _base(spark, "console")
    return position_jobs.console_consume(spark, data_dir, positions_out=f"{base}/positions",
                                         print_lines=True)


def customer_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer table written keyed by customer, invalid rows quarantined."""
    _, base = _base(spark, "customer-table")
    return customer_jobs.customer_table(spark, data_dir, table_out=f"{base}/table",
                               quarantine_out=f"{base}/quarantine")


def map_key_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vote lines parsed into (user, colour) records; malformed lines quarantined."""
    _, base = _base(spark, "map-key-value")
    good, bad = parse_votes(votes(spark, data_dir))
    bad.select("seq", "value").write.mode("append").parquet(f"{base}/quarantine")
    return good.select("seq", "key", "value")


def keyed_line_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """``key,value`` lines split at the first comma; lines without one quarantined."""
    _, base = _base(spark, "keyed-lines")
    good, rejected = split_key_value(votes(spark, data_dir).select("seq", "value"), ",")
    rejected.write.mode("append").parquet(f"{base}/quarantine")
    return good.select("seq", "key", "value")
