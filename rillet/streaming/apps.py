"""Streaming applications: each is started with its source, destination and application id.

The application id names the folder under ``spark.checkpoint.dir`` holding the
query checkpoints (and, for stores, the state), so a restart with the same id
resumes exactly where the previous run committed and never counts a record twice.
Every function returns after processing what is available when the default
``availableNow`` trigger is used; pass ``trigger={"processingTime": ...}`` to run
continuously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rillet.functions import amount_and_malformed, reject_reason
from rillet.operators.changelogs import group_changes, inner_result, join_changelog, left_result
from rillet.operators.ordered import running_totals, seq_bucket, tasks_for
from rillet.operators.records import as_line, flat_map_tokens, split_key_value
from rillet.plans.colours import parse_votes
from rillet.plans.customers import as_messages, conform
from rillet.plans.transactions import balance_document
from rillet.plans.words import count_words, word_tokens
from rillet.session import app_dir
from rillet.sources import avro
from rillet.sources.growing import GrowingLines
from rillet.sources.topics import CUSTOMER_RECORD_SCHEMA, RECORD_SCHEMA, TXN_SCHEMA, stream_topic
from rillet.streaming.changelogs import Changelog, publish_changelog, read_changes
from rillet.streaming.sinks import (read_parquet_or_empty, read_state, read_state_changes, read_upserts, run,
                                    upsert_writer)

WORD_COUNT_SCHEMA = T.StructType([T.StructField("word", T.StringType()),
                                  T.StructField("count", T.LongType())])
USER_COLOUR_SCHEMA = T.StructType([T.StructField("user", T.StringType()),
                                   T.StructField("colour", T.StringType()),
                                   T.StructField("seq", T.LongType())])
BALANCE_SCHEMA = T.StructType([T.StructField("account", T.StringType()),
                               T.StructField("count", T.LongType()),
                               T.StructField("balance", T.LongType())])
VOTE_SCHEMA = T.StructType([T.StructField("seq", T.LongType()),
                            T.StructField("key", T.StringType()),
                            T.StructField("value", T.StringType())])


def _checkpoint(spark: SparkSession, app_id: str, name: str) -> str:
    return f"{app_dir(spark, app_id)}/checkpoints/{name}"


def default_user_table(spark: SparkSession, app_id: str) -> str:
    """Where ``favorite_colors_app`` keeps the per-user table unless told otherwise."""
    return f"{app_dir(spark, app_id)}/data/user-colours"


def word_count_app(spark: SparkSession, source: str, destination: str, app_id: str,
                   trigger: dict | None = None, max_files_per_trigger: int | None = None,
                   max_bytes_per_trigger: int | None = None) -> StreamingQuery:
    """Running word count of a text-line topic, upserted into ``destination`` by word.

    Update mode emits each changed word once per micro-batch; the upsert log in
    ``destination`` is read with ``read_word_counts``.
    """
    lines = stream_topic(spark, source, RECORD_SCHEMA, max_files_per_trigger, max_bytes_per_trigger)
    counts = count_words(lines).select("word", F.col("count").cast("long").alias("count"))
    writer = (counts.writeStream.outputMode("update")
              .option("checkpointLocation", _checkpoint(spark, app_id, "word-count"))
              .foreachBatch(upsert_writer(destination)))
    return run(writer, trigger)


def read_word_counts(spark: SparkSession, destination: str) -> DataFrame:
    return read_upserts(spark, destination, ["word"], WORD_COUNT_SCHEMA)


def read_word_count_changes(spark: SparkSession, app_id: str) -> DataFrame:
    """batch_id, word and count of every change of the running word count, from its state."""
    return read_state_changes(spark, _checkpoint(spark, app_id, "word-count")).select("batch_id", "word", "count")


TOP_WORD_SCHEMA = T.StructType([T.StructField("day", T.DateType()), T.StructField("rank", T.IntegerType()),
                                *WORD_COUNT_SCHEMA.fields])


def daily_top_words_app(spark: SparkSession, source: str, destination: str, app_id: str, words: int = 10,
                        trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """The most frequent words of each UTC day, upserted into ``destination`` by day and rank.

    The counts of all words are the query's state. A micro-batch ranks the days that it
    changed: its own counts, and those of the days' other words after the micro-batch before.
    """
    checkpoint = _checkpoint(spark, app_id, "daily-words")
    lines = stream_topic(spark, source, RECORD_SCHEMA, max_files_per_trigger)
    tokens = flat_map_tokens(lines.select(F.to_date("ts").alias("day"), "value"), " ", token="word", lower=True)
    upsert = upsert_writer(destination)

    def write(changed: DataFrame, batch_id: int) -> None:
        counts = changed
        if batch_id:
            counts = changed.unionByName(
                read_state(changed.sparkSession, checkpoint, batch_id - 1)
                .join(changed.select("day").distinct(), "day", "left_semi").join(changed, ["day", "word"], "left_anti"))
        order = Window.partitionBy("day").orderBy(F.desc("count"), "word")
        upsert(counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= words), batch_id)

    return run(tokens.groupBy("day", "word").agg(F.count("*").alias("count")).writeStream.outputMode("update")
               .option("checkpointLocation", checkpoint).foreachBatch(write), trigger)


def read_daily_top_words(spark: SparkSession, destination: str) -> DataFrame:
    return read_upserts(spark, destination, ["day", "rank"], TOP_WORD_SCHEMA)


def favorite_colors_app(spark: SparkSession, source: str, intermediate: str, destination: str,
                        app_id: str, quarantine: str | None = None, user_table: str | None = None,
                        trigger: dict | None = None,
                        max_files_per_trigger: int | None = None
                        ) -> list[StreamingQuery]:
    """Users per current favourite colour, from ``user,colour`` vote lines.

    1. Parse votes; malformed lines go to ``quarantine`` with their seq, well-formed votes
       are re-keyed by user into the ``intermediate`` topic (an exactly-once file sink).
    2. Each vote of the intermediate topic withdraws the user's previous colour and adds the
       new one. The changed counts are upserted into ``destination`` by colour; colours that
       lose all users stay with 0.
    3. The per-user table (latest colour by seq) is upserted into ``user_table``.
    """
    base = app_dir(spark, app_id)
    quarantine = quarantine or f"{base}/data/quarantine"
    user_table = user_table or f"{base}/data/user-colours"
    lines = stream_topic(spark, source, RECORD_SCHEMA)
    good, bad = parse_votes(lines)
    queries = [
        _append_to(good.select("seq", "key", "value"), intermediate, _checkpoint(spark, app_id, "rekey"), trigger),
        _append_to(bad.select("seq", "value"), quarantine, _checkpoint(spark, app_id, "quarantine"), trigger),
    ]
    votes = stream_topic(spark, intermediate, VOTE_SCHEMA, max_files_per_trigger)
    queries.append(publish_changelog(votes.filter("key IS NOT NULL"), GROUP_COUNTS, f"{base}/data/colour-changes",
                                     _checkpoint(spark, app_id, "colour-counts"), trigger, table=destination))
    users = stream_topic(spark, intermediate, VOTE_SCHEMA).groupBy(F.col("key").alias("user")).agg(
        F.max_by(F.struct(F.col("value").alias("colour"), F.col("seq")), F.col("seq")).alias("l")
    ).select("user", "l.colour", "l.seq")
    queries.append(run(users.writeStream.outputMode("update")
                       .option("checkpointLocation", _checkpoint(spark, app_id, "user-table"))
                       .foreachBatch(upsert_writer(user_table)), trigger))
    return queries


COLOUR_COUNT_SCHEMA = T.StructType([T.StructField("group", T.StringType()), T.StructField("count", T.LongType())])


def read_colour_counts(spark: SparkSession, destination: str) -> DataFrame:
    """The result table of ``favorite_colors_app``: current users per colour."""
    return read_upserts(spark, destination, ["group"], COLOUR_COUNT_SCHEMA).withColumnRenamed("group", "colour")


def read_user_colours(spark: SparkSession, user_table: str) -> DataFrame:
    return read_upserts(spark, user_table, ["user"], USER_COLOUR_SCHEMA)


def _tasks(records: DataFrame) -> int:
    return tasks_for(records.sparkSession, records.count())


def _join_results(joiner, checked: bool):
    def results(records: DataFrame, earlier: DataFrame) -> DataFrame:
        if checked and records.groupBy("key").agg(F.countDistinct("partition").alias("n")).where("n > 1").take(1):
            raise ValueError("the topics are not partitioned alike: a key lies in more than one partition")
        both = records.unionByName(earlier)
        return join_changelog(both.where("side = 'L'"), both.where("side = 'R'"), joiner, tasks=_tasks(records))
    return results


def join_updates(how: str, checked: bool = False) -> Changelog:
    """The changelog of an inner or left join of two tables."""
    joiner = {"inner": inner_result, "left": left_result}[how]
    return Changelog("seq long, key string, value string, side string, partition int", "seq long, key string, value string",
                     ["key", "side"], ["key"], _join_results(joiner, checked))


def join_changelog_app(spark: SparkSession, left_source: str, right_source: str,
                       destination: str, app_id: str, how: str = "inner",
                       trigger: dict | None = None,
                       verify_copartitioning: bool = False,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Changelog of the inner or left join of two changelog topics, kept in ``destination``.

    Both topics are read as streams. Every record of either side gives the new result, or a
    tombstone when a match ends, as if both sides had arrived in ``seq`` order; a side that
    lags corrects what was published before it. With ``verify_copartitioning`` every
    micro-batch fails if a key lies in more than one partition of the two topics. Read the
    result with ``read_changelog``.
    """
    def side(source: str, tag: str) -> DataFrame:
        return (stream_topic(spark, source, RECORD_SCHEMA, max_files_per_trigger).filter("key IS NOT NULL")
                .select("seq", "key", "value", F.lit(tag).alias("side"), "partition"))
    return publish_changelog(side(left_source, "L").unionByName(side(right_source, "R")),
                             join_updates(how, verify_copartitioning), destination,
                             _checkpoint(spark, app_id, f"{how}-join"), trigger)


def read_changelog(spark: SparkSession, destination: str) -> DataFrame:
    """The join changelog published so far: seq, key and the new value."""
    return read_changes(spark, destination, join_updates("inner"))


def _transactions(records: DataFrame, id_col: str) -> DataFrame:
    """Each record's id, seq, account and amount, which is null for a malformed payload."""
    amount, _ = amount_and_malformed("value")
    return records.select(F.col(id_col).alias("id"), "seq", F.col("key").alias("account"), amount.alias("amount"))


def _balances(transactions: DataFrame) -> DataFrame:
    """Count and balance per account; records without an account or an amount count for none."""
    return (transactions.where("account IS NOT NULL AND amount IS NOT NULL").groupBy("account")
            .agg(F.count("*").alias("count"), F.sum("amount").alias("balance")))


def exactly_once_balance_app(spark: SparkSession, source: str, destination: str, app_id: str,
                             trigger: dict | None = None,
                             max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Account balances where every producer message counts exactly once.

    Retried sends and redelivered copies share a message id. The ids seen and the balances are
    the query's state, so an id that returns after a restart counts no more. Changed balances
    are upserted into ``destination``; read them with ``read_balances``. The copy that arrives
    first counts; ``correct_balances`` mends accounts of messages whose copies differ.
    """
    topic = stream_topic(spark, source, TXN_SCHEMA, max_files_per_trigger)
    return run(_balances(_transactions(topic, "message_id").dropDuplicates(["id"])).writeStream.outputMode("update")
               .option("checkpointLocation", _checkpoint(spark, app_id, "messages"))
               .foreachBatch(upsert_writer(destination)), trigger)


def read_balances(spark: SparkSession, destination: str) -> DataFrame:
    """Current balances published by ``exactly_once_balance_app``."""
    return read_upserts(spark, destination, ["account"], BALANCE_SCHEMA)


def correct_balances(spark: SparkSession, source: str, destination: str) -> DataFrame:
    """The published balances, with each message taken at its smallest seq.

    That matters only for messages whose copies differ in account or amount. The accounts of
    all their copies are counted anew from the topic ``source``; the others stay as published.
    """
    copies, content = _transactions(spark.read.schema(TXN_SCHEMA).parquet(source), "message_id"), F.struct("account", "amount")
    messages = copies.groupBy("id").agg(F.min_by(content, "seq").alias("first"),
                                        (~F.min(content).eqNullSafe(F.max(content))).alias("differ"))
    touched = copies.join(messages.where("differ"), "id", "left_semi").select("account").distinct()
    anew = _balances(messages.select("first.*").join(touched, "account", "left_semi"))
    return read_balances(spark, destination).join(touched, "account", "left_anti").unionByName(anew)


def store_location(spark: SparkSession, app_id: str, store_name: str) -> str:
    """Checkpoint of the query whose state is the named store."""
    return f"{app_dir(spark, app_id)}/stores/{store_name}"


REJECT_SCHEMA = T.StructType([T.StructField("seq", T.LongType()), T.StructField("key", T.StringType()),
                              T.StructField("reason", T.StringType()), T.StructField("value", T.StringType())])


def balance_store_app(spark: SparkSession, source: str, store_name: str, destination: str,
                      app_id: str, quarantine: str | None = None, trigger: dict | None = None,
                      max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Per-account count and balance kept in a named durable store.

    The store is the state of a streaming query, so a restart goes on from it, and
    ``read_balance_store`` reads it between runs. One record per ``seq`` counts. The documents
    of changed balances (account, count, balance, value) are upserted into ``destination``.
    Records that cannot be aggregated go to ``quarantine`` with their seq and reason; read
    them with ``read_rejected``.
    """
    topic = stream_topic(spark, source, TXN_SCHEMA, max_files_per_trigger)
    records = _transactions(topic, "seq").where("account IS NOT NULL AND amount IS NOT NULL").dropDuplicates(["id"])
    documents = _balances(records).withColumn("value", balance_document(F.col("count"), F.col("balance")))
    queries = [run(documents.writeStream.outputMode("update")
                   .option("checkpointLocation", store_location(spark, app_id, store_name))
                   .foreachBatch(upsert_writer(destination)), trigger)]
    if quarantine:
        rejected = topic.select(
            "seq", "key", reject_reason(F.col("key"), F.col("value")).alias("reason"), "value"
        ).filter(F.col("reason").isNotNull())
        queries.append(run(rejected.writeStream
                           .option("checkpointLocation", _checkpoint(spark, app_id, "balance-quarantine"))
                           .foreachBatch(upsert_writer(quarantine)), trigger))
    return queries


def read_rejected(spark: SparkSession, quarantine: str) -> DataFrame:
    """Each record that ``balance_store_app`` rejected, once: seq, key, reason and value."""
    return read_upserts(spark, quarantine, ["seq"], REJECT_SCHEMA)


BALANCE_DOCUMENT_SCHEMA = T.StructType(BALANCE_SCHEMA.fields + [T.StructField("value", T.StringType())])


def read_balance_documents(spark: SparkSession, destination: str) -> DataFrame:
    """Current balance documents published by ``balance_store_app``."""
    return read_upserts(spark, destination, ["account"], BALANCE_DOCUMENT_SCHEMA)


def read_balance_store(spark: SparkSession, app_id: str, store_name: str) -> DataFrame:
    """Content of a named balance store: account, count, balance, time."""
    return read_state(spark, store_location(spark, app_id, store_name)).select(
        "account", "count", F.col("sum").alias("balance"), F.lit("1970-01-01T00:00:00Z").alias("time"))


def copy_stream_app(spark: SparkSession, source: str, schema: T.StructType, destination: str,
                    app_id: str, trigger: dict | None = None,
                    max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append a topic stream, unchanged, to another topic folder (exactly-once file sink)."""
    stream = stream_topic(spark, source, schema, max_files_per_trigger)
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("path", destination)
              .option("checkpointLocation", _checkpoint(spark, app_id, "copy")))
    return run(writer, trigger)


def forward_filtered_app(spark: SparkSession, source: str, destination: str, app_id: str,
                         prefix: str = "key1", value_prefix: str = "filtered: ",
                         trigger: dict | None = None) -> tuple[StreamingQuery, int]:
    """Forward messages whose key starts with ``prefix``, their values prefixed.

    Returns the query and the number of messages that it has added to ``destination`` so far,
    counted from the file footers. A query that keeps running goes on adding.
    """
    schema = T.StructType([T.StructField("spec_id", T.LongType()),
                           T.StructField("n", T.IntegerType()),
                           T.StructField("key", T.StringType()),
                           T.StructField("value", T.StringType())])
    msgs = stream_topic(spark, source, schema)
    kept = msgs.filter(F.col("key").startswith(prefix)).withColumn(
        "value", F.concat(F.lit(value_prefix), F.col("value")))
    before = read_parquet_or_empty(spark, destination, schema).count()
    query = _append_to(kept, destination, _checkpoint(spark, app_id, "forward"), trigger)
    forwarded = read_parquet_or_empty(spark, destination, schema).count() - before
    return query, forwarded


def reader_app(spark: SparkSession, source: str, schema: T.StructType, reader: str,
               run_number: int, destination: str, reader_root: str,
               trigger: dict | None = None) -> StreamingQuery:
    """A named reader receiving the records added since its stored position.

    Each reader keeps its own position (checkpoint) under ``reader_root``, so two
    readers of one topic see every record independently. Received records are
    appended to ``destination`` as (reader, seq, run).
    """
    stream = stream_topic(spark, source, schema)
    out = stream.select(F.lit(reader).alias("reader"), "seq",
                        F.lit(run_number).cast("int").alias("run"))
    writer = (out.writeStream.format("parquet").outputMode("append")
              .option("path", destination)
              .option("checkpointLocation", f"{reader_root}/{reader}"))
    return run(writer, trigger)


def follow_files_app(spark: SparkSession, text_dir: str, topic_dir: str, app_id: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Follow text files while they grow: each finished line becomes one record of the topic.

    Records hold the file's name, the position of the line in it and the line. A restart goes on
    from the stored positions.
    """
    spark.dataSource.register(GrowingLines)
    lines = spark.readStream.format("growing_lines").option("path", text_dir).load()
    writer = (lines.writeStream.format("parquet").outputMode("append").option("path", topic_dir)
              .option("checkpointLocation", _checkpoint(spark, app_id, "follow-files")))
    return run(writer, trigger)


def lines_to_topic_app(spark: SparkSession, text_dir: str, topic_dir: str, app_id: str,
                       tag: tuple[str, str, str] | None = None,
                       trigger: dict | None = None) -> StreamingQuery:
    """File-to-topic connector: each text line becomes a record with a null key.

    New files in ``text_dir`` are picked up as they appear. With ``tag`` =
    (line field, tag field, tag value) the value becomes a struct of the line and a
    source tag instead of plain text.
    """
    text = spark.readStream.option("lineSep", "\n").text(text_dir)
    value = F.col("value")
    if tag:
        line_f, tag_f, tag_v = tag
        value = F.struct(value.alias(line_f), F.lit(tag_v).alias(tag_f))
    records = text.select(F.lit(None).cast("string").alias("key"), value.alias("value"))
    writer = (records.writeStream.format("parquet").outputMode("append")
              .option("path", topic_dir)
              .option("checkpointLocation", _checkpoint(spark, app_id, "file-source")))
    return run(writer, trigger)


def topic_to_lines_app(spark: SparkSession, source: str, schema: T.StructType, text_dir: str,
                       app_id: str, trigger: dict | None = None) -> StreamingQuery:
    """Topic-to-file connector: every record's value as a text line (null as ``null``)."""
    stream = stream_topic(spark, source, schema)
    lines = stream.select(F.coalesce(F.col("value"), F.lit("null")).alias("value"))
    writer = (lines.writeStream.format("text").outputMode("append")
              .option("path", text_dir)
              .option("checkpointLocation", _checkpoint(spark, app_id, "file-sink")))
    return run(writer, trigger)


def read_lines(spark: SparkSession, text_dir: str) -> DataFrame:
    """Text files read back one row per ``\\n``-separated line."""
    return spark.read.option("lineSep", "\n").text(text_dir)


def _print_batch(lines: DataFrame, batch_id: int) -> None:
    lines.foreachPartition(lambda rows: [print(row.line) for row in rows] and None)


def console_reader_app(spark: SparkSession, source: str, schema: T.StructType, reader: str,
                       reader_root: str, trigger: dict | None = None) -> StreamingQuery:
    """A named reader printing ``read message: <key> - <value>`` lines.

    Every task prints all of its lines to its own console. The reader's position is its
    checkpoint under ``reader_root``; a restart prints only records added since. Nulls print
    as ``null``; values are printed as stored.
    """
    stream = stream_topic(spark, source, schema)
    lines = stream.select(as_line(F.col("key"), F.col("value")).alias("line"))
    return run(lines.writeStream.option("checkpointLocation", f"{reader_root}/{reader}").foreachBatch(_print_batch),
               trigger)


def avro_publish_app(spark: SparkSession, source: str, topic_dir: str, app_id: str,
                     quarantine: str | None = None, record: str = "Customer",
                     trigger: dict | None = None) -> list[StreamingQuery]:
    """Publish a stream of customer records as keyed Avro messages under ``record``.

    Rows missing required fields go to ``quarantine`` (with the missing field names)
    instead; both outputs are exactly-once file sinks.
    """
    accepted, rejected = conform(stream_topic(spark, source, CUSTOMER_RECORD_SCHEMA), record)
    quarantine = quarantine or f"{app_dir(spark, app_id)}/data/rejects"
    return [
        run(as_messages(accepted, record).writeStream.format(avro.AVRO_FORMAT)
            .option("avroSchema", avro.message_schema(record))
            .option("path", topic_dir)
            .option("checkpointLocation", _checkpoint(spark, app_id, "avro-publish")), trigger),
        run(rejected.writeStream.format("parquet").option("path", quarantine)
            .option("checkpointLocation", _checkpoint(spark, app_id, "avro-rejects")), trigger),
    ]


def keyed_lines_to_topic_app(spark: SparkSession, text_dir: str, topic_dir: str, app_id: str,
                             sep: str = ",", quarantine: str | None = None,
                             trigger: dict | None = None) -> list[StreamingQuery]:
    """Ingest ``key<sep>value`` text lines as keyed records, split at the first separator.

    Lines without the separator go to ``quarantine``. New files are picked up as they
    appear; both outputs are exactly-once file sinks.
    """
    text = spark.readStream.option("lineSep", "\n").text(text_dir)
    records, rejected = split_key_value(text, sep)
    quarantine = quarantine or f"{app_dir(spark, app_id)}/data/rejects"
    return [
        run(records.writeStream.format("parquet").option("path", topic_dir)
            .option("checkpointLocation", _checkpoint(spark, app_id, "keyed-lines")), trigger),
        run(rejected.writeStream.format("parquet").option("path", quarantine)
            .option("checkpointLocation", _checkpoint(spark, app_id, "keyed-rejects")), trigger),
    ]


FIRST_MESSAGE_SCHEMA = T.StructType([T.StructField("message_id", T.LongType()),
                                     T.StructField("seq", T.LongType())])


def dedupe_retries_app(spark: SparkSession, source: str, destination: str, app_id: str,
                       trigger: dict | None = None,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Each producer message once: its record with the smallest seq, kept across restarts.

    The query's state holds the smallest seq of every message id, so the result doesn't depend
    on the order copies arrive in. ``read_first_messages`` takes the payloads from the topic.
    """
    records = stream_topic(spark, source, TXN_SCHEMA, max_files_per_trigger)
    return run(records.groupBy("message_id").agg(F.min("seq").alias("seq")).writeStream.outputMode("update")
               .option("checkpointLocation", _checkpoint(spark, app_id, "first-messages"))
               .foreachBatch(upsert_writer(destination)), trigger)


def read_first_messages(spark: SparkSession, destination: str, source: str) -> DataFrame:
    """message_id, seq, key and value of each message's first record in the topic ``source``."""
    first = read_upserts(spark, destination, ["message_id"], FIRST_MESSAGE_SCHEMA)
    records = spark.read.schema(TXN_SCHEMA).parquet(source).select("message_id", "seq", "key", "value")
    return records.join(first, ["message_id", "seq"], "left_semi").dropDuplicates(["message_id", "seq"])


def _append_to(df: DataFrame, destination: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("path", destination).option("checkpointLocation", checkpoint))
    return run(writer, trigger)


#: Lines in which one task counts a word.
WORD_LINES = 1 << 16


def _running_words(lines: DataFrame, earlier: DataFrame) -> DataFrame:
    # A line has one token more than spaces at most. Lines move before they are split, so that
    # a large file's tokens aren't all in one task.
    most = F.length("value") - F.length(F.replace("value", F.lit(" "))) + 1
    tasks = tasks_for(lines.sparkSession, lines.select(F.sum(most)).first()[0] or 0)
    tokens = word_tokens(lines.repartition(tasks, "seq"))
    rows = (tokens.select("seq", F.col("pos").cast("int").alias("pos"), "word", F.lit(1).cast("long").alias("n"))
            .unionByName(earlier.withColumnRenamed("count", "n")))
    return running_totals(rows, ["word"], [F.col("seq"), F.col("pos")], {"count": F.col("n")},
                          seq_bucket("seq", WORD_LINES), tasks=tasks).select("seq", "pos", "word", "count")


#: The word's count after every token.
WORD_UPDATES = Changelog("seq long, value string", "seq long, pos int, word string, count long",
                         ["word"], ["word"], _running_words, ["seq", "pos"], from_results=True)


def word_count_updates_app(spark: SparkSession, source: str, destination: str, app_id: str,
                           trigger: dict | None = None,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Per-token changelog of the running word count: (seq, pos, word, count)."""
    lines = stream_topic(spark, source, RECORD_SCHEMA, max_files_per_trigger).where("value IS NOT NULL")
    return publish_changelog(lines, WORD_UPDATES, destination, _checkpoint(spark, app_id, "word-count-updates"), trigger)


def _running_balances(records: DataFrame, earlier: DataFrame) -> DataFrame:
    rows = (records.select("seq", "account", F.lit(1).cast("long").alias("n"), "amount")
            .unionByName(earlier.select("seq", "account", F.col("count").alias("n"), F.col("balance").alias("amount"))))
    return running_totals(rows, ["account"], [F.col("seq")], {"count": F.col("n"), "balance": F.col("amount")},
                          seq_bucket("seq"), tasks=_tasks(records)).select("seq", "account", "count", "balance")


#: The account's count and balance after every transaction.
BALANCE_UPDATES = Changelog("seq long, account string, amount long", "seq long, account string, count long, balance long",
                            ["account"], ["account"], _running_balances, from_results=True)


def bank_balance_updates_app(spark: SparkSession, source: str, destination: str, app_id: str,
                             trigger: dict | None = None,
                             max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running count and balance of the account after every well-formed transaction.

    A redelivered copy of a record counts once. Read the result with ``read_balance_updates``.
    """
    txn = stream_topic(spark, source, TXN_SCHEMA, max_files_per_trigger)
    amount, malformed = amount_and_malformed("value")
    records = (txn.filter(F.col("key").isNotNull())
               .select("seq", F.col("key").alias("account"), amount.alias("amount"), malformed.alias("malformed"))
               .filter(~F.col("malformed")))
    return publish_changelog(records, BALANCE_UPDATES, destination, _checkpoint(spark, app_id, "balance-updates"),
                             trigger)


def read_balance_updates(spark: SparkSession, destination: str) -> DataFrame:
    """The balance changelog published so far, with each balance document in ``value``."""
    return read_changes(spark, destination, BALANCE_UPDATES).withColumn(
        "value", balance_document(F.col("count"), F.col("balance")))


def _group_counts(records: DataFrame, earlier: DataFrame) -> DataFrame:
    # The keys' latest records before these make up the groups that the counts start from.
    tasks = _tasks(records)
    changes = (group_changes(records.unionByName(earlier), tasks=tasks)
               .select("seq", "step", F.col("g").alias("group"), F.col("d").cast("long").alias("d")))
    return running_totals(changes, ["group"], [F.col("seq"), F.col("step")], {"count": F.col("d")}, seq_bucket("seq"),
                          tasks=tasks).select("seq", "step", "group", "count")


#: Members of each value group after every change of the table.
GROUP_COUNTS = Changelog("seq long, key string, value string", "seq long, step int, group string, count long",
                         ["key"], ["group"], _group_counts, ["seq", "step"])


def group_count_updates_app(spark: SparkSession, source: str, destination: str, app_id: str,
                            votes: bool = False, trigger: dict | None = None,
                            max_files_per_trigger: int | None = None,
                            compact_upto: int | None = None) -> StreamingQuery:
    """Changelog of a regrouped table count: (seq, step, group, count).

    The source is a changelog topic (key, value; null deletes) or, with ``votes``,
    ``user,colour`` lines parsed into (user, colour). Each record takes its key out of its old
    group (step 0) and puts it into the new one (step 1). Read with ``read_group_counts``.
    Up to the seq ``compact_upto`` only each group's last count stays once later records come.
    """
    records = stream_topic(spark, source, RECORD_SCHEMA, max_files_per_trigger)
    if votes:
        records, _ = parse_votes(records)
    return publish_changelog(records.filter("key IS NOT NULL"), GROUP_COUNTS, destination,
                             _checkpoint(spark, app_id, "group-count-updates"), trigger, compact_upto=compact_upto)


def read_group_counts(spark: SparkSession, destination: str) -> DataFrame:
    """The group-count changelog published so far."""
    return read_changes(spark, destination, GROUP_COUNTS)
