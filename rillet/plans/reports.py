"""Reports and hand-overs built on the topics: statements, histories, table syncs, top words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.functions import amount_and_malformed
from rillet.operators.ordered import carry_forward, running_totals, seq_bucket
from rillet.operators.positions import partition_bounds, receive
from rillet.operators.records import first_per_id
from rillet.operators.tables import table_snapshot
from rillet.plans.customers import CONFORM_TO_SCHEMA_SQL, conform, customers
from rillet.plans.positions import POSITION_SCHEMA
from rillet.plans.transactions import _records_sql, transactions
from rillet.plans.words import WORD_TOKENS_SQL
from rillet.session import app_dir, fresh_app_id
from rillet.sources import avro
from rillet.sources.topics import RECORD_TOPICS, read_topic, topic_path
from rillet.streaming import apps
from rillet.streaming.sinks import read_parquet_or_empty, read_upserts, upsert_writer

# Reference SQL (DuckDB), used by the tests.
ACCOUNT_STATEMENTS_SQL = f"""
with m as (select seq, key, value, ts, row_number() over (partition by message_id order by seq) as rn from txn_log),
a as (select distinct r.key as account, m.seq, r.amount, timezone('UTC', m.ts)::date as day
      from ({_records_sql("(select seq, key, value from m where rn = 1)")}) r join m on m.seq = r.seq and m.rn = 1
      where r.key is not null and not r.malformed),
d as (select account, day, coalesce(sum(amount) filter (where amount > 0), 0) as credits,
             coalesce(sum(amount) filter (where amount < 0), 0) as debits, count(*) as transactions
      from a group by account, day),
c as (select *, sum(credits + debits) over (partition by account order by day) as closing from d)
select account, day, (closing - credits - debits)::bigint as opening, credits::bigint as credits,
       debits::bigint as debits, closing::bigint as closing, transactions from c
"""
_FIELDS = ", ".join(f["name"] for f in avro.CUSTOMER_V1_FIELDS)
CUSTOMER_HISTORY_SQL = f"""
with v as (select *, row({_FIELDS}) as now, lag(row({_FIELDS})) over (partition by key order by seq) as before,
                  lag(seq) over (partition by key order by seq) as earlier from ({CONFORM_TO_SCHEMA_SQL})),
o as (select * from v where earlier is null or now is distinct from before)
select key, row_number() over w as version, seq as from_seq, lead(seq) over w as to_seq, {_FIELDS}
from o window w as (partition by key order by seq)
"""
SYNC_TABLE_CHANGES_SQL = """
with p as (select "partition", max(committed_offset) as upto from reader_positions
           where group_id = 'join-app' and topic = 'join_left' group by all),
t as (select j.key, arg_max(row(j.value), seq).unnest_value as value,
             arg_max(row(j.value), seq) filter (where j."offset" < p.upto).unnest_value as old_value
      from join_left j left join p on j."partition" = p."partition" where key is not null group by j.key)
select key, case when old_value is null then 'insert' when value is null then 'delete' else 'update' end as change,
       old_value, value from t where value is distinct from old_value
""".replace("row(j.value)", "{'unnest_value': j.value}")
DAILY_TOP_WORDS_SQL = f"""
with c as (select timezone('UTC', l.ts)::date as day, word, count(*) as count
           from ({WORD_TOKENS_SQL}) t join word_lines l on l.seq = t.seq group by all),
r as (select *, row_number() over (partition by day order by count desc, encode(word)) as rank from c)
select day, rank::int as rank, word, count from r where rank <= 10
"""
_TOPICS_SQL = " union all ".join(f'select topic, "partition", "offset" from {t}' for t in RECORD_TOPICS)
COMMIT_POSITIONS_SQL = f"""
with r as (select distinct * from ({_TOPICS_SQL})),
g as (select distinct * from reader_positions where group_id = 'console-reader'),
b as (select topic, "partition", min("offset") as first, max("offset") + 1 as last_end from r
      where topic in (select topic from g) group by all),
s as (select b.*, coalesce(g.reset_policy, (select min(reset_policy) from g)) as policy,
             case when g.committed_offset between first and last_end then g.committed_offset
                  when coalesce(g.reset_policy, (select min(reset_policy) from g)) = 'earliest' then first
                  else last_end end as start
      from b left join g on g.topic = b.topic and g."partition" = b."partition")
select 'console-reader' as group_id, s.topic, s."partition", last_end as committed_offset, policy as reset_policy,
       (select count(*) from r where r.topic = s.topic and r."partition" = s."partition" and r."offset" >= start) as received
from s
union all
select distinct group_id, topic, "partition", committed_offset, reset_policy, 0 from reader_positions p
where group_id <> 'console-reader' or not exists (
  select 1 from s where s.topic = p.topic and s."partition" = p."partition")
"""


def account_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opening balance, credits, debits and closing balance per account and UTC day.

    Each producer message counts once, on the day it was made, however late it arrives. Days
    are summed before balances run over them, so only a row per account and day is ordered.
    """
    messages = first_per_id(transactions(spark, data_dir), "message_id", "seq", ["key", "value", "ts"])
    amount, malformed = amount_and_malformed("value")
    made = messages.select(F.col("key").alias("account"), F.to_date("ts").alias("day"), amount.alias("amount"),
                           malformed.alias("malformed")).where("account IS NOT NULL AND NOT malformed")
    days = made.groupBy("account", "day").agg(
        F.sum(F.greatest("amount", F.lit(0))).alias("credits"), F.sum(F.least("amount", F.lit(0))).alias("debits"),
        F.count("*").alias("transactions"))
    upto = Window.partitionBy("account").orderBy("day")
    return (days.withColumn("closing", F.sum(F.expr("credits + debits")).over(upto))
            .selectExpr("account", "day", "closing - credits - debits AS opening", "credits", "debits", "closing",
                        "transactions"))


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every customer with the log positions from and to which it was current.

    A valid record opens a version unless it repeats the customer's previous valid record.
    """
    accepted, _ = conform(customers(spark, data_dir), "CustomerV1")
    fields = [f["name"] for f in avro.CUSTOMER_V1_FIELDS]
    rows = carry_forward(accepted, ["key"], ["seq"], {"_now": F.struct(*fields)}, seq_bucket("seq"))
    opened = rows.where(~F.col("_now").eqNullSafe(F.col("_now_before"))).select("seq", "key", *fields)
    versions = running_totals(opened, ["key"], [F.col("seq")], {"version": F.lit(1).cast("long")}, seq_bucket("seq"))
    following = versions.select("key", (F.col("version") - 1).alias("version"), F.col("seq").alias("to_seq"))
    return (versions.join(following, ["key", "version"], "left")
            .select("key", "version", F.col("seq").alias("from_seq"), "to_seq", *fields))


def table_changes(changelog: DataFrame, positions: DataFrame) -> DataFrame:
    """Net change per key between the records below ``upto`` of their partition and all records."""
    copied = F.when(F.col("offset") < F.col("upto"), F.col("seq"))
    held = changelog.where("key IS NOT NULL").join(positions, "partition", "left").groupBy("key").agg(
        F.max_by(F.struct("value"), "seq").alias("new"), F.max_by(F.struct("value"), copied).alias("old"))
    change = F.when(F.col("old_value").isNull(), "insert").when(F.col("value").isNull(), "delete").otherwise("update")
    return (held.select("key", F.col("old.value").alias("old_value"), F.col("new.value").alias("value"))
            .where("NOT old_value <=> value").select("key", change.alias("change"), "old_value", "value"))


TABLE_SCHEMA = "key string, value string"


def read_copy(spark: SparkSession, copy: str) -> DataFrame:
    """The copy of a table that ``sync_table_changes`` keeps: key and value."""
    return read_upserts(spark, copy, ["key"], T.StructType.fromDDL(TABLE_SCHEMA)).where("value IS NOT NULL")


def sync_table_changes(spark: SparkSession, data_dir: str, group: str = "join-app", topic: str = "join_left",
                       copy: str | None = None, store: str | None = None) -> DataFrame:
    """Inserts, updates and deletes that bring a reader's copy of a table up to date.

    The changes are applied to ``copy`` by key, and the reader's new positions are added to
    ``store`` after that; the next run starts from them. A run that fails in between is
    repeated from the old positions and applies the same changes again. A new copy starts with
    what the reader had copied by its stored positions.
    """
    base = app_dir(spark, fresh_app_id("table-sync"))
    copy, store = copy or f"{base}/copy", store or f"{base}/positions"
    schema = T.StructType.fromDDL(POSITION_SCHEMA)
    stored = read_topic(spark, data_dir, "reader_positions").select(*schema.names).unionByName(
        read_parquet_or_empty(spark, store, schema))
    mine = (stored.where((F.col("group_id") == group) & (F.col("topic") == topic)).groupBy("partition")
            .agg(F.max_by(F.struct("committed_offset", "reset_policy"), F.struct("committed_at", "committed_offset")).alias("p"))
            .select("partition", F.col("p.committed_offset").alias("upto"), "p.reset_policy").checkpoint())
    records = read_topic(spark, data_dir, topic)
    bounds = records.groupBy("partition").agg((F.max("offset") + 1).alias("end"), F.max("seq").alias("seq")).checkpoint()
    if read_copy(spark, copy).isEmpty():
        copied = records.join(mine, "partition").where("offset < upto")
        upsert_writer(copy)(table_snapshot(copied).select("key", "value"), -1)
    table_changes(records, mine.select("partition", "upto")).write.parquet(f"{base}/changes")
    changes = spark.read.parquet(f"{base}/changes")
    # Numbered by the newest record, so that later changes of a key win.
    upsert_writer(copy)(changes.select("key", "value"), bounds.agg(F.max("seq")).first()[0] or 0)
    (bounds.join(mine, "partition", "left")
     .select(F.lit(group).alias("group_id"), F.lit(topic).alias("topic"), "partition", F.col("end").alias("committed_offset"),
             F.coalesce("reset_policy", F.lit("latest")).alias("reset_policy"),
             F.current_timestamp().alias("committed_at")).write.mode("append").parquet(store))
    return changes


def daily_top_words(spark: SparkSession, data_dir: str, words: int = 10) -> DataFrame:
    """The most frequent words of each UTC day, from a running count per day and word.

    Late lines count on the day they were written. The stream runs twice; the restart counts
    nothing again.
    """
    app = fresh_app_id("daily-words")
    out = f"{app_dir(spark, app)}/top-words"
    for _ in range(2):
        apps.daily_top_words_app(spark, topic_path(data_dir, "word_lines", spark), out, app, words)
    return apps.read_daily_top_words(spark, out)


def commit_positions(spark: SparkSession, data_dir: str, group: str = "console-reader",
                     store: str | None = None) -> DataFrame:
    """All stored positions after a reader has run once over its topics, and what it received.

    The records are written to the reader's folder before its positions are; ``store`` is
    where its next run finds them.
    """
    base = app_dir(spark, fresh_app_id("reader"))
    store = store or f"{base}/positions"
    stored = read_topic(spark, data_dir, "reader_positions").select(*T.StructType.fromDDL(POSITION_SCHEMA).names)
    newest = F.max_by(F.struct("committed_offset", "reset_policy", "committed_at"),
                      F.struct("committed_at", "committed_offset"))
    given = read_parquet_or_empty(spark, store, T.StructType.fromDDL(POSITION_SCHEMA)).unionByName(stored) \
        .groupBy("group_id", "topic", "partition").agg(newest.alias("p")).select("group_id", "topic", "partition", "p.*")
    given = given.checkpoint()  # the store grows below
    mine = given.where(F.col("group_id") == group)
    topics = [r.topic for r in mine.select("topic").distinct().collect() if r.topic in RECORD_TOPICS]
    if not topics:
        return given.select("group_id", "topic", "partition", "committed_offset", "reset_policy",
                            F.lit(0).cast("long").alias("received"))
    records = None
    for topic in topics:
        part = read_topic(spark, data_dir, topic).select("topic", "partition", "offset", "key", "value")
        records = part if records is None else records.unionByName(part)
    bounds = partition_bounds(records, ["topic", "partition"])
    policy = F.coalesce("reset_policy", mine.select(F.min("reset_policy")).scalar())
    starts = (bounds.join(mine.drop("group_id", "committed_at"), ["topic", "partition"], "left")
              .withColumn("reset_policy", policy)
              .withColumn("start", F.expr("CASE WHEN committed_offset BETWEEN first AND end THEN committed_offset "
                                          "WHEN reset_policy = 'earliest' THEN first ELSE end END")).checkpoint())
    receive(records, starts).write.parquet(f"{base}/received")
    (starts.select(F.lit(group).alias("group_id"), "topic", "partition", F.col("end").alias("committed_offset"),
                   "reset_policy", F.current_timestamp().alias("committed_at")).write.mode("append").parquet(store))
    received = spark.read.parquet(f"{base}/received").groupBy("topic", "partition").agg(F.count("*").alias("received"))
    moved = starts.join(received, ["topic", "partition"], "left").select(
        F.lit(group).alias("group_id"), "topic", "partition", F.col("end").alias("committed_offset"), "reset_policy",
        F.coalesce("received", F.lit(0)).alias("received"))
    kept = given.join(moved, ["group_id", "topic", "partition"], "left_anti").select(
        "group_id", "topic", "partition", "committed_offset", "reset_policy", F.lit(0).cast("long").alias("received"))
    return moved.unionByName(kept)
