"""Jobs about read positions and topic upkeep: consuming, replaying, lag, stats, compaction."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.operators import positions as pos
from rillet.operators.records import as_line
from rillet.sources.topics import RECORD_TOPICS, read_topic
from rillet.streaming.sinks import read_parquet_or_empty

# Reference SQL (DuckDB), used by the tests.


def _from_position_sql(group: str, topic: str, shift: int, select: str) -> str:
    """Records of ``topic`` from the stored position of ``group`` (see start_offsets)."""
    position = """case when s.c is not null and s.c between b.first and b.last_end then s.c
                       when coalesce(s.pol, (select p from gp), 'latest') = 'earliest' then b.first
                       else b.last_end end"""
    start = f"greatest(b.first, {position} - {shift})" if shift else position
    return f"""
with r as (select distinct "partition", "offset", key, value from {topic}),
b as (select "partition", min("offset") as first, max("offset") + 1 as last_end
      from r group by "partition"),
g as (select * from reader_positions where group_id = '{group}'),
gp as (select min(reset_policy) as p from g),
s as (select "partition", max(committed_offset) as c, max(reset_policy) as pol
      from g where topic = '{topic}' group by "partition"),
st as (select b."partition", {start} as start from b left join s on b."partition" = s."partition")
select {select} from r join st on r."partition" = st."partition" where r."offset" >= st.start
"""


CONSUME_FROM_SQL = _from_position_sql("balance-audit", "txn_log", 0,
                                      'r."partition", r."offset", r.key, r.value')
REPLAY_RECORDS_SQL = _from_position_sql("balance-app", "txn_log", 100,
                                        'r."partition", r."offset", r.key, r.value')
CONSOLE_CONSUME_SQL = _from_position_sql(
    "console-reader", "word_lines", 0,
    """r."partition", r."offset",
       'read message: ' || coalesce(r.key, 'null') || ' - ' || coalesce(r.value, 'null') as line""")

def _all_records_sql(columns: str = "key, value") -> str:
    """The rows of every record topic: topic, partition, offset and ``columns``."""
    return " union all ".join(
        f'select topic, "partition", "offset", {columns} from {t}' for t in RECORD_TOPICS)


_ALL_RECORDS_SQL = _all_records_sql()

CONSUMER_LAG_SQL = f"""
with e as (select topic, "partition", max("offset") + 1 as end_offset
           from ({_ALL_RECORDS_SQL}) group by topic, "partition")
select p.group_id, p.topic, p."partition", p.committed_offset, e.end_offset,
       e.end_offset - p.committed_offset as lag
from reader_positions p left join e on p.topic = e.topic and p."partition" = e."partition"
"""

# strlen counts UTF-8 bytes in DuckDB.
PARTITION_STATS_SQL = f"""
with d as (
  select distinct topic, "partition", "offset", key is null as nk, value is null as tb,
         coalesce(strlen(key), 0) + coalesce(strlen(value), 0) as bytes
  from ({_ALL_RECORDS_SQL}))
select topic, "partition", min("offset") as first_offset, max("offset") + 1 as end_offset,
       count(*) as records, count(*) filter (where nk) as null_keys,
       count(*) filter (where tb) as tombstones, sum(bytes)::bigint as bytes
from d group by topic, "partition"
"""

COMPACT_BY_KEY_SQL = """
with l as (select *, row_number() over (partition by key order by "offset" desc) as rn
           from join_left where key is not null)
select "partition", "offset", key, value, ts from l
where rn = 1 and (value is not null
                  or ts >= (select max(ts) from join_left) - interval 100 milliseconds)
"""

HOT_KEYS_SQL = f"""
with d as (select distinct topic, "partition", "offset", key,
                  coalesce(strlen(key), 0) + coalesce(strlen(value), 0) as bytes
           from ({_ALL_RECORDS_SQL})),
k as (select topic, key, count(*) as records, sum(bytes)::bigint as bytes from d group by topic, key),
t as (select topic, count(*) as total from d group by topic),
r as (select *, row_number() over (partition by topic order by records desc, key asc nulls first) as rank
      from k)
select r.topic, r.rank::int as rank, r.key, r.records, r.bytes, r.records / t.total as share
from r join t on r.topic = t.topic where r.rank <= 5
"""

LATE_RECORDS_SQL = f"""
with d as (select distinct topic, "partition", "offset", ts from ({_all_records_sql("ts")})),
w as (select *, max(ts) over (partition by topic, "partition" order by "offset"
                              rows between unbounded preceding and 1 preceding) as newest_before
      from d)
select topic, "partition", "offset", ts, newest_before,
       (epoch_us(newest_before) - epoch_us(ts)) / 1000000.0 as lateness_seconds
from w where ts < newest_before
"""

APPLY_RETENTION_SQL = """
with r as (select distinct "partition", "offset", ts,
                  coalesce(strlen(key), 0) + coalesce(strlen(value), 0) as size from txn_log),
w as (select *, sum(size) over (partition by "partition" order by "offset" desc
                                rows between unbounded preceding and current row) as run
      from r)
select "partition", "offset", ts from w
where run <= 65536 and ts >= (select max(ts) from txn_log) - interval 168 hours
"""


def _records(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    """partition, offset, key, value of every row, copies included.

    Copies do not change per-partition offset bounds, so they are only dropped from the
    records actually delivered (after the start-offset filter), not from the topic.
    """
    return read_topic(spark, data_dir, topic).select("partition", "offset", "key", "value")


POSITION_SCHEMA = ("group_id string, topic string, partition int, committed_offset long, reset_policy string, "
                   "committed_at timestamp")


def _positions(spark: SparkSession, data_dir: str, store: str | None) -> DataFrame:
    """The given positions and those that earlier runs added to ``store``."""
    given = read_topic(spark, data_dir, "reader_positions").select(*T.StructType.fromDDL(POSITION_SCHEMA).names)
    if not store:
        return given
    return given.unionByName(read_parquet_or_empty(spark, store, T.StructType.fromDDL(POSITION_SCHEMA)))


def _print_lines(rows: Iterator[Row]) -> None:
    for row in rows:
        print(row.line)


# Start offsets are one row per partition. They are checkpointed, since several steps need them
# and each would otherwise read the topic again for its bounds.


def consume_from(spark: SparkSession, data_dir: str, group: str = "balance-audit",
                 topic: str = "txn_log") -> DataFrame:
    """Records a named reader receives: from its stored position, else by reset policy."""
    recs = _records(spark, data_dir, topic)
    starts = pos.start_offsets(recs, read_topic(spark, data_dir, "reader_positions"), group, topic).checkpoint()
    return pos.receive(recs, starts)


def replay_records(spark: SparkSession, data_dir: str, group: str = "balance-app",
                   topic: str = "txn_log", shift: int = 100,
                   positions_out: str | None = None) -> DataFrame:
    """Records to reprocess for a reader: from ``shift`` offsets before its stored position.

    Run the consuming job under a new checkpoint so stored progress does not skip the
    replay. With ``positions_out`` the reader's new positions are appended there, and its
    next run with the same folder starts from them.
    """
    recs = _records(spark, data_dir, topic)
    starts = pos.start_offsets(recs, _positions(spark, data_dir, positions_out), group, topic, shift).checkpoint()
    if positions_out:
        pos.next_positions(starts, group, topic, F.current_timestamp()) \
            .write.mode("append").parquet(positions_out)
    return pos.receive(recs, starts)


def console_consume(spark: SparkSession, data_dir: str, group: str = "console-reader",
                    topic: str = "word_lines", positions_out: str | None = None,
                    print_lines: bool = False) -> DataFrame:
    """``read message: <key> - <value>`` lines a named reader prints from its position.

    With ``print_lines`` every task prints its lines to its own console. Then the reader's new
    positions are appended to ``positions_out``; its next run with the same folder starts there.
    """
    recs = _records(spark, data_dir, topic)
    starts = pos.start_offsets(recs, _positions(spark, data_dir, positions_out), group, topic).checkpoint()
    lines = pos.receive(recs, starts).select(
        "partition", "offset", as_line(F.col("key"), F.col("value")).alias("line"))
    if print_lines:
        lines.repartitionByRange("partition", "offset").sortWithinPartitions("partition", "offset") \
            .select("line").foreachPartition(_print_lines)
    if positions_out:
        pos.next_positions(starts, group, topic, F.current_timestamp()) \
            .write.mode("append").parquet(positions_out)
    return lines


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored position, end offset and lag for every reader position row."""
    topics = [read_topic(spark, data_dir, t) for t in RECORD_TOPICS]
    return pos.consumer_lag(read_topic(spark, data_dir, "reader_positions"), topics)


def partition_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offsets, counts, null keys, tombstones and bytes per topic partition."""
    return pos.partition_stats([read_topic(spark, data_dir, t) for t in RECORD_TOPICS])


def compact_by_key(spark: SparkSession, data_dir: str, topic: str = "join_left",
                   tombstone_retention: str = "100 milliseconds") -> DataFrame:
    """The compacted topic: each key's last record; old tombstones dropped."""
    return pos.compact_by_key(read_topic(spark, data_dir, topic), tombstone_retention)


def apply_retention(spark: SparkSession, data_dir: str, topic: str = "txn_log",
                    retention: str = "168 hours", retention_bytes: int = 65536) -> DataFrame:
    """Records kept by time and per-partition size retention."""
    return pos.apply_retention(read_topic(spark, data_dir, topic), retention, retention_bytes)


def hot_keys(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k keys with most records in each record topic, with bytes and share."""
    return pos.hot_keys([read_topic(spark, data_dir, t) for t in RECORD_TOPICS], k)


def late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of every record topic that arrived after a newer one in their partition."""
    return pos.late_records([read_topic(spark, data_dir, t) for t in RECORD_TOPICS])
