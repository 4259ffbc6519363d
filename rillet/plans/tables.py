"""Jobs over two changelog topics of one key space (``join_left``, ``join_right``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators.aggregates import table_group_count as regroup_count
from rillet.operators.changelogs import group_count_changelog
from rillet.operators.joins import table_join, table_join_changelog
from rillet.operators.tables import lower_median, table_as_of, table_snapshot
from rillet.sources.topics import read_topic

LEFT, RIGHT = "join_left", "join_right"

# Reference SQL (DuckDB), used by the tests. A table is the latest row per non-null key;
# a tombstone there deletes the key.
def _table_sql(topic: str, cut: str = "") -> str:
    where = f"key is not null {cut}"
    return f"""
select key, value, seq from (
  select key, value, seq, row_number() over (partition by key order by seq desc) as rn
  from {topic} where {where}) where rn = 1 and value is not null
"""


TABLE_SOURCE_SQL = _table_sql(LEFT)

# quantile_disc(0.5) picks the lower middle value for an even count.
TABLE_SNAPSHOT_AS_OF_SQL = _table_sql(
    RIGHT, "and seq <= (select quantile_disc(seq, 0.5) from join_right)")

TABLE_GROUP_COUNT_SQL = f"""
with cur as ({_table_sql(LEFT)}),
seen as (select distinct value from join_left where key is not null and value is not null)
select seen.value, count(cur.key)::bigint as count
from seen left join cur on seen.value = cur.value group by seen.value
"""

TABLE_GROUP_COUNT_UPDATES_SQL = """
with p as (
  select seq, key, value, lag(value) over (partition by key order by seq) as prev
  from join_left where key is not null),
d as (select seq, 0 as step, prev as value, -1 as delta from p where prev is not null
      union all select seq, 1, value, 1 from p where value is not null)
select seq, step, value,
       sum(delta) over (partition by value order by seq, step
                        rows between unbounded preceding and current row)::bigint as count
from d
"""

TABLE_INNER_JOIN_SQL = f"""
select l.key, l.value || '-' || r.value as value
from ({_table_sql(LEFT)}) l join ({_table_sql(RIGHT)}) r on l.key = r.key
"""

TABLE_LEFT_JOIN_SQL = f"""
select l.key, l.value || '-' || coalesce(r.value, 'empty') as value
from ({_table_sql(LEFT)}) l left join ({_table_sql(RIGHT)}) r on l.key = r.key
"""


def _join_updates_sql(result: str) -> str:
    """Both sides carried forward per key in seq order; ``result`` combines lv and rv."""
    carry = """last_value(case when s = '{side}' then {{'v': value}} end ignore nulls)
        over (partition by key order by seq rows between unbounded preceding and {end})"""
    cols = ",\n".join(
        carry.format(side=side, end=end) + f" as {name}"
        for side, name0 in (("L", "l"), ("R", "r"))
        for end, name in (("current row", name0), ("1 preceding", name0 + "b")))
    return f"""
with u as (
  select seq, key, value, 'L' as s from join_left where key is not null
  union all select seq, key, value, 'R' from join_right where key is not null),
c as (select seq, key, {cols} from u),
x as (select seq, key,
        {result.format(lv="l.v", rv="r.v")} as after,
        {result.format(lv="lb.v", rv="rb.v")} as before from c)
select seq, key, after as value from x where after is not null or before is not null
"""


INNER_JOIN_UPDATES_SQL = _join_updates_sql("({lv} || '-' || {rv})")
LEFT_JOIN_UPDATES_SQL = _join_updates_sql(
    "(case when {lv} is not null then {lv} || '-' || coalesce({rv}, 'empty') end)")

COPARTITION_CHECK_SQL = """
with b as (select key, "partition", 'L' as s from join_left where key is not null
           union all select key, "partition", 'R' from join_right where key is not null),
a as (select key,
             list_sort(list_distinct(coalesce(list("partition") filter (where s = 'L'), [])))
               as left_partitions,
             list_sort(list_distinct(coalesce(list("partition") filter (where s = 'R'), [])))
               as right_partitions
      from b group by key)
select key, left_partitions, right_partitions from a
where len(left_partitions) > 1 or len(right_partitions) > 1
   or (len(left_partitions) = 1 and len(right_partitions) = 1
       and left_partitions[1] <> right_partitions[1])
"""


def table_source(spark: SparkSession, data_dir: str, topic: str = LEFT) -> DataFrame:
    """The topic read as a table: key, latest value, its seq; tombstones delete."""
    return table_snapshot(read_topic(spark, data_dir, topic)).select("key", "value", "seq")


def table_snapshot_as_of(spark: SparkSession, data_dir: str, topic: str = RIGHT) -> DataFrame:
    """The table as of the topic's median seq (the lower middle for an even count)."""
    df = read_topic(spark, data_dir, topic)
    return table_as_of(df, lower_median(df, "seq")).select("key", "value", "seq")


def table_group_count(spark: SparkSession, data_dir: str, topic: str = LEFT) -> DataFrame:
    """Keys per current value of the table; emptied values stay with 0."""
    return regroup_count(read_topic(spark, data_dir, topic))


def table_group_count_updates(spark: SparkSession, data_dir: str, topic: str = LEFT) -> DataFrame:
    """Changelog of the regrouped count: withdraw the old value, add the new one."""
    return group_count_changelog(read_topic(spark, data_dir, topic))


def table_inner_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """``left-right`` for every key live on both sides."""
    return table_join(read_topic(spark, data_dir, LEFT), read_topic(spark, data_dir, RIGHT), "inner")


def table_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every live left key, ``left-empty`` where the right has no value."""
    return table_join(read_topic(spark, data_dir, LEFT), read_topic(spark, data_dir, RIGHT), "left")


def inner_join_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changelog of the inner join (batch form): seq, key, value; null value ends a match."""
    return table_join_changelog(read_topic(spark, data_dir, LEFT),
                                read_topic(spark, data_dir, RIGHT), "inner")


def left_join_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changelog of the left join (batch form)."""
    return table_join_changelog(read_topic(spark, data_dir, LEFT),
                                read_topic(spark, data_dir, RIGHT), "left")


def copartition_violations(left: DataFrame, right: DataFrame, key: str = "key") -> DataFrame:
    """Keys that break co-partitioning, with the sorted partitions seen on each side.

    A key breaks it when it occurs in more than one partition on a side, or in different
    partitions on the two sides. One aggregate over the union of both sides: the sets
    hold partition numbers, so they are bounded by the partition count.
    """
    tag = "_rillet_side"
    both = (left.select(key, "partition", F.lit("L").alias(tag))
            .unionByName(right.select(key, "partition", F.lit("R").alias(tag)))
            .filter(F.col(key).isNotNull()))
    sides = both.groupBy(key).agg(
        F.array_sort(F.collect_set(F.when(F.col(tag) == "L", F.col("partition"))))
        .alias("left_partitions"),
        F.array_sort(F.collect_set(F.when(F.col(tag) == "R", F.col("partition"))))
        .alias("right_partitions"))
    lp, rp = F.col("left_partitions"), F.col("right_partitions")
    bad = ((F.size(lp) > 1) | (F.size(rp) > 1)
           | ((F.size(lp) == 1) & (F.size(rp) == 1) & (lp[0] != rp[0])))
    return sides.filter(bad)


def copartition_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of co-partitioning between the two join topics (empty when fine)."""
    return copartition_violations(read_topic(spark, data_dir, LEFT),
                                  read_topic(spark, data_dir, RIGHT))
