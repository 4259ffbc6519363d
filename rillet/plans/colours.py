"""Jobs over ``user,colour`` vote lines (``colour_lines``): the latest vote per user counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.operators.aggregates import table_group_count
from rillet.operators.changelogs import group_count_changelog
from rillet.operators.records import parse_key_value, split_key_value
from rillet.sources.topics import read_topic

TOPIC = "colour_lines"

# Reference SQL (DuckDB), used by the tests: well-formed votes split on ',' like a JVM
# String.split (trailing empty fields dropped), user = field 1, colour = field 2.
VOTES_SQL = """
with p as (
  select seq, case when value = '' then [''] when rtrim(value, ',') = '' then []::varchar[]
                   else string_split(rtrim(value, ','), ',') end as f
  from colour_lines where value is not null)
select seq, f[1] as key, f[2] as value from p where len(f) >= 2
"""

FAVORITE_COLORS_SQL = f"""
with g as ({VOTES_SQL}),
cur as (select key, arg_max(value, seq) as value from g group by key)
select a.value as colour, count(cur.key)::bigint as count
from (select distinct value from g) a left join cur on a.value = cur.value
group by a.value
"""

FAVORITE_COLORS_UPDATES_SQL = f"""
with g as ({VOTES_SQL}),
p as (select seq, key, value, lag(value) over (partition by key order by seq) as prev from g),
d as (select seq, 0 as step, prev as colour, -1 as delta from p where prev is not null
      union all select seq, 1, value, 1 from p)
select seq, step, colour,
       sum(delta) over (partition by colour order by seq, step
                        rows between unbounded preceding and current row)::bigint as count
from d
"""

KEYED_LINE_SOURCE_SQL = """
select seq, substr(value, 1, strpos(value, ',') - 1) as key,
       substr(value, strpos(value, ',') + 1) as value
from colour_lines where value is not null and strpos(value, ',') > 0
"""

# Lines with fewer than two fields after the split.
VOTE_QUARANTINE_SQL = """
with p as (
  select seq, value, case when value = '' then [''] when rtrim(value, ',') = '' then []::varchar[]
                          else string_split(rtrim(value, ','), ',') end as f
  from colour_lines where value is not null)
select seq, value from p where len(f) < 2
"""

KEYED_LINE_REJECTS_SQL = """
select seq, value from colour_lines where value is not null and strpos(value, ',') = 0
"""

# The colour of each user at the end of every day, counted day by day.
COLOUR_TREND_SQL = f"""
with g as (select v.*, timezone('UTC', l.ts)::date as day from ({VOTES_SQL}) v join colour_lines l on l.seq = v.seq),
days as (select unnest(generate_series(min(day), max(day), interval 1 day))::date as day from g),
held as (select d.day, g.key, arg_max(g.value, g.seq) as colour from days d join g on g.day <= d.day group by all),
moves as (select coalesce(n.day, (o.day + 1)::date) as day, n.colour as now, o.colour as before
          from held n full join held o on o.key = n.key and o.day = n.day - 1),
named as (select value as colour, min(day) as first from g group by value)
select d.day, c.colour, count(*) filter (where m.now = c.colour)::bigint as count,
       count(*) filter (where m.now = c.colour and m.before is distinct from c.colour)::bigint as gained,
       count(*) filter (where m.before = c.colour and m.now is distinct from c.colour)::bigint as lost
from days d join named c on c.first <= d.day left join moves m on m.day = d.day and c.colour in (m.now, m.before)
group by all
"""


def votes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_topic(spark, data_dir, TOPIC)


def parse_votes(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(votes, malformed): votes are seq, key = user, value = colour, untouched."""
    return parse_key_value(records.select("seq", "value"), ",")


def map_key_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed vote lines as records keyed by user with the colour as value."""
    good, _ = parse_votes(votes(spark, data_dir))
    return good.select("seq", "key", "value")


def keyed_line_source(spark: SparkSession, data_dir: str, sep: str = ",") -> DataFrame:
    """``key<sep>value`` lines split at the first separator."""
    good, _ = split_key_value(votes(spark, data_dir).select("seq", "value"), sep)
    return good.select("seq", "key", "value")


def favorite_colors_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per current colour, keeping colours that dropped to zero (batch form)."""
    good, _ = parse_votes(votes(spark, data_dir))
    return table_group_count(good, "key", "value", "seq", group_out="colour")


def favorite_colors_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vote withdraws the user's previous colour (step 0) and adds the new one (step 1)."""
    good, _ = parse_votes(votes(spark, data_dir))
    return group_count_changelog(good, "key", "value", "seq", group_out="colour")


def vote_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed vote lines (fewer than two fields) with their seq, as quarantined."""
    _, bad = parse_votes(votes(spark, data_dir))
    return bad.select("seq", "value")


def keyed_line_rejects(spark: SparkSession, data_dir: str, sep: str = ",") -> DataFrame:
    """Lines rejected by the keyed-line source because they hold no separator."""
    _, rejected = split_key_value(votes(spark, data_dir).select("seq", "value"), sep)
    return rejected.select("seq", "value")


def colour_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users of every colour at the end of each UTC day, with those gained and lost that day.

    A vote counts on the day it was made, but the vote appended last wins. Votes become one row
    per user and day first, and only the users who change are counted from day to day.
    """
    good, _ = parse_key_value(votes(spark, data_dir).select("seq", "value", F.to_date("ts").alias("day")), ",")
    daily = good.groupBy("key", "day").agg(F.max(F.struct("seq", "value")).alias("vote"))
    days = Window.partitionBy("key").orderBy("day")
    held = (daily.withColumn("now", F.max("vote").over(days)["value"])
            .withColumn("before", F.lag("now").over(days)).where("NOT now <=> before"))
    changes = held.select("day", F.explode(F.array(
        F.struct(F.col("now").alias("colour"), F.lit(1).alias("gained"), F.lit(0).alias("lost")),
        F.struct(F.col("before").alias("colour"), F.lit(0).alias("gained"), F.lit(1).alias("lost")))).alias("c")).select(
        "day", "c.*").where("colour IS NOT NULL").groupBy("colour", "day").agg(
        F.sum("gained").alias("gained"), F.sum("lost").alias("lost"))
    named = good.groupBy(F.col("value").alias("colour")).agg(F.min("day").alias("first"))
    last = good.agg(F.max("day").alias("last"))  # one row
    every = named.join(F.broadcast(last)).select("colour", F.explode(F.sequence("first", "last")).alias("day"))
    filled = every.join(changes, ["colour", "day"], "left").fillna(0, ["gained", "lost"])
    count = F.sum(F.col("gained") - F.col("lost")).over(Window.partitionBy("colour").orderBy("day"))
    return filled.select("day", "colour", count.alias("count"), "gained", "lost")
