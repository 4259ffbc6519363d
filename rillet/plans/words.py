"""Jobs over a text-line topic (``word_lines``): tokens, counts and record shaping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions import (decode_long_be, decode_utf8, encode_long_be, encode_utf8,
                              split_keep_leading)
from rillet.operators.changelogs import running_count
from rillet.operators.records import (flat_map_tokens, hoist_field, insert_field,
                                      lowercase_values, merge_streams)
from rillet.sources.topics import read_topic

TOPIC = "word_lines"

# Reference SQL (DuckDB, tables as views named by topic), used by the tests.
# Tokens of non-null lines split on U+0020 like a JVM String.split: trailing empties
# dropped, '' gives [''], only spaces gives []. DuckDB lowers U+0130 to a plain 'i', so it
# is first replaced by 'i' + U+0307, its full Unicode lower case.
WORD_TOKENS_SQL = """
with l as (
  select seq, lower(replace(value, chr(304), 'i' || chr(775))) as v
  from word_lines where value is not null),
t as (
  select seq, case when v = '' then [''] when rtrim(v, ' ') = '' then []::varchar[]
                   else string_split(rtrim(v, ' '), ' ') end as toks
  from l)
select seq, unnest(toks) as word, unnest(range(0, len(toks))) as pos from t
"""

WORD_COUNT_SQL = f"""
select word, count(*)::bigint as count from ({WORD_TOKENS_SQL}) group by word
"""

WORD_COUNT_UPDATES_SQL = f"""
select seq, pos::int as pos, word,
       count(*) over (partition by word order by seq, pos
                      rows between unbounded preceding and current row)::bigint as count
from ({WORD_TOKENS_SQL})
"""

SPLIT_TOKENS_SQL = """
select seq, case when value = '' then [''] when rtrim(value, ' ') = '' then []::varchar[]
                 else string_split(rtrim(value, ' '), ' ') end as tokens
from word_lines where value is not null
"""

WIRE_DECODE_SQL = WORD_COUNT_SQL.replace("select word, count(*)::bigint as count",
                                         "select word as key, count(*)::bigint as value")

WIRE_ENCODE_SQL = f"""
select word, encode(word) as key_bytes, from_hex(lpad(to_hex(count), 16, '0')) as value_bytes
from ({WORD_COUNT_SQL})
"""

MAP_VALUES_SQL = """
select seq, key, lower(replace(value, chr(304), 'i' || chr(775))) as value from word_lines
"""

FLAT_MAP_VALUES_SQL = """
with t as (
  select seq, key, case when value = '' then [''] when rtrim(value, ' ') = '' then []::varchar[]
                        else string_split(rtrim(value, ' '), ' ') end as toks
  from word_lines where value is not null)
select seq, unnest(range(0, len(toks)))::int as pos, key, unnest(toks) as token from t
"""

HOIST_FIELD_SQL = "select seq, key, {'line': value} as value from word_lines"

INSERT_FIELD_SQL = """
select seq, key, {'line': value, 'data_source': 'word_lines'} as value from word_lines
"""

MERGE_STREAMS_SQL = """
select 'word_lines' as source, seq, ts, key, value from word_lines
union all select 'colour_lines', seq, ts, key, value from colour_lines
"""


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_topic(spark, data_dir, TOPIC)


def word_tokens(records: DataFrame) -> DataFrame:
    """Lower-cased tokens of every non-null line: seq, pos, word.

    Lines are split on U+0020 only; leading and inner empty tokens are kept and
    trailing ones dropped. Works on batch and streaming input.
    """
    return flat_map_tokens(records.select("seq", "value"), " ", token="word", lower=True)


def count_words(records: DataFrame) -> DataFrame:
    """word, count over the lines of ``records``; partial counts combine map-side."""
    return word_tokens(records).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of every lower-cased token over the whole topic (batch form)."""
    return count_words(lines(spark, data_dir))


def word_count_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word's new count after every token, in (seq, pos) order."""
    toks = word_tokens(lines(spark, data_dir))
    return running_count(toks, "word", ["seq", "pos"]).select("seq", "pos", "word", "count")


def split_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token list of every non-null line, without case change."""
    df = lines(spark, data_dir).filter(F.col("value").isNotNull())
    return df.select("seq", split_keep_leading("value", " ").alias("tokens"))


def map_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines lower-cased, keys unchanged."""
    return lowercase_values(lines(spark, data_dir).select("seq", "key", "value"))


def flat_map_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per token of each line (not lower-cased), with its position."""
    df = lines(spark, data_dir).select("seq", "key", "value")
    return flat_map_tokens(df, " ", token="token").select("seq", "pos", "key", "token")


def wire_encode_counts(counts: DataFrame) -> DataFrame:
    """word, key_bytes (UTF-8), value_bytes (8-byte big-endian count)."""
    return counts.select("word", encode_utf8("word").alias("key_bytes"),
                         encode_long_be("count").alias("value_bytes"))


def wire_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts encoded as wire bytes."""
    return wire_encode_counts(word_count_batch(spark, data_dir))


def wire_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wire-encoded word counts decoded back to typed columns."""
    enc = wire_encode(spark, data_dir)
    return enc.select(decode_utf8("key_bytes").alias("key"),
                      decode_long_be("value_bytes").alias("value"))


def hoist(spark: SparkSession, data_dir: str, field: str = "line") -> DataFrame:
    """Each value wrapped in a one-field struct."""
    return hoist_field(lines(spark, data_dir).select("seq", "key", "value"), field)


def insert_tag(spark: SparkSession, data_dir: str, field: str = "line",
               tag_field: str = "data_source", tag: str = TOPIC) -> DataFrame:
    """Each value wrapped in a struct, then tagged with its source."""
    return insert_field(hoist(spark, data_dir, field), tag_field, tag)


def merge_line_topics(spark: SparkSession, data_dir: str,
                      topics: tuple[str, ...] = ("word_lines", "colour_lines")) -> DataFrame:
    """Several producers' topics presented as one stream tagged with its source."""
    return merge_streams({t: read_topic(spark, data_dir, t) for t in topics},
                         ["seq", "ts", "key", "value"])
