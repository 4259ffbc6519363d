"""Stateless record transforms. Each works unchanged on batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from rillet.functions import lowercase, split_first, split_keep_leading, utf8_length
from rillet.functions._util import as_col


def filter_key_prefix(df: DataFrame, prefix: str, key: str = "key") -> DataFrame:
    """Keep records whose key starts with ``prefix`` (exact, case-sensitive).

    Null keys never match. ``startswith`` is pushed to a Parquet scan as a filter.
    """
    return df.filter(F.col(key).startswith(prefix))


def map_values(df: DataFrame, fn, value: str = "value") -> DataFrame:
    """Rewrite the value with ``fn(Column) -> Column`` and keep everything else."""
    return df.withColumn(value, fn(F.col(value)))


def lowercase_values(df: DataFrame, value: str = "value") -> DataFrame:
    """Lower-case text values; null stays null, whitespace is untouched."""
    return map_values(df, lowercase, value)


def flat_map_tokens(df: DataFrame, sep: str = " ", value: str = "value",
                    token: str = "token", lower: bool = False) -> DataFrame:
    """One record per token of the value, with ``pos`` its zero-based position.

    Null values give no rows. Tokens follow ``split_keep_leading``.
    """
    text = lowercase(value) if lower else F.col(value)
    keep = [c for c in df.columns if c != value]
    return (df.filter(F.col(value).isNotNull())
            .select(*keep, F.posexplode(split_keep_leading(text, sep)).alias("pos", token)))


def select_key(df: DataFrame, new_key: Column, key: str = "key",
               old_key: str | None = "old_key") -> DataFrame:
    """Replace the key, optionally keeping the original as ``old_key``."""
    if old_key:
        df = df.withColumn(old_key, F.col(key))
    return df.withColumn(key, new_key)


def parse_key_value(df: DataFrame, sep: str = ",", value: str = "value",
                    key_out: str = "key", value_out: str = "value"
                    ) -> tuple[DataFrame, DataFrame]:
    """Parse ``k<sep>v[<sep>...]`` lines into keyed records: (records, malformed).

    Fields are split like a JVM ``String.split`` (trailing empty fields dropped). A line
    with fewer than two fields is malformed; further fields are ignored; nothing is
    trimmed or case-folded. Null values appear in neither output.
    """
    fields = "_rillet_fields"
    parsed = df.filter(F.col(value).isNotNull()).withColumn(fields, split_keep_leading(value, sep))
    ok = F.size(fields) >= 2
    rest = [c for c in df.columns if c not in (value, key_out, value_out)]
    records = parsed.filter(ok).select(
        *rest, F.get(fields, 0).alias(key_out), F.get(fields, 1).alias(value_out))
    malformed = parsed.filter(~ok).drop(fields)
    return records, malformed


def split_key_value(df: DataFrame, sep: str = ",", value: str = "value"
                    ) -> tuple[DataFrame, DataFrame]:
    """Parse ``key<sep>value`` lines at the first separator: (records, rejected).

    The value keeps any further separators; either part may be empty. Lines without
    the separator are rejected; null values appear in neither output.
    """
    present = df.filter(F.col(value).isNotNull())
    before, after = split_first(F.col(value), sep)
    has = F.instr(F.col(value), sep) > 0
    rest = [c for c in df.columns if c not in ("key", value)]
    records = present.filter(has).select(*rest, before.alias("key"), after.alias("value"))
    return records, present.filter(~has)


def observe_records(df: DataFrame, name: str = "records",
                    key: str = "key", value: str = "value") -> tuple[DataFrame, Observation]:
    """Pass records through unchanged while counting them.

    Returns the same rows and an ``Observation`` whose ``get`` holds ``records``,
    ``null_keys``, ``null_values`` and ``value_bytes`` once an action has run.
    Metrics ride along with the query: no extra pass over the data.
    """
    obs = Observation(name)
    observed = df.observe(
        obs,
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col(key).isNull()).alias("null_keys"),
        F.count_if(F.col(value).isNull()).alias("null_values"),
        F.coalesce(F.sum(utf8_length(value)), F.lit(0)).cast("long").alias("value_bytes"))
    return observed, obs


def hoist_field(df: DataFrame, field: str = "line", value: str = "value") -> DataFrame:
    """Wrap the value in a one-field struct; a null value gives a struct with a null field."""
    return df.withColumn(value, F.struct(F.col(value).alias(field)))


def insert_field(df: DataFrame, field: str, content, value: str = "value") -> DataFrame:
    """Add a field (a constant or any expression) to a struct-valued record."""
    c = content if isinstance(content, Column) else F.lit(content)
    return df.withColumn(value, F.col(value).withField(field, c))


def expand_by_count(specs: DataFrame, key_root: str = "key_root", times: str = "times",
                    id_col: str = "spec_id") -> DataFrame:
    """Expand each (key root, times) request into ``times`` keyed messages.

    Message ``n`` (1..times) has key ``<key_root>-<n>`` and value ``value-<n>``; a null
    root is written as ``null``. Requests with times null, zero or negative give nothing.
    """
    blocks = specs.filter(F.col(times) >= 1).select(  # so no row ever holds all numbers of a large request
        id_col, key_root, times, F.explode(F.expr(f"sequence(0, (`{times}` - 1) div 1000)")).alias("_rillet_b"))
    n = F.explode(F.expr(f"sequence(cast(_rillet_b * 1000 + 1 as int), "
                         f"cast(least(`{times}`, (_rillet_b + 1) * 1000) as int))")).alias("n")
    expanded = blocks.select(id_col, key_root, n)
    root = F.coalesce(F.col(key_root), F.lit("null"))
    return expanded.select(
        id_col, "n",
        F.concat(root, F.lit("-"), F.col("n").cast("string")).alias("key"),
        F.concat(F.lit("value-"), F.col("n").cast("string")).alias("value"))


def merge_streams(sources: Mapping[str, DataFrame], columns: list[str],
                  source_col: str = "source") -> DataFrame:
    """Union several topics into one stream tagged with the topic it came from.

    Every record is kept: nothing is de-duplicated.
    """
    parts = [df.select(F.lit(name).alias(source_col), *columns) for name, df in sources.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def drop_redelivered(df: DataFrame) -> DataFrame:
    """Remove exact copies of records (rows identical in every column).

    A plain ``distinct``: a hash aggregate on all columns that drops map-side copies
    before the shuffle.
    """
    return df.distinct()


def first_per_id(df: DataFrame, id_col: str, order: str, columns: list[str]) -> DataFrame:
    """One row per id: the ``columns`` of its row with the smallest ``order``.

    Used to drop retried sends by producer message id without comparing payloads.
    """
    first = F.min_by(F.struct(*[F.col(c) for c in columns]), F.col(order)).alias("_rillet_f")
    return df.groupBy(id_col).agg(first).select(
        id_col, *[F.col(f"_rillet_f.{c}").alias(c) for c in columns])


def as_line(key, value) -> Column:
    """Console line ``read message: <key> - <value>``; nulls print as ``null``."""
    return F.concat(F.lit("read message: "), F.coalesce(as_col(key), F.lit("null")),
                    F.lit(" - "), F.coalesce(as_col(value), F.lit("null")))
