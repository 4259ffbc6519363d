"""Jobs over a transaction topic (``txn_log``): balances, validation, payload fields.

Records arrive at least once: a redelivered record repeats every column, including
``seq``. Payloads are parsed map-side, before any shuffle, and one record per ``seq``
is then an aggregate over (seq, key) of the parsed fixed-width fields, so only those
move across the network instead of the JSON text, and filters on parsed fields stay
above the aggregate (the payload is parsed once per row).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions import (EPOCH_INSTANT_TEXT, amount_and_malformed, encode_object,
                              format_iso_instant, format_iso_local, parse_iso_local,
                              parse_payload, reject_reason, string_field,
                              utc_wall_clock)
from rillet.operators.aggregates import fold_count_and_sum
from rillet.operators.ordered import running_totals, seq_bucket
from rillet.operators.records import filter_key_prefix, first_per_id
from rillet.operators.tables import lower_median
from rillet.sources.topics import read_topic

TOPIC = "txn_log"

# Reference SQL (DuckDB), used by the tests. One row per record (distinct seq) with the
# lenient amount: integers as they are, other numbers and numeric strings truncated
# toward zero, true 1, false 0, anything else 0; t is null when the payload is
# malformed (invalid JSON, not an object, or no amount field).
def _records_sql(source: str) -> str:
    """Lenient amount and strict payload time of the records of ``source`` (seq, key, value)."""
    return """
with r as (
  select seq, key, value, case when json_valid(value) then value end as j
  from """ + source + """),
o as (select *, case when json_type(j) = 'OBJECT' then j end as obj from r),
p as (
  select seq, key, value,
         json_type(obj, '$.amount') as t,
         json_extract_string(obj, '$.amount') as s,
         case when json_type(obj, '$.timestamp') = 'VARCHAR'
              then json_extract_string(obj, '$.timestamp') end as ts_text
  from o)
select seq, key, value, ts_text, t is null as malformed,
       case when t is null then null
            when t in ('BIGINT', 'UBIGINT') then cast(s as bigint)
            when t = 'DOUBLE' then cast(trunc(cast(s as double)) as bigint)
            when t = 'BOOLEAN' then case when s = 'true' then 1 else 0 end
            when t = 'VARCHAR' then coalesce(cast(trunc(try_cast(trim(s) as double)) as bigint), 0)
            else 0 end as amount,
       case when regexp_full_match(ts_text,
                 '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?')
            then try_cast(left(ts_text, 26) as timestamp) end as txn_time
  from p
"""


RECORDS_SQL = _records_sql("(select distinct seq, key, value from txn_log)")

# Records with equal message_id are one message, taken at its smallest seq.
FIRST_MESSAGES_SQL = """(
  select seq, key, value from (
    select seq, key, value, row_number() over (partition by message_id order by seq) as rn
    from txn_log) where rn = 1)"""

BALANCE_AS_OF_SQL = f"""
select key as account, count(*)::bigint as count, sum(amount)::bigint as balance
from ({RECORDS_SQL})
where key is not null and not malformed
  and seq <= (select quantile_disc(seq, 0.5) from (select distinct seq from txn_log))
group by key
"""

EXACTLY_ONCE_BALANCE_SQL = f"""
select key as account, count(*)::bigint as count, sum(amount)::bigint as balance
from ({_records_sql(FIRST_MESSAGES_SQL)}) where key is not null and not malformed group by key
"""

# ISO local text of a timestamp ``t``: seconds unless zero, then a 3- or 6-digit fraction.
_MICROS = "(epoch_us({t}) % 1000000)"
_FRACTION = ("(case when " + _MICROS + " = 0 then '' when " + _MICROS + " % 1000 = 0 "
             "then '.' || lpad((" + _MICROS + " // 1000)::varchar, 3, '0') "
             "else '.' || lpad(" + _MICROS + "::varchar, 6, '0') end)")
_ISO_LOCAL = ("(strftime({t}, '%Y-%m-%dT%H:%M') || case when second({t}) = 0 and "
              + _MICROS + " = 0 then '' else strftime({t}, ':%S') end || " + _FRACTION + ")")
_ISO_INSTANT = "(strftime({t}, '%Y-%m-%dT%H:%M:%S') || " + _FRACTION + " || 'Z')"

JSON_ENCODE_SQL = f"""
select seq, '{{"name":' || to_json(key) || ',"amount":' || amount || ',"timestamp":"'
            || {_ISO_LOCAL.format(t="txn_time")} || '"}}' as value
from ({RECORDS_SQL}) where key is not null and not malformed and txn_time is not null
"""

FORMAT_DATETIME_SQL = f"""
select seq, {_ISO_INSTANT.format(t="u")} as instant_text, {_ISO_LOCAL.format(t="u")} as local_text
from (select distinct seq, timezone('UTC', ts) as u from txn_log)
"""

BANK_BALANCE_SQL = f"""
select key as account, count(*)::bigint as count, sum(amount)::bigint as balance,
       '{{"count":' || count(*) || ',"balance":' || sum(amount)::bigint
       || ',"time":"1970-01-01T00:00:00Z"}}' as value
from ({RECORDS_SQL}) where key is not null and not malformed group by key
"""

BANK_BALANCE_UPDATES_SQL = f"""
with w as (
  select seq, key,
         count(*) over (partition by key order by seq rows between unbounded preceding and current row) as c,
         sum(amount) over (partition by key order by seq rows between unbounded preceding and current row) as b
  from ({RECORDS_SQL}) where key is not null and not malformed)
select seq, key as account, c::bigint as count, b::bigint as balance,
       '{{"count":' || c || ',"balance":' || b::bigint || ',"time":"1970-01-01T00:00:00Z"}}' as value
from w
"""

BANK_BALANCE_TYPED_SQL = f"""
select key as name, count(*)::bigint as count, sum(amount)::bigint as balance,
       max(txn_time) as last_transaction
from ({RECORDS_SQL}) where key is not null and not malformed group by key
"""

AGGREGATE_BY_KEY_SQL = f"""
select key, count(*)::bigint as count, sum(amount)::bigint as balance
from ({RECORDS_SQL}) where key is not null and not malformed group by key
"""

COUNT_BY_KEY_SQL = """
select key, count(*)::bigint as count
from (select distinct seq, key from txn_log where key is not null and value is not null)
group by key
"""

JSON_EXTRACT_SQL = f"select seq, amount, malformed from ({RECORDS_SQL})"

TRANSACTION_QUARANTINE_SQL = """
with r as (select distinct seq, key, value from txn_log),
q as (
  select seq, key, value,
         case when key is null then 'null_key'
              when value is null or not json_valid(value) or json_type(value) <> 'OBJECT'
                then 'bad_json'
              when json_type(value, '$.amount') is null then 'missing_amount' end as reason
  from r)
select seq, key, reason, value from q where reason is not null
"""

PARSE_DATETIME_SQL = f"""
select seq, ts_text as text, txn_time as parsed from ({RECORDS_SQL}) where ts_text is not null
"""

SELECT_KEY_SQL = """
select seq,
       case when value is not null and json_valid(value) and json_type(value) = 'OBJECT'
                 and json_type(value, '$.name') = 'VARCHAR'
            then json_extract_string(value, '$.name') end as key,
       key as old_key, value
from (select distinct seq, key, value from txn_log)
"""

FILTER_RECORDS_SQL = """
select seq, key, value from txn_log where starts_with(key, 'AC-00-00001')
"""

# row_number, not arg_min: DuckDB's arg_min skips null keys and values.
DEDUPE_RETRIES_SQL = """
select message_id, seq, key, value from (
  select message_id, seq, key, value,
         row_number() over (partition by message_id order by seq) as rn
  from txn_log) where rn = 1
"""

DEDUPE_REDELIVERED_SQL = """
select distinct seq, "partition", "offset", ts, key, value, message_id from txn_log
"""


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_topic(spark, data_dir, TOPIC)


def parsed_fields(txn: DataFrame, with_time: bool = False) -> DataFrame:
    """Every row (copies included): seq, key, lenient ``amount`` and ``malformed``.

    With ``with_time``, also ``txn_time``: the payload ``timestamp`` parsed strictly.
    """
    amount, malformed = amount_and_malformed("value")
    cols = [F.col("seq"), F.col("key"), amount.alias("amount"), malformed.alias("malformed")]
    if with_time:
        cols.append(parse_iso_local(string_field(parse_payload("value"), "timestamp"))
                    .alias("txn_time"))
    return txn.select(*cols)


def parsed_records(txn: DataFrame, with_time: bool = False) -> DataFrame:
    """One row per record (per ``seq``) of ``parsed_fields``.

    Copies of a record are identical, so any copy's parsed fields will do. The parsed
    fields are aggregate outputs here, which keeps later filters on them above the
    aggregate: the payload is parsed once, before the shuffle.
    """
    fields = ["amount", "malformed"] + (["txn_time"] if with_time else [])
    return (parsed_fields(txn, with_time).groupBy("seq", "key")
            .agg(*[F.first(c).alias(c) for c in fields]))


def well_formed(txn: DataFrame, with_time: bool = False) -> DataFrame:
    """Records with a non-null key and a well-formed amount."""
    recs = parsed_records(txn.filter(F.col("key").isNotNull()), with_time)
    return recs.filter(~F.col("malformed"))


def balance_document(count, balance) -> F.Column:
    """``{"count":C,"balance":B,"time":"1970-01-01T00:00:00Z"}``: the published balance.

    The time is always the epoch instant, as the published format has it.
    """
    return encode_object(count=count, balance=balance, time=F.lit(EPOCH_INSTANT_TEXT))


def balances(txn: DataFrame) -> DataFrame:
    """Per-account count and balance: account, count, balance."""
    folded = fold_count_and_sum(well_formed(txn), "key", "amount")
    return folded.select(F.col("key").alias("account"), "count", "balance")


def bank_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-account count and balance, published as a JSON document per account."""
    b = balances(transactions(spark, data_dir))
    return b.select("account", "count", "balance",
                    balance_document(F.col("count"), F.col("balance")).alias("value"))


def balance_as_of(spark: SparkSession, data_dir: str, cut=None) -> DataFrame:
    """Per-account count and balance over the records with ``seq <= cut``.

    Audits a balance at a past position of the log. The default cut is the lower median
    of the distinct record positions.
    """
    txn = transactions(spark, data_dir)
    if cut is None:
        cut = lower_median(txn.select("seq").distinct(), "seq")
    c = cut if isinstance(cut, F.Column) else F.lit(cut)
    return balances(txn.filter(F.col("seq") <= c))


def bank_balance_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The running count and balance of the account after every well-formed record.

    Copies are dropped inside the (account, seq bucket) partitioning of the running
    totals, so the records are shuffled once.
    """
    txn = transactions(spark, data_dir).filter(F.col("key").isNotNull())
    recs = parsed_fields(txn)
    ok = ~F.col("malformed")
    run = running_totals(recs, ["key"], [F.col("seq")],
                         {"count": F.when(ok, F.lit(1)).otherwise(F.lit(0)).cast("long"),
                          "balance": F.coalesce(F.col("amount"), F.lit(0)).cast("long")},
                         seq_bucket("seq")).filter(ok)
    return run.select("seq", F.col("key").alias("account"), "count", "balance",
                      balance_document(F.col("count"), F.col("balance")).alias("value"))


def bank_balance_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed per-account count, balance and time of the latest transaction.

    ``last_transaction`` is the greatest payload timestamp that parses strictly; records
    whose timestamp does not parse still count towards count and balance.
    """
    recs = well_formed(transactions(spark, data_dir), with_time=True)
    return recs.groupBy("key").agg(
        F.count(F.lit(1)).alias("count"), F.sum("amount").cast("long").alias("balance"),
        F.max("txn_time").alias("last_transaction")
    ).select(F.col("key").alias("name"), "count", "balance", "last_transaction")


def count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per key, skipping null keys and null values."""
    txn = transactions(spark, data_dir)
    recs = (txn.filter(F.col("key").isNotNull() & F.col("value").isNotNull())
            .select("seq", "key").distinct())
    return recs.groupBy("key").agg(F.count(F.lit(1)).alias("count"))


def aggregate_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold from zero per key: count plus one and balance plus amount."""
    b = balances(transactions(spark, data_dir))
    return b.select(F.col("account").alias("key"), "count", "balance")


def json_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lenient integer amount of every record and whether its payload is malformed."""
    return (parsed_fields(transactions(spark, data_dir)).groupBy("seq")
            .agg(F.first("amount").alias("amount"), F.first("malformed").alias("malformed")))


def transaction_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that cannot be aggregated, with the first reason that applies."""
    txn = transactions(spark, data_dir)
    reason = reject_reason(F.col("key"), F.col("value"))
    return (txn.select("seq", "key", reason.alias("reason"), "value")
            .filter(F.col("reason").isNotNull()).distinct())


def select_key_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-key records by the string ``name`` field of their payload."""
    txn = transactions(spark, data_dir).select("seq", "key", "value").distinct()
    return txn.select("seq", string_field(parse_payload("value"), "name").alias("key"),
                      F.col("key").alias("old_key"), "value")


def parse_datetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly parsed payload timestamps of records whose ``timestamp`` is a JSON string."""
    txn = transactions(spark, data_dir)
    text = string_field(parse_payload("value"), "timestamp")
    return (txn.select("seq", text.alias("text")).filter(F.col("text").isNotNull()).distinct()
            .select("seq", "text", parse_iso_local(F.col("text")).alias("parsed")))


def json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed transactions encoded as ``{"name":..,"amount":..,"timestamp":..}``."""
    recs = well_formed(transactions(spark, data_dir), with_time=True)
    value = encode_object(name=F.col("key"), amount=F.col("amount"),
                          timestamp=format_iso_local(F.col("txn_time")))
    return recs.filter(F.col("txn_time").isNotNull()).select("seq", value.alias("value"))


def format_datetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record times as ISO instant text and ISO local text, both in UTC."""
    txn = transactions(spark, data_dir).select("seq", "ts").distinct()
    return txn.select("seq", format_iso_instant(F.col("ts")).alias("instant_text"),
                      format_iso_local(utc_wall_clock(F.col("ts"))).alias("local_text"))


def filter_records(spark: SparkSession, data_dir: str, prefix: str = "AC-00-00001") -> DataFrame:
    """Records whose key starts with ``prefix``; repeated rows are kept."""
    return filter_key_prefix(transactions(spark, data_dir), prefix).select("seq", "key", "value")


def dedupe_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per producer message id: its first record by ``seq``.

    Payloads are never compared: equal values with different ids are separate messages.
    """
    return first_per_id(transactions(spark, data_dir), "message_id", "seq",
                        ["seq", "key", "value"])


def dedupe_redelivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record once: exact redelivered copies removed."""
    return (transactions(spark, data_dir)
            .select("seq", "partition", "offset", "ts", "key", "value", "message_id")
            .distinct())
