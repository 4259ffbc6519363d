"""Reports per account of a transaction topic, and a profile of its payloads."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions import amount_and_malformed, parse_payload
from rillet.functions.json import is_object
from rillet.operators.joins import as_of_join
from rillet.operators.ordered import Aggregator, running_fold, running_totals, seq_bucket
from rillet.operators.records import first_per_id
from rillet.plans.customers import CONFORM_TO_SCHEMA_SQL, customers, missing_fields
from rillet.plans.transactions import FIRST_MESSAGES_SQL, _records_sql, transactions

# Reference SQL (DuckDB), used by the tests.
ENRICH_TRANSACTIONS_SQL = f"""
with m as (select * from (select *, row_number() over (partition by message_id order by seq) as rn from txn_log) where rn = 1),
c as (select v.*, r.ts from ({CONFORM_TO_SCHEMA_SQL}) v join customer_records r on r.seq = v.seq),
f as (select m.message_id, c.seq, c.first_name, c.last_name, c.email_enabled,
             row_number() over (partition by m.message_id order by c.ts desc, c.seq desc) as rn
      from m join c on c.key = 'cust' || substr(m.key, 3) and starts_with(m.key, 'AC') and c.ts <= m.ts)
select m.message_id, m.key as account, m.ts, m.value, f.seq as customer_seq, f.first_name, f.last_name, f.email_enabled
from m left join f on f.message_id = m.message_id and f.rn = 1
"""
OVERDRAFT_PERIODS_SQL = f"""
with b as (select key, seq, sum(amount) over (partition by key order by seq) as balance
           from ({_records_sql(FIRST_MESSAGES_SQL)}) where key is not null and not malformed),
p as (select *, coalesce(lag(balance) over (partition by key order by seq), 0) as before from b),
n as (select *, count(*) filter (where balance < 0 and before >= 0) over (partition by key order by seq) as period from p)
select key as account, min(seq) as from_seq, max(seq) filter (where balance >= 0) as to_seq,
       min(balance)::bigint as lowest, count(*) filter (where balance < 0)::bigint as transactions
from n where balance < 0 or before < 0 group by key, period
"""
PAYLOAD_PROFILE_SQL = """
with o as (select distinct seq, value::json as j from txn_log where json_valid(value) and json_type(value) = 'OBJECT'),
k as (select distinct seq, j, unnest(json_keys(j)) as field from o),
t as (select seq, field, json_type(j, '$."' || field || '"') as t, json_extract_string(j, '$."' || field || '"') as s from k),
n as (select seq, field, case when t = 'VARCHAR' then 'string' when t in ('BIGINT', 'UBIGINT') then 'integer'
             when t = 'DOUBLE' then if(s::double = trunc(s::double), 'integer', 'decimal') else lower(t) end as type from t)
select field, type, count(*)::bigint as records,
       ((select count(*) from o) - sum(count(*)) over (partition by field))::bigint as missing,
       min(seq) as first_seq, max(seq) as last_seq
from n group by field, type
"""


def customer_details(message: Column, customer: Column) -> list[Column]:
    """A message with the names and the mail setting of its customer."""
    return [message["message_id"].alias("message_id"), message["account"].alias("account"), message["ts"].alias("ts"),
            message["value"].alias("value"), customer["seq"].alias("customer_seq"),
            *[customer[c].alias(c) for c in ("first_name", "last_name", "email_enabled")]]


def enrich_transactions(spark: SparkSession, data_dir: str,
                        combine: Callable[[Column, Column], list[Column]] = customer_details) -> DataFrame:
    """Every transaction message with its customer's details as they were at its time.

    Account ``AC<x>`` belongs to customer ``cust<x>``. ``combine`` makes the output columns from
    the message and the customer's record, which is null where there was none yet.
    """
    messages = first_per_id(transactions(spark, data_dir), "message_id", "seq", ["key", "ts", "value"])
    owner = F.when(F.startswith("key", F.lit("AC")), F.concat(F.lit("cust"), F.expr("substring(key, 3)")))
    valid = customers(spark, data_dir).where(F.size(missing_fields()) == 0).select(
        F.col("key").alias("customer"), "seq", "ts", "first_name", "last_name",
        F.coalesce("email_enabled", F.lit(True)).alias("email_enabled"))
    return as_of_join(messages.withColumn("customer", owner).withColumnRenamed("key", "account"), valid, key="customer", left_id="message_id", combine=combine)


def overdraft_periods(spark: SparkSession, data_dir: str, initial: int = 0,
                      aggregator: Aggregator = Aggregator()) -> DataFrame:
    """Every period in which an account was below zero, with its lowest balance.

    Each message counts once. The balance is folded from ``initial`` by ``aggregator``. A period
    that hasn't ended has a null ``to_seq``; an account that starts below zero is overdrawn from
    its first message on.
    """
    amount, malformed = amount_and_malformed("value")
    messages = first_per_id(transactions(spark, data_dir), "message_id", "seq", ["seq", "key", "value"])
    made = messages.select("seq", F.col("key").alias("account"), amount.alias("amount"), malformed.alias("malformed")).where(
        "account IS NOT NULL AND NOT malformed").drop("malformed")
    balances = running_fold(made, ["account"], [F.col("seq")], F.col("amount"), F.lit(initial).cast("long"), aggregator,
                            seq_bucket("seq"), "balance").where("balance < 0 OR balance_before < 0")
    opens = F.expr("CAST(balance < 0 AND balance_before >= 0 AS LONG)")
    periods = running_totals(balances, ["account"], [F.col("seq")], {"period": opens}, seq_bucket("seq"))
    return periods.groupBy("account", "period").agg(
        F.min("seq").alias("from_seq"), F.max(F.expr("CASE WHEN balance >= 0 THEN seq END")).alias("to_seq"),
        F.min("balance").alias("lowest"), F.count_if(F.col("balance") < 0).alias("transactions")).drop("period")


def payload_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields of the JSON objects in a topic, with their types, gaps and first and last record.

    A record that was delivered twice counts once. A number is an integer if it has no
    fractional part, however it is written.
    """
    records = transactions(spark, data_dir).select("seq", "value").dropDuplicates(["seq"])
    objects = records.select("seq", parse_payload("value").alias("payload")).where(is_object(F.col("payload")))
    fields = objects.lateralJoin(spark.tvf.variant_explode(F.col("payload").outer())).select("seq", F.col("key").alias("field"), "value")
    kind, text = F.schema_of_variant("value"), F.try_variant_get("value", "$", "string")
    number = F.try_variant_get("value", "$", "double")
    whole = F.when(kind.startswith("DECIMAL"), ~text.rlike(r"\.\d*[1-9]")).otherwise(number == F.rint(number))
    type_name = (F.when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean").when(kind == "VOID", "null")
                 .when(kind.startswith("ARRAY"), "array").when(kind.startswith("OBJECT"), "object")
                 .when((kind == "BIGINT") | whole, "integer").otherwise("decimal"))
    found = fields.groupBy("field", type_name.alias("type")).agg(
        F.count("*").alias("records"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
    present = found.groupBy("field").agg(F.sum("records").alias("present"))
    total = objects.agg(F.count("*").alias("objects"))  # one row
    return (found.join(present, "field").join(F.broadcast(total))
            .select("field", "type", "records", (F.col("objects") - F.col("present")).alias("missing"), "first_seq", "last_seq"))
