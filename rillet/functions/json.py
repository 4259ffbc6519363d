"""JSON payload expressions: lenient field reads, validation and compact encoding.

Payloads are parsed once into Spark's VARIANT type (``try_parse_json``), which keeps
numbers as exact decimals and distinguishes a JSON null from a missing field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rillet.functions._util import as_col


def parse_payload(value) -> Column:
    """Parse JSON text into a VARIANT; null when the text is null or not valid JSON.

    The parser ignores text after a complete value, so the text is read as the only element
    of an array: anything after it makes the array invalid or longer. Text with a bracket of
    its own could still close that array, and must also be valid as a field.
    """
    text = as_col(value)
    array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    as_field = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    alone = F.try_variant_get(array, "$[1]", "variant").isNull() & (~F.contains(text, F.lit("]")) | as_field.isNotNull())
    return F.when(alone, F.try_variant_get(array, "$[0]", "variant"))


def field(payload: Column, name: str) -> Column:
    """A top-level field as VARIANT. SQL null when the payload is not an object or lacks
    the field; a JSON null field is a VARIANT null, which is not SQL null."""
    return F.try_variant_get(payload, f"$.{name}", "variant")


def is_object(payload: Column) -> Column:
    """True when the parsed payload is a JSON object."""
    return F.schema_of_variant(payload).startswith("OBJECT")


def string_field(payload: Column, name: str) -> Column:
    """A top-level field that is a JSON string, as text; null for any other type."""
    f = field(payload, name)
    return F.when(F.schema_of_variant(f) == F.lit("STRING"),
                  F.try_variant_get(f, "$", "string"))


def lenient_long(field_value: Column) -> Column:
    """Read a VARIANT leniently as a long, the way a JSON tree's ``asLong`` does.

    Numbers are truncated toward zero (7.9 gives 7, -3.5 gives -3, 5e2 gives 500);
    strings holding a number are read the same way ('7.9' gives 7, '1e3' gives 1000);
    true is 1 and false 0; JSON null, other text, arrays and objects give 0. A value
    that cannot fit a long also gives 0. SQL null in gives SQL null out.
    """
    direct = F.try_variant_get(field_value, "$", "bigint")
    as_text = F.try_variant_get(field_value, "$", "string")
    whole = F.regexp_replace(as_text, r"^(\s*[+-]?[0-9]+)[.][0-9]*\s*$", "$1")  # a decimal would round
    via_decimal = whole.try_cast("decimal(38,18)").try_cast("bigint")
    # Most fields are numbers: the first form then suffices, and the payload is parsed only once.
    return F.coalesce(direct, via_decimal, F.when(field_value.isNotNull(), F.lit(0).cast("bigint")))


def amount_and_malformed(value, amount_field: str = "amount") -> tuple[Column, Column]:
    """Lenient integer amount of a transaction payload and whether the payload is malformed.

    Malformed means: null, not valid JSON, not an object, or no ``amount`` field. The
    amount is null exactly when the payload is malformed.
    """
    f = field(parse_payload(value), amount_field)
    return lenient_long(f), f.isNull()


def reject_reason(key, value, amount_field: str = "amount") -> Column:
    """Why a transaction record cannot be aggregated, or null when it can.

    The first matching reason wins: ``null_key``, ``bad_json`` (null, unparsable or not an
    object) and ``missing_amount``. A JSON null or non-numeric amount is not a rejection.
    """
    payload = parse_payload(value)
    return (F.when(as_col(key).isNull(), F.lit("null_key"))
            .when(field(payload, amount_field).isNotNull(), F.lit(None).cast("string"))
            .when(payload.isNull(), F.lit("bad_json"))
            .when(is_object(payload), F.lit("missing_amount"))
            .otherwise(F.lit("bad_json")))


def encode_object(**fields: Column) -> Column:
    """Compact JSON object text with the fields in the given order, e.g. ``{"a":1,"b":"x"}``."""
    return F.to_json(F.struct(*[as_col(c).alias(n) for n, c in fields.items()]))
