"""Column expressions used by the operators; each is a built-in Spark expression."""

from rillet.functions.datetime import (EPOCH_INSTANT_TEXT, format_iso_instant, format_iso_local,
                                       parse_iso_local, utc_wall_clock)
from rillet.functions.json import (amount_and_malformed, encode_object, field, is_object,
                                   lenient_long, parse_payload, reject_reason, string_field)
from rillet.functions.text import (concat_values, default_if_null, lowercase, prefix_value,
                                   split_first, split_keep_leading, utf8_length)
from rillet.functions.wire import decode_long_be, decode_utf8, encode_long_be, encode_utf8

__all__ = [
    "EPOCH_INSTANT_TEXT", "amount_and_malformed", "concat_values", "decode_long_be",
    "decode_utf8", "default_if_null", "encode_long_be", "encode_object", "encode_utf8",
    "field", "format_iso_instant", "format_iso_local", "is_object", "lenient_long",
    "lowercase", "parse_iso_local", "parse_payload", "prefix_value", "reject_reason",
    "split_first", "split_keep_leading", "string_field", "utc_wall_clock", "utf8_length",
]
