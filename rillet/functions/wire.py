"""Wire encodings of keys and values: UTF-8 text and 8-byte big-endian longs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rillet.functions._util import as_col


def encode_utf8(col) -> Column:
    """Text to its UTF-8 bytes (the empty string gives zero bytes)."""
    return F.encode(as_col(col), "UTF-8")


def decode_utf8(col) -> Column:
    """UTF-8 bytes back to text."""
    return F.decode(as_col(col), "UTF-8")


def encode_long_be(col) -> Column:
    """A long as exactly 8 bytes, big-endian two's complement.

    ``hex`` of a negative long already prints its 16-digit two's complement, so padding
    positive values to 16 digits gives the fixed width.
    """
    return F.unhex(F.lpad(F.hex(as_col(col).cast("long")), 16, "0"))


def decode_long_be(col) -> Column:
    """8 big-endian two's-complement bytes back to a long."""
    return F.conv(F.hex(as_col(col)), 16, -10).cast("long")
