"""Text column expressions: case folding, tokenizing and value joiners.

All are built-in Spark expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rillet.functions._util import as_col


def lowercase(col) -> Column:
    """Lower-case with locale-independent Unicode rules.

    Spark's ``lower`` applies the full Unicode mapping: dotted capital I becomes ``i``
    followed by U+0307, title-case digraphs map to their small form, and characters
    without a lower case stay as they are.
    """
    return F.lower(as_col(col))


def _quoted_regex(sep: str) -> str:
    """A Java regex matching ``sep`` literally."""
    return "\\Q" + sep + "\\E"


def split_keep_leading(col, sep: str = " ") -> Column:
    """Split on the literal ``sep`` the way a JVM ``String.split`` does.

    Leading and inner empty tokens are kept and trailing empty tokens are dropped.
    An empty string gives ``[""]``; a string made only of separators gives ``[]``.
    Null stays null. Only ``sep`` separates: tabs, newlines and other spaces stay
    inside tokens.
    """
    c = as_col(col)
    trimmed = F.rtrim(c, F.lit(sep))
    return (F.when(c == F.lit(""), F.array(F.lit("")))
            .when(trimmed == F.lit(""), F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, _quoted_regex(sep), -1)))


def split_first(col, sep: str) -> tuple[Column, Column]:
    """Split at the first ``sep``: (text before, text after). Both are null without ``sep``."""
    c = as_col(col)
    idx = F.instr(c, sep)
    has = idx > 0
    before = F.when(has, F.substring(c, F.lit(1), idx - 1))
    after = F.when(has, F.substr(c, idx + F.lit(len(sep))))
    return before, after


def prefix_value(col, prefix: str) -> Column:
    """Prepend a fixed text, e.g. ``filtered: ``."""
    return F.concat(F.lit(prefix), as_col(col))


def concat_values(left, right, sep: str = "-") -> Column:
    """``left + sep + right``; null when either side is null (unlike ``concat_ws``)."""
    return F.concat(as_col(left), F.lit(sep), as_col(right))


def default_if_null(col, default: str = "empty") -> Column:
    """Substitute a fixed text for null."""
    return F.coalesce(as_col(col), F.lit(default))


def utf8_length(col) -> Column:
    """Byte length of the UTF-8 encoding; 0 for null."""
    return F.coalesce(F.octet_length(as_col(col)), F.lit(0)).cast("long")
