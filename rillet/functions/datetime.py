"""ISO-8601 date-time text: strict parsing and the JVM's shortest rendering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rillet.functions._util import as_col

#: Shape of ISO local date-time text: yyyy-MM-ddTHH:mm, optionally :ss and then
#: optionally a 1 to 9 digit fraction. ``\z`` anchors at the very end of the text.
ISO_LOCAL_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?\z"


def parse_iso_local(text) -> Column:
    """Parse ISO local date-time text strictly into TIMESTAMP_NTZ.

    Anything but the exact shape gives null: a bare date, a trailing zone, a space for
    ``T``, surrounding spaces. The cast then rejects impossible calendar values
    (2026-02-30, hour 24, second 60) and keeps six fraction digits.
    """
    t = as_col(text)
    return F.when(t.rlike(ISO_LOCAL_SHAPE), t.try_cast("timestamp_ntz"))


def utc_wall_clock(ts) -> Column:
    """The UTC wall-clock time of a TIMESTAMP (an instant), as TIMESTAMP_NTZ."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"),
                              as_col(ts).cast("timestamp_ntz"))


def _fraction(ntz: Column) -> Column:
    micros = F.date_format(ntz, "SSSSSS").cast("int")
    return (F.when(micros == 0, F.lit(""))
            .when(micros % 1000 == 0, F.concat(F.lit("."), F.date_format(ntz, "SSS")))
            .otherwise(F.concat(F.lit("."), F.date_format(ntz, "SSSSSS"))))


def format_iso_local(ntz) -> Column:
    """Render TIMESTAMP_NTZ as a JVM ``LocalDateTime`` prints it.

    yyyy-MM-ddTHH:mm, then :ss unless seconds and fraction are both zero, then the
    shortest exact 3- or 6-digit fraction when it is not zero.
    """
    t = as_col(ntz)
    micros = F.date_format(t, "SSSSSS").cast("int")
    seconds = (F.when((F.second(t) == 0) & (micros == 0), F.lit(""))
               .otherwise(F.concat(F.lit(":"), F.date_format(t, "ss"))))
    return F.concat(F.date_format(t, "yyyy-MM-dd'T'HH:mm"), seconds, _fraction(t))


def format_iso_instant(ts) -> Column:
    """Render a TIMESTAMP as a JVM ``Instant`` prints it: UTC, seconds always, ``Z``."""
    t = utc_wall_clock(ts)
    return F.concat(F.date_format(t, "yyyy-MM-dd'T'HH:mm:ss"), _fraction(t), F.lit("Z"))


#: Text of the epoch instant, used where a balance document carries a fixed time.
EPOCH_INSTANT_TEXT = "1970-01-01T00:00:00Z"
