"""Parse and convert dates, local timestamps and instants, independent of the session time zone."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    expr,
    lit,
    replace,
    struct,
    substring,
    timestamp_seconds,
    trim,
    when,
)

from ferrylane.functions import ColumnOrName, as_column
from ferrylane.functions.text import matches

# Date formats used by the legacy shop and the payment import.
SHOP_DATE_FORMATS = ("YYYY-MM-DD", "DD.MM.YYYY")
PAYMENT_DATE_FORMATS = ("YYYY-MM-DD", "DD/MM/YYYY")

# A timestamp in the years 1900 to 2999 with a UTC offset of at most 14 hours.
OFFSET_TIMESTAMP_PATTERN = (
    r"(19|2\d)\d\d-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    r"(Z|[+-]((0\d|1[0-3]):[0-5]\d|14:00))"
)
_LOCAL_TIMESTAMP_LENGTH = len("YYYY-MM-DD HH:MM:SS")


def matches_date_format(value: ColumnOrName, formats: Sequence[str]) -> Column:
    """Check whether the text matches any format, even as an invalid date; null for null input."""
    return matches(value, "|".join(map(_date_format_to_regex, map(re.escape, formats))))


def parse_date(value: ColumnOrName, formats: Sequence[str]) -> Column:
    """Parse a date in one of the given formats, such as ``DD.MM.YYYY``; null if invalid.

    A plain cast is too lenient: it also accepts words, partial dates and the year 0.
    """
    candidates = []
    for fmt in formats:
        pattern = _date_format_to_regex(re.escape(fmt).replace("YYYY", "(?!0000)YYYY"))
        fields = [
            substring(value, fmt.index(f) + 1, len(f)) for f in ("YYYY", "MM", "DD")
        ]
        candidates.append(when(matches(value, pattern), concat_ws("-", *fields)))
    return coalesce(*candidates).try_cast("date")


def parse_shop_date(value: ColumnOrName) -> Column:
    """Parse a legacy shop date, ignoring leading and trailing spaces; null if invalid."""
    return parse_date(trim(value), SHOP_DATE_FORMATS)


def _date_format_to_regex(layout: str) -> str:
    return re.sub("[YMD]", r"\\d", layout)


def convert_timezone(local_ts: ColumnOrName, source_tz: str, target_tz: str) -> Column:
    """Convert a local timestamp from ``source_tz`` to ``target_tz``."""
    return F.convert_timezone(lit(source_tz), lit(target_tz), local_ts)


def utc_to_instant(utc_ts: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to an instant; a cast would use the session time zone."""
    since_epoch = utc_ts - lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_seconds(since_epoch.cast("decimal(20,6)"))


def parse_local_timestamp(value: ColumnOrName, tz: str) -> dict[str, Column]:
    """Resolve a local timestamp in ``tz`` to ``instant``, ``time_kind`` and ``offset_minutes``.

    A time in a DST overlap is ``ambiguous`` and resolves to its second occurrence, whereas Spark
    defaults to the first. A time in a DST gap is ``skipped`` and uses the pre-transition offset.
    """
    local_ts = as_column(value)
    one_day = expr("INTERVAL 1 DAY")
    default_utc = convert_timezone(local_ts, tz, "UTC")
    next_day_offset_utc = convert_timezone(local_ts + one_day, tz, "UTC") - one_day
    is_ambiguous = (next_day_offset_utc > default_utc) & (
        convert_timezone(next_day_offset_utc, "UTC", tz) == local_ts
    )
    exists = convert_timezone(default_utc, "UTC", tz) == local_ts
    utc_ts = when(is_ambiguous, next_day_offset_utc).otherwise(default_utc)
    return {
        "instant": utc_to_instant(utc_ts),
        "time_kind": when(is_ambiguous, "ambiguous")
        .when(exists, "normal")
        .when(~exists, "skipped"),
        "offset_minutes": (local_ts - utc_ts).cast("interval minute").cast("int"),
    }


def parse_offset_timestamp(value: ColumnOrName) -> Column:
    """Parse into a struct of ``utc`` (``timestamp_ntz``) and ``offset_minutes``; null if invalid.

    A timestamp without an offset is invalid because its time zone is unknown.
    """
    local_ts = substring(value, 1, _LOCAL_TIMESTAMP_LENGTH).try_cast("timestamp_ntz")
    offset_text = substring(value, _LOCAL_TIMESTAMP_LENGTH + 1, len("+HH:MM"))
    offset = replace(offset_text, lit("Z"), lit("+00:00")).try_cast(
        "interval hour to minute"
    )
    parsed = struct(
        (local_ts - offset).alias("utc"), offset.cast("int").alias("offset_minutes")
    )
    return when(matches(value, OFFSET_TIMESTAMP_PATTERN) & local_ts.isNotNull(), parsed)
