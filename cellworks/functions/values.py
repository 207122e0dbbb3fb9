"""Conversions between cell values, strings, numbers and timestamps."""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_SEPARATOR = "_"
HOUR_MILLIS = 3_600_000
DAY_MILLIS = 24 * HOUR_MILLIS


def now_millis() -> int:
    """Return the current epoch milliseconds. Call once per write so task retries are consistent."""
    return time.time_ns() // 1_000_000


def floor_millis(timestamp: Column | str, period_millis: int) -> Column:
    """Truncate ``timestamp`` to the start of its UTC period, in epoch milliseconds."""
    millis = F.unix_millis(timestamp)
    return millis - F.pmod(millis, F.lit(period_millis))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp`` as yyyy-MM-dd, regardless of the session time zone."""
    epoch_days = (floor_millis(timestamp, DAY_MILLIS) / DAY_MILLIS).cast("int")
    return F.date_from_unix_date(epoch_days).cast("string")


def decode_utf8(value: Column) -> Column:
    """Decode UTF-8, replacing each maximal ill-formed subpart with U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def parse_integer(value: Column, max_digits: int = 18) -> Column:
    """Parse a plain ASCII decimal integer, returning null for invalid input."""
    text = value.cast("string")
    return F.when(text.rlike(rf"\A-?[0-9]{{1,{max_digits}}}\z"), text.try_cast("long"))


def index_key(
    values: Sequence[Column], row_key: Column, key_type: str = "string"
) -> Column:
    """Concatenate the values and the row key with underscores, without escaping.

    The key is null if any value is null, so an incomplete row cannot collide with a shorter key.
    """
    parts = [part for value in values for part in (value, F.lit(KEY_SEPARATOR))]
    return F.concat(*(part.cast(key_type) for part in [*parts, row_key]))


def format_row(row_key: Column, value: Column) -> Column:
    """Format a row as ``row = <key><TAB><value>``, with ``null`` for a missing value."""
    display_value = F.coalesce(decode_utf8(value), F.lit("null"))
    return F.concat(F.lit("row = "), decode_utf8(row_key), F.lit("\t"), display_value)


def escape_bytes(value: Column) -> Column:
    r"""Encode bytes as ASCII, escaping backslashes and non-printable bytes as ``\xNN``."""
    percent_encoded = F.regexp_replace(F.hex(value.cast("binary")), "..", "%$0")
    return F.url_decode(F.regexp_replace(percent_encoded, "%(?=[^2-7]|7F|5C)", r"\\x"))


def unescape_bytes(text: Column) -> Column:
    """Decode the output of ``escape_bytes`` back to bytes."""
    segments = F.regexp_extract_all(text, F.lit(r"(?:\\x..)++|[^\\]++"), 0)
    hex_segments = F.transform(
        segments,
        lambda part: F.when(
            part.startswith("\\"), F.replace(part, F.lit("\\x"))
        ).otherwise(F.hex(part)),
    )
    return F.unhex(F.array_join(hex_segments, ""))


def in_sample(key_col: str, fraction: float, seed: int = 0) -> Column:
    """Return a predicate that deterministically samples a ``fraction`` of keys by hash."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"A share lies between 0 and 1, not at {fraction}")
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key_col), 2) < int(
        fraction * 2**62
    )


def required(value: Column, message: Column | str) -> Column:
    """Return ``value``, failing the job with ``message`` if it is null."""
    return F.coalesce(value, F.raise_error(F.lit(message)))
