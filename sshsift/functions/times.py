"""Time arithmetic in epoch microseconds, independent of the session time zone."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    date_from_unix_date,
    date_sub,
    lit,
    lpad,
    pmod,
    replace,
    substring_index,
    timestamp_add,
    timestamp_micros,
    unix_micros,
    weekday,
    when,
)

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY
# Exceeds any interval between log timestamps, but can be added to one without overflow.
FOREVER = 20_000 * 365 * DAY
_EPOCH = date(1970, 1, 1).toordinal()


def micros(time: Column | str = "event_time") -> Column:
    return unix_micros(time)


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Divide using exact integer arithmetic, rounding towards negative infinity."""
    divisor = lit(divisor)
    return call_function("div", value - pmod(value, divisor), divisor)


def time_bucket(width: Column | int, time: Column | str = "event_time") -> Column:
    """Return the index of the epoch-aligned bucket of `width` microseconds containing `time`."""
    return floor_div(micros(time), width)


def merge_spans(spans: Iterable[tuple[int, int]], gap: int) -> list[tuple[int, int]]:
    """Sort the (start, end) spans and merge those that are at most `gap` apart."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start - merged[-1][1] <= gap:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def overlaps_spans(
    time: Column, spans: Sequence[tuple[int, int]], until: Column | None = None
) -> Column:
    """Check whether `time`, or the interval [time, until], overlaps any (start, end) span.

    The predicate can be pushed down to Parquet, which uses statistics to skip non-matching data.
    """
    if len(spans) > 1:
        mid = len(spans) // 2
        return overlaps_spans(time, spans[:mid], until) | overlaps_spans(
            time, spans[mid:], until
        )
    if not spans:
        return lit(False)
    start, end = (timestamp_micros(lit(bound)) for bound in spans[0])
    return ((time if until is None else until) >= start) & (time <= end)


def on_dates(dates: Iterable[date], time: str = "event_time") -> Column:
    """Check whether `time` falls on one of the UTC dates. Supports predicate pushdown."""
    day_starts = ((day.toordinal() - _EPOCH) * DAY for day in dates)
    return overlaps_spans(
        col(time),
        merge_spans(((start, start + DAY - 1) for start in day_starts), gap=1),
    )


def dates_in_spans(spans: Iterable[tuple[int, int]]) -> list[date]:
    """Return the sorted UTC dates that overlap the (start, end) spans."""
    ordinals = {
        _EPOCH + day
        for start, end in spans
        for day in range(start // DAY, end // DAY + 1)
    }
    return [
        date.fromordinal(day)
        for day in sorted(ordinals)
        if 1 <= day <= date.max.toordinal()
    ]


def utc_date(time: Column | str = "event_time") -> Column:
    return date_from_unix_date(time_bucket(DAY, time).cast("int"))


def utc_week_start(time: Column | str) -> Column:
    """Return the Monday of the UTC week containing `time`."""
    date = utc_date(time)
    return date_sub(date, weekday(date))


def format_iso_timestamp(time: Column | str, offset_minutes: Column) -> Column:
    """Format a timestamp as ISO 8601 at the given UTC offset, with microseconds if non-zero."""
    local_micros = micros(time) + offset_minutes.cast("long") * MINUTE
    local_time = timestamp_add(
        "MICROSECOND", local_micros, lit("1970-01-01").cast("timestamp_ntz")
    )
    fraction = pmod(local_micros, lit(SECOND))
    return concat(
        replace(substring_index(local_time.cast("string"), ".", 1), lit(" "), lit("T")),
        when(fraction == 0, "").otherwise(concat(lit("."), _zero_pad(fraction, 6))),
        when(offset_minutes < 0, "-").otherwise("+"),
        _zero_pad(floor_div(F.abs(offset_minutes), 60), 2),
        lit(":"),
        _zero_pad(F.abs(offset_minutes) % 60, 2),
    )


def _zero_pad(number: Column, width: int) -> Column:
    return lpad(number.cast("string"), width, "0")
