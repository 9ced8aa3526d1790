"""Field-level expressions: strict number and time parsing, store keys, money.

Time arithmetic goes through Unix seconds so results do not depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Producer order time: four-digit year, two-digit fields, one space.
ORDER_TIME_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
ORDER_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# A plain decimal integer, as ids are written in the catalog and payloads.
INTEGER_REGEX = r"^[+-]?[0-9]+$"

SECONDS_PER_DAY = 86400


def int_value(text: Column) -> Column:
    """Integer value of a plain decimal integer text ('007' gives 7), else NULL."""
    return F.when(text.rlike(INTEGER_REGEX), text.try_cast("int"))


def order_time(text: Column) -> Column:
    """OrderDate text read exactly as yyyy-MM-dd HH:mm:ss in UTC, else NULL."""
    return F.when(
        text.rlike(ORDER_TIME_REGEX),
        F.try_to_timestamp(F.concat(text, F.lit("+00:00")),
                           F.lit(ORDER_TIME_FORMAT + "XXX")),
    )


def floor_seconds(ts: Column, seconds: int) -> Column:
    """Timestamp rounded down to a multiple of ``seconds`` since the epoch."""
    return F.timestamp_seconds(
        F.floor(F.unix_seconds(ts) / F.lit(seconds)) * F.lit(seconds))


def utc_day(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(ts) / F.lit(SECONDS_PER_DAY)).cast("int"))


def utc_hour_of_day(ts: Column) -> Column:
    """Hour of day (0-23) of a timestamp in UTC."""
    return F.pmod(F.floor(F.unix_seconds(ts) / F.lit(3600)), F.lit(24)).cast("int")


def iso_weekday(day: Column) -> Column:
    """1 for Monday to 7 for Sunday."""
    return (F.weekday(day) + 1).cast("int")


def week_start(day: Column) -> Column:
    """The Monday on or before the day."""
    return F.date_sub(day, F.weekday(day))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def store_global_id(country: Column, store_id: Column) -> Column:
    """Cross-country store key: first three characters of the country, '-',
    store number ('India', 7 gives 'Ind-7').  NULL if either is NULL."""
    return F.concat(F.substring(country, 1, 3), F.lit("-"), store_id.cast("string"))


def line_total(quantity: Column, unit_price: Column) -> Column:
    """Quantity times unit price, rounded half-even to 2 places."""
    return F.bround(quantity.cast("double") * unit_price.cast("double"), 2)
