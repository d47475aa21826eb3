"""Date parts and calendar flags."""

from __future__ import annotations

import math
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.functions.numeric import as_column, snap_to_zero

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# Maps each state with SNAP (food benefit) days to the calendar column that flags them.
BENEFIT_FLAGS = {"CA": "snap_ca", "TX": "snap_tx", "WI": "snap_wi"}

# Partition column for stored tables.
PERIOD = "period"


def date_parts(date: Column | str = "date") -> dict[str, Column]:
    """Return date parts (Monday is 0) and 0/1 flags for weekend, month start and month end."""
    return {
        "dayofweek": F.weekday(date),
        "dayofmonth": F.dayofmonth(date),
        "dayofyear": F.dayofyear(date),
        "weekofyear": F.weekofyear(date),
        "is_weekend": (F.weekday(date) >= 5).cast("int"),
        "is_month_start": (F.dayofmonth(date) == 1).cast("int"),
        "is_month_end": (F.last_day(date) == as_column(date)).cast("int"),
    }


def cyclical_encoding(name: str, position: Column, period: int) -> dict[str, Column]:
    """Encode ``position`` as ``<name>_sin`` and ``<name>_cos`` so that the cycle wraps around continuously."""
    angle = 2 * math.pi * position / period
    return {
        f"{name}_sin": snap_to_zero(F.sin(angle), 1e-12),
        f"{name}_cos": snap_to_zero(F.cos(angle), 1e-12),
    }


def event_name() -> Column:
    """Return the event name, or null. Calendars represent "no event" as null or an empty string."""
    return F.nullif(F.col("event_name_1"), F.lit(""))


def benefit_flag(available_columns: Collection[str]) -> Column:
    """Return the SNAP flag for the row's state, or 0 if the flag is unavailable or null."""
    flags = [
        F.when(F.col("state_id") == state, F.col(flag_column))
        for state, flag_column in BENEFIT_FLAGS.items()
        if flag_column in map(str.lower, available_columns)
    ]
    return F.coalesce(*flags, F.lit(0))


def day_block() -> Column:
    """Return the index of the 64-day block containing ``date``. Used with ``day_bit`` to build date bitmaps."""
    return F.shiftright(F.unix_date("date"), 6)


def day_bit() -> Column:
    """Return the bitmask for ``date`` within its ``day_block``."""
    return F.expr("shiftleft(1L, unix_date(date) & 63)")


def price_week(date: Column | str = "date") -> Column:
    """Return the week key of the prices table: calendar year * 100 + ISO week."""
    return F.year(date) * 100 + F.weekofyear(date)


def quarter_key(date: Column | str = "date") -> Column:
    """Return the year and quarter as a sortable integer, such as 20231, or 0 if the date is null."""
    return F.zeroifnull(F.year(date) * 10 + F.quarter(date))
