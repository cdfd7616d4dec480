"""Exchange-calendar expressions over epoch-millisecond times.

All are plain arithmetic on the long ``time`` column, so they do not depend on the
session time zone and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotelens.config import EXCHANGE_UTC_OFFSET_MS

DAY_MS = 86_400_000
MINUTE_MS = 60_000
# Epoch ms of 0001-01-02 and 9999-12-31 (UTC): the days that dates and timestamps can hold in every time zone.
FIRST_MS, LAST_MS = -62_135_510_400_000, 253_402_214_400_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def on_calendar(time_ms: str | Column) -> Column:
    """An epoch-ms time, or NULL where it lies outside the years 1 to 9999 (a time in another unit, say)."""
    t = _col(time_ms)
    return F.when(t.between(FIRST_MS, LAST_MS), t)


def exchange_day_number(time_ms: str | Column) -> Column:
    """Days since 1970-01-01 on the exchange clock (UTC+8); NULL for a time off the calendar."""
    return F.floor((on_calendar(time_ms) + F.lit(EXCHANGE_UTC_OFFSET_MS)) / F.lit(DAY_MS)).cast("int")


def trade_date(time_ms: str | Column) -> Column:
    """Calendar date of an epoch-ms time on the UTC+8 exchange clock."""
    return F.date_from_unix_date(exchange_day_number(time_ms))


def trade_date_start_ms(d: str | Column) -> Column:
    """Epoch ms of 00:00 on the exchange clock of a trade date."""
    return F.unix_date(_col(d)).cast("long") * F.lit(DAY_MS) - F.lit(EXCHANGE_UTC_OFFSET_MS)


def floor_ms(time_ms: str | Column, step_ms: int) -> Column:
    """Epoch ms floored to a multiple of ``step_ms``."""
    t = _col(time_ms)
    return t - F.pmod(t, F.lit(step_ms))


def minute_start(time_ms: str | Column, step_ms: int = MINUTE_MS) -> Column:
    """The UTC minute (or longer step) of an epoch-ms time, as a timestamp; NULL for a time off the calendar."""
    return F.timestamp_millis(floor_ms(on_calendar(time_ms), step_ms))


def date_key(yyyymmdd: str) -> str:
    """'20250310' -> '2025-03-10'."""
    s = str(yyyymmdd)
    return f"{s[0:4]}-{s[4:6]}-{s[6:8]}"


def exchange_clock_slot(time_ms: str | Column, minutes: int) -> Column:
    """Exchange-clock time of day floored to ``minutes``, as 'HH:mm'."""
    local_ms = F.pmod(_col(time_ms) + F.lit(EXCHANGE_UTC_OFFSET_MS), F.lit(DAY_MS))
    slot_min = F.floor(local_ms / F.lit(MINUTE_MS * minutes)).cast("int") * minutes
    return F.format_string("%02d:%02d", F.floor(slot_min / 60).cast("int"), F.pmod(slot_min, F.lit(60)))
