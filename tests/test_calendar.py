"""Exchange-clock dates and session slots from epoch milliseconds."""

import datetime as dt

from quotelens.functions import calendar as cal


def _ms(y, mo, d, h, mi, s=0):
    return int(dt.datetime(y, mo, d, h, mi, s, tzinfo=dt.timezone.utc).timestamp() * 1000)


def test_trade_date_turns_at_1600_utc(spark):
    times = [_ms(2025, 3, 3, 15, 59, 59), _ms(2025, 3, 3, 16, 0, 0), _ms(2025, 3, 3, 1, 30), -1]
    df = spark.createDataFrame([(t,) for t in times], "time long")
    got = [r.d for r in df.select(cal.trade_date("time").alias("d")).collect()]
    assert got == [dt.date(2025, 3, 3), dt.date(2025, 3, 4), dt.date(2025, 3, 3), dt.date(1970, 1, 1)]
    back = df.select(cal.trade_date_start_ms(cal.trade_date("time")).alias("s")).collect()
    assert back[1].s == _ms(2025, 3, 3, 16, 0)


def test_session_slots(spark):
    times = [_ms(2025, 3, 3, 1, 29, 59), _ms(2025, 3, 3, 1, 30), _ms(2025, 3, 3, 6, 59, 59)]
    df = spark.createDataFrame([(t,) for t in times], "time long")
    got = [r.s for r in df.select(cal.exchange_clock_slot("time", 30).alias("s")).collect()]
    assert got == ["09:00", "09:30", "14:30"]


def test_minute_start_floors_negative_times(spark):
    df = spark.createDataFrame([(-1,), (60_000,), (119_999,)], "time long")
    got = [r.m for r in df.select(cal.floor_ms("time", 60_000).alias("m")).collect()]
    assert got == [-60_000, 60_000, 60_000]
