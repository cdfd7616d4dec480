"""Order-book factors on hand-built books, plus laws checked on generated books."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quotelens.functions import factors as fx
from quotelens.operators import ticks as tk

SCHEMA = "case string, askPrice array<double>, bidPrice array<double>, askVol array<bigint>, bidVol array<bigint>"
AP, BP = [11.0, 12.0], [10.0, 9.0]
CASES = [
    # case, askVol, bidVol, total_ask, total_bid, OBI, MicroPrice
    ("balanced", [100, 100], [100, 100], 200, 200, 0.0, 10.5),
    ("ask_heavy", [300, 300], [100, 100], 600, 200, 0.5, 10.25),
    ("bids_only", [0, 0], [50, 50], 0, 100, -1.0, 11.0),
    ("zero_book", [0, 0], [0, 0], 0, 0, None, None),
    ("zero_best_level", [0, 30], [0, 10], 30, 10, 0.5, None),
    ("empty_ladder", [], [10, 10], 0, 20, -1.0, None),
    ("null_level", [10, None], [10, 10], None, 20, None, 10.5),
    ("null_ladder", None, [10, 10], None, 20, None, None),
    ("past_int32", [2147483647, 1], [0, 0], 2147483648, 0, 1.0, 10.0),
]


@pytest.fixture(scope="module")
def books(spark):
    rows = [(c[0], AP, BP, c[1], c[2]) for c in CASES]
    return fx.with_factors(spark.createDataFrame(rows, SCHEMA))


@pytest.mark.parametrize("case", CASES, ids=[c[0] for c in CASES])
def test_factor_table(books, case):
    row = books.where(F.col("case") == case[0]).first()
    assert row["total_askVol"] == case[3]
    assert row["total_bidVol"] == case[4]
    assert row["OBI"] == case[5]
    assert row["MicroPrice"] == case[6]


def test_valid_price_drops_zero_negative_null_nan(spark):
    df = spark.createDataFrame([(1, 1.5), (2, 0.0), (3, -1.0), (4, None), (5, float("nan")), (6, 1e-9)],
                               "k int, lastPrice double")
    assert sorted(r.k for r in df.where(fx.valid_price()).collect()) == [1, 6]


def test_signal_thresholds(spark):
    df = spark.createDataFrame([(-0.5,), (-0.3,), (0.0,), (0.3,), (0.31,), (None,)], "OBI double")
    got = [r.s for r in df.select(fx.imbalance_signal("OBI", -0.3, 0.3).alias("s")).collect()]
    assert got == ["BUY", "HOLD", "HOLD", "HOLD", "SELL", "HOLD"]


def test_overlapping_thresholds_rejected_before_reading(spark):
    with pytest.raises(ValueError):
        fx.imbalance_signal("OBI", 0.5, 0.2)
    with pytest.raises(ValueError):
        tk.factor_signals(spark.range(0), 0.3, 0.3)


sizes = st.lists(st.integers(min_value=0, max_value=10**12), min_size=1, max_size=6)


@settings(max_examples=40, deadline=None)
@given(ask=sizes, bid=sizes, ap=st.floats(1, 1000), spread=st.floats(0.01, 10))
def test_laws(spark, ask, bid, ap, spread):
    bp = ap - spread
    df = spark.createDataFrame([([ap], [bp], ask, bid), ([ap], [bp], bid, ask)], SCHEMA.split(", ", 1)[1])
    r1, r2 = fx.with_factors(df).collect()
    if r1.OBI is None:
        assert sum(ask) + sum(bid) == 0
        return
    assert -1.0 <= r1.OBI <= 1.0
    assert math.isclose(r1.OBI, -r2.OBI, abs_tol=1e-12)
    if ask[0] > 0 and bid[0] > 0:
        assert bp - 1e-9 <= r1.MicroPrice <= ap + 1e-9


def test_ladders_beyond_64_bits_give_null_instead_of_failing(spark):
    huge = spark.createDataFrame([([2**62, 2**62], [1]), ([2**62], [2**62])], "askVol array<bigint>, bidVol array<bigint>")
    found = huge.select(fx.ladder_total("askVol").alias("total"), fx.obi_of_ladders().alias("obi")).collect()
    assert [tuple(r) for r in found] == [(None, None), (2**62, None)]
