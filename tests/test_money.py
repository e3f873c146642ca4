"""Exact half-up rounding of means and ratios against Python decimals."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from tidemark.functions import half_up_quotient, mean_amount


def _expected(num: int, den: int, places: int) -> float:
    q = Decimal(num) / Decimal(den)
    return float(q.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


@settings(max_examples=1, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(-(10**15), 10**15), st.integers(-(10**9), 10**9).filter(bool)),
        min_size=200,
        max_size=200,
    )
)
def test_half_up_quotient_matches_decimal(spark, pairs):
    pairs = pairs + [(5, 10), (-5, 10), (1, 8), (2516263944, 3183226572), (0, 7), (1, 3)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = df.select(
        half_up_quotient("n", "d", 4).alias("r4"), mean_amount("n", "d").alias("m")
    ).collect()
    for (n, d), row in zip(pairs, got):
        assert row["r4"] == _expected(n, d, 4)
        assert row["m"] == _expected(n, d, 0) / 100.0


def test_zero_denominator_is_null(spark):
    row = spark.createDataFrame([(5, 0)], "n long, d long").select(
        half_up_quotient("n", "d", 2)
    ).first()
    assert row[0] is None
