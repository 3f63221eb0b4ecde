"""Property tests: column expressions against plain Python on many generated
values, each property checked in one Spark job over a batch of examples."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.functions import expressions as X


def python_date(text):
    if text is None or not re.fullmatch(r"[0-9]{8}", text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y%m%d").date()
    except ValueError:
        return None


def python_ratio(n, d):
    if d == 0:
        return None
    return float(Decimal(repr(n / d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


dates = st.one_of(
    st.builds(lambda y, m, d: f"{y:04d}{m:02d}{d:02d}", st.integers(1900, 2100), st.integers(0, 13),
              st.integers(0, 32)),
    st.text(alphabet="0123456789 -/", min_size=0, max_size=10),
    st.none(),
)


@settings(max_examples=4, deadline=None)
@given(st.lists(dates, min_size=200, max_size=200))
def test_compact_dates_parse_like_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(X.parse_compact_date("v")).collect()]
    assert got == [python_date(v) for v in values]


@settings(max_examples=4, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 300_000), st.integers(0, 400_000)), min_size=300, max_size=300))
def test_ratios_round_half_up_on_the_shortest_decimal(spark, pairs):
    df = spark.createDataFrame([(str(n), str(d)) for n, d in pairs], "n string, d string")
    got = [r[0] for r in df.select(X.rounded_ratio("n", "d")).collect()]
    assert got == [python_ratio(n, d) for n, d in pairs]


@settings(max_examples=4, deadline=None)
@given(st.lists(st.one_of(st.none(), st.floats(-1e12, 1e12, allow_nan=False)), min_size=200, max_size=200))
def test_int_casts_truncate_toward_zero(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(X.to_int("v")).collect()]
    expected = [None if v is None or not (-2**31 <= int(v) < 2**31) else int(v) for v in values]
    assert got == expected
