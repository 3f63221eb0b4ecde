"""Generic operators on small rows built here (made up for the test), and
plan properties of the staging job."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starmart.operators.relational import (
    assert_unique_key,
    cast_columns_to_int,
    filter_equals,
    forward_fill,
    latest_per_key,
    select_columns,
    with_position,
)
from starmart.plans import jobs
from tests.conftest import data_root


def test_forward_fill_across_buckets(spark):
    rows = [(i, "a" if i == 3 else ("b" if i == 11 else None)) for i in range(1, 16)]
    df = spark.createDataFrame(rows, "n bigint, v string")
    got = dict(tuple(r) for r in forward_fill(df, "n", "v", "f", bucket_width=4).select("n", "f").collect())
    expected = {i: (None if i < 3 else ("a" if i < 11 else "b")) for i in range(1, 16)}
    assert got == expected
    before = dict(tuple(r) for r in
                  forward_fill(df, "n", "v", "f", include_current=False, bucket_width=4).select("n", "f").collect())
    assert before[3] is None and before[4] == "a" and before[11] == "a" and before[12] == "b"


def test_latest_per_key_collapses_copies_and_resends(spark):
    t = dt.datetime(2016, 4, 1)
    rows = [(1.0, t, 30), (1.0, t, 30), (1.0, t + dt.timedelta(days=1), 31), (2.0, t, None), (2.0, t, None)]
    df = spark.createDataFrame(rows, "cicid double, landed_at timestamp_ntz, age int")
    got = sorted(tuple(r) for r in latest_per_key(df, ["cicid"], "landed_at").collect())
    assert got == [(1.0, t + dt.timedelta(days=1), 31), (2.0, t, None)]
    assert latest_per_key(df, ["cicid"], "landed_at").columns == df.columns


def test_with_position_numbers_rows_with_columns_outside_the_order(spark):
    n = 3_000_000
    df = spark.range(n).select((F.col("id") * 7919 % n).alias("k"), F.sha2(F.col("id").cast("string"), 256).alias("other"))
    out = with_position(df, [F.col("k")])
    assert out.filter("position != k + 1 or length(other) != 64").count() == 0
    assert out.count() == n


def test_assert_unique_key(spark):
    ok = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    assert sorted(tuple(r) for r in assert_unique_key(ok, ["k"], "t").collect()) == [("a", 1), ("b", 2)]
    bad = spark.createDataFrame([("a", 1), ("a", 2)], "k string, v int")
    try:
        assert_unique_key(bad, ["k"], "t").collect()
    except Exception as e:
        assert "key repeated" in str(e)
    else:
        raise AssertionError("a repeated key must fail")


def test_staging_plan_is_native_and_broadcasts_code_lists(spark):
    staged = jobs.Inputs(spark, data_root("sf0.001")).staged_arrivals
    plan = staged._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    # Only the columns staging needs are read from the raw table.
    scan = [line for line in plan.splitlines() if "arrival_records" in line][0]
    assert "landed_at" not in scan and "visapost" not in scan


def test_day_filter_reaches_the_raw_scan(spark):
    plan = jobs.destinations_by_origin(spark, data_root("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(dtadfile,20160430)" in plan


def test_select_cast_and_filter_helpers(spark):
    # Made-up rows with a column spelled in upper case, as some raw exports do.
    df = spark.createDataFrame([(25.9, "a", "x"), (-3.6, "b", None)], "I94BIR double, k string, s string")
    picked = select_columns(df, ["i94bir", "k"])
    assert picked.columns == ["i94bir", "k"]
    assert [r[0] for r in cast_columns_to_int(picked, ["i94bir"]).collect()] == [25, -3]
    assert filter_equals(df, {"k": "a", "s": "x"}).count() == 1
    assert filter_equals(df, {"s": None}).count() == 0


def test_fact_is_aggregated_before_joining_the_person_dimension(spark):
    df = jobs.origins_by_mode_reason(spark, data_root("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    join = next(i for i, l in enumerate(lines) if "HashJoin" in l or "SortMergeJoin" in l)
    below = "\n".join(lines[join + 1:])
    # The fact side reaches the join as an aggregate keyed by person_id, mode and reason.
    assert "HashAggregate(keys=[person_id" in below
