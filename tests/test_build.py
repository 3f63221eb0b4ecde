"""Stored star builds: the full rebuild, the quality gate, and daily loads
that must equal a full rebuild even when a day is loaded twice."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from starmart.plans import build, jobs, star
from starmart.sources.files import new_run_dir
from tests.conftest import data_root, duckdb_rows, normalised


def rows(df):
    return normalised(tuple(r) for r in df.collect())


def test_build_star_writes_tables_and_counts(spark):
    root = data_root("sf0.01")
    sizes = {r["table_name"]: r["total"] for r in jobs.build_star(spark, root).collect()}
    inp = jobs.Inputs(spark, root)
    expected = {
        "staged_arrivals": inp.staged_arrivals.count(), "staged_cities": inp.staged_cities.count(),
        "staged_airports": inp.staged_airports.count(),
        **{name: inp.star[name].count() for name in star.STAR_TABLES},
    }
    assert sizes == expected
    # The star is exposed to SQL by name.
    assert spark.sql("SELECT count(*) FROM immigration").first()[0] == expected["immigration"]


def test_fact_is_partitioned_by_arrival_date(spark):
    root = data_root("sf0.001")
    inp = jobs.Inputs(spark, root)
    out = new_run_dir(spark, "partitioned_star")
    build.build_star_tables(spark, inp.arrival_records, inp.code_labels, inp.raw("city_demographics"),
                            inp.raw("airport_codes"), out)
    fact = build.read_star(spark, out)["immigration"]
    plan = fact.filter(F.col("arrival_date") == F.lit("2016-04-30").cast("date"))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PartitionFilters: [isnotnull(arrival_date" in plan


def test_incremental_loads_equal_full_rebuild(spark):
    root = data_root("odd")
    inp = jobs.Inputs(spark, root)
    out = new_run_dir(spark, "incremental")
    days = build.landing_days(inp.arrival_records)
    args = (spark, inp.arrival_records, inp.code_labels, inp.raw("city_demographics"), inp.raw("airport_codes"), out)
    build.load_days(*args, days)
    # Load two days again, out of order: nothing may change.
    loaded = build.load_days(*args, [days[len(days) // 2], days[0]])
    for name in ("person", "destination", "flight", "airport"):
        assert rows(loaded[name]) == rows(inp.star[name]), name
    assert rows(loaded["immigration"]) == rows(inp.star["immigration"])


def test_incremental_query_returns_full_fact(spark):
    root = data_root("sf0.001")
    _, expected = duckdb_rows(root, star.FACT_IMMIGRATION_SQL)
    assert rows(jobs.incremental_daily_load(spark, root)) == normalised(expected)
