"""Profiles against brute-force counts, and approximate answers against
their stated error bounds computed exactly here."""

from __future__ import annotations

import math

import duckdb
import pytest
from pyspark.sql import functions as F

from starmart.plans import jobs
from starmart.plans.records import LATEST_RECORDS_SQL
from starmart.plans.star import STAR_CTES
from tests.conftest import data_root, duckdb_rows, normalised

SCALES = ["sf0.01", "odd"]


def raw_frame(root):
    return duckdb.sql(f"SELECT * FROM '{root}/arrival_records.parquet'").df()


@pytest.mark.parametrize("scale", SCALES)
def test_null_profile(spark, scale):
    root = data_root(scale)
    pdf = raw_frame(root)
    got = {r["column_name"]: (r["null_count"], r["total"]) for r in jobs.null_profile(spark, root).collect()}
    nulls = duckdb.sql(
        "SELECT " + ", ".join(f'count(*) - count("{c}")' for c in pdf.columns)
        + f" FROM '{root}/arrival_records.parquet'").fetchall()[0]
    assert got == {c: (n, len(pdf)) for c, n in zip(pdf.columns, nulls)}


@pytest.mark.parametrize("scale", SCALES)
def test_uniqueness_profile(spark, scale):
    root = data_root(scale)
    cols = [d[0] for d in duckdb.sql(f"DESCRIBE SELECT * FROM '{root}/arrival_records.parquet'").fetchall()]
    expected = {}
    for c in cols:
        n, rows = duckdb.sql(f'SELECT count(DISTINCT "{c}") + max(CASE WHEN "{c}" IS NULL THEN 1 ELSE 0 END), '
                             f"count(*) FROM '{root}/arrival_records.parquet'").fetchall()[0]
        expected[c] = (n, rows, n == rows)
    got = {r[0]: (r[1], r[2], r[3]) for r in jobs.uniqueness_profile(spark, root).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", SCALES)
def test_numeric_profile(spark, scale):
    root = data_root(scale)
    cols = jobs.RAW_NUMERIC_COLUMNS
    sql = " UNION ALL ".join(
        f"SELECT '{c}', count(\"{c}\"), min(\"{c}\"), max(\"{c}\"), avg(\"{c}\") FROM arrival_records" for c in cols)
    _, expected = duckdb_rows(root, sql)
    got = [tuple(r) for r in jobs.numeric_profile(spark, root).collect()]
    assert normalised(got) == normalised(expected)


@pytest.mark.parametrize("scale", SCALES)
def test_approx_distinct_persons_per_day(spark, scale):
    root = data_root(scale)
    _, exact = duckdb_rows(root, f"""WITH {STAR_CTES}
        SELECT arrival_date, count(DISTINCT person_id), count(*) FROM immigration
        WHERE arrival_date IS NOT NULL GROUP BY arrival_date""")
    exact = {r[0]: (r[1], r[2]) for r in exact}
    got = {r[0]: (r[1], r[2]) for r in jobs.approx_distinct_persons_per_day(spark, root).collect()}
    assert set(got) == set(exact)
    for day, (est, rows) in got.items():
        true, true_rows = exact[day]
        assert rows == true_rows
        assert abs(est - true) <= 0.05 * true + 1e-9, (day, est, true)


@pytest.mark.parametrize("scale", SCALES)
def test_approx_age_quantiles(spark, scale):
    root = data_root(scale)
    _, rows = duckdb_rows(root, f"WITH {STAR_CTES} SELECT mode, age FROM immigration WHERE age IS NOT NULL")
    ages: dict[str, list[int]] = {}
    for mode, age in rows:
        ages.setdefault(mode, []).append(age)
    got = {r[0]: (r[1], r[2], r[3]) for r in jobs.approx_age_quantiles_by_mode(spark, root).collect()}
    assert set(got) == set(ages)
    for mode, values in ages.items():
        n = len(values)
        for q, v in zip((0.25, 0.5, 0.75), got[mode]):
            assert v in values
            at_most = sum(1 for a in values if a <= v)
            below = sum(1 for a in values if a < v)
            assert at_most >= (q - 0.01) * n and below <= (q + 0.01) * n, (mode, q, v)


@pytest.mark.parametrize("scale", SCALES)
def test_heavy_hitter_ports(spark, scale):
    root = data_root(scale)
    _, counts = duckdb_rows(root, "SELECT i94port, count(*) FROM arrival_records WHERE i94port IS NOT NULL "
                                  "GROUP BY i94port")
    n = duckdb.sql(f"SELECT count(*) FROM '{root}/arrival_records.parquet'").fetchall()[0][0]
    exact = dict(counts)
    got = {r[0]: r[1] for r in jobs.heavy_hitter_ports(spark, root).collect()}
    for port, c in exact.items():
        if c >= 0.01 * n:
            assert port in got
    for port, est in got.items():
        assert exact[port] >= 0.005 * n
        assert abs(est - exact[port]) <= 0.001 * n


def test_sample_does_not_depend_on_file_splits(spark):
    samples = []
    for splits in ("1", "7"):
        spark.conf.set("spark.sql.files.minPartitionNum", splits)
        samples.append(sorted(r["cicid"] for r in jobs.sample_arrivals(spark, data_root("sf0.1")).select("cicid").collect()))
    spark.conf.unset("spark.sql.files.minPartitionNum")
    assert samples[0] == samples[1] and len(samples[0]) > 0


def test_sample_arrivals(spark):
    root = data_root("sf0.01")
    n = duckdb.sql(f"SELECT count(*) FROM '{root}/arrival_records.parquet'").fetchall()[0][0]
    first = jobs.sample_arrivals(spark, root)
    rows = [tuple(r) for r in first.collect()]
    f = 0.01
    assert abs(len(rows) - n * f) <= 4 * math.sqrt(n * f * (1 - f))
    assert normalised(rows) == normalised(tuple(r) for r in jobs.sample_arrivals(spark, root).collect())
    raw = {}
    for r in spark.read.parquet(f"{root}/arrival_records.parquet").collect():
        raw[tuple(r)] = raw.get(tuple(r), 0) + 1
    seen = {}
    for r in rows:
        seen[r] = seen.get(r, 0) + 1
        assert seen[r] <= raw.get(r, 0)


@pytest.mark.parametrize("scale", SCALES)
def test_preview_rows(spark, scale):
    root = data_root(scale)
    staged = {}
    for r in jobs.Inputs(spark, root).staged_arrivals.collect():
        staged[tuple(r)] = staged.get(tuple(r), 0) + 1
    got = [tuple(r) for r in jobs.preview_rows(spark, root).collect()]
    assert len(got) == min(20, sum(staged.values()))
    for r in set(got):
        assert got.count(r) <= staged[r]


@pytest.mark.parametrize("scale", SCALES)
def test_dedup_keeps_latest(spark, scale):
    root = data_root(scale)
    _, expected = duckdb_rows(root, LATEST_RECORDS_SQL)
    got = jobs.dedup_arrival_records(spark, root)
    assert got.count() == got.select("cicid").distinct().count() == len(expected)
    assert got.filter(F.col("cicid").isNull()).count() == 0
