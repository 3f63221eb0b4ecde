"""Hand-worked answers over rows made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart.operators.sphere import great_circle_km, nearest_site
from starmart.plans import queries, records
from starmart.sources.files import new_run_dir, scan_csv
from starmart.sources.schemas import STAGED_ARRIVALS


def test_dashboard_levels_add_up_and_keep_unknown_countries_apart(spark):
    day = dt.date(2016, 4, 1)
    rows = [(day, "air", "business", None, 30), (day, "air", "pleasure", None, 0), (day, "sea", "pleasure", "france", 50), (None, "air", "none", "spain", None)]
    staged = spark.createDataFrame([(1, d, mode, reason, age, None, None, None, None, country, None, None) for d, mode, reason, country, age in rows], STAGED_ARRIVALS)
    found = {tuple(r)[:5]: tuple(r)[5:] for r in queries.dashboard_totals(staged).collect()}
    assert found[day, "day", None, None, None] == (3, 40.0)
    assert found[day, "country", None, None, None] == (2, 30.0) and found[day, "country", None, None, "france"] == (1, 50.0)
    assert found[day, "mode+country", "air", None, None] == (2, 30.0) and found[None, "mode+reason+country", "air", "none", "spain"] == (1, None)
    for date, total in ((day, 3), (None, 1)):
        levels = {level: sum(v[0] for k, v in found.items() if k[:2] == (date, level)) for _, level, *_ in found}
        assert set(levels.values()) == {total} and len(levels) == 8


def test_visitors_stay_over_days_without_movement(spark):
    # Days since 1960: 20545 is 1 April 2016.
    stays = [(20545.0, 20547.9), (20545.0, None), (20545.5, 20545.0), (20549.0, 20548.0), (20550.0, 20560.0), (20545.0, 20548.0)]
    found = records.visitors_present_per_day(spark.createDataFrame(stays, "arrdate double, depdate double")).orderBy("day").collect()
    assert [tuple(r)[1:] for r in found] == [(3, 4, 1), (3, 0, 0), (2, 0, 1), (1, 0, 1), (1, 0, 0), (2, 1, 0)]
    assert found[0]["day"] == dt.date(2016, 4, 1) and found[-1]["day"] == dt.date(2016, 4, 6)
    assert records.visitors_present_per_day(spark.createDataFrame([], "arrdate double, depdate double")).isEmpty()


def test_nearest_site_near_poles_date_line_and_far_away(spark):
    sites = [("b", 0.0, 179.99), ("a", 0.0, 179.99), ("pole", 89.9, 10.0), ("south", -60.0, 0.0)]
    points = [(0.0, -179.99), (89.9, -170.0), (10.0, 10.0), (-60.0, 0.0), (None, 1.0), (0.0, -179.99), (30.0, 100.0)]
    places, points = spark.createDataFrame(sites, "name string, latitude float, longitude float"), spark.createDataFrame(points, "latitude float, longitude float")
    found = sorted(tuple(r) for r in nearest_site(points, places).collect())
    km = great_circle_km(*[F.col(c) for c in ("p.latitude", "p.longitude", "s.latitude", "s.longitude")])
    all_pairs = points.dropna().distinct().alias("p").crossJoin(places.alias("s"))  # brute force for the test
    wanted = all_pairs.groupBy("p.latitude", "p.longitude").agg(F.min(F.struct(km.alias("km"), "s.name")).alias("b")).select("latitude", "longitude", "b.name", "b.km")
    assert found == sorted(tuple(r) for r in wanted.collect())
    assert found[1][2] == "a" and found[1][3] == pytest.approx(2.22, abs=0.01)
    assert nearest_site(points, places.limit(0)).isEmpty()


def test_csv_values_survive_a_round_trip(spark):
    values = ['The "Big" One; North', "two\nlines", "two\r\nlines", ' "quoted" ', "a,b", "  outer  ", '"', "back\\slash", "#", None, "end"]
    rows = spark.createDataFrame([(str(i), v, "last") for i, v in enumerate(values)], "id string, `Some Value` string, tail string")
    for sep in ",;":
        folder = new_run_dir(spark, "csv")
        rows.write.csv(folder, sep=sep, header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        back = scan_csv(spark, folder, sep=sep)
        assert back.columns == ["id", "some_value", "tail"]
        assert sorted((int(r[0]), r[1], r[2]) for r in back.collect()) == [(i, v, "last") for i, v in enumerate(values)]
