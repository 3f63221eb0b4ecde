"""The stored star over a few raw records made up for the test: rebuilds, daily
loads, corrections, new code lists and compaction give the star that a rebuild
from the same records would give, and a run that stops changes nothing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from starmart.plans import build, jobs, queries, staging
from starmart.plans.star import build_star
from starmart.sources.files import new_run_dir
from starmart.sources.landing import read_by_landing_day, split_by_landing_day
from starmart.sources.schemas import AIRPORT_CODES, ARRIVAL_RECORDS, CITY_DEMOGRAPHICS, CODE_LABELS
from tests.conftest import normalised

# Two places whose names join to the same text share a key: ('ab', 'c') and ('a', 'bc').
PORTS = {"P1": "AB, C", "P2": "A, BC", "P3": "CITY, XY", "P4": "NO COMMA"}
COUNTRIES = {"101": "FRANCE", "102": "SPAIN", "103": "INVALID: ATLANTIS"}


def record(cicid, landed, port="P1", country=101.0, **values):
    row = dict.fromkeys(ARRIVAL_RECORDS.names) | {
        "cicid": float(cicid), "i94yr": 2016.0, "i94mon": 4.0, "arrdate": 20545.0, "count": 1.0, "i94port": port, "i94res": country, "i94mode": 1.0,
        "i94visa": 2.0, "i94bir": 40.0, "biryear": 1976.0, "gender": "F", "airline": "AA", "fltno": "1", "dtadfile": "20160401",
        "landed_at": dt.datetime(2016, 4, landed, 12)}
    return tuple((row | values)[name] for name in ARRIVAL_RECORDS.names)


RECORDS = [
    record(1, 1), record(2, 1, port="P2"), record(2, 1, port="P2"), record(3, 1, port="P3", country=102.0, gender=None),
    record(1, 2, i94bir=41.0), record(4, 2, port="P2", airline="BB", dtadfile="20160402"), record(5, 2, port="P9", country=103.0, fltno=None),
    record(3, 3, port=None, airline=None), record(4, 3, port="P2", airline="CC", dtadfile=None), record(6, 3, country=102.0, i94bir=0.0),
]
DAYS = ["2016-04-01", "2016-04-02", "2016-04-03"]


def labels(spark, ports=PORTS, countries=COUNTRIES):
    return spark.createDataFrame([("$i94prtl", *p) for p in ports.items()] + [("i94cntyl", *c) for c in countries.items()], CODE_LABELS)


def airport(ident, name, city, state, coordinates="1.5, 2.5"):
    row = dict.fromkeys(AIRPORT_CODES.names) | {"ident": ident, "type": "large_airport", "name": name, "iso_country": "US", "iso_region": f"US-{state}",
                                                "municipality": city, "coordinates": coordinates, "elevation_ft": "100"}
    return tuple(row[n] for n in AIRPORT_CODES.names)


@pytest.fixture(scope="module")
def raw(spark):
    arrivals = spark.createDataFrame(RECORDS, ARRIVAL_RECORDS)
    city = dict.fromkeys(CITY_DEMOGRAPHICS.names) | {"city": "City", "state_code": "XY", "race": "White", "total_population": "10", "count": "5"}
    cities = spark.createDataFrame([tuple(city[n] for n in CITY_DEMOGRAPHICS.names)], CITY_DEMOGRAPHICS)
    airports = spark.createDataFrame([airport("1", "First", "AB", "C"), airport("2", "Second", "A", "BC")], AIRPORT_CODES)
    return arrivals, labels(spark), cities, airports


def rows(df):
    return normalised(tuple(r) for r in df.collect())


def rebuilt(arrivals, code_labels, cities, airports):
    return build_star(staging.stage_arrivals(arrivals, code_labels), staging.stage_cities(cities), staging.stage_airports(airports))


def assert_same_star(got, wanted, tables=build.STAR):
    for name in tables:
        assert rows(got[name]) == rows(wanted[name]), name


@pytest.mark.parametrize("dimension_parts", [1, 24])
def test_daily_loads_equal_a_rebuild_where_places_share_a_key(spark, raw, dimension_parts, monkeypatch):
    monkeypatch.setattr(build, "_DIMENSION_PARTS", dimension_parts)
    out = new_run_dir(spark, "star")
    by_day = split_by_landing_day(raw[0], f"{out}/raw")
    assert_same_star(build.load_days(spark, by_day, *raw[1:], f"{out}/star"), rebuilt(*raw))
    assert_same_star(build.load_days(spark, by_day, *raw[1:], f"{out}/star", DAYS[1:2]), rebuilt(*raw))


def test_a_day_loaded_again_replaces_its_rows_in_a_rebuilt_star(spark, raw):
    out = new_run_dir(spark, "star")
    build.build_star_tables(spark, *raw, out, check=False)
    less = raw[0].filter("cicid != 4")
    loaded = build.load_days(spark, less, *raw[1:], out, DAYS[1:2])
    wanted = rebuilt(raw[0].filter("cicid != 4 OR day(landed_at) != 2"), *raw[1:])
    assert rows(loaded["immigration"]) == rows(wanted["immigration"])


@pytest.mark.parametrize("order", [[0, 1, 2, 2], [2, 0, 1, 0], [1, 2, 0]])
def test_corrections_leave_the_latest_version_in_any_order(spark, raw, order):
    out = new_run_dir(spark, "star")
    for i in order:
        loaded = build.load_days(spark, raw[0], *raw[1:], out, [DAYS[i]], corrections=True)
    newest = {r[0]: r for r in sorted(RECORDS, key=lambda r: r[ARRIVAL_RECORDS.names.index("landed_at")])}
    wanted = rebuilt(spark.createDataFrame(list(newest.values()), ARRIVAL_RECORDS), *raw[1:])
    assert rows(loaded["immigration"]) == rows(wanted["immigration"])
    for name, key in (("person", "person_id"), ("flight", "flight_id"), ("destination", "destination_id")):
        missing = loaded["immigration"].filter(F.col(key).isNotNull()).join(loaded[name], key, "left_anti")
        assert missing.isEmpty() and loaded[name].count() == loaded[name].distinct().count()


@pytest.mark.parametrize("corrections", [False, True])
def test_new_dimension_rows_come_from_distinct_keys_not_from_the_fact(spark, raw, corrections, monkeypatch):
    read = {}
    for name in ("dim_person", "dim_destination", "dim_flight", "dim_airport"):
        build_rows = getattr(build, name)
        monkeypatch.setattr(build, name, lambda keys, *args, f=build_rows, name=name, **options: (read.update({name: keys}), f(keys, *args, **options))[1])
    loaded = build.load_days(spark, *raw, new_run_dir(spark, "star"), corrections=corrections)
    assert len(read) == 4 and not [f for keys in read.values() for f in keys.inputFiles() if "/immigration/" in f]
    wanted = rebuilt(*raw)
    for name in ("destination", "airport"):
        assert rows(loaded[name]) == rows(wanted[name])
    # Flights and persons without a flight number, airline or gender are keys of their own.
    assert {(r["airline"], r["flightnumber"]) for r in loaded["flight"].collect()} == {("aa", "1"), ("aa", None), ("bb", "1"), ("cc", "1")}
    assert loaded["person"].where("gender IS NULL").count() == 1


def test_compaction_keeps_all_rows_in_fewer_files(spark, raw):
    out = new_run_dir(spark, "star")
    build.load_days(spark, *raw, out)
    sizes = {r["table_name"]: r for r in build.compact_star(spark, out).collect()}
    assert sizes["immigration"]["files_before"] == 3 and sizes["immigration"]["files_after"] == 1
    assert all(r["files_after"] <= r["files_before"] for r in sizes.values())
    assert_same_star(build.read_star(spark, out), wanted := rebuilt(*raw))
    assert {name: r["total"] for name, r in sizes.items()} == {name: wanted[name].count() for name in build.STAR}
    again = {r["table_name"]: r for r in build.compact_star(spark, out).collect()}
    assert all(r["files_after"] == r["files_before"] == sizes[name]["files_after"] for name, r in again.items())
    assert_same_star(build.load_days(spark, *raw, out, DAYS[:1]), wanted)  # one day of the merged part is replaced
    build.compact_star(spark, out)
    assert_same_star(build.read_star(spark, out), wanted)


@pytest.mark.parametrize("daily", [False, True])
def test_new_code_lists_give_the_star_of_a_rebuild(spark, raw, daily):
    out = new_run_dir(spark, "star")
    build.load_days(spark, *raw, out) if daily else build.build_star_tables(spark, *raw, out, check=False)
    new = labels(spark, {"P1": "AB, C", "P2": "Renamed, BC", "P9": "Added, NY"}, {"101": "France", "102": "INVALID: SPAIN", "103": "Atlantis"})
    assert build.adopt_code_labels(spark, out, new)
    assert_same_star(build.read_star(spark, out), rebuilt(raw[0], new, *raw[2:]))
    edition = build.star_store(spark, out).latest()
    assert not build.adopt_code_labels(spark, out, new) and build.star_store(spark, out).latest() == edition


def test_a_rebuild_looks_airports_up_for_its_destinations(spark, raw, monkeypatch):
    places, dim_airport = [], build.dim_airport
    monkeypatch.setattr(build, "dim_airport", lambda staged, *args, **options: (places.append(staged), dim_airport(staged, *args, **options))[1])
    out = new_run_dir(spark, "star")
    # A city listed twice with other figures gives two destination rows, still one airport.
    cities = raw[2].union(raw[2].withColumns({"city": F.lit("AB"), "state_code": F.lit("C")})).union(
        raw[2].withColumns({"city": F.lit("AB"), "state_code": F.lit("C"), "total_population": F.lit("20")}))
    build.build_star_tables(spark, raw[0], raw[1], cities, raw[3], out, check=False)
    assert places[0].inputFiles() and all("/destination/" in f for f in places[0].inputFiles())
    assert_same_star(build.read_star(spark, out), rebuilt(raw[0], raw[1], cities, raw[3]))


def test_a_run_fails_when_another_has_published_meanwhile(spark, raw):
    store = build.star_store(spark, new_run_dir(spark, "star"))
    assert store.publish({}, 0) == 1
    with pytest.raises(RuntimeError, match="another run"):
        store.publish({}, 0)


def test_stored_star_answers_sql_without_raw_records(spark, raw):
    out = new_run_dir(spark, "star")
    build.build_star_tables(spark, *raw, out, check=False)
    # Both places with an airport share their key, so the facts of either count once in each state.
    answer = {r["state"]: tuple(r)[1:] for r in jobs.query_stored_star(spark, "no raw records here", star=out).collect()}
    ages = [40, 40, 40, 41, 40, 40]  # of the seven arrivals there, one has no age
    assert answer == {"c": (7, sum(ages) / len(ages), 2, 3), "bc": (7, sum(ages) / len(ages), 2, 3)}
    day = jobs.query_stored_star(spark, "", "SELECT count(*) FROM immigration WHERE arrival_date = DATE '2016-04-02'", star=out)
    assert day.first()[0] == 1
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(arrival_date" in plan
    assert all(f"{out}/" in f for f in day.inputFiles())
    assert all(f.endswith(".zstd.parquet") for f in day.inputFiles())


def test_sql_over_the_star_broadcasts_neither_flights_nor_facts(spark):
    # With files this small Spark would broadcast whatever it may.
    from tests.conftest import data_root
    plan = jobs.run_sql_over_star(spark, data_root("sf0.001"))._jdf.queryExecution().sparkPlan().toString()
    joins = [line for line in plan.splitlines() if "Join [" in line]
    assert [line for line in joins if "[flight_id#" in line and "SortMergeJoin" in line]
    assert all("BuildRight" in line for line in joins if "BroadcastHashJoin" in line and "airport_id#" in line)


def test_wide_arrivals_are_shuffled_for_flights_only(spark):
    from tests.conftest import data_root
    plan = jobs.denormalized_arrivals(spark, data_root("sf0.001"))._jdf.queryExecution().sparkPlan().toString()
    joins = [line for line in plan.splitlines() if "Join [" in line]
    assert "SortMergeJoin" in joins[0] and "_flight_id#" in joins[0]
    assert not [line for line in joins[1:] if "SortMergeJoin" in line]


def test_questions_about_places_with_one_key_and_about_all_days(spark, raw):
    tables = rebuilt(*raw)
    located = queries.arrivals_by_location(tables).collect()
    assert [(r["name"], r["total"]) for r in located] == [("first", 7)]
    totals = [tuple(r) for r in queries.top_origin_countries(tables, None).collect()]
    assert totals == [("france", 7, 1), ("spain", 1, 2)]  # the records without gender or country have no key


def test_codes_of_excluded_countries_are_a_problem(spark, raw):
    found = staging.validate_arrivals(spark.createDataFrame([record(1, 1), record(2, 1, country=103.0), record(3, 1, country=104.0)], ARRIVAL_RECORDS), raw[1])
    assert [r["problem"] for r in found.orderBy("cicid").collect()] == [None, "unknown_country", "unknown_country"]


def test_raw_records_by_day_are_read_alone_and_replaced(spark, raw):
    path = f"{new_run_dir(spark, 'raw')}/by_day"
    stored = split_by_landing_day(raw[0], path)
    assert rows(stored.drop("landing_day")) == rows(raw[0]) and stored.drop("landing_day").schema == raw[0].schema
    day = build.landing_batch(stored, DAYS[1])
    assert day.count() == 3 and "PartitionFilters: [isnotnull(landing_day" in day._jdf.queryExecution().executedPlan().toString()
    split_by_landing_day(raw[0].filter("day(landed_at) = 3"), path)
    assert {str(r[0]) for r in read_by_landing_day(spark, path).select("landing_day").distinct().collect()} == {DAYS[2]}


def test_jobs_replace_the_table_of_an_earlier_run(spark):
    from tests.conftest import data_root
    out = new_run_dir(spark, "staged")
    first = jobs.stage_cities(spark, data_root("sf0.001"), out).count()
    assert jobs.stage_cities(spark, data_root("sf0.001"), out).count() == first == spark.read.parquet(f"{out}/staged_cities").count()
