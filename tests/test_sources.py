"""File round trips: CSV inputs with their real header layouts, Parquet
overwrite, SQL over named views, and the data dictionary."""

from __future__ import annotations

from starmart.plans import dictionary, jobs, staging
from starmart.sources.files import (
    CSV_SEPARATORS,
    new_run_dir,
    read_raw,
    scan_csv,
    scan_csv_delimited,
    sink_parquet_overwrite,
    sql_over_views,
    table_from_rows,
)
from tests.conftest import data_root, normalised

CITY_HEADER = ["City", "State", "Median Age", "Male Population", "Female Population", "Total Population",
               "Number of Veterans", "Foreign-born", "Average Household Size", "State Code", "Race", "Count"]


def test_semicolon_csv_with_spaced_headers_stages_like_parquet(spark):
    root = data_root("odd")
    cities = read_raw(spark, root, "city_demographics")
    folder = new_run_dir(spark, "cities_csv")
    (cities.toDF(*CITY_HEADER).write.option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(folder, sep=";", header=True))
    from_csv = scan_csv_delimited(spark, folder, ";")
    assert from_csv.columns[:3] == ["city", "state", "median_age"]
    got = normalised(tuple(r) for r in staging.stage_cities(from_csv).collect())
    assert got == normalised(tuple(r) for r in staging.stage_cities(cities).collect())


def test_comma_csv_airports_stage_like_parquet(spark):
    root = data_root("sf0.001")
    airports = read_raw(spark, root, "airport_codes")
    folder = new_run_dir(spark, "airports_csv")
    (airports.write.option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(folder, header=True))
    from_csv = scan_csv(spark, folder)
    assert from_csv.columns == airports.columns
    assert normalised(tuple(r) for r in staging.stage_airports(from_csv).collect()) == \
        normalised(tuple(r) for r in staging.stage_airports(airports).collect())


def test_parquet_overwrite_replaces_the_table(spark):
    folder = new_run_dir(spark, "overwrite")
    sink_parquet_overwrite(table_from_rows(spark, [(1,), (2,)], "a int"), folder)
    sink_parquet_overwrite(table_from_rows(spark, [(3,)], "a int"), folder)
    assert [r[0] for r in spark.read.parquet(folder).collect()] == [3]


def test_sql_over_named_star_tables_with_parameters(spark):
    star = jobs.Inputs(spark, data_root("sf0.001")).star
    out = sql_over_views(spark, star, "SELECT count(*) FROM immigration WHERE mode = :mode", {"mode": "air"})
    assert out.first()[0] == star["immigration"].filter("mode = 'air'").count()


def test_data_dictionary_covers_every_star_column(spark):
    rows = dictionary.data_dictionary(spark).collect()
    assert len(rows) == 29
    assert {r["name"].split(".")[0] for r in rows} == {"immigration", "person", "destination", "flight", "airport"}


def test_sql_over_the_star_answers_like_the_dataframe_query(spark):
    root = data_root("odd")
    by_sql = jobs.run_sql_over_star(spark, root, """
        SELECT p.country, i.mode, i.reason, avg(i.age), count(*)
        FROM person p, immigration i
        WHERE i.arrival_date = DATE'2016-04-30' AND i.person_id = p.person_id GROUP BY ALL""")
    by_sql = normalised(tuple(r) for r in by_sql.collect())
    by_plan = normalised(tuple(r) for r in jobs.origins_by_mode_reason(spark, root).collect())
    assert by_sql == by_plan and len(by_sql) > 0


def test_question_over_all_star_tables_counts_each_airport_arrival_once(spark):
    root = data_root("sf0.01")
    asked = jobs.run_sql_over_star(spark, root).collect()
    star = jobs.Inputs(spark, root).star
    with_airport = star["immigration"].join(star["airport"], "airport_id", "left_semi").count()
    assert len(asked) > 0 and sum(r["arrivals"] for r in asked) == with_airport


def test_overwrite_replaces_old_partitions_in_dynamic_mode(spark, tmp_path):
    path = str(tmp_path / "table")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        sink_parquet_overwrite(spark.createDataFrame([(1, "a"), (2, "b")], "n int, day string"), path, ["day"])
        sink_parquet_overwrite(spark.createDataFrame([(3, "c")], "n int, day string"), path, ["day"])
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [(3, "c")]


def test_cities_and_airports_can_come_as_csv(spark, tmp_path):
    root = data_root("sf0.001")
    for name, sep in CSV_SEPARATORS.items():
        spark.read.parquet(f"{root}/{name}.parquet").coalesce(1).write.csv(
            f"{tmp_path}/{name}.csv", sep=sep, header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    from_csv, from_parquet = jobs.Inputs(spark, str(tmp_path)), jobs.Inputs(spark, root)
    for table in ("staged_cities", "staged_airports"):
        a, b = (normalised(tuple(r) for r in getattr(inp, table).collect()) for inp in (from_csv, from_parquet))
        assert a == b and len(a) > 0
