"""Runnable jobs: each reads the raw tables under a folder and returns a result.

Every job takes ``(spark, root)``, where ``root`` holds the raw tables as
``<root>/<name>.parquet`` (``arrival_records``, ``code_labels``,
``label_text``, ``city_demographics``, ``airport_codes``).  Jobs that write
tables do so under ``out``, replacing what an earlier run wrote there, or by
default in a fresh folder under the session's shared work folder
(``spark.checkpoint.dir``); they return what they wrote.
"""

from __future__ import annotations

import datetime as dt
from collections import ChainMap
from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import profiling, sketches
from starmart.operators.quality import raise_on_failure
from starmart.plans import build, checks, deliveries, learning, queries, records, release, staging
from starmart.plans import star as star_plans
from starmart.sources.codebook import load_codebook as parse_codebook
from starmart.sources import codebook, landing
from starmart.sources.files import new_run_dir, read_raw, sql_over_views, write_and_reload

# Numeric columns of the raw arrival records, as profiled.
RAW_NUMERIC_COLUMNS = ("cicid", "i94yr", "i94mon", "i94cit", "i94res", "arrdate", "i94mode", "depdate",
                       "i94bir", "i94visa", "count", "biryear", "admnum")

# A question over all five tables: which airports receive how many people, from how many countries and airlines.
AIRPORT_VISITORS_SQL = """
WITH visit AS (
  SELECT airport_id, destination_id, flight_id, person_id, count(*) AS people
  FROM immigration GROUP BY ALL
)
SELECT airport.name AS airport, destination.state, sum(people) AS arrivals,
       count(DISTINCT person.country) AS countries, count(DISTINCT flight.airline) AS airlines
FROM visit
JOIN airport USING (airport_id)
JOIN (SELECT destination_id, min(state) AS state FROM destination GROUP BY destination_id) AS destination USING (destination_id)
LEFT JOIN person USING (person_id)
LEFT JOIN (SELECT flight_id, min(airline) AS airline FROM flight GROUP BY flight_id) AS flight USING (flight_id)
GROUP BY airport.name, destination.state
ORDER BY arrivals DESC, airport, state
"""

# Air arrivals at places with a large airport, by state.  Several dimension rows may share a key; a fact counts once per state.
ARRIVALS_BY_STATE_SQL = """
WITH visit AS (
  SELECT destination_id, person_id, flight_id, count(*) AS people, sum(age) AS ages, count(age) AS known_ages
  FROM immigration
  WHERE mode = 'air' AND airport_id IN (SELECT airport_id FROM airport)
  GROUP BY ALL
),
by_state AS (
  SELECT state, visit.*
  FROM visit JOIN (SELECT DISTINCT destination_id, state FROM destination) AS place USING (destination_id)
),
total AS (
  SELECT state, sum(people) AS arrivals, sum(ages) / nullif(sum(known_ages), 0) AS avg_age FROM by_state GROUP BY state
),
origin AS (SELECT state, count(DISTINCT country) AS countries FROM by_state JOIN person USING (person_id) GROUP BY state),
carrier AS (SELECT state, count(DISTINCT airline) AS airlines FROM by_state JOIN flight USING (flight_id) GROUP BY state)
SELECT state, arrivals, avg_age, coalesce(countries, 0) AS countries, coalesce(airlines, 0) AS airlines
FROM total LEFT JOIN origin USING (state) LEFT JOIN carrier USING (state)
"""


class Inputs:
    """Raw tables under one folder and the staged tables and star derived from them, lazily."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.root, name)

    @cached_property
    def arrival_records(self) -> DataFrame:
        return self.raw("arrival_records")

    @cached_property
    def code_labels(self) -> DataFrame:
        return self.raw("code_labels")

    @cached_property
    def staged_arrivals(self) -> DataFrame:
        return staging.stage_arrivals(self.arrival_records, self.code_labels)

    @cached_property
    def staged_cities(self) -> DataFrame:
        return staging.stage_cities(self.raw("city_demographics"))

    @cached_property
    def staged_airports(self) -> DataFrame:
        return staging.stage_airports(self.raw("airport_codes"))

    @cached_property
    def star(self) -> dict[str, DataFrame]:
        return star_plans.build_star(self.staged_arrivals, self.staged_cities, self.staged_airports)

    def star_on(self, day: str | dt.date | None) -> Mapping[str, DataFrame]:
        """The star with the facts filed on ``day`` only, or with all facts if it is None; the raw scan skips the others."""
        if day is None:
            return self.star
        filed = self.arrival_records.filter(F.col("dtadfile") == F.lit(str(day).replace("-", "")))
        fact = star_plans.fact_immigration(staging.stage_arrivals(filed, self.code_labels))
        return ChainMap({"immigration": fact}, self.star)

    @cached_property
    def latest_records(self) -> DataFrame:
        return records.latest_records(self.arrival_records)

    def latest(self, *columns: str) -> DataFrame:
        """The named columns of the latest version of each record."""
        return records.latest_records(self.arrival_records, *columns)


# Staging -------------------------------------------------------------------

def stage_arrivals(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stage raw arrivals and write the staged table; returns the stored table."""
    inp = Inputs(spark, root)
    return write_and_reload(inp.staged_arrivals, f"{out or new_run_dir(spark, 'staged_arrivals')}/staged_arrivals")


def stage_cities(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stage city demographics and write the staged table; returns the stored table."""
    inp = Inputs(spark, root)
    return write_and_reload(inp.staged_cities, f"{out or new_run_dir(spark, 'staged_cities')}/staged_cities")


def stage_airports(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stage large US airports and write the staged table; returns the stored table."""
    inp = Inputs(spark, root)
    return write_and_reload(inp.staged_airports, f"{out or new_run_dir(spark, 'staged_airports')}/staged_airports")


def stage_arrivals_required(spark: SparkSession, root: str) -> DataFrame:
    """Staged arrivals keeping only rows with an arrival date, mode and reason."""
    inp = Inputs(spark, root)
    return staging.stage_arrivals_required(inp.arrival_records, inp.code_labels)


def validate_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Label every raw record with its first problem; write clean rows to a
    staging table and the rest to a quarantine table; return the labels."""
    inp = Inputs(spark, root)
    validated = staging.validate_arrivals(inp.arrival_records, inp.code_labels)
    run = new_run_dir(spark, "validated_arrivals")
    stored = write_and_reload(validated, f"{run}/validated")
    clean = write_and_reload(stored.filter(F.col("problem").isNull()).drop("problem"), f"{run}/clean")
    quarantine = write_and_reload(stored.filter(F.col("problem").isNotNull()), f"{run}/quarantine")
    labelled = clean.withColumn("problem", F.lit(None).cast("string")).unionByName(quarantine)
    return staging.validation_labels(labelled)


def load_codebook(spark: SparkSession, root: str) -> DataFrame:
    """Parse the label-file text into one (format, code, label) lookup table."""
    return parse_codebook(read_raw(spark, root, "label_text"))


def decode_ports(spark: SparkSession, root: str) -> DataFrame:
    """Port code to destination city and state, as arrivals staging decodes it."""
    return codebook.decode_ports(read_raw(spark, root, "code_labels"))


def decode_countries(spark: SparkSession, root: str) -> DataFrame:
    """Integer country code to lower-case country name, without excluded codes."""
    return codebook.decode_countries(read_raw(spark, root, "code_labels"))


def codebook_revision_diff(spark: SparkSession, root: str) -> DataFrame:
    """Added, removed and relabelled codes between the revised label file and
    the code lists in use."""
    new = parse_codebook(read_raw(spark, root, "label_text")).select(
        "format", "code", F.col("label").alias("new_label"))
    old = read_raw(spark, root, "code_labels").select(
        F.col("fmt").alias("format"), "code", F.trim("label").alias("old_label"))
    joined = old.join(new, ["format", "code"], "full_outer")
    change = (F.when(F.col("old_label").isNull(), F.lit("added"))
              .when(F.col("new_label").isNull(), F.lit("removed"))
              .when(F.col("old_label") != F.col("new_label"), F.lit("relabelled")))
    out = joined.withColumn("change", change).filter(F.col("change").isNotNull())
    return out.select("format", "code", "change", "old_label", "new_label")


def dedup_arrival_records(spark: SparkSession, root: str) -> DataFrame:
    """The latest version of each raw record (greatest landed_at per cicid)."""
    return Inputs(spark, root).latest_records


# Star ----------------------------------------------------------------------

def dim_person(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build and store the person dimension; returns the stored table."""
    inp = Inputs(spark, root)
    return write_and_reload(inp.star["person"], f"{out or new_run_dir(spark, 'person')}/person")


def dim_destination(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build and store the destination dimension; returns the stored table."""
    inp = Inputs(spark, root)
    return write_and_reload(inp.star["destination"], f"{out or new_run_dir(spark, 'destination')}/destination")


def dim_flight(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build and store the flight dimension; returns the stored table."""
    inp = Inputs(spark, root)
    return write_and_reload(inp.star["flight"], f"{out or new_run_dir(spark, 'flight')}/flight")


def dim_airport(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build and store the airport dimension; returns the stored table."""
    inp = Inputs(spark, root)
    return write_and_reload(inp.star["airport"], f"{out or new_run_dir(spark, 'airport')}/airport")


def fact_immigration(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build and store the arrivals fact table; returns the stored table."""
    inp = Inputs(spark, root)
    return write_and_reload(inp.star["immigration"], f"{out or new_run_dir(spark, 'immigration')}/immigration")


def fact_null_safe_keys(spark: SparkSession, root: str) -> DataFrame:
    """The fact table with never-NULL, collision-free keys."""
    return star_plans.fact_null_safe_keys(Inputs(spark, root).staged_arrivals)


def build_star(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Full rebuild of the star; returns the eight table sizes."""
    inp = Inputs(spark, root)
    out = out or new_run_dir(spark, "star")
    return build.build_star_tables(spark, inp.arrival_records, inp.code_labels, inp.raw("city_demographics"),
                                   inp.raw("airport_codes"), out)


def _load_by_day(spark: SparkSession, root: str, again: bool = True, **options: bool) -> tuple[str, dict[str, DataFrame]]:
    """Folder and tables of a star into which every landing day was loaded in order, and the last one twice."""
    inp = Inputs(spark, root)
    out = new_run_dir(spark, "daily_star")
    raw = landing.split_by_landing_day(inp.arrival_records, f"{out}/raw")
    days = build.landing_days(inp.arrival_records)
    others = inp.code_labels, inp.raw("city_demographics"), inp.raw("airport_codes")
    return out, build.load_days(spark, raw, *others, f"{out}/star", [*days, *days[-1:]] if again else days, **options)


def incremental_daily_load(spark: SparkSession, root: str) -> DataFrame:
    """Load every landing day in order into an empty star, rerun the last day,
    and return the fact table."""
    return _load_by_day(spark, root)[1]["immigration"]


def merge_corrected_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Load every landing day in order, corrections replacing earlier versions, rerun the last day, and return the fact table."""
    return _load_by_day(spark, root, corrections=True)[1]["immigration"]


def compact_daily_loads(spark: SparkSession, root: str) -> DataFrame:
    """Load every landing day into a star, merge its small files, and return rows and files of each table."""
    return build.compact_star(spark, f"{_load_by_day(spark, root, again=False)[0]}/star")


def adopt_revised_codebook(spark: SparkSession, root: str) -> DataFrame:
    """Store a star, bring it up to date with the revised label file, and return the fact table."""
    inp = Inputs(spark, root)
    out = new_run_dir(spark, "revised_star")
    build_star(spark, root, out)
    build.adopt_code_labels(spark, out, codebook.revised_code_labels(inp.code_labels, parse_codebook(inp.raw("label_text"))))
    return build.read_star(spark, out)["immigration"]


def split_raw_by_day(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the raw arrivals in one folder per landing day and return them."""
    return landing.split_by_landing_day(Inputs(spark, root).arrival_records, f"{out or new_run_dir(spark, 'raw')}/by_landing_day")


def denormalized_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """The fact joined to all four dimensions into one wide table."""
    return star_plans.denormalized_arrivals(Inputs(spark, root).star)


def run_sql_over_star(spark: SparkSession, root: str, query: str = AIRPORT_VISITORS_SQL) -> DataFrame:
    """Register the five star tables by name and run ``query`` over them."""
    return sql_over_views(spark, star_plans.with_join_hints(Inputs(spark, root).star), query)


def query_stored_star(spark: SparkSession, root: str, query: str = ARRIVALS_BY_STATE_SQL, star: str | None = None) -> DataFrame:
    """Answer ``query`` from the star that an earlier run stored under ``star``; without one, build it first."""
    if star is None:
        star = new_run_dir(spark, "star")
        build_star(spark, root, star)
    build.read_star(spark, star)
    return spark.sql(query)


# Queries over the star -------------------------------------------------------

def origins_by_mode_reason(spark: SparkSession, root: str, day: str = "2016-04-30") -> DataFrame:
    """Arrivals and mean age by origin country, mode and reason on one day."""
    return queries.origins_by_mode_reason(Inputs(spark, root).star_on(day), day)


def destinations_by_origin(spark: SparkSession, root: str, day: str = "2016-04-30") -> DataFrame:
    """Sea arrivals by destination city, state and origin country on one day."""
    return queries.destinations_by_origin(Inputs(spark, root).star_on(day), day)


def top_origin_countries(spark: SparkSession, root: str, day: str | dt.date | None = "2016-04-15") -> DataFrame:
    """Arrivals per origin country on one day, or over all days, ranked."""
    return queries.top_origin_countries(Inputs(spark, root).star_on(day), day)


def daily_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per filing date, busiest first."""
    return queries.daily_arrivals(Inputs(spark, root).star)


def airports_per_city(spark: SparkSession, root: str) -> DataFrame:
    """Named large US airports per city name."""
    return queries.airports_per_city(Inputs(spark, root).staged_airports)


def table_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the fact table and the four dimensions."""
    return queries.table_sizes(Inputs(spark, root).star, star_plans.STAR_TABLES)


def enriched_destinations(spark: SparkSession, root: str) -> DataFrame:
    """Destinations that carry city demographics."""
    return queries.enriched_destinations(Inputs(spark, root).star)


def arrivals_by_reason(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per reason for travel."""
    return queries.arrivals_by_reason(Inputs(spark, root).star)


def average_age(spark: SparkSession, root: str) -> DataFrame:
    """Mean age of all arrivals, with the counts behind it."""
    return queries.average_age(Inputs(spark, root).star)


def cities_by_mode(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per destination city and travel mode, ranked within each mode."""
    return queries.cities_by_mode(Inputs(spark, root).star)


def arrivals_by_mode(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per travel mode."""
    return queries.arrivals_by_mode(Inputs(spark, root).star)


def age_by_mode(spark: SparkSession, root: str) -> DataFrame:
    """Mean age and arrivals per travel mode."""
    return queries.age_by_mode(Inputs(spark, root).star)


def arrivals_by_location(spark: SparkSession, root: str) -> DataFrame:
    """Air arrivals per destination airport with its coordinates."""
    return queries.arrivals_by_location(Inputs(spark, root).star)


def top_airlines(spark: SparkSession, root: str) -> DataFrame:
    """The ten airlines carrying the most arrivals."""
    return queries.top_airlines(Inputs(spark, root).star)


def top_destinations_per_origin(spark: SparkSession, root: str) -> DataFrame:
    """The three most visited destination cities of each origin country."""
    return queries.top_destinations_per_origin(Inputs(spark, root).star)


def arrivals_per_capita(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per thousand residents of each destination city."""
    return queries.arrivals_per_capita(Inputs(spark, root).star)


def arrivals_by_gender_age_band(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals by gender and ten-year age band."""
    return queries.arrivals_by_gender_age_band(Inputs(spark, root).star)


def arrivals_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per ISO weekday with the mean per calendar day."""
    return queries.arrivals_by_weekday(Inputs(spark, root).star)


def busiest_destination_per_day(spark: SparkSession, root: str) -> DataFrame:
    """The destination with the most arrivals on each filing day."""
    return queries.busiest_destination_per_day(Inputs(spark, root).staged_arrivals)


def arrivals_by_destination_state(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals and distinct destination cities per destination state."""
    return queries.arrivals_by_destination_state(Inputs(spark, root).staged_arrivals)


def airline_share_by_origin(spark: SparkSession, root: str) -> DataFrame:
    """The airline with the largest share of each origin country's air arrivals."""
    return queries.airline_share_by_origin(Inputs(spark, root).staged_arrivals)


def match_unmatched_destinations(spark: SparkSession, root: str) -> DataFrame:
    """City rows matching destinations that found none, ignoring case and spaces."""
    inp = Inputs(spark, root)
    return queries.match_unmatched_destinations(inp.star, inp.staged_cities)


def destination_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Destination keys held by more than one destination row."""
    return queries.destination_key_conflicts(Inputs(spark, root).star)


def preview_rows(spark: SparkSession, root: str) -> DataFrame:
    """Twenty staged arrivals for a quick look."""
    return queries.preview_rows(Inputs(spark, root).staged_arrivals)


def sorted_city_list(spark: SparkSession, root: str) -> DataFrame:
    """Staged cities with their position in ascending order."""
    return queries.sorted_city_list(Inputs(spark, root).staged_cities)


def approx_distinct_persons_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct traveller cohorts per filing day."""
    fact = Inputs(spark, root).star["immigration"].filter(F.col("arrival_date").isNotNull())
    out = sketches.approx_distinct_per_group(fact, ["arrival_date"], "person_id", "est_persons")
    return out


def approx_age_quantiles_by_mode(spark: SparkSession, root: str) -> DataFrame:
    """Approximate age quartiles per travel mode."""
    fact = Inputs(spark, root).star["immigration"]
    return sketches.approx_quantiles_per_group(fact, ["mode"], "age", [0.25, 0.5, 0.75], ["q25", "q50", "q75"])


def publish_dashboard_totals(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store arrivals and mean age per filing day at every level of mode, reason and country; returns them."""
    return write_and_reload(queries.dashboard_totals(Inputs(spark, root).staged_arrivals), f"{out or new_run_dir(spark, 'dashboard')}/dashboard_totals")


def arrivals_by_nearest_airport(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals of every place with an airport, at the large airport nearest to it."""
    inp = Inputs(spark, root)
    return queries.arrivals_by_nearest_airport(inp.staged_arrivals, staging.open_airports(inp.raw("airport_codes")))


def city_makeup_by_origin(spark: SparkSession, root: str) -> DataFrame:
    """Mean share of each group in the cities that a country's travellers head for, beside that of all travellers."""
    inp = Inputs(spark, root)
    return queries.city_makeup_by_origin(inp.staged_arrivals, inp.raw("city_demographics"))


# Deliveries and releases -----------------------------------------------------

def estimate_final_arrivals(spark: SparkSession, root: str, day: str | dt.date = "2016-04-30") -> DataFrame:
    """Arrivals per day known by ``day``, and the estimate once late records have landed."""
    return deliveries.estimate_final_arrivals(Inputs(spark, root).arrival_records, day)


def compare_daily_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Shift of each coded column of a day's delivery against the week before."""
    return deliveries.compare_daily_deliveries(Inputs(spark, root).arrival_records)


def export_fact_changes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store each landing day's new and changed fact rows in a folder of its own; returns them."""
    inp = Inputs(spark, root)
    changes = deliveries.fact_changes(inp.arrival_records, inp.code_labels)
    path = f"{out or new_run_dir(spark, 'exports')}/fact_changes"
    return write_and_reload(changes, path, ["export_day"]).select(*changes.columns)


def publish_anonymous_extract(spark: SparkSession, root: str, k: int = 10, out: str | None = None) -> DataFrame:
    """Store the latest arrival records in as much detail as ``k`` people share; returns them."""
    inp = Inputs(spark, root)
    extract = release.anonymous_extract(staging.stage_arrivals(inp.latest_records, inp.code_labels), k)
    return write_and_reload(extract, f"{out or new_run_dir(spark, 'extract')}/arrivals")


# Quality -------------------------------------------------------------------

def check_unique_airport_name(spark: SparkSession, root: str) -> DataFrame:
    """Quality check: no airport name occurs twice."""
    return checks.check_unique_airport_name(Inputs(spark, root).star)


def check_no_nonpositive_age(spark: SparkSession, root: str) -> DataFrame:
    """Quality check: no fact row has an age at or below zero."""
    return checks.check_no_nonpositive_age(Inputs(spark, root).star)


def check_enough_rows_over_30(spark: SparkSession, root: str) -> DataFrame:
    """Quality check: more than 30 fact rows have an age above 30."""
    return checks.check_enough_rows_over_30(Inputs(spark, root).star)


def check_unique_flight(spark: SparkSession, root: str) -> DataFrame:
    """Quality check: no airline and flight number pair occurs twice."""
    return checks.check_unique_flight(Inputs(spark, root).star)


def check_country_in_top_origins(spark: SparkSession, root: str, day: str = "2016-04-20") -> DataFrame:
    """Quality check: the United Kingdom ranks among the top ten origins on one day."""
    return checks.check_country_in_top_origins(Inputs(spark, root).star_on(day), day)


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the star, read the five stored tables back, store the
    report of all five checks beside them, and raise if any failed."""
    inp = Inputs(spark, root)
    out = new_run_dir(spark, "quality_star")
    store = build.star_store(spark, out)
    store.publish(build.write_star(store, inp.arrival_records, inp.code_labels, inp.raw("city_demographics"), inp.raw("airport_codes")), 0)
    report = write_and_reload(checks.star_quality_report(build.read_star(spark, out)), f"{out}/quality_report")
    raise_on_failure(report)
    return report


def referential_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    """Per fact key: NULL, dangling and matched fact rows."""
    return checks.referential_integrity_report(Inputs(spark, root).star)


def surrogate_key_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Surrogate keys shared by different natural keys, per dimension."""
    return checks.surrogate_key_collisions(Inputs(spark, root).staged_arrivals)


def unknown_codes_report(spark: SparkSession, root: str) -> DataFrame:
    """Port and country codes of raw arrivals that do not decode, with record counts."""
    inp = Inputs(spark, root)
    return records.unknown_codes_report(inp.arrival_records, inp.code_labels)


# Raw-record profiles and analyses ----------------------------------------------

def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """NULL count of every raw arrival column."""
    return profiling.null_profile(Inputs(spark, root).arrival_records)


def uniqueness_profile(spark: SparkSession, root: str) -> DataFrame:
    """Whether each raw arrival column identifies rows."""
    return profiling.uniqueness_profile(Inputs(spark, root).arrival_records)


def numeric_profile(spark: SparkSession, root: str) -> DataFrame:
    """Range and mean of each numeric raw arrival column."""
    return profiling.numeric_profile(Inputs(spark, root).arrival_records, RAW_NUMERIC_COLUMNS)


def duplicate_records_report(spark: SparkSession, root: str) -> DataFrame:
    """Repeated and superseded raw arrival records."""
    out = profiling.duplicate_profile(Inputs(spark, root).arrival_records, "cicid")
    return out.select("total_rows", "distinct_rows", F.col("distinct_key").alias("distinct_cicid"),
                      "exact_repeats", "superseded", F.col("repeated_key").alias("repeated_cicid"))


def heavy_hitter_ports(spark: SparkSession, root: str, support: float = 0.0075) -> DataFrame:
    """Ports carrying at least ``support`` of all records (default 0.75 %)."""
    return sketches.heavy_hitters(Inputs(spark, root).arrival_records, "i94port", support, "est_total")


def sample_arrivals(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 20160401) -> DataFrame:
    """A reproducible one-percent Bernoulli sample of raw arrival records."""
    return sketches.bernoulli_sample(Inputs(spark, root).arrival_records, fraction, seed)


def arrivals_by_true_date(spark: SparkSession, root: str) -> DataFrame:
    """Records per true arrival day (latest version of each record)."""
    return records.arrivals_by_true_date(Inputs(spark, root).latest("arrdate"))


def filing_lag_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Records per filing lag in days, with shares."""
    return records.filing_lag_distribution(Inputs(spark, root).latest("arrdate", "dtadfile"))


def rolling_7day_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Records per true arrival day with a trailing seven-day total."""
    return records.rolling_7day_arrivals(Inputs(spark, root).latest("arrdate"))


def stay_length_by_visa(spark: SparkSession, root: str) -> DataFrame:
    """Mean and longest stay per visa class."""
    return records.stay_length_by_visa(Inputs(spark, root).latest("arrdate", "depdate", "visatype"))


def overstay_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Travellers whose departure falls after their admitted-until date."""
    return records.overstay_candidates(Inputs(spark, root).latest("visatype", "depdate", "dtaddto"))


def travel_party_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of travelling party sizes."""
    return records.travel_party_sizes(Inputs(spark, root).latest("airline", "fltno", "arrdate", "i94port", "i94res"))


def stay_length_by_origin(spark: SparkSession, root: str) -> DataFrame:
    """Mean and longest stay per country of residence."""
    inp = Inputs(spark, root)
    return records.stay_length_by_origin(inp.latest("i94res", "arrdate", "depdate"), inp.code_labels)


def arrivals_by_address_state(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per declared address state and how many entered through a port there."""
    inp = Inputs(spark, root)
    return records.arrivals_by_address_state(inp.arrival_records, inp.code_labels)


def arrivals_by_port(spark: SparkSession, root: str) -> DataFrame:
    """Arrival records per port of entry with the port's city and state, busiest first."""
    inp = Inputs(spark, root)
    return records.arrivals_by_port(inp.arrival_records, inp.code_labels)


def age_by_reason(spark: SparkSession, root: str) -> DataFrame:
    """Mean age and arrivals per reason for travel."""
    return queries.age_by_reason(Inputs(spark, root).star)


def visa_type_mix_by_port(spark: SparkSession, root: str) -> DataFrame:
    """Records and share of each visa class per port of entry."""
    return records.visa_type_mix_by_port(Inputs(spark, root).latest("i94port", "visatype"))


def visitors_present_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Travellers in the country at the end of each day."""
    return records.visitors_present_per_day(Inputs(spark, root).latest("arrdate", "depdate"))


def port_day_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Port and filing-day counts far above the port's usual level."""
    return records.port_day_anomalies(Inputs(spark, root).arrival_records)


# Models ----------------------------------------------------------------------

def predict_visa_reason(spark: SparkSession, root: str) -> DataFrame:
    """Predicted reason for arrivals recorded without one."""
    inp = Inputs(spark, root)
    return learning.predict_visa_reason(learning.training_rows(inp.arrival_records, inp.code_labels))


def forecast_daily_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per port forecast for the week after the history ends."""
    history = learning.daily_port_history(Inputs(spark, root).latest("i94port", "arrdate"))
    return learning.forecast_daily_arrivals(history)


def cluster_airport_locations(spark: SparkSession, root: str) -> DataFrame:
    """Large airports grouped into regions by k-means on their coordinates."""
    return learning.cluster_airport_locations(Inputs(spark, root).staged_airports)
