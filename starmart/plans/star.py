"""The star schema: one arrivals fact table and four dimensions.

Dimension keys are content hashes of their natural keys, so the fact table
computes its keys from the same staged columns without joining any
dimension: building the fact is a map-only stage.  Each dimension is a
``distinct`` over a few staged columns, which Spark partially aggregates
before the shuffle, so the shuffle carries at most one row per distinct key
per task however skewed the arrivals are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.expressions import nullify_non_positive, null_safe_key, surrogate_key
from starmart.plans.staging import STAGED_AIRPORTS_SQL, STAGED_ARRIVALS_SQL, STAGED_CITIES_SQL


@dataclass(frozen=True)
class DimensionKey:
    """A dimension's natural key in staged arrivals and its key column."""

    name: str
    key_column: str
    parts: tuple[str, ...]


PERSON = DimensionKey("person", "person_id", ("person_birth", "person_gender", "person_country"))
DESTINATION = DimensionKey("destination", "destination_id", ("destination_city", "destination_state"))
FLIGHT = DimensionKey("flight", "flight_id", ("airline", "flightnumber"))

STAR_TABLES = ("immigration", "person", "destination", "flight", "airport")

# Natural key of each stored dimension; rows are added only for new keys.
DIM_NATURAL_KEYS = {
    "person": ("birth_year", "gender", "country"),
    "destination": ("city", "state"),
    "flight": ("airline", "flightnumber"),
    "airport": ("city", "state"),
}


def dim_person(staged: DataFrame, key=surrogate_key) -> DataFrame:
    """Distinct (birth year, gender, country) cohorts with ``person_id``.

    ``person_id`` is NULL when any part is NULL, so several rows may share a
    NULL key.  A row is a cohort, not an individual.
    """
    cohorts = staged.select(
        F.col("person_birth").alias("birth_year"),
        F.col("person_gender").alias("gender"),
        F.col("person_country").alias("country"),
    ).distinct()
    return cohorts.withColumn("person_id", key("birth_year", "gender", "country"))


def dim_destination(staged: DataFrame, staged_cities: DataFrame, key=surrogate_key) -> DataFrame:
    """Distinct (city, state) of arrivals with ``destination_id``, left-joined to
    staged city demographics on city and state.  A place matching k city rows
    yields k rows; an unmatched place one row with NULL demographics."""
    places = staged.select(
        F.col("destination_city").alias("city"),
        F.col("destination_state").alias("state"),
    ).distinct().withColumn("destination_id", key("city", "state"))
    cities = staged_cities
    joined = places.join(
        cities.withColumnsRenamed({"city": "_c_city", "state": "_c_state"}),
        (places["city"] == F.col("_c_city")) & (places["state"] == F.col("_c_state")),
        "left",
    )
    return joined.select("city", "state", "destination_id", "median_age", "total_population",
                         "male_pct", "household_size", "white_pct")


def dim_flight(staged: DataFrame, key=surrogate_key) -> DataFrame:
    """Distinct (airline, flight number) with a known airline, with ``flight_id``.

    A NULL flight number is kept as a value and gives a NULL key.
    """
    pairs = (staged.filter(F.col("airline").isNotNull())
             .select("airline", "flightnumber")
             .distinct())
    return pairs.withColumn("flight_id", key("airline", "flightnumber"))


def one_airport_per_place(staged_airports: DataFrame) -> DataFrame:
    """One airport per (city, state): the first by name, latitude, longitude,
    elevation.  A grouped ``min`` over a struct, so it aggregates map-side."""
    best = (staged_airports
            .filter(F.col("city").isNotNull() & F.col("state").isNotNull())
            .groupBy("city", "state")
            .agg(F.min(F.struct("name", "latitude", "longitude", "elevation")).alias("_a")))
    return best.select("city", "state", "_a.name", "_a.latitude", "_a.longitude", "_a.elevation")


def dim_airport(staged: DataFrame, staged_airports: DataFrame, key=surrogate_key, with_place: bool = False) -> DataFrame:
    """One large airport for each arrival destination that has one.

    ``airport_id`` is hashed like ``destination_id``, from city and state.
    Airports are reduced to one per place before the join, and the places of
    arrivals are reduced to distinct pairs, so the join is between two small
    tables.  ``with_place`` adds the city and state, which tell apart two
    places that share a key.
    """
    places = (staged.select(F.col("destination_city").alias("city"), F.col("destination_state").alias("state"))
              .filter(F.col("city").isNotNull() & F.col("state").isNotNull())
              .distinct())
    airports = (one_airport_per_place(staged_airports))
    joined = places.join(airports, ["city", "state"], "inner")
    return joined.select(key("city", "state").alias("airport_id"), "name", "latitude", "longitude", "elevation",
                         *["city", "state"] * with_place)


def fact_immigration(staged: DataFrame, key=surrogate_key, keep: tuple[str, ...] = ()) -> DataFrame:
    """One fact row per staged arrival, with dimension keys computed in place.

    Ages at or below zero become NULL.  ``airport_id`` equals
    ``destination_id`` for every row and mode; keys may point to no
    dimension row.  Staged columns named in ``keep`` follow unchanged.
    """
    destination = key("destination_city", "destination_state")
    return staged.select(
        "immigration_id",
        "arrival_date",
        "mode",
        "reason",
        nullify_non_positive("age").alias("age"),
        destination.alias("destination_id"),
        destination.alias("airport_id"),
        key("airline", "flightnumber").alias("flight_id"),
        key("person_birth", "person_gender", "person_country").alias("person_id"),
        *keep,
    )


def fact_null_safe_keys(staged: DataFrame) -> DataFrame:
    """The fact table with keys that are never NULL and never collide across
    part boundaries (hashes of JSON arrays of the parts)."""
    return fact_immigration(staged, key=null_safe_key)


class LazyStar(Mapping):
    """The five star tables, each planned on first access only, so a query
    that reads two tables never plans (or size-checks inputs of) the others."""

    def __init__(self, builders: dict[str, Callable[[], DataFrame]]):
        self._builders = builders
        self._tables: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self._builders[name]()
        return self._tables[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._builders)

    def __len__(self) -> int:
        return len(self._builders)


def build_star(staged_arrivals: DataFrame, staged_cities: DataFrame, staged_airports: DataFrame,
               key=surrogate_key) -> LazyStar:
    """The five star tables from the three staged tables, planned lazily."""
    return LazyStar({
        "immigration": lambda: fact_immigration(staged_arrivals, key),
        "person": lambda: dim_person(staged_arrivals, key),
        "destination": lambda: dim_destination(staged_arrivals, staged_cities, key),
        "flight": lambda: dim_flight(staged_arrivals, key),
        "airport": lambda: dim_airport(staged_arrivals, staged_airports, key),
    })


def with_join_hints(star: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The star with a hint on each dimension, for queries that Spark has to plan from estimates alone.

    Spark derives the size of a table from that of the compressed columns behind
    it, so it takes flights, and facts grouped by key, for small and collects them
    in the driver.  Places are bounded by the port code list and persons by
    years, genders and countries, so these are broadcast; flights never are.
    """
    return {**star, **{name: F.broadcast(star[name]) for name in ("person", "destination", "airport")}, "flight": star["flight"].hint("merge")}


def denormalized_arrivals(star: Mapping[str, DataFrame]) -> DataFrame:
    """Each fact row left-joined to all four dimensions on their keys.

    A key matching k dimension rows repeats the fact row k times; NULL keys
    never match and give NULL dimension columns.  Places and persons are
    broadcast (see :func:`with_join_hints`).  Flights grow with the data, so
    they are joined last: the facts are shuffled once, without the other keys.
    """
    star = with_join_hints(star)
    fact = star["immigration"]

    # For NULL a value that no dimension holds, so that rows without a key do not meet in one task.
    flight_id = F.coalesce(fact["flight_id"], F.concat(F.lit("-"), fact["immigration_id"].cast("string")))
    person = star["person"].select(F.col("person_id").alias("_person_id"), "birth_year", "gender", "country")
    destination = (star["destination"].select(
        F.col("destination_id").alias("_destination_id"), "city", "state", "median_age", "total_population"))
    flight = star["flight"].select(F.col("flight_id").alias("_flight_id"), "airline", "flightnumber")
    airport = (star["airport"].select(
        F.col("airport_id").alias("_airport_id"), F.col("name").alias("airport_name"), "latitude", "longitude"))
    wide = (fact
            .join(person, fact["person_id"] == F.col("_person_id"), "left")
            .join(destination, fact["destination_id"] == F.col("_destination_id"), "left")
            .join(airport, fact["airport_id"] == F.col("_airport_id"), "left")
            .join(flight, flight_id == F.col("_flight_id"), "left"))
    return wide.select(
        "immigration_id", "arrival_date", "mode", "reason", "age", "birth_year", "gender", "country",
        "city", "state", "median_age", "total_population", "airline", "flightnumber", "airport_name",
        "latitude", "longitude",
    )


# Reference SQL (DuckDB dialect over the raw tables registered by name) stating
# what the star builders return.  ``STAR_CTES`` defines the three staged and
# five star tables as common table expressions for the query SQL.

STAR_CTES = f"""
staged AS ({STAGED_ARRIVALS_SQL}),
staged_cities AS ({STAGED_CITIES_SQL}),
staged_airports AS ({STAGED_AIRPORTS_SQL}),
immigration AS (
  SELECT immigration_id, arrival_date, mode, reason, CASE WHEN age > 0 THEN age END AS age,
         sha256(destination_city || destination_state) AS destination_id,
         sha256(destination_city || destination_state) AS airport_id,
         sha256(airline || flightnumber) AS flight_id,
         sha256(CAST(person_birth AS VARCHAR) || person_gender || person_country) AS person_id
  FROM staged),
person AS (
  SELECT birth_year, gender, country, sha256(CAST(birth_year AS VARCHAR) || gender || country) AS person_id
  FROM (SELECT DISTINCT person_birth AS birth_year, person_gender AS gender, person_country AS country
        FROM staged)),
destination AS (
  SELECT p.city, p.state, sha256(p.city || p.state) AS destination_id, c.median_age, c.total_population,
         c.male_pct, c.household_size, c.white_pct
  FROM (SELECT DISTINCT destination_city AS city, destination_state AS state FROM staged) p
  LEFT JOIN staged_cities c ON p.city = c.city AND p.state = c.state),
flight AS (
  SELECT airline, flightnumber, sha256(airline || flightnumber) AS flight_id
  FROM (SELECT DISTINCT airline, flightnumber FROM staged WHERE airline IS NOT NULL)),
airport AS (
  SELECT sha256(p.city || p.state) AS airport_id, a.name, a.latitude, a.longitude, a.elevation
  FROM (SELECT DISTINCT destination_city AS city, destination_state AS state FROM staged
        WHERE destination_city IS NOT NULL AND destination_state IS NOT NULL) p
  JOIN (SELECT * FROM staged_airports WHERE city IS NOT NULL AND state IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY city, state
                                   ORDER BY name NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST,
                                            elevation NULLS FIRST) = 1) a
    ON p.city = a.city AND p.state = a.state)
"""

FACT_IMMIGRATION_SQL = f"WITH {STAR_CTES} SELECT * FROM immigration"
DIM_PERSON_SQL = f"WITH {STAR_CTES} SELECT * FROM person"
DIM_DESTINATION_SQL = f"WITH {STAR_CTES} SELECT * FROM destination"
DIM_FLIGHT_SQL = f"WITH {STAR_CTES} SELECT * FROM flight"
DIM_AIRPORT_SQL = f"WITH {STAR_CTES} SELECT * FROM airport"

FACT_NULL_SAFE_KEYS_SQL = f"""
WITH {STAR_CTES}
SELECT immigration_id, arrival_date, mode, reason, CASE WHEN age > 0 THEN age END AS age,
       sha256(CAST(to_json([destination_city, destination_state]) AS VARCHAR)) AS destination_id,
       sha256(CAST(to_json([destination_city, destination_state]) AS VARCHAR)) AS airport_id,
       sha256(CAST(to_json([airline, flightnumber]) AS VARCHAR)) AS flight_id,
       sha256(CAST(to_json([CAST(person_birth AS VARCHAR), person_gender, person_country]) AS VARCHAR)) AS person_id
FROM staged
"""

DENORMALIZED_ARRIVALS_SQL = f"""
WITH {STAR_CTES}
SELECT i.immigration_id, i.arrival_date, i.mode, i.reason, i.age, p.birth_year, p.gender, p.country,
       d.city, d.state, d.median_age, d.total_population, f.airline, f.flightnumber, a.name AS airport_name,
       a.latitude, a.longitude
FROM immigration i
LEFT JOIN person p ON i.person_id = p.person_id
LEFT JOIN destination d ON i.destination_id = d.destination_id
LEFT JOIN flight f ON i.flight_id = f.flight_id
LEFT JOIN airport a ON i.airport_id = a.airport_id
"""

SPLIT_RAW_BY_DAY_SQL = "SELECT *, CAST(landed_at AS DATE) AS landing_day FROM arrival_records"

# The fact over the latest version of each record.
MERGED_FACT_SQL = FACT_IMMIGRATION_SQL.replace(
    "FROM arrival_records a", "FROM (SELECT DISTINCT * FROM arrival_records QUALIFY rank() OVER (PARTITION BY cicid ORDER BY landed_at DESC) = 1) a")
