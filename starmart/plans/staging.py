"""Staging jobs: raw arrivals, city demographics and airports to clean tables.

Decoding by code list is a left join against a small lookup table, broadcast
behind a size check, so staging the large arrivals table is a single
map-only stage: no shuffle, no Python, one pass over the pruned Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.expressions import (
    decode_travel_mode,
    decode_visa_reason,
    excluded_country_label,
    feet_to_metres,
    parse_compact_date,
    region_to_state,
    rounded_ratio,
    split_coordinates,
    to_double,
    to_int,
    to_long,
)
from starmart.operators.relational import assert_unique_key
from starmart.sources.codebook import COUNTRY_FORMAT, PORT_FORMAT, code_list, decode_countries, decode_ports

STAGED_ARRIVAL_COLUMNS = [
    "immigration_id", "arrival_date", "mode", "reason", "age", "destination_city",
    "destination_state", "person_birth", "person_gender", "person_country", "airline",
    "flightnumber",
]

# Columns of the raw arrivals that staging reads; the scan prunes all others.
_ARRIVAL_INPUTS = ["cicid", "dtadfile", "i94bir", "biryear", "gender", "i94res", "i94port",
                   "i94mode", "i94visa", "airline", "fltno"]


def port_lookup(code_labels: DataFrame) -> DataFrame:
    """Port code to (city, state), one row per code, ready to broadcast."""
    ports = assert_unique_key(decode_ports(code_labels), ["port_code"], "port code list")
    return ports


def country_lookup(code_labels: DataFrame) -> DataFrame:
    """Integer country code to country name, one row per code, ready to broadcast."""
    countries = assert_unique_key(decode_countries(code_labels), ["code"], "country code list")
    return countries


def decoding_lookups(code_labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The port and country lookups of :func:`stage_arrivals`, prepared once
    for reuse across many batches."""
    return port_lookup(code_labels), country_lookup(code_labels)


def stage_arrivals(raw: DataFrame, code_labels: DataFrame, on_unknown_code: str = "raise",
                   lookups: tuple[DataFrame, DataFrame] | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Clean and decode raw arrival records, one output row per input row.

    * ``immigration_id``, ``age``, ``person_birth``: ``cicid``, ``i94bir``,
      ``biryear`` truncated to int.
    * ``arrival_date``: ``dtadfile`` when it is a valid ``yyyyMMdd`` date.
      This is the filing date; the true arrival day is ``arrdate``.
    * ``mode``, ``reason``: decoded ``i94mode`` and ``i94visa``; an unknown
      code fails the query unless ``on_unknown_code`` says otherwise.
    * ``destination_city``, ``destination_state``: the port label's first two
      comma tokens; NULL for unknown codes and labels without a comma.
    * ``person_country``: the residence country's name, NULL when unknown or
      excluded.
    * ``person_gender``, ``airline``: lower-cased; ``flightnumber`` unchanged.

    ``lookups`` may carry the prepared result of :func:`decoding_lookups`;
    raw columns named in ``keep`` are passed through unchanged after the
    staged columns.
    """
    ports, countries = lookups if lookups is not None else decoding_lookups(code_labels)
    arrivals = raw.select(*_ARRIVAL_INPUTS, *[c for c in keep if c not in _ARRIVAL_INPUTS]) \
        .withColumn("_res", to_int("i94res"))
    joined = (arrivals
              .join(ports, arrivals["i94port"] == ports["port_code"], "left")
              .join(countries, F.col("_res") == countries["code"], "left"))
    return joined.select(
        to_int("cicid").alias("immigration_id"),
        parse_compact_date("dtadfile").alias("arrival_date"),
        decode_travel_mode("i94mode", on_unknown_code).alias("mode"),
        decode_visa_reason("i94visa", on_unknown_code).alias("reason"),
        to_int("i94bir").alias("age"),
        F.col("city").alias("destination_city"),
        F.col("state").alias("destination_state"),
        to_int("biryear").alias("person_birth"),
        F.lower("gender").alias("person_gender"),
        F.col("country").alias("person_country"),
        F.lower("airline").alias("airline"),
        F.col("fltno").alias("flightnumber"),
        *[F.col(c) for c in keep],
    )


def stage_arrivals_required(raw: DataFrame, code_labels: DataFrame) -> DataFrame:
    """Staged arrivals keeping only rows with an arrival date, mode and reason."""
    staged = stage_arrivals(raw, code_labels)
    return staged.dropna(subset=["arrival_date", "mode", "reason"])


def validate_arrivals(raw: DataFrame, code_labels: DataFrame) -> DataFrame:
    """Raw arrival records with ``problem``: the first validation failure, or NULL.

    Checked in order: ``bad_date`` (``dtadfile`` not a valid ``yyyyMMdd``),
    ``unknown_port`` (NULL or not an exact port code), ``unknown_country``
    (NULL, or no country code with that integer whose label can be decoded),
    ``bad_age`` (NULL or not above 0).
    """
    port_codes = (code_list(code_labels, PORT_FORMAT).select(F.col("code").alias("_port")).distinct())
    country_codes = (
        code_list(code_labels, COUNTRY_FORMAT).filter(~excluded_country_label("label"))
        .select(to_int("code").alias("_country")).distinct())
    flagged = (raw.withColumn("_res", to_int("i94res"))
               .join(port_codes, F.col("i94port") == F.col("_port"), "left")
               .join(country_codes, F.col("_res") == F.col("_country"), "left"))
    problem = (F.when(parse_compact_date("dtadfile").isNull(), F.lit("bad_date"))
               .when(F.col("_port").isNull(), F.lit("unknown_port"))
               .when(F.col("_country").isNull(), F.lit("unknown_country"))
               .when(F.coalesce(F.col("i94bir") <= 0, F.lit(True)), F.lit("bad_age")))
    return flagged.select(*raw.columns, problem.alias("problem"))


def validation_labels(validated: DataFrame) -> DataFrame:
    """``(cicid bigint, landed_at, problem)`` of validated records."""
    return validated.select(to_long("cicid").alias("cicid"), "landed_at", "problem")


def stage_cities(raw_cities: DataFrame, race: str = "White") -> DataFrame:
    """One row per city and state from the rows of one race group, with ratios.

    City and state code are lower-cased (the city is not trimmed); numbers are
    parsed from text; ``male_pct`` and ``white_pct`` are shares of the total
    population rounded to two places.  A whole-row distinct collapses repeated
    rows; conflicting rows for one city both stay.
    """
    kept = raw_cities.filter(F.col("race") == F.lit(race))
    return kept.select(
        F.lower("city").alias("city"),
        to_double("median_age").alias("median_age"),
        F.lower("state_code").alias("state"),
        to_long("total_population").alias("total_population"),
        rounded_ratio("male_population", "total_population").alias("male_pct"),
        to_double("average_household_size").alias("household_size"),
        rounded_ratio("count", "total_population").alias("white_pct"),
    ).distinct()


def stage_airports(raw_airports: DataFrame, airport_type: str = "large_airport", country: str = "US") -> DataFrame:
    """Airports of one type and country with coordinates, state and elevation in metres.

    A coordinate that is not a number fails the query for kept rows.
    """
    kept = raw_airports.filter((F.col("type") == F.lit(airport_type)) & (F.col("iso_country") == F.lit(country)))
    coords = split_coordinates("coordinates")
    return kept.select(
        F.lower("name").alias("name"),
        F.lower("municipality").alias("city"),
        region_to_state("iso_region").alias("state"),
        coords.getField("latitude").alias("latitude"),
        coords.getField("longitude").alias("longitude"),
        feet_to_metres("elevation_ft").alias("elevation"),
    )


def open_airports(raw_airports: DataFrame, country: str = "US") -> DataFrame:
    """Airports of every type that are not closed and have two numeric coordinates: type, name, city, state and coordinates."""
    coords = split_coordinates("coordinates", on_error="null")
    kept = raw_airports.filter((F.col("iso_country") == F.lit(country)) & (F.col("type") != "closed"))
    return kept.select("type", F.lower("name").alias("name"), F.lower("municipality").alias("city"), region_to_state("iso_region").alias("state"),
                       coords.getField("latitude").alias("latitude"), coords.getField("longitude").alias("longitude")).dropna(subset=["latitude", "longitude"])


# Reference SQL (DuckDB dialect over the raw tables registered by name) stating
# what the staging jobs return.  Used by the tests to check the Spark plans.

PORT_LOOKUP_SQL = """
SELECT code AS port_code,
       CASE WHEN len(string_split(lower(label), ',')) >= 2
            THEN trim(string_split(lower(label), ',')[1], ' ') END AS city,
       CASE WHEN len(string_split(lower(label), ',')) >= 2
            THEN trim(string_split(lower(label), ',')[2], ' ') END AS state
FROM code_labels WHERE fmt = '$i94prtl'
"""

COUNTRY_LOOKUP_SQL = """
SELECT TRY_CAST(code AS INTEGER) AS code, lower(trim(label, ' ')) AS country
FROM code_labels
WHERE fmt = 'i94cntyl'
  AND NOT (trim(label, ' ') LIKE 'INVALID:%' OR trim(label, ' ') LIKE 'Collapsed%'
           OR trim(label, ' ') LIKE 'No Country Code%')
"""

STAGED_ARRIVALS_SQL = f"""
WITH ports AS ({PORT_LOOKUP_SQL}), countries AS ({COUNTRY_LOOKUP_SQL})
SELECT TRY_CAST(trunc(a.cicid) AS INTEGER) AS immigration_id,
       CASE WHEN regexp_full_match(a.dtadfile, '[0-9]{{8}}')
            THEN CAST(try_strptime(a.dtadfile, '%Y%m%d') AS DATE) END AS arrival_date,
       CASE WHEN a.i94mode IS NULL OR a.i94mode = 9 THEN 'not reported' WHEN a.i94mode = 1 THEN 'air'
            WHEN a.i94mode = 2 THEN 'sea' WHEN a.i94mode = 3 THEN 'land' END AS mode,
       CASE WHEN a.i94visa IS NULL THEN 'none' WHEN a.i94visa = 1 THEN 'business'
            WHEN a.i94visa = 2 THEN 'pleasure' WHEN a.i94visa = 3 THEN 'student' END AS reason,
       TRY_CAST(trunc(a.i94bir) AS INTEGER) AS age,
       p.city AS destination_city, p.state AS destination_state,
       TRY_CAST(trunc(a.biryear) AS INTEGER) AS person_birth,
       lower(a.gender) AS person_gender, c.country AS person_country,
       lower(a.airline) AS airline, a.fltno AS flightnumber
FROM arrival_records a
LEFT JOIN ports p ON a.i94port = p.port_code
LEFT JOIN countries c ON TRY_CAST(trunc(a.i94res) AS INTEGER) = c.code
"""

STAGED_ARRIVALS_REQUIRED_SQL = f"""
SELECT * FROM ({STAGED_ARRIVALS_SQL}) s
WHERE arrival_date IS NOT NULL AND mode IS NOT NULL AND reason IS NOT NULL
"""


def _ratio_sql(n: str, d: str) -> str:
    # Half-up rounding of the shortest decimal text of the double quotient.
    q = f"(TRY_CAST({n} AS DOUBLE) / NULLIF(TRY_CAST({d} AS DOUBLE), 0))"
    return f"CAST(round(CAST(CAST({q} AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE)"


STAGED_CITIES_SQL = f"""
SELECT DISTINCT lower(city) AS city, TRY_CAST(median_age AS DOUBLE) AS median_age,
       lower(state_code) AS state,
       TRY_CAST(trunc(TRY_CAST(total_population AS DOUBLE)) AS BIGINT) AS total_population,
       {_ratio_sql('male_population', 'total_population')} AS male_pct,
       TRY_CAST(average_household_size AS DOUBLE) AS household_size,
       {_ratio_sql('"count"', 'total_population')} AS white_pct
FROM city_demographics WHERE race = 'White'
"""

STAGED_AIRPORTS_SQL = """
SELECT lower(name) AS name, lower(municipality) AS city,
       CASE WHEN len(string_split(iso_region, '-')) >= 2 THEN lower(string_split(iso_region, '-')[2]) END AS state,
       CASE WHEN len(string_split(coordinates, ',')) >= 2
            THEN CAST(trim(string_split(coordinates, ',')[1], ' ') AS FLOAT) END AS latitude,
       CASE WHEN len(string_split(coordinates, ',')) >= 2
            THEN CAST(trim(string_split(coordinates, ',')[2], ' ') AS FLOAT) END AS longitude,
       TRY_CAST(trunc(TRY_CAST(elevation_ft AS DOUBLE) * 0.3048::DOUBLE) AS INTEGER) AS elevation
FROM airport_codes WHERE type = 'large_airport' AND iso_country = 'US'
"""

VALIDATE_ARRIVALS_SQL = """
SELECT TRY_CAST(trunc(a.cicid) AS BIGINT) AS cicid, a.landed_at,
       CASE WHEN NOT coalesce(regexp_full_match(a.dtadfile, '[0-9]{8}')
                              AND try_strptime(a.dtadfile, '%Y%m%d') IS NOT NULL, false) THEN 'bad_date'
            WHEN a.i94port IS NULL OR a.i94port NOT IN (SELECT code FROM code_labels WHERE fmt = '$i94prtl')
                 THEN 'unknown_port'
            WHEN a.i94res IS NULL OR TRY_CAST(trunc(a.i94res) AS INTEGER) NOT IN
                 (SELECT TRY_CAST(code AS INTEGER) FROM code_labels WHERE fmt = 'i94cntyl'
                    AND NOT regexp_matches(trim(label, ' '), '^(INVALID:|Collapsed|No Country Code)')) THEN 'unknown_country'
            WHEN a.i94bir IS NULL OR a.i94bir <= 0 THEN 'bad_age' END AS problem
FROM arrival_records a
"""
