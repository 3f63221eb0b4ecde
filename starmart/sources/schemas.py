"""Declared schemas of the raw inputs and of the tables the jobs produce."""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "string": T.StringType(), "double": T.DoubleType(), "float": T.FloatType(), "int": T.IntegerType(),
    "bigint": T.LongType(), "date": T.DateType(), "boolean": T.BooleanType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def _struct(spec: str) -> T.StructType:
    """``'a int, b string'`` to a nullable StructType (simple types only), without a session."""
    fields = []
    for part in spec.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


# Raw arrival records as delivered to the raw zone: a SAS export, so numbers
# are doubles and dates are text or SAS day numbers.
ARRIVAL_RECORDS = _struct(
    "cicid double, i94yr double, i94mon double, i94cit double, i94res double, "
    "i94port string, arrdate double, i94mode double, i94addr string, depdate double, "
    "i94bir double, i94visa double, count double, dtadfile string, visapost string, "
    "occup string, entdepa string, entdepd string, entdepu string, matflag string, "
    "biryear double, dtaddto string, gender string, insnum string, airline string, "
    "admnum double, fltno string, visatype string, landed_at timestamp_ntz"
)

# Code lists of the label file, one row per (list, code).
CODE_LABELS = _struct("fmt string, code string, label string")

# Raw label-file text, one row per line.
LABEL_TEXT = _struct("line_no bigint, line string")

# City demographics, one row per city and race group; all text as read from CSV.
CITY_DEMOGRAPHICS = _struct(
    "city string, state string, median_age string, male_population string, "
    "female_population string, total_population string, number_of_veterans string, "
    "foreign_born string, average_household_size string, state_code string, "
    "race string, count string"
)

# Worldwide airport list; all text as read from CSV.
AIRPORT_CODES = _struct(
    "ident string, type string, name string, elevation_ft string, continent string, "
    "iso_country string, iso_region string, municipality string, gps_code string, "
    "iata_code string, local_code string, coordinates string"
)

STAGED_ARRIVALS = _struct(
    "immigration_id int, arrival_date date, mode string, reason string, age int, "
    "destination_city string, destination_state string, person_birth int, "
    "person_gender string, person_country string, airline string, flightnumber string"
)

STAGED_CITIES = _struct(
    "city string, median_age double, state string, total_population bigint, "
    "male_pct double, household_size double, white_pct double"
)

STAGED_AIRPORTS = _struct(
    "name string, city string, state string, latitude float, longitude float, elevation int"
)

FACT_IMMIGRATION = _struct(
    "immigration_id int, arrival_date date, mode string, reason string, age int, "
    "destination_id string, airport_id string, flight_id string, person_id string"
)

DIM_PERSON = _struct("birth_year int, gender string, country string, person_id string")

DIM_DESTINATION = _struct(
    "city string, state string, destination_id string, median_age double, "
    "total_population bigint, male_pct double, household_size double, white_pct double"
)

DIM_FLIGHT = _struct("airline string, flightnumber string, flight_id string")

DIM_AIRPORT = _struct(
    "airport_id string, name string, latitude float, longitude float, elevation int"
)

CODEBOOK = _struct("format string, code string, label string")

RAW_TABLES = {
    "arrival_records": ARRIVAL_RECORDS,
    "code_labels": CODE_LABELS,
    "label_text": LABEL_TEXT,
    "city_demographics": CITY_DEMOGRAPHICS,
    "airport_codes": AIRPORT_CODES,
}
