"""Data dictionary of the star: one row per column, named ``table.column``,
with its Spark type and a description.  Types come from the declared
schemas, so the dictionary cannot drift from the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.sources.schemas import DIM_AIRPORT, DIM_DESTINATION, DIM_FLIGHT, DIM_PERSON, FACT_IMMIGRATION

# What each star column holds.
DESCRIPTIONS = {
    "immigration.immigration_id": "Record id of the arrival (the raw cicid, truncated to an integer).",
    "immigration.arrival_date": "Date the arrival record was filed (not the true arrival day); NULL when the "
                                "filing date is missing or invalid.",
    "immigration.mode": "Travel mode: air, sea, land or not reported.",
    "immigration.reason": "Main reason for travel from the visa category: business, pleasure, student or none.",
    "immigration.age": "Age in years; NULL when unknown, zero or negative.",
    "immigration.destination_id": "Key of the destination (hash of city and state); NULL when either is unknown.",
    "immigration.airport_id": "Key of the destination's large airport, equal to destination_id for every mode; "
                              "may match no airport row.",
    "immigration.flight_id": "Key of the flight (hash of airline and flight number).",
    "immigration.person_id": "Key of the traveller cohort (hash of birth year, gender and country).",
    "person.birth_year": "Birth year of the cohort.",
    "person.gender": "Gender code, lower case, as recorded.",
    "person.country": "Country of residence, lower case.",
    "person.person_id": "Cohort key; NULL when any part is NULL.",
    "destination.city": "Destination city from the port of entry, lower case.",
    "destination.state": "Destination state (or country) from the port of entry, lower case.",
    "destination.destination_id": "Destination key; NULL when city or state is NULL.",
    "destination.median_age": "Median age of the city's residents.",
    "destination.total_population": "Resident population of the city.",
    "destination.male_pct": "Share of male residents, a fraction of 1 rounded to two places.",
    "destination.household_size": "Average household size.",
    "destination.white_pct": "Share of residents in the White group, a fraction of 1 rounded to two places.",
    "flight.airline": "Airline code, lower case, spaces kept.",
    "flight.flightnumber": "Flight number as recorded (leading zeros kept).",
    "flight.flight_id": "Flight key; NULL when the flight number is NULL.",
    "airport.airport_id": "Key of the place the airport serves, hashed like destination_id.",
    "airport.name": "Airport name, lower case.",
    "airport.latitude": "Latitude in degrees.",
    "airport.longitude": "Longitude in degrees.",
    "airport.elevation": "Elevation in whole metres, truncated.",
}

STAR_SCHEMAS = {"immigration": FACT_IMMIGRATION, "person": DIM_PERSON, "destination": DIM_DESTINATION,
                "flight": DIM_FLIGHT, "airport": DIM_AIRPORT}


def data_dictionary(spark: SparkSession) -> DataFrame:
    """``(name, type, description)`` for every column of the five star tables."""
    rows = [(f"{table}.{field.name}", field.dataType.simpleString(), DESCRIPTIONS[f"{table}.{field.name}"])
            for table, schema in STAR_SCHEMAS.items() for field in schema.fields]
    return spark.createDataFrame(rows, "name string, type string, description string")
