"""Analytical queries over the star and the staged tables.

Queries take the star as a ``{name: DataFrame}`` mapping (stored tables or
lazy plans alike).  Joins of the fact to a dimension first aggregate the fact
on the join key (and the grouping columns it carries), so only one row per
key and group crosses the shuffle, then join that small result to the
dimension.  A fact row whose key matches k dimension rows still counts k
times, because the join repeats the partial counts k times before they are
summed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.relational import top_per_group, with_position
from starmart.operators.sphere import nearest_site
from starmart.plans.staging import STAGED_ARRIVALS_SQL
from starmart.plans.star import STAR_CTES

Star = Mapping[str, DataFrame]


def _day(day: str | dt.date | None) -> Column | None:
    if day is None:
        return None
    return F.lit(str(day)).cast("date")


def _partial_counts(fact: DataFrame, keys: list[str], with_age: bool = False) -> DataFrame:
    """Fact rows per key combination, with age sums when needed."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    if with_age:
        aggs += [F.sum("age").alias("_age_sum"), F.count("age").alias("_age_n")]
    return fact.groupBy(*keys).agg(*aggs)


def _mean_age() -> Column:
    return F.try_divide(F.sum("_age_sum").cast("double"), F.sum("_age_n")).alias("avg_age")


def origins_by_mode_reason(star: Star, day: str | dt.date | None = "2016-04-30") -> DataFrame:
    """Arrivals and mean age by origin country, mode and reason on one day.

    Arrivals whose person key is NULL (any cohort part missing) are not
    counted.  Ages at or below zero are already NULL in the fact and do not
    enter the mean.
    """
    fact = star["immigration"]
    if day is not None:
        fact = fact.filter(F.col("arrival_date") == _day(day))
    partial = _partial_counts(fact.filter(F.col("person_id").isNotNull()), ["person_id", "mode", "reason"], True)
    person = star["person"].select("person_id", "country")
    joined = partial.join(person, "person_id")
    out = joined.groupBy("country", "mode", "reason").agg(_mean_age(), F.sum("_n").alias("total"))
    return out.orderBy(F.desc("total"), "country", "mode", "reason")


def destinations_by_origin(star: Star, day: str | dt.date | None = "2016-04-30", mode: str = "sea") -> DataFrame:
    """Arrivals by destination city, state and origin country for one mode on one day."""
    fact = star["immigration"].filter(F.col("mode") == F.lit(mode))
    if day is not None:
        fact = fact.filter(F.col("arrival_date") == _day(day))
    partial = _partial_counts(
        fact.filter(F.col("person_id").isNotNull() & F.col("destination_id").isNotNull()),
        ["destination_id", "person_id"])
    destination = star["destination"].select("destination_id", "city", "state")
    person = star["person"].select("person_id", "country")
    joined = partial.join(destination, "destination_id").join(person, "person_id")
    out = joined.groupBy("city", "state", "country").agg(F.sum("_n").alias("total"))
    return out.orderBy(F.desc("total"), "city", "state", "country")


def country_totals(star: Star, day: str | dt.date | None) -> DataFrame:
    """Arrivals per origin country on ``day``, or over all rows when ``day`` is None."""
    fact = star["immigration"]
    if day is not None:
        fact = fact.filter(F.col("arrival_date") == _day(day))
    partial = _partial_counts(fact.filter(F.col("person_id").isNotNull()), ["person_id"])
    person = star["person"].select("person_id", "country")
    return partial.join(person, "person_id").groupBy("country").agg(F.sum("_n").alias("total"))


def top_origin_countries(star: Star, day: str | dt.date | None = "2016-04-15") -> DataFrame:
    """Arrivals per origin country on one day, or over all days when ``day`` is None, ranked by total descending then country.

    The code list bounds the countries, so one task can rank their totals.
    """
    rank = F.row_number().over(Window.orderBy(F.desc("total"), F.asc_nulls_first("country")))
    return country_totals(star, day).select("country", "total", rank.alias("rank"))


def daily_arrivals(star: Star) -> DataFrame:
    """Fact rows per arrival (filing) date, NULL dates a group, busiest first."""
    fact = star["immigration"]
    return fact.groupBy("arrival_date").agg(F.count(F.lit(1)).alias("total")).orderBy(F.desc("total"), "arrival_date")


def airports_per_city(staged_airports: DataFrame) -> DataFrame:
    """Named large airports per city name, ignoring state."""
    out = staged_airports.groupBy("city").agg(F.count("name").alias("total"))
    return out.orderBy(F.desc("total"), "city")


def table_sizes(tables: Mapping[str, DataFrame], names: tuple[str, ...] | None = None) -> DataFrame:
    """One row per table with its row count."""
    names = names or tuple(tables)
    parts = [tables[n].agg(F.count(F.lit(1)).alias("total")).select(F.lit(n).alias("table_name"), "total")
             for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def enriched_destinations(star: Star) -> DataFrame:
    """Destination rows that carry city demographics."""
    return star["destination"].filter(F.col("median_age").isNotNull())


def arrivals_by_reason(star: Star) -> DataFrame:
    """Fact rows per reason for travel."""
    return star["immigration"].groupBy("reason").agg(F.count(F.lit(1)).alias("total"))


def average_age(star: Star) -> DataFrame:
    """Mean age of all arrivals, the number of known ages and all rows."""
    return star["immigration"].agg(
        F.avg("age").alias("avg_age"),
        F.count("age").alias("with_age"),
        F.count(F.lit(1)).alias("total"),
    )


def arrivals_by_mode(star: Star) -> DataFrame:
    """Fact rows per travel mode."""
    return star["immigration"].groupBy("mode").agg(F.count(F.lit(1)).alias("total"))


def age_by_mode(star: Star) -> DataFrame:
    """Mean age and number of arrivals per travel mode."""
    return (star["immigration"].groupBy("mode")
            .agg(F.avg("age").alias("avg_age"), F.count(F.lit(1)).alias("total")))


def age_by_reason(star: Star) -> DataFrame:
    """Mean age and number of arrivals per reason for travel (ages at or
    below zero are NULL in the fact and do not enter the mean)."""
    return star["immigration"].groupBy("reason").agg(F.avg("age").alias("avg_age"),
                                                     F.count(F.lit(1)).alias("total"))


def cities_by_mode(star: Star) -> DataFrame:
    """Arrivals per destination city and mode, ranked within each mode."""
    fact = star["immigration"].filter(F.col("destination_id").isNotNull())
    partial = _partial_counts(fact, ["destination_id", "mode"])
    destination = star["destination"].select("destination_id", "city", "state")
    totals = partial.join(destination, "destination_id").groupBy("city", "state", "mode").agg(
        F.sum("_n").alias("total"))
    w = Window.partitionBy("mode").orderBy(F.desc("total"), F.asc_nulls_first("city"), F.asc_nulls_first("state"))
    return totals.withColumn("rank", F.row_number().over(w).cast("int")).orderBy("mode", "rank")


def arrivals_by_location(star: Star, mode: str | None = "air") -> DataFrame:
    """Arrivals per destination airport with its coordinates (for a map).

    Only facts of ``mode`` count (all modes when None); places without a
    large airport drop out.  Where two places share a key, its arrivals count
    once, at the airport whose name comes first.
    """
    fact = star["immigration"].filter(F.col("airport_id").isNotNull())
    if mode is not None:
        fact = fact.filter(F.col("mode") == F.lit(mode))
    partial = _partial_counts(fact, ["airport_id"])
    airport = star["airport"].groupBy("airport_id").agg(F.min(F.struct("name", "latitude", "longitude")).alias("_a"))
    out = partial.join(airport, "airport_id").select("airport_id", "_a.name", "_a.latitude", "_a.longitude", F.col("_n").alias("total"))
    return out


def top_airlines(star: Star, k: int = 10) -> DataFrame:
    """The k airlines carrying the most arrivals, ranked by total then airline."""
    fact = star["immigration"].filter(F.col("flight_id").isNotNull())
    partial = _partial_counts(fact, ["flight_id"])
    flight = star["flight"].select("flight_id", "airline")
    totals = partial.join(flight, "flight_id").groupBy("airline").agg(F.sum("_n").alias("total"))
    order = [F.desc("total"), F.asc_nulls_first("airline")]
    ranked = totals.orderBy(*order).limit(k).withColumn("rank", F.row_number().over(Window.orderBy(*order)))  # k rows
    return ranked.select("airline", "total", "rank")


def top_destinations_per_origin(star: Star, k: int = 3) -> DataFrame:
    """For each origin country, its k most visited destination cities."""
    fact = star["immigration"].filter(F.col("person_id").isNotNull() & F.col("destination_id").isNotNull())
    partial = _partial_counts(fact, ["person_id", "destination_id"])
    person = star["person"].select("person_id", "country")
    destination = star["destination"].select("destination_id", "city", "state")
    totals = (partial.join(person, "person_id").join(destination, "destination_id")
              .groupBy("country", "city", "state").agg(F.sum("_n").alias("total")))
    order = [F.desc("total"), F.asc_nulls_first("city"), F.asc_nulls_first("state")]
    top = top_per_group(totals, ["country"], order, k, "rank")
    return top.select("country", "city", "state", "total", F.col("rank").cast("int").alias("rank"))


def arrivals_per_capita(star: Star) -> DataFrame:
    """Arrivals per thousand residents for each destination row with a population."""
    fact = star["immigration"].filter(F.col("destination_id").isNotNull())
    arrivals = _partial_counts(fact, ["destination_id"]).withColumnRenamed("_n", "arrivals")
    destination = (star["destination"].filter(F.col("total_population") > 0)
                   .select("destination_id", "city", "state", "total_population"))
    joined = destination.join(arrivals, "destination_id")
    return joined.select(
        "city", "state", "total_population", "arrivals",
        (F.col("arrivals") * F.lit(1000.0) / F.col("total_population")).alias("per_1000"),
    )


def age_band(age: Column, width: int = 10) -> Column:
    """``width`` times the integer part of age / ``width``; NULL for NULL."""
    return (F.floor(age / F.lit(width)) * F.lit(width)).cast("int")


def arrivals_by_gender_age_band(star: Star) -> DataFrame:
    """Arrivals by gender and ten-year age band (NULL band a group)."""
    fact = (star["immigration"].filter(F.col("person_id").isNotNull())
            .withColumn("age_band", age_band(F.col("age"))))
    partial = _partial_counts(fact, ["person_id", "age_band"])
    person = star["person"].select("person_id", "gender")
    out = partial.join(person, "person_id").groupBy("gender", "age_band").agg(F.sum("_n").alias("total"))
    return out.select("gender", "age_band", "total")


def arrivals_by_weekday(star: Star) -> DataFrame:
    """Arrivals per ISO weekday (1 Monday .. 7 Sunday) with the mean per calendar day."""
    daily = (star["immigration"].filter(F.col("arrival_date").isNotNull())
             .groupBy("arrival_date").agg(F.count(F.lit(1)).alias("_n")))
    weekday = (F.weekday("arrival_date") + F.lit(1)).cast("int")
    out = daily.groupBy(weekday.alias("weekday")).agg(
        F.sum("_n").alias("total"), F.count(F.lit(1)).alias("days"))
    return out.withColumn("avg_per_day", F.col("total") / F.col("days"))


def busiest_destination_per_day(staged: DataFrame) -> DataFrame:
    """For each filing day, the destination city and state with the most arrivals."""
    kept = staged.filter(F.col("arrival_date").isNotNull() & F.col("destination_city").isNotNull()
                         & F.col("destination_state").isNotNull())
    counts = kept.groupBy("arrival_date", "destination_city", "destination_state").agg(
        F.count(F.lit(1)).alias("total"))
    day = Window.partitionBy("arrival_date")
    ordered = day.orderBy(F.desc("total"), "destination_city", "destination_state")
    out = (counts.withColumn("day_total", F.sum("total").over(day))
           .withColumn("_r", F.row_number().over(ordered))
           .filter(F.col("_r") == 1))
    return out.select("arrival_date", F.col("destination_city").alias("city"),
                      F.col("destination_state").alias("state"), "total", "day_total")


def arrivals_by_destination_state(staged: DataFrame) -> DataFrame:
    """Arrivals and distinct destination cities per destination state."""
    return (staged.groupBy("destination_state")
            .agg(F.count(F.lit(1)).alias("total"), F.count_distinct("destination_city").alias("cities")))


def airline_share_by_origin(staged: DataFrame) -> DataFrame:
    """For each origin country, the airline with the largest share of its air arrivals."""
    kept = staged.filter((F.col("mode") == F.lit("air")) & F.col("person_country").isNotNull()
                         & F.col("airline").isNotNull())
    counts = kept.groupBy("person_country", "airline").agg(F.count(F.lit(1)).alias("total"))
    country = Window.partitionBy("person_country")
    out = (counts.withColumn("country_total", F.sum("total").over(country))
           .withColumn("_r", F.row_number().over(country.orderBy(F.desc("total"), "airline")))
           .filter(F.col("_r") == 1))
    return out.select(F.col("person_country").alias("country"), "airline", "total", "country_total",
                      (F.col("total") / F.col("country_total")).alias("share"))


def match_unmatched_destinations(star: Star, staged_cities: DataFrame) -> DataFrame:
    """Candidate city rows for destinations without demographics, matching on
    state and on city after trimming and lower-casing both sides."""
    unmatched = (star["destination"]
                 .filter(F.col("city").isNotNull() & F.col("state").isNotNull() & F.col("median_age").isNull())
                 .select("destination_id", "city", "state"))
    cities = staged_cities.select(
        F.col("state").alias("_state"), F.col("city").alias("city_text"),
        F.lower(F.trim(F.col("city"))).alias("_city_key"), "median_age", "total_population")
    joined = unmatched.join(
        cities,
        (unmatched["state"] == F.col("_state")) & (F.lower(F.trim(unmatched["city"])) == F.col("_city_key")),
    )
    return joined.select("destination_id", "city", "state", "city_text", "median_age", "total_population")


def destination_key_conflicts(star: Star) -> DataFrame:
    """Destination keys held by two or more destination rows."""
    dest = star["destination"].filter(F.col("destination_id").isNotNull())
    out = dest.groupBy("destination_id").agg(
        F.min("city").alias("city"), F.min("state").alias("state"), F.count(F.lit(1)).alias("rows"))
    return out.filter(F.col("rows") >= 2)


def preview_rows(df: DataFrame, n: int = 20) -> DataFrame:
    """Any ``n`` rows, for a quick look or a non-empty test."""
    return df.limit(n)


def sorted_city_list(staged_cities: DataFrame) -> DataFrame:
    """Staged cities with their 1-based position in ascending order of all columns."""
    order = [F.asc_nulls_first(c) for c in
             ("city", "state", "median_age", "total_population", "male_pct", "household_size", "white_pct")]
    return with_position(staged_cities, order, "position").select(
        "position", "city", "state", "median_age", "total_population", "male_pct", "household_size", "white_pct")


def dashboard_totals(staged_arrivals: DataFrame) -> DataFrame:
    """Arrivals and mean age per filing day, at every level of mode, reason and origin country.

    ``level`` names the dimensions of a row, such as ``mode+country``, or is
    ``day``; so a NULL country that was recorded is told apart from one that
    stands for all.  Records are counted once at the finest level, and the
    other seven levels add up these counts.
    """
    dimensions = ["mode", "reason", "country"]
    age = F.when(F.col("age") > 0, F.col("age"))
    finest = (staged_arrivals.withColumnRenamed("person_country", "country").groupBy("arrival_date", *dimensions)
              .agg(F.count(F.lit(1)).alias("_n"), F.sum(age).alias("_age_sum"), F.count(age).alias("_age_n")))
    sets = [["arrival_date", *[d for i, d in enumerate(dimensions) if choice >> i & 1]] for choice in range(8)]
    level = F.concat_ws("+", *[F.when(F.grouping(d) == 0, F.lit(d)) for d in dimensions])
    totals = finest.groupingSets([[F.col(c) for c in columns] for columns in sets], "arrival_date", *dimensions).agg(
        F.sum("_n").alias("total"), _mean_age(), level.alias("_level"))
    return totals.select("arrival_date", F.when(F.col("_level") == "", "day").otherwise(F.col("_level")).alias("level"), *dimensions, "total", "avg_age")


def arrivals_by_nearest_airport(staged_arrivals: DataFrame, us_airports: DataFrame) -> DataFrame:
    """Arrivals of every place that has an airport of any kind, at the large airport nearest to it.

    ``us_airports`` is the result of :func:`~starmart.plans.staging.open_airports`.
    """
    arrivals = (staged_arrivals.filter(F.col("destination_city").isNotNull() & F.col("destination_state").isNotNull())
                .groupBy(F.col("destination_city").alias("city"), F.col("destination_state").alias("state")).agg(F.count(F.lit(1)).alias("arrivals")))
    own = us_airports.select("city", "state", "latitude", "longitude").distinct().join(arrivals, ["city", "state"])
    nearest = nearest_site(own, us_airports.filter(F.col("type") == "large_airport"))
    best = own.join(nearest, ["latitude", "longitude"]).groupBy("city", "state", "arrivals").agg(F.min(F.struct("distance_km", "name")).alias("_a"))
    return best.select("city", "state", F.col("_a.name").alias("airport_name"), "_a.distance_km", "arrivals")


def destinations_with_airports(star: Star, staged_airports: DataFrame) -> DataFrame:
    """The destination dimension with the number of large airports at each place."""
    airports = staged_airports.groupBy("city", "state").agg(F.count(F.lit(1)).alias("airports"))
    return star["destination"].join(airports, ["city", "state"], "left").select(*star["destination"].columns, F.coalesce("airports", F.lit(0)).alias("airports"))



def city_makeup_by_origin(staged: DataFrame, raw_cities: DataFrame) -> DataFrame:
    """Per country and ethnic group: arrivals at cities with a known share of the group, the mean of those shares,
    and the same mean over the arrivals from all countries.

    Cities are matched by name and state code, whatever their case and outer spaces.  Arrivals are counted per
    country and city before the join.
    """
    people, group = F.col("total_population").try_cast("double"), F.col("count").try_cast("double")
    shares = (raw_cities.filter(people > 0).select(F.lower(F.trim("city")).alias("_city"), F.lower(F.trim("state_code")).alias("_state"), "race", (group / people).alias("_share"))
              .filter(F.col("_share").isNotNull()).distinct().groupBy("_city", "_state", "race").agg(F.avg("_share").alias("_share")))
    visits = (staged.dropna(subset=["person_country", "destination_city", "destination_state"])
              .groupBy(F.col("person_country").alias("country"), F.lower(F.trim("destination_city")).alias("_city"), F.lower(F.trim("destination_state")).alias("_state"))
              .agg(F.count(F.lit(1)).alias("_n")))
    sums = visits.join(shares, ["_city", "_state"]).groupBy("country", "race").agg(F.sum("_n").alias("arrivals"), F.sum(F.col("_n") * F.col("_share")).alias("_sum"))
    everyone = Window.partitionBy("race")
    return sums.select("country", "race", "arrivals", (F.col("_sum") / F.col("arrivals")).alias("avg_share"),
                       (F.sum("_sum").over(everyone) / F.sum("arrivals").over(everyone)).alias("overall_share"))


# Reference SQL (DuckDB dialect over the raw tables registered by name) stating
# what each query returns.

ORIGINS_BY_MODE_REASON_SQL = f"""
WITH {STAR_CTES}
SELECT p.country, i.mode, i.reason, avg(i.age) AS avg_age, count(*) AS total
FROM immigration i JOIN person p ON i.person_id = p.person_id
WHERE i.arrival_date = DATE '2016-04-30'
GROUP BY p.country, i.mode, i.reason
"""

DESTINATIONS_BY_ORIGIN_SQL = f"""
WITH {STAR_CTES}
SELECT d.city, d.state, p.country, count(*) AS total
FROM immigration i
JOIN destination d ON i.destination_id = d.destination_id
JOIN person p ON i.person_id = p.person_id
WHERE i.arrival_date = DATE '2016-04-30' AND i.mode = 'sea'
GROUP BY d.city, d.state, p.country
"""

TOP_ORIGIN_COUNTRIES_SQL = f"""
WITH {STAR_CTES}
SELECT country, total, CAST(row_number() OVER (ORDER BY total DESC, country NULLS FIRST) AS INTEGER) AS rank
FROM (SELECT p.country, count(*) AS total
      FROM immigration i JOIN person p ON i.person_id = p.person_id
      WHERE i.arrival_date = DATE '2016-04-15'
      GROUP BY p.country)
"""

DAILY_ARRIVALS_SQL = f"WITH {STAR_CTES} SELECT arrival_date, count(*) AS total FROM immigration GROUP BY arrival_date"

AIRPORTS_PER_CITY_SQL = f"WITH {STAR_CTES} SELECT city, count(name) AS total FROM staged_airports GROUP BY city"

TABLE_SIZES_SQL = f"""
WITH {STAR_CTES}
SELECT 'immigration' AS table_name, count(*) AS total FROM immigration
UNION ALL SELECT 'person', count(*) FROM person
UNION ALL SELECT 'destination', count(*) FROM destination
UNION ALL SELECT 'flight', count(*) FROM flight
UNION ALL SELECT 'airport', count(*) FROM airport
"""

ENRICHED_DESTINATIONS_SQL = f"WITH {STAR_CTES} SELECT * FROM destination WHERE median_age IS NOT NULL"

ARRIVALS_BY_REASON_SQL = f"WITH {STAR_CTES} SELECT reason, count(*) AS total FROM immigration GROUP BY reason"

AVERAGE_AGE_SQL = f"""
WITH {STAR_CTES} SELECT avg(age) AS avg_age, count(age) AS with_age, count(*) AS total FROM immigration
"""

CITIES_BY_MODE_SQL = f"""
WITH {STAR_CTES}
SELECT city, state, mode, total,
       CAST(row_number() OVER (PARTITION BY mode ORDER BY total DESC, city NULLS FIRST, state NULLS FIRST)
            AS INTEGER) AS rank
FROM (SELECT d.city, d.state, i.mode, count(*) AS total
      FROM immigration i JOIN destination d ON i.destination_id = d.destination_id
      GROUP BY d.city, d.state, i.mode)
"""

ARRIVALS_BY_MODE_SQL = f"WITH {STAR_CTES} SELECT mode, count(*) AS total FROM immigration GROUP BY mode"

AGE_BY_MODE_SQL = f"""
WITH {STAR_CTES} SELECT mode, avg(age) AS avg_age, count(*) AS total FROM immigration GROUP BY mode
"""

ARRIVALS_BY_LOCATION_SQL = f"""
WITH {STAR_CTES}
SELECT a.airport_id, a.name, a.latitude, a.longitude, count(*) AS total
FROM immigration i JOIN airport a ON i.airport_id = a.airport_id
WHERE i.mode = 'air'
GROUP BY a.airport_id, a.name, a.latitude, a.longitude
"""

TOP_AIRLINES_SQL = f"""
WITH {STAR_CTES}
SELECT * FROM (
  SELECT airline, total, CAST(row_number() OVER (ORDER BY total DESC, airline NULLS FIRST) AS INTEGER) AS rank
  FROM (SELECT f.airline, count(*) AS total
        FROM immigration i JOIN flight f ON i.flight_id = f.flight_id GROUP BY f.airline))
WHERE rank <= 10
"""

TOP_DESTINATIONS_PER_ORIGIN_SQL = f"""
WITH {STAR_CTES}
SELECT * FROM (
  SELECT country, city, state, total,
         CAST(row_number() OVER (PARTITION BY country ORDER BY total DESC, city NULLS FIRST, state NULLS FIRST)
              AS INTEGER) AS rank
  FROM (SELECT p.country, d.city, d.state, count(*) AS total
        FROM immigration i
        JOIN person p ON i.person_id = p.person_id
        JOIN destination d ON i.destination_id = d.destination_id
        GROUP BY p.country, d.city, d.state))
WHERE rank <= 3
"""

ARRIVALS_PER_CAPITA_SQL = f"""
WITH {STAR_CTES}
SELECT d.city, d.state, d.total_population, n.arrivals, n.arrivals * 1000.0 / d.total_population AS per_1000
FROM destination d
JOIN (SELECT destination_id, count(*) AS arrivals FROM immigration GROUP BY destination_id) n
  ON d.destination_id = n.destination_id
WHERE d.total_population > 0
"""

ARRIVALS_BY_GENDER_AGE_BAND_SQL = f"""
WITH {STAR_CTES}
SELECT p.gender, CAST(floor(i.age / 10) * 10 AS INTEGER) AS age_band, count(*) AS total
FROM immigration i JOIN person p ON i.person_id = p.person_id
GROUP BY p.gender, CAST(floor(i.age / 10) * 10 AS INTEGER)
"""

ARRIVALS_BY_WEEKDAY_SQL = f"""
WITH {STAR_CTES}
SELECT CAST(isodow(arrival_date) AS INTEGER) AS weekday, count(*) AS total,
       count(DISTINCT arrival_date) AS days, count(*) / count(DISTINCT arrival_date) AS avg_per_day
FROM immigration WHERE arrival_date IS NOT NULL
GROUP BY isodow(arrival_date)
"""

BUSIEST_DESTINATION_PER_DAY_SQL = f"""
WITH {STAR_CTES}
SELECT arrival_date, city, state, total, day_total FROM (
  SELECT arrival_date, destination_city AS city, destination_state AS state, count(*) AS total,
         sum(count(*)) OVER (PARTITION BY arrival_date) AS day_total,
         row_number() OVER (PARTITION BY arrival_date
                            ORDER BY count(*) DESC, destination_city, destination_state) AS r
  FROM staged
  WHERE arrival_date IS NOT NULL AND destination_city IS NOT NULL AND destination_state IS NOT NULL
  GROUP BY arrival_date, destination_city, destination_state)
WHERE r = 1
"""

ARRIVALS_BY_DESTINATION_STATE_SQL = f"""
WITH {STAR_CTES}
SELECT destination_state, count(*) AS total, count(DISTINCT destination_city) AS cities
FROM staged GROUP BY destination_state
"""

AIRLINE_SHARE_BY_ORIGIN_SQL = f"""
WITH {STAR_CTES}
SELECT country, airline, total, country_total, total / country_total AS share FROM (
  SELECT person_country AS country, airline, count(*) AS total,
         sum(count(*)) OVER (PARTITION BY person_country) AS country_total,
         row_number() OVER (PARTITION BY person_country ORDER BY count(*) DESC, airline) AS r
  FROM staged
  WHERE mode = 'air' AND person_country IS NOT NULL AND airline IS NOT NULL
  GROUP BY person_country, airline)
WHERE r = 1
"""

MATCH_UNMATCHED_DESTINATIONS_SQL = f"""
WITH {STAR_CTES}
SELECT d.destination_id, d.city, d.state, c.city AS city_text, c.median_age, c.total_population
FROM destination d
JOIN staged_cities c ON c.state = d.state AND lower(trim(c.city, ' ')) = lower(trim(d.city, ' '))
WHERE d.city IS NOT NULL AND d.state IS NOT NULL AND d.median_age IS NULL
"""

DESTINATION_KEY_CONFLICTS_SQL = f"""
WITH {STAR_CTES}
SELECT destination_id, min(city) AS city, min(state) AS state, count(*) AS rows
FROM destination WHERE destination_id IS NOT NULL
GROUP BY destination_id HAVING count(*) >= 2
"""

SORTED_CITY_LIST_SQL = f"""
WITH {STAR_CTES}
SELECT CAST(row_number() OVER (ORDER BY city NULLS FIRST, state NULLS FIRST, median_age NULLS FIRST,
                               total_population NULLS FIRST, male_pct NULLS FIRST,
                               household_size NULLS FIRST, white_pct NULLS FIRST) AS INTEGER) AS position,
       city, state, median_age, total_population, male_pct, household_size, white_pct
FROM staged_cities
"""

AGE_BY_REASON_SQL = f"""
WITH {STAR_CTES} SELECT reason, avg(age) AS avg_age, count(*) AS total FROM immigration GROUP BY reason
"""

DASHBOARD_TOTALS_SQL = f"""
WITH {STAR_CTES}
SELECT arrival_date,
       coalesce(nullif(concat_ws('+', CASE WHEN grouping(mode) = 0 THEN 'mode' END, CASE WHEN grouping(reason) = 0 THEN 'reason' END,
                                 CASE WHEN grouping(person_country) = 0 THEN 'country' END), ''), 'day') AS level,
       mode, reason, person_country AS country, count(*) AS total, avg(CASE WHEN age > 0 THEN age END) AS avg_age
FROM staged GROUP BY arrival_date, CUBE (mode, reason, person_country)
"""

ARRIVALS_BY_NEAREST_AIRPORT_SQL = f"""
WITH {STAR_CTES},
open_airport AS (
  SELECT type, lower(name) AS name, lower(municipality) AS city,
         CASE WHEN len(string_split(iso_region, '-')) >= 2 THEN lower(string_split(iso_region, '-')[2]) END AS state,
         radians(TRY_CAST(trim(string_split(coordinates, ',')[1], ' ') AS FLOAT)::DOUBLE) AS lat,
         radians(TRY_CAST(trim(string_split(coordinates, ',')[2], ' ') AS FLOAT)::DOUBLE) AS lon
  FROM airport_codes WHERE iso_country = 'US' AND type <> 'closed'),
distance AS (
  SELECT own.city, own.state, large.name,
         2 * 6371 * asin(least(1, sqrt(pow(sin((large.lat - own.lat) / 2), 2)
                                       + cos(own.lat) * cos(large.lat) * pow(sin((large.lon - own.lon) / 2), 2)))) AS km
  FROM open_airport own JOIN open_airport large ON large.type = 'large_airport'
  WHERE own.lat IS NOT NULL AND own.lon IS NOT NULL AND large.lat IS NOT NULL AND large.lon IS NOT NULL),
nearest AS (SELECT * FROM distance QUALIFY row_number() OVER (PARTITION BY city, state ORDER BY km, name) = 1)
SELECT n.city, n.state, n.name AS airport_name, n.km AS distance_km, count(*) AS arrivals
FROM staged s JOIN nearest n ON s.destination_city = n.city AND s.destination_state = n.state
GROUP BY ALL
"""

DESTINATIONS_WITH_AIRPORTS_SQL = f"""
WITH {STAR_CTES}
SELECT d.*, (SELECT count(*) FROM staged_airports a WHERE a.city = d.city AND a.state = d.state) AS airports FROM destination d
"""

ARRIVALS_BY_STATE_SQL = f"""
WITH {STAR_CTES},
air AS (SELECT * FROM immigration WHERE mode = 'air' AND airport_id IN (SELECT airport_id FROM airport)),
place AS (SELECT DISTINCT state, destination_id FROM destination WHERE destination_id IS NOT NULL)
SELECT state, count(*) AS arrivals, avg(age) AS avg_age,
       (SELECT count(DISTINCT p.country) FROM person p WHERE p.person_id IN
          (SELECT a.person_id FROM air a JOIN place q USING (destination_id) WHERE q.state = place.state)) AS countries,
       (SELECT count(DISTINCT f.airline) FROM flight f WHERE f.flight_id IN
          (SELECT a.flight_id FROM air a JOIN place q USING (destination_id) WHERE q.state = place.state)) AS airlines
FROM air JOIN place USING (destination_id) GROUP BY state
"""

CITY_MAKEUP_BY_ORIGIN_SQL = f"""
WITH share AS (
  SELECT lower(trim(city, ' ')) AS city, lower(trim(state_code, ' ')) AS state, race,
         avg(DISTINCT TRY_CAST("count" AS DOUBLE) / TRY_CAST(total_population AS DOUBLE)) AS share
  FROM city_demographics WHERE TRY_CAST(total_population AS DOUBLE) > 0 AND TRY_CAST("count" AS DOUBLE) IS NOT NULL GROUP BY ALL),
visit AS (
  SELECT person_country AS country, race, share
  FROM ({STAGED_ARRIVALS_SQL}) JOIN share ON lower(trim(destination_city, ' ')) = city AND lower(trim(destination_state, ' ')) = state
  WHERE person_country IS NOT NULL)
SELECT country, race, count(*) AS arrivals, avg(share) AS avg_share,
       (SELECT avg(share) FROM visit AS v WHERE v.race IS NOT DISTINCT FROM visit.race) AS overall_share
FROM visit GROUP BY country, race
"""
