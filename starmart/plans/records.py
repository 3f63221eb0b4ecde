"""Analyses of raw arrival records: versions, true dates, stays and parties.

Raw records arrive repeated and re-sent.  ``latest_records`` keeps the newest
version of each record id; most analyses here start from it.  Every analysis
aggregates first (per day, per port and day, per party) and only then applies
windows, so windows run over small aggregated tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.expressions import parse_compact_date, sas_day, to_int
from starmart.operators.relational import latest_per_key
from starmart.plans.staging import country_lookup, port_lookup
from starmart.plans.staging import COUNTRY_LOOKUP_SQL, PORT_LOOKUP_SQL
from starmart.sources.codebook import PORT_FORMAT, STATE_FORMAT, code_list


def latest_records(raw: DataFrame, *columns: str) -> DataFrame:
    """The latest version (greatest ``landed_at``) of each ``cicid``, columns unchanged.

    Only the named ``columns`` are read and shuffled beside the two keys; by default all.
    """
    rows = raw.select("cicid", "landed_at", *columns) if columns else raw
    return latest_per_key(rows, ["cicid"], "landed_at")


def arrivals_by_true_date(latest: DataFrame) -> DataFrame:
    """Records per true arrival day (``arrdate`` as a date)."""
    return (latest.groupBy(sas_day("arrdate").alias("arrival_day"))
            .agg(F.count(F.lit(1)).alias("total")))


def filing_lag_distribution(latest: DataFrame) -> DataFrame:
    """Records per filing lag in days (filing date minus true arrival day)."""
    filed = parse_compact_date("dtadfile")
    kept = latest.filter(filed.isNotNull())
    lags = kept.groupBy(F.datediff(filed, sas_day("arrdate")).cast("int").alias("lag_days")).agg(
        F.count(F.lit(1)).alias("total"))
    # The histogram has one row per distinct lag, so the grand total is a
    # window over a small table.
    share = F.col("total") / F.sum("total").over(Window.partitionBy())
    return lags.withColumn("share", share)


def rolling_7day_arrivals(latest: DataFrame, days: int = 7) -> DataFrame:
    """Records per true arrival day and over the trailing ``days`` days, inclusive.

    Each daily count is spread to the ``days`` days whose window contains it
    and summed per day, so the trailing total needs no window over the whole
    table (and no single task).
    """
    daily = arrivals_by_true_date(latest)
    spread = daily.select(
        F.explode(F.sequence(F.col("arrival_day"), F.date_add("arrival_day", days - 1),
                             F.expr("INTERVAL 1 DAY"))).alias("arrival_day"),
        F.col("total").alias("_part"))
    trailing = spread.groupBy("arrival_day").agg(F.sum("_part").alias("total_7d"))
    return daily.join(trailing, "arrival_day").select("arrival_day", "total", "total_7d")


def stay_length_by_visa(latest: DataFrame) -> DataFrame:
    """Mean and longest stay in days per visa class, for records with a departure."""
    kept = latest.filter(F.col("arrdate").isNotNull() & F.col("depdate").isNotNull()
                         & (F.col("depdate") >= F.col("arrdate")))
    stay = F.col("depdate") - F.col("arrdate")
    return (kept.groupBy("visatype")
            .agg(F.count(F.lit(1)).alias("records"), F.avg(stay).alias("avg_stay"),
                 F.max(stay).try_cast("bigint").alias("max_stay")))


def overstay_candidates(latest: DataFrame) -> DataFrame:
    """Records whose departure day falls after the admitted-until date."""
    admitted = parse_compact_date("dtaddto", "MMddyyyy")
    departure = sas_day("depdate")
    kept = latest.filter(F.col("depdate").isNotNull()).select(
        "cicid", "visatype", departure.alias("departure_day"), admitted.alias("admitted_until"))
    late = kept.filter(F.col("admitted_until").isNotNull() & (F.col("departure_day") > F.col("admitted_until")))
    return late.withColumn("days_over", F.datediff("departure_day", "admitted_until").cast("int"))


def travel_party_sizes(latest: DataFrame) -> DataFrame:
    """Distribution of party sizes; a party shares airline, flight number,
    arrival day, port and country of residence."""
    party_keys = ["airline", "fltno", "arrdate", "i94port", "i94res"]
    kept = latest.dropna(subset=party_keys)
    parties = kept.groupBy(*party_keys).agg(F.count(F.lit(1)).alias("size"))
    sizes = parties.groupBy("size").agg(F.count(F.lit(1)).alias("parties"))
    return sizes.withColumn("travellers", F.col("size") * F.col("parties"))


def stay_length_by_origin(latest: DataFrame, code_labels: DataFrame) -> DataFrame:
    """Mean and longest stay in days per country of residence, for the latest
    version of each record with a departure on or after arrival.  Countries
    that do not decode (unknown or excluded codes) form the NULL group."""
    kept = latest.filter(F.col("arrdate").isNotNull() & F.col("depdate").isNotNull()
                         & (F.col("depdate") >= F.col("arrdate")))
    stays = kept.select(to_int("i94res").alias("_res"), (F.col("depdate") - F.col("arrdate")).alias("_stay"))
    per_code = stays.groupBy("_res").agg(F.count(F.lit(1)).alias("_n"), F.sum("_stay").alias("_sum"),
                                         F.max("_stay").alias("_max"))
    named = per_code.join(country_lookup(code_labels), per_code["_res"] == F.col("code"), "left")
    return (named.groupBy("country")
            .agg(F.sum("_n").alias("records"), (F.sum("_sum") / F.sum("_n")).alias("avg_stay"),
                 F.max("_max").try_cast("bigint").alias("max_stay")))


def arrivals_by_address_state(raw: DataFrame, code_labels: DataFrame) -> DataFrame:
    """Arrival records per declared US address state, with the state's name
    and how many entered through a port in that same state.

    Codes are matched exactly against the ``i94addrl`` list; codes that are
    not on it keep a NULL name.  Records are counted per (address, port)
    first, so the join to the port list handles one row per pair.
    """
    pairs = (raw.groupBy("i94addr", "i94port").agg(F.count(F.lit(1)).alias("_n")))
    ports = port_lookup(code_labels).select(F.col("port_code").alias("i94port"), F.col("state").alias("_port_state"))
    states = (code_list(code_labels, STATE_FORMAT)
                               .select(F.col("code").alias("i94addr"), F.trim("label").alias("state_name")))
    joined = pairs.join(ports, "i94port", "left")
    same = F.coalesce(F.lower(F.col("i94addr")) == F.col("_port_state"), F.lit(False))
    per_state = joined.groupBy("i94addr").agg(
        F.sum("_n").alias("total"), F.sum(F.when(same, F.col("_n")).otherwise(0)).alias("via_same_state_port"))
    out = per_state.join(states, "i94addr", "left")
    return out.select(F.col("i94addr").alias("address_code"), "state_name", "total",
                      F.col("via_same_state_port").cast("bigint").alias("via_same_state_port")
                      )


def arrivals_by_port(raw: DataFrame, code_labels: DataFrame) -> DataFrame:
    """Raw arrival records per port of entry code with the city and state the
    port decodes to (NULL for unknown codes and labels without a comma).

    Records are counted per port first, so the hottest port is one row per
    task before the shuffle and the lookup join handles one row per port.
    """
    counts = (raw.filter(F.col("i94port").isNotNull())
              .groupBy("i94port").agg(F.count(F.lit(1)).alias("total")))
    ports = port_lookup(code_labels)
    named = counts.join(ports, counts["i94port"] == ports["port_code"], "left")
    return named.select("i94port", "city", "state", "total").orderBy(F.desc("total"), "i94port")


def visa_type_mix_by_port(latest: DataFrame) -> DataFrame:
    """Per port of entry, records per visa class and that class's share of
    the port's records (latest version of each record)."""
    counts = (latest.filter(F.col("i94port").isNotNull())
              .groupBy("i94port", "visatype").agg(F.count(F.lit(1)).alias("records")))
    port = Window.partitionBy("i94port")
    return counts.withColumn("share", F.col("records") / F.sum("records").over(port))


def port_day_anomalies(raw: DataFrame, sigmas: int = 3) -> DataFrame:
    """(port, filing day) counts above the port's mean plus ``sigmas`` population
    standard deviations over the days it has records.

    The test ``total > mean + k * sd`` is decided exactly on integers:
    with n days, sum s and sum of squares q of the port's counts, it holds
    when ``d = n * total - s`` is positive and ``d^2 > k^2 (n q - s^2)``.
    Floating-point rounding cannot flip a borderline day.
    """
    filed = parse_compact_date("dtadfile")
    kept = raw.filter(F.col("i94port").isNotNull() & filed.isNotNull())
    counts = kept.groupBy("i94port", filed.alias("filed_date")).agg(F.count(F.lit(1)).alias("total"))
    port = Window.partitionBy("i94port")
    exact = "decimal(38,0)"
    scored = (counts
              .withColumn("_n", F.count(F.lit(1)).over(port).cast(exact))
              .withColumn("_s", F.sum("total").over(port).cast(exact))
              .withColumn("_q", F.sum(F.col("total") * F.col("total")).over(port).cast(exact)))
    spread = F.col("_n") * F.col("_q") - F.col("_s") * F.col("_s")
    d = F.col("_n") * F.col("total").cast(exact) - F.col("_s")
    flagged = scored.filter((d > 0) & (d * d > F.lit(sigmas * sigmas).cast(exact) * spread))
    return flagged.select(
        "i94port", "filed_date", "total",
        (F.col("_s").cast("double") / F.col("_n").cast("double")).alias("mean_total"),
        (F.sqrt(spread.cast("double")) / F.col("_n").cast("double")).alias("sd_total"),
    )


def unknown_codes_report(raw: DataFrame, code_labels: DataFrame) -> DataFrame:
    """Port and country codes of raw arrivals that do not decode, with record counts.

    Records are counted per code first (one row per distinct code), then the
    small count table is anti-joined with the code lists.
    """
    ports = (code_list(code_labels, PORT_FORMAT).select(F.col("code").alias("i94port")).distinct())
    port_counts = raw.filter(F.col("i94port").isNotNull()).groupBy("i94port").agg(F.count(F.lit(1)).alias("total"))
    bad_ports = port_counts.join(ports, "i94port", "left_anti").select(
        F.lit("port").alias("code_type"), F.col("i94port").alias("code"), "total")

    countries = country_lookup(code_labels).select(F.col("code").alias("_res"))
    res = to_int("i94res")
    country_counts = (raw.filter(res.isNotNull()).groupBy(res.alias("_res"))
                      .agg(F.count(F.lit(1)).alias("total")))
    bad_countries = country_counts.join(countries, "_res", "left_anti").select(
        F.lit("country").alias("code_type"), F.col("_res").cast("string").alias("code"), "total")
    return bad_ports.unionByName(bad_countries)


def visitors_present_per_day(latest: DataFrame) -> DataFrame:
    """Travellers in the country at the end of each day, from the first to the last day of arrival.

    A record without a departure stays; one that departs before it arrives is
    left out.  Records become one count per day before the running total, so
    only the calendar passes through one task.
    """
    stays = latest.select(sas_day("arrdate").alias("_in"), sas_day("depdate").alias("_out")).filter("_in IS NOT NULL AND (_out IS NULL OR _out >= _in)")
    moves = stays.select(F.explode(F.array(F.struct(F.col("_in").alias("day"), F.lit(1).alias("arrived"), F.lit(0).alias("departed")),
                                           F.struct(F.col("_out").alias("day"), F.lit(0).alias("arrived"), F.lit(1).alias("departed")))).alias("_m"))
    per_day = moves.select("_m.*").filter("day IS NOT NULL").groupBy("day").agg(F.sum("arrived").alias("arrived"), F.sum("departed").alias("departed"))
    first_to_last = per_day.filter("arrived > 0").agg(F.min("day").alias("_first"), F.max("day").alias("_last")).filter("_first IS NOT NULL")
    calendar = first_to_last.select(F.explode(F.sequence("_first", "_last")).alias("day"))
    filled = calendar.join(per_day, "day", "left").fillna(0, ["arrived", "departed"])
    present = F.sum(F.col("arrived") - F.col("departed")).over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    return filled.select("day", present.alias("present"), "arrived", "departed")


# Reference SQL (DuckDB dialect over the raw tables registered by name) stating
# what each analysis returns.

LATEST_RECORDS_SQL = """
SELECT DISTINCT * FROM arrival_records
QUALIFY landed_at = max(landed_at) OVER (PARTITION BY cicid)
"""

ARRIVALS_BY_TRUE_DATE_SQL = f"""
SELECT CAST(DATE '1960-01-01' + CAST(trunc(arrdate) AS INTEGER) AS DATE) AS arrival_day, count(*) AS total
FROM ({LATEST_RECORDS_SQL}) GROUP BY 1
"""

FILING_LAG_DISTRIBUTION_SQL = f"""
SELECT lag_days, total, total / sum(total) OVER () AS share FROM (
  SELECT CAST(CAST(try_strptime(dtadfile, '%Y%m%d') AS DATE)
              - CAST(DATE '1960-01-01' + CAST(trunc(arrdate) AS INTEGER) AS DATE) AS INTEGER) AS lag_days,
         count(*) AS total
  FROM ({LATEST_RECORDS_SQL})
  WHERE regexp_full_match(dtadfile, '[0-9]{{8}}') AND try_strptime(dtadfile, '%Y%m%d') IS NOT NULL
  GROUP BY 1)
"""

ROLLING_7DAY_ARRIVALS_SQL = f"""
SELECT arrival_day, total,
       sum(total) OVER (ORDER BY arrival_day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS total_7d
FROM ({ARRIVALS_BY_TRUE_DATE_SQL})
"""

STAY_LENGTH_BY_VISA_SQL = f"""
SELECT visatype, count(*) AS records, avg(depdate - arrdate) AS avg_stay,
       CAST(max(depdate - arrdate) AS BIGINT) AS max_stay
FROM ({LATEST_RECORDS_SQL})
WHERE arrdate IS NOT NULL AND depdate IS NOT NULL AND depdate >= arrdate
GROUP BY visatype
"""

OVERSTAY_CANDIDATES_SQL = f"""
SELECT cicid, visatype, departure_day, admitted_until,
       CAST(departure_day - admitted_until AS INTEGER) AS days_over
FROM (SELECT cicid, visatype,
             CAST(DATE '1960-01-01' + CAST(trunc(depdate) AS INTEGER) AS DATE) AS departure_day,
             CASE WHEN regexp_full_match(dtaddto, '[0-9]{{8}}')
                  THEN CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE) END AS admitted_until
      FROM ({LATEST_RECORDS_SQL}) WHERE depdate IS NOT NULL)
WHERE admitted_until IS NOT NULL AND departure_day > admitted_until
"""

TRAVEL_PARTY_SIZES_SQL = f"""
SELECT size, count(*) AS parties, size * count(*) AS travellers FROM (
  SELECT count(*) AS size FROM ({LATEST_RECORDS_SQL})
  WHERE airline IS NOT NULL AND fltno IS NOT NULL AND arrdate IS NOT NULL AND i94port IS NOT NULL
        AND i94res IS NOT NULL
  GROUP BY airline, fltno, arrdate, i94port, i94res)
GROUP BY size
"""

PORT_DAY_ANOMALIES_SQL = """
SELECT i94port, filed_date, total, s / n AS mean_total, sqrt(n * q - s * s) / n AS sd_total FROM (
  SELECT i94port, filed_date, total,
         CAST(count(*) OVER (PARTITION BY i94port) AS HUGEINT) AS n,
         CAST(sum(total) OVER (PARTITION BY i94port) AS HUGEINT) AS s,
         CAST(sum(total * total) OVER (PARTITION BY i94port) AS HUGEINT) AS q
  FROM (SELECT i94port, CAST(try_strptime(dtadfile, '%Y%m%d') AS DATE) AS filed_date, count(*) AS total
        FROM arrival_records
        WHERE i94port IS NOT NULL AND regexp_full_match(dtadfile, '[0-9]{8}')
              AND try_strptime(dtadfile, '%Y%m%d') IS NOT NULL
        GROUP BY 1, 2))
WHERE n * total - s > 0 AND (n * total - s) * (n * total - s) > 9 * (n * q - s * s)
"""

UNKNOWN_CODES_REPORT_SQL = """
SELECT 'port' AS code_type, i94port AS code, count(*) AS total
FROM arrival_records
WHERE i94port IS NOT NULL AND i94port NOT IN (SELECT code FROM code_labels WHERE fmt = '$i94prtl')
GROUP BY i94port
UNION ALL
SELECT 'country', CAST(TRY_CAST(trunc(i94res) AS INTEGER) AS VARCHAR), count(*)
FROM arrival_records
WHERE i94res IS NOT NULL AND TRY_CAST(trunc(i94res) AS INTEGER) NOT IN (
  SELECT TRY_CAST(code AS INTEGER) FROM code_labels
  WHERE fmt = 'i94cntyl' AND NOT (trim(label, ' ') LIKE 'INVALID:%' OR trim(label, ' ') LIKE 'Collapsed%'
                                  OR trim(label, ' ') LIKE 'No Country Code%'))
GROUP BY TRY_CAST(trunc(i94res) AS INTEGER)
"""

DUPLICATE_RECORDS_REPORT_SQL = """
SELECT (SELECT count(*) FROM arrival_records) AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM arrival_records)) AS distinct_rows,
       (SELECT count(DISTINCT cicid) FROM arrival_records) AS distinct_cicid,
       (SELECT count(*) FROM arrival_records) - (SELECT count(*) FROM (SELECT DISTINCT * FROM arrival_records))
         AS exact_repeats,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM arrival_records))
         - (SELECT count(DISTINCT cicid) FROM arrival_records) AS superseded,
       (SELECT count(*) FROM (SELECT cicid FROM arrival_records GROUP BY cicid HAVING count(*) > 1))
         AS repeated_cicid
"""

STAY_LENGTH_BY_ORIGIN_SQL = f"""
WITH countries AS ({COUNTRY_LOOKUP_SQL})
SELECT c.country, count(*) AS records, avg(l.depdate - l.arrdate) AS avg_stay,
       CAST(max(l.depdate - l.arrdate) AS BIGINT) AS max_stay
FROM ({LATEST_RECORDS_SQL}) l
LEFT JOIN countries c ON TRY_CAST(trunc(l.i94res) AS INTEGER) = c.code
WHERE l.arrdate IS NOT NULL AND l.depdate IS NOT NULL AND l.depdate >= l.arrdate
GROUP BY c.country
"""

ARRIVALS_BY_ADDRESS_STATE_SQL = f"""
WITH ports AS ({PORT_LOOKUP_SQL}),
states AS (SELECT code, trim(label, ' ') AS state_name FROM code_labels WHERE fmt = 'i94addrl')
SELECT a.i94addr AS address_code, s.state_name, count(*) AS total,
       CAST(count_if(coalesce(lower(a.i94addr) = p.state, false)) AS BIGINT) AS via_same_state_port
FROM arrival_records a
LEFT JOIN ports p ON a.i94port = p.port_code
LEFT JOIN states s ON a.i94addr = s.code
GROUP BY a.i94addr, s.state_name
"""

VISA_TYPE_MIX_BY_PORT_SQL = f"""
SELECT i94port, visatype, count(*) AS records, count(*) / sum(count(*)) OVER (PARTITION BY i94port) AS share
FROM ({LATEST_RECORDS_SQL}) WHERE i94port IS NOT NULL
GROUP BY i94port, visatype
"""

ARRIVALS_BY_PORT_SQL = f"""
WITH ports AS ({PORT_LOOKUP_SQL})
SELECT a.i94port, p.city, p.state, count(*) AS total
FROM arrival_records a LEFT JOIN ports p ON a.i94port = p.port_code
WHERE a.i94port IS NOT NULL
GROUP BY a.i94port, p.city, p.state
"""

VISITORS_PRESENT_PER_DAY_SQL = f"""
WITH stay AS (
  SELECT DATE '1960-01-01' + CAST(trunc(arrdate) AS INTEGER) AS day_in, DATE '1960-01-01' + CAST(trunc(depdate) AS INTEGER) AS day_out
  FROM ({LATEST_RECORDS_SQL}) WHERE depdate IS NULL OR trunc(depdate) >= trunc(arrdate)),
calendar AS (SELECT CAST(unnest(generate_series(min(day_in), max(day_in), INTERVAL 1 DAY)) AS DATE) AS day FROM stay)
SELECT day, count(*) FILTER (day_in <= day AND (day_out IS NULL OR day_out > day)) AS present,
       count(*) FILTER (day_in = day) AS arrived, count(*) FILTER (day_out = day) AS departed
FROM calendar CROSS JOIN stay GROUP BY day
"""
