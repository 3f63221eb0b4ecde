"""Daily deliveries: how complete and how usual they are, and what they change in the fact table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.expressions import concat_as_text, sas_day
from starmart.operators.relational import latest_per_key
from starmart.plans.staging import stage_arrivals
from starmart.plans.star import fact_immigration

# Columns of the raw arrivals that hold codes.
CODED_COLUMNS = ("i94cit", "i94res", "i94port", "i94mode", "i94addr", "i94visa", "visapost", "entdepa", "matflag",
                 "gender", "airline", "visatype")


def estimate_final_arrivals(raw: DataFrame, report_day: dt.date | str) -> DataFrame:
    """Arrivals per day known by the end of ``report_day``, and how many there will be once late records have landed.

    A day's count grows from each delay to the next as the counts of earlier days did (the chain-ladder method).
    Each record counts once, when it first lands.  ``actual`` also counts what landed after the report day.

    A record adds to the count of each delay from its own up to the age of its arrival day, so running totals
    over one row per delay give all growth factors.
    """
    report = F.lit(str(report_day)).cast("date")
    first = raw.groupBy("cicid").agg(F.min(F.struct("landed_at", "arrdate")).alias("_r"))
    days = first.select(sas_day("_r.arrdate").alias("arrival_day"), F.to_date("_r.landed_at").alias("_landed")).filter(F.col("arrival_day") <= report)
    counts = days.groupBy("arrival_day", F.greatest(F.datediff("_landed", "arrival_day"), F.lit(0)).alias("_delay"),
                          (F.col("_landed") <= report).alias("_known")).agg(F.count(F.lit(1)).alias("_n"))

    age, before = F.datediff(report, "arrival_day"), F.greatest(F.col("_delay") - 1, F.lit(0))
    n, none = F.col("_n"), F.lit(0)

    def event(at, later, sooner):
        return F.struct(at.alias("delay"), later.alias("later"), sooner.alias("sooner"))

    events = counts.filter("_known").select(F.explode(F.array(
        event(before, F.when(before < age, n).otherwise(none), none), event(age, F.when(before < age, -n).otherwise(none), none),
        event(F.col("_delay"), none, F.when(F.col("_delay") < age, n).otherwise(none)), event(age, none, F.when(F.col("_delay") < age, -n).otherwise(none)),
    )).alias("_e")).select("_e.*").groupBy("delay").agg(F.sum("later").alias("later"), F.sum("sooner").alias("sooner"))
    all_delays = events.agg(F.max("delay").alias("_last")).filter("_last IS NOT NULL").select(F.explode(F.sequence(F.lit(0), "_last")).alias("delay"))
    # From here on there is one row per delay in days, so these windows stay small.
    so_far = Window.orderBy("delay").rowsBetween(Window.unboundedPreceding, 0)
    totals = all_delays.join(events, "delay", "left").select("delay", F.sum("later").over(so_far).alias("later"), F.sum("sooner").over(so_far).alias("sooner"))
    growth = totals.select("delay", F.when(F.col("sooner") > 0, F.col("later") / F.col("sooner")).otherwise(1.0).alias("growth"))
    to_come = growth.select("delay", F.product("growth").over(Window.orderBy(F.desc("delay")).rowsBetween(Window.unboundedPreceding, 0)).alias("_factor"))

    per_day = counts.groupBy("arrival_day").agg(F.sum(F.when(F.col("_known"), n)).alias("known"), F.sum("_n").alias("actual")).filter("known IS NOT NULL")
    joined = per_day.join(to_come, age == F.col("delay"), "left")
    return joined.select("arrival_day", "known", (F.col("known") * F.coalesce("_factor", F.lit(1.0))).alias("estimate"), "actual")


def compare_daily_deliveries(raw: DataFrame) -> DataFrame:
    """How far each coded column of a landing day's records has shifted from the seven days before.

    ``shift`` is half the sum of the absolute differences between the values' shares: 0 for the same mix, 1 for
    nothing in common, NULL if nothing landed in those days.  ``unseen`` counts records whose value never landed
    before.  Records become one count per day, column and value first; everything else works on these counts.
    """
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in CODED_COLUMNS]))
    counts = (raw.select(F.to_date("landed_at").alias("landing_day"), values.alias("_v")).groupBy("landing_day", "_v.column_name", "_v.value")
              .agg(F.count(F.lit(1)).alias("n")))
    new = F.col("landing_day") == F.min("landing_day").over(Window.partitionBy("column_name", "value"))
    # Each count also goes to the seven days that look back on it.
    spread = counts.withColumn("new", F.when(new, F.col("n")).otherwise(0)).withColumn("ago", F.explode(F.sequence(F.lit(0), F.lit(7))))

    def on_day(name):
        return F.sum(F.when(F.col("ago") == 0, F.col(name)).otherwise(0))

    earlier = F.sum(F.when(F.col("ago") > 0, F.col("n")).otherwise(0))
    mixed = (spread.groupBy(F.date_add("landing_day", F.col("ago")).alias("landing_day"), "column_name", "value")
             .agg(on_day("n").alias("n"), earlier.alias("week"), on_day("new").alias("new")))
    totals = mixed.groupBy("landing_day", "column_name").agg(F.sum("n").alias("records"), F.sum("week").alias("week_records")).filter("records > 0")
    moved = F.abs(F.col("n") / F.col("records") - F.when(F.col("week_records") > 0, F.col("week") / F.col("week_records")))
    return (mixed.join(totals, ["landing_day", "column_name"]).groupBy("landing_day", "column_name", "records")
            .agg((F.sum(moved) / 2).alias("shift"), F.sum("new").alias("unseen")))


def fact_changes(raw: DataFrame, code_labels: DataFrame) -> DataFrame:
    """New and changed fact rows per landing day, for a warehouse that holds the state of the day before.

    A record's state on a day is the fact row of its latest version by then.  Copies, versions replaced on the
    day they land and corrections that leave the fact row as it was are no change.

    The changes come dealt out and sorted by day, ready to be stored so.  Keys travel as the text they are hashed
    from, since hashes are long and hardly compress.
    """
    staged = stage_arrivals(raw, code_labels, keep=("landed_at",))
    fact = fact_immigration(staged, key=concat_as_text, keep=("landed_at",)).withColumn("export_day", F.to_date("landed_at"))
    states = latest_per_key(fact, ["immigration_id", "export_day"], "landed_at").drop("landed_at")
    columns = [c for c in states.columns if c != "export_day"]
    state = F.struct(*columns)
    before = F.lag(state).over(Window.partitionBy("immigration_id").orderBy("export_day"))
    change = F.when(F.col("_before").isNull(), "insert").when(~F.col("_before").eqNullSafe(state), "update")
    changes = states.withColumn("_before", before).withColumn("change", change).filter("change IS NOT NULL")
    by_day = changes.select("export_day", "change", *columns).hint("rebalance", "export_day").sortWithinPartitions("export_day", "flight_id")
    return by_day.withColumns({key: F.sha2(key, 256) for key in ("destination_id", "airport_id", "flight_id", "person_id")})


# Reference SQL (DuckDB dialect over the raw tables registered by name) stating what each analysis returns.

ESTIMATED_ARRIVALS_SQL = """
WITH record AS (
  SELECT CAST(DATE '1960-01-01' + CAST(trunc(arg_min(arrdate, landed_at)) AS INTEGER) AS DATE) AS arrival_day, CAST(min(landed_at) AS DATE) AS landed
  FROM arrival_records GROUP BY cicid),
late AS (SELECT *, greatest(landed - arrival_day, 0) AS delay, DATE '2016-04-30' - arrival_day AS age, landed <= DATE '2016-04-30' AS is_known
         FROM record WHERE arrival_day <= DATE '2016-04-30'),
growth AS (
  SELECT d, count(*) FILTER (delay <= d + 1) / nullif(count(*) FILTER (delay <= d), 0) AS g
  FROM late, range(0, 200) AS r(d) WHERE is_known AND age >= d + 1 GROUP BY d)
SELECT arrival_day, count(*) FILTER (is_known) AS known,
       count(*) FILTER (is_known) * coalesce((SELECT product(g) FROM growth WHERE d >= age), 1) AS estimate, count(*) AS actual
FROM late GROUP BY arrival_day, age HAVING count(*) FILTER (is_known) > 0
"""

_VALUE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT CAST(landed_at AS DATE) AS landing_day, '{c}' AS column_name, coalesce('=' || CAST({c} AS VARCHAR), 'none') AS v, count(*) AS n "
    "FROM arrival_records GROUP BY ALL" for c in CODED_COLUMNS)

DELIVERY_SHIFTS_SQL = f"""
WITH own AS ({_VALUE_COUNTS_SQL}),
day AS (SELECT landing_day, column_name, sum(n) AS records FROM own GROUP BY ALL),
week AS (SELECT day.landing_day, column_name, v, sum(n) AS n FROM day JOIN own USING (column_name)
         WHERE own.landing_day BETWEEN day.landing_day - 7 AND day.landing_day - 1 GROUP BY ALL),
total AS (SELECT landing_day, column_name, sum(n) AS week_records FROM week GROUP BY ALL),
mix AS (SELECT landing_day, column_name, coalesce(own.n, 0) AS n, coalesce(week.n, 0) AS w FROM own FULL JOIN week USING (landing_day, column_name, v)),
fresh AS (SELECT landing_day, column_name, sum(n) AS unseen FROM own
          WHERE landing_day = (SELECT min(landing_day) FROM own AS o WHERE o.column_name = own.column_name AND o.v = own.v) GROUP BY ALL)
SELECT landing_day, column_name, CAST(records AS BIGINT) AS records, sum(abs(n / records - w / week_records)) / 2 AS shift,
       CAST(coalesce(any_value(unseen), 0) AS BIGINT) AS unseen
FROM mix JOIN day USING (landing_day, column_name) LEFT JOIN total USING (landing_day, column_name) LEFT JOIN fresh USING (landing_day, column_name)
GROUP BY landing_day, column_name, records
"""
