"""Arrival records for people outside: as much detail as possible without singling anyone out."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Columns that could identify someone, in the order in which they are given up.
IDENTIFYING = ("arrival_date", "birth_decade", "gender", "state", "country")
_COPIES = 10_000


def anonymous_extract(staged: DataFrame, k: int = 10) -> DataFrame:
    """One row per released record, with the ``level`` at which at least ``k`` records look alike.

    Level 0 keeps all identifying columns, and each further level gives up one more.  A record is released at the
    first level at which ``k`` records that no earlier level released share its values; the rest is withheld.

    Records are counted per combination of values first, and again at each level over what is left, so the groups
    in which records are compared hold one row per mode and reason, however many records they stand for.
    """
    rows = staged.select("arrival_date", (F.floor(F.col("person_birth") / 10) * 10).cast("int").alias("birth_decade"), F.col("person_gender").alias("gender"),
                         F.col("destination_state").alias("state"), F.col("person_country").alias("country"), "mode", "reason")
    types = dict(rows.dtypes)
    left = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_n"))
    released = []
    for level in range(len(IDENTIFYING) + 1):
        kept = IDENTIFYING[level:]
        if level:
            left = left.groupBy(*kept, "mode", "reason").agg(F.sum("_n").alias("_n"))
        alike = left.withColumn("_alike", F.sum("_n").over(Window.partitionBy(*kept)))
        released.append(alike.filter(F.col("_alike") >= k).select(
            F.lit(level).alias("level"), *[(F.col(c) if c in kept else F.lit(None).cast(types[c])).alias(c) for c in ("arrival_date", "state", "country", "gender", "birth_decade")],
            "mode", "reason", "_n"))
        left = alike.filter(F.col("_alike") < k).drop("_alike")
    counted = reduce(DataFrame.unionByName, released)
    # Counts become rows again in steps, so that no array grows with a count.
    steps = counted.withColumn("_from", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_n") - 1, F.lit(_COPIES).cast("bigint"))))
    return steps.withColumn("_copy", F.explode(F.array_repeat(F.lit(True), F.least(F.col("_n") - F.col("_from"), F.lit(_COPIES)).cast("int")))).drop("_n", "_from", "_copy")
