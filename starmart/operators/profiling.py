"""Column profiles of a table: NULL counts, uniqueness, numeric ranges, repeats.

Each profile is one aggregation pass that yields one wide row, turned into
one row per column with ``inline`` (an unpivot of a single row), so the work
is a partial aggregation per task and a tiny final merge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def _unpivot(wide: DataFrame, columns: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """One row per profiled column from a one-row table with ``<i>__<field>`` columns."""
    pieces = []
    for i, name in enumerate(columns):
        pieces.append(F.struct(F.lit(name).alias("column_name"),
                               *[F.col(f"c{i}__{f}").alias(f) for f in fields]))
    return wide.select(F.inline(F.array(*pieces)))


def null_profile(df: DataFrame) -> DataFrame:
    """``(column_name, null_count, total)`` for every column; NaN and '' are not NULL."""
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("_total")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"c{i}__null_count") for i, c in enumerate(cols)]
    wide = df.agg(*aggs)
    wide = wide.select("*", *[F.col("_total").alias(f"c{i}__total") for i in range(len(cols))])
    return _unpivot(wide, cols, ["null_count", "total"])


def uniqueness_profile(df: DataFrame) -> DataFrame:
    """``(column_name, distinct_values, rows, is_unique)``; NULL counts as one value.

    Distinct counts are exact.  Each column is its own grouped aggregation on
    its native type (a columnar scan of that one column, deduplicated map-side
    before the shuffle); the per-column results are unioned into one table.
    Grouping treats ``-0.0`` and ``0.0`` as one value, and NULL as one group.
    """
    rows = df.agg(F.count(F.lit(1)).alias("rows"))
    parts = []
    for c in df.columns:
        distinct = df.select(c).distinct().agg(F.count(F.lit(1)).alias("distinct_values"))
        parts.append(distinct.select(F.lit(c).alias("column_name"), "distinct_values"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    total = rows.first()["rows"]
    return out.select(
        "column_name",
        F.col("distinct_values").cast("bigint").alias("distinct_values"),
        F.lit(total).cast("bigint").alias("rows"),
        (F.col("distinct_values") == F.lit(total)).alias("is_unique"),
    )


def numeric_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``(column_name, non_null, min_value, max_value, mean_value)`` per numeric column."""
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]
    cols = list(columns)
    aggs = []
    for i, c in enumerate(cols):
        v = F.col(c).cast("double")
        aggs += [F.count(v).alias(f"c{i}__non_null"), F.min(v).alias(f"c{i}__min_value"),
                 F.max(v).alias(f"c{i}__max_value"), F.avg(v).alias(f"c{i}__mean_value")]
    wide = df.agg(*aggs)
    return _unpivot(wide, cols, ["non_null", "min_value", "max_value", "mean_value"])


def duplicate_profile(df: DataFrame, key: str) -> DataFrame:
    """Repeated rows and repeated keys of a table, in one row.

    ``exact_repeats`` are rows equal to an earlier row in every column;
    ``superseded`` are distinct rows that share their key with another
    distinct row (older versions); ``repeated_key`` counts keys on two or more
    rows.  Copies are collapsed map-side first, so a hot key does not pile up
    in one task.
    """
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = copies.groupBy(key).agg(F.count(F.lit(1)).alias("_versions"), F.sum("_copies").alias("_rows"))
    return per_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce(F.sum("_versions"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.count(F.lit(1)).alias("distinct_key"),
        F.count_if(F.col("_rows") > 1).alias("repeated_key"),
    ).select(
        "total_rows", "distinct_rows", "distinct_key",
        (F.col("total_rows") - F.col("distinct_rows")).alias("exact_repeats"),
        (F.col("distinct_rows") - F.col("distinct_key")).alias("superseded"),
        "repeated_key",
    )
