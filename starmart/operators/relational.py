"""Generic DataFrame operators.

Each operator adds a rule on top of a plain Spark call: "latest version per
key" that collapses copies map-side, global positions that never funnel all rows through one
task, and a forward fill that scans in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.expressions import to_int
from starmart.sources.files import new_run_dir, write_and_reload

def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """One row per key: the row with the greatest ``order_col``.

    Implemented as a grouped ``max`` over a struct led by ``order_col`` rather
    than a window, so exact copies collapse in the map-side partial
    aggregation: a key repeated by a third of all rows still shuffles only a
    few rows per task.  Rows tied on ``order_col`` are broken by the remaining
    columns, so the result is deterministic.  Columns keep names, order and types.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c != order_col]
    packed = df.groupBy(*keys).agg(F.max(F.struct(order_col, *rest)).alias("_latest"))
    return packed.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in [order_col, *rest]]).select(*df.columns)


def top_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                  rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered 1..k in ``rank_col``.

    ``row_number`` with a ``<= k`` filter lets Spark insert a per-partition
    group limit before the shuffle.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add the 1-based position of each row in a global sort by ``order``.

    A window without ``partitionBy`` would move every row into one task.
    Instead the rows are range-partitioned and sorted by Spark, and stored with
    their partition and their index in it.  The stored table then supplies the
    row counts (one row per partition) that give each partition's offset, so
    counts and rows are of the same sort whatever columns a query reads.
    """
    indexed = (df.orderBy(*order)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_mid", F.monotonically_increasing_id()))
    # monotonically_increasing_id puts the partition id in the upper 31 bits
    # and the index within the partition in the lower 33.
    indexed = indexed.withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33))
    indexed = write_and_reload(indexed.drop("_mid"), new_run_dir(df.sparkSession, "positions"))
    sizes = indexed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    out = indexed.join(F.broadcast(offsets), "_pid")
    pos = (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local") + 1).cast("int").alias(name)
    return out.select(pos, *[F.col(c) for c in df.columns])


def forward_fill(df: DataFrame, order_col: str, value_col: str, out_col: str,
                 include_current: bool = True, bucket_width: int = 1 << 16) -> DataFrame:
    """Carry the last non-NULL ``value_col`` forward in ``order_col`` order.

    ``out_col`` holds, for each row, the last non-NULL value at or before it
    (strictly before it when ``include_current`` is false), or NULL.
    ``order_col`` must be a unique integer.  The scan runs in parallel: rows
    are cut into ranges of ``bucket_width`` order values, each range is filled
    by a window partitioned on the range, and the value carried into each
    range comes from a table with one row per range.
    """
    bucket = F.floor(F.col(order_col) / F.lit(bucket_width)).cast("bigint")
    staged = df.withColumn("_bucket", bucket)
    upper = 0 if include_current else -1
    w = Window.partitionBy("_bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, upper)
    local = staged.withColumn("_local_fill", F.last(F.col(value_col), ignorenulls=True).over(w))

    # One row per range with its last non-NULL value (NULL orderings are
    # skipped by max_by, so ranges without a value get NULL).
    set_at = F.when(F.col(value_col).isNotNull(), F.col(order_col))
    buckets = staged.groupBy("_bucket").agg(F.max_by(F.col(value_col), set_at).alias("_bucket_last"))
    carry = buckets.select(
        "_bucket",
        F.last("_bucket_last", ignorenulls=True)
        .over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_carry"),
    )
    out = local.join(carry, "_bucket", "left")
    return out.withColumn(out_col, F.coalesce("_local_fill", "_carry")).drop("_bucket", "_local_fill", "_carry")


def assert_unique_key(df: DataFrame, keys: Sequence[str], what: str) -> DataFrame:
    """Collapse to one row per key, failing the query if any key occurs on
    more than one row.  Used on lookup tables, where a repeated code would
    silently multiply the rows of every join."""
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.first(c).alias(c) for c in rest],
    )
    guard = F.when(F.col("_n") > 1, F.raise_error(F.concat(F.lit(f"{what}: key repeated: "),
                                                           F.to_json(F.struct(*keys)))))
    return agg.select(*keys, *[(F.coalesce(guard, F.col(c)) if i == 0 else F.col(c)).alias(c)
                               for i, c in enumerate(rest)]) if rest else agg.select(*keys)


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the listed columns, matching names without regard to case and
    returning them under the spelling asked for."""
    by_lower = {c.lower(): c for c in df.columns}
    missing = [c for c in columns if c.lower() not in by_lower]
    if missing:
        raise ValueError(f"columns not found: {missing}")
    return df.select(*[F.col(by_lower[c.lower()]).alias(c) for c in columns])


def cast_columns_to_int(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast several columns to int in one projection, truncating toward zero;
    NaN, overflow and unparseable text give NULL."""
    return df.withColumns({c: to_int(c) for c in columns})


def filter_equals(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """Rows where every listed column equals its value (case-sensitive; NULL never matches)."""
    cond = None
    for c, v in values.items():
        term = F.col(c) == F.lit(v)
        cond = term if cond is None else cond & term
    return df if cond is None else df.filter(cond)
