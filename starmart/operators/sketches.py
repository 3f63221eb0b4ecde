"""Approximate and sampled answers: distinct counts, quantiles, heavy hitters, samples.

All of them aggregate in mergeable partial states (HyperLogLog++ registers,
quantile summaries, per-key counts), so each task ships a small summary
instead of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_per_group(df: DataFrame, group: Sequence[str], value: str, name: str = "est_distinct",
                              rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-NULL ``value`` per group (HyperLogLog++, relative
    standard deviation ``rsd``) beside the exact row count ``rows``."""
    return df.groupBy(*group).agg(
        F.approx_count_distinct(value, rsd).alias(name),
        F.count(F.lit(1)).alias("rows"),
    )


def approx_quantiles_per_group(df: DataFrame, group: Sequence[str], value: str,
                               probabilities: Sequence[float], names: Sequence[str],
                               accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of non-NULL ``value`` per group.

    Each result is a value that occurs, with rank error at most
    ``1 / accuracy`` of the group's size (Greenwald-Khanna summaries merged
    across tasks).
    """
    q = F.percentile_approx(F.col(value), list(probabilities), accuracy)
    out = df.filter(F.col(value).isNotNull()).groupBy(*group).agg(q.alias("_q"))
    return out.select(*group, *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)])


def heavy_hitters(df: DataFrame, key: str, support: float, name: str = "est_total") -> DataFrame:
    """Keys carrying at least ``support`` of all rows, with their counts.

    Counts per key are aggregated map-side, so each task ships one row per
    key it saw however skewed the keys are; keys below the support are then
    dropped.  The counts are exact, which satisfies any approximate bound.
    NULL keys are ignored but count toward the total, which is taken by one
    scalar count beforehand so the filter is a plain predicate.
    """
    total = df.count()
    counts = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name))
    return counts.filter(F.col(name) >= F.lit(support * total))


def bernoulli_sample(stored: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Each row of a stored table kept independently with probability ``fraction``.

    The choice is a hash of the seed, the row's file and its place in the file,
    so the same seed and files give the same sample however the scan is split.
    """
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    steps = 1 << 40
    return stored.filter(F.pmod(place, F.lit(steps)) < F.lit(round(fraction * steps)))
