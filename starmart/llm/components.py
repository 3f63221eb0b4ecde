"""Connected components of a graph given as pairs, without gathering any group of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources.files import new_run_dir


def stored(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to the shared work folder and read back: a lost executor costs no recomputation."""
    path = new_run_dir(spark, name)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """id and component (smallest id reachable) for every id in ``links`` (a long, b long).

    Alternates two steps until nothing changes: each node tells its larger
    neighbours, then its smaller ones, the smallest id it knows.  The number of
    rounds grows with the logarithm of a component's size.  Both steps are a
    grouped minimum and a join, so a node with millions of links is
    pre-aggregated in every task, and the join on it can be split.
    """
    spark = links.sparkSession
    pairs = stored(spark, links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("pair"))
        pairs = stored(spark, small.select("pair.*").where("a != b").distinct(), "links")
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
    roots = pairs.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return pairs.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)
