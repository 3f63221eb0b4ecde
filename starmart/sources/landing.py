"""The raw zone by landing day: each day's records in files of their own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.sources.files import sink_parquet_overwrite
from starmart.sources.schemas import ARRIVAL_RECORDS

_BY_DAY = T.StructType([*ARRIVAL_RECORDS, T.StructField("landing_day", T.DateType())])


def split_by_landing_day(raw_arrivals: DataFrame, path: str) -> DataFrame:
    """Write the raw records under ``path``, one folder per calendar day of ``landed_at``, and return them as stored.

    All earlier files there are replaced, also those of days that no longer
    occur.  A day of any size is cut into files of the advisory partition size.
    """
    by_day = raw_arrivals.withColumn("landing_day", F.to_date("landed_at")).hint("rebalance", "landing_day")
    sink_parquet_overwrite(by_day, path, partition_by=["landing_day"])
    return read_by_landing_day(raw_arrivals.sparkSession, path)


def read_by_landing_day(spark: SparkSession, path: str) -> DataFrame:
    """Raw records with their ``landing_day``; a filter on it opens the folders of these days only."""
    return spark.read.schema(_BY_DAY).parquet(path).select(*_BY_DAY.names)
