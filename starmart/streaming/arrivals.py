"""Structured Streaming over raw arrival records as they land.

The raw zone is a folder that receives Parquet files of arrival records.
Each job reads it with the declared raw schema, a few files per
micro-batch, and keeps its progress in a checkpoint folder, so a restart
resumes exactly where the last committed batch ended.

* :func:`stream_facts` appends fact rows to a Parquet table.  Staging and
  keys are row-local (decoding is a join with a static, size-checked
  broadcast lookup), so lateness never matters and no state is kept.
* :func:`stream_daily_counts` keeps running counts per filing day and mode
  in the state store, without a watermark: the key space is small (days x
  modes) and no late record may be dropped.  Each batch publishes a full
  snapshot of the counts.
* :func:`stream_late_records` appends an alert row for every record that
  lands more than a given number of days after it was filed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.expressions import parse_compact_date
from starmart.plans.staging import stage_arrivals
from starmart.plans.star import fact_immigration
from starmart.sources.schemas import ARRIVAL_RECORDS


def read_landing_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 8) -> DataFrame:
    """A stream of raw arrival records from the Parquet files landing in ``landing_dir``."""
    return (spark.readStream.schema(ARRIVAL_RECORDS)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing_dir))


def _start(writer, checkpoint_dir: str, once: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint_dir)
    if once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stream_facts(records: DataFrame, code_labels: DataFrame, sink_dir: str, checkpoint_dir: str,
                 once: bool = False) -> StreamingQuery:
    """Append one fact row per landing raw record to the Parquet table ``sink_dir``.

    The file sink and the checkpoint together give exactly-once output: a
    batch that was cut short is redone, and its files are only committed once.
    """
    facts = fact_immigration(stage_arrivals(records, code_labels))
    writer = facts.writeStream.format("parquet").option("path", sink_dir).outputMode("append")
    return _start(writer, checkpoint_dir, once)


def stream_daily_counts(records: DataFrame, code_labels: DataFrame, result_dir: str, checkpoint_dir: str,
                        once: bool = False) -> StreamingQuery:
    """Keep running counts per (filing day, mode) and publish them after each batch.

    Batch ``n`` writes the complete counts to ``result_dir/batch_id=n``; a
    replayed batch rewrites only its own folder.  :func:`latest_counts` reads
    the newest snapshot.
    """
    staged = stage_arrivals(records, code_labels)
    counts = staged.groupBy("arrival_date", "mode").agg(F.count(F.lit(1)).alias("total"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(result_dir))

    writer = counts.writeStream.outputMode("complete").foreachBatch(publish)
    return _start(writer, checkpoint_dir, once)


def latest_counts(spark: SparkSession, result_dir: str) -> DataFrame:
    """The newest snapshot written by :func:`stream_daily_counts`."""
    snapshots = spark.read.parquet(result_dir)
    newest = snapshots.agg(F.max("batch_id")).first()[0]
    return snapshots.filter(F.col("batch_id") == F.lit(newest)).drop("batch_id")


def late_records(records: DataFrame, limit_days: int = 7) -> DataFrame:
    """Records that landed more than ``limit_days`` after their filing date.

    Records without a valid ``yyyyMMdd`` filing date are skipped.  Works on
    batch and streaming DataFrames alike.
    """
    filed = parse_compact_date("dtadfile")
    dated = records.select("cicid", "landed_at", filed.alias("filed_date")).filter(F.col("filed_date").isNotNull())
    with_lag = dated.withColumn("days_late",
                                F.datediff(F.to_date("landed_at"), F.col("filed_date")).cast("int"))
    return with_lag.filter(F.col("days_late") > F.lit(limit_days))


def stream_late_records(records: DataFrame, alert_dir: str, checkpoint_dir: str, limit_days: int = 7,
                        once: bool = False) -> StreamingQuery:
    """Append an alert row for each record landing more than ``limit_days`` after filing."""
    writer = late_records(records, limit_days).writeStream.format("parquet").option("path", alert_dir)
    return _start(writer.outputMode("append"), checkpoint_dir, once)
