"""Models over the arrivals: visa-reason classifier, per-port forecast, airport regions.

All three run on Spark: MLlib fits the classifier and the clustering with
distributed iterations over partitioned data, and the forecast is a
composition of aggregations and joins.  Nothing is collected to the driver
apart from scalars (a date, model coefficients).
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.expressions import sas_day
from starmart.plans.staging import stage_arrivals

REASON_LABELS = ("business", "pleasure", "student")
_CATEGORICAL = ("visatype", "mode", "person_gender", "person_country", "destination_state", "airline")

# Raw columns the classifier uses beside the staged ones.
EXTRA_RAW_FEATURES = ("visatype",)


def training_rows(raw: DataFrame, code_labels: DataFrame) -> DataFrame:
    """Staged arrivals with the raw visa class kept as a feature."""
    return stage_arrivals(raw, code_labels, keep=EXTRA_RAW_FEATURES)


def visa_reason_features(staged: DataFrame) -> DataFrame:
    """Model inputs from :func:`training_rows`: categories as text (NULL as
    its own value), including the visa class, and age with a known-age flag."""
    cols = [F.coalesce(F.col(c), F.lit("<null>")).alias(c) for c in _CATEGORICAL]
    age = F.col("age").cast("double")
    return staged.select(
        "immigration_id", "reason", *cols,
        F.coalesce(F.when(age > 0, age), F.lit(0.0)).alias("age_value"),
        F.when(age > 0, F.lit(1.0)).otherwise(F.lit(0.0)).alias("age_known"),
    )


def visa_reason_pipeline(max_iter: int = 50, reg: float = 0.01) -> Pipeline:
    """Index and one-hot encode categories, assemble, fit multinomial logistic regression."""
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in _CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in _CATEGORICAL],
                            outputCols=[f"{c}_vec" for c in _CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in _CATEGORICAL] + ["age_value", "age_known"],
                                outputCol="features")
    label = StringIndexer(inputCol="reason", outputCol="label", stringOrderType="alphabetAsc",
                          handleInvalid="keep")
    lr = LogisticRegression(featuresCol="features", labelCol="label", family="multinomial",
                            maxIter=max_iter, regParam=reg)
    return Pipeline(stages=[*indexers, encoder, assembler, label, lr])


def fit_visa_reason(staged: DataFrame, train_fraction: float = 1.0, seed: int = 7) -> tuple[PipelineModel, DataFrame]:
    """Fit on arrivals with a known reason.  Returns the model and the held-out
    rows (empty when ``train_fraction`` is 1)."""
    labelled = visa_reason_features(staged).filter(F.col("reason").isin(*REASON_LABELS))
    if train_fraction < 1.0:
        train, held_out = labelled.randomSplit([train_fraction, 1.0 - train_fraction], seed)
    else:
        train, held_out = labelled, labelled.limit(0)
    # The optimizer passes over the training rows many times; keep them
    # (memory, spilling to disk) for the fit instead of restaging each pass.
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = visa_reason_pipeline().fit(train)
    finally:
        train.unpersist()
    return model, held_out


def _decode(model: PipelineModel, scored: DataFrame) -> DataFrame:
    labels = model.stages[-2].labels
    to_text = IndexToString(inputCol="prediction", outputCol="predicted_reason", labels=labels)
    out = to_text.transform(scored)
    return out.withColumn("probability", F.array_max(vector_to_array("probability")))


def predict_visa_reason(staged: DataFrame) -> DataFrame:
    """Predicted reason for arrivals recorded without one (reason ``'none'``),
    from a classifier trained on the arrivals that have one."""
    model, _ = fit_visa_reason(staged)
    unknown = visa_reason_features(staged).filter(F.col("reason") == F.lit("none"))
    scored = _decode(model, model.transform(unknown))
    return scored.select("immigration_id", "mode", "age_value", "predicted_reason", "probability")


def held_out_accuracy(staged: DataFrame, train_fraction: float = 0.8, seed: int = 7) -> DataFrame:
    """Accuracy on held-out labelled arrivals, beside the share of the most
    common reason among them (the accuracy of always guessing it)."""
    model, held_out = fit_visa_reason(staged, train_fraction, seed)
    scored = _decode(model, model.transform(held_out))
    per_reason = scored.groupBy("reason").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum((F.col("predicted_reason") == F.col("reason")).cast("long")).alias("_right"))
    return per_reason.agg(
        (F.sum("_right") / F.sum("_n")).alias("accuracy"),
        (F.max("_n") / F.sum("_n")).alias("majority_share"),
        F.sum("_n").alias("rows"),
    )


# Forecast -------------------------------------------------------------------

def daily_port_history(latest: DataFrame) -> DataFrame:
    """Records per port and true arrival day."""
    return (latest.filter(F.col("i94port").isNotNull() & F.col("arrdate").isNotNull())
            .groupBy("i94port", sas_day("arrdate").alias("day"))
            .agg(F.count(F.lit(1)).alias("arrivals")))


def forecast_daily_arrivals(history: DataFrame, horizon: int = 7, half_life_weeks: float = 1.5,
                            end: dt.date | None = None) -> DataFrame:
    """Forecast per port for the ``horizon`` days after ``end`` (default: the
    last day of the history).

    Every port of the history gets a forecast.  A forecast day is the port's
    weighted mean count on the same weekday over the whole history, in which a
    week counts half as much as one ``half_life_weeks`` later and days without
    records count as zero.
    """
    first, last = history.agg(F.min("day"), F.max("day")).first()
    end = end or last
    past = history.filter(F.col("day") <= F.lit(end)) if end else history
    weeks_ago = F.floor(F.datediff(F.lit(end), "day") / 7)
    weighted = past.groupBy("i94port", F.dayofweek("day").alias("weekday")).agg(
        F.sum(F.col("arrivals") * F.pow(F.lit(0.5), weeks_ago / half_life_weeks)).alias("_sum"))
    days = past.select("i94port").distinct().select(
        "i94port", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_ahead"))
    days = days.withColumn("forecast_day", F.date_add(F.lit(end), F.col("_ahead")))
    # The same weekday lies 7 - ahead, 14 - ahead, ... days before the end (modulo 7), back to the first day.
    since = F.pmod(-F.col("_ahead"), F.lit(7))
    n = F.greatest(F.floor((F.datediff(F.lit(end), F.lit(first)) - since) / 7) + 1, F.lit(1))
    decay = 0.5 ** (1 / half_life_weeks)
    total = (1 - F.pow(F.lit(decay), n)) / (1 - decay)
    out = days.withColumn("weekday", F.dayofweek("forecast_day")).join(weighted, ["i94port", "weekday"], "left")
    return out.select("i94port", "forecast_day", (F.coalesce("_sum", F.lit(0.0)) / total).alias("forecast"))


# Airport regions --------------------------------------------------------------

def cluster_airport_locations(staged_airports: DataFrame, k: int = 8, seed: int = 11,
                              max_iter: int = 50) -> DataFrame:
    """Group airports with coordinates into ``k`` regions by k-means on
    latitude and longitude; each airport carries its region and the region's
    centre."""
    located = staged_airports.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    points = VectorAssembler(inputCols=["latitude", "longitude"], outputCol="features").transform(
        located.withColumn("latitude", F.col("latitude").cast("double"))
        .withColumn("longitude", F.col("longitude").cast("double")))
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="region").fit(points)
    centres = model.clusterCenters()
    centre_rows = located.sparkSession.createDataFrame(
        [(i, float(c[0]), float(c[1])) for i, c in enumerate(centres)],
        "region int, centre_latitude double, centre_longitude double")
    assigned = model.transform(points).drop("features")
    return assigned.join(F.broadcast(centre_rows), "region").select(
        "name", "city", "state", "latitude", "longitude", "region", "centre_latitude", "centre_longitude")
