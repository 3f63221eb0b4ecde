"""Models checked by held-out accuracy, a backtest and the defining property
of a k-means assignment."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from starmart.plans import jobs, learning
from tests.conftest import data_root


def test_visa_reason_classifier_beats_the_majority_guess_on_held_out_rows(spark):
    inp = jobs.Inputs(spark, data_root("sf0.01"))
    acc = learning.held_out_accuracy(learning.training_rows(inp.arrival_records, inp.code_labels)).first()
    assert acc["rows"] > 1000
    assert acc["accuracy"] >= acc["majority_share"] + 0.1


def test_predictions_cover_every_record_without_reason(spark):
    root = data_root("odd")
    staged = jobs.Inputs(spark, root).staged_arrivals
    missing = staged.filter(F.col("reason") == "none").count()
    assert missing > 0
    preds = jobs.predict_visa_reason(spark, root)
    assert preds.count() == missing
    assert {r[0] for r in preds.select("predicted_reason").distinct().collect()} <= set(learning.REASON_LABELS)


def test_forecast_covers_every_port_and_beats_same_weekday_last_week(spark):
    inp = jobs.Inputs(spark, data_root("sf0.01"))
    history = learning.daily_port_history(inp.latest_records).cache()
    end = history.agg(F.max("day")).first()[0]
    cut = end.fromordinal(end.toordinal() - 7)
    train = history.filter(F.col("day") <= F.lit(str(cut)).cast("date"))
    forecast = learning.forecast_daily_arrivals(train, horizon=7, end=cut)
    assert forecast.select("i94port").distinct().count() == train.select("i94port").distinct().count()
    actual = history.filter(F.col("day") > F.lit(str(cut)).cast("date"))
    week_ago = train.select("i94port", F.date_add("day", 7).alias("forecast_day"), F.col("arrivals").alias("naive"))
    joined = (forecast.join(actual.withColumnRenamed("day", "forecast_day"), ["i94port", "forecast_day"], "left")
              .join(week_ago, ["i94port", "forecast_day"], "left").na.fill(0).collect())
    assert sum(abs(r["forecast"] - r["arrivals"]) for r in joined) < sum(abs(r["naive"] - r["arrivals"]) for r in joined)


def test_each_airport_is_in_its_nearest_region(spark):
    out = jobs.cluster_airport_locations(spark, data_root("sf0.01")).collect()
    centres = {r["region"]: (r["centre_latitude"], r["centre_longitude"]) for r in out}
    assert len(centres) == 8
    for r in out:
        d = {k: math.dist((r["latitude"], r["longitude"]), c) for k, c in centres.items()}
        assert d[r["region"]] <= min(d.values()) + 1e-6
