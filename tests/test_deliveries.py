"""Exports of changes and anonymous extracts."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starmart.plans import deliveries, jobs, release, star
from starmart.sources.schemas import STAGED_ARRIVALS
from tests.conftest import assert_same_rows, data_root


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_exports_in_order_give_the_corrected_fact_table(spark, scale):
    root = data_root(scale)
    changes = jobs.export_fact_changes(spark, root)
    columns = changes.columns[2:]
    last = changes.groupBy("immigration_id").agg(F.max_by(F.struct(*columns), "export_day").alias("r"), F.min_by("change", "export_day").alias("first"),
                                                 F.count_if(F.col("change") == "insert").alias("inserts"))
    assert last.filter("first != 'insert' OR inserts != 1").isEmpty()
    assert not changes.filter("change = 'update'").isEmpty()
    assert_same_rows(last.select("r.*"), root, star.MERGED_FACT_SQL)


def test_exported_keys_are_hashed_after_the_last_shuffle(spark):
    inp = jobs.Inputs(spark, data_root("sf0.001"))
    plan = deliveries.fact_changes(inp.arrival_records, inp.code_labels)._jdf.queryExecution().optimizedPlan().toString()
    assert "RebalancePartitions" in plan and "sha2(" not in plan.partition("RebalancePartitions")[2]


def test_records_are_released_where_enough_look_alike(spark):
    # Travellers made up for the test: (date, birth year, gender, state, country).
    day, next_day = dt.date(2016, 4, 1), dt.date(2016, 4, 2)
    people = [(day, 1981, "f", "ny", "france"), (day, 1989, "f", "ny", "france"), (next_day, 1980, "f", "ny", "france"), (day, 1975, "m", "ny", "france"),
              (None, None, None, None, None), (None, None, None, None, None), (day, 1950, "m", "tx", "spain")]
    staged = spark.createDataFrame([(1, d, "air", "none", 30, "x", state, birth, gender, country, None, None) for d, birth, gender, state, country in people], STAGED_ARRIVALS)
    found = Counter(tuple(r)[:6] for r in release.anonymous_extract(staged, 2).collect())
    # The third and fourth meet once date, decade and gender are gone; the last one stays alone.
    assert found == {(0, day, "ny", "france", "f", 1980): 2, (0, None, None, None, None, None): 2, (3, None, "ny", "france", None, None): 2}
    assert release.anonymous_extract(staged.limit(0), 2).isEmpty()


def test_every_released_combination_occurs_often_enough(spark):
    extract = jobs.publish_anonymous_extract(spark, data_root("sf0.01"))
    groups = extract.groupBy(*extract.columns[:6]).count()
    assert groups.filter("count < 10").isEmpty() and groups.select("level").distinct().count() > 1
