"""Edge cases of the column expressions on small rows built here (made up for the test)."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from pyspark.errors import PySparkException

from starmart.functions import expressions as X


def one_column(spark, values, type_name):
    return spark.createDataFrame([(v,) for v in values], f"v {type_name}")


def test_truncating_casts(spark):
    df = one_column(spark, [25.9, -3.6, None, float("nan"), 1e20], "double")
    assert [r[0] for r in df.select(X.to_int("v")).collect()] == [25, -3, None, None, None]
    text = one_column(spark, ["12.0", " 7", "abc", None], "string")
    assert [r[0] for r in text.select(X.to_long("v")).collect()] == [12, 7, None, None]


def test_nullify_non_positive(spark):
    df = one_column(spark, [-1, 0, 1, None], "int")
    assert [r[0] for r in df.select(X.nullify_non_positive("v")).collect()] == [None, None, 1, None]


def test_parse_compact_date(spark):
    df = one_column(spark, ["20160430", "20160431", None, " 2016043", "2016043", "2016-04-3"], "string")
    got = [r[0] for r in df.select(X.parse_compact_date("v")).collect()]
    assert got == [dt.date(2016, 4, 30), None, None, None, None, None]
    us = one_column(spark, ["09262016", "D/S", "13012016"], "string")
    assert [r[0] for r in us.select(X.parse_compact_date("v", "MMddyyyy")).collect()] == [
        dt.date(2016, 9, 26), None, None]


def test_sas_day(spark):
    df = one_column(spark, [20545.0, 20545.9, 0.0, None], "double")
    got = [r[0] for r in df.select(X.sas_day("v")).collect()]
    assert got == [dt.date(2016, 4, 1), dt.date(2016, 4, 1), dt.date(1960, 1, 1), None]


def test_rounded_ratio_half_up(spark):
    df = spark.createDataFrame([("57", "200"), ("1", "0"), (None, "5"), ("x", "5"), ("2", "3")], "n string, d string")
    got = [r[0] for r in df.select(X.rounded_ratio("n", "d")).collect()]
    assert got == [0.29, None, None, None, 0.67]


def test_feet_to_metres_truncates(spark):
    df = one_column(spark, ["13", "-12", None, "abc"], "string")
    assert [r[0] for r in df.select(X.feet_to_metres("v")).collect()] == [3, -3, None, None]


def test_surrogate_key_and_null_safe_key(spark):
    df = spark.createDataFrame([(1980, "f", "x"), (1980, None, "x")], "b int, g string, c string")
    keys = [r[0] for r in df.select(X.surrogate_key("b", "g", "c")).collect()]
    assert keys == [hashlib.sha256(b"1980fx").hexdigest(), None]
    safe = [r[0] for r in df.select(X.null_safe_key("b", "g", "c")).collect()]
    assert safe == [hashlib.sha256(b'["1980","f","x"]').hexdigest(), hashlib.sha256(b'["1980",null,"x"]').hexdigest()]
    pairs = spark.createDataFrame([("aa", "123"), ("aa1", "23")], "a string, b string")
    plain = {r[0] for r in pairs.select(X.surrogate_key("a", "b")).collect()}
    assert len(plain) == 1
    assert len({r[0] for r in pairs.select(X.null_safe_key("a", "b")).collect()}) == 2


def test_split_coordinates(spark):
    df = one_column(spark, ["40.5, -73.25", "1,2,3", "40.5", None], "string")
    got = [r[0] for r in df.select(X.split_coordinates("v")).collect()]
    assert [tuple(g) if g else None for g in got] == [(40.5, -73.25), (1.0, 2.0), None, None]
    bad = one_column(spark, ["a,b"], "string")
    with pytest.raises(PySparkException):
        bad.select(X.split_coordinates("v")).collect()
    assert bad.select(X.split_coordinates("v", on_error="null")).first()[0] is not None
    swapped = df.select(X.split_coordinates("v", order="lon_lat")).first()[0]
    assert tuple(swapped) == (-73.25, 40.5)


def test_region_to_state(spark):
    df = one_column(spark, ["US-NY", "US-U-A", "US-", "US", None], "string")
    assert [r[0] for r in df.select(X.region_to_state("v")).collect()] == ["ny", "u", "", None, None]


def test_decoders(spark):
    modes = one_column(spark, [2.0, 9.0, None, 1.0, 3.0], "double")
    assert [r[0] for r in modes.select(X.decode_travel_mode("v")).collect()] == [
        "sea", "not reported", "not reported", "air", "land"]
    with pytest.raises(PySparkException):
        one_column(spark, [4.0], "double").select(X.decode_travel_mode("v")).collect()
    visas = one_column(spark, [3.0, None], "double")
    assert [r[0] for r in visas.select(X.decode_visa_reason("v")).collect()] == ["student", "none"]
    with pytest.raises(PySparkException):
        one_column(spark, [0.0], "double").select(X.decode_visa_reason("v")).collect()
    lenient = one_column(spark, [0.0], "double").select(X.decode_visa_reason("v", on_unknown="other"))
    assert lenient.first()[0] == "other"


def test_excluded_country_labels(spark):
    df = one_column(spark, ["INVALID: X", " Collapsed (x)", "No Country Code (1)", "NORTH, ISLES", "invalid: y"],
                    "string")
    assert [r[0] for r in df.select(X.excluded_country_label("v")).collect()] == [True, True, True, False, False]


def test_staging_fails_on_undecodable_mode_or_visa(spark):
    from starmart.plans.staging import stage_arrivals
    from starmart.sources.schemas import ARRIVAL_RECORDS

    # Made-up raw records: one valid, then one with mode 4 and one with visa 7.
    def record(mode, visa):
        values = {f.name: None for f in ARRIVAL_RECORDS.fields}
        values.update(cicid=1.0, i94mode=mode, i94visa=visa, dtadfile="20160401")
        return tuple(values[f.name] for f in ARRIVAL_RECORDS.fields)

    labels = spark.createDataFrame([("$i94prtl", "P1", "ALPHA, AA")], "fmt string, code string, label string")
    good = spark.createDataFrame([record(1.0, 2.0)], ARRIVAL_RECORDS)
    assert stage_arrivals(good, labels).select("mode", "reason").first() == ("air", "pleasure")
    for mode, visa in ((4.0, 2.0), (1.0, 7.0)):
        bad = spark.createDataFrame([record(mode, visa)], ARRIVAL_RECORDS)
        with pytest.raises(PySparkException):
            stage_arrivals(bad, labels).collect()
        lenient = stage_arrivals(bad, labels, on_unknown_code="null").select("mode", "reason").first()
        assert None in tuple(lenient)
