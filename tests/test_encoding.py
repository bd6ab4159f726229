"""Cumulative-frequency encodings: fitting, applying, coverage and quarantine."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from frauddesk.operators import encoding
from frauddesk.operators.features import model_dataset
from frauddesk.operators.ranking import running_total
from frauddesk.sources.sinks import read_encoding_json, write_encoding_json
from tests.helpers import reports, transactions


def _fit(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "c string")
    return {r["category"]: r for r in encoding.fit_frequency_encoding(df, ["c"]).collect()}


def test_worked_example(spark):
    enc = _fit(spark, ["a", "b", "a", "c", "b", "a"])
    assert enc["a"]["encoding"] == pytest.approx(3 / 6)
    assert enc["b"]["encoding"] == pytest.approx(5 / 6)
    assert enc["c"]["encoding"] == 1.0
    assert enc["a"]["row_count"] == 3


def test_ties_by_category_and_null_as_category(spark):
    enc = _fit(spark, ["b", "a", None, "a", "b"])
    assert enc["a"]["encoding"] == pytest.approx(0.4)
    assert enc["b"]["encoding"] == pytest.approx(0.8)
    assert enc["NULL"]["encoding"] == 1.0


def test_case_and_spaces_are_distinct_categories(spark):
    enc = _fit(spark, ["ab1", "AB1", "ab1 ", "ab1"])
    assert set(enc) == {"ab1", "AB1", "ab1 "}


def test_encodings_rise_strictly_to_one_over_many_categories(spark):
    values = [f"m{i % 997}" for i in range(20000)] + ["hot"] * 5000
    df = spark.createDataFrame([(v,) for v in values], "c string")
    rows = sorted(encoding.fit_frequency_encoding(df, ["c"]).collect(), key=lambda r: (-r["row_count"], r["category"]))
    encodings = [r["encoding"] for r in rows]
    assert all(x < y for x, y in zip(encodings, encodings[1:]))
    assert encodings[-1] == 1.0
    assert rows[0]["category"] == "hot" and encodings[0] == pytest.approx(5000 / 25000)


def test_alike_categories_are_ordered_by_several_tasks(spark, monkeypatch):
    ranges = []

    def total(counts, *rest):
        ranges.append(counts.select("_range").distinct().count())
        return running_total(counts, *rest)

    monkeypatch.setattr(encoding, "running_total", total)
    names = spark.range(100_000).select(F.format_string("account-%08d", "id").alias("c"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # the table is small for a cluster
    try:
        fitted = encoding.fit_frequency_encoding(names, ["c"])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    wrong = fitted.where(F.abs(F.col("encoding") - (F.substring("category", 9, 8).cast("int") + 1) / 100_000) > 1e-12)
    assert fitted.count() == 100_000 and wrong.count() == 0
    assert ranges[0] > 1


def test_empty_feature_list_and_unknown_column_are_errors(spark):
    df = spark.createDataFrame([("a",)], "c string")
    with pytest.raises(ValueError):
        encoding.fit_frequency_encoding(df, [])
    with pytest.raises(ValueError):
        encoding.fit_frequency_encoding(df, ["nope"])


def test_unseen_value_fails(spark):
    fitted = encoding.fit_frequency_encoding(spark.createDataFrame([("a",), ("b",)], "c string"), ["c"])
    other = spark.createDataFrame([("c",)], "c string")
    with pytest.raises(ValueError):
        encoding.check_coverage(other, fitted, ["c"])
    with pytest.raises(Exception):
        encoding.apply_frequency_encoding(other, fitted, ["c"]).collect()


def test_text_column_without_dictionary_is_an_error(spark):
    fitted = encoding.fit_frequency_encoding(spark.createDataFrame([("a",)], "c string"), ["c"])
    df = spark.createDataFrame([("e1", "a", "x")], "eventId string, c string, d string")
    with pytest.raises(ValueError):
        encoding.require_features_encoded(df, ["c"])
    assert encoding.require_features_encoded(df, ["c", "d"]) == ["c", "d"]
    with pytest.raises(Exception):
        encoding.apply_frequency_encoding(df, fitted, ["c", "d"]).collect()


def test_model_dataset_columns_and_flags(spark):
    txns = transactions(
        spark,
        [
            {"eventId": "e1", "posEntryMode": "05"},
            {"eventId": "e2", "posEntryMode": "81"},
            {"eventId": "e2", "posEntryMode": "81"},
            {"eventId": "e3", "posEntryMode": None},
        ],
    )
    reps = reports(spark, [("e2", "2021-01-09 00:00:00"), ("e2", "2021-01-12 00:00:00"), ("zz", "2021-01-09 00:00:00")])
    dictionary = encoding.fit_frequency_encoding(txns, ["posEntryMode"])
    ds = model_dataset(txns, reps, dictionary)
    assert ds.columns == [
        "eventId", "txn_month", "txn_day_of_month", "txn_day_of_week", "txn_hour",
        "transactionAmount", "availableCash", "is_fraud_flag", "posEntryMode",
    ]
    rows = ds.collect()
    assert len(rows) == 1 + 2 * 2 + 1
    assert sorted(r["is_fraud_flag"] for r in rows if r["eventId"] == "e2") == [1, 1, 1, 1]
    assert {r["posEntryMode"] for r in rows if r["eventId"] == "e3"} == {1.0}
    unlabelled = model_dataset(txns, None, dictionary).collect()
    assert len(unlabelled) == 4 and {r["is_fraud_flag"] for r in unlabelled} == {-1}


def test_dictionary_json_round_trip(spark, scratch):
    df = spark.createDataFrame([("a", "x"), ("b", None), ("a", "y")], "p string, q string")
    fitted = encoding.fit_frequency_encoding(df, ["p", "q"])
    path = write_encoding_json(fitted, f"{scratch}/dictionary.json")
    back = read_encoding_json(spark, path)
    original = {(r["feature"], r["category"]): r["encoding"] for r in fitted.collect()}
    assert {(r["feature"], r["category"]): r["encoding"] for r in back.collect()} == original


def test_quarantine_names_failed_features(spark):
    dictionary = spark.createDataFrame(
        [("posEntryMode", "05", 0.5), ("posEntryMode", "NULL", 1.0), ("mcc", "5411", 1.0),
         ("merchantCountry", "826", 1.0), ("merchantZip", "AB1", 1.0)],
        "feature string, category string, encoding double",
    )
    txns = transactions(
        spark,
        [
            {"eventId": "ok"},
            {"eventId": "null-mode", "posEntryMode": None},
            {"eventId": "bad", "posEntryMode": "79", "merchantZip": "ab1"},
        ],
    )
    encoded, quarantined = encoding.encode_with_quarantine(txns, dictionary)
    assert sorted(r["eventId"] for r in encoded.collect()) == ["null-mode", "ok"]
    bad = quarantined.collect()
    assert [r["eventId"] for r in bad] == ["bad"]
    assert bad[0]["failed_features"] == ["posEntryMode", "merchantZip"]
    coverage = {(r["feature"], r["category"]): r["row_count"] for r in encoding.coverage_check(txns, dictionary).collect()}
    assert coverage == {("posEntryMode", "79"): 1, ("merchantZip", "ab1"): 1}


def test_coverage_check_needs_rows_for_each_feature(spark):
    dictionary = spark.createDataFrame([("posEntryMode", "05", 1.0)], "feature string, category string, encoding double")
    with pytest.raises(ValueError):
        encoding.coverage_check(transactions(spark, [{"eventId": "e"}]), dictionary).collect()
    assert encoding.category_counts(transactions(spark, [{"eventId": "e", "posEntryMode": None}])).where(
        F.col("category") == "NULL"
    ).count() == 1


def test_no_event_sees_its_own_label(spark):
    rows = [(f"e{i}", "shop" if i % 2 else None, int(i % 5 == 0)) for i in range(200)]
    frame = lambda data: spark.createDataFrame(data, "eventId string, merchantId string, is_fraud_flag int")
    rates = lambda data: {r["eventId"]: (r["fold"], r["fraud_rate"]) for r in encoding.out_of_fold_rates(frame(data), "merchantId", strength=2).collect()}
    found = rates(rows)
    changed = rates([("e3", "shop", 1)] + [r for r in rows if r[0] != "e3"])
    fold = found["e3"][0]
    assert len(found) == 200 and len({f for f, _ in found.values()}) == 5
    assert all((found[e] == changed[e]) == (found[e][0] == fold) for e in found)
