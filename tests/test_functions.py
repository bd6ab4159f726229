"""Column expressions: hashing, time text, calendar parts, boundary differences, Beta quantiles."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from frauddesk.functions import (
    boundary_days,
    boundary_hours,
    boundary_minutes,
    boundary_months,
    calendar_parts,
    cents,
    md5_long,
    month_index,
    time_text,
    year_month,
)
from frauddesk.functions.beta import beta_quantile


def test_md5_long_of_a(spark):
    row = spark.range(1).select(md5_long(F.lit("a")).alias("h")).first()
    assert row["h"] == 57446577476672362
    assert row["h"] == int(hashlib.md5(b"a").hexdigest()[:15], 16)


def test_md5_long_of_utf8_text(spark):
    text = "Zürich-€"
    row = spark.range(1).select(md5_long(F.lit(text)).alias("h")).first()
    assert row["h"] == int(hashlib.md5(text.encode("utf-8")).hexdigest()[:15], 16)


def test_time_text_drops_trailing_zeros(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2021, 1, 1, 9, 41, 20, 864000),), (dt.datetime(2021, 1, 1, 9, 41, 20),), (dt.datetime(2021, 1, 1, 9, 41, 20, 500),)],
        "t timestamp_ntz",
    )
    texts = [r[0] for r in df.select(time_text("t")).collect()]
    assert texts == ["2021-01-01 09:41:20.864", "2021-01-01 09:41:20", "2021-01-01 09:41:20.0005"]


def test_sunday_is_day_zero(spark):
    df = spark.createDataFrame([(dt.datetime(2017, 1, 1, 13, 5, 7),)], "t timestamp_ntz")
    row = df.select(*calendar_parts("t")).first()
    assert row["txn_day_of_week"] == 0
    assert (row["txn_year"], row["txn_month"], row["txn_day_of_month"]) == (2017, 1, 1)
    assert (row["txn_hour"], row["txn_minute"], row["txn_second"]) == (13, 5, 7)


def test_month_keys(spark):
    df = spark.createDataFrame([(dt.datetime(2021, 3, 9),), (dt.datetime(2021, 12, 31, 23, 59),)], "t timestamp_ntz")
    rows = df.select(year_month("t").alias("m"), month_index("t").alias("i")).collect()
    assert [r["m"] for r in rows] == ["2021_3", "2021_12"]
    assert rows[1]["i"] - rows[0]["i"] == 9


def test_boundaries_crossed_near_midnight(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2017, 1, 31, 23, 59), dt.datetime(2017, 2, 1, 0, 1))], "t timestamp_ntz, r timestamp_ntz"
    )
    row = df.select(
        boundary_months("t", "r").alias("m"),
        boundary_days("t", "r").alias("d"),
        boundary_hours("t", "r").alias("h"),
        boundary_minutes("t", "r").alias("n"),
    ).first()
    assert (row["m"], row["d"], row["h"], row["n"]) == (1, 1, 1, 2)


def test_same_day_report_has_negative_lag(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2021, 5, 3, 10, 30), dt.datetime(2021, 5, 3, 0, 0))], "t timestamp_ntz, r timestamp_ntz"
    )
    row = df.select(boundary_hours("t", "r").alias("h"), boundary_days("t", "r").alias("d")).first()
    assert (row["h"], row["d"]) == (-10, 0)


def test_cents_are_exact(spark):
    df = spark.createDataFrame([(0.1,), (0.2,), (-5.55,), (1234567.89,)], "a double")
    assert [r[0] for r in df.select(cents("a")).collect()] == [10, 20, -555, 123456789]


def test_beta_quantiles_match_known_values(spark):
    df = spark.createDataFrame([(0, 9), (3, 10)], "k long, n long")
    a = F.col("k") + 1
    b = F.col("n") - F.col("k") + 1
    rows = df.select(beta_quantile(0.05, a, b).alias("lo"), beta_quantile(0.95, a, b).alias("hi")).collect()
    assert abs(rows[0]["lo"] - 0.005116) < 5e-7 and abs(rows[0]["hi"] - 0.258866) < 5e-7
    assert abs(rows[1]["lo"] - 0.135075) < 5e-7 and abs(rows[1]["hi"] - 0.564374) < 5e-7
