"""Shared fixtures: one local Spark session, the test-data folders, and a comparer of results."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("frauddesk-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="frauddesk-test-checkpoints-"))
    yield session


@pytest.fixture
def scratch():
    """A fresh folder for one test's files."""
    return tempfile.mkdtemp(prefix="frauddesk-test-")


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return value
    if hasattr(value, "tolist"):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if not isinstance(v, tuple) else str(v)) for v in row)


def rows_of(records):
    return sorted([tuple(_norm(v) for v in r) for r in records], key=_sort_key)


def assert_same_rows(actual, expected, rel=1e-9, abs_tol=1e-6):
    """Compare two lists of row tuples as multisets, floats within a tolerance."""
    a, e = rows_of(actual), rows_of(expected)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for i, (ra, re) in enumerate(zip(a, e)):
        assert len(ra) == len(re)
        for va, ve in zip(ra, re):
            if isinstance(va, float) and isinstance(ve, (float, int)) and ve is not None:
                assert math.isclose(va, float(ve), rel_tol=rel, abs_tol=abs_tol), f"row {i}: {ra} != {re}"
            else:
                assert va == ve, f"row {i}: {ra} != {re}"
