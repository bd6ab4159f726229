"""Physical plans: filters and column pruning reach the scans, top-K is limited before the
shuffle, and no Python function runs per row."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from frauddesk.operators.encoding import encode_with_quarantine
from frauddesk.operators.labels import label_join
from frauddesk.operators.sampling import hash_split
from frauddesk.plans import jobs
from frauddesk.sources.tables import read_dictionary, read_reports, read_transactions
from tests.conftest import data_root


def _plan(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.001")


PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.mark.parametrize(
    "job",
    [
        jobs.monthly_fraud_loss,
        jobs.evaluate_results,
        jobs.precision_recall_lift,
        jobs.random_review_baseline,
        jobs.review_outcomes,
        jobs.stored_encoding_apply,
        jobs.data_quality_report,
        jobs.extended_transactions,
        jobs.beta_credible_bands,
        jobs.capacity_sweep,
    ],
)
def test_no_python_per_row(spark, folder, job):
    plan = _plan(job(spark, folder))
    assert not any(op in plan for op in PYTHON_OPERATORS)


def test_model_filter_and_columns_reach_the_scans(spark, folder):
    plan = _plan(jobs.monthly_fraud_loss(spark, folder))
    assert "PushedFilters: [IsNotNull(modelName), EqualTo(modelName,trees_v2)" in plan
    assert "ReadSchema: struct<eventId:string,transactionTime:timestamp_ntz,transactionAmount:double>" in plan


def test_top_k_is_limited_before_the_shuffle(spark, folder):
    plan = _plan(jobs.monthly_review_queue(spark, folder))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_dictionary_lookups_are_broadcast(spark, folder):
    encoded, _ = encode_with_quarantine(read_transactions(spark, folder), read_dictionary(spark, folder))
    plan = _plan(encoded)
    assert plan.count("BroadcastHashJoin") >= 4
    assert "SortMergeJoin" not in plan


def test_transactions_are_not_sorted_to_find_their_reports(spark, folder):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with reports too large to broadcast
    try:
        plan = _plan(label_join(read_transactions(spark, folder), read_reports(spark, folder)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "ShuffledHashJoin" in plan and "Sort" not in plan


def test_split_works_out_one_hash_a_row(spark, folder):
    train = hash_split(read_transactions(spark, folder)).where("split = 'train'")
    filters = [line for line in _plan(train).splitlines() if line.startswith("Condition")]
    assert sum(line.count("md5(") for line in filters) == 1
