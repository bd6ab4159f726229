"""Streams keep the same final tables as the batch jobs when deliveries arrive in pieces, out
of order and across stopped and restarted runs."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from frauddesk import streaming
from frauddesk.operators import evaluation, labels
from frauddesk.plans import jobs
from frauddesk.schemas import REPORT_SCHEMA, TRANSACTION_SCHEMA
from frauddesk.sources.tables import read_reports, read_scores, read_transactions
from tests.conftest import assert_same_rows, data_root

SMALL = "sf0.001"


def _folder():
    return os.path.join(data_root(), SMALL)


def _pieces(df, n):
    rows = df.collect()
    size = (len(rows) + n - 1) // n
    return [rows[i * size:(i + 1) * size] for i in range(n)]


def _deliver(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_incremental_ingest_survives_restarts(spark, scratch):
    txns = read_transactions(spark, _folder())
    pieces = _pieces(txns, 4)
    inbox, table, checkpoint = f"{scratch}/inbox", f"{scratch}/table", f"{scratch}/checkpoint"
    source = streaming.Delivery(inbox)
    # first run sees two deliveries, the second run two more plus a repeat of the first
    for piece in pieces[:2]:
        _deliver(spark, piece, TRANSACTION_SCHEMA, inbox)
    streaming.ingest_stream(spark, source, table, checkpoint, max_files_per_batch=1)
    for piece in pieces[2:] + [pieces[0]]:
        _deliver(spark, piece, TRANSACTION_SCHEMA, inbox)
    streaming.ingest_stream(spark, source, table, checkpoint, max_files_per_batch=1)
    streaming.ingest_stream(spark, source, table, checkpoint)
    result = streaming.read_ingested(spark, table)
    assert result.count() == result.select("eventId").distinct().count()
    assert_same_rows(result.collect(), labels.dedup_events(txns).collect())


def test_fraud_ledger_stream_restates_past_months(spark, scratch):
    txns = read_transactions(spark, _folder())
    reps = read_reports(spark, _folder())
    t_pieces = _pieces(txns, 3)
    r_pieces = _pieces(reps, 2)
    t_in, r_in = f"{scratch}/t", f"{scratch}/r"
    state, checkpoint = f"{scratch}/state", f"{scratch}/checkpoint"
    _deliver(spark, r_pieces[0], REPORT_SCHEMA, r_in)
    _deliver(spark, t_pieces[0], TRANSACTION_SCHEMA, t_in)
    run = lambda: streaming.fraud_ledger_stream(
        spark, streaming.Delivery(t_in), streaming.Delivery(r_in), state, checkpoint, 10, max_files_per_batch=1
    )
    run()
    _deliver(spark, t_pieces[2], TRANSACTION_SCHEMA, t_in)
    _deliver(spark, t_pieces[1], TRANSACTION_SCHEMA, t_in)
    run()
    _deliver(spark, r_pieces[1], REPORT_SCHEMA, r_in)
    _deliver(spark, r_pieces[0], REPORT_SCHEMA, r_in)
    run()
    got = streaming.read_fraud_ledger(spark, state, 10)
    expected = jobs.amount_only_review(spark, _folder(), 10)
    assert got.columns == expected.columns
    assert_same_rows(got.collect(), expected.collect())


def test_review_queue_stream_takes_late_rows(spark, scratch):
    txns = read_transactions(spark, _folder())
    ordered = txns.orderBy(F.col("transactionTime").desc())
    pieces = _pieces(ordered, 3)
    inbox, state, checkpoint = f"{scratch}/inbox", f"{scratch}/state", f"{scratch}/checkpoint"
    scores = read_scores(spark, _folder())
    reps = read_reports(spark, _folder())
    for i, piece in enumerate(pieces):
        _deliver(spark, piece, TRANSACTION_SCHEMA, inbox)
        streaming.review_queue_stream(
            spark, streaming.Delivery(inbox), scores, reps, state, checkpoint, "trees_v2", 5, max_files_per_batch=1
        )
    got = streaming.read_review_queue(spark, state)
    expected = jobs.monthly_review_queue(spark, _folder(), "trees_v2", 5)
    assert_same_rows(got.collect(), expected.collect())


def test_review_queue_stream_takes_late_scores_and_reports(spark, scratch):
    txns, scores, reps = (read(spark, _folder()) for read in (read_transactions, read_scores, read_reports))
    inbox, state, checkpoint = f"{scratch}/inbox", f"{scratch}/state", f"{scratch}/checkpoint"
    early = F.pmod(F.xxhash64("eventId"), F.lit(2)) == 0
    first, second = _pieces(txns, 2)
    deliveries = [(first, scores.where(early), reps.where(early)), (second, scores.where(early), reps), (None, scores, reps)]
    for rows, known_scores, known_reports in deliveries:
        if rows:
            _deliver(spark, rows, TRANSACTION_SCHEMA, inbox)
        streaming.review_queue_stream(
            spark, streaming.Delivery(inbox), known_scores, known_reports, state, checkpoint, "trees_v2", 5
        )
    expected = jobs.monthly_review_queue(spark, _folder(), "trees_v2", 5)
    assert_same_rows(streaming.read_review_queue(spark, state).collect(), expected.collect())


def test_label_store_rewrites_only_touched_slices(spark, scratch):
    txns, reps = read_transactions(spark, _folder()), read_reports(spark, _folder())
    store = streaming.LabelStore(spark, f"{scratch}/store", slices=8)
    store.merge(transactions=txns)
    assert store.table().where("is_fraud_flag = 1").count() == 0
    one = reps.join(txns.select("eventId"), "eventId", "left_semi").orderBy("eventId").limit(1).select(*reps.columns)
    store.merge(reports=one)
    written = [len(glob.glob(f"{scratch}/store/labelled/version={version}/*/slice=*")) for version in (0, 1)]
    assert written == [8, 1]
    assert [r["eventId"] for r in store.table().where("is_fraud_flag = 1").collect()] == [one.first()["eventId"]]
    assert store.table().count() == txns.select("eventId").distinct().count()


def test_a_merge_cut_short_changes_nothing(spark, scratch):
    txns, reps = read_transactions(spark, _folder()), read_reports(spark, _folder())
    store = streaming.LabelStore(spark, f"{scratch}/store", slices=4)
    store.merge(transactions=txns)
    before = store.table().collect()
    left = spark.read.parquet(f"{scratch}/store/labelled/version=0").drop("part").limit(5)
    left.write.partitionBy("slice").parquet(f"{scratch}/store/labelled/version=1/part=left-behind")
    assert_same_rows(store.table().collect(), before)
    store.merge(reports=reps)
    assert store.table().count() == len(before) and store.table().where("is_fraud_flag = 1").count() > 0


def test_repeats_are_found_without_reading_earlier_batches(spark, scratch):
    rows = read_transactions(spark, _folder()).limit(200).collect()
    inbox, checkpoint = f"{scratch}/inbox", f"{scratch}/checkpoint"
    _deliver(spark, rows[:120], TRANSACTION_SCHEMA, inbox)
    streaming.ingest_stream(spark, streaming.Delivery(inbox), f"{scratch}/first", checkpoint)
    _deliver(spark, rows[60:], TRANSACTION_SCHEMA, inbox)
    # The second run writes elsewhere, so only the stream's own state can tell what came before.
    streaming.ingest_stream(spark, streaming.Delivery(inbox), f"{scratch}/second", checkpoint)
    first, second = ({r["eventId"] for r in streaming.read_ingested(spark, f"{scratch}/{name}").collect()} for name in ("first", "second"))
    assert not first & second and first | second == {r["eventId"] for r in rows}
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None or "RocksDB" not in spark.conf.get("spark.sql.streaming.stateStore.providerClass")


def test_label_store_is_order_free_and_idempotent(spark, scratch):
    txns = read_transactions(spark, _folder())
    reps = read_reports(spark, _folder())
    t1, t2 = _pieces(txns, 2)
    r1, r2 = _pieces(reps, 2)
    frame = lambda rows, schema: spark.createDataFrame(rows, schema)
    a = streaming.LabelStore(spark, f"{scratch}/a")
    a.merge(reports=frame(r1, REPORT_SCHEMA))
    a.merge(transactions=frame(t2, TRANSACTION_SCHEMA))
    a.merge(reports=frame(r2, REPORT_SCHEMA), transactions=frame(t1, TRANSACTION_SCHEMA))
    a.merge(reports=frame(r2, REPORT_SCHEMA))
    b = streaming.LabelStore(spark, f"{scratch}/b")
    b.merge(transactions=txns, reports=reps)
    assert_same_rows(a.table().collect(), b.table().collect())
    assert a.table().count() == txns.select("eventId").distinct().count()
    flagged = a.table().where(F.col("is_fraud_flag") == 1).count()
    known = reps.join(txns.select("eventId").distinct(), "eventId", "left_semi").select("eventId").distinct().count()
    assert flagged == known


def test_scoring_stream_scores_each_event_once(spark, scratch):
    from frauddesk.operators.encoding import fit_frequency_encoding
    from frauddesk.operators.features import model_dataset
    from frauddesk.operators.models import load_model, predict_scores, save_model, train_gbt

    txns = read_transactions(spark, _folder())
    reps = read_reports(spark, _folder())
    dictionary = fit_frequency_encoding(txns.where(F.col("posEntryMode") != "79"), ["posEntryMode"])
    dataset = model_dataset(txns.where(F.col("posEntryMode") != "79"), reps, dictionary)
    model_path = save_model(train_gbt(dataset, "v0.0"), f"{scratch}/model")
    inbox, out = f"{scratch}/inbox", f"{scratch}/out"
    pieces = _pieces(txns, 2)
    for piece in pieces + [pieces[0]]:
        _deliver(spark, piece, TRANSACTION_SCHEMA, inbox)
        streaming.scoring_stream(spark, streaming.Delivery(inbox), model_path, dictionary, out, f"{out}/checkpoint")
    got = streaming.read_stream_scores(spark, out)
    known = labels.dedup_events(txns.where(F.col("posEntryMode") != "79"))
    expected = predict_scores(load_model(model_path), model_dataset(known, None, dictionary))
    assert got.count() == got.select("eventId").distinct().count()
    assert_same_rows(got.collect(), expected.collect(), rel=1e-12, abs_tol=1e-12)
    quarantined = spark.read.parquet(f"{out}/quarantine")
    assert {r["posEntryMode"] for r in quarantined.collect()} <= {"79"}
