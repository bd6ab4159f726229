"""Incremental ingest, scoring, review queue and fraud ledger as restartable streams."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frauddesk.functions.calendar import month_index, year_month
from frauddesk.functions.money import cents, from_cents
from frauddesk.operators.evaluation import review_queue, scored_rows, with_month_columns
from frauddesk.operators.features import model_dataset
from frauddesk.operators.labels import dedup_events
from frauddesk.operators.models import load_model, predict_scores
from frauddesk.plans.storage import join_path
from frauddesk.schemas import REPORT_SCHEMA, REPORT_TYPES, TRANSACTION_SCHEMA, TRANSACTION_TYPES
from frauddesk.sources.tables import cast_by_name


# --- shared helpers --------------------------------------------------------------------------


def _read_or_none(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The table at ``path``, or None when nothing was written there yet; any other failure is an error."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _committed(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """Rows that batches before ``batch_id`` wrote under ``path/batch=<id>``."""
    table = _read_or_none(spark, path)
    if table is None or "batch" not in table.columns:
        return None
    return table.where(F.col("batch") < batch_id).drop("batch")


def _latest_version(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """The newest snapshot under ``path/version=<id>`` written before ``batch_id``."""
    table = _read_or_none(spark, path)
    if table is None or "version" not in table.columns:
        return None
    newest = table.where(F.col("version") < batch_id).agg(F.max("version")).first()[0]
    return None if newest is None else table.where(F.col("version") == newest).drop("version")


def _latest(spark: SparkSession, path: str) -> DataFrame | None:
    return _latest_version(spark, path, 1 << 62)


def _unseen(fresh: DataFrame, seen: DataFrame | None, keys: list[str]) -> DataFrame:
    """Rows of ``fresh``, one micro-batch, whose keys are not in ``seen``, everything committed before it.

    The history is first narrowed to the batch's keys, so that both joins have a side no larger than the batch;
    Spark broadcasts that side when it is small.
    """
    if seen is None:
        return fresh
    repeated = seen.select(*keys).join(fresh.select(*keys), keys, "left_semi")
    return fresh.join(repeated, keys, "left_anti")


def _for_events(table: DataFrame, events: DataFrame) -> DataFrame:
    """Rows of a large ``table`` whose ``eventId`` is among a few ``events``."""
    return table.join(events.select("eventId"), "eventId", "left_semi")


def _write_batch(df: DataFrame, path: str, batch_id: int, key: str = "batch") -> None:
    df.write.mode("overwrite").parquet(join_path(path, f"{key}={batch_id}"))


_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ON_DISK = {
    _STATE_STORE: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started here keep their state on disk, unless the session names a state store of its own.

    Spark's usual store holds all keys in memory, and the ids of all events ever seen don't fit there.
    """
    if _STATE_STORE in {row.key for row in spark.sql("SET").collect()}:
        yield
        return
    for name, value in _ON_DISK.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in _ON_DISK:
            spark.conf.unset(name)


def _run(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything delivered so far in one or more micro-batches, then stop."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    with _state_on_disk(stream.sparkSession):
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()


def _file_stream(spark: SparkSession, source: Delivery, schema, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema).option("pathGlobFilter", source.pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source.folder)


def _first_deliveries(stream: DataFrame, keys: Sequence[str] = ("eventId",)) -> DataFrame:
    """Rows of a stream whose keys were never delivered before, in this run or an earlier one."""
    return stream.dropDuplicates(list(keys))


@dataclass(frozen=True)
class Delivery:
    """Where deliveries land: Parquet files in ``folder`` whose names match ``pattern``.

    Each new matching file is read once, in the order the stream finds them.
    """

    folder: str
    pattern: str = "*.parquet"


# --- incremental ingest ----------------------------------------------------------------------


def ingest_stream(
    spark: SparkSession, source: Delivery, table: str, checkpoint: str, max_files_per_batch: int | None = None
) -> None:
    """Append each newly delivered event to ``table`` once, whatever run it arrives in.

    The stream's state remembers the ids of all events, each beside the others of its partition, so a batch looks up
    its own ids and never reads what earlier batches wrote. Late rows are kept like any others.
    """

    def append(batch: DataFrame, batch_id: int) -> None:
        _write_batch(cast_by_name(batch, TRANSACTION_TYPES, keep_extra=False), table, batch_id)

    _run(_first_deliveries(_file_stream(spark, source, TRANSACTION_SCHEMA, max_files_per_batch)), append, checkpoint)


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    """The ingested table: one row per event with its ten columns."""
    cols = [f.name for f in TRANSACTION_SCHEMA.fields]
    found = _read_or_none(spark, table)
    if found is None:
        return spark.createDataFrame([], TRANSACTION_SCHEMA)
    return found.select(*cols)


# --- scoring ----------------------------------------------------------------------------------


def scoring_stream(
    spark: SparkSession,
    source: Delivery,
    model_path: str,
    dictionary: DataFrame,
    out: str,
    checkpoint: str,
    max_files_per_batch: int | None = None,
) -> None:
    """Score each new event once with a saved model; events whose entry mode the dictionary
    lacks go to ``out/quarantine`` instead of ``out/scores``."""
    model = load_model(model_path)
    dictionary = dictionary.select("feature", "category", "encoding").persist()
    scores_path = join_path(out, "scores")
    quarantine_path = join_path(out, "quarantine")

    def score(batch: DataFrame, batch_id: int) -> None:
        fresh = cast_by_name(batch, TRANSACTION_TYPES, keep_extra=False).persist()
        try:
            dataset = model_dataset(fresh, None, dictionary, validate=False, strict=False)
            known = dataset.where(F.col("posEntryMode").isNotNull())
            unknown = fresh.join(
                dataset.where(F.col("posEntryMode").isNull()).select("eventId"), "eventId", "left_semi"
            ).withColumn("failed_features", F.array(F.lit("posEntryMode")))
            _write_batch(predict_scores(model, known), scores_path, batch_id)
            _write_batch(unknown, quarantine_path, batch_id)
        finally:
            fresh.unpersist()

    _run(_first_deliveries(_file_stream(spark, source, TRANSACTION_SCHEMA, max_files_per_batch)), score, checkpoint)


def read_stream_scores(spark: SparkSession, out: str) -> DataFrame:
    """Scores written by :func:`scoring_stream`: one row per scored event."""
    found = _read_or_none(spark, join_path(out, "scores"))
    if found is None:
        return spark.createDataFrame([], "eventId string, score double")
    return found.select("eventId", "score")


# --- monthly review queue ---------------------------------------------------------------------

_OPEN_COLUMNS = ["eventId", "transactionTime", "transactionAmount"]
_QUEUE_COLUMNS = ["year_month", "eventId", "score", "review_rank", "transactionAmount", "is_fraud_flag"]


def review_queue_stream(
    spark: SparkSession,
    source: Delivery,
    scores: DataFrame,
    reports: DataFrame,
    state: str,
    checkpoint: str,
    model: str = "trees_v2",
    capacity: int = 120,
    max_files_per_batch: int | None = None,
) -> None:
    """Keep each month's top-``capacity`` queue as transactions, scores and reports arrive, late ones included.

    The state is what can still be in the queue: each month's best ``capacity`` events so far, which every batch
    prunes anew, and events that had no score when they came, which are set aside once and left alone. When all
    deliveries are read, the queue is ranked and flagged from both with the scores and reports as they are
    then, also if no transaction was new, and written as its next version.
    """
    open_path, waiting_path, queue_path = (join_path(state, name) for name in ("open", "waiting", "queue"))
    scores = scores.where(F.col("modelName") == model)

    def update(batch: DataFrame, batch_id: int) -> None:
        events = cast_by_name(batch, TRANSACTION_TYPES, keep_extra=False).select(*_OPEN_COLUMNS)
        previous = _latest_version(batch.sparkSession, open_path, batch_id)
        if previous is not None:
            events = previous.select(*_OPEN_COLUMNS).unionByName(events)
        events = dedup_events(events).persist()
        try:
            known = _for_events(scores, events).select("eventId", "score").dropDuplicates(["eventId"])
            marked = with_month_columns(events.join(known, "eventId", "left"))
            best = review_queue(marked.where(F.col("score").isNotNull()), capacity)
            _write_batch(marked.where(F.col("score").isNull()).select(*_OPEN_COLUMNS), waiting_path, batch_id)
            _write_batch(best.select(*_OPEN_COLUMNS), open_path, batch_id, key="version")
        finally:
            events.unpersist()

    _run(_first_deliveries(_file_stream(spark, source, TRANSACTION_SCHEMA, max_files_per_batch)), update, checkpoint)
    waiting = _read_or_none(spark, waiting_path)
    if waiting is None:
        return
    waiting, best = waiting.select(*_OPEN_COLUMNS), _latest(spark, open_path)
    events = waiting if best is None else waiting.unionByName(best)
    rows = scored_rows(events, _for_events(reports, events), _for_events(scores, events), model)
    written = _read_or_none(spark, queue_path)
    version = 0 if written is None else (written.agg(F.max("version")).first()[0] or 0) + 1
    _write_batch(review_queue(rows, capacity).select(*_QUEUE_COLUMNS), queue_path, version, key="version")


def read_review_queue(spark: SparkSession, state: str) -> DataFrame:
    """The latest review queue written by :func:`review_queue_stream`."""
    found = _latest(spark, join_path(state, "queue"))
    if found is None:
        return spark.createDataFrame(
            [],
            "year_month string, eventId string, score double, review_rank int, "
            "transactionAmount double, is_fraud_flag int",
        )
    return found.select(*_QUEUE_COLUMNS)


# --- monthly fraud ledger ---------------------------------------------------------------------


def fraud_ledger_stream(
    spark: SparkSession,
    transactions_source: Delivery,
    reports_source: Delivery,
    state: str,
    checkpoint: str,
    capacity: int = 10,
    max_files_per_batch: int | None = None,
) -> None:
    """Keep the monthly fraud-loss ledger of amount-ranked review current as transactions and
    reports stream in together, restating past months on late rows and late reports.

    The stream's state keeps repeats out. Besides, there are the events and reported ids so far (appended once
    each), and two small snapshots per batch, the per-month totals and each month's top-``capacity`` events by
    amount with their fraud flags. Earlier events are read only to find those that a batch's reports name.
    """
    txns = _file_stream(spark, transactions_source, TRANSACTION_SCHEMA, max_files_per_batch).select(
        F.lit("txn").alias("kind"),
        "eventId",
        "transactionTime",
        "transactionAmount",
        F.lit(None).cast("timestamp_ntz").alias("reportedTime"),
    )
    reps = _file_stream(spark, reports_source, REPORT_SCHEMA, max_files_per_batch).select(
        F.lit("report").alias("kind"),
        "eventId",
        F.lit(None).cast("timestamp_ntz").alias("transactionTime"),
        F.lit(None).cast("double").alias("transactionAmount"),
        "reportedTime",
    )
    events_path = join_path(state, "events")
    reported_path = join_path(state, "reported")
    totals_path = join_path(state, "totals")
    top_path = join_path(state, "top")

    def update(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        old_events = _committed(s, events_path, batch_id)
        old_reported = _committed(s, reported_path, batch_id)

        new_events = batch.where(F.col("kind") == "txn").select(
            "eventId",
            "transactionAmount",
            year_month("transactionTime").alias("year_month"),
            month_index("transactionTime").alias("_month_index"),
        )
        batch.persist()
        try:
            _write_batch(new_events, events_path, batch_id)
            _write_batch(batch.where(F.col("kind") == "report").select("eventId"), reported_path, batch_id)
        finally:
            batch.unpersist()
        new_events = s.read.parquet(join_path(events_path, f"batch={batch_id}"))
        new_reported = s.read.parquet(join_path(reported_path, f"batch={batch_id}"))

        all_reported = new_reported if old_reported is None else old_reported.unionByName(new_reported)
        flagged_new = new_events.join(
            all_reported.withColumn("_r", F.lit(1)), "eventId", "left"
        ).withColumn("is_fraud_flag", F.coalesce(F.col("_r"), F.lit(0)).cast("int")).drop("_r")
        amount = cents("transactionAmount")
        flag = F.col("is_fraud_flag").cast("long")
        deltas = flagged_new.select(
            "year_month", "_month_index", F.lit(1).cast("long").alias("txn_count"),
            amount.alias("_txn_cents"), flag.alias("fraud_count"), (flag * amount).alias("_fraud_cents"),
        )
        if old_events is not None:
            late_reports = old_events.join(new_reported, "eventId")
            deltas = deltas.unionByName(
                late_reports.select(
                    "year_month", "_month_index", F.lit(0).cast("long").alias("txn_count"),
                    F.lit(0).cast("long").alias("_txn_cents"), F.lit(1).cast("long").alias("fraud_count"),
                    amount.alias("_fraud_cents"),
                )
            )
        previous_totals = _latest_version(s, totals_path, batch_id)
        if previous_totals is not None:
            deltas = previous_totals.unionByName(deltas)
        totals = deltas.groupBy("year_month", "_month_index").agg(
            *[F.sum(c).alias(c) for c in ("txn_count", "_txn_cents", "fraud_count", "_fraud_cents")]
        )
        _write_batch(totals, totals_path, batch_id, key="version")

        candidates = flagged_new.select("year_month", "eventId", "transactionAmount", "is_fraud_flag")
        previous_top = _latest_version(s, top_path, batch_id)
        if previous_top is not None:
            refreshed = previous_top.join(new_reported.withColumn("_r", F.lit(1)), "eventId", "left").select(
                "year_month",
                "eventId",
                "transactionAmount",
                F.greatest(F.col("is_fraud_flag"), F.coalesce(F.col("_r"), F.lit(0))).cast("int").alias("is_fraud_flag"),
            )
            candidates = refreshed.unionByName(candidates)
        top = review_queue(candidates.withColumn("score", F.col("transactionAmount")), capacity)
        _write_batch(top.select("year_month", "eventId", "transactionAmount", "is_fraud_flag"), top_path, batch_id, key="version")

    _run(_first_deliveries(txns.unionByName(reps), ["kind", "eventId"]), update, checkpoint)


def read_fraud_ledger(spark: SparkSession, state: str, capacity: int = 10) -> DataFrame:
    """The current ledger from the latest snapshots of :func:`fraud_ledger_stream`."""
    totals = _latest(spark, join_path(state, "totals"))
    top = _latest(spark, join_path(state, "top"))
    if totals is None:
        return spark.createDataFrame(
            [],
            "year_month string, txn_count bigint, txns_sum double, fraud_count bigint, "
            "full_fraud_sum double, fraud_loss_sum double, random_investigations_fraud_loss_sum double",
        )
    prevented = top.groupBy("year_month").agg(
        F.sum(F.col("is_fraud_flag").cast("long") * cents("transactionAmount")).alias("_prevented")
    )
    joined = totals.join(prevented, "year_month", "left")
    n = F.col("txn_count")
    loss = F.col("_fraud_cents") - F.coalesce(F.col("_prevented"), F.lit(0))
    return joined.select(
        "year_month",
        F.col("txn_count").cast("long").alias("txn_count"),
        from_cents("_txn_cents").alias("txns_sum"),
        F.col("fraud_count").cast("long").alias("fraud_count"),
        from_cents("_fraud_cents").alias("full_fraud_sum"),
        from_cents(loss).alias("fraud_loss_sum"),
        (from_cents("_fraud_cents") * F.greatest(n - F.lit(capacity), F.lit(0)).cast("double") / n.cast("double")).alias(
            "random_investigations_fraud_loss_sum"
        ),
    )


# --- labelled transactions kept by merging ----------------------------------------------------


_LABELLED = (
    "eventId string, transactionTime timestamp_ntz, transactionAmount double, is_fraud_flag int, "
    "first_reported_time timestamp_ntz, report_days bigint"
)


class LabelStore:
    """A labelled-transactions table keyed by event, kept current by merging batches.

    Transactions and reports may arrive in any number of batches in either order, and merging a batch twice
    changes nothing. The labelled table is stored in ``slices`` by a hash of the event id. A merge reads and
    rewrites only the slices that its batch touches, as a new version that counts once all of it is written, so a merge
    that was cut short changes nothing, and merging the batch again completes it. Older versions are
    left in place. Reports are kept beside the table in the same slices: one that arrives before its transaction
    applies once the transaction arrives. Merges must not run at the same time.
    """

    def __init__(self, spark: SparkSession, path: str, slices: int = 64):
        self.spark = spark
        self.slices = slices
        self.labelled_path = join_path(path, "labelled")
        self.reports_path = join_path(path, "reports")
        self.merges_path = join_path(path, "merges")

    def _sliced(self, df: DataFrame) -> DataFrame:
        return df.withColumn("slice", F.pmod(F.xxhash64("eventId"), F.lit(self.slices)).cast("int"))

    def _labelled(self) -> DataFrame | None:
        """All versions of all slices that finished merges wrote."""
        merges = _read_or_none(self.spark, self.merges_path, "version bigint, part string")
        if merges is None:
            return None
        stored = self.spark.read.schema(f"{_LABELLED}, version bigint, part string, slice int").parquet(self.labelled_path)
        return stored.join(F.broadcast(merges), ["version", "part"], "left_semi")  # one row a merge

    def _current(self, slices: list[int] | None = None) -> DataFrame:
        """The newest version of the given slices, or of all."""
        stored = self._labelled()
        if stored is None:
            return self.spark.createDataFrame([], f"{_LABELLED}, slice int")
        wanted = stored if slices is None else stored.where(F.col("slice").isin(slices))
        by_version: dict[int, list[int]] = {}
        for row in wanted.groupBy("slice").agg(F.max("version").alias("version")).collect():  # one row a slice
            by_version.setdefault(row["version"], []).append(row["slice"])
        newest = F.lit(False)
        for version, members in by_version.items():
            newest = newest | ((F.col("version") == version) & F.col("slice").isin(members))
        return stored.where(newest).drop("version", "part")

    def _reports(self, slices: list[int]) -> DataFrame:
        found = _read_or_none(self.spark, self.reports_path, "reportedTime timestamp_ntz, eventId string, slice int")
        if found is None:
            return self.spark.createDataFrame([], "reportedTime timestamp_ntz, eventId string, slice int")
        return found.where(F.col("slice").isin(slices))

    def merge(self, transactions: DataFrame | None = None, reports: DataFrame | None = None) -> None:
        """Merge a batch of transactions and/or reports into the store."""
        events = pairs = None
        if transactions is not None:
            typed = cast_by_name(transactions, TRANSACTION_TYPES, keep_extra=False)
            events = self._sliced(dedup_events(typed.select("eventId", "transactionTime", "transactionAmount"))).persist()
        if reports is not None:
            pairs = self._sliced(cast_by_name(reports, REPORT_TYPES, keep_extra=False).dropDuplicates()).persist()
        batch = [df for df in (events, pairs) if df is not None]
        try:
            touched = sorted({row["slice"] for df in batch for row in df.select("slice").distinct().collect()})
            if pairs is not None:
                fresh = _unseen(pairs, self._reports(touched), ["slice", "eventId", "reportedTime"])
                fresh.hint("rebalance", "slice").write.mode("append").partitionBy("slice").parquet(self.reports_path)
            self._rewrite(touched, events)
        finally:
            for df in batch:
                df.unpersist()

    def _rewrite(self, touched: list[int], events: DataFrame | None) -> None:
        """Write the touched slices anew from their events, those of the batch, and all their reports."""
        known = self._current(touched).select("eventId", "transactionTime", "transactionAmount", "slice")
        every = known if events is None else dedup_events(known.unionByName(events))
        per_event = self._reports(touched).groupBy("slice", "eventId").agg(
            F.min("reportedTime").alias("first_reported_time"), F.count_distinct("reportedTime").alias("report_days")
        )
        merged = every.join(per_event, ["slice", "eventId"], "left").select(
            "eventId",
            "transactionTime",
            "transactionAmount",
            F.col("report_days").isNotNull().cast("int").alias("is_fraud_flag"),
            "first_reported_time",
            F.coalesce("report_days", F.lit(0)).cast("long").alias("report_days"),
            "slice",
        )
        stored = self._labelled()
        newest = None if stored is None else stored.agg(F.max("version")).first()[0]
        version, part = 0 if newest is None else newest + 1, uuid.uuid4().hex
        folder = join_path(self.labelled_path, f"version={version}", f"part={part}")
        # A large slice is written by several tasks, and one task writes several small ones.
        merged.hint("rebalance", "slice").write.partitionBy("slice").parquet(folder)
        done = self.spark.createDataFrame([(version, part)], "version bigint, part string")
        done.coalesce(1).write.mode("append").parquet(self.merges_path)

    def table(self) -> DataFrame:
        """One row per event: time, amount, fraud flag, first report time and report days."""
        return self._current().drop("slice")


__all__ = [
    "Delivery",
    "LabelStore",
    "fraud_ledger_stream",
    "ingest_stream",
    "read_fraud_ledger",
    "read_ingested",
    "read_review_queue",
    "read_stream_scores",
    "review_queue_stream",
    "scoring_stream",
]
