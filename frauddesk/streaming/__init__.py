"""Structured Streaming jobs that keep tables current as deliveries arrive.

Each job reads files as a stream and handles every micro-batch with ``foreachBatch``. A batch
writes its output under a folder named by its batch id, and reads only what batches before it
committed, so a batch replayed after a failure overwrites its own output and changes nothing
else. Progress lives in the stream's checkpoint, so a stopped job resumes where it left off.
"""

from frauddesk.streaming.jobs import (
    Delivery,
    LabelStore,
    fraud_ledger_stream,
    ingest_stream,
    read_fraud_ledger,
    read_ingested,
    read_review_queue,
    read_stream_scores,
    review_queue_stream,
    scoring_stream,
)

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
