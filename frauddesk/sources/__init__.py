"""Readers and writers: typed scans of the delivered tables and the library's sinks."""

from frauddesk.sources.sinks import (
    read_encoding_json,
    write_encoding_json,
    write_parquet,
    write_summary_json,
)
from frauddesk.sources.tables import (
    cast_by_name,
    read_csv_typed,
    read_dictionary,
    read_reports,
    read_scores,
    read_table,
    read_transactions,
)

__all__ = [
    "cast_by_name",
    "read_csv_typed",
    "read_dictionary",
    "read_encoding_json",
    "read_reports",
    "read_scores",
    "read_table",
    "read_transactions",
    "write_encoding_json",
    "write_parquet",
    "write_summary_json",
]
