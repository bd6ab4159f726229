"""Column expressions built from Spark's built-in functions (no Python UDFs)."""

from frauddesk.functions.calendar import (
    boundary_days,
    boundary_hours,
    boundary_minutes,
    boundary_months,
    calendar_parts,
    month_index,
    year_month,
)
from frauddesk.functions.hashing import hash_bucket, md5_long, salted_hash, time_text
from frauddesk.functions.money import cents, from_cents

__all__ = [
    "boundary_days",
    "boundary_hours",
    "boundary_minutes",
    "boundary_months",
    "calendar_parts",
    "cents",
    "from_cents",
    "hash_bucket",
    "md5_long",
    "month_index",
    "salted_hash",
    "time_text",
    "year_month",
]
