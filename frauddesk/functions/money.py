"""Exact money arithmetic.

Amounts carry two decimals. Summing them as doubles gives results that depend on the order in
which partial sums meet, so totals are kept as whole cents in a long and turned back into
currency units at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cents(amount: Column | str) -> Column:
    """An amount in whole cents (rounded half away from zero)."""
    col = F.col(amount) if isinstance(amount, str) else amount
    return F.round(col * 100).cast("long")


def from_cents(total: Column | str) -> Column:
    """Whole cents back to currency units, as a double."""
    col = F.col(total) if isinstance(total, str) else total
    return col.cast("double") / F.lit(100.0)
