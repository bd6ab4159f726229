"""Salted, repeatable hashing used to order, split and sample rows.

A row's place in a "random" order must not depend on file order, partitioning or the engine,
so the order key is a content hash: the first 15 hex digits of the MD5 of the UTF-8 text,
read as a non-negative 60-bit integer. Every SQL engine with ``md5`` computes the same value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Number of bits in a hash value from :func:`md5_long`.
HASH_BITS = 60


def md5_long(text: Column | str) -> Column:
    """First 15 hex digits of ``md5(text)`` as a long in ``[0, 2**60)``."""
    col = F.col(text) if isinstance(text, str) else text
    return F.conv(F.substring(F.md5(col), 1, 15), 16, 10).cast("long")


def salted_hash(*parts: Column | str, salt: str) -> Column:
    """Hash of the parts concatenated with a salt; NULL parts are skipped."""
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    return md5_long(F.concat_ws("", *cols, F.lit(salt)))


def time_text(ts: Column | str) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss`` plus ``.fraction`` without trailing zeros.

    This is Spark's own cast of a zone-less timestamp to text.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    return col.cast("timestamp_ntz").cast("string")


def hash_bucket(hash_col: Column | str, bits: int, level: int = 0) -> Column:
    """The ``bits``-wide slice of a 60-bit hash below the first ``level * bits`` bits."""
    col = F.col(hash_col) if isinstance(hash_col, str) else hash_col
    shift = HASH_BITS - (level + 1) * bits
    if shift < 0:
        raise ValueError("hash slice lies beyond the hash width")
    return F.shiftright(col, shift).bitwiseAND(F.lit((1 << bits) - 1))
