"""Repeatable 64-bit row keys.

A key depends only on the values of the row, never on partitioning or file
order, so a rerun gives every row the same key. ``xxhash64`` skips NULL inputs,
which would make ``(NULL, 1)`` and ``(1, NULL)`` collide; each value is
therefore preceded by its own null marker. Keys are meant to be computed on
deduplicated rows, whose floating-point values Spark has already normalised
(NaN and -0.0), so equal rows always hash alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_SEED_TAG = "row-key-v1"
"""Leading constant of every key, so a new key scheme can never reuse old values."""


def row_key(*cols: Column | str) -> Column:
    """64-bit hash of the given values, with NULL distinguished from every value."""
    parts: list[Column] = [F.lit(KEY_SEED_TAG)]
    for c in cols:
        c = F.col(c) if isinstance(c, str) else c
        parts.append(c.isNull())
        parts.append(c)
    return F.xxhash64(*parts)


def row_fingerprint(*cols: Column | str) -> list[Column]:
    """Two independently seeded 64-bit keys that together identify a row's values.

    Counting distinct rows by their 128-bit fingerprint shuffles 16 bytes per
    row instead of the whole row. Even at a trillion rows the chance of any
    two different rows sharing a fingerprint is about 1e-15. Spark's hashes
    already treat NaN as one value and -0.0 as 0.0, as deduplication does.
    """
    marked: list[Column] = []
    for c in cols:
        c = F.col(c) if isinstance(c, str) else c
        marked += [c.isNull(), c]
    return [
        F.xxhash64(F.lit(f"{KEY_SEED_TAG}-a"), *marked).alias("_fp_a"),
        F.xxhash64(F.lit(f"{KEY_SEED_TAG}-b"), *marked).alias("_fp_b"),
    ]
