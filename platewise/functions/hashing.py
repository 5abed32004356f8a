"""Deterministic pseudo-random draws from row content.

A draw must not depend on partitioning, row order or task retries, so it is
computed from a 64-bit ``xxhash64`` of a seed and the row's identifying
columns. The hash is evaluated in the JVM, inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def stable_hash(seed: int, *parts: str | Column) -> Column:
    """Non-negative 63-bit hash of the seed and the given columns."""
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    return F.xxhash64(F.lit(int(seed)), *cols).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))
