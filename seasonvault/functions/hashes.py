"""Hashes of whole rows."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from seasonvault.schema import quoted


def row_hash(columns: Iterable[str]) -> Column:
    """A 64-bit hash of the named columns. Nulls count: a value that moves to another column changes it."""
    columns = sorted(columns)
    nulls = F.concat(*[F.when(quoted(c).isNull(), "1").otherwise("0") for c in columns])
    return F.xxhash64(*map(quoted, columns), nulls)
