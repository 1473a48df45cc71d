"""Column-name helpers that resolve names the way the session does."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _case_sensitive(df: DataFrame) -> bool:
    value = df.sparkSession.conf.get("spark.sql.caseSensitive", "false")
    return str(value).lower() == "true"


def quoted(name: str) -> Column:
    """The column of exactly this name, also where the name holds a dot."""
    return F.col("`" + name.replace("`", "``") + "`")


def find_column(df: DataFrame, name: str, any_case: bool = False) -> str | None:
    """The stored name of column ``name``, matched as Spark resolves it (or in any letter case), or None."""
    if name in df.columns:
        return name
    if _case_sensitive(df) and not any_case:
        return None
    lowered = name.lower()
    for existing in df.columns:
        if existing.lower() == lowered:
            return existing
    return None


def present_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """The stored names of those of ``names`` that the frame has, in the given order."""
    found = []
    for name in names:
        stored = find_column(df, name)
        if stored is not None and stored not in found:
            found.append(stored)
    return found


def missing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Those of ``names`` that the frame lacks, in the given order."""
    return [name for name in names if find_column(df, name) is None]


def fresh_name(df: DataFrame, stem: str) -> str:
    """A column name based on ``stem`` that the frame does not use."""
    taken = {c.lower() for c in df.columns}
    candidate = stem
    n = 0
    while candidate.lower() in taken:
        n += 1
        candidate = f"{stem}_{n}"
    return candidate
