"""Column functions over words, shared by the operators that stay inside Spark's own functions."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; ``lower`` does the same, and faster, where all characters are ASCII."""
    plain = F.octet_length(text) == F.length(text)
    slow = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(plain, F.lower(text)).otherwise(slow)


def split_words(text: Column, between: str) -> Column:
    """The non-empty parts of ``text`` between matches of the pattern ``between``."""
    return F.array_remove(F.split(text, between), "")
