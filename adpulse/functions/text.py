"""Text normalisation for grouping labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def stripped(column: str) -> Column:
    """Value without leading and trailing U+0020 spaces (other blanks stay)."""
    return F.trim(F.col(column))


def group_key(column: str) -> Column:
    """Grouping key that ignores surrounding spaces and letter case.

    Unicode forms are not unified: composed and decomposed accents stay
    different groups.
    """
    return F.lower(F.trim(F.col(column)))
