"""Zone-less time literals and calendar dates."""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz_literal(value: datetime.datetime) -> Column:
    """A TIMESTAMP_NTZ literal that no session or process time zone shifts."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def event_date(column: str = "timestamp") -> Column:
    """Calendar date of a zone-less timestamp; NULL stays NULL."""
    return F.to_date(F.col(column))
