"""Event counters, click-through rate and cost ratios.

Ratios are computed exactly: integer (or decimal) arithmetic and a half-up
rounding done with integral division, so 23 clicks in 160 impressions give
14.38 and never the 14.37 a double would give.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Event types that have a counter, in report column order.
COUNTED_EVENT_TYPES = ("impression", "click", "like", "share", "conversion")


def counter_name(event_type: str, prefix: str = "") -> str:
    return f"{prefix}{event_type}s"


def event_kind(column: str = "event_type") -> Column:
    """Event type with surrounding spaces removed and case folded; NULL stays NULL."""
    return F.lower(F.trim(F.col(column)))


def with_event_kind(events: DataFrame, *keep: str) -> DataFrame:
    """Project ``keep`` columns plus ``kind``, the normalised event type."""
    return events.select(*keep, event_kind().alias("kind"))


def counter_aggs(types=COUNTED_EVENT_TYPES, prefix: str = "", kind: str = "kind") -> list[Column]:
    """One ``count_if`` per event type; zero (never NULL) when nothing matches."""
    return [F.count_if(F.col(kind) == t).alias(counter_name(t, prefix)) for t in types]


def sum_counters(types=COUNTED_EVENT_TYPES, prefix: str = "") -> list[Column]:
    """Re-aggregate pre-aggregated counters; zero when the group has none."""
    return [
        F.coalesce(F.sum(counter_name(t, prefix)), F.lit(0)).cast("bigint").alias(counter_name(t, prefix))
        for t in types
    ]


def zero_if_null(*columns: str) -> dict[str, Column]:
    return {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in columns}


def ratio_half_up(numerator: Column, denominator: Column, scale: int) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``scale``
    places, exactly, as DECIMAL(38, scale).

    Both inputs are integral or decimal columns.  A NULL or non-positive
    denominator gives NULL.  The arithmetic stays in DECIMAL(38, 0), so no
    intermediate is ever a double.
    """
    den = F.when(denominator > 0, denominator.cast("decimal(38,0)"))
    num = numerator.cast(f"decimal(38,{scale})") * F.lit(10**scale)
    num = num.cast("decimal(38,0)")
    quotient = F.call_function("div", F.abs(num) * 2 + den, den * 2)
    signed = F.when(num < 0, -quotient).otherwise(quotient)
    unit = F.lit(Decimal(1).scaleb(-scale))
    return (signed.cast("decimal(38,0)") * unit).cast(f"decimal(38,{scale})")


def ctr_percent(clicks: Column, impressions: Column) -> Column:
    """Clicks per 100 impressions, 2 places, NULL without impressions; not capped."""
    return ratio_half_up(clicks.cast("decimal(38,0)") * 100, impressions, 2)
