"""How many different people campaigns reach, from daily summaries.

Counts of different people don't add up over days, but sketches of them do.  One
sketch per campaign and day is stored; any range of days is answered by merging
those of its days.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.metrics import event_kind
from adpulse.functions.time import event_date
from adpulse.operators.performance import ad_campaign_pairs

# 2 ** 16 registers put the standard error at 0.4 per cent.  A sketch of few
# people is much smaller than that, and almost exact.
SKETCH_SIZE = 16

Range = tuple[datetime.date, datetime.date]


def daily_reach(campaigns: DataFrame, ads: DataFrame, events: DataFrame) -> DataFrame:
    """``campaign_id``, ``event_date``, ``impressions`` and ``people``, a sketch of
    those who saw them.  Events are combined per ad and day before they meet ads."""
    seen = events.where((event_kind() == "impression") & F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
    per_ad = seen.groupBy("ad_id", event_date().alias("event_date")).agg(
        F.count(F.lit(1)).alias("impressions"), F.hll_sketch_agg("user_id", SKETCH_SIZE).alias("people"))
    links = ad_campaign_pairs(ads).join(campaigns.select("campaign_id").distinct(), "campaign_id", "left_semi")
    return per_ad.join(links, "ad_id").groupBy("campaign_id", "event_date").agg(
        F.sum("impressions").alias("impressions"), F.hll_union_agg("people").alias("people"))


def reach_in_ranges(summaries: DataFrame, ranges: list[Range]) -> DataFrame:
    """Impressions and ``reached_users`` of every campaign in each range of days,
    both ends included, where it has any impression."""
    listed = F.array(*[F.struct(F.lit(first).alias("range_start"), F.lit(last).alias("range_end")) for first, last in ranges])
    within = F.filter(listed, lambda r: F.col("event_date").between(r["range_start"], r["range_end"]))
    return (
        summaries.select("campaign_id", "impressions", "people", F.explode(within).alias("range"))
        .groupBy("campaign_id", "range.range_start", "range.range_end")
        .agg(F.sum("impressions").alias("impressions"), F.hll_sketch_estimate(F.hll_union_agg("people")).alias("reached_users"))
    )


def calendar_ranges(year: int) -> list[Range]:
    """Every month, every quarter and the whole of ``year``."""
    starts = [datetime.date(year, month, 1) for month in range(1, 13)] + [datetime.date(year + 1, 1, 1)]
    return [(starts[i], starts[i + n] - datetime.timedelta(1)) for n in (1, 3, 12) for i in range(0, 12, n)]
