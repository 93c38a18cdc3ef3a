"""Publishing results by name for sessions other than the one that computes them."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from adpulse.config import new_work_dir
from adpulse.operators import performance, star, summaries
from adpulse.sources.batches import BatchStore
from adpulse.sources.storage import run_together
from adpulse.sources.tables import read_core

DAILY_VIEW, RISK_VIEW = "fact_daily_campaign_performance", "campaign_risk_flags"
SHARED_VIEWS = (*star.VIEW_NAMES.values(), DAILY_VIEW, RISK_VIEW)


def publish_shared_views_to(spark: SparkSession, tables_dir: str, folder: str, as_of: datetime.datetime | None = None) -> None:
    """Compute the star schema, performance and summary results and publish them
    in ``folder``, all nine at once.

    Sessions that attach afterwards see the new results only; those that attached
    before keep a complete set of the old ones.  A run that stops half-way
    publishes nothing.
    """
    t = read_core(spark, tables_dir)
    store = BatchStore(spark, folder)
    batch = store.begin()
    results = {
        "dim_user": star.dim_user(t.users),
        "dim_campaign": star.dim_campaign(t.campaigns),
        "dim_ad": star.dim_ad(t.ads),
        "fact_ad_event": star.fact_ad_event(t.events),
        "campaign_performance": performance.campaign_performance(t.campaigns, t.ads, t.events),
        "ad_performance": performance.ad_performance(t.ads, t.campaigns, t.events),
        "user_engagement": performance.user_engagement(t.users, t.events),
    }
    named = {star.VIEW_NAMES[key]: rows for key, rows in results.items()}
    named[DAILY_VIEW] = summaries.daily_campaign_performance(t.campaigns, t.ads, t.events)
    run_together([lambda n=name, r=rows: store.write(batch, n, r) for name, rows in named.items()])
    totals = store.read_batch(batch, star.VIEW_NAMES["campaign_performance"])
    store.write(batch, RISK_VIEW, summaries.campaign_risk_flags(totals, as_of))
    store.commit(batch)


def attach_shared_views(spark: SparkSession, folder: str) -> tuple[str, ...]:
    """Make what was last published in ``folder`` available to this session's SQL;
    returns the names."""
    store = BatchStore(spark, folder)
    published = store.committed()
    if not published:
        raise ValueError(f"nothing is published in {folder}")
    for name in SHARED_VIEWS:
        store.read_batch(published[-1], name).createOrReplaceTempView(name)
    return SHARED_VIEWS


def publish_shared_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish all results, then list each one's columns and number of rows as a
    second session finds them by name."""
    folder = new_work_dir(spark, "shared_views")
    publish_shared_views_to(spark, tables_dir, folder)
    reader = spark.newSession()
    found = [(name, ",".join(reader.table(name).columns), reader.sql(f"SELECT count(*) FROM {name}").first()[0])
             for name in attach_shared_views(reader, folder)]
    return spark.createDataFrame(found, "view_name string, column_names string, row_count bigint")
