"""Small hand-built tables for edge-case tests."""

from __future__ import annotations

import datetime
from decimal import Decimal

from adpulse.schemas import ADS, AD_CHANGES, AD_EVENTS, CAMPAIGNS, LANDED_FILES, USERS


def ts(text: str) -> datetime.datetime:
    return datetime.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")


def d(text: str) -> datetime.date:
    return datetime.date.fromisoformat(text)


def users(spark, rows):
    """Rows of (user_id, gender, age, age_group, country, location, interests)."""
    return spark.createDataFrame(rows, USERS)


def campaigns(spark, rows):
    """Rows of (campaign_id, name, start, end, duration, budget); dates and
    budgets may be given as text."""
    fixed = [
        (r[0], r[1], d(r[2]) if isinstance(r[2], str) else r[2], d(r[3]) if isinstance(r[3], str) else r[3], r[4],
         Decimal(r[5]) if isinstance(r[5], str) else r[5])
        for r in rows
    ]
    return spark.createDataFrame(fixed, CAMPAIGNS)


def ads(spark, rows):
    return spark.createDataFrame(rows, ADS)


def events(spark, rows):
    """Rows of (event_id, ad_id, user_id, timestamp text, day, part, type)."""
    fixed = [(r[0], r[1], r[2], ts(r[3]) if isinstance(r[3], str) else r[3], r[4], r[5], r[6]) for r in rows]
    return spark.createDataFrame(fixed, AD_EVENTS)


def changes(spark, rows):
    fixed = [(*r[:8], ts(r[8])) for r in rows]
    return spark.createDataFrame(fixed, AD_CHANGES)


def landed_files(spark, rows):
    """Rows of (file_id, feed, file_name, landed_at text, content)."""
    return spark.createDataFrame([(r[0], r[1], r[2], ts(r[3]), r[4]) for r in rows], LANDED_FILES)


def event(event_id, ad_id, event_type, when="2025-03-04 10:00:00", user_id="u1"):
    return (event_id, ad_id, user_id, when, "Tuesday", "Morning", event_type)
