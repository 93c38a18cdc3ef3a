"""Cleaning rules.  Each keeps the schema and the row count and is idempotent.

Apply them in the order of ``clean_tables``: gender matching expects text
that has already been trimmed.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.schemas import MONEY

# Text columns trimmed per table (ids and numbers are never touched).
TRIMMED_COLUMNS = {
    "users": ("user_gender", "age_group", "country", "location", "interests"),
    "campaigns": ("name",),
    "ads": ("ad_platform", "ad_type", "target_gender", "target_age_group", "target_interests"),
    "ad_events": ("day_of_week", "time_of_day", "event_type"),
}

# Spellings mapped to a standard gender, compared ignoring case (no trimming).
GENDER_SPELLINGS = {"m": "Male", "male": "Male", "f": "Female", "female": "Female"}

# Youngest and oldest plausible ages; ages outside become NULL.
MIN_AGE, MAX_AGE = 0, 110


def trim_columns(df: DataFrame, columns) -> DataFrame:
    """Remove leading and trailing U+0020 spaces only; NULL stays NULL."""
    return df.withColumns({c: F.trim(F.col(c)) for c in columns})


def clean_trim_users(users: DataFrame) -> DataFrame:
    return trim_columns(users, TRIMMED_COLUMNS["users"])


def clean_trim_campaigns(campaigns: DataFrame) -> DataFrame:
    return trim_columns(campaigns, TRIMMED_COLUMNS["campaigns"])


def clean_trim_ads(ads: DataFrame) -> DataFrame:
    return trim_columns(ads, TRIMMED_COLUMNS["ads"])


def clean_trim_events(events: DataFrame) -> DataFrame:
    return trim_columns(events, TRIMMED_COLUMNS["ad_events"])


def standard_gender(column: Column) -> Column:
    lowered = F.lower(column)
    out = column
    for spelling, standard in reversed(list(GENDER_SPELLINGS.items())):
        out = F.when(lowered == spelling, F.lit(standard)).otherwise(out)
    return out


def clean_gender(users: DataFrame) -> DataFrame:
    """m/male -> Male and f/female -> Female ignoring case; others unchanged."""
    return users.withColumn("user_gender", standard_gender(F.col("user_gender")))


def clean_budget(campaigns: DataFrame) -> DataFrame:
    """NULL or negative budgets become 0.00; others unchanged to the cent."""
    budget = F.col("total_budget")
    zero = F.lit(Decimal("0.00")).cast(MONEY)
    return campaigns.withColumn("total_budget", F.when(budget >= 0, budget).otherwise(zero).cast(MONEY))


def clean_age(users: DataFrame) -> DataFrame:
    """Ages below 0 or above 110 become NULL; 0 and 110 stay."""
    age = F.col("user_age")
    return users.withColumn("user_age", F.when(age.between(MIN_AGE, MAX_AGE), age).cast("int"))


def clean_tables(users: DataFrame, campaigns: DataFrame, ads: DataFrame, events: DataFrame) -> dict[str, DataFrame]:
    """All cleaning rules in order; one projection per table after fusion."""
    return {
        "users": clean_age(clean_gender(clean_trim_users(users))),
        "campaigns": clean_budget(clean_trim_campaigns(campaigns)),
        "ads": clean_trim_ads(ads),
        "ad_events": clean_trim_events(events),
    }


def cleaned_with_change_flag(table: str, raw: DataFrame) -> DataFrame:
    """The cleaned table plus ``_changed``: whether cleaning altered the row."""
    cleaners = {
        "users": lambda d: clean_age(clean_gender(clean_trim_users(d))),
        "campaigns": lambda d: clean_budget(clean_trim_campaigns(d)),
        "ads": clean_trim_ads,
        "ad_events": clean_trim_events,
    }
    original = raw.select(*[F.col(c).alias(f"_raw_{c}") for c in raw.columns], *raw.columns)
    cleaned = cleaners[table](original)
    differs = F.lit(False)
    for c in raw.columns:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"_raw_{c}"))
    return cleaned.withColumn("_changed", differs).select(*raw.columns, "_changed")
