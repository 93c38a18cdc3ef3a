"""Constraint enforcement and referential actions as table-to-table jobs.

Parquet enforces nothing, so the declared NOT NULL, ENUM, length, key and
foreign-key rules become DataFrame operations that split each table into the
rows that keep the rules and the rejected rows with their reasons.
Referential actions (cascading deletes, setting NULL, key renumbering) return
new tables rather than mutating stored ones.

Joins against request or key sets first reduce the big side to its distinct
keys; the key sets that filter the large tables are stored once and counted,
and broadcast only when that count is within a fixed limit (otherwise the
join shuffles on the key).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions.rows import is_summarised, may_match, sized_key_set, split_by_key
from adpulse.schemas import COLUMN_RULES, PRIMARY_KEYS


def _broken_rules(rules) -> list[Column]:
    checks = []
    for rule in rules:
        value = F.col(rule.column)
        if rule.required:
            checks.append(F.when(value.isNull(), F.lit(f"{rule.column}:required")))
        if rule.allowed is not None:
            checks.append(
                F.when(value.isNotNull() & ~F.lower(value).isin(*rule.allowed), F.lit(f"{rule.column}:allowed"))
            )
        if rule.max_length is not None:
            checks.append(
                F.when(F.length(value.cast("string")) > rule.max_length, F.lit(f"{rule.column}:length"))
            )
    return checks


def column_rule_reasons(table: str, df: DataFrame) -> DataFrame:
    """``df`` plus ``reasons``: broken rules as ``column:rule`` joined by ','
    in column order, or NULL when the row keeps every rule."""
    reasons = F.concat_ws(",", *_broken_rules(COLUMN_RULES[table]))
    return df.withColumn("reasons", F.when(reasons != "", reasons))


def enforce_column_rules(table: str, df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into ``(valid, rejected)``; rejected rows carry ``reasons``."""
    checked = column_rule_reasons(table, df)
    return checked.where(F.col("reasons").isNull()).drop("reasons"), checked.where(F.col("reasons").isNotNull())


def rejected_row_report(table: str, rejected: DataFrame, reason_column: str) -> DataFrame:
    """``(table_name, row_key, <reason_column>)`` with the first column as text."""
    return rejected.select(
        F.lit(table).alias("table_name"),
        F.col(rejected.columns[0]).cast("string").alias("row_key"),
        F.col(reason_column),
    )


def enforce_primary_keys(table: str, df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Keep one row per non-NULL key (smallest by the other columns, NULL
    first); reject NULL keys and every other row of a repeated key."""
    return split_by_key(df, PRIMARY_KEYS[table])


def label_foreign_keys(users: DataFrame, campaigns: DataFrame, ads: DataFrame,
                       events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ads and events plus ``reason`` (NULL when the row keeps its keys).

    Ads need an existing campaign ('campaign missing').  Events are checked
    against the surviving ads ('ad missing'), then against users when they
    name one ('user missing'); anonymous events pass.  Each big table is
    only joined with the distinct keys that are missing, stored and sized
    before the join.  Where those are too many to broadcast, only events that may
    name one of them are joined.
    """
    campaign_ids = campaigns.select("campaign_id").distinct()
    missing_campaigns, _ = sized_key_set(
        ads.select("campaign_id").distinct().join(campaign_ids, "campaign_id", "left_anti")
        .select(F.col("campaign_id").alias("_missing_campaign"))
    )
    labelled_ads = ads.join(missing_campaigns, F.col("campaign_id").eqNullSafe(F.col("_missing_campaign")), "left").select(
        *ads.columns,
        F.when(F.col("_missing_campaign").isNotNull() | F.col("campaign_id").isNull(), F.lit("campaign missing")).alias("reason"),
    )

    known_ads = labelled_ads.where(F.col("reason").isNull()).select("ad_id").distinct()
    missing_ads, n_ads = sized_key_set(
        events.select("ad_id").distinct().join(known_ads, "ad_id", "left_anti")
        .select(F.col("ad_id").alias("_missing_ad"), F.lit(True).alias("_no_ad"))
    )
    known_users = users.select("user_id").distinct()
    missing_users, n_users = sized_key_set(
        events.where(F.col("user_id").isNotNull()).select("user_id").distinct()
        .join(known_users, "user_id", "left_anti")
        .select(F.col("user_id").alias("_missing_user"), F.lit(True).alias("_no_user"))
    )
    sound = None
    columns = events.columns
    if is_summarised(n_ads, n_users):
        marked = may_match(events, ["ad_id"], missing_ads.select("_missing_ad"), "_maybe_no_ad")
        marked = may_match(marked, ["user_id"], missing_users.select("_missing_user"), "_maybe_no_user")
        doubtful = F.col("_maybe_no_ad") | F.col("_maybe_no_user")
        sound = marked.where(~doubtful).select(*columns, F.lit(None).cast("string").alias("reason"))
        events = marked.where(doubtful).select(*columns)
    labelled_events = (
        events.join(missing_ads, F.col("ad_id").eqNullSafe(F.col("_missing_ad")), "left")
        .join(missing_users, F.col("user_id") == F.col("_missing_user"), "left")
        .select(
            *events.columns,
            F.when(F.col("_no_ad"), F.lit("ad missing")).when(F.col("_no_user"), F.lit("user missing")).alias("reason"),
        )
    )
    return labelled_ads, labelled_events if sound is None else sound.unionByName(labelled_events)


def enforce_foreign_keys(users: DataFrame, campaigns: DataFrame, ads: DataFrame,
                         events: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return ``(ads_ok, events_ok, rejected)``; ``rejected`` has one
    ``(table_name, row_key, reason)`` row per rejected stored row."""
    labelled_ads, labelled_events = label_foreign_keys(users, campaigns, ads, events)
    rejected = rejected_row_report("ads", labelled_ads.where(F.col("reason").isNotNull()), "reason").unionByName(
        rejected_row_report("ad_events", labelled_events.where(F.col("reason").isNotNull()), "reason")
    )
    return (
        labelled_ads.where(F.col("reason").isNull()).drop("reason"),
        labelled_events.where(F.col("reason").isNull()).drop("reason"),
        rejected,
    )


def requested_ids(removals: DataFrame, entity: str, as_integer: bool) -> DataFrame:
    """Distinct ids requested for ``entity`` (``id`` column).

    Integer entities take only ids written as integers; others are ignored.
    User ids compare exactly as text.
    """
    wanted = removals.where(F.col("entity_name") == entity).select("entity_id")
    if as_integer:
        wanted = wanted.where(F.col("entity_id").rlike(r"^-?[0-9]+$")).select(
            F.col("entity_id").try_cast("bigint").alias("id")
        ).where(F.col("id").isNotNull())
    else:
        wanted = wanted.select(F.col("entity_id").alias("id"))
    return wanted.distinct()


def cascade_delete(removals: DataFrame, campaigns: DataFrame, ads: DataFrame,
                   events: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Apply campaign and ad deletion requests with cascade.

    Returns ``(campaigns, ads, events, removed)`` where ``removed`` has one
    ``(table_name, row_key)`` row per removed stored row.  A deleted
    campaign removes its ads; a removed ad removes its events.
    """
    gone_campaigns = requested_ids(removals, "campaigns", as_integer=True).withColumnRenamed("id", "campaign_id")
    gone_ads = requested_ids(removals, "ads", as_integer=True).withColumnRenamed("id", "ad_id")

    campaigns_removed = campaigns.join(gone_campaigns, "campaign_id", "left_semi")
    ads_removed = ads.join(gone_ads, "ad_id", "left_semi").unionByName(
        ads.join(gone_ads, "ad_id", "left_anti").join(gone_campaigns, "campaign_id", "left_semi").select(*ads.columns)
    )
    removed_ad_ids, _ = sized_key_set(ads_removed.select("ad_id").distinct())
    events_removed = events.join(removed_ad_ids, "ad_id", "left_semi").select(*events.columns)

    campaigns_kept = campaigns.join(gone_campaigns, "campaign_id", "left_anti").select(*campaigns.columns)
    ads_kept = (
        ads.join(gone_ads, "ad_id", "left_anti").join(gone_campaigns, "campaign_id", "left_anti").select(*ads.columns)
    )
    events_kept = events.join(removed_ad_ids, "ad_id", "left_anti").select(*events.columns)

    removed = (
        campaigns_removed.select(F.lit("campaigns").alias("table_name"), F.col("campaign_id").cast("string").alias("row_key"))
        .unionByName(ads_removed.select(F.lit("ads").alias("table_name"), F.col("ad_id").cast("string").alias("row_key")))
        .unionByName(events_removed.select(F.lit("ad_events").alias("table_name"),
                                           F.col("event_id").cast("string").alias("row_key")))
    )
    return campaigns_kept, ads_kept, events_kept, removed


def delete_users_set_null(removals: DataFrame, users: DataFrame,
                          events: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Remove requested users and keep their events with a NULL user_id.

    Returns ``(users, events, affected)``; ``affected`` has one
    ``(table_name, row_key, action)`` row per deleted user row or cleared
    event row.  A request naming no stored user changes nothing.
    """
    requested = requested_ids(removals, "users", as_integer=False).withColumnRenamed("id", "user_id")
    users_removed = users.join(requested, "user_id", "left_semi")
    removed_ids, _ = sized_key_set(users_removed.select("user_id").distinct().withColumn("_gone", F.lit(True)))

    flagged = events.join(removed_ids, "user_id", "left")
    events_out = flagged.select(
        *[F.when(F.col("_gone"), F.lit(None).cast("string")).otherwise(F.col(c)).alias(c) if c == "user_id" else F.col(c)
          for c in events.columns]
    )
    cleared = flagged.where(F.col("_gone"))
    users_out = users.join(requested, "user_id", "left_anti").select(*users.columns)
    affected = users_removed.select(
        F.lit("users").alias("table_name"), F.col("user_id").alias("row_key"), F.lit("deleted").alias("action")
    ).unionByName(
        cleared.select(F.lit("ad_events").alias("table_name"), F.col("event_id").cast("string").alias("row_key"),
                       F.lit("user cleared").alias("action"))
    )
    return users_out, events_out, affected


def cascade_key_update(remaps: DataFrame, campaigns: DataFrame,
                       ads: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Renumber campaigns and carry the new id to their ads.

    A remap applies when its old id is stored, its new id is not, and no
    other remap asks for the same new id.  When several remaps of one old id
    could apply, the rows take the new id of the one with the smallest
    ``remap_id``, so no row is ever repeated.  Returns ``(campaigns, ads,
    outcome)``; ``outcome`` has one row per remap with ``applied`` and the
    number of campaign and ad rows it changed.
    """
    campaign_rows = campaigns.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("_campaign_rows"))
    ad_rows = ads.where(F.col("campaign_id").isNotNull()).groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("_ad_rows")
    )
    wanted = remaps.groupBy("new_campaign_id").agg(F.count(F.lit(1)).alias("_wanting"))
    taken = campaign_rows.select(F.col("campaign_id").alias("new_campaign_id"), F.lit(True).alias("_taken"))

    outcome = (
        remaps.join(campaign_rows.withColumnRenamed("campaign_id", "old_campaign_id"), "old_campaign_id", "left")
        .join(taken, "new_campaign_id", "left")
        .join(wanted, "new_campaign_id", "left")
        .join(ad_rows.withColumnRenamed("campaign_id", "old_campaign_id"), "old_campaign_id", "left")
        .withColumn(
            "applied",
            F.col("_campaign_rows").isNotNull() & F.col("_taken").isNull() & (F.col("_wanting") == 1),
        )
        .select(
            "remap_id",
            "old_campaign_id",
            "new_campaign_id",
            "applied",
            F.when(F.col("applied"), F.col("_campaign_rows")).otherwise(0).cast("bigint").alias("campaigns_changed"),
            F.when(F.col("applied"), F.coalesce(F.col("_ad_rows"), F.lit(0))).otherwise(0).cast("bigint").alias("ads_changed"),
        )
    )
    mapping = outcome.where("applied").groupBy(F.col("old_campaign_id").alias("campaign_id")).agg(
        F.min_by("new_campaign_id", "remap_id").alias("_new_id")
    )

    def renumber(df: DataFrame) -> DataFrame:
        joined = df.join(mapping, "campaign_id", "left")
        return joined.select(
            *[F.coalesce(F.col("_new_id"), F.col("campaign_id")).alias(c) if c == "campaign_id" else F.col(c)
              for c in df.columns]
        )

    return renumber(campaigns), renumber(ads), outcome
