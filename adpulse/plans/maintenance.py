"""Applying requested deletions, renumberings and edits in one run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.config import new_work_dir
from adpulse.functions.rows import sequential_ids, sized_key_set
from adpulse.operators import integrity, summaries
from adpulse.schemas import CHANGE_LOG, CORE_TABLES, HANDLED_REQUESTS, PRIMARY_KEYS
from adpulse.sources.batches import BatchStore
from adpulse.sources.storage import run_together
from adpulse.sources.tables import read_core, read_table

# Request tables in the order in which they are applied, with their keys.
REQUESTS = {"removals": "request_id", "campaign_remaps": "remap_id", "ad_changes": "change_id"}


def removal_outcome(removals: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """``removals`` with ``applied``: whether the entity is stored and no earlier
    request removes it."""
    number = F.when(F.col("entity_id").rlike(r"^-?[0-9]+$"), F.col("entity_id").try_cast("bigint").cast("string"))
    keyed = removals.withColumn("_key", F.when(F.col("entity_name") == "users", F.col("entity_id"))
                                .when(F.col("entity_name").isin("campaigns", "ads"), number))
    first = keyed.where(F.col("_key").isNotNull()).groupBy("entity_name", "_key").agg(
        F.min(F.struct("requested_at", "request_id"))["request_id"].alias("_first"))
    wanted, _ = sized_key_set(first)
    stored = [tables[name].select(F.lit(name).alias("entity_name"), F.col(PRIMARY_KEYS[name]).cast("string").alias("_key"))
              for name in ("users", "campaigns", "ads")]
    named = stored[0].union(stored[1]).union(stored[2])
    effective = named.join(wanted, ["entity_name", "_key"]).select(F.col("_first").alias("request_id"), F.lit(True).alias("applied")).distinct()
    return keyed.drop("_key").join(effective, "request_id", "left").withColumn("applied", F.coalesce("applied", F.lit(False)))


def apply_requests(tables: dict[str, DataFrame], requests: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], DataFrame]:
    """All removals, then all campaign renumberings, then all ad edits.

    Returns the changed tables and one row per request: the columns of
    ``HANDLED_REQUESTS``, and ``changed_by``, ``changed_at`` and ``details`` for the log.
    """
    removals = removal_outcome(requests["removals"], tables)
    campaigns, ads, events, _ = integrity.cascade_delete(requests["removals"], tables["campaigns"], tables["ads"], tables["ad_events"])
    users, events, _ = integrity.delete_users_set_null(requests["removals"], tables["users"], events)
    campaigns, ads, remaps = integrity.cascade_key_update(requests["campaign_remaps"], campaigns, ads)
    remaps = remaps.join(requests["campaign_remaps"].select("remap_id", "requested_at"), "remap_id")
    edits = summaries.edits_with_details(ads, requests["ad_changes"]).select("change_id", "details", F.lit(True).alias("applied"))
    edits = requests["ad_changes"].join(edits, "change_id", "left")

    def handled(table: str, rows: DataFrame, entity: str, entity_id: str, action: str, by: str, at: str, details) -> DataFrame:
        return rows.select(
            F.lit(table).alias("request_table"), F.col(REQUESTS[table]).alias("request_id"), F.expr(entity).alias("entity_name"),
            F.col(entity_id).cast("string").alias("entity_id"), F.lit(action).alias("action"),
            F.coalesce("applied", F.lit(False)).alias("applied"), F.expr(by).cast("string").alias("changed_by"),
            F.col(at).alias("changed_at"), details.alias("details"))

    outcome = (
        handled("removals", removals, "entity_name", "entity_id", "DELETE", "null", "requested_at", F.concat(F.lit("Reason="), "reason"))
        .union(handled("campaign_remaps", remaps, "'campaigns'", "old_campaign_id", "UPDATE", "null", "requested_at",
                       F.concat(F.lit("Old campaign="), "old_campaign_id", F.lit(", New campaign="), "new_campaign_id")))
        .union(handled("ad_changes", edits, "'ads'", "ad_id", "UPDATE", "changed_by", "changed_at", F.col("details")))
    )
    changed = {"users": users, "campaigns": campaigns, "ads": summaries.edited_ads(ads, requests["ad_changes"]), "ad_events": events}
    return changed, outcome


def apply_change_requests_into(spark: SparkSession, tables: dict[str, DataFrame], requests: dict[str, DataFrame],
                               state_dir: str) -> DataFrame:
    """Apply the ``requests`` not handled yet to the tables in ``state_dir``.

    The first run starts from ``tables``, later ones from what the run before
    left.  Each writes the four tables as they are after all changes, one row
    per request to ``handled`` and one per applied request to ``audit_log``, and
    commits them together: after a stop at any step nothing has changed, and
    running again logs nothing twice.  Returns one row per request ever handled.
    """
    store = BatchStore(spark, state_dir)
    before = store.committed()
    done = store.read_all("handled", HANDLED_REQUESTS)
    pending = {}
    for table, key in REQUESTS.items():
        of_table = done.where(F.col("request_table") == table).select(F.col("request_id").alias(key))
        pending[table] = requests[table].join(of_table, key, "left_anti").select(*requests[table].columns).checkpoint()
    if before and all(rows.isEmpty() for rows in pending.values()):
        return done
    current = {name: store.read_batch(before[-1], name) for name in CORE_TABLES} if before else tables
    changed, outcome = apply_requests(current, pending)
    outcome = outcome.checkpoint()
    step = F.array_position(F.array(*map(F.lit, REQUESTS)), F.col("request_table"))
    last_id = store.read_all("audit_log", CHANGE_LOG).agg(F.max("audit_id")).first()[0] or 0
    log = sequential_ids(outcome.where("applied"), [step, "changed_at", "request_id"], "audit_id", start=last_id + 1)

    batch = store.begin()
    written = {**changed, "handled": outcome.select(*HANDLED_REQUESTS.fieldNames()), "audit_log": log.select(*CHANGE_LOG.fieldNames())}
    run_together([lambda n=name, r=rows: store.write(batch, n, r) for name, rows in written.items()])
    store.commit(batch)
    return store.read_all("handled", HANDLED_REQUESTS)


def apply_change_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored deletion, renumbering and edit requests in one run; says of each
    whether it was applied."""
    requests = {table: read_table(spark, tables_dir, table) for table in REQUESTS}
    return apply_change_requests_into(spark, read_core(spark, tables_dir).as_dict(), requests, new_work_dir(spark, "change_requests"))


# ---------------------------------------------------------------- reference SQL

APPLY_CHANGE_REQUESTS_SQL = """
WITH asked AS (
    SELECT *, CASE WHEN entity_name = 'users' THEN entity_id
                   WHEN entity_name IN ('campaigns', 'ads') AND regexp_full_match(entity_id, '-?[0-9]+')
                   THEN CAST(TRY_CAST(entity_id AS BIGINT) AS VARCHAR) END AS key
    FROM removals
),
judged AS (
    SELECT *, row_number() OVER (PARTITION BY entity_name, key ORDER BY requested_at NULLS FIRST, request_id) = 1
        AND ((entity_name = 'users' AND key IN (SELECT user_id FROM users))
          OR (entity_name = 'campaigns' AND key IN (SELECT CAST(campaign_id AS VARCHAR) FROM campaigns))
          OR (entity_name = 'ads' AND key IN (SELECT CAST(ad_id AS VARCHAR) FROM ads))) AS applied
    FROM asked
),
gone AS (SELECT entity_name, TRY_CAST(key AS BIGINT) AS id FROM asked WHERE entity_name <> 'users' AND key IS NOT NULL),
left_campaigns AS (SELECT campaign_id FROM campaigns WHERE campaign_id NOT IN (SELECT id FROM gone WHERE entity_name = 'campaigns')),
left_ads AS (
    SELECT ad_id FROM ads WHERE ad_id NOT IN (SELECT id FROM gone WHERE entity_name = 'ads')
        AND (campaign_id IS NULL OR campaign_id NOT IN (SELECT id FROM gone WHERE entity_name = 'campaigns'))
)
SELECT 'removals' AS request_table, request_id, entity_name, entity_id, 'DELETE' AS action, coalesce(applied, false) AS applied FROM judged
UNION ALL
SELECT 'campaign_remaps', remap_id, 'campaigns', CAST(old_campaign_id AS VARCHAR), 'UPDATE',
       old_campaign_id IN (SELECT campaign_id FROM left_campaigns) AND new_campaign_id NOT IN (SELECT campaign_id FROM left_campaigns)
       AND (SELECT count(*) FROM campaign_remaps o WHERE o.new_campaign_id = r.new_campaign_id) = 1
FROM campaign_remaps r
UNION ALL
SELECT 'ad_changes', change_id, 'ads', CAST(ad_id AS VARCHAR), 'UPDATE',
       coalesce(ad_id IN (SELECT ad_id FROM left_ads), false)
FROM ad_changes"""
