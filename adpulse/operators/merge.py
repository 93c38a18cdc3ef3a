"""Merging landed records into stored tables.

Dimension feeds (users, campaigns, ads) are upserts: a landed version
replaces every stored row of its key.  Events are append-only: a landed
event is added only when no stored row has its id, so replays add nothing.
The winning landed record per key is picked by an aggregation (combined
map-side), and the stored table is only filtered by the landed key set,
which is stored and counted first and broadcast only within a fixed size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.rows import one_row_per_key, possible_matches, sized_key_set

_LINEAGE = ("landed_at", "file_name", "line_no")


def latest_landed(accepted: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """One record per key: latest landed_at, then greatest file_name, then last line."""
    return one_row_per_key(accepted.select(key, *_LINEAGE, *[c for c in columns if c != key]), key,
                           order=list(_LINEAGE), largest=True).select(*columns)


def upsert_latest(stored: DataFrame, accepted: DataFrame, key: str) -> DataFrame:
    """Stored rows whose key has no landed record, plus the latest landed
    record of every landed key.  Re-running with the same records is a no-op."""
    latest = latest_landed(accepted, key, stored.columns)
    untouched = stored.join(latest.select(key), stored[key].eqNullSafe(latest[key]), "left_anti")
    return untouched.unionByName(latest)


def new_landed_events(stored_ids: DataFrame, accepted: DataFrame, columns: list[str]) -> DataFrame:
    """Landed events whose id is not stored, one per id.

    Among several landed records of a new id, the earliest landed file
    (landed_at, then file_name) and within it the earliest line wins.  The
    stored id column is only semi-joined against the landed ids.
    """
    landed_ids, n_landed = sized_key_set(accepted.select("event_id").distinct())
    already = possible_matches(stored_ids, ["event_id"], landed_ids, n_landed).join(landed_ids, "event_id", "left_semi").distinct()
    fresh = accepted.join(already, "event_id", "left_anti")
    return one_row_per_key(
        fresh.select("event_id", *_LINEAGE, *[c for c in columns if c != "event_id"]), "event_id",
        order=list(_LINEAGE),
    ).select(*columns)
