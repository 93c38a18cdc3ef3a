"""Parsing landed CSV files into typed feed tables.

Each ``landed_files`` row holds a whole delivered file.  A file name is read
once: its earliest landing (landed_at, then file_id) counts and identical
re-deliveries are skipped.  The winning landings are chosen on the small
metadata columns only; their ids are counted and, within a fixed size, broadcast,
so file contents are not shuffled before parsing.

Files are exploded into numbered lines (``posexplode`` of the content), and
every line is validated and typed with built-in expressions: the field count,
integer ids, day-first campaign dates, ``yyyy-MM-dd HH:mm:ss`` event times
and two-place budgets.  Lines that fail are quarantined with the file name,
line number and reason; blank lines are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions.csv_lines import is_well_formed, split_fields, unquote
from adpulse.functions.rows import sized_key_set
from adpulse.schemas import TABLES

FEEDS = ("users", "campaigns", "ads", "ad_events")

_INTEGER = r"^-?[0-9]+$"
_DAY_FIRST_DATE = r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})$"
_EVENT_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
_BUDGET = r"^-?[0-9]+(\.[0-9]{1,2})?$"


@dataclass(frozen=True)
class ParsedFeed:
    """Every data line of a feed, typed where it parses, with its reason
    (NULL when accepted)."""

    feed: str
    checked: DataFrame
    lineage: tuple[str, ...]

    @property
    def accepted(self) -> DataFrame:
        """Accepted rows: lineage columns plus the feed table's columns."""
        return self.checked.where(F.col("reason").isNull()).select(*self.lineage, *TABLES[self.feed].fieldNames())

    @property
    def rejected(self) -> DataFrame:
        """Quarantined lines: where they come from, raw text and reason."""
        return self.checked.where(F.col("reason").isNotNull()).select(
            *[name for name in self.lineage if name != "landed_at"], "line", "reason")

    def rows(self) -> DataFrame:
        """Accepted rows with exactly the feed table's columns."""
        return self.accepted.select(*TABLES[self.feed].fieldNames())


LINEAGE = ("file_id", "file_name", "landed_at", "line_no")
QUARANTINE_COLUMNS = ("file_id", "file_name", "line_no", "line", "reason")


def first_landing_ids(landed_files: DataFrame) -> DataFrame:
    """``file_name`` and ``file_id`` of the earliest landing of every file name."""
    return (
        landed_files.select("file_name", "landed_at", "file_id")
        .groupBy("file_name")
        .agg(F.min(F.struct("landed_at", "file_id")).getField("file_id").alias("file_id"))
    )


def first_landings(landed_files: DataFrame) -> DataFrame:
    """Landed rows that are the earliest landing of their file name."""
    winners, _ = sized_key_set(first_landing_ids(landed_files))
    return landed_files.join(winners, ["file_name", "file_id"], "left_semi")


def file_lines(files: DataFrame) -> DataFrame:
    """``(file_id, file_name, landed_at, line_no, line)`` for data lines.

    The header (line 1) and blank lines are dropped; line ends may be CRLF
    or LF.
    """
    exploded = files.select(
        "file_id", "file_name", "landed_at", F.posexplode(F.split(F.col("content"), "\n")).alias("_pos", "_line")
    )
    return exploded.select(
        "file_id",
        "file_name",
        "landed_at",
        (F.col("_pos") + 1).cast("bigint").alias("line_no"),
        F.regexp_replace(F.col("_line"), "\r$", "").alias("line"),
    ).where((F.col("line_no") > 1) & (F.col("line") != ""))


def _integer(value: Column) -> Column:
    return F.when(value.rlike(_INTEGER), value.try_cast("bigint"))


def _day_first_date(value: Column) -> Column:
    iso = F.concat_ws(
        "-",
        F.regexp_extract(value, _DAY_FIRST_DATE, 3),
        F.lpad(F.regexp_extract(value, _DAY_FIRST_DATE, 2), 2, "0"),
        F.lpad(F.regexp_extract(value, _DAY_FIRST_DATE, 1), 2, "0"),
    )
    return F.when(value.rlike(_DAY_FIRST_DATE), iso.try_cast("date"))


def _event_time(value: Column) -> Column:
    return F.when(value.rlike(_EVENT_TIME), value.try_cast("timestamp_ntz"))


def _budget(value: Column) -> Column:
    return F.when(value.rlike(_BUDGET), value.try_cast("decimal(14,2)"))


def _typed_feed(feed: str, v) -> dict[str, Column]:
    """Typed columns of one feed; ``v(i)`` is the unquoted field i."""
    if feed == "users":
        age = _integer(v(2))
        return {
            "user_id": v(0), "user_gender": v(1),
            "user_age": F.when(age.between(-(2**31), 2**31 - 1), age).cast("int"),
            "age_group": v(3), "country": v(4), "location": v(5), "interests": v(6),
        }
    if feed == "campaigns":
        duration = _integer(v(4))
        return {
            "campaign_id": _integer(v(0)), "name": v(1), "start_date": _day_first_date(v(2)),
            "end_date": _day_first_date(v(3)),
            "duration_days": F.when(duration.between(-(2**31), 2**31 - 1), duration).cast("int"),
            "total_budget": _budget(v(5)),
        }
    if feed == "ads":
        return {
            "ad_id": _integer(v(0)), "campaign_id": _integer(v(1)), "ad_platform": v(2), "ad_type": v(3),
            "target_gender": v(4), "target_age_group": v(5), "target_interests": v(6),
        }
    if feed == "ad_events":
        return {
            "event_id": _integer(v(0)), "ad_id": _integer(v(1)), "user_id": v(2), "timestamp": _event_time(v(3)),
            "day_of_week": v(4), "time_of_day": v(5), "event_type": v(6),
        }
    raise ValueError(f"unknown feed {feed!r}")


# Per feed: (field index, column, may be empty, reason) for every field
# that must parse; text fields are taken as they are.
_PARSED_FIELDS = {
    "users": ((0, "user_id", False, "empty user_id"), (2, "user_age", True, "bad user_age")),
    "campaigns": (
        (0, "campaign_id", False, "bad campaign_id"),
        (2, "start_date", True, "bad start_date"),
        (3, "end_date", True, "bad end_date"),
        (4, "duration_days", True, "bad duration_days"),
        (5, "total_budget", True, "bad total_budget"),
    ),
    "ads": ((0, "ad_id", False, "bad ad_id"), (1, "campaign_id", True, "bad campaign_id")),
    "ad_events": (
        (0, "event_id", False, "bad event_id"),
        (1, "ad_id", True, "bad ad_id"),
        (3, "timestamp", True, "bad timestamp"),
    ),
}


def parse_lines(feed: str, lines: DataFrame, lineage: tuple[str, ...] = LINEAGE) -> ParsedFeed:
    """Validate and type the lines of one feed (``line`` and the ``lineage``
    columns, which say where each comes from).

    Three projections: split into raw fields, type them, then name the
    reasons for refusal.  Each step refers to the previous one's columns, so
    no regular expression is evaluated more than once per line.
    """
    schema = TABLES[feed]
    width = len(schema.fields)
    tokenised = lines.select(
        *lineage, "line", F.when(is_well_formed(F.col("line")), split_fields(F.col("line"))).alias("_fields")
    )
    fields = tokenised.select(
        *lineage, "line", F.size("_fields").alias("_n"),
        *[unquote(F.try_element_at(F.col("_fields"), F.lit(i + 1))).alias(f"_f{i}") for i in range(width)],
    )
    typed = _typed_feed(feed, lambda i: F.col(f"_f{i}"))
    typed_rows = fields.select(
        *lineage, "line", "_n", *[f"_f{i}" for i in range(width)],
        *[typed[f.name].cast(f.dataType).alias(f.name) for f in schema.fields],
    )
    failures = [
        F.when(F.col(column).isNull() & (F.col(f"_f{i}").isNotNull() | F.lit(not may_be_empty)), F.lit(reason))
        for i, column, may_be_empty, reason in _PARSED_FIELDS[feed]
    ]
    shape_failure = F.when(F.col("_n") < 0, F.lit("malformed quoting")).when(
        F.col("_n") != width, F.concat(F.lit(f"expected {width} fields, got "), F.col("_n").cast("string"))
    )
    reason = F.coalesce(shape_failure, F.concat_ws("; ", *failures))
    checked = typed_rows.select(
        *lineage, "line", *schema.fieldNames(), F.when(reason != "", reason).alias("reason")
    )
    return ParsedFeed(feed, checked, lineage)


def parse_feed(landed_files: DataFrame, feed: str) -> ParsedFeed:
    """Parse every first landing of one feed's files."""
    files = first_landings(landed_files.where(F.col("feed") == feed))
    return parse_lines(feed, file_lines(files))
