"""adpulse: advertising-campaign analytics on Spark DataFrames.

The package loads users, campaigns, ads and ad events, checks, cleans and
enforces their integrity, and computes campaign, ad and user performance,
click-through and cost metrics, audience segments, churn, risk flags, an
audit trail and refreshable daily summaries.  Every job is a DataFrame plan
that scales with the event table; nothing is collected to the driver except
small per-job summaries.

Layout:

* ``functions``  reusable column expressions (event counters, exact ratios,
  text grouping, CSV line tokenising, row selection).
* ``sources``    table access, landed-CSV parsing, physical layouts, exports.
* ``operators``  pure DataFrame -> DataFrame transformations.
* ``streaming``  Structured Streaming jobs that keep summaries fresh.
* ``plans``      runnable jobs taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
