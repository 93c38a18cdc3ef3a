"""Row selection helpers: one row per key, key deduplication, sequential ids.

All of them are built from aggregations that combine map-side, so a key that
holds a large share of the rows is reduced before any shuffle instead of
being collected into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.config import work_root


def one_row_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[str] | None = None,
                    largest: bool = False) -> DataFrame:
    """Keep exactly one whole row per key.

    The kept row is the smallest (or largest) by ``order`` (default: the other
    columns in table order), comparing NULL before any value, so the choice is
    deterministic and all values come from the same stored row.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys]
    order = list(order) if order is not None else others
    rest = [c for c in others if c not in order]
    pick = F.max if largest else F.min
    packed = pick(F.struct(*[F.col(c) for c in order + rest])).alias("_row")
    return df.groupBy(*keys).agg(packed).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others])


# Most rows of a key set (repeated keys, missing keys, one chosen row per
# key) that is broadcast to every task; a larger set is joined by shuffling
# both sides on the key.
BROADCAST_KEY_LIMIT = 200_000


def sized_key_set(keys: DataFrame, limit: int | None = None) -> tuple[DataFrame, int]:
    """Store ``keys`` once (a checkpoint in the shared work folder) and count it.

    Returns the stored set, marked for broadcast when it has at most
    ``limit`` rows (default ``BROADCAST_KEY_LIMIT``), and its row count.
    Joining against it then never recomputes it, and a broadcast never
    depends on an estimate.
    """
    work_root(keys.sparkSession)
    stored = keys.checkpoint()
    rows = stored.count()
    within = rows <= (BROADCAST_KEY_LIMIT if limit is None else limit)
    return (F.broadcast(stored) if within else stored), rows


# A key set too large to broadcast is summarised in this many words of 64 bits,
# so the summary stays within some 100 MB whatever the set's size.
SUMMARY_WORDS = 1 << 21


def may_match(df: DataFrame, columns: Sequence[str], keys: DataFrame, name: str) -> DataFrame:
    """``df`` plus ``name``: false only on rows whose ``columns`` are not in ``keys``.

    ``keys`` has the same columns in the same order and types, whatever their names;
    NULL equals NULL.  Every key sets one bit of a summary that is broadcast, so
    nothing is shuffled.  Rows marked true still need an exact join, as different keys may share a bit.
    """
    def place(names: Sequence[str]) -> Column:
        return F.pmod(F.xxhash64(*names), F.lit(SUMMARY_WORDS * 64))

    words = keys.select(place(keys.columns).alias("_place")).groupBy(F.shiftright("_place", 6).alias("_word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(_place % 64 as int))")).alias("_bits"))
    placed = df.withColumn("_place", place(columns)).withColumn("_word", F.shiftright("_place", 6))
    found = F.coalesce(F.getbit("_bits", (F.col("_place") % 64).cast("int")) == 1, F.lit(False))
    return placed.join(F.broadcast(words), "_word", "left").select(*df.columns, found.alias(name))


def is_summarised(*sizes: int) -> bool:
    """Whether any key set of these sizes is too large to broadcast; a negative limit rules out broadcasts altogether."""
    return 0 <= BROADCAST_KEY_LIMIT < max(sizes)


def possible_matches(df: DataFrame, columns: Sequence[str], keys: DataFrame, size: int) -> DataFrame:
    """``df`` without most of the rows that a join with ``keys`` drops, so that
    the join shuffles few others.  A set within the limit needs no such help."""
    if not is_summarised(size):
        return df
    return may_match(df, columns, keys, "_possible").where("_possible").drop("_possible")


def label_by_key(df: DataFrame, key: str, order: Sequence[str] | None = None) -> DataFrame:
    """Enforce a primary key: ``df`` plus ``reason``, NULL on kept rows.

    Rows with a NULL key get reason ``null key``.  For every non-NULL key
    exactly one row is kept, the smallest by ``order`` (default: the other
    columns in table order, NULL first); every other row of that key, exact
    copies included, gets ``duplicate key``.  The output has exactly the
    input's rows, so kept plus rejected always equals the input count.

    Only the key column is shuffled to find repeated keys.  That key set is
    stored once (a checkpoint) and counted: when it is within
    ``BROADCAST_KEY_LIMIT`` it is broadcast; above it a summary of it is, and only
    rows that may have a repeated key are shuffled.  Those rows are stored
    once, so the table isn't read again for each step of the choice among
    them.  That choice is an aggregation, so a key holding a
    large share of the rows stays safe.
    """
    others = [c for c in df.columns if c != key]
    order = list(order) if order is not None else others
    row = F.struct(*[F.col(c) for c in order])
    null_keys = df.where(F.col(key).isNull()).withColumn("reason", F.lit("null key"))
    # Input partition of each row, taken at the scan where it is stable.
    present = df.where(F.col(key).isNotNull()).withColumn("_part", F.spark_partition_id())

    repeated, repeated_keys = sized_key_set(
        present.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(key)
    )
    if repeated_keys == 0:
        return present.select(*df.columns).withColumn("reason", F.lit(None).cast("string")).unionByName(null_keys)

    def per_key(side: DataFrame) -> DataFrame:
        return F.broadcast(side) if repeated_keys <= BROADCAST_KEY_LIMIT else side

    if is_summarised(repeated_keys):
        marked_rows = may_match(present, [key], repeated, "_possible")
        possible = marked_rows.where("_possible").drop("_possible").checkpoint()
        unique_rows = marked_rows.where("not _possible").drop("_possible").unionByName(possible.join(repeated, key, "left_anti"))
        repeats = possible.join(repeated, key, "left_semi")
    else:
        unique_rows = present.join(repeated, key, "left_anti")
        repeats = present.join(repeated, key, "left_semi").checkpoint()
    unique_rows = unique_rows.select(*df.columns).withColumn("reason", F.lit(None).cast("string"))
    repeats = repeats.withColumn("_row", row)

    best = repeats.groupBy(key).agg(F.min("_row").alias("_best"))
    marked = repeats.join(per_key(best), key).withColumn("_is_best", F.col("_row") == F.col("_best"))
    other_rows = marked.where(~F.col("_is_best")).select(*df.columns).withColumn("reason", F.lit("duplicate key"))
    # The best row once as kept, and its extra stored copies as rejected.
    # Copies are counted per input partition, so even a key stored millions
    # of times is re-emitted by many tasks; the first partition holding a
    # copy gives up one of them as the kept row.
    copies = (
        marked.where(F.col("_is_best"))
        .groupBy(key, "_row", "_part")
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    first_part = copies.groupBy(key).agg(F.min("_part").alias("_first_part"))
    best_copies = (
        copies.join(per_key(first_part), key)
        .select(key, "_row", "_part", "_copies", (F.col("_part") == F.col("_first_part")).alias("_holds_kept"))
        .select(key, "_row", "_holds_kept", F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy"))
        .select(
            key,
            *[F.col(f"_row.{c}").alias(c) for c in order],
            F.when(~F.col("_holds_kept") | (F.col("_copy") > 1), F.lit("duplicate key")).alias("reason"),
        )
        .select(*df.columns, "reason")
    )
    return unique_rows.unionByName(best_copies).unionByName(other_rows).unionByName(null_keys)


def split_by_key(df: DataFrame, key: str, order: Sequence[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """``(kept, rejected)`` halves of ``label_by_key``; rejected keep ``reason``."""
    labelled = label_by_key(df, key, order)
    return labelled.where(F.col("reason").isNull()).drop("reason"), labelled.where(F.col("reason").isNotNull())


def sequential_ids(df: DataFrame, order: Sequence[Column | str], name: str, start: int | Column = 1) -> DataFrame:
    """Number rows ``start, start+1, ...`` in ``order`` without one-task windows.

    The rows are range-partitioned by ``order``; each partition numbers its
    rows locally and adds the number of rows of all earlier partitions, taken
    from a per-partition count table (one row per partition).  The locally
    numbered rows are stored first (a checkpoint), because range bounds may
    come out differently each time a plan runs.
    """
    work_root(df.sparkSession)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    sorted_df = df.repartitionByRange(*order_cols).withColumn("_part", F.spark_partition_id())
    local = sorted_df.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order_cols))
    ).checkpoint()
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    )
    first = start if isinstance(start, Column) else F.lit(start)
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.coalesce(F.col("_before"), F.lit(0)) + F.col("_local") - 1 + first).cast("bigint"))
        .drop("_part", "_local", "_before")
    )


def previous_value(df: DataFrame, key: str, order: Sequence[str], value: Column, name: str) -> DataFrame:
    """``df`` plus ``name``: ``value`` of the previous row of the same key in
    ``order`` (NULL for a key's first row).

    The rows are range-partitioned by (key, order), so a key with very many
    rows is spread over several partitions; each partition looks back within
    itself, and a key's first row in a partition takes the last row of the
    nearest earlier non-empty partition when that row has the same key.
    Only one row per partition is exchanged for the boundaries.  The placed
    rows are stored first (a checkpoint), because range bounds may come out
    differently each time a plan runs.
    """
    work_root(df.sparkSession)
    ordered = [F.col(c) for c in [key, *order]]
    placed = df.withColumn("_value", value).repartitionByRange(*ordered).withColumn(
        "_part", F.spark_partition_id()).checkpoint()
    within = Window.partitionBy("_part", key).orderBy(*[F.col(c) for c in order])
    local = placed.withColumn(name, F.lag("_value").over(within)).withColumn("_nth", F.row_number().over(within))
    last_rows = placed.groupBy("_part").agg(F.max(F.struct(*ordered, F.col("_value"))).alias("_last"))
    boundaries = last_rows.select(
        "_part", F.lag("_last").over(Window.orderBy("_part")).alias("_before")
    )
    joined = local.join(F.broadcast(boundaries), "_part")
    carried = F.when(
        (F.col("_nth") == 1) & (F.col(f"_before.{key}") == F.col(key)), F.col("_before._value")
    ).otherwise(F.col(name))
    return joined.withColumn(name, carried).drop("_value", "_part", "_nth", "_before")
