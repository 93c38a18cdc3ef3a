"""Near-duplicate vectors by Euclidean hashing and exact cosines.

Normalised vectors of cosine ``c`` lie ``sqrt(2 - 2c)`` apart.  In each of
several tables a vector's bucket is made of random projections, cut into
steps of ``STEP``: near vectors often share all steps of a table, far ones
rarely do.  The number of projections follows from the number of vectors, so
that about ``STRANGERS`` unrelated vectors share a bucket at any size, and
the number of tables from the wanted recall at the smallest linked cosine.

Within a bucket every cosine is computed exactly.  Buckets are cut into
blocks of about ``BLOCK`` vectors and each pair of blocks is a group of its
own, so a bucket of any size is spread over many tasks.  A pair that meets
in several tables is counted in the first of them.  Equal vectors are
represented by one, with their number.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.config import work_root
from adpulse.llm.components import connected_components

STEP = 2.2
STRANGERS = 300
RECALL = 0.97
BLOCK = 1_000

CODED = "vec_id bigint, copies bigint, vector binary, codes array<bigint>"
FOUND = "vec_id bigint, n_links bigint, nearest bigint"


def shared_step(distance: float) -> float:
    """The chance that two points ``distance`` apart fall into one step."""
    r = STEP / distance
    return math.erf(r / math.sqrt(2)) - math.sqrt(2 / math.pi) / r * (1 - math.exp(-r * r / 2))


def plan_tables(vectors: int, cosine: float) -> tuple[int, int]:
    """How many tables, and projections in each, serve so many vectors."""
    near, far = shared_step(math.sqrt(2 - 2 * cosine)), shared_step(math.sqrt(2))
    projections = max(1, math.ceil(math.log(max(1, vectors / STRANGERS)) / -math.log(far)))
    return math.ceil(math.log(1 - RECALL) / math.log(1 - near**projections)), projections


@functools.lru_cache(8)
def projections(dimensions: int, tables: int, each: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    drawn = np.random.default_rng([dimensions, tables, each])
    return (
        drawn.standard_normal((dimensions, tables * each)), drawn.uniform(0, STEP, tables * each),
        drawn.integers(0, 1 << 63, (tables, each), np.uint64) | np.uint64(1),
    )


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(1, keepdims=True)  # squares neither overflow nor vanish
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def coded(vectors: DataFrame, tables: int, each: int) -> DataFrame:
    """``vectors`` with their bucket code in every table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.array(v, np.float64) for v in batch.column(2).to_pylist()]
            codes = np.zeros((len(rows), tables), np.int64)
            lengths = np.array([len(v) for v in rows])
            for n in np.unique(lengths):
                at = np.flatnonzero(lengths == n)
                directions, offsets, mixers = projections(int(n), tables, each)
                steps = np.floor((unit(np.array([rows[i] for i in at])) @ directions + offsets) / STEP).astype(np.int64)
                mixed = (steps.view(np.uint64).reshape(len(at), tables, each) * mixers).sum(2, dtype=np.uint64)
                codes[at] = (mixed ^ (mixed >> np.uint64(29))).view(np.int64) + n
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([v.tobytes() for v in rows], pa.binary()),
                 pa.array(list(codes), pa.list_(pa.int64()))], ["vec_id", "copies", "vector", "codes"])

    return vectors.select("vec_id", "copies", F.col("embedding").cast("array<double>")).mapInArrow(run, CODED)


def compare(group: dict[str, np.ndarray], cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of one group of one or two blocks: ids, weighted links found here first,
    and the smallest id each reaches by any link of the group."""
    ids, blocks, copies, codes, table = (group[k] for k in ("vec_id", "block", "copies", "codes", "table"))
    units = unit(np.array([np.frombuffer(v, np.float64) for v in group["vector"]]))
    linked = units @ units.T >= cosine
    np.fill_diagonal(linked, False)
    if blocks[0] != group["other"][0]:
        linked &= blocks[:, None] != blocks
    reach = ids
    if linked.any():
        while True:
            next_reach = np.minimum(reach, np.where(linked, reach, np.iinfo(np.int64).max).min(1))
            if (next_reach == reach).all():
                break
            reach = next_reach
        a, b = np.nonzero(linked)
        earlier = np.zeros(len(a), bool)
        for t in range(table[0]):
            earlier |= codes[a, t] == codes[b, t]
        linked[a[earlier], b[earlier]] = False
    return ids, linked @ copies, reach


def similar_vector_groups(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Link the rows of ``vectors`` (``vec_id``, ``embedding``) whose cosine is
    at least ``cosine``.

    One row per vector: ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest ``vec_id`` that links lead to, its own
    included) and ``kept`` (whether that is its own).  A vector that is null, empty
    or zero, or holds a null or non-finite number, is linked with nothing;
    nor are vectors of different length.  No pair below ``cosine`` is linked;
    of pairs exactly at it, a share of ``RECALL`` is found, and more above.
    Other columns are ignored; an empty table gives an empty result.
    """
    work_root(vectors.sparkSession)
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select(
        F.col("vec_id").cast("bigint"), F.when(usable, F.col("embedding")).alias("embedding"),
    ).withColumn("same", F.when(F.col("embedding").isNotNull(), F.struct(F.xxhash64("embedding"), F.xxhash64(F.lit(1), "embedding"))))
    distinct = rows.where("same is not null").groupBy("same").agg(
        F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"), F.first("embedding").alias("embedding")).checkpoint()
    tables, each = plan_tables(distinct.count(), cosine)

    posted = coded(distinct, tables, each).select("*", F.posexplode("codes").alias("table", "code"))
    large = (
        posted.groupBy("table", "code").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > BLOCK)
        .select("table", "code", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    )
    block = F.pmod(F.xxhash64("vec_id"), F.coalesce("blocks", F.lit(1))).cast("int")
    pairs = (
        posted.join(large, ["table", "code"], "left").withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1)))
        .withColumn("bucket", F.xxhash64("table", "code", F.least("block", "other"), F.greatest("block", "other")))
    )
    names = ["bucket", "vec_id", "block", "copies", "table", "codes", "vector", "other"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, np.ndarray] | None = None
        for batch in itertools.chain(batches, [None]):
            found = []
            if batch is not None:
                read = {n: batch.column(i).to_numpy(zero_copy_only=False) for i, n in enumerate(names) if n != "codes"}
                read["codes"] = batch.column(5).flatten().to_numpy().reshape(-1, tables)
                waiting = {n: np.concatenate([waiting[n], read[n]]) for n in names} if waiting else read
            if waiting is None:
                continue
            edges = np.flatnonzero(np.diff(waiting["bucket"])) + 1
            starts = np.concatenate([[0], edges])
            ends = np.concatenate([edges, [len(waiting["bucket"])]])
            if batch is not None:  # the last bucket may go on in the next batch
                starts, ends = starts[:-1], ends[:-1]
            for s, e in zip(starts, ends):
                if e - s > 1:
                    found.append(compare({n: v[s:e] for n, v in waiting.items()}, cosine))
            waiting = {n: v[edges[-1]:] for n, v in waiting.items()} if batch is not None and len(edges) else waiting
            if found:
                ids, links, reach = (np.concatenate(x) for x in zip(*found))
                some = (links > 0) | (reach != ids)
                yield pa.RecordBatch.from_arrays([pa.array(x[some]) for x in (ids, links, reach)], ["vec_id", "n_links", "nearest"])

    found = pairs.select(*names).repartition("bucket").sortWithinPartitions("bucket").mapInArrow(run, FOUND)
    found = found.groupBy("vec_id", "nearest").agg(F.sum("n_links").alias("n_links")).checkpoint()
    components = connected_components(found.select(F.col("vec_id").alias("a"), F.col("nearest").alias("b")))
    classes = (
        distinct.select("same", "vec_id", "copies")
        .join(found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links")), "vec_id", "left")
        .join(components.withColumnRenamed("id", "vec_id"), "vec_id", "left")
        .select("same", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "vec_id").alias("component_id"))
    )
    return rows.select("vec_id", "same").join(classes, "same", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))
