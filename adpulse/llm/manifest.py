"""A Merkle manifest of a table of documents.

Every document is a leaf: a digest of its fields.  The leaves of a language, in
order of their ids, are the lowest level of a binary tree, and the languages'
topmost digests, in order of the languages, form one more tree, whose top is the
digest of the whole table.  A document's proof lists the digests beside its path
to the top; whoever has the top can check a document against it.

The trees are worked on by time-forward processing: nodes are labelled by level
and place, and a digest is a message to the node above, kept in a priority queue
ordered by the label of its receiver.  Over the whole table that queue is Spark's
shuffle, which sorts and spills: it delivers the nodes of one block of
``BLOCK_LEVELS`` levels to one task.  Within the block it is a heap.  Once the
top is known, a second sweep goes down again and hands every node the end of its
proof, from which it makes those of the nodes below.

A block has at most 2 ** ``BLOCK_LEVELS`` leaves, so a language that holds most
documents is spread like any other, and each sweep takes one more shuffle
whenever a tree grows by that factor.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.config import work_root
from adpulse.functions.rows import sequential_ids, sized_key_set

BLOCK_LEVELS = 12
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# ``place`` counts from 0 in a level of ``size`` nodes of one ``tree``.
NODES = "tree bigint, place bigint, size bigint, digest string"
PROOF = "array<struct<before:string,after:string>>"


def digest_of(fields: list[Column]) -> Column:
    """The digest of a row: each field as its length in bytes and its text."""
    def marked(field: Column) -> Column:
        text = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(marked, fields)), 256)


def joined_digest(digests: list[str]) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def levels_above(size: int) -> int:
    """How many levels of its tree a block of nodes at a level of ``size`` covers."""
    return min(BLOCK_LEVELS, (size - 1).bit_length())


def block_nodes(digests: list[str], levels: int) -> Iterator[tuple[int, int, list[str]]]:
    """The nodes above ``digests`` in order of their labels, as level, place and
    the digests of the nodes below.  A node has two below it, the last may have one."""
    queue = [(1, place // 2, place, digest) for place, digest in enumerate(digests)]
    while queue and queue[0][0] <= levels:
        level, place, _, digest = heapq.heappop(queue)
        below = [digest]
        while queue and queue[0][:2] == (level, place):
            below.append(heapq.heappop(queue)[3])
        yield level, place, below
        heapq.heappush(queue, (level + 1, place // 2, place, joined_digest(below)))


def by_block(nodes: DataFrame):
    return nodes.groupBy("tree", F.shiftright("place", BLOCK_LEVELS).alias("block"))


def sweep_up(nodes: DataFrame) -> DataFrame:
    """The topmost node of each block, which are the nodes of the next blocks."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        size, digests = table["size"][0].as_py(), table["digest"].to_pylist()
        top = digests[0]
        for _, _, below in block_nodes(digests, levels_above(size)):
            top = joined_digest(below)
        first = table.slice(0, 1)
        return pa.table({
            "tree": first["tree"], "place": [first["place"][0].as_py() >> BLOCK_LEVELS],
            "size": [(size - 1 >> BLOCK_LEVELS) + 1], "digest": [top]})

    return by_block(nodes.select("tree", "place", "size", "digest")).applyInArrow(run, NODES)


def block_proofs(digests: list[str], levels: int, end: list[tuple[str, str]]) -> list[list[tuple[str, str]]]:
    """The proofs of a block's nodes, given the one of its topmost node: the
    sweep up, and then back from the highest label to the lowest."""
    proofs = {(levels, 0): end}
    for level, place, below in reversed(list(block_nodes(digests, levels))):
        proof = proofs.pop((level, place))
        beside = [("", below[1]), (below[0], "")] if len(below) == 2 else [("", "")]
        for i, step in enumerate(beside):
            proofs[level - 1, 2 * place + i] = [step, *proof]
    return [proofs[0, place] for place in range(len(digests))]


def sweep_down(nodes: DataFrame, ends: DataFrame) -> DataFrame:
    """``nodes`` with their ``proof`` and the ``subroot`` and ``root`` above them.

    ``ends`` has the same for the topmost node of each block, by ``tree`` and
    ``place``.  Both meet in the queue of messages to the block."""
    carried = [field for field in nodes.schema.fields if field.name not in ("tree", "place", "size", "digest")]
    messages = ends.select("tree", F.shiftleft("place", BLOCK_LEVELS).alias("place"), "proof", "subroot", "root")

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("is_node", "ascending"), ("place", "ascending")])
        end, table = table.slice(0, 1).to_pylist()[0], table.slice(1)
        digests = table["digest"].to_pylist()
        proofs = block_proofs(digests, levels_above(table["size"][0].as_py()), [(s["before"], s["after"]) for s in end["proof"]])
        steps = [step for proof in proofs for step in proof]
        offsets = [0]
        for proof in proofs:
            offsets.append(offsets[-1] + len(proof))
        sides = [pa.array([step[side] for step in steps], pa.string()) for side in (0, 1)]
        columns = {name: table[name] for name in ("tree", "place", "size", "digest", *[field.name for field in carried])}
        return pa.table(columns | {
            "proof": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(sides, ["before", "after"])),
            "subroot": pa.array([end["subroot"]] * len(digests), pa.string()),
            "root": pa.array([end["root"]] * len(digests), pa.string())})

    queue = nodes.withColumn("is_node", F.lit(1)).unionByName(messages.withColumn("is_node", F.lit(0)), allowMissingColumns=True)
    schema = ", ".join([NODES, *[f"{field.name} {field.dataType.simpleString()}" for field in carried],
                        f"proof {PROOF}, subroot string, root string"])
    return by_block(queue).applyInArrow(run, schema)


def grown(nodes: DataFrame, largest: int) -> list[DataFrame]:
    """The nodes between the blocks, from ``nodes`` up to the tops of all trees,
    the largest of which has ``largest`` leaves."""
    levels = [nodes]
    while largest > 1:
        levels.append(sweep_up(levels[-1]).checkpoint())
        largest = (largest - 1 >> BLOCK_LEVELS) + 1
    return levels


def with_proofs(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The lowest of ``levels`` with proofs, given the ends for the highest."""
    for nodes in reversed(levels[:-1]):
        tops = sweep_down(nodes, tops)
    return tops


def dataset_manifest(docs: DataFrame, received: dict[str, str] | None = None) -> DataFrame:
    """The manifest of ``docs`` (``doc_id``, ``source``, ``lang``, ``n_chars``, ``text``).

    One row per document: ``doc_id``, its ``leaf``, the ``subroot`` of its
    language, the ``root`` of the table, and its ``proof``, from the leaf to the
    root: what comes ``before`` and ``after`` the digest at each step.

    ``received`` names columns that hold a field as it arrived elsewhere, by the
    field's name.  ``received_leaf`` is the digest of the document with those
    values, to be held against the root by ``folded``.

    A null field has a digest of its own, apart from that of an empty one.
    Documents without a language form the first tree.  Rows that repeat a ``doc_id`` are
    leaves of their own, in order of their digests; other columns are ignored; an
    empty table gives an empty result.
    """
    work_root(docs.sparkSession)
    received = received or {}
    unchanged = F.lit(True)
    for name, column in received.items():
        unchanged &= F.col(name).eqNullSafe(F.col(column))
    arrived = F.when(~unchanged, digest_of([F.col(received.get(name, name)) for name in FIELDS]))
    leaves = docs.select(
        F.col("lang").cast("string").alias("lang"), F.col("doc_id").cast("bigint").alias("doc_id"),
        digest_of([F.col(name) for name in FIELDS]).alias("digest"), arrived.alias("received_leaf")).checkpoint()
    leaves = leaves.withColumn("received_leaf", F.coalesce("received_leaf", "digest"))
    numbered = sequential_ids(leaves, ["lang", "doc_id", "digest"], "number", start=0)
    # A language's tree is named by the number of its first leaf.
    languages = numbered.groupBy("lang").agg(F.min("number").alias("tree"), F.count(F.lit(1)).alias("size"))
    languages, count = sized_key_set(languages.withColumnRenamed("lang", "of"))
    if not count:
        return docs.sparkSession.createDataFrame(
            [], f"doc_id bigint, leaf string, received_leaf string, subroot string, root string, proof {PROOF}")
    nodes = numbered.join(languages, F.col("lang").eqNullSafe(F.col("of"))).select(
        "tree", (F.col("number") - F.col("tree")).alias("place"), "size", "digest", "doc_id", "received_leaf").checkpoint()
    levels = grown(nodes, languages.agg(F.max("size")).first()[0])

    subroots = sequential_ids(levels[-1].select(F.col("tree").alias("language"), "digest"), ["language"], "place", start=0)
    subroots = subroots.select(F.lit(0).cast("bigint").alias("tree"), "place", F.lit(count).cast("bigint").alias("size"), "digest", "language")
    above = grown(subroots, count)
    root = above[-1].withColumns({"proof": F.array().cast(PROOF), "subroot": F.lit(None).cast("string"), "root": F.col("digest")})
    ends = with_proofs(above, root).select(
        F.col("language").alias("tree"), F.lit(0).cast("bigint").alias("place"), "proof", F.col("digest").alias("subroot"), "root")
    if len(levels) == 1:  # every document is the only one of its language
        proven = nodes.join(ends, ["tree", "place"])
    else:
        proven = with_proofs(levels, ends)
    return proven.select("doc_id", F.col("digest").alias("leaf"), "received_leaf", "subroot", "root", "proof")


def folded(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` and its ``proof`` lead to."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def verified_documents(docs: DataFrame, received: dict[str, str] | None = None) -> DataFrame:
    """Check every document as it was received against the manifest of ``docs``:
    ``folded_root`` is what its received fields lead to, and ``verified`` whether
    that is the ``root``.  ``proof_sha256`` is the digest of all digests in its proof."""
    listed = F.array_join(F.transform("proof", lambda step: F.concat(step["before"], step["after"])), "")
    checked = dataset_manifest(docs, received).withColumn("folded_root", folded(F.col("received_leaf"), F.col("proof")))
    return checked.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(listed, 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))
