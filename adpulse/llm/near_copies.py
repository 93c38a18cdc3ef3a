"""Near-duplicate documents by MinHash and an inverted index of signatures.

1. Every text becomes a set of word shingles and a signature: the smallest
   hash of the set under each of ``COORDINATES`` functions.  Documents with
   equal sets are represented by the one with the smallest id from here on,
   so a group of copies, however large, is indexed once.
2. Representatives are posted under each (coordinate, value).  Two texts of
   the wanted similarity agree on at least ``AGREEING`` coordinates but for
   a chance below one in ten thousand.  Values that only one document has
   can't agree with anything: a document with fewer than ``AGREEING`` others
   is skipped.  Of the rest only a prefix is searched, the rarest values, long enough
   that two lists agreeing on ``AGREEING`` values must meet within it.
3. Documents that meet are compared by merging their posted values, and
   confirmed on their full shingle sets.  First each document is tried with
   the most central one it meets, and linked documents are joined into
   components.  After that only documents of different components are still
   compared, and only if their sets can be similar enough: they must share one
   of their rarest shingles, and their parities, short summaries of the sets,
   must not differ in more places than the sets may.  So a large group
   of near copies doesn't yield all its pairs, and no link between
   components is lost.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.config import work_root
from adpulse.llm.components import connected_components
from adpulse.llm.packing import ASCII_LOWER
from adpulse.llm.rows import slices

# Bytes of text hashed at a time.  The arrays for it take some fifty times as much.
TEXT_BYTES = 500_000

COORDINATES = 32
AGREEING = 15
# Words of 64 bits in a set's parity.  This many tell sets of up to some 1,500
# shingles apart; larger ones are compared more often than needed.
PARITY_WORDS = 16

PROFILES = "doc_id bigint, n_shingles bigint, set_key binary, signature array<bigint>"
SHINGLES = "doc_id bigint, n bigint, shingles binary, parity array<bigint>"


@functools.cache
def byte_codes() -> np.ndarray:
    return np.random.default_rng(11).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


@functools.cache
def functions() -> tuple[np.ndarray, np.ndarray]:
    """Multipliers (odd) and offsets of the signature's hash functions."""
    drawn = np.random.default_rng(12).integers(0, 1 << 63, (2, COORDINATES), np.uint64)
    return drawn[0] | np.uint64(1), drawn[1]


@functools.lru_cache(1)
def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd base modulo 2**64, and their inverses."""
    base = 0x9E3779B97F4A7C15
    return tuple(np.cumprod(np.full(n, b, np.uint64)) for b in (base, pow(base, -1, 1 << 64)))


def mixed(h: np.ndarray) -> np.ndarray:
    for multiplier in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        h = (h ^ (h >> np.uint64(33))) * np.uint64(multiplier)
    return h ^ (h >> np.uint64(33))


def shingle_sets(texts: list[str | None], words: int) -> list[np.ndarray]:
    """The sorted 64-bit hashes of each text's distinct word shingles.

    Only A-Z are lower-cased and only ASCII white space parts words.  A text
    with fewer than ``words`` words is one shingle; one without any has none.
    """
    plain = [b" ".join((t or "").encode("utf-8", "replace").translate(ASCII_LOWER).split()) for t in texts]
    data = np.frombuffer(b"\n".join(plain) + b"\n", np.uint8)
    up, down = powers(1 << int(len(data)).bit_length())
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(byte_codes()[data] * up[:len(data)])])
    ends = np.flatnonzero((data == 32) | (data == 10))
    starts = np.concatenate([[0], ends[:-1] + 1])
    sets, first = [], 0
    for text, last in zip(plain, np.flatnonzero(data[ends] == 10) + 1):
        n = last - first
        a = starts[first:max(first + 1, last - words + 1)]
        b = ends[min(first + words, last) - 1:last]
        first = last
        sets.append(np.unique(mixed((sums[b] - sums[a]) * down[a])) if text and n else np.zeros(0, np.uint64))
    return sets


def parities(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``PARITY_WORDS`` integers per set.  Every bit tells whether an odd
    number of the set's hashes fall on it, so what two sets share cancels out:
    their rows differ in at most as many bits as there are hashes in only one of them."""
    bits = PARITY_WORDS * 64
    places = np.concatenate([np.zeros(0, np.uint64), *sets]) % np.uint64(bits)
    rows = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    counts = np.bincount(rows * bits + places.astype(np.int64), minlength=len(sets) * bits)
    return np.packbits(counts % 2 == 1).view(np.int64).reshape(-1, PARITY_WORDS)


def profile(docs: DataFrame, words: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        multipliers, offsets = functions()
        for batch in slices(batches, 500, TEXT_BYTES):
            sets = shingle_sets(batch.column(1).to_pylist(), words)
            filled = [s for s in sets if len(s)]
            signatures = np.zeros((len(filled), COORDINATES), np.uint64)
            if filled:
                hashes = np.concatenate(filled)
                firsts = np.cumsum([0, *map(len, filled[:-1])])
                for i in range(COORDINATES):
                    signatures[:, i] = np.minimum.reduceat(hashes * multipliers[i] + offsets[i], firsts)
            lists = iter(signatures.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, sets), pa.int64()),
                 pa.array([hashlib.blake2b(s, digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                 pa.array([next(lists) if len(s) else None for s in sets], pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_key", "signature"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(run, PROFILES)


def with_shingles(docs: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """The full shingle sets of the documents in ``ids``, with their parities."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 500, TEXT_BYTES):
            sets = shingle_sets(batch.column(1).to_pylist(), words)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, sets), pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary()),
                 pa.array(list(parities(sets)), pa.list_(pa.int64()))],
                ["doc_id", "n", "shingles", "parity"])

    wanted = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).join(ids, "doc_id", "left_semi")
    return wanted.mapInArrow(run, SHINGLES)


def index(representatives: DataFrame) -> DataFrame:
    """Documents that share enough signature values with others: ``doc_id``,
    ``posted`` (those values, rarest first) and ``central``, which is highest
    for the text that a group of near copies was made from, as every change
    puts a rare value in place of one that the group shares."""
    postings = representatives.select("doc_id", F.posexplode("signature")).select("doc_id", F.xxhash64("pos", "col").alias("key"))
    shared = postings.groupBy("key").agg(F.count(F.lit(1)).alias("docs")).where("docs > 1")
    return (
        postings.join(shared, "key").groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("docs", "key"))).alias("posted"))
        .where(F.size("posted") >= AGREEING)
        .select("doc_id", F.transform("posted", lambda p: p["key"]).alias("posted"),
                F.aggregate("posted", F.lit(0.0), lambda total, p: total + F.log(p["docs"])).alias("central"))
    )


def agreeing(pairs: DataFrame, indexed: DataFrame) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) that agree on enough values, with how many."""
    sides = [indexed.select(F.col("doc_id").alias(x), F.col("posted").alias(f"{x}_posted")) for x in "ab"]
    merged = F.size(F.array_intersect("a_posted", "b_posted")).alias("agree")
    return pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", merged).where(F.col("agree") >= AGREEING)


def listed_shingles(sets: DataFrame) -> DataFrame:
    """``doc_id``, ``n`` and ``shingle`` of every member of the ``sets``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 500):
            found = [np.frombuffer(s, np.int64) for s in batch.column(2).to_pylist()]
            repeats = list(map(len, found))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(column.to_numpy(), repeats)) for column in batch.columns[:2]]
                + [pa.array(np.concatenate([np.zeros(0, np.int64), *found]))], ["doc_id", "n", "shingle"])

    return sets.select("doc_id", "n", "shingles").mapInArrow(run, "doc_id bigint, n bigint, shingle bigint")


def own_shingles(sets: DataFrame) -> DataFrame:
    """``doc_id`` and ``own``, how many of its shingles no other document has,
    where there are any."""
    listed = listed_shingles(sets).drop("n")
    alone = listed.groupBy("shingle").agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last")).where("doc_id = last")
    return alone.groupBy("doc_id").agg(F.count(F.lit(1)).alias("own"))


def rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """The shingles by which a document must meet any other that is similar
    enough: ``doc_id``, ``key`` and ``nth``, its place among the document's
    shingles in order of how few of the ``sets`` have them.

    Of two sets in one order, the first common member has all the others behind
    it in both.  So it comes early in both if they have much in common, and what
    a whole group shares comes late."""
    listed = listed_shingles(sets)
    shared = listed.groupBy("shingle").agg(F.count(F.lit(1)).alias("docs")).where("docs > 1")
    of_doc = Window.partitionBy("doc_id")
    # Those that no other document has come first.
    nth = F.row_number().over(of_doc.orderBy("docs", "shingle")) + F.col("n") - F.count(F.lit(1)).over(of_doc)
    placed = listed.join(shared, "shingle").select("doc_id", "n", F.col("shingle").alias("key"), nth.alias("nth"))
    return placed.where(F.expr(f"100 * (n - nth + 1) >= {percent} * n")).drop("n")


def compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) with the sizes of both sets (``a_n``,
    ``b_n``) and of what they have in ``common``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1_000):
            common = []
            for x, y in zip(batch.column(4).to_pylist(), batch.column(5).to_pylist()):
                both = np.sort(np.concatenate([np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)]))
                common.append(int((both[1:] == both[:-1]).sum()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(common, pa.int64())], ["a", "b", "a_n", "b_n", "common"])

    sides = [sets.select(F.col("doc_id").alias(x), F.col("n").alias(f"{x}_n"), F.col("shingles").alias(f"{x}_set")) for x in "ab"]
    both = pairs.select("a", "b").join(sides[0], "a").join(sides[1], "b").select("a", "b", "a_n", "b_n", "a_set", "b_set")
    return both.mapInArrow(run, "a bigint, b bigint, a_n bigint, b_n bigint, common bigint")


def between_parts(placed: DataFrame) -> DataFrame:
    """The rows of ``placed`` under a ``key`` that documents of more than one
    ``part`` have, with the ``main`` part, which has the most of them."""
    counts = placed.groupBy("key", "part").agg(F.count(F.lit(1)).alias("members")).groupBy("key").agg(
        F.max_by("part", F.struct("members", "part")).alias("main"), F.count(F.lit(1)).alias("parts"))
    return placed.join(counts.where("parts > 1").select("key", "main"), "key")


def near_copy_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group the documents (``doc_id``, ``text``) whose sets of ``words``-word
    shingles have ``percent`` per cent of their union in common.

    One row per document: ``n_shingles``, ``component_id`` (the smallest
    ``doc_id`` that links lead to, its own included) and ``kept`` (whether that is
    the document itself).  Links may pass through several documents.  A text
    that is null or has no word is linked with nothing.  Rows that repeat a
    ``doc_id`` with the same text are returned as often as they come; other
    columns are ignored; an empty table gives an empty result.
    """
    work_root(docs.sparkSession)
    profiles = profile(docs, words).checkpoint()
    groups = profiles.where("n_shingles > 0").groupBy("set_key").agg(F.min_by(F.struct("doc_id", "signature"), "doc_id").alias("first"))
    groups = groups.select("set_key", "first.*").checkpoint()
    indexed = index(groups).checkpoint()
    sets = with_shingles(docs, indexed.select("doc_id"), words).checkpoint()
    similar = F.expr(f"100 * common >= {percent} * (a_n + b_n - common)")
    prefixes = indexed.select("doc_id", "central", F.explode(F.slice("posted", F.lit(1), F.size("posted") - AGREEING + 1)).alias("key"))

    # Each document with the most central one among those it meets.
    leaders = prefixes.groupBy("key").agg(F.max(F.struct("central", F.col("doc_id").alias("a"))).alias("leader"))
    met = prefixes.join(leaders, "key").select("leader.*", F.col("doc_id").alias("b")).where("a <> b").distinct()
    tried = agreeing(met.select("a", "b"), indexed).join(met, ["a", "b"])
    tried = compared(tried.groupBy("b").agg(F.max(F.struct("central", "a"))["a"].alias("a")), sets).checkpoint()
    links = tried.where(similar).select("a", "b")

    # Documents that meet but are in different components so far.  One with too many
    # shingles that no other has is linked with nothing.
    linkable = (
        sets.select("doc_id", "n", "parity").join(own_shingles(sets), "doc_id", "left")
        .where(F.expr(f"100 * coalesce(own, 0) <= {100 - percent} * n")).drop("own")
    )
    joined = connected_components(links).withColumnRenamed("id", "doc_id")
    parts = linkable.join(joined, "doc_id", "left").withColumn("part", F.coalesce("component", "doc_id")).drop("component").checkpoint()
    meeting = between_parts(prefixes.select("key", "doc_id").join(parts.select("doc_id", "part"), "doc_id")).select("doc_id").distinct().checkpoint()

    # They must also meet in a rare shingle.  Per shingle, those outside its
    # largest component are compared with all others.
    rare = rare_shingles(sets.join(meeting, "doc_id", "left_semi"), percent)
    placed = between_parts(rare.join(parts, "doc_id")).checkpoint()
    outside = placed.where("part <> main").select("key", *[F.col(c).alias(f"o_{c}") for c in placed.columns if c != "key"])
    differing = " + ".join(f"bit_count(parity[{i}] ^ o_parity[{i}])" for i in range(PARITY_WORDS))
    possible = F.expr(
        f"{100 + percent} * least(n - nth + 1, o_n - o_nth + 1) >= {percent} * (n + o_n)"
        f" and {100 + percent} * ({differing}) <= {100 - percent} * (n + o_n)")
    pairs = (
        placed.join(outside, (placed["key"] == outside["key"]) & (F.col("part") != F.col("o_part"))
                    & ((F.col("part") == F.col("main")) | (F.col("doc_id") < F.col("o_doc_id"))) & possible)
        .select(F.least("o_doc_id", "doc_id").alias("a"), F.greatest("o_doc_id", "doc_id").alias("b")).distinct()
    )
    more = compared(pairs, sets).where(similar).select("a", "b")
    joined = connected_components(links.union(more)).select(F.col("id").alias("doc_id"), "component")

    groups = groups.join(joined, "doc_id", "left").select("set_key", F.coalesce("component", "doc_id").alias("component_id"))
    return (
        profiles.join(groups, "set_key", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )
