"""Drawing documents that resemble a target text collection.

Features are the runs of one to three words of a text, hashed to ``BUCKETS``
buckets by the CRC-32 of their bytes.  The gain of a bucket is the log ratio of
its smoothed share in the target texts and in the documents; a document's weight
is the sum over its features.  Adding Gumbel noise to the weights and taking the
highest sums draws documents in proportion to their importance, without
replacement.

CRC-32 is linear: the checksum of a string is the XOR of what each byte
contributes at its distance from the end, and of a constant for the length.  So
contributions are looked up for whole batches of texts at once and combined over
the words of each feature.  Features longer than the table are folded block by
block.
"""

from __future__ import annotations

import functools
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.config import work_root
from adpulse.functions.rows import sequential_ids
from adpulse.llm.rows import by_size

BUCKETS = 10_000
LONGEST_RUN = 3
# Distances from the end for which contributions are tabled.
BLOCK = 256
TEXT_BYTES = 2_000_000

# A-Z become a-z; other ASCII characters than letters and digits part words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


@functools.cache
def contributions() -> np.ndarray:
    """``[d + 1, b]``: what byte ``b`` adds to the checksum of a string that
    goes on for ``d`` bytes after it.  Row 0 is for bytes that add nothing."""
    zero = zlib.crc32(b"\0")
    single = np.array([zlib.crc32(bytes([b])) ^ zero for b in range(256)], np.uint32)
    table = np.zeros((BLOCK + 1, 256), np.uint32)
    table[1] = single
    for d in range(1, BLOCK):
        table[d + 1] = single[table[d] & 255] ^ (table[d] >> 8)
    return table


@functools.cache
def length_constants() -> np.ndarray:
    return np.array([zlib.crc32(bytes(n)) for n in range(BLOCK + 1)], np.uint32)


def long_checksum(text: np.ndarray) -> int:
    """The CRC-32 of a string of more than ``BLOCK`` bytes: each block's own
    part is added after moving what came before on by one block."""
    table = contributions()
    padded = np.concatenate([np.zeros(-len(text) % BLOCK, np.uint8), text]).reshape(-1, BLOCK)
    parts = np.bitwise_xor.reduce(table[np.arange(BLOCK, 0, -1), padded], axis=1)
    moved = table[BLOCK:BLOCK - 4:-1].tolist()
    total = 0
    for part in parts.tolist():
        total = part ^ moved[0][total & 255] ^ moved[1][total >> 8 & 255] ^ moved[2][total >> 16 & 255] ^ moved[3][total >> 24]
    return total ^ zlib.crc32(bytes(len(text)))


def feature_checksums(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The checksums of all features, the place of each one's text, and the
    number of words of every text."""
    plain = [(text or "").encode("utf-8", "replace").translate(WORD_BYTES).split() for text in texts]
    words = np.fromiter(map(len, plain), np.int64, len(plain))
    data = np.frombuffer(b" ".join(b" ".join(found) for found in plain if found) + b" ", np.uint8)
    if not words.sum():
        return np.zeros(0, np.uint32), np.zeros(0, np.int64), words
    ends = np.flatnonzero(data == 32).astype(np.int32)
    starts = np.concatenate([np.zeros(1, np.int32), ends[:-1] + 1])
    spans = np.diff(starts, append=len(data))
    owner = np.repeat(np.arange(len(texts)), words)
    table, constants = contributions().ravel(), length_constants()
    places = np.arange(len(data), dtype=np.int32)

    # ``parts[n]``: what each word adds to a feature that ends ``n`` words later.
    parts = []
    for later in range(min(LONGEST_RUN, len(ends))):
        last = np.repeat(np.append(ends[later:], ends[:later]), spans)
        distance = np.clip(last - places, 0, BLOCK)  # a word's own end adds nothing to it
        parts.append(np.bitwise_xor.reduceat(table[distance * 256 + data], starts))
    found, owners = [], []
    for run in range(1, len(parts) + 1):
        first = np.flatnonzero(owner[:len(owner) - run + 1] == owner[run - 1:])
        checksums = functools.reduce(np.bitwise_xor, (parts[run - 1 - i][first + i] for i in range(run)))
        lengths = ends[first + run - 1] - starts[first]
        checksums ^= constants[np.minimum(lengths, BLOCK)]
        for i in np.flatnonzero(lengths > BLOCK):
            checksums[i] = long_checksum(data[starts[first[i]]:ends[first[i] + run - 1]])
        found.append(checksums)
        owners.append(owner[first])
    return np.concatenate(found), np.concatenate(owners), words


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of the ``text`` column fall in each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in by_size(batch.column(0), TEXT_BYTES):
                total += np.bincount(feature_checksums(part.to_pylist())[0] % BUCKETS, minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counted = texts.select(F.col("text").cast("string")).mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in counted.collect():
        counts[bucket] = n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of every bucket's shares, rounded down."""
    all_source, all_target = int(source.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([
        math.floor(1000 * math.log((t + 1) * all_source / ((s + 1) * all_target))) for s, t in zip(source.tolist(), target.tolist())
    ], np.int64)


def with_weights(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` of every document."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for part in by_size(batch.column(1), TEXT_BYTES):
                checksums, owners, words = feature_checksums(part.to_pylist())
                # Sums of whole numbers this small are exact as doubles.
                weights = np.bincount(owners, gains[checksums % BUCKETS], len(part)).astype(np.int64)
                features = np.bincount(owners, minlength=len(part)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[start:start + len(part)], pa.array(words), pa.array(features), pa.array(weights)],
                    ["doc_id", "n_words", "n_features", "weight"])
                start += len(part)

    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return rows.mapInArrow(weigh, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")


def importance_sample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """Draw ``percent`` per cent of the documents with at least ``least_words``
    words, by how much they resemble the texts of ``target``.

    ``docs`` has ``doc_id`` and ``text``, ``target`` has ``text``.  One row per document:
    ``n_features``, ``weight``, ``score`` (the weight with noise drawn from
    ``seed`` and ``doc_id``) and ``rank``: 1, 2, 3, ... for the drawn ones in order
    of their scores, equal scores in order of their ids, and null for all others.
    A null or empty text has no words and a weight of 0.  Rows that repeat a
    ``doc_id`` each take part; other columns are ignored.  An empty target only
    means that frequent features count against a document; empty ``docs`` give an
    empty result.
    """
    work_root(docs.sparkSession)
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((drawn.cast("double") + 0.5) / 4294967296)))
    scored = with_weights(docs, gains).withColumn("score", F.col("weight") + noise).checkpoint()
    enough = scored.where(F.col("n_words") >= least_words)
    draws = enough.count() * percent // 100
    ranked = sequential_ids(enough, [F.desc("score"), F.asc("doc_id")], "rank")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= draws, F.col("rank")))
    others = scored.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("bigint"))
    return ranked.unionByName(others).select("doc_id", "n_features", "weight", "score", "rank")
