"""Removing passages that an earlier document already holds.

A byte goes when a string of ``LENGTH`` bytes covering it also starts in a
document with a smaller id.  Ordering every suffix of the corpus would move
``LENGTH`` bytes per byte of text, so only suffixes that can have a partner
are ordered:

1. Every string of ``LENGTH`` bytes has an anchor, the ``GRAM``-byte string
   in it with the smallest hash.  Equal strings have equal anchors.  Anchors
   (about one per sixteen bytes) are gathered by hash, and those of one
   document only are dropped.
2. A text that equals an earlier document's goes whole, and what it holds is
   found in that document anyway, so it takes no further part.  Each other
   document sends the text around its shared anchors to the place of their
   hash.  There the suffixes are sorted deep-shallow: a multikey sort
   by words to ``SHALLOW`` words, then a blind trie for suffixes still tied,
   which looks only at words where the members of a group branch.  Suffixes
   that stay together for ``LENGTH`` bytes are equal strings; all but those
   of the smallest document id are marked.
3. Each document drops the bytes that its marked strings cover.

Hashes only choose what is compared; strings are compared byte by byte.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.config import work_root
from adpulse.llm.near_copies import byte_codes, mixed, powers
from adpulse.llm.rows import ragged_take, slices

LENGTH = 50
GRAM = 20
WINDOW = LENGTH - GRAM + 1
# Bytes around an anchor that its strings can reach, padded to whole words.
REACH = 88
SHALLOW = 2
# Text whose anchors are gathered in one place, and text whose repeated parts
# are compared in one place, in bytes.
GATHERED = 12_000_000
COMPARED = 2_000_000
# Tasks that share the places of a large corpus.
MOST_TASKS = 20_000
# Text that is searched at once, in bytes.  The arrays for it take some eighty times as
# much, and a Python worker hardly gives memory back to what runs beside it.
SEARCHED = 400_000
# Text from which marked bytes are dropped at once.
CUT = 4_000_000
# Anchors, and anchors with the text around them, that a task sends at once.
SENT = 400_000
SENT_AROUND = 150_000
# Marks a text that is removed whole.
WHOLE = b""


def sliding(values: np.ndarray, pick: np.ufunc) -> np.ndarray:
    """``pick`` over every ``WINDOW`` consecutive values."""
    width = 1
    while 2 * width <= WINDOW:
        values = pick(values[:-width], values[width:])
        width *= 2
    rest = WINDOW - width
    return pick(values[:len(values) - rest], values[rest:]) if rest else values


def lower_half(hashes: np.ndarray) -> np.ndarray:
    return hashes.astype(np.uint32).view(np.int32)


class Texts:
    """Several texts as one array of bytes, with the anchors of each."""

    def __init__(self, doc_ids: list[int], texts: list[bytes]):
        self.ids = np.array(doc_ids, np.int64)
        self.sizes = np.array([len(t) for t in texts], np.int64)
        self.ends = np.cumsum(self.sizes)
        self.data = np.frombuffer(b"".join(texts) + bytes(REACH), np.uint8)
        n = len(self.data)
        up, down = powers(1 << n.bit_length())
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(byte_codes()[self.data] * up[:n])])
        self.hashes = mixed((sums[GRAM:] - sums[:-GRAM]) * down[:n + 1 - GRAM]) | np.uint64(1)
        # The smallest hash of the string that starts at each byte, or 0
        # where a text ends before the string does.
        self.least = sliding(self.hashes, np.minimum)
        inside = np.zeros(n + 1, np.int8)
        long = self.sizes >= LENGTH
        np.add.at(inside, (self.ends - self.sizes)[long], 1)
        np.add.at(inside, self.ends[long] - LENGTH + 1, -1)
        self.least[np.cumsum(inside[:len(self.least)], dtype=np.int8) == 0] = 0
        largest = sliding(np.concatenate([np.zeros(WINDOW - 1, np.uint64), self.least]), np.maximum)
        self.anchors = np.flatnonzero(largest == self.hashes[:len(largest)])
        self.texts = np.searchsorted(self.ends, self.anchors, "right")


def text_batches(batches: Iterator[pa.RecordBatch], more: int = 0) -> Iterator[tuple[Texts, list[list]]]:
    """Searchable texts of bounded size, with ``more`` further columns."""
    for batch in slices(batches, size=SEARCHED):
        columns = [column.to_pylist() for column in batch.columns[:2 + more]]
        columns[1] = [(t or "").encode("utf-8", "replace") for t in columns[1]]
        first = size = 0
        for i, text in enumerate(columns[1]):
            size += len(text)
            if size >= SEARCHED or i + 1 == len(columns[1]):
                part = [c[first:i + 1] for c in columns]
                yield Texts(part[0], part[1]), part
                first, size = i + 1, 0


def as_binary(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """``values`` cut at ``starts`` into binary cells."""
    offsets = np.append(starts, len(values)).astype(np.int64) * values.itemsize * (values.shape[1] if values.ndim > 1 else 1)
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(starts), [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(np.ascontiguousarray(values).tobytes())]
    ).cast(pa.binary())


def dealt(found: Iterator[dict[str, np.ndarray]], places: int, most: int) -> Iterator[pa.RecordBatch]:
    """What was ``found``, ``most`` items at a time, in one row for each place
    that the items' hashes choose."""
    waiting: list[dict[str, np.ndarray]] = []
    for more in itertools.chain(found, [None]):
        if more:
            waiting.append(more)
        if waiting and (more is None or sum(len(x["hashes"]) for x in waiting) >= most):
            yield by_place(places, **{name: np.concatenate([x[name] for x in waiting]) for name in waiting[0]})
            waiting = []


def by_place(places: int, hashes: np.ndarray, **values: np.ndarray) -> pa.RecordBatch:
    # The upper half of a hash chooses its place.  In one place, which holds a
    # bounded share of the text, the lower half tells anchors apart.
    place = ((hashes >> np.uint64(32)) % np.uint64(places)).astype(np.int64)
    order = np.argsort(place, kind="stable")
    found, starts = np.unique(place[order], return_index=True)
    return pa.RecordBatch.from_arrays(
        [pa.array(found, pa.int64()), *[as_binary(v[order], starts) for v in values.values()]], ["place", *values])


def by_document(doc_ids: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(doc_ids, kind="stable")
    found, starts = np.unique(doc_ids[order], return_index=True)
    return pa.RecordBatch.from_arrays([pa.array(found), as_binary(values[order], starts)], ["doc_id", "found"])


def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[list[list[bytes]]]:
    """All cells of one place at a time, from batches sorted by place."""
    rows = itertools.chain.from_iterable(zip(*[c.to_pylist() for c in b.columns]) for b in batches)
    for _, group in itertools.groupby(rows, key=lambda row: row[0]):
        yield list(zip(*group))[1:]


def joined(cells: list[bytes], kind: type = np.int64) -> np.ndarray:
    return np.frombuffer(b"".join(cells), kind)


def equal_strings(words: np.ndarray) -> np.ndarray:
    """A number per row of ``words`` (big-endian, as rows of whole words);
    equal rows, and only they, get the same."""
    order = np.lexsort(words[:, SHALLOW - 1::-1].T)
    shallow = words[order, :SHALLOW]
    group = np.concatenate([[0], np.cumsum((shallow[1:] != shallow[:-1]).any(1))])
    # Blind trie: groups of several rows branch at their first word that differs.
    for depth in range(SHALLOW, words.shape[1]):
        word = words[order, depth]
        same = group[1:] == group[:-1]
        if not (same & (word[1:] != word[:-1])).any():
            continue
        branching = np.unique(group[1:][same & (word[1:] != word[:-1])])
        at = np.flatnonzero(np.isin(group, branching))
        at_order = np.lexsort((word[at], group[at]))
        order[at] = order[at][at_order]
        word = words[order, depth]
        group = np.concatenate([[0], np.cumsum((group[1:] != group[:-1]) | (word[1:] != word[:-1]))])
    numbers = np.empty(len(words), np.int64)
    numbers[order] = group
    return numbers


def repeated_ranges(doc_ids: np.ndarray, around: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where strings around the anchors begin that an earlier document holds.

    A row of ``around`` is the text around an anchor, in which only strings
    with that anchor are left, then how far before the anchor the first and
    the last of them start.  Returns rows with the first and the last such
    start of a run, as distances before the anchor.
    """
    _, one, copies = np.unique(equal_strings(around.view(">u8")), return_index=True, return_inverse=True)
    least = np.full(len(one), np.iinfo(np.int64).max)
    np.minimum.at(least, copies, doc_ids)
    first, last = around[one, -2].astype(np.int64), around[one, -1].astype(np.int64)
    # Equal rows have all their strings in common: later documents repeat
    # every one, and one row stands for the earliest document's.
    later = np.flatnonzero(doc_ids > least[copies])

    counts = first - last + 1
    row = np.repeat(np.arange(len(one)), counts)
    before = np.repeat(first + np.cumsum(counts) - counts, counts) - np.arange(len(row))
    places = one[row] * REACH + WINDOW - 1 - before
    strings = np.zeros((len(row), -(-LENGTH // 8) * 8), np.uint8)
    strings[:, :LENGTH] = np.lib.stride_tricks.sliding_window_view(around.ravel(), LENGTH)[places]
    groups = equal_strings(strings.view(">u8"))
    least_string = np.full(len(row), np.iinfo(np.int64).max)
    np.minimum.at(least_string, groups, least[row])
    row, before = (x[least_string[groups] < least[row]] for x in (row, before))
    # The same for each row of the earliest document (it may have several).
    earliest = np.flatnonzero(doc_ids == least[copies])
    earliest = earliest[np.argsort(copies[earliest], kind="stable")]
    begins, ends = (np.searchsorted(row, copies[earliest], side) for side in ("left", "right"))
    rows = np.repeat(earliest, ends - begins)
    single = ragged_take(before, begins, ends - begins)
    return (
        np.concatenate([later, rows]), np.concatenate([first[copies[later]], single]),
        np.concatenate([last[copies[later]], single]),
    )


def later_copies(texts: DataFrame) -> DataFrame:
    """Ids of the texts of at least ``LENGTH`` bytes that equal one with a
    smaller id.  Only ids and digests are shuffled, and a group of copies is
    reduced to its smallest id before it meets its members."""
    digests = texts.where(F.octet_length("text") >= LENGTH).select("doc_id", F.sha2("text", 256).alias("digest"))
    firsts = digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    return digests.join(firsts, "digest").where("doc_id > first").select("doc_id").distinct()


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) without what earlier documents hold.

    One row per document, besides its other columns: ``n_bytes`` of its text
    in UTF-8, ``n_removed``, ``n_spans`` (maximal runs of removed bytes) and
    ``kept``, the other bytes in order.  Strings are compared in the texts as
    given, not in what is left of them, and never across two documents.  A
    null text counts as empty and stays so; of equal texts the one with the
    smallest ``doc_id`` stays.  Rows that repeat a ``doc_id`` do not count as
    earlier than each other.  An empty table gives an empty result.
    """
    work_root(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    copies = later_copies(texts).checkpoint()
    places, compared = (max(16, -(-size // each)) for each in (GATHERED, COMPARED))

    def send_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for_each = ((f, f.hashes[f.anchors]) for f, _ in text_batches(batches))
        yield from dealt((dict(hashes=h, lower=lower_half(h), docs=f.ids[f.texts]) for f, h in for_each), places, SENT)

    def share_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, doc_ids in gathered(batches):
            hashes, doc_ids = joined(hashes, np.int32), joined(doc_ids)
            order = np.argsort(hashes)
            hashes, doc_ids = hashes[order], doc_ids[order]
            starts = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))[:len(hashes)]
            several = np.minimum.reduceat(doc_ids, starts) != np.maximum.reduceat(doc_ids, starts)
            shared = np.repeat(several, np.diff(np.append(starts, len(hashes))))
            # One row each: in a large corpus hardly two anchors of a document
            # meet in one place, so gathering them here would save nothing.
            yield pa.RecordBatch.from_arrays([pa.array(doc_ids[shared]), pa.array(hashes[shared])], ["doc_id", "anchor"])

    def send_around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from dealt(find_around(batches), compared, SENT_AROUND)

    def find_around(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
        with_shared = (batch.filter(batch.column(2).is_valid()) for batch in batches)
        for found, (_, _, shared) in text_batches(with_shared, more=1):
            wanted = np.unique(np.fromiter(itertools.chain.from_iterable(shared), np.int32))
            anchors = found.anchors[np.isin(lower_half(found.hashes[found.anchors]), wanted)]
            texts = np.searchsorted(found.ends, anchors, "right")
            # Strings with this anchor start at most WINDOW - 1 bytes before it.
            back = np.arange(WINDOW - 1, -1, -1)
            at = anchors[:, None] - back
            own = (found.least[np.maximum(at, 0)] == found.hashes[anchors][:, None]) & (at >= 0)
            first, last = back[own.argmax(1)], back[WINDOW - 1 - own[:, ::-1].argmax(1)]
            i = np.arange(REACH, dtype=np.int8)
            around = found.data[np.maximum(anchors[:, None] - WINDOW + 1 + i, 0)]
            around *= (i >= (WINDOW - 1 - first)[:, None]) & (i < (WINDOW - 1 - last + LENGTH)[:, None])
            around[:, -2], around[:, -1] = first, last
            starts = (anchors - (found.ends - found.sizes)[texts]).astype(np.int32)
            yield dict(hashes=found.hashes[anchors], docs=found.ids[texts], starts=starts, around=around)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, starts, around in gathered(batches):
            doc_ids, starts = joined(doc_ids), joined(starts, np.int32)
            rows, first, last = repeated_ranges(doc_ids, joined(around, np.uint8).reshape(-1, REACH))
            ranges = np.stack([starts[rows] - first, starts[rows] - last + LENGTH], 1).astype(np.int32)
            yield by_document(doc_ids[rows], ranges)

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=CUT):
            rows = []
            for text, marked in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
                edges = np.zeros(len(data) + 1, np.int64)
                if marked and WHOLE in marked:
                    edges[0] = 1
                elif marked:
                    ranges = joined(marked, np.int32).reshape(-1, 2)
                    np.add.at(edges, ranges[:, 0], 1)
                    np.add.at(edges, ranges[:, 1], -1)
                gone = np.cumsum(edges[:-1]) > 0
                spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                rows.append((len(data), int(gone.sum()), spans, data[~gone].tobytes()))
            columns = list(zip(*rows)) or [()] * 4
            passed = [batch.column(i) for i in range(2, batch.num_columns)]
            types = [pa.int64()] * 3 + [pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [*passed, *[pa.array(c, t) for c, t in zip(columns, types)]],
                [*batch.schema.names[2:], "n_bytes", "n_removed", "n_spans", "kept"])

    def place_by_place(sent: DataFrame) -> DataFrame:
        return sent.repartition(min(places, MOST_TASKS), "place").sortWithinPartitions("place")

    anchors = texts.mapInArrow(send_anchors, "place bigint, lower binary, docs binary")
    shared = place_by_place(anchors).mapInArrow(share_anchors, "doc_id bigint, anchor int").groupBy("doc_id").agg(F.collect_list("anchor").alias("_shared")).checkpoint()
    originals = shared.join(copies, "doc_id", "left_anti")

    # Both joins below take the same columns of the documents and keep every
    # row, so Spark shuffles the texts once and reads that shuffle twice.
    others = [c for c in docs.columns if c not in ("text", "n_bytes", "n_removed", "n_spans", "kept")]
    more = [c for c in others if c != "doc_id"]
    whole = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("_text"), *more)
    around = whole.join(originals, "doc_id", "left").select("doc_id", "_text", "_shared", *more).mapInArrow(
        send_around, "place bigint, docs binary, starts binary, around binary")
    marked = place_by_place(around).mapInArrow(mark, "doc_id bigint, found binary").groupBy("doc_id").agg(F.collect_list("found").alias("_marked"))
    marked = marked.unionByName(copies.withColumn("_marked", F.array(F.lit(WHOLE))))
    whole = whole.join(marked, "doc_id", "left").select("_text", "_marked", *others)
    schema = ", ".join([*[f"`{c}` {t}" for c, t in whole.dtypes[2:]], "n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"])
    return whole.mapInArrow(drop, schema)
