"""Packing tokenised documents into fixed-size training sequences.

Every task tokenises and packs the documents it reads, so nothing is
shuffled and the work scales with the number of input splits.  A document is
its token ids plus an end-of-text id.  Whole windows of ``capacity`` ids are
cut off its front and become sequences by themselves; what remains waits in
a buffer.  Sequences are filled from the buffer by minimum bin slack: the
longest waiting piece opens a sequence, and a subset-sum table over the
waiting lengths (one bit per reachable fill) finds the multiset of lengths
that ends closest to ``capacity``; backtracking through the table gives the
count of each length.  When no multiset fills a sequence, the next piece is
cut at the gap, so only the last sequence of a task is padded.

Memory is bounded by the buffer (``BUFFERED_IDS`` token ids) plus one batch.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
import string
from collections import defaultdict, deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.rows import ragged_take, slices

# Token ids that wait for a place, per task, before sequences are filled.
BUFFERED_IDS = 4_000_000
# Ids left waiting after a buffer was worked off, so that the next fills
# still choose among many lengths.
RESERVED_IDS = 400_000
# Distinct words whose ids a task remembers before it forgets the rarer ones.  A Python
# worker hardly gives memory back, so what one task takes is missing in all later ones.
REMEMBERED_WORDS = 200_000

PIECES = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, ids binary"
)

ASCII_LOWER = bytes(range(256)).translate(bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode()))
# Punctuation after a letter, where a token always ends.
AFTER_LETTER = re.compile(rb'[,.;:!?)"](?<=[a-z].)')


class Ragged:
    """Rows of token ids, one after another."""

    def __init__(self):
        self.flat, self.starts, self.lengths = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def append(self, flat: np.ndarray, lengths: np.ndarray) -> None:
        self.starts = np.concatenate([self.starts, len(self.flat) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.flat = np.concatenate([self.flat, flat])

    def take(self, places: np.ndarray) -> np.ndarray:
        return ragged_take(self.flat, self.starts[places], self.lengths[places])


class WordIds(dict):
    """Word (bytes without white space) to the place of its ids in ``words``.

    Only for tokenizers that lower-case and never join text across white
    space, or letters with punctuation after them: then a text's ids are the
    ids of its words, one after another, and "that," is two words.
    """

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        [self.comma] = self.tokenizer.encode(",", add_special_tokens=False).ids
        self.new: list[bytes] = []
        self.words = Ragged()
        # How often each word was met; halved when others are forgotten.
        self.uses = np.zeros(0, np.int64)

    def forget(self) -> None:
        """Keep only words met several times, and at most half of what may be
        remembered: most distinct words are rare, most words of a text are not."""
        most = REMEMBERED_WORDS // 2
        least = max(2, int(np.partition(self.uses, -most - 1)[-most - 1]) + 1)
        kept, known = np.flatnonzero(self.uses >= least), list(self)
        known = [known[place] for place in kept.tolist()]
        self.clear()
        self.update(zip(known, range(len(known))))
        words = Ragged()
        words.append(self.words.take(kept), self.words.lengths[kept])
        self.words, self.uses = words, self.uses[kept] // 2

    def __missing__(self, word: bytes) -> int:
        place = self[word] = len(self)
        self.new.append(word)
        return place

    def learn(self) -> None:
        """Tokenise the words met since the last call.

        Words of letters are coded in one call, with commas to tell them apart;
        others might merge with a comma."""
        new = b" ".join(self.new).decode().split(" ")
        letters = np.fromiter(map(str.isalpha, new), bool, len(new))
        [coded] = self.tokenizer.encode_batch_fast(["".join(word + "," for word in new if word.isalpha())], add_special_tokens=False)
        coded = np.array(coded.ids, np.uint32)
        commas = coded == self.comma
        if commas.sum() != letters.sum():  # the tokenizer takes one for something else than letters
            coded, commas, letters = coded[:0], commas[:0], np.zeros(len(new), bool)
        others = [new[place] for place in np.flatnonzero(~letters).tolist()]
        ids = [one.ids for one in self.tokenizer.encode_batch_fast(others, add_special_tokens=False)]
        lengths = np.zeros(len(new), np.int64)
        lengths[letters] = np.diff(np.flatnonzero(commas), prepend=-1) - 1
        lengths[~letters] = np.fromiter(map(len, ids), np.int64, len(ids))
        flat, of_letters = np.zeros(lengths.sum(), np.uint32), np.repeat(letters, lengths)
        flat[of_letters] = coded[~commas]
        flat[~of_letters] = np.fromiter(itertools.chain.from_iterable(ids), np.uint32)
        self.words.append(flat, lengths)
        self.uses = np.concatenate([self.uses, np.zeros(len(new), np.int64)])
        self.new = []

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text; a null text has none."""
        if len(self) > REMEMBERED_WORDS:
            self.forget()
        data = ((text or "").encode("utf-8", "replace").translate(ASCII_LOWER) for text in texts)
        cut = pc.ascii_split_whitespace(pa.array([AFTER_LETTER.sub(rb" \g<0>", text) for text in data], pa.string()))
        words = cut.flatten().dictionary_encode()
        distinct = words.dictionary.cast(pa.binary()).to_pylist()
        places = np.fromiter(map(self.__getitem__, distinct), np.int64, len(distinct))[words.indices.to_numpy()]
        if self.new:
            self.learn()
        self.uses += np.bincount(places, minlength=len(self))
        return map(self.words.take, np.split(places, np.cumsum(pc.list_value_length(cut).to_numpy())[:-1]))


@functools.cache
def load_tokenizer(path: str):
    """One per Python worker.  Words are remembered by each task for itself, as a worker
    that goes on to other work would hold them without need."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def closest_fill(counts: np.ndarray, room: int) -> dict[int, int]:
    """Of the waiting pieces (``counts[length]`` of each length), the part
    whose total comes closest to ``room`` without passing it, as counts per
    length.

    Bit ``s`` of ``reachable`` says whether some part totals ``s``.  Copies of
    a length are added in groups of 1, 2, 4, ... so a length costs a few
    shifts; the table before each group is kept for backtracking.
    """
    mask, reachable, steps = (1 << room + 1) - 1, 1, []
    for length in np.flatnonzero(counts[:room + 1])[::-1].tolist():
        left, group = min(int(counts[length]), room // length), 1
        while left:
            group = min(group, left)
            steps.append((length, group, reachable))
            reachable |= reachable << length * group & mask
            left, group = left - group, group * 2
        if reachable >> room:
            break
    total, taken = reachable.bit_length() - 1, defaultdict(int)
    for length, group, before in reversed(steps):
        if not before >> total & 1:
            total -= length * group
            taken[length] += group
    return taken


class Sequences:
    """Fills sequences from waiting pieces and keeps the finished rows."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.next_id = capacity, first_id
        self.waiting: dict[int, deque] = defaultdict(deque)
        self.counts = np.zeros(capacity + 1, np.int64)
        self.waiting_ids = 0
        self.rows: list[tuple] = []

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        whole = len(ids) // self.capacity * self.capacity
        for start in range(0, whole, self.capacity):
            self.close([(doc_id, start, ids[start:start + self.capacity], len(ids))])
        if whole < len(ids):
            self.wait((doc_id, whole, ids[whole:], len(ids)))

    def wait(self, piece: tuple) -> None:
        self.waiting[len(piece[2])].append(piece)
        self.counts[len(piece[2])] += 1
        self.waiting_ids += len(piece[2])

    def take(self, length: int) -> tuple:
        self.counts[length] -= 1
        self.waiting_ids -= length
        return self.waiting[length].popleft()

    def fill(self, keep: int = 0) -> None:
        """Close sequences until at most ``keep`` ids wait."""
        while self.waiting_ids > keep:
            pieces = [self.take(int(np.flatnonzero(self.counts)[-1]))]
            room = self.capacity - len(pieces[0][2])
            for length, n in closest_fill(self.counts, room).items():
                pieces += [self.take(length) for _ in range(n)]
                room -= length * n
            if room and self.waiting_ids:
                # Every waiting piece is longer than the gap: cut the shortest.
                doc_id, start, ids, doc_tokens = self.take(int(np.flatnonzero(self.counts)[0]))
                pieces.append((doc_id, start, ids[:room], doc_tokens))
                self.wait((doc_id, start + room, ids[room:], doc_tokens))
            self.close(pieces)

    def close(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, doc_tokens in pieces:
            self.rows.append((doc_id, start, len(ids), doc_tokens, self.next_id, offset, ids.astype("<u4").tobytes()))
            offset += len(ids)
        self.next_id += 1

    def finished(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows)) or [()] * 7
        self.rows = []
        return pa.RecordBatch.from_arrays(
            [pa.array(c, pa.int64()) for c in columns[:6]] + [pa.array(columns[6], pa.binary())],
            ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
        )


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 2) -> DataFrame:
    """Pack ``docs`` (``doc_id``, ``text``) into sequences of ``capacity`` ids.

    One row per piece: ``start`` and ``length`` place it in its document of
    ``doc_tokens`` ids (end id included), ``sequence_id`` and ``offset`` in
    its sequence, and ``ids`` holds its token ids as little-endian unsigned
    32-bit integers.  Each id of each document lies in exactly one piece.

    ``tokenizer_path`` must exist on every executor and name a tokenizer that
    ignores ASCII case and drops white space.  A null or empty text is one
    end id.  Repeated rows are packed as often as they come; other columns
    are ignored; an empty table gives an empty result.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds(tokenizer_path)
        sequences = Sequences(capacity, TaskContext.get().partitionId() << 33)
        end = np.array([end_id], np.uint32)
        for batch in slices(batches):
            for part in slices([batch], 250):
                for doc_id, ids in zip(part.column(0).to_pylist(), words.encode(part.column(1).to_pylist())):
                    sequences.add(doc_id, np.concatenate([ids, end]))
            if sequences.waiting_ids > BUFFERED_IDS:
                sequences.fill(RESERVED_IDS)
            yield sequences.finished()
        sequences.fill()
        yield sequences.finished()

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(pack, PIECES)
