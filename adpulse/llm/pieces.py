"""Encoding texts as pieces of a SentencePiece vocabulary, and back.

A text is cut into marked words: the spaces before a word and the word.  No
piece reaches over such a cut, so each distinct word is segmented once per
task, as the SentencePiece library does for a vocabulary learnt by merging pairs.

The merges of a word end in the same last piece as those of the whole text up to
that place, so Viterbi's forward pass keeps the last piece of every prefix instead
of a score.  A piece may follow the last one of an earlier prefix if merging both
together keeps them apart; exactly one piece fits each prefix.  New words are
sorted, which lists the leaves of their trie in depth-first order: from one word
to the next the pass over their common prefix is kept, and only the new branch is
gone through.

A character outside the vocabulary is written as its UTF-8 bytes, so every
text comes back exactly.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.packing import Ragged
from adpulse.llm.rows import slices

MARKED_WORD = re.compile(" +[^ ]*")
# Characters of words, and pairs of pieces, that a worker remembers before it
# starts afresh.
REMEMBERED_CHARS = 4_000_000
REMEMBERED_PAIRS = 1_000_000
TEXT_BYTES = 2_000_000


class Pieces(dict):
    """Marked word to the place of its ids; remembers the words it met."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        self.ids, self.scores, self.bytes = {}, {}, [0] * 256
        self.text: list[bytes] = []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes[int(piece[1:-1], 16)] = i
                self.text.append(bytes([int(piece[1:-1], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                self.text.append(b"")
            else:
                piece = piece.replace("▁", " ")
                self.ids[piece], self.scores[piece] = i, model.get_score(i)
                self.text.append(piece.encode())
        self.longest = max(map(len, self.scores))
        self.apart: dict[tuple[str, str], bool] = {}
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.chars = 0
        self.new: list[str] = []
        self.words = Ragged()

    def __missing__(self, word: str) -> int:
        place = self[word] = len(self)
        self.new.append(word)
        return place

    def merged(self, text: str) -> list[str]:
        """``text`` after all merges, the best-scored pair of neighbours first."""
        parts, score = list(text), self.scores.get
        pairs = [score(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
        while pairs and (top := max(pairs)) > -np.inf:
            at = pairs.index(top)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del pairs[at]
            if at:
                pairs[at - 1] = score(parts[at - 1] + parts[at], -np.inf)
            if at < len(pairs):
                pairs[at] = score(parts[at] + parts[at + 1], -np.inf)
        return parts

    def stay_apart(self, pair: tuple[str, str]) -> bool:
        """Whether merging both pieces' text gives just these two."""
        if len(self.apart) > REMEMBERED_PAIRS:
            self.apart.clear()
        self.apart[pair] = self.merged(pair[0] + pair[1]) == [piece for piece in pair if piece]
        return self.apart[pair]

    def segment(self, words: list[str]) -> Iterator[list[int]]:
        """The ids of each word; ``words`` must be sorted."""
        ids, longest, known = self.ids, self.longest, self.apart.get
        last, before = [""], ""  # the last piece of each prefix
        for word in words:
            shared, most = 0, min(len(word), len(before))
            while shared < most and word[shared] == before[shared]:
                shared += 1
            del last[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                for start in range(end - longest if end > longest else 0, end):
                    piece = word[start:end]
                    if piece in ids:
                        apart = known(pair := (last[start], piece))
                        if apart or apart is None and self.stay_apart(pair):
                            break
                last.append(piece)  # a character outside the vocabulary stays alone
            found, end = [], len(word)
            while end:
                piece = last[end]
                if piece in ids:
                    found.append(ids[piece])
                else:
                    found += [self.bytes[b] for b in reversed(piece.encode("utf-8", "replace"))]
                end -= len(piece)
            before = word
            yield found[::-1]

    def learn(self) -> None:
        self.chars += sum(map(len, self.new))
        order = sorted(range(len(self.new)), key=self.new.__getitem__)
        found: list[list[int]] = [[]] * len(order)
        for place, word_ids in zip(order, self.segment([self.new[i] for i in order])):
            found[place] = word_ids
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        self.words.append(np.fromiter((i for word in found for i in word), np.uint32, int(lengths.sum())), lengths)
        self.new = []

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        if self.chars > REMEMBERED_CHARS:
            self.forget()
        places = []
        for text in texts:
            words = MARKED_WORD.findall(" " + text) if text else []
            places.append(np.fromiter(map(self.__getitem__, words), np.int64, len(words)))
        if self.new:
            self.learn()
        return map(self.words.take, places)

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.text.__getitem__, ids)).decode("utf-8", "replace")[1:]


@functools.cache
def pieces(path: str) -> Pieces:
    """One per Python worker, so that later tasks find the words of earlier ones."""
    return Pieces(path)


def encode_texts(docs: DataFrame, model_path: str, spelt: bool = False) -> DataFrame:
    """``doc_id`` and ``ids``, the piece ids of each text of ``docs``; with
    ``spelt`` also ``text``, what those ids spell.

    The ids are those that the library gives.  ``model_path`` must exist on every
    executor and hold a vocabulary learnt by merging pairs.  A null or empty text
    has no ids.  Repeated rows are encoded alike; other columns are ignored; an
    empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pieces(model_path)
        for batch in slices(batches, 500, TEXT_BYTES):
            ids = list(known.encode(batch.column(1).to_pylist()))
            offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            flat = np.concatenate([np.zeros(0, np.uint32), *ids]).astype(np.int32)
            columns = {"doc_id": batch.column(0), "ids": pa.ListArray.from_arrays(offsets, flat)}
            if spelt:
                columns["text"] = pa.array([known.decode(found.tolist()) for found in ids], pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id bigint, ids array<int>" + ", text string" * spelt
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(run, schema)


def decode_texts(encoded: DataFrame, model_path: str) -> DataFrame:
    """``encoded`` (``doc_id``, ``ids``) with the ``text`` that the ids spell.
    Null or no ids spell an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 500):
            texts = [pieces(model_path).decode(ids) if ids else "" for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id bigint, ids array<int>, text string")
