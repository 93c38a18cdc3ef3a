"""How many tokens texts have, without keeping the tokens.

An Arrow function hands texts to the tokenizer in batches and returns only
lengths.  Texts are cut at safe boundaries first: before a single space that
stands between two other characters.  No token reaches over such a place, so the
lengths of the pieces add up to that of the text, however long it is, and a piece
that comes again is not encoded again.  Texts are read, and new pieces encoded,
in batches of about equal size in bytes, which bounds the memory of a task
whatever the lengths of the texts.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from adpulse.llm.rows import by_size

SAFE_BOUNDARY = re.compile(r"(?<=\S)(?= \S)")
# Text read, and pieces encoded, at a time.
TEXT_BYTES = 4_000_000
BATCH_CHARS = 200_000
# Pieces whose length in tokens a worker remembers before it starts afresh,
# none of them longer than this.
REMEMBERED_PIECES = 500_000
LONGEST_REMEMBERED = 64


class TokenLengths:
    """Counts tokens and remembers the lengths of short pieces."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, int] = {}

    def encoded_lengths(self, pieces: list[str]) -> Iterator[int]:
        batch, size = [], 0
        for piece in pieces:
            if batch and size + len(piece) > BATCH_CHARS:
                yield from map(len, self.tokenizer.encode_batch_fast(batch, add_special_tokens=False))
                batch, size = [], 0
            batch.append(piece)
            size += len(piece)
        yield from map(len, self.tokenizer.encode_batch_fast(batch, add_special_tokens=False))

    def count(self, texts: list[str | None]) -> list[int]:
        if len(self.known) > REMEMBERED_PIECES:
            self.known.clear()
        cut = [SAFE_BOUNDARY.split(text) if text else [] for text in texts]
        new = list(set().union(*cut).difference(self.known))
        if new:
            self.known.update(zip(new, self.encoded_lengths(new)))
        counts = [sum(map(self.known.__getitem__, pieces)) for pieces in cut]
        for piece in new:
            if len(piece) > LONGEST_REMEMBERED:
                del self.known[piece]
        return counts


@functools.cache
def token_lengths(path: str) -> TokenLengths:
    """One per Python worker, so that later tasks know the pieces of earlier ones."""
    return TokenLengths(path)


def token_count(text: Column, tokenizer_path: str) -> Column:
    """The number of tokens of each ``text``, as bigint.

    It is the length of what the ``tokenizers`` library gives for the whole text,
    without added special tokens, truncation or padding; a special token's string
    inside a text counts as that token.  ``tokenizer_path`` names the library's
    JSON file, which every executor must have; its tokens may start with a space
    but not hold one elsewhere.  A null or empty text has no tokens.
    """

    @F.arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lengths = token_lengths(tokenizer_path)
        for texts in batches:
            yield pa.array([n for part in by_size(texts, TEXT_BYTES) for n in lengths.count(part.to_pylist())], pa.int64())

    return count(text.cast("string"))
