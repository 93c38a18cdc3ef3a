"""Quality rules that clean documents line by line before judging them.

Each line is tested by itself: for navigation (menus and link lists), for
boilerplate notices, for punctuation and symbols that prose does not have,
and for repeating an earlier line.  Failing lines are removed, and a
document that loses more than ``MOST_LOST`` of its characters is rejected.
Texts are handled whole and one at a time inside Arrow batches; nothing is
shuffled.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.rows import slices

# Rejected above this share of characters lost to line rules.
MOST_LOST = 0.5
# Fewest words of a document; most of its words, in percent, that may lie in
# three-word windows found twice or more.
FEWEST_WORDS = 50
MOST_REPEATED_PERCENT = 50

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\r\x0b\f"
NOTICE = re.compile(
    r"\b(?:all rights reserved\b|terms (?:of (?:use|service)|and conditions)\b|privacy policy\b|cookies?\b|enable javascript\b"
    r"|lorem ipsum\b|licen[sc]ed under\b|permission is hereby granted\b|copyright (?:\(c\)|©|\d)|subscribe to our\b"
    r"|click here\b|sign up\b|log ?in to\b|share (?:this|on)\b)",
    re.IGNORECASE,
)
# Phrases that prose hardly uses: the whole sentence around one is a notice.
SURE_NOTICE = re.compile(
    r"\b(?:all rights reserved|(?:we|site|website) uses? cookies|enable javascript|lorem ipsum|licen[sc]ed under"
    r"|permission is hereby granted|subscribe to our)\b",
    re.IGNORECASE,
)
SENTENCE_END = re.compile(r"(?<=[.!?])\s+")
# A line is a notice if it has a phrase for every so many words.
WORDS_PER_PHRASE = 25
SEPARATORS = re.compile(r"\s(?:[|»›•·]|::|>>)\s")

VERDICTS = (
    "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, kept boolean, lost_share double, cleaned string"
)


def is_notice(line: str, words: int) -> bool:
    """Whether notices make up most of the line; an article stored as one long
    line may mention cookies or quote a licence."""
    phrases = len(NOTICE.findall(line))
    if not phrases or words <= WORDS_PER_PHRASE * phrases:
        return phrases > 0
    sure = sum(sentence.count(" ") + 1 for sentence in SENTENCE_END.split(line) if SURE_NOTICE.search(sentence))
    return 2 * sure > words


def fails(line: str) -> bool:
    """Whether the line is navigation, a notice, or punctuated unlike prose."""
    words = line.count(" ") + 1
    marks = sum(map(line.count, SYMBOLS))
    if marks > 0.2 * words and marks > 2:
        return True
    if line.count("!") > 0.3 * words and words > 3:
        return True
    if len(SEPARATORS.findall(line)) >= 3:
        return True
    return is_notice(line, words)


def clean(lines: list[str]) -> tuple[str, int]:
    """The lines that pass, joined, and how many characters the others had."""
    kept, seen, lost = [], set(), 0
    for line in lines:
        bare = line.strip()
        if bare and (bare in seen or fails(bare)):
            lost += len(bare)
        else:
            kept.append(line)
            seen.add(bare)
    return "\n".join(kept), lost


def repeated_words(words: list[str]) -> int:
    """How many words lie in a window of three words that occurs twice or more."""
    if len(words) < 4:
        return 0
    numbers: dict[str, int] = defaultdict(count().__next__)
    ids = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    pairs = ids[:-2] * len(numbers) + ids[1:-1]
    if len(numbers) >= 1 << 21:  # three numbers would not fit 63 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs * len(numbers) + ids[2:]
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    found = np.zeros(len(windows), bool)
    found[order[1:][same]] = found[order[:-1][same]] = True
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift:shift + len(windows)] |= found
    return int(covered.sum())


def judge(doc_id: int, text: str | None) -> tuple:
    text = text or ""
    words = text.encode("utf-8", "replace").split()
    lines = text.split("\n")
    filled = [line for line in lines if line.strip(WHITE_SPACE)]
    repeated = repeated_words(words)
    base_failed = len(words) < FEWEST_WORDS or 100 * repeated > MOST_REPEATED_PERCENT * len(words)
    cleaned, lost = clean(lines)
    lost_share = lost / max(1, len(text))
    return (
        doc_id, len(words), len(text) - sum(map(text.count, WHITE_SPACE)), sum(map(text.count, SYMBOLS)),
        len(filled) - len(set(filled)), repeated, base_failed, not base_failed and lost_share <= MOST_LOST,
        lost_share, cleaned,
    )


def judge_documents(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``).

    Counts over the whole text (``n_words`` … ``n_repeat_words``),
    ``base_failed`` for too few or too repetitive words, ``lost_share`` and
    ``cleaned`` from the line rules, and ``kept``.  A null or empty text has
    no words and fails; repeated rows are judged alike; other columns are
    ignored; an empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            judged = [judge(*row) for row in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())]
            types = [pa.int64()] * 6 + [pa.bool_()] * 2 + [pa.float64(), pa.string()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*judged), types)], [c.split()[0] for c in VERDICTS.split(", ")]
            )

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(run, VERDICTS)
