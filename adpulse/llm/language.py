"""Language identification by words first, then by ever shorter n-grams.

A model holds the log frequency of words and of character n-grams per
language.  A known word scores by its own frequencies.  A word never met
backs off to its n-grams of the longest length of which the model knows any.
The text's language is the one with the highest total.

Learning reads a sample of about ``SAMPLE_PER_LANGUAGE`` labelled documents
per language, drawn evenly by a hash of their ids, and counts all their words
and n-grams in Spark.  The model holds every one of them, so its size depends on the
sample and the number of languages, not on the data.
"""

from __future__ import annotations

import functools
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm.rows import slices

SAMPLE_PER_LANGUAGE = 1_000
LONGEST_GRAM = 4
# Words whose scores a task remembers before it starts afresh.
REMEMBERED_WORDS = 50_000
UNKNOWN = "und"

LETTERS = re.compile(r"[^\W\d_]+")
PREDICTIONS = "doc_id bigint, lang_pred string, score double"


def grams(word: str, n: int) -> list[str]:
    marked = f" {word} " if n > 1 else word
    return [marked[i:i + n] for i in range(len(marked) - n + 1)]


@dataclass
class Model:
    """``table`` has a row of scores, one per language, for every word and then
    every n-gram in ``items``, of which the first ``n_words`` are words."""

    languages: list[str]
    items: pa.Array
    n_words: int
    table: np.ndarray

    @functools.cached_property
    def words(self) -> dict[str, int]:
        return {word: row for row, word in enumerate(self.items[:self.n_words].to_pylist())}

    @functools.cached_property
    def grams(self) -> dict[str, int]:
        return {gram: self.n_words + row for row, gram in enumerate(self.items[self.n_words:].to_pylist())}

    def rows(self, word: str) -> list[int]:
        """The rows whose mean is the word's score; none for unknown letters."""
        if word in self.words:
            return [self.words[word]]
        for n in range(LONGEST_GRAM, 0, -1):
            if found := [self.grams[g] for g in grams(word, n) if g in self.grams]:
                return found
        return []


def log_shares(counts: np.ndarray) -> np.ndarray:
    """Per item, the log of its smoothed share in each language, less the mean
    over languages, so that items of different frequency weigh alike.  What a
    language lacks has the same share in all, however little text each had."""
    totals = np.maximum(counts.sum(0), 1)
    logs = np.log(counts / totals + 0.5 / totals.mean())
    return logs - logs.mean(1, keepdims=True)


def learn_languages(docs: DataFrame, usable: Column | None = None) -> Model:
    """Learn from the rows of ``docs`` (``doc_id``, ``text``, ``lang``) that are
    ``usable`` and have a label.  Without any, the model knows no language."""
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & (F.lit(True) if usable is None else usable))
    sizes = {row["lang"]: row["n"] for row in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return Model([], pa.array([], pa.string()), 0, np.zeros((0, 0)))
    draw = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(1_000_000))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, SAMPLE_PER_LANGUAGE * 1_000_000 // n)])
    sample = labelled.where(draw < share[F.col("lang")]).select(F.col("text").cast("string"), "lang")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            counted: Counter = Counter()
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counted.update((lang, word) for word in LETTERS.findall(text.lower()))
            found: Counter = Counter()
            for (lang, word), n in counted.items():
                found[lang, 0, word] += n
                for size in range(1, LONGEST_GRAM + 1):
                    for gram in grams(word, size):
                        found[lang, size, gram] += n
            langs, sizes, items = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(langs, pa.string()), pa.array(sizes, pa.int32()), pa.array(items, pa.string()),
                 pa.array(found.values(), pa.int64())], ["lang", "size", "item", "n"])

    # Words have size 0.  The counts stay in Arrow columns: as Python rows they
    # would take the driver many times the memory.
    counted = (
        sample.mapInArrow(count, "lang string, size int, item string, n bigint")
        .groupBy("lang", "size", "item").agg(F.sum("n").alias("n")).toArrow()
    )
    items, tables = [], []
    for of_kind in (pc.equal(counted["size"], 0), pc.greater(counted["size"], 0)):
        kind = counted.filter(of_kind).combine_chunks()
        found = kind["item"].combine_chunks().dictionary_encode()
        counts = np.zeros((len(found.dictionary), len(languages)))
        places = pc.index_in(kind["lang"], pa.array(languages)).to_numpy()
        np.add.at(counts, (found.indices.to_numpy(), places), kind["n"].to_numpy())
        items.append(found.dictionary)
        tables.append(log_shares(counts))
    return Model(languages, pa.concat_arrays(items), len(items[0]), np.concatenate(tables))


class Scores(dict):
    """White-space separated chunk to the place of its score; remembers.

    A score has one number per language and, last, how many words of letters
    the chunk holds.
    """

    def __init__(self, model: Model):
        self.model = model
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.new: list[str] = []
        self.table = np.zeros((0, len(self.model.languages) + 1))

    def __missing__(self, chunk: str) -> int:
        place = self[chunk] = len(self)
        self.new.append(chunk)
        return place

    def learn(self) -> None:
        """Score the chunks met since the last call."""
        added = np.zeros((len(self.new), self.table.shape[1]))
        rows, weights, places = [], [], []
        for place, chunk in enumerate(self.new):
            words = LETTERS.findall(chunk.lower())
            added[place, -1] = len(words)
            for word in words:
                found = self.model.rows(word)
                rows += found
                weights += [1 / len(found)] * len(found) if found else []
                places += [place] * len(found)
        if rows:
            scores = self.model.table[rows] * np.array(weights)[:, None]
            for i in range(scores.shape[1]):
                added[:, i] = np.bincount(places, scores[:, i], len(added))
        self.table = np.concatenate([self.table, added])
        self.new = []


def predict_languages(docs: DataFrame, model: Model) -> DataFrame:
    """The language of each text of ``docs`` (``doc_id``, ``text``) and its
    probability among the languages the model knows.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text when the model knows no language.  Ties go to the first language in
    alphabetical order.  Repeated rows are predicted alike; other columns are
    not read; an empty table gives an empty result.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, scores = sent.value.languages, Scores(sent.value)
        for batch in slices(batches, 100):
            if len(scores) > REMEMBERED_WORDS:
                scores.forget()
            places = []
            for text in batch.column(1).to_pylist():
                chunks = (text or "").split()
                places.append(np.fromiter(map(scores.__getitem__, chunks), np.int64, len(chunks)))
            scores.learn()
            totals = np.array([scores.table[place].sum(0) for place in places]).reshape(-1, len(languages) + 1)
            known = (totals[:, -1] > 0) & bool(languages)
            logs = totals[:, :-1] if languages else np.zeros((len(totals), 1))
            best = logs.argmax(1)
            share = 1 / np.exp(logs - logs.max(1, keepdims=True)).sum(1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0),
                 pa.array([languages[b] if k else UNKNOWN for b, k in zip(best, known)], pa.string()),
                 pa.array(np.where(known, share, 0.0))], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(predict, PREDICTIONS)
