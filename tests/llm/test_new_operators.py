"""Sampling, token counts and manifests against brute force, on rows made here.

All texts are made up for these tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from adpulse.llm import importance, manifest
from adpulse.llm.token_counts import token_count

TOKENIZERS = os.environ["TOKENIZER_DIR"]


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abdei", k=draw.randint(1, 4))) for _ in range(n))


TEXTS = [prose(i, 5 + 7 * i) for i in range(40)] + [
    None, "", " \n\t", "One", "It's 12 Été…", "a" * 255, "b" * 256 + " c", "d " + "e" * 700 + " f", "漢字 かな", "x\x00y  z", prose(3, 26),
    "said<|endoftext|> and <|endoftext|>", "a  b c \x1c d", prose(99, 30_000)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "kept", 5) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, weight string, rank int").repartition(3).cache()


def features(text: str | None) -> tuple[int, list[int]]:
    plain = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", plain)
    runs = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) for run in runs]


def test_feature_checksums_are_those_of_the_strings():
    checksums, owners, words = importance.feature_checksums(TEXTS)
    for i, text in enumerate(TEXTS):
        n, expected = features(text)
        assert words[i] == n and sorted(checksums[owners == i].tolist()) == sorted(expected)


def test_sample_equals_scoring_one_document_after_another(spark, docs):
    target = spark.createDataFrame([(prose(5, 50),), (None,), (prose(6, 9),)], "text string")
    source, wanted = Counter(), Counter()
    for counts, texts in ((source, TEXTS), (wanted, [r.text for r in target.collect()])):
        for text in texts:
            counts.update(c % 10_000 for c in features(text)[1])
    totals = sum(source.values()) + 10_000, sum(wanted.values()) + 10_000
    scored = {}
    for i, text in enumerate(TEXTS):
        n, found = features(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * totals[0] / ((source[b] + 1) * totals[1])))
                     for b in (c % 10_000 for c in found))
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        scored[i] = (len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), n)
    able = sorted((i for i in scored if scored[i][3] >= 20), key=lambda i: (-scored[i][2], i))
    ranks = {i: r for r, i in enumerate(able[:len(able) * 30 // 100], 1)}
    got = {r.doc_id: tuple(r)[1:] for r in importance.importance_sample(docs, target, percent=30).collect()}
    assert got == {i: (*s[:3], ranks.get(i)) for i, s in scored.items()} and len(ranks) > 5
    assert importance.importance_sample(docs.where("false"), target).isEmpty()
    assert importance.importance_sample(docs, target.where("false")).count() == len(TEXTS)
    twice = importance.importance_sample(docs.union(docs).union(docs.select(F.lit(None), "text", "weight", "rank")), target).collect()
    assert len(twice) == 3 * len(TEXTS) and sorted(r.rank for r in twice if r.rank) == list(range(1, sum(r.rank is not None for r in twice) + 1))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_counts_are_the_library_s(docs, name):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(TOKENIZERS, name))
    counted = docs.select("doc_id", token_count(F.col("text"), os.path.join(TOKENIZERS, name)).alias("n"))
    assert {r.doc_id: r.n for r in counted.collect()} == {
        i: len(library.encode(text or "", add_special_tokens=False)) for i, text in enumerate(TEXTS)}
    assert counted.where("false").isEmpty()


def joined(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def top(digests: list[str]) -> str:
    while len(digests) > 1:
        digests = [joined(*digests[i:i + 2]) for i in range(0, len(digests), 2)]
    return digests[0]


@pytest.mark.parametrize("languages", [["a"], [None, "", "b", "z", "é"]])
def test_manifest_equals_hashing_level_by_level(spark, languages):
    sizes = (2 * 4096 + 13, 1, 5, 2, 4097)  # over several blocks, and within one
    rows = [(i, None if i % 5 == 0 else f"tëxt {i}", lang, "" if i % 3 else None, None if i % 4 == 0 else i, i % 4)
            for i, lang in enumerate(lang for lang, n in zip(languages, sizes) for _ in range(n))]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, digest int")

    def leaf(row) -> str:
        fields = [row[0], row[3], row[2], row[4], row[1]]
        return joined(*("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))

    leaves = {row[0]: leaf(row) for row in rows}
    tops = {lang: top([leaves[row[0]] for row in rows if row[2] == lang]) for lang in languages}
    copied = table.withColumn("arrived", F.when(F.col("doc_id") == 3, -1).otherwise(F.col("n_chars")))
    found = {r.doc_id: r for r in manifest.verified_documents(copied, {"n_chars": "arrived"}).collect()}
    assert len(found) == len(rows)
    root = top(list(tops.values()))
    for row in rows:
        r = found[row[0]]
        assert (r.leaf, r.subroot, r.root) == (leaves[row[0]], tops[row[2]], root)
        assert r.verified == (row[0] != 3) == (r.folded_root == r.root)


def test_manifest_of_odd_tables(spark):
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    assert manifest.verified_documents(spark.createDataFrame([], schema)).isEmpty()
    same = [(1, "x", "a", "s", 1)] * 3 + [(None, None, None, None, None)]
    found = manifest.verified_documents(spark.createDataFrame(same, schema)).collect()
    assert len(found) == 4 and all(r.verified for r in found) and len({r.root for r in found}) == 1
    alone = manifest.verified_documents(spark.createDataFrame([(i, "x", f"l{i}", "s", 1) for i in range(5)], schema)).collect()
    assert len(alone) == 5 and all(r.verified and r.leaf == r.subroot for r in alone)


def test_dropping_few_documents_shuffles_no_texts(spark):
    docs = spark.createDataFrame([(i, "text") for i in [*range(5), 3, None]], "doc_id bigint, text string")
    left = corpus_pipeline.without(docs, docs.where("doc_id in (2, 4)"))
    assert "rightHint=(strategy=broadcast)" in left._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(str(row.doc_id) for row in left.collect()) == ["0", "1", "3", "3", "None"]
