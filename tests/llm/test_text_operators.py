"""Operators on texts and vectors against brute force, on rows made here.

All texts, names, numbers and credentials are made up for these tests.
"""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from adpulse.llm import (
    chat_format, language, line_quality, main_text, near_copies, packing, pieces, repeated_passages, similar_vectors, surrogates,
)

WORD_TOKENS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def prose(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abdeiklmnorst", k=draw.randint(2, 9))) for _ in range(n)]


def odd_texts() -> list[tuple[int, str | None]]:
    base = prose(1, 300)
    near = base[:150] + ["changed"] + base[151:]
    far = prose(2, 200) + base[40:70]
    texts = [" ".join(base), " ".join(near), " ".join(base), " ".join(far), None, "", " \t\n", "One", "one", "It's 12 Été…",
             "long " * 30_000, "a" * 20_000, "漢字 かな", "x\x00y  z"]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "kept") for i, text in odd_texts()]
    return spark.createDataFrame(rows, "doc_id bigint, text string, place string").repartition(3).cache()


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.where("false")


def test_packed_pieces_hold_every_token_once(docs, no_docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(WORD_TOKENS)
    packed = packing.pack_documents(docs, WORD_TOKENS, capacity=512).collect()
    found: dict[int, list[int]] = {i: [] for i, _ in odd_texts()}
    for row in sorted(packed, key=lambda r: (r.doc_id, r.start)):
        assert row.start == len(found[row.doc_id]) and row.length > 0
        found[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
    for i, text in odd_texts():
        assert found[i] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    ends: dict[int, int] = {}
    for row in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    assert max(ends.values()) <= 512 and sum(end < 512 for end in ends.values()) <= 3  # the last of each task
    assert packing.pack_documents(no_docs, WORD_TOKENS).isEmpty()


def test_packing_remembers_a_bounded_number_of_words():
    words, most = packing.WordIds(WORD_TOKENS), 0
    for i in range(30):
        found = list(words.encode([" ".join(f"w{i}x{j}" for j in range(10_000))]))
        most = max(most, len(words))
    assert most <= 210_000
    assert found[0].tolist() == words.tokenizer.encode(" ".join(f"w29x{j}" for j in range(10_000)), add_special_tokens=False).ids


def test_packing_forgets_rare_words_before_common_ones(monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED_WORDS", 1_000)
    words = packing.WordIds(WORD_TOKENS)
    for i in range(5):
        text = " ".join(f"common, r{i}x{j} common." for j in range(600))
        [found] = words.encode([text])
        assert found.tolist() == words.tokenizer.encode(text, add_special_tokens=False).ids
    list(words.encode(["other"]))
    assert b"common" in words and b"r0x0" not in words and len(words) < 1_000


def test_packing_splits_punctuation_as_the_tokenizer_does():
    draw, words = random.Random(5), packing.WordIds(WORD_TOKENS)
    signs = ["a", "B", "é", "e\u0301", "7", ",", ".", "...", "!", '"', ")", "'s", "'", "-", "<|endoftext|>", "|", "\u037e", "漢", " ", "\n", "\u00a0"]
    texts = ["".join(draw.choices(signs, k=30)) for _ in range(2_000)]
    for text, ids in zip(texts, words.encode(texts)):
        assert ids.tolist() == words.tokenizer.encode(text, add_special_tokens=False).ids


def test_closest_fill_equals_trying_all_parts():
    draw = random.Random(3)
    for _ in range(100):
        lengths, room = draw.choices(range(1, 30), k=8), draw.randint(1, 90)
        counts = np.bincount(lengths, minlength=100)
        taken = packing.closest_fill(counts, room)
        sums = (sum(part) for n in range(9) for part in itertools.combinations(lengths, n))
        assert sum(k * n for k, n in taken.items()) == max(s for s in sums if s <= room)
        assert all(n <= counts[k] for k, n in taken.items())


def test_pieces_are_those_of_the_library_and_spell_the_text(spark, docs, no_docs):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=PIECES)
    more = [(100, "for i in range(10):\n        print(i)  # 漢字\n", ""), (101, "  two  spaces ", ""), (102, " ".join(prose(4, 3_000)), "")]
    table = docs.union(spark.createDataFrame(more, docs.schema))
    texts = dict(odd_texts()) | {i: text for i, text, _ in more}
    found = {r.doc_id: r for r in pieces.encode_texts(table, PIECES, spelt=True).collect()}
    assert {i: r.text for i, r in found.items()} == {i: t or "" for i, t in texts.items()}
    assert {i: r.ids for i, r in found.items()} == {i: library.encode(t or "") for i, t in texts.items()}
    assert {r.doc_id: r.text for r in pieces.decode_texts(pieces.encode_texts(docs, PIECES), PIECES).collect()} == {
        i: t or "" for i, t in odd_texts()}
    assert pieces.encode_texts(no_docs, PIECES).isEmpty()


def test_near_copy_groups_equal_comparing_all_pairs(spark, docs, no_docs):
    base = prose(5, 120)
    # A chain and a crowd: copies with ever more changed words.
    crowd = [(100 + i, " ".join(w if j >= i % 12 else f"new{i}x{j}" for j, w in enumerate(base)), "") for i in range(60)]
    table = docs.union(spark.createDataFrame(crowd, docs.schema))
    texts = dict(odd_texts()) | {i: t for i, t, _ in crowd}
    sets = {i: set(near_copies.shingle_sets([t], 5)[0].tolist()) for i, t in texts.items()}
    smallest = {i: i for i in texts}
    links = [(a, b) for a, b in itertools.combinations(texts, 2)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in texts:
        for a, b in links:
            smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_copies.near_copy_groups(table).collect()}
    assert found == {i: (len(sets[i]), smallest[i], i == smallest[i]) for i in texts}
    assert near_copies.near_copy_groups(no_docs).isEmpty()


def test_unlike_members_of_a_group_are_not_compared_in_pairs(spark, monkeypatch):
    base = prose(5, 150)
    draw = random.Random(8)
    # Made up: 300 copies of one text, half of them just too different to be linked with any other.
    texts = {i: " ".join("new" if j in changed else w for j, w in enumerate(base))
             for i in range(300) for changed in [set(draw.sample(range(150), 2 if i % 2 else 6))]}
    pairs, compared = [], near_copies.compared
    monkeypatch.setattr(near_copies, "compared", lambda p, sets: pairs.append(p.count()) or compared(p, sets))
    found = near_copies.near_copy_groups(spark.createDataFrame(texts.items(), "doc_id bigint, text string"), words=4).collect()
    sets = near_copies.shingle_sets(list(texts.values()), 4)
    linked = {(a, b) for a, b in itertools.combinations(texts, 2)
              if 100 * (both := len(np.intersect1d(sets[a], sets[b]))) >= 80 * (len(sets[a]) + len(sets[b]) - both)}
    smallest = {i: i for i in texts}
    for _ in texts:
        for a, b in linked:
            smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    assert {r.doc_id: r.component_id for r in found} == smallest
    assert len(set(smallest.values())) > 100 and sum(pairs) < 2 * len(texts)


def test_parities_differ_in_no_more_bits_than_the_sets():
    draw = np.random.default_rng(9)
    for size in (0, 1, 40, 3_000):
        a, b = (np.unique(draw.integers(0, 2 * size + 1, size).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) for _ in "ab")
        x, y = near_copies.parities([a, b])
        assert sum(int(v).bit_count() for v in (x ^ y).view(np.uint64)) <= len(np.setxor1d(a, b))


def test_search_for_passages_takes_bounded_memory():
    texts = [("%07d " % i) * 250 for i in range(4_000)]
    batch = pa.RecordBatch.from_pydict({"doc_id": range(len(texts)), "text": texts})
    tracemalloc.start()
    sizes = [found.sizes.sum() for found, _ in repeated_passages.text_batches(iter([batch]))]
    _, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert sum(sizes) == sum(map(len, texts)) and most < 60_000_000


def test_repeated_passages_equal_looking_at_every_string(spark, docs, no_docs):
    shared = " ".join(prose(6, 20))
    more = [(50 + i, " ".join(prose(20 + i, 30)) + shared[i:] + "é" * i, "") for i in range(20)]
    table = docs.where("doc_id <> 10").union(spark.createDataFrame(more, docs.schema))
    texts = {i: (t or "").encode() for i, t in odd_texts() if i != 10} | {i: t.encode() for i, t, _ in more}
    first: dict[bytes, int] = {}
    expected = {}
    for i, text in sorted(texts.items()):
        gone = [False] * len(text)
        for start in range(len(text) - 49):
            if first.setdefault(text[start:start + 50], i) < i:
                gone[start:start + 50] = [True] * 50
        spans = sum(g and not (n and gone[n - 1]) for n, g in enumerate(gone))
        expected[i] = (len(text), sum(gone), spans, hashlib.sha256(bytes(b for b, g in zip(text, gone) if not g)).hexdigest())
    found = repeated_passages.without_repeats(table).withColumn("kept", F.sha2("kept", 256)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept) for r in found} == expected
    assert {r.place for r in found} == {"kept", ""}
    assert repeated_passages.without_repeats(no_docs).isEmpty()


def test_vector_links_equal_all_cosines(spark):
    draw = np.random.default_rng(7)
    centres = draw.standard_normal((40, 16))
    rows = [(i, (centres[i % 40] + 0.08 * draw.standard_normal(16)).tolist()) for i in range(600)]
    rows += [(1000 + i, rows[0][1]) for i in range(5)]
    bad = [(2000, None), (2001, []), (2002, [0.0] * 16), (2003, [None] + [1.0] * 15), (2004, [float("nan")] * 16), (2005, [float("inf")] * 16)]
    table = spark.createDataFrame(rows + bad, "vec_id bigint, embedding array<double>")
    units = np.array([v for _, v in rows])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    links = (units @ units.T >= 0.9).sum(1) - 1
    found = {r.vec_id: r for r in similar_vectors.similar_vector_groups(table).collect()}
    got = np.array([found[i].n_links for i, _ in rows])
    assert (got <= links).all() and got.sum() >= 0.9 * links.sum()
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i, _ in bad)
    assert similar_vectors.similar_vector_groups(table.where("false")).isEmpty()


def test_languages_are_told_apart_on_held_out_texts(spark, docs, no_docs):
    said = {"en": "the house and the river that they have seen with this", "de": "das haus und der fluss den sie mit diesem gesehen haben",
            "fr": "la maison et le fleuve que nous avons vus avec cette"}
    draw = random.Random(8)
    rows = [(i, " ".join(draw.choices(said[lang].split(), k=6)), lang) for i, lang in enumerate(["en", "de", "fr"] * 60)]
    table = spark.createDataFrame(rows + [(900, "the the", None), (901, None, "en")], "doc_id bigint, text string, lang string")
    model = language.learn_languages(table, F.col("doc_id") % 4 != 2)
    found = {r.doc_id: r for r in language.predict_languages(table, model).collect()}
    held_out = [(i, lang) for i, _, lang in rows if i % 4 == 2]
    assert sum(found[i].lang_pred == lang for i, lang in held_out) >= 0.95 * len(held_out)
    odd = {r.doc_id: r for r in language.predict_languages(docs, model).collect()}
    assert [odd[i].lang_pred for i in (4, 5, 6)] == ["und"] * 3 and all(0 <= r.score <= 1 for r in odd.values())
    empty = language.learn_languages(table.where("false"))
    assert {r.lang_pred for r in language.predict_languages(table, empty).collect()} == {"und"}
    assert language.predict_languages(no_docs, model).isEmpty()


def test_a_rare_language_of_unspaced_words_is_not_crowded_out(spark):
    draw = random.Random(9)
    crowd = prose(10, 130_000)
    rows = [(i, " ".join(crowd[i % 65 * 2_000:][:2_000]), "xx") for i in range(130)]
    signs = [chr(0x4E00 + i) for i in range(200)]
    rows += [(1_000 + i, "".join(draw.choices(signs, k=60)), "zh") for i in range(20)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language.learn_languages(table, F.col("doc_id") < 1_010)
    found = {r.doc_id: r.lang_pred for r in language.predict_languages(table, model).collect()}
    assert found == {i: lang for i, _, lang in rows}
    assert set(crowd[:2_000]) <= set(model.words)  # nothing of the sample is left out


def test_documents_without_any_label_stay_if_they_have_letters(spark):
    rows = [(1, "the house and the river", None), (2, None, None), (3, "12 34", None), (None, "Été", None)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, table, "").collect()} == {1, None}


def test_a_notice_fails_a_line_only_if_it_makes_up_most_of_it(spark):
    words = prose(90, 400)
    article = " ".join(words[:200]) + ". The baker sells a cookie to all who sign up. " + " ".join(words[200:]) + "."
    grant = "Permission is hereby granted, free of charge, to " + " ".join(prose(91, 60)) + "."
    rows = [(1, article), (2, "\n".join([article, grant, "This site uses cookies."]))]
    found = {r.doc_id: r for r in line_quality.judge_documents(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert found[1].kept and found[1].lost_share == 0 and found[2].cleaned == article
    assert not line_quality.fails("Ththin by aoneshare onealy th") and line_quality.fails("© 2020 Some Shop Inc. All rights reserved.")


def test_quality_rules_remove_lines_and_reject_what_loses_too_much(spark, docs, no_docs):
    good = [" ".join(prose(30 + i, 12)).capitalize() + "." for i in range(8)]
    menu = ["Home | News | Sport | Shop | Help"] * 1 + ["All rights reserved."]
    noisy = [" ".join(f"{w}***" for w in prose(60 + i, 12)) for i in range(8)]
    rows = [(1, "\n".join(good + menu)), (2, "\n".join(noisy)), (3, "\n".join(good[:1] * 9))]
    found = {r.doc_id: r for r in line_quality.judge_documents(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert found[1].kept and found[1].cleaned == "\n".join(good)
    assert not found[2].kept and not found[2].base_failed and found[2].n_symbols == 3 * 96
    assert found[3].base_failed and found[3].n_dup_lines == 8 and found[3].n_repeat_words == found[3].n_words
    for text in ("a b c a b c", "a b c d", "a a a a", "a b a b a", ""):
        words = text.split()
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        assert line_quality.repeated_words(words) == len(covered)
    assert line_quality.judge_documents(docs).count() == len(odd_texts())
    assert line_quality.judge_documents(no_docs).isEmpty()


def test_surrogates_keep_form_identity_and_all_other_text(spark, docs, no_docs):
    texts = ["Write to ann.lee7@mail.example.com, or ann.lee8@mail.example.com.", "ann.lee7@mail.example.com",
             "Card 4111111111111111 but order 4111111111111112; IP 10.20.30.40, version 1.2.3.4.5", "Call +1 (555) 010-2345 now",
             "Mrs. Mary Jones and Mr. John Jones", "password=hunter2hunter2", "nothing 2024-05-06 12:30 here"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    replaced = surrogates.with_surrogates(table, "key")
    found = {r.doc_id: r for r in replaced.collect()}
    a, b = (p.surrogate for p in found[0].personal)
    assert a != b and found[1].text == a and a.endswith("@mail.example.com") and found[0].text == f"Write to {a}, or {b}."
    card = found[2].text.split()[1]
    digits = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(card))]
    assert card != "4111111111111111" and card[0] == "4" and sum(d - 9 * (d > 9) for d in digits) % 10 == 0
    assert "4111111111111112" in found[2].text and found[2].text.endswith("version 1.2.3.4.5") and "10.20.30.40" not in found[2].text
    women, men = surrogates.GIVEN_NAMES[1], surrogates.GIVEN_NAMES[0]
    names = found[4].text.split()
    assert names[0] == "Mrs." and names[1] in women and names[5] in men and names[2] == names[6] != "Jones"
    assert "hunter2" not in found[5].text and found[6].text == texts[6]
    numbers = spark.range(3_000).select("id", F.concat(F.lit("x"), "id", F.lit("@a.example.com")).alias("text"))
    assert surrogates.clashes(surrogates.with_surrogates(numbers, "key")).isEmpty()
    assert {r.doc_id: r.text for r in surrogates.with_surrogates(docs, "key").collect()} == dict(odd_texts())
    assert surrogates.with_surrogates(no_docs, "key").isEmpty()


def test_phone_numbers_in_lists_are_all_replaced(spark):
    numbers = ["555-010-4567", "555-010-6543", "555 010 4567", "030 5550104", "0171-5550104", "+1 (555) 010-4567", "020 7946 0958",
               "01 23 45 67 89", "+49 30 5550104", "4111 1111 1111 1111", "345-010-1234", "10.20.30.40"]
    table = spark.createDataFrame([(1, " ".join(numbers)), (2, "order 4111 1111 1111 1112")], "doc_id bigint, text string")
    found = {r.doc_id: r for r in surrogates.with_surrogates(table, "key").collect()}
    assert [p.found for p in found[1].personal] == numbers and not any(n in found[1].text for n in numbers)
    assert found[2].text == "order 4111 1111 1111 1112" and found[2].personal == []


def test_one_person_or_number_has_one_surrogate_however_written(spark):
    texts = ["Mrs. Mary Jones came. Later Jones left, and Mary Jones wrote.", "Mrs. Jones", "Jonesville and Mr. Orwin Tamsel-Jones",
             "4111111111111111 4111-1111-1111-1111", "+15550104567 555-010-4567 +1 (555) 010-4567", "+49 30 5550104 030 5550104"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: r.text for r in surrogates.checked_surrogates(table, "key").collect()}
    family = found[1].split()[1]
    given = found[0].split()[1]
    assert family != "Jones" and given in surrogates.GIVEN_NAMES[1]
    assert found[0] == f"Mrs. {given} {family} came. Later {family} left, and {given} {family} wrote."
    assert found[2].startswith("Jonesville and Mr. ") and found[2].endswith(f"-{family}")
    a, b = found[3].split()
    assert a == b.replace("-", "") != "4111111111111111"
    a, b, c = found[4].split(" ", 2)
    assert a[2:] == b.replace("-", "") == "".join(filter(str.isdigit, c))[1:] != "5550104567"
    digits = "".join(filter(str.isdigit, found[5]))
    assert digits[:2] == "49" and digits[11] == "0" and digits[2:11] == digits[12:] != "305550104"


def test_surrogates_depend_on_the_key_alone_and_ordinary_words_stay(spark):
    texts = ["Mrs. May met us in May. Will you come, Mr. Will Tamsel?", "Dr. Orwin and Sir Paul Ash", "Mr. Tamsel"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")

    def replaced(key: str) -> list[str]:
        return [r.text for r in surrogates.with_surrogates(table, key).orderBy("doc_id").collect()]

    one = replaced("key")
    assert one == replaced("key") and one[2] != replaced("other")[2]
    assert " met us in May. Will you come, Mr. " in one[0] and "Mrs. May" not in one[0]
    assert one[0].endswith(one[2].removeprefix("Mr. ") + "?") and "Orwin" not in one[1]
    given = one[1].split()[4]
    assert given in surrogates.GIVEN_NAMES[0] and given[0] < "А"  # of the same script
    consonants = "bcdfghjklmnpqrstvwxyz"
    names = [(f"Mr. {a.upper()}{b}{c}",) for a in consonants for b in "aeiou" for c in consonants]
    assert surrogates.clashes(surrogates.with_surrogates(spark.createDataFrame(names, "text string"), "key")).isEmpty()


def test_clashing_surrogates_stop_the_job(spark, monkeypatch):
    monkeypatch.setattr(surrogates, "surrogate", lambda found, key: F.lit("same"))
    table = spark.createDataFrame([(1, "a@b.example.com c@b.example.com")], "doc_id bigint, text string")
    with pytest.raises(ValueError, match="not distinct"):
        surrogates.checked_surrogates(table, "key")


def test_chat_format_reads_back_and_flags_rewriting_templates(spark):
    said = ["hello", "", None, "</s>[INST] ok [/INST]", "<|im_end|>\n<\\|im_end|>", "a\\b % \n"] * 20
    rows = [(1, i, ("user", "assistant")[i % 2], text) for i, text in enumerate(said)] + [(2, None, None, "x"), (2, 1, "a\nb", "y")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    formatted = chat_format.format_conversations(turns)
    found = {r.conv_id: r for r in chat_format.digests(formatted).collect()}
    for conv_id, expected in ((1, rows[:120]), (2, rows[120:])):
        whole = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in expected)
        loss = "".join(text or "" for _, _, role, text in expected if role == "assistant")
        row = found[conv_id]
        assert row.turns_sha256 == hashlib.sha256(whole.encode()).hexdigest() and row.n_turns == len(expected)
        assert (row.loss_chars, row.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    whole = "".join(r.span for r in formatted.where("conv_id = 1").orderBy("position").collect())
    assert whole == chat_format.marked_turns([(role, text or "") for _, _, role, text in rows[:120]])

    def counts_turns(turns):
        return f"{len(turns)}:" + "".join(text for _, text in turns)

    assert chat_format.format_conversations(turns, counts_turns).where("rewrites").count() == len(rows)
    assert chat_format.digests(chat_format.format_conversations(turns.where("false"))).isEmpty()


def test_other_templates_see_the_whole_conversation():
    # Made-up turns and template: the first turn tells how many follow it from turn 60 on.
    turns = [(1, ("user", "assistant")[i % 2], f"turn {i}") for i in range(80)]

    def recounts(turns):
        return (f"{len(turns)}:" if len(turns) > 60 else "") + "".join(f"[{text}]" for _, text in turns)

    assert [row[1] for row in chat_format.spans(iter(turns), recounts) if row[6]] == list(range(60, 80))


def test_main_text_leaves_out_what_surrounds_it(spark):
    marked = """<html><head><title>t</title><script>var a="</p>";</script></head><body><nav>menu</nav>
      <div class="cookie-notice">cookies</div><article class="has-sidebar"><header><h1>A &amp; B</h1></header><p>one
      <b>two</b><p>three<div id="comments"><p>me first</div><form>mail<input></form></article><footer>end</footer>"""
    plain = "<div>Shop name</div><div>{}</div><div>Call us today</div>"
    rows = [(1, "http://a.example.com/1", marked), (2, "http://b.example.com/x/1", plain.format("first story")),
            (3, "http://b.example.com/x/2", plain.format("second story")), (4, None, None), (5, "http://c.example.com/", "<p>cut off &am"),
            (6, "http://d.example.com/1", "<p>same"), (7, "http://d.example.com/2", "<p>same")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").coalesce(1)
    found = {r.page_id: r.text for r in main_text.main_texts(pages).collect()}
    assert found == {1: "A & B\none two\nthree", 2: "first story", 3: "second story", 4: "", 5: "cut off &am", 6: "same", 7: "same"}
    assert main_text.main_texts(pages.where("false")).isEmpty()
