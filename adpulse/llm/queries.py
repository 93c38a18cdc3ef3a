"""The package's operators applied to whole stored tables.

Each function takes the session and the folder of tables, runs one operator
with production settings and returns a compact result: ids, counts and
digests instead of texts.
"""

from __future__ import annotations

import functools
import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm import importance, language, line_quality, main_text, packing, pieces, repeated_passages, surrogates
from adpulse.llm import near_copies as near_copies_of
from adpulse.llm import similar_vectors as similar_vectors_of
from adpulse.llm.rows import read_text_table
from adpulse.llm.token_counts import token_count


@functools.cache
def surrogate_key() -> str:
    """The secret that surrogates are made with: SURROGATE_KEY from the
    environment, which gives the same surrogates in every run, or else one drawn
    for this process and never stored."""
    return os.environ.get("SURROGATE_KEY") or secrets.token_hex(16)


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces of all documents packed into sequences of at most 4096 tokens,
    with a checksum of each piece's ids."""
    pieces = packing.pack_documents(read_text_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learnt from those outside a
    quarter that is held out by a checksum of the id."""
    docs = read_text_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language.learn_languages(docs, ~held_out)
    return language.predict_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document and whether the
    quality rules keep it."""
    judged = line_quality.judge_documents(read_text_table(spark, tables_dir, "documents"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost_share"
    )


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-copy group of every document, on four-word shingles."""
    return near_copies_of.near_copy_groups(read_text_table(spark, tables_dir, "documents"), words=4, percent=80)


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The links and the group of every stored vector at a cosine of 0.9."""
    return similar_vectors_of.similar_vector_groups(read_text_table(spark, tables_dir, "embeddings"), cosine=0.9)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats an earlier one, with a checksum of
    the bytes that stay."""
    docs = read_text_table(spark, tables_dir, "documents").select("doc_id", "text")
    return repeated_passages.without_repeats(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def documents_with_surrogates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its personal data replaced, and how many strings
    were."""
    docs = read_text_table(spark, tables_dir, "documents").select("doc_id", "text")
    return surrogates.checked_surrogates(docs, surrogate_key()).select(
        "doc_id", "text", F.size("personal").cast("bigint").alias("n_replaced")
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, with its length."""
    texts = main_text.main_texts(read_text_table(spark, tables_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def documents_as_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many vocabulary pieces every document takes, with checksums of the
    ids and of the text that decoding them gives."""
    model = tokenizer_file("piece_bpe_32k.model")
    return pieces.encode_texts(read_text_table(spark, tables_dir, "documents"), model, spelt=True).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_pieces"),
        F.crc32(F.array_join("ids", " ").cast("binary")).alias("ids_crc32"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
    )


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much every document resembles the benchmark texts, and the twentieth
    drawn by it."""
    docs, target = (read_text_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return importance.importance_sample(docs, target, percent=5, least_words=20, seed=42)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The size of every document in bytes and tokens, and whether it is longer
    than a context of 2048 tokens."""
    docs = read_text_table(spark, tables_dir, "documents")
    counted = docs.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        token_count(F.col("text"), tokenizer_file("word_bpe_49k.json")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 2048)
