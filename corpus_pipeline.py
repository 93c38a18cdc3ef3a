"""Preparing a corpus for training a language model, stage by stage.

``run`` takes the stored documents through every stage: texts in no known
language go, one document of each group of near copies stays, passages that
an earlier document holds are cut out, personal data is replaced, and what
is left is packed into sequences.  Each stage's result is stored in the
shared folder before the next one reads it, so a lost executor or a restart
costs no more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.config import new_work_dir
from adpulse.functions.rows import sized_key_set
from adpulse.llm import language, near_copies, packing, queries, repeated_passages, surrogates
from adpulse.llm.rows import read_text_table

# Least probability of the predicted language of documents that stay.
LEAST_SCORE = 0.5


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` less those whose ``doc_id`` is in ``dropped``.  The ids are found and
    stored first, so while that takes memory no texts are shuffled, and few ids need no shuffle of texts at all."""
    ids, _ = sized_key_set(dropped.select("doc_id").distinct())
    return docs.join(ids, "doc_id", "left_anti").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language is recognised.  Those without a letter, or
    with no clear language, go.  If no document is labelled, there is no
    language to learn, and all that have a letter stay."""
    model = language.learn_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    predicted = language.predict_languages(docs, model)
    unknown = predicted.where((F.col("lang_pred") == language.UNKNOWN) | (F.col("score") < LEAST_SCORE))
    return without(docs, unknown)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of every group of near copies."""
    groups = near_copies.near_copy_groups(docs)
    return without(docs, groups.where("not kept"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones hold.  Documents of
    which nothing is left go."""
    cut = repeated_passages.without_repeats(docs)
    # A cut may leave part of a character at its edge, which goes too.
    left = F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "\ufffd", "")
    text = F.when(F.col("n_removed") > 0, left).when(F.col("n_bytes") > 0, F.col("kept").cast("string"))
    return cut.where("n_removed = 0 or n_removed < n_bytes").withColumn("text", text).withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with surrogates in place of personal data."""
    return surrogates.checked_surrogates(docs, queries.surrogate_key()).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of documents with their token ids, packed into sequences."""
    return packing.pack_documents(docs, queries.tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-copy removal", keep_one_of_near_copies),
    ("repeated-passage removal", cut_repeated_passages),
    ("personal-data replacement", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed sequences of the documents in ``tables_dir``."""
    docs = read_text_table(spark, tables_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
