"""From raw documents to packed training sequences, stage by stage.

Every stage takes the documents that the one before kept, as columns of the table ``documents``
(doc_id, text and any others), and returns the same columns; the last returns pieces of training
sequences. :func:`run` writes each stage's result as Parquet and reads it again, so that a
lost executor never repeats an earlier stage.

An empty table passes through all stages. Null texts are rejected by the first one. Rows that repeat both
id and text end as one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlake.llm import exact_dedup, language_id, ngram_join, packing, substring_dedup
from hazardlake.llm.tokenizer_files import tokenizer_file
from hazardlake.session import new_run_dir
from hazardlake.sources.tables import read_table

#: Near duplicates share so many hundredths of their runs of so many words.
SIMILAR_WORDS, SIMILAR_PERCENT = 5, 80
#: Words from which a passage shared with an earlier document is removed.
PASSAGE_WORDS = 50


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language can be told; those without a letter go.

    The languages are learned from the labels in ``docs``; without any, all documents with a letter stay.
    """
    model = language_id.train(docs, tokenizer_file("piece_bpe_32k.model"))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    return language_id.predict(rows, model, ["row"]).where(F.col("lang_pred") != language_id.UNKNOWN).select("row.*")


def _with_ids(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows whose doc_id is one of ``kept``, whatever other columns are called."""
    rows, ids = docs.select(F.struct(*docs.columns).alias("row")), kept.select(F.col("doc_id").alias("kept"))
    return rows.join(ids, F.col("row.doc_id").eqNullSafe(F.col("kept")), "left_semi").select("row.*")


def one_of_each_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each distinct text, that of the largest id."""
    kept = exact_dedup.mark_copies(docs).where("kept").groupBy("doc_id", "digest").count().checkpoint()
    rows = _with_ids(docs, kept)
    # Only a table that repeats whole rows pays for comparing them.
    return rows if kept.where("count > 1").isEmpty() else rows.dropDuplicates(["doc_id", "text"])


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that of the smallest id."""
    groups = ngram_join.group_similar(docs, SIMILAR_WORDS, SIMILAR_PERCENT)
    return _with_ids(docs, groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))))


def without_shared_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the long passages that an earlier one has; one with nothing left goes.

    A column ``n_chars`` follows the text.
    """
    cleaned = substring_dedup.remove_shared(docs, PASSAGE_WORDS, keep_layout=True)
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cleaned.where("n_removed = 0 or n_removed < n_words").select(
        *(changed.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns))


def training_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of sequences of at most 1024 tokens."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("language identification", known_language),
    ("exact deduplication", one_of_each_text),
    ("near-duplicate removal", one_of_each_group),
    ("shared passage removal", without_shared_passages),
    ("packing", training_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs = read_table(spark, data_dir, "documents")
    folder = new_run_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
