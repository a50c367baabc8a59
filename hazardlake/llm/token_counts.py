"""Token counts of documents without tokenizing each of them.

A pre-token is a run of characters between ASCII white space; the tokenizer never joins two of
them into one token, so the tokens of a text are those of its pre-tokens. Each distinct
pre-token of the corpus is tokenized once. Documents then need only their pre-token frequencies:

1. Count every pre-token over all documents and tokenize each distinct one.
2. Broadcast the piece counts of the most frequent ones, at most ``FREQUENT`` of them (twelve
   bytes each), which cover nearly all of any text. Tasks sum these in place, so the words
   found in every document never move.
3. Join the remaining, rare pre-tokens of each document with their piece counts.

Pre-tokens are compared by 64-bit hashes. A null text counts as empty and has no tokens. Rows
that share a doc_id and a text give one row.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hazardlake.llm.tokenizer_files import tokenizer_file
from hazardlake.llm.words import hash_words, text_groups
from hazardlake.session import new_run_dir
from hazardlake.sources.tables import read_table

#: Most pre-tokens whose piece counts are broadcast.
FREQUENT = 1 << 20
#: Text bytes whose pre-tokens are counted together before they leave a task.
GROUP_BYTES = 16 << 20

FIELDS = ["doc_id", "text_hash", "token_hash", "n_bytes", "known", "texts", "rare"]


def pre_token_counts(docs: DataFrame) -> DataFrame:
    """Distinct pre-tokens of all texts: (token_hash, pre_token, occurrences)."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_groups(batches, "text", GROUP_BYTES):
            words = hash_words(batch.column("text"))
            hashes, at, counts = np.unique(words.hashes, return_index=True, return_counts=True)
            data = words.data.tobytes()
            texts = [data[a:b] for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(counts)],
                ["token_hash", "pre_token", "occurrences"])

    parts = docs.select("text").mapInArrow(counted, "token_hash long, pre_token string, occurrences long")
    return parts.groupBy("token_hash").agg(
        F.first("pre_token").alias("pre_token"), F.sum("occurrences").alias("occurrences"))


@cache
def _load_tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def count_pieces(pre_tokens: DataFrame, tokenizer_path: str) -> DataFrame:
    """Replace each pre-token by its number of pieces: (token_hash, occurrences, pieces)."""

    def tokenized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _load_tokenizer(tokenizer_path)
        for batch in batches:
            encodings = tokenizer.encode_batch_fast(batch.column("pre_token").to_pylist(), add_special_tokens=False)
            yield pa.RecordBatch.from_arrays(
                [batch.column("token_hash"), batch.column("occurrences"), pa.array(map(len, encodings), pa.int64())],
                ["token_hash", "occurrences", "pieces"])

    return pre_tokens.mapInArrow(tokenized, "token_hash long, occurrences long, pieces long")


def _frequent(vocabulary: DataFrame, most: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Lowest power of two whose pre-tokens number ``most`` at most, their sorted hashes and pieces."""
    sizes = vocabulary.groupBy(F.floor(F.log2("occurrences")).cast("int").alias("power")).count().collect()
    least, total = 64, 0
    for power, count in sorted(map(tuple, sizes), reverse=True):
        total += count
        if total > most:
            break
        least = power
    table = vocabulary.where(F.col("occurrences") >= F.lit(2.0 ** least)).select("token_hash", "pieces").toArrow()
    hashes = table["token_hash"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return least, hashes[order], table["pieces"].to_numpy()[order].astype(np.uint32)


def count_tokens(docs: DataFrame, tokenizer_path: str, frequent: int = FREQUENT) -> DataFrame:
    """Tokens of each text of ``docs`` (doc_id, text): (doc_id, n_bytes, n_tokens)."""
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    path = new_run_dir(spark, "pre-tokens") + "/pieces"
    count_pieces(pre_token_counts(docs), tokenizer_path).write.parquet(path)
    vocabulary = spark.read.parquet(path)
    least, hashes, pieces = _frequent(vocabulary, frequent)
    known = spark.sparkContext.broadcast((hashes, pieces))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per text with the tokens of its frequent pre-tokens, and one per rare pre-token.

        The rows of texts carry the text's hash as join key, which spreads them evenly.
        """
        hashes, pieces = known.value
        for batch in text_groups(batches, "text", GROUP_BYTES):
            words = hash_words(batch.column("text"))
            distinct, inverse = np.unique(words.hashes, return_inverse=True)
            at = np.searchsorted(hashes, distinct)
            found = np.zeros(len(distinct), bool)
            inside = at < len(hashes)
            found[inside] = hashes[at[inside]] == distinct[inside]
            value = np.zeros(len(distinct), np.int64)
            value[found] = pieces[at[found]]
            total = np.concatenate([[0], np.cumsum(value[inverse])])
            rare = np.flatnonzero(~found[inverse])
            text = np.searchsorted(words.first, rare, "right") - 1
            none, one = np.zeros(len(rare), np.int64), np.ones(len(rare), np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(name) for name in ("doc_id", "text_hash", "text_hash", "n_bytes")]
                + [pa.array(total[words.first[1:]] - total[words.first[:-1]]),
                   pa.array(np.ones(batch.num_rows, np.int64)), pa.array(np.zeros(batch.num_rows, np.int64))], FIELDS)
            row = pa.array(text)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(row), batch.column("text_hash").take(row),
                 pa.array(words.hashes[rare].view(np.int64)), batch.column("n_bytes").take(row),
                 pa.array(none), pa.array(none), pa.array(one)], FIELDS)

    parts = docs.select(
        "doc_id", "text", F.xxhash64("text").alias("text_hash"), F.octet_length("text").cast("long").alias("n_bytes"),
    ).mapInArrow(summed, ", ".join(f"{name} long" for name in FIELDS))
    rare = vocabulary.where(F.col("occurrences") < F.lit(2.0 ** least)).select("token_hash", "pieces")
    tokens = F.sum(F.col("known") + F.col("rare") * F.coalesce("pieces", F.lit(0)))
    return parts.join(rare, "token_hash", "left").groupBy("doc_id", "text_hash").agg(
        F.max("n_bytes").alias("n_bytes"), (tokens / F.sum("texts")).cast("long").alias("n_tokens"),
    ).drop("text_hash")


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None,
                          limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens."""
    path = tokenizer_file("word_bpe_49k.json", tokenizer_dir)
    return count_tokens(read_table(spark, data_dir, "documents"), path).withColumn(
        "over_limit", F.col("n_tokens") > limit)
