"""Toxicity scores of whole texts by a recurrent network over overlapping windows of words.

Every window of ``WINDOW`` words, each sharing ``WINDOW - STEP`` words with the next, is scored
by the network of :mod:`hazardlake.llm.gated_network`; a text scores as its most toxic window.

Training uses at most ``TRAIN_DOCS`` labelled documents of either class. A label holds for a
whole text, so the windows to learn from are chosen by evidence: how much more often toxic texts
hold a word or its stem, summed over the window. Of every toxic text the most suspicious window
counts, of every clean one the three most suspicious. Stems are beginnings of words, so that
inflected and compound forms share what is known of them, in any language.

Words are runs of letters in lower case; longer ones than ``WORD_BYTES``, as in scripts without
spaces, are cut into several words. Null texts and texts without a word score 0; without
labels of both classes every text scores 0. Equal texts score alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlake.llm.gated_network import Vocabulary, fit, new_parameters, score_windows
from hazardlake.llm.words import LETTERS, Words, hash_words, mix, text_groups
from hazardlake.sources.tables import read_table

WINDOW = 32
STEP = 24
#: Labelled documents used per class.
TRAIN_DOCS = 1500
#: Lengths in bytes of the beginnings of words that count as stems.
STEM_BYTES = range(3, 10)
#: Texts that a word or stem must occur in to be learned.
LEAST_TEXTS = 3
#: Texts with the usual share of toxic ones that are added to those seen, so that few texts tell little.
PRIOR_TEXTS = 10
#: Log odds from which a word or stem tells toxic texts; less is mostly chance and would add up over a window.
LEAST_EVIDENCE = 1.5
TRIGRAM_BITS = 12
#: Longest word in bytes.
WORD_BYTES = 64


def _words(lower: pa.Array) -> Words:
    return hash_words(lower, word_bytes=LETTERS, part_bytes=WORD_BYTES)


def _split(texts: pa.Array) -> Words:
    return _words(pc.utf8_lower(texts))


def _windows(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Position of the first word of every window, and the text it belongs to."""
    sizes = np.diff(words.first)
    counts = np.where(sizes > 0, 1 + np.maximum(0, -(-(sizes - WINDOW) // STEP)), 0)
    text = np.repeat(np.arange(len(sizes)), counts)
    number = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    return words.first[text] + number * STEP, text


def _window_words(words: Words, starts: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Word positions of each window; -1 after the end of its text."""
    at = starts[:, None] + np.arange(WINDOW)
    return np.where(at < words.first[text + 1][:, None], at, -1)


def _pieces(words: Words, at: np.ndarray) -> np.ndarray:
    """Hashes of the words at some positions and of their stems, one row per word.

    A word shorter than a stem stands in its place.
    """
    starts, sizes = words.starts[at], words.ends[at] - words.starts[at]
    pieces = np.repeat(words.hashes[at][:, None], len(STEM_BYTES) + 1, axis=1)
    stem = np.zeros(len(at), np.uint64)
    for size in range(1, STEM_BYTES.stop):
        byte = words.data[np.minimum(starts + size - 1, len(words.data) - 1)]
        stem = (stem + byte + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        if size in STEM_BYTES:
            np.copyto(pieces[:, STEM_BYTES.index(size)], mix(stem), where=sizes >= size)
    return pieces


class Evidence(NamedTuple):
    """Words and stems that tell toxic texts, by hash, and the rank of each; ``scores`` has the log odds by rank.

    Rank 0 is for all others; the most telling one has the highest.
    """

    pieces: np.ndarray
    ranks: np.ndarray
    scores: np.ndarray

    def rank(self, words: Words, at: np.ndarray) -> np.ndarray:
        """Rank of the most telling piece of each of the words at some positions."""
        pieces = _pieces(words, at)
        place = np.searchsorted(self.pieces, pieces)
        return np.where(self.pieces[place] == pieces, self.ranks[place], 0).max(1)


def _vocabulary(words: Words, evidence: Evidence) -> tuple[Vocabulary, np.ndarray]:
    """Distinct words with their trigrams, and the vocabulary row of each word."""
    _, at, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
    starts, ends = words.starts[at], words.ends[at]
    sizes = ends - starts
    first = np.concatenate([[0], np.cumsum(sizes)])
    middle = np.arange(first[-1]) - np.repeat(first[:-1] - starts, sizes)
    data = words.data.astype(np.uint32)
    before = np.where(middle > np.repeat(starts, sizes), data[middle - 1], 32)
    after = np.where(middle + 1 < np.repeat(ends, sizes), data[np.minimum(middle + 1, len(data) - 1)], 32)
    trigrams = (before * np.uint32(0x10001) + data[middle] * np.uint32(0x101) + after) * np.uint32(0x9E3779B1)
    return Vocabulary(evidence.rank(words, at), trigrams >> np.uint32(32 - TRIGRAM_BITS), first), inverse


class Model(NamedTuple):
    """The network, and the evidence whose ranks are the rows of its word embeddings."""

    parameters: dict[str, np.ndarray]
    evidence: Evidence


def score_texts(texts: pa.Array, model: Model) -> np.ndarray:
    """Score of each text: that of its most toxic window."""
    scores = np.zeros(len(texts))
    words = _split(texts)
    if len(words.hashes):
        vocabulary, rows = _vocabulary(words, model.evidence)
        starts, text = _windows(words)
        at = _window_words(words, starts, text)
        np.maximum.at(scores, text, score_windows(model.parameters, vocabulary, np.where(at < 0, -1, rows[at])))
    return scores


def _evidence(labelled: DataFrame) -> Evidence | None:
    """What the labelled texts tell of words and stems; None without texts of both classes."""

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_groups(batches, "text"):
            words = _split(batch.column("text"))
            toxic = batch.column("toxic").to_numpy() > 0
            text = np.repeat(np.arange(batch.num_rows), np.diff(words.first))
            keys = _pieces(words, np.arange(len(text))).ravel()
            text = np.repeat(text, len(STEM_BYTES) + 1)
            order = np.lexsort((text, keys))
            keys, text = keys[order], text[order]
            new = np.ones(len(keys), bool)
            new[1:] = (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])
            keys, at = np.unique(keys[new], return_inverse=True)
            seen = [np.bincount(at[toxic[text[new]] == kind], minlength=len(keys)) for kind in (False, True)]
            yield pa.RecordBatch.from_arrays(
                [pa.concat_arrays([pa.array(keys.view(np.int64)), pa.nulls(1, pa.int64())]),
                 *(pa.array(np.append(n, (toxic == kind).sum())) for n, kind in zip(seen, (False, True)))],
                ["key", "clean", "toxic"])

    # The null key counts all texts.
    table = labelled.select("toxic", "text").mapInArrow(present, "key long, clean long, toxic long").groupBy("key").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")) \
        .where(F.col("key").isNull() | (F.col("toxic") >= LEAST_TEXTS)).orderBy("key").toArrow()
    clean, toxic = table["clean"].to_numpy(), table["toxic"].to_numpy()
    if not len(clean) or not clean[0] or not toxic[0]:
        return None
    share = toxic[0] / (clean[0] + toxic[0])
    scores = np.log((toxic[1:] + PRIOR_TEXTS * share) / (clean[1:] + PRIOR_TEXTS * (1 - share)) * (1 - share) / share)
    telling = np.flatnonzero(scores >= LEAST_EVIDENCE)
    telling = telling[np.argsort(scores[telling], kind="stable")]
    pieces = np.append(table["key"][1:].to_numpy()[telling].view(np.uint64), np.uint64(2**64 - 1))
    order = np.argsort(pieces, kind="stable")
    return Evidence(pieces[order], np.append(np.arange(1, len(pieces)), 0)[order], np.append(0, scores[telling]))


def _training_windows(labelled: DataFrame, evidence: Evidence) -> pa.Table:
    """Chosen windows as lower-case texts of at most ``WINDOW`` words: (toxic, text)."""

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_groups(batches, "text"):
            words = _split(batch.column("text"))
            toxic = batch.column("toxic").to_numpy()
            starts, text = _windows(words)
            at = _window_words(words, starts, text)
            told = evidence.scores[evidence.rank(words, np.arange(len(words.hashes)))]
            suspicion = np.where(at < 0, 0, told[at]).sum(1)
            order = np.lexsort((-suspicion, text))
            place = np.arange(len(order)) - np.searchsorted(text, text)
            picked = order[place < np.where(toxic[text] > 0, 1, 3)]
            data = words.data.tobytes()
            texts = [b" ".join(data[words.starts[i]:words.ends[i]] for i in at[w] if i >= 0) for w in picked]
            yield pa.RecordBatch.from_arrays(
                [pa.array(toxic[text[picked]].astype(np.int32)), pa.array(texts, pa.binary())], ["toxic", "text"])

    return labelled.select("toxic", "text").mapInArrow(chosen, "toxic int, text binary").orderBy("toxic", "text").toArrow()


def training_labels(labels: DataFrame, count: int) -> DataFrame:
    """The ``count`` labels of each class whose ids have the smallest hashes: (doc_id, toxic).

    Each partition hands on no more than that many.
    """
    clean, toxic = (labels.where((F.col("toxic") == kind) & F.col("doc_id").isNotNull()).select("doc_id", "toxic")
                    .orderBy(F.xxhash64("doc_id"), "doc_id").limit(count) for kind in (0, 1))
    return clean.unionByName(toxic)


def train(docs: DataFrame, labels: DataFrame, train_docs: int = TRAIN_DOCS) -> Model | None:
    """Fit the network to ``labels`` (doc_id, toxic) of ``docs`` (doc_id, text).

    Of each class those ``train_docs`` labels are used whose ids have the smallest hashes.
    None if a class has no window to learn from.
    """
    chosen = training_labels(labels, train_docs)
    labelled = docs.where(F.col("text").isNotNull()).select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    evidence = _evidence(labelled)
    if evidence is None:
        return None
    windows = _training_windows(labelled, evidence)
    toxic = windows["toxic"].to_numpy()
    if len(set(toxic.tolist())) < 2:
        return None
    words = _words(windows["text"].combine_chunks())
    vocabulary, rows = _vocabulary(words, evidence)
    at = _window_words(words, words.first[:-1], np.arange(len(toxic)))
    start = new_parameters(evidence.scores, 1 << TRIGRAM_BITS)
    return Model(fit(start, vocabulary, np.where(at < 0, -1, rows[at]), toxic.astype(np.float32)), evidence)


def score(docs: DataFrame, model: Model | None) -> DataFrame:
    """(doc_id, score) of every row of ``docs`` (doc_id, text)."""
    if model is None:
        return docs.select(F.col("doc_id").cast("long"), F.lit(0.0).alias("score"))
    known = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_groups(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(score_texts(batch.column("text"), known.value))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")) \
        .mapInArrow(scored, "doc_id long, score double")


def _held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(~_held_out(F.col("doc_id")))
    return score(docs, train(docs, labels)).select(
        "doc_id", _held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
