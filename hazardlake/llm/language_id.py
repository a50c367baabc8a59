"""Language identification by unigrams of pieces, summed over all segmentations.

The vocabulary is that of a public tokenizer: its pieces of up to eight bytes and every single
byte. Each language has a probability per piece. The probability of a word is the sum over all
ways to cut it into pieces, computed by a forward pass over its bytes; the score of a text
multiplies those of its words. The probabilities are fitted by expectation maximisation to
the word counts of a bounded sample of labelled documents, at most ``TRAIN_DOCS`` a language.

A text is lower-cased and cut at every ASCII character that is no letter; a word of more than
``PART_BYTES`` bytes is scored in parts. Null texts and texts without a letter are ``und`` with
score 0, and so are all texts if no labelled document can be learned from. Ties go to the
language that sorts first. Equal texts get equal results.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazardlake.llm.tokenizer_files import tokenizer_file
from hazardlake.llm.words import LETTERS, Words, hash_words, text_groups
from hazardlake.sources.tables import read_table

#: Labelled documents used per language.
TRAIN_DOCS = 400
#: Rounds of expectation maximisation.
TRAIN_ROUNDS = 4
#: Longest piece of the vocabulary, in bytes; it must fit a 64-bit integer.
PIECE_BYTES = 8
PART_BYTES = 48
UNKNOWN = "und"

_SLOT_BITS = 20


class Pieces:
    """Byte strings found by their packed value in hash tables without collisions."""

    def __init__(self, pieces: list[bytes]):
        self.count = len(pieces)
        keys = np.array([int.from_bytes(piece, "little") for piece in pieces], np.uint64)
        keys += np.array([len(piece) % PIECE_BYTES for piece in pieces], np.uint64) << np.uint64(61)
        self.tables = []
        left = np.arange(len(keys))
        rng = np.random.default_rng(5)
        while len(left):
            factor = rng.integers(1, 2**64, dtype=np.uint64, endpoint=False) | np.uint64(1)
            slots = (keys[left] * factor) >> np.uint64(64 - _SLOT_BITS)
            _, first = np.unique(slots, return_index=True)
            table = np.full(1 << _SLOT_BITS, -1, np.int32)
            table[slots[first]] = left[first]
            self.tables.append((factor, table))
            left = np.delete(left, first)
        self.keys = np.append(keys, np.uint64(0))

    def find(self, keys: np.ndarray, length: int) -> np.ndarray:
        """Index of each packed string of ``length`` bytes; ``count`` where it is no piece."""
        keys = keys + (np.uint64(length % PIECE_BYTES) << np.uint64(61))
        found = np.full(len(keys), self.count, np.int32)
        for factor, table in self.tables:
            at = table[(keys * factor) >> np.uint64(64 - _SLOT_BITS)]
            np.copyto(found, at, where=(at >= 0) & (self.keys[at] == keys))
        return found


def read_pieces(model_file: str) -> Pieces:
    """Lower-case pieces of a sentencepiece vocabulary, a space marking the start of a word."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    words = (model.id_to_piece(i) for i in range(model.vocab_size()) if not model.is_byte(i) and not model.is_control(i))
    texts = {word.replace("▁", " ").lower().encode() for word in words}
    single = {bytes([byte]) for byte in range(256)}
    return Pieces(sorted(single | {text for text in texts if 0 < len(text) <= PIECE_BYTES}))


class Model(NamedTuple):
    """Languages and their piece probabilities, times a constant per byte that keeps sums in range."""

    languages: list[str]
    pieces: Pieces
    weights: np.ndarray


_SCALE = 24.0


def _lengths_of(pieces: Pieces) -> np.ndarray:
    tags = (pieces.keys[:-1] >> np.uint64(61)).astype(int)
    return np.where(tags == 0, PIECE_BYTES, tags)


class _Lattice:
    """All pieces in a list of words of at most ``PART_BYTES`` bytes, longest word first."""

    def __init__(self, words: list[bytes], pieces: Pieces):
        self.order = np.argsort([-len(word) for word in words], kind="stable")
        lengths = np.array([len(words[i]) for i in self.order])
        self.longest = int(lengths[0])
        #: Words that have more than i bytes come first.
        self.active = [int(np.searchsorted(-lengths, -i, "left")) for i in range(self.longest + 1)]
        data = np.zeros((len(words), self.longest), np.uint8)
        data[np.arange(self.longest) < lengths[:, None]] = np.frombuffer(b"".join(words[i] for i in self.order), np.uint8)
        self.edges = []
        for end in range(1, self.longest + 1):
            n = int(np.searchsorted(-lengths, -end, "right"))
            packed = np.zeros(n, np.uint64)
            for size in range(1, min(end, PIECE_BYTES) + 1):
                packed = (packed << np.uint64(8)) | data[:n, end - size]
                found = pieces.find(packed, size)
                rows = np.flatnonzero(found < pieces.count)
                if len(rows):
                    self.edges.append((end - size, end, rows, found[rows]))
        self.lengths = lengths

    def forward(self, weights: np.ndarray) -> np.ndarray:
        """Sum over all segmentations of each prefix, per word, end and language."""
        sums = np.zeros((self.longest + 1, len(self.lengths), weights.shape[1]))
        sums[0] = 1
        for start, end, rows, piece in self.edges:
            sums[end, rows] += sums[start, rows] * weights[piece]
        return sums

    def totals(self, weights: np.ndarray) -> np.ndarray:
        """Log of the sum over all segmentations of each word, in the order the words came."""
        sums = self.forward(weights)[self.lengths, np.arange(len(self.lengths))]
        out = np.empty_like(sums)
        out[self.order] = np.log(sums)
        return out

    def expected(self, weights: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Expected uses of each piece over words that occur ``counts`` times in each language."""
        sums = self.forward(weights)
        after = np.zeros_like(sums)
        rows = np.arange(len(self.lengths))
        after[self.lengths, rows] = counts[self.order] / sums[self.lengths, rows]
        uses = np.zeros_like(weights)
        for start, end, rows, piece in reversed(self.edges):
            through = after[end, rows] * weights[piece]
            after[start, rows] += through
            np.add.at(uses, piece, through * sums[start, rows])
        return uses


def _distinct(words: Words) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words in parts that start with a space; the word of each part; inverse; counts."""
    _, at, inverse, counts = np.unique(words.hashes, return_index=True, return_inverse=True, return_counts=True)
    data = words.data.tobytes()
    parts, owner = [], []
    for i, (start, end) in enumerate(zip(words.starts[at].tolist(), words.ends[at].tolist())):
        word = b" " + data[start:end]
        for cut in range(0, len(word), PART_BYTES):
            parts.append(word[cut:cut + PART_BYTES])
            owner.append(i)
    return parts, np.array(owner, np.int64), inverse, counts


def word_counts(docs: DataFrame) -> DataFrame:
    """Occurrences of each word part per language of ``docs`` (lang, text)."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_groups(batches, "text"):
            for language in pc.unique(batch.column("lang")):
                texts = batch.column("text").filter(pc.equal(batch.column("lang"), language))
                parts, owner, _, counts = _distinct(hash_words(pc.utf8_lower(texts), word_bytes=LETTERS))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language.as_py()] * len(parts), pa.string()), pa.array(parts, pa.binary()),
                     pa.array(counts[owner] if len(owner) else [], pa.int64())], ["lang", "word", "n"])

    return docs.select("lang", "text").mapInArrow(counted, "lang string, word binary, n long") \
        .groupBy("lang", "word").agg(F.sum("n").alias("n"))


def train(docs: DataFrame, model_file: str, train_docs: int = TRAIN_DOCS) -> Model:
    """Fit the piece probabilities of every language in ``docs`` (doc_id, text, lang).

    Per language the ``train_docs`` documents whose ids have the smallest hashes are used.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = labelled.select("doc_id", "lang").withColumn("rank", rank).where(F.col("rank") <= train_docs)
    sample = labelled.join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id")
    table = word_counts(sample).toArrow()
    pieces = read_pieces(model_file)
    if not table.num_rows:
        return Model([], pieces, np.zeros((pieces.count + 1, 0)))
    languages = sorted(set(table["lang"].to_pylist()))
    words = pc.unique(table["word"])
    counts = np.zeros((len(words), len(languages)))
    counts[pc.index_in(table["word"], words).to_numpy(),
           pc.index_in(table["lang"], pa.array(languages)).to_numpy()] = table["n"].to_numpy()
    lattice = _Lattice(words.to_pylist(), pieces)
    scale = _SCALE ** _lengths_of(pieces)[:, None]
    weights = np.full((pieces.count, len(languages)), 1 / pieces.count) * scale
    for _ in range(TRAIN_ROUNDS):
        uses = lattice.expected(weights, counts) + 0.05
        weights = uses / uses.sum(0) * scale
    return Model(languages, pieces, weights)


def _score(texts: pa.Array, model: Model) -> tuple[list[str], np.ndarray]:
    """The likeliest language of each text and its probability among the languages."""
    words = hash_words(pc.utf8_lower(texts), word_bytes=LETTERS)
    logs = np.zeros((len(texts), len(model.languages)))
    if len(words.hashes) and model.languages:
        parts, owner, inverse, _ = _distinct(words)
        per_word = np.zeros((owner[-1] + 1, len(model.languages)))
        np.add.at(per_word, owner, _Lattice(parts, model.pieces).totals(model.weights))
        total = np.concatenate([np.zeros((1, len(model.languages))), np.cumsum(per_word[inverse], 0)])
        logs = total[words.first[1:]] - total[words.first[:-1]]
    ascii_letters = hash_words(texts, word_bytes=LETTERS & (np.arange(256) < 128)).first
    known = np.diff(ascii_letters) > 0
    for i in np.flatnonzero(~known & (np.diff(words.first) > 0)):
        known[i] = any(map(str.isalpha, texts[int(i)].as_py()))
    if not model.languages:
        return [UNKNOWN] * len(texts), np.zeros(len(texts))
    best = logs.argmax(1)
    scores = 1 / np.exp(logs - logs.max(1, keepdims=True)).sum(1)
    return [model.languages[i] if k else UNKNOWN for i, k in zip(best, known)], np.where(known, scores, 0.0)


def predict(docs: DataFrame, model: Model, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``docs`` with ``lang_pred`` and ``score`` of the column ``text``."""
    known = docs.sparkSession.sparkContext.broadcast(model)
    schema = docs.select(*keep).schema.add("lang_pred", "string").add("score", "double")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_groups(batches, "scored_text"):
            languages, scores = _score(batch.column("scored_text"), known.value)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(languages, pa.string()), pa.array(scores)],
                [*keep, "lang_pred", "score"])

    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("scored_text")
    return docs.select(*keep, text).mapInArrow(scored, schema)


def _held_out(doc_id: str = "doc_id") -> Column:
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Predicted language of every document, learned from two thirds of them."""
    docs = read_table(spark, data_dir, "documents")
    model = train(docs.where(~_held_out()), tokenizer_file("piece_bpe_32k.model", tokenizer_dir))
    return predict(docs, model, ["doc_id"]).select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")
