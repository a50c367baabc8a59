"""Byte-level BPE encoding and decoding of whole texts.

The tiktoken library encodes with a local rank file. A text is first cut at spaces where no
match of the split pattern can cross, so that long texts never reach the pattern matcher in one
piece and a word met before costs one lookup. Ids travel as packed little-endian unsigned
32-bit integers, four bytes an id: compact to store, and ready for digests and slicing.

Null texts give null ids, empty texts give no ids, and equal texts give equal ids. Decoding
returns the raw bytes, which need not be valid UTF-8 when ids were cut from a longer text.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlake.llm.tokenizer_files import tokenizer_file
from hazardlake.sources.tables import read_table

#: Contractions, then letters, digits or other signs with at most one space before, then white space.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
#: Words remembered by one Python worker; when full, the memory starts anew.
KNOWN_WORDS = 700_000
#: Longer words are encoded each time instead of remembered.
KNOWN_WORD_CHARS = 40
#: Characters after which a text with runs of white space is cut at the next safe boundary.
PART_CHARS = 1 << 16

#: Runs of white space longer than this are encoded apart from the pattern, whose matcher would run out of memory.
LONG_SPACE_CHARS = 1 << 16
#: White space as the split pattern sees it.
_SPACES = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")

_MIDDLE_SPACE = re.compile(r"\s (?!\S)")
_SAFE_SPACE = re.compile(r"(?<=\S) ")


class _SpacedWords(dict):
    """Packed ids of each word with one space before it."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(" " + word)
        if len(word) <= KNOWN_WORD_CHARS:
            if len(self) >= KNOWN_WORDS:
                self.clear()
            self[word] = ids
        return ids


def _packed(ids: np.ndarray) -> bytes:
    return ids.astype("<u4", copy=False).tobytes()


class ByteBPE:
    """Encoder and decoder for one rank file; ``special_tokens`` maps strings to ids."""

    def __init__(self, rank_file: str, special_tokens: dict[str, int] | None = None):
        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.special = dict(special_tokens or {})
        self.encoding = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=self.special)
        # Takes every text as a single piece, as the split pattern does with a run of white space.
        self.one_piece = tiktoken.Encoding("one piece", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
        self.words = _SpacedWords(self._encode_part)

    def _encode_part(self, text: str) -> bytes:
        if len(text) > LONG_SPACE_CHARS:
            return b"".join(self._around_long_spaces(text))
        return self._by_pattern(text)

    def _by_pattern(self, text: str) -> bytes:
        return _packed(self.encoding.encode_to_numpy(text, allowed_special="all", disallowed_special=()))

    def _around_long_spaces(self, text: str) -> Iterator[bytes]:
        """Ids of each long run of white space, as one piece, and of the text between them.

        The last character of a run belongs to the text that follows.
        """
        at = 0
        for run in _SPACES.finditer(text):
            if run.end() - run.start() > LONG_SPACE_CHARS:
                if at < run.start():
                    yield self._by_pattern(text[at:run.start()])
                to = run.end() - (run.end() < len(text))
                yield _packed(self.one_piece.encode_to_numpy(text[run.start():to]))
                at = to
        if at < len(text):
            yield self._by_pattern(text[at:])

    def encode(self, text: str) -> bytes:
        """Packed ids of a text.

        A space is a boundary of the split pattern unless it has white space before it and
        white space or the end of the text after it.
        """
        if any(token in text for token in self.special):
            return self._encode_part(text)
        if _MIDDLE_SPACE.search(text):
            return b"".join(map(self._encode_part, self._parts(text)))
        first, *rest = text.split(" ")
        return self._encode_part(first) + b"".join(map(self.words.__getitem__, rest))

    @staticmethod
    def _parts(text: str):
        at = 0
        while at < len(text):
            cut = _SAFE_SPACE.search(text, at + PART_CHARS)
            to = cut.start() if cut else len(text)
            yield text[at:to]
            at = to

    def decode(self, packed: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        return self.encoding.decode_bytes(np.frombuffer(packed, "<u4").tolist())


@cache
def load_bpe(rank_file: str, special_tokens: tuple[tuple[str, int], ...] = ()) -> ByteBPE:
    """The encoder of a rank file, loaded once per Python worker."""
    return ByteBPE(rank_file, dict(special_tokens))


def encode(text: Column, rank_file: str) -> Column:
    """Packed ids of a string column."""

    @F.pandas_udf("binary")
    def packed_ids(texts: pd.Series) -> pd.Series:
        return texts.map(load_bpe(rank_file).encode, na_action="ignore")

    return packed_ids(text)


def decode(ids: Column, rank_file: str) -> Column:
    """Bytes that a column of packed ids stands for."""

    @F.pandas_udf("binary")
    def text_bytes(packed: pd.Series) -> pd.Series:
        return packed.map(load_bpe(rank_file).decode, na_action="ignore")

    return text_bytes(ids)


def encode_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded and decoded again, as token count and digests of ids and bytes.

    A null text counts as empty. A row of ``documents`` gives one row, repeated rows too.
    """
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    encoded = read_table(spark, data_dir, "documents").select(
        "doc_id", encode(F.coalesce("text", F.lit("")), ranks).alias("ids"))
    return encoded.select("doc_id", "ids", decode(F.col("ids"), ranks).alias("decoded")).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
