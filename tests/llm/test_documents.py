"""Text operators against plain Python on small made-up documents with odd rows."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hazardlake.llm import exact_dedup, language_id, packing, token_counts, toxicity
from hazardlake.llm.bpe import ByteBPE, decode, encode, load_bpe
from hazardlake.llm.tokenizer_files import tokenizer_file
from hazardlake.llm.words import hash_words

SCHEMA = "doc_id long, text string, lang string, id string, n long"


def _passage(start: int, words: int) -> str:
    return " ".join(f"w{i}" for i in range(start, start + words))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Invented texts: copies, near copies, shared passages, odd white space, empty and null."""
    long = _passage(0, 300)
    out = [None, "", "   ", "one", "One", "a  b\n\n c", "x y  \t z  ", long, long, long.replace("w7 ", "v7 "),
           long.upper(), _passage(290, 60), "start " + _passage(100, 13) + " end", "start " + _passage(100, 12) + " end",
           "don't   stop 123 été 漢字 <|endoftext|> \U0001f600", "q" * 5000, "tail   ", "\n \n x"]
    return dict(enumerate(out, 1))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, None, "clash", i) for i, t in texts.items()], SCHEMA).repartition(3)


def test_encoding_equals_the_library_and_decodes_to_the_text(docs, texts):
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    library: tiktoken.Encoding = ByteBPE(path).encoding
    rows = docs.select("doc_id", encode(docs.text, path).alias("ids"))
    for row in rows.select("doc_id", "ids", decode(rows.ids, path).alias("back")).collect():
        text = texts[row.doc_id]
        if text is None:
            assert row.ids is None and row.back is None
        else:
            assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(text)
            assert bytes(row.back) == text.encode()


def test_long_white_space_is_encoded_as_the_library_would(monkeypatch):
    ranks = ByteBPE(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    for space in (" ", "\n", " \n\t", "\u3000"):
        million = space * 2_000_000
        for text in (million, f"one{million}two  x", f"{million}  .", f"a {million}"):
            assert ranks.decode(ranks.encode(text)) == text.encode()
    monkeypatch.setattr("hazardlake.llm.bpe.LONG_SPACE_CHARS", 6)
    for space in ("        ", "\n\n\n\n\n\n\n\n", " \n" * 5, "       \x1c    "):
        for text in (space, f"one{space}two{space}", f"{space}.7", f"a {space}{space}b", f"x{space}\n'll go"):
            assert np.frombuffer(ranks.encode(text), "<u4").tolist() == ranks.encoding.encode_ordinary(text)


@pytest.mark.parametrize("frequent", [0, 20, 1 << 20])
def test_token_counts_equal_the_library(docs, texts, frequent):
    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, path, frequent).collect()}
    assert got == {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids))
                   for i, t in texts.items()}


def test_packing_places_every_id_once_without_padding(docs, texts):
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    found, filled = defaultdict(dict), defaultdict(dict)
    for r in packing.pack(docs, tokenizer_file("byte_bpe_50k.tiktoken"), 64).collect():
        found[r.doc_id][r.start] = r.ids
        filled[r.sequence_id][r.offset] = r.length
    for i, text in texts.items():
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        assert np.frombuffer(b"".join(found[i][k] for k in sorted(found[i])), "<u4").tolist() == ids
    for pieces in filled.values():
        total = 0
        for offset in sorted(pieces):
            assert offset == total
            total += pieces[offset]
        assert total <= 64 and total & (total - 1) == 0


def test_packer_keeps_its_memory_bounded():
    packer = packing.Packer(100, max_open=10)
    done = [window for i in range(500) for window in packer.add(i, bytes(4 * 60))]
    assert packer.counts.sum() <= 11
    done += list(packer.finish())
    assert sum(len(piece.ids) for window in done for piece in window) == 500 * 240


def test_exact_copies(docs, texts):
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[text or ""].append(i)
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.mark_copies(docs).collect()}
    assert got == {i: (max(groups[t or ""]), len(groups[t or ""]), i == max(groups[t or ""])) for i, t in texts.items()}


def test_digest_index_deletes_and_grows():
    index = exact_dedup.DigestIndex(buckets=2)
    digests = [hashlib.sha256(str(i).encode()).digest() for i in range(3000)]
    for i, digest in enumerate(digests):
        index.add(digest, i, 1)
    for digest in digests[::2]:
        index.remove(digest)
    index.remove(digests[0])
    assert [index.find(d) is not None for d in digests] == [bool(i % 2) for i in range(3000)]


def test_removed_text_counts_as_new(docs):
    index = exact_dedup.build_index(docs)
    gone = exact_dedup.update_index(index, docs.where("doc_id = 4"), docs.where("doc_id = 8"))
    rows = {(r.keep_id, r.group_size) for r in gone.collect()}
    assert (4, 2) in rows and (7, 1) in rows and not any(keep in (8, 9) for keep, _ in rows)


def _without_repeats(texts: dict[int, str | None], window: int) -> dict[int, bytes]:
    first, out = {}, {}
    for i, text in sorted(texts.items()):
        words = (text or "").encode().split()
        covered = set()
        for at in range(len(words) - window + 1):
            if first.setdefault(tuple(words[at:at + window]), i) < i:
                covered.update(range(at, at + window))
        out[i] = b" ".join(word for at, word in enumerate(words) if at not in covered)
    return out


def _components(texts: dict[int, str | None], length: int, percent: int) -> dict[int, int]:
    sets = {}
    for i, text in texts.items():
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k:k + length]) for k in range(max(1, len(words) - length + 1))} if words else set()
    label = {i: i for i in texts}
    for a in texts:
        for b in texts:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {i: new if x == old else x for i, x in label.items()}
    return label


def test_languages_are_told_apart(spark):
    rng = np.random.default_rng(2)
    syllables = {"aa": ["ba", "na", "ka", "la"], "bb": ["sch", "ung", "ein", "er"]}
    rows = [(i, " ".join("".join(rng.choice(syllables[lang], 3)) for _ in range(30)), lang, None, None)
            for i, lang in enumerate(["aa", "bb"] * 20)]
    odd = [(100, None, "aa", None, None), (101, "12 + 3", "bb", None, None), (102, "", None, None, None)]
    docs = spark.createDataFrame(rows + odd, SCHEMA)
    model = language_id.train(docs.where("doc_id < 20 or doc_id > 99"), tokenizer_file("piece_bpe_32k.model"))
    got = {r.doc_id: r for r in language_id.predict(docs, model, ["doc_id"]).collect()}
    assert all(got[i].lang_pred == lang and got[i].score > 0.9 for i, _, lang, _, _ in rows)
    assert all(got[i].lang_pred == "und" and got[i].score == 0 for i in (100, 101, 102))


def test_toxic_texts_score_high(spark):
    """The word "zork" stands for an insult; the other words are invented."""
    rng = np.random.default_rng(3)
    rows, labels = [], []
    for i in range(240):
        words = [f"w{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in rng.integers(0, 200, rng.integers(5, 120))]
        if i % 3 == 0:
            words[int(rng.integers(0, len(words)))] = "zork"
        rows.append((i, " ".join(words), None, None, None))
        labels.append((i, int(i % 3 == 0)))
    docs = spark.createDataFrame(rows + [(900, None, None, None, None), (901, "", None, None, None)], SCHEMA)
    model = toxicity.train(docs.where("doc_id < 180"), spark.createDataFrame(labels, "doc_id long, toxic int"))
    got = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    right = Counter((got[i] >= 0.5) == bool(toxic) for i, toxic in labels[180:])
    assert right[True] >= 55 and got[900] == got[901] == 0


def test_toxic_stems_are_learned_beside_a_frequent_insult(spark):
    """The word "zork" and the forms of "brulm" stand for insults; all words are invented."""
    rng = np.random.default_rng(5)
    rows, labels = [], []
    for i in range(600):
        words = ["".join(rng.choice(list("aeioustnr"), 6)) for _ in range(60)]
        kind = i % 10
        if kind < 2:
            words[7] = "zork"
        elif kind == 2:
            for at in (20, 24, 29):
                words[at] = "brulm" + "".join(rng.choice(list("aeioustnr"), 3))
        rows.append((i, " ".join(words), None, None, None))
        labels.append((i, int(kind < 3)))
    docs = spark.createDataFrame(rows, SCHEMA)
    model = toxicity.train(docs.where("doc_id < 400"), spark.createDataFrame(labels, "doc_id long, toxic int"))
    got = {r.doc_id: r.score >= 0.5 for r in toxicity.score(docs.where("doc_id >= 400"), model).collect()}
    assert sum(got[i] for i in got if i % 10 == 2) >= 18
    assert sum(got[i] for i in got if i % 10 > 2) <= 7


def test_training_labels_are_trimmed_in_every_partition(spark):
    labels = spark.range(9000).selectExpr("id as doc_id", "int(id % 3) as toxic").repartition(4)
    chosen = toxicity.training_labels(labels, 1500)
    hashes = {r.doc_id: r.hash for r in labels.select("doc_id", F.xxhash64("doc_id").alias("hash")).collect()}
    expected = {i for kind in (0, 1) for i in sorted(range(kind, 9000, 3), key=hashes.get)[:1500]}
    assert {r.doc_id for r in chosen.collect()} == expected
    plan = chosen._jdf.queryExecution().executedPlan().toString()
    assert plan.count("TakeOrderedAndProject") >= 2 and "Window" not in plan


def test_long_runs_of_letters_are_read_to_their_end():
    words = toxicity._split(pa.array(["Ab " + "".join(map(chr, range(0x4E00, 0x4E64))), "x" * 64]))
    assert (words.ends - words.starts).tolist() == [2, 64, 64, 64, 64, 44, 64] and words.first.tolist() == [0, 6, 7]
    everywhere = toxicity.Evidence(np.array([2**64 - 1], np.uint64), np.zeros(1, int), np.zeros(1))
    assert len(toxicity._vocabulary(words, everywhere)[0].trigrams) == 2 + 300 + 64


def test_words_of_sliced_columns():
    column = pa.array(["skip", "a b", None, "b"]).slice(1)
    words = hash_words(column)
    assert words.first.tolist() == [0, 2, 2, 3] and words.hashes[1] == words.hashes[2]


def test_pipeline_on_sample_documents(spark, small_dir):
    import corpus_pipeline

    source = spark.read.parquet(os.path.join(small_dir, "documents.parquet")).select("doc_id", "text", "lang")
    docs = source
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir)
        assert docs.columns == source.columns
    assert 0.8 * source.count() < docs.count() < source.count()


def test_packing_leaves_no_words_in_python_workers(spark):
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    docs = spark.range(200, numPartitions=4).selectExpr("id AS doc_id", "concat('some words and number ', id) AS text")
    assert packing.pack(docs, ranks).count() >= 200

    def known(parts):
        for part in parts:
            yield part.assign(id=len(load_bpe(ranks, packing.SPECIAL_TOKENS).words))

    assert {r.id for r in spark.range(8, numPartitions=4).mapInPandas(known, "id long").collect()} == {0}
