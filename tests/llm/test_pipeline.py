"""The corpus pipeline over small made-up documents with odd rows and clashing column names."""

from __future__ import annotations

import corpus_pipeline
from hazardlake.llm.bpe import ByteBPE
from hazardlake.llm.tokenizer_files import tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept_id long, row string, kept string"


def _write(spark, folder, texts):
    rows = [(i, text, None, "s", 1, i, "clash", None) for i, text in texts]
    spark.createDataFrame(rows, SCHEMA).repartition(2).write.parquet(f"{folder}/documents.parquet")
    return str(folder)


def test_every_text_is_packed_once(spark, tmp_path):
    story = " ".join(f"word{i}" for i in range(200))
    texts = [(1, story), (2, story), (3, story), (3, story), (4, story.replace("word7 ", "other ")), (5, None), (6, ""), (7, "12 34"),
             (8, "A short one."), (8, "A short one.")]
    pieces = corpus_pipeline.run(spark, _write(spark, tmp_path, texts)).collect()
    ranks = ByteBPE(tokenizer_file("byte_bpe_50k.tiktoken"))
    found = {}
    for piece in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        found[piece.doc_id] = found.get(piece.doc_id, b"") + piece.ids
    assert {i: ranks.decode(ids[:-4]).decode() for i, ids in found.items()} == {3: story, 8: "A short one."}


def test_no_documents(spark, tmp_path):
    assert corpus_pipeline.run(spark, _write(spark, tmp_path, [])).isEmpty()
