"""Benchmark passages in documents against a plain search, on small made-up texts."""

from __future__ import annotations

import random
import re

import pytest

from hazardlake.llm import decontamination

DOCS = "doc_id long, text string, window string, item_id long"
ITEMS = "item_id long, text string, doc_id string"


def _words(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def _expected(docs: list[tuple], items: list[tuple], size: int) -> list[tuple]:
    out = []
    for doc_id, text, *_ in docs:
        words, hit, found = _words(text), set(), set()
        for item_id, passage, *_ in items:
            item = _words(passage)
            for start in range(max(1, len(item) - size + 1) if item else 0):
                window = item[start:start + size]
                for at in range(len(words) - len(window) + 1):
                    if words[at:at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        found.add(str(item_id))
        out.append((str(doc_id), len(words), len(hit), sorted(found)))
    return sorted(out)


def _found(spark, docs, items, folder, size) -> list[tuple]:
    rows = decontamination.find_leaks(spark.createDataFrame(docs, DOCS).repartition(3), spark.createDataFrame(items, ITEMS),
                                      folder, size).collect()
    return sorted((str(r.doc_id), r.n_words, r.n_hit, r["items"]) for r in rows)


@pytest.mark.parametrize("size,block", [(10, 4096), (10, 5), (4, 3), (3, 4096), (1, 2)])
def test_leaks_equal_a_plain_search(spark, tmp_path, monkeypatch, size, block):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", block)
    draw = random.Random(size + block)

    def text(n: int) -> str:
        return " ".join(draw.choice(["a", "B", "été", "7", "Z-z", "漢字"]) for _ in range(n))

    items = [(i, text(draw.randrange(1, 14)), "clash") for i in range(25)]
    items += [(100, None, None), (101, "", None), (102, " -- ", None), (10, items[9][1], None), (103, "É;a", None)]
    docs = [(i, text(draw.randrange(40)), "clash", i) for i in range(30)]
    docs += [(50, items[3][1].upper() + "\n" + items[4][1], None, 1), (51, None, None, None), (52, "", None, None),
             (None, items[5][1], None, None), (53, "É;A", None, None)] + [(54, "x, " + items[6][1] + "." + text(99), None, 1)] * 3
    assert _found(spark, docs, items, str(tmp_path / "t"), size) == _expected(docs, items, size)


def test_empty_tables(spark, tmp_path):
    docs, items = [(1, "some words", None, None)], [(1, "some words", None)]
    assert _found(spark, [], items, str(tmp_path / "a"), 10) == []
    assert _found(spark, docs, [], str(tmp_path / "b"), 10) == [("1", 2, 0, [])]


def test_plan_has_no_python(spark, small_dir):
    plan = decontamination.contaminated_documents(spark, small_dir)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
