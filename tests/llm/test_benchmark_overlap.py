"""Benchmark overlap against a plain search for every window of every item."""

import hashlib
import random
import re

import pytest

from coursepulse.llm import benchmark_overlap
from coursepulse.llm.benchmark_overlap import benchmark_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, n_words string, overlap int"
ITEMS = "item_id long, text string, lang string"


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items):
    rows = {}
    for doc_id, text, *_ in docs:
        doc, hit, found = words(text), set(), set()
        for item_id, item, *_ in items:
            item = words(item)
            size = min(10, len(item))
            windows = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if size else set()
            for i in range(len(doc) - size + 1):
                if size and tuple(doc[i:i + size]) in windows:
                    hit |= set(range(i, i + size))
                    found |= {str(item_id)} if item_id is not None else set()
        rows[doc_id] = (len(doc), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(),
                        bool(hit))
    return rows


@pytest.mark.parametrize("block_bytes", [16 << 20, 300])
def test_matches_plain_search(spark, tmp_path, monkeypatch, block_bytes):
    monkeypatch.setattr(benchmark_overlap, "ITEM_BLOCK_BYTES", block_bytes)
    rng = random.Random(5)
    vocabulary = ["alpha", "Beta", "été", "x9", "the", "of", "Ж", "delta"]
    prose = lambda n: " ".join(rng.choice(vocabulary) + rng.choice(["", "", ",", "."]) for _ in range(n))
    items = [(i, prose(n), "en") for i, n in enumerate([9, 3, 10, 11, 14, 25, 40, 1])] + [
        (3, "a repeated id with other words in it than the first one had", "en"),
        (None, "this item has no id but its ten words still count here", "en"),
        (90, None, "en"), (91, "", None), (92, " .,! ", "en")]
    items = [i for i in items if i[1] != items[7][1]]
    docs = [(100 + i, prose(rng.randrange(60)), None, 1) for i in range(40)]
    for i, item in enumerate(items):
        text = item[1] or ""
        docs += [(200 + i, f"unrelated start {text.upper()} end", "x", 2), (300 + i, text[5:], "x", 2),
                 (400 + i, f"{text} {text}", "x", None)]
    docs += [(500, None, "x", 1), (501, "", "x", 1), (502, "only few", None, 1), (503, prose(30_000), "x", 1)]
    spark.createDataFrame(docs, DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, ITEMS).write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {r.doc_id: tuple(r)[1:] for r in benchmark_contamination(spark, str(tmp_path)).collect()}
    assert found == expected(docs, items)


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], DOCS).write.parquet(f"{tmp_path}/none/documents.parquet")
    spark.createDataFrame([], ITEMS).write.parquet(f"{tmp_path}/none/benchmark.parquet")
    assert benchmark_contamination(spark, f"{tmp_path}/none").collect() == []
    spark.createDataFrame([(1, "some words", "", 1)] * 2, DOCS).write.parquet(f"{tmp_path}/some/documents.parquet")
    spark.createDataFrame([], ITEMS).write.parquet(f"{tmp_path}/some/benchmark.parquet")
    rows = benchmark_contamination(spark, f"{tmp_path}/some").collect()
    assert [(r.doc_id, r.n_words, r.n_hit, r.contaminated) for r in rows] == [(1, 2, 0, False)] * 2
