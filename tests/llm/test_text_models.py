"""Text statistics against a plain count, and the learned models on held-out documents.

All documents, toxic ones included, are made up for the tests.
"""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from coursepulse.llm.quality_classifier import BoostedTrees, document_quality
from coursepulse.llm.quality_rules import learn_rules, quality_rule_verdicts
from coursepulse.llm.text_statistics import text_statistics
from coursepulse.llm.toxicity import document_toxicity

DOCS = "doc_id long, text string, score double, label int, statistics string"
LABELS = "doc_id long, quality int, toxic int"


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))


def test_statistics_match_plain_counts():
    rng = random.Random(9)
    texts = [None, "", " \n\t", "a", "a a a", "x y z x y z", "no break é𝄞#", "same line\nsame line\n\n\nsame line \r\n\n", "|<>*" * 50]
    texts += ["".join(rng.choice(["a", "b ", "é ", "\n", "# ", "a b c\n", "\t"]) for _ in range(rng.randrange(120))) for _ in range(300)]
    found = text_statistics(pa.array(texts))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert [tuple(int(found[n][i]) for n in names) for i in range(len(texts))] == [plain_counts(t) for t in texts]
    assert all(np.isfinite(v).all() for v in found.values())


def corpus(spark, root, n=900):
    rng = random.Random(21)
    vocabulary = ["".join(rng.choice("aeiourstln") for _ in range(rng.randrange(2, 9))) for _ in range(800)]
    bad = ["grobnik", "grobnika", "grobniks", "vlarx", "smeck"]
    rows, labels = [], []
    for i in range(n):
        words = [rng.choice(vocabulary) for _ in range(rng.randrange(60, 300))]
        toxic, quality = int(i % 5 == 0), int(i % 4 != 0)
        for _ in range(4 * toxic):
            words[rng.randrange(len(words))] = rng.choice(bad)
        text = " ".join(words) if quality else rng.choice([" ".join(w + "%%" for w in words), " ".join(words[:9] * 12)])
        rows.append((i, text, None, 5, "x"))
        if i % 2 or i % 5 == 0:
            labels.append((i, quality, toxic))
    rows += [(n, None, 1.0, 0, None), (n + 1, "", 1.0, 0, None), (None, "some words", 1.0, None, None), rows[3]]
    labels += [(n, None, None), (None, 1, 1), labels[0], (1, None, 0)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(labels, LABELS).write.parquet(f"{root}/labels.parquet")
    return {i: (int(i % 4 != 0), int(i % 5 == 0)) for i in range(n)}, len(rows)


@pytest.mark.parametrize("job,which,parts,part", [(document_quality, 0, 3, 1), (document_toxicity, 1, 5, 0)])
def test_held_out_documents_are_scored_right(spark, tmp_path, job, which, parts, part):
    truth, n_rows = corpus(spark, str(tmp_path))
    found = job(spark, str(tmp_path)).collect()
    assert len(found) == n_rows
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found)
    held = [r for r in found if r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % parts == part]
    assert held == [r for r in found if r.held_out]
    right = [r.predicted == truth[r.doc_id][which] for r in held if r.doc_id in truth]
    assert len(right) > 100 and np.mean(right) > 0.95


def test_rules_keep_good_documents(spark, tmp_path):
    truth, n_rows = corpus(spark, str(tmp_path))
    found = quality_rule_verdicts(spark, str(tmp_path)).collect()
    assert len(found) == n_rows
    kept = {r.doc_id: r.kept for r in found}
    assert np.mean([kept[i] == bool(quality) for i, (quality, _) in truth.items()]) > 0.98
    assert all(r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words) for r in found)
    assert not any(r.kept and r.base_failed for r in found)


def test_jobs_without_labels_or_documents(spark, tmp_path):
    for name, rows in (("none", []), ("some", [(1, "a few words", None, None, None)])):
        spark.createDataFrame(rows, DOCS).write.parquet(f"{tmp_path}/{name}/documents.parquet")
        spark.createDataFrame([], LABELS).write.parquet(f"{tmp_path}/{name}/labels.parquet")
        for job in (document_quality, document_toxicity, quality_rule_verdicts):
            assert job(spark, f"{tmp_path}/{name}").count() == len(rows)


def test_trees_and_rules_find_a_threshold():
    rng = np.random.default_rng(3)
    x = rng.random((4000, 3))
    y = ((x[:, 0] > 0.6) & (x[:, 2] < 0.5)).astype(float)
    fresh = rng.random((1000, 3))
    truth = (fresh[:, 0] > 0.6) & (fresh[:, 2] < 0.5)
    assert ((BoostedTrees.fit(x, y).score(fresh) > 0.5) == truth).mean() > 0.98
    rules = learn_rules(dict(zip("abc", x.T, strict=True)), y)
    covered = np.logical_or.reduce([np.logical_and.reduce([c.holds(dict(zip("abc", fresh.T, strict=True))) for c in r]) for r in rules])
    assert (covered == truth).mean() > 0.97
    assert {c.statistic for r in rules for c in r} == {"a", "c"}


def test_lines_that_only_a_weak_hash_takes_for_equal():
    one = "".join("ab"[bin(i).count("1") % 2] for i in range(4096))
    other = one.translate({97: 98, 98: 97})
    found = text_statistics(pa.array([f"{one}\n{other}\n{one}", None]))
    assert found["n_dup_lines"].tolist() == [1, 0] and found["n_repeat_words"].tolist() == [0, 0]
