"""Shards: exact balance, gapless slots, and few moves when the bounds leave some room."""

import zlib
from collections import Counter, defaultdict

from coursepulse.llm.sharding import assign_shards, document_shards, lay_out

DOCS = "doc_id long, text string, shard string, arc int"


def test_every_row_gets_a_slot_and_counts_differ_by_one(spark, tmp_path):
    rows = [(i, ["", "été", None, "long " * 2000][i % 4], "x", 1) for i in range(1003)] + [(None, None, None, None), (5, "été", "x", 1)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    found = document_shards(spark, str(tmp_path)).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in found) == Counter(
        (i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t, *_ in rows)
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert set(slots) == set(range(40))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_empty_and_small_tables(spark):
    assert assign_shards(spark.createDataFrame([], DOCS)).collect() == []
    rows = assign_shards(spark.createDataFrame([(1, "a", "", 0), (2, "a", "", 0)], DOCS), n_shards=3).collect()
    assert len({r.shard for r in rows}) == 2 and all(r.slot == 0 for r in rows)


def test_bounded_load_moves_few_documents():
    counts = {arc: 10 for arc in range(4096)}

    def shard_of(places):
        where, done = {}, defaultdict(int)
        for arc, until, shard, _ in places:
            where |= {(arc, n): shard for n in range(done[arc], until)}
            done[arc] = until
        return where

    before, after = (shard_of(lay_out(counts, n, slack=0.25)) for n in (20, 21))
    assert len(before) == len(after) == 40960
    assert max(Counter(after.values()).values()) <= 1.25 * 40960 / 21 + 1
    moved = sum(before[k] != after[k] for k in before)
    assert 0 < moved < 0.2 * len(before)
