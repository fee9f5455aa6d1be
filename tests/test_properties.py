"""Property tests: the ordering operators, the completion funnel and the daily activity report
agree with brute force on random inputs.

Each example is a small Spark job, so the example counts are kept low; the inputs still cover
nulls, ties, empty groups, one-row blocks and rows spread over several files.
"""

from __future__ import annotations

import datetime
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from coursepulse.operators.arrival import ROW_COLUMN, with_arrival_order, with_prior_max
from coursepulse.operators.ranking import top_k, top_k_per_group, with_global_position
from coursepulse.plans.engagement import completion_funnel, daily_activity

SLOW = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

values = st.lists(st.one_of(st.none(), st.integers(min_value=0, max_value=20)), min_size=0, max_size=40)


@SLOW
@given(files=st.lists(values, min_size=1, max_size=3), block_rows=st.integers(min_value=1, max_value=8))
def test_prior_max_equals_a_walk_in_file_order(spark, files, block_rows):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for n, vals in enumerate(files):
        pq.write_table(pa.table({"v": pa.array(vals, pa.int64())}), os.path.join(folder, f"part-{n:03d}.parquet"))
    df = with_arrival_order(spark.read.schema("v BIGINT").parquet(folder))
    got = [
        (r["_arrival_file"].rsplit("/", 1)[-1], r[ROW_COLUMN], r.prior)
        for r in with_prior_max(df, "v", "prior", block_rows).collect()
    ]
    expected, best = [], None
    for n, vals in enumerate(files):
        for i, v in enumerate(vals):
            expected.append((f"part-{n:03d}.parquet", i, best))
            if v is not None:
                best = v if best is None else max(best, v)
    assert sorted(got) == expected


rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(min_value=0, max_value=5)), min_size=0, max_size=60
)


@SLOW
@given(rows=rows_strategy, k=st.integers(min_value=1, max_value=4), parts=st.integers(min_value=1, max_value=5))
def test_rankings_equal_a_sort(spark, rows, k, parts):
    data = [(g, s, i) for i, (g, s) in enumerate(rows)]
    df = spark.createDataFrame(data, "g STRING, s INT, id INT").repartition(parts)
    order = [F.desc("s"), F.asc("id")]
    ordered = sorted(data, key=lambda t: (-t[1], t[2]))

    positions = {r.id: r.pos for r in with_global_position(df, order, "pos", num_partitions=parts).collect()}
    assert positions == {t[2]: n for n, t in enumerate(ordered, start=1)}

    assert [(r.rank, r.id) for r in top_k(df, k, order).orderBy("rank").collect()] == [
        (n, t[2]) for n, t in enumerate(ordered[:k], start=1)
    ]

    per_group = sorted((r.g, r.rank, r.id) for r in top_k_per_group(df, ["g"], k, order).collect())
    expected = []
    for g in sorted({t[0] for t in data}):
        members = [t for t in ordered if t[0] == g][:k]
        expected += [(g, n, t[2]) for n, t in enumerate(members, start=1)]
    assert per_group == expected


def test_prior_max_of_times_skips_nulls(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t = [datetime.datetime(2026, 1, d, tzinfo=datetime.timezone.utc) for d in (5, 3, 9)]
    pq.write_table(pa.table({"v": pa.array([None, t[0], None, t[1], t[2]], pa.timestamp("us", tz="UTC"))}),
                   os.path.join(folder, "part-000.parquet"))
    df = with_arrival_order(spark.read.schema("v TIMESTAMP").parquet(folder))
    got = [r.prior for r in with_prior_max(df, "v", "prior", 2).orderBy(ROW_COLUMN).collect()]
    naive = [None, None] + [x.replace(tzinfo=None) for x in (t[0], t[0], t[0])]
    assert got == naive


partitions = st.dictionaries(
    st.integers(min_value=0, max_value=3),
    st.lists(st.tuples(st.integers(min_value=0, max_value=60), st.one_of(st.none(), st.integers(0, 20))),
             min_size=1, max_size=25, unique_by=lambda t: t[0]),
    min_size=1, max_size=3,
)


@SLOW
@given(parts=partitions, block_rows=st.integers(min_value=1, max_value=9))
def test_prior_max_per_group_follows_offsets_with_gaps(spark, parts, block_rows):
    rows = [(p, offset, v) for p, entries in parts.items() for offset, v in entries]
    df = spark.createDataFrame(rows, "p INT, offset BIGINT, v INT").repartition(3)
    got = sorted(
        (r.p, r.offset, r.prior)
        for r in with_prior_max(df, "v", "prior", block_rows, group=("p",), order="offset", across_groups=False).collect()
    )
    expected = []
    for p, entries in sorted(parts.items()):
        best = None
        for offset, v in sorted(entries):
            expected.append((p, offset, best))
            if v is not None:
                best = v if best is None else max(best, v)
    assert got == expected


catalogs = st.lists(st.tuples(st.integers(1, 40), st.integers(1, 4)), min_size=1, max_size=20, unique_by=lambda t: t[0])
view_lists = st.lists(st.tuples(st.integers(1, 6), st.integers(1, 45)), min_size=0, max_size=60)


@SLOW
@given(chapters=catalogs, views=view_lists)
def test_completion_funnel_equals_a_count_per_chapter(spark, chapters, views):
    chapters_df = spark.createDataFrame(chapters, "chapter_id INT, course_id INT")
    views_df = spark.createDataFrame([(u, c, None) for u, c in views], "user_id BIGINT, chapter_id INT, viewed_at TIMESTAMP")
    got = sorted(tuple(r) for r in completion_funnel(views_df, chapters_df).collect())
    course_of = dict(chapters)
    position = {}
    for course in set(course_of.values()):
        for n, ch in enumerate(sorted(c for c, k in chapters if k == course), start=1):
            position[ch] = n
    seen = {(u, c) for u, c in views if c in course_of}
    furthest: dict[tuple[int, int], int] = {}
    for u, c in seen:
        key = (u, course_of[c])
        furthest[key] = max(furthest.get(key, 0), position[c])
    expected = sorted(
        (course_of[c], position[c], c, sum(1 for u, x in seen if x == c),
         sum(1 for (u, k), p in furthest.items() if k == course_of[c] and p >= position[c]))
        for c in course_of
    )
    assert got == expected


view_times = st.lists(
    st.tuples(st.integers(1, 5), st.integers(1, 12), st.one_of(st.none(), st.integers(0, 3 * 86_400 - 1))),
    min_size=0, max_size=50,
)


@SLOW
@given(views=view_times)
def test_daily_activity_equals_a_count_per_day(spark, views):
    # chapters 1-10 belong to courses 1-2; 11 and 12 are unknown
    chapters = [(c, 1 + c % 2) for c in range(1, 11)]
    start = datetime.datetime(2026, 2, 27)
    rows = [(u, c, None if s is None else start + datetime.timedelta(seconds=s)) for u, c, s in views]
    df = spark.createDataFrame(rows, "user_id BIGINT, chapter_id INT, viewed_at TIMESTAMP")
    got = sorted(tuple(r) for r in daily_activity(df, spark.createDataFrame(chapters, "chapter_id INT, course_id INT")).collect())
    course_of = dict(chapters)
    unique = {(u, c, t) for u, c, t in rows if t is not None and c in course_of}
    expected = sorted(
        (day, len({u for u, _, t in unique if t.date() == day}), sum(1 for *_, t in unique if t.date() == day),
         len({course_of[c] for _, c, t in unique if t.date() == day}))
        for day in {t.date() for *_, t in unique}
    )
    assert got == expected
