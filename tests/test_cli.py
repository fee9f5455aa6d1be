"""The command-line runner: resolves a job, writes its result, refuses to replace a folder."""

from __future__ import annotations

import os
import tempfile

import pytest

from coursepulse.cli import resolve, run
from coursepulse.plans.exams import exam_subject_range
from tests.conftest import data_dir
from tests.oracle import normalise


def test_run_writes_the_job_result_and_keeps_existing_folders(spark):
    root = data_dir("sf0.001")
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "ranges")
    run(spark, "plans.exams:exam_subject_range", root, out)
    assert normalise(spark.read.parquet(out).collect()) == normalise(exam_subject_range(spark, root).collect())
    with pytest.raises(Exception, match="already exists"):
        run(spark, "plans.exams:exam_subject_range", root, out)


def test_resolve_rejects_unknown_names():
    assert resolve("plans.logs:log_level_counts").__name__ == "log_level_counts"
    with pytest.raises(ValueError):
        resolve("plans.logs")
    with pytest.raises(ValueError):
        resolve("plans.logs:no_such_job")
