"""Subject levels against a plain least-squares fit of made-up exams."""

import math
import random

import numpy as np
import pytest

from coursepulse.plans.difficulty import subject_levels

EXAMS = "student_id long, subject string, year int, score double, grade string"


def test_levels_are_those_of_a_plain_fit(spark):
    rng = random.Random(5)
    groups = [["art", "law", "go"], ["latin", "greek"], ["alone"]]
    exams = [(10 * rng.randrange(30) + g, rng.choice([f" {s} ", s.upper()]), 2010, rng.uniform(0, 100), None)
             for g, names in enumerate(groups) for s in names for _ in range(60)]
    exams += exams[:7] + [(1, None, 2010, 5.0, None), (1, "art", 2010, None, None), (1, "art", 2010, math.nan, None), (1, "art", 2010, -math.inf, None)]
    used = [(i, s.strip().lower(), x) for i, s, _, x, _ in exams if s and x is not None and math.isfinite(x)]
    students, subjects = sorted({i for i, *_ in used}), sorted({s for _, s, _ in used})
    design = np.zeros((len(used), len(students) + len(subjects)))
    for row, (i, s, _) in enumerate(used):
        design[row, students.index(i)] = design[row, len(students) + subjects.index(s)] = 1
    levels = dict(zip(subjects, np.linalg.lstsq(design, np.array([x for *_, x in used]), rcond=None)[0][len(students):]))
    found = {r.subject: r for r in subject_levels(spark.createDataFrame(exams, EXAMS)).collect()}
    assert set(found) == set(subjects)
    for names in groups:
        mean = sum(levels[s] for s in names) / len(names)
        for s in names:
            scores = [x for _, name, x in used if name == s]
            assert found[s].level == pytest.approx(levels[s] - mean, abs=1e-4) and found[s].exams == len(scores)
            assert found[s].mean_score == pytest.approx(sum(scores) / len(scores))
    assert found["alone"].level == 0
    assert subject_levels(spark.createDataFrame([], EXAMS)).collect() == []
