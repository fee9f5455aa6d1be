"""Caption search against a plain scoring of every cue. The captions are made up for the test."""

import math
import random
import re
from collections import Counter

from coursepulse.plans.search import index_captions, search_captions
from coursepulse.plans.subtitles import STOP_WORDS

SEARCHES = ("red red don't", "the of", "Blue-green dont?", "nothing like it", "red")


def words(text):
    return [w for w in re.sub(r"[^a-zA-Z\s]", "", text).lower().split() if w not in STOP_WORDS]


def test_top_cues_are_those_of_a_plain_scoring(spark, tmp_path):
    rng = random.Random(1)
    cues, lines = [], []
    for file in ("a.srt", "b.srt"):
        no = 0
        for n in range(40):
            text = " ".join(rng.choice(["red", "the", "blue-green", "don't", "42", "like", "grey", "Red,"]) for _ in range(rng.randrange(8)))
            lines += [(file, no + 1, str(n)), (file, no + 2, f"00:00:{n:02},000 --> 00:01:00,000"), (file, no + 3, text), (file, no + 4, "")]
            cues.append((file, no + 2, n * 1000, text))
            no += 4
    index_captions(spark.createDataFrame(lines, "source_file string, line_no int, line string"), str(tmp_path))
    found = search_captions(spark, str(tmp_path), SEARCHES)

    held = [(cue, Counter(words(cue[3]))) for cue in cues if words(cue[3])]
    mean = sum(sum(c.values()) for _, c in held) / len(held)
    expected = []
    for search in SEARCHES:
        asked, scored = set(words(search)), []
        for cue, counts in held:
            score = 0
            for word in asked & set(counts):
                n = sum(word in c for _, c in held)
                score += math.log(1 + (len(held) - n + 0.5) / (n + 0.5)) * 2.2 * counts[word] / (
                    counts[word] + 0.3 + 0.9 * sum(counts.values()) / mean)
            if score:
                scored.append((-round(score, 6), cue))
        expected += [(search, rank, *cue, -score) for rank, (score, cue) in enumerate(sorted(scored)[:10], 1)]
    assert len(expected) == 40
    assert sorted(map(tuple, found.collect())) == sorted(expected)
