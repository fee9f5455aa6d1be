"""Quality rules: a learned decision list of readable threshold conditions.

Sequential covering: a rule grows by the condition that best separates low-quality documents from the
rest, is pruned on rows that it was not grown on, and takes the documents it covers out of the data
before the next rule is learned. The list becomes one conditional Spark expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.llm.text_statistics import COUNTS, RATIOS, labelled_texts, with_statistics

#: At most this many labelled documents are used to learn; only their statistics reach the driver.
TRAINING_ROWS = 20_000
#: Least share of low-quality documents among those that a rule covers, on the rows kept for pruning.
PRECISION = 0.9


@dataclass(frozen=True)
class Condition:
    statistic: str
    above: bool
    threshold: float

    def holds(self, columns: dict[str, np.ndarray]) -> np.ndarray:
        values = columns[self.statistic]
        return values > self.threshold if self.above else values <= self.threshold

    def column(self, statistics: Column) -> Column:
        value = statistics[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _covered(rule: Rule, columns: dict[str, np.ndarray]) -> np.ndarray:
    return np.logical_and.reduce([np.ones(len(next(iter(columns.values()))), bool), *(c.holds(columns) for c in rule)])


def _grown(columns: dict[str, np.ndarray], low: np.ndarray, most_conditions: int, n_cuts: int = 48) -> Rule:
    """Add the condition with the largest information gain until no good document is covered."""
    rule, inside = (), np.ones(len(low), bool)
    while len(rule) < most_conditions and (~low & inside).any() and (low & inside).any():
        before, best = np.log2((low & inside).sum() / inside.sum()), (1e-9, None)
        for name, values in columns.items():
            cuts = np.unique(np.quantile(values[inside], np.linspace(0, 1, n_cuts)))
            cuts = (cuts[1:] + cuts[:-1]) / 2
            good, bad = (np.searchsorted(np.sort(values[inside & which]), cuts, "right") for which in (~low, low))
            for above in (False, True):
                p, n = ((low & inside).sum() - bad, (~low & inside).sum() - good) if above else (bad, good)
                gain = p * (np.log2(np.maximum(p, 1e-9) / np.maximum(p + n, 1)) - before)
                if len(cuts) and gain.max() > best[0]:
                    best = (gain.max(), Condition(name, above, float(cuts[gain.argmax()])))
        if best[1] is None:
            break
        rule = (*rule, best[1])
        inside &= best[1].holds(columns)
    return rule


def learn_rules(columns: dict[str, np.ndarray], low: np.ndarray, most_rules: int = 12, most_conditions: int = 4,
                precision: float = PRECISION, seed: int = 7) -> list[Rule]:
    """An ordered list of rules, each a conjunction of conditions that marks documents as low quality.

    A third of the rows is kept from growing: a rule loses its last conditions while that doesn't
    lower its worth on those rows, and learning ends with the first rule that isn't precise there.
    """
    low, rules = low.astype(bool), []
    pruning = np.random.default_rng(seed).random(len(low)) < 1 / 3
    left = np.ones(len(low), bool)
    take = lambda rows: {name: values[rows] for name, values in columns.items()}
    while len(rules) < most_rules and (low & left & ~pruning).any() and (low & left & pruning).any():
        rule = _grown(take(left & ~pruning), low[left & ~pruning], most_conditions)
        rows, truth = take(left & pruning), low[left & pruning]

        def worth(length: int) -> tuple[float, int]:
            covered = _covered(rule[:length], rows)
            return ((covered & truth).sum() - (covered & ~truth).sum()) / max(1, covered.sum()), -length

        rule = rule[:max(range(1, len(rule) + 1), key=worth, default=0)]
        covered = _covered(rule, rows)
        if not rule or not covered.any() or truth[covered].mean() < precision:
            break
        rules.append(rule)
        left &= ~_covered(rule, columns)
    return rules


def passes(rules: list[Rule], statistics: Column) -> Column:
    """The decision list as a conditional expression: false at the first rule that holds, else true."""
    verdict = F.when(F.lit(False), F.lit(False))
    for rule in rules:
        holds = F.lit(True)
        for condition in rule:
            holds = holds & condition.column(statistics)
        verdict = verdict.when(holds, F.lit(False))
    return verdict.otherwise(F.lit(True))


def fit_rules(docs: DataFrame, labels: DataFrame, label: str = "quality", where: Column | None = None,
              limit: int = TRAINING_ROWS) -> list[Rule]:
    """Learn from a bounded choice of the labelled documents; label 0 marks low quality.

    Without labels of both kinds there are no rules, and every document passes.
    """
    rows = with_statistics(labelled_texts(docs, labels, label, limit, where), keep=("doc_id", "label")).select(
        "label", *(f"statistics.{name}" for name in RATIOS)).orderBy("doc_id").toPandas()
    return learn_rules({name: rows[name].to_numpy(float) for name in RATIOS}, rows["label"].to_numpy() == 0)


def quality_rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of every document, a fixed check of length and repetition, and the learned rules' verdict.

    A null or empty text has statistics of 0 and fails the check, so it isn't kept.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet")
    rules = fit_rules(docs, spark.read.parquet(f"{root}/labels.parquet"))
    s = F.col("statistics")
    failed = (s.n_words < 50) | (100 * s.n_repeat_words > 50 * s.n_words)
    return with_statistics(docs).select("doc_id", *(s[name].alias(name) for name in COUNTS), failed.alias("base_failed"),
                                        (~failed & passes(rules, s)).alias("kept"))
