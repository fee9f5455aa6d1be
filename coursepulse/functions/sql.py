"""The platform's rules as SQL functions, and SQL text over named tables or streams.

``register_rule_functions`` creates session-scoped SQL functions (``has_passed``,
``month_number``, ``country_group``, ``score_points``) from the same constants as the column
expressions in ``coursepulse.functions.rules``. They are SQL bodies, not Python: Catalyst inlines
them into the plan, so they run inside whole-stage code generation like any built-in, and the
DataFrame API reaches them with ``F.call_function``.

``run_sql`` runs SQL text over DataFrames named in the call (static or streaming), with
parameters bound by name, so no global view name is left behind and no value is pasted into the
text.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from coursepulse.functions.rules import (
    DEFAULT_PASS_PREFIXES,
    EUROPE_COUNTRIES,
    KEPT_COUNTRIES,
    MONTH_NAMES,
    SCORE_BANDS,
    STRICT_SUBJECTS,
)


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _in_list(values: Sequence[str]) -> str:
    return ", ".join(_quote(v) for v in values)


def _starts_with_any(column: str, prefixes: Sequence[str]) -> str:
    return "(" + " OR ".join(f"startswith({column}, {_quote(p)})" for p in prefixes) + ")"


def has_passed_body(strict_subjects: Mapping[str, Sequence[str]] = STRICT_SUBJECTS,
                    default_prefixes: Sequence[str] = DEFAULT_PASS_PREFIXES) -> str:
    strict = " ".join(
        f"WHEN subject = {_quote(name)} THEN {_starts_with_any('grade', prefixes)}"
        for name, prefixes in strict_subjects.items()
    )
    return (
        f"CASE WHEN grade IS NULL OR subject IS NULL THEN CAST(NULL AS BOOLEAN) {strict} "
        f"ELSE {_starts_with_any('grade', default_prefixes)} END"
    )


def month_number_body(names: Sequence[str] = MONTH_NAMES) -> str:
    cases = " ".join(f"WHEN {_quote(n)} THEN {i}" for i, n in enumerate(names, start=1))
    return f"CASE name {cases} END"


def country_group_body(kept: Sequence[str] = KEPT_COUNTRIES, europe: Sequence[str] = EUROPE_COUNTRIES) -> str:
    return (
        f"CASE WHEN country IN ({_in_list(kept)}) THEN country "
        f"WHEN country IN ({_in_list(europe)}) THEN 'EUROPE' ELSE 'OTHER' END"
    )


def score_points_body(bands: Sequence[tuple[float, int]] = SCORE_BANDS) -> str:
    cases = " ".join(f"WHEN share > {bound!r} THEN {points}" for bound, points in bands)
    return f"CAST(CASE {cases} ELSE 0 END AS BIGINT)"


RULE_FUNCTIONS: dict[str, tuple[str, str]] = {
    # name: (parameters, return type); bodies come from the functions above
    "has_passed": ("grade STRING, subject STRING", "BOOLEAN"),
    "month_number": ("name STRING", "INT"),
    "country_group": ("country STRING", "STRING"),
    "score_points": ("share DOUBLE", "BIGINT"),
}


def register_rule_functions(spark: SparkSession) -> list[str]:
    """Create (or replace) the rule functions for this session; returns their names."""
    bodies = {
        "has_passed": has_passed_body(),
        "month_number": month_number_body(),
        "country_group": country_group_body(),
        "score_points": score_points_body(),
    }
    for name, (params, returns) in RULE_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {bodies[name]}")
    return list(RULE_FUNCTIONS)


def run_sql(spark: SparkSession, text: str, tables: Mapping[str, DataFrame],
            args: Mapping[str, object] | None = None) -> DataFrame:
    """Run ``text`` with each ``{name}`` bound to ``tables[name]`` and ``:param`` bound from ``args``.

    Works the same for streaming DataFrames: the result is a stream to start with ``writeStream``.
    """
    return spark.sql(text, args=dict(args or {}), **tables)
