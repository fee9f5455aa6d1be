"""Business rules of the platform as Spark column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Points a viewer gives a course for the share of its chapters they watched. Thresholds are strict:
# a share above 0.9 earns 10, above 0.5 earns 4, above 0.25 earns 2, anything else 0.
SCORE_BANDS: tuple[tuple[float, int], ...] = ((0.9, 10), (0.5, 4), (0.25, 2))

# Countries kept as their own group in trial reports.
KEPT_COUNTRIES: tuple[str, ...] = ("GB", "US", "IN", "UNKNOWN")

# Country codes grouped as EUROPE in trial reports (Greece is listed as EL; GR is not in the list).
EUROPE_COUNTRIES: tuple[str, ...] = (
    "BE", "BG", "CZ", "DK", "DE", "EE", "IE", "EL", "ES", "FR", "HR", "IT", "CY", "LV", "LT", "LU",
    "HU", "MT", "NL", "AT", "PL", "PT", "RO", "SI", "SK", "FI", "SE", "CH", "IS", "NO", "LI", "EU",
)

# Grade prefixes that pass an exam: Biology passes on A only, every other subject on A, B or C.
STRICT_SUBJECTS: dict[str, tuple[str, ...]] = {"Biology": ("A",)}
DEFAULT_PASS_PREFIXES: tuple[str, ...] = ("A", "B", "C")

# English month names in calendar order.
MONTH_NAMES: tuple[str, ...] = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)


def score_points(share: Column, bands: Sequence[tuple[float, int]] = SCORE_BANDS) -> Column:
    """Points for a watched share; bands are (exclusive lower bound, points), highest first."""
    expr = None
    for bound, points in bands:
        expr = F.when(share > bound, F.lit(points)) if expr is None else expr.when(share > bound, F.lit(points))
    return expr.otherwise(F.lit(0)).cast("long")


def _starts_with_any(text: Column, prefixes: Sequence[str]) -> Column:
    cond = None
    for prefix in prefixes:
        test = text.startswith(prefix)
        cond = test if cond is None else (cond | test)
    return cond


def exam_passed(grade: Column, subject: Column,
                strict_subjects: dict[str, Sequence[str]] | None = None,
                default_prefixes: Sequence[str] = DEFAULT_PASS_PREFIXES) -> Column:
    """True when the grade passes under the subject's rule; null when grade or subject is null.

    Matching is exact and case-sensitive: ``biology`` follows the general rule and ``a`` fails.
    """
    strict = STRICT_SUBJECTS if strict_subjects is None else strict_subjects
    expr = F.when(grade.isNull() | subject.isNull(), F.lit(None).cast("boolean"))
    for name, prefixes in strict.items():
        expr = expr.when(subject == F.lit(name), _starts_with_any(grade, prefixes))
    return expr.otherwise(_starts_with_any(grade, default_prefixes))


def country_group(country: Column, kept: Sequence[str] = KEPT_COUNTRIES,
                  europe: Sequence[str] = EUROPE_COUNTRIES) -> Column:
    """Kept codes stay, listed European codes become EUROPE, anything else (and null) is OTHER."""
    return (
        F.when(country.isin(*kept), country)
        .when(country.isin(*europe), F.lit("EUROPE"))
        .otherwise(F.lit("OTHER"))
    )


def month_number(month_name: Column) -> Column:
    """1-12 for a full English month name, null for anything else."""
    expr = None
    for i, name in enumerate(MONTH_NAMES, start=1):
        expr = F.when(month_name == F.lit(name), F.lit(i)) if expr is None else expr.when(month_name == F.lit(name), F.lit(i))
    return expr.cast("int")


def binary_label(condition: Column) -> Column:
    """1 where the condition holds, else 0 (a null condition gives 0)."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))
