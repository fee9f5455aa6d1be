"""Numeric expressions."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal, localcontext
from fractions import Fraction

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimals of a value's coarse part, and of all of it, in exact sums.
COARSE_SCALE = 6
EXACT_SCALE = 17
LARGEST_EXACT = 1e10


def exact_sums(value: Column) -> Column:
    """Aggregates of a double that are exact to 17 decimals: a struct of the count, sums and sums of products.

    A double counts as the decimal of its shortest text (``0.1`` is exactly 0.1). Squares of 17
    decimals don't fit a Spark decimal, so each value is the sum of a part with 6 decimals and a small
    rest, whose products are summed apart. Values from ten billion on, infinite ones and NaN are only
    counted (``beyond``); the plain mean and deviation stand in for groups that hold any.
    """
    exact = F.when(F.abs(value) < LARGEST_EXACT, value)
    whole = exact.cast(f"decimal(38,{EXACT_SCALE})")
    coarse = whole.cast(f"decimal(16,{COARSE_SCALE})")
    rest = (whole - coarse).cast(f"decimal({EXACT_SCALE},{EXACT_SCALE})")
    return F.struct(F.count(value).alias("n"), F.sum(coarse).alias("c"), F.sum(rest).alias("r"),
                    F.sum(coarse * coarse).alias("cc"), F.sum(coarse * rest).alias("cr"), F.sum(rest * rest).alias("rr"),
                    F.count_if(value.isNotNull() & exact.isNull()).alias("beyond"),
                    F.avg(value).alias("mean"), F.stddev_samp(value).alias("stddev"))


def exact_mean_stddev(sums: Column, places: int = 2) -> Column:
    """Mean and sample standard deviation from ``exact_sums``, each rounded half away from zero at
    ``places`` decimals of its exact value.

    Returns a struct ``(mean, stddev)``: mean is null when n = 0, stddev when n < 2. With a NaN among
    the values both are NaN. Values too large for exact sums are rounded from doubles. The inputs
    are per-group aggregates, so this vectorised pandas step touches one row per group.
    """

    # The helpers live inside the function so that the function ships to Python workers whole.
    @F.pandas_udf("mean double, stddev double")
    def _stats(groups: pd.DataFrame) -> pd.DataFrame:
        def _round_fraction(q: Fraction) -> float:
            scaled = q * 10**places
            magnitude = (abs(scaled) + Fraction(1, 2)).__floor__()
            return float(Fraction(magnitude if scaled >= 0 else -magnitude, 10**places))

        def _round_decimal(d: Decimal) -> float:
            return float(d.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))

        means, sds = [], []
        for count, *parts in groups[["n", "c", "r", "cc", "cr", "rr"]].itertuples(index=False):
            count = int(count)
            if count == 0 or pd.isna(parts[0]):
                means.append(None)
                sds.append(None)
                continue
            c, r, cc, cr, rr = (Fraction(Decimal(part)) for part in parts)
            s_frac = c + r
            means.append(_round_fraction(s_frac / count))
            if count < 2:
                sds.append(None)
                continue
            var = (cc + 2 * cr + rr - s_frac * s_frac / count) / (count - 1)
            with localcontext() as ctx:
                ctx.prec = 60
                root = (Decimal(var.numerator) / Decimal(var.denominator)).sqrt() if var > 0 else Decimal(0)
                sds.append(_round_decimal(root))
        return pd.DataFrame({"mean": means, "stddev": sds})

    plain = F.struct(F.round(sums["mean"], places).alias("mean"), F.round(sums["stddev"], places).alias("stddev"))
    return F.when(sums["beyond"] > 0, plain).otherwise(_stats(sums))
