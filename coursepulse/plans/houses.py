"""House-sale statistics: column summaries, a full correlation matrix, and feature screening."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.operators.stats import correlation_pairs, describe_columns
from coursepulse.sources.tables import read_table

# Numeric columns of the house-sale table, in table order (date is text; id is a number).
NUMERIC_COLUMNS: tuple[str, ...] = (
    "id", "price", "bedrooms", "bathrooms", "sqft_living", "sqft_lot", "floors", "waterfront", "view",
    "condition", "grade", "sqft_above", "sqft_basement", "yr_built", "yr_renovated", "zipcode", "lat",
    "long", "sqft_living15", "sqft_lot15",
)
# Columns of the correlation matrix.
MATRIX_COLUMNS: tuple[str, ...] = NUMERIC_COLUMNS[1:]
# Feature screening: columns dropped before correlating with the target, then before cross-correlating.
SCREEN_TARGET = "price"
SCREEN_DROP_FIRST: tuple[str, ...] = (
    "id", "date", "waterfront", "view", "condition", "grade", "yr_renovated", "zipcode", "lat", "long",
)
SCREEN_DROP_SECOND: tuple[str, ...] = ("sqft_lot", "yr_built", "sqft_living15")


def screen_features(houses: DataFrame, target: str = SCREEN_TARGET,
                    drop_first: Sequence[str] = SCREEN_DROP_FIRST,
                    drop_second: Sequence[str] = SCREEN_DROP_SECOND) -> DataFrame:
    """Correlate each kept column with the target, then every ordered pair of a shortlist.

    Both stages are answered by one aggregate over the table. An unknown column name is an error.
    """
    unknown = [c for c in (*drop_first, *drop_second) if c not in houses.columns]
    if unknown:
        raise ValueError(f"unknown columns to drop: {unknown}")
    kept = [c for c in houses.columns if c not in drop_first]
    shortlist = [c for c in kept if c not in drop_second]
    pairs = [(target, c) for c in kept] + [(a, b) for a in shortlist for b in shortlist]
    tags = [(("stage", "target"),)] * len(kept) + [(("stage", "pair"),)] * (len(shortlist) ** 2)
    return correlation_pairs(houses, pairs, tags)


# Rank accuracy of the quartile sketches: a returned value is within 1/QUARTILE_ACCURACY of the
# asked rank in its group (groups smaller than this are answered exactly).
QUARTILE_ACCURACY = 10_000


def zipcode_prices(houses: DataFrame, accuracy: int = QUARTILE_ACCURACY) -> DataFrame:
    """Per zipcode: sales, quartiles of price, and quartiles of price per square foot of living
    area (sales with a living area of 0 are left out of the latter).

    Quartiles come from mergeable quantile sketches: each task sketches its own rows per zipcode
    and only sketches cross the shuffle, so memory per zipcode stays bounded even when one
    zipcode holds a large share of all sales. An exact median would keep every distinct price of
    a zipcode in one task.
    """
    per_sqft = F.when(F.col("sqft_living") > 0, F.col("price") / F.col("sqft_living"))
    quartiles = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    stats = houses.groupBy("zipcode").agg(
        F.count(F.lit(1)).alias("sales"),
        F.percentile_approx("price", quartiles, accuracy).alias("p"),
        F.percentile_approx(per_sqft, quartiles, accuracy).alias("s"),
    )
    names = ("q1", "median", "q3")
    return stats.select(
        "zipcode", "sales",
        *[F.col("p")[i].alias(f"price_{n}") for i, n in enumerate(names)],
        *[F.col("s")[i].alias(f"price_per_sqft_{n}") for i, n in enumerate(names)],
    )


def house_stats_describe(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, standard deviation, minimum and maximum of every numeric house-sale column."""
    return describe_columns(read_table(spark, root, "house_sales"), NUMERIC_COLUMNS)


def house_corr_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of every ordered pair of numeric house-sale columns, in long form."""
    pairs = [(a, b) for a in MATRIX_COLUMNS for b in MATRIX_COLUMNS]
    return correlation_pairs(read_table(spark, root, "house_sales"), pairs)


def feature_screening(spark: SparkSession, root: str) -> DataFrame:
    """Screen house-sale columns against price, then cross-correlate a shortlist."""
    return screen_features(read_table(spark, root, "house_sales"))


def house_price_by_zipcode(spark: SparkSession, root: str) -> DataFrame:
    """Per zipcode: sales and approximate quartiles of price and of price per square foot."""
    return zipcode_prices(read_table(spark, root, "house_sales"))


def _corr_sql(a: str, b: str) -> str:
    return (f"CASE WHEN regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0 "
            f"THEN regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})) END")


HOUSE_STATS_DESCRIBE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS n, avg({c}) AS mean, stddev_samp({c}) AS stddev, "
    f"CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max FROM house_sales"
    for c in NUMERIC_COLUMNS
)

HOUSE_CORR_MATRIX_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, {_corr_sql(a, b)} AS correlation FROM house_sales"
    for a in MATRIX_COLUMNS for b in MATRIX_COLUMNS
)

_KEPT = [c for c in ("price",) + NUMERIC_COLUMNS[2:] if c not in SCREEN_DROP_FIRST]
_SHORT = [c for c in _KEPT if c not in SCREEN_DROP_SECOND]
FEATURE_SCREENING_SQL = " UNION ALL ".join(
    [f"SELECT 'target' AS stage, 'price' AS col_a, '{c}' AS col_b, {_corr_sql('price', c)} AS correlation FROM house_sales"
     for c in _KEPT]
    + [f"SELECT 'pair' AS stage, '{a}' AS col_a, '{b}' AS col_b, {_corr_sql(a, b)} AS correlation FROM house_sales"
       for a in _SHORT for b in _SHORT]
)
