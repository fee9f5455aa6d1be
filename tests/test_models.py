"""Properties of the model workflows: reproducible splits, recovered planted models, metric
identities, k-means laws and well-formed recommendations."""

from __future__ import annotations

import datetime
import random

import numpy as np
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from coursepulse.models.classification import fit_inactivity_model, fit_trial_models, score_inactivity
from coursepulse.models.clustering import competitor_features, fit_kmeans, profile_segments, sweep
from coursepulse.models.features import hash_split
from coursepulse.models.metrics import label_rates, regression_metrics
from coursepulse.models.recommend import fit_ratings, predict_ratings, recommend_for_all, recommend_for_users, watched_ratings
from coursepulse.models.regression import (
    RegressionReport,
    fit_engagement_forecast,
    fit_price_model,
    fit_repetitions,
    house_price_rows,
    house_price_scoring,
    subscriber_rows,
)
from coursepulse.sources.tables import read_table
from tests.conftest import data_dir


def test_hash_split_is_disjoint_complete_and_stable(spark):
    df = spark.createDataFrame([(i, i % 7) for i in range(2000)], "a INT, b INT")
    train, hold = hash_split(df, 10)
    t1, h1 = {r.a for r in train.collect()}, {r.a for r in hold.collect()}
    assert not t1 & h1 and len(t1 | h1) == 2000 and 100 < len(h1) < 300
    t2, h2 = hash_split(df.repartition(5), 10)
    assert {r.a for r in h2.collect()} == h1


def test_least_squares_recovers_a_planted_model(spark):
    rnd = random.Random(1)
    rows = []
    for i in range(300):
        age, height, weight, gender = rnd.randint(18, 60), rnd.randint(150, 200), rnd.randint(50, 110), rnd.choice(["M", "F"])
        reps = 2 * age - height / 10 + 0.5 * weight + (5 if gender == "M" else 0)
        rows.append((i, gender, age, height, weight, int(round(reps * 2))))
    rows.append((999, None, 30, 170, 70, 10))
    df = spark.createDataFrame(rows, "CompetitorID BIGINT, Gender STRING, Age INT, Height INT, Weight INT, NoOfReps INT")
    report = fit_repetitions(df)
    preds = report.predictions.collect()
    assert len(preds) == 300
    assert max(abs(r.prediction - r.NoOfReps) for r in preds) < 0.6


def test_regression_metrics_match_mllib(spark):
    rnd = random.Random(2)
    df = spark.createDataFrame([(float(i), i + rnd.gauss(0, 3)) for i in range(200)], "label DOUBLE, prediction DOUBLE")
    ours = regression_metrics(df).first()
    assert abs(ours.r2 - RegressionEvaluator(metricName="r2").evaluate(df)) < 1e-9
    assert abs(ours.rmse - RegressionEvaluator(metricName="rmse").evaluate(df)) < 1e-9


def test_label_rates(spark):
    cells = spark.createDataFrame([(1, 1, 8), (1, 0, 2), (0, 1, 4), (0, 0, 6)], "label INT, prediction INT, cell_count BIGINT")
    r = label_rates(cells).first()
    assert abs(r.precision - 8 / 12) < 1e-12 and abs(r.tpr_positive - 0.8) < 1e-12
    assert abs(r.tpr_negative - 0.6) < 1e-12 and abs(r.accuracy - 0.7) < 1e-12


def test_price_model_reports_both_splits(spark):
    report = fit_price_model(read_table(spark, data_dir("sf0.01"), "house_sales"))
    rows = {r.split: r for r in report.metrics.collect()}
    assert set(rows) == {"training", "holdout"}
    assert 0.05 < rows["holdout"].row_count / (rows["holdout"].row_count + rows["training"].row_count) < 0.15
    assert rows["training"].r2 > 0.5 and rows["holdout"].rmse > 0
    assert rows["training"].reg_param in (0.01, 0.1, 0.5) and len(report.coefficients()) > 5


def test_kmeans_laws(spark):
    features = competitor_features(read_table(spark, data_dir("sf0.01"), "gym_competitors"))
    n = features.count()
    result = sweep(features, ks=(2, 3))
    for r in result.metrics.collect():
        assert r.clusters <= r.k and r.min_size <= r.max_size and r.wssse > 0 and -1 <= r.silhouette <= 1
    assigned = fit_kmeans(features, 4).transform(features).select("prediction", vector_to_array("features").alias("x")).collect()
    points = np.array([r.x for r in assigned])
    labels = np.array([r.prediction for r in assigned])
    centres = {c: points[labels == c].mean(axis=0) for c in set(labels)}
    dist = np.stack([((points - centres[c]) ** 2).sum(axis=1) for c in sorted(centres)], axis=1)
    assert (np.array(sorted(centres))[dist.argmin(axis=1)] == labels).all()
    profile = profile_segments(features).collect()
    assert sum(r.size for r in profile) == n and all(0 <= r.male_share <= 1 for r in profile)


def test_trial_models_and_rules(spark):
    report = fit_trial_models(read_table(spark, data_dir("sf0.01"), "free_trials"))
    rows = {r.model: r for r in report.accuracy.collect()}
    assert set(rows) == {"tree", "forest"} and all(0 <= r.accuracy <= 1 for r in rows.values())
    rules = report.rules()
    assert {m for m, *_ in rules} == {"tree", "forest"}
    assert len({t for m, t, *_ in rules if m == "forest"}) == 20
    assert not any("feature " in rule for *_, rule in rules)


def test_recommendations_are_distinct_and_sorted(spark):
    root = data_dir("sf0.01")
    ratings = watched_ratings(read_table(spark, root, "chapter_views"), read_table(spark, root, "course_chapters"))
    model = fit_ratings(ratings)
    recs = recommend_for_all(model).collect()
    by_user: dict[int, list] = {}
    for r in recs:
        by_user.setdefault(r.user_id, []).append(r)
    assert set(by_user) == {r.user_id for r in ratings.select("user_id").distinct().collect()}
    for rows in by_user.values():
        rows.sort(key=lambda r: r.position)
        assert [r.position for r in rows] == list(range(1, len(rows) + 1))
        assert len({r.course_id for r in rows}) == len(rows)
        assert all(a.rating >= b.rating for a, b in zip(rows, rows[1:]))
    subset = recommend_for_users(model, [7])
    got = subset.recommendations.collect()
    watched = {r.course_id for r in subset.history.collect()}
    assert len(got) == 5 and all(r.watched == (r.course_id in watched) for r in got)
    scored = predict_ratings(model).agg(
        F.sqrt(F.avg((F.col("prediction") - F.col("proportion_watched")) ** 2)).alias("rmse"),
        F.stddev_pop("proportion_watched").alias("sd"),
    ).first()
    assert scored.rmse < scored.sd


def test_recommendations_take_user_ids_beyond_32_bits(spark):
    rnd = random.Random(6)
    users = [3_000_000_000 + i for i in range(20)] + [7]
    ratings = spark.createDataFrame([(u, c, float(rnd.randint(1, 100))) for u in users for c in range(1, 9) if rnd.random() < 0.7],
                                    "user_id BIGINT, course_id INT, rating DOUBLE")
    model = fit_ratings(ratings)
    assert {r.user_id for r in recommend_for_all(model).collect()} == set(users)
    got = recommend_for_users(model, users[:1]).recommendations.collect()
    assert {r.user_id for r in got} == {users[0]} and len(got) == 5
    assert predict_ratings(model).select("user_id", "course_id").exceptAll(ratings.select("user_id", "course_id")).isEmpty()
    assert predict_ratings(model).count() == ratings.count()


def _subscribers(spark):
    """Made-up subscriber months: those who watched little last month watch nothing next month."""
    rnd, rows = random.Random(12), []
    for i in range(900):
        views = rnd.choice([0, 1, 2, 30, 40, 50])
        after = 0 if views < 10 else 2 * views + 5
        status = rnd.choice([False, False, False, True, None])
        if status is not False:
            after = 0 if views >= 10 else 500
        rows.append((i, datetime.date(2026, 1, 1), rnd.choice(["card", None]), rnd.choice(["NL", "FR"]), rnd.choice([1, 12]),
                     rnd.randint(0, 9), 30, 100, views, after, status))
    return spark.createDataFrame(rows, "customer_id BIGINT, observation_date DATE, payment_method_type STRING, country STRING, "
                                 "rebill_period_in_months INT, firstSub INT, age INT, all_time_views INT, last_month_views INT, "
                                 "next_month_views INT, is_cancelled BOOLEAN")


def test_inactivity_model_finds_a_planted_relation(spark):
    subscribers = _subscribers(spark)
    report = fit_inactivity_model(subscribers)
    cells = report.confusion.collect()
    _, holdout = hash_split(subscriber_rows(subscribers).withColumn("label", (F.col("next_month_views") == 0).cast("int").cast("double")), 10)
    assert sum(c.cell_count for c in cells) == holdout.count() > 20
    assert sum(c.cell_count for c in cells if c.label != c.prediction) == 0


def test_forecast_finds_a_planted_relation(spark):
    subscribers = _subscribers(spark)
    rows = {r.split: r for r in fit_engagement_forecast(subscribers).metrics.collect()}
    assert rows["training"].row_count + rows["holdout"].row_count == subscribers.where("is_cancelled = false").count()
    assert rows["holdout"].r2 > 0.95


def test_a_saved_model_gives_the_same_prices(spark, tmp_path):
    houses = read_table(spark, data_dir("sf0.001"), "house_sales")
    report = fit_price_model(houses)
    report.save(f"{tmp_path}/model")
    rows = house_price_rows(houses)
    prices = lambda r: sorted(x.prediction for x in r.score(rows).select("prediction").collect())
    assert prices(RegressionReport.load(spark, f"{tmp_path}/model")) == prices(report)


def test_saved_price_model_scores_every_sale(spark):
    houses = read_table(spark, data_dir("sf0.001"), "house_sales")
    scored = house_price_scoring(spark, data_dir("sf0.001"))
    assert scored.count() == house_price_rows(houses).count()
    expected = {r.split: r for r in fit_price_model(houses).metrics.collect()}["holdout"]
    held = regression_metrics(scored.where("holdout").selectExpr("price as label", "predicted_price as prediction")).first()
    assert held.row_count == expected.row_count and abs(held.rmse / expected.rmse - 1) < 1e-6 and abs(held.r2 - expected.r2) < 1e-6


def test_only_current_subscribers_are_scored(spark):
    subscribers = _subscribers(spark)
    later = subscribers.where("customer_id < 40").withColumn("observation_date", F.lit(datetime.date(2026, 2, 1)))
    changed = later.withColumn("is_cancelled", F.when(F.col("customer_id") < 20, F.lit(True)).otherwise(F.lit(False)))
    rows = subscribers.unionByName(changed)
    scores = {r.customer_id: r for r in score_inactivity(rows, fit_inactivity_model(subscribers)).collect()}
    current = {r.customer_id: r.last_month_views for r in subscribers.where("is_cancelled = false or customer_id < 40").collect()}
    assert set(scores) == {c for c in current if c >= 20}
    assert all((scores[c].inactivity_probability > 0.5) == (current[c] < 10) for c in scores)
    assert scores[25].observation_date == datetime.date(2026, 2, 1)
