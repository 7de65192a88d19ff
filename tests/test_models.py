"""Tests for model accuracy, evaluated on holdout customers."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr

from airtally.churn import DEFAULT_CUTOFF
from airtally.functions.times import parse_time, utc_midnight
from airtally.models import churn, clusters, forecast, jobs, outliers
from airtally.models.examples import build_customer_features
from airtally.models.store import report_table
from airtally.plans.marts import user_analytics
from airtally.sources.inputs import Inputs
from tests.support import assert_same_rows, collect_sorted_rows, run_sql, write_inputs

CUTOFF = "DATE '2025-10-01'"

ACTIVE_CUSTOMERS = f"""
    SELECT customer_id, customer_id % 5 = 0 AS held_out,
           NOT bool_or(occurred_at >= {CUTOFF} AND occurred_at < {CUTOFF} + 90) AS churned,
           -epoch(max(occurred_at) FILTER (occurred_at < {CUTOFF})) AS silence
    FROM @activity() SEMI JOIN src_customers USING (customer_id) GROUP BY customer_id
    HAVING bool_or(occurred_at >= {CUTOFF} - 90 AND occurred_at < {CUTOFF})"""

REVENUE_AROUND_CUTOFF = f"""
    SELECT customer_id, customer_id % 5 = 0 AS held_out,
           ifnull(sum(amount) FILTER (transaction_date::DATE - {CUTOFF} BETWEEN -90 AND -1), 0) AS previous_revenue,
           ifnull(sum(amount) FILTER (transaction_date::DATE - {CUTOFF} BETWEEN 0 AND 89), 0) AS actual_revenue
    FROM @customers() LEFT JOIN @billing() USING (customer_id) WHERE created_at < {CUTOFF} GROUP BY customer_id"""


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def log_transform(values) -> np.ndarray:
    return np.log1p(np.maximum(np.asarray(values, dtype=float), 0))


def log_error(predicted, actual) -> float:
    return float(
        np.sqrt(np.mean((log_transform(predicted) - log_transform(actual)) ** 2))
    )


def squared_distance(points: np.ndarray, groups) -> float:
    return sum(
        ((points[group] - points[group].mean(axis=0)) ** 2).sum() for group in groups
    )


def drop_holdout_after_cutoff(inputs: Inputs):
    """Return the source tables, excluding holdout customers' activity on or after the cutoff."""

    def drop_holdout_activity(df, event_time):
        return df.where(
            ~(
                expr("customer_id % 5 = 0")
                & (event_time >= utc_midnight(DEFAULT_CUTOFF))
            ).eqNullSafe(True)
        )

    billing = drop_holdout_activity(inputs.billing, col("transaction_date"))
    return (
        inputs.customers,
        billing,
        drop_holdout_activity(inputs.sessions, parse_time("start_time")),
    )


def assert_close(left, right, column):
    left = collect_sorted_rows(left, "customer_id", column)
    right = collect_sorted_rows(right, "customer_id", column)
    assert dict(left) == pytest.approx(dict(right), rel=1e-6, abs=1e-9)


def test_churn_model_matches_recency_baseline_auc_and_is_calibrated(
    spark, sample_dir, warehouse
):
    sources = Inputs(spark, sample_dir).all_stored()
    result = churn.train_churn_model(warehouse, *sources, DEFAULT_CUTOFF)
    ground_truth = run_sql(sample_dir, ACTIVE_CUSTOMERS)
    assert_same_rows(
        result.drop("churn_probability"), ground_truth.drop_columns("silence")
    )

    predictions = result.toPandas().merge(ground_truth.to_pandas())
    holdout = predictions[predictions.held_out]
    training = predictions[~predictions.held_out]
    auc = area_under_roc(holdout.churn_probability, holdout.churned)
    assert predictions.churn_probability.between(0, 1).all()
    assert auc >= area_under_roc(holdout.silence, holdout.churned) - 0.05
    assert training.churn_probability.mean() == pytest.approx(
        training.churned.mean(), abs=0.01
    )
    assert report_table(
        warehouse, churn.MODEL_NAME
    ).read().first().area_under_roc == pytest.approx(auc)

    model = churn.load_churn_model(warehouse)
    assert_close(
        churn.score_churn(model, *sources, DEFAULT_CUTOFF), result, "churn_probability"
    )
    later_scores = churn.score_churn(model, *sources, date(2026, 1, 1)).toPandas()
    assert later_scores.churn_probability.corr(later_scores.days_since_activity) > 0.5


def test_churn_model_generalizes_to_next_quarter(spark, sample_dir):
    ground_truth = run_sql(sample_dir, ACTIVE_CUSTOMERS).to_pandas()
    scores = jobs.revenue_at_risk(spark, sample_dir, as_of=DEFAULT_CUTOFF).toPandas()
    assert sorted(scores.customer_id) == sorted(ground_truth.customer_id)

    scores = scores.merge(ground_truth)
    assert (
        area_under_roc(scores.churn_probability, scores.churned)
        >= area_under_roc(scores.silence, scores.churned) - 0.05
    )
    assert np.allclose(
        scores.revenue_at_risk,
        scores.churn_probability * scores.revenue_90d.astype(float).clip(lower=0),
    )


def test_revenue_forecast_beats_naive_baseline(spark, sample_dir, warehouse):
    sources = Inputs(spark, sample_dir).all_stored()
    result = forecast.train_revenue_forecast(warehouse, *sources, DEFAULT_CUTOFF)
    assert_same_rows(
        result.drop("predicted_revenue"), run_sql(sample_dir, REVENUE_AROUND_CUTOFF)
    )

    predictions = result.toPandas()
    holdout = predictions[predictions.held_out]
    rmsle = log_error(holdout.predicted_revenue, holdout.actual_revenue)
    assert (
        np.isfinite(predictions.predicted_revenue).all()
        and (predictions.predicted_revenue >= 0).all()
    )
    assert rmsle <= 0.95 * log_error(holdout.previous_revenue, holdout.actual_revenue)
    assert report_table(
        warehouse, forecast.MODEL_NAME
    ).read().first().log_error == pytest.approx(rmsle)
    assert_close(
        forecast.forecast_revenue(warehouse, *sources, DEFAULT_CUTOFF),
        result,
        "predicted_revenue",
    )


@pytest.mark.parametrize(
    ("train", "column"),
    [
        (churn.train_churn_model, "churn_probability"),
        (forecast.train_revenue_forecast, "predicted_revenue"),
    ],
)
def test_post_cutoff_holdout_data_does_not_leak_into_predictions(
    spark, small_dir, warehouse, train, column
):
    inputs = Inputs(spark, small_dir)
    full_data_result = train(warehouse, *inputs.all_stored(), DEFAULT_CUTOFF)
    assert_close(
        train(warehouse, *drop_holdout_after_cutoff(inputs), DEFAULT_CUTOFF),
        full_data_result,
        column,
    )


def test_cluster_inertia_is_bounded_by_single_feature_quantile_baselines(
    spark, sample_dir, warehouse
):
    analytics = user_analytics(*Inputs(spark, sample_dir).all_stored())
    result = clusters.train_clusters(warehouse, analytics)
    totals = run_sql(
        sample_dir,
        f"SELECT customer_id, {', '.join(clusters.MEASURES)} FROM @user_analytics()",
    )
    assert_same_rows(result.drop("cluster"), totals)
    assert_same_rows(clusters.assign_clusters(warehouse, analytics), result)

    clustered = result.toPandas().sort_values("customer_id")
    points, labels = (
        log_transform(clustered[list(clusters.MEASURES)]),
        clustered.cluster.to_numpy(),
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.9
    inertia = squared_distance(points, [labels == label for label in range(5)])
    for feature in points.T:
        assert inertia <= squared_distance(
            points, np.array_split(np.argsort(feature, kind="stable"), 5)
        )


@pytest.mark.parametrize("count", [103, 500])
def test_cluster_inertia_bound_holds_when_only_one_feature_varies(
    spark, warehouse, count
):
    constant_features = [f"1L AS {feature}" for feature in clusters.MEASURES[1:]]
    revenue_expr = (
        f"CAST(expm1(2 + id * 12 / {count}) AS DECIMAL(20,2)) AS total_revenue"
    )
    analytics = spark.range(count).selectExpr(
        "id AS customer_id", revenue_expr, *constant_features
    )
    clustered = (
        clusters.train_clusters(warehouse, analytics)
        .toPandas()
        .sort_values("customer_id")
    )
    points = log_transform(clustered[["total_revenue"]])
    points /= points.std(ddof=1)
    baseline = squared_distance(points, np.array_split(np.arange(count), 5))
    assert squared_distance(
        points, [clustered.cluster.to_numpy() == label for label in range(5)]
    ) <= baseline * (1 + 1e-12)
    assert report_table(
        warehouse, clusters.MODEL_NAME
    ).read().first().best_cut_distance == pytest.approx(baseline)
    assigned = clusters.assign_clusters(warehouse, analytics)
    assert collect_sorted_rows(assigned, "customer_id", "cluster") == list(
        enumerate(clustered.cluster)
    )


def test_revenue_at_risk_ignores_model_trained_on_future_data(
    spark, small_dir, lasting_targets, warehouse
):
    baseline = jobs.revenue_at_risk(spark, small_dir, as_of=DEFAULT_CUTOFF)
    jobs.churn_model(spark, small_dir)
    assert_close(
        jobs.revenue_at_risk(spark, small_dir, as_of=DEFAULT_CUTOFF),
        baseline,
        "churn_probability",
    )
    assert report_table(
        warehouse, churn.MODEL_NAME
    ).read().first().outcomes_until == date(2025, 12, 30)


def test_days_since_activity_is_uncapped_and_null_when_never_active(spark, tmp_path):
    customers = [
        (customer_id, None, None, None, "2020-01-01") for customer_id in (1, 2, 3)
    ]
    billing = [(1, 1, 10, None, "2024-10-01"), (2, 2, 10, None, "2022-10-01")]
    inputs = Inputs(
        spark,
        write_inputs(
            tmp_path, src_customers=customers, src_billing_transactions=billing
        ),
    )
    features = build_customer_features(*inputs.all_stored(), DEFAULT_CUTOFF)
    assert collect_sorted_rows(features, "customer_id", "days_since_activity") == [
        (1, 365),
        (2, 1096),
        (3, None),
    ]


def test_unusual_customers_detects_injected_outliers_missed_by_fixed_thresholds(
    spark, tmp_path
):
    rng = np.random.default_rng(3)
    low_revenue_id = 1
    night_usage_id = 2
    inactive_id = 3
    billing, sessions = [], []
    for customer_id in set(range(300)) - {inactive_id}:
        session_count = (
            30
            if customer_id in (low_revenue_id, night_usage_id)
            else rng.integers(5, 60)
        )
        for _ in range(session_count):
            hour = 1 if customer_id == night_usage_id else rng.integers(3, 22)
            times = [
                f"2025-03-03 {hour:02d}:{minute:02d}:00"
                for minute in (0, rng.integers(0, 30))
            ]
            sessions.append(
                (len(sessions), customer_id, int(rng.integers(5, 50)), *times)
            )
        for _ in range(session_count // 3):
            amount = (
                1 if customer_id == low_revenue_id else int(rng.integers(200, 2000))
            )
            billing.append(
                (len(billing), customer_id, amount, "NGN", "2025-03-03 12:00:00")
            )
    customers = [
        (customer_id, None, None, None, "2025-01-01 00:00:00")
        for customer_id in range(300)
    ]
    input_dir = write_inputs(
        tmp_path,
        src_customers=customers,
        src_billing_transactions=billing,
        src_network_sessions=sessions,
    )

    scores = (
        outliers.unusual_customers(*Inputs(spark, input_dir).all_stored())
        .toPandas()
        .set_index("customer_id")
    )
    assert run_sql(input_dir, "FROM @revenue_usage_mismatch()").num_rows == 0
    assert scores[scores["rank"] <= 2].finding.to_dict() == {
        low_revenue_id: "low revenue",
        night_usage_id: "high night use",
    }
    assert (scores["rank"] == scores.score.rank(method="min", ascending=False)).all()
    assert tuple(scores.loc[inactive_id, ["rank", "score", "finding"]]) == (
        300,
        0,
        None,
    )


MODEL_OUTPUTS = [
    (jobs.behaviour_clusters, "cluster"),
    (jobs.churn_model, "churn_probability"),
    (jobs.revenue_at_risk, "revenue_at_risk"),
    (jobs.revenue_forecast, "predicted_revenue"),
    (jobs.unusual_customers, "score"),
]


@pytest.mark.parametrize(("job", "column"), MODEL_OUTPUTS)
@pytest.mark.parametrize(
    "ids", [[], [5], [1], [1, 2, 3, 5]], ids=["nobody", "held out", "one", "all alike"]
)
def test_models_handle_insufficient_training_data(spark, tmp_path, job, column, ids):
    input_dir = write_inputs(
        tmp_path,
        src_customers=[
            (customer_id, None, None, None, "2025-01-01 00:00:00")
            for customer_id in ids
        ],
        src_billing_transactions=[
            (customer_id, customer_id, "10", None, "2025-09-01 00:00:00")
            for customer_id in ids
        ],
        src_network_sessions=[
            (customer_id, customer_id, None, "2025-12-31 00:00:00", None)
            for customer_id in ids
        ],
    )
    rows = collect_sorted_rows(job(spark, input_dir), "customer_id", column)
    assert [customer_id for customer_id, _ in rows] == ids
    assert all(np.isfinite(value) and value >= 0 for _, value in rows)


@pytest.mark.parametrize(("job", "column"), MODEL_OUTPUTS)
def test_models_return_finite_results_on_edge_case_data(
    spark, awkward_dir, job, column
):
    values = job(spark, awkward_dir).toPandas()[column]
    assert len(values) > 50 and np.isfinite(values).all() and (values >= 0).all()
