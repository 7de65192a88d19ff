"""Cluster customers by spending and usage, as an alternative to segmenting on fixed revenue thresholds."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import array, col, explode, lit

from airtally.functions.totals import named_columns
from airtally.models.examples import damped, feature_vector
from airtally.models.store import model_path, save_model
from airtally.operators.ordered import in_total_order
from airtally.sources.scratch import temporarily
from airtally.sources.tables import Database

MODEL_NAME = "behaviour_clusters"
CLUSTERS_TABLE = "customer_clusters"

MEASURES = (
    "total_revenue",
    "total_transactions",
    "total_data_used_mb",
    "total_sessions",
)

_COORDINATES_EXPR = f"array({', '.join(map(damped, MEASURES))})"


def _with_feature_vector(analytics: DataFrame) -> DataFrame:
    return analytics.withColumn(
        "point", feature_vector([damped(measure) for measure in MEASURES])
    )


def _predict_clusters(model: PipelineModel, analytics: DataFrame) -> DataFrame:
    return model.transform(_with_feature_vector(analytics)).select(
        "customer_id", *MEASURES, "cluster"
    )


def _compute_cluster_stats(points: DataFrame, *keys: str) -> list[Row]:
    """Collect each group's centroid (``centre``) and sum of squared distances (``distance``). Assumes few groups."""
    coordinates = [f"position[{axis}]" for axis in range(len(MEASURES))]
    centroid_expr = f"array({', '.join(f'avg({axis})' for axis in coordinates)})"
    cost_expr = f"count(*) * ({' + '.join(f'var_pop({axis})' for axis in coordinates)})"
    positions = points.withColumn("position", vector_to_array("features"))
    return (
        positions.groupBy(*keys)
        .agg(*named_columns(centre=centroid_expr, distance=cost_expr))
        .orderBy(*keys)
        .collect()
    )


def _total_squared_distance(groups: list[Row]) -> float:
    return sum(group.distance for group in groups)


def _find_best_quantile_split(points: DataFrame, num_clusters: int) -> list[Row]:
    """Bucket customers into quantiles by each measure and return the group stats of the lowest-cost split."""
    count = points.count()
    bucket_size, remainder = divmod(count, num_clusters)
    bucket_expr = f"IF(rank < {remainder * (bucket_size + 1)}, rank DIV {bucket_size + 1}, (rank - {remainder}) DIV {max(bucket_size, 1)})"
    by_measure = points.selectExpr(
        "customer_id",
        "features",
        f"posexplode(array({', '.join(MEASURES)})) AS (measure, value)",
    )
    with in_total_order(by_measure, "measure", "value", "customer_id") as ordered:
        groups = _compute_cluster_stats(
            ordered.selectExpr(
                "*", f"place % {count} AS rank", f"{bucket_expr} AS part"
            ),
            "measure",
            "part",
        )
    return min(
        (
            [group for group in groups if group.measure == measure]
            for measure in range(len(MEASURES))
        ),
        key=_total_squared_distance,
    )


def _model_from_centroids(spark: SparkSession, groups: list[Row]) -> KMeansModel:
    """Build a model from the groups' centroids.

    ``KMeans`` does not accept initial centroids, but fitting it on exactly k points returns those points.
    """
    centroids = explode(array(*(lit(group.centre) for group in groups))).alias("centre")
    points = (
        spark.range(1)
        .select(centroids)
        .select(array_to_vector(col("centre")).alias("features"))
    )
    return KMeans(
        k=max(len(groups), 2), initMode="random", maxIter=1, predictionCol="cluster"
    ).fit(points)


def _refine_centroids(
    points: DataFrame, groups: list[Row]
) -> tuple[KMeansModel, float]:
    """Run Lloyd's algorithm until the cost improves by 1% or less. No iteration increases the cost."""
    while True:
        model = _model_from_centroids(points.sparkSession, groups)
        previous_cost = _total_squared_distance(groups)
        groups = _compute_cluster_stats(model.transform(points), "cluster")
        if _total_squared_distance(groups) >= 0.99 * previous_cost:
            return model, _total_squared_distance(groups)


def train_clusters(
    warehouse: Database, analytics: DataFrame, num_clusters: int = 5, seed: int = 42
) -> DataFrame:
    """Run k-means on four log-transformed, standardized totals, and save the scaler and centroids.

    K-means can converge to a local optimum that is worse than a quantile split on a single measure. If it
    does, it restarts from the best quantile split, so the result is never worse than any such split.

    If all customers have identical features, no model is saved and all are assigned to cluster 0.
    """
    table = warehouse.table(CLUSTERS_TABLE)
    with temporarily(analytics.select("customer_id", *MEASURES)) as totals:
        (points_differ,) = totals.selectExpr(
            f"min({_COORDINATES_EXPR}) < max({_COORDINATES_EXPR})"
        ).first()
        if not points_differ:
            return table.replace(totals.selectExpr("*", "0 AS cluster"))
        scaler = StandardScaler(
            inputCol="point", outputCol="features", withMean=True
        ).fit(_with_feature_vector(totals))
        points = scaler.transform(_with_feature_vector(totals))
        k_means = KMeans(
            k=num_clusters,
            seed=seed,
            initSteps=4,
            tol=0.01,
            maxIter=50,
            predictionCol="cluster",
        ).fit(points)
        cost, best_split = k_means.summary.trainingCost, _find_best_quantile_split(
            points, num_clusters
        )
        if _total_squared_distance(best_split) < cost:
            k_means, cost = _refine_centroids(points, best_split)
        model = PipelineModel([scaler, k_means])
        save_model(
            warehouse,
            MODEL_NAME,
            model,
            {
                "squared_distance": cost,
                "best_cut_distance": _total_squared_distance(best_split),
            },
        )
        return table.replace(_predict_clusters(model, totals))


def assign_clusters(warehouse: Database, analytics: DataFrame) -> DataFrame:
    """Assign customers, including new ones, to the saved clusters without retraining."""
    return _predict_clusters(
        PipelineModel.load(model_path(warehouse, MODEL_NAME)), analytics
    )
