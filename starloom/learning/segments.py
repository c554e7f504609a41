"""Segment customers with k-means on recency, frequency and monetary (RFM) features."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    count,
    expr,
    rint,
    stddev_pop,
)

from starloom.session import run_concurrently
from starloom.sources.files import Location
from starloom.sources.scratch import materialize

RFM_FEATURES = ("recency_days", "order_count", "revenue")
MODEL_FILE = "segments.json"
# Width, in standard deviations, of the grid cells that customers are binned into before clustering.
GRID_CELL_WIDTH = 0.05
# K-means can converge to a poor local optimum, so fit once per seed and keep the lowest-cost model.
SEEDS = (1, 2, 3)

ScalerParams = Mapping[str, Sequence[float]]


def learn(customers: DataFrame, model_folder: str, num_segments: int = 5) -> None:
    """Fit k-means on standardized log RFM features and save the scaler parameters and centroids.

    Training iterates over weighted grid cells, whose count does not grow with the customer count.
    """
    stats = customers.agg(
        *(
            array(avg(_log_transform(name)), stddev_pop(_log_transform(name))).alias(
                name
            )
            for name in RFM_FEATURES
        ),
        count("*"),
    ).first()
    scaler_params = {
        name: (stats[name][0] or 0.0, stats[name][1] or 1.0) for name in RFM_FEATURES
    }
    centroids = [[0.0] * len(RFM_FEATURES)]
    if stats[-1]:
        features = _standardize_features(scaler_params)
        grid_cells = customers.groupBy(
            *(rint(feature / GRID_CELL_WIDTH) for feature in features)
        ).agg(
            array_to_vector(array(*map(avg, features))).alias("features"),
            count("*").alias("weight"),
        )
        centroids = _fit_centroids(materialize(grid_cells), num_segments)
    output_dir = Location(customers.sparkSession, model_folder)
    output_dir.publish_json(
        MODEL_FILE, {"scaling": scaler_params, "centres": centroids}
    )


def assign_segments(customers: DataFrame, model_folder: str) -> DataFrame:
    """Add the ``segment`` of the nearest saved centroid, numbered from 0 by ascending spend."""
    model = (Location(customers.sparkSession, model_folder) / MODEL_FILE).read_json()
    features = _standardize_features(model["scaling"])
    distances = array(
        *(
            sum((feature - coord) ** 2 for feature, coord in zip(features, centroid))
            for centroid in model["centres"]
        )
    )
    nearest_index = array_position(distances, array_min(distances)) - 1
    return customers.withColumn("segment", nearest_index.cast("int"))


def _log_transform(col_name: str) -> Column:
    return expr(f"log1p(greatest({col_name}, 0))")


def _standardize_features(scaler_params: ScalerParams) -> list[Column]:
    return [
        (_log_transform(name) - mean) / stddev
        for name, (mean, stddev) in scaler_params.items()
    ]


def _fit_centroids(grid_cells: DataFrame, num_segments: int) -> list[list[float]]:
    def fit(seed: int) -> tuple[float, list[list[float]]]:
        model = KMeans(
            k=num_segments, weightCol="weight", seed=seed, maxIter=60, tol=0.005
        ).fit(grid_cells)
        return model.summary.trainingCost, [
            centroid.tolist() for centroid in model.clusterCenters()
        ]

    results = run_concurrently(
        grid_cells.sparkSession, {seed: partial(fit, seed) for seed in SEEDS}
    )
    return sorted(
        min(results.values())[1],
        key=lambda centroid: centroid[RFM_FEATURES.index("revenue")],
    )
