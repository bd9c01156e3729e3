"""Weighted multi-start k-means in which all initializations share each pass over the data.

Fitting initializations separately would send the driver one result per initialization, partition and iteration.
Instead, Spark ML picks the initial centres, and each iteration updates all of them with at most one task per core.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_min, array_position

from shufflescope.models.training import SEED, with_features
from shufflescope.operators.batches import Batches, Columns, map_batches
from shufflescope.session import run_concurrently

MAX_ITERATIONS = 100


def fit_kmeans(
    points: DataFrame, feature_cols: Sequence[str], weight_col: str, k: int, starts: int
) -> np.ndarray:
    """Fit k-means from ``starts`` initializations and return the centres with the lowest final cost.

    May return fewer than ``k`` centres if there are few distinct points.
    """
    spark = points.sparkSession
    features_df = with_features(points, feature_cols).persist()

    def initialize_centres(start_id: int) -> np.ndarray:
        # Only the row solver handles fewer distinct points than clusters.
        estimator = KMeans(
            k=k, solver="row", weightCol=weight_col, maxIter=0, seed=SEED + start_id
        )
        return np.array(estimator.fit(features_df).clusterCenters())

    try:
        centres = run_concurrently(
            spark, initialize_centres, range(starts), at_once=starts
        )
        n_cores = spark.sparkContext.defaultParallelism
        return _fit_best_centres(
            features_df.select(*feature_cols, weight_col).coalesce(n_cores), centres
        )
    finally:
        features_df.unpersist()


def nearest_centre(
    coordinates: Sequence[Column], centres: Sequence[np.ndarray]
) -> Column:
    """Return the zero-based index of the centre nearest to each point."""
    distances = array(
        *(
            sum((x - c) ** 2 for x, c in zip(coordinates, centre.tolist()))
            for centre in centres
        )
    )
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _fit_best_centres(
    points: DataFrame, initial_centres: list[np.ndarray]
) -> np.ndarray:
    active_centres = dict(enumerate(initial_centres))
    fits = {}
    for _ in range(MAX_ITERATIONS):
        partials = map_batches(
            points,
            partial(_cluster_totals, active_centres),
            "start INT, totals ARRAY<DOUBLE>",
        ).collect()
        for start_id, centres in list(active_centres.items()):
            # Partial sums are added in task order, so unchanged clusters produce exactly the same means.
            totals = sum(
                np.reshape(row.totals, (-1, len(centres)))
                for row in partials
                if row.start == start_id
            ).T
            sums, weights, costs = np.hsplit(totals, [-2, -1])
            means = np.divide(sums, weights, out=centres.copy(), where=weights > 0)
            fits[start_id], active_centres[start_id] = (costs.sum(), means), means
            if np.array_equal(means, centres):
                del active_centres[start_id]
        if not active_centres:
            break
    return min(fits.values(), key=lambda fit: fit[0])[1]


def _cluster_totals(
    starts: dict[int, np.ndarray], batches: Batches
) -> Iterator[Columns]:
    """Yield weighted coordinate sums, total weight and weighted squared error per initialization and cluster."""
    totals = {
        start_id: np.zeros((centres.shape[1] + 2, len(centres)))
        for start_id, centres in starts.items()
    }
    for batch in batches:
        *coordinates, weights = (
            column.to_numpy().astype(float) for column in batch.columns
        )
        weighted = [x * weights for x in coordinates]
        for start_id, centres in starts.items():
            distances = sum(
                (x - c[:, None]) ** 2 for x, c in zip(coordinates, centres.T)
            )
            nearest, costs = distances.argmin(axis=0), distances.min(axis=0) * weights
            totals[start_id] += [
                np.bincount(nearest, values, len(centres))
                for values in (*weighted, weights, costs)
            ]
    yield {
        "start": list(totals),
        "totals": [total.ravel() for total in totals.values()],
    }
