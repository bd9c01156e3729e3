"""Least-squares fit of the two-way fixed effects model ``value = group effect + item effect``.

Given the item effects, a group's optimal effect is its mean residual. Substituting it back leaves a
linear system in the item effects alone. With few items, the system is aggregated in one pass and
solved directly. With many, it is solved by conjugate gradients, using only joins and aggregations.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, collect_list, count, lit, struct

from shufflescope.sources.literals import create_dataframe
from shufflescope.workspace import materialize, release_materialized

# Maximum matrix dimension for the direct solver (8 MB).
MAX_DIRECT_ITEMS = 1_000

# The conjugate gradient solver stops when no item's absolute mean residual exceeds this.
_TOLERANCE = 1e-12


def estimate_group_effects(
    observations: DataFrame,
    group_col: str,
    item_cols: Sequence[str],
    value_col: str,
    max_direct_items: int = MAX_DIRECT_ITEMS,
) -> DataFrame:
    """Return each group's observation count ``n`` and estimated ``effect``.

    Effects are comparable only among groups that share items, directly or through other groups. Within
    each such connected component, their unweighted mean is 0.
    """
    edges = materialize(
        observations.groupBy(
            col(group_col).alias("group"), struct(*item_cols).alias("item")
        ).agg(count("*").alias("n"), avg(value_col).alias("mean"))
    )
    items = [
        row.item for row in edges.select("item").distinct().take(max_direct_items + 1)
    ]
    if len(items) <= max_direct_items:
        item_effects = _solve_directly(edges, items)
    else:
        item_effects = _solve_iteratively(edges).join(_item_components(edges), "item")

    group_effects = (
        edges.join(item_effects, "item")
        .groupBy("group", "component")
        .agg(
            F.sum("n").alias("n"),
            _weighted_mean(col("mean") - col("item_effect")).alias("effect"),
        )
    )
    component_means = group_effects.groupBy("component").agg(
        avg("effect").alias("centre")
    )
    centred = (col("effect") - col("centre")).alias("effect")
    return group_effects.join(materialize(component_means), "component").select(
        col("group").alias(group_col), "n", centred
    )


def _weighted_mean(value: Column) -> Column:
    return F.sum(col("n") * value) / F.sum("n")


def _solve_directly(edges: DataFrame, items: list) -> DataFrame:
    spark = edges.sparkSession
    item_type = edges.schema["item"].dataType.simpleString()
    keys = [item.asDict() for item in items]
    item_indices = create_dataframe(
        spark, list(zip(keys, range(len(keys)))), f"item {item_type}, place INT"
    )
    system = _build_item_equations(edges.join(item_indices, "item"), len(keys))
    matrix, rhs = system[:, :-1], system[:, -1]

    component = _label_components(matrix != 0)
    # Item effects are identified only up to a constant per component, so constrain them to sum to 0.
    effects = np.linalg.solve(matrix + np.equal.outer(component, component), rhs)
    rows = list(zip(keys, effects.tolist(), component.tolist()))
    return create_dataframe(
        spark, rows, f"item {item_type}, item_effect DOUBLE, component INT"
    )


def _build_item_equations(edges: DataFrame, num_items: int) -> np.ndarray:
    """Build the augmented matrix of the item effect equations, with the right-hand side as the last column."""

    def build_partial_system(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system = np.zeros((num_items, num_items + 1))
        for groups in batches:
            indices = np.repeat(
                np.arange(len(groups)), groups["place"].map(len)
            ), np.concatenate(groups["place"])
            counts, sums = np.zeros((2, len(groups), num_items))
            counts[indices] = np.concatenate(groups["n"])
            sums[indices] = counts[indices] * np.concatenate(groups["mean"])
            weights = counts / counts.sum(axis=1, keepdims=True)
            system[:, :-1] += np.diag(counts.sum(axis=0)) - weights.T @ counts
            system[:, -1] += sums.sum(axis=0) - weights.T @ sums.sum(axis=1)
        yield pd.DataFrame(
            {"entry": np.flatnonzero(system), "part": system[system != 0]}
        )

    # The collected list is bounded: a group has at most `num_items` edges.
    groups = edges.groupBy("group").agg(
        collect_list(struct("place", "n", "mean")).alias("links")
    )
    group_arrays = groups.select("links.place", "links.n", "links.mean")
    partial_sums = group_arrays.mapInPandas(
        build_partial_system, "entry BIGINT, part DOUBLE"
    )
    entries = partial_sums.groupBy("entry").agg(F.sum("part").alias("total")).toArrow()
    augmented_matrix = np.zeros((num_items, num_items + 1))
    augmented_matrix.flat[entries["entry"].to_numpy()] = entries["total"].to_numpy()
    return augmented_matrix


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    labels = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        frontier = [start] if labels[start] < 0 else []
        while len(frontier):
            labels[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels


def _solve_iteratively(edges: DataFrame) -> DataFrame:
    """Solve for the item effects by conjugate gradients, preconditioned with each item's observation count."""
    residual = col("residual")
    direction = col("direction")
    matvec = col("image")
    mean_residual = residual / col("n")

    def compute_residual_norms(items: DataFrame) -> tuple[float, float]:
        return items.agg(
            F.sum(residual * mean_residual), F.max(F.abs(mean_residual))
        ).first()

    initial = _deviations_by_item(edges, "mean").withColumnRenamed("image", "residual")
    items = materialized = materialize(
        initial.withColumns({"item_effect": lit(0.0), "direction": mean_residual})
    )
    norm, max_residual = compute_residual_norms(items)
    while max_residual > _TOLERANCE:
        matvec_df = _deviations_by_item(
            edges.join(items.select("item", direction), "item"), "direction"
        )
        items = materialize(items.join(matvec_df.drop("n"), "item"))
        release_materialized(materialized)
        materialized = items
        step_size = norm / items.agg(F.sum(direction * matvec)).first()[0]
        items = items.withColumns(
            {
                "item_effect": col("item_effect") + step_size * direction,
                "residual": residual - step_size * matvec,
            }
        ).drop("image")
        previous_norm = norm
        norm, max_residual = compute_residual_norms(items)
        items = items.withColumn(
            "direction", mean_residual + norm / previous_norm * direction
        )
    return items.select("item", "item_effect")


def _deviations_by_item(edges: DataFrame, value_col: str) -> DataFrame:
    """Sum the deviations of ``value_col`` from its group mean over each item's observations, as ``image``."""
    group_means = edges.groupBy("group").agg(
        _weighted_mean(col(value_col)).alias("group_mean")
    )
    deviation = col("n") * (col(value_col) - col("group_mean"))
    return (
        edges.join(group_means, "group")
        .groupBy("item")
        .agg(F.sum("n").alias("n"), F.sum(deviation).alias("image"))
    )


def _item_components(edges: DataFrame) -> DataFrame:
    """Label each item with the smallest item in its connected component. Pointer jumping shortens long chains."""
    labels = edges.select("item", col("item").alias("component")).distinct()
    while True:
        group_labels = (
            edges.join(labels, "item")
            .groupBy("group")
            .agg(F.min("component").alias("nearby"))
        )
        item_labels = (
            edges.join(group_labels, "group")
            .groupBy("item")
            .agg(F.min("nearby").alias("nearby"))
        )
        shortcuts = labels.select(col("item").alias("nearby"), "component")
        updated = materialize(
            item_labels.join(shortcuts, "nearby").select("item", "component")
        )
        if updated.join(labels, ["item", "component"], "left_anti").isEmpty():
            return updated
        release_materialized(labels)
        labels = updated
