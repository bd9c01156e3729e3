"""Classify application workloads and cluster stages into profiles using only task metrics."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_or,
    col,
    count_if,
    expr,
    get,
    lit,
    try_divide,
    when,
)

from shufflescope.eventlog import events
from shufflescope.eventlog.events import ATTEMPT_KEY, first_event, is_kind, succeeded
from shufflescope.functions.columns import zero_if_null, sum_where
from shufflescope.functions.labels import RUN_PREFIX, WORKLOADS, parse_run_labels
from shufflescope.models.clustering import fit_kmeans, nearest_centre
from shufflescope.models.training import (
    SEED,
    log_mib,
    repartition_deterministically,
    with_features,
)
from shufflescope.workspace import materialize

PROFILE_COUNTERS = ["input_bytes", "read_bytes", "write_bytes", "disk_spill_bytes"]

_WORKLOAD_FEATURES = [
    "shuffled_per_input",
    "unshuffled_input",
    "read_imbalance",
    "top_read_share",
    "spilled_per_read",
]


def extract_application_features(
    event_log: DataFrame, prefix: str = RUN_PREFIX
) -> DataFrame:
    """Return scale-invariant features and a ``workload`` label for each application with task-end events.

    The label is parsed from the application name. The features separate workloads because an
    aggregation shuffles little of its input, a sort rereads its input to sample the keys, and a
    skewed sort sends most of the shuffle to one task.
    """
    is_successful_task = is_kind(events.TASK_END) & succeeded()
    read_bytes = F.sum(when(is_successful_task, col("read_bytes")))
    writes_shuffle = col("write_bytes") > 0
    top_read_share = try_divide(
        F.max(when(is_successful_task, col("read_bytes"))), read_bytes
    )
    features = [
        try_divide(
            sum_where(is_successful_task, "write_bytes"),
            sum_where(is_successful_task & writes_shuffle, "input_bytes"),
        ),
        try_divide(
            sum_where(is_successful_task & ~writes_shuffle, "input_bytes"),
            sum_where(is_successful_task, "input_bytes"),
        ),
        top_read_share
        - try_divide(lit(1), count_if(is_successful_task & (col("read_bytes") > 0))),
        top_read_share,
        try_divide(sum_where(is_successful_task, "disk_spill_bytes"), read_bytes),
    ]
    applications = (
        events.read_events(
            event_log,
            [events.TASK_END, events.APPLICATION_START],
            "name",
            "reason",
            *PROFILE_COUNTERS,
        )
        .groupBy("app_id")
        .agg(
            first_event(events.APPLICATION_START, "name")["name"].alias("name"),
            bool_or(is_kind(events.TASK_END)).alias("has_tasks"),
            *(
                zero_if_null(feature).alias(name)
                for name, feature in zip(_WORKLOAD_FEATURES, features)
            ),
        )
        .filter("has_tasks")
        .select("*", *parse_run_labels("name"))
    )
    is_labelled = col("name").startswith(f"{prefix}-") & col("workload").isin(
        *WORKLOADS
    )
    workload = when(is_labelled, col("workload")).alias("workload")
    return materialize(applications.select("app_id", workload, *_WORKLOAD_FEATURES))


@dataclass(frozen=True)
class WorkloadClassifier:
    """Random forest classifier trained on the output of :func:`extract_application_features`.

    Always predicts 'reduce' if the training data has no labelled applications.
    """

    forest: RandomForestClassificationModel | None

    @classmethod
    def fit(cls, features_df: DataFrame) -> WorkloadClassifier:
        """Train on the applications that have a ``workload`` label."""
        labelled_df = features_df.dropna(subset="workload")
        if labelled_df.isEmpty():
            return cls(None)
        label = array_position(lit(list(WORKLOADS)), col("workload")) - 1
        examples = with_features(
            repartition_deterministically(
                labelled_df.withColumn("label", label), ["app_id"]
            ),
            _WORKLOAD_FEATURES,
        )
        return cls(
            RandomForestClassifier(numTrees=25, maxDepth=5, seed=SEED).fit(examples)
        )

    def predict(self, features_df: DataFrame) -> DataFrame:
        """Add the ``predicted_workload`` column."""
        if self.forest is None:
            return features_df.withColumn("predicted_workload", lit(WORKLOADS[0]))
        workload = get(lit(list(WORKLOADS)), col("prediction").cast("int"))
        predictions = self.forest.transform(
            with_features(features_df, _WORKLOAD_FEATURES)
        )
        return predictions.select(
            *features_df.columns, workload.alias("predicted_workload")
        )


def build_stage_profiles(
    event_log: DataFrame, n_profiles: int = 5, n_starts: int = 8
) -> DataFrame:
    """Sum successful tasks' byte metrics per stage attempt and assign a ``profile_id`` with k-means.

    Clusters the log-scaled totals and keeps the best of ``n_starts`` initializations. Profiles are
    numbered in ascending order of the sum of their centre's coordinates.
    """
    stages = materialize(
        events.read_successful_tasks(
            event_log, "stage_id", "attempt_id", *PROFILE_COUNTERS
        )
        .groupBy(*ATTEMPT_KEY)
        .agg(*(F.sum(counter).alias(counter) for counter in PROFILE_COUNTERS))
    )
    if stages.isEmpty():
        return stages.withColumn("profile_id", lit(0))

    coordinates = {counter: expr(log_mib(counter)) for counter in PROFILE_COUNTERS}
    weighted_points = repartition_deterministically(
        stages.groupBy(*PROFILE_COUNTERS).count(), PROFILE_COUNTERS
    )
    centres = fit_kmeans(
        weighted_points.withColumns(coordinates),
        PROFILE_COUNTERS,
        "count",
        n_profiles,
        n_starts,
    )
    sorted_centres = sorted(centres, key=lambda centre: (centre.sum(), *centre))
    return stages.withColumn(
        "profile_id", nearest_centre(list(coordinates.values()), sorted_centres)
    )
