"""Predict a planned run's duration and spill probability from its labels, input size and cluster shape."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import (
    Interaction,
    OneHotEncoder,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    lit,
    ln,
    log1p,
    to_json,
)

from shufflescope.archive.labels import (
    CELL_KEY,
    select_labelled_runs,
    repair_labels,
    select_timed_runs,
)
from shufflescope.functions.columns import zero_if_null, sum_where
from shufflescope.functions.labels import parse_size_tag
from shufflescope.models.training import DurationModel
from shufflescope.plans.grid import open_cells
from shufflescope.workspace import materialize

CLUSTER_SHAPE = ["workers", "worker_cores", "worker_memory_gb"]

_INPUT_COLUMNS = [*CLUSTER_SHAPE, "size_num"]
_NUMERIC_FEATURES = [
    *(f"log_{column}" for column in _INPUT_COLUMNS),
    "size_squared",
    "load_squared",
]
_CATEGORICAL_FEATURES = {
    "workload": ["workload"],
    "manager": ["manager"],
    "pairing": ["workload", "manager"],
}


def with_cluster_shape(runs: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Add each run's cluster shape columns, which are null where unknown."""
    return runs.join(
        campaigns.select("campaign_id", *CLUSTER_SHAPE), "campaign_id", "left"
    )


def build_runtime_examples(runtime_runs: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Return the timed runs with the model input columns."""
    return materialize(with_cluster_shape(select_timed_runs(runtime_runs), campaigns))


def build_spill_examples(spill_runs: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Return the runs that have a disk spill metric, with the model input columns and the ``spilled`` label."""
    runs = select_labelled_runs(repair_labels(spill_runs), "spill_disk_mb").withColumn(
        "spilled", col("spill_disk_mb") > 0
    )
    return materialize(with_cluster_shape(runs.dropna(subset="spilled"), campaigns))


@dataclass(frozen=True)
class RunEncoder:
    """Encodes a run's grid cell and cluster shape as features, using the fitted categories and means."""

    typical_logs: list[float]
    terms: PipelineModel

    @classmethod
    def fit(cls, runs: DataFrame) -> RunEncoder:
        """Fit the categorical encoders and compute the log-scale means used to centre inputs and impute nulls."""
        log_means = [
            mean or 0.0
            for mean in runs.agg(
                *(avg(_log_transform(column)) for column in _INPUT_COLUMNS)
            ).first()
        ]
        string_cols, index_cols, one_hot_cols = (
            [f"{name}_{suffix}" for name in _CATEGORICAL_FEATURES]
            for suffix in ("text", "no", "is")
        )
        stages = [
            StringIndexer(
                inputCols=string_cols,
                outputCols=index_cols,
                handleInvalid="keep",
                stringOrderType="alphabetAsc",
            ),
            OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
            VectorAssembler(inputCols=_NUMERIC_FEATURES, outputCol="curve"),
            Interaction(inputCols=["workload_is", "curve"], outputCol="own_curve"),
            VectorAssembler(
                inputCols=["curve", "own_curve", *one_hot_cols], outputCol="features"
            ),
        ]
        # Add an all-null row because the encoders cannot be fitted without at least one category.
        placeholder_df = runs.sparkSession.range(1).drop("id")
        examples = _with_derived_features(
            runs.unionByName(placeholder_df, allowMissingColumns=True), log_means
        )
        return cls(log_means, Pipeline(stages=stages).fit(examples))

    def encode(self, runs: DataFrame) -> DataFrame:
        """Add a sparse ``features`` vector, including workload interactions with the numeric features and manager.

        Categories unseen in training fall back to the terms shared by all runs.
        """
        return self.terms.transform(
            _with_derived_features(runs, self.typical_logs)
        ).select(*runs.columns, "features")


@dataclass(frozen=True)
class RuntimeModel:
    """Predicts ``runtime_sec``."""

    encoder: RunEncoder
    duration: DurationModel

    @classmethod
    def fit(cls, examples: DataFrame) -> RuntimeModel:
        """Train on the output of :func:`build_runtime_examples`."""
        encoder = RunEncoder.fit(examples)
        return cls(encoder, DurationModel.fit(encoder.encode(examples), "runtime_sec"))

    def predict(self, runs: DataFrame) -> DataFrame:
        """Add the ``predicted_sec`` column, which is always positive and finite."""
        return self.duration.predict(self.encoder.encode(runs), "predicted_sec")


@dataclass(frozen=True)
class SpillModel:
    """Predicts disk spill probability, falling back to the smoothed base rate if the training data has one class."""

    encoder: RunEncoder
    regression: LogisticRegressionModel | None
    base_rate: float

    @classmethod
    def fit(cls, examples: DataFrame) -> SpillModel:
        """Train on the output of :func:`build_spill_examples`."""
        encoder = RunEncoder.fit(examples)
        n_runs, n_spilled = examples.agg(count("*"), count_if("spilled")).first()
        regression = None
        if 0 < n_spilled < n_runs:
            # There are few distinct configurations, so train on those, weighted by count, instead of on every run.
            config_counts = examples.groupBy(
                *CELL_KEY, *CLUSTER_SHAPE, col("spilled").cast("double").alias("label")
            ).count()
            estimator = LogisticRegression(weightCol="count", regParam=1e-3, maxIter=30)
            regression = estimator.fit(encoder.encode(materialize(config_counts)))
        return cls(encoder, regression, (n_spilled + 1) / (n_runs + 2))

    def predict(self, runs: DataFrame) -> DataFrame:
        """Add the ``spill_probability`` column."""
        if self.regression is None:
            return runs.withColumn("spill_probability", lit(self.base_rate))
        predictions = self.regression.transform(self.encoder.encode(runs))
        return predictions.select(
            *runs.columns, vector_to_array("probability")[1].alias("spill_probability")
        )


def estimate_remaining_work(
    campaigns: DataFrame, runtime_runs: DataFrame, spill_runs: DataFrame
) -> DataFrame:
    """Count open cells per unfinished campaign and forecast runtime and spills for those with a parseable size."""
    runtime_model = RuntimeModel.fit(build_runtime_examples(runtime_runs, campaigns))
    spill_model = SpillModel.fit(build_spill_examples(spill_runs, campaigns))
    cells = with_cluster_shape(open_cells(campaigns, runtime_runs), campaigns)
    size_num = parse_size_tag("size_tag")
    inputs_df = cells.withColumns(
        {"is_sized": size_num.isNotNull(), "size_num": zero_if_null(size_num)}
    )
    has_size = col("is_sized")
    return (
        spill_model.predict(runtime_model.predict(inputs_df))
        .groupBy("campaign_id")
        .agg(
            count("*").alias("open_cells"),
            count_if(has_size).alias("forecast_cells"),
            sum_where(has_size, "predicted_sec").alias("remaining_sec"),
            sum_where(has_size, "spill_probability").alias("expected_spills"),
        )
    )


def _log_transform(column: str) -> Column:
    return log1p(column) if column == "size_num" else ln(column)


def _with_derived_features(runs: DataFrame, log_means: list[float]) -> DataFrame:
    log_features = {
        f"log_{column}": zero_if_null(_log_transform(column) - mean)
        for column, mean in zip(_INPUT_COLUMNS, log_means)
    }
    log_size_per_core = (
        log_features["log_size_num"]
        - log_features["log_workers"]
        - log_features["log_worker_cores"]
    )
    categories = {
        f"{name}_text": to_json(array(*columns))
        for name, columns in _CATEGORICAL_FEATURES.items()
    }
    return runs.withColumns(
        log_features
        | {
            "size_squared": log_features["log_size_num"] ** 2,
            "load_squared": log_size_per_core**2,
        }
        | categories
    )
