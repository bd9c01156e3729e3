"""Train and apply the models on a data directory. Rows marked ``held_out`` are excluded from training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, right

from shufflescope.eventlog import events
from shufflescope.models import behaviour, diagnosis, forecasts
from shufflescope.sources.tables import load_table, load_tables
from shufflescope.workspace import materialize


def runtime_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each archived run's duration from its grid cell and cluster shape, holding out every fifth campaign."""
    runs = forecasts.build_runtime_examples(
        *load_tables(spark, data_dir, "runtime_runs", "campaigns")
    )
    model = forecasts.RuntimeModel.fit(runs.filter(~_in_held_out_campaign()))
    held_out = _in_held_out_campaign().alias("held_out")
    return model.predict(runs).select(
        "app_id", "campaign_id", held_out, "runtime_sec", "predicted_sec"
    )


def spill_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each archived run's disk spill probability, holding out every fifth campaign."""
    runs = forecasts.build_spill_examples(
        *load_tables(spark, data_dir, "spill_runs", "campaigns")
    )
    model = forecasts.SpillModel.fit(runs.filter(~_in_held_out_campaign()))
    held_out = _in_held_out_campaign().alias("held_out")
    return model.predict(runs).select(
        "app_id", "campaign_id", held_out, "spilled", "spill_probability"
    )


def remaining_work_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the remaining runtime and the number of runs expected to spill for each unfinished campaign."""
    return forecasts.estimate_remaining_work(
        *load_tables(spark, data_dir, "campaigns", "runtime_runs", "spill_runs")
    )


def workload_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each application's workload from its task metrics, holding out labelled IDs that end in 0 or 5."""
    held_out = col("workload").isNotNull() & right("app_id", lit(1)).isin("0", "5")
    features_df = behaviour.extract_application_features(
        load_table(spark, data_dir, "event_log")
    ).withColumn("held_out", held_out)
    classifier = behaviour.WorkloadClassifier.fit(features_df.filter(~col("held_out")))
    return classifier.predict(features_df).select(
        "app_id", "workload", "held_out", "predicted_workload"
    )


def stage_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stage attempts into five profiles by input, shuffle and spill volume."""
    return behaviour.build_stage_profiles(load_table(spark, data_dir, "event_log"))


def slow_run_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank unusually slow runs and attribute their delay to skew, spill, retries and slow hosts."""
    return diagnosis.diagnose_slow_runs(load_table(spark, data_dir, "event_log"))


def host_speed_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each worker's time per byte relative to the other workers in the same stages."""
    tasks = events.task_ends(
        load_table(spark, data_dir, "event_log"), *diagnosis.TASK_FIELDS
    )
    return diagnosis.compute_host_slowness(materialize(tasks))


def _in_held_out_campaign() -> Column:
    # Hold out whole campaigns to avoid leakage, since runs within a campaign are correlated.
    return col("campaign_id") % 5 == 0
