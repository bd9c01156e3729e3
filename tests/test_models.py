"""Tests for model holdout accuracy, reproducibility and diagnosis of injected faults."""

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans

from shufflescope.archive.sql import repaired
from shufflescope.eventlog import events
from shufflescope.eventlog.queries import approx_task_percentiles
from shufflescope.eventlog.sql import EVENTS
from shufflescope.models import behaviour, diagnosis, forecasts, queries, training
from shufflescope.models.clustering import fit_kmeans
from shufflescope.plans.sql import MISSING_RUNS_SQL
from shufflescope.session import job_property
from shufflescope.sources.literals import create_dataframe
from shufflescope.sources.tables import load_tables
from tests.support.labs import make_line_rows, read_table_rows, table, write_data_dir
from tests.support.listener_events import app_end, app_start, task_end
from tests.support.results import (
    assert_matches_sql,
    collect_sorted_rows,
    run_reference_sql,
)

LABELLED_FILTER = (
    "manager IS NOT NULL AND workload IS NOT NULL AND size_num IS NOT NULL"
)


@pytest.fixture(params=["sf0.01", "sf0.1"])
def large_lab(request, data_root):
    return str(data_root / request.param)


def test_runtime_model_covers_every_run(spark, lab):
    result_df = queries.runtime_model(spark, lab)
    expected_sql = f"""SELECT app_id, campaign_id, campaign_id % 5 = 0 AS held_out, runtime_sec
                   FROM {repaired("runtime_runs")} WHERE {LABELLED_FILTER} AND runtime_sec > 0"""
    assert_matches_sql(
        result_df.where("predicted_sec BETWEEN 1e-9 AND 1e9").drop("predicted_sec"),
        lab,
        expected_sql,
    )


def test_runtime_model_halves_the_error_of_the_mean(spark, large_lab):
    runs = queries.runtime_model(spark, large_lab).toPandas()
    log_runtime = np.log(runs.runtime_sec)
    held_out = runs.held_out
    mae = (np.log(runs.predicted_sec) - log_runtime)[held_out].abs().mean()
    assert (
        mae
        <= 0.5 * (log_runtime[held_out] - log_runtime[~held_out].mean()).abs().mean()
    )


def test_held_out_runs_do_not_leak_into_runtime_model(spark, awkward_lab, tmp_path):
    runs = [
        (*run[:-1], run[-1] and run[-1] * (9 if run[1] % 5 == 0 else 1))
        for run in read_table_rows(awkward_lab, "runtime_runs")
    ]
    modified_dir = write_data_dir(
        tmp_path, runtime_runs=runs, campaigns=read_table_rows(awkward_lab, "campaigns")
    )
    before, after = (
        dict(
            queries.runtime_model(spark, data_dir)
            .select("app_id", "predicted_sec")
            .collect()
        )
        for data_dir in (awkward_lab, modified_dir)
    )
    assert after == pytest.approx(before)


def test_runtime_model_handles_unseen_categories_and_extreme_cluster_configs(
    spark, stored_lab
):
    examples_df = forecasts.build_runtime_examples(
        *load_tables(spark, stored_lab, "runtime_runs", "campaigns")
    )
    model = forecasts.RuntimeModel.fit(examples_df)
    planned_runs_df = create_dataframe(
        spark,
        [
            ("new", "join", 999_999_999, 1, 1, 1),
            ("hash", "sort", 0, 2**31 - 1, None, -1),
        ],
        "manager STRING, workload STRING, size_num INT, workers INT, worker_cores INT, worker_memory_gb INT",
    )
    assert all(
        0 < row.predicted_sec < 1e6 for row in model.predict(planned_runs_df).collect()
    )


def test_spill_model_covers_every_run(spark, lab):
    result_df = queries.spill_risk_model(spark, lab)
    expected_sql = f"""SELECT app_id, campaign_id, campaign_id % 5 = 0 AS held_out, spill_disk_mb > 0 AS spilled
                   FROM {repaired("spill_runs")} WHERE {LABELLED_FILTER} AND spilled IS NOT NULL"""
    assert_matches_sql(
        result_df.where("spill_probability BETWEEN 0 AND 1").drop("spill_probability"),
        lab,
        expected_sql,
    )


def test_spill_model_ranks_spilling_runs_higher(spark, large_lab):
    runs = queries.spill_risk_model(spark, large_lab).where("held_out").toPandas()
    probabilities = runs.spill_probability.to_numpy()
    margins = np.subtract.outer(
        probabilities[runs.spilled], probabilities[~runs.spilled]
    )
    assert np.mean(np.sign(margins) + 1) / 2 >= 0.9


def test_runtime_and_spill_models_stay_accurate_with_forty_workloads(spark, tmp_path):
    rng = random.Random(8)
    # Each synthetic workload has its own cost per record and input size threshold for spilling.
    workloads = {
        f"job-{i}": (4 ** rng.uniform(-2, 2), 2 ** rng.uniform(0, 5)) for i in range(40)
    }
    runs = [
        (
            (f"{campaign}-{name}-{size}", campaign, None, "sort", name, f"{size}m"),
            cost * size,
            float(size > threshold),
        )
        for campaign in range(1, 21)
        for name, (cost, threshold) in workloads.items()
        for size in (2, 4, 8, 16)
    ]
    data_dir = write_data_dir(
        tmp_path,
        runtime_runs=[(*run, None, None, runtime_sec) for run, runtime_sec, _ in runs],
        spill_runs=[(*run, spill_mb, spill_mb) for run, _, spill_mb in runs],
    )
    test_runtime_model_halves_the_error_of_the_mean(spark, data_dir)
    test_spill_model_ranks_spilling_runs_higher(spark, data_dir)


def test_spill_model_predicts_low_risk_without_positive_examples(spark, awkward_lab):
    runs = forecasts.build_spill_examples(
        *load_tables(spark, awkward_lab, "spill_runs", "campaigns")
    )
    assert (
        forecasts.SpillModel.fit(runs.where("NOT spilled"))
        .predict(runs)
        .where("spill_probability > 0.05")
        .isEmpty()
    )


def test_remaining_work_counts_missing_runs(spark, lab):
    consistency_filter = (
        "expected_spills <= forecast_cells AND forecast_cells <= open_cells"
    )
    result_df = queries.remaining_work_forecast(spark, lab).where(consistency_filter)
    expected_sql = f"SELECT campaign_id, count(*) AS open_cells FROM ({MISSING_RUNS_SQL}) GROUP BY ALL"
    assert_matches_sql(result_df.select("campaign_id", "open_cells"), lab, expected_sql)


def test_remaining_work_predicts_runtime_of_held_out_campaigns(spark, stored_lab):
    campaigns, runtime_runs, spill_runs = load_tables(
        spark, stored_lab, "campaigns", "runtime_runs", "spill_runs"
    )

    def forecast_total_sec(runs):
        return sum(
            row.remaining_sec
            for row in forecasts.estimate_remaining_work(
                campaigns, runs, spill_runs
            ).collect()
        )

    _, [(held_out_sec,)] = run_reference_sql(
        stored_lab,
        f"""SELECT sum(sec) FROM (SELECT avg(runtime_sec) AS sec FROM {repaired("runtime_runs")}
            WHERE {LABELLED_FILTER} AND campaign_id % 3 = 0 GROUP BY campaign_id, manager, workload, size_num)""",
    )
    added_sec = forecast_total_sec(
        runtime_runs.where("campaign_id % 3 != 0")
    ) - forecast_total_sec(runtime_runs)
    assert added_sec == pytest.approx(held_out_sec, rel=0.15)


def test_classifier_covers_every_application_with_tasks(spark, lab):
    result_df = queries.workload_classifier(spark, lab).where(
        "predicted_workload IN ('reduce', 'sort', 'sort-skew')"
    )
    expected_sql = f"""
        WITH {EVENTS}
        SELECT app_id, nullif(regexp_extract(name, '^Bench-[^-]+-(reduce|sort|sort-skew)-[0-9]+m$', 1), '') AS workload,
               workload IS NOT NULL AND app_id[-1] IN ('0', '5') AS held_out
        FROM run_totals WHERE task_ends > 0"""
    assert_matches_sql(result_df.drop("predicted_workload"), lab, expected_sql)


def test_classifier_meets_holdout_accuracy_threshold(spark, large_lab):
    held_out = (
        queries.workload_classifier(spark, large_lab).where("held_out").toPandas()
    )
    assert len(held_out) >= 30
    assert (held_out.workload == held_out.predicted_workload).mean() >= 0.85


def test_profiles_cover_every_stage_attempt(spark, lab):
    sum_exprs = ", ".join(
        f"sum({counter})::BIGINT AS {counter}" for counter in behaviour.PROFILE_COUNTERS
    )
    expected_sql = f"WITH {EVENTS} SELECT app_id, stage_id, attempt_id, {sum_exprs} FROM ends WHERE ok GROUP BY ALL"
    result_df = queries.stage_profile_clusters(spark, lab).where(
        "profile_id BETWEEN 0 AND 4"
    )
    assert_matches_sql(result_df.drop("profile_id"), lab, expected_sql)


def test_profiles_are_tight_clusters(spark, large_lab):
    stages = queries.stage_profile_clusters(spark, large_lab).toPandas()
    points = np.log1p(stages[behaviour.PROFILE_COUNTERS].to_numpy() / 2**20)
    labels = stages.profile_id.to_numpy()
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    assert (
        np.mean(
            np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1) == labels
        )
        >= 0.97
    )
    assert np.sum((points - centroids[labels]) ** 2) <= 0.3 * np.sum(
        (points - points.mean(axis=0)) ** 2
    )


def test_two_dense_groups_of_distinct_points_use_all_profiles(spark, tmp_path):
    tasks = [
        task_end(
            stage, stage=stage, scanned=(2**20 + 100 * stage) * 1000 ** (stage % 2)
        )
        for stage in range(200)
    ]
    test_profiles_are_tight_clusters(
        spark, write_data_dir(tmp_path, event_log=make_line_rows("app", tasks))
    )


def test_profile_iterations_avoid_task_results_per_restart_and_partition(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(training, "_ROWS_PER_TRAINING_TASK", 101)
    num_partitions = 10
    num_restarts = 8
    num_iterations = 100
    # Evenly spaced points take many iterations to converge.
    tasks = [
        task_end(stage, stage=stage, scanned=int(2**20 * 1.01**stage))
        for stage in range(1000)
    ]
    with job_property(spark, "spark.jobGroup.id", "profiles"):
        queries.stage_profile_clusters(
            spark, write_data_dir(tmp_path, event_log=make_line_rows("app", tasks))
        )
    tracker = spark.sparkContext.statusTracker()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup("profiles")
        for stage in tracker.getJobInfo(job).stageIds
    }
    num_completed_tasks = sum(
        stage.numCompletedTasks
        for stage in map(tracker.getStageInfo, stage_ids)
        if stage
    )
    assert (
        0 < num_completed_tasks < num_partitions * (10 * num_restarts + num_iterations)
    )


def test_batched_kmeans_matches_centroids_of_best_separate_fit(spark):
    points_df = spark.range(300, numPartitions=2).selectExpr(
        "rand(1) AS x", "rand(7) AS y", "1 + id % 7 AS n"
    )
    kmeans = KMeans(k=5, solver="row", weightCol="n", maxIter=100, tol=0.0)
    features_df = training.with_features(points_df, ["x", "y"])
    models = [
        kmeans.setSeed(training.SEED + restart).fit(features_df) for restart in range(3)
    ]
    expected = min(
        models, key=lambda model: model.summary.trainingCost
    ).clusterCenters()
    assert fit_kmeans(points_df, ["x", "y"], "n", 5, 3) == pytest.approx(
        np.array(expected), abs=1e-12
    )


@pytest.mark.parametrize(
    "query", [queries.workload_classifier, queries.stage_profile_clusters]
)
def test_seeded_models_do_not_depend_on_row_order(spark, stored_lab, tmp_path, query):
    reversed_dir = write_data_dir(
        tmp_path, event_log=read_table_rows(stored_lab, "event_log")[::-1]
    )
    assert collect_sorted_rows(query(spark, reversed_dir)) == collect_sorted_rows(
        query(spark, stored_lab)
    )


def make_synthetic_run(app_id, rng, fault=None):
    """Build event log rows for a run with two stages of eight parallel tasks.

    Tasks take about 10 ms per MB, unless the injected fault slows the first task of each stage.
    """
    input_mb = rng.choice([100, 200, 400])
    clock_ms = 0
    lines = [app_start(app_id, 0)]
    for stage in range(2):
        finish_times = []
        for task in range(8):
            task_fault = fault if task == 0 else None
            skew_factor = 1 if fault != "skew" else 4.5 if task_fault else 0.5
            slowdown = 3 if task_fault in ("spill", "slow_hosts") else 1
            run_ms = int(
                10 * input_mb * skew_factor * rng.uniform(0.95, 1.05) * slowdown
            )
            start_ms = clock_ms + (2 * run_ms if task_fault == "retries" else 0)
            if task_fault == "retries":
                lines.append(
                    task_end(
                        100 + stage,
                        clock_ms,
                        start_ms,
                        stage,
                        reason="ExecutorLostFailure",
                    )
                )
            host = "slow" if task_fault == "slow_hosts" else f"host-{task}"
            counters = {
                "run": run_ms,
                "scanned": int(input_mb * skew_factor * 2**20),
                "spilled": int(task_fault == "spill"),
            }
            lines.append(
                task_end(
                    8 * stage + task,
                    start_ms,
                    start_ms + run_ms,
                    stage,
                    host=host,
                    **counters,
                )
            )
            finish_times.append(start_ms + run_ms)
        clock_ms = max(finish_times)
    return make_line_rows(
        app_id, [*lines, app_end(clock_ms * (3 if fault == "unexplained" else 1))]
    )


@pytest.fixture(scope="module")
def log_with_faults(spark):
    rng = random.Random(11)
    faults = [None] * 120 + [*diagnosis.CAUSES, "unexplained"] * 4
    rows = [
        row
        for i, fault in enumerate(faults)
        for row in make_synthetic_run(f"{fault}-{i}", rng, fault)
    ]
    return table(spark, "event_log", rows)


def test_slow_runs_are_detected_and_attributed_to_injected_fault(log_with_faults):
    slow_runs = sorted(diagnosis.diagnose_slow_runs(log_with_faults).collect())
    assert len(slow_runs) == 20
    assert [run.main_cause for run in slow_runs] == [
        run.app_id.split("-")[0] for run in slow_runs
    ]


def test_host_slowness_identifies_slow_host(log_with_faults):
    hosts_df = diagnosis.compute_host_slowness(
        events.task_ends(log_with_faults, *diagnosis.TASK_FIELDS)
    )
    slowness_by_host = {row.host: row.slowness for row in hosts_df.collect()}
    assert slowness_by_host.pop("slow") == pytest.approx(3, rel=0.05)
    assert list(slowness_by_host.values()) == pytest.approx([1] * 8, abs=0.03)


@pytest.mark.parametrize("slow_tasks", [1, 4, 7])
def test_host_slowness_is_independent_of_task_distribution(spark, tmp_path, slow_tasks):
    host_runtimes = [("slow", 300)] * slow_tasks + [("fast", 100)] * (8 - slow_tasks)
    tasks = [
        task_end(task, host=host, run=run_ms, scanned=1000)
        for task, (host, run_ms) in enumerate(host_runtimes)
    ]
    tasks += [
        task_end(task, stage=1, host="slow", run=task, scanned=1000)
        for task in range(10, 14)
    ]
    factors = sorted(
        queries.host_speed_factors(
            spark, write_data_dir(tmp_path, event_log=make_line_rows("app", tasks))
        ).collect()
    )
    assert factors == [
        ("fast", 8 - slow_tasks, pytest.approx(1 / 3)),
        ("slow", slow_tasks, pytest.approx(3)),
    ]


def test_slow_runs_are_ranked_and_causes_sum_to_excess_runtime(spark, lab):
    slow_runs = sorted(queries.slow_run_diagnosis(spark, lab).collect())
    assert [run.position for run in slow_runs] == list(range(1, len(slow_runs) + 1))
    assert [run.score for run in slow_runs] == sorted(
        (run.score for run in slow_runs), reverse=True
    )
    for run in slow_runs:
        contributions = [
            run[f"{cause}_sec"] for cause in (*diagnosis.CAUSES, "unexplained")
        ]
        assert min(contributions) >= 0
        assert sum(contributions) == pytest.approx(run.runtime_sec - run.expected_sec)


def test_host_speed_factors_are_positive(spark, lab):
    assert all(
        row.n_tasks > 0 and 0 < row.slowness < 10
        for row in queries.host_speed_factors(spark, lab).collect()
    )


def test_approx_task_percentiles(spark, lab):
    _, tasks = run_reference_sql(
        lab,
        f"""WITH {EVENTS} SELECT ends.host, disk_spill_bytes > 0, run_ms FROM ends JOIN events USING (app_id, line_no)
            WHERE ok AND (e ->> '/Task Metrics/Executor Run Time') IS NOT NULL""",
    )
    runtimes_by_group = defaultdict(list)
    for host, spilled, run_ms in tasks:
        runtimes_by_group[host, spilled].append(run_ms)
    for row in approx_task_percentiles(spark, lab).collect():
        runtimes = sorted(runtimes_by_group.pop((row.host, row.spilled)))
        assert row.n_tasks == len(runtimes) and row.p50_ms <= row.p90_ms <= row.p99_ms
        for quantile, estimate in [
            (0.5, row.p50_ms),
            (0.9, row.p90_ms),
            (0.99, row.p99_ms),
        ]:
            assert estimate in runtimes
            assert (
                bisect_left(runtimes, estimate)
                <= (quantile + 0.005) * len(runtimes) + 1
            )
            assert (
                bisect_right(runtimes, estimate)
                >= (quantile - 0.005) * len(runtimes) - 1
            )
    assert not runtimes_by_group


def test_models_train_on_single_run(spark, tmp_path):
    run = ("only", 1, "Bench-hash-sort-2m", "hash", "sort", "2m")
    log_rows = make_line_rows(
        "only", [app_start(run[2], 0), task_end(1, run=9, scanned=5), app_end(20)]
    )
    data_dir = write_data_dir(
        tmp_path,
        event_log=log_rows,
        runtime_runs=[(*run, None, None, 7.0)],
        spill_runs=[(*run, 8.0, 1.0)],
    )
    assert queries.runtime_model(
        spark, data_dir
    ).first().predicted_sec == pytest.approx(7.0)
    assert queries.spill_risk_model(spark, data_dir).first().spill_probability > 0.5
    assert (
        queries.workload_classifier(spark, data_dir).first().predicted_workload
        == "sort"
    )
    assert queries.stage_profile_clusters(spark, data_dir).first().profile_id == 0
    assert queries.slow_run_diagnosis(spark, data_dir).isEmpty()
