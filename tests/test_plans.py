"""Tests for physical plan properties that affect performance on a large cluster."""

import re

import pytest

from shufflescope import catalog
from shufflescope.session import session_settings
from tests.support.results import physical_plan


@pytest.fixture
def plan_of(spark, awkward_lab):
    """Return a function that gets a query's physical plan with auto-broadcast disabled, to simulate large tables."""

    def get_plan(name):
        with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            return physical_plan(catalog.get_all_queries()[name](spark, awkward_lab))

    return get_plan


@pytest.mark.parametrize(
    "name",
    [
        "experiment_grid",
        "scan_stages",
        "shuffle_io_by_app",
        "parse_pairs",
        "run_duration",
    ],
)
def test_row_wise_queries_do_not_shuffle(plan_of, name):
    assert "Exchange" not in plan_of(name)


@pytest.mark.parametrize(
    "name",
    [
        "missing_runs",
        "ladder_consistency",
        "spill_by_app",
        "workload_summary",
        "detect_sweeps",
        "straggler_tasks",
    ],
)
def test_joins_avoid_broadcasts_cartesian_products_and_python_udfs(plan_of, name):
    assert not re.search("Broadcast|Cartesian|Python|Pandas|Arrow", plan_of(name))


def test_filters_do_not_duplicate_line_parsing(plan_of):
    assert plan_of("salted_aggregate").count("regexp_extract") == 2
    assert (
        sum("from_json" in node for node in plan_of("retry_overhead").splitlines()) == 1
    )


def test_column_pruning_and_predicate_pushdown(plan_of):
    assert "start_time" not in plan_of("compare_strategies")
    assert "StringStartsWith(name,Bench)" in plan_of("filter_name_prefix")


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert "TakeOrderedAndProject" in plan_of("latest_runs")
    assert re.search("WindowGroupLimit.*Partial", plan_of("top_spilling_tasks"))
