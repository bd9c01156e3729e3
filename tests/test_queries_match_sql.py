"""Tests that every query expressible in SQL matches its reference SQL on stored, edge-case and empty tables."""

import importlib

import pytest

from shufflescope import catalog
from shufflescope.session import MAX_GROUP_ROWS_CONF, run_concurrently
from tests.support.results import assert_matches_sql

PACKAGES_WITH_SQL = [package for package in catalog.PACKAGES if package != "models"]


def get_sql_statements(package):
    module = importlib.import_module(f"shufflescope.{package}.sql")
    return {
        name.removesuffix("_SQL").lower(): sql
        for name, sql in vars(module).items()
        if name.endswith("_SQL")
    }


@pytest.fixture(scope="module")
def sessions_by_lab(spark, stored_lab, awkward_lab, empty_lab):
    """Create one session per data directory so the datasets can be checked concurrently.

    The edge-case session uses a low group size limit to exercise hot group handling.
    """
    sessions = {
        data_dir: spark.newSession()
        for data_dir in (stored_lab, awkward_lab, empty_lab)
    }
    sessions[awkward_lab].conf.set(MAX_GROUP_ROWS_CONF, "3")
    return sessions


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(catalog.get_package_queries(package)[name], sql, id=name)
        for package in PACKAGES_WITH_SQL
        for name, sql in get_sql_statements(package).items()
    ],
)
def test_query_matches_sql(spark, sessions_by_lab, query, sql):
    def check_dataset(data_dir):
        assert_matches_sql(query(sessions_by_lab[data_dir], data_dir), data_dir, sql)

    run_concurrently(
        spark, check_dataset, sessions_by_lab, at_once=len(sessions_by_lab)
    )
