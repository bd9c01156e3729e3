"""Test group effect estimates against a dense least-squares solution."""

import math
import random

import numpy as np
import pytest

from shufflescope.archive import queries
from shufflescope.archive.sql import repaired
from shufflescope.operators.effects import MAX_DIRECT_ITEMS, estimate_group_effects
from shufflescope.sources.literals import create_dataframe
from tests.support.results import run_reference_sql


def solve_dense_effects(observations):
    """Fit least squares on one-hot groups and items, then center the group effects per connected component."""
    if not observations:
        return {}
    groups, items = (list({row[column] for row in observations}) for column in (0, 1))
    design_matrix = np.array(
        [
            [group == g for g in groups] + [item == i for i in items]
            for group, item, _ in observations
        ]
    )
    effects = dict(
        zip(
            groups,
            np.linalg.lstsq(
                design_matrix.astype(float), [row[2] for row in observations]
            )[0],
        )
    )
    component_by_group = {group: {group} for group in groups}
    for item in items:
        component = set().union(
            *(
                component_by_group[group]
                for group, other, _ in observations
                if other == item
            )
        )
        component_by_group.update(dict.fromkeys(component, component))
    return {
        group: effects[group]
        - np.mean([effects[other] for other in component_by_group[group]])
        for group in groups
    }


@pytest.mark.parametrize(
    "max_direct_items", [MAX_DIRECT_ITEMS, 2], ids=["direct", "iterative"]
)
def test_effects_for_chained_disconnected_and_isolated_groups(spark, max_direct_items):
    rng = random.Random(5)
    chained = [
        (group, f"link-{group + offset}") for group in range(5) for offset in (0, 1, 1)
    ]
    disconnected = [(rng.randint(10, 14), rng.choice("abc")) for _ in range(25)]
    isolated = [(99, "own"), (99, "other")]
    observations = [
        (group, item, rng.gauss(3, 1))
        for group, item in chained + disconnected + isolated
    ]
    df = create_dataframe(spark, observations, "campaign INT, cell STRING, y DOUBLE")
    result = estimate_group_effects(
        df, "campaign", ["cell"], "y", max_direct_items
    ).collect()
    assert {row.campaign: row.effect for row in result} == pytest.approx(
        solve_dense_effects(observations), abs=1e-9
    )
    assert sum(row.n for row in result) == len(observations)


def test_campaign_speed_factors(spark, lab):
    _, runs = run_reference_sql(
        lab,
        f"""SELECT campaign_id, manager || '|' || workload || '|' || size_num AS cell, ln(runtime_sec)
            FROM {repaired("runtime_runs")} WHERE runtime_sec > 0 AND cell IS NOT NULL""",
    )
    result = queries.campaign_speed_factors(spark, lab).collect()
    expected = {
        campaign: math.exp(effect)
        for campaign, effect in solve_dense_effects(runs).items()
    }
    assert {row.campaign_id: row.slowness for row in result} == pytest.approx(
        expected, rel=1e-9
    )
    assert sum(row.n_runs for row in result) == len(runs)
