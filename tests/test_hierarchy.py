"""The laws of the cluster tree, checked by sending all points through it in NumPy."""

from __future__ import annotations

import numpy as np
import pytest

from amity.plans.hierarchy import leaf_of, run_point_hierarchy, split_tree
from tests.conftest import data_root
from tests.test_fits_brute_force import assign, table_points


def check_tree(nodes: dict[int, dict], points: np.ndarray, leaves: int) -> None:
    """``nodes`` by id, with parent, step, center, n and cost."""
    assert len(nodes) == 2 * leaves - 1
    reach = {next(i for i, n in nodes.items() if n["parent"] is None): points}
    for step in range(1, leaves):
        open_leaves = [i for i in reach if nodes[i]["step"] is None or nodes[i]["step"] >= step]
        at = next(i for i in open_leaves if nodes[i]["step"] == step)
        assert nodes[at]["cost"] == pytest.approx(max(nodes[i]["cost"] for i in open_leaves))
        children = sorted(i for i, n in nodes.items() if n["parent"] == at)
        side = assign(reach[at], np.array([nodes[c]["center"] for c in children]))
        reach |= {c: reach[at][side == j] for j, c in enumerate(children)}
    for i, node in nodes.items():
        center = np.array(node["center"])
        assert node["n"] == len(reach[i]) >= 1 and np.abs(reach[i].mean(axis=0) - center).max() <= 10
        assert node["cost"] == pytest.approx(((reach[i] - center) ** 2).sum(), rel=1e-9, abs=1e-6)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tree_of_the_stored_points(spark, folder):
    rows = run_point_hierarchy(spark, f"{data_root()}/{folder}").collect()
    nodes = {r["node_id"]: {"parent": r["parent_id"], "step": r["split_step"], "center": [r["x"], r["y"], r["z"]],
                            "n": r["n_points"], "cost": r["cost"]} for r in rows}
    check_tree(nodes, table_points(f"{data_root()}/{folder}", "kseed_5.csv")[0], 8)


def test_equal_points_are_not_split(spark):
    data = spark.createDataFrame([(1.0, 2.0)] * 5 + [(4.0, 2.0)] * 3, "x double, y double")
    nodes = split_tree(data, ["x", "y"])
    assert [(n.parent, n.step, n.n, n.cost) for n in nodes] == [
        (None, 1, 8, pytest.approx(16.875)), (0, None, 5, 0), (0, None, 3, 0)]
    assert data.groupBy(leaf_of(nodes, ["x", "y"]).alias("leaf")).count().orderBy("leaf").collect() == [(1, 5), (2, 3)]
    assert split_tree(data.limit(0), ["x", "y"]) == []
