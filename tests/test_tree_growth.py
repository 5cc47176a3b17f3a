"""Boosted trees: the same tree however the rows lie, and a bounded number of jobs a tree."""

from __future__ import annotations

import numpy as np
from pyspark.ml.linalg import Vectors

from stresslab.operators import boosting
from stresslab.operators import trees as T
from stresslab.operators.boosting import BoostConfig, fit_boosted


def labelled(spark, partitions: int, backwards: bool = False):
    rows = [(Vectors.dense([float(i * k % 97) for k in (1, 5, 11)]), float(i * 5 % 97 > 40 or i % 13 == 0)) for i in range(600)]
    return spark.createDataFrame(spark.sparkContext.parallelize(rows[::-1] if backwards else rows, partitions), ["features", "y"])


def jobs(spark, rounds: int, depth: int) -> int:
    """How many jobs a fit takes."""
    sc, group = spark.sparkContext, f"trees-{rounds}-{depth}"
    sc.setJobGroup(group, "count the jobs of a fit")
    try:
        fit_boosted(labelled(spark, 2), BoostConfig("jobs", max_depth=depth, rounds=rounds, patience=None))
        return len(sc.statusTracker().getJobIdsForGroup(group))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def test_trees_do_not_depend_on_how_rows_are_dealt(spark, monkeypatch):
    config = BoostConfig("dealt", max_depth=4, rounds=10, patience=None, row_share=0.8, min_rows_per_leaf=3)
    one = fit_boosted(labelled(spark, 1), config)
    monkeypatch.setattr(boosting, "BLOCK_ROWS", 200)
    other = fit_boosted(labelled(spark, 1, backwards=True), config)
    for a, b in zip(one.trees, other.trees, strict=True):
        assert np.array_equal(a.feature, b.feature) and np.array_equal(a.threshold, b.threshold) and np.array_equal(a.value, b.value)


def test_a_tree_takes_one_job_a_level(spark):
    """Besides these, the margins are stored once in eight trees."""
    assert jobs(spark, 18, 3) - jobs(spark, 2, 3) <= 16 * 3 + 2


def test_trees_that_grow_side_by_side_share_their_jobs(spark):
    """A further tree takes one job, however deep it is, and an eighth of one to store the margins."""
    assert jobs(spark, 34, 6) - jobs(spark, 10, 6) <= 24 + 24 // 8 + 1


def test_leaves_are_steps_of_the_whole_model_so_far(spark):
    """Though its splits were chosen earlier, each tree lowers the training loss that the trees before it leave."""
    config = BoostConfig("steps", max_depth=3, learning_rate=0.3, rounds=30, patience=None)
    losses = [r["train_logloss"] for r in fit_boosted(labelled(spark, 2), config, track_train_loss=True).curve]
    assert all(b < a for a, b in zip(losses, losses[1:])) and losses[-1] < losses[0] / 2


def test_sums_are_exact_for_more_rows_than_are_added_at_once():
    rows = T.ADDED * 2 + 5
    codes = np.arange(2 * rows).reshape(2, rows).astype(np.uint8) % 3
    row = np.arange(rows)
    slope, curvature = np.where(row % 5 == 0, T.SPLIT_UNIT, -T.SPLIT_UNIT), np.full(rows, T.SPLIT_UNIT / 4)
    got = T.bin_sums(codes, row % 2, row, slope, curvature, 2, 4, count=True)
    for f, s, b in np.ndindex(2, 2, 4):
        inside = (codes[f] == b) & (row % 2 == s)
        assert got[:, f, s, b].tolist() == [slope[inside].sum(), curvature[inside].sum(), inside.sum()]
