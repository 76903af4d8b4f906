"""Nearest better products against all pairs, on rows that the tests make up."""

import numpy as np
import pytest

from larder.operators.neighbours import BLOCK_ROWS, CELL_POINTS, nearest_better

FEATURES = ["a", "b", "c"]
SCHEMA = "code bigint, a double, b double, c double, nutriscore_score double"


def nearest_distances(rows):
    """The distance to the nearest candidate of each row, over all pairs."""
    table = np.array(rows, float)
    points = table[:, 1:4] / np.where(table[:, 1:4].std(0, ddof=1) > 0, table[:, 1:4].std(0, ddof=1), np.inf)
    result = []
    for k, (code, score) in enumerate(zip(table[:, 0], table[:, 4])):
        able = (table[:, 4] < score) & (table[:, 0] != code)
        result.append(float(np.sqrt(((points[able] - points[k]) ** 2).sum(1).min())) if able.any() else None)
    return result


def check(spark, rows):
    expected = {}
    for row, distance in zip(rows, nearest_distances(rows)):
        expected.setdefault((row[0], row[4]), []).append(distance)
    scores = {(r[0], r[4]) for r in rows}
    found = {}
    for r in nearest_better(spark.createDataFrame(rows, SCHEMA).repartition(4), FEATURES).collect():
        found.setdefault((r["code"], r["nutriscore_score"]), []).append(r["distance"])
        if r["distance"] is not None:
            assert r["alternative_score"] < r["nutriscore_score"] and r["alternative_code"] != r["code"]
            assert (r["alternative_code"], r["alternative_score"]) in scores
    assert found.keys() == expected.keys()
    for key, distances in expected.items():
        if None in distances:
            assert found[key] == distances
        else:
            pairs = list(zip(sorted(found[key]), sorted(distances), strict=True))
            assert all(near - 1e-9 <= distance <= 1.25 * near + 1e-9 for distance, near in pairs), key


def test_alternatives_across_cells(spark):
    r = np.random.default_rng(3)
    n = 2 * CELL_POINTS + 500
    features = np.round(r.gamma(1.0, 2.0, (n, 3)), 2)
    features[:40] *= 1000
    rows = [(int(k), *map(float, x), float(s)) for k, x, s in zip(range(n), features, r.integers(-5, 30, n))]
    check(spark, rows)


def test_alternatives_of_repeated_codes_and_points(spark):
    rows = [(1, 0.0, 0.0, 7.0, 3.0), (1, 0.0, 0.0, 7.0, 1.0), (2, 5.0, 0.0, 7.0, 1.0), (2, 5.0, 0.0, 7.0, 1.0), (3, 5.0, 0.0, 7.0, 2.0), (4, 5.0, -0.0, 7.0, 2.0)]
    check(spark, rows)


def test_a_hot_point_is_one_point(spark):
    rows = [(k, 1.0, 2.0, 3.0, 5.0) for k in range(BLOCK_ROWS + 100)] + [(-1, 1.0, 2.0, 4.0, 4.0), (-2, 9.0, 2.0, 4.0, 4.0)]
    found = nearest_better(spark.createDataFrame(rows, SCHEMA), FEATURES)
    assert found.filter("alternative_code = -1").count() == BLOCK_ROWS + 100


def test_missing_values(spark):
    rows = [(1, 1.0, 1.0, 1.0, None), (2, 1.0, 1.0, 2.0, float("nan")), (3, 1.0, 1.0, 2.0, 1.0), (4, 2.0, 1.0, 2.0, 2.0)]
    found = {r["code"]: r["alternative_code"] for r in nearest_better(spark.createDataFrame(rows, SCHEMA), FEATURES).collect()}
    assert found == {1: None, 2: None, 3: None, 4: 3}
    with pytest.raises(Exception, match="null or NaN"):
        nearest_better(spark.createDataFrame([*rows, (5, None, 1.0, 1.0, 1.0)], SCHEMA), FEATURES).count()
