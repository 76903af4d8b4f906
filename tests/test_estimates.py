"""Gaps filled from similar products, drift and label alignment, on made-up rows."""

import re
from itertools import permutations

import pytest

from larder.operators.alignment import align_labels, best_assignment
from larder.operators.drift import feature_drift
from larder.operators.estimates import fill_with_medians, predict_class

NAN = float("nan")


def test_medians_fill_gaps_of_the_same_category(spark):
    rows = [(1, "a", 1.0, None), (2, "a", 3.0, NAN), (3, "a", NAN, 5.0), (4, "a", 3.0, 9.0), (5, "a", 8.0, 9.0), (6, "b", None, 1.0), (7, None, None, 2.0)]
    df = spark.createDataFrame(rows, "code long, tags string, x double, y double").repartition(3)
    got = {r.code: (r.estimated, r.x, r.y) for r in fill_with_medians(df, "tags", ["x", "y"]).collect()}
    assert got == {1: (1, 1.0, 9.0), 2: (1, 3.0, 9.0), 3: (1, 3.0, 5.0), 4: (0, 3.0, 9.0), 5: (0, 8.0, 9.0), 6: (0, None, 1.0), 7: (0, None, 2.0)}
    assert fill_with_medians(df.limit(0), "tags", ["x", "y"]).count() == 0


def test_no_row_learns_from_its_own_product(spark):
    rows = [
        ("p1", "a", "t"), ("p1", "a", "t"), ("p1", "a", "t"), ("p2", "b", "t"), ("p3", "?", "t"),
        ("p4", "c", "alone"), ("p5", "e", None), ("p6", "e", None), ("p7", None, None), ("p8", "e", "u"),
    ]
    df = spark.createDataFrame(rows, "product string, grade string, tags string")
    got = {r["product"]: r.predicted for r in predict_class(df, "grade", list("abcde"), "product", ["tags"]).collect()}
    assert got == {"p1": "b", "p2": "a", "p3": "a", "p4": "a", "p5": "e", "p6": "e", "p7": "e", "p8": "a"}
    assert {r.predicted for r in predict_class(df.filter("grade IS NULL"), "grade", list("abcde"), "product", ["tags"]).collect()} == {"a"}


def test_prediction_moves_hashes_instead_of_texts(spark):
    df = spark.createDataFrame([("p1", "a", "t", "n")], "product string, grade string, tags string, name string")
    predicted = predict_class(df, "grade", list("abcde"), "product", ["tags", "name"]).select("product", "predicted")
    optimized = predicted._jdf.queryExecution().optimizedPlan().toString()
    projections = [line for line in optimized.splitlines() if "Project [" in line]
    assert projections and not any(re.search(r"(?<!xxhash64\()\b(tags|name)#", line) for line in projections)


def test_drift_is_the_largest_gap_between_shares(spark):
    make = lambda *values: spark.createDataFrame([(float(v), 1.0) for v in values], "x double, y double")
    drift = lambda a, b: {r.feature: r.drift for r in feature_drift(a, b, ["x", "y"]).collect()}
    old, new = make(1, 2, 3, 4), make(3, 4, 5, 6, 7, 8)
    assert drift(old, new) == drift(new, old) == {"x": pytest.approx(4 / 6), "y": 0.0}
    assert drift(old, old) == {"x": 0.0, "y": 0.0}
    assert drift(old, new.limit(0)) == {"x": None, "y": None}
    with pytest.raises(Exception, match="null or NaN"):
        drift(old, make(NAN))


def test_labels_keep_most_codes(spark):
    gain = [[3, 3, 0, 1], [4, 0, 0, 2], [0, 9, 8, 0], [0, 0, 0, 0]]
    best = max(sum(gain[p[c]][c] for c in range(4)) for p in permutations(range(4)))
    assert sum(gain[r][c] for c, r in enumerate(best_assignment(gain))) == best
    earlier = spark.createDataFrame([(k, k % 3) for k in range(30)] + [(0, 1)], "code long, prediction long")
    later = spark.createDataFrame([(k, (k + 1) % 3) for k in range(30)] + [(99, 3), (99, 3)], "code long, prediction long")
    got = align_labels(earlier, later, 4).collect()
    assert {(r.prediction, r.aligned_prediction) for r in got} == {(1, 0), (2, 1), (0, 2), (3, 3)} and len(got) == 32
