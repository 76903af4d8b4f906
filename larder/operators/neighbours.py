"""Nearest neighbours that satisfy a condition, without comparing all pairs.

Space is cut into cells, each a box around the points in it.  How far a row is from a
box bounds how near any point inside can be, and the lowest score of a cell tells
whether it can hold a better one at all.  Each row first looks into the nearest cell that
may have an answer; with the distance found there, it opens only those other cells that
could still hold a clearly nearer point.  Inside a cell the same search runs again over
small leaves, as NumPy blocks.

Cells are cut at medians of a bounded sample, so they hold about equal numbers of
points.  Equal points are one point, whatever the number of their rows, and the rows that
look into a busy cell are dealt to several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.arrays import matrix_of, squared_distances
from larder.operators.features import scale_features
from larder.session import materialised

CELL_POINTS = 4_000
MAX_CELLS = 4_096
SAMPLE_POINTS = 100_000
LEAF_POINTS = 128
BLOCK_ROWS = 20_000
_PAIRS_AT_ONCE = 1 << 20


def cut_in_halves(points: np.ndarray, largest: int) -> tuple[list[np.ndarray], list]:
    """Cut points at medians of their widest dimension until groups are small enough.

    Returns the row numbers of each group and the cuts as a nested tree: the number of a
    group, or (dimension, value, points below it, the others).
    """
    groups: list[np.ndarray] = []

    def cut(rows: np.ndarray) -> list:
        if len(rows) > largest:
            inside = points[rows]
            # Outliers don't decide where to cut, unless nothing else differs.
            for spans in (np.subtract(*np.quantile(inside, [0.9, 0.1], axis=0)), np.ptp(inside, axis=0)):
                dimension = int(np.argmax(spans))
                if spans[dimension] > 0:
                    values = inside[:, dimension]
                    value = np.median(values)
                    if value == values.min():
                        value = values[values > value].min()
                    below = values < value
                    return [dimension, float(value), cut(rows[below]), cut(rows[~below])]
        groups.append(rows)
        return [len(groups) - 1]

    return groups, cut(np.arange(len(points)))


def cell_of(tree: list, points: np.ndarray) -> np.ndarray:
    """The group that each point falls into."""
    cells = np.zeros(len(points), np.int32)

    def descend(node: list, rows: np.ndarray) -> None:
        if len(node) == 1:
            cells[rows] = node[0]
        elif len(rows):
            below = points[rows, node[0]] < node[1]
            descend(node[2], rows[below])
            descend(node[3], rows[~below])

    descend(tree, np.arange(len(points)))
    return cells


@dataclass
class Boxes:
    """Bounds and lowest score of each cell."""

    low: np.ndarray
    high: np.ndarray
    lowest_score: np.ndarray

    def distances(self, points: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """How near a better point in each cell can be; infinite if there is none."""
        total = np.zeros((len(points), len(self.low)))
        for x, low, high in zip(points.T, self.low.T, self.high.T):
            outside = np.maximum(np.maximum(low - x[:, None], x[:, None] - high), 0)
            total += outside * outside
        total[self.lowest_score >= scores[:, None]] = np.inf
        return np.sqrt(total)


@dataclass
class Rows:
    """Points with their scores and the smallest and largest code they stand for."""

    points: np.ndarray
    scores: np.ndarray
    codes: np.ndarray
    other_codes: np.ndarray

    def at(self, rows: np.ndarray) -> Rows:
        return Rows(self.points[rows], self.scores[rows], self.codes[rows], self.other_codes[rows])


class Best:
    """The nearest candidate that each searching row has met so far."""

    def __init__(self, rows: Rows, distance: np.ndarray) -> None:
        self.rows, self.distance = rows, distance
        self.code, self.score = np.zeros(len(distance), np.int64), np.zeros(len(distance))
        self.found = np.zeros(len(distance), bool)

    def compare(self, who: np.ndarray, leaf: Rows) -> None:
        step = max(1, _PAIRS_AT_ONCE // len(leaf.scores))
        for part in (who[k : k + step] for k in range(0, len(who), step)):
            seekers = self.rows.at(part)
            squares = squared_distances(seekers.points, leaf.points)
            own = seekers.codes[:, None]
            squares[(leaf.scores >= seekers.scores[:, None]) | ((leaf.codes == own) & (leaf.other_codes == own))] = np.inf
            nearest = squares.argmin(1)
            distance = np.sqrt(squares[np.arange(len(part)), nearest])
            better = distance < self.distance[part]
            rows, nearest = part[better], nearest[better]
            self.distance[rows], self.score[rows], self.found[rows] = distance[better], leaf.scores[nearest], True
            self.code[rows] = np.where(leaf.codes[nearest] == self.rows.codes[rows], leaf.other_codes[nearest], leaf.codes[nearest])


def search(seekers: Rows, distance: np.ndarray, points: Rows, slack: float) -> Best:
    """Look for the nearest better point of each seeker, nearer than ``distance``.

    What is found is at most ``slack`` times as far as the nearest one.
    """
    groups, _ = cut_in_halves(points.points, LEAF_POINTS)
    leaves = [points.at(g) for g in groups]
    boxes = Boxes(np.stack([x.points.min(0) for x in leaves]), np.stack([x.points.max(0) for x in leaves]), np.array([x.scores.min() for x in leaves]))
    bounds = boxes.distances(seekers.points, seekers.scores)
    best, first = Best(seekers, distance), bounds.argmin(1)
    for k, leaf in enumerate(leaves):
        best.compare(np.flatnonzero((first == k) & (bounds[:, k] < best.distance)), leaf)
    for k, leaf in enumerate(leaves):
        best.compare(np.flatnonzero((first != k) & (bounds[:, k] * slack < best.distance)), leaf)
    return best


def _rows(table: pa.Table, other_code: str) -> Rows:
    """The rows of a table with x, score, code and another code."""
    return Rows(matrix_of(table.column("x").combine_chunks()), *[table.column(c).to_numpy() for c in ("score", "code", other_code)])


def _fit_cells(points: DataFrame) -> tuple[list, int]:
    """Cut a bounded sample of the points into cells; returns the tree and their number."""
    total = points.count()
    share = min(1.0, SAMPLE_POINTS / max(total, 1))
    chosen = points.select("x").filter(F.pmod(F.xxhash64("x"), F.lit(1 << 20)) < share * (1 << 20)).limit(2 * SAMPLE_POINTS).toArrow()
    sample = matrix_of(chosen.column("x").combine_chunks())
    cells = min(MAX_CELLS, max(1, total // CELL_POINTS))
    groups, tree = cut_in_halves(sample, max(1, -(-len(sample) // cells)))
    return tree, len(groups)


def _with_cell(points: DataFrame, tree: list) -> DataFrame:
    @F.arrow_udf("int")
    def cell(x: pa.Array) -> pa.Array:
        return pa.array(cell_of(tree, matrix_of(x)))

    return points.withColumn("cell", cell("x"))


def _cell_boxes(points: DataFrame, cells: int, dims: int) -> Boxes:
    """Exact bounds of all cells; at most ``MAX_CELLS`` small rows reach the driver."""
    sides = [f(F.col("x")[j]).alias(f"{f.__name__}{j}") for f in (F.min, F.max) for j in range(dims)]
    boxes = Boxes(np.full((cells, dims), np.inf), np.full((cells, dims), np.inf), np.full(cells, np.inf))
    for row in points.groupBy("cell").agg(F.min("score").alias("score"), *sides).collect():
        boxes.low[row["cell"]], boxes.high[row["cell"]] = np.split(np.array(row[2:]), 2)
        boxes.lowest_score[row["cell"]] = row["score"]
    return boxes


def _cells_to_open(seekers: DataFrame, boxes: Boxes, slack: float | None) -> DataFrame:
    """Add ``cell``: the most promising one, or with ``slack`` all others worth a look."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, len(batch), 1000):
                part = batch.slice(begin, 1000)
                bounds = boxes.distances(matrix_of(part.column("x")), part.column("score").to_numpy())
                first = bounds.argmin(1)
                if slack is None:
                    rows = np.flatnonzero(np.isfinite(bounds.min(1)))
                    cells = first[rows]
                else:
                    bounds[np.arange(len(first)), first] = np.inf
                    rows, cells = np.nonzero(bounds * slack < part.column("distance").to_numpy()[:, None])
                yield pa.RecordBatch.from_arrays([*part.take(pa.array(rows)).columns, pa.array(cells.astype(np.int32))], [*part.schema.names, "cell"])

    return seekers.mapInArrow(choose, ", ".join(f"{n} {t}" for n, t in seekers.dtypes) + ", cell int")


def _searched(seekers: DataFrame, points: DataFrame, slack: float) -> DataFrame:
    """Search the points of each seeker's cell; seekers that find nothing nearer are left out."""
    loads = seekers.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    dealt = seekers.join(F.broadcast(loads), "cell").withColumn("block", F.pmod(F.xxhash64("code", "x"), F.col("blocks")).cast("int")).drop("blocks")
    copies = points.join(F.broadcast(loads), "cell").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks")

    def look(left: pa.Table, right: pa.Table) -> pa.Table:
        if not (len(left) and len(right)):
            return result.empty_table()
        best = search(_rows(left, "code"), left.column("distance").to_numpy().copy(), _rows(right, "other_code"), slack)
        found = np.flatnonzero(best.found)
        rows = left.select(["code", "score", "x"]).take(pa.array(found))
        return pa.table([*rows.columns, *[pa.array(x[found]) for x in (best.code, best.score, best.distance)]], schema=result)

    number, real = pa.int64(), pa.float64()
    result = pa.schema({"code": number, "score": real, "x": pa.list_(real), "alternative_code": number, "alternative_score": real, "distance": real})
    key = ["cell", "block"]
    return dealt.groupBy(*key).cogroup(copies.groupBy(*key)).applyInArrow(look, "code bigint, score double, x array<double>, alternative_code bigint, alternative_score double, distance double")


def nearest_better(products: DataFrame, features: list[str], score: str = "nutriscore_score", slack: float = 1.25) -> DataFrame:
    """For each product, a similar one with another code and a lower score.

    Similar means near in Euclidean distance of the scaled ``features``.  Returns one row
    per product row: code, ``score``, alternative_code, alternative_score and distance.
    The alternative is at most ``slack`` times as far as the nearest one; every row that
    has any gets one, the others and rows without a score get nulls.  A null or NaN feature
    fails the job.
    """
    scaled = scale_features(products, features, keep=["code", score], out="x").withColumnRenamed(score, "score")
    rows = materialised(scaled, "scaled-products")
    scored = rows.filter("score IS NOT NULL AND NOT isnan(score)")
    points = materialised(scored.groupBy("x", "score").agg(F.min("code").alias("code"), F.max("code").alias("other_code")), "distinct-points")
    tree, cells = _fit_cells(points)
    points = materialised(_with_cell(points, tree), "points-in-cells")
    boxes = _cell_boxes(points, cells, len(features))

    seekers = scored.select("code", "score", "x").distinct().withColumn("distance", F.lit(float("inf")))
    first = materialised(_searched(_cells_to_open(seekers, boxes, None), points, slack), "first-alternatives")
    key = ["code", "score", "x"]
    known = seekers.drop("distance").join(first.select(*key, "distance"), key, "left").withColumn("distance", F.coalesce("distance", F.lit(float("inf"))))
    later = _searched(_cells_to_open(known, boxes, slack), points, slack)
    nearest = F.min(F.struct("distance", "alternative_code", "alternative_score")).alias("best")
    found = first.unionByName(later).groupBy(*key).agg(nearest)
    return rows.join(found, key, "left").select("code", F.col("score").alias(score), "best.alternative_code", "best.alternative_score", "best.distance")
