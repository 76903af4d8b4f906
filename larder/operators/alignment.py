"""Give the clusters of a new training run the labels of an earlier one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def best_assignment(gain: list[list[int]]) -> list[int]:
    """For each column the row that it gets, each once, so that the total gain is largest.

    Columns are added one by one; each finds the cheapest chain of exchanges that leaves
    every column with a row.
    """
    n = len(gain)
    row_price, column_price = [0] * n, [0] * n
    row_of: list[int | None] = [None] * n
    column_of: list[int | None] = [None] * n
    for start in range(n):
        cost = {r: -gain[r][start] - column_price[start] - row_price[r] for r in range(n)}
        through = dict.fromkeys(range(n), start)
        settled: dict[int, int] = {}
        while True:
            row = min(cost.keys() - settled.keys(), key=cost.__getitem__)
            settled[row] = cost[row]
            column = column_of[row]
            if column is None:
                break
            for r in cost.keys() - settled.keys():
                detour = cost[row] - gain[r][column] - column_price[column] - row_price[r]
                if detour < cost[r]:
                    cost[r], through[r] = detour, column
        least = settled[row]
        column_price[start] += least
        for r, c in settled.items():
            if column_of[r] is not None:
                column_price[column_of[r]] += least - c
            row_price[r] -= least - c
        while True:
            column = through[row]
            column_of[row], row_of[column], row = column, row, row_of[column]
            if column == start:
                break
    return row_of


def align_labels(earlier: DataFrame, later: DataFrame, labels: int) -> DataFrame:
    """Add ``aligned_prediction``, new names for the later run's labels.

    Both runs have code and prediction, from 0 to ``labels`` - 1.  Each name is given once, so
    that as many distinct codes as possible keep the label that they had.
    """
    before = earlier.select("code", F.col("prediction").alias("old")).distinct()
    overlap = later.select("code", "prediction").distinct().join(before, "code").groupBy("old", "prediction").count().collect()
    gain = [[0] * labels for _ in range(labels)]
    for row in overlap:
        gain[row["old"]][row["prediction"]] = row["count"]
    names = F.array(*[F.lit(name).cast("bigint") for name in best_assignment(gain)])
    return later.withColumn("aligned_prediction", F.element_at(names, (F.col("prediction") + 1).cast("int")))
