"""Compare the distributions of two tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.features import guarded_features
from larder.operators.ranking import running_totals


def feature_drift(before: DataFrame, after: DataFrame, features: list[str]) -> DataFrame:
    """Per feature: ``position``, ``feature`` and ``drift``, from 0 to 1.

    Drift is the largest difference, over all values x, between the shares of the two
    tables that are at most x (the two-sample Kolmogorov-Smirnov distance).  Values are
    counted first, so only different ones are sorted, over all tasks.  A null or NaN
    fails the job; a table without rows gives null.
    """
    counted = None
    for df, old in ((before, 1), (after, 0)):
        cells = [F.struct(F.lit(i).alias("position"), v.alias("value")) for i, v in enumerate(guarded_features(df, features))]
        rows = df.select(F.inline(F.array(*cells))).withColumns({"old": F.lit(old), "new": F.lit(1 - old)})
        counted = rows if counted is None else counted.unionByName(rows)
    values = counted.groupBy("position", "value").agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    upto = running_totals(values, ["position"], "value", ["old", "new"])
    sizes = values.groupBy("position").agg(F.sum("old").alias("all_old"), F.sum("new").alias("all_new"))
    difference = F.abs(F.try_divide("old_upto", "all_old") - F.try_divide("new_upto", "all_new"))
    drifts = upto.join(F.broadcast(sizes), "position").groupBy("position").agg(F.max(difference).alias("drift"))
    return drifts.select("position", F.element_at(F.array(*map(F.lit, features)), F.col("position") + 1).alias("feature"), "drift")
