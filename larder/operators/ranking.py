"""Running totals over groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.session import materialised


def running_totals(df: DataFrame, group: list[str], order: str, columns: list[str]) -> DataFrame:
    """Add ``<column>_upto``, the total of each column up to a row in its group.

    A window over a whole group would put it into one task.  Rows are sorted over all tasks
    instead; each task totals its own piece of a group and adds what lies before it.
    """
    ranged = df.repartitionByRange(*group, order).sortWithinPartitions(*group, order)
    pieces = materialised(ranged.withColumn("_piece", F.spark_partition_id()), "sorted-pieces")
    earlier = Window.partitionBy(*group).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    sums = pieces.groupBy(*group, "_piece").agg(*[F.sum(c).alias(f"_{c}") for c in columns])
    sums = sums.select(*group, "_piece", *[F.coalesce(F.sum(f"_{c}").over(earlier), F.lit(0)).alias(f"_{c}_before") for c in columns])
    inside = Window.partitionBy(*group, "_piece").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = {f"{c}_upto": F.sum(c).over(inside) + F.col(f"_{c}_before") for c in columns}
    return pieces.join(sums, [*group, "_piece"]).withColumns(totals).select(*df.columns, *totals)
