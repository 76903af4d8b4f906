"""Counts and summaries of tables and columns.

Each summary is a single aggregation over the input, so partial aggregates
are combined map-side and only one small row crosses the shuffle; the result
is then turned into one row per column with ``inline``.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions.guards import fail_if
from larder.functions.missing import is_missing


def count_rows(df: DataFrame) -> DataFrame:
    """One row: ``row_count``."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def count_table_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table: ``table_name`` and ``row_count``."""
    frames = [
        count_rows(df).select(F.lit(name).alias("table_name"), F.col("row_count"))
        for name, df in tables.items()
    ]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def count_missing_values(df: DataFrame) -> DataFrame:
    """One row per column: ``column_name`` and ``missing_count``."""
    fields = df.schema.fields
    agg = df.agg(*[F.count_if(is_missing(f.name, f.dataType)).alias(f"m{i}") for i, f in enumerate(fields)])
    rows = [
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"m{i}").alias("missing_count"))
        for i, f in enumerate(fields)
    ]
    return agg.select(F.inline(F.array(*rows)))


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column: 1-based ``position``, ``column_name``, ``data_type``
    and ``present_count`` (values neither null nor NaN)."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("n")] + [
        F.count_if(is_missing(f.name, f.dataType)).alias(f"m{i}") for i, f in enumerate(fields)
    ]
    agg = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            (F.col("n") - F.col(f"m{i}")).alias("present_count"),
        )
        for i, f in enumerate(fields)
    ]
    return agg.select(F.inline(F.array(*rows)))


def _sample_std(column: str, rows: str) -> F.Column:
    """Sample standard deviation, 0.0 for a single row."""
    return F.when(F.col(rows) == 1, F.lit(0.0)).otherwise(F.col(column))


def feature_summary(df: DataFrame, features: list[str]) -> DataFrame:
    """Per feature: ``position``, ``feature``, min, max, mean and sample std."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, c in enumerate(features):
        col = F.col(f"`{c}`")
        aggs += [
            F.min(col).alias(f"min{i}"),
            F.max(col).alias(f"max{i}"),
            F.avg(col).alias(f"avg{i}"),
            F.stddev_samp(col).alias(f"std{i}"),
        ]
    agg = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(i).alias("position"),
            F.lit(c).alias("feature"),
            F.col(f"min{i}").alias("min_value"),
            F.col(f"max{i}").alias("max_value"),
            F.col(f"avg{i}").alias("mean_value"),
            _sample_std(f"std{i}", "n").alias("std_dev"),
        )
        for i, c in enumerate(features)
    ]
    return agg.select(F.inline(F.array(*rows)))


def feature_std_devs(df: DataFrame, features: list[str]) -> DataFrame:
    """Per feature: ``position``, ``feature`` and ``std_dev`` (sample).

    These are the statistics of a unit-variance scaler that does not centre.
    A single row gives 0.0; an empty input or a null/NaN value fails the job.
    """
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, c in enumerate(features):
        col = F.col(f"`{c}`")
        guarded = fail_if(is_missing(c, df.schema[c].dataType), col, f"feature {c} holds a null or NaN value")
        aggs.append(F.stddev_samp(guarded).alias(f"std{i}"))
    agg = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(i).alias("position"),
            F.lit(c).alias("feature"),
            fail_if(F.col("n") == 0, _sample_std(f"std{i}", "n"), "cannot fit a scaler on no rows").alias(
                "std_dev"
            ),
        )
        for i, c in enumerate(features)
    ]
    return agg.select(F.inline(F.array(*rows)))


def feature_correlations(df: DataFrame, features: list[str]) -> DataFrame:
    """Pearson correlation of every pair of features.

    Spark ML's ``Correlation`` computes the whole matrix in one pass over the
    rows (null or NaN features fail the job); only the d x d matrix reaches
    the driver.  Output: ``feature_a``, ``feature_b`` (a before b in list
    order) and ``correlation`` (null when a feature is constant).  Strongly
    correlated nutrients (salt and sodium, energy in kcal and kJ) weigh twice
    in a Euclidean clustering.
    """
    vectors = VectorAssembler(inputCols=list(features), outputCol="_v", handleInvalid="error").transform(df)
    matrix = Correlation.corr(vectors.select("_v"), "_v", "pearson").first()[0].toArray()
    rows = [
        (a, b, None if math.isnan(matrix[i][j]) else float(matrix[i][j]))
        for i, a in enumerate(features)
        for j, b in enumerate(features)
        if j > i
    ]
    schema = T.StructType(
        [
            T.StructField("feature_a", T.StringType()),
            T.StructField("feature_b", T.StringType()),
            T.StructField("correlation", T.DoubleType()),
        ]
    )
    return df.sparkSession.createDataFrame(rows, schema)


def approx_quantiles(
    df: DataFrame,
    columns: list[str],
    probabilities: tuple[float, ...] = (0.25, 0.5, 0.75),
    accuracy: int = 10_000,
) -> DataFrame:
    """Per column and probability: ``feature``, ``q`` and ``value``.

    Greenwald-Khanna sketches merge across partitions; each value is one of
    the column's values with rank error at most ``1 / accuracy`` of the rows.
    """
    probs = list(probabilities)
    agg = df.agg(
        *[F.percentile_approx(F.col(f"`{c}`"), probs, accuracy).alias(f"p{i}") for i, c in enumerate(columns)]
    )
    rows = [
        F.struct(F.lit(c).alias("feature"), F.lit(float(q)).alias("q"), F.col(f"p{i}")[j].alias("value"))
        for i, c in enumerate(columns)
        for j, q in enumerate(probs)
    ]
    return agg.select(F.inline(F.array(*rows)))


def approx_distinct_by(
    df: DataFrame, key: str, column: str, relative_error: float = 0.02, out: str = "est_distinct"
) -> DataFrame:
    """Per ``key`` group, a HyperLogLog estimate of distinct ``column`` values.

    Sketches are built map-side and merged, so a group holding a large share
    of the rows costs one small sketch per task, not a shuffle of its rows.
    The sketch of a group with few values is as small as its values.
    """
    bits = min(21, max(4, math.ceil(2 * math.log2(1.04 / relative_error))))
    return df.groupBy(key).agg(F.hll_sketch_estimate(F.hll_sketch_agg(column, bits)).alias(out))
