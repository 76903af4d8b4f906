"""Feature vectors and the unit-variance scaler.

Two forms are offered.  ``assemble_features`` and ``scale_features`` build
plain ``array<double>`` columns with built-in expressions (whole-stage
codegen, readable by any consumer).  ``feature_pipeline`` returns the Spark ML
stages (``VectorAssembler`` and ``StandardScaler``) used inside saved models.
Scaling divides by the sample standard deviation without centring, and a
feature with zero deviation scales to 0.0.
"""

from __future__ import annotations

from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.guards import fail_if
from larder.functions.missing import is_missing
from larder.operators.profiling import feature_std_devs


def guarded_features(df: DataFrame, features: list[str]) -> list[Column]:
    """Feature columns that fail the job on a null or NaN value."""
    return [
        fail_if(
            is_missing(c, df.schema[c].dataType),
            F.col(f"`{c}`").cast("double"),
            f"feature {c} holds a null or NaN value",
        )
        for c in features
    ]


def assemble_features(
    df: DataFrame, features: list[str], keep: list[str] = ("code",), out: str = "features"
) -> DataFrame:
    """``keep`` columns plus ``out``, the features in list order as an array."""
    return df.select(*[F.col(f"`{k}`") for k in keep], F.array(*guarded_features(df, features)).alias(out))


def fit_scaler(df: DataFrame, features: list[str]) -> list[float]:
    """Sample standard deviation of each feature (0.0 for one row).

    One aggregation; only the twelve numbers reach the driver.
    """
    rows = feature_std_devs(df, features).orderBy("position").collect()
    return [float(r["std_dev"]) for r in rows]


def scaled_columns(df: DataFrame, features: list[str], std_devs: list[float]) -> list[Column]:
    """Each feature divided by its deviation, 0.0 where the deviation is 0."""
    cols = guarded_features(df, features)
    return [c / F.lit(s) if s != 0.0 else F.lit(0.0) for c, s in zip(cols, std_devs)]


def scale_features(
    df: DataFrame,
    features: list[str],
    std_devs: list[float] | None = None,
    keep: list[str] = ("code",),
    out: str = "scaled_features",
    with_raw: str | None = None,
) -> DataFrame:
    """``keep`` columns plus the scaled feature array ``out``.

    Without ``std_devs`` the scaler is fitted on the same rows first.  With
    ``with_raw`` the unscaled array is added under that name too.
    """
    if std_devs is None:
        std_devs = fit_scaler(df, features)
    extra = [F.array(*guarded_features(df, features)).alias(with_raw)] if with_raw else []
    return df.select(
        *[F.col(f"`{k}`") for k in keep],
        *extra,
        F.array(*scaled_columns(df, features, std_devs)).alias(out),
    )


def feature_pipeline(features: list[str], features_col: str = "features", scaled_col: str = "scaled_features") -> list:
    """Spark ML stages that assemble (failing on null/NaN) and scale features."""
    return [
        VectorAssembler(inputCols=list(features), outputCol=features_col, handleInvalid="error"),
        StandardScaler(inputCol=features_col, outputCol=scaled_col, withMean=False, withStd=True),
    ]
