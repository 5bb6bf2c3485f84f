"""Isotonic calibration of a score.

The fit is MLlib's distributed pool-adjacent-violators: rows with equal scores
are pooled, each partition is made monotone, and only the pooled blocks meet
for the final pass.  Applying the model is a JVM expression over a broadcast
of the fitted knots: exact at a knot, linear between knots, and clamped to the
end values outside them.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_isotonic(df: DataFrame, score: str = "score", label: str = "label",
                 weight: str | None = None) -> IsotonicRegressionModel:
    """Non-decreasing least-squares map from ``score`` to ``label``.

    Rows are first reduced to one weighted row per distinct score (a map-side
    partial aggregate), which pooling would do anyway: the fit then sorts
    distinct scores, not rows.
    """
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    pooled = df.groupBy(F.col(score).cast("double").alias("_x")).agg(
        F.sum(F.col(label).cast("double") * w).alias("_yw"), F.sum(w).alias("_w"))
    data = pooled.select("_x", (F.col("_yw") / F.col("_w")).alias("_y"), "_w")
    reg = IsotonicRegression(featuresCol="_x", labelCol="_y", predictionCol="_fx", weightCol="_w",
                             isotonic=True)
    return reg.fit(data)


def apply_isotonic(model: IsotonicRegressionModel, df: DataFrame, score: str = "score",
                   output: str = "calibrated") -> DataFrame:
    """Add ``output``, the calibrated value of ``score``."""
    tmp = model.copy()
    tmp.setFeaturesCol(score).setPredictionCol(output)
    return tmp.transform(df)


def isotonic_knots(model: IsotonicRegressionModel, df: DataFrame, score: str = "score") -> DataFrame:
    """One row per distinct fitted score: rows with that score and its
    calibrated value."""
    distinct = df.groupBy(F.col(score).cast("double").alias("score")).agg(F.count(F.lit(1)).alias("n"))
    return apply_isotonic(model, distinct, "score", "calibrated").select("score", "n", "calibrated")
