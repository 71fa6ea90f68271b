"""Ordinary least squares on Spark.

Spark ML's normal-equation solver aggregates the weighted Gram matrix in one
distributed pass (its size depends only on the number of features) and solves
the small system on the driver, so the data never leaves the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def least_squares(df: DataFrame, label: str, features: Sequence[str]) -> tuple[list[tuple[str, float]], int]:
    """Fit ``label ~ 1 + features`` by unregularized least squares.

    Returns ([("intercept", c0), (feature, c), ...], number of rows used).
    """
    data = VectorAssembler(inputCols=list(features), outputCol="__features").transform(
        df.select(*[F.col(c).cast("double") for c in features], F.col(label).cast("double").alias("__label")))
    model = LinearRegression(featuresCol="__features", labelCol="__label", solver="normal", regParam=0.0,
                             elasticNetParam=0.0, standardization=False, fitIntercept=True).fit(data)
    terms = [("intercept", float(model.intercept))]
    terms += [(c, float(v)) for c, v in zip(features, model.coefficients.toArray())]
    return terms, int(model.summary.numInstances)
