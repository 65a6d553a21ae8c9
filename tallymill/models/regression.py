"""Linear models fitted with MLlib and applied as column expressions, which keeps scoring in whole-stage codegen."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, lit

from tallymill.workspace import checkpoint

# Round fitted values to this many decimals so that results do not depend on floating-point summation order.
DECIMALS = 6


def to_feature_vector(features: Sequence[Column | str]) -> Column:
    """Assemble numeric columns into an MLlib `features` vector."""
    return array_to_vector(array(*features).cast("array<double>")).alias("features")


def fit_logistic_regression(
    examples: DataFrame, features: Sequence[str], fallback: Column
) -> Column:
    """Fit a logistic regression and return its predicted probability as a column expression.

    `examples` must have a boolean `label` and a `weight`. Returns `fallback` unless both classes are present.
    """
    train_df = checkpoint(
        examples.select(
            to_feature_vector(features), col("label").cast("double"), "weight"
        )
    )
    if train_df.select("label").distinct().count() < 2:
        return fallback
    model = LogisticRegression(
        weightCol="weight", regParam=1e-3, maxIter=50, tol=1e-5
    ).fit(train_df)
    terms = (
        col(name) * round(coef, DECIMALS)
        for name, coef in zip(features, model.coefficients.tolist())
    )
    return 1 / (1 + exp(-sum(terms, lit(round(model.intercept, DECIMALS)))))
