"""Linear regression that returns the fitted model as a column expression."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A minimal ridge penalty keeps the normal equations solvable when features are collinear.
_RIDGE_PENALTY = 1e-5


def fit_linear(df: DataFrame, features: Sequence[Column], label: Column) -> Column:
    """Fit a linear model on the labelled rows in one pass and return its prediction expression.

    Null features are treated as 0. If there are no labelled rows, the prediction is 0.
    """
    filled_features = [F.zeroifnull(feature.cast("double")) for feature in features]
    training_data = df.filter(label.isNotNull()).select(
        label.alias("label"),
        array_to_vector(F.array(*filled_features)).alias("features"),
    )
    if training_data.isEmpty():
        return F.lit(0.0)
    model = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY).fit(
        training_data
    )
    weights = model.coefficients.toArray().tolist()
    return sum(
        (x * w for x, w in zip(filled_features, weights, strict=True)),
        F.lit(model.intercept),
    )
