"""Logistic regression that returns the fitted model as a column expression."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, expr, lit

_L2_PENALTY = 1e-3


def fit_logistic_regression(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> Column:
    """Fit a boolean label on non-null numeric features and return a probability expression.

    The expression can score any DataFrame with these features. If ``train_df`` is empty or has
    only one class, it is the Laplace-smoothed positive rate. ``train_df`` is read twice.
    """
    row_count, positive_count = train_df.agg(count("*"), count_if(label_col)).first()
    if positive_count in (0, row_count):
        return lit((positive_count + 1) / (row_count + 2))
    labeled_df = train_df.withColumn("label", col(label_col).cast("double"))
    assembled_df = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(labeled_df)
    model = LogisticRegression(regParam=_L2_PENALTY, tol=1e-5).fit(assembled_df)
    weights = model.coefficients.toArray().tolist()
    terms = (f"{weight}D * {name}" for name, weight in zip(feature_cols, weights))
    return expr(f"1 / (1 + exp(-({model.intercept}D + {' + '.join(terms)})))")
