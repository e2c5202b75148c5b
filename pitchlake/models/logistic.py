"""Logistic regression over SQL feature expressions, with a match-level holdout set for evaluation."""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlake.runtime import materialize

# Hold out entire matches, because events within a match are not independent.
IS_HOLDOUT = "try_cast(match_id AS BIGINT) % 5 <=> 0"

# Clamp the log-odds to keep every probability strictly between 0 and 1.
_MAX_LOG_ODDS = 12


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model. ``features`` maps names to SQL expressions of roughly unit scale; nulls are treated as 0."""

    features: Mapping[str, str]
    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        label_col: str,
        features: Mapping[str, str],
        prior: float = 1.0,
    ) -> "LogisticModel":
        """Fit on rows with a non-null boolean label, using a Gaussian prior with variance ``prior`` on the weights.

        Iteratively reweighted least squares makes several passes over ``df``, so materialize it first. With
        fewer than two label classes, the model predicts the smoothed positive rate.
        """
        feature_vector = array_to_vector(
            F.expr(f"array({', '.join(map(_to_double_or_zero, features.values()))})")
        )
        training_df = df.filter(F.isnotnull(label_col)).select(
            F.expr(f"double({label_col}) AS label"), feature_vector.alias("x")
        )
        num_rows, num_positives = training_df.selectExpr(
            "count(*)", "count_if(label = 1)"
        ).first()
        if num_positives in (0, num_rows):
            return cls(
                features,
                math.log((num_positives + 1) / (num_rows - num_positives + 1)),
                {},
            )
        # Spark scales the L2 penalty by the total row weight, which is roughly the total variance of the labels.
        reg_param = num_rows / (prior * num_positives * (num_rows - num_positives))
        regression = GeneralizedLinearRegression(
            family="binomial", featuresCol="x", regParam=reg_param, tol=1e-3
        )
        model = regression.fit(training_df)
        return cls(
            features,
            model.intercept,
            dict(zip(features, model.coefficients.tolist(), strict=True)),
        )

    def probability(self) -> Column:
        """Return the predicted probability as a single native Spark SQL expression."""
        terms = (
            f" + {weight!r}D * {_to_double_or_zero(self.features[name])}"
            for name, weight in self.weights.items()
        )
        log_odds = f"greatest(least({self.intercept!r}D{''.join(terms)}, {_MAX_LOG_ODDS}), -{_MAX_LOG_ODDS})"
        return F.expr(f"1 / (1 + exp(-{log_odds}))")


def _to_double_or_zero(expression: str) -> str:
    return f"coalesce(double({expression}), 0D)"


def fit_and_score(
    df: DataFrame, label_col: str, features: Mapping[str, str], probability_col: str
) -> DataFrame:
    """Fit a model on the non-holdout matches and score every row, adding ``is_holdout`` and ``probability_col``."""
    df = materialize(df.withColumn("is_holdout", F.expr(IS_HOLDOUT)))
    return df.withColumn(
        probability_col,
        LogisticModel.fit(
            df.filter("NOT is_holdout"), label_col, features
        ).probability(),
    )
