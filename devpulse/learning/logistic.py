"""Logistic regression fitted with MLlib, stored as coefficients and scored as a column expression."""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, exp, lit, when

from devpulse.sources import storage

# Round for reproducibility: partial sums merge in arbitrary order, which affects the last digits.
_STABLE_DIGITS = 8


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression with an intercept and one coefficient per feature column."""

    intercept: float
    coefficients: dict[str, float]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        feature_cols: Sequence[str],
        label_col: str,
        penalty: float,
        balanced: bool = False,
    ) -> "LogisticModel":
        """Fit a boolean label with L2 regularisation. `balanced` gives both classes equal weight.

        If either class has no rows, return an intercept-only model of the smoothed positive rate.
        """
        positives, negatives = df.agg(
            count_if(label_col), count_if(~col(label_col))
        ).first()
        if not positives or not negatives:
            return cls(math.log((positives + 1) / (negatives + 1)), {})
        weight = when(
            col(label_col), negatives / positives if balanced else 1.0
        ).otherwise(1.0)
        train_df = df.select(
            array_to_vector(array(*feature_cols).cast("array<double>")).alias(
                "features"
            ),
            col(label_col).cast("double").alias("label"),
            weight.alias("weight"),
        )
        model = LogisticRegression(regParam=penalty, weightCol="weight").fit(train_df)
        values = (
            round(float(value), _STABLE_DIGITS)
            for value in model.coefficients.toArray()
        )
        intercept = round(model.intercept, _STABLE_DIGITS)
        return cls(intercept, dict(zip(feature_cols, values, strict=True)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LogisticModel":
        """Load a model written by `save`."""
        params = storage.read_metadata(spark, path)
        if not params:
            raise FileNotFoundError(f"No model at {path}")
        return cls(**params)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a JSON file."""
        storage.write_note(spark, path, asdict(self))

    def probability(self) -> Column:
        """Return the predicted probability of the positive class."""
        terms = (col(name) * weight for name, weight in self.coefficients.items())
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))
