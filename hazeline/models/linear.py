"""Linear models: fitted by MLlib, stored as a table of weights, applied as a column expression."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, create_map, explode, lit

from hazeline.session import cached
from hazeline.sources.table import Layout, Table

log = logging.getLogger(__name__)

WEIGHTS = Layout({"feature": "string", "weight": "double"})

# A small ridge penalty keeps the fit well defined with constant features or perfect separation.
_RIDGE = 1e-3
_INTERCEPT = "(intercept)"


@dataclass(frozen=True)
class LinearModel:
    """Feature weights and an intercept. ``fitted_on`` is the training row count, 0 if untrained."""

    weights: Mapping[str, float]
    intercept: float = 0.0
    fitted_on: int = 0

    def score(self) -> Column:
        """Return the weighted sum of the features plus the intercept."""
        terms = (col(feature) * weight for feature, weight in self.weights.items())
        return sum(terms, lit(self.intercept))

    def refit(
        self, examples: DataFrame, label: Column, family: str = "gaussian"
    ) -> LinearModel:
        """Fit a model with the same features to ``label``; ``binomial`` scores are log-odds.

        Return this model unchanged only if there are no examples or the label is constant.
        """
        features = list(self.weights)
        assembled = VectorAssembler(inputCols=features, outputCol="features").transform(
            examples
        )
        with cached(
            assembled.select("features", label.cast("double").alias("label"))
        ) as training:
            row_count, label_varies = training.agg(
                count("*"), F.min("label") < F.max("label")
            ).first()
            if not label_varies:
                log.warning(
                    "%d examples show nothing to learn; keeping the assumed weights",
                    row_count,
                )
                return self
            fitted = GeneralizedLinearRegression(family=family, regParam=_RIDGE).fit(
                training
            )
        weights = dict(zip(features, map(float, fitted.coefficients)))
        return LinearModel(weights, fitted.intercept, row_count)

    def save(self, table: Table) -> None:
        """Overwrite ``table``, which must have the ``WEIGHTS`` layout, with this model."""
        coefficients = {**self.weights, _INTERCEPT: self.intercept}
        weights = create_map(
            *(lit(part) for entry in coefficients.items() for part in entry)
        )
        weights_df = table.spark.range(1).select(
            explode(weights).alias(*WEIGHTS.columns)
        )
        table.replace(weights_df, {"fitted_on": self.fitted_on})

    @classmethod
    def load(cls, table: Table) -> LinearModel:
        """Load the most recently saved model."""
        weights = dict(sorted(table.read().collect()))
        if _INTERCEPT not in weights:
            raise LookupError(f"no model has been stored in {table.path}")
        intercept = weights.pop(_INTERCEPT)
        return cls(weights, intercept, **table.marks())
