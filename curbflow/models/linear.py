"""Linear model features, as MLlib vectors for training and as column expressions for scoring."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import islice

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class FeatureSpec:
    """Numeric columns (``numbers``) and zero-indexed categorical columns with their cardinalities (``categories``)."""

    numbers: Sequence[str]
    categories: Mapping[str, int]

    def vector(self) -> Column:
        one_hot = (
            F.col(name) == value
            for name, count in self.categories.items()
            for value in range(count)
        )
        return array_to_vector(
            F.array(*self.numbers, *(flag.cast("double") for flag in one_hot))
        )

    def score(self, model: LinearRegressionModel | LogisticRegressionModel) -> Column:
        """Return the linear predictor, using one weight lookup per categorical feature instead of per-row vectors."""
        weights = iter(model.coefficients.toArray().tolist())
        terms = [F.col(name) * next(weights) for name in self.numbers]
        terms += [
            F.get(F.lit(list(islice(weights, count))), F.col(name))
            for name, count in self.categories.items()
        ]
        return sum(terms, F.lit(model.intercept))
