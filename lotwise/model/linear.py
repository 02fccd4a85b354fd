"""Ridge regression of utilisation on standardised features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.errors import NoRowsError
from lotwise.model.moments import Moments
from lotwise.operators.features import FEATURES

DEFAULT_PENALTY = 1e-4
TERMS_SCHEMA = "term STRING, centre DOUBLE, scale DOUBLE, coefficient DOUBLE"


@dataclass(frozen=True, eq=False)
class Scaler:
    """Per-feature mean and population standard deviation. A constant feature has a scale of 1."""

    centre: np.ndarray
    scale: np.ndarray

    @classmethod
    def of(cls, moments: Moments) -> Scaler:
        variance = moments.scatter.diagonal()[:-1] / max(moments.n, 1)
        return cls(moments.mean[:-1], np.sqrt(np.where(variance > 0, variance, 1.0)))

    def standardise(self, df: DataFrame) -> DataFrame:
        """Replace each feature with its z-score, `(value - centre) / scale`."""
        return df.withColumns(
            {
                name: F.expr(f"(double({name}) - {centre}D) / {scale}D")
                for name, centre, scale in zip(FEATURES, self.centre, self.scale)
            }
        )


@dataclass(frozen=True, eq=False)
class LinearModel:
    """A linear model whose `coefficients` apply to features standardised by `scaler`."""

    scaler: Scaler
    coefficients: np.ndarray
    intercept: float

    @classmethod
    def of_terms(cls, rows: list[dict]) -> LinearModel:
        """Rebuild a model from the output of `terms()`."""
        *terms, intercept = rows
        if tuple(term["term"] for term in terms) != FEATURES:
            raise ValueError("it has other features")
        centre, scale, coefficients = (
            np.array([float(term[name]) for term in terms])
            for name in ("centre", "scale", "coefficient")
        )
        return cls(Scaler(centre, scale), coefficients, float(intercept["coefficient"]))

    @property
    def usual_rate(self) -> float:
        """The mean training price. A price imputed with it contributes zero to the prediction."""
        return float(self.scaler.centre[FEATURES.index("parking_rate")])

    def unscaled(self) -> tuple[np.ndarray, float]:
        """Return the slopes and intercept of the equivalent model on unscaled features."""
        slopes = self.coefficients / self.scaler.scale
        return slopes, float(self.intercept - slopes @ self.scaler.centre)

    def prediction(self) -> Column:
        """Return the column expression for predicted utilisation. It is not clipped to [0, 1]."""
        terms = [
            f"{term['coefficient']}D * (double({term['term']}) - {term['centre']}D)"
            f" / {term['scale']}D"
            for term in self.terms()[:-1]
        ]
        return F.expr(" + ".join([f"{self.intercept}D", *terms]))

    def score(self, df: DataFrame) -> DataFrame:
        return df.withColumn("prediction", self.prediction())

    def mean_squared_error(self, moments: Moments) -> float:
        """Compute the MSE from `moments` alone, without scanning the underlying rows."""
        slopes, offset = self.unscaled()
        residual_weights = np.append(slopes, -1.0)
        residual_variance = max(
            residual_weights @ moments.covariance @ residual_weights, 0.0
        )
        return float(
            residual_variance + (residual_weights @ moments.mean + offset) ** 2
        )

    def terms(self) -> list[dict]:
        """Return rows matching `TERMS_SCHEMA`: one per feature, followed by the intercept."""
        columns = (self.scaler.centre, self.scaler.scale, self.coefficients)
        rows = [
            *zip(FEATURES, *(column.tolist() for column in columns)),
            ("intercept", None, None, self.intercept),
        ]
        return [
            dict(zip(("term", "centre", "scale", "coefficient"), row)) for row in rows
        ]


def fit(
    moments: Moments, penalty: float = DEFAULT_PENALTY, scaler: Scaler | None = None
) -> LinearModel:
    """Fit a ridge model in closed form, minimising MSE plus `penalty` times the squared L2 norm.

    The intercept is not penalised. If `scaler` is omitted, it is derived from `moments`.
    """
    if not moments.n:
        raise NoRowsError("the feature matrix has no rows to train on")
    if penalty <= 0:
        raise ValueError(f"the penalty must be positive, not {penalty}")
    scaler = scaler or Scaler.of(moments)
    scales = np.append(scaler.scale, 1.0)
    covariance = moments.covariance / np.outer(scales, scales)
    regularised_cov = covariance[:-1, :-1] + penalty * np.eye(len(FEATURES))
    coefficients = np.linalg.solve(regularised_cov, covariance[:-1, -1]) + 0.0
    scaled_means = (moments.mean[:-1] - scaler.centre) / scaler.scale
    return LinearModel(
        scaler, coefficients, float(moments.mean[-1] - coefficients @ scaled_means)
    )
