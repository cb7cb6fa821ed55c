"""Score readings by their Mahalanobis distance from the distribution of healthy-engine readings."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from axlewise.schemas import HEALTHY, SENSORS

# Correlation matrix eigenvalues and relative standard deviations below this are treated as rounding error.
_EPSILON = 1e-12


@dataclass(frozen=True)
class HealthyProfile:
    """The sensor means and a triangular whitening matrix that decorrelates deviations and gives them unit variance.

    Both are None if the covariance matrix is singular.
    """

    mean: np.ndarray | None = None
    whitening: np.ndarray | None = None

    @classmethod
    def fit(cls, readings: DataFrame) -> "HealthyProfile":
        """Fit the profile in a single aggregation over healthy readings with no missing sensor values."""
        rows, columns = np.tril_indices(len(SENSORS))
        means = F.array(*[F.avg(sensor) for sensor in SENSORS])
        covariances = F.array(
            *[
                F.covar_samp(SENSORS[row], SENSORS[column])
                for row, column in zip(rows, columns)
            ]
        )
        healthy = readings.where(F.col("engine_status") == HEALTHY).dropna(
            subset=SENSORS
        )
        count, mean, lower_triangle = healthy.agg(
            F.count("*"), means, covariances
        ).first()
        if count <= len(SENSORS):
            return cls()

        covariance = np.zeros((len(SENSORS), len(SENSORS)))
        covariance[rows, columns] = covariance[columns, rows] = lower_triangle
        stddev = np.sqrt(np.diag(covariance))
        if (stddev <= _EPSILON * np.abs(mean)).any():
            return cls()
        # Use correlations so that neither the singularity check nor the result depends on the sensors' units.
        correlation = covariance / np.outer(stddev, stddev)
        if np.linalg.eigvalsh(correlation)[0] <= _EPSILON:
            return cls()
        return cls(
            np.array(mean), np.linalg.inv(np.linalg.cholesky(correlation)) / stddev
        )

    def score(self, readings: DataFrame) -> DataFrame:
        """Add the Mahalanobis distance as ``score``, which is null if any sensor value is missing."""
        if self.whitening is None:
            return readings.withColumn("score", F.lit(None).cast("double"))
        deviations = [
            F.col(sensor) - float(mean) for sensor, mean in zip(SENSORS, self.mean)
        ]
        whitened = [
            sum(
                deviation * float(weight)
                for deviation, weight in zip(deviations[: row + 1], weights)
            )
            for row, weights in enumerate(self.whitening)
        ]
        return readings.withColumn(
            "score", F.sqrt(sum(component**2 for component in whitened))
        )
