"""Logistic regression over column expressions, as the fault models use it."""

from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from axlewise.sources.files import Location

_SCORE_BINS = 10_000
_MODEL_FILE = "coefficients.json"

Features = Mapping[str, Column]


@dataclass(frozen=True)
class LogisticModel:
    """An intercept, and a weight for each named feature. Features are never null."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        features: Features,
        label: Column,
        penalty: float,
        cases: Column | int = 1,
    ) -> "LogisticModel":
        """Fit the boolean ``label`` with MLlib, which reads ``rows`` several times. Each stands for ``cases``.

        One neutral case of each class is added, as in Laplace's rule. A history with one class, or none, then
        still gives a model.
        """
        neutral = array_to_vector(F.array_repeat(F.lit(0.0), len(features)))
        prior = rows.sparkSession.range(0, 2, numPartitions=1).select(
            neutral, F.col("id").cast("double"), F.lit(1)
        )
        observed = rows.select(
            array_to_vector(F.array(*features.values())),
            label.cast("double"),
            F.lit(cases),
        )
        regression = LogisticRegression(
            family="binomial", weightCol="cases", regParam=penalty, maxIter=40, tol=1e-4
        )
        fitted = regression.fit(
            observed.union(prior).toDF("features", "label", "cases")
        )
        return cls(
            fitted.intercept,
            dict(zip(features, fitted.coefficients.toArray().tolist())),
        )

    @classmethod
    def load(cls, folder: Location) -> "LogisticModel":
        """The model that was saved to ``folder``."""
        return cls(**(folder / _MODEL_FILE).read_json())

    def save(self, folder: Location) -> None:
        """Store the model in a new folder, which appears only once it is complete."""
        staging = folder.staging()
        (staging / _MODEL_FILE).write_json(asdict(self))
        staging.publish_as(folder)

    def probability(self, features: Features) -> Column:
        """The probability as a plain expression, which runs in generated code on tables and streams."""
        terms = [features[name] * weight for name, weight in self.weights.items()]
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))


def evaluate_classifier(scored: DataFrame, label: str, score: str) -> DataFrame:
    """One row on how well the probabilities in ``score`` foretell the boolean ``label``."""
    is_positive = F.col(label)
    error = F.col(score) - F.col(label).cast("double")
    bins = scored.groupBy(F.floor(F.col(score) * _SCORE_BINS).alias("bin")).agg(
        F.count_if(is_positive).alias("positives"),
        F.count_if(~is_positive).alias("negatives"),
        F.count_if(F.abs(error) < 0.5).alias("hits"),
        F.sum(error * error).alias("squared_error"),
    )

    def climb(below: Column, step: Column) -> Column:
        """A positive case beats the negatives of all lower bins, and half of those in its own."""
        wins = below.wins + step.positives * (below.negatives + step.negatives / 2)
        return F.struct(
            wins.alias("wins"), (below.negatives + step.negatives).alias("negatives")
        )

    ascending = F.sort_array(F.collect_list(F.struct("bin", "positives", "negatives")))
    wins = F.aggregate(
        ascending,
        F.struct(F.lit(0.0).alias("wins"), F.lit(0.0).alias("negatives")),
        climb,
    ).wins
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    cases = positives + negatives
    return bins.agg(
        F.coalesce(cases, F.lit(0)).alias("cases"),
        (positives / cases).alias("positive_share"),
        F.try_divide(wins, positives.cast("double") * negatives).alias(
            "area_under_roc"
        ),
        (F.sum("hits") / cases).alias("accuracy"),
        (F.sum("squared_error") / cases).alias("brier_score"),
    )
