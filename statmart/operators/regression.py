"""Linear models. Spark computes the sufficient statistics, and only the small linear system is solved on the driver."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement
from typing import Self

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, exp, lit, try_divide

from statmart.operators.rows import create_literal_df
from statmart.sources.warehouse import StoredTable

INTERCEPT = "intercept"

_MIN_EIGENVALUE = 1e-11
_MIN_RELATIVE_SPREAD = 1e-13


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one weight per feature column."""

    intercept: float
    weights: Mapping[str, float]

    def predict(self) -> Column:
        """Return the intercept plus the weighted sum of the features."""
        return sum(
            (col(name) * weight for name, weight in self.weights.items()),
            lit(self.intercept),
        )

    def probability(self) -> Column:
        """Convert the prediction from log-odds to a probability."""
        return 1 / (1 + exp(-self.predict()))

    def terms(self, spark: SparkSession) -> DataFrame:
        """Return the model as a DataFrame with `term` and `weight` columns."""
        rows = [(INTERCEPT, self.intercept), *self.weights.items()]
        return create_literal_df(spark, rows, {"term": "string", "weight": "double"})

    def store(self, table: StoredTable) -> None:
        """Overwrite the table with this model's terms."""
        table.replace(self.terms(table.spark))

    @classmethod
    def load(cls, table: StoredTable) -> Self:
        """Load the model stored in the table."""
        weights = dict(sorted(table.read().collect()))
        return cls(weights.pop(INTERCEPT), weights)


@dataclass(frozen=True)
class Moments:
    """The row count, total weight, weighted means and weighted scatter matrix of a set of non-null columns."""

    columns: Sequence[str]
    n_rows: int
    weight: float
    means: np.ndarray
    scatter: np.ndarray

    @classmethod
    def empty(cls, columns: Sequence[str]) -> Self:
        """Return the moments of an empty dataset."""
        return cls(
            columns,
            0,
            0.0,
            np.zeros(len(columns)),
            np.zeros((len(columns), len(columns))),
        )

    @classmethod
    def of(
        cls, df: DataFrame, columns: Sequence[str], weight: Column | None = None
    ) -> Self:
        """Compute the moments over all rows."""
        return cls.by_group(df, columns, lit("all"), weight).get(
            "all", cls.empty(columns)
        )

    @classmethod
    def by_group(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        group: Column,
        weight: Column | None = None,
    ) -> dict:
        """Compute the moments for each value of `group`, which must have low cardinality.

        The input is read twice so that values can be centred on the overall means, avoiding catastrophic cancellation.
        """
        weight = lit(1.0) if weight is None else weight
        global_means = df.agg(
            *(try_divide(F.sum(weight * col(name)), F.sum(weight)) for name in columns)
        ).first()
        centred = [col(name) - lit(mean) for name, mean in zip(columns, global_means)]
        group_sums = df.groupBy(group).agg(
            count("*"),
            F.sum(weight),
            array(*(F.sum(weight * value) for value in centred)),
            array(
                *(
                    F.sum(weight * a * b)
                    for a, b in combinations_with_replacement(centred, 2)
                )
            ),
        )
        moments = {}
        for key, n_rows, total_weight, value_sums, product_sums in group_sums.collect():
            offsets = np.array(value_sums) / total_weight
            upper = np.zeros((len(columns), len(columns)))
            upper[np.triu_indices(len(columns))] = product_sums
            scatter = (
                upper + np.triu(upper, 1).T - total_weight * np.outer(offsets, offsets)
            )
            moments[key] = cls(
                columns, n_rows, total_weight, np.array(global_means) + offsets, scatter
            )
        return moments

    def __add__(self, other: Self) -> Self:
        """Merge the moments of two datasets."""
        if not other.n_rows:
            return self
        total_weight = self.weight + other.weight
        delta = other.means - self.means
        scatter = (
            self.scatter
            + other.scatter
            + np.outer(delta, delta) * self.weight * other.weight / total_weight
        )
        means = self.means + delta * other.weight / total_weight
        return type(self)(
            self.columns, self.n_rows + other.n_rows, total_weight, means, scatter
        )

    def varies(self) -> np.ndarray:
        """Return a boolean mask of the columns that vary by more than rounding error."""
        return (
            np.diag(self.scatter)
            > self.weight * (_MIN_RELATIVE_SPREAD * self.means) ** 2
        )

    def correlation(self, column_a: str, column_b: str) -> float | None:
        """Return the Pearson correlation of two columns, or None if either is constant."""
        a = self.columns.index(column_a)
        b = self.columns.index(column_b)
        if not self.varies()[[a, b]].all():
            return None
        return float(
            np.clip(
                self.scatter[a, b] / np.sqrt(self.scatter[a, a] * self.scatter[b, b]),
                -1,
                1,
            )
        )

    def least_squares(self, ridge: float = 0.0) -> LinearModel | None:
        """Regress the last column on the others. Return None if the solution isn't unique.

        `ridge` is an L2 penalty on the standardised weights, expressed as an equivalent number of unit-weight rows.
        A positive value guarantees a unique solution.
        """
        has_variance = self.varies()[:-1]
        scale = np.divide(
            1,
            np.sqrt(np.abs(np.diag(self.scatter)[:-1])),
            out=np.zeros(len(has_variance)),
            where=has_variance,
        )
        gram_matrix = self.scatter[:-1, :-1] * np.outer(scale, scale)
        if ridge:
            gram_matrix += np.eye(len(scale)) * ridge / max(self.weight, 1.0)
        elif np.linalg.eigvalsh(gram_matrix)[0] < _MIN_EIGENVALUE:
            return None
        weights = scale * np.linalg.solve(gram_matrix, scale * self.scatter[:-1, -1])
        return LinearModel(
            float(self.means[-1] - weights @ self.means[:-1]),
            dict(zip(self.columns, weights.tolist())),
        )

    def r_squared(self, model: LinearModel) -> float | None:
        """Return the model's weighted R-squared for the last column, or None if that column is constant."""
        if not self.varies()[-1]:
            return None
        residual_weights = np.array(
            [*(-model.weights[name] for name in self.columns[:-1]), 1.0]
        )
        return float(
            1
            - residual_weights @ self.scatter @ residual_weights / self.scatter[-1, -1]
        )


def fit_logistic_regression(
    df: DataFrame, features: Sequence[str], label: str, penalty: float = 1e-3
) -> LinearModel:
    """Fit a logistic regression on a boolean label. Fall back to the smoothed base rate if either class is missing."""
    n_positive, n_negative = df.agg(count_if(label), count_if(~col(label))).first()
    if not n_positive or not n_negative:
        return LinearModel(float(np.log((n_positive + 1) / (n_negative + 1))), {})
    training_df = df.select(
        array_to_vector(array(*features)).alias("features"),
        col(label).cast("int").alias("label"),
    )
    model = LogisticRegression(regParam=penalty, tol=1e-5).fit(training_df)
    return LinearModel(
        model.intercept, dict(zip(features, model.coefficients.toArray().tolist()))
    )
