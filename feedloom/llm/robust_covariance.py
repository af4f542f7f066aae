"""Fit minimum covariance determinant (MCD) estimates for any number of cohorts at once.

Concentration steps (Rousseeuw and Van Driessen, 1999) refit a cohort's mean and covariance to the
nearest half of its points, reducing the determinant until it converges. Diagonal regularisation
keeps the covariance invertible when a statistic is constant (Boudt et al., 2020).

Each step is one aggregation: points are summed by cohort and narrow distance bucket, and the
nearest half is selected from the buckets. This reduces a cohort of any size to a few hundred rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    expr,
    floor,
    inline,
    least,
    lit,
    log,
    log1p,
    struct,
    transform,
    when,
)

from feedloom.llm.corpus import join_lookup
from feedloom.workspace import Materialize

MAX_STEPS = 30
# A cohort has converged when a step reduces its log-determinant by less than this.
TOLERANCE = 0.02
_BUCKETS_PER_LOG_UNIT = 16


def estimate_model_bytes(n_dims: int) -> int:
    """Return an upper bound on the size of one cohort's model, in bytes."""
    return 8 * (n_dims + 4) ** 2


def chi_square_quantile(probability: float, n_dims: int) -> float:
    """Approximate a chi-square quantile with the Wilson-Hilferty cube-root transformation."""
    return n_dims * _wilson_hilferty_distribution(n_dims).inv_cdf(probability) ** 3


def squared_distance(n_dims: int) -> Column:
    """Return the squared Mahalanobis distance of ``point``, given ``centre`` and ``precision``."""
    offset = [f"(point[{i}] - centre[{i}])" for i in range(n_dims)]
    terms = [
        f"{1 if i == j else 2} * precision[{i}][{j}] * {offset[i]} * {offset[j]}"
        for i, j in _lower_triangle_indices(n_dims)
    ]
    return expr(" + ".join(terms))


def fit_cohorts(
    points: DataFrame, min_stddevs: Sequence[float], min_points: int, store: Materialize
) -> DataFrame:
    """Fit a model per cohort and return ``cohort``, ``centre``, ``precision`` and ``log_det``.

    ``points`` holds materialized ``(cohort, point)`` rows. ``min_stddevs`` gives the minimum
    standard deviation for each dimension. Fitting starts from the per-dimension medians, so no
    random subsets are needed. Cohorts with fewer than ``min_points`` rows are skipped.
    """
    n_dims = len(min_stddevs)
    medians = [F.median(F.round(col("point")[i], 2)) for i in range(n_dims)]
    diagonal = [
        [(i == j) / min_stddevs[i] ** 2 for j in range(n_dims)] for i in range(n_dims)
    ]
    initial_models = points.groupBy("cohort").agg(
        count("*").alias("n"),
        array(*medians).alias("centre"),
        lit(diagonal).alias("precision"),
        lit(math.inf).alias("log_det"),
        lit(False).alias("settled"),
    )
    models = store(initial_models.filter(col("n") >= min_points).drop("n"))
    for _step in range(MAX_STEPS):
        active = models.filter("NOT settled")
        n_active = active.count()
        if not n_active:
            break
        joined = join_lookup(
            points, active, ["cohort"], "inner", n_active * estimate_model_bytes(n_dims)
        )
        refitted = _estimate_from_moments(
            _moments_of_nearest_half(joined, n_dims), min_stddevs
        )
        models = store(refitted.unionByName(models.filter("settled")).hint("rebalance"))
    return models.drop("settled")


def _wilson_hilferty_distribution(n_dims: int) -> NormalDist:
    variance = 2 / (9 * n_dims)
    return NormalDist(1 - variance, math.sqrt(variance))


def _lower_triangle_indices(size: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(size) for j in range(i + 1)]


def _moments_of_nearest_half(points: DataFrame, n_dims: int) -> DataFrame:
    """Compute first (``m_i``) and second (``m_i_j``) raw moments of each cohort's nearest half."""
    terms = {f"m_{i}": f"point[{i}]" for i in range(n_dims)}
    terms |= {
        f"m_{i}_{j}": f"point[{i}] * point[{j}]"
        for i, j in _lower_triangle_indices(n_dims)
    }
    bucket = floor(log1p(squared_distance(n_dims)) * _BUCKETS_PER_LOG_UNIT)
    buckets = points.groupBy("cohort", "log_det", bucket.alias("ring")).agg(
        count("*").alias("n"),
        *(expr(f"sum({term}) AS {name}") for name, term in terms.items()),
    )

    cohort_window = Window.partitionBy("cohort")
    n_half = floor((F.sum("n").over(cohort_window) + n_dims + 1) / 2)
    n_nearer = F.sum("n").over(cohort_window.orderBy("ring")) - col("n")
    # The boundary bucket gets a fractional weight, which also handles ties.
    weighted = buckets.withColumn(
        "weight", least((n_half - n_nearer) / col("n"), lit(1.0))
    )
    means = [
        expr(f"sum(weight * {name}) / sum(weight * n) AS {name}") for name in terms
    ]
    nearest_half = weighted.filter("weight > 0").groupBy("cohort")
    return nearest_half.agg(F.min("log_det").alias("previous_log_det"), *means)


def _estimate_from_moments(
    moments: DataFrame, min_stddevs: Sequence[float]
) -> DataFrame:
    n_dims = len(min_stddevs)
    # The nearest half of a normal sample underestimates the covariance by this consistency factor.
    median = chi_square_quantile(0.5, n_dims)
    consistency = 0.5 / _wilson_hilferty_distribution(n_dims + 2).cdf(
        (median / (n_dims + 2)) ** (1 / 3)
    )

    def covariance(i: int, j: int) -> Column:
        raw_covariance = f"m_{max(i, j)}_{min(i, j)} - m_{i} * m_{j}"
        return expr(
            f"{consistency}D * ({raw_covariance}) + {min_stddevs[i] ** 2 * (i == j)}D"
        )

    matrix = array(
        *(array(*(covariance(i, j) for j in range(n_dims))) for i in range(n_dims))
    )
    models = moments.select(
        "cohort",
        "previous_log_det",
        array(*(f"m_{i}" for i in range(n_dims))).alias("centre"),
        inline(array(_invert(matrix, n_dims))),
    )
    converged = col("previous_log_det") - col("log_det") < TOLERANCE
    return models.withColumn("settled", converged).drop("previous_log_det")


def _invert(matrix: Column, size: int) -> Column:
    """Invert a positive definite matrix by Gauss-Jordan; return ``precision`` and ``log_det``."""

    def eliminate(state: Column, k: Column) -> Column:
        pivot_row = state["precision"][k]
        pivot = pivot_row[k]

        def update_row(row: Column, i: Column) -> Column:
            return transform(
                row,
                lambda value, j: when(
                    i == k, when(j == k, 1.0).otherwise(value) / pivot
                )
                .when(j == k, -value / pivot)
                .otherwise(value - row[k] * pivot_row[j] / pivot),
            )

        return struct(
            transform(state["precision"], update_row).alias("precision"),
            (state["log_det"] + log(pivot)).alias("log_det"),
        )

    initial_state = struct(matrix.alias("precision"), lit(0.0).alias("log_det"))
    return aggregate(lit(list(range(size))), initial_state, eliminate)
