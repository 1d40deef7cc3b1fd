"""Minimum covariance determinant (MCD) estimation for many strata at once, without sampling.

A concentration step (C-step) keeps the rows closest to the current estimate and recomputes their
mean and covariance, which lowers the determinant. Here each step is one aggregation: rows are
summed into narrow distance bins (shells), and a stratum's few hundred shells are accumulated from
the innermost outwards. A stratum's rows are never sorted or collected, however large it is.

All scales are estimated from the data. Covariances are shrunk towards the pooled covariance of all
strata, which stabilises strata that are too small or too uniform to estimate their own.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations_with_replacement
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expm1, expr, floor, log2, min_by, struct

from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.scratch import stage

_ESTIMATE_SCHEMA = (
    "stratum string, start int, size bigint, log_det double, gain double, "
    "centre array<double>, covariance array<double>, precision array<double>"
)
# Grid steps per unit. Sums on a power-of-two grid are exact in any order, so runs are reproducible.
GRID_RESOLUTION = 1024
_SHELLS_PER_DOUBLING = 16
# An estimate has converged when a step reduces its log-determinant by less than this.
_CONVERGENCE_TOLERANCE = 0.01
# Keeps every covariance invertible. It also bounds the determinant, so the C-steps must terminate.
_RIDGE = 1e-8
# Weight of the pooled covariance, in pseudo-rows per stratum, and the minimum shrinkage intensity.
_BORROWED_ROWS, _BORROWED_SHARE = 20, 0.2
_REWEIGHTING_QUANTILE = 0.975


def chi_square_quantile(probability: float, dimensions: int) -> float:
    """Approximate the chi-square quantile with the Wilson-Hilferty cube-root transformation."""
    return (
        dimensions * _wilson_hilferty_distribution(dimensions).inv_cdf(probability) ** 3
    )


def squared_mahalanobis(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of `point` given `centre` and `precision`."""
    offset = [f"(point[{i}] - centre[{i}])" for i in range(dimensions)]
    terms = (
        f"{1 + (i < j)} * precision[{i * dimensions + j}] * {offset[i]} * {offset[j]}"
        for i, j in combinations_with_replacement(range(dimensions), 2)
    )
    return expr(f"greatest({' + '.join(terms)}, 0D)")


def squared_distance_threshold(tail_prob: float, dimensions: int) -> Column:
    """Return the squared distance that normal data exceeds with probability `tail_prob`.

    Estimates from few rows are less certain, so, as with Hotelling's T-squared, the threshold
    increases as the row's degrees of freedom (the `freedom` column) decrease.
    """
    quantile = chi_square_quantile(1 - tail_prob, dimensions)
    dof = col("freedom")
    return dof * expm1(quantile / (dof + dimensions / 2 - 1))


def fit_reweighted_mcd(points: DataFrame, dimensions: int, support: float) -> DataFrame:
    """Estimate the centre, precision matrix and degrees of freedom of each stratum of `points`.

    The estimates from `fit_raw_mcd` are reweighted: refitted on all rows they classify as inliers.
    """
    raw_estimates = _shrink_to_pooled_covariance(
        fit_raw_mcd(points, dimensions, support), dimensions
    )
    is_inlier = squared_mahalanobis(dimensions) <= squared_distance_threshold(
        1 - _REWEIGHTING_QUANTILE, dimensions
    )
    inliers = lookup_join(points, raw_estimates, ["stratum"]).filter(is_inlier)
    return _shrink_to_pooled_covariance(
        stage(_refit(inliers, dimensions, 1.0, _REWEIGHTING_QUANTILE), "mcd"),
        dimensions,
    )


def fit_raw_mcd(points: DataFrame, dimensions: int, support: float) -> DataFrame:
    """Fit each stratum of `points` (stratum, point) on its most concentrated `support` fraction.

    C-steps run from two initial estimates, the medians and the means, until each has converged in
    each stratum. The result with the lower determinant is returned.
    """
    active = stage(_initial_estimates(points, dimensions), "mcd-starts")
    converged = []
    while not converged or not active.isEmpty():
        joined = lookup_join(points, active, ["stratum"])
        updated = stage(_refit(joined, dimensions, support, support), "mcd-step")
        active = updated.filter(col("gain") >= _CONVERGENCE_TOLERANCE)
        converged.append(updated.filter(col("gain") < _CONVERGENCE_TOLERANCE))
    best = min_by(struct("*"), struct("log_det", "start")).alias("best")
    return stage(
        union_by_name(converged).groupBy("stratum").agg(best).select("best.*"),
        "mcd-raw",
    )


def _shrink_to_pooled_covariance(estimates: DataFrame, dimensions: int) -> DataFrame:
    """Shrink each estimate's covariance towards the size-weighted mean over all strata."""
    sum_exprs = ", ".join(
        f"sum((size - 1) * covariance[{n}])" for n in range(dimensions**2)
    )
    pooled_dof, sums = estimates.selectExpr(
        "sum(size - 1)", f"array({sum_exprs})"
    ).first()
    pooled = (
        np.round(np.divide(sums, pooled_dof), 12)
        if pooled_dof
        else _RIDGE * np.eye(dimensions).ravel()
    )

    def shrink(batches: Iterable) -> Iterator:
        for batch in batches:
            sizes = batch["size"].to_numpy()
            cov = np.array(batch["covariance"].to_pylist())
            share = np.maximum(
                _BORROWED_ROWS / (sizes + _BORROWED_ROWS), _BORROWED_SHARE
            )[:, None]
            shrunk = (cov + share * (pooled - cov)).reshape(-1, dimensions, dimensions)
            precision = pa.array([*np.linalg.inv(shrunk).reshape(len(batch), -1)])
            dof = np.maximum(
                np.minimum(sizes + _BORROWED_ROWS, pooled_dof) - dimensions, 1
            )
            yield pa.record_batch([*batch.columns, precision, dof], names)

    names = [
        "stratum",
        "start",
        "size",
        "log_det",
        "centre",
        "covariance",
        "precision",
        "freedom",
    ]
    input_df = estimates.select(names[:-2])
    schema = f"{input_df.schema.toDDL()}, precision array<double>, freedom bigint"
    return stage(input_df.mapInArrow(shrink, schema), "mcd-pooled")


def _initial_estimates(points: DataFrame, dimensions: int) -> DataFrame:
    """Return two initial estimates per stratum: medians with IQRs, and means with variances.

    Rounding bounds the number of distinct values that `percentile` holds in memory.
    """
    coords = [f"point[{i}]" for i in range(dimensions)]
    rounded = (f"rint({x} * {GRID_RESOLUTION}) / {GRID_RESOLUTION}" for x in coords)
    quartiles = ", ".join(f"percentile({x}, array(0.25, 0.5, 0.75))" for x in rounded)
    moments = ", ".join(f"array(avg({x}), var_pop({x}))" for x in coords)
    summary = points.groupBy("stratum").agg(
        expr(f"array({quartiles}) AS quartiles"), expr(f"array({moments}) AS moments")
    )
    robust_moments = (
        "transform(quartiles, q -> array(q[1], pow((q[2] - q[0]) / 1.349, 2)))"
    )
    inverse_variance = f"1 / (round(a[1], 8) + {_RIDGE})"
    diagonal = f"(a, i) -> transform(axes, (b, j) -> if(i = j, {inverse_variance}, 0D))"
    return summary.selectExpr(
        "stratum", f"posexplode(array({robust_moments}, moments)) AS (start, axes)"
    ).selectExpr(
        "stratum",
        "start",
        "double('inf') AS log_det",
        "transform(axes, a -> a[0]) AS centre",
        f"flatten(transform(axes, {diagonal})) AS precision",
    )


def _refit(
    points: DataFrame, dimensions: int, share: float, coverage: float
) -> DataFrame:
    """Refit on the `share` of rows closest to the current estimate joined to `points`.

    The consistency correction assumes these rows are the central `coverage` of a normal
    distribution.
    """
    shell = floor(log2(1 + squared_mahalanobis(dimensions)) * _SHELLS_PER_DOUBLING)
    factors = ["1D", *(f"point[{i}]" for i in range(dimensions))]
    sum_exprs = ", ".join(
        f"sum({a} * {b})" for a, b in combinations_with_replacement(factors, 2)
    )
    shells = points.groupBy("stratum", "start", "log_det", shell.alias("shell")).agg(
        expr(f"array({sum_exprs}) AS sums")
    )
    cutoff = chi_square_quantile(coverage, dimensions)
    truncated_moment = _wilson_hilferty_distribution(dimensions + 2).cdf(
        (cutoff / (dimensions + 2)) ** (1 / 3)
    )
    aggregate = partial(
        _aggregate_shells,
        dimensions=dimensions,
        share=share,
        scale=coverage / truncated_moment,
    )
    return shells.groupBy("stratum", "start").applyInArrow(
        lambda rows: aggregate(rows), _ESTIMATE_SCHEMA
    )


def _aggregate_shells(
    shells: pa.Table, dimensions: int, share: float, scale: float
) -> pa.Table:
    sums = np.array(shells.sort_by("shell")["sums"].to_pylist())
    counts, size = sums[:, 0], sums[:, 0].sum()
    # Rows in the boundary shell are tied on distance, so each gets the same fractional weight.
    weights = np.clip(
        (np.ceil(share * size) - (np.cumsum(counts) - counts)) / counts, 0, 1
    )
    moments = np.zeros((dimensions + 1, dimensions + 1))
    upper = np.triu_indices(dimensions + 1)
    moments[upper] = moments.T[upper] = weights @ sums / (weights @ counts)
    centre = moments[0, 1:]
    scatter = scale * (moments[1:, 1:] - np.outer(centre, centre))
    covariance = scatter + _RIDGE * np.eye(dimensions)
    log_det = np.linalg.slogdet(covariance).logabsdet
    return pa.table(
        {
            "stratum": shells["stratum"][:1],
            "start": shells["start"][:1],
            "size": [int(size)],
            "log_det": [log_det],
            "gain": [shells["log_det"][0].as_py() - log_det],
            "centre": [centre],
            "covariance": [covariance.ravel()],
            "precision": [np.linalg.inv(covariance).ravel()],
        }
    )


def _wilson_hilferty_distribution(dimensions: int) -> NormalDist:
    variance = 2 / (9 * dimensions)
    return NormalDist(1 - variance, variance**0.5)
