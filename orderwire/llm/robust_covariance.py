"""Minimum covariance determinant (MCD) estimation for many cohorts of any size in parallel, without sampling.

The MCD estimate is the mean and covariance of the most concentrated subset of a cohort, which makes it robust to
outliers. It is computed with C-steps (Rousseeuw and Van Driessen, 1999): select the points closest to the current
estimate, then refit. Four initializations run in parallel and the fit with the smallest determinant is chosen. All
scales are derived from the data.

Each C-step is one aggregation. Points are aggregated into narrow bins (rings) by Mahalanobis distance, and the subset
consists of the closest bins plus a fraction of the next. This reduces a cohort to a few hundred rows before it is
collected into a single task.
"""

import math
from functools import reduce
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame

from orderwire.llm.workers import map_batches
from orderwire.operators.keyed import aggregate, first_per_key, lookup, enable_skew_join
from orderwire.sources.scratch import materialize

_BINS_PER_DOUBLING = 16
# A fit has converged once a C-step reduces its log-determinant by less than this.
_TOLERANCE = 0.01
# The final, reweighted estimate includes all points within this quantile of the converged fit.
_REWEIGHTING_QUANTILE = 0.975
# Smaller coordinate differences are treated as zero. This keeps the covariance invertible if a coordinate is constant.
_RESOLUTION = 2**-10


def chi_squared_cdf(x: float, dof: int) -> float:
    """Compute the chi-squared CDF using the power series of the incomplete gamma function."""
    half_x, shape = x / 2, dof / 2
    terms = range(int(2 * x) + 60) if x > 0 else ()
    return math.fsum(
        math.exp((shape + n) * math.log(half_x) - half_x - math.lgamma(shape + n + 1))
        for n in terms
    )


def chi_squared_quantile(probability: float, dof: int) -> float:
    """Invert ``chi_squared_cdf`` by bisection."""
    low, high = 0.0, 100.0 + 4 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_squared_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _consistency_factor(fraction: float, dof: int) -> float:
    """Return the factor that corrects a covariance estimated from the central ``fraction`` of a normal distribution."""
    return fraction / chi_squared_cdf(chi_squared_quantile(fraction, dof), dof + 2)


def squared_distance(n_dims: int) -> str:
    """Build the SQL for the squared Mahalanobis distance of column ``point``, given ``center`` and ``whitening``."""
    whitened = (
        " + ".join(
            f"whitening[{i * n_dims + j}] * (point[{j}] - center[{j}])"
            for j in range(i + 1)
        )
        for i in range(n_dims)
    )
    return " + ".join(f"pow({coordinate}, 2)" for coordinate in whitened)


def _mean_and_covariance(
    moments: np.ndarray, n_dims: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the mean and covariance from ``moments``: a count, ``n_dims`` sums and the sums of pairwise products."""
    center = moments[1 : n_dims + 1] / moments[0]
    products = np.zeros((n_dims, n_dims))
    products[np.triu_indices(n_dims)] = products.T[np.triu_indices(n_dims)] = (
        moments[n_dims + 1 :] / moments[0]
    )
    return center, products - np.outer(center, center)


def _whitening_transform(covariance: np.ndarray) -> tuple[list, float]:
    """Return the inverse Cholesky factor in row-major order and the log-determinant of ``covariance``."""
    cholesky_factor = np.linalg.cholesky(
        covariance + _RESOLUTION**2 * np.eye(len(covariance))
    )
    return (
        np.linalg.inv(cholesky_factor).ravel().tolist(),
        2 * np.log(np.diag(cholesky_factor)).sum(),
    )


def _map_rows(df: DataFrame, func, schema: str) -> DataFrame:
    return map_batches(
        df,
        lambda batches: (map(list, zip(*map(func, *b.columns))) for b in batches),
        schema,
    )


def _starts(points: DataFrame, n_dims: int) -> DataFrame:
    """Build four initial estimates: one per quartile, scaled by the IQR, and one that puts all points in one bin."""
    # Quantizing leaves few distinct values per coordinate, so exact quartiles need little memory.
    quantized = (f"floor(point[{i}] / {_RESOLUTION}D)" for i in range(n_dims))
    quartiles = (
        f"percentile({value}, array(0.25, 0.5, 0.75)) AS q{i}"
        for i, value in enumerate(quantized)
    )
    centers = (f"q{i}[start % 3] * {_RESOLUTION}D" for i in range(n_dims))
    scales = [
        f"IF(start = 3, 0, 1 / {_RESOLUTION}D / (q{i}[2] - q{i}[0] + 1))"
        for i in range(n_dims)
    ]
    diagonal = (
        scales[i] if i == j else "0D" for i in range(n_dims) for j in range(n_dims)
    )
    return (
        aggregate(points, ["cohort"], *quartiles)
        .selectExpr("*", "explode(sequence(0, 3)) AS start")
        .selectExpr(
            "cohort",
            "start",
            f"array({', '.join(centers)}) AS center",
            f"array({', '.join(diagonal)}) AS whitening",
            "double('inf') AS log_determinant",
        )
    )


def fit_cohorts(
    points: DataFrame, n_dims: int, support_fraction: float = 0.75
) -> DataFrame:
    """Fit an MCD estimate per cohort of ``points`` (cohort, point with ``n_dims`` coordinates). Nulls are not allowed.

    Returns one row per cohort with the point count ``n``, the reweighted MCD ``center`` and ``covariance``, the
    empirical ``plain_covariance`` of all points, and the ``log_determinant`` of the best subset.
    ``support_fraction`` is the fraction of points assumed to be inliers.
    """
    raw_factor = _consistency_factor(support_fraction, n_dims)
    final_factor = _consistency_factor(_REWEIGHTING_QUANTILE, n_dims)
    cutoff_bin = (
        math.log2(chi_squared_quantile(_REWEIGHTING_QUANTILE, n_dims) * raw_factor)
        * _BINS_PER_DOUBLING
    )

    def run_c_step(cohort, start_id, prev_log_determinant, bins) -> tuple:
        bin_ids = bins.values.field("ring").to_numpy()
        moments = (
            bins.values.field("moments").flatten().to_numpy().reshape(len(bin_ids), -1)
        )
        counts = moments[:, 0]
        weights = np.clip(
            (math.ceil(support_fraction * counts.sum()) - (np.cumsum(counts) - counts))
            / counts,
            0,
            1,
        )
        center, covariance = _mean_and_covariance(weights @ moments, n_dims)
        whitening, log_determinant = _whitening_transform(covariance)
        if converged := bool(
            log_determinant >= prev_log_determinant.as_py() - _TOLERANCE
        ):
            center, covariance = _mean_and_covariance(
                np.maximum(weights, bin_ids < cutoff_bin) @ moments, n_dims
            )
        empirical_covariance = _mean_and_covariance(moments.sum(axis=0), n_dims)[1]
        estimate = (
            part.ravel().tolist()
            for part in (center, final_factor * covariance, empirical_covariance)
        )
        return (
            cohort.as_py(),
            start_id.as_py(),
            converged,
            whitening,
            log_determinant,
            counts.sum(),
            *estimate,
        )

    moment_exprs = [
        "double(count(*))",
        *(f"sum(point[{i}])" for i in range(n_dims)),
        *(
            f"sum(point[{i}] * point[{j}])"
            for i, j in combinations_with_replacement(range(n_dims), 2)
        ),
    ]
    schema = """cohort string, start int, done boolean, whitening array<double>, log_determinant double, n double,
        center array<double>, covariance array<double>, plain_covariance array<double>"""
    active_fits = materialize(_starts(points, n_dims))
    converged_fits = []
    while not converged_fits or not active_fits.isEmpty():
        # If the aggregation reused the join's partitioning, all points of a cohort would have to stay in one task.
        binned_moments = aggregate(
            enable_skew_join(lookup(points, active_fits, ["cohort"], "inner")),
            [
                "cohort",
                "start",
                f"floor(log2({squared_distance(n_dims)} + 1e-3) * {_BINS_PER_DOUBLING}) AS ring",
            ],
            "max(log_determinant) AS log_determinant",
            f"array({', '.join(moment_exprs)}) AS moments",
        )
        bins_per_fit = aggregate(
            binned_moments,
            ["cohort", "start"],
            "max(log_determinant) AS log_determinant",
            "sort_array(collect_list(struct(ring, moments))) AS rings",
        )
        updated_fits = materialize(_map_rows(bins_per_fit, run_c_step, schema))
        converged_fits.append(updated_fits.filter("done").drop("done", "whitening"))
        active_fits = updated_fits.filter("NOT done")
    return first_per_key(
        reduce(DataFrame.union, converged_fits), ["cohort"], "log_determinant, start"
    ).drop("start")


def shrink_to_parents(lineage: DataFrame, fits: DataFrame, n_dims: int) -> DataFrame:
    """Shrink each estimate from ``fit_cohorts`` towards that of its parent cohort.

    Returns (cohort, center, whitening) for each cohort in ``lineage`` (cohort, ancestor, width), where a cohort is its
    own narrowest ancestor. Each estimate is averaged with that of the next wider ancestor, with equal weights at four
    points per dimension. Small cohorts, where an outlier could be masked, therefore rely mostly on their parent and
    large ones on their own data, with no hard size threshold. The root is shrunk towards its empirical covariance.
    """

    def apply_shrinkage(cohort, ancestor_fits) -> tuple:
        fits_from_root = ancestor_fits.as_py()
        center, covariance = (
            np.array(fits_from_root[0][name]) for name in ("center", "plain_covariance")
        )
        for fit in fits_from_root:
            weight = 1 / (1 + (4 * n_dims / fit["n"]) ** 4)
            center += weight * (fit["center"] - center)
            covariance += weight * (fit["covariance"] - covariance)
        return (
            cohort.as_py(),
            center.tolist(),
            _whitening_transform(covariance.reshape(n_dims, n_dims))[0],
        )

    ancestor_chains = aggregate(
        lookup(
            lineage, fits.withColumnRenamed("cohort", "ancestor"), ["ancestor"], "inner"
        ),
        ["cohort"],
        "sort_array(collect_list(struct(width, n, center, covariance, plain_covariance)), false) AS chain",
    )
    return _map_rows(
        ancestor_chains,
        apply_shrinkage,
        "cohort string, center array<double>, whitening array<double>",
    )
