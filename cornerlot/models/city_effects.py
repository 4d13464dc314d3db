"""Per-city linear regression of the rating on site features."""

from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cornerlot.functions.values import null_if_nan
from cornerlot.operators.encoding import STANDARD, Encoder
from cornerlot.operators.enrichment import SITE_FEATURES

# Features are treated as collinear if their correlation matrix has an eigenvalue below this threshold.
_MIN_EIGENVALUE = 1e-11


def rating_coefficients(
    sites: DataFrame, features: Sequence[str] = SITE_FEATURES, min_sites: int = 30
) -> DataFrame:
    """Return least-squares coefficients for the rating, per city and overall (NULL city).

    Sites with missing values are excluded. Features are standardised globally so cities are comparable.
    Spark aggregates each city to one row of means and covariances, leaving a small linear system per row.
    Cities with too few sites or without a unique solution are omitted.
    """
    complete = sites.filter(
        " AND ".join(
            f"{null_if_nan(name)} IS NOT NULL" for name in (*features, "target_rating")
        )
    )
    scaled = Encoder.fit(complete, dict.fromkeys(features, STANDARD)).encode(complete)
    columns = [*[f"z_{name}" for name in features], "target_rating"]
    covariance_exprs = [
        f"covar_pop({a}, {b})" for a, b in combinations_with_replacement(columns, 2)
    ]
    moments = scaled.rollup("city").agg(
        F.expr("count(*) AS site_count"),
        F.expr(
            f"{' AND '.join(f'min({name}) < max({name})' for name in columns[:-1])} AS all_vary"
        ),
        F.expr(f"array({', '.join(f'avg({name})' for name in columns)}) AS means"),
        F.expr(f"array({', '.join(covariance_exprs)}) AS covariances"),
    )
    terms = [*features, "intercept"]

    def solve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            means, packed_cov = (
                batch[name].flatten().to_numpy().reshape(len(batch), -1)
                for name in ("means", "covariances")
            )
            solved_idx, coefficients = _least_squares(means, packed_cov)
            groups = batch.take(solved_idx.repeat(len(terms)))
            yield pa.record_batch(
                {
                    "city": groups["city"],
                    "term": pa.array(terms * len(solved_idx), pa.string()),
                    "coefficient": coefficients.ravel(),
                    "site_count": groups["site_count"],
                }
            )

    solvable = moments.filter(f"site_count >= {min_sites} AND all_vary")
    return solvable.mapInArrow(
        solve_batches, "city STRING, term STRING, coefficient DOUBLE, site_count BIGINT"
    )


def _least_squares(
    means: np.ndarray, packed_cov: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of groups with a unique solution, and their slopes and intercepts.

    ``packed_cov`` holds the upper triangle of each covariance matrix. The last variable is the target.
    """
    num_vars = means.shape[1]
    upper = np.triu_indices(num_vars)
    covariance = np.empty((len(means), num_vars, num_vars))
    covariance[:, upper[0], upper[1]] = covariance[:, upper[1], upper[0]] = packed_cov
    feature_cov = covariance[:, :-1, :-1]
    stddev = np.sqrt(np.diagonal(feature_cov, axis1=1, axis2=2))
    correlation = feature_cov / stddev[:, :, None] / stddev[:, None, :]
    solved_idx = np.flatnonzero(np.linalg.eigvalsh(correlation)[:, 0] > _MIN_EIGENVALUE)
    slopes = np.linalg.solve(feature_cov[solved_idx], covariance[solved_idx, :-1, -1:])[
        :, :, 0
    ]
    intercept = means[solved_idx, -1] - (slopes * means[solved_idx, :-1]).sum(axis=1)
    return solved_idx, np.column_stack([slopes, intercept])
