"""Site similarity: k-means segmentation and nearest-neighbour search for comparable historical sites."""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cornerlot.functions.values import double_literal, null_if_nan
from cornerlot.operators.cleaning import keep_first
from cornerlot.operators.encoding import STANDARD, Encoder
from cornerlot.operators.enrichment import SITE_FEATURES
from cornerlot.operators.nearest import NearestSearch
from cornerlot.operators.spaces import FeatureSpace
from cornerlot.session import run_concurrently
from cornerlot.storage import checkpoint

_SCALING_PLAN = dict.fromkeys(SITE_FEATURES, STANDARD)
_SCALED_COLUMNS = [f"z_{name}" for name in SITE_FEATURES]

Centroids = Sequence[Sequence[float]]


def find_comparable_sites(
    new_sites: DataFrame, historical_sites: DataFrame, k: int = 5
) -> DataFrame:
    """Return the ``k`` nearest historical sites to each new site in scaled feature space.

    Sites with missing features are excluded from both inputs.
    """
    is_complete = " AND ".join(
        f"{null_if_nan(name)} IS NOT NULL" for name in SITE_FEATURES
    )
    new_sites, historical_sites = new_sites.where(is_complete), historical_sites.where(
        is_complete
    )
    space = FeatureSpace(
        {
            name: sigma or 1.0
            for name, (_, sigma) in Encoder.fit(
                historical_sites, _SCALING_PLAN
            ).scales.items()
        }
    )
    candidates = historical_sites.select(
        "site_id", "target_is_successful", *SITE_FEATURES
    )
    targets = space.place(keep_first(candidates, SITE_FEATURES, ["site_id"], k))
    search, probes = run_concurrently(
        new_sites.sparkSession,
        lambda: NearestSearch(checkpoint(targets), space, k, tie_break="site_id"),
        lambda: checkpoint(space.place(new_sites.select("site_id", *SITE_FEATURES))),
    )
    return search.search(probes, ["site_id"]).selectExpr(
        "site_id",
        "rank_no",
        "near_site_id AS comparable_id",
        "distance",
        "near_target_is_successful AS comparable_success",
    )


def segment_sites(
    sites: DataFrame, num_segments: int = 8, num_runs: int = 3
) -> tuple[DataFrame, DataFrame]:
    """Cluster sites with k-means on scaled, mean-imputed features, keeping the best of ``num_runs`` runs.

    Returns each site's ``segment`` and ``distance`` to that segment's mean, and a table of the
    segments with their ``site_count`` and mean, in both scaled and original units.
    """
    encoder = Encoder.fit(sites, _SCALING_PLAN)
    points = checkpoint(
        encoder.encode(sites).selectExpr(
            "site_id", *[f"coalesce({c}, 0D) AS {c}" for c in _SCALED_COLUMNS]
        )
    )
    vectors = points.frame.select(
        array_to_vector(F.array(*_SCALED_COLUMNS)).alias("features")
    )
    centroids, summary = [[0.0] * len(_SCALED_COLUMNS)], []
    if points.rows:
        fit_jobs = [
            partial(
                KMeans(
                    k=num_segments, seed=seed, solver="row", maxIter=100, tol=0.02
                ).fit,
                vectors,
            )
            for seed in range(num_runs)
        ]
        best_model = min(
            run_concurrently(sites.sparkSession, *fit_jobs),
            key=lambda model: model.summary.trainingCost,
        )
        centroids, summary = _reseed_empty_clusters(
            points.frame, best_model.clusterCenters(), num_segments
        )

    means = [row[2:] for row in summary] or centroids
    assignments = points.frame.selectExpr(
        "*", f"{_closest(centroids)} AS segment"
    ).selectExpr(
        "site_id", "segment", f"sqrt({_squared_distances(means)}[segment]) AS distance"
    )
    return assignments, sites.sparkSession.createDataFrame(_describe(summary, encoder))


def _reseed_empty_clusters(
    points: DataFrame, centroids: Centroids, num_clusters: int
) -> tuple[Centroids, list[Row]]:
    """Return centroids with no empty clusters, and each cluster's size and mean.

    K-means may leave clusters empty. Each is reseeded with the point farthest from its nearest centroid,
    until there are ``num_clusters`` clusters or every point is a centroid.
    """
    mean_exprs = [F.expr(f"avg({axis}) AS {axis}") for axis in _SCALED_COLUMNS]
    while True:
        grouped = points.groupBy(F.expr(f"{_closest(centroids)} AS segment"))
        summary = sorted(
            grouped.agg(F.expr("count(*) AS site_count"), *mean_exprs).collect()
        )
        if len(summary) < len(centroids):
            centroids = [centroids[row.segment] for row in summary]
            continue
        if len(centroids) == num_clusters:
            return centroids, summary
        candidates = points.selectExpr(
            *_SCALED_COLUMNS, f"array_min({_squared_distances(centroids)}) AS gap2"
        ).where("gap2 > 1e-18")
        farthest = (
            candidates.orderBy(F.desc("gap2"), *_SCALED_COLUMNS).drop("gap2").first()
        )
        if farthest is None:
            return centroids, summary
        centroids = [*centroids, farthest]


def _describe(summary: Sequence[Row], encoder: Encoder) -> pa.Table:
    columns = {
        "segment": np.array([row.segment for row in summary], dtype=np.int32),
        "site_count": np.array([row.site_count for row in summary], dtype=np.int64),
    }
    for name, axis in zip(SITE_FEATURES, _SCALED_COLUMNS):
        mu, sigma = np.array(encoder.scales[name], dtype=float)
        columns[axis] = np.array([row[axis] for row in summary], dtype=float)
        columns[name] = pa.array(mu + sigma * columns[axis], from_pandas=True)
    return pa.table(columns)


def _squared_distances(centroids: Centroids) -> str:
    exprs = [
        " + ".join(
            f"pow({axis} - {double_literal(coord)}, 2)"
            for axis, coord in zip(_SCALED_COLUMNS, centroid)
        )
        for centroid in centroids
    ]
    return f"array({', '.join(exprs)})"


def _closest(centroids: Centroids) -> str:
    distances = _squared_distances(centroids)
    return f"int(array_position({distances}, array_min({distances}))) - 1"
