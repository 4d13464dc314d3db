"""Tests that large-radius competitor counts limit shuffled rows and miss no stores at block boundaries."""

import numpy as np

from cornerlot.operators.saturation import estimate_market_saturation
from tests.comparing import collect_rows
from tests.made_up import haversine_matrix
from tests.stages import get_shuffle_row_counts


def test_stores_are_not_shuffled_once_per_band_in_search_radius(spark, tight_limits):
    columns = (
        "id AS store_id",
        "49 + id div 40 * 0.006D AS latitude",
        "id % 40 * 0.009D - 0.2 AS longitude",
    )
    stores_df = spark.range(1600).selectExpr(*columns)
    counts_df = estimate_market_saturation(stores_df)
    assert sum(get_shuffle_row_counts(counts_df)) < 8 * 1600
    points = np.array(stores_df.collect())[:, 1:]
    distances_m = haversine_matrix(points, points)
    estimates = np.array(sorted(collect_rows(counts_df)))[:, 1] + 1
    assert (
        ((distances_m <= 4750).sum(axis=1) <= estimates)
        & (estimates <= (distances_m <= 5250).sum(axis=1))
    ).all()
