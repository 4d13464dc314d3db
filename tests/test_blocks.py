"""Check that competitor counts need one shuffle and are exact across block boundaries. All stores are synthetic."""

import numpy as np

from cornerlot.functions.geodesy import EARTH_RADIUS_M
from cornerlot.operators.competition import (
    COMPETITOR_COUNT,
    update_counts_for_openings,
    count_competitors,
    filter_near_new_stores,
)
from cornerlot.settings import BROADCAST_ROWS, DENSE_CELL_ROWS
from tests.comparing import assert_same_rows
from tests.made_up import frame
from tests.stages import get_shuffle_row_counts

STORES_SCHEMA = "store_id BIGINT, latitude DOUBLE, longitude DOUBLE"
COMPETITOR_COUNTS_SCHEMA = f"{STORES_SCHEMA}, {COMPETITOR_COUNT} BIGINT"


def generate_stores_along_road(count):
    """Generate stores along a 65 km road that crosses the antimeridian and several blocks."""
    rng = np.random.default_rng(3)
    offsets = rng.uniform(-0.25, 0.25, count)
    latitudes = offsets - 49 + rng.normal(0, 0.001, count)
    longitudes = offsets % 360 - 180
    return list(zip(range(count), latitudes.tolist(), longitudes.tolist()))


def brute_force_competitor_counts(stores):
    lat, lon = np.radians([store[1:] for store in stores]).T
    lon_term = (
        np.outer(np.cos(lat), np.cos(lat)) * np.sin((lon[:, None] - lon) / 2) ** 2
    )
    distances_m = (
        2
        * EARTH_RADIUS_M
        * np.arcsin(np.sqrt(np.sin((lat[:, None] - lat) / 2) ** 2 + lon_term))
    )
    return [
        (*store, int(count) - 1)
        for store, count in zip(stores, (distances_m <= 500).sum(axis=1))
    ]


def test_stores_are_shuffled_about_once_without_broadcast(spark, tight_limits):
    spark.conf.set(DENSE_CELL_ROWS.key, DENSE_CELL_ROWS.default)
    stores = generate_stores_along_road(900)
    before = brute_force_competitor_counts(stores[:800])
    after = brute_force_competitor_counts(stores)
    counts_df = count_competitors(frame(spark, STORES_SCHEMA, stores))
    updates_df = update_counts_for_openings(
        frame(spark, COMPETITOR_COUNTS_SCHEMA, before),
        frame(spark, STORES_SCHEMA, stores[800:]),
    )
    for result, expected in (
        (counts_df, after),
        (updates_df, sorted(set(after) - set(before))),
    ):
        assert len(stores) < sum(get_shuffle_row_counts(result)) < 1.3 * len(stores)
        assert_same_rows(result, expected)


def test_counts_are_exact_across_dense_and_sparse_block_boundaries(spark, tight_limits):
    spark.conf.set(DENSE_CELL_ROWS.key, 50)
    road_stores = generate_stores_along_road(600)
    colocated_stores = [(1000 + i, *road_stores[0][1:]) for i in range(80)]
    existing_stores = road_stores[:400] + colocated_stores[:60]
    new_stores = road_stores[400:] + colocated_stores[60:] + road_stores[-5:]
    before = brute_force_competitor_counts(existing_stores)
    after = brute_force_competitor_counts(existing_stores + new_stores)
    assert_same_rows(
        count_competitors(frame(spark, STORES_SCHEMA, existing_stores + new_stores)),
        after,
    )
    updates_df = update_counts_for_openings(
        frame(spark, COMPETITOR_COUNTS_SCHEMA, before),
        frame(spark, STORES_SCHEMA, new_stores),
    )
    assert_same_rows(updates_df, [store for store in after if store not in before])


def test_proximity_filter_avoids_shuffle_when_cells_exceed_broadcast_limit(
    spark, tight_limits
):
    spark.conf.set(BROADCAST_ROWS.key, 20)
    stores_df = spark.range(100).selectExpr(
        "id AS store_id", "-10D AS latitude", "(id - 50) * 0.02D AS longitude"
    )
    nearby_df = filter_near_new_stores(
        stores_df, stores_df.filter("store_id % 2 = 0")
    ).select("store_id")
    assert get_shuffle_row_counts(nearby_df) == []
    assert_same_rows(nearby_df, [(store_id,) for store_id in range(0, 100, 2)])
