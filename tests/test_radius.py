"""Tests for the shuffle behaviour of distance joins when neither side can be broadcast."""

import pytest
from pyspark.sql import functions as F

from cornerlot.operators.competition import (
    COMPETITOR_COUNT,
    StoreCounter,
    update_counts_for_openings,
    count_competitors,
)
from cornerlot.operators.spaces import GLOBE
from cornerlot.operators.spots import UniqueLocations
from cornerlot.settings import DENSE_CELL_ROWS, HOT_KEY_ROWS
from tests.comparing import assert_same_rows, collect_rows
from tests.made_up import frame
from tests.stages import get_shuffle_row_counts
from tests.test_blocks import (
    STORES_SCHEMA,
    generate_stores_along_road,
    brute_force_competitor_counts,
)


def create_sparse_stores_df(spark):
    for setting in (DENSE_CELL_ROWS, HOT_KEY_ROWS):
        spark.conf.set(setting.key, setting.default)
    columns = (
        "id AS store_id",
        "id div 40 * 0.001D AS latitude",
        "id % 40 * 0.001D AS longitude",
    )
    return spark.range(1200).selectExpr(*columns)


def test_large_probe_side_is_not_replicated_in_shuffle(spark, tight_limits):
    stores_df = create_sparse_stores_df(spark)
    counts_df = StoreCounter(
        UniqueLocations(stores_df.filter("store_id % 5 = 0"))
    ).around(UniqueLocations(stores_df))
    assert max(get_shuffle_row_counts(counts_df)) == 1200


def test_openings_do_not_replicate_existing_stores_in_shuffle(spark, tight_limits):
    stores_df = create_sparse_stores_df(spark)
    changes_df = update_counts_for_openings(
        count_competitors(stores_df.filter("store_id % 5 > 0")),
        stores_df.filter("store_id % 5 = 0"),
    )
    assert max(get_shuffle_row_counts(changes_df)) == 1200
    columns = "store_id", COMPETITOR_COUNT
    assert_same_rows(
        changes_df.select(*columns),
        collect_rows(count_competitors(stores_df).select(*columns)),
    )


def test_stores_are_not_shuffled_once_per_neighbouring_cell(spark, tight_limits):
    counts_df = StoreCounter(
        UniqueLocations(create_sparse_stores_df(spark))
    ).competitors()
    assert max(get_shuffle_row_counts(counts_df)) < 2 * 1200


def test_skewed_block_is_spread_across_partitions(spark, tight_limits):
    locations = UniqueLocations(create_sparse_stores_df(spark))
    spark.conf.set(HOT_KEY_ROWS.key, 50)
    pairs_df = StoreCounter(locations).search.neighbours(
        locations.on(GLOBE), locations.keys
    )
    partition_sizes = [
        size for _, size in pairs_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.6 * sum(partition_sizes)


@pytest.mark.parametrize("hot_key_rows", [5, HOT_KEY_ROWS.default])
def test_counts_are_exact_across_blocks_with_duplicates_and_missing_coordinates(
    spark, tight_limits, hot_key_rows
):
    spark.conf.set(DENSE_CELL_ROWS.key, DENSE_CELL_ROWS.default)
    spark.conf.set(HOT_KEY_ROWS.key, hot_key_rows)
    road_stores = generate_stores_along_road(600)
    valid_stores = [
        *road_stores,
        *road_stores[:20],
        (None, 90.0, 0.0),
        (700, 89.999, 120.0),
        (701, 0.0, 0.0),
        (702, -0.0, -0.0),
    ]
    stores_missing_coords = [(800, None, 1.0), (801, 1.0, float("nan"))]
    stores_df = frame(spark, STORES_SCHEMA, valid_stores + stores_missing_coords)
    locations = UniqueLocations(stores_df)
    counts_df = locations.attach(
        stores_df, StoreCounter(locations).competitors()
    ).select("store_id", COMPETITOR_COUNT)
    expected = [
        (store_id, count)
        for store_id, *_, count in brute_force_competitor_counts(valid_stores)
    ]
    assert_same_rows(counts_df, [*expected, (800, None), (801, None)])
