"""Tests that nearest-neighbour search limits shuffled data and ranks in bounded partitions. All stores are synthetic."""

import math

from pyspark.sql import functions as F

from cornerlot.functions.geodesy import EARTH_RADIUS_M
from cornerlot.operators.competition import nearest_same_brand
from cornerlot.operators.nearest import NearestSearch
from cornerlot.operators.spaces import GLOBE
from cornerlot.operators.spots import UniqueLocations
from cornerlot.settings import TASK_ROWS
from tests.comparing import assert_same_rows
from tests.made_up import frame
from tests.stages import get_shuffle_columns

NAMED_STORES_SCHEMA = (
    "store_id BIGINT, store_name STRING, latitude DOUBLE, longitude DOUBLE"
)
METRES_PER_DEGREE = math.radians(EARTH_RADIUS_M)


def test_partition_count_scales_with_result_size(spark, tight_limits):
    spark.conf.set(TASK_ROWS.key, 300)
    locations = UniqueLocations(
        spark.range(1600).selectExpr("sin(id) AS latitude", "cos(id * id) AS longitude")
    )
    neighbours_df = NearestSearch(locations.on(GLOBE), GLOBE, 6).search(
        locations.on(GLOBE), locations.keys
    )
    partition_sizes = [
        size
        for _, size in neighbours_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 6 * 1600 and max(partition_sizes) < 2 * 300


def test_nearest_same_brand_avoids_shuffling_axes_or_regrouping_results(
    spark, tight_limits
):
    stores_df = frame(
        spark,
        NAMED_STORES_SCHEMA,
        [(i, f"chain {i % 3}", 0.0, i / 10) for i in range(24)],
    )
    shuffle_columns = get_shuffle_columns(nearest_same_brand(stores_df))
    assert not set.union(*shuffle_columns) & {*GLOBE.axes, "group_no", "_probe"}
    # "buf" is Spark's name for the partial buffer of a list aggregation.
    assert not any("buf" in columns for columns in shuffle_columns)


def test_nearest_same_brand_handles_duplicates_and_missing_names_or_coordinates(
    spark, any_limits
):
    stores = [
        (1, "Bean", 0.0, 0.0),
        (2, " bean ", -0.0, 0.0),
        (3, "BEAN", 0.0, 0.001),
        (4, "Bean", 0.0, 2.0),
        (5, "Bean", None, 0.0),
        (6, None, 0.0, 0.0),
        (7, None, 0.0, 0.0),
        (8, " ", 0.0, 0.0),
        (9, "Solo", 0.0, 0.0),
        (10, "Twice", 0.0, 5.0),
        (10, "Twice", 0.0, 8.0),
        (11, "Twice", 0.0, 6.0),
    ]
    expected = [
        (1, "bean", 2, 0.0, 2),
        (2, "bean", 1, 0.0, 2),
        (3, "bean", 1, 0.001 * METRES_PER_DEGREE, 2),
        (4, "bean", 3, 1.999 * METRES_PER_DEGREE, 0),
        (10, "twice", 11, METRES_PER_DEGREE, 0),
        (10, "twice", 11, 2 * METRES_PER_DEGREE, 0),
        (11, "twice", 10, METRES_PER_DEGREE, 0),
    ]
    assert_same_rows(
        nearest_same_brand(frame(spark, NAMED_STORES_SCHEMA, stores)), expected
    )
    assert nearest_same_brand(
        frame(spark, NAMED_STORES_SCHEMA, stores).limit(0)
    ).isEmpty()
