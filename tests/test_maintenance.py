"""Tests that incremental competition feature updates process only potentially affected stores. All data is synthetic."""

from cornerlot.operators.transit import (
    TRANSIT_DISTANCE,
    with_nearest_transit_distance,
    prefilter_stores_near_stops,
)
from cornerlot.plans import maintenance
from tests.comparing import assert_same_rows, collect_rows
from tests.made_up import frame
from tests.test_blocks import STORES_SCHEMA, generate_stores_along_road

STOPS_SCHEMA = "stop_id BIGINT, latitude DOUBLE, longitude DOUBLE"


def create_seeded_table(spark, table_dir, stores_df, stops_df):
    table = maintenance.get_store_table(spark, str(table_dir))
    maintenance.seed_competition(table, stores_df, stops_df)
    return table


def test_prefilter_excludes_stores_with_closer_stop(spark):
    stores_df = spark.range(100).selectExpr(
        "id AS store_id", "49D AS latitude", "id * 0.001D AS longitude"
    )
    stops_df = stores_df.selectExpr(
        "store_id AS stop_id", "latitude + 0.0002D AS latitude", "longitude"
    )
    nearby_df = prefilter_stores_near_stops(
        with_nearest_transit_distance(stores_df, stops_df),
        stops_df.filter("stop_id IN (20, 70)"),
    )
    assert_same_rows(nearby_df.select("store_id"), [(20,), (70,)])


def test_prefilter_keeps_remote_null_distance_and_duplicate_stores(spark, any_limits):
    rows = [
        (1, 10.0, 10.0, None),
        (None, 20.0, 20.0, 4e6),
        (2, 49.0, 0.0, 0.0),
        (2, 49.0, 0.0, 0.0),
    ]
    stores_df = frame(spark, f"{STORES_SCHEMA}, {TRANSIT_DISTANCE} DOUBLE", rows)
    stops_df = frame(
        spark,
        STOPS_SCHEMA,
        [(1, 49.0, 0.0), (1, 49.0, 0.0), (2, None, 0.0), (3, float("inf"), 0.0)],
    )
    assert_same_rows(prefilter_stores_near_stops(stores_df, stops_df), rows)
    assert prefilter_stores_near_stops(stores_df, stops_df.limit(0)).isEmpty()


def test_seeding_evaluates_stores_once(spark, tmp_path):
    row_counter = spark.sparkContext.accumulator(0)
    stores_rdd = spark.sparkContext.parallelize(generate_stores_along_road(30), 2).map(
        lambda store: row_counter.add(1) or store
    )
    create_seeded_table(
        spark,
        tmp_path,
        spark.createDataFrame(stores_rdd, STORES_SCHEMA),
        frame(spark, STOPS_SCHEMA, generate_stores_along_road(3)),
    )
    assert row_counter.value == 30


def test_closures_with_duplicate_unknown_and_null_ids_match_full_rebuild(
    spark, tmp_path
):
    stores_df = frame(
        spark, STORES_SCHEMA, generate_stores_along_road(200) + [(200, None, 0.0)]
    )
    stops_df = frame(spark, STOPS_SCHEMA, generate_stores_along_road(40))
    closures_df = frame(
        spark, "store_id BIGINT", [(3,), (3,), (150,), (200,), (999,), (None,)]
    )
    removed_stops_df = stops_df.filter("stop_id % 4 = 0")
    remaining_stops_df = stops_df.filter("stop_id % 4 > 0")
    updated_table = create_seeded_table(
        spark, tmp_path / "updated", stores_df, stops_df
    )
    maintenance.close_stores(
        updated_table,
        closures_df,
        removed_stops_df.union(removed_stops_df),
        remaining_stops_df,
    )
    rebuilt_table = create_seeded_table(
        spark,
        tmp_path / "rebuilt",
        stores_df.filter("store_id NOT IN (3, 150)"),
        remaining_stops_df,
    )
    assert_same_rows(updated_table.read(), collect_rows(rebuilt_table.read()))
