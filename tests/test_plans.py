"""Tests for query plan properties that matter at scale: scans, broadcasts, shuffles and Python execution."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from cornerlot.operators.catchments import areas_within_radius
from cornerlot.operators.competition import StoreCounter
from cornerlot.operators.ordering import exact_medians, number_rows
from cornerlot.operators.partitioning import detect_hot_keys, lookup_join
from cornerlot.operators.radius import RadiusSearch
from cornerlot.operators.shapes import with_centroids
from cornerlot.operators.spaces import GLOBE
from cornerlot.operators.spots import UniqueLocations
from cornerlot.queries import competition
from cornerlot.settings import BROADCAST_ROWS
from cornerlot.sources.store_files import parse_store_files
from cornerlot.storage import checkpoint
from tests.comparing import assert_same_rows
from tests.made_up import frame, polygon, rectangle

SQUARE = polygon(rectangle(-123, 49, -122.999, 49.001))


def capture_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_lookup_is_broadcast_only_when_known_to_be_small(spark, capsys):
    df = spark.range(10)
    threshold = BROADCAST_ROWS.default
    plans = [
        capture_plan(lookup_join(df, df, ["id"], lookup_rows=count), capsys)
        for count in (threshold, threshold + 1, None)
    ]
    assert ["Broadcast" in plan for plan in plans] == [True, False, False]


def test_small_site_table_is_broadcast_to_avoid_shuffling_stores(
    spark, tight_limits, capsys
):
    spark.conf.set(BROADCAST_ROWS.key, 100)
    stores = UniqueLocations(
        spark.range(1000).selectExpr("0D AS latitude", "id * 0.002D AS longitude")
    )
    sites = UniqueLocations(
        spark.range(3).selectExpr("0D AS latitude", "id * 1.001D AS longitude")
    )
    counts_df = StoreCounter(stores).around(sites)
    assert "BroadcastHashJoin Inner BuildLeft" in capture_plan(counts_df, capsys)
    assert_same_rows(counts_df, [(0, 0, 3), (0, 1.001, 4), (0, 2.002, 1)])


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_skewed_join_key_is_spread_across_partitions(spark, tight_limits, hot_key):
    skewed_df = spark.range(60_000).selectExpr(
        "id", f"if(id % 3 = 0, {hot_key}, id) AS key"
    )
    joined_df = lookup_join(
        skewed_df, spark.range(60_000).selectExpr("id AS key", "-id AS value"), ["key"]
    )
    partitions = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.expr("count_if(value <=> -key) AS size"))
        .collect()
    )
    assert sum(partition.size for partition in partitions) == 60_000
    assert max(partition.size for partition in partitions) < 15_000


def test_hundreds_of_hot_keys_are_all_salted(spark, tight_limits):
    df = spark.range(30_000).selectExpr("id", "id % 300 AS key")
    assert detect_hot_keys(df, ["key"]).table.filter("_pieces > 1").count() == 300
    joined_df = lookup_join(df, spark.range(300).toDF("key"), ["key"]).withColumn(
        "task", F.spark_partition_id()
    )
    keys_df = joined_df.groupBy("key").agg(
        F.expr("count(DISTINCT task) > 1 AND count(*) = 100 AS is_split")
    )
    assert keys_df.filter("is_split").count() == 300


def test_grid_cell_with_many_areas_is_spread_across_partitions(spark, tight_limits):
    areas_df = spark.range(2000).select(
        F.col("id").alias("area_id"), F.lit(SQUARE).alias("geojson")
    )
    store_df = frame(
        spark, "store_id BIGINT, latitude DOUBLE, longitude DOUBLE", [(1, 49, -123)]
    )
    store_areas_df = areas_within_radius(store_df, areas_df)
    partition_sizes = [
        size
        for _, size in store_areas_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 2000 and max(partition_sizes) < 1000


def test_centroids_and_small_file_parsing_preserve_partitioning(spark, capsys):
    df = spark.range(0, 640, 1, 64).selectExpr(
        "id AS area_id", "id AS file_id", "spark_partition_id() AS origin"
    )
    assert "Exchange" not in capture_plan(
        with_centroids(df.withColumn("geojson", F.lit(SQUARE))), capsys
    )
    records_df = parse_store_files(
        df.withColumn("content", F.lit("latitude,longitude\n1,2\n3,4")), "origin"
    )
    partition_pairs_df = records_df.select("origin", F.spark_partition_id()).distinct()
    assert (records_df.count(), partition_pairs_df.count()) == (1280, 64)


def test_dense_cluster_is_counted_without_materialising_all_pairs(spark):
    locations = UniqueLocations(
        spark.range(22_500).selectExpr(
            "49 + id div 150 * 1e-6 AS latitude", "id % 150 * 1e-6 AS longitude"
        )
    )
    neighbours_df = RadiusSearch(
        locations.on(GLOBE, "weight"), GLOBE, [500], {"weight": "sum"}
    ).neighbours(locations.on(GLOBE), locations.keys)
    row_count, pair_count = neighbours_df.selectExpr(
        "count(*)", "sum(near_weight)"
    ).first()
    assert pair_count == 22_500**2
    assert row_count < 10 * 22_500


def test_exact_medians_for_groups_spanning_range_partitions(spark, tight_limits):
    rng = np.random.default_rng(6)
    groups = {
        "huge": rng.normal(size=2000),
        "ties": rng.integers(0, 4, 501) * 1.0,
        "one": np.ones(1),
    }
    df = frame(
        spark,
        "name STRING, v DOUBLE",
        [(name, v) for name, values in groups.items() for v in [*values, None]],
    )
    assert_same_rows(
        exact_medians(df, ["name"], ["v"]),
        [(name, np.median(values)) for name, values in groups.items()],
        0,
    )


def test_duplicate_rows_get_consecutive_row_numbers(spark):
    numbered = number_rows(
        spark.range(0, 100, 1, 7)
        .filter("id NOT BETWEEN 10 AND 59")
        .selectExpr("'same' AS name")
    )
    assert_same_rows(numbered.frame, [("same", row_number) for row_number in range(50)])


def test_checkpoint_is_reliable_and_uses_configured_directory(spark):
    assert (
        b"ReliableCheckpointRDD" in checkpoint(spark.range(3)).frame.rdd.toDebugString()
    )
    assert (
        spark.conf.get("spark.checkpoint.dir") in spark.sparkContext.getCheckpointDir()
    )
