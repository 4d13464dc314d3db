"""Queries that clean, validate and summarise the store and stop tables."""

from pyspark.sql import DataFrame, SparkSession

from cornerlot.functions.demographics import DEMOGRAPHIC_FEATURES
from cornerlot.operators import cleaning, clusters, markets
from cornerlot.operators.ordering import number_rows
from cornerlot.operators.spots import COORDINATES
from cornerlot.operators.survival import compute_survival_curves
from cornerlot.queries.inputs import YEAR_END
from cornerlot.sources.tables import load


def check_store_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the store table for the enrichment jobs and return the result of each check."""
    return cleaning.check_table(
        load(spark, data_dir, "stores"), COORDINATES, DEMOGRAPHIC_FEATURES
    )


def located_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stores that have both latitude and longitude."""
    return cleaning.drop_missing_coordinates(load(spark, data_dir, "stores")).select(
        "store_id", *COORDINATES
    )


def success_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each store's success label from its rating."""
    return cleaning.label_success(load(spark, data_dir, "stores")).select(
        "store_id", "target_is_successful"
    )


def stop_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coordinates of each stop record using the standard column names."""
    return cleaning.nan_to_null(
        cleaning.resolve_coordinates(
            load(spark, data_dir, "transit_stops"), ["stop_id"]
        )
    )


def distinct_stop_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct coordinates of the active stops."""
    return cleaning.distinct_coordinates(
        cleaning.resolve_coordinates(load(spark, data_dir, "transit_stops"))
    )


def number_store_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive row numbers in listing order, to align matrix rows and targets by position."""
    stores = load(spark, data_dir, "stores").select("store_id", "listed_at")
    return number_rows(stores, ["listed_at", "store_id"]).frame.drop("listed_at")


def misplaced_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stores whose coordinates are missing or are outliers for their city."""
    return markets.find_location_outliers(load(spark, data_dir, "stores"))


def resolve_duplicate_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate records of the same business whose coordinates differ slightly."""
    return clusters.find_duplicate_stores(load(spark, data_dir, "stores"))


def dining_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign stores to dining districts of arbitrary shape using density-based clustering."""
    return clusters.cluster_dining_districts(load(spark, data_dir, "stores"))


def transit_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster nearby stops, such as bays, entrances and stops on opposite sides of a street, into transit hubs."""
    return clusters.cluster_transit_hubs(load(spark, data_dir, "transit_stops"))


def neighbourhood_success_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up ratings and success rates by neighbourhood, by city and overall."""
    return markets.success_rollup(load(spark, data_dir, "stores"))


def approx_largest_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which chains account for at least 0.2% of all named stores."""
    return markets.largest_chains(load(spark, data_dir, "stores"))


def store_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute store survival curves per city and overall, stratified by success label."""
    return compute_survival_curves(
        load(spark, data_dir, "stores"),
        load(spark, data_dir, "store_closures"),
        YEAR_END,
    )
