"""Queries for store competition and transit features."""

from pyspark.sql import DataFrame, SparkSession

from cornerlot.operators import competition, enrichment, transit
from cornerlot.operators.cleaning import attach_features
from cornerlot.operators.competition import COMPETITOR_COUNT
from cornerlot.operators.enrichment import COMPETITION_FEATURES
from cornerlot.operators.saturation import estimate_market_saturation
from cornerlot.operators.transit import TRANSIT_DISTANCE
from cornerlot.plans import maintenance, steps
from cornerlot.queries.inputs import STORE_COLUMNS, YEAR_END
from cornerlot.sources.tables import load, table_path
from cornerlot.storage import new_folder_path

RINGS_M = (100, 250, 500, 1000)

# Stores and stops added at or after this timestamp form the week's incremental batch.
REFRESH_FROM = "TIMESTAMP '2024-12-25 00:00:00Z'"


def add_competition_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the competitor count within 500 m and the distance to the nearest stop to each store with coordinates."""
    input_paths = table_path(data_dir, "stores"), table_path(data_dir, "transit_stops")
    enriched = steps.add_competition_features(
        spark, *input_paths, new_folder_path(spark, "competition")
    )
    return enriched.frame.select(*STORE_COLUMNS, *COMPETITION_FEATURES)


def competitor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the other stores within 500 m of each store with coordinates."""
    return competition.count_competitors(_load_store_points(spark, data_dir)).select(
        "store_id", COMPETITOR_COUNT
    )


def stores_with_competitor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stores with their competitor count, which is NULL for those without coordinates."""
    stores = load(spark, data_dir, "stores").select("store_id", "store_name", "city")
    return attach_features(stores, competitor_counts(spark, data_dir), "store_id")


def competitor_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count competitors at several radii to assess sensitivity to the 500 m default."""
    radii = {f"within_{radius}m": radius for radius in RINGS_M}
    return competition.count_competitors(
        _load_store_points(spark, data_dir), radii
    ).select("store_id", *radii)


def competitor_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the ratings and success labels of the competitors within 500 m of each store."""
    return competition.competitor_strength(load(spark, data_dir, "stores"))


def nearest_competitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each store's five nearest competitors, with no distance limit."""
    return competition.nearest_competitors(load(spark, data_dir, "stores"))


def nearest_same_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each chain store's nearest store of the same brand, and count those within 500 m."""
    return competition.nearest_same_brand(load(spark, data_dir, "stores"))


def approx_market_saturation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the competitor count within 5 km, with a radius tolerance of 250 m."""
    return estimate_market_saturation(
        load(spark, data_dir, "stores")
    ).withColumnRenamed("competitors", "competitors_5km")


def transit_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance to the nearest stop for each store with coordinates."""
    distances = transit.with_nearest_transit_distance(
        _load_store_points(spark, data_dir), load(spark, data_dir, "transit_stops")
    )
    return distances.select("store_id", TRANSIT_DISTANCE)


def store_transit_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each store's nearest stop, and count the stops and agencies within walking distance."""
    return transit.compute_transit_access(*_load_stores_and_stops(spark, data_dir))


def approx_nearest_transit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each store's approximate nearest stop, at most 24 m farther than the true nearest."""
    return transit.find_approx_nearest_stop(*_load_stores_and_stops(spark, data_dir))


def competition_at_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both competition features as of each store's listing time, without leaking future data."""
    return enrichment.competition_at_listing(*_load_stores_and_stops(spark, data_dir))


def refresh_competition_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored competition features before and after merging a week's new stores and stops."""
    stores, stops = _load_stores_and_stops(spark, data_dir)
    table = maintenance.get_store_table(spark, new_folder_path(spark, "competition"))
    maintenance.seed_competition(
        table,
        stores.filter(f"listed_at < {REFRESH_FROM}"),
        stops.filter(f"added_at < {REFRESH_FROM}"),
    )
    previous_snapshot = table.read()
    additions = stores.filter(f"listed_at >= {REFRESH_FROM}"), stops.filter(
        f"added_at >= {REFRESH_FROM}"
    )
    maintenance.refresh_competition(table, *additions, stops)
    return _with_previous_features(table.read(), previous_snapshot)


def close_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored competition features before and after applying a week's store closures and stop removals."""
    stores, stops = _load_stores_and_stops(spark, data_dir)

    def load_closed_store_ids(cutoff: str) -> DataFrame:
        return (
            load(spark, data_dir, "store_closures")
            .filter(f"closed_at < {cutoff}")
            .select("store_id")
            .distinct()
        )

    def load_removed_stop_ids(cutoff: str) -> DataFrame:
        return (
            load(spark, data_dir, "stop_removals")
            .filter(f"removed_at < {cutoff}")
            .select("stop_id")
            .distinct()
        )

    stops = stops.join(load_removed_stop_ids(REFRESH_FROM), "stop_id", "anti")
    table = maintenance.get_store_table(spark, new_folder_path(spark, "competition"))
    maintenance.seed_competition(
        table,
        stores.join(load_closed_store_ids(REFRESH_FROM), "store_id", "anti"),
        stops,
    )
    previous_snapshot = table.read()
    removed_stops, active_stops = (
        stops.join(load_removed_stop_ids(YEAR_END), "stop_id", how)
        for how in ("semi", "anti")
    )
    maintenance.close_stores(
        table, load_closed_store_ids(YEAR_END), removed_stops, active_stops
    )
    return _with_previous_features(table.read(), previous_snapshot)


def _with_previous_features(
    features: DataFrame, previous_snapshot: DataFrame
) -> DataFrame:
    previous_features = previous_snapshot.selectExpr(
        "store_id",
        f"{COMPETITOR_COUNT} AS previous_count",
        f"{TRANSIT_DISTANCE} AS previous_distance_m",
    )
    return attach_features(
        features.select("store_id", *COMPETITION_FEATURES),
        previous_features,
        "store_id",
    )


def _load_store_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "stores").select("store_id", "latitude", "longitude")


def _load_stores_and_stops(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "stores"), load(spark, data_dir, "transit_stops")
