"""Incremental maintenance of stored tables. Each job is idempotent and writes only changed rows."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cornerlot.operators.cleaning import (
    drop_missing_coordinates,
    keep_first,
    label_success,
    nan_to_null,
    store_points,
)
from cornerlot.operators.competition import (
    COMPETITOR_COUNT,
    StoreCounter,
    update_counts_for_openings,
    update_counts_for_closures,
    filter_near_new_stores,
)
from cornerlot.operators.listings import add_neighbourhood
from cornerlot.operators.partitioning import NO_SALTS, lookup_join
from cornerlot.operators.spaces import REGION
from cornerlot.operators.spots import COORDINATES, UniqueLocations
from cornerlot.operators.transit import (
    TRANSIT_DISTANCE,
    NearestStopFinder,
    prefilter_stores_near_stops,
)
from cornerlot.session import run_concurrently
from cornerlot.sources.keyed_table import KeyedTable
from cornerlot.storage import Checkpoint, checkpoint

# Columns that a new crawl may update for an existing location.
_CRAWLED_COLUMNS = ("store_name", "target_rating", "neighbourhood_name")
_STORE_COLUMNS = (
    "store_id",
    "store_name",
    "city",
    *COORDINATES,
    "target_rating",
    "target_is_successful",
    "neighbourhood_name",
)


def get_location_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return a table keyed by coordinates, with one store per location."""
    return KeyedTable(spark, folder, COORDINATES, part=REGION)


def get_store_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return a table keyed by ``store_id``. A store's coordinates must never change."""
    return KeyedTable(spark, folder, ["store_id"], part=REGION)


def seed_location_table(table: KeyedTable, stores: DataFrame) -> None:
    """Seed a location table with the lowest-id store at each location, skipping stores without coordinates."""
    deduplicated = keep_first(
        drop_missing_coordinates(stores).select(*_STORE_COLUMNS),
        COORDINATES,
        ["store_id"],
    )
    table.upsert(label_success(nan_to_null(deduplicated)))


def merge_crawl(table: KeyedTable, listings: DataFrame) -> DataFrame:
    """Upsert ``listings`` (one per location) into a location table and return all rows with their ``outcome``.

    Existing locations keep their id and city and are updated with the crawl's non-null values.
    New locations are inserted with a NULL id.
    """
    crawl = drop_missing_coordinates(listings).selectExpr(
        *COORDINATES, "struct(*) AS new"
    )
    joined = (
        table.read()
        .selectExpr(*COORDINATES, "struct(*) AS old")
        .join(crawl, list(COORDINATES), "full")
    )
    is_changed = " OR ".join(
        f"NOT coalesce(new.{name}, old.{name}) <=> old.{name}"
        for name in _CRAWLED_COLUMNS
    )
    merged = joined.selectExpr(
        "old.store_id",
        "coalesce(old.city, new.city) AS city",
        *COORDINATES,
        *[f"coalesce(new.{name}, old.{name}) AS {name}" for name in _CRAWLED_COLUMNS],
        f"CASE WHEN old IS NULL THEN 'inserted' WHEN {is_changed} THEN 'updated' ELSE 'unchanged' END AS outcome",
    )
    result = checkpoint(
        label_success(merged).select(*_STORE_COLUMNS, "outcome"),
        changes="count_if(outcome != 'unchanged')",
    )
    if result.measured["changes"]:
        table.upsert(result.frame.filter("outcome != 'unchanged'").drop("outcome"))
    return result.frame


def backfill_neighbourhoods(
    table: KeyedTable, geocoder_results: DataFrame
) -> DataFrame:
    """Backfill a store table's missing neighbourhoods from ``geocoder_results`` and return each name with its origin.

    The origin is ``kept``, the address key that supplied the name, or ``none``.
    """
    stores = table.read()
    missing = stores.filter("nullif(neighbourhood_name, '') IS NULL").withColumnRenamed(
        "neighbourhood_name", "_blank"
    )
    is_changed = "NOT neighbourhood_name <=> _blank"
    backfilled = checkpoint(
        add_neighbourhood(missing, geocoder_results), changes=f"count_if({is_changed})"
    )
    if backfilled.measured["changes"]:
        table.upsert(backfilled.frame.filter(is_changed).select(*stores.columns))
    populated = stores.filter("neighbourhood_name != ''").selectExpr(
        "store_id", "neighbourhood_name", "'kept' AS origin"
    )
    return populated.union(
        backfilled.frame.selectExpr(
            "store_id", "neighbourhood_name", "coalesce(origin, 'none')"
        )
    )


def seed_competition(table: KeyedTable, stores: DataFrame, stops: DataFrame) -> None:
    """Seed a store table with the location and competition features of every store that has coordinates."""
    spark = stores.sparkSession
    # The stores are used twice, so checkpoint them to avoid recomputing upstream joins.
    stores = checkpoint(store_points(stores)).frame
    counter, finder = run_concurrently(
        spark,
        lambda: StoreCounter(UniqueLocations(stores)),
        lambda: NearestStopFinder(stops),
    )
    features = run_concurrently(
        spark, counter.competitors, lambda: finder.distances(counter.spots)
    )
    table.upsert(counter.spots.attach(stores, *features))


def refresh_competition(
    table: KeyedTable, new_stores: DataFrame, new_stops: DataFrame, all_stops: DataFrame
) -> int:
    """Incrementally update seeded competition features and return the number of rows written.

    Competitor counts are recomputed only around new stores. An existing store's transit distance is
    recomputed only if a new stop could be its nearest. The result matches a full rebuild.
    """
    existing = table.read()
    added_stores = checkpoint(
        store_points(new_stores).join(existing, "store_id", "anti")
    ).frame
    changes = _compute_changed_features(
        lambda: update_counts_for_openings(
            filter_near_new_stores(existing, added_stores), added_stores
        ),
        lambda: prefilter_stores_near_stops(existing, new_stops).unionByName(
            added_stores, allowMissingColumns=True
        ),
        all_stops,
        growing=True,
    )
    if changes.rows:
        table.upsert(changes.frame)
    return changes.rows


def close_stores(
    table: KeyedTable,
    closures: DataFrame,
    removed_stops: DataFrame,
    active_stops: DataFrame,
) -> int:
    """Apply ``closures`` (deleted by ``store_id``) and ``removed_stops`` to seeded competition features.

    Features are recomputed only for neighbouring stores, and unknown ids are ignored. Returns the
    number of rows deleted or written. The result matches a full rebuild.
    """
    existing = table.read()
    # The closure history may span years, so shuffle only the table's ids to find the new closures.
    closed_ids = checkpoint(
        existing.select("store_id").join(
            closures.select("store_id").distinct(), "store_id", "semi"
        )
    )
    closed = checkpoint(
        lookup_join(
            existing,
            closed_ids.frame,
            ["store_id"],
            "semi",
            lookup_rows=closed_ids.rows,
            salts=NO_SALTS,
        )
    )
    remaining = lookup_join(
        existing,
        closed.frame,
        ["store_id"],
        "anti",
        lookup_rows=closed.rows,
        salts=NO_SALTS,
    )
    changes = _compute_changed_features(
        lambda: update_counts_for_closures(
            filter_near_new_stores(remaining, closed.frame), closed.frame
        ),
        lambda: prefilter_stores_near_stops(remaining, removed_stops),
        active_stops,
        growing=False,
    )
    if changes.rows or closed.rows:
        table.upsert(changes.frame, deleted=closed.frame)
    return changes.rows + closed.rows


def _compute_changed_features(
    get_count_updates: Callable[[], DataFrame],
    get_stores_to_measure: Callable[[], DataFrame],
    stops: DataFrame,
    growing: bool,
) -> Checkpoint:
    """Merge competitor count updates and changed distances to ``stops`` into one full row per affected store."""

    def prepare_stores_and_locations() -> tuple[DataFrame, UniqueLocations]:
        stores = checkpoint(
            get_stores_to_measure().withColumnRenamed(TRANSIT_DISTANCE, "so_far")
        ).frame
        return stores, UniqueLocations(stores)

    def get_distance_updates() -> DataFrame:
        (stores, locations), finder = run_concurrently(
            stops.sparkSession,
            prepare_stores_and_locations,
            lambda: NearestStopFinder(stops),
        )
        return (
            locations.attach(stores, finder.distances(locations))
            .filter(f"NOT {TRANSIT_DISTANCE} <=> so_far")
            .drop("so_far")
        )

    # A store in both inputs has one updated feature in each. Changes are monotonic, so min/max picks the new value.
    updates = DataFrame.unionByName(
        *run_concurrently(stops.sparkSession, get_count_updates, get_distance_updates)
    )
    count_agg, distance_agg = (F.max, F.min) if growing else (F.min, F.max)
    features = count_agg(COMPETITOR_COUNT).alias(COMPETITOR_COUNT), distance_agg(
        TRANSIT_DISTANCE
    ).alias(TRANSIT_DISTANCE)
    return checkpoint(updates.groupBy("store_id", *COORDINATES).agg(*features))
