"""Enrich sites with five features: competitor count, transit distance, income, population density and age mix."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cornerlot.functions.demographics import DEMOGRAPHIC_FEATURES
from cornerlot.functions.values import is_located
from cornerlot.operators.catchments import CATCHMENT_RADIUS_M, Catchments
from cornerlot.operators.cleaning import (
    InputError,
    drop_missing_coordinates,
    forbid_columns,
    nan_to_null,
    require_columns,
)
from cornerlot.operators.competition import (
    COMPETITOR_COUNT,
    StoreCounter,
    count_competitors_as_of,
)
from cornerlot.operators.spaces import CENSUS_PLANE, Plane
from cornerlot.operators.spots import COORDINATES, UniqueLocations
from cornerlot.operators.transit import (
    TRANSIT_DISTANCE,
    NearestStopFinder,
    compute_distances_as_of,
)
from cornerlot.session import run_concurrently

COMPETITION_FEATURES = (COMPETITOR_COUNT, TRANSIT_DISTANCE)

# Features describing a site's surroundings, in the order the models use.
SITE_FEATURES = (
    "median_income",
    "pop_density_sqkm",
    COMPETITOR_COUNT,
    TRANSIT_DISTANCE,
    "pct_age_20_39",
)


def competition_features(stores: DataFrame, stops: DataFrame) -> DataFrame:
    """Add or overwrite the competitor count and transit distance, dropping stores without coordinates.

    Raises:
        InputError: if a coordinate column is missing, or no store or no stop has coordinates.
    """
    require_columns(stores, COORDINATES, "store")
    spark = stores.sparkSession
    stores = nan_to_null(drop_missing_coordinates(stores.drop(*COMPETITION_FEATURES)))
    store_counter, stop_finder = run_concurrently(
        spark,
        lambda: StoreCounter(UniqueLocations(stores)),
        lambda: NearestStopFinder(stops),
    )
    locations = store_counter.spots
    _require_coordinates(locations, stop_finder)
    return locations.attach(
        stores,
        *run_concurrently(
            spark, store_counter.competitors, lambda: stop_finder.distances(locations)
        ),
    )


def competition_at_listing(stores: DataFrame, stops: DataFrame) -> DataFrame:
    """Compute point-in-time competition features per ``store_id`` from the stores and stops known at ``listed_at``."""
    listings = drop_missing_coordinates(stores).selectExpr(
        "store_id", *COORDINATES, "unix_micros(listed_at) AS since"
    )
    locations = UniqueLocations(listings, by=["since"])
    features = run_concurrently(
        stores.sparkSession,
        lambda: count_competitors_as_of(locations),
        lambda: compute_distances_as_of(locations, stops),
    )
    return locations.attach(listings, *features).select(
        "store_id", *COMPETITION_FEATURES
    )


def demographic_features(
    stores: DataFrame,
    areas: DataFrame | Catchments,
    radius_m: int = CATCHMENT_RADIUS_M,
    plane: Plane = CENSUS_PLANE,
) -> DataFrame:
    """Add the three demographic features, which are NULL for stores with no coordinates or no census area in range.

    ``areas`` may be a prebuilt ``Catchments``, in which case its own radius and plane are used.

    Raises:
        InputError: if a coordinate column is missing, or ``stores`` already has one of the feature columns.
    """
    require_columns(stores, COORDINATES, "store")
    forbid_columns(stores, DEMOGRAPHIC_FEATURES, "store")
    stores = nan_to_null(stores)
    locations, catchments = run_concurrently(
        stores.sparkSession,
        lambda: UniqueLocations(stores),
        lambda: (
            areas
            if isinstance(areas, Catchments)
            else Catchments(areas, [radius_m], plane)
        ),
    )
    return locations.attach(stores, catchments.demographics(locations))


class Market:
    """Existing stores, stops and census areas, indexed once and reused to enrich any number of sites."""

    def __init__(self, stores: DataFrame, stops: DataFrame, areas: DataFrame):
        self._stores = drop_missing_coordinates(stores)
        self._counter, self._finder, self._catchments = run_concurrently(
            stores.sparkSession,
            lambda: StoreCounter(UniqueLocations(self._stores)),
            lambda: NearestStopFinder(stops),
            lambda: Catchments(areas),
        )

    def require_stores_and_stops(self) -> None:
        """Raise an ``InputError`` if no store or no stop has coordinates."""
        _require_coordinates(self._counter.spots, self._finder)

    def file_by_place(self) -> None:
        """Persist the tables clustered by location, so that enriching a few sites reads only the files covering them."""
        searches = (self._counter.search, self._finder.search, self._catchments.search)
        run_concurrently(
            self._stores.sparkSession, *[search.file_by_place for search in searches]
        )

    def describe_stores(self) -> DataFrame:
        """Return the market's stores that have coordinates, enriched with the five site features."""
        return self._describe(self._stores, self._counter.spots, own_stores=1)

    def describe_sites(
        self, sites: DataFrame, locations: UniqueLocations | None = None
    ) -> DataFrame:
        """Add the five site features to candidate sites. All features are NULL for sites without coordinates.

        Each site is evaluated independently. Pass ``locations`` to reuse the sites' precomputed unique locations.
        """
        enriched_sites = self._describe(
            sites, locations or UniqueLocations(sites), own_stores=0
        )
        count_expr = f"if({is_located()}, coalesce({COMPETITOR_COUNT}, 0), NULL)"
        return enriched_sites.withColumn(COMPETITOR_COUNT, F.expr(count_expr))

    def _describe(
        self, df: DataFrame, locations: UniqueLocations, own_stores: int
    ) -> DataFrame:
        features = run_concurrently(
            df.sparkSession,
            lambda: self._counter.around(locations, less=own_stores),
            lambda: self._finder.distances(locations),
            lambda: self._catchments.demographics(locations),
        )
        return locations.attach(df, *features)


def _require_coordinates(stores: UniqueLocations, stops: NearestStopFinder) -> None:
    for table_name, count in (("store", stores.count), ("stop", stops.count)):
        if not count:
            raise InputError(f"no {table_name} has both a latitude and a longitude")
