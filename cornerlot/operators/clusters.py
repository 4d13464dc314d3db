"""Distance-based clustering for dining districts, duplicate store detection and transit hubs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cornerlot.functions.values import normalise_brand
from cornerlot.operators.cleaning import store_points
from cornerlot.operators.components import cluster_by_distance
from cornerlot.operators.partitioning import lookup_join
from cornerlot.operators.radius import RadiusSearch
from cornerlot.operators.spaces import GLOBE
from cornerlot.operators.spots import UniqueLocations
from cornerlot.operators.transit import filter_located_stops
from cornerlot.storage import Checkpoint, checkpoint


def cluster_dining_districts(
    stores: DataFrame, radius_m: float = 100, min_stores: int = 5
) -> DataFrame:
    """Run DBSCAN on stores with coordinates and return ``store_id``, ``kind`` and ``district_id``.

    A ``core`` store has at least ``min_stores`` within the radius, including itself. Connected core stores
    form a district, identified by its minimum core store ID. An ``edge`` store (border point) is assigned
    the lowest district ID within the radius. All other stores are labelled ``alone`` (noise).
    """
    stores = store_points(stores)
    locations = UniqueLocations(stores, id="min(store_id)")
    density_search = RadiusSearch(
        locations.on(GLOBE, "weight"),
        GLOBE,
        [radius_m],
        {"weight": "sum"},
        enough=min_stores,
    )
    is_core = f"weight >= {min_stores}"
    neighbour_counts = checkpoint(
        density_search.totals(locations.on(GLOBE, "id"), [*locations.keys, "id"]),
        cores=f"count_if({is_core})",
    )
    core_points = Checkpoint(
        GLOBE.place(neighbour_counts.frame.filter(is_core)),
        neighbour_counts.measured["cores"],
    )
    non_core_points = Checkpoint(
        GLOBE.place(neighbour_counts.frame.filter(f"NOT {is_core}")),
        neighbour_counts.rows - core_points.rows,
    )

    core_clusters = cluster_by_distance(
        core_points, radius_m, may_crowd=density_search.has_crowds
    )
    core_labels = checkpoint(
        core_clusters.selectExpr(*locations.keys, "group_id AS district_id")
    )
    border_search = RadiusSearch(
        core_labels.map(GLOBE.place),
        GLOBE,
        [radius_m],
        {"district_id": "min"},
        may_crowd=density_search.has_crowds,
    )
    border_labels = border_search.totals(non_core_points, locations.keys)
    members = core_labels.frame.selectExpr("*", "'core' AS kind").union(
        border_labels.selectExpr("*", "'edge' AS kind")
    )
    return locations.attach(stores, members).selectExpr(
        "store_id", "coalesce(kind, 'alone') AS kind", "district_id"
    )


def find_duplicate_stores(stores: DataFrame, radius_m: float = 50) -> DataFrame:
    """Map each ``store_id`` to a ``business_id`` and that business's record count, ``entries``.

    Records match if they share a name and are within ``radius_m`` of each other, and matches are transitive.
    Names are trimmed and lowercased for comparison. Records without a name or coordinates never match.
    """
    branded_stores = stores.selectExpr(
        "store_id", "latitude", "longitude", f"{normalise_brand('store_name')} AS brand"
    )
    locations = UniqueLocations(branded_stores, by=["brand"], id="min(store_id)")
    clusters = checkpoint(
        cluster_by_distance(
            locations.on(GLOBE, "id", "weight"), radius_m, same=["brand"]
        )
    ).frame
    cluster_sizes = checkpoint(
        clusters.groupBy("group_id")
        .agg(F.expr("sum(weight) AS entries"))
        .filter("entries > 1")
    )
    duplicates = lookup_join(
        clusters,
        cluster_sizes.frame,
        ["group_id"],
        "inner",
        lookup_rows=cluster_sizes.rows,
    )
    return locations.attach(
        branded_stores, duplicates.select(*locations.keys, "group_id", "entries")
    ).selectExpr(
        "store_id",
        "coalesce(group_id, store_id) AS business_id",
        "coalesce(entries, 1) AS entries",
    )


def cluster_transit_hubs(stops: DataFrame, radius_m: float = 75) -> DataFrame:
    """Cluster nearby stops into hubs and return one row per hub with its stop and agency counts.

    Each hub takes its ID and coordinates from the stop with the lowest ID.
    """
    stops = checkpoint(
        filter_located_stops(stops, "stop_id", "agency").distinct()
    ).frame
    locations = UniqueLocations(stops, id="min(stop_id)")
    hubs = cluster_by_distance(locations.on(GLOBE, "id"), radius_m).selectExpr(
        *locations.keys, "group_id AS hub_id"
    )
    agency_stats = (
        locations.attach(stops, hubs)
        .groupBy("hub_id", "agency")
        .agg(
            *[
                F.expr(f"max(if(stop_id = hub_id, {axis}, NULL)) AS {axis}")
                for axis in locations.keys
            ],
            F.expr("count(*) AS stops"),
        )
    )
    return agency_stats.groupBy("hub_id").agg(
        *[F.expr(f"max({axis}) AS {axis}") for axis in locations.keys],
        F.expr("sum(stops) AS stop_count"),
        F.expr("count(*) AS agency_count"),
    )
