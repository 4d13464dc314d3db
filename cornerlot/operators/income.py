"""Impute suppressed census incomes by breadth-first propagation from adjacent areas."""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cornerlot.functions import geometry
from cornerlot.operators.partitioning import (
    NO_SALTS,
    detect_hot_keys,
    lookup_join,
    many_to_many_join,
    ensure_parallelism,
)
from cornerlot.storage import Checkpoint, checkpoint

# A vertex shared by more areas than this is a hub. Areas on a hub are never joined pairwise.
_HUB_AREA_THRESHOLD = 16

# Every this many layers, compact them into one checkpoint and prune their areas from the adjacency pairs.
_LAYERS_PER_SWEEP = 8


def fill_suppressed_income(areas: DataFrame) -> DataFrame:
    """Return ``median_income`` per ``area_id`` and the ``fill_round`` that imputed it (0 if published).

    Areas are adjacent if they share a vertex. In each layer, an area with no income gets the mean
    of its neighbours' known incomes. Unreachable areas stay NULL. In a breadth-first search, a layer
    borders only the previous and next layers, so each iteration needs just the last two.
    """
    adjacency = _Adjacency(areas)
    last_two_layers = [adjacency.published]
    recent_layers = []
    compacted_layers = []
    for layer_no in count(1):
        means = (
            adjacency.offers(last_two_layers[-1])
            .groupBy("area_id")
            .agg(F.expr("sum(total) / sum(areas) AS income"))
        )
        visited = Checkpoint.union(last_two_layers)
        unvisited = lookup_join(
            means,
            visited.frame,
            ["area_id"],
            "anti",
            lookup_rows=visited.rows,
            salts=NO_SALTS,
        )
        layer = checkpoint(unvisited)
        last_two_layers = [last_two_layers[-1], layer]
        recent_layers.append(layer.frame.selectExpr("*", f"{layer_no} AS layer_no"))
        if not layer.rows:
            break
        if len(recent_layers) == _LAYERS_PER_SWEEP:
            compacted = checkpoint(
                reduce(DataFrame.union, recent_layers).hint("rebalance")
            )
            adjacency.settle(compacted)
            recent_layers = []
            compacted_layers = [*compacted_layers, compacted.frame]
    return areas.join(
        reduce(DataFrame.union, [*compacted_layers, *recent_layers]), "area_id", "left"
    ).selectExpr(
        "area_id",
        "coalesce(median_income, income) AS median_income",
        "if(median_income IS NULL, layer_no, 0) AS fill_round",
    )


class _Adjacency:
    """Adjacency graph for areas with no income. ``published`` holds their neighbours with a published income.

    Neighbours that share a non-hub vertex are stored as pairs. Areas on the same set of hubs, such as
    duplicate geometries, form an equivalence class, and adjacency is tracked between classes. For its
    highest-degree hub, a class skips pairing and uses the aggregate of all areas on that hub.
    """

    def __init__(self, areas: DataFrame):
        area_vertices = checkpoint(
            _shared_vertices(areas),
            published="count(income)",
            on_hubs="count_if(size(hubs) > 0)",
        )
        self.published = Checkpoint(
            area_vertices.frame.select("area_id", "income").dropna(),
            area_vertices.measured["published"],
        )

        non_hub_vertices = area_vertices.frame.selectExpr(
            "area_id", "income", "hubs", "explode(others) AS vertex"
        )
        neighbours = non_hub_vertices.selectExpr(
            "area_id AS near_id", "hubs AS near_hubs", "vertex"
        )
        pairs = (
            non_hub_vertices.filter("income IS NULL")
            .join(neighbours, "vertex")
            .filter("NOT arrays_overlap(hubs, near_hubs)")
        )
        self._pairs = checkpoint(pairs.select("area_id", "near_id").distinct()).frame

        self._on_hubs = area_vertices.frame.filter("size(hubs) > 0")
        self._class_pairs = (
            _class_pairs(self._on_hubs) if area_vertices.measured["on_hubs"] else None
        )
        self._class_salts = (
            detect_hot_keys(self._class_pairs, ["near_hubs"])
            if area_vertices.measured["on_hubs"]
            else NO_SALTS
        )

    def settle(self, imputed: Checkpoint) -> None:
        """Prune the adjacency pairs of already imputed areas so that later layers scan less data."""
        pending_pairs = lookup_join(
            self._pairs,
            imputed.frame,
            ["area_id"],
            "anti",
            lookup_rows=imputed.rows,
            salts=NO_SALTS,
        )
        self._pairs = checkpoint(pending_pairs).frame

    def offers(self, frontier: Checkpoint) -> DataFrame:
        """Return partial sums ``(area_id, total, areas)`` for suppressed areas, counting each ``frontier`` neighbour once."""
        neighbours = frontier.frame.selectExpr(
            "area_id AS near_id", "income AS total", "1L AS areas"
        )
        direct_contributions = lookup_join(
            self._pairs, neighbours, ["near_id"], "inner", lookup_rows=frontier.rows
        ).drop("near_id")
        if self._class_pairs is None:
            return direct_contributions

        sum_exprs = F.expr("sum(total) AS total"), F.expr("sum(areas) AS areas")
        class_members = self._on_hubs.selectExpr(
            "area_id AS near_id", "hubs AS near_hubs"
        )
        class_totals = (
            class_members.join(neighbours, "near_id")
            .groupBy("near_hubs")
            .agg(*sum_exprs)
        )
        exploded_totals = class_totals.selectExpr(
            "explode(near_hubs) AS vertex", "total", "areas"
        )
        source_totals = class_totals.union(
            exploded_totals.groupBy(
                F.expr(f"{_hub_class_id('vertex')} AS near_hubs")
            ).agg(*sum_exprs)
        )
        class_contributions = lookup_join(
            self._class_pairs,
            source_totals,
            ["near_hubs"],
            "inner",
            salts=self._class_salts,
        )
        neighbour_totals = checkpoint(
            class_contributions.groupBy("hubs").agg(*sum_exprs)
        )
        suppressed = self._on_hubs.filter("income IS NULL")
        hub_contributions = lookup_join(
            suppressed,
            neighbour_totals.frame,
            ["hubs"],
            "inner",
            lookup_rows=neighbour_totals.rows,
        )
        return direct_contributions.union(
            hub_contributions.select(*direct_contributions.columns)
        )


def _hub_class_id(vertex: str) -> str:
    """Return SQL for a synthetic class ID covering a whole hub. Vertex IDs are non-negative, so it cannot collide."""
    return f"array(-1 - {vertex})"


def _class_pairs(hub_areas: DataFrame) -> DataFrame:
    """Pair each class (``hubs``) with its highest-degree hub and its remaining adjacent classes (``near_hubs``)."""
    classes = checkpoint(
        hub_areas.select("hubs")
        .distinct()
        .selectExpr("hubs", "explode(hubs) AS vertex")
    ).frame
    secondary_hubs = classes.filter("vertex != hubs[0]")
    neighbours = classes.withColumnRenamed("hubs", "near_hubs")
    salts = detect_hot_keys(
        secondary_hubs.groupBy("vertex").count(), ["vertex"], "double(count) * count"
    )
    secondary_pairs = many_to_many_join(
        secondary_hubs, neighbours, ["vertex"], [salts]
    ).filter("NOT array_contains(near_hubs, hubs[0])")
    primary_pairs = classes.selectExpr(
        "hubs", f"{_hub_class_id('hubs[0]')} AS near_hubs"
    )
    return checkpoint(
        primary_pairs.union(secondary_pairs.select("hubs", "near_hubs")).distinct()
    ).frame


def _shared_vertices(areas: DataFrame) -> DataFrame:
    """Collect each area's shared vertices that touch a suppressed area, as ``hubs`` (highest degree first) and ``others``."""
    points = geometry.vertices(geometry.parse_polygons("geojson"))
    vertices_expr = f"inline(array_distinct(transform({points}, point -> struct(point[0] + 0D AS x, point[1] + 0D AS y))))"
    vertices = checkpoint(
        ensure_parallelism(areas, "area_id").selectExpr(
            "area_id", "median_income AS income", vertices_expr
        )
    ).frame
    shared = checkpoint(
        vertices.groupBy("x", "y")
        .agg(F.expr("count(*) AS areas"), F.expr("count(income) AS valued"))
        .filter("areas > 1 AND valued < areas")
        .selectExpr(
            "x",
            "y",
            "areas",
            "monotonically_increasing_id() AS vertex",
            f"areas > {_HUB_AREA_THRESHOLD} AS is_hub",
        )
    )
    return (
        lookup_join(
            vertices, shared.frame, ["x", "y"], "inner", lookup_rows=shared.rows
        )
        .groupBy("area_id", "income")
        .agg(
            F.expr(
                "sort_array(collect_list(if(is_hub, struct(areas, vertex), NULL)), false).vertex AS hubs"
            ),
            F.expr("collect_list(if(is_hub, NULL, vertex)) AS others"),
        )
    )
