"""Spatial joins between points and census area polygons, using full geometries rather than centroids."""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cornerlot.functions import geometry
from cornerlot.functions.values import double_literal
from cornerlot.operators.catchments import CATCHMENT_RADIUS_M
from cornerlot.operators.cleaning import drop_missing_coordinates, keep_first
from cornerlot.operators.partitioning import (
    with_pushdown_barrier,
    lookup_join,
    ensure_parallelism,
)
from cornerlot.operators.shapes import (
    MIN_SURFACE_AREA,
    sum_over_rings_sql,
    signed_area_sql,
    with_centroids,
    with_rings,
)
from cornerlot.operators.spaces import CENSUS_PLANE
from cornerlot.operators.spots import UniqueLocations
from cornerlot.session import run_concurrently
from cornerlot.storage import checkpoint

# Polygons with more vertices than this are split into latitude slabs to limit the edges tested per point.
_VERTICES_PER_SLAB = 32

# Cells with more than _BUSY_SLABS slabs are subdivided until each subcell has at most
# _FEW_SLABS slabs or _FEW_POINTS points.
_BUSY_SLABS, _FEW_SLABS, _FEW_POINTS = 128, 16, 2

# Longer rings are split into fans of this many edges, so a circle is only tested against edges near its boundary.
_EDGES_PER_FAN = 64

# Resident counts up to this are treated as zero: the sectors of a ring outside the circle do not cancel exactly.
_EPSILON = "1e-6"

# Block side length, in grid squares. A block is dense if it has more locations than squares.
_BLOCK_SIDE = 8


class BoxGridIndex:
    """Multi-level grid index of bounding boxes (``west``, ``east``, ``south``, ``north``) for equi-joins with points.

    Cell width grows fourfold per level, and each box is indexed at the finest level whose cells are at least
    as wide as the box. A box therefore spans at most four cells, so a large rural area costs no more than a
    city block. ``size`` is a SQL expression for the number of edges in a row.
    """

    def __init__(self, boxes: DataFrame, size: str):
        scale = "ceil(log(4, greatest(east - west, north - south, 1e-4))) AS scale"
        self._boxes = checkpoint(
            boxes.selectExpr("*", scale),
            scales="collect_set(scale)",
            edges=f"coalesce(sum({size}), 0)",
        )

    def filed(self) -> DataFrame:
        """Explode each indexed row into one row per ``cell`` that its bounding box overlaps."""
        rows = self._boxes.frame.selectExpr(
            "*",
            f"explode(sequence({_scaled_index_sql('west')}, {_scaled_index_sql('east')})) AS cell_x",
        )
        rows = rows.selectExpr(
            "*",
            f"explode(sequence({_scaled_index_sql('south')}, {_scaled_index_sql('north')})) AS cell_y",
        )
        return rows.selectExpr(
            "* EXCEPT (scale, cell_x, cell_y)",
            "xxhash64(scale, cell_x, cell_y) AS cell",
        )

    def asking(self, points: DataFrame, x: str, y: str) -> DataFrame:
        """Explode each point into one probe row per non-empty grid level, with ``cell`` as the join key."""
        scales = ", ".join(
            f"{scale}L" for scale in self._boxes.measured["scales"] or [0]
        )
        rows = points.selectExpr("*", f"explode(array({scales})) AS scale")
        return rows.selectExpr(
            "* EXCEPT (scale)",
            f"xxhash64(scale, {_scaled_index_sql(x)}, {_scaled_index_sql(y)}) AS cell",
        )

    def join(
        self, probes: DataFrame, indexed_boxes: DataFrame, x: str, y: str
    ) -> DataFrame:
        """Join each probe to the ``indexed_boxes`` that contain it, boundaries included."""
        candidates = lookup_join(
            probes,
            indexed_boxes,
            ["cell"],
            "inner",
            lookup_rows=4 * self._boxes.measured["edges"],
        )
        return candidates.filter(_in_bbox_sql(x, y))


def join_candidate_slabs(points: DataFrame, slab_index: BoxGridIndex) -> DataFrame:
    """Join distinct ``points`` to candidate slabs, always including that of the lowest containing ``area_id``.

    Cells with many slabs and many points are repeatedly split into sixteen subcells. Each subcell keeps the
    lowest-id area that fully covers it, plus any areas with lower ids whose boundary crosses it.
    """
    probes = slab_index.asking(points, "longitude", "latitude")
    indexed_slabs = slab_index.filed()
    candidate_dfs = []
    while True:
        max_slabs = _FEW_SLABS if candidate_dfs else _BUSY_SLABS
        dense_cells = checkpoint(
            indexed_slabs.groupBy("cell")
            .count()
            .filter(f"count > {max_slabs}")
            .drop("count")
        )
        if dense_cells.rows:
            matched_probes = lookup_join(
                probes,
                dense_cells.frame,
                ["cell"],
                "semi",
                lookup_rows=dense_cells.rows,
            )
            dense_cells = checkpoint(
                _compute_bounding_boxes(matched_probes, "cell").filter(
                    f"points > {_FEW_POINTS}"
                )
            )
        sparse_slabs = (
            lookup_join(
                indexed_slabs,
                dense_cells.frame,
                ["cell"],
                "anti",
                lookup_rows=dense_cells.rows,
            )
            if dense_cells.rows
            else indexed_slabs
        )
        if candidate_dfs:
            candidate_dfs.append(
                lookup_join(probes, sparse_slabs, ["cell"], "inner").filter(
                    _in_bbox_sql("longitude", "latitude")
                )
            )
        else:
            candidate_dfs.append(
                slab_index.join(probes, sparse_slabs, "longitude", "latitude")
            )
        if not dense_cells.rows:
            return reduce(DataFrame.unionByName, candidate_dfs)

        offsets = (
            "try_divide(4 * (longitude - left), right - left)",
            "try_divide(4 * (latitude - low), high - low)",
        )
        subcell_key = f"xxhash64(cell, {', '.join(f'least(floor({offset}), 3)' for offset in offsets)})"
        dense_probes = lookup_join(
            probes, dense_cells.frame, ["cell"], "inner", lookup_rows=dense_cells.rows
        )
        subdivided = checkpoint(
            dense_probes.selectExpr(*points.columns, "cell", f"{subcell_key} AS part")
        ).frame
        pairs = lookup_join(
            indexed_slabs,
            _compute_bounding_boxes(subdivided, "cell", "part"),
            ["cell"],
            "inner",
        )
        indexed_slabs = checkpoint(_filter_candidate_slabs(pairs)).frame
        probes = subdivided.selectExpr(*points.columns, "part AS cell")


def assign_containing_area(stores: DataFrame, areas: DataFrame) -> DataFrame:
    """Add the columns of the lowest ``area_id`` whose geometry contains each store, or NULL if there is none.

    Degrees are treated as planar coordinates. Points on a boundary, including that of a hole, count as inside.
    """
    area_columns = [
        name for name in areas.columns if name not in ("geojson", "centroid")
    ]
    locations, slab_index = run_concurrently(
        stores.sparkSession,
        lambda: UniqueLocations(stores),
        lambda: build_slab_index(areas, area_columns),
    )
    candidates = join_candidate_slabs(
        ensure_parallelism(locations.frame.select(*locations.keys), *locations.keys),
        slab_index,
    )
    matches = candidates.filter(
        geometry.contains_point("rings", "longitude", "latitude")
    ).select(*locations.keys, *area_columns)
    return locations.attach(stores, keep_first(matches, locations.keys, ["area_id"]))


def build_slab_index(areas: DataFrame, area_columns: list[str]) -> BoxGridIndex:
    """Index the slabs of each distinct, non-degenerate geometry, with ``area_columns`` from its lowest ``area_id``."""
    shapes = checkpoint(keep_first(areas, ["geojson"], ["area_id"])).frame
    valid_shapes = with_centroids(
        shapes.select(*area_columns, "geojson"), keep_geometry=True
    ).filter("x IS NOT NULL")
    return BoxGridIndex(
        _split_into_slabs(valid_shapes, area_columns), "size(flatten(rings))"
    )


def residents_in_circle(
    sites: DataFrame,
    areas: DataFrame,
    radius_m: float = CATCHMENT_RADIUS_M,
    tolerance_m: float = 24,
) -> DataFrame:
    """Return the sites that have coordinates, with ``residents``: the area-weighted population within the radius.

    Each polygon is decomposed into signed triangles from the circle's centre to its edges, and each
    triangle-circle intersection has a closed-form area. The result is exact unless densely packed sites
    share a circle, in which case it lies between the exact values for ``radius_m`` +/- ``tolerance_m``.
    """
    sites = drop_missing_coordinates(sites)
    locations, fan_index = run_concurrently(
        sites.sparkSession,
        lambda: UniqueLocations(sites),
        lambda: build_fan_index(areas, radius_m),
    )
    centred = assign_circle_centres(locations, tolerance_m)
    centre_columns = CENSUS_PLANE.axes
    circles = checkpoint(centred.select(*centre_columns).distinct())
    edges = join_circles_to_edges(
        ensure_parallelism(circles.frame, *centre_columns), fan_index, radius_m
    )
    residents = F.expr("sum(density * if(x1 IS NULL, surface, in_circle)) AS residents")
    totals = (
        _with_circle_intersection_area(edges, radius_m)
        .groupBy(*centre_columns)
        .agg(residents)
    )
    by_location = lookup_join(
        centred, totals, centre_columns, "inner", lookup_rows=circles.rows
    ).drop(*centre_columns)
    return locations.attach(sites, by_location).withColumn(
        "residents", F.expr(f"if(residents > {_EPSILON}, residents, 0D)")
    )


def assign_circle_centres(locations: UniqueLocations, tolerance_m: float) -> DataFrame:
    """Assign each location a circle centre (``x``, ``y``): its own position, or a shared one in dense blocks.

    Locations in a dense block snap to one centre per grid square, whose half-diagonal is ``tolerance_m``.
    No block then has more circles than squares, which bounds the number of circles joined to an area.
    """
    if tolerance_m <= 0:
        raise ValueError(f"the tolerance must be positive, got {tolerance_m}")
    side = double_literal(tolerance_m * math.sqrt(2))
    square_keys = ["square_x", "square_y"]
    projected = locations.on(CENSUS_PLANE).frame.selectExpr(
        "*", *[f"floor({axis} / {side}) AS square_{axis}" for axis in "xy"]
    )
    agg_exprs = [
        "count(*) AS spots",
        *[f"(min({axis}) + max({axis})) / 2 AS middle_{axis}" for axis in "xy"],
    ]
    block_total = f"sum(spots) OVER (PARTITION BY floor(square_x / {_BLOCK_SIDE}), floor(square_y / {_BLOCK_SIDE}))"
    squares = (
        projected.groupBy(*square_keys)
        .agg(*map(F.expr, agg_exprs))
        .withColumn("spots", F.expr(block_total))
    )
    dense_squares = checkpoint(squares.filter(f"spots > {_BLOCK_SIDE**2}"))
    centred = lookup_join(
        projected, dense_squares.frame, square_keys, lookup_rows=dense_squares.rows
    )
    return centred.selectExpr(
        *locations.keys,
        *[f"coalesce(middle_{axis}, {axis}) AS {axis}" for axis in "xy"],
    )


def build_fan_index(areas: DataFrame, radius_m: float) -> BoxGridIndex:
    """Decompose populated geometries into fans and index them by bounding box, buffered by the radius.

    Fans are small signed polygons that sum to the original geometry. Each run of a long ring's edges is
    closed by its chord, and the ring formed by those chords is split recursively.
    """
    shapes = areas.groupBy("geojson").agg(
        F.expr("min(area_id) AS area_id"), F.expr("sum(population_2021) AS people")
    )
    shape_rings = with_rings(
        checkpoint(shapes.filter("people > 0")).frame, CENSUS_PLANE
    )
    radius = double_literal(radius_m)
    fan_size = _EDGES_PER_FAN
    strides = f"filter(array({', '.join(str(fan_size**level) for level in range(5))}), stride -> stride < size(points))"
    vertex_indices = f"sequence(first, least(first + {fan_size} * stride, size(points) + stride - 1), stride)"
    vertex = "points[if(place < size(points), place, 0)]"
    edges = f"filter({geometry.edges('pairs')}, edge -> edge.x1 != edge.x2 OR edge.y1 != edge.y2)"
    bbox = [
        f"array_min(fan.x) - {radius} AS west",
        f"array_max(fan.x) + {radius} AS east",
    ]
    bbox += [
        f"array_min(fan.y) - {radius} AS south",
        f"array_max(fan.y) + {radius} AS north",
    ]
    fans = (
        with_pushdown_barrier(shape_rings, "whole", sum_over_rings_sql("surface"))
        .filter(f"whole > {MIN_SURFACE_AREA}")
        .selectExpr(
            "people / whole AS density",
            "inline(filter(rings, ring -> ring.sense != 0))",
        )
        .selectExpr(
            "sense * density AS density", "points", f"explode({strides}) AS stride"
        )
        .selectExpr(
            "density",
            f"explode(transform(sequence(0, size(points) - 1, {fan_size} * stride),"
            f" first -> transform({vertex_indices}, place -> {vertex}))) AS fan",
        )
        .selectExpr("*", "transform(fan, point -> array(point.x, point.y)) AS pairs")
        .selectExpr(
            "density",
            f"{signed_area_sql('fan')} AS surface",
            f"{edges} AS edges",
            *bbox,
        )
    )
    return BoxGridIndex(fans, "size(edges)")


def join_circles_to_edges(
    centres: DataFrame, fan_index: BoxGridIndex, radius_m: float
) -> DataFrame:
    """Join each circle to the edges of fans its boundary may cross. Fully contained fans yield one NULL-edge row."""
    radius = double_literal(radius_m)
    far_dx = "greatest(x - west, east - x)"
    far_dy = "greatest(y - south, north - y)"
    near_dx = f"{radius} - least(x - west, east - x)"
    near_dy = f"{radius} - least(y - south, north - y)"
    candidates = fan_index.join(
        fan_index.asking(centres, "x", "y"), fan_index.filed(), "x", "y"
    )
    in_range = candidates.filter(
        f"hypot(greatest({near_dx}, 0), greatest({near_dy}, 0)) < {radius}"
    )
    is_inside = f"hypot({far_dx} - {radius}, {far_dy} - {radius}) <= {radius}"
    return in_range.selectExpr(
        "* EXCEPT (edges)", f"inline_outer(if({is_inside}, NULL, edges))"
    )


def _scaled_index_sql(coordinate: str) -> str:
    return f"floor({coordinate} / pow(4, scale))"


def _in_bbox_sql(x: str, y: str) -> str:
    return f"{x} BETWEEN west AND east AND {y} BETWEEN south AND north"


def _compute_bounding_boxes(points: DataFrame, *group_keys: str) -> DataFrame:
    bounds = (
        "min(longitude) AS left",
        "max(longitude) AS right",
        "min(latitude) AS low",
        "max(latitude) AS high",
    )
    return points.groupBy(*group_keys).agg(
        *map(F.expr, [*bounds, "count(*) AS points"])
    )


def _filter_candidate_slabs(pairs: DataFrame) -> DataFrame:
    """Keep the slab-subcell pairs whose slab could belong to a point's lowest containing ``area_id``."""
    overlapping = pairs.filter(
        "left <= east AND right >= west AND low <= north AND high >= south"
    )
    crosses_box = f"low < south OR high > north OR {geometry.edges_intersect_box('rings', 'left', 'right', 'low', 'high')}"
    contains_corner = geometry.contains_point("rings", "left", "low")
    intersecting = with_pushdown_barrier(overlapping, "is_cut", crosses_box).filter(
        f"is_cut OR {contains_corner}"
    )
    candidates = checkpoint(
        intersecting.selectExpr(
            "* EXCEPT (cell, part, left, right, low, high, points)", "part AS cell"
        )
    ).frame
    covering = (
        candidates.filter("NOT is_cut")
        .groupBy("cell")
        .agg(F.expr("min(area_id) AS lowest"))
    )
    return (
        lookup_join(candidates, covering, ["cell"])
        .filter("area_id <= coalesce(lowest, area_id)")
        .drop("is_cut", "lowest")
    )


def _with_circle_intersection_area(edges: DataFrame, radius_m: float) -> DataFrame:
    """Add ``in_circle``: the signed intersection area of the circle and the triangle from its centre to an edge.

    Relative to the centre, the edge is ``a + t * d`` for t in [0, 1]. It bounds a triangle between the values
    of t at which it ``enters`` and ``leaves`` the circle, and a circular sector before and after.
    """
    radius_squared = double_literal(radius_m**2)
    angle_before = "atan2(enters * a_cross_d, a_a + enters * a_d)"
    angle_after = "if(leaves = 1, 0, atan2((1 - leaves) * a_cross_d, a_a + (1 + leaves) * a_d + leaves * d_d))"
    return (
        edges.selectExpr(
            "*", "x1 - x AS ax", "y1 - y AS ay", "x2 - x1 AS dx", "y2 - y1 AS dy"
        )
        .selectExpr(
            "*",
            "ax * ax + ay * ay AS a_a",
            "ax * dx + ay * dy AS a_d",
            "dx * dx + dy * dy AS d_d",
            "ax * dy - ay * dx AS a_cross_d",
        )
        .selectExpr(
            "*",
            f"sqrt(greatest(a_d * a_d - d_d * (a_a - {radius_squared}), 0)) AS root",
        )
        .selectExpr(
            "*",
            "greatest(0, least((-a_d - root) / d_d, 1)) AS enters",
            "greatest(0, least((-a_d + root) / d_d, 1)) AS leaves",
        )
        .selectExpr(
            "*",
            f"((leaves - enters) * a_cross_d + {radius_squared} * ({angle_before} + {angle_after})) / 2 AS in_circle",
        )
    )


def _split_into_slabs(shapes: DataFrame, area_columns: list[str]) -> DataFrame:
    """Split each polygon into one or more latitude slabs, keeping only each slab's overlapping edges in ``rings``."""
    num_vertices = "size(flatten(polygon))"
    num_slabs = f"if({num_vertices} > {_VERTICES_PER_SLAB}, int(sqrt({num_vertices})), 1) AS slabs"

    def boundary_sql(index: str) -> str:
        return (
            f"if({index} = slabs, north, south + (north - south) * ({index}) / slabs)"
        )

    overlaps_slab = "edge -> greatest(edge.y1, edge.y2) >= south AND least(edge.y1, edge.y2) <= north"
    return (
        shapes.selectExpr(
            *area_columns, f"explode({geometry.parse_polygons('geojson')}) AS polygon"
        )
        .filter(f"{num_vertices} > 0")
        .selectExpr("*", num_slabs, *geometry.bounds("flatten(polygon)"))
        .selectExpr("*", "explode(sequence(0, slabs - 1)) AS slab")
        .selectExpr(
            *area_columns,
            "polygon",
            "west",
            "east",
            f"{boundary_sql('slab')} AS south",
            f"{boundary_sql('slab + 1')} AS north",
        )
        .selectExpr(
            "* EXCEPT (polygon)",
            f"transform(polygon, ring -> filter({geometry.edges('ring')}, {overlaps_slab})) AS rings",
        )
    )
