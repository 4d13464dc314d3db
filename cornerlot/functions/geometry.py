"""SQL expressions for polygons stored as nested arrays: polygon, ring, vertex, ``[longitude, latitude]``.

The first ring of each polygon is the exterior and the others are holes, regardless of winding order.
"""

from cornerlot.functions.values import let, parse_strict_json


def parse_polygons(geojson: str) -> str:
    """Parse a GeoJSON Polygon or MultiPolygon into polygons; NULL for unsupported, malformed or empty geometry."""
    polygon_type = "ARRAY<ARRAY<ARRAY<DOUBLE>>>"
    polygon_expr = let(
        "shape",
        parse_strict_json(geojson, f"type: STRING, coordinates: {polygon_type}"),
        "if(shape.type = 'Polygon', array(shape.coordinates), NULL)",
    )
    multipolygon_expr = let(
        "shape",
        parse_strict_json(geojson, f"type: STRING, coordinates: ARRAY<{polygon_type}>"),
        "if(shape.type = 'MultiPolygon', shape.coordinates, NULL)",
    )
    is_valid = let(
        "points",
        vertices("parts"),
        "size(points) > 0 AND forall(points, point -> get(point, 0) + get(point, 1) IS NOT NULL)",
    )
    polygons = f"coalesce(if(contains({geojson}, 'MultiPolygon'), {multipolygon_expr}, NULL), {polygon_expr})"
    return let("parts", polygons, f"if({is_valid}, parts, NULL)")


def vertices(polygons: str) -> str:
    """Flatten polygons into an array of vertices, including the closing vertex of each ring."""
    return f"flatten(flatten({polygons}))"


def bounds(points: str) -> list[str]:
    """Return the bounding box of a vertex array as the columns ``west``, ``east``, ``south`` and ``north``."""
    sides = (
        ("west", "min", 0),
        ("east", "max", 0),
        ("south", "min", 1),
        ("north", "max", 1),
    )
    return [
        f"array_{agg}(transform({points}, point -> point[{axis}])) AS {side}"
        for side, agg, axis in sides
    ]


def edges(ring: str) -> str:
    """Return the edges ``(x1, y1, x2, y2)`` of a ring, including the closing edge."""
    next_vertex = f"{ring}[(place + 1) % size({ring})]"
    edge = f"struct(corner[0] AS x1, corner[1] AS y1, {next_vertex}[0] AS x2, {next_vertex}[1] AS y2)"
    return f"transform({ring}, (corner, place) -> {edge})"


def contains_point(rings: str, x: str, y: str) -> str:
    """Test by ray casting whether a point is inside or on a polygon's exterior ring and not strictly inside a hole.

    ``rings`` holds the edges of each ring. Edges that do not span the point's ``y`` may be omitted.
    """
    cross = (
        f"(edge.x2 - edge.x1) * ({y} - edge.y1) - (edge.y2 - edge.y1) * ({x} - edge.x1)"
    )
    on_edge = f"(edge.y1 - {y}) * (edge.y2 - {y}) <= 0 AND (edge.x1 - {x}) * (edge.x2 - {x}) <= 0 AND {cross} = 0"
    crosses_ray = (
        f"(edge.y1 > {y}) != (edge.y2 > {y}) AND ({cross} > 0) = (edge.y2 > edge.y1)"
    )
    is_inside = f"size(filter(ring, edge -> {crosses_ray})) % 2 = 1"
    excludes_point = (
        f"({is_inside}) = (ring_no > 0) AND NOT exists(ring, edge -> {on_edge})"
    )
    return f"size(filter({rings}, (ring, ring_no) -> {excludes_point})) = 0"


def edges_intersect_box(
    rings: str, min_x: str, max_x: str, min_y: str, max_y: str
) -> str:
    """Test whether any edge in ``rings`` intersects a box: their bounds overlap and the edge's line meets the box."""
    cross_products = ", ".join(
        f"(edge.x2 - edge.x1) * ({y} - edge.y1) - (edge.y2 - edge.y1) * ({x} - edge.x1)"
        for x in (min_x, max_x)
        for y in (min_y, max_y)
    )
    overlaps = " AND ".join(
        f"least(edge.{axis}1, edge.{axis}2) <= {end} AND greatest(edge.{axis}1, edge.{axis}2) >= {start}"
        for axis, start, end in (("x", min_x, max_x), ("y", min_y, max_y))
    )
    return f"exists(flatten({rings}), edge -> {overlaps} AND least({cross_products}) <= 0 AND greatest({cross_products}) >= 0)"
