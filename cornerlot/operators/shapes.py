"""Compute the area and centroid of census polygons with the shoelace formula, one row at a time."""

from pyspark.sql import DataFrame

from cornerlot.functions import geometry
from cornerlot.functions.values import let, quote_identifier
from cornerlot.operators.partitioning import with_pushdown_barrier, ensure_parallelism
from cornerlot.operators.spaces import CENSUS_PLANE, Plane

# Areas below this threshold, in square metres, are floating-point noise from degenerate polygons.
MIN_SURFACE_AREA = "1e-4"

CENTROID_COLUMNS = ("x", "y", "area_sqkm")


def with_rings(areas: DataFrame, plane: Plane) -> DataFrame:
    """Add a ``rings`` column with every polygon ring in ``geojson``, or NULL if the geometry is invalid.

    Each ring has its projected ``points``, its signed area (``surface``), its moments ``mx`` and ``my``,
    and a sign (``sense``, 1 or -1) that makes exterior rings positive and holes negative.
    """
    points_sql = f"transform(ring, vertex -> {plane.point('vertex[1]', 'vertex[0]')})"
    ring_sql = let(
        "points",
        points_sql,
        let("sums", _shoelace_sums_sql("points"), _ring_struct_sql()),
    )
    rings_sql = f"flatten(transform({geometry.parse_polygons('geojson')}, part -> transform(part, (ring, ring_no) -> {ring_sql})))"
    return with_pushdown_barrier(
        ensure_parallelism(areas, "area_id"), "rings", rings_sql
    )


def sum_over_rings_sql(field: str) -> str:
    """Return SQL that sums ``field`` over ``rings``, subtracting holes."""
    return f"aggregate(rings, 0D, (total, ring) -> total + ring.sense * ring.{field})"


def signed_area_sql(points: str) -> str:
    """Return SQL for the signed area of an array of ``(x, y)`` points, negative for clockwise winding."""
    return f"{_shoelace_sums_sql(points)}.twice / 2"


def with_centroids(
    areas: DataFrame, plane: Plane = CENSUS_PLANE, keep_geometry: bool = False
) -> DataFrame:
    """Add the area-weighted centroid (``x``, ``y``) and ``area_sqkm``, all NULL for degenerate geometry.

    The ``geojson`` column is dropped unless ``keep_geometry`` is set.
    """
    dropped_columns = (
        CENTROID_COLUMNS if keep_geometry else (*CENTROID_COLUMNS, "geojson")
    )
    struct_sql = f"struct({sum_over_rings_sql('mx')} / whole AS x, {sum_over_rings_sql('my')} / whole AS y, whole / 1e6 AS area_sqkm)"
    centroid_sql = let(
        "whole",
        sum_over_rings_sql("surface"),
        f"if(whole > {MIN_SURFACE_AREA}, {struct_sql}, NULL)",
    )
    passthrough_columns = [
        quote_identifier(name) for name in areas.columns if name not in dropped_columns
    ]
    return with_rings(areas, plane).selectExpr(
        *passthrough_columns, f"inline(array({centroid_sql}))"
    )


def _shoelace_sums_sql(points: str) -> str:
    """Return SQL for the shoelace sums of a ring.

    Coordinates are relative to the first vertex; the distant projection origin would cause catastrophic cancellation.
    """
    u = f"(point.x - {points}[0].x)"
    v = f"(point.y - {points}[0].y)"
    cross_product = f"(so_far.u * {v} - {u} * so_far.v)"
    merge_sql = (
        f"struct({u} AS u, {v} AS v, so_far.twice + {cross_product} AS twice,"
        f" so_far.mu + {cross_product} * (so_far.u + {u}) AS mu, so_far.mv + {cross_product} * (so_far.v + {v}) AS mv)"
    )
    return f"aggregate({points}, struct(0D AS u, 0D AS v, 0D AS twice, 0D AS mu, 0D AS mv), (so_far, point) -> {merge_sql})"


def _ring_struct_sql() -> str:
    """Return SQL for a ring struct. Expects ``ring_no``, ``points`` and the shoelace ``sums`` to be in scope."""
    mx, my = (
        f"coalesce(sums.m{local_axis} / 6 + sums.twice / 2 * get(points, 0).{axis}, 0D)"
        for local_axis, axis in ("ux", "vy")
    )
    sign_sql = "if(ring_no = 0, 1, -1) * sign(sums.twice)"
    return f"struct(points, sums.twice / 2 AS surface, {mx} AS mx, {my} AS my, {sign_sql} AS sense)"
