"""Metric spaces for comparing points: the sphere, a projected plane and a feature space.

Each maps points to Cartesian coordinates, so searches only need Euclidean distances.
In a joined row, the query point keeps its column names and the target point's columns are prefixed with ``near_``.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame

from cornerlot.functions.geodesy import (
    CANADA_LAMBERT,
    EARTH_RADIUS_M,
    LambertConic,
    haversine,
)
from cornerlot.functions.values import double_literal, let, quote_identifier

# Pad grid cells so that floating-point error cannot drop a match at a cell boundary.
_CELL_MARGIN_M = 0.01

# Stored tables are partitioned into regions of this width. Indices wrap along each axis to bound the partition count.
_REGION_M, _REGIONS_PER_AXIS = 400_000, 32


class Space:
    """Euclidean space over the columns ``axes``."""

    # Axes that searches need but ``distance`` does not.
    derived_axes: tuple[str, ...] = ()

    def __init__(self, axes: Sequence[str]):
        self.axes = tuple(axes)

    @property
    def gap2(self) -> str:
        """SQL for the squared Euclidean distance between the two points of a joined row."""
        return (
            "("
            + " + ".join(
                f"({axis} - near_{axis}) * ({axis} - near_{axis})" for axis in self.axes
            )
            + ")"
        )

    @property
    def distance(self) -> str:
        """SQL for the reported distance between the two points of a joined row."""
        return f"sqrt({self.gap2})"

    def gap(self, distance: float) -> float:
        """Convert a reported ``distance`` to the equivalent Euclidean distance."""
        return float(distance)

    def cube(self, diameter: float) -> list[str]:
        """Return SQL for a point's voxel index on each axis. Points in one voxel are at most ``diameter`` apart."""
        voxel_size = 0.999 * self.gap(diameter) / math.sqrt(len(self.axes))
        return [f"floor({axis} / {double_literal(voxel_size)})" for axis in self.axes]


class FeatureSpace(Space):
    """Euclidean space over numeric columns, each divided by its own scale, such as its standard deviation.

    Distances subtract before scaling, so that equal positive and negative differences tie exactly.
    """

    def __init__(self, scales: Mapping[str, float]):
        self._units = {
            quote_identifier(name): double_literal(scale)
            for name, scale in scales.items()
        }
        self.derived_axes = tuple(f"axis_{i}" for i in range(len(scales)))
        super().__init__(self.derived_axes)
        scaled_diffs = [
            f"({quote_identifier(name)} - {quote_identifier('near_' + name)}) / {double_literal(scale)}"
            for name, scale in scales.items()
        ]
        self._distance = (
            f"sqrt({' + '.join(f'pow({diff}, 2)' for diff in scaled_diffs)})"
        )

    @property
    def distance(self) -> str:
        return self._distance

    def place(self, points: DataFrame) -> DataFrame:
        """Add the scaled axis columns. The input must have every feature column."""
        axis_exprs = [
            f"{name} / {scale} AS {axis}"
            for axis, (name, scale) in zip(self.axes, self._units.items())
        ]
        return points.selectExpr("*", *axis_exprs)


class Surface(Space, ABC):
    """A geographic space in metres, with a grid index whose cells are two search radii wide."""

    @abstractmethod
    def position(self, latitude: str, longitude: str) -> tuple[str, ...]:
        """Return one SQL expression per axis for a point given in degrees."""

    def place(self, points: DataFrame) -> DataFrame:
        """Add the axis columns to rows with coordinates. They are non-nullable, which avoids null checks in joins."""
        position = self.position("latitude", "longitude")
        return points.selectExpr(
            "*",
            *[
                f"coalesce({sql}, 0D) AS {axis}"
                for axis, sql in zip(self.axes, position)
            ],
        )

    def region(self, position: Sequence[str]) -> str:
        """Return SQL for the ID of the region containing ``position``, or 0 if the position is NULL."""
        axis_indices = [
            f"pmod(floor(({axis}) / {_REGION_M}), {_REGIONS_PER_AXIS})"
            for axis in position
        ]
        return f"int(coalesce({' + '.join(f'{index} * {_REGIONS_PER_AXIS**n}' for n, index in enumerate(axis_indices))}, 0))"

    def regions_around(self, points: DataFrame, radius: float) -> set[int]:
        """Return the IDs of regions that may be within ``radius`` of ``points``, which must have the axis columns."""
        padded_radius = radius + _CELL_MARGIN_M
        num_steps = math.ceil(2 * padded_radius / _REGION_M)
        offsets = [
            double_literal(padded_radius * (2 * step / num_steps - 1))
            for step in range(num_steps + 1)
        ]
        offset_positions = product(
            *[[f"{axis} + {offset}" for offset in offsets] for axis in self.axes]
        )
        regions = points.selectExpr(
            f"explode(array({', '.join(map(self.region, offset_positions))})) AS region"
        )
        return set(regions.selectExpr("collect_set(region)").first()[0])

    def blocks(
        self, position: Sequence[str], radius: float, width_in_radii: int
    ) -> list[str]:
        """Return SQL for the block ID at ``position``, followed by those of all blocks that may be within ``radius``.

        Blocks are axis-aligned cubes, and IDs may repeat. A hash collision simply merges two blocks.
        """
        padded_radius = self.gap(radius) + _CELL_MARGIN_M
        block_size = double_literal(width_in_radii * padded_radius)
        return [
            f"hash({', '.join(f'floor(({coord} + {double_literal(offset)}) / {block_size} + 0.5D)' for coord, offset in zip(position, offsets))})"
            for offsets in [
                [0] * len(position),
                *product((-padded_radius, padded_radius), repeat=len(position)),
            ]
        ]

    @abstractmethod
    def in_cell(self, points: DataFrame, radius: float) -> DataFrame:
        """Add the ID of the grid ``cell`` that contains each point."""

    @abstractmethod
    def around(self, points: DataFrame, radius: float) -> DataFrame:
        """Explode each point into one row per ``cell`` (at most four) that may contain a point within ``radius``."""


class Sphere(Surface):
    """A spherical Earth with haversine distances, valid at the poles and across the antimeridian.

    The grid consists of latitude bands, each split into as many cells as fit along its poleward edge.
    """

    derived_axes = ("x", "y", "z")

    _LATITUDE = "atan2(z, sqrt(x * x + y * y))"
    _TURNS_EAST = "(atan2(y, x) / (2 * pi()))"

    def __init__(self):
        super().__init__(self.derived_axes)

    @property
    def distance(self) -> str:
        return haversine("latitude", "longitude", "near_latitude", "near_longitude")

    def gap(self, distance: float) -> float:
        return (
            2
            * EARTH_RADIUS_M
            * math.sin(min(distance / (2 * EARTH_RADIUS_M), math.pi / 2))
        )

    def position(self, latitude: str, longitude: str) -> tuple[str, ...]:
        return (
            f"{EARTH_RADIUS_M} * cos(radians({latitude})) * cos(radians({longitude}))",
            f"{EARTH_RADIUS_M} * cos(radians({latitude})) * sin(radians({longitude}))",
            f"{EARTH_RADIUS_M} * sin(radians({latitude}))",
        )

    def in_cell(self, points: DataFrame, radius: float) -> DataFrame:
        band_height = self._band_height(radius)
        banded_df = self._banded(
            points, f"floor({self._LATITUDE} / {band_height})", band_height
        )
        return self._celled(banded_df, f"floor({self._TURNS_EAST} * band_cells)")

    def around(self, points: DataFrame, radius: float) -> DataFrame:
        band_height = self._band_height(radius)
        south_band_df = points.selectExpr(
            "*",
            f"floor({self._LATITUDE} / {band_height} - 0.5D) AS south",
            f"{self._TURNS_EAST} AS turns",
        )
        banded_df = self._banded(
            south_band_df, "explode(array(south, south + 1))", band_height
        )
        exploded_df = banded_df.selectExpr(
            "*", "explode(if(band_cells = 1, array(0), array(0, 1))) AS step"
        )
        return self._celled(
            exploded_df, "floor(turns * band_cells - 0.5D) + step"
        ).drop("south", "turns", "step")

    @staticmethod
    def _band_height(radius: float) -> str:
        return double_literal(2 * (radius + _CELL_MARGIN_M) / EARTH_RADIUS_M)

    @staticmethod
    def _banded(points: DataFrame, band_sql: str, band_height: str) -> DataFrame:
        # The highest absolute latitude within one search radius of the band.
        max_latitude = f"least((abs(band + 0.5D) + 1) * {band_height}, pi() / 2)"
        num_cells = (
            f"greatest(1, floor(2 * pi() * cos({max_latitude}) / {band_height}))"
        )
        return points.selectExpr("*", f"{band_sql} AS band").selectExpr(
            "*", f"{num_cells} AS band_cells"
        )

    @staticmethod
    def _celled(banded_df: DataFrame, index_sql: str) -> DataFrame:
        cell_sql = f"shiftleft(band, 32) + pmod({index_sql}, band_cells) AS cell"
        return banded_df.selectExpr("* EXCEPT (band, band_cells)", cell_sql)


class Plane(Surface):
    """A map projection with Euclidean distances and a square grid."""

    def __init__(self, projection: LambertConic):
        super().__init__(("x", "y"))
        self.projection = projection

    def position(self, latitude: str, longitude: str) -> tuple[str, ...]:
        polar = self.projection.radius(latitude), self.projection.bearing(longitude)
        return self.projection.easting(*polar), self.projection.northing(*polar)

    def point(self, latitude: str, longitude: str) -> str:
        """Return ``position`` as one SQL struct, for lambdas, where Spark does not eliminate common subexpressions."""
        polar = f"struct({self.projection.radius(latitude)} AS radius, {self.projection.bearing(longitude)} AS bearing)"
        x, y = (
            project("polar.radius", "polar.bearing")
            for project in (self.projection.easting, self.projection.northing)
        )
        return let("polar", polar, f"struct({x} AS x, {y} AS y)")

    def in_cell(self, points: DataFrame, radius: float) -> DataFrame:
        cell_size = double_literal(2 * (radius + _CELL_MARGIN_M))
        return points.selectExpr(
            "*", self._cell(f"floor(x / {cell_size})", f"floor(y / {cell_size})")
        )

    def around(self, points: DataFrame, radius: float) -> DataFrame:
        cell_size = double_literal(2 * (radius + _CELL_MARGIN_M))
        west, south = (
            f"(floor({axis} / {cell_size} - 0.5D) & 4294967295)" for axis in self.axes
        )
        exploded_df = points.selectExpr("*", "explode(array(0, 1, 2, 3)) AS corner")
        return exploded_df.selectExpr(
            "* EXCEPT (corner)",
            self._cell(f"{west} + corner % 2", f"{south} + corner div 2"),
        )

    @staticmethod
    def _cell(column: str, row: str) -> str:
        # Cell IDs may collide far from the origin; that only adds candidate pairs for the distance filter to reject.
        return f"shiftleft({column}, 32) | (({row}) & 4294967295) AS cell"


GLOBE = Sphere()
CENSUS_PLANE = Plane(CANADA_LAMBERT)

# SQL for the region ID of a row with latitude and longitude columns.
REGION = GLOBE.region(GLOBE.position("latitude", "longitude"))


def prefix_target_columns(points: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Prefix every column with ``near_``, except those in ``exclude``."""
    return points.toDF(
        *[name if name in exclude else f"near_{name}" for name in points.columns]
    )
