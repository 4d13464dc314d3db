"""Approximate competitor counts, with bounded error, for kilometre-scale radii where an exact join is too large.

Stores are snapped to raster cell centres, which changes each distance by at most the tolerance.
In each latitude band a circle covers one contiguous run of cells, whose total is the difference of
two prefix sums. The cost per occupied cell is therefore independent of the number of stores. Cells
are joined to the prefix sums by block, so each cell is shuffled once rather than once per band.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cornerlot.functions.geodesy import EARTH_RADIUS_M
from cornerlot.functions.values import double_literal
from cornerlot.operators.cleaning import store_points
from cornerlot.operators.partitioning import task_count
from cornerlot.operators.spots import COORDINATES, UniqueLocations

# Prefix sums are stored in strips of this many cells, and every band has a whole number of strips.
_CELLS_PER_STRIP = 64

# A block is one sector of longitude in a zone of consecutive bands.
_BLOCK_KEYS = ["zone", "sector"]


def estimate_market_saturation(
    stores: DataFrame, radius_m: float = 5000, tolerance_m: float = 250
) -> DataFrame:
    """Estimate ``competitors`` per ``store_id``, bounded by the exact counts for ``radius_m`` +/- ``tolerance_m``."""
    raster = _Raster(tolerance_m)
    snapped = raster.to_centres(store_points(stores))
    occupied_cells = UniqueLocations(snapped, band="min(band)", cell="min(cell)")
    num_partitions = max(
        task_count(snapped, occupied_cells.count),
        stores.sparkSession.sparkContext.defaultParallelism,
    )
    strips = raster.in_blocks_around(
        _compute_prefix_sums(occupied_cells.frame), radius_m
    ).repartition(num_partitions, *_BLOCK_KEYS)
    centres = raster.in_block(occupied_cells.frame).repartition(
        num_partitions, *_BLOCK_KEYS
    )
    runs = raster.runs_in_circle(
        centres.join(_by_block(strips).hint("merge"), _BLOCK_KEYS), radius_m
    )
    segments = _split_runs_by_strip(runs)
    counts = segments.groupBy(*COORDINATES).agg(
        F.expr("sum(before[to_cell] - before[from_cell]) - 1 AS competitors")
    )
    return occupied_cells.attach(snapped, counts).select("store_id", "competitors")


class _Raster:
    """Grid of latitude bands, numbered from the south pole, split into cells whose diagonal is within the tolerance."""

    def __init__(self, tolerance_m: float):
        self._bands = (
            math.ceil(math.pi * EARTH_RADIUS_M * math.sqrt(2) / tolerance_m) + 1
        )
        height = double_literal(math.pi / self._bands)
        self._middle = f"((band + 0.5D) * {height} - pi() / 2)"
        longest_parallel = (
            f"2 * pi() * cos(greatest(abs({self._middle}) - {height} / 2, 0))"
        )
        self._cells = f"{_CELLS_PER_STRIP} * ceil({longest_parallel} / {height} / {_CELLS_PER_STRIP}) AS cells"
        max_abs_latitude = f"abs((zone + 0.5D) * {_CELLS_PER_STRIP} * {height} - pi() / 2) + {_CELLS_PER_STRIP} * {height} / 2"
        self._narrowest = f"cos(least({max_abs_latitude}, pi() / 2))"
        self._sectors = f"greatest(floor(2 * pi() * {self._narrowest} / {height} / {_CELLS_PER_STRIP}), 1)"

    def to_centres(self, points: DataFrame) -> DataFrame:
        """Add each point's ``band`` and ``cell``, and snap its coordinates to the cell centre."""
        return (
            points.selectExpr(
                "*",
                f"least(floor((latitude + 90) / 180 * {self._bands}), {self._bands - 1}) AS band",
            )
            .selectExpr("*", self._cells)
            .selectExpr("*", "pmod(floor(longitude / 360 * cells), cells) AS cell")
            .withColumn("latitude", F.expr(f"degrees({self._middle})"))
            .withColumn("longitude", F.expr("(cell + 0.5D) / cells * 360"))
        )

    def in_block(self, centres: DataFrame) -> DataFrame:
        """Add the block keys, ``zone`` and ``sector``, of each centre."""
        with_zone = centres.selectExpr("*", f"band div {_CELLS_PER_STRIP} AS zone")
        return with_zone.selectExpr(
            "*", f"floor(longitude / 360 * {self._sectors}) AS sector"
        )

    def in_blocks_around(self, strips: DataFrame, radius_m: float) -> DataFrame:
        """Replicate each strip to every block (``zone``, ``sector``) that may be within ``radius_m`` of it."""
        angular_radius = radius_m / EARTH_RADIUS_M
        south, north = self._bands_around(angular_radius)
        sine = f"{double_literal(math.sin(min(angular_radius, math.pi / 2)))} / {self._narrowest}"
        west, east = (
            f"((strip & 4294967295) + {offset}) * {_CELLS_PER_STRIP} / cells"
            for offset in (0, 1)
        )
        last_sector = f"least(floor(({east} + turns) * sectors), first + sectors - 1)"
        return (
            strips.selectExpr("*", "shiftright(strip, 32) AS band")
            .selectExpr(
                "*",
                self._cells,
                f"explode(sequence({south} div {_CELLS_PER_STRIP}, {north} div {_CELLS_PER_STRIP})) AS zone",
            )
            .selectExpr(
                "*",
                f"{self._sectors} AS sectors",
                f"if({sine} < 1, asin({sine}) / 2 / pi(), 0.5D) AS turns",
            )
            .selectExpr("*", f"floor(({west} - turns) * sectors) AS first")
            .selectExpr("*", f"explode(sequence(first, {last_sector})) AS sector")
            .selectExpr(
                "zone", "pmod(sector, sectors) AS sector", "band", "strip", "before"
            )
        )

    def runs_in_circle(self, centres: DataFrame, radius_m: float) -> DataFrame:
        """Return the ``first`` and ``last`` cell inside each centre's circle, for every band it overlaps.

        Cell indices are not wrapped at the end of the band. Around a pole, a run covers the whole band.
        """
        angular_radius = radius_m / EARTH_RADIUS_M
        bands = f"sequence({', '.join(self._bands_around(angular_radius))})"
        # The haversine formula, solved for the difference in longitude.
        longitude_term = f"{double_literal(math.sin(angular_radius / 2) ** 2)} - pow(sin(({self._middle} - radians(latitude)) / 2), 2)"
        sine = f"sqrt(greatest({longitude_term}, 0) / (cos(radians(latitude)) * cos({self._middle})))"
        last_cell = "if(turns < 0.5D, floor((longitude / 360 + turns) * cells - 0.5D), first + cells - 1)"
        return (
            centres.selectExpr(*COORDINATES, "by_band", f"explode({bands}) AS band")
            .selectExpr(*COORDINATES, "band", "by_band[band] AS strips")
            .filter("strips IS NOT NULL")
            .selectExpr("*", self._cells, f"asin(least({sine}, 1)) / pi() AS turns")
            .selectExpr("*", "ceil((longitude / 360 - turns) * cells - 0.5D) AS first")
            .selectExpr("*", f"{last_cell} AS last")
        )

    def _bands_around(self, angular_radius: float) -> tuple[str, str]:
        max_offset = math.floor(angular_radius * self._bands / math.pi)
        return (
            f"greatest(band - {max_offset}, 0)",
            f"least(band + {max_offset}, {self._bands - 1})",
        )


def _strip_key_sql(cell: str) -> str:
    return f"shiftleft(band, 32) + {cell} div {_CELLS_PER_STRIP}"


def _compute_prefix_sums(occupied_cells: DataFrame) -> DataFrame:
    """Compute the prefix sum array ``before`` for each occupied strip: its store count west of each cell."""
    strips = occupied_cells.groupBy(F.expr(f"{_strip_key_sql('cell')} AS strip")).agg(
        F.expr(
            f"collect_list(struct(cell % {_CELLS_PER_STRIP} AS place, weight)) AS members"
        )
    )
    prefix_sum = "aggregate(members, 0L, (total, member) -> total + if(member.place < place, member.weight, 0))"
    return strips.selectExpr(
        "strip",
        f"transform(sequence(0, {_CELLS_PER_STRIP}), place -> {prefix_sum}) AS before",
    )


def _by_block(strips: DataFrame) -> DataFrame:
    """Collect each block's strips into ``by_band``, a nested map of band -> strip -> prefix sums."""
    bands = strips.groupBy(*_BLOCK_KEYS, "band").agg(
        F.expr("map_from_entries(collect_list((strip, before))) AS strips")
    )
    return bands.groupBy(*_BLOCK_KEYS).agg(
        F.expr("map_from_entries(collect_list((band, strips))) AS by_band")
    )


def _split_runs_by_strip(runs: DataFrame) -> DataFrame:
    """Split each run into one segment per strip, from ``from_cell`` (inclusive) to ``to_cell`` (exclusive)."""
    starts = f"sequence(first - pmod(first, {_CELLS_PER_STRIP}), greatest(first, last), {_CELLS_PER_STRIP})"
    return runs.selectExpr("*", f"explode({starts}) AS start").selectExpr(
        *COORDINATES,
        f"strips[{_strip_key_sql('pmod(start, cells)')}] AS before",
        "int(greatest(first - start, 0)) AS from_cell",
        f"int(least(last + 1 - start, {_CELLS_PER_STRIP})) AS to_cell",
    )
