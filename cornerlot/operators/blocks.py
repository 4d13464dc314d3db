"""Neighbour counts from a spatial self-join that needs one shuffle, regardless of table size.

The globe is partitioned into blocks many radii wide. Each row is shuffled to its own block, and is
replicated to an adjacent block only if it lies in that block's halo (boundary buffer). All of a row's
neighbours are then in the same partition, so grid indexing, pairing and aggregation need no further
shuffle, and the counts do not have to be joined back.
"""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cornerlot.functions.values import double_literal, quote_identifier
from cornerlot.operators.partitioning import lookup_join, task_count
from cornerlot.operators.spaces import GLOBE
from cornerlot.operators.spots import COORDINATES
from cornerlot.settings import DENSE_CELL_ROWS
from cornerlot.storage import checkpoint

BLOCK_COLUMN = "_block"

# Wider blocks replicate fewer halo rows, but increase partition skew.
_RADII_PER_BLOCK = 32

_SAMPLES_PER_DENSE_CELL = 100

# Within a partition, each row is replicated to its surrounding grid cells.
_CELLS_PER_ROW = 4


class SpatialBlocks:
    """Geolocated rows partitioned by block. ``radii`` maps each count column to its radius in haversine metres.

    Blocks with a dense cell have too many pairs to enumerate. Their rows are split out into ``crowds``
    (None if there are none) for the caller to count per ``BLOCK_COLUMN`` and pass to ``without_rims``.
    Dense blocks are detected by sampling, which affects performance but never the counts.
    """

    def __init__(self, df: DataFrame, radii: Mapping[str, float]):
        if not radii or min(radii.values()) <= 0:
            raise ValueError(f"radii must be positive, got {list(radii.values())}")
        self._columns = df.columns
        self._radii = radii
        self._reach = max(radii.values())
        dense_threshold = DENSE_CELL_ROWS.of(df)
        fraction = _SAMPLES_PER_DENSE_CELL / max(
            dense_threshold, _SAMPLES_PER_DENSE_CELL
        )
        sample = GLOBE.place(
            self._dealt(df.select(*COORDINATES).sample(fraction, seed=1))
        )
        cell_counts = (
            GLOBE.in_cell(sample, self._reach).groupBy(BLOCK_COLUMN, "cell").count()
        )
        block_stats = checkpoint(
            cell_counts.groupBy(BLOCK_COLUMN).agg(
                F.expr("sum(count) AS sampled"),
                F.expr(
                    f"max(count) > {double_literal(fraction * dense_threshold)} AS is_crowded"
                ),
            ),
            sampled="coalesce(sum(sampled), 0)",
            crowded="count_if(is_crowded)",
        )
        estimated_rows = math.ceil(
            _CELLS_PER_ROW * block_stats.measured["sampled"] / fraction
        )
        self._tasks = max(
            task_count(df, estimated_rows),
            df.sparkSession.sparkContext.defaultParallelism,
        )
        self._sparse, self.crowds = self._dealt(df), None
        if num_dense := block_stats.measured["crowded"]:
            dense_blocks = block_stats.frame.filter("is_crowded").select(BLOCK_COLUMN)
            self.crowds = checkpoint(
                lookup_join(
                    self._sparse,
                    dense_blocks,
                    [BLOCK_COLUMN],
                    "semi",
                    lookup_rows=num_dense,
                )
            ).frame
            self._sparse = lookup_join(
                self._sparse,
                dense_blocks,
                [BLOCK_COLUMN],
                "anti",
                lookup_rows=num_dense,
            )

    def counts(self, is_known: str = "false") -> DataFrame:
        """Return the rows in sparse blocks with their neighbour count for each radius, including the row itself.

        Rows matching the SQL predicate ``is_known`` are never compared with each other. They count
        only non-matching rows, and are omitted if none is in range.
        """
        aliases = [
            name if name in COORDINATES else f"_kept_{i}"
            for i, name in enumerate(self._columns)
        ]
        partitioned = self._sparse.repartition(self._tasks, BLOCK_COLUMN).selectExpr(
            BLOCK_COLUMN,
            "_copy",
            f"{is_known} AS is_known",
            *[
                f"{quote_identifier(name)} AS {alias}"
                for name, alias in zip(self._columns, aliases)
            ],
        )
        indexed = GLOBE.in_cell(
            GLOBE.place(partitioned), self._reach
        ).withColumnRenamed("cell", "own_cell")
        probe = f"struct({', '.join([*aliases, *GLOBE.axes])}, is_known)"
        target = f"struct({', '.join(f'{axis} AS near_{axis}' for axis in GLOBE.axes)})"
        cells = (
            GLOBE.around(indexed, self._reach)
            .groupBy(BLOCK_COLUMN, "cell")
            .agg(
                F.expr(
                    f"collect_list(if(_copy = 0 AND cell = own_cell, {probe}, NULL)) AS probes"
                ),
                F.expr(f"collect_list(if(is_known, {target}, NULL)) AS known"),
                F.expr(f"collect_list(if(is_known, NULL, {target})) AS others"),
            )
        )
        # The row id distinguishes duplicate rows. It is never shuffled, so a task retry can safely assign new ids.
        pairs = (
            cells.selectExpr(
                BLOCK_COLUMN, "probes", "others", "concat(known, others) AS everyone"
            )
            .selectExpr(BLOCK_COLUMN, "others", "everyone", "inline(probes)")
            .selectExpr("*", "monotonically_increasing_id() AS serial")
            .selectExpr(
                BLOCK_COLUMN,
                "serial",
                *aliases,
                *GLOBE.axes,
                "inline(if(is_known, others, everyone))",
            )
            .filter(_within_radius(self._reach))
        )
        count_exprs = [
            F.expr(f"count_if({_within_radius(radius)})")
            for radius in self._radii.values()
        ]
        neighbour_counts = pairs.groupBy(BLOCK_COLUMN, "serial", *aliases).agg(
            *count_exprs
        )
        return neighbour_counts.drop(BLOCK_COLUMN, "serial").toDF(
            *self._columns, *self._radii
        )

    @staticmethod
    def without_rims(df: DataFrame) -> DataFrame:
        """Drop halo replicas, keeping only the copy of each row from its own block."""
        return df.filter("_copy = 0").drop(BLOCK_COLUMN, "_copy")

    def _dealt(self, df: DataFrame) -> DataFrame:
        """Replicate each row to every block in range; ``_copy`` is 0 in the row's own block."""
        axes = [f"_{axis}" for axis in GLOBE.axes]
        block_exprs = GLOBE.blocks(axes, self._reach, _RADII_PER_BLOCK)
        projected = df.selectExpr(
            "*",
            *[
                f"{sql} AS {axis}"
                for axis, sql in zip(axes, GLOBE.position(*COORDINATES))
            ],
        )
        explode_expr = f"posexplode(array_distinct(array({', '.join(block_exprs)}))) AS (_copy, {BLOCK_COLUMN})"
        return projected.selectExpr(*map(quote_identifier, df.columns), explode_expr)


def _within_radius(radius: float) -> str:
    return f"{GLOBE.gap2} <= {double_literal(GLOBE.gap(radius) ** 2)}"
