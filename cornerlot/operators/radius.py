"""Exact distance joins that find the targets within a radius of each probe point."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cornerlot.functions.values import double_literal
from cornerlot.operators.boxes import GROUP, LABEL, VALUE, PointBoxTree, Points
from cornerlot.operators.partitioning import (
    NO_SALTS,
    detect_hot_keys,
    is_broadcastable,
    lookup_join,
    many_to_many_join,
    ensure_parallelism,
    task_count,
)
from cornerlot.operators.spaces import Surface, prefix_target_columns
from cornerlot.operators.spots import COORDINATES
from cornerlot.operators.tiles import TilePartitioner, to_point_arrays
from cornerlot.settings import DENSE_CELL_ROWS, HOT_KEY_ROWS
from cornerlot.storage import Checkpoint, checkpoint, materialize_partitioned

_CELLS_PER_PROBE = 4

# Wider blocks replicate fewer targets across their boundaries, but increase partition skew.
_RADII_PER_BLOCK = 16

# Salting a block replicates the targets of many cells, so its probe limit is this multiple of the hot key threshold.
_HOT_KEYS_PER_BLOCK = 4

# Up to this target-to-probe ratio, replicating targets shuffles less than replicating probes and their partial sums.
_PROBE_COST_IN_TARGETS = 1.5

_AGGREGATE_UFUNCS = {"sum": np.add, "min": np.minimum, "bit_or": np.bitwise_or}


def join_within_radius(
    probes: Checkpoint,
    targets: Checkpoint,
    surface: Surface,
    radius: float,
    group_keys: Sequence[str],
    same: Sequence[str] = (),
    crowded_targets: bool = False,
    by_block: bool = False,
) -> DataFrame:
    """Return the probe-target pairs within ``radius`` that match on ``same``, with squared distance ``gap2``.

    This is a single equi-join: each target is keyed by its grid cell, and each probe is exploded to
    the four surrounding cells. The smaller side is broadcast if it fits the threshold, so the other is
    only scanned. In a shuffle join, the targets are exploded instead unless they far outnumber the
    probes, so each probe is shuffled once and its pairs can be aggregated in one task. ``group_keys``
    are the probe columns by which the caller will group the pairs. Cells with skewed probe counts are
    salted, and with ``crowded_targets`` so are cells with skewed target counts.

    ``by_block`` greatly reduces shuffle volume. It is intended for narrow rows that still have the
    ``latitude`` and ``longitude`` they were projected from, and for targets without dense cells.
    """
    join_keys = ["cell", *same]

    def explode_cells(points: DataFrame) -> DataFrame:
        return surface.around(points, radius)

    def assign_cell(points: DataFrame) -> DataFrame:
        return surface.in_cell(points, radius)

    def broadcast_sorted(df: DataFrame) -> DataFrame:
        # Sort so that each cell's rows are contiguous, which avoids CPU cache misses.
        return F.broadcast(df.sortWithinPartitions(*join_keys))

    exploded_probe_rows = _CELLS_PER_PROBE * probes.rows
    needs_shuffle = not is_broadcastable(
        probes.frame, min(targets.rows, exploded_probe_rows)
    )
    if needs_shuffle and by_block:
        candidates = _join_by_block(probes, targets, surface, radius, same)
    elif needs_shuffle:
        key_probes, key_targets = (
            (assign_cell, explode_cells)
            if targets.rows <= _PROBE_COST_IN_TARGETS * probes.rows
            else (explode_cells, assign_cell)
        )
        salts = [detect_hot_keys(probes.frame, join_keys, keyed=key_probes)]
        salts.append(
            detect_hot_keys(targets.frame, join_keys, keyed=key_targets)
            if crowded_targets
            else NO_SALTS
        )
        candidates = many_to_many_join(
            key_probes(probes.frame),
            prefix_target_columns(key_targets(targets.frame), join_keys),
            join_keys,
            salts,
        )
    elif targets.rows <= exploded_probe_rows:
        candidates = explode_cells(ensure_parallelism(probes.frame, *group_keys)).join(
            broadcast_sorted(
                prefix_target_columns(assign_cell(targets.frame), join_keys)
            ),
            join_keys,
        )
    else:
        streamed_targets = prefix_target_columns(
            assign_cell(ensure_parallelism(targets.frame, *surface.axes)), join_keys
        )
        candidates = broadcast_sorted(explode_cells(probes.frame)).join(
            streamed_targets, join_keys
        )
    pairs = candidates.selectExpr("* EXCEPT (cell)", f"{surface.gap2} AS gap2")
    return pairs.filter(f"gap2 <= {double_literal(surface.gap(radius) ** 2)}")


def _join_by_block(
    probes: Checkpoint,
    targets: Checkpoint,
    surface: Surface,
    radius: float,
    same: Sequence[str],
) -> DataFrame:
    """Run the grid join with neighbouring cells co-located in one partition.

    Each probe is shuffled to its own block; targets are also replicated to the blocks they border. Axes
    and cells are computed after the shuffle, so the four exploded copies of a point are never shuffled.
    Hot blocks are salted: their probes are split across tasks, each with a copy of the block's targets.
    """
    block_exprs, block_keys = surface.blocks(surface.axes, radius, _RADII_PER_BLOCK), [
        "block",
        *same,
    ]

    def assign_block(points: DataFrame) -> DataFrame:
        return points.selectExpr("*", f"{block_exprs[0]} AS block")

    probe_df = assign_block(probes.frame)
    target_df = targets.frame.selectExpr(
        "*", f"explode(array_distinct(array({', '.join(block_exprs)}))) AS block"
    )
    hot_blocks = detect_hot_keys(
        probes.frame,
        block_keys,
        keyed=assign_block,
        limit=_HOT_KEYS_PER_BLOCK * HOT_KEY_ROWS.of(probe_df),
    )
    if hot_blocks.table is not None:
        probe_df, target_df, block_keys = (
            hot_blocks.deal(probe_df, block_keys, "_salt"),
            hot_blocks.copy(target_df, block_keys, "_salt"),
            [*block_keys, "_salt"],
        )
    # Blocks are more skewed than cells, so use at least twice the configured number of shuffle partitions.
    min_partitions = 2 * int(
        probe_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_partitions = max(
        min_partitions,
        task_count(probe_df, _CELLS_PER_PROBE * (probes.rows + targets.rows)),
    )

    def partition_and_assign_cells(
        points: DataFrame, should_explode: bool
    ) -> DataFrame:
        # Non-nullable keys stop the join from adding null checks, which would evaluate the keys again.
        partition_id = f"coalesce(pmod(hash({', '.join(block_keys)}), {num_partitions}), 0) AS task"
        # Unlike hash partitioning, partitioning by id also satisfies a join with additional keys.
        partitioned = surface.place(
            points.drop(*surface.axes)
            .selectExpr("*", partition_id)
            .repartitionById(num_partitions, "task")
        )
        with_cells = (
            surface.around(partitioned, radius)
            if should_explode
            else surface.in_cell(partitioned, radius)
        )
        return with_cells.withColumn("cell", F.expr("coalesce(cell, 0)"))

    join_keys = ["cell", "task", *block_keys]
    explode_probes = probes.rows <= targets.rows
    sides = partition_and_assign_cells(probe_df, explode_probes), prefix_target_columns(
        partition_and_assign_cells(target_df, not explode_probes), join_keys
    )
    return many_to_many_join(*sides, join_keys, [NO_SALTS, NO_SALTS]).drop(
        "task", "block", "_salt"
    )


class RadiusSearch:
    """Aggregate the targets around each probe without materializing every pair in dense cells.

    Targets in sparse cells are matched by the grid join. Those in dense cells are partitioned into
    tiles instead, where a bounding box of targets that lies fully in range is aggregated in one step.

    Args:
        targets: points projected onto ``surface``.
        radii: one or more distances; the largest bounds the search.
        merge: maps each non-null target column to its aggregate function (sum, min or bit_or).
        same: additional join keys on which a probe and a target must match.
        label: a non-null target column whose distinct values are aggregated separately.
        compared: a non-null numeric column on both sides; adds ``at_most``, which is true if the
            targets' value is less than or equal to the probe's.
        enough: early termination threshold for callers that only check whether this many targets (per
            label) are in range; counting in dense cells may stop once it is reached.
        may_crowd: pass False to skip the density count if the targets are a subset of those of a search
            whose ``has_crowds`` was False.
        by_block: whether probes and targets are unique locations with coordinates; see ``join_within_radius``.
    """

    def __init__(
        self,
        targets: Checkpoint,
        surface: Surface,
        radii: Sequence[float],
        merge: Mapping[str, str],
        *,
        same: Sequence[str] = (),
        label: str | None = None,
        compared: str | None = None,
        enough: int | None = None,
        may_crowd: bool = True,
        by_block: bool = False,
    ):
        if not radii or min(radii) <= 0:
            raise ValueError(f"radii must be positive, got {list(radii)}")
        self._surface = surface
        self._radii = sorted(set(radii))
        self._merge = dict(merge)
        self._same = list(same)
        self._label = label
        self._compared = compared
        self._enough = enough
        self._reach = max(radii)
        self._cell = ["cell", *same]
        self._value_width = 2 * self._reach if compared else 0.0
        self._crowded_cells = self._tiles = self._by_region = None
        self._by_block = by_block

        position_columns = [*surface.axes, *(COORDINATES if by_block else ())]
        points = targets.frame.select(
            *position_columns, *same, *filter(None, (label, compared)), *merge
        )
        self._sparse = Checkpoint(points, targets.rows)
        if may_crowd and targets.rows > DENSE_CELL_ROWS.of(points):
            self._set_crowds_apart()

    @property
    def has_crowds(self) -> bool:
        """Whether any cell has too many targets for the grid join."""
        return self._tiles is not None

    def file_by_place(self) -> None:
        """Materialize the targets partitioned by region, so later searches can use partition pruning."""
        region = self._surface.region(self._surface.axes)
        points = self._sparse.frame.drop(*COORDINATES).selectExpr(
            "*", f"{region} AS region"
        )
        self._by_region, self._by_block = (
            materialize_partitioned(points, "region"),
            False,
        )
        if self._tiles:
            self._tiles.file_by_tile()

    def neighbours(self, probes: Checkpoint, group_keys: Sequence[str]) -> DataFrame:
        """Return partial aggregates of the targets in range, for the caller to group by ``group_keys``.

        Each row has a probe's columns, the ``near_`` columns of one or more targets, and ``ring``, the
        smallest radius that contains those targets. Every target in range of a probe contributes to
        exactly one of that probe's rows, unless ``enough`` is set.
        """
        surface = self._surface
        ring_cases = " ".join(
            f"WHEN gap2 <= {double_literal(surface.gap(r) ** 2)} THEN {double_literal(r)}"
            for r in self._radii
        )
        targets = self._sparse_around(probes)
        pairs = join_within_radius(
            probes,
            targets,
            surface,
            self._reach,
            group_keys,
            self._same,
            by_block=self._by_block,
        )
        sparse_matches = pairs.selectExpr(
            *probes.frame.columns,
            f"CASE {ring_cases} END AS ring",
            *[f"near_{name}" for name in (self._label, *self._merge) if name],
            *(
                [f"near_{self._compared} <= {self._compared} AS at_most"]
                if self._compared
                else []
            ),
        )
        return (
            sparse_matches.union(self._in_crowds(probes, sparse_matches.schema))
            if self._tiles
            else sparse_matches
        )

    def totals(self, probes: Checkpoint, group_keys: Sequence[str]) -> DataFrame:
        """Aggregate the ``merge`` columns over all targets in range, omitting probes with no match."""
        agg_exprs = [
            F.expr(f"{function}(near_{name}) AS {name}")
            for name, function in self._merge.items()
        ]
        return self.neighbours(probes, group_keys).groupBy(*group_keys).agg(*agg_exprs)

    def _sparse_around(self, probes: Checkpoint) -> Checkpoint:
        if self._by_region is None:
            return self._sparse
        is_near = F.col("region").isin(
            self._surface.regions_around(probes.frame, self._reach)
        )
        return self._sparse.map(
            lambda _: self._by_region.filter(is_near).drop("region")
        )

    def _set_crowds_apart(self) -> None:
        with_cells = self._surface.in_cell(self._sparse.frame, self._reach)
        dense_cells = (
            with_cells.groupBy(*self._cell)
            .count()
            .filter(f"count > {DENSE_CELL_ROWS.of(with_cells)}")
        )
        self._crowded_cells = checkpoint(
            dense_cells.selectExpr(
                *self._cell, f"monotonically_increasing_id() AS {GROUP}"
            )
        )
        if self._crowded_cells.rows:
            dense_targets = self._crowd_members(with_cells.drop(*COORDINATES))
            sparse_targets = self._in_crowded_cells(with_cells, "anti").drop("cell")
            self._sparse = Checkpoint(
                sparse_targets, self._sparse.rows - dense_targets.rows
            )
            self._tiles = TilePartitioner(
                dense_targets,
                self._surface.axes,
                per_task=1,
                value_width=self._value_width,
            )

    def _in_crowded_cells(self, df: DataFrame, how: str) -> DataFrame:
        return lookup_join(
            df,
            self._crowded_cells.frame,
            self._cell,
            how,
            lookup_rows=self._crowded_cells.rows,
        )

    def _crowd_members(self, df: DataFrame) -> Checkpoint:
        value_exprs = [f"{self._compared} AS {VALUE}"] if self._compared else []
        return checkpoint(
            self._in_crowded_cells(df, "inner").selectExpr(
                "* EXCEPT (cell)", *value_exprs
            )
        )

    def _in_crowds(self, probes: Checkpoint, schema: StructType) -> DataFrame:
        surface = self._surface
        extents = self._tiles.extents
        label = self._label
        aggregations = self._merge
        probe_columns = probes.frame.columns
        radii = np.array(self._radii, float)
        value_width = self._value_width
        squared_radii = np.array([surface.gap(radius) ** 2 for radius in radii])
        count_threshold = self._enough

        def route_to_tiles(points: Points) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            search_radii = np.full(len(points[GROUP]), surface.gap(radii[-1]))
            probe_idx, tile_idx, _ = extents.in_reach(points, search_radii)
            return probe_idx, tile_idx, search_radii

        def aggregate_tile(tile_probes: pa.Table, targets: pa.Table) -> pa.Table:
            points = to_point_arrays(targets, surface.axes)
            if label:
                labels = targets[label].unique()
                points[LABEL] = pc.index_in(targets[label], labels).to_numpy()
            measures = [
                (_AGGREGATE_UFUNCS[function], targets[name].to_numpy())
                for name, function in aggregations.items()
            ]
            tree = PointBoxTree(points, surface.axes, value_width)
            buckets, totals = tree.totals(
                to_point_arrays(tile_probes, surface.axes),
                squared_radii,
                measures,
                count_threshold,
            )
            probe_idx, label_idx, ring_idx, at_most = buckets
            columns = {
                **{name: tile_probes[name].take(probe_idx) for name in probe_columns},
                **{f"near_{name}": total for name, total in zip(aggregations, totals)},
                **({f"near_{label}": labels.take(label_idx)} if label else {}),
                "ring": radii[ring_idx],
                "at_most": at_most.astype(bool),
            }
            return pa.table(columns).select(schema.names)

        dense_cell_probes = self._crowd_members(
            surface.around(probes.frame, self._reach)
        )
        return self._tiles.join(
            dense_cell_probes, route_to_tiles, aggregate_tile, schema
        )
