"""Nearest-neighbour joins with no maximum distance."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cornerlot.operators.boxes import GROUP, VALUE, PointBoxTree, Points
from cornerlot.operators.partitioning import task_count
from cornerlot.operators.spaces import Space, prefix_target_columns
from cornerlot.operators.tiles import DerivedColumns, TilePartitioner, to_point_arrays
from cornerlot.storage import Checkpoint

# Hash of a probe's keys, used to partition its candidate matches.
PROBE_COLUMN = "_probe"

# Targets within this margin of the k-th nearest remain candidates, so the reported distance resolves near-ties.
_TIE_MARGIN = 1e-6


class NearestSearch:
    """Exact search for the ``k`` nearest targets to each probe, at any distance.

    The k-th nearest *sampled* target bounds a probe's search radius. The probe is routed to the tiles
    within that radius (usually one), each tile returns its nearest targets, and a window ranks the
    candidates. This takes two shuffles, whether the targets around a probe are dense or sparse.

    Args:
        targets: points in ``space``, with few rows per location.
        tie_break: the target column used to break distance ties, in ascending order.
        same: a non-null integer column on which a probe and a target must match.
        since: a non-null numeric column; a target matches only if its value is at most the probe's.
    """

    def __init__(
        self,
        targets: Checkpoint,
        space: Space,
        k: int = 1,
        *,
        tie_break: str | None = None,
        same: str | None = None,
        since: str | None = None,
    ):
        if k < 1:
            raise ValueError(f"k must be at least 1, got {k}")
        self._space, self._k = space, k
        self._order = "distance" + (f", near_{tie_break}" if tie_break else "")
        self._roles = {
            role: F.col(column)
            for role, column in ((GROUP, same), (VALUE, since))
            if column
        }
        self._answer = targets.frame.drop(*space.derived_axes)
        self._tiles = TilePartitioner(
            targets.map(self._with_roles), space.axes, per_task=4
        )

    def file_by_place(self) -> None:
        """Store the targets by tile, so that a search with few probes reads only the tiles around them."""
        self._tiles.file_by_tile()

    def search(self, probes: Checkpoint, keys: Sequence[str]) -> DataFrame:
        """Return up to ``k`` rows per probe: its columns, ``near_``-prefixed target columns, ``distance`` and ``rank_no``.

        ``keys`` identify a probe. A window partitioned by ``PROBE_COLUMN`` and the keys needs no further shuffle.
        """
        axes = self._space.axes
        k = self._k
        extents = self._tiles.extents
        sample_tree = (
            PointBoxTree(self._tiles.sample, axes) if self._tiles.rows else None
        )
        probe_df = probes.frame.drop(*self._space.derived_axes)
        target_columns = self._answer.columns
        probe_columns = probe_df.columns
        schema = StructType(
            [*probe_df.schema, *prefix_target_columns(self._answer).schema]
        )

        def route_probes(points: Points) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            *_, radii = sample_tree.closest(
                points, np.full(len(points[axes[0]]), np.inf), k, _TIE_MARGIN
            )
            probe_idx, tile_idx, _ = extents.in_reach(points, radii, k, _TIE_MARGIN)
            # The radius prunes candidates from all but the nearest tiles. It is not worth shuffling for single-tile probes.
            return (
                probe_idx,
                tile_idx,
                np.where(
                    np.bincount(probe_idx, minlength=len(radii)) > 1, radii, np.inf
                ),
            )

        def search_tile(tile_probes: pa.Table, tile_targets: pa.Table) -> pa.Table:
            target_tree = PointBoxTree(to_point_arrays(tile_targets, axes), axes)
            probe_idx, target_idx, _ = target_tree.closest(
                to_point_arrays(tile_probes, axes),
                tile_probes["reach"].to_numpy(),
                k,
                _TIE_MARGIN,
            )
            sides = tile_probes.select(probe_columns).take(
                probe_idx
            ), tile_targets.select(target_columns).take(target_idx)
            return pa.table(
                [column for side in sides for column in side.columns],
                names=schema.names,
            )

        derived = DerivedColumns(
            [*self._space.derived_axes, *self._roles], self._with_derived
        )
        candidates = self._tiles.join(
            probes.map(self._with_roles), route_probes, search_tile, schema, derived
        )
        with_distance = candidates.selectExpr(
            "*", f"{self._space.distance} AS distance"
        )
        # Each probe fans out to k candidates, so repartition them instead of sorting in the tasks that produce them.
        # Partition by a hash, because a window would shuffle floating-point keys again.
        repartitioned = with_distance.repartition(
            task_count(candidates, k * probes.rows), F.hash(*keys)
        )
        rank_expr = f"row_number() OVER (PARTITION BY {PROBE_COLUMN}, {', '.join(keys)} ORDER BY {self._order}) AS rank_no"
        return (
            repartitioned.withColumn(PROBE_COLUMN, F.hash(*keys))
            .selectExpr("*", rank_expr)
            .filter(f"rank_no <= {k}")
        )

    def _with_roles(self, points: DataFrame) -> DataFrame:
        return points.withColumns(self._roles)

    def _with_derived(self, points: DataFrame) -> DataFrame:
        return self._with_roles(
            self._space.place(points) if self._space.derived_axes else points
        )
