"""Spatial partitioning with tiles that adapt to the density of the data.

A fixed grid works for a fixed radius at typical densities. Searches with no maximum distance, and
searches within dense cells, need tiles that are small where points are dense and large where they
are sparse. As in Spark's range partitioning, the boundaries come from a bounded sample; the sample
only affects how rows are partitioned, never which rows appear in the result.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from cornerlot.operators.boxes import GROUP, VALUE, KdPartition, Level, BoxTree, Points
from cornerlot.operators.partitioning import ensure_parallelism, task_count
from cornerlot.settings import BROADCAST_ROWS, TASK_ROWS
from cornerlot.storage import Checkpoint, checkpoint, materialize_partitioned

_TILE_FIELD = StructField("tile", LongType())
_SEARCH_RADIUS_FIELD = StructField("reach", DoubleType())
_CALLS_PER_TASK = 4
_SAMPLES_PER_TILE = 256
_MIN_SAMPLES_PER_TILE = 8

# Maps query points to the query index and tile ID of every assignment, plus each query's search radius.
Router = Callable[[Points], tuple[np.ndarray, np.ndarray, np.ndarray]]

# The name of a salt column and the number of salt buckets for each tile.
SaltSpec = tuple[str, np.ndarray]


@dataclass(frozen=True)
class DerivedColumns:
    """``columns`` that ``add`` recomputes from the other columns, which is cheaper than shuffling them."""

    columns: Sequence[str]
    add: Callable[[DataFrame], DataFrame]


_NO_DERIVED_COLUMNS = DerivedColumns((), lambda df: df)


def to_point_arrays(
    batch: pa.Table | pa.RecordBatch, axes: Sequence[str]
) -> dict[str, np.ndarray]:
    """Return the axis, group and value columns present in ``batch`` as NumPy arrays."""
    return {
        name: batch[name].to_numpy()
        for name in (*axes, GROUP, VALUE)
        if name in batch.schema.names
    }


class TilePartitioner:
    """Partitions ``targets`` into balanced tiles, ``per_task`` for each task that the row count warrants.

    ``sample`` holds the sampled targets and ``extents`` the exact bounding box of every tile. Neither has
    more entries than the broadcast limit. With no targets, ``rows`` is 0 and both are None.
    """

    def __init__(
        self,
        targets: Checkpoint,
        axes: Sequence[str],
        per_task: int,
        value_width: float = 0.0,
    ):
        self._axes, self.rows = axes, targets.rows
        self.sample = self.extents = None
        if not self.rows:
            return
        desired_tiles = per_task * task_count(targets.frame, self.rows)
        self.sample = self._sample(targets, desired_tiles)
        max_tiles = max(1, len(self.sample[axes[0]]) // _MIN_SAMPLES_PER_TILE)
        depth = min(desired_tiles, max_tiles).bit_length() - 1
        kd_partition = KdPartition(self.sample, axes, depth, value_width)

        def add_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.append_column(
                    "tile", pa.array(kd_partition.locate(to_point_arrays(batch, axes)))
                )

        self._tiled = checkpoint(
            targets.frame.mapInArrow(
                add_tile, StructType([*targets.frame.schema, _TILE_FIELD])
            )
        ).frame
        self.extents = BoxTree(self._measure(2**depth), axes)

    def file_by_tile(self) -> None:
        """Materialize the targets partitioned by tile, so that joins with few queries can use partition pruning."""
        if self.rows:
            self._tiled = materialize_partitioned(self._tiled, "tile")

    def join(
        self,
        queries: Checkpoint,
        route: Router,
        compare: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType,
        derived: DerivedColumns = _NO_DERIVED_COLUMNS,
    ) -> DataFrame:
        """Assign query points to tiles with ``route`` and apply ``compare(queries, targets)`` to each cogroup.

        Salting bounds both sides of each call. A tile with many queries is replicated and its queries are
        spread over the replicas; a tile with too many targets is sharded and its queries go to every shard.
        Routed queries gain a ``reach`` column with their search radius. The ``derived`` columns are not shuffled.
        """
        query_df = queries.frame
        if not queries.rows or not self.rows:
            return query_df.sparkSession.range(0).select(
                *[F.lit(None).cast(f.dataType).alias(f.name) for f in schema]
            )
        axes = self._axes
        tile_sizes = self.extents.levels[0].count
        sample = self._sample(queries, len(tile_sizes))
        queries_per_tile = (
            np.bincount(route(sample)[1], minlength=len(tile_sizes))
            * queries.rows
            / len(sample[axes[0]])
        )
        shard_counts = np.ceil(tile_sizes / TASK_ROWS.of(query_df))
        estimated_rows = (queries_per_tile * shard_counts).sum() + self.rows
        num_tasks = task_count(query_df, math.ceil(estimated_rows))
        replica_counts = np.ceil(
            queries_per_tile * num_tasks * _CALLS_PER_TASK / estimated_rows
        )

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                query_indices, tile_ids, search_radii = route(
                    to_point_arrays(batch, axes)
                )
                routed_batch = batch.take(query_indices).append_column(
                    "reach", pa.array(search_radii[query_indices])
                )
                yield routed_batch.append_column("tile", pa.array(tile_ids))

        input_df = (
            derived.add(ensure_parallelism(query_df.drop(*derived.columns)))
            if num_tasks > 1
            else query_df
        )
        routed_df = input_df.mapInArrow(
            route_queries,
            StructType([*input_df.schema, _SEARCH_RADIUS_FIELD, _TILE_FIELD]),
        )

        # If the sample covers every query, as in a small micro-batch, tiles with no queries can skip the shuffle.
        is_fully_sampled = len(sample[axes[0]]) == queries.rows
        target_df = (
            self._tiled.where(f"{_tile_lookup_sql(replica_counts)} > 0")
            if is_fully_sampled
            else self._tiled
        )
        replica_salt = ("copy", np.maximum(replica_counts, 1))
        shard_salt = ("shard", np.maximum(shard_counts, 1))
        grouped_queries = _group_by_salted_tile(
            routed_df, derived, num_tasks, replica_salt, shard_salt
        )
        cogrouped = grouped_queries.cogroup(
            _group_by_salted_tile(
                target_df, derived, num_tasks, shard_salt, replica_salt
            )
        )
        return cogrouped.applyInArrow(_skip_empty_groups(compare, schema), schema)

    def _sample(self, points: Checkpoint, num_tiles: int) -> dict[str, np.ndarray]:
        sample_size = min(
            num_tiles * _SAMPLES_PER_TILE,
            max(_SAMPLES_PER_TILE, BROADCAST_ROWS.of(points.frame)),
        )
        columns = [
            name for name in points.frame.columns if name in (*self._axes, GROUP, VALUE)
        ]
        sampled_df = points.frame.select(*columns).sample(
            min(1.0, sample_size / points.rows), seed=1
        )
        return to_point_arrays(sampled_df.toArrow(), self._axes)

    def _measure(self, num_tiles: int) -> Level:
        columns = list(self.sample)
        bound_exprs = [
            F.expr(f"{agg}({name}) AS {agg}_{name}")
            for agg in ("min", "max")
            for name in columns
        ]
        tile_stats = (
            self._tiled.groupBy("tile")
            .agg(F.expr("count(*) AS size"), *bound_exprs)
            .toArrow()
        )
        # An empty tile reuses another tile's bounding box; its size is 0, so no queries are routed to it.
        row_indices = np.zeros(num_tiles, dtype=np.int64)
        row_indices[tile_stats["tile"].to_numpy()] = np.arange(len(tile_stats))
        ordered_stats = tile_stats.take(row_indices)
        return Level(
            {name: ordered_stats[f"min_{name}"].to_numpy() for name in columns},
            {name: ordered_stats[f"max_{name}"].to_numpy() for name in columns},
            np.where(
                ordered_stats["tile"].to_numpy() == np.arange(num_tiles),
                ordered_stats["size"].to_numpy(),
                0,
            ),
        )


def _group_by_salted_tile(
    df: DataFrame,
    derived: DerivedColumns,
    num_tasks: int,
    hashed_salt: SaltSpec,
    exploded_salt: SaltSpec,
) -> GroupedData:
    """Group by salted tile, hashing each row to one ``hashed_salt`` and replicating it for every ``exploded_salt``."""
    salted_df = df.drop(*derived.columns).selectExpr(
        "*",
        f"int(pmod(xxhash64(*), {_tile_lookup_sql(hashed_salt[1])})) AS {hashed_salt[0]}",
        f"explode(sequence(0, {_tile_lookup_sql(exploded_salt[1])} - 1)) AS {exploded_salt[0]}",
    )
    return derived.add(
        salted_df.repartition(num_tasks, "tile", "copy", "shard")
    ).groupBy("tile", "copy", "shard")


def _tile_lookup_sql(counts: np.ndarray) -> str:
    return f"array({', '.join(str(int(count)) for count in counts)})[tile]"


def _skip_empty_groups(
    compare: Callable[[pa.Table, pa.Table], pa.Table], schema: StructType
):
    arrow_schema = to_arrow_schema(schema)

    def compare_if_nonempty(queries: pa.Table, targets: pa.Table) -> pa.Table:
        return (
            compare(queries, targets)
            if len(queries) and len(targets)
            else arrow_schema.empty_table()
        )

    return compare_if_nonempty
