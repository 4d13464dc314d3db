"""Single-linkage clustering of points using distributed connected components."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cornerlot.operators.partitioning import lookup_join
from cornerlot.operators.radius import RadiusSearch
from cornerlot.operators.spaces import GLOBE
from cornerlot.settings import TASK_ROWS
from cornerlot.storage import Checkpoint, checkpoint

_AXIS_BITS = 21

# Block width as a multiple of the radius. Edges are co-located by block so that few paths cross partitions.
_BLOCK_WIDTH = 512


def cluster_by_distance(
    points: Checkpoint,
    radius_m: float,
    same: Sequence[str] = (),
    may_crowd: bool = True,
) -> DataFrame:
    """Add ``group_id``, the minimum ``id`` reachable from each point in any number of hops of at most ``radius_m``.

    ``points`` must have ``GLOBE`` coordinates and a unique ``id``. Only points that match on the ``same``
    columns are connected. All points in a small voxel are already connected, so one edge between two voxels
    represents all their point pairs, keeping the edge count linear in the number of points.
    """
    voxel_exprs = (
        f"{_voxel_id(radius_m)} AS cube",
        f"{_voxel_id(_BLOCK_WIDTH * radius_m)} AS block",
    )
    indexed_points = points.map(
        lambda df: df.selectExpr("id", *GLOBE.axes, *same, *voxel_exprs)
    )
    search = RadiusSearch(
        indexed_points,
        GLOBE,
        [radius_m],
        {"id": "min"},
        same=same,
        label="cube",
        enough=1,
        may_crowd=may_crowd,
    )
    edges = (
        search.neighbours(indexed_points, ["id"])
        .filter("cube < near_cube OR (cube = near_cube AND near_id < id)")
        .groupBy(
            *same,
            "block",
            "cube",
            "near_cube",
            F.expr("if(cube = near_cube, id, 0) AS member"),
        )
        .agg(F.expr("min(id) AS node"), F.expr("min(near_id) AS other"))
    )
    roots = connected_components(
        edges.select("node", "other", "block")
    ).frame.withColumnRenamed("node", "id")
    return points.frame.join(roots, "id", "left").selectExpr(
        "* EXCEPT (root)", "coalesce(root, id) AS group_id"
    )


def connected_components(edges: DataFrame) -> Checkpoint:
    """Return ``(node, root)`` for every node in ``edges``, where ``root`` is its component's minimum node ID.

    ``edges`` has ``node``, ``other`` and a ``block`` key that is similar for nearby edges. Each task runs
    union-find on a bounded range partition. Nodes shared by several partitions connect their local roots,
    and this much smaller graph is merged recursively, so the number of passes does not scale with path length.
    """
    edge_checkpoint = checkpoint(edges)
    num_partitions = max(1, math.ceil(edge_checkpoint.rows / TASK_ROWS.of(edges)))
    partitioned_edges = (
        edge_checkpoint.frame.repartitionByRange(
            num_partitions, "block", "node", "other"
        )
        if num_partitions > 1
        else edge_checkpoint.frame.coalesce(1)
    )
    local_components = partitioned_edges.mapInArrow(
        _union_find, "node BIGINT, root BIGINT, block BIGINT"
    )
    if num_partitions == 1:
        return checkpoint(local_components.drop("block"))

    node_window = "OVER (PARTITION BY node ORDER BY root)"
    ranked_roots = local_components.selectExpr(
        "*",
        f"min(root) {node_window} AS lowest",
        f"row_number() {node_window} AS place",
    )
    local_roots = checkpoint(ranked_roots).frame
    cross_partition_edges = local_roots.filter("root != lowest").groupBy(
        F.expr("root AS node"), F.expr("lowest AS other")
    )
    global_roots = connected_components(
        cross_partition_edges.agg(F.expr("min(block) AS block"))
    )
    root_mapping = global_roots.frame.selectExpr("node AS root", "root AS final")
    relabelled = lookup_join(
        local_roots.filter("place = 1"),
        root_mapping,
        ["root"],
        lookup_rows=global_roots.rows,
    )
    return checkpoint(relabelled.selectExpr("node", "coalesce(final, root) AS root"))


def _voxel_id(diameter: float) -> str:
    """Return a SQL expression for a point's bit-packed voxel ID. IDs only repeat every 2**21 voxels along an axis."""
    mask = 2**_AXIS_BITS - 1
    return " | ".join(
        f"shiftleft({index_expr} & {mask}, {_AXIS_BITS * axis})"
        for axis, index_expr in enumerate(GLOBE.cube(diameter))
    )


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find on one partition's edges by repeatedly linking roots to lower ones and compressing paths."""
    if not (edge_batches := list(batches)):
        return
    edges = pa.Table.from_batches(edge_batches)
    endpoints = np.concatenate([edges["node"].to_numpy(), edges["other"].to_numpy()])
    nodes, first_indices, endpoints = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    yield pa.record_batch(
        {
            "node": nodes,
            "root": nodes[parent],
            "block": edges["block"].to_numpy()[first_indices % len(edges)],
        }
    )
