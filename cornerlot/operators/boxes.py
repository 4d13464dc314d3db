"""Task-local spatial index for one tile of points: k-d partitioning, bounding boxes and distance pruning.

Points are a mapping from column name to array. Besides the axes, three columns are reserved:
``GROUP`` (a probe only matches targets in its own group), ``VALUE`` (compared between probe and
target) and ``LABEL`` (targets with different labels are aggregated separately).
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np

GROUP = "group_no"
VALUE = "compared"
LABEL = "label"

Points = Mapping[str, np.ndarray]

# A reduction function and one input value per point.
Measure = tuple[np.ufunc, np.ndarray]

_POINTS_PER_BOX = 8
_BRANCHING_FACTOR = 4

# Probe-box pairs are processed in batches to bound memory use and fit in the CPU cache.
_PAIR_BATCH_SIZE = 32_768

# A probe has many more candidates than nearest neighbours, so probes are batched to limit the candidates in memory.
_PROBE_BATCH_SIZE = 2048

# For partitioning only, groups are offset along the first axis by more than the globe's diameter.
# Group order is preserved so that each box spans a narrow range of groups.
_GROUP_SPACING = 2.0**25


class KdPartition:
    """Splits points into ``2 ** depth`` equal partitions by repeated median splits on the widest dimension.

    ``order`` lists point indices by partition, padded with duplicates to equalise the sizes; ``is_first`` is
    false for the duplicates. ``value_width`` scales ``VALUE`` to that range and adds it as an extra dimension.
    """

    def __init__(
        self, points: Points, axes: Sequence[str], depth: int, value_width: float = 0.0
    ):
        self._axes = axes
        self._groups = np.unique(points.get(GROUP, 0))
        self._labels = np.max(points.get(LABEL, 0)) + 1
        self._value_scale = value_width and value_width / (np.ptp(points[VALUE]) or 1)
        coords = self._layout(points)
        num_points = coords.shape[1]
        slots = np.arange(math.ceil(num_points / 2**depth) * 2**depth)
        self._cuts = []
        for level in range(depth):
            partitions = slots.reshape(2**level, -1)
            partition_idx = np.arange(2**level)
            partition_coords = coords.take(partitions % num_points, axis=1)
            split_dim = np.ptp(partition_coords, axis=2).argmax(axis=0)
            split_coords = partition_coords[split_dim, partition_idx]
            mid = partitions.shape[1] // 2
            split_order = split_coords.argpartition(mid, axis=1)
            self._cuts.append(
                (split_dim, split_coords[partition_idx, split_order[:, mid]])
            )
            slots = np.take_along_axis(partitions, split_order, axis=1).ravel()
        self.order = slots % num_points
        self.is_first = slots < num_points

    def locate(self, points: Points, depth: int | None = None) -> np.ndarray:
        """Return the partition index of each query point, using all split levels or only the first ``depth``."""
        coords = self._layout(points)
        point_idx = np.arange(coords.shape[1])
        partition_idx = np.zeros(coords.shape[1], dtype=np.int64)
        for split_dim, threshold in self._cuts[:depth]:
            partition_idx = 2 * partition_idx + (
                coords[split_dim[partition_idx], point_idx] >= threshold[partition_idx]
            )
        return partition_idx

    def _layout(self, points: Points) -> np.ndarray:
        first_axis, *other_axes = (points[axis] for axis in self._axes)
        group_label_idx = self._groups.searchsorted(
            points.get(GROUP, 0)
        ) * self._labels + points.get(LABEL, 0)
        scaled_values = [points[VALUE] * self._value_scale] if self._value_scale else []
        return np.stack(
            [first_axis + group_label_idx * _GROUP_SPACING, *other_axes, *scaled_values]
        )


@dataclass(frozen=True)
class Level:
    """Bounding boxes at one tree level, with each box's per-column minimum and maximum and its point count."""

    low: Points
    high: Points
    count: np.ndarray

    def merged(self, children: int) -> "Level":
        """Build the parent level by merging each run of ``children`` consecutive boxes."""
        return Level(
            {
                name: values.reshape(-1, children).min(axis=1)
                for name, values in self.low.items()
            },
            {
                name: values.reshape(-1, children).max(axis=1)
                for name, values in self.high.items()
            },
            self.count.reshape(-1, children).sum(axis=1),
        )


@dataclass(frozen=True)
class ProbeBoxPairs:
    """Probe-box pairs at ``level``, with the minimum and maximum squared distance for each pair."""

    level: Level
    height: int
    probe: np.ndarray
    box: np.ndarray
    least: np.ndarray
    greatest: np.ndarray


class BoxTree:
    """Bounding box hierarchy built bottom-up from ``leaves``, with ``children`` leaves per parent box."""

    def __init__(
        self, leaves: Level, axes: Sequence[str], children: int = _BRANCHING_FACTOR
    ):
        self.axes, self.levels = axes, [leaves]
        while (num_boxes := len(self.levels[-1].count)) > 1:
            self.levels.append(self.levels[-1].merged(min(children, num_boxes)))
            children = _BRANCHING_FACTOR

    def descend(
        self, probes: Points, visit: Callable[[ProbeBoxPairs], np.ndarray]
    ) -> None:
        """Traverse the tree from the root for each probe, expanding the boxes for which ``visit`` returns true."""
        num_probes = len(probes[self.axes[0]])
        stack = [
            (
                len(self.levels) - 1,
                np.arange(num_probes),
                np.zeros(num_probes, dtype=np.int64),
            )
        ]
        while stack:
            height, probe, box = stack.pop()
            if len(probe) > _PAIR_BATCH_SIZE:
                stack.append((height, probe[_PAIR_BATCH_SIZE:], box[_PAIR_BATCH_SIZE:]))
            pairs = self._meet(
                probes, height, probe[:_PAIR_BATCH_SIZE], box[:_PAIR_BATCH_SIZE]
            )
            expand_mask = visit(pairs)
            if height and expand_mask.any():
                children = len(self.levels[height - 1].count) // len(pairs.level.count)
                child_boxes = (
                    pairs.box[expand_mask, None] * children + np.arange(children)
                ).ravel()
                stack.append(
                    (height - 1, pairs.probe[expand_mask].repeat(children), child_boxes)
                )

    def in_reach(
        self, probes: Points, radius: np.ndarray, k: int = 0, margin: float = 0.0
    ) -> tuple[np.ndarray, ...]:
        """Return probe index, leaf index and minimum distance for leaves within each probe's ``radius + margin``.

        If ``k`` is set, only boxes that may contain one of the ``k`` nearest neighbours are guaranteed to be
        returned, and points whose ``VALUE`` exceeds the probe's are ignored.
        """
        radius, matches = radius.copy(), [
            (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        ]

        def visit(pairs: ProbeBoxPairs) -> np.ndarray:
            level = pairs.level
            is_candidate = np.ones(len(pairs.box), dtype=bool)
            if k:
                has_k_matches = level.count[pairs.box] >= k
                if GROUP in probes:
                    has_k_matches &= (
                        level.low[GROUP][pairs.box] == level.high[GROUP][pairs.box]
                    )
                if VALUE in probes:
                    is_candidate = (
                        level.low[VALUE][pairs.box] <= probes[VALUE][pairs.probe]
                    )
                    has_k_matches &= (
                        is_candidate
                        if k == 1
                        else level.high[VALUE][pairs.box] <= probes[VALUE][pairs.probe]
                    )
                np.minimum.at(
                    radius,
                    pairs.probe[has_k_matches],
                    np.sqrt(pairs.greatest[has_k_matches]),
                )
            min_dist = np.sqrt(pairs.least)
            is_candidate &= min_dist <= radius[pairs.probe] + margin
            if pairs.height == 0:
                matches.append(
                    (
                        pairs.probe[is_candidate],
                        pairs.box[is_candidate],
                        min_dist[is_candidate],
                    )
                )
            return is_candidate

        self.descend(probes, visit)
        return tuple(np.concatenate(column) for column in zip(*matches))

    def _meet(
        self, probes: Points, height: int, probe: np.ndarray, box: np.ndarray
    ) -> ProbeBoxPairs:
        level = self.levels[height]
        is_candidate = level.count[box] > 0
        if GROUP in probes:
            group = probes[GROUP][probe]
            is_candidate &= (level.low[GROUP][box] <= group) & (
                group <= level.high[GROUP][box]
            )
        probe = probe[is_candidate]
        box = box[is_candidate]
        min_sq_dist = np.zeros(len(box))
        max_sq_dist = np.zeros(len(box))
        for axis in self.axes:
            position = probes[axis][probe]
            below_min = level.low[axis][box] - position
            above_max = position - level.high[axis][box]
            min_sq_dist += np.maximum(np.maximum(below_min, above_max), 0) ** 2
            max_sq_dist += np.minimum(below_min, above_max) ** 2
        return ProbeBoxPairs(level, height, probe, box, min_sq_dist, max_sq_dist)


class PointBoxTree(BoxTree):
    """Bounding box hierarchy whose leaves are the points of a tile."""

    def __init__(self, points: Points, axes: Sequence[str], value_width: float = 0.0):
        self._depth = max(
            0, math.ceil(math.log2(len(points[axes[0]]) / _POINTS_PER_BOX))
        )
        self._halving = KdPartition(points, axes, self._depth, value_width)
        ordered = {name: values[self._halving.order] for name, values in points.items()}
        leaves = Level(ordered, ordered, self._halving.is_first.astype(np.int64))
        super().__init__(leaves, axes, children=len(leaves.count) >> self._depth)

    def closest(
        self, probes: Points, radius: np.ndarray, k: int, margin: float
    ) -> tuple[np.ndarray, ...]:
        """Find each probe's ``k`` nearest neighbours within its ``radius``.

        Returns probe indices, point indices and each probe's radius capped at its k-th neighbour distance.
        Points within ``margin`` of that distance are included so that the caller can break ties.
        """
        results = []
        for start in range(0, max(len(radius), 1), _PROBE_BATCH_SIZE):
            batch = slice(start, start + _PROBE_BATCH_SIZE)
            probe, *rest = self._closest(
                {name: values[batch] for name, values in probes.items()},
                radius[batch],
                k,
                margin,
            )
            results.append((start + probe, *rest))
        return tuple(np.concatenate(column) for column in zip(*results))

    def totals(
        self,
        probes: Points,
        sq_radii: np.ndarray,
        measures: Sequence[Measure],
        early_stop_count: int | None = None,
    ) -> tuple[tuple[np.ndarray, ...], list[np.ndarray]]:
        """Aggregate the measures per bucket: probe, label, ring and whether ``VALUE`` is at most the probe's.

        ``sq_radii`` holds the squared outer radius of each ring. A box contained in one ring contributes its
        precomputed aggregate, so only boxes that cross a boundary are expanded. Even those are pruned once
        their bucket has ``early_stop_count`` points.
        """
        shape = (
            len(probes[self.axes[0]]),
            int(np.max(self.levels[0].low.get(LABEL, 0))) + 1,
            len(sq_radii) + 1,
            2,
        )
        reducers = [reducer for reducer, _ in measures]
        level_aggs = [
            [self._per_box(level, *measure) for measure in measures]
            for level in self.levels
        ]
        partial_aggs = []

        def visit(pairs: ProbeBoxPairs) -> np.ndarray:
            label, value_le_probe, is_uniform = _classify_boxes(pairs, probes)
            ring = sq_radii.searchsorted(pairs.least)
            bucket = np.ravel_multi_index(
                (pairs.probe, label, ring, value_le_probe), shape
            )
            in_range = ring < len(sq_radii)
            is_contained = is_uniform & (ring == sq_radii.searchsorted(pairs.greatest))
            box_buckets = bucket[in_range & is_contained]
            boxes = pairs.box[in_range & is_contained]
            partial_aggs.append(
                _reduce_by_bucket(
                    reducers,
                    box_buckets,
                    *[values[boxes] for values in level_aggs[pairs.height]],
                )
            )
            expand_mask = in_range & ~is_contained
            if early_stop_count:
                buckets, counts = _reduce_by_bucket(
                    [np.add], box_buckets, pairs.level.count[boxes]
                )
                expand_mask[expand_mask & is_uniform] = ~np.isin(
                    bucket[expand_mask & is_uniform],
                    buckets[counts >= early_stop_count],
                )
            return expand_mask

        self.descend(probes, visit)
        bucket, *aggregates = _reduce_by_bucket(
            reducers, *[np.concatenate(column) for column in zip(*partial_aggs)]
        )
        return np.unravel_index(bucket, shape), aggregates

    def _closest(
        self, probes: Points, radius: np.ndarray, k: int, margin: float
    ) -> tuple[np.ndarray, ...]:
        radius = np.minimum(radius, self._first_guess(probes, k))
        probe, leaf, distance = self.in_reach(probes, radius, k, margin)
        order = np.lexsort((distance, probe))
        probe = probe[order]
        leaf = leaf[order]
        distance = distance[order]
        is_kth = np.arange(len(probe)) - probe.searchsorted(probe) == k - 1
        radius[probe[is_kth]] = distance[is_kth]
        in_range = distance <= radius[probe] + margin
        return probe[in_range], self._halving.order[leaf[in_range]], radius

    def _per_box(
        self, level: Level, reducer: np.ufunc, values: np.ndarray
    ) -> np.ndarray:
        """Aggregate a measure over each box of a level. Sums exclude padding duplicates to avoid double counting."""
        ordered = values[self._halving.order]
        if reducer is np.add:
            ordered = ordered * self._halving.is_first
        return reducer.reduce(ordered.reshape(len(level.count), -1), axis=1)

    def _first_guess(self, probes: Points, k: int) -> np.ndarray:
        """Return an initial search radius: the distance to the k-th nearest point in the probe's own partition."""
        leaves = self.levels[0]
        depth = min(
            self._depth, max(0, (len(leaves.count) // (4 * k)).bit_length() - 1)
        )
        partition_idx = self._halving.locate(probes, depth)

        def gather_partition(values: np.ndarray) -> np.ndarray:
            return values.reshape(2**depth, -1)[partition_idx]

        sq_dist = sum(
            (gather_partition(leaves.low[axis]) - probes[axis][:, None]) ** 2
            for axis in self.axes
        )
        sq_dist[gather_partition(leaves.count) == 0] = np.inf
        for name, is_excluded in ((GROUP, np.not_equal), (VALUE, np.greater)):
            if name in probes:
                sq_dist[
                    is_excluded(
                        gather_partition(leaves.low[name]), probes[name][:, None]
                    )
                ] = np.inf
        if sq_dist.shape[1] < k:
            return np.full(len(partition_idx), np.inf)
        return np.sqrt(np.partition(sq_dist, k - 1, axis=1)[:, k - 1])


def _classify_boxes(
    pairs: ProbeBoxPairs, probes: Points
) -> tuple[np.ndarray | int, np.ndarray, np.ndarray]:
    """Return each box's label, whether its values are at most the probe's, and whether it is uniform.

    A box is uniform if all its points share the same group, label and value comparison result.
    """
    low = pairs.level.low
    high = pairs.level.high
    box = pairs.box
    value_le_probe, is_uniform = np.ones((2, len(box)), dtype=bool)
    for name in {GROUP, LABEL} & low.keys():
        is_uniform &= low[name][box] == high[name][box]
    if VALUE in low:
        value_le_probe = high[VALUE][box] <= probes[VALUE][pairs.probe]
        is_uniform &= value_le_probe | (low[VALUE][box] > probes[VALUE][pairs.probe])
    return low[LABEL][box] if LABEL in low else 0, value_le_probe, is_uniform


def _reduce_by_bucket(
    reducers: Sequence[np.ufunc], bucket: np.ndarray, *columns: np.ndarray
) -> list[np.ndarray]:
    """Return the distinct buckets, followed by each column aggregated per bucket with its reducer."""
    order = bucket.argsort(kind="stable")
    starts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
    return [
        bucket[order[starts]],
        *[f.reduceat(values[order], starts) for f, values in zip(reducers, columns)],
    ]
