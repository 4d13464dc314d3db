"""Check per-tile array operations against brute force. Integer coordinates make distance ties common."""

import tracemalloc
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from cornerlot.operators.boxes import GROUP, LABEL, VALUE, PointBoxTree, KdPartition

AXES = ("x", "y", "z")

seeds = st.integers(0, 2**32)
sizes = st.integers(1, 400)
optional_columns = st.sets(st.sampled_from([GROUP, VALUE]))


def generate_points(rng, count, extra_columns):
    points = {
        axis: rng.integers(0, rng.choice([2, 12, 1000]), count).astype(float)
        for axis in AXES
    }
    return points | {name: rng.integers(0, 4, count) for name in sorted(extra_columns)}


def squared_distances(probes, targets):
    dist_sq = sum((probes[axis][:, None] - targets[axis]) ** 2 for axis in AXES)
    return (
        np.where(probes[GROUP][:, None] == targets[GROUP], dist_sq, np.inf)
        if GROUP in probes
        else dist_sq
    )


@settings(deadline=None, database=None, max_examples=150)
@given(seeds, sizes, optional_columns, st.integers(1, 20))
def test_closest_returns_k_nearest_including_ties(seed, count, extra_columns, k):
    rng = np.random.default_rng(seed)
    probes = generate_points(rng, 150, extra_columns)
    targets = generate_points(rng, count, extra_columns)
    dist_sq = squared_distances(probes, targets)
    if VALUE in extra_columns:
        dist_sq[targets[VALUE] > probes[VALUE][:, None]] = np.inf
    kth_dist_sq = np.sort(dist_sq, axis=1)[:, min(k, count) - 1]

    probe_idx, target_idx, _ = PointBoxTree(targets, AXES).closest(
        probes, np.full(150, np.inf), k, 1e-9
    )
    assert sorted(zip(probe_idx, target_idx)) == sorted(
        zip(*np.nonzero((dist_sq <= kth_dist_sq[:, None]) & np.isfinite(dist_sq)))
    )


@settings(deadline=None, database=None, max_examples=100)
@given(seeds, sizes, optional_columns, st.booleans())
def test_totals_count_every_point_in_range_once(
    seed, count, extra_columns, is_labelled
):
    rng = np.random.default_rng(seed)
    probes = generate_points(rng, 40, extra_columns)
    targets = generate_points(
        rng, count, extra_columns | ({LABEL} if is_labelled else set())
    )
    weights = rng.integers(1, 9, count)
    radii_sq = np.array([4.0, 49.0, 250_000.0])
    dist_sq = squared_distances(probes, targets)
    weights_by_bucket = defaultdict(list)
    for probe_idx, target_idx in zip(*np.nonzero(dist_sq <= radii_sq[-1])):
        label = targets[LABEL][target_idx] if is_labelled else 0
        within_value_limit = (
            VALUE not in extra_columns
            or targets[VALUE][target_idx] <= probes[VALUE][probe_idx]
        )
        weights_by_bucket[
            probe_idx,
            label,
            (dist_sq[probe_idx, target_idx] > radii_sq).sum(),
            int(within_value_limit),
        ].append(weights[target_idx])

    tree = PointBoxTree(targets, AXES, value_width=10.0 * (VALUE in extra_columns))
    buckets, totals = tree.totals(
        probes, radii_sq, [(np.add, weights), (np.minimum, weights)]
    )
    assert dict(zip(zip(*buckets), zip(*totals))) == {
        key: (sum(values), min(values)) for key, values in weights_by_bucket.items()
    }


@settings(deadline=None, database=None, max_examples=60)
@given(seeds, sizes, st.integers(1, 6))
def test_totals_stop_early_only_after_reaching_threshold(seed, count, threshold):
    rng = np.random.default_rng(seed)
    probes = generate_points(rng, 40, [])
    tree = PointBoxTree(generate_points(rng, count, [LABEL]), AXES)
    radii_sq = np.array([rng.choice([9.0, 250_000.0])])
    aggregations = [(np.add, np.ones(count))]
    (exact_buckets, (exact_counts,)), (early_buckets, (early_counts,)) = (
        tree.totals(probes, radii_sq, aggregations, n) for n in (None, threshold)
    )
    np.testing.assert_array_equal(exact_buckets, early_buckets)
    assert (
        (np.minimum(exact_counts, threshold) <= early_counts)
        & (early_counts <= exact_counts)
    ).all()


def test_closest_has_low_peak_memory_overhead():
    rng = np.random.default_rng(2)
    axes = tuple("abcde")
    probes, targets = (
        {axis: rng.normal(size=count) for axis in axes} for count in (40_000, 5000)
    )
    tree = PointBoxTree(targets, axes)
    tracemalloc.start()
    probe_idx, target_idx, _ = tree.closest(probes, np.full(40_000, np.inf), 5, 0.0)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 25e6
    np.testing.assert_array_equal(probe_idx, np.arange(40_000).repeat(5))
    np.testing.assert_array_equal(
        target_idx[-5:],
        sum((targets[a] - probes[a][-1]) ** 2 for a in axes).argsort()[:5],
    )


def test_kd_partitions_stay_balanced_with_skewed_group():
    rng = np.random.default_rng(1)
    points = {axis: rng.normal(0, 1000, 6000) for axis in AXES}
    points[GROUP] = np.where(np.arange(6000) % 3, rng.integers(0, 10**12, 6000), 42)
    partition_sizes = np.bincount(
        KdPartition(points, AXES, depth=4).locate(points), minlength=16
    )
    assert partition_sizes.max() < 1.1 * partition_sizes.mean()


def test_traversal_visits_few_boxes_per_probe_with_many_small_groups():
    rng = np.random.default_rng(1)
    points = {axis: rng.normal(0, 1000, 6000) for axis in AXES}
    points[GROUP] = rng.integers(0, 10**12, 2000).repeat(3)
    visit_counts = []

    def count_and_expand_all(visits):
        visit_counts.append(len(visits.box))
        return np.ones(len(visits.box), dtype=bool)

    PointBoxTree(points, AXES).descend(points, count_and_expand_all)
    assert sum(visit_counts) < 15 * 6000
