"""Site selection: a shortlist with minimum spacing, and an expansion plan that maximizes population coverage."""

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cornerlot.functions.values import double_literal
from cornerlot.operators.catchments import CATCHMENT_RADIUS_M, residents_by_centroid
from cornerlot.operators.cleaning import drop_missing_coordinates, keep_first
from cornerlot.operators.competition import COMPETITOR_RADIUS_M
from cornerlot.operators.partitioning import task_count
from cornerlot.operators.radius import RadiusSearch, join_within_radius
from cornerlot.operators.spaces import CENSUS_PLANE, GLOBE
from cornerlot.operators.spots import UniqueLocations
from cornerlot.session import run_concurrently
from cornerlot.settings import TASK_ROWS
from cornerlot.storage import Checkpoint, checkpoint

# Initial width of the block one task processes, in multiples of the spacing, and the candidate limit per cube per pass.
_BLOCK_WIDTH = 64
_MAX_VISIBLE_PER_CUBE = 16

# After each pass, blocks grow by this factor unless one would then exceed the per-task row limit.
_BLOCK_GROWTH = 8

# Blocks shift by this fraction of their width between passes, which keeps new boundaries far from old ones.
_BLOCK_SHIFT = 0.382


def build_expansion_plan(
    candidates: DataFrame,
    areas: DataFrame,
    picks: int = 5,
    radius_m: float = CATCHMENT_RADIUS_M,
) -> DataFrame:
    """Run greedy maximum coverage per city, repeatedly picking the candidate that adds the most residents.

    Ties are broken by lowest id, and a city stops when no candidate has a positive marginal gain. Each
    iteration processes all cities together. Residents are aggregated once per candidate; later iterations
    only subtract the residents of the few areas already covered by that city's picks.
    """
    plane = CENSUS_PLANE
    aggregations = {"residents": "sum"}
    locations, centroids = run_concurrently(
        candidates.sparkSession,
        lambda: UniqueLocations(
            candidates.filter("city IS NOT NULL"),
            by=["city"],
            candidate_id="min(candidate_id)",
        ),
        lambda: checkpoint(residents_by_centroid(areas).filter("residents > 0")),
    )
    population_search = RadiusSearch(centroids, plane, [radius_m], aggregations)
    sites = checkpoint(
        population_search.totals(
            locations.on(plane, "candidate_id"), ["city", "candidate_id", "x", "y"]
        )
    )

    def compute_marginal_gains(selected: Checkpoint) -> DataFrame:
        pairs = join_within_radius(
            selected, centroids, plane, radius_m, ["candidate_id"]
        )
        covered = pairs.selectExpr(
            "city", "near_x AS x", "near_y AS y", "near_residents AS residents"
        ).distinct()
        covered_search = RadiusSearch(
            checkpoint(covered), plane, [radius_m], aggregations, same=["city"]
        )
        overlap = covered_search.totals(sites, ["candidate_id"]).withColumnRenamed(
            "residents", "covered"
        )
        with_overlap = sites.frame.join(overlap, "candidate_id", "left")
        return with_overlap.selectExpr(
            *sites.frame.columns, "residents - coalesce(covered, 0) AS gain"
        )

    selections = []
    for pick_no in range(1, picks + 1):
        gains = (
            compute_marginal_gains(Checkpoint.union(selections))
            if selections
            else sites.frame.selectExpr("*", "residents AS gain")
        )
        best_per_city = keep_first(
            gains.filter("gain > 0"), ["city"], ["gain DESC", "candidate_id"]
        )
        selections.append(
            checkpoint(best_per_city.selectExpr("*", f"{pick_no} AS pick_no"))
        )
        if not selections[-1].rows:
            break
    cumulative_gain = (
        "sum(gain) OVER (PARTITION BY city ORDER BY pick_no) AS covered_population"
    )
    return Checkpoint.union(selections).frame.selectExpr(
        "city", "pick_no", "candidate_id", "gain", cumulative_gain
    )


def build_spaced_shortlist(
    candidates: DataFrame,
    areas: DataFrame,
    spacing_m: float = COMPETITOR_RADIUS_M,
    radius_m: float = CATCHMENT_RADIUS_M,
) -> DataFrame:
    """Return ``residents``, ``accepted`` and ``blocked_by`` for each ``candidate_id`` that has coordinates.

    The result matches a sequential greedy scan, ordered by residents descending and then id ascending,
    that accepts each candidate with no previously accepted candidate within ``spacing_m``.
    """
    sites = (
        drop_missing_coordinates(candidates)
        .select("candidate_id", "latitude", "longitude")
        .distinct()
    )
    locations, centroids = run_concurrently(
        candidates.sparkSession,
        lambda: UniqueLocations(sites, id="min(candidate_id)"),
        lambda: checkpoint(residents_by_centroid(areas)),
    )
    search = RadiusSearch(centroids, CENSUS_PLANE, [radius_m], {"residents": "sum"})
    with_residents = locations.frame.join(
        search.totals(locations.on(CENSUS_PLANE, "id"), ["id"]), "id", "left"
    )
    scored = checkpoint(
        GLOBE.place(
            with_residents.selectExpr(
                *locations.keys, "id", "coalesce(residents, 0D) AS residents"
            )
        )
    )

    accepted = _select_greedily(scored, spacing_m)
    accepted_neighbours = join_within_radius(
        scored, accepted, GLOBE, spacing_m, locations.keys
    )
    best_neighbour = keep_first(
        accepted_neighbours, locations.keys, ["near_residents DESC", "near_id"]
    )
    return locations.attach(
        sites, best_neighbour.select(*locations.keys, "residents", "near_id")
    ).selectExpr(
        "candidate_id",
        "residents",
        "near_id = candidate_id AS accepted",
        "nullif(near_id, candidate_id) AS blocked_by",
    )


def _select_greedily(undecided: Checkpoint, spacing_m: float) -> Checkpoint:
    """Return the candidates that a sequential greedy scan would accept.

    Each pass processes all blocks in parallel and accepts the candidates that can be decided from block-local
    data. These and their neighbours are removed, the blocks shift and grow, and later passes decide the rest.
    """
    accepted_by_pass = []
    width = _BLOCK_WIDTH * spacing_m
    for pass_no in itertools.count():
        accepted = checkpoint(
            _sweep_blocks(undecided, spacing_m, width, shift=pass_no * _BLOCK_SHIFT % 1)
        )
        accepted_by_pass.append(accepted)
        decided = join_within_radius(undecided, accepted, GLOBE, spacing_m, ["id"])
        undecided = checkpoint(undecided.frame.join(decided, "id", "anti"))
        if not undecided.rows:
            return Checkpoint.union(accepted_by_pass)
        if _blocks_fit_tasks(undecided, _BLOCK_GROWTH * width):
            width *= _BLOCK_GROWTH


def _blocks_fit_tasks(undecided: Checkpoint, width: float) -> bool:
    max_rows = TASK_ROWS.of(undecided.frame)
    blocks = undecided.frame.groupBy(
        *[F.expr(f"floor({axis} / {double_literal(width)})") for axis in GLOBE.axes]
    )
    return (
        undecided.rows <= max_rows
        or blocks.count().filter(f"count > {max_rows}").isEmpty()
    )


def _sweep_blocks(
    undecided: Checkpoint, spacing_m: float, width: float, shift: float
) -> DataFrame:
    """Return the candidates whose acceptance is guaranteed by data local to blocks of the given ``width``."""
    spacing_chord = GLOBE.gap(spacing_m)
    cube_keys = ", ".join(GLOBE.cube(spacing_m))
    rank_expr = f"row_number() OVER (PARTITION BY {cube_keys} ORDER BY residents DESC, id) AS place"
    top_candidates = undecided.frame.selectExpr(
        "*", f"concat_ws(' ', {cube_keys}) AS cube", rank_expr
    ).filter(f"place <= {_MAX_VISIBLE_PER_CUBE}")

    def block_index_sql(coordinate: str) -> str:
        return (
            f"floor(({coordinate}) / {double_literal(width)} + {double_literal(shift)})"
        )

    for axis in GLOBE.axes:
        first = block_index_sql(f"{axis} - {double_literal(2 * spacing_chord)}")
        last = block_index_sql(f"{axis} + {double_literal(2 * spacing_chord)}")
        top_candidates = top_candidates.selectExpr(
            "*", f"explode(sequence({first}, {last})) AS block_{axis}"
        )
    is_inside = " AND ".join(
        f"block_{axis} = {block_index_sql(axis)}" for axis in GLOBE.axes
    )
    block_keys = [f"block_{axis}" for axis in GLOBE.axes]
    output_schema = undecided.frame.select("id", "residents", *GLOBE.axes).schema

    def select_in_block(candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by("x")
        return candidates.filter(
            _find_guaranteed_accepted(candidates, spacing_chord)
        ).select(output_schema.names)

    return (
        top_candidates.selectExpr(
            "*",
            f"{is_inside} AS is_inside",
            f"place = {_MAX_VISIBLE_PER_CUBE} AS hides_more",
        )
        .repartition(task_count(top_candidates, undecided.rows), *block_keys)
        .groupBy(*block_keys)
        .applyInArrow(select_in_block, output_schema)
    )


def _find_guaranteed_accepted(candidates: pa.Table, spacing_chord: float) -> np.ndarray:
    """Scan one block's candidates in priority order and return a mask of those guaranteed to be accepted.

    ``candidates`` must be sorted by x. The outcome is unknown for candidates in the block's margin and for
    those dropped by the per-cube limit, so any candidate they could block is also deferred to a later pass.
    """
    columns = {name: candidates[name].to_numpy() for name in candidates.column_names}
    positions = np.column_stack([columns[axis] for axis in GLOBE.axes])
    starts, ends = (
        columns["x"].searchsorted(columns["x"] + offset)
        for offset in (-2 * spacing_chord, 2 * spacing_chord)
    )
    accepted, blocked, deferred = np.zeros((3, len(candidates)), dtype=bool)
    accepted_cubes = set()
    for i in np.lexsort((columns["id"], -columns["residents"])):
        if blocked[i] and not columns["hides_more"][i]:
            continue
        window = slice(starts[i], ends[i])
        squared_distances = ((positions[window] - positions[i]) ** 2).sum(axis=1)
        if not blocked[i]:
            accepted[i] = columns["is_inside"][i] and not deferred[i]
            (blocked if accepted[i] else deferred)[window] |= (
                squared_distances <= spacing_chord**2
            )
        if accepted[i]:
            accepted_cubes.add(columns["cube"][i])
        elif columns["hides_more"][i] and columns["cube"][i] not in accepted_cubes:
            deferred[window] |= squared_distances <= (2 * spacing_chord) ** 2
    return accepted
