"""Exact top-k search by integer inner product over an impact-ordered index (Anh and Moffat, SIGIR 2006).

The index is a table of shards. In a shard, the postings of each dimension are grouped into segments
of equal quantised impact. A block of queries accumulates scores over segments in descending impact order.
A vector's remaining score is bounded by its residual norm times the query norm, so most vectors
can eventually be pruned. The remaining candidates are rescored exactly.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cornerlot.storage import checkpoint

_SHARD_SCHEMA = (
    "shard INT, width INT, vectors ARRAY<BIGINT>, ids ARRAY<ARRAY<BIGINT>>,"
    " impacts ARRAY<BIGINT>, dimensions ARRAY<BIGINT>, postings ARRAY<ARRAY<INT>>"
)

# Number of impact levels on either side of zero.
_QUANTISATION_LEVELS = 32

# A query stops reading postings once at most this many candidates remain per requested result.
_RESCORED_PER_RESULT = 32

# Number of score accumulators held in memory at a time, and the maximum number of tasks per search.
_ACCUMULATORS, _MOST_TASKS = 2**21, 2**16


@dataclass(frozen=True)
class ImpactIndex:
    """A sharded vector index. ``table`` has one row per non-empty shard and can be saved like any DataFrame.

    Vectors and queries are rows of ``id`` and ``vector``, an array of integers; shorter arrays are
    zero-padded. Rows are skipped if the id, the vector or a component is NULL, or if the vector's norm
    is at least 2**31, as scores could overflow. Duplicate ids keep their lexicographically smallest vector.
    """

    table: DataFrame
    shards: int

    @classmethod
    def build(cls, vectors: DataFrame, shard_components: int = 2**19) -> "ImpactIndex":
        """Build the index, in shards of about ``shard_components`` vector components."""
        bucketed_df, num_shards = _assign_hash_buckets(
            vectors, "shard", shard_components
        )
        index_df = (
            bucketed_df.repartition(min(num_shards, _MOST_TASKS), "shard")
            .groupBy("shard")
            .applyInArrow(_build_shard, _SHARD_SCHEMA)
        )
        return cls(checkpoint(index_df).frame, num_shards)

    def search(
        self,
        queries: DataFrame,
        k: int,
        skip_own_id: bool = False,
        block_components: int = 2**20,
    ) -> DataFrame:
        """Return ``query_id``, ``rank``, ``id`` and ``score`` of each query's top ``k`` rows; ties go to the smaller id.

        Each pair of query block and shard is processed in a task of bounded size, and nothing is broadcast.
        """
        if k < 1:
            raise ValueError("k must be positive")
        bucketed_df, num_blocks = _assign_hash_buckets(
            queries, "block", block_components
        )
        num_tasks = min(num_blocks * self.shards, _MOST_TASKS)

        def replicate_and_group(rows: DataFrame, bucket_col: str, num_buckets: int):
            replicated_df = rows.withColumn(
                bucket_col, F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))
            )
            return replicated_df.repartition(num_tasks, "shard", "block").groupBy(
                "shard", "block"
            )

        def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
            hits = (
                _Shard(shard).search(*_as_matrix(block), k + skip_own_id)
                if len(shard) and len(block)
                else ()
            )
            query_ids, ids, scores = np.concatenate(
                [np.empty((3, 0), np.int64), *hits], axis=1
            )
            return pa.table({"query_id": query_ids, "id": ids, "score": scores})

        cogrouped = replicate_and_group(self.table, "block", num_blocks).cogroup(
            replicate_and_group(bucketed_df, "shard", self.shards)
        )
        hits_df = cogrouped.applyInArrow(
            search_shard, "query_id BIGINT, id BIGINT, score BIGINT"
        )
        rank = (
            F.row_number()
            .over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
            .alias("rank")
        )
        eligible_df = hits_df.filter("id != query_id") if skip_own_id else hits_df
        return eligible_df.select("query_id", rank, "id", "score").filter(
            F.col("rank") <= k
        )


def _assign_hash_buckets(
    rows: DataFrame, bucket_col: str, bucket_components: int
) -> tuple[DataFrame, int]:
    """Return the valid rows, hash-bucketed by id into ``bucket_col``, and the number of buckets."""
    valid_df = rows.selectExpr(
        "bigint(id) AS id", "CAST(vector AS ARRAY<BIGINT>) AS vector"
    ).filter(
        f"id IS NOT NULL AND aggregate(vector, 0D, (total, x) -> total + double(x) * x) < {2**62}D"
    )
    num_rows, width = valid_df.agg(F.count("*"), F.max(F.size("vector"))).first()
    num_buckets = max(1, math.ceil(num_rows * (width or 1) / bucket_components))
    return (
        valid_df.withColumn(
            bucket_col, F.pmod(F.xxhash64("id"), F.lit(num_buckets)).cast("int")
        ),
        num_buckets,
    )


def _as_matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ids in ascending order and a zero-padded matrix of their vectors."""
    vectors = rows["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(rows), max(1, lengths.max())), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    vector_order = np.lexsort(matrix.T[::-1])
    ids, first_indices = np.unique(
        rows["id"].to_numpy()[vector_order], return_index=True
    )
    return ids, matrix[vector_order[first_indices]]


def _build_shard(rows: pa.Table) -> pa.Table:
    """Build one index row. Duplicate vectors share postings, and a signed impact is its quantisation bin's midpoint."""
    ids, matrix = _as_matrix(rows)
    vectors, inverse_indices, counts = np.unique(
        matrix, axis=0, return_inverse=True, return_counts=True
    )
    step = np.abs(vectors).max() // _QUANTISATION_LEVELS + 1
    vector_indices, dimensions = np.nonzero(vectors)
    values = vectors[vector_indices, dimensions]
    impacts = np.sign(values) * (np.abs(values) // step * step + step // 2)
    order = np.lexsort((dimensions, impacts, -np.abs(impacts)))
    vector_indices = vector_indices[order]
    dimensions = dimensions[order]
    impacts = impacts[order]
    segment_starts = np.flatnonzero(
        np.diff(impacts, prepend=0) | np.diff(dimensions, prepend=-1)
    )
    list_values = {
        "vectors": vectors.ravel(),
        "ids": pa.ListArray.from_arrays(
            np.append(0, np.cumsum(counts)),
            ids[np.argsort(inverse_indices, kind="stable")],
        ),
        "impacts": impacts[segment_starts],
        "dimensions": dimensions[segment_starts],
        "postings": pa.ListArray.from_arrays(
            np.append(segment_starts, len(vector_indices)),
            vector_indices.astype(np.int32),
        ),
    }
    columns = {
        name: pa.ListArray.from_arrays([0, len(items)], items)
        for name, items in list_values.items()
    }
    return pa.table(
        {
            "shard": rows["shard"][:1],
            "width": pa.array([vectors.shape[1]], pa.int32()),
            **columns,
        }
    )


class _Shard:
    """One row of the index, deserialised for searching."""

    def __init__(self, row: pa.Table):
        self.vectors = (
            row["vectors"][0].values.to_numpy().reshape(-1, row["width"][0].as_py())
        )
        self.ids = _split(row["ids"][0].values)
        self.first_ids = np.array([ids[0] for ids in self.ids])
        self.longest = np.linalg.norm(self.vectors, axis=1).max()
        self.impacts, dimensions = (
            row[name][0].values.to_pylist() for name in ("impacts", "dimensions")
        )
        self.segments = list(
            zip(self.impacts, dimensions, _split(row["postings"][0].values))
        )
        self.stages = list(self._stages())

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> Iterator[np.ndarray]:
        """Yield each query's top ``k`` hits as an array with three rows: query id, id and score."""
        num_vectors, width = self.vectors.shape
        queries = np.pad(queries, [(0, 0), (0, width)])[:, :width]
        batch_size = max(1, _ACCUMULATORS // num_vectors)
        for start in range(0, len(queries), batch_size):
            for query_index, candidates in self.possible_members(
                queries[start : start + batch_size], k
            ):
                scores = self.vectors[candidates] @ queries[start + query_index]
                top_candidates = np.lexsort((self.first_ids[candidates], -scores))[:k]
                id_groups = [
                    self.ids[vector_index][:k]
                    for vector_index in candidates[top_candidates]
                ]
                ids = np.concatenate(id_groups)
                scores = np.repeat(scores[top_candidates], list(map(len, id_groups)))
                top_k = np.lexsort((ids, -scores))[:k]
                yield np.stack(
                    [
                        np.full(len(top_k), query_ids[start + query_index]),
                        ids[top_k],
                        scores[top_k],
                    ]
                )

    def possible_members(
        self, queries: np.ndarray, k: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each query's index and the indices of the top-``k`` candidates that remain after pruning."""
        query_norms = np.linalg.norm(queries, axis=1)
        active_indices = np.arange(len(queries))
        dtype = (
            np.int32
            if (1 + self.longest) * (1 + query_norms.max()) * 2 * _QUANTISATION_LEVELS
            < 2**31
            else np.float64
        )
        accumulators = np.zeros((len(self.vectors), len(queries)), dtype)
        effective_k = min(k, len(self.vectors))
        for stage, (segments, residual_norms) in enumerate(self.stages, 1):
            weights = np.ascontiguousarray(queries[active_indices].T, dtype)
            for impact, dimension, vector_indices in segments:
                accumulators[vector_indices] += impact * weights[dimension]
            # The minimum exact score of any ``k`` vectors is a lower bound on the k-th best score.
            partial_scores = np.ascontiguousarray(accumulators.T)
            top_indices = np.argpartition(partial_scores, -effective_k, axis=1)[
                :, -effective_k:
            ]
            lower_bounds = np.einsum(
                "qkd,qd->qk", self.vectors[top_indices], queries[active_indices]
            ).min(axis=1)
            is_candidate = (
                partial_scores + np.outer(query_norms[active_indices], residual_norms)
                >= lower_bounds[:, None]
            )
            is_done = (is_candidate.sum(axis=1) <= _RESCORED_PER_RESULT * k) | (
                stage == len(self.stages)
            )
            yield from zip(
                active_indices[is_done], map(np.flatnonzero, is_candidate[is_done])
            )
            active_indices = active_indices[~is_done]
            accumulators = np.ascontiguousarray(accumulators[:, ~is_done])
            if not len(active_indices):
                return

    def _stages(self) -> Iterator[tuple[list, np.ndarray]]:
        """Yield segments in runs of whole impact levels, with every vector's residual norm after each run.

        Pruning costs a pass over all accumulators, so it is attempted only once the mean norm has halved.
        The norms include a safety margin far larger than any floating-point error.
        """
        residuals = self.vectors.astype(np.float64)
        margin = 1e-9 * self.longest
        level_bounds = np.flatnonzero(
            np.diff(np.abs(self.impacts), prepend=0, append=0)
        ).tolist()
        residual_norms = np.linalg.norm(residuals, axis=1)
        stage_start = 0
        target_norm = residual_norms.mean() / 4
        for start, stop in pairwise(level_bounds):
            for impact, dimension, vector_indices in self.segments[start:stop]:
                residuals[vector_indices, dimension] -= impact
            residual_norms = np.linalg.norm(residuals, axis=1)
            if residual_norms.mean() <= target_norm and stop < len(self.segments):
                yield self.segments[stage_start:stop], residual_norms + margin
                stage_start = stop
                target_norm = residual_norms.mean() / 2
        yield self.segments[stage_start:], residual_norms + margin


def _split(list_array: pa.ListArray) -> list[np.ndarray]:
    values = list_array.values.to_numpy()
    return [
        values[start:stop] for start, stop in pairwise(list_array.offsets.to_pylist())
    ]
