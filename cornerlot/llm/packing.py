"""Order-preserving packing of documents into training sequences, with cuts chosen by dynamic programming.

The corpus is ordered by ``doc_id`` and divided into shards by cumulative byte count. Cuts are optimal
within each shard. Shards depend only on the data, so the sequences are the same on any
cluster, and the texts are shuffled once.
"""

import math
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cornerlot.llm.batches import cache_per_worker
from cornerlot.llm.frames import text_or_empty
from cornerlot.llm.tokenizing import SentenceTokenizer, equivalent_ranks
from cornerlot.operators.ordering import add_cumulative_weight
from cornerlot.storage import checkpoint

_SEQUENCE_SCHEMA = (
    "sequence_id BIGINT, n_tokens BIGINT, token_bytes BINARY,"
    " pieces ARRAY<STRUCT<doc_id: BIGINT, start: BIGINT, length: BIGINT, doc_tokens: BIGINT, offset: BIGINT>>"
)

# A task packs consecutive shards totalling about this many bytes, or more if needed to stay within the task limit.
_TASK_BYTES, _MOST_TASKS = 32 << 20, 2**17


@dataclass(frozen=True)
class PackingConfig:
    """Sequence format and cut penalties, with penalties measured in padding tokens.

    A cut between documents is free, and one between sentences costs ``sentence_penalty``. Only a
    sentence of more than ``long_sentence`` tokens may be split, at a cost of ``mid_sentence_penalty``.
    """

    end_id: int
    pad_id: int = 0
    length: int = 2048
    sentence_penalty: int = 16
    mid_sentence_penalty: int = 64
    long_sentence: int = 128
    shard_bytes: int = 4 << 20

    def __post_init__(self) -> None:
        if min(self.length, self.long_sentence, self.shard_bytes) < 1:
            raise ValueError("length, long_sentence and shard_bytes must be positive")
        if (
            min(
                self.end_id,
                self.pad_id,
                self.sentence_penalty,
                self.mid_sentence_penalty,
            )
            < 0
        ):
            raise ValueError("ids and penalties must not be negative")


def pack_documents(
    docs: DataFrame, tokenizer_path: str, plan: PackingConfig
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``n_tokens``, ``token_bytes`` and its document ``pieces``.

    Each document is encoded with the local ``tokenizers`` file at ``tokenizer_path`` and followed by ``end_id``.
    ``token_bytes`` holds little-endian unsigned 32-bit ids, padded to ``plan.length`` unless the token
    count is a power of two. Sequence ids increase in document order but are not consecutive.

    A NULL or empty text encodes to just ``end_id``. NULL ids sort first, equal ids are ordered by text, and
    duplicate rows are each packed. Other columns are ignored.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    get_tokenizer = cache_per_worker(
        docs.sparkSession,
        SentenceTokenizer,
        tokenizer_json,
        equivalent_ranks(tokenizer_json),
    )
    texts = docs.select(
        F.col("doc_id").cast("bigint"), F.make_valid_utf8(text_or_empty()).alias("text")
    ).selectExpr(
        "*",
        f"coalesce(doc_id, {-(2**63)}L) AS place",
        "octet_length(text) + 1L AS size",
    )
    partition_bounds, partition_offsets = _compute_partition_bounds(
        texts, plan.shard_bytes
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, shard in groupby(
            _assign_shards(batches, partition_offsets, plan.shard_bytes),
            key=itemgetter(0),
        ):
            _, offsets, doc_ids, contents = zip(*shard)
            yield _pack_shard(
                offsets[0],
                doc_ids,
                pa.array(contents, pa.large_string()),
                get_tokenizer(),
                plan,
            )

    assigned_df = texts.withColumn(
        "task", F.expr(_binary_search(partition_bounds, "place"))
    )
    sorted_df = assigned_df.repartitionById(
        len(partition_bounds), "task"
    ).sortWithinPartitions("place", "doc_id", "text")
    return sorted_df.mapInArrow(pack_partition, _SEQUENCE_SCHEMA)


def choose_cuts(positions: list[int], penalties: list[int], length: int) -> list[int]:
    """Return the cut ``positions`` that minimise padding plus penalties, always including the first and last.

    A window from i to j is padded by ``length - positions[j] + positions[i]``. Adding its position
    to each cost gives ``cost[j] = length + penalties[j] + min(cost[i])`` over all i within ``length`` tokens:
    a sliding-window minimum, which a monotonic queue gives in amortised constant time. Ties go to the later cut.
    """
    queue = deque([(0, positions[0], 0)])
    predecessors = [0] * len(positions)
    for index in range(1, len(positions)):
        position = positions[index]
        while queue[0][1] < position - length:
            queue.popleft()
        min_cost, _, predecessors[index] = queue[0]
        cost = min_cost + length + penalties[index]
        while queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position, index))
    cut_indices = [len(positions) - 1]
    while cut_indices[-1]:
        cut_indices.append(predecessors[cut_indices[-1]])
    return [positions[index] for index in reversed(cut_indices)]


def _compute_partition_bounds(
    texts: DataFrame, shard_bytes: int
) -> tuple[list[int], list[int]]:
    """Return each partition's first sort key (``place``) and byte offset. Partitions start on shard boundaries."""
    sizes_df = texts.groupBy(F.lit(0).alias("corpus"), "place").agg(
        F.sum("size").alias("size")
    )
    offsets_df = add_cumulative_weight(sizes_df, ["corpus"], "place", "size")
    shard_groups = offsets_df.groupBy(
        F.expr(f"weight_before div {shard_bytes} AS shard")
    )
    start_exprs = F.min("place").alias("place"), F.min("weight_before").alias(
        "weight_before"
    )
    shard_starts = checkpoint(shard_groups.agg(*start_exprs), span="max(shard) + 1")
    if not shard_starts.rows:
        return [0], [0]
    num_shards = shard_starts.measured["span"]
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    shards_per_task = max(
        min(_TASK_BYTES // shard_bytes, math.ceil(num_shards / parallelism)),
        math.ceil(num_shards / _MOST_TASKS),
    )
    partition_starts = sorted(
        shard_starts.frame.groupBy(F.expr(f"shard div {shards_per_task}"))
        .agg(*start_exprs)
        .collect()
    )
    return [start.place for start in partition_starts], [
        start.weight_before for start in partition_starts
    ]


def _binary_search(bounds: list[int], value_sql: str) -> str:
    """Build SQL that finds the index of the last of the sorted ``bounds`` less than or equal to ``value_sql``."""
    bounds_sql = f"CAST(split('{','.join(map(str, bounds))}', ',') AS ARRAY<BIGINT>)"
    steps_sql = ", ".join(
        str(2**power) for power in reversed(range(len(bounds).bit_length()))
    )
    return f"aggregate(array({steps_sql}), 0, (at, step) -> if(get({bounds_sql}, at + step) <= {value_sql}, at + step, at))"


def _assign_shards(
    batches: Iterator[pa.RecordBatch], partition_offsets: list[int], shard_bytes: int
) -> Iterator[tuple]:
    """Yield ``(shard, byte offset, doc_id, text)`` for each row. Shard size is bounded even if many rows share an id."""
    offset = key_offset = current_key = None
    for batch in batches:
        for doc_id, text, sort_key, size, partition_id in zip(
            *batch.to_pydict().values()
        ):
            offset = partition_offsets[partition_id] if offset is None else offset
            if sort_key != current_key:
                current_key, key_offset = sort_key, offset
            yield (
                key_offset // shard_bytes,
                offset // shard_bytes,
            ), offset, doc_id, text
            offset += size


def _pack_shard(
    first_sequence_id: int,
    doc_ids: tuple,
    texts: pa.Array,
    tokenizer: SentenceTokenizer,
    plan: PackingConfig,
) -> pa.RecordBatch:
    encoded = tokenizer.encode(texts)
    token_ids = encoded.flatten().to_numpy()
    text_ends = np.cumsum(encoded.value_lengths().to_numpy(), dtype=np.int64)
    tokens = np.insert(token_ids.astype("<u4"), text_ends, plan.end_id)
    doc_bounds = np.concatenate([[0], text_ends + np.arange(1, len(texts) + 1)])
    # A document's last sentence ends after its ``end_id`` token, not before it.
    sentence_ends = tokenizer.sentence_ends(token_ids)
    sentence_ends[text_ends[text_ends > 0] - 1] = False
    sentence_bounds = np.flatnonzero(np.insert(sentence_ends, text_ends, False)) + 1
    cuts = np.array(
        choose_cuts(*_candidate_cuts(doc_bounds, sentence_bounds, plan), plan.length)
    )

    piece_bounds = np.union1d(cuts, doc_bounds)
    piece_starts = piece_bounds[:-1]
    doc_indices, sequence_indices = (
        np.searchsorted(edges, piece_starts, "right") - 1
        for edges in (doc_bounds, cuts)
    )
    pieces = {
        "doc_id": pa.array(doc_ids, pa.int64()).take(doc_indices),
        "start": piece_starts - doc_bounds[doc_indices],
        "length": np.diff(piece_bounds),
        "doc_tokens": np.diff(doc_bounds)[doc_indices],
        "offset": piece_starts - cuts[sequence_indices],
    }
    return pa.record_batch(
        {
            "sequence_id": first_sequence_id + np.arange(len(cuts) - 1),
            "n_tokens": np.diff(cuts),
            "token_bytes": [
                _pad_tokens(tokens[start:stop], plan) for start, stop in pairwise(cuts)
            ],
            "pieces": pa.ListArray.from_arrays(
                piece_bounds.searchsorted(cuts),
                pa.record_batch(pieces).to_struct_array(),
            ),
        }
    )


def _candidate_cuts(
    doc_bounds: np.ndarray, sentence_bounds: np.ndarray, plan: PackingConfig
) -> tuple[list[int], list[int]]:
    """Return the positions at which a sequence may end, and the penalty for each."""
    penalties = np.full(doc_bounds[-1] + 1, -1, np.int32)
    penalties[sentence_bounds] = plan.sentence_penalty
    penalties[doc_bounds] = 0
    bounds = np.flatnonzero(penalties >= 0)
    for sentence_index in np.flatnonzero(
        np.diff(bounds) > min(plan.long_sentence, plan.length)
    ):
        penalties[bounds[sentence_index] + 1 : bounds[sentence_index + 1]] = (
            plan.mid_sentence_penalty
        )
    positions = np.flatnonzero(penalties >= 0)
    return positions.tolist(), penalties[positions].tolist()


def _pad_tokens(tokens: np.ndarray, plan: PackingConfig) -> bytes:
    pad_length = 0 if len(tokens).bit_count() == 1 else plan.length - len(tokens)
    return tokens.tobytes() + plan.pad_id.to_bytes(4, "little") * pad_length
