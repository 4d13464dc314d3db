"""Near-duplicate detection using 64-bit SimHash fingerprints (Charikar, STOC 2002; Manku et al., WWW 2007)."""

from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cornerlot.llm.batches import with_batch_columns
from cornerlot.llm.frames import (
    document_key,
    unused_column_name,
    text_or_empty,
    with_group_totals,
)
from cornerlot.operators.components import connected_components
from cornerlot.operators.partitioning import lookup_join
from cornerlot.storage import checkpoint

_BITS = 64
_SEED = 42

# Blocks per join key. Gives a 38-bit key at distance 2, so random collisions are rare among 10^11 documents.
_BLOCKS_PER_KEY = 3

# Number of shingle hashes per bit-counting batch.
_HASH_BATCH_SIZE = 2**15


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    hot_bucket_threshold: int = 32,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the component's smallest id) for each input row.

    Fingerprints within Hamming distance ``max_distance`` are grouped into connected components.
    No matches are missed: ``hot_bucket_threshold`` only selects between two exact strategies.

    Texts with no words, including NULL, get fingerprint 0 and are matched normally. Duplicate rows
    are preserved. ``component_id`` is NULL only if every id in the component is NULL.
    """
    members_df = _assign_components(
        docs, shingle_words, max_distance, hot_bucket_threshold
    )
    labelled_df = with_group_totals(
        members_df, ["root"], {"component_id": F.min("key.doc_id")}, F.col("key")
    )
    return labelled_df.select("key.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    hot_bucket_threshold: int = 32,
) -> DataFrame:
    """Keep the row with the smallest id (NULLs last) in each ``simhash_groups`` group, with all its columns."""
    members_df = _assign_components(
        docs, shingle_words, max_distance, hot_bucket_threshold
    )
    key_col = unused_column_name(docs, "_key")
    min_key = F.min(F.struct(F.isnull("key.doc_id"), "key"))["key"].alias(key_col)
    retained_df = members_df.groupBy("root").agg(min_key).select(key_col)
    return (
        docs.withColumn(key_col, document_key())
        .join(retained_df, key_col, "semi")
        .dropDuplicates([key_col])
        .drop(key_col)
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of ASCII-lowercased ``text``: the bitwise majority of its word shingles' XXH64 hashes."""
    normalized = b" ".join(text.lower().split())
    if not normalized:
        return 0
    space_offsets = np.flatnonzero(np.frombuffer(normalized, np.uint8) == 32)
    starts = [0, *(space_offsets + 1).tolist()]
    ends = [*space_offsets[shingle_words - 1 :].tolist(), len(normalized)]
    bit_counts = np.zeros(_BITS, np.int64)
    for batch_start in range(0, len(ends), _HASH_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _HASH_BATCH_SIZE)
        shingles = [
            normalized[start:end] for start, end in zip(starts[batch], ends[batch])
        ]
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8", len(shingles)
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(ends)).tobytes(), "little", signed=True
    )


def find_near_duplicate_edges(
    fingerprints_df: DataFrame, max_distance: int, hot_bucket_threshold: int
) -> DataFrame:
    """Return ``(node, other)`` edges giving the same components as all near-duplicate pairs of distinct fingerprints.

    Fingerprints are split into ``max_distance + 3`` blocks. A near-duplicate pair differs in at most
    ``max_distance`` blocks, so it matches on at least three and shares the bucket keyed by those three.
    """
    if not 0 <= max_distance <= 6:
        raise ValueError("max_distance must be from 0 to 6")
    masks = ", ".join(f"{mask}L" for mask in _key_masks(max_distance))
    buckets_df = (
        fingerprints_df.selectExpr(
            "fingerprint AS node", f"explode(array({masks})) AS mask"
        )
        .withColumn("shared", F.expr("node & mask"))
        .withColumn("members", F.count("*").over(Window.partitionBy("mask", "shared")))
    )
    collisions_df = checkpoint(buckets_df.filter("members > 1")).frame
    small_buckets_df = collisions_df.filter(f"members <= {hot_bucket_threshold}").drop(
        "members"
    )
    pairs_df = small_buckets_df.join(
        small_buckets_df.withColumnRenamed("node", "other"), ["mask", "shared"]
    ).select("node", "other")
    candidates_df = pairs_df.union(
        _find_hot_bucket_edges(
            collisions_df.filter(f"members > {hot_bucket_threshold}"), max_distance
        )
    )
    return candidates_df.filter(
        f"other < node AND bit_count(node ^ other) <= {max_distance}"
    ).distinct()


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, hot_bucket_threshold: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``root``, the representative fingerprint of its component."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    hash_text = partial(fingerprint, shingle_words=shingle_words)
    hashed_df = with_batch_columns(
        docs.select(
            document_key().alias("key"), text_or_empty().cast("binary").alias("bytes")
        ),
        F.col("bytes"),
        lambda texts: {
            "fingerprint": pa.array(map(hash_text, texts.to_pylist()), pa.int64())
        },
        "fingerprint BIGINT",
    )
    fingerprints_df = checkpoint(hashed_df.drop("bytes")).frame
    edges_df = find_near_duplicate_edges(
        fingerprints_df.select("fingerprint").distinct(),
        max_distance,
        hot_bucket_threshold,
    )
    components = connected_components(edges_df.withColumn("block", F.col("other")))
    roots_df = components.frame.withColumnRenamed("node", "fingerprint")
    joined_df = lookup_join(
        fingerprints_df.withColumn("row", F.xxhash64("key")),
        roots_df,
        ["fingerprint"],
        lookup_rows=components.rows,
    )
    return joined_df.select(
        "key", "fingerprint", F.coalesce("root", "fingerprint").alias("root")
    )


def _key_masks(max_distance: int) -> list[int]:
    num_blocks = max_distance + _BLOCKS_PER_KEY
    block_masks = [
        2 ** (_BITS * (i + 1) // num_blocks) - 2 ** (_BITS * i // num_blocks)
        for i in range(num_blocks)
    ]
    return [
        (sum(key_blocks) + 2**63) % 2**64 - 2**63
        for key_blocks in combinations(block_masks, _BLOCKS_PER_KEY)
    ]


def _find_hot_bucket_edges(hot_buckets_df: DataFrame, max_distance: int) -> DataFrame:
    """Find edges in buckets too large to self-join, at a cost linear in the bucket size.

    Each fingerprint generates probe points by flipping bits outside its shared blocks, so two
    near-duplicates both probe a midpoint. Every fingerprint that probes a point is linked to one of
    those nearest to it, provided that one is within ``max_distance // 2`` bits of the point, so every
    edge is itself a near-duplicate pair. At distance 2, at most 65 fingerprints can probe the same point.
    """
    free_bits_df = hot_buckets_df.groupBy("node").agg(F.expr("bit_or(~mask) AS free"))
    probe_dfs = [
        free_bits_df.selectExpr(
            "node", "free", "node AS point", "0 AS flips", "-1 AS last"
        )
    ]
    next_bits_expr = f"explode(filter(sequence(0, {_BITS - 1}), bit -> bit > last AND getbit(free, bit) = 1)) AS bit"
    for num_flips in range(1, (max_distance + 1) // 2 + 1):
        flipped_df = (
            probe_dfs[-1]
            .selectExpr("*", next_bits_expr)
            .withColumn("point", F.expr("point ^ shiftleft(1L, bit)"))
        )
        probe_dfs.append(
            flipped_df.selectExpr(
                "node", "free", "point", f"{num_flips} AS flips", "bit AS last"
            )
        )
    hub_expr = "min(struct(flips, node)) OVER (PARTITION BY point) AS hub"
    hubs_df = reduce(DataFrame.union, probe_dfs).selectExpr("node", hub_expr)
    return hubs_df.filter(f"hub.flips <= {max_distance // 2}").selectExpr(
        "greatest(node, hub.node) AS node", "least(node, hub.node) AS other"
    )
