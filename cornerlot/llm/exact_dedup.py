"""Exact deduplication by deterministic block labelling, using only Spark expressions.

Texts are split into fixed-size blocks, which are sorted so that equal blocks get the same integer label
(the ``name`` column). Adjacent pairs of labels are labelled the same way, level by level, until each
document has a single label (Karp, Miller and Rosenberg, STOC 1972). Hashes are used only for partitioning.
Labels come from comparing the values, so different texts cannot get the same content id.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cornerlot.llm.frames import attach, document_key, text_or_empty, with_group_totals
from cornerlot.storage import checkpoint

# A label packs a value's dense rank within its bucket with the bucket number in this many low bits.
_BUCKET_BITS = 24

# Skewed values are salted into splits of about max(total rows / _SALT_RANGE, _MIN_SPLIT_SIZE) rows. So fewer
# than _SALT_RANGE values are salted, into fewer than twice as many splits, and both lookups can be broadcast.
_SALT_RANGE = 65_536
_MIN_SPLIT_SIZE = 128

# Sentinel that pads the last pair when a level has an odd number of labels. Real labels are positive.
_NULL_LABEL = 0


def mark_exact_duplicates(df: DataFrame, block_bytes: int = 4096) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to every row, marking the largest id among identical texts as kept.

    NULL and empty texts form one group. Every row counts towards ``group_size``, and rows with the same
    id and text get the same result. A NULL id is kept only if its group has no other id. Text bytes are
    shuffled once; drop ``text`` from the result if it is not needed, to avoid shuffling them again.
    """
    aggs = {"keep_id": F.max("key.doc_id"), "group_size": F.sum("copies")}
    groups_df = with_group_totals(
        assign_content_ids(df, block_bytes), ["level", "name"], aggs, F.col("key")
    )
    return attach(
        df,
        groups_df.select("key", *aggs),
        lambda group: {
            "keep_id": group["keep_id"],
            "group_size": group["group_size"],
            "kept": group["keep_id"].eqNullSafe(F.col("doc_id")),
        },
    )


def assign_content_ids(df: DataFrame, block_bytes: int) -> DataFrame:
    """Return each document's ``key``, content id (``level`` and ``name``) and row count (``copies``).

    Two documents have the same ``level`` and ``name`` if and only if their texts are identical.
    """
    if block_bytes < 1:
        raise ValueError("block_bytes must be positive")
    blocks_df = _split_into_blocks(df, block_bytes)
    resolved_dfs = []
    for level in count():
        labelled_df, max_width = _label_values(blocks_df)
        resolved_dfs.append(
            labelled_df.filter("width = 1").select(
                "key", F.lit(level).alias("level"), "name", "copies"
            )
        )
        if max_width <= 1:
            break
        blocks_df = _pair_adjacent_blocks(labelled_df.filter("width > 1"))
    return (
        reduce(DataFrame.union, resolved_dfs)
        .groupBy("key", "level", "name")
        .agg(F.sum("copies").alias("copies"))
    )


def _split_into_blocks(df: DataFrame, size: int) -> DataFrame:
    """Return one row per block with its index (``place``), bytes (``value``) and document's block count (``width``)."""
    bytes_df = df.select(
        document_key().alias("key"), text_or_empty().cast("binary").alias("bytes")
    )
    return bytes_df.selectExpr(
        "*", f"int(greatest(1, ceil(length(bytes) / {size}))) AS width"
    ).selectExpr(
        "key",
        "width",
        "1L AS copies",
        f"posexplode(transform(sequence(0, width - 1), i -> substr(bytes, i * {size} + 1, {size}))) AS (place, value)",
    )


def _pair_adjacent_blocks(df: DataFrame) -> DataFrame:
    left, right = (
        f"max(if(place % 2 = {parity}, name, {_NULL_LABEL}))" for parity in (0, 1)
    )
    return df.groupBy(
        "key",
        F.expr("int((width + 1) div 2) AS width"),
        F.expr("int(place div 2) AS place"),
    ).agg(
        F.expr("sum(if(place % 2 = 0, copies, 0)) AS copies"),
        F.expr(f"struct({left}, {right}) AS value"),
    )


def _route(value: Column) -> Column:
    return F.xxhash64(value)


def _label_values(blocks_df: DataFrame) -> tuple[DataFrame, int]:
    """Replace each ``value`` with an integer label in ``name``, and return the result and the maximum ``width``."""
    hashed_df = blocks_df.withColumn("route", _route(F.col("value")))
    counts_df = hashed_df.groupBy("route").agg(
        F.count("*").alias("n"), F.max("width").alias("width")
    )
    stats = checkpoint(
        counts_df,
        total="coalesce(sum(n), 0)",
        most="coalesce(max(n), 0)",
        longest="max(width)",
    )
    split_size = max(_MIN_SPLIT_SIZE, stats.measured["total"] // _SALT_RANGE + 1)
    skewed_keys_df = stats.frame.filter(f"n > {split_size}").selectExpr(
        "route", f"ceil(n / {split_size}) AS pieces"
    )

    bucket_expr = (
        f"pmod(xxhash64(route, pmod(xxhash64(key, place), pieces)), {2**_BUCKET_BITS})"
    )
    window = Window.partitionBy("bucket").orderBy("value")
    is_first_in_split = F.col("pieces").isNotNull() & (
        F.row_number().over(window) == F.rank().over(window)
    )
    labelled_df = checkpoint(
        hashed_df.join(F.broadcast(skewed_keys_df), "route", "left")
        .withColumn("bucket", F.expr(bucket_expr))
        .withColumn(
            "name",
            F.shiftleft(F.dense_rank().over(window).cast("bigint"), _BUCKET_BITS)
            + F.col("bucket"),
        )
        .select(
            "key",
            "width",
            "place",
            "copies",
            "name",
            F.when(is_first_in_split, F.col("value")).alias("value"),
        )
    ).frame
    if stats.measured["most"] > split_size:
        labelled_df = _merge_salted_labels(labelled_df)
    return labelled_df.drop("value"), stats.measured["longest"] or 0


def _merge_salted_labels(df: DataFrame) -> DataFrame:
    """Relabel all splits of a salted value with their minimum label. Only one row per split retains ``value``."""
    labels_df = (
        df.filter("value IS NOT NULL")
        .groupBy("value")
        .agg(F.collect_set("name").alias("names"))
    )
    mapping_df = labels_df.selectExpr("names", "array_min(names) AS lowest").selectExpr(
        "explode(names) AS name", "lowest"
    )
    joined_df = df.join(F.broadcast(mapping_df), "name", "left")
    return joined_df.withColumn("name", F.coalesce("lowest", "name")).drop("lowest")
