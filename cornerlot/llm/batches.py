"""Helpers for running vectorised Arrow UDFs on column slices with bounded memory."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cornerlot.llm.frames import unused_column_name

# Per-slice limits on size (bytes or list elements) and row count. A single value is never split.
_SLICE_SIZE = 4 << 20
_SLICE_ROWS = 2048


def with_batch_columns(
    df: DataFrame,
    input_col: Column,
    batch_fn: Callable[[pa.Array], dict[str, pa.Array]],
    schema: str,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``batch_fn`` to slices of a string or array column."""
    return_type = StructType.fromDDL(schema)
    names = return_type.names

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for values in _iter_slices(batch):
                outputs = batch_fn(values)
                yield pa.StructArray.from_arrays(
                    [outputs[name] for name in names], names
                )

    # Wrap the UDF in explode so downstream filters reuse its result instead of evaluating it again.
    result_col = unused_column_name(df, "_computed")
    result_df = df.withColumn(
        result_col,
        F.explode(F.array(F.arrow_udf(process_batches, return_type)(input_col))),
    )
    return result_df.withColumns(
        {name: F.col(result_col)[name] for name in names}
    ).drop(result_col)


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[..., T], *args
) -> Callable[[], T]:
    """Return a getter that calls ``factory(*args)`` once per Python worker and caches the result across tasks.

    The arguments are broadcast, so they must be plain data of a bounded size.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get_or_create


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and the ``len(texts) + 1`` offsets that delimit them."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def word_bounds(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return word starts, word ends and each text's offset into those arrays."""
    is_space = (data == 32) | (data - np.uint8(9) < 5)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] != is_space[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & ~is_space)
    ends = np.flatnonzero(is_boundary[1:] & ~is_space) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def _iter_slices(values: pa.Array) -> Iterator[pa.Array]:
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    sizes = np.maximum(
        length_fn(values).fill_null(0).to_numpy().astype(np.int64),
        _SLICE_SIZE // _SLICE_ROWS,
    )
    _, slice_starts = np.unique(
        (np.cumsum(sizes) - sizes) // _SLICE_SIZE, return_index=True
    )
    return (
        values[start:stop]
        for start, stop in pairwise([*slice_starts.tolist(), len(values)])
    )
