"""Partitioning helpers: parallelism for small inputs, and salted joins for skewed keys."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from cornerlot.functions.values import double_literal, quote_identifier
from cornerlot.settings import BROADCAST_ROWS, HOT_KEY_ROWS, TASK_ROWS
from cornerlot.storage import checkpoint

# Caps the size of the broadcast hot-key table. With more hot keys than this, the load evens out across tasks,
# and only keys holding more than 1 / _MAX_HOT_KEYS of all hot-key rows are salted.
_MAX_HOT_KEYS = 1_000_000
_SAMPLES_PER_HOT_KEY = 100

# A task smaller than this fraction of TASK_ROWS costs more to schedule than it saves.
_MIN_TASK_FRACTION = 0.02


@dataclass(frozen=True)
class Salts:
    """Salt bucket counts (``_pieces``) per hot key (``_key_hash``). ``table`` is None if there are no hot keys."""

    table: DataFrame | None = None

    def deal(self, df: DataFrame, keys: Sequence[str], salt_column: str) -> DataFrame:
        """Assign each row to one of its key's salt buckets by hashing its values, so task retries are deterministic."""
        atomic_columns = [
            field.name for field in df.schema if isinstance(field.dataType, AtomicType)
        ]
        return self._with_salt(
            df,
            keys,
            f"int(pmod({_hash(atomic_columns)}, coalesce(_pieces, 1))) AS {salt_column}",
        )

    def copy(self, df: DataFrame, keys: Sequence[str], salt_column: str) -> DataFrame:
        """Replicate each row across all of its key's salt buckets."""
        return self._with_salt(
            df, keys, f"explode(sequence(0, coalesce(_pieces, 1) - 1)) AS {salt_column}"
        )

    def _with_salt(
        self, df: DataFrame, keys: Sequence[str], salt_expr: str
    ) -> DataFrame:
        with_bucket_counts = df.join(
            F.broadcast(self.table), F.expr(f"{_hash(keys)} = _key_hash"), "left"
        )
        return with_bucket_counts.selectExpr("* EXCEPT (_key_hash, _pieces)", salt_expr)


NO_SALTS = Salts()


def ensure_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan or checkpoint that has fewer partitions than cores. Larger inputs are not shuffled."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, *keys)


def task_count(df: DataFrame, row_count: int) -> int:
    """Return the number of tasks for ``row_count`` rows: enough to cap task size, and to use all cores if worthwhile."""
    max_task_rows = TASK_ROWS.of(df)
    max_useful_tasks = math.ceil(row_count / (max_task_rows * _MIN_TASK_FRACTION + 1))
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(1, math.ceil(row_count / max_task_rows), min(cores, max_useful_tasks))


def detect_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    weight_expr: str | None = None,
    keyed: Callable[[DataFrame], DataFrame] = lambda df: df,
    limit: int | None = None,
) -> Salts:
    """Return salts for keys too large for one task, i.e. with more than ``limit`` rows (default ``HOT_KEY_ROWS``).

    Key sizes are estimated from a sample, unless ``weight_expr`` gives the number of rows each input row represents.
    ``keyed`` adds expensive key columns after sampling, so they are computed only for the sample.
    """
    limit = limit or HOT_KEY_ROWS.of(df)
    if weight_expr is None:
        sample_fraction = min(1.0, _SAMPLES_PER_HOT_KEY / limit)
        df = df.sample(sample_fraction, seed=1)
        weight_expr = double_literal(1 / sample_fraction)
    key_sizes = (
        keyed(df)
        .groupBy(F.expr(f"{_hash(keys)} AS _key_hash"))
        .agg(F.expr(f"sum({weight_expr}) AS size"))
    )
    hot_keys = checkpoint(key_sizes.filter(f"size > {limit}"), total="sum(size)")
    if not hot_keys.rows:
        return NO_SALTS
    size_threshold = (
        hot_keys.measured["total"] / _MAX_HOT_KEYS
        if hot_keys.rows > _MAX_HOT_KEYS
        else 0
    )
    bucket_count_expr = f"int(least({4 * df.sparkSession.sparkContext.defaultParallelism}, ceil(4 * size / {limit})))"
    return Salts(
        hot_keys.frame.filter(f"size > {double_literal(size_threshold)}").selectExpr(
            "_key_hash", f"{bucket_count_expr} AS _pieces"
        )
    )


def is_broadcastable(df: DataFrame, row_count: int | None) -> bool:
    """Return whether the row count is known and within the broadcast threshold."""
    return row_count is not None and row_count <= BROADCAST_ROWS.of(df)


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    lookup_rows: int | None = None,
    salts: Salts | None = None,
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to ``lookup``, which has few rows per key.

    The lookup is broadcast if its row count (``lookup_rows``) is given and small enough. Otherwise
    hot keys are salted across several tasks, and their lookup rows are replicated to each salt
    bucket. Pass ``salts`` to skip hot-key detection. ``how`` is inner, left, semi or anti.
    """
    if is_broadcastable(lookup, lookup_rows):
        return df.join(F.broadcast(lookup), list(keys), how)
    if salts is None:
        salts = detect_hot_keys(df, keys)
    if salts.table is None:
        return df.join(lookup.hint("merge"), list(keys), how)
    salted = salts.deal(df, keys, "_salt")
    replicated_lookup = salts.copy(lookup, keys, "_salt")
    return salted.join(replicated_lookup.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], salts: Sequence[Salts]
) -> DataFrame:
    """Inner join two tables using each side's ``salts``. A key that is hot on both sides is split by both salts."""
    sides, join_keys = [left, right], list(keys)
    for side, side_salts in enumerate(salts):
        if side_salts.table is not None:
            join_keys.append(f"_salt_{side}")
            sides[side], sides[1 - side] = side_salts.deal(
                sides[side], keys, join_keys[-1]
            ), side_salts.copy(sides[1 - side], keys, join_keys[-1])
    return sides[0].join(sides[1].hint("merge"), join_keys).drop("_salt_0", "_salt_1")


def with_pushdown_barrier(df: DataFrame, name: str, expression: str) -> DataFrame:
    """Add or replace an expensive column, blocking predicate pushdown so that later filters do not re-evaluate it.

    Spark pushes a filter below a projection by copying the projected expression into it, but it
    does not push one below a generator.
    """
    return df.withColumn(name, F.expr(f"explode(array({expression}))"))


def _hash(columns: Sequence[str]) -> str:
    return f"xxhash64({', '.join(map(quote_identifier, columns))})"
