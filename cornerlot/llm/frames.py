"""DataFrame helpers shared by the corpus operators. None of them runs Python on the executors."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of tasks that the rows of one group are distributed across.
_NUM_SALTS = 4096


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing NULL with an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def document_key() -> Column:
    """Return a non-null join key that sorts by ``doc_id`` and distinguishes different texts with the same id."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("variant"),
    )


def unused_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def attach(
    docs: DataFrame,
    results_df: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Add columns to ``docs`` by joining ``results_df``, which must have one row per document ``key``.

    ``build_columns`` receives that row as a struct, which avoids column name collisions with ``docs``.
    """
    key_col = unused_column_name(docs, "_key")
    result_col = unused_column_name(docs, "_found")
    nested_df = results_df.select(
        F.col("key").alias(key_col), F.struct("*").alias(result_col)
    )
    return (
        docs.withColumn(key_col, document_key())
        .join(nested_df, key_col)
        .withColumns(dict(build_columns(F.col(result_col))))
        .drop(key_col, result_col)
    )


def with_group_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    aggregations: Mapping[str, Column],
    salt_by: Column,
    having: str = "true",
) -> DataFrame:
    """Add group aggregates to each row, like a window function but without shuffling a whole group to one task.

    Aggregates are partially computed in each task. For the join back, rows get a ``salt`` from ``salt_by``
    and a group's aggregates are replicated only to the salts its rows use, so there is no skew threshold
    to tune and never more replicas than rows. Only groups that satisfy ``having`` are returned.
    The ``group_cols`` columns must not contain NULL.
    """
    salted_df = df.withColumn(
        "salt", F.pmod(F.xxhash64(salt_by), F.lit(_NUM_SALTS)).cast("smallint")
    )
    agg_exprs = [expr.alias(name) for name, expr in aggregations.items()]
    aggregated_df = (
        salted_df.groupBy(*group_cols)
        .agg(*agg_exprs, F.collect_set("salt").alias("salt"))
        .filter(having)
    )
    return salted_df.join(
        aggregated_df.withColumn("salt", F.explode("salt")).hint("merge"),
        [*group_cols, "salt"],
    )
