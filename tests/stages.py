"""Helpers for inspecting the shuffles in a DataFrame's physical plan."""

from collections.abc import Iterator

from pyspark.sql import DataFrame


def get_shuffle_row_counts(df: DataFrame) -> list[int]:
    """Execute ``df`` and return the number of rows written by each shuffle since its last checkpoints."""
    df.collect()
    shuffles = _iter_shuffles(df._jdf.queryExecution().executedPlan())
    return [
        shuffle.metrics().apply("shuffleRecordsWritten").value() for shuffle in shuffles
    ]


def get_shuffle_columns(df: DataFrame) -> list[set[str]]:
    """Return the column names of each shuffle planned for ``df`` since its last checkpoints."""
    shuffles = _iter_shuffles(df._jdf.queryExecution().executedPlan())
    return [set(shuffle.schema().fieldNames()) for shuffle in shuffles]


def _iter_shuffles(node) -> Iterator:
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from _iter_shuffles(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from _iter_shuffles(node.plan())
    elif node.nodeName() == "Exchange":
        yield node
    for index in range(node.children().size()):
        yield from _iter_shuffles(node.children().apply(index))
