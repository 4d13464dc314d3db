"""Exact ranks and medians by range partitioning, so that no table or group is sorted in one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cornerlot.functions.values import quote_identifier
from cornerlot.storage import Checkpoint, checkpoint

# monotonically_increasing_id() stores the row position in this many low bits and the partition ID in the rest.
_POSITION_BITS = 33


def number_rows(
    df: DataFrame, order_by: Sequence[str] = (), output_column: str = "source_row_id"
) -> Checkpoint:
    """Assign consecutive zero-based row numbers, sorted by ``order_by`` if given and in storage order otherwise."""
    if order_by:
        sort_columns = [quote_identifier(name) for name in order_by]
        df = df.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns)
    partition_expr = f"int(shiftright(_serial, {_POSITION_BITS}))"
    position_expr = f"(_serial & {2**_POSITION_BITS - 1})"
    checkpointed = checkpoint(
        df.selectExpr("*", "monotonically_increasing_id() AS _serial"),
        last=f"max({partition_expr})",
    )
    row_number_expr = position_expr
    if checkpointed.measured["last"]:
        partition_sizes = dict(
            checkpointed.frame.groupBy(F.expr(partition_expr)).count().collect()
        )
        offsets = accumulate(
            (
                partition_sizes.get(index, 0)
                for index in range(checkpointed.measured["last"])
            ),
            initial=0,
        )
        row_number_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_expr}] + {position_expr}"
    return checkpointed.map(
        lambda frame: frame.selectExpr(
            "* EXCEPT (_serial)",
            f"{row_number_expr} AS {quote_identifier(output_column)}",
        )
    )


def add_cumulative_weight(
    df: DataFrame, group_by: Sequence[str], value_column: str, weight_column: str
) -> DataFrame:
    """Add ``weight_before`` (total weight of smaller values in the group) and ``group_weight`` (the group total).

    ``df`` must have one row per group and value, and no NULLs in ``group_by``. The window runs separately
    on each range partition. Only a partition's first and last groups can span other partitions, so the
    table of weight offsets has at most two rows per partition and is broadcast.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*group_by, value_column).selectExpr(
            "*", "spark_partition_id() AS _range"
        )
    ).frame
    group_sql = ", ".join(group_by)
    offsets = (
        partitioned.groupBy("_range", *group_by)
        .agg(F.expr(f"sum({weight_column}) AS _share"))
        .selectExpr(
            "_range",
            *group_by,
            f"sum(_share) OVER (PARTITION BY {group_sql} ORDER BY _range) - _share AS _earlier",
            f"sum(_share) OVER (PARTITION BY {group_sql}) - _share AS _elsewhere",
        )
        .filter("_elsewhere > 0")
    )
    window_prefix = f"PARTITION BY _range, {group_sql} ORDER BY {value_column} ROWS BETWEEN UNBOUNDED PRECEDING AND"
    return partitioned.join(
        F.broadcast(offsets), ["_range", *group_by], "left"
    ).selectExpr(
        *df.columns,
        f"coalesce(_earlier, 0) + sum({weight_column}) OVER ({window_prefix} CURRENT ROW) - {weight_column} AS weight_before",
        f"coalesce(_elsewhere, 0) + sum({weight_column}) OVER ({window_prefix} UNBOUNDED FOLLOWING) AS group_weight",
    )


def exact_medians(
    df: DataFrame, group_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute the exact ``median_<column>`` per group, averaging the two middle values for an even count.

    Avoids Spark's built-in ``median``, which holds all of a group's values in one task's memory.
    """
    values = df.unpivot(list(group_by), list(columns), "measure", "value").filter(
        "value IS NOT NULL"
    )
    ranked = add_cumulative_weight(
        values.groupBy(*group_by, "measure", "value").count(),
        [*group_by, "measure"],
        "value",
        "count",
    )
    middle_values = ranked.filter(
        "weight_before <= group_weight div 2 AND weight_before + count > (group_weight - 1) div 2"
    )
    return middle_values.groupBy(*group_by).agg(
        *[
            F.expr(f"avg(if(measure = '{c}', value, NULL)) AS median_{c}")
            for c in columns
        ]
    )
