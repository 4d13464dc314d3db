"""Config overrides that force small tables to use the execution strategies for large, skewed data."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from cornerlot import settings

_TIGHT_LIMITS = {
    settings.BROADCAST_ROWS.key: "0",
    settings.HOT_KEY_ROWS.key: "10",
    settings.DENSE_CELL_ROWS.key: "8",
    settings.TASK_ROWS.key: "60",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def limits_tightened(spark: SparkSession) -> Iterator[None]:
    """Temporarily disable broadcasts and partition coalescing, and lower hot-key, dense-cell and task-size limits."""
    for key, value in _TIGHT_LIMITS.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in _TIGHT_LIMITS:
            spark.conf.unset(key)
