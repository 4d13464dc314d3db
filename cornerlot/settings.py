"""Size thresholds at which operators switch strategy. They affect speed and memory, never results."""

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class RowLimit:
    """A row count threshold that can be overridden in the Spark configuration under ``key``."""

    key: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the limit configured in the session of ``df``, or the default."""
        return int(df.sparkSession.conf.get(self.key, str(self.default)))


# A table is broadcast or collected only after a count confirms that it has at most this many rows.
BROADCAST_ROWS = RowLimit("spark.cornerlot.broadcastRows", 500_000)

# A join key with more rows than this is treated as skewed and split across several tasks.
HOT_KEY_ROWS = RowLimit("spark.cornerlot.hotKeyRows", 10_000)

# A grid cell with more distinct points than this is summarised as bounding boxes instead of compared pairwise.
DENSE_CELL_ROWS = RowLimit("spark.cornerlot.crowdedCellRows", 2_048)

# Target rows per task for steps that set their own partition count.
TASK_ROWS = RowLimit("spark.cornerlot.taskRows", 1_000_000)
