"""Deduplicate a table's coordinates so that spatial operations run once per location."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cornerlot.functions.values import is_located, quote_identifier
from cornerlot.operators.partitioning import NO_SALTS, detect_hot_keys, lookup_join
from cornerlot.operators.spaces import Surface
from cornerlot.settings import HOT_KEY_ROWS
from cornerlot.storage import Checkpoint, checkpoint

COORDINATES = ("latitude", "longitude")

# With fewer rows per location, shuffling the rows is faster than collecting and broadcasting their features.
_ROWS_PER_BROADCAST_LOCATION = 2


class UniqueLocations:
    """One checkpointed row per distinct coordinate pair and ``by`` key in ``df``, excluding missing coordinates.

    Each location has a ``weight`` (its row count) and one column per SQL aggregate in ``aggregates``.
    A geocoder's fallback point shared by a third of all stores is therefore a single row in every search.
    """

    def __init__(self, df: DataFrame, by: Sequence[str] = (), **aggregates: str):
        self.by, self.keys = list(by), [*COORDINATES, *by]
        agg_exprs = [
            F.expr(f"{sql} AS {name}")
            for name, sql in {"weight": "count(*)", **aggregates}.items()
        ]
        checkpointed = checkpoint(
            df.groupBy(*self.keys).agg(*agg_exprs),
            located=f"count_if({is_located()})",
            total="coalesce(sum(weight), 0)",
            heaviest="coalesce(max(weight), 0)",
        )
        self.frame = checkpointed.frame.filter(is_located())
        self.count = checkpointed.measured["located"]
        self._lookup_rows = (
            self.count
            if _ROWS_PER_BROADCAST_LOCATION * self.count
            <= checkpointed.measured["total"]
            else None
        )
        is_skewed = checkpointed.measured["heaviest"] > HOT_KEY_ROWS.of(df)
        self._salts = (
            detect_hot_keys(checkpointed.frame, self.keys, "weight")
            if is_skewed
            else NO_SALTS
        )

    def on(self, surface: Surface, *agg_columns: str) -> Checkpoint:
        """Return the keys and ``agg_columns`` as points on ``surface``, for use as search queries or targets."""
        return Checkpoint(
            surface.place(self.frame.select(*self.keys, *agg_columns)), self.count
        )

    def attach(self, df: DataFrame, *feature_dfs: DataFrame) -> DataFrame:
        """Left join per-location features back onto the source rows. Unmatched rows get NULLs."""
        output_columns = list(df.columns)
        for feature_df in feature_dfs:
            output_columns += [
                name for name in feature_df.columns if name not in self.keys
            ]
            df = lookup_join(
                df,
                feature_df,
                self.keys,
                lookup_rows=self._lookup_rows,
                salts=self._salts,
            )
        return df.selectExpr(*map(quote_identifier, output_columns))
