"""Input validation and common DataFrame transformations shared by the jobs."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cornerlot.functions import values
from cornerlot.functions.values import (
    SUCCESS_RATING,
    is_located,
    quote_identifier,
    text,
)

UNKNOWN_CATEGORY = "Unknown"

# Column names that transit feeds use for each coordinate, in order of preference.
COORDINATE_ALIASES = {
    "latitude": ("stop_lat", "latitude"),
    "longitude": ("stop_lon", "longitude"),
}

TARGETS = {"y_regression": "target_rating", "y_classification": "target_is_successful"}


class InputError(ValueError):
    """Raised when a job's input fails validation."""


def require_columns(df: DataFrame, required: Iterable[str], table_name: str) -> None:
    """Raise an ``InputError`` listing any ``required`` columns missing from ``df``."""
    if missing_cols := [name for name in required if name not in df.columns]:
        raise InputError(
            f"the {table_name} table has no column {', '.join(missing_cols)}"
        )


def forbid_columns(df: DataFrame, forbidden: Iterable[str], table_name: str) -> None:
    """Raise an ``InputError`` listing any ``forbidden`` columns present in ``df``."""
    if conflicting_cols := [name for name in forbidden if name in df.columns]:
        raise InputError(
            f"the {table_name} table already has the column {', '.join(conflicting_cols)}"
        )


def check_table(
    df: DataFrame, required: Sequence[str], forbidden: Sequence[str] = ()
) -> DataFrame:
    """Validate a table without running a job and return a report of ``(rule, passed)`` rows."""
    has_coordinates = set(COORDINATE_ALIASES) <= set(df.columns)
    rules = {
        **{f"has {name}": str(name in df.columns) for name in required},
        **{f"lacks {name}": str(name not in df.columns) for name in forbidden},
        "has located rows": "located > 0",
    }
    count_df = df.selectExpr(
        f"count_if({is_located() if has_coordinates else 'false'}) AS located"
    )
    stack_args = ", ".join(
        f"{text(rule)}, {condition}" for rule, condition in rules.items()
    )
    return count_df.selectExpr(f"stack({len(rules)}, {stack_args}) AS (rule, passed)")


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with NULL in every floating-point column."""
    return df.selectExpr(
        *[
            (
                f"if(isnan({name}), NULL, {name}) AS {name}"
                if data_type in ("double", "float")
                else name
            )
            for name, data_type in (
                (quote_identifier(name), data_type) for name, data_type in df.dtypes
            )
        ]
    )


def resolve_coordinates(stops: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
    """Select ``keep_cols`` plus ``latitude`` and ``longitude``, resolving each to its first available alias."""
    coordinate_exprs = []
    for axis, aliases in COORDINATE_ALIASES.items():
        source_col = next((alias for alias in aliases if alias in stops.columns), None)
        if source_col is None:
            raise InputError(f"the stop table has no column {' or '.join(aliases)}")
        coordinate_exprs.append(f"{source_col} AS {axis}")
    return stops.selectExpr(*map(quote_identifier, keep_cols), *coordinate_exprs)


def drop_missing_coordinates(df: DataFrame) -> DataFrame:
    """Drop rows with a missing latitude or longitude."""
    return df.filter(is_located())


def store_points(stores: DataFrame) -> DataFrame:
    """Select the ID and coordinates of each store that has both coordinates."""
    return drop_missing_coordinates(stores).select("store_id", "latitude", "longitude")


def distinct_coordinates(df: DataFrame) -> DataFrame:
    """Return the numerically distinct coordinate pairs, excluding incomplete ones."""
    return drop_missing_coordinates(df).select("latitude", "longitude").distinct()


def keep_first(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str], limit: int = 1
) -> DataFrame:
    """Keep the first ``limit`` rows per ``key_cols`` group, treating NULL keys as equal.

    ``order_by`` contains SQL sort expressions. Spark applies the limit both before and after the shuffle,
    so each task shuffles only a few rows for a hot key.
    """
    window = f"PARTITION BY {', '.join(map(quote_identifier, key_cols))} ORDER BY {', '.join(order_by)}"
    return (
        df.selectExpr("*", f"row_number() OVER ({window}) AS _place")
        .filter(f"_place <= {limit}")
        .drop("_place")
    )


def label_success(stores: DataFrame, threshold: float = SUCCESS_RATING) -> DataFrame:
    """Derive the ``target_is_successful`` label from ``target_rating``."""
    return stores.withColumn(
        "target_is_successful", F.expr(values.success_label("target_rating", threshold))
    )


def fill_category(
    df: DataFrame, column: str, fill_value: str = UNKNOWN_CATEGORY
) -> DataFrame:
    """Replace NULLs and empty strings in ``column`` with ``fill_value``."""
    return df.withColumn(
        column,
        F.expr(values.first_non_empty(quote_identifier(column), text(fill_value))),
    )


def select_targets(sites: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Select ``keep_cols``, the rating as ``y_regression`` and the success label as ``y_classification``."""
    require_columns(sites, TARGETS.values(), "site")
    return sites.selectExpr(
        *map(quote_identifier, keep_cols),
        f"{values.null_if_nan('target_rating')} AS y_regression",
        "bigint(target_is_successful) AS y_classification",
    )


def coerce_round(df: DataFrame, columns: Iterable[str], decimals: int = 2) -> DataFrame:
    """Cast ``columns`` to numeric and round half to even, skipping absent columns. Invalid values become NULL."""
    existing_cols = [name for name in columns if name in df.columns]
    return df.withColumns(
        {
            name: F.expr(values.round_half_even(quote_identifier(name), decimals))
            for name in existing_cols
        }
    )


def attach_features(df: DataFrame, features: DataFrame, join_key: str) -> DataFrame:
    """Left join ``features`` to ``df`` on a unique row key. Unmatched rows get NULL features."""
    return df.join(features, join_key, "left")


def with_empty_fallback(
    result: DataFrame, source: DataFrame, *fallback_exprs: str
) -> DataFrame:
    """Append rows built from ``fallback_exprs`` to ``result`` if ``source`` is empty. Other columns are NULL.

    A grouped aggregation over empty input returns no rows, not even the grand total of a rollup.
    """
    fallback_row = source.limit(1).selectExpr("count(*) AS found").filter("found = 0")
    return result.unionByName(
        fallback_row.selectExpr(*fallback_exprs), allowMissingColumns=True
    )
