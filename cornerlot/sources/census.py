"""Parse census extracts with geometry, and census downloads with varying column labels."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from cornerlot.functions import geometry
from cornerlot.functions.values import parse_double, null_if_nan, quote_identifier, text
from cornerlot.operators.cleaning import InputError, require_columns
from cornerlot.operators.partitioning import with_pushdown_barrier
from cornerlot.operators.shapes import CENTROID_COLUMNS
from cornerlot.sources import csv_text

# The 2021 Canadian census by dissemination area, and the vector id of each measure used.
DATASET, LEVEL = "CA21", "DA"
MEASURES = {
    "population_2021": "v_CA21_1",
    "pop_density_sqkm": "v_CA21_6",
    "median_income": "v_CA21_560",
    "age_20_24": "v_CA21_89",
    "age_25_29": "v_CA21_107",
    "age_30_34": "v_CA21_125",
    "age_35_39": "v_CA21_143",
}


def _decorated_label_pattern(vector_id: str) -> str:
    """Return a regex, valid in Python and Java, for the labels ``<id>: text``, ``<id> text`` and ``text.<id>``."""
    return rf"^{re.escape(vector_id)}[: ]|\.{re.escape(vector_id)}(?![\s\S])"


def find_label(labels: Sequence[str], vector_id: str) -> str | None:
    """Return the label equal to ``vector_id``, falling back to the first decorated match, or None."""
    matches = [
        label
        for label in labels
        if label == vector_id or re.search(_decorated_label_pattern(vector_id), label)
    ]
    return min(matches, key=lambda label: label != vector_id, default=None)


def rename_vectors(
    extract: DataFrame, measures: Mapping[str, str] = MEASURES
) -> DataFrame:
    """Rename each vector column to its measure name. Ids may be lowercase, as warehouses store them.

    Raises:
        InputError: if a vector has no column.
    """
    renames = {}
    for name, vector_id in measures.items():
        matches = (
            find_label(extract.columns, alias)
            for alias in (vector_id, vector_id.lower(), name)
        )
        label = next(filter(None, matches), None)
        if label is None:
            raise InputError(
                f"the census table has no column for {vector_id} ({name}); it has {extract.columns}"
            )
        renames[label] = name
    return extract.toDF(*[renames.get(label, label) for label in extract.columns])


def census_areas(
    extract: DataFrame,
    dataset: str | None = DATASET,
    level: str | None = LEVEL,
    region: str | None = None,
    measures: Mapping[str, str] = MEASURES,
) -> DataFrame:
    """Select areas by dataset, level and region (None for all), with ``geojson`` and named measures.

    The filters are pushed down to the scan, enabling partition pruning on these columns. A precomputed
    centroid (``x`` and ``y``, alongside ``area_sqkm``) is returned as ``centroid``.
    """
    required_cols = ["area_id", "dataset", "region_code", "geo_level", "geojson"]
    require_columns(extract, required_cols, "census")
    areas = rename_vectors(extract, measures)
    for column, value in (
        ("dataset", dataset),
        ("geo_level", level),
        ("region_code", region),
    ):
        if value is not None:
            areas = areas.filter(f"{column} = {text(value)}")
    measure_exprs = [
        f"{null_if_nan(f'try_cast({name} AS DOUBLE)')} AS {name}"
        for name in map(quote_identifier, measures)
    ]
    centroid_exprs = (
        ["struct(x, y) AS centroid"]
        if set(CENTROID_COLUMNS) <= set(extract.columns)
        else []
    )
    return areas.selectExpr(*required_cols, *measure_exprs, *centroid_exprs)


def with_geometry(areas: DataFrame) -> DataFrame:
    """Add ``geometry``: a Polygon or MultiPolygon parsed into an array of polygons, or NULL if invalid."""
    return with_pushdown_barrier(areas, "geometry", geometry.parse_polygons("geojson"))


def resolve_columns(
    files: DataFrame, measures: Mapping[str, str] = MEASURES
) -> DataFrame:
    """Return the ``label`` and ``column_no`` of each ``vector_id`` in each download, or NULLs if it is missing."""
    stack_args = ", ".join(
        f"{text(v)}, get(header, at_{name}), at_{name}" for name, v in measures.items()
    )
    stack_expr = (
        f"stack({len(measures)}, {stack_args}) AS (vector_id, label, column_no)"
    )
    return _with_header_positions(files, measures).selectExpr("extract_id", stack_expr)


def find_rejected_downloads(
    files: DataFrame, measures: Mapping[str, str] = MEASURES
) -> DataFrame:
    """Return downloads missing a measure: ``extract_id``, missing vector ids (``lacking``) and header ``labels``."""
    incomplete = _with_header_positions(files, measures).filter("size(lacking) > 0")
    return incomplete.selectExpr(
        "extract_id", "lacking", "coalesce(header, array()) AS labels"
    )


def parse_download_records(
    files: DataFrame, measures: Mapping[str, str] = MEASURES
) -> DataFrame:
    """Parse the downloads that contain every measure. Placeholders such as ``x`` become NULL, never 0."""
    complete = _with_header_positions(files, measures).filter("size(lacking) = 0")
    positions = {
        "geo_uid": csv_text.column_index_expr("GeoUID"),
        **{name: f"at_{name}" for name in measures},
    }
    records = csv_text.parse_records(complete, ["extract_id"], positions).filter(
        "record_no IS NOT NULL"
    )
    measure_exprs = [f"{parse_double(name)} AS {name}" for name in measures]
    return records.selectExpr(
        "extract_id", "record_no", "nullif(geo_uid, '') AS geo_uid", *measure_exprs
    )


def with_measure_positions(df: DataFrame, measures: Mapping[str, str]) -> DataFrame:
    """Add each measure's index in the ``header`` array as ``at_<measure>``, and missing vector ids as ``lacking``."""
    positions = []
    for name, vector_id in measures.items():
        is_decorated = f"transform(header, label -> label RLIKE {text(_decorated_label_pattern(vector_id))})"
        decorated_index = f"nullif(int(array_position({is_decorated}, true)), 0) - 1"
        positions.append(
            f"coalesce({csv_text.column_index_expr(vector_id)}, {decorated_index}) AS at_{name}"
        )
    missing_ids = ", ".join(
        f"if(at_{name} IS NULL, {text(vector_id)}, NULL)"
        for name, vector_id in measures.items()
    )
    with_positions = df.selectExpr(
        "*", f"inline(array(struct({', '.join(positions)})))"
    )
    return with_positions.selectExpr(
        "*", f"array_compact(array({missing_ids})) AS lacking"
    )


def _with_header_positions(files: DataFrame, measures: Mapping[str, str]) -> DataFrame:
    return with_measure_positions(
        with_pushdown_barrier(files, "header", csv_text.header_expr("content")),
        measures,
    )
