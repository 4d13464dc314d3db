"""Read census areas from GeoJSON feature collections, as exported by mapping tools."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cornerlot.functions.values import parse_double, text
from cornerlot.operators.cleaning import InputError
from cornerlot.sources.census import DATASET, LEVEL, MEASURES, with_measure_positions
from cornerlot.sources.json_arrays import read_elements
from cornerlot.storage import checkpoint

# Reading as STRING returns objects as JSON text and property values of any type as strings.
_FEATURE_SCHEMA = "geometry: STRING, properties: MAP<STRING, STRING>"

_NUMERIC_GEO_UID_PATTERN = r'("GeoUID"\s*:\s*)(-?[0-9][-+.0-9eE]*)'


def read_area_features(
    spark: SparkSession, paths: Sequence[str], measures: Mapping[str, str] = MEASURES
) -> DataFrame:
    """Read one area per Feature, with ``geojson`` and named measures, as input for ``census_areas``.

    ``geo_uid`` is the ``GeoUID`` property as a string. ``area_id`` is its integer value, or its hash if it is
    not a plain integer. ``dataset`` and ``geo_level`` default to the current dissemination areas. Files must be
    UTF-8. Large files are read and parsed in parallel.

    Raises:
        InputError: if a measure's property is missing from every Feature in a file.
    """
    features = read_elements(spark, paths, "features", _FEATURE_SCHEMA, _quote_geo_uids)
    with_positions = with_measure_positions(
        features.selectExpr("*", "map_keys(properties) AS header"), measures
    )
    geo_uid = "properties['GeoUID']"
    areas = with_positions.selectExpr(
        "file_path",
        "lacking",
        f"if({geo_uid} RLIKE '^[1-9][0-9]{{0,17}}$', bigint({geo_uid}), xxhash64({geo_uid})) AS area_id",
        f"{geo_uid} AS geo_uid",
        f"coalesce(properties['dataset'], {text(DATASET)}) AS dataset",
        "properties['region_code'] AS region_code",
        f"coalesce(properties['geo_level'], {text(LEVEL)}) AS geo_level",
        *[
            f"{parse_double(f'map_values(properties)[at_{name}]')} AS {name}"
            for name in measures
        ],
        "geometry AS geojson",
    )
    checkpointed = checkpoint(areas).frame
    missing_from_all = "aggregate(collect_set(lacking), first(lacking), (common, one) -> array_intersect(common, one))"
    incomplete_file = (
        checkpointed.groupBy("file_path")
        .agg(F.expr(f"{missing_from_all} AS lacking"))
        .filter("size(lacking) > 0")
        .first()
    )
    if incomplete_file:
        missing_measures = [
            f"{vector_id} ({name})"
            for name, vector_id in measures.items()
            if vector_id in incomplete_file.lacking
        ]
        raise InputError(
            f"the features of {incomplete_file.file_path} have no property for {', '.join(missing_measures)}"
        )
    return checkpointed.drop("file_path", "lacking")


def _quote_geo_uids(json: str) -> str:
    """Build an expression that quotes numeric GeoUIDs, so that values such as 9330001.10 keep all their digits."""
    return f"regexp_replace({json}, {text(_NUMERIC_GEO_UID_PATTERN)}, {text('$1"$2"')})"
