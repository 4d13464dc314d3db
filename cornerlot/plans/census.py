"""Batch jobs that prepare census tables for downstream use."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cornerlot.operators.cleaning import require_columns
from cornerlot.operators.shapes import with_centroids
from cornerlot.session import run_concurrently
from cornerlot.sources.census import parse_download_records, find_rejected_downloads
from cornerlot.sources.geojson import read_area_features
from cornerlot.sources.tables import read_with_schema, read_table, write_parquet

logger = logging.getLogger(__name__)


def build_area_centroids(
    spark: SparkSession, extract_path: str, output_path: str
) -> DataFrame:
    """Write a census extract with precomputed centroids and areas, for catchment jobs to read instead of the raw one."""
    areas = read_table(spark, extract_path)
    require_columns(areas, ["area_id", "geojson"], "census")
    return write_parquet(with_centroids(areas, keep_geometry=True), output_path)


def load_census_geojson(
    spark: SparkSession, geojson_paths: Sequence[str], output_path: str
) -> DataFrame:
    """Load GeoJSON feature collections into an area table with centroids, as input for the demographic job."""
    return write_parquet(
        with_centroids(read_area_features(spark, geojson_paths), keep_geometry=True),
        output_path,
    )


def load_census_files(
    spark: SparkSession, downloads_path: str, output_path: str
) -> DataFrame:
    """Load census downloads with inconsistent column labels into the typed table ``<output_path>/areas``.

    Downloads missing a required measure are listed in ``<output_path>/rejected`` with the labels they do have.
    """
    downloads = read_with_schema(spark, downloads_path, "census_files")
    areas, rejected_count = run_concurrently(
        spark,
        lambda: write_parquet(
            parse_download_records(downloads), f"{output_path}/areas"
        ),
        lambda: write_parquet(
            find_rejected_downloads(downloads), f"{output_path}/rejected"
        ).count(),
    )
    if rejected_count:
        logger.warning(
            "rejected %d census downloads; see %s/rejected", rejected_count, output_path
        )
    return areas
