"""Table schemas, and helpers for reading and writing tables by location."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cornerlot.functions.values import MISSING_TOKENS, quote_identifier
from cornerlot.operators.cleaning import require_columns
from cornerlot.sources.csv_files import (
    ROW_POSITION_EXPR,
    is_export,
    read_csv,
    read_export,
)
from cornerlot.storage import glob_paths

_STORE_SCHEMA = (
    "store_name STRING, city STRING, latitude DOUBLE, longitude DOUBLE, target_rating DOUBLE,"
    " target_is_successful BIGINT, neighbourhood_name STRING"
)
_FEATURES_SCHEMA = (
    "competitor_count_500m BIGINT, nearest_transit_distance_m DOUBLE, median_income DOUBLE,"
    " pop_density_sqkm DOUBLE, pct_age_20_39 DOUBLE"
)
_RESPONSE_SCHEMA = "status INT, body STRING, fetched_at TIMESTAMP, stored_at TIMESTAMP"

SCHEMAS = {
    "stores": f"store_id BIGINT, {_STORE_SCHEMA}, listed_at TIMESTAMP",
    "site_profiles": f"site_id BIGINT, {_STORE_SCHEMA}, {_FEATURES_SCHEMA}, surveyed_at TIMESTAMP",
    "candidate_sites": (
        "candidate_id BIGINT, city STRING, latitude DOUBLE, longitude DOUBLE, neighbourhood_name STRING,"
        " proposed_at TIMESTAMP"
    ),
    "listing_pages": f"search_id BIGINT, city STRING, city_rank INT, page INT, {_RESPONSE_SCHEMA}",
    "geocoder_responses": f"response_id BIGINT, latitude DOUBLE, longitude DOUBLE, {_RESPONSE_SCHEMA}",
    "transit_feeds": (
        "feed_id BIGINT, source_name STRING, is_folder BOOLEAN, file_bytes BINARY,"
        " folder_files ARRAY<STRUCT<file_name: STRING, content: STRING>>"
    ),
    "transit_stops": (
        "stop_id BIGINT, agency STRING, stop_name STRING, stop_lat DOUBLE, stop_lon DOUBLE, location_type INT,"
        " added_at TIMESTAMP"
    ),
    "census_areas": (
        "area_id BIGINT, dataset STRING, region_code STRING, geo_level STRING, geojson STRING, v_ca21_1 DOUBLE,"
        " v_ca21_6 DOUBLE, v_ca21_560 DOUBLE, v_ca21_89 DOUBLE, v_ca21_107 DOUBLE, v_ca21_125 DOUBLE,"
        " v_ca21_143 DOUBLE"
    ),
    "census_files": "extract_id BIGINT, content STRING",
    "store_files": "file_id BIGINT, content STRING, delivered_at TIMESTAMP",
    "store_closures": "closure_id BIGINT, store_id BIGINT, closed_at TIMESTAMP, reported_at TIMESTAMP",
    "stop_removals": "removal_id BIGINT, stop_id BIGINT, removed_at TIMESTAMP, reported_at TIMESTAMP",
}

# Explicit types for known CSV columns. The types of other columns are inferred from their values.
CSV_TYPES = {
    **dict.fromkeys(
        ("latitude", "longitude", "stop_lat", "stop_lon", "target_rating"), "double"
    ),
    **dict.fromkeys(
        (
            "nearest_transit_distance_m",
            "median_income",
            "pop_density_sqkm",
            "pct_age_20_39",
        ),
        "double",
    ),
    **dict.fromkeys(("target_is_successful", "competitor_count_500m"), "bigint"),
}


@dataclass(frozen=True)
class CsvOptions:
    """Options for reading CSV input that was not exported by this library; see ``read_csv``."""

    missing: Collection[str] = MISSING_TOKENS
    multiline: bool | None = None
    keep_codes: bool = True


DEFAULT_CSV_OPTIONS = CsvOptions()


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name`` under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load the table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_table(
    spark: SparkSession,
    location: str,
    csv_options: CsvOptions = DEFAULT_CSV_OPTIONS,
    position: str | None = None,
) -> DataFrame:
    """Read all columns from ``location``, a file or folder of CSV, JSON Lines or (by default) Parquet.

    If ``position`` is set, add a column of that name that sorts the rows in input order.
    """
    read = spark.read.parquet
    if not location.rstrip("/").endswith(".parquet"):
        if is_export(spark, location):
            return read_export(spark, location, position=position)
        if any(glob_paths(spark, location)) and _has_files_with_suffix(
            spark, location, ".csv"
        ):
            return read_csv(
                spark, location, CSV_TYPES, position=position, **vars(csv_options)
            )
        if _has_files_with_suffix(spark, location, ".json") or _has_files_with_suffix(
            spark, location, ".jsonl"
        ):
            read = spark.read.json
    if not any(glob_paths(spark, location)):
        raise FileNotFoundError(f"there is no table at {location}")
    return (
        read(location).selectExpr(
            "*", f"{ROW_POSITION_EXPR} AS {quote_identifier(position)}"
        )
        if position
        else read(location)
    )


def read_with_schema(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read the table at ``location`` and cast it to the declared schema of the table ``name``.

    Raises:
        InputError: if a declared column is missing, which Spark would otherwise fill with NULLs.
    """
    df = read_table(spark, location)
    schema = StructType.fromDDL(SCHEMAS[name])
    require_columns(df, schema.names, name)
    return df.selectExpr(
        *[f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in schema]
    )


def write_parquet(frame: DataFrame, location: str) -> DataFrame:
    """Write a new Parquet table and read it back. An existing table is never overwritten."""
    frame.write.parquet(location)
    return frame.sparkSession.read.schema(frame.schema).parquet(location)


def _has_files_with_suffix(spark: SparkSession, location: str, suffix: str) -> bool:
    return location.rstrip("/").lower().endswith(suffix) or any(
        glob_paths(spark, f"{location}/*{suffix}")
    )
