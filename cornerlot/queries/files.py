"""Queries for ingesting transit feeds, store files and census extracts, and for exporting CSV."""

from pyspark.sql import DataFrame, SparkSession

from cornerlot.functions.demographics import DEMOGRAPHIC_FEATURES
from cornerlot.operators.enrichment import COMPETITION_FEATURES
from cornerlot.operators.ordering import number_rows
from cornerlot.plans import census as census_jobs
from cornerlot.plans import deliveries, steps
from cornerlot.queries.inputs import STORE_COLUMNS
from cornerlot.sources import census, gtfs, store_files
from cornerlot.sources.column_types import profile_columns
from cornerlot.sources.csv_files import read_export, write_csv
from cornerlot.sources.tables import load, table_path
from cornerlot.storage import new_folder_path


def build_transit_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct stop coordinates from all valid GTFS folders and archives."""
    return steps.build_transit_stops(
        spark, [table_path(data_dir, "transit_feeds")], new_folder_path(spark, "stops")
    ).frame


def check_transit_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each GTFS feed and report its status, any failure reason and its stop count."""
    return gtfs.validate_feeds(
        gtfs.parse_stop_records(load(spark, data_dir, "transit_feeds"))
    ).drop("source_name")


def folder_stop_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stop records from folder feeds, including duplicates and rows with missing coordinates."""
    return _parse_stop_records(
        load(spark, data_dir, "transit_feeds").filter("is_folder")
    )


def archive_stop_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stop records from zipped feeds, including duplicates and rows with missing coordinates."""
    return _parse_stop_records(
        load(spark, data_dir, "transit_feeds").filter("NOT is_folder")
    )


def read_store_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all delivered store files into a single typed DataFrame."""
    return store_files.select_store_records(
        store_files.parse_store_files(load(spark, data_dir, "store_files"))
    )


def check_store_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivered store file for enrichment and report any rejection reason."""
    return store_files.validate_store_files(
        store_files.parse_store_files(load(spark, data_dir, "store_files"))
    )


def export_stores_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stores as CSV for downstream tools and read the output back."""
    stores = load(spark, data_dir, "stores").select(*STORE_COLUMNS)
    output_path = new_folder_path(spark, "stores-csv")
    write_csv(stores, output_path)
    return read_export(spark, output_path)


def enrich_store_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivered store records with their five features and visit notes, numbered in output file order."""
    input_paths = [
        table_path(data_dir, name)
        for name in ("store_files", "transit_stops", "census_areas")
    ]
    deliveries.enrich_store_files(
        spark, *input_paths, output_path := new_folder_path(spark, "enriched")
    )
    output_columns = [
        *store_files.STORE_FILE_SCHEMA,
        "visit_note",
        *COMPETITION_FEATURES,
        *DEMOGRAPHIC_FEATURES,
    ]
    enriched_stores = number_rows(
        read_export(spark, output_path, output_columns, position="position"),
        ["position"],
        "row_no",
    ).frame
    select_exprs = [
        name if name in enriched_stores.columns else f"string(NULL) AS {name}"
        for name in output_columns
    ]
    return enriched_stores.selectExpr("row_no", *select_exprs)


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every store file and census extract column: inferred type, missing count, distinct count and range."""

    def profile_source(table_name: str) -> DataFrame:
        raw_files = load(spark, data_dir, table_name).withColumnRenamed(
            "extract_id", "file_id"
        )
        return profile_columns(raw_files).selectExpr(f"'{table_name}' AS source", "*")

    return profile_source("store_files").union(profile_source("census_files"))


def resolve_census_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each measure to its source column in each census extract."""
    return census.resolve_columns(load(spark, data_dir, "census_files"))


def load_census_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the records from all complete census extracts using standard measure names."""
    return census_jobs.load_census_files(
        spark, table_path(data_dir, "census_files"), new_folder_path(spark, "census")
    )


def _parse_stop_records(feeds: DataFrame) -> DataFrame:
    records = gtfs.parse_stop_records(feeds).filter(
        "problem IS NULL AND record_no IS NOT NULL"
    )
    return records.select("feed_id", "record_no", "latitude", "longitude")
