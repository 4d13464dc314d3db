"""Enrich incoming store files, preserving their row order and all original columns."""

import logging

from pyspark.sql import SparkSession

from cornerlot.functions.demographics import DEMOGRAPHIC_FEATURES
from cornerlot.operators.enrichment import COMPETITION_FEATURES, Market
from cornerlot.sources.census import census_areas
from cornerlot.sources.csv_files import write_csv
from cornerlot.sources.store_files import (
    parse_all_columns,
    validate_store_files,
    parse_store_files,
)
from cornerlot.sources.tables import read_with_schema, read_table
from cornerlot.storage import checkpoint, scratch_folder

logger = logging.getLogger(__name__)

_FEATURES = (*COMPETITION_FEATURES, *DEMOGRAPHIC_FEATURES)


def enrich_store_files(
    spark: SparkSession,
    files_path: str,
    stops_path: str,
    extract_path: str,
    output_path: str,
) -> int:
    """Add the five features to the records of all valid store files, and write them as CSV in input order.

    All records are treated as one market. Those with invalid coordinates are dropped, and rejected files
    are listed with their reason in ``<output_path>-rejected``. Returns the number of records written.

    Raises:
        InputError: if no record remains or no stop has coordinates.
    """
    raw_files = read_with_schema(spark, files_path, "store_files")
    validation_results = checkpoint(
        validate_store_files(parse_store_files(raw_files)).select("file_id", "verdict")
    ).frame
    if rejected_count := write_csv(
        validation_results.filter("verdict != 'ok'"),
        f"{output_path.rstrip('/')}-rejected",
    ):
        logger.warning(
            "rejected %d store files; see %s-rejected", rejected_count, output_path
        )

    records, headers = parse_all_columns(
        raw_files.join(validation_results.filter("verdict = 'ok'"), "file_id", "semi"),
        _FEATURES,
    )
    stores = checkpoint(
        records.filter("abs(latitude) < 90 AND abs(longitude) <= 180")
    ).frame
    market = Market(
        stores,
        read_table(spark, stops_path),
        census_areas(read_table(spark, extract_path)),
    )
    market.require_stores_and_stops()
    enriched_df = market.describe_stores().selectExpr(
        "struct(file_id, record_no) AS position", *headers, *_FEATURES
    )

    # Headers may differ only by case. Enable case sensitivity in a separate session to leave the caller's unchanged.
    case_sensitive_spark = spark.newSession()
    case_sensitive_spark.conf.set("spark.sql.caseSensitive", "true")
    sort_column = "_" * max(map(len, headers.values())) + "position"
    with scratch_folder(spark) as temp_dir:
        enriched_df.write.parquet(temp_dir)
        return write_csv(
            case_sensitive_spark.read.parquet(temp_dir).toDF(
                sort_column, *headers.values(), *_FEATURES
            ),
            output_path,
            sort_column,
        )
