"""The four pipeline steps from raw inputs to the enriched store table. Each can run standalone and writes CSV.

Inputs may be Parquet, CSV or JSON lines. Each job returns the rows it wrote and their count;
``keep_rows=False`` returns None instead, which avoids checkpointing the rows just to return them.
With ``in_order``, reading the output files in name order gives the stores in input order. This requires a sort.
"""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cornerlot.operators.catchments import CATCHMENT_RADIUS_M
from cornerlot.operators.cleaning import InputError, distinct_coordinates
from cornerlot.operators.enrichment import competition_features, demographic_features
from cornerlot.operators.listings import MAX_PAGES, store_listings
from cornerlot.session import run_concurrently
from cornerlot.sources import census, gtfs
from cornerlot.sources.csv_files import write_csv
from cornerlot.sources.replies import parse_geocoder_responses, parse_search_pages
from cornerlot.sources.tables import (
    DEFAULT_CSV_OPTIONS,
    CsvOptions,
    read_with_schema,
    read_table,
)
from cornerlot.storage import Checkpoint, checkpoint, exists

logger = logging.getLogger(__name__)

_POSITION_COLUMN = "_input_position"


def export_csv(
    df: DataFrame,
    output: str,
    position_column: str | None = None,
    keep_rows: bool = True,
) -> Checkpoint | None:
    """Write ``df`` as CSV, computing it once. Checkpoint first if rows are returned or sorted, or ``output`` exists.

    An existing export is overwritten only after the rows are materialised, so a failed job leaves it intact.
    """
    if keep_rows or position_column or exists(df.sparkSession, output):
        df = checkpoint(df).frame
    row_count = write_csv(df, output, position_column)
    return (
        Checkpoint(df.drop(position_column) if position_column else df, row_count)
        if keep_rows
        else None
    )


def transit_stops(
    spark: SparkSession,
    sources: Sequence[str],
    rejected_output: str,
    write: Callable[[DataFrame], object],
) -> Checkpoint:
    """Pass the distinct stop coordinates of all valid GTFS sources to ``write``, and report rejected sources as CSV.

    Raises:
        InputError: if no source contains a stop with coordinates. Only the report is written in that case.
    """
    records = checkpoint(gtfs.parse_stop_records(gtfs.read_feeds(spark, sources))).frame
    rejected = gtfs.get_rejected_feeds(records)

    def write_stops() -> Checkpoint:
        stops = checkpoint(distinct_coordinates(records))
        if stops.rows:
            write(stops.frame)
        return stops

    stops, rejected_count = run_concurrently(
        spark, write_stops, lambda: write_csv(rejected, rejected_output)
    )
    if rejected_count:
        logger.warning(
            "rejected %d transit sources; see %s", rejected_count, rejected_output
        )
    if not stops.rows:
        examples = "".join(
            f"; {row.source_name}: {row.verdict}" for row in rejected.take(5)
        )
        raise InputError(f"no transit source gives a stop with coordinates{examples}")
    return stops


def extract_store_listings(
    spark: SparkSession, pages: str, responses: str, max_pages: int = MAX_PAGES
) -> DataFrame:
    """Extract one labelled store per location from stored search pages, with its geocoded neighbourhood."""
    parsed = run_concurrently(
        spark,
        lambda: parse_search_pages(read_with_schema(spark, pages, "listing_pages")),
        lambda: parse_geocoder_responses(
            read_with_schema(spark, responses, "geocoder_responses")
        ),
    )
    return store_listings(*parsed, max_pages)


def build_transit_stops(
    spark: SparkSession, sources: Sequence[str], output: str
) -> Checkpoint:
    """Extract distinct stop coordinates from GTFS folders and zip archives.

    Rejected sources are listed in ``<output>-rejected``.
    """
    return transit_stops(
        spark,
        sources,
        f"{output.rstrip('/')}-rejected",
        lambda stops: write_csv(stops, output),
    )


def build_store_listings(
    spark: SparkSession,
    pages: str,
    responses: str,
    output: str,
    max_pages: int = MAX_PAGES,
    keep_rows: bool = True,
) -> Checkpoint | None:
    """Build labelled store listings, deduplicated by location, from stored search pages and geocoder responses."""
    return export_csv(
        extract_store_listings(spark, pages, responses, max_pages),
        output,
        keep_rows=keep_rows,
    )


def add_competition_features(
    spark: SparkSession,
    stores: str,
    stops: str,
    output: str,
    in_order: bool = False,
    csv: CsvOptions = DEFAULT_CSV_OPTIONS,
    keep_rows: bool = True,
) -> Checkpoint | None:
    """Add the competitor count within 500 m and the distance to the nearest stop to each store with coordinates."""
    position_column = _POSITION_COLUMN if in_order else None
    tables = run_concurrently(
        spark,
        lambda: read_table(spark, stores, csv, position_column),
        lambda: read_table(spark, stops, csv),
    )
    return export_csv(competition_features(*tables), output, position_column, keep_rows)


def add_demographic_features(
    spark: SparkSession,
    stores: str,
    extract: str,
    output: str,
    dataset: str = census.DATASET,
    level: str = census.LEVEL,
    region: str | None = None,
    radius_m: int = CATCHMENT_RADIUS_M,
    in_order: bool = False,
    csv: CsvOptions = DEFAULT_CSV_OPTIONS,
    keep_rows: bool = True,
) -> Checkpoint | None:
    """Enrich each store with the income, density and young adult share of the census areas in its catchment.

    If ``extract`` already has centroids, geometry parsing is skipped.
    """
    position_column = _POSITION_COLUMN if in_order else None
    stores_df, areas_df = run_concurrently(
        spark,
        lambda: read_table(spark, stores, csv, position_column),
        lambda: read_table(spark, extract, csv),
    )
    selected_areas = census.census_areas(areas_df, dataset, level, region)
    return export_csv(
        demographic_features(stores_df, selected_areas, radius_m),
        output,
        position_column,
        keep_rows,
    )
