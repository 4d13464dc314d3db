"""Queries that build the store table from search pages and geocoder responses, and report crawl status."""

from pyspark.sql import DataFrame, SparkSession

from cornerlot.operators import listings
from cornerlot.plans import maintenance, steps
from cornerlot.queries.inputs import load_geocode_results, load_search_pages
from cornerlot.sources.tables import load, table_path, write_parquet
from cornerlot.storage import new_folder_path

_RAW_LISTING_COLUMNS = (
    "search_id",
    "page",
    "list_pos",
    "city",
    "store_name",
    "latitude",
    "longitude",
    "target_rating",
)


def build_store_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one labelled store record per crawled location, including its neighbourhood."""
    input_paths = table_path(data_dir, "listing_pages"), table_path(
        data_dir, "geocoder_responses"
    )
    return steps.build_store_listings(
        spark, *input_paths, new_folder_path(spark, "listings")
    ).frame


def flatten_listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all parseable pages into one row per business, with its source search, page and position."""
    return listings.flatten_listings(
        listings.deduplicate_pages(load_search_pages(spark, data_dir))
    ).select(*_RAW_LISTING_COLUMNS)


def usable_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the usable search pages with their listing counts."""
    pages = listings.filter_usable_pages(load_search_pages(spark, data_dir))
    return pages.selectExpr("search_id", "page", "city", "size(businesses) AS listings")


def first_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate listings by location, keeping the first with its source search, page and position."""
    raw_listings = listings.flatten_listings(
        listings.filter_usable_pages(load_search_pages(spark, data_dir))
    )
    return listings.deduplicate_listings(raw_listings).select(*_RAW_LISTING_COLUMNS)


def search_page_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the usable page count, stop reason and resume page for each search."""
    return listings.search_cutoffs(load_search_pages(spark, data_dir))


def collapsed_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings dropped by location deduplication, distinguishing true duplicates from other businesses."""
    return listings.find_duplicate_listings(load_search_pages(spark, data_dir))


def geocode_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crawled locations that still need a geocoder request."""
    return listings.geocode_backlog(
        load_search_pages(spark, data_dir), load(spark, data_dir, "geocoder_responses")
    )


def geocoder_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the neighbourhood name and its address key for each successful geocoder response."""
    return (
        load_geocode_results(spark, data_dir)
        .select("response_id", "neighbourhood_name", "origin")
        .distinct()
    )


def geocoded_neighbourhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each store's neighbourhood using only the geocoder results."""
    stores = load(spark, data_dir, "stores").select("store_id", "latitude", "longitude")
    geocoded_stores = listings.add_neighbourhood(
        stores, load_geocode_results(spark, data_dir)
    )
    return geocoded_stores.select("store_id", "neighbourhood_name")


def backfill_neighbourhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing neighbourhoods in a copy of the store table and report the source of each name."""
    table = maintenance.get_store_table(spark, new_folder_path(spark, "stores"))
    table.upsert(load(spark, data_dir, "stores"))
    return maintenance.backfill_neighbourhoods(
        table, load_geocode_results(spark, data_dir)
    )


def upsert_store_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the new crawl into a copy of the store table deduplicated by location, and report each outcome."""
    table = maintenance.get_location_table(spark, new_folder_path(spark, "spots"))
    maintenance.seed_location_table(table, load(spark, data_dir, "stores"))
    crawled_listings = listings.store_listings(
        load_search_pages(spark, data_dir), load_geocode_results(spark, data_dir)
    )
    return maintenance.merge_crawl(table, crawled_listings)


def approx_crawl_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct location counts per city and overall from persisted daily sketches."""
    daily_sketches = write_parquet(
        listings.daily_crawl_coverage(load_search_pages(spark, data_dir)),
        new_folder_path(spark, "daily-reach"),
    )
    return listings.summarise_crawl_coverage(daily_sketches)
