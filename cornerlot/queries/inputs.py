"""Input loaders and constants shared by multiple queries."""

from pyspark.sql import DataFrame, SparkSession

from cornerlot.operators.enrichment import Market
from cornerlot.sources.census import census_areas
from cornerlot.sources.replies import parse_geocoder_responses, parse_search_pages
from cornerlot.sources.tables import load

# Models and encoders are fitted on sites recorded before this timestamp and evaluated on the rest.
HOLD_OUT_FROM = "TIMESTAMP '2024-10-01 00:00:00Z'"

# Observation cutoff: closures and removals at or after this timestamp are treated as future events.
YEAR_END = "TIMESTAMP '2025-01-01 00:00:00Z'"

STORE_COLUMNS = (
    "store_id",
    "store_name",
    "city",
    "latitude",
    "longitude",
    "target_rating",
    "target_is_successful",
    "neighbourhood_name",
)


def load_current_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dissemination areas of the current census for all regions."""
    return census_areas(load(spark, data_dir, "census_areas"))


def load_market(spark: SparkSession, data_dir: str) -> Market:
    """Load the stores, stops and census areas used to enrich sites."""
    stores = load(spark, data_dir, "stores")
    stops = load(spark, data_dir, "transit_stops")
    return Market(stores, stops, load_current_areas(spark, data_dir))


def load_search_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and parse the stored search responses."""
    return parse_search_pages(load(spark, data_dir, "listing_pages"))


def load_geocode_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and parse the successful geocoder responses."""
    return parse_geocoder_responses(load(spark, data_dir, "geocoder_responses"))


def split_sites_by_time(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Split the labelled sites into training and holdout sets by survey time."""
    sites = load(spark, data_dir, "site_profiles")
    return sites.filter(f"surveyed_at < {HOLD_OUT_FROM}"), sites.filter(
        f"surveyed_at >= {HOLD_OUT_FROM}"
    )
