"""Backfill the streaming jobs by replaying stored tables in arrival order."""

from pyspark.sql import DataFrame, SparkSession

from cornerlot.queries.inputs import load_market
from cornerlot.sources.tables import load
from cornerlot.storage import new_folder_path
from cornerlot.streaming import crawl, sites
from cornerlot.streaming.job import StreamJob
from cornerlot.streaming.replay import replay


def stream_store_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all search pages and return the stores deduplicated by location."""
    return _backfill(
        crawl.StoreListings(spark, new_folder_path(spark, "listings")), data_dir
    )


def stream_geocode_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all geocoder responses and return the latest result for each location."""
    return _backfill(
        crawl.GeocodeCache(spark, new_folder_path(spark, "geocode-cache")), data_dir
    )


def stream_listing_geocode_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join listings to the geocoder responses fetched within the following hour."""
    return _backfill(
        crawl.ListingGeocodeJoin(spark, new_folder_path(spark, "geocoded-listings")),
        data_dir,
    )


def stream_request_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of throttled, failed and late requests for the search and geocoder services."""
    return _backfill(
        crawl.RequestHealth(spark, new_folder_path(spark, "request-health")), data_dir
    )


def stream_store_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all store CSV files through a landing folder and return the latest record for each location."""
    return _backfill(
        sites.StoreFolder(spark, new_folder_path(spark, "store-files")), data_dir
    )


def stream_competitor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all stores and return the competitor count for each."""
    return _backfill(
        sites.CompetitorCounts(spark, new_folder_path(spark, "competitor-counts")),
        data_dir,
    )


def stream_candidate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidates that have coordinates, enriched on arrival from the static tables."""
    job = sites.CandidateFeatures(
        spark, new_folder_path(spark, "candidates"), load_market(spark, data_dir)
    )
    return _backfill(job, data_dir)


def stream_scaler_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all sites and return the per-city and global scaling parameters."""
    return _backfill(
        sites.ScalerParams(spark, new_folder_path(spark, "scales")), data_dir
    )


def _backfill(job: StreamJob, data_dir: str) -> DataFrame:
    history = {name: load(job.spark, data_dir, name) for name in job.inputs}
    return replay(
        job, history, state_partitions=job.spark.sparkContext.defaultParallelism
    )
