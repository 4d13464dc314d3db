"""Feature, scoring and selection queries for candidate sites."""

from pyspark.sql import DataFrame, SparkSession

from cornerlot.models.success import score_candidates
from cornerlot.operators import selection
from cornerlot.operators.polygons import residents_in_circle
from cornerlot.operators.spots import COORDINATES, UniqueLocations
from cornerlot.queries.inputs import load_current_areas, load_market
from cornerlot.session import run_concurrently
from cornerlot.sources.tables import load
from cornerlot.storage import new_folder_path


def candidate_site_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the same five features for each candidate site as for existing stores."""
    sites = _load_candidate_points(spark, data_dir)
    market, locations = run_concurrently(
        spark, lambda: load_market(spark, data_dir), lambda: UniqueLocations(sites)
    )
    return market.describe_sites(sites, locations).drop(*COORDINATES)


def score_candidate_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict success probability for candidates with coordinates, using a logistic baseline fit on existing stores."""
    market = load_market(spark, data_dir)
    candidates = load(spark, data_dir, "candidate_sites")
    return score_candidates(
        market, candidates, new_folder_path(spark, "scores")
    ).select("candidate_id", "city", "probability")


def overlap_weighted_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the population within 1 km of each candidate (±24 m in dense clusters), weighting areas by overlap."""
    return residents_in_circle(
        _load_candidate_points(spark, data_dir), load_current_areas(spark, data_dir)
    ).drop(*COORDINATES)


def expansion_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select up to five candidates per city, each adding the most residents not yet covered."""
    return selection.build_expansion_plan(
        load(spark, data_dir, "candidate_sites"), load_current_areas(spark, data_dir)
    )


def spaced_shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shortlist candidates far enough apart not to compete, preferring those with more residents nearby."""
    return selection.build_spaced_shortlist(
        load(spark, data_dir, "candidate_sites"), load_current_areas(spark, data_dir)
    )


def _load_candidate_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        load(spark, data_dir, "candidate_sites")
        .select("candidate_id", *COORDINATES)
        .distinct()
    )
