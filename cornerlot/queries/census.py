"""Queries for census area measures, geometry and regional aggregates."""

from pyspark.sql import DataFrame, SparkSession

from cornerlot.functions import geometry
from cornerlot.functions.demographics import DEMOGRAPHIC_FEATURES, YOUNG_ADULTS_EXPR
from cornerlot.functions.values import percentage
from cornerlot.operators import income, markets
from cornerlot.operators.catchments import summarise_areas
from cornerlot.operators.cleaning import coerce_round
from cornerlot.plans.census import build_area_centroids
from cornerlot.queries.inputs import load_current_areas
from cornerlot.sources.census import MEASURES, census_areas, with_geometry
from cornerlot.sources.tables import load, table_path
from cornerlot.storage import new_folder_path

HOME_REGION = "59933"


def read_census_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the areas in ``HOME_REGION`` with their named measures, bounds, and polygon, hole and vertex counts."""
    areas = with_geometry(
        census_areas(load(spark, data_dir, "census_areas"), region=HOME_REGION)
    )
    vertices_expr = geometry.vertices("geometry")
    return areas.selectExpr(
        "area_id",
        *MEASURES,
        "array_size(geometry) AS polygons",
        "aggregate(geometry, 0, (holes, polygon) -> holes + greatest(size(polygon) - 1, 0)) AS holes",
        f"array_size({vertices_expr}) AS vertices",
        *geometry.bounds(vertices_expr),
    )


def named_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's census vectors, renamed to their measure names."""
    return _load_all_areas(spark, data_dir).select("area_id", *MEASURES)


def area_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the projected centroid and surface area of each census area."""
    centroids = build_area_centroids(
        spark, table_path(data_dir, "census_areas"), new_folder_path(spark, "centroids")
    )
    return centroids.select("area_id", "x", "y", "area_sqkm")


def area_age_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of each area's residents who are aged 20 to 39."""
    share = percentage(YOUNG_ADULTS_EXPR, "population_2021")
    return _load_all_areas(spark, data_dir).selectExpr(
        "area_id", f"{share} AS pct_age_20_39"
    )


def region_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the catchment aggregations to whole regions, as a baseline for sites and a check for missing measures."""
    incomplete_count_expr = f"count_if({' OR '.join(f'{name} IS NULL' for name in MEASURES)}) AS incomplete_areas"
    return summarise_areas(
        _load_all_areas(spark, data_dir),
        ["dataset", "region_code", "geo_level"],
        incomplete_count_expr,
    )


def region_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the area populations in each region. The total is NULL, not 0, if all are NULL."""
    return _summarise_regions(spark, data_dir).select("region_code", "population")


def region_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unweighted mean of the published median incomes in each region."""
    return _summarise_regions(spark, data_dir).select("region_code", "median_income")


def region_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's residents per square kilometre, deriving surface area from its areas' densities."""
    return _summarise_regions(spark, data_dir).select("region_code", "pop_density_sqkm")


def region_age_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of each region's residents who are aged 20 to 39."""
    return _summarise_regions(spark, data_dir).select("region_code", "pct_age_20_39")


def rounded_region_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's three demographic features, with the same rounding as store features."""
    return coerce_round(
        _summarise_regions(spark, data_dir).select(
            "region_code", *DEMOGRAPHIC_FEATURES
        ),
        DEMOGRAPHIC_FEATURES,
    )


def transit_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the residents of each region who live within walking distance of a stop."""
    return markets.transit_coverage(
        load_current_areas(spark, data_dir), load(spark, data_dir, "transit_stops")
    )


def fill_suppressed_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute suppressed incomes iteratively from adjacent areas, starting next to areas with known incomes."""
    return income.fill_suppressed_income(load_current_areas(spark, data_dir))


def _load_all_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return census_areas(load(spark, data_dir, "census_areas"), dataset=None, level=None)


def _summarise_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return summarise_areas(load_current_areas(spark, data_dir), ["region_code"])
