"""Queries that fit and apply feature encoding plans, standalone or as the final stage of the pipeline."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from cornerlot.functions.values import text
from cornerlot.models.drift import measure_drift
from cornerlot.operators.cleaning import select_targets
from cornerlot.operators.encoding import (
    DROP,
    ONE_HOT,
    SITE_PLAN,
    STANDARD,
    Encoder,
    fit_standard,
    fit_vocabulary,
)
from cornerlot.plans import chain, matrix
from cornerlot.plans.matrix import fill_missing_neighbourhood
from cornerlot.queries.inputs import split_sites_by_time
from cornerlot.session import run_concurrently
from cornerlot.sources.tables import load, table_path, write_parquet
from cornerlot.storage import new_folder_path

# Treats the competitor count as categorical, for models that should assume nothing about its effect.
CUSTOM_PLAN = {
    "pct_age_20_39": STANDARD,
    "competitor_count_500m": ONE_HOT,
    "city": DROP,
    "neighbourhood_name": ONE_HOT,
    "median_income": STANDARD,
}


def build_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all sites with the default plan and include both targets. Full vectors are saved but not returned."""
    feature_matrix = matrix.build_feature_matrix(
        spark, table_path(data_dir, "site_profiles"), new_folder_path(spark, "matrix")
    )
    return feature_matrix.rows.drop("latitude", "longitude", "features")


def encode_with_saved_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an encoder on the training sites, save and reload it, then encode the holdout sites."""
    train_sites, holdout_sites = split_sites_by_time(spark, data_dir)
    output_path = new_folder_path(spark, "matrix")
    Encoder.fit(fill_missing_neighbourhood(train_sites)).save(
        spark, f"{output_path}/encoder"
    )
    encoded_sites = write_parquet(
        matrix.build_matrix_rows(
            holdout_sites, Encoder.load(spark, f"{output_path}/encoder"), ["site_id"]
        ),
        f"{output_path}/matrix",
    )
    return encoded_sites.drop("features", "y_regression", "y_classification")


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift in the holdout sites against saved parameters fitted on the training sites."""
    train_sites, holdout_sites = map(
        fill_missing_neighbourhood, split_sites_by_time(spark, data_dir)
    )
    Encoder.fit(train_sites).save(
        spark, encoder_path := new_folder_path(spark, "encoder")
    )
    return measure_drift(holdout_sites, Encoder.load(spark, encoder_path))


def encode_custom_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode sites with a custom plan, returning one row per site and active vector index."""
    return _explode_vector_entries(load(spark, data_dir, "site_profiles"), CUSTOM_PLAN)


def site_vector_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode sites with the default plan, returning one row per site and active vector index."""
    return _explode_vector_entries(_load_filled_sites(spark, data_dir), SITE_PLAN)


def fit_standard_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the mean and standard deviation of each numeric feature."""
    return write_parquet(
        fit_standard(load(spark, data_dir, "site_profiles"), SITE_PLAN),
        new_folder_path(spark, "scales"),
    )


def fit_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the ordered category vocabularies used for one-hot encoding."""
    sites = _load_filled_sites(spark, data_dir)
    columns = list(_filter_plan_by_action(ONE_HOT))
    vocabularies = run_concurrently(
        spark, *[partial(fit_vocabulary, sites, column) for column in columns]
    )
    vocabulary_dfs = [
        vocabulary.frame.selectExpr(f"{text(column)} AS feature", "*")
        for column, vocabulary in zip(columns, vocabularies)
    ]
    return write_parquet(
        reduce(DataFrame.union, vocabulary_dfs), new_folder_path(spark, "vocabularies")
    )


def standardized_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the z-scores of each site's numeric features."""
    return _encode_columns(load(spark, data_dir, "site_profiles"), STANDARD)


def one_hot_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active one-hot indices when only city and neighbourhood are encoded."""
    return _encode_columns(_load_filled_sites(spark, data_dir), ONE_HOT)


def filled_neighbourhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's neighbourhood, filling missing values with ``Unknown``."""
    return _load_filled_sites(spark, data_dir).select("site_id", "neighbourhood_name")


def site_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's regression and classification targets."""
    return select_targets(load(spark, data_dir, "site_profiles"), ["site_id"])


def build_site_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fully enriched store table from raw search pages, geocoder responses, feeds and census areas."""
    return chain.build_site_table(
        spark, *_get_raw_input_paths(data_dir), new_folder_path(spark, "sites")
    )


def resume_site_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature matrix from raw inputs in two runs: up to the competition stage, then resumed to completion."""
    run_pipeline = partial(
        chain.build_site_matrix,
        spark,
        *_get_raw_input_paths(data_dir),
        new_folder_path(spark, "chain"),
    )
    run_pipeline(until="competition")
    return run_pipeline().drop("features")


def _get_raw_input_paths(data_dir: str) -> tuple[str, str, list[str], str]:
    pages_path, responses_path, feeds_path, census_path = (
        table_path(data_dir, name)
        for name in (
            "listing_pages",
            "geocoder_responses",
            "transit_feeds",
            "census_areas",
        )
    )
    return pages_path, responses_path, [feeds_path], census_path


def _load_filled_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return fill_missing_neighbourhood(load(spark, data_dir, "site_profiles"))


def _filter_plan_by_action(action: str) -> dict[str, str]:
    return {column: action for column in SITE_PLAN if SITE_PLAN[column] == action}


def _encode_columns(sites: DataFrame, action: str) -> DataFrame:
    plan = _filter_plan_by_action(action)
    return Encoder.fit(sites, plan).encode(sites.select("site_id", *plan)).drop(*plan)


def _explode_vector_entries(sites: DataFrame, plan: dict[str, str]) -> DataFrame:
    encoder = Encoder.fit(sites, plan)
    return encoder.encode(sites).selectExpr("site_id", f"inline({encoder.entries()})")
