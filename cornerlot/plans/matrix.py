"""Build the feature matrix: one numeric vector and two targets per site."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cornerlot.functions.values import quote_identifier
from cornerlot.operators.cleaning import (
    TARGETS,
    fill_category,
    require_columns,
    select_targets,
)
from cornerlot.operators.encoding import SITE_PLAN, Encoder, FeaturePlan
from cornerlot.session import run_concurrently
from cornerlot.sources.tables import (
    DEFAULT_CSV_OPTIONS,
    CsvOptions,
    read_table,
    write_parquet,
)

# Row identifiers, copied to the matrix when present in the site table.
IDENTIFYING_COLUMNS = ("site_id", "store_id", "candidate_id", "latitude", "longitude")


@dataclass(frozen=True)
class FeatureMatrix:
    """Stored matrix rows and the encoder that produced them.

    Each row has ``features``, an MLlib vector with NaN for missing numeric values, and the same data
    in the scalar columns ``width``, ``z_<column>`` and ``<column>_slot``.
    """

    rows: DataFrame
    encoder: Encoder


def fill_missing_neighbourhood(sites: DataFrame) -> DataFrame:
    """Fill missing neighbourhoods with the category ``Unknown``. Applied before both fitting and encoding."""
    return (
        fill_category(sites, "neighbourhood_name")
        if "neighbourhood_name" in sites.columns
        else sites
    )


def build_matrix_rows(
    sites: DataFrame,
    encoder: Encoder,
    passthrough_columns: Sequence[str] = IDENTIFYING_COLUMNS,
) -> DataFrame:
    """Encode ``sites`` as matrix rows, including ``y_regression`` and ``y_classification`` if they are labelled."""
    encoded = encoder.encode(fill_missing_neighbourhood(sites))
    encoded_columns = [name for name in encoded.columns if name not in sites.columns]
    columns = [
        *[name for name in passthrough_columns if name in sites.columns],
        "width",
        *encoded_columns,
        "features",
    ]
    assembled = encoder.with_vector(encoded).selectExpr(
        "*", f"{encoder.width} AS width"
    )
    is_labelled = set(TARGETS.values()) <= set(sites.columns)
    return (
        select_targets(assembled, columns)
        if is_labelled
        else assembled.selectExpr(*map(quote_identifier, columns))
    )


def write_matrix(
    sites: DataFrame, output: str, plan: FeaturePlan = SITE_PLAN
) -> FeatureMatrix:
    """Fit ``plan`` on labelled sites, writing the rows to ``<output>/matrix`` and the encoder to ``<output>/encoder``."""
    require_columns(sites, TARGETS.values(), "site")
    spark = sites.sparkSession
    encoder = Encoder.fit(fill_missing_neighbourhood(sites), plan)
    rows, _ = run_concurrently(
        spark,
        lambda: write_parquet(build_matrix_rows(sites, encoder), f"{output}/matrix"),
        lambda: encoder.save(spark, f"{output}/encoder"),
    )
    return FeatureMatrix(rows, encoder)


def build_feature_matrix(
    spark: SparkSession,
    sites: str,
    output: str,
    plan: FeaturePlan = SITE_PLAN,
    csv: CsvOptions = DEFAULT_CSV_OPTIONS,
) -> FeatureMatrix:
    """Fit a feature plan on the enriched site table and write the matrix with its fitted parameters."""
    return write_matrix(read_table(spark, sites, csv), output, plan)


def encode_sites(
    spark: SparkSession,
    sites: str,
    encoder: str,
    output: str,
    csv: CsvOptions = DEFAULT_CSV_OPTIONS,
) -> FeatureMatrix:
    """Encode sites with a saved encoder, so that their vectors are compatible with an existing model."""
    saved_encoder = Encoder.load(spark, encoder)
    return FeatureMatrix(
        write_parquet(
            build_matrix_rows(read_table(spark, sites, csv), saved_encoder), output
        ),
        saved_encoder,
    )
