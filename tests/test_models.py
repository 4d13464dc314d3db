"""Tests of models against exact solutions and held-out data, and of sketches against their error bounds."""

import json

import numpy as np
import pytest

from cornerlot.models import rating
from cornerlot.models.city_effects import rating_coefficients
from cornerlot.models.metrics import classification_report
from cornerlot.models.similarity import segment_sites
from cornerlot.operators.enrichment import SITE_FEATURES
from cornerlot.queries import (
    candidates,
    catchments_sql,
    competition_sql,
    crawl,
    crawl_sql,
    matrix_sql,
    streams_sql,
)
from cornerlot.queries.inputs import split_sites_by_time
from cornerlot.sources.tables import load
from tests.comparing import assert_same_rows, collect_rows, query_duckdb
from tests.made_up import frame

FEATURES = ", ".join(SITE_FEATURES)

parametrize_datasets = pytest.mark.parametrize("tables", ["town", "data_dir"])


def query_matrix(dataset_dir, sql):
    """Run a DuckDB query and return the result as a float matrix, with NaN for NULL."""
    return np.array(query_duckdb(dataset_dir, sql), dtype=float)


def standardise(values, train_values):
    is_constant = np.nanmin(train_values, axis=0) == np.nanmax(train_values, axis=0)
    return np.nan_to_num(
        (values - np.nanmean(train_values, axis=0))
        / np.where(is_constant, 1, np.nanstd(train_values, axis=0))
    )


def roc_area(probabilities, labels):
    return (
        np.sign(probabilities[labels == 1, None] - probabilities[labels == 0]).mean()
        + 1
    ) / 2


def log_loss(probabilities, labels):
    return -np.log(np.where(labels == 1, probabilities, 1 - probabilities)).mean()


def fit_logistic_regression(design, labels):
    """Fit the L2-regularised baseline with Newton's method. The first column of ``design`` is the intercept."""
    weights = np.zeros(design.shape[1])
    l2_matrix = np.diag([0, *[0.01] * (design.shape[1] - 1)])
    for _ in range(25):
        probs = 1 / (1 + np.exp(-design @ weights))
        gradient = design.T @ (probs - labels) / len(design) + l2_matrix @ weights
        weights -= np.linalg.solve(
            design.T * (probs * (1 - probs)) @ design / len(design) + l2_matrix,
            gradient,
        )
    return weights


def test_rating_model_beats_constant_baseline_on_held_out_sites(
    spark, data_dir, tmp_path
):
    predictions_df = rating.train_and_test(
        *split_sites_by_time(spark, data_dir), str(tmp_path)
    )
    _, predicted, actual = np.array(collect_rows(predictions_df), dtype=float).T
    report = json.loads((tmp_path / "metrics.json").read_text())
    assert report["rmse"] == pytest.approx(
        np.sqrt(np.nanmean((predicted - actual) ** 2))
    )
    assert report["rmse"] < 0.8 * report["constant_rmse"]


@parametrize_datasets
def test_candidate_scores_match_regularised_logistic_regression(spark, request, tables):
    dataset_dir = request.getfixturevalue(tables)
    stores = query_matrix(
        dataset_dir,
        f"""SELECT c.target_is_successful, {FEATURES} FROM ({competition_sql.COMPETITION_FEATURES}) c
            JOIN ({catchments_sql.DEMOGRAPHIC_FEATURES}) USING (store_id)""",
    )
    sites = query_matrix(
        dataset_dir,
        f"SELECT candidate_id, {FEATURES} FROM ({streams_sql.LOCATED_CANDIDATE_FEATURES})",
    )
    x_train, x_candidates = (
        np.insert(standardise(matrix[:, 1:], stores[:, 1:]), 0, 1, axis=1)
        for matrix in (stores, sites)
    )
    weights = fit_logistic_regression(x_train, stores[:, 0])
    expected = zip(
        sites[:, 0].tolist(), (1 / (1 + np.exp(-x_candidates @ weights))).tolist()
    )
    assert_same_rows(
        candidates.score_candidate_sites(spark, dataset_dir).drop("city"),
        expected,
        tolerance=1e-7,
    )


def reference_ridge_report(dataset_dir):
    columns = f"is_earlier, city, neighbourhood, target_rating, {', '.join(matrix_sql.NUMERIC_FEATURES)}"
    rows = np.array(
        query_duckdb(dataset_dir, f"SELECT {columns} FROM {matrix_sql.SITES}"),
        dtype=object,
    )
    is_earlier = rows[:, 0].astype(bool)
    target = rows[:, 3].astype(float)
    features = rows[:, 4:].astype(float)
    one_hot = [
        rows[:, [column]] == np.unique(rows[is_earlier, column]) for column in (1, 2)
    ]
    design = np.column_stack(
        [np.ones(len(rows)), standardise(features, features[is_earlier]), *one_hot]
    )
    train_mask, val_mask = (
        mask & ~np.isnan(target) for mask in (is_earlier, ~is_earlier)
    )
    report = []
    for penalty in rating.PENALTY_GRID:
        l2_matrix = np.diag([0, *[penalty * train_mask.sum()] * (design.shape[1] - 1)])
        weights = np.linalg.solve(
            design[train_mask].T @ design[train_mask] + l2_matrix,
            design[train_mask].T @ target[train_mask],
        )
        rmses = [
            float(np.sqrt(((design @ weights - target)[mask] ** 2).mean()))
            for mask in (train_mask, val_mask)
        ]
        report.append((penalty, *rmses))
    return [
        (*row, row[2] == min(val_rmse for *_, val_rmse in report)) for row in report
    ]


def test_roc_auc_distinguishes_nearly_equal_probabilities(spark):
    columns = (
        "1 AS run",
        "0.5 + id div 4 * 1e-9 AS probability",
        "bigint(id >= 50) AS actual",
    )
    scored_df = spark.range(100).selectExpr(*columns)
    assert classification_report(scored_df, ["run"]).first().roc_area == pytest.approx(
        1 - 2 / 2500, abs=1e-12
    )


def test_collinear_features_yield_no_coefficients(spark):
    sites_df = spark.range(50).selectExpr(
        "'Port' AS city", "sin(id) AS a", "0.3 * a + 7 AS b", "cos(id) AS target_rating"
    )
    assert rating_coefficients(sites_df, ["a", "b"]).isEmpty()


@pytest.mark.parametrize("distinct", [1, 3, 8, 9])
def test_all_segments_are_used_given_enough_distinct_points(spark, distinct):
    schema = "site_id BIGINT, " + ", ".join(f"{name} DOUBLE" for name in SITE_FEATURES)
    sites_df = frame(
        spark,
        schema,
        [(n, 10.0 ** min(n, distinct - 1), 1, None, 1, 1) for n in range(200)],
    )
    assignments_df, summary_df = segment_sites(sites_df)
    assert {row.segment for row in assignments_df.collect()} == set(
        range(min(8, distinct))
    )
    assert sum(row.site_count for row in summary_df.collect()) == 200


@parametrize_datasets
def test_approx_crawl_reach_is_close_to_exact_count(spark, request, tables):
    dataset_dir = request.getfixturevalue(tables)
    exact_sql = f"""SELECT city, count(*), count(DISTINCT (latitude, longitude)) FROM {crawl_sql.ALL_LISTINGS}
                  WHERE latitude + longitude IS NOT NULL GROUP BY ROLLUP (city)"""
    expected = {
        city: (listings, pytest.approx(locations, rel=0.03))
        for city, listings, locations in query_duckdb(dataset_dir, exact_sql)
    }
    assert {
        city: (listings, locations)
        for city, listings, locations in collect_rows(
            crawl.approx_crawl_reach(spark, dataset_dir)
        )
    } == expected
