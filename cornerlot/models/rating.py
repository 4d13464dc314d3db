"""Ridge regression for site ratings: training, held-out evaluation and penalty tuning."""

import logging
import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cornerlot.functions.values import double_literal, null_if_nan
from cornerlot.models.fitting import fit_ridge
from cornerlot.models.linear import LinearModel, with_scores
from cornerlot.models.success import LOCAL_PLAN
from cornerlot.operators.encoding import SITE_PLAN, Encoder
from cornerlot.session import run_concurrently
from cornerlot.sources.tables import write_parquet
from cornerlot.storage import write_json

logger = logging.getLogger(__name__)

LOWEST_RATING, HIGHEST_RATING = 0.0, 5.0
PENALTY = 0.002
PENALTY_GRID = (0.001, 0.01, 0.1, 1.0, 10.0)

_RATING_EXPR = null_if_nan("target_rating")


def with_predicted_rating(sites: DataFrame, model: LinearModel) -> DataFrame:
    """Add each site's ``predicted_rating``, clamped to the rating scale."""
    clamped_expr = f"greatest({double_literal(LOWEST_RATING)}, least(score, {double_literal(HIGHEST_RATING)})) AS predicted_rating"
    return model.score(model.encoder.encode(sites)).select(
        *sites.columns, F.expr(clamped_expr)
    )


def train_and_test(training: DataFrame, held_out: DataFrame, output: str) -> DataFrame:
    """Save a model in ``<output>/model``, and write its held-out ``predictions`` and ``metrics.json`` beside it.

    The metrics put the model's error beside that of always guessing the mean training rating.
    Without a rated training site, the model guesses the middle of the scale.
    """
    spark = training.sparkSession
    rated = _filter_rated(training)
    encoder, mean_rating = run_concurrently(
        spark,
        lambda: Encoder.fit(rated, LOCAL_PLAN),
        lambda: rated.selectExpr(f"avg({_RATING_EXPR})").first()[0],
    )
    models = fit_ridge(encoder.encode(rated), encoder, _RATING_EXPR, [PENALTY])
    model = (
        models[0]
        if models
        else LinearModel.constant(encoder, (LOWEST_RATING + HIGHEST_RATING) / 2)
    )
    model.save(spark, f"{output}/model")

    scored = with_predicted_rating(held_out, LinearModel.load(spark, f"{output}/model"))
    predictions = write_parquet(
        scored.selectExpr(
            "site_id", "predicted_rating", f"{_RATING_EXPR} AS actual_rating"
        ),
        f"{output}/predictions",
    )
    metrics = (
        predictions.selectExpr(
            "count(actual_rating) AS rated_sites",
            f"{_rmse('predicted_rating', 'actual_rating')} AS rmse",
            f"{_rmse(double_literal(mean_rating), 'actual_rating')} AS constant_rmse",
        )
        .first()
        .asDict()
    )
    write_json(spark, f"{output}/metrics.json", metrics)
    logger.info("rating model: %s", metrics)
    return predictions


def tune_penalty(
    training: DataFrame,
    validation: DataFrame,
    output: str,
    penalties: Sequence[float] = PENALTY_GRID,
) -> DataFrame:
    """Grid-search ridge penalties on the full feature matrix, and save the best model in ``<output>/model``.

    The best model has the lowest validation RMSE, with ties broken by the larger penalty. The encoder
    is fitted on all training sites, including unrated ones.
    """
    spark = training.sparkSession
    encoder = Encoder.fit(training, SITE_PLAN)
    splits = [encoder.encode(_filter_rated(sites)) for sites in (training, validation)]
    models = fit_ridge(splits[0], encoder, _RATING_EXPR, penalties)

    def evaluate(encoded: DataFrame) -> list[float | None]:
        if not models:
            return [None] * len(penalties)
        models_by_col = {f"score_{i}": model for i, model in enumerate(models)}
        return list(
            with_scores(encoded, models_by_col)
            .selectExpr(*[_rmse(name, _RATING_EXPR) for name in models_by_col])
            .first()
        )

    train_rmse, val_rmse = run_concurrently(
        spark, lambda: evaluate(splits[0]), lambda: evaluate(splits[1])
    )
    best_idx = min(
        range(len(penalties)),
        key=lambda i: (math.inf if val_rmse[i] is None else val_rmse[i], -penalties[i]),
    )
    if models:
        models[best_idx].save(spark, f"{output}/model")
    results = {
        "penalty": penalties,
        "train_rmse": train_rmse,
        "validation_rmse": val_rmse,
    }
    report = {name: pa.array(values, pa.float64()) for name, values in results.items()}
    return spark.createDataFrame(
        pa.table({**report, "chosen": [i == best_idx for i in range(len(penalties))]})
    )


def _filter_rated(sites: DataFrame) -> DataFrame:
    return sites.filter(f"{_RATING_EXPR} IS NOT NULL")


def _rmse(predicted: str, actual: str) -> str:
    return f"sqrt(avg(pow({predicted} - {actual}, 2)))"
