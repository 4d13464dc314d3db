"""Classification metrics for success predictions. ``scored`` rows have a ``probability`` and the ``actual`` label."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Distinct probabilities are ranked within bins and then across bins, so no single task has to sort them all.
_NUM_SCORE_BINS = 100_000


def classification_report(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return ``sites``, exact ``roc_area``, ``log_loss`` and the confusion matrix at a 0.5 threshold per group."""
    confusion_conditions = {
        "true_positives": "actual = 1 AND probability >= 0.5",
        "false_positives": "actual = 0 AND probability >= 0.5",
        "false_negatives": "actual = 1 AND probability < 0.5",
        "true_negatives": "actual = 0 AND probability < 0.5",
    }
    score_totals = scored.groupBy(*group_cols, "probability").agg(
        F.expr("count_if(actual = 1) AS successes"),
        F.expr("count_if(actual = 0) AS failures"),
        F.expr(
            "sum(-ln(greatest(if(actual = 1, probability, 1 - probability), 1e-15))) AS loss"
        ),
        *[
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in confusion_conditions.items()
        ],
    )
    sum_exprs = [
        F.expr(f"sum({name}) AS {name}")
        for name in ("successes", "failures", "loss", *confusion_conditions)
    ]

    def aggregate_pairs(
        df: DataFrame, keys: Sequence[str], order_col: str, inner_pairs_expr: str
    ) -> DataFrame:
        """Sum by ``keys`` and count concordant ``pairs`` (a success ranked above a failure); ties count as half."""
        failures_below = f"sum(failures) OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_col}) - failures AS below"
        concordant_pairs = F.expr(
            f"sum(double(successes) * below + {inner_pairs_expr}) AS pairs"
        )
        return (
            df.selectExpr("*", failures_below)
            .groupBy(*keys)
            .agg(concordant_pairs, *sum_exprs)
        )

    binned = score_totals.selectExpr(
        "*", f"floor(probability * {_NUM_SCORE_BINS}) AS band"
    )
    bin_totals = aggregate_pairs(
        binned, [*group_cols, "band"], "probability", "double(successes) * failures / 2"
    )
    return aggregate_pairs(bin_totals, group_cols, "band", "pairs").selectExpr(
        *group_cols,
        "successes + failures AS sites",
        "try_divide(pairs, double(successes) * failures) AS roc_area",
        "loss / (successes + failures) AS log_loss",
        *confusion_conditions,
    )
