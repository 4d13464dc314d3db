"""Descriptive statistics of site features. Missing values are skipped column by column."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cornerlot.functions.values import (
    double_literal,
    null_if_nan,
    quote_identifier,
    text,
)
from cornerlot.operators.cleaning import with_empty_fallback
from cornerlot.operators.ordering import add_cumulative_weight

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def unpivot_features(
    sites: DataFrame, features: Sequence[str], *id_exprs: str
) -> DataFrame:
    """Unpivot to one row per site and feature, with ``id_exprs``, ``feature`` and ``value`` (NULL if missing)."""
    stack_args = ", ".join(
        f"{text(name)}, {null_if_nan(quote_identifier(name))}" for name in features
    )
    return sites.selectExpr(
        *id_exprs, f"stack({len(features)}, {stack_args}) AS (feature, value)"
    )


def compute_correlations(sites: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column pair's Pearson correlation over sites with both values; NULL if either is constant."""
    pairs = list(combinations(sorted(columns), 2))
    numeric_df = sites.selectExpr(
        *[
            f"{null_if_nan(quote_identifier(name))} AS {quote_identifier(name)}"
            for name in columns
        ]
    )
    stack_args = ", ".join(
        f"{i}, {quote_identifier(a)}, {quote_identifier(b)}"
        for i, (a, b) in enumerate(pairs)
    )
    paired_df = numeric_df.selectExpr(
        f"stack({len(pairs)}, {stack_args}) AS (pair_no, a, b)"
    ).selectExpr(
        "pair_no", "if(b IS NULL, NULL, a) AS a", "if(a IS NULL, NULL, b) AS b"
    )
    pearson_sql = "covar_pop(a, b) / (stddev_pop(a) * stddev_pop(b))"
    correlations = paired_df.groupBy("pair_no").agg(
        F.expr("count(a) AS site_count"),
        F.expr(
            f"if(min(a) < max(a) AND min(b) < max(b), {pearson_sql}, NULL) AS correlation"
        ),
    )
    name_exprs = [
        f"array({', '.join(map(text, names))})[pair_no] AS feature_{suffix}"
        for suffix, names in zip("ab", zip(*pairs))
    ]
    all_pairs_df = with_empty_fallback(
        correlations,
        sites,
        f"explode(sequence(0, {len(pairs) - 1})) AS pair_no",
        "0L AS site_count",
    )
    return all_pairs_df.selectExpr(*name_exprs, "site_count", "correlation")


def compute_outcomes_by_decile(sites: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the success rate and mean rating per exact decile of each feature. Tied values share a decile."""
    unpivoted_df = unpivot_features(
        sites,
        features,
        "target_is_successful",
        f"{null_if_nan('target_rating')} AS rating",
    )
    totals_by_value = (
        unpivoted_df.filter("value IS NOT NULL")
        .groupBy("feature", "value")
        .agg(
            F.expr("count(*) AS sites"),
            F.expr("sum(target_is_successful) AS successes"),
            F.expr("sum(rating) AS stars"),
            F.expr("count(rating) AS rated"),
        )
    )
    ranked_df = add_cumulative_weight(totals_by_value, ["feature"], "value", "sites")
    return ranked_df.groupBy(
        "feature", F.expr("int(1 + 10 * weight_before div group_weight) AS decile")
    ).agg(
        F.expr("sum(sites) AS site_count"),
        F.expr("min(value) AS low"),
        F.expr("max(value) AS high"),
        F.expr("sum(successes) / sum(sites) AS success_rate"),
        F.expr("try_divide(sum(stars), sum(rated)) AS mean_rating"),
    )


def estimate_quantiles_by_city(
    sites: DataFrame,
    features: Sequence[str],
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
) -> DataFrame:
    """Compute approximate quantiles of each feature per city and overall. The overall rows have a NULL city."""
    fractions_sql = ", ".join(
        double_literal(percentile / 100) for percentile in percentiles
    )
    unpivoted_df = unpivot_features(sites, features, "city").filter("value IS NOT NULL")
    quantiles = unpivoted_df.groupingSets(
        [["city", "feature"], ["feature"]], "city", "feature"
    ).agg(
        F.expr("count(*) AS present_count"),
        F.expr(
            f"percentile_approx(value, array({fractions_sql}), {_QUANTILE_ACCURACY}) AS estimates"
        ),
    )
    stack_args = ", ".join(
        f"{percentile}, present_count, estimates[{i}]"
        for i, percentile in enumerate(percentiles)
    )
    return quantiles.selectExpr(
        "city",
        "feature",
        f"stack({len(percentiles)}, {stack_args}) AS (percent_no, present_count, estimate)",
    )
