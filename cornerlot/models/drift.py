"""Feature drift detection between new sites and the data an encoder was fitted on."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cornerlot.functions.values import (
    double_literal,
    null_if_nan,
    quote_identifier,
    text,
)
from cornerlot.operators.cleaning import nan_to_null
from cornerlot.operators.encoding import Encoder
from cornerlot.operators.partitioning import NO_SALTS, lookup_join

_REPORT_SCHEMA = (
    "feature STRING, present_count BIGINT, missing_count BIGINT,"
    " mean_shift DOUBLE, spread_ratio DOUBLE, unseen_categories BIGINT, unseen_share DOUBLE"
)


@dataclass(frozen=True)
class DriftThresholds:
    """Thresholds above which a feature needs a refit. Shift and spread are in fitted standard deviations."""

    mean_shift: float = 0.25
    spread_ratio: float = 1.5
    unseen_share: float = 0.01


DEFAULT_DRIFT_THRESHOLDS = DriftThresholds()


def measure_drift(
    sites: DataFrame,
    encoder: Encoder,
    thresholds: DriftThresholds = DEFAULT_DRIFT_THRESHOLDS,
) -> DataFrame:
    """Return one row per encoded feature with its missing-value count, drift metrics and ``needs_refit`` flag.

    Numeric features report ``mean_shift`` and ``spread_ratio``; categorical features report
    ``unseen_categories`` and ``unseen_share``.
    """
    reports = [
        _measure_categorical_drift(sites, encoder, column)
        for column in encoder.vocabularies
    ]
    if encoder.scales:
        reports.append(_measure_numeric_drift(sites, encoder))
    empty_report = sites.sparkSession.createDataFrame([], _REPORT_SCHEMA)
    exceeded = " OR ".join(
        f"abs({metric}) > {double_literal(limit)}"
        for metric, limit in vars(thresholds).items()
    )
    report = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        reports,
        empty_report.limit(0),
    )
    return report.selectExpr("*", f"coalesce({exceeded}, false) AS needs_refit")


def _measure_numeric_drift(sites: DataFrame, encoder: Encoder) -> DataFrame:
    scaler = Encoder(
        {column: encoder.plan[column] for column in encoder.scales}, encoder.scales, {}
    )
    structs = []
    for column in encoder.scales:
        count_expr = f"count({null_if_nan(quote_identifier(column))})"
        z = quote_identifier(f"z_{column}")
        structs.append(
            f"struct({text(column)} AS feature, {count_expr} AS present_count, count(*) - {count_expr} AS missing_count,"
            f" avg({z}) AS mean_shift, stddev_pop({z}) AS spread_ratio)"
        )
    return (
        scaler.encode(sites)
        .selectExpr(f"array({', '.join(structs)}) AS measured")
        .selectExpr("inline(measured)")
    )


def _measure_categorical_drift(
    sites: DataFrame, encoder: Encoder, column: str
) -> DataFrame:
    vocabulary = encoder.vocabularies[column]
    values = nan_to_null(sites.selectExpr(f"{quote_identifier(column)} AS category"))
    counts = values.groupBy("category").agg(F.expr("count(*) AS n"))
    joined = lookup_join(
        counts,
        vocabulary.frame,
        ["category"],
        lookup_rows=vocabulary.size,
        salts=NO_SALTS,
    )
    is_unseen = "category IS NOT NULL AND slot IS NULL"
    return joined.selectExpr(
        f"{text(column)} AS feature",
        "coalesce(sum(if(category IS NULL, 0, n)), 0) AS present_count",
        "coalesce(sum(if(category IS NULL, n, 0)), 0) AS missing_count",
        f"count_if({is_unseen}) AS unseen_categories",
        f"sum(if({is_unseen}, n, 0)) / sum(n) AS unseen_share",
    )
