"""Store survival analysis using the Kaplan-Meier (1958) product-limit estimator."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_DAY_MICROS = 86_400_000_000


def compute_survival_curves(
    stores: DataFrame, closures: DataFrame, cutoff: str
) -> DataFrame:
    """Compute the at-risk count and survival probability per city (NULL for all), success label and age in days.

    A store's lifetime runs from ``listed_at`` to its earliest ``closed_at``. Stores still open at ``cutoff``,
    a SQL timestamp expression, are right-censored. Stores closed before they were listed are excluded.
    """
    first_closures = closures.groupBy("store_id").agg(
        F.expr("min(closed_at) AS closing")
    )
    listed_stores = stores.filter(f"listed_at < {cutoff}").join(
        first_closures, "store_id", "left"
    )
    valid_stores = listed_stores.filter("closing IS NULL OR closing >= listed_at")
    durations = valid_stores.selectExpr(
        "explode(array(city, NULL)) AS city",
        "target_is_successful",
        f"int((unix_micros(least(closing, {cutoff})) - unix_micros(listed_at)) div {_DAY_MICROS}) AS age_days",
        f"coalesce(closing < {cutoff}, false) AS is_closed",
    )
    # Pre-aggregate so that each window partition has one row per day, regardless of its store count.
    counts_by_age = durations.groupBy("city", "target_is_successful", "age_days").agg(
        F.expr("count_if(is_closed) AS closed"),
        F.expr("count_if(NOT is_closed) AS still_open"),
    )
    cohort_window = Window.partitionBy("city", "target_is_successful")
    at_risk = (
        F.sum(F.expr("closed + still_open"))
        .over(cohort_window.orderBy(F.desc("age_days")))
        .alias("at_risk")
    )
    risk_table = counts_by_age.select(
        "city", "target_is_successful", "age_days", at_risk, "closed", "still_open"
    )
    return risk_table.withColumn(
        "survival",
        F.product(F.expr("1 - closed / at_risk")).over(
            cohort_window.orderBy("age_days")
        ),
    )
