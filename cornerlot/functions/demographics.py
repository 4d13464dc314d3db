"""Demographic features for a set of census areas, derived from order-independent partial sums.

Existing models were trained on these feature definitions, so their quirks are preserved: income is
an unweighted mean of area medians, and an area with a missing age band is excluded from the young
adult count but still included in the total population.
"""

from cornerlot.functions.values import percentage

DEMOGRAPHIC_FEATURES = ("median_income", "pop_density_sqkm", "pct_age_20_39")

YOUNG_ADULTS_EXPR = "age_20_24 + age_25_29 + age_30_34 + age_35_39"

# Per-area contribution to each sum, never NULL. The counts distinguish missing data from a sum of 0.
AREA_SUM_EXPRS = {
    "areas": "1L",
    "population_sum": "coalesce(population_2021, 0D)",
    "population_count": "bigint(population_2021 IS NOT NULL)",
    "income_sum": "coalesce(median_income, 0D)",
    "income_count": "bigint(median_income IS NOT NULL)",
    "settled_population": "coalesce(if(pop_density_sqkm > 0, population_2021, NULL), 0D)",
    "settled_sqkm": "coalesce(if(pop_density_sqkm > 0, population_2021 / pop_density_sqkm, NULL), 0D)",
    "young_sum": f"coalesce({YOUNG_ADULTS_EXPR}, 0D)",
    "young_count": f"bigint({YOUNG_ADULTS_EXPR} IS NOT NULL)",
}

# Metrics derived from the sums above. Each is NULL if it has no input values or its divisor is zero.
DEMOGRAPHIC_EXPRS = {
    "population": "if(population_count > 0, population_sum, NULL)",
    "median_income": "try_divide(income_sum, income_count)",
    "pop_density_sqkm": "try_divide(settled_population, settled_sqkm)",
    "pct_age_20_39": percentage(
        "if(young_count > 0, young_sum, NULL)", "population_sum"
    ),
}

# Quantise population to multiples of 2^-24 so sums are exact and sites with the same areas tie in rankings.
RESIDENTS_EXPR = (
    "rint(coalesce(population_2021, 0D) * 16777216) / 16777216 AS residents"
)
