"""DuckDB SQL equivalents of ``queries.matrix``."""

from cornerlot.queries.shared_sql import nan_to_null

NUMERIC_FEATURES = (
    "latitude",
    "longitude",
    "median_income",
    "pop_density_sqkm",
    "competitor_count_500m",
    "nearest_transit_distance_m",
    "pct_age_20_39",
)

SITES = f"""(
    SELECT * REPLACE ({', '.join(f'{nan_to_null(name)} AS {name}' for name in (*NUMERIC_FEATURES, 'target_rating'))}),
           coalesce(nullif(neighbourhood_name, ''), 'Unknown') AS neighbourhood,
           surveyed_at < TIMESTAMPTZ '2024-10-01 00:00:00+00' AS is_earlier
    FROM site_profiles)"""


def unpivot_sites(columns: tuple[str, ...]) -> str:
    """Build a subquery that unpivots ``columns`` into one (``feature``, ``value``) row per site and column."""
    return f"(SELECT *, unnest({list(columns)}) AS feature, unnest([{', '.join(columns)}]) AS value FROM {SITES})"


def sigma(column: str) -> str:
    """Build an expression for the population standard deviation, using 1 for a constant column."""
    return f"if(min({column}) = max({column}), 1, stddev_pop({column}))"


def _z_score(column: str, train_filter: str = "true") -> str:
    from_clause = f"FROM {SITES} WHERE {train_filter}"
    return f"(site.{column} - (SELECT avg({column}) {from_clause})) / (SELECT {sigma(column)} {from_clause})"


def _vocabulary_size(column: str, train_filter: str = "true") -> str:
    return f"(SELECT count(DISTINCT {column})::INT FROM {SITES} WHERE {train_filter})"


def _category_index(column: str, train_filter: str = "true") -> str:
    categories_sql = f"SELECT list(DISTINCT {column} ORDER BY {column}) FROM {SITES} WHERE {train_filter}"
    return (
        f"list_position(({categories_sql} AND {column} IS NOT NULL), site.{column}) - 1"
    )


def _encoded_columns(train_filter: str) -> str:
    return f"""
    site_id, {_vocabulary_size('city', train_filter)} + 7 + {
        _vocabulary_size('neighbourhood', train_filter)
    } AS width, {_category_index('city', train_filter)} AS city_slot,
    {', '.join(f'{_z_score(name, train_filter)} AS z_{name}' for name in NUMERIC_FEATURES)},
    {_vocabulary_size('city', train_filter)} + 7 + {_category_index('neighbourhood', train_filter)} AS neighbourhood_slot"""


def _union_entries(*entries: tuple[str, str, str]) -> str:
    queries = [
        f"SELECT site_id, {slot} AS slot, '{feature}' AS feature, ({value})::DOUBLE AS slot_value FROM {SITES} site"
        for slot, feature, value in entries
    ]
    return f"SELECT * FROM ({' UNION ALL '.join(queries)}) WHERE slot IS NOT NULL"


_TARGET_COLUMNS = (
    "target_rating AS y_regression, target_is_successful AS y_classification"
)

FEATURE_MATRIX = (
    f"SELECT {_encoded_columns('true')}, {_TARGET_COLUMNS} FROM {SITES} site"
)

NEWER_SITES_ENCODED = (
    f"SELECT {_encoded_columns('is_earlier')} FROM {SITES} site WHERE NOT is_earlier"
)

CUSTOM_PLAN_ENTRIES = _union_entries(
    ("0", "pct_age_20_39", _z_score("pct_age_20_39")),
    (f"1 + {_category_index('competitor_count_500m')}", "competitor_count_500m", "1"),
    (
        f"1 + {_vocabulary_size('competitor_count_500m')} + {_category_index('neighbourhood_name')}",
        "neighbourhood_name",
        "1",
    ),
    (
        f"1 + {_vocabulary_size('competitor_count_500m')} + {_vocabulary_size('neighbourhood_name')}",
        "median_income",
        _z_score("median_income"),
    ),
)

SITE_VECTOR_ENTRIES = _union_entries(
    (_category_index("city"), "city", "1"),
    *[
        (f"{_vocabulary_size('city')} + {index}", name, _z_score(name))
        for index, name in enumerate(NUMERIC_FEATURES)
    ],
    (
        f"{_vocabulary_size('city')} + 7 + {_category_index('neighbourhood')}",
        "neighbourhood_name",
        "1",
    ),
)

STANDARD_PARAMS = f"""
SELECT feature, count(value) AS present_count, count(site_id) - count(value) AS missing_count, avg(value) AS mu,
       {sigma('value')} AS sigma
FROM (SELECT unnest({list(NUMERIC_FEATURES)}) AS feature) LEFT JOIN {unpivot_sites(NUMERIC_FEATURES)} USING (feature) GROUP BY feature
"""

VOCABULARIES = f"""
SELECT feature, category, (row_number() OVER (PARTITION BY feature ORDER BY category) - 1)::INT AS slot,
       count(*) AS site_count
FROM (SELECT unnest(['city', 'neighbourhood_name']) AS feature, unnest([city, neighbourhood]) AS category FROM {SITES})
GROUP BY feature, category
"""

STANDARDIZED_SITES = f"SELECT site_id, {', '.join(f'{_z_score(name)} AS z_{name}' for name in NUMERIC_FEATURES)} FROM {SITES} site"

ONE_HOT_SLOTS = f"""
SELECT site_id, {_category_index('city')} AS city_slot, {_vocabulary_size('city')} + {_category_index('neighbourhood')} AS neighbourhood_slot
FROM {SITES} site
"""

FILLED_NEIGHBOURHOODS = (
    f"SELECT site_id, neighbourhood AS neighbourhood_name FROM {SITES}"
)

SITE_TARGETS = f"SELECT site_id, {_TARGET_COLUMNS} FROM {SITES}"

FEATURE_DRIFT = f"""
WITH fitted AS (
    SELECT feature, avg(value) AS mu, {sigma('value')} AS sigma
    FROM {unpivot_sites(NUMERIC_FEATURES)} WHERE is_earlier GROUP BY ALL),
newer AS (FROM {unpivot_sites(NUMERIC_FEATURES)} WHERE NOT is_earlier),
named AS (
    SELECT *, bool_or(is_earlier) OVER (PARTITION BY feature, value) AS is_known
    FROM {unpivot_sites(('city', 'neighbourhood'))} QUALIFY NOT is_earlier),
measured AS (
    SELECT feature, count(value) AS present_count, count(site_id) - count(value) AS missing_count,
           (avg(value) - mu) / sigma AS mean_shift, stddev_pop(value) / sigma AS spread_ratio,
           NULL::BIGINT AS unseen_categories, NULL::DOUBLE AS unseen_share
    FROM (SELECT unnest({list(NUMERIC_FEATURES)}) AS feature) LEFT JOIN fitted USING (feature) LEFT JOIN newer USING (feature)
    GROUP BY feature, mu, sigma
    UNION ALL
    SELECT if(feature = 'city', 'city', 'neighbourhood_name'), count(value), 0, NULL, NULL,
           count(DISTINCT value) FILTER (NOT is_known), avg((NOT is_known)::INT)
    FROM (SELECT unnest(['city', 'neighbourhood']) AS feature) LEFT JOIN named USING (feature) GROUP BY feature)
SELECT *, coalesce(abs(mean_shift) > 0.25 OR spread_ratio > 1.5 OR unseen_share > 0.01, false) AS needs_refit
FROM measured
"""
