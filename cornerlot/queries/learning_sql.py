"""DuckDB SQL equivalents of ``queries.learning``, except for queries that fit models."""

from cornerlot.queries.matrix_sql import NUMERIC_FEATURES, SITES, unpivot_sites, sigma

_CONTEXT_FEATURES = NUMERIC_FEATURES[2:]
_CORRELATION_COLUMNS = (*NUMERIC_FEATURES, "target_rating", "target_is_successful")
_UNPIVOTED_VALUES = unpivot_sites(_CORRELATION_COLUMNS)

CORRELATIONS = f"""
WITH features AS (SELECT unnest({list(_CORRELATION_COLUMNS)}) AS feature),
paired AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, a.value AS one, b.value AS other
    FROM {_UNPIVOTED_VALUES} a JOIN {_UNPIVOTED_VALUES} b ON a.site_id = b.site_id
    UNION ALL SELECT a.feature, b.feature, NULL, NULL FROM features a, features b)
SELECT feature_a, feature_b, count(one + other) AS site_count, nullif(corr(one, other), 'nan') AS correlation
FROM paired WHERE feature_a < feature_b GROUP BY ALL
"""

OUTCOMES_BY_DECILE = f"""
SELECT feature, decile, count(*) AS site_count, min(value) AS low, max(value) AS high,
       avg(target_is_successful) AS success_rate, avg(target_rating) AS mean_rating
FROM (SELECT *, (1 + 10 * (rank() OVER (PARTITION BY feature ORDER BY value) - 1)
                     // count(*) OVER (PARTITION BY feature))::INT AS decile
      FROM {unpivot_sites(_CONTEXT_FEATURES)} WHERE value IS NOT NULL)
GROUP BY feature, decile
"""

COMPARABLE_SITES = f"""
WITH complete AS (SELECT * FROM {SITES} WHERE {' + '.join(_CONTEXT_FEATURES)} IS NOT NULL),
spread AS (SELECT {', '.join(f'{sigma(name)} AS {name}' for name in _CONTEXT_FEATURES)} FROM complete WHERE is_earlier),
pairs AS (
    SELECT a.site_id, b.site_id AS comparable_id, b.target_is_successful AS comparable_success,
           sqrt({' + '.join(f'pow((a.{name} - b.{name}) / spread.{name}, 2)' for name in _CONTEXT_FEATURES)}) AS distance
    FROM complete a, complete b, spread WHERE b.is_earlier AND NOT a.is_earlier)
SELECT site_id, (row_number() OVER (PARTITION BY site_id ORDER BY distance, comparable_id))::INT AS rank_no,
       comparable_id, distance, comparable_success
FROM pairs QUALIFY rank_no <= 5
"""
