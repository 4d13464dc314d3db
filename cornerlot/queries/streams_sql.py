"""DuckDB SQL equivalents of the final results of ``queries.streams``, computed without micro-batches."""

from cornerlot.queries.candidates_sql import CANDIDATE_FEATURES
from cornerlot.queries.crawl_sql import (
    ALL_LISTINGS,
    GEOCODE_RESULTS,
    LATEST_GEOCODE_RESULTS,
    STORE_LISTINGS,
)
from cornerlot.queries.files_sql import STORE_FILE_RECORDS, STORE_FILE_CHECKS
from cornerlot.queries.matrix_sql import (
    NUMERIC_FEATURES,
    STANDARD_PARAMS,
    unpivot_sites,
    sigma,
)

LISTED_STORES = f"SELECT * EXCLUDE (neighbourhood_name) FROM ({STORE_LISTINGS})"

GEOCODE_CACHE = f"SELECT latitude, longitude, response_id, neighbourhood_name FROM {LATEST_GEOCODE_RESULTS}"

GEOCODED_LISTINGS = f"""
SELECT search_id, page, list_pos, response_id, store_name, neighbourhood_name
FROM {ALL_LISTINGS} l LEFT JOIN {GEOCODE_RESULTS} a ON a.latitude = l.latitude AND a.longitude = l.longitude
     AND epoch_us(a.fetched_at) - epoch_us(l.fetched_at) BETWEEN 0 AND 3600000000
WHERE l.latitude + l.longitude IS NOT NULL
"""

REQUEST_HEALTH = """
SELECT service, make_timestamp(epoch_us(fetched_at) // 3600000000 * 3600000000) AS hour_start, count(*) AS requests,
       count(*) FILTER (status = 200) AS ok, count(*) FILTER (status = 429) AS throttled,
       requests - ok - throttled AS failed,
       count(*) FILTER (epoch_us(stored_at) - epoch_us(fetched_at) > 3600000000) AS late
FROM (SELECT DISTINCT 'search' AS service, * FROM listing_pages
      UNION ALL BY NAME SELECT DISTINCT 'geocoder' AS service, * FROM geocoder_responses)
GROUP BY service, hour_start
"""

LATEST_FILE_RECORDS = f"""
SELECT store_name, city, latitude, longitude, target_rating, target_is_successful, neighbourhood_name, file_id
FROM ({STORE_FILE_RECORDS}) JOIN ({STORE_FILE_CHECKS}) USING (file_id) JOIN store_files USING (file_id)
WHERE verdict = 'ok' AND latitude + longitude IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY latitude, longitude ORDER BY delivered_at DESC, file_id DESC, record_no) = 1
"""

LOCATED_CANDIDATE_FEATURES = (
    f"SELECT * FROM ({CANDIDATE_FEATURES}) WHERE competitor_count_500m IS NOT NULL"
)

SCALER_PARAMS = f"""
SELECT city, feature, count(value) AS present_count, avg(value) AS mu, {sigma('value')} AS sigma
FROM {unpivot_sites(NUMERIC_FEATURES)} GROUP BY feature, city
UNION ALL SELECT NULL, feature, present_count, mu, sigma FROM ({STANDARD_PARAMS})
"""
