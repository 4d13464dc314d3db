"""DuckDB SQL equivalents of ``queries.crawl``."""

from cornerlot.queries.shared_sql import LOCATED_STORES, STORES

_PAGES = """(
    SELECT *, try_cast(nullif(body, '') AS JSON) AS reply,
           from_json(reply, '{"businesses": [{"name": "VARCHAR", "rating": "DOUBLE",
                              "coordinates": {"latitude": "DOUBLE", "longitude": "DOUBLE"}}]}').businesses
               AS businesses,
           CASE WHEN status IS DISTINCT FROM 200 THEN 'failed' WHEN reply IS NULL THEN 'malformed'
                WHEN len(businesses) > 0 THEN 'good' ELSE 'empty' END AS outcome
    FROM (SELECT DISTINCT * FROM listing_pages))"""

_VALID_PAGES = f"(SELECT * FROM {_PAGES} WHERE outcome = 'good')"

_CONSECUTIVE_VALID_PAGES = f"""(
    SELECT * FROM {_VALID_PAGES} WHERE page < 3 QUALIFY row_number() OVER (PARTITION BY search_id ORDER BY page) = page + 1)"""


def _flatten_listings(pages: str) -> str:
    return f"""(
    SELECT search_id, page, list_pos, city, city_rank, fetched_at, business.name AS store_name,
           business.coordinates.latitude, business.coordinates.longitude, business.rating AS target_rating
    FROM (SELECT *, (generate_subscripts(businesses, 1) - 1)::INT AS list_pos, unnest(businesses) AS business
          FROM {pages}))"""


ALL_LISTINGS = _flatten_listings(_VALID_PAGES)

_LOCATION_WINDOW = (
    "(PARTITION BY latitude, longitude ORDER BY city_rank, search_id, page, list_pos)"
)

GEOCODE_RESULTS = """(
    SELECT latitude, longitude, response_id, fetched_at,
           [one FOR one IN ['neighbourhood', 'suburb', 'quarter', 'city_district']
            IF (address ->> one) <> ''][1] AS origin,
           address ->> origin AS neighbourhood_name
    FROM (SELECT DISTINCT *, try_cast(nullif(body, '') AS JSON) -> 'address' AS address FROM geocoder_responses
          WHERE status = 200 AND isfinite(latitude) AND isfinite(longitude)))"""

LATEST_GEOCODE_RESULTS = f"""(
    SELECT * FROM {GEOCODE_RESULTS}
    QUALIFY row_number() OVER (PARTITION BY latitude, longitude ORDER BY fetched_at DESC, response_id DESC) = 1)"""

RAW_LISTINGS = f"SELECT * EXCLUDE (city_rank, fetched_at) FROM {ALL_LISTINGS}"

USABLE_PAGES = f"SELECT search_id, page, city, len(businesses)::INT AS listings FROM {_CONSECUTIVE_VALID_PAGES}"

FIRST_LISTINGS = f"""
SELECT * EXCLUDE (city_rank, fetched_at) FROM {_flatten_listings(_CONSECUTIVE_VALID_PAGES)} QUALIFY row_number() OVER {_LOCATION_WINDOW} = 1
"""

STORE_LISTINGS = f"""
SELECT store_name, city, latitude, longitude, target_rating,
       if(target_rating >= 4, 1, 0)::BIGINT AS target_is_successful, neighbourhood_name
FROM ({FIRST_LISTINGS}) LEFT JOIN {LATEST_GEOCODE_RESULTS} USING (latitude, longitude)
"""

SEARCH_CUTOFFS = f"""
WITH searches AS (
    SELECT search_id, count(listings)::INT AS usable_pages, coalesce(sum(listings), 0)::BIGINT AS listings,
           (count(*) - count(listings))::INT AS unused_pages
    FROM {_PAGES} LEFT JOIN ({USABLE_PAGES}) USING (search_id, page) GROUP BY search_id)
SELECT s.*, if(usable_pages = 3, 'limit', coalesce(outcome, 'absent')) AS stop_reason,
       if(stop_reason IN ('limit', 'empty'), NULL, usable_pages) AS resume_page
FROM searches s LEFT JOIN {_PAGES} p ON p.search_id = s.search_id AND p.page = s.usable_pages
"""

COLLAPSED_LISTINGS = f"""
SELECT search_id, page, list_pos, store_name, city, first_value(store_name) OVER spot AS kept_name,
       first_value(city) OVER spot AS kept_city, store_name IS NOT DISTINCT FROM kept_name AS same_name
FROM {_flatten_listings(_CONSECUTIVE_VALID_PAGES)} WINDOW spot AS {_LOCATION_WINDOW} QUALIFY row_number() OVER spot > 1
"""

GEOCODE_BACKLOG = f"""
SELECT latitude, longitude, count(DISTINCT response_id) AS attempts,
       last(status ORDER BY fetched_at, response_id) AS last_status
FROM ({FIRST_LISTINGS}) LEFT JOIN geocoder_responses USING (latitude, longitude)
WHERE latitude + longitude IS NOT NULL GROUP BY latitude, longitude HAVING count(*) FILTER (status = 200) = 0
"""

GEOCODER_NAMES = (
    f"SELECT response_id, neighbourhood_name, origin FROM {GEOCODE_RESULTS}"
)

GEOCODED_NEIGHBOURHOODS = f"""
SELECT store_id, a.neighbourhood_name FROM {STORES} LEFT JOIN {LATEST_GEOCODE_RESULTS} a USING (latitude, longitude)
"""

BACKFILLED_NEIGHBOURHOODS = f"""
SELECT store_id, coalesce(nullif(s.neighbourhood_name, ''), a.neighbourhood_name) AS neighbourhood_name,
       if(s.neighbourhood_name <> '', 'kept', coalesce(origin, 'none')) AS origin
FROM {STORES} s LEFT JOIN {LATEST_GEOCODE_RESULTS} a USING (latitude, longitude)
"""

MERGED_STORES = f"""
WITH known AS (
    SELECT * FROM {LOCATED_STORES} QUALIFY store_id = min(store_id) OVER (PARTITION BY latitude, longitude)),
crawled AS (SELECT * FROM ({STORE_LISTINGS}) WHERE latitude + longitude IS NOT NULL)
SELECT store_id, coalesce(c.store_name, k.store_name) AS store_name, coalesce(k.city, c.city) AS city,
       latitude, longitude, coalesce(c.target_rating, k.target_rating) AS target_rating,
       if(coalesce(c.target_rating, k.target_rating) >= 4, 1, 0)::BIGINT AS target_is_successful,
       coalesce(c.neighbourhood_name, k.neighbourhood_name) AS neighbourhood_name,
       CASE WHEN store_id IS NULL THEN 'inserted'
            WHEN (c.store_name IS NULL OR c.store_name = k.store_name)
                 AND (c.target_rating IS NULL OR c.target_rating = k.target_rating)
                 AND (c.neighbourhood_name IS NULL OR c.neighbourhood_name = k.neighbourhood_name) THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM known k FULL JOIN crawled c USING (latitude, longitude)
"""
