"""DuckDB SQL equivalents of ``queries.files``, except for queries on zip archives, which SQL cannot read."""

from cornerlot.queries.shared_sql import (
    HAVERSINE_METRES,
    ROUNDED_FEATURES,
    STOPS,
    STORES,
    NULL_TOKENS,
    catchment_links,
    within_distance,
)


def _parse_csv(files: str) -> str:
    """Build a subquery that parses the CSV content of ``files`` into ``header`` and ``records`` field lists."""
    return rf"""(
    SELECT *, lines[1] AS header, lines[2:] AS records
    FROM (SELECT *, [[if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell)
                      FOR cell IN regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1)]
                     FOR line IN regexp_extract_all(ltrim(content, chr(65279)), '(?:"[^"]*"|[^"\r\n])+')] AS lines
          FROM {files}))"""


def _unnest_records(parsed_files: str) -> str:
    return f"(SELECT *, generate_subscripts(records, 1) - 1 AS record_no, unnest(records) AS fields FROM {parsed_files})"


def _get_field(*columns: str) -> str:
    return (
        "fields[coalesce("
        + ", ".join(f"list_position(header, '{column}')" for column in columns)
        + ")]"
    )


def _parse_number(field: str) -> str:
    decimal_pattern = r"' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'"
    return f"if(regexp_full_match({field}, {decimal_pattern}), try_cast({field} AS DOUBLE), NULL)"


def _select_text_field(column: str) -> str:
    return f"if({_get_field(column)} IN {NULL_TOKENS}, NULL, {_get_field(column)}) AS {column}"


STORE_FILE_RECORDS = rf"""
SELECT file_id, record_no, {_select_text_field('store_name')}, {_select_text_field('city')}, {_parse_number(_get_field('latitude'))} AS latitude,
       {_parse_number(_get_field('longitude'))} AS longitude, {_parse_number(_get_field('target_rating'))} AS target_rating,
       try_cast(regexp_extract({_get_field('target_is_successful')}, '^ *[+-]?\d+ *$') AS BIGINT) AS target_is_successful,
       {_select_text_field('neighbourhood_name')}
FROM {_unnest_records(_parse_csv('store_files'))}
"""

STORE_FILE_CHECKS = f"""
WITH counts AS (
    SELECT file_id, count(record_no) AS records, count(latitude + longitude) AS located_records
    FROM store_files LEFT JOIN ({STORE_FILE_RECORDS}) USING (file_id) GROUP BY file_id)
SELECT file_id,
       CASE WHEN header IS NULL THEN 'no_header'
            WHEN NOT list_contains(header, 'latitude') THEN 'no_latitude'
            WHEN NOT list_contains(header, 'longitude') THEN 'no_longitude'
            WHEN list_has_any(header, ['median_income', 'pop_density_sqkm', 'pct_age_20_39']) THEN 'already_enriched'
            WHEN located_records = 0 THEN 'no_located_rows' ELSE 'ok' END AS verdict,
       counts.records, located_records
FROM {_parse_csv('store_files')} JOIN counts USING (file_id)
"""

EXPORTED_STORES = f"""
SELECT store_id, nullif(store_name, '') AS store_name, nullif(city, '') AS city, latitude, longitude, target_rating,
       target_is_successful, nullif(neighbourhood_name, '') AS neighbourhood_name
FROM {STORES}
"""

_FOLDER_STOP_FILES = """(
    SELECT feed_id, file.content FROM (SELECT feed_id, unnest(folder_files) AS file FROM transit_feeds WHERE is_folder)
    WHERE file.file_name = 'stops.txt')"""

FOLDER_STOP_RECORDS = f"""
SELECT feed_id, record_no, {_parse_number(_get_field('stop_lat', 'latitude'))} AS latitude,
       {_parse_number(_get_field('stop_lon', 'longitude'))} AS longitude
FROM {_unnest_records(_parse_csv(_FOLDER_STOP_FILES))}
WHERE list_has_any(header, ['stop_lat', 'latitude']) AND list_has_any(header, ['stop_lon', 'longitude'])
"""

CENSUS_COLUMNS = f"""
SELECT extract_id, vector_id, header[place] AS label, place - 1 AS column_no
FROM (SELECT *, coalesce(
                 list_position(header, vector_id),
                 list_position([starts_with(one, vector_id || ':') OR starts_with(one, vector_id || ' ')
                                OR ends_with(one, '.' || vector_id) FOR one IN header], true)) AS place
      FROM {_parse_csv('census_files')},
           (SELECT 'v_CA21_' || unnest([1, 6, 560, 89, 107, 125, 143]) AS vector_id))
"""

_COMPLETE_DOWNLOADS = f"""(
    SELECT * FROM {_parse_csv('census_files')} JOIN (
        SELECT extract_id, map_from_entries(list((vector_id, column_no + 1))) AS places
        FROM ({CENSUS_COLUMNS}) GROUP BY extract_id HAVING count(column_no) = 7) USING (extract_id))"""

CENSUS_FILE_RECORDS = f"""
SELECT extract_id, record_no, nullif({_get_field('GeoUID')}, '') AS geo_uid,
       {_parse_number("fields[places['v_CA21_1']]")} AS population_2021,
       {_parse_number("fields[places['v_CA21_6']]")} AS pop_density_sqkm,
       {_parse_number("fields[places['v_CA21_560']]")} AS median_income,
       {_parse_number("fields[places['v_CA21_89']]")} AS age_20_24,
       {_parse_number("fields[places['v_CA21_107']]")} AS age_25_29,
       {_parse_number("fields[places['v_CA21_125']]")} AS age_30_34,
       {_parse_number("fields[places['v_CA21_143']]")} AS age_35_39
FROM {_unnest_records(_COMPLETE_DOWNLOADS)}
"""

ENRICHED_STORE_FILES = f"""
WITH listed AS (
    SELECT row_number() OVER (ORDER BY file_id, record_no) - 1 AS row_no, * EXCLUDE (file_id, record_no)
    FROM ({STORE_FILE_RECORDS})
    JOIN (SELECT file_id, record_no, {_select_text_field('visit_note')} FROM {_unnest_records(_parse_csv('store_files'))})
        USING (file_id, record_no)
    WHERE file_id IN (SELECT file_id FROM ({STORE_FILE_CHECKS}) WHERE verdict = 'ok')
        AND abs(latitude) < 90 AND abs(longitude) <= 180)
FROM listed
JOIN (
    SELECT a.row_no, count(*) - 1 AS competitor_count_500m FROM listed a JOIN listed b ON {within_distance(500)} GROUP BY ALL)
    USING (row_no)
JOIN (SELECT row_no, min({HAVERSINE_METRES}) AS nearest_transit_distance_m FROM listed a, {STOPS} b GROUP BY ALL) USING (row_no)
LEFT JOIN (SELECT row_no, {ROUNDED_FEATURES} FROM {catchment_links('listed', 'row_no')} GROUP BY row_no) USING (row_no)
"""

_ALL_FILES = """(
    SELECT 'store_files' AS source, file_id, content FROM store_files
    UNION ALL SELECT 'census_files', extract_id, content FROM census_files)"""

COLUMN_TYPES = rf"""
WITH labelled AS (
    SELECT *, generate_subscripts(header, 1) AS place, unnest(header) AS label FROM {_parse_csv(_ALL_FILES)}),
filled AS (SELECT *, [fields[place] FOR fields IN records IF fields[place] NOT IN {NULL_TOKENS}] AS texts FROM labelled),
typed AS (
    SELECT *, list_transform(texts, lambda t: try_cast(regexp_extract(t, '^ *[+-]?\d+ *$') AS BIGINT)) AS wholes,
           list_filter(list_transform(texts, lambda t: {_parse_number('t')} + 0), lambda n: isfinite(n)) AS numbers,
           CASE len(texts) WHEN 0 THEN NULL WHEN list_count(wholes) THEN 'bigint' WHEN len(numbers) THEN 'double'
                ELSE 'string' END AS data_type
    FROM filled)
SELECT source, file_id, (place - 1)::INT AS column_no, label, data_type, len(texts) AS present_count,
       len(records) - len(texts) AS missing_count,
       (CASE data_type WHEN 'bigint' THEN list_unique(wholes) WHEN 'double' THEN list_unique(numbers)
             ELSE list_unique(texts) END)::BIGINT AS categories,
       if(data_type = 'string', NULL, list_min(numbers)) AS low,
       if(data_type = 'string', NULL, list_max(numbers)) AS high
FROM typed
"""
