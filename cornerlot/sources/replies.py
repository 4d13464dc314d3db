"""Parsers for stored business search and reverse geocoder HTTP responses. Both also support streaming input."""

from pyspark.sql import DataFrame

from cornerlot.functions.values import first_non_empty, is_located, parse_strict_json
from cornerlot.operators.partitioning import with_pushdown_barrier, ensure_parallelism

SEARCH_BODY_SCHEMA = "businesses: ARRAY<STRUCT<name: STRING, rating: DOUBLE, coordinates: STRUCT<latitude: DOUBLE, longitude: DOUBLE>>>"

# The address keys that can hold a neighbourhood name, in order of preference.
ADDRESS_KEYS = ("neighbourhood", "suburb", "quarter", "city_district")
GEOCODER_BODY_SCHEMA = (
    f"address: STRUCT<{', '.join(f'{key}: STRING' for key in ADDRESS_KEYS)}>"
)

_PAGE_OUTCOME_EXPR = """
    CASE WHEN NOT status <=> 200 THEN 'failed'
         WHEN reply IS NULL THEN 'malformed'
         WHEN size(reply.businesses) > 0 THEN 'good'
         ELSE 'empty'
    END"""


def parse_search_pages(responses: DataFrame) -> DataFrame:
    """Parse each search response into its ``outcome`` (failed, malformed, empty or good) and its ``businesses``."""
    parsed_body_expr = (
        f"if(status = 200, {parse_strict_json('body', SEARCH_BODY_SCHEMA)}, NULL)"
    )
    return with_pushdown_barrier(
        ensure_parallelism(responses), "reply", parsed_body_expr
    ).selectExpr(
        "search_id",
        "page",
        "city",
        "city_rank",
        "fetched_at",
        f"{_PAGE_OUTCOME_EXPR} AS outcome",
        "reply.businesses",
    )


def parse_geocoder_responses(responses: DataFrame) -> DataFrame:
    """Extract ``neighbourhood_name`` from the geocoder responses that have coordinates and status 200.

    ``origin`` is the address key the name came from. Both are NULL if no key has a name or the body is malformed.
    """
    successful_df = ensure_parallelism(
        responses.filter(f"status = 200 AND {is_located()}")
    )
    name_columns = {key: f"reply.address.{key}" for key in ADDRESS_KEYS}
    origin_cases = " ".join(
        f"WHEN {column} != '' THEN '{key}'" for key, column in name_columns.items()
    )
    return with_pushdown_barrier(
        successful_df, "reply", parse_strict_json("body", GEOCODER_BODY_SCHEMA)
    ).selectExpr(
        "latitude + 0D AS latitude",
        "longitude + 0D AS longitude",
        "response_id",
        "fetched_at",
        f"{first_non_empty(*name_columns.values())} AS neighbourhood_name",
        f"CASE {origin_cases} END AS origin",
    )
