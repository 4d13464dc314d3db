"""Build one labelled store per location from parsed search pages and geocoder responses.

``pages`` is the output of ``sources.replies.parse_search_pages`` and ``geocodes`` is the output of
``sources.replies.parse_geocoder_responses``. Duplicate rows are counted once throughout.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cornerlot.operators.cleaning import (
    distinct_coordinates,
    drop_missing_coordinates,
    keep_first,
    label_success,
    with_empty_fallback,
)
from cornerlot.operators.partitioning import NO_SALTS, Salts, lookup_join
from cornerlot.operators.spots import COORDINATES
from cornerlot.storage import checkpoint

MAX_PAGES = 3

# Deduplication keeps the first listing per location in this order, which determines the store's city.
CRAWL_ORDER = ("city_rank", "search_id", "page", "list_pos")
LATEST_RESPONSE_ORDER = ("fetched_at DESC", "response_id DESC")

LISTING_COLUMNS = ("store_name", "city", "latitude", "longitude", "target_rating")

# A HyperLogLog sketch with 2^15 registers has a standard error of about 0.6%.
_SKETCH_BITS = 15


def deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Keep one row per search and page."""
    return pages.dropDuplicates(["search_id", "page"])


def filter_usable_pages(pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """For each search independently, keep the pages before the first one that is missing or not ``good``.

    Uses a single aggregation with one array slot per page number, so it also supports streaming in update mode.
    """
    page_exprs = [
        f"first(if(page = {n}, struct(page, city, city_rank, businesses), NULL), true)"
        for n in range(max_pages)
    ]
    searches = pages.filter(f"page < {max_pages} AND outcome = 'good'").groupBy(
        "search_id"
    )
    contiguous_pages = (
        "filter(array_compact(slots), (slot, place) -> slot.page = place)"
    )
    return searches.agg(F.expr(f"array({', '.join(page_exprs)}) AS slots")).selectExpr(
        "search_id", f"inline({contiguous_pages})"
    )


def flatten_listings(pages: DataFrame) -> DataFrame:
    """Explode pages to one row per business, with the page columns, zero-based ``list_pos``, name, coordinates and rating."""
    return pages.selectExpr(
        "* EXCEPT (businesses)", "posexplode(businesses) AS (list_pos, business)"
    ).selectExpr(
        "* EXCEPT (business)",
        "business.name AS store_name",
        "business.coordinates.latitude + 0D AS latitude",
        "business.coordinates.longitude + 0D AS longitude",
        "business.rating AS target_rating",
    )


def deduplicate_listings(listings: DataFrame) -> DataFrame:
    """Keep the first listing per coordinate pair in crawl order. Missing coordinates compare equal."""
    return keep_first(listings, COORDINATES, CRAWL_ORDER)


def add_neighbourhood(
    stores: DataFrame, geocodes: DataFrame, salts: Salts | None = None
) -> DataFrame:
    """Add ``neighbourhood_name`` and its ``origin`` from the latest geocoder response for each store's exact coordinates."""
    latest_geocodes = keep_first(geocodes, COORDINATES, LATEST_RESPONSE_ORDER).select(
        *COORDINATES, "neighbourhood_name", "origin"
    )
    enriched = lookup_join(stores, latest_geocodes, COORDINATES, salts=salts)
    return enriched.select(*stores.columns, "neighbourhood_name", "origin")


def store_listings(
    pages: DataFrame, geocodes: DataFrame, max_pages: int = MAX_PAGES
) -> DataFrame:
    """Return one labelled store per location in the usable pages, with its neighbourhood."""
    stores = deduplicate_listings(
        flatten_listings(filter_usable_pages(pages, max_pages))
    ).select(*LISTING_COLUMNS)
    return add_neighbourhood(label_success(stores), geocodes, salts=NO_SALTS).drop(
        "origin"
    )


def search_cutoffs(pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Return each search's usable page count, its stop reason, and the page a new crawl should resume from."""
    page_exprs = [
        f"max(if(page = {n}, struct(outcome, listed), NULL))" for n in range(max_pages)
    ]
    outcomes = "transform(slots, slot -> coalesce(slot.outcome, 'absent'))"
    searches = (
        deduplicate_pages(
            pages.selectExpr(
                "search_id", "page", "outcome", "size(businesses) AS listed"
            )
        )
        .groupBy("search_id")
        .agg(
            F.expr(f"array({', '.join(page_exprs)}) AS slots"),
            F.expr("count(*) AS stored"),
        )
        .selectExpr("*", f"array_append({outcomes}, 'limit') AS outcomes")
        .selectExpr(
            "*",
            "int(array_position(transform(outcomes, outcome -> outcome = 'good'), false)) - 1 AS passed",
        )
    )
    return searches.selectExpr(
        "search_id",
        "passed AS usable_pages",
        "aggregate(slice(slots, 1, passed), 0L, (total, slot) -> total + slot.listed) AS listings",
        "int(stored - passed) AS unused_pages",
        "outcomes[passed] AS stop_reason",
        "if(stop_reason IN ('absent', 'failed', 'malformed'), passed, NULL) AS resume_page",
    )


def find_duplicate_listings(pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Return the listings dropped by deduplication, each with the name and city of the retained listing."""
    flattened = flatten_listings(filter_usable_pages(pages, max_pages))
    # Wrap the coordinates in a struct to make the join key null-safe.
    listings = checkpoint(
        flattened.selectExpr("*", "struct(latitude, longitude) AS spot")
    ).frame
    crawl_position = f"struct({', '.join(CRAWL_ORDER)})"
    deduplicated = deduplicate_listings(listings).selectExpr(
        "spot",
        f"{crawl_position} AS kept_place",
        "store_name AS kept_name",
        "city AS kept_city",
    )
    duplicates = lookup_join(listings, deduplicated, ["spot"], "inner").filter(
        f"{crawl_position} != kept_place"
    )
    return duplicates.selectExpr(
        "search_id",
        "page",
        "list_pos",
        "store_name",
        "city",
        "kept_name",
        "kept_city",
        "store_name <=> kept_name AS same_name",
    )


def geocode_backlog(
    pages: DataFrame, responses: DataFrame, max_pages: int = MAX_PAGES
) -> DataFrame:
    """Return the crawled locations with no HTTP 200 in the raw geocoder ``responses``, with their attempt counts."""
    locations = distinct_coordinates(
        flatten_listings(filter_usable_pages(pages, max_pages))
    )
    requests = drop_missing_coordinates(responses).select(
        *COORDINATES, "response_id", "status", "fetched_at"
    )
    request_stats = (
        requests.distinct()
        .groupBy(*COORDINATES)
        .agg(
            F.expr("count_if(status = 200) AS answered"),
            F.expr("count(*) AS attempts"),
            F.expr("max_by(status, struct(fetched_at, response_id)) AS last_status"),
        )
    )
    pending = locations.join(request_stats, list(COORDINATES), "left").filter(
        "coalesce(answered, 0) = 0"
    )
    return pending.selectExpr(
        *COORDINATES, "coalesce(attempts, 0) AS attempts", "last_status"
    )


def daily_crawl_coverage(pages: DataFrame) -> DataFrame:
    """Count ``listings`` with coordinates per city and UTC ``day``, with a mergeable HLL ``sketch`` of their locations."""
    listings = drop_missing_coordinates(flatten_listings(deduplicate_pages(pages)))
    day_expr = (
        "date_from_unix_date(int(floor(unix_seconds(fetched_at) / 86400))) AS day"
    )
    return listings.groupBy("city", F.expr(day_expr)).agg(
        F.expr("count(*) AS listings"),
        F.expr(
            f"hll_sketch_agg(xxhash64(latitude, longitude), {_SKETCH_BITS}) AS sketch"
        ),
    )


def summarise_crawl_coverage(daily_coverage: DataFrame) -> DataFrame:
    """Roll up ``daily_crawl_coverage`` to listing counts and estimated distinct locations, per city and overall (NULL city)."""
    coverage = daily_coverage.rollup("city").agg(
        F.expr("sum(listings) AS listings"),
        F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS distinct_spots"),
    )
    return with_empty_fallback(
        coverage, daily_coverage, "0L AS listings", "0L AS distinct_spots"
    )
