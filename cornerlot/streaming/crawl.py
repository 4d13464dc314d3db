"""Streaming jobs that process the HTTP responses of a running crawl."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cornerlot.operators.cleaning import drop_missing_coordinates, label_success
from cornerlot.operators.listings import (
    CRAWL_ORDER,
    LISTING_COLUMNS,
    deduplicate_pages,
    deduplicate_listings,
    flatten_listings,
    filter_usable_pages,
)
from cornerlot.operators.spaces import REGION
from cornerlot.operators.spots import COORDINATES
from cornerlot.sources.replies import parse_geocoder_responses, parse_search_pages
from cornerlot.streaming.job import StreamJob

_HOUR_MICROS = 3_600_000_000
_LISTING_KEY = ["search_id", "page", "list_pos"]


class StoreListings(StreamJob):
    """Maintain one labelled store per location, handling late, duplicate and out-of-order search pages.

    The state holds each search's good pages. A late page can only extend the range of usable pages, so
    listings are never retracted. The table keeps the first listing per location in crawl order.
    """

    inputs = ("listing_pages",)
    key = COORDINATES
    part = REGION
    precedence = CRAWL_ORDER

    def transform(self, pages: DataFrame) -> DataFrame:
        return flatten_listings(filter_usable_pages(parse_search_pages(pages)))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(label_success(deduplicate_listings(batch_df)), batch_id)

    def result(self) -> DataFrame:
        return self.table.read().select(*LISTING_COLUMNS, "target_is_successful")


class GeocodeCache(StreamJob):
    """Maintain the latest geocoder response per location. A late response never overwrites a newer one."""

    inputs = ("geocoder_responses",)
    key = COORDINATES
    part = REGION

    def transform(self, responses: DataFrame) -> DataFrame:
        latest_expr = F.expr(
            "max(struct(fetched_at, response_id, neighbourhood_name)) AS latest"
        )
        geocodes = (
            parse_geocoder_responses(responses).groupBy(*COORDINATES).agg(latest_expr)
        )
        return geocodes.select(
            *COORDINATES, "latest.response_id", "latest.neighbourhood_name"
        )


class ListingGeocodeJoin(StreamJob):
    """Left join listings that have coordinates to geocoder responses for the same location fetched up to an hour later.

    A listing can never be finalized as unmatched, because its response may still arrive. The table
    therefore stores every listing once with a NULL response, in addition to the matches, and ``result``
    returns that row only while the listing has no match.

    Listings are salted across ``salts`` join keys and responses are replicated to each, so that a
    geocoder's fallback point does not skew one state partition. ``salts`` must not change across restarts.
    """

    inputs = ("listing_pages", "geocoder_responses")
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str, salts: int = 8):
        super().__init__(spark, folder)
        self._salts = salts

    def transform(self, pages: DataFrame, responses: DataFrame) -> DataFrame:
        listings = drop_missing_coordinates(
            flatten_listings(deduplicate_pages(parse_search_pages(pages)))
        ).selectExpr(
            *_LISTING_KEY,
            "store_name",
            *COORDINATES,
            "unix_micros(fetched_at) AS listed",
        )
        geocodes = (
            parse_geocoder_responses(responses)
            .dropDuplicates(["response_id"])
            .selectExpr(
                "response_id",
                "neighbourhood_name",
                *COORDINATES,
                "unix_micros(fetched_at) AS answered",
            )
        )
        # Adding the hour to the join key splits up hot locations and limits each listing to two hourly buckets.
        salted_listings = listings.selectExpr(
            "*",
            f"explode(array({_truncate_to_hour('listed')}, {_truncate_to_hour('listed')} + {_HOUR_MICROS})) AS hour",
            f"int(pmod(xxhash64({', '.join(_LISTING_KEY)}), {self._salts})) AS salt",
        )
        explode_salts_expr = f"explode(sequence(0, {self._salts - 1})) AS salt"
        replicated_geocodes = geocodes.selectExpr(
            "*", f"{_truncate_to_hour('answered')} AS hour", explode_salts_expr
        )
        joined_df = salted_listings.join(
            replicated_geocodes, [*COORDINATES, "hour", "salt"]
        )
        matched_df = joined_df.filter(f"answered - listed BETWEEN 0 AND {_HOUR_MICROS}")
        return matched_df.select(
            *_LISTING_KEY, "response_id", "store_name", "neighbourhood_name"
        ).unionByName(
            listings.select(*_LISTING_KEY, "store_name"), allowMissingColumns=True
        )

    def result(self) -> DataFrame:
        df = self.table.read()
        matched_df = df.filter("response_id IS NOT NULL")
        matched_keys = matched_df.select(*_LISTING_KEY).distinct()
        return matched_df.unionByName(
            df.filter("response_id IS NULL").join(matched_keys, _LISTING_KEY, "anti")
        )


class RequestHealth(StreamJob):
    """Count successful, throttled and failed requests, and those stored late, per service and UTC hour."""

    inputs = ("listing_pages", "geocoder_responses")
    key = ("service", "hour_start")

    def transform(self, pages: DataFrame, responses: DataFrame) -> DataFrame:
        common_columns = [
            "status",
            "unix_micros(fetched_at) AS fetched",
            "unix_micros(stored_at) AS stored",
        ]
        search_requests = pages.selectExpr(
            "'search' AS service", "search_id AS request_id", "page", *common_columns
        )
        geocoder_requests = responses.selectExpr(
            "'geocoder' AS service",
            "response_id AS request_id",
            "0 AS page",
            *common_columns,
        )
        requests = search_requests.union(geocoder_requests).dropDuplicates(
            ["service", "request_id", "page"]
        )
        return requests.groupBy(
            "service",
            F.expr(f"timestamp_micros({_truncate_to_hour('fetched')}) AS hour_start"),
        ).agg(
            F.expr("count(*) AS requests"),
            F.expr("count_if(status = 200) AS ok"),
            F.expr("count_if(status = 429) AS throttled"),
            F.expr("count_if(status IS NULL OR status NOT IN (200, 429)) AS failed"),
            F.expr(f"count_if(stored - fetched > {_HOUR_MICROS}) AS late"),
        )


def _truncate_to_hour(micros: str) -> str:
    """Return SQL that truncates epoch microseconds to the UTC hour, regardless of the session time zone."""
    return f"({micros} - pmod({micros}, {_HOUR_MICROS}))"
