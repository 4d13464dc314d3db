"""End-to-end pipeline from raw inputs to the model matrix, in resumable stages."""

import logging
import uuid
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cornerlot.operators.catchments import Catchments
from cornerlot.operators.cleaning import InputError
from cornerlot.operators.enrichment import competition_features, demographic_features
from cornerlot.plans.matrix import write_matrix
from cornerlot.plans.steps import extract_store_listings, transit_stops
from cornerlot.session import run_concurrently
from cornerlot.sources.census import census_areas
from cornerlot.sources.csv_files import write_csv
from cornerlot.sources.tables import read_table, write_parquet
from cornerlot.storage import read_json, write_json

logger = logging.getLogger(__name__)

STAGES = ("stops", "listings", "competition", "demographics", "encoding")


class StageError(RuntimeError):
    """Raised when a pipeline stage fails, with the original exception chained as the cause."""

    def __init__(self, stage: str, error: Exception):
        super().__init__(f"the {stage} stage failed: {error}")
        self.stage = stage


class SitePipeline:
    """A pipeline run persisted in ``run_dir``. Each stage method runs any stages it needs that are incomplete.

    Each stage attempt writes Parquet to a new subdirectory, and only then commits that path to the
    ``<stage>.json`` marker. Partial output is therefore never read.
    """

    def __init__(
        self,
        spark: SparkSession,
        pages: str,
        responses: str,
        feeds: Sequence[str],
        extract: str,
        run_dir: str,
    ):
        self._spark, self._folder = spark, run_dir
        self._inputs = {
            "pages": pages,
            "responses": responses,
            "feeds": list(feeds),
            "extract": extract,
        }

    def stops(self) -> DataFrame:
        """Return the distinct stop coordinates."""

        def build(output: str) -> DataFrame:
            write = partial(write_parquet, location=f"{output}/table")
            return transit_stops(
                self._spark, self._inputs["feeds"], f"{output}/rejected", write
            ).frame

        return self._stage("stops", build)

    def listings(self) -> DataFrame:
        """Return the labelled stores, deduplicated by location."""

        def build(output: str) -> DataFrame:
            stores = extract_store_listings(
                self._spark, self._inputs["pages"], self._inputs["responses"]
            )
            return write_parquet(stores, f"{output}/table")

        return self._stage("listings", build)

    def competition(self) -> DataFrame:
        """Return the stores that have coordinates, with competitor count and transit distance."""

        def build(output: str) -> DataFrame:
            stores, stops = run_concurrently(self._spark, self.listings, self.stops)
            return write_parquet(competition_features(stores, stops), f"{output}/table")

        return self._stage("competition", build)

    def demographics(self) -> DataFrame:
        """Return the fully enriched stores, including demographic features."""

        def prepare_census() -> Catchments:
            return Catchments(
                census_areas(read_table(self._spark, self._inputs["extract"]))
            )

        def build(output: str) -> DataFrame:
            stores, catchments = run_concurrently(
                self._spark, self.competition, prepare_census
            )
            return write_parquet(
                demographic_features(stores, catchments), f"{output}/table"
            )

        return self._stage("demographics", build)

    def encoding(self) -> DataFrame:
        """Return the model matrix. The fitted encoder is saved alongside it."""
        return self._stage(
            "encoding",
            lambda output: write_matrix(self.demographics(), output).rows,
            table="matrix",
        )

    def _stage(
        self, stage: str, build: Callable[[str], DataFrame], table: str = "table"
    ) -> DataFrame:
        marker_path = f"{self._folder}/{stage}.json"
        if marker := read_json(self._spark, marker_path):
            if marker["inputs"] != self._inputs:
                raise InputError(
                    f"{self._folder} holds a run over other inputs: {marker['inputs']}"
                )
            logger.info("reusing the finished %s stage", stage)
            schema = StructType.fromJson(marker["schema"])
            return self._spark.read.schema(schema).parquet(
                f"{self._folder}/{marker['table']}"
            )

        attempt_dir = f"{stage}-{uuid.uuid4().hex}"
        try:
            df = build(f"{self._folder}/{attempt_dir}")
        except StageError:
            raise
        except Exception as error:
            raise StageError(stage, error) from error
        marker = {
            "table": f"{attempt_dir}/{table}",
            "inputs": self._inputs,
            "schema": df.schema.jsonValue(),
        }
        write_json(self._spark, marker_path, marker)
        logger.info(
            "finished the %s stage: %s/%s", stage, self._folder, marker["table"]
        )
        return df


def build_site_table(
    spark: SparkSession,
    pages: str,
    responses: str,
    feeds: Sequence[str],
    extract: str,
    output: str,
) -> DataFrame:
    """Run the pipeline from scratch up to the enriched store table, and export it as CSV to ``<output>/sites``.

    The intermediate stop, store and competition tables are also kept under ``<output>``.
    """
    sites = SitePipeline(
        spark, pages, responses, feeds, extract, f"{output}/run-{uuid.uuid4().hex}"
    ).demographics()
    write_csv(sites, f"{output}/sites")
    return sites


def build_site_matrix(
    spark: SparkSession,
    pages: str,
    responses: str,
    feeds: Sequence[str],
    extract: str,
    output: str,
    until: str = STAGES[-1],
) -> DataFrame:
    """Start or resume the pipeline in ``output``, through the ``until`` stage (the model matrix by default)."""
    if until not in STAGES:
        raise InputError(f"unknown stage {until}; the stages are {', '.join(STAGES)}")
    return getattr(
        SitePipeline(spark, pages, responses, feeds, extract, output), until
    )()
