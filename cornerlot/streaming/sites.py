"""Streaming jobs over incoming store files, stores, candidate sites and enriched sites."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from cornerlot.functions.demographics import DEMOGRAPHIC_FEATURES
from cornerlot.functions.values import is_located, text
from cornerlot.operators.cleaning import (
    drop_missing_coordinates,
    keep_first,
    with_empty_fallback,
    store_points,
)
from cornerlot.operators.competition import (
    COMPETITOR_COUNT,
    COMPETITOR_RADIUS_M,
    update_counts_for_openings,
    count_competitors,
    filter_near_new_stores,
)
from cornerlot.operators.encoding import SITE_PLAN, STANDARD, scale_aggregates
from cornerlot.operators.enrichment import COMPETITION_FEATURES, Market
from cornerlot.operators.spaces import GLOBE, REGION
from cornerlot.operators.spots import COORDINATES
from cornerlot.operators.statistics import unpivot_features
from cornerlot.session import run_concurrently
from cornerlot.sources.csv_text import (
    read_delivered_files,
    add_file_metadata,
    restore_files,
)
from cornerlot.sources.keyed_table import KeyedTable
from cornerlot.sources.store_files import (
    STORE_FILE_SCHEMA,
    validate_store_files,
    parse_store_files,
)
from cornerlot.storage import checkpoint
from cornerlot.streaming.job import StreamJob


class StoreFiles(StreamJob):
    """Keep the latest delivered record per coordinate pair. Rejected files go to ``quarantine`` with the reason."""

    inputs = ("store_files",)
    output_mode = "append"
    key = COORDINATES
    part = REGION
    precedence = ("delivered_at DESC", "file_id DESC", "record_no")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.quarantine = KeyedTable(spark, f"{folder}/quarantine")

    def transform(self, files_df: DataFrame) -> DataFrame:
        return files_df

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with self.landed(batch_df) as files_df:
            self._ingest(files_df, batch_id)

    def result(self) -> DataFrame:
        column_types = {**STORE_FILE_SCHEMA, "file_id": "bigint"}
        if self.table.latest_version() is None:
            return self.spark.createDataFrame(
                [], ", ".join(map(" ".join, column_types.items()))
            )
        return self.table.read().select(*column_types)

    def _ingest(self, files_df: DataFrame, batch_id: int) -> None:
        parsed_df = checkpoint(parse_store_files(files_df, "delivered_at")).frame
        rejected_df = (
            validate_store_files(parsed_df)
            .filter("verdict != 'ok'")
            .select("file_id", "verdict")
        )
        self.quarantine.upsert(rejected_df.join(files_df, "file_id"), batch_id)
        valid_df = drop_missing_coordinates(
            parsed_df.filter("header_problem IS NULL")
        ).drop("header_problem")
        self.table.upsert(keep_first(valid_df, self.key, self.precedence), batch_id)


class StoreFolder(StoreFiles):
    """Variant of ``StoreFiles`` that reads raw CSV files from an input directory, each with a unique path."""

    # Limit batches by bytes: most files hold only a few records, so file count is a poor measure of batch size.
    batch_limit = ("maxBytesPerTrigger", 64 << 20)

    def open(self, reader: DataStreamReader, name: str, input_dir: str) -> DataFrame:
        return read_delivered_files(reader, input_dir)

    def deliver(self, files_df: DataFrame, input_dir: str) -> None:
        restore_files(files_df, input_dir)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Ingest a micro-batch. Spark emits no row for empty files, so find them in the source log to reject them."""
        source_log_df = self.spark.read.schema(
            "path STRING, timestamp BIGINT, batchId BIGINT"
        ).json(f"{self.folder}/checkpoint/sources/0/{batch_id}{{,.compact}}")
        logged_files_df = source_log_df.filter(f"batchId = {batch_id}").selectExpr(
            "regexp_replace(url_decode(replace(path, '+', '%2B')), '^file:///', 'file:/') AS path",
            "timestamp_millis(timestamp) AS modificationTime",
            "'' AS content",
        )
        with self.landed(
            batch_df.coalesce(self.spark.sparkContext.defaultParallelism)
        ) as files_df:
            empty_files_df = add_file_metadata(
                logged_files_df.join(files_df, "path", "anti")
            )
            self._ingest(files_df.unionByName(empty_files_df), batch_id)


class CompetitorCounts(StreamJob):
    """Maintain competitor counts for stores with coordinates. New stores also increment existing neighbours' counts."""

    inputs = ("stores",)
    output_mode = "append"
    key = ("store_id",)
    part = REGION

    def transform(self, stores_df: DataFrame) -> DataFrame:
        return store_points(stores_df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with self.landed(batch_df) as new_stores_df:
            if self.table.latest_version() is None:
                updates_df = count_competitors(new_stores_df)
            else:
                updates_df = update_counts_for_openings(
                    self.neighbours(new_stores_df), new_stores_df
                )
            self.table.upsert(updates_df, batch_id)

    def neighbours(self, new_stores_df: DataFrame) -> DataFrame:
        """Return existing stores near ``new_stores_df``, scanning only the files of the surrounding regions."""
        regions = GLOBE.regions_around(GLOBE.place(new_stores_df), COMPETITOR_RADIUS_M)
        return self.table.read(
            lambda existing_df: filter_near_new_stores(existing_df, new_stores_df),
            regions,
        )

    def result(self) -> DataFrame:
        return self.table.read().select("store_id", COMPETITOR_COUNT)


class CandidateFeatures(StreamJob):
    """Compute each candidate site's five features against a static market. Quarantine sites without coordinates."""

    inputs = ("candidate_sites",)
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str, market: Market):
        super().__init__(spark, folder)
        self.quarantine = KeyedTable(spark, f"{folder}/quarantine")
        self._market = market
        market.file_by_place()

    def transform(self, candidates_df: DataFrame) -> DataFrame:
        return candidates_df.dropDuplicates(["candidate_id"])

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with self.landed(batch_df) as candidates_df:
            enriched_df, _ = run_concurrently(
                self.spark,
                lambda: self._market.describe_sites(
                    drop_missing_coordinates(candidates_df)
                ),
                lambda: self.quarantine.upsert(
                    candidates_df.filter(f"NOT ({is_located()})"), batch_id
                ),
            )
            self.table.upsert(enriched_df, batch_id)

    def result(self) -> DataFrame:
        return self.table.read().select(
            "candidate_id", *COMPETITION_FEATURES, *DEMOGRAPHIC_FEATURES
        )


class ScalerParams(StreamJob):
    """Maintain the running mean and standard deviation of each numeric feature, per city and overall (NULL city)."""

    inputs = ("site_profiles",)
    key = ("city", "feature")
    features = tuple(
        column for column, action in SITE_PLAN.items() if action == STANDARD
    )

    def transform(self, sites_df: DataFrame) -> DataFrame:
        values_df = unpivot_features(sites_df, self.features, "city").withColumn(
            "city", F.expr("explode(array(city, NULL))")
        )
        agg_exprs = [
            F.expr(f"{sql} AS {name}")
            for name, sql in scale_aggregates("value").items()
        ]
        return values_df.groupBy(*self.key).agg(*agg_exprs)

    def result(self) -> DataFrame:
        params_df = self.table.read()
        feature_expr = (
            f"explode(array({', '.join(map(text, self.features))})) AS feature"
        )
        return with_empty_fallback(
            params_df, params_df, feature_expr, "0L AS present_count"
        )
