"""Base class for streaming jobs: declared inputs, checkpointing and exactly-once table writes."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from cornerlot.sources.keyed_table import KeyedTable
from cornerlot.sources.tables import SCHEMAS
from cornerlot.storage import scratch_folder

# State grows with the number of keys, so it is kept off-heap with changelog checkpointing.
# Row count tracking is disabled because it adds a read to every write.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_START_LOCK = threading.Lock()


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and output table under ``folder`` and resumes from them.

    Spark may rerun the last micro-batch after a restart. The table is versioned by batch ID, so a
    rerun is detected and the batch is written only once.
    """

    # Names of the declared tables to read as streams, in the order they are passed to ``transform``.
    inputs: ClassVar[Sequence[str]]
    output_mode: ClassVar[str] = "update"
    key: ClassVar[Sequence[str]] = ()
    precedence: ClassVar[Sequence[str]] = ()
    part: ClassVar[str] = ""
    # The reader option that limits micro-batch size.
    batch_limit: ClassVar[tuple[str, int]] = ("maxFilesPerTrigger", 1000)

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.table = KeyedTable(
            spark, f"{folder}/table", self.key, self.precedence, self.part
        )

    def open(self, reader: DataStreamReader, name: str, input_dir: str) -> DataFrame:
        """Read the input ``name`` as a stream of Parquet files from ``input_dir``."""
        return reader.schema(SCHEMAS[name]).parquet(input_dir)

    def deliver(self, df: DataFrame, input_dir: str) -> None:
        """Append the stored input rows in ``df`` to ``input_dir``, in the format that ``open`` reads."""
        df.write.parquet(input_dir, "append")

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the output stream, whose micro-batches are passed to ``store``."""

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Overrides must write ``self.table`` last, as that marks the batch as committed."""
        self.table.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        """Return the job's result for all data processed so far."""
        return self.table.read()

    def start(
        self,
        input_dirs: Mapping[str, str],
        *,
        interval: str | None = None,
        files_per_batch: int | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the streaming query, reading each input from its folder in ``input_dirs``.

        The job stops after processing all available data, unless a trigger ``interval`` such as ``"1 minute"`` is set.
        ``state_partitions`` is fixed on the first start; it defaults to the session's shuffle partitions.
        ``files_per_batch`` overrides the job's ``batch_limit``.
        """
        limit_option = (
            self.batch_limit
            if files_per_batch is None
            else ("maxFilesPerTrigger", files_per_batch)
        )
        streams = [
            self.open(
                self.spark.readStream.option(*limit_option), name, input_dirs[name]
            )
            for name in self.inputs
        ]
        writer = (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._store_once)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
        )
        partition_settings = (
            {"spark.sql.shuffle.partitions": str(state_partitions)}
            if state_partitions
            else {}
        )
        # The query copies the session settings at startup, so they can be restored afterwards.
        with _START_LOCK, session_settings(
            self.spark, {**_STATE_SETTINGS, **partition_settings}
        ):
            return writer.start()

    @contextmanager
    def landed(self, batch_df: DataFrame) -> Iterator[DataFrame]:
        """Stage the micro-batch as temporary Parquet files and yield it in the job's session, for repeated reads."""
        with scratch_folder(self.spark) as staging_path:
            batch_df.write.parquet(staging_path)
            yield self.spark.read.schema(batch_df.schema).parquet(staging_path)

    def _store_once(self, batch_df: DataFrame, batch_id: int) -> None:
        committed_version = self.table.latest_version()
        if committed_version is None or committed_version < batch_id:
            self.store(batch_df, batch_id)
        elif committed_version == batch_id:
            # The rows are already committed, but the batch must still run to update the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"the table in {self.folder} is ahead of its checkpoint; start in a new folder"
            )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings`` to the session, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
