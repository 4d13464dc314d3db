"""Backfill a streaming job from historical data."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from cornerlot.session import run_concurrently
from cornerlot.streaming.job import StreamJob, session_settings

# The arrival timestamp column of each table.
ARRIVAL_COLUMNS = {
    "stores": "listed_at",
    "site_profiles": "surveyed_at",
    "candidate_sites": "proposed_at",
    "listing_pages": "stored_at",
    "geocoder_responses": "stored_at",
    "store_files": "delivered_at",
}

# Without this setting, Spark launches one listing task per file in a batch.
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def replay(
    job: StreamJob,
    history: Mapping[str, DataFrame],
    deliveries: int = 3,
    state_partitions: int | None = None,
) -> DataFrame:
    """Replay each input's ``history`` through a new job in arrival order and return the job's result.

    The rows are written to ``<job folder>/inbox/<input>`` in ``deliveries`` batches of similar size. After
    each batch the job runs until it has caught up, as it would under a scheduler, so it can later resume
    from the same input folders. ``state_partitions`` is fixed for the job's lifetime, so size it for the
    eventual data volume; it defaults to the session's shuffle partitions.
    """
    input_dirs = {name: f"{job.folder}/inbox/{name}" for name in job.inputs}
    batches_per_input = run_concurrently(
        job.spark,
        *[
            partial(
                _split_into_deliveries, history[name], ARRIVAL_COLUMNS[name], deliveries
            )
            for name in job.inputs
        ],
    )
    for i in range(deliveries):
        writers = [
            partial(job.deliver, batches[i], input_dirs[name])
            for name, batches in zip(job.inputs, batches_per_input)
        ]
        run_concurrently(job.spark, *writers)
        with session_settings(
            job.spark,
            {_LISTING_PARALLELISM_KEY: str(job.spark.sparkContext.defaultParallelism)},
        ):
            job.start(input_dirs, state_partitions=state_partitions).awaitTermination()
    return job.result()


def _split_into_deliveries(
    table: DataFrame, arrival_column: str, deliveries: int
) -> list[DataFrame]:
    """Split ``table`` into ``deliveries`` batches by approximate quantiles of arrival time."""
    arrival_expr = f"unix_micros({arrival_column})"
    quantiles = ", ".join(f"{i / deliveries}D" for i in range(1, deliveries + 1))
    (upper_bounds,) = table.selectExpr(
        f"percentile_approx({arrival_expr}, array({quantiles}), 100)"
    ).first()
    batch_index_expr = " + ".join(
        [
            "0",
            *[
                f"if({arrival_expr} > {bound}, 1, 0)"
                for bound in (upper_bounds or [])[:-1]
            ],
        ]
    )
    return [table.filter(f"{batch_index_expr} = {i}") for i in range(deliveries)]
