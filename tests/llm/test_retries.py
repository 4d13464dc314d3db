"""Check that results are unchanged when tasks fail late and are retried, as happens after executor loss."""

import multiprocessing
import os
from concurrent.futures import ProcessPoolExecutor

from pyspark import TaskContext
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

import corpus_pipeline
from cornerlot.llm import queries
from cornerlot.session import run_concurrently, start_session
from cornerlot.storage import checkpoint

# Queries that checkpoint or write intermediate results.
MATERIALIZING_QUERIES = (
    corpus_pipeline.run,
    queries.archived_pages,
    queries.exact_duplicates,
    queries.near_duplicate_groups,
    queries.nearest_embeddings,
)


def run_queries(spark, folder):
    def make_query_runner(query):
        return lambda: sorted(map(repr, query(spark, folder).collect()))

    return run_concurrently(
        spark,
        lambda: checkpoint(spark.range(1000)).rows,
        *map(make_query_runner, MATERIALIZING_QUERIES)
    )


def run_queries_with_task_failures(folder):
    """Run the queries, failing each checkpoint or write task once after its last row.

    Must run in a separate process, since enabling task retries requires a new SparkContext.
    """
    spark = start_session(
        "local[4,2]", {"spark.sql.shuffle.partitions": "3", "spark.log.level": "OFF"}
    )
    retries = spark.sparkContext.accumulator(0)

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")
        retries.add(1)

    original_checkpoint = DataFrame.checkpoint
    DataFrame.checkpoint = lambda df: original_checkpoint(
        df.mapInArrow(fail_first_attempt, df.schema)
    )
    DataFrame.write = property(
        lambda df: DataFrameWriter(df.mapInArrow(fail_first_attempt, df.schema))
    )
    with spark:
        return run_queries(spark, folder), retries.value


def test_task_retries_do_not_lose_or_duplicate_output(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        future = pool.submit(run_queries_with_task_failures, folder)
        baseline_results = run_queries(spark, folder)
        retried_results, retries = future.result()
    assert retries >= len(MATERIALIZING_QUERIES) and all(baseline_results)
    assert retried_results == baseline_results
