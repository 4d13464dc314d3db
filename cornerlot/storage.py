"""Shared storage helpers for checkpoints, unique output folders and small metadata files.

Paths go through Hadoop's file system API, so any scheme Spark can read (``hdfs:``, ``s3a:``,
``file:``) works. Only ``scratch_folder`` deletes anything, and only the folder it created.
"""

import json
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import reduce
from typing import Any

from pyspark import SparkFiles
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may go without the setting; it uses its own scratch folder, which
    Spark removes when the session stops.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = f"file:{SparkFiles.getRootDirectory()}/checkpoints"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary path under the shared folder and delete it on exit."""
    path = new_folder_path(spark, "scratch")
    try:
        yield path
    finally:
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        fs.delete(hadoop_path, True)


@dataclass(frozen=True)
class Checkpoint:
    """A DataFrame checkpointed to shared storage, with the row count and metrics observed during the write."""

    frame: DataFrame
    rows: int
    measured: Mapping[str, Any] = field(default_factory=dict)

    def map(self, projection: Callable[[DataFrame], DataFrame]) -> "Checkpoint":
        """Apply a column projection, keeping the row count."""
        return Checkpoint(projection(self.frame), self.rows)

    @classmethod
    def union(cls, checkpoints: Sequence["Checkpoint"]) -> "Checkpoint":
        """Union ``checkpoints``, which must have the same columns."""
        return cls(
            reduce(DataFrame.union, [cp.frame for cp in checkpoints]),
            sum(cp.rows for cp in checkpoints),
        )


def checkpoint(df: DataFrame, **metric_exprs: str) -> Checkpoint:
    """Materialize ``df`` and truncate its lineage, so that losing an executor only requires a re-read.

    ``metric_exprs`` are SQL aggregates, computed in the same pass along with the row count.
    """
    get_shared_folder(df.sparkSession)
    observation = Observation()
    aggregates = [
        F.expr(f"{sql} AS {name}")
        for name, sql in {"row_count": "count(*)", **metric_exprs}.items()
    ]
    checkpointed_df = df.observe(observation, *aggregates).checkpoint()
    metrics = dict(observation.get)
    return Checkpoint(checkpointed_df, metrics.pop("row_count"), metrics)


def materialize_partitioned(df: DataFrame, column: str) -> DataFrame:
    """Write ``df`` to the shared folder partitioned by ``column`` and read it back, to enable partition pruning."""
    folder = new_folder_path(df.sparkSession, f"by-{column}")
    df.hint("rebalance", column).write.partitionBy(column).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return the entry names in the folder at ``path``, or an empty list if it is missing. Globs are not expanded.

    Raises:
        FileExistsError: if ``path`` is a file.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    if not fs.isDirectory(hadoop_path):
        raise FileExistsError(f"{path} is a file, not a folder")
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as Spark reports it."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Return the paths that match a glob pattern, in descending name order."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return (
        status.getPath().toString()
        for status in reversed(fs.globStatus(hadoop_path) or [])
    )


def change_suffixes(
    spark: SparkSession, folder: str, old_suffix: str, new_suffix: str
) -> None:
    """Change the suffix of newly written files in ``folder``, since Spark's writer has no option to set it."""
    names = [name for name in list_folder(spark, folder) if name.endswith(old_suffix)]
    _rename_entries(
        spark,
        folder,
        {name: name.removesuffix(old_suffix) + new_suffix for name in names},
    )


def move_to_subfolder(
    spark: SparkSession, folder: str, names: Sequence[str], subfolder: str
) -> None:
    """Move the entries ``names`` from ``folder`` into its ``subfolder``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{folder}/{subfolder}")
    fs.mkdirs(hadoop_path)
    _rename_entries(spark, folder, {name: f"{subfolder}/{name}" for name in names})


def _rename_entries(
    spark: SparkSession, folder: str, new_names: Mapping[str, str]
) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    path_class = spark._jvm.org.apache.hadoop.fs.Path

    def rename(name: str) -> None:
        if not fs.rename(
            path_class(hadoop_path, name), path_class(hadoop_path, new_names[name])
        ):
            raise OSError(f"could not rename {name} in {folder}")

    with ThreadPoolExecutor() as pool:
        list(pool.map(rename, new_names))


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a small JSON document. ``read_json`` treats a partially written file as missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(value, indent=1).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any | None:
    """Read the JSON document at ``path``, or return None if it is missing or incomplete."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()
