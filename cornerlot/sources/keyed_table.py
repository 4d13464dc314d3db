"""A merge-on-read Parquet table with atomic upserts by key."""

import uuid
from collections.abc import Callable, Collection, Iterable, Sequence
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from cornerlot.operators.cleaning import keep_first
from cornerlot.storage import exists, list_folder, read_json, write_json

# A partition is compacted into one layer when an upsert leaves it with more layers than this.
_MOST_LAYERS = 8


class KeyedTable:
    """A table in ``folder`` with one row per ``key``, partitioned by the integer SQL expression ``part``.

    An upsert writes only the changed rows, as a new delta layer in each affected partition, and then a
    commit file listing the active layers. A job that stops before the commit leaves the table unchanged.
    Rows are deduplicated by key, keeping the first by the SQL sort expressions in ``precedence`` and
    breaking ties by latest version. Without a key, the table is append-only. Unreferenced layers are
    safe to delete. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str] = (),
        precedence: Sequence[str] = (),
        part: str = "",
    ):
        self._spark = spark
        self._folder = folder
        self._key = key
        self._precedence = precedence
        self._part = part
        self._commits = sum(
            name.endswith(".json") for name in list_folder(spark, f"{folder}/commits")
        )

    def latest_version(self) -> int | None:
        """Return the latest committed version, or None if the table was never written."""
        commit = self._last_commit()
        return commit and commit["version"]

    def read(
        self,
        key_filter: Callable[[DataFrame], DataFrame] | None = None,
        parts: Collection[int] | None = None,
    ) -> DataFrame:
        """Read the current snapshot, optionally limited to the partitions in ``parts``.

        ``key_filter`` runs before layers are merged, so it must keep or drop all rows of a key together.
        """
        commit = self._last_commit()
        if commit is None:
            raise FileNotFoundError(f"no table has been written to {self._folder}")
        partition_layers = [
            layers
            for partition, layers in commit["parts"].items()
            if parts is None or int(partition) in parts
        ]
        df = self._spark.read.schema(commit["schema"]).parquet(
            *self._at(chain(*partition_layers))
        )
        df = key_filter(df) if key_filter else df
        df = (
            self._merged(df)
            if any(len(layers) > 1 for layers in partition_layers)
            else df.filter("NOT _deleted")
        )
        return df.drop("_version", "_deleted")

    def upsert(
        self,
        df: DataFrame,
        version: int | None = None,
        deleted: DataFrame | None = None,
    ) -> None:
        """Upsert ``df`` and delete the rows in ``deleted``. Each key may appear at most once across both.

        The call is idempotent if the caller supplies ``version``, as streaming jobs do.
        """
        last_commit = self._last_commit() or {"serial": -1, "version": -1, "parts": {}}
        version, partitions = (
            last_commit["version"] + 1 if version is None else version
        ), last_commit["parts"]
        if version <= last_commit["version"]:
            return
        df = df.selectExpr("*", f"{version}L AS _version", "false AS _deleted")
        if deleted is not None:
            df = df.unionByName(
                deleted.selectExpr("*", f"{version}L AS _version", "true AS _deleted")
            )
        partitions |= {
            partition: [*partitions.get(partition, []), layer]
            for partition, layer in self._write(df, version).items()
        }
        if layers_to_compact := [
            layer
            for partition in list(partitions)
            if len(partitions[partition]) > _MOST_LAYERS
            for layer in partitions.pop(partition)
        ]:
            compacted_df = self._merged(
                self._spark.read.schema(df.schema).parquet(*self._at(layers_to_compact))
            )
            partitions |= {
                partition: [layer]
                for partition, layer in self._write(compacted_df, version).items()
            }
        commit = {
            "serial": last_commit["serial"] + 1,
            "version": version,
            "parts": partitions,
            "schema": df.schema.toDDL(),
        }
        write_json(self._spark, self._commit_path(commit["serial"]), commit)

    def _write(self, df: DataFrame, version: int) -> dict[str, str]:
        """Write a layer and return its folder per partition. Append-only tables default to version-range partitions."""
        layer = f"layer-{version}-{uuid.uuid4().hex}"
        if not self._part:
            df.write.parquet(f"{self._folder}/{layer}")
            return {str(0 if self._key else version // (_MOST_LAYERS + 1)): layer}
        partitioned_df = df.selectExpr("*", f"{self._part} AS part").hint(
            "rebalance", "part"
        )
        partitioned_df.write.partitionBy("part").parquet(f"{self._folder}/{layer}")
        entries = list_folder(self._spark, f"{self._folder}/{layer}")
        return {
            name.removeprefix("part="): f"{layer}/{name}"
            for name in entries
            if name.startswith("part=")
        }

    def _last_commit(self) -> dict | None:
        while exists(self._spark, self._commit_path(self._commits)):
            self._commits += 1
        commits_newest_first = (
            read_json(self._spark, self._commit_path(serial))
            for serial in reversed(range(self._commits))
        )
        return next(filter(None, commits_newest_first), None)

    def _commit_path(self, serial: int) -> str:
        return f"{self._folder}/commits/{serial:012d}.json"

    def _at(self, layers: Iterable[str]) -> list[str]:
        return [f"{self._folder}/{layer}" for layer in layers]

    def _merged(self, df: DataFrame) -> DataFrame:
        current_df = (
            keep_first(df, self._key, [*self._precedence, "_version DESC"])
            if self._key
            else df
        )
        return current_df.filter("NOT _deleted")
