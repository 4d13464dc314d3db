"""Read stop coordinates from GTFS feeds, delivered as folders or zip archives.

A stored feed table has ``feed_id``, ``source_name``, ``is_folder``, ``file_bytes`` for archives and
``folder_files`` for folders. A feed listing replaces the last three with a ``path`` that the executors
open. Stop files are decompressed and streamed in bounded chunks. Failures are isolated per feed.
"""

import io
import lzma
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from itertools import batched
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cornerlot.functions.values import parse_double, is_located
from cornerlot.operators.cleaning import COORDINATE_ALIASES
from cornerlot.operators.partitioning import with_pushdown_barrier, ensure_parallelism
from cornerlot.sources import csv_text
from cornerlot.sources.tables import read_with_schema
from cornerlot.storage import qualify_path

STOPS_FILE = "stops.txt"

# Exceptions that zipfile raises for truncated, corrupt or encrypted archives, or unsupported compression.
_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)

_URI = re.compile(r"([a-zA-Z][\w+.-]*):(?://([^/]*))?(/.*)", re.DOTALL)

_CHUNK_SCHEMA = "feed_id BIGINT, source_name STRING, problem STRING, header STRING, run_no INT, run STRING"
_CHUNK_ARROW_TYPES = (
    pa.int64(),
    pa.string(),
    pa.string(),
    pa.string(),
    pa.int32(),
    pa.string(),
)
_CHUNKS_PER_BATCH = 64

# A stop file up to this size is decompressed in a single read.
_READ_BUFFER_BYTES = 1 << 20


def read_feeds(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Build a feed listing from folder and archive paths. Executors open them with PyArrow: local, HDFS, S3 or GCS.

    A single path ending in ``.parquet`` is read as a stored feed table.
    """
    if len(paths) == 1 and paths[0].rstrip("/").endswith(".parquet"):
        return read_with_schema(spark, paths[0], "transit_feeds")
    scheme, host, folder = _URI.fullmatch(qualify_path(spark, ".")).groups("")
    uris = [
        (
            path
            if _URI.fullmatch(path)
            else f"{scheme}://{host}{posixpath.join(folder, path)}"
        )
        for path in paths
    ]
    listing = pa.table(
        {"feed_id": list(range(len(paths))), "source_name": list(paths), "path": uris}
    )
    return spark.createDataFrame(
        listing, "feed_id BIGINT, source_name STRING, path STRING"
    )


def parse_stop_records(feeds: DataFrame) -> DataFrame:
    """Return one row per stop file record, with the feed columns, ``record_no``, ``latitude`` and ``longitude``.

    A feed without records produces one row with a NULL ``record_no``; ``problem`` says why a feed could not be read.
    """
    positions = {
        axis: csv_text.column_index_expr(*aliases)
        for axis, aliases in COORDINATE_ALIASES.items()
    }
    is_missing_axis = " OR ".join(
        f"{position} IS NULL" for position in positions.values()
    )
    chunks = _read_stop_chunks(feeds).withColumn(
        "problem",
        F.expr(
            f"coalesce(problem, if({is_missing_axis}, 'no_coordinate_columns', NULL))"
        ),
    )
    records = csv_text.parse_records(
        chunks, ["feed_id", "source_name", "problem"], positions
    )
    return records.withColumns({axis: F.expr(parse_double(axis)) for axis in positions})


def validate_feeds(records: DataFrame) -> DataFrame:
    """Return each feed's ``verdict`` (``ok`` or an error code) and stop counts from ``parse_stop_records`` output."""
    feed_cols = ["feed_id", "source_name", "problem"]
    location_counts = records.groupBy(*feed_cols, "latitude", "longitude").agg(
        F.expr("count(record_no) AS records")
    )
    count_exprs = {
        "records": "sum(records)",
        "located_records": f"sum(if({is_located()}, records, 0))",
        "distinct_stops": f"count_if({is_located()})",
    }
    feed_counts = location_counts.groupBy(*feed_cols).agg(
        *[
            F.expr(f"if(problem IS NULL, {sql}, NULL) AS {name}")
            for name, sql in count_exprs.items()
        ]
    )
    verdict_expr = (
        "coalesce(problem, if(located_records = 0, 'no_located_rows', 'ok')) AS verdict"
    )
    return feed_counts.selectExpr("feed_id", "source_name", verdict_expr, *count_exprs)


def get_rejected_feeds(records: DataFrame) -> DataFrame:
    """Return the feeds in ``parse_stop_records`` output that have no usable stops, each with its ``verdict``."""
    feed_counts = records.groupBy("feed_id", "source_name", "problem").agg(
        F.expr(f"count_if({is_located()}) AS located")
    )
    verdict_expr = "coalesce(problem, 'no_located_rows') AS verdict"
    return feed_counts.filter("located = 0").selectExpr(
        "feed_id", "source_name", verdict_expr
    )


def _read_stop_chunks(feeds: DataFrame) -> DataFrame:
    """Read the stop file at each feed's root as chunks with its ``header``, or set ``problem`` if that fails."""
    if "path" in feeds.columns:
        return _stream_stop_chunks(feeds)
    stop_file_expr = (
        f"get(filter(folder_files, file -> file.file_name = '{STOPS_FILE}'), 0)"
    )
    is_zip = r"NOT is_folder AND source_name RLIKE '\\.[zZ][iI][pP]\\z'"
    non_archives = feeds.filter(f"NOT ({is_zip})").selectExpr(
        "feed_id",
        "source_name",
        f"CASE WHEN NOT is_folder THEN 'not_zip' WHEN {stop_file_expr} IS NULL THEN 'no_stops_file' END AS problem",
        f"if(is_folder, {stop_file_expr}.content, NULL) AS content",
    )
    with_header = with_pushdown_barrier(
        non_archives, "header", csv_text.header_expr("content")
    )
    archives = feeds.filter(is_zip).select("feed_id", "source_name", "file_bytes")
    return csv_text.split_into_chunks(
        with_header, ["feed_id", "source_name", "problem", "header"]
    ).union(_stream_stop_chunks(archives))


def _stream_stop_chunks(feeds: DataFrame) -> DataFrame:
    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for feed in batch.to_struct_array()
            for row in _iter_feed_chunks(feed.as_py())
        )
        for batch_rows in batched(rows, _CHUNKS_PER_BATCH):
            columns = [
                pa.array(values, arrow_type)
                for values, arrow_type in zip(zip(*batch_rows), _CHUNK_ARROW_TYPES)
            ]
            yield pa.record_batch(
                columns,
                ["feed_id", "source_name", "problem", "header", "run_no", "run"],
            )

    chunks = (
        ensure_parallelism(feeds, "feed_id")
        .mapInArrow(read_partition, _CHUNK_SCHEMA)
        .repartition("feed_id", "run_no")
    )
    return with_pushdown_barrier(chunks, "header", csv_text.header_expr("header"))


def _iter_feed_chunks(feed: dict) -> Iterator[tuple]:
    with ExitStack() as stack:
        file_or_error = _open_stop_file(feed, stack)
        if isinstance(file_or_error, str):
            yield feed["feed_id"], feed["source_name"], file_or_error, None, 0, None
            return
        file = io.TextIOWrapper(
            file_or_error, "utf-8-sig", errors="replace", newline=""
        )
        for chunk_no, (header, chunk) in enumerate(csv_text.stream_chunks(file)):
            yield feed["feed_id"], feed["source_name"], None, header, chunk_no, chunk


def _open_stop_file(feed: dict, stack: ExitStack) -> BinaryIO | str:
    """Open the stop file from a feed's path or stored archive, or return an error code."""
    if "path" not in feed:
        return _open_member(io.BytesIO(feed["file_bytes"] or b""), stack)
    scheme, host, path = _URI.fullmatch(feed["path"]).groups("")
    fs, root = FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}://{host}/")
    path = root.rstrip("/") + path.rstrip("/")
    file_type = fs.get_file_info(path).type
    if file_type == FileType.Directory:
        has_stop_file = fs.get_file_info(f"{path}/{STOPS_FILE}").is_file
        return (
            stack.enter_context(fs.open_input_file(f"{path}/{STOPS_FILE}"))
            if has_stop_file
            else "no_stops_file"
        )
    if not path.lower().endswith(".zip"):
        return "not_zip"
    if file_type != FileType.File:
        return "unreadable"
    return _open_member(stack.enter_context(fs.open_input_file(path)), stack)


def _open_member(archive: BinaryIO, stack: ExitStack) -> BinaryIO | str:
    """Open the stop file in a zip archive, or return an error code.

    A large member is first read to the end and discarded, so corruption is detected before any chunk is emitted.
    """
    try:
        zip_file = stack.enter_context(zipfile.ZipFile(archive))
        with zip_file.open(STOPS_FILE) as member:
            if len(first_block := member.read(_READ_BUFFER_BYTES)) < _READ_BUFFER_BYTES:
                return io.BytesIO(first_block)
            while member.read(_READ_BUFFER_BYTES):
                pass
        return stack.enter_context(zip_file.open(STOPS_FILE))
    except KeyError:
        return "no_stops_file"
    except _ARCHIVE_ERRORS:
        return "unreadable"
