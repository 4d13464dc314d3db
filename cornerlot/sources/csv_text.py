"""Parse CSV files stored in a string column, each with its own header.

Spark's CSV reader applies one header to all files. This module resolves columns per file, using
only built-in string functions. Blank lines and a byte-order mark are skipped.
"""

import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from pathlib import Path
from typing import TextIO

from pyspark.sql import DataFrame, DataFrameReader, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from cornerlot.functions.values import text
from cornerlot.operators.partitioning import ensure_parallelism
from cornerlot.storage import qualify_path

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD = r'(?:"(?:[^"]++|"")*+")?+[^,\r\n]*+'
_RECORD = rf"(?=[^\r\n]){_FIELD}(?:,{_FIELD})*+"
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Files are split into chunks of this many records, so that a large file is parsed in parallel.
_RECORDS_PER_CHUNK = 1000
_CHUNK = rf"(?:{_RECORD}[\r\n]*+){{1,{_RECORDS_PER_CHUNK}}}+"

# In a partially read file, a record is complete only once its quotes are closed and its line is terminated.
_CLOSED_FIELD = r'(?:"(?:[^"]++|"")*+"|(?!"))[^,\r\n]*+'
_FULL_CHUNK = re.compile(
    rf"(?:[\r\n]*+{_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+[\r\n]){{{_RECORDS_PER_CHUNK}}}+"
)

# A file up to this size is a single chunk. Also the minimum read size for streams.
_SMALL_FILE_BYTES = 1 << 17

# The name of a restored file, or of its subfolder, encodes its delivery time in microseconds and its id.
_RESTORED_PATH_PATTERN = r"/delivery=(-?\d*)_(-?\d+)[/_][^/]+$"
_RESTORED_SUBFOLDERS = 64
_CSV_FILE_GLOB = "{*.[cC][sS][vV],part-*.c[0-9][0-9][0-9].txt}"


def read_delivered_files(
    reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    """Recursively read the CSV files in ``folder``, one row per file, with the schema of ``add_file_metadata``.

    ``reader`` is ``spark.read`` or ``spark.readStream``. Spark skips zero-length files.
    """
    schema = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
    reader = reader.format("binaryFile").options(
        pathGlobFilter=_CSV_FILE_GLOB, recursiveFileLookup=True
    )
    return add_file_metadata(reader.schema(schema).load(folder))


def add_file_metadata(files: DataFrame) -> DataFrame:
    """Return ``file_id``, ``path``, ``content`` and ``delivered_at`` for each file.

    Restored files keep their original id and delivery time. Others use a path hash and their ``modificationTime``.
    """
    micros, stored_id = (
        f"try_cast(regexp_extract(path, {text(_RESTORED_PATH_PATTERN)}, {group}) AS BIGINT)"
        for group in (1, 2)
    )
    return files.selectExpr(
        f"coalesce({stored_id}, xxhash64(path)) AS file_id",
        "path",
        "string(content) AS content",
        f"coalesce(timestamp_micros({micros}), modificationTime) AS delivered_at",
    )


def restore_files(files: DataFrame, folder: str) -> None:
    """Write one file to ``folder`` for each row of ``file_id``, ``content`` and ``delivered_at``.

    A trailing newline is appended, and NULL content becomes a blank line. Neither affects the records.
    Spark's writer needs a subfolder per file and commits them sequentially, so tasks write directly
    when ``folder`` is on a mounted file system. All executors must share that mount.
    """
    location = qualify_path(files.sparkSession, folder)
    files = ensure_parallelism(files, "file_id")
    delivery_expr = "concat(coalesce(string(unix_micros(delivered_at)), ''), '_', file_id) AS delivery"
    deliveries = files.selectExpr("coalesce(content, '') AS content", delivery_expr)
    if location.startswith("file:"):
        local_folder = Path(location.removeprefix("file:"))
        local_folder.mkdir(parents=True, exist_ok=True)
        name_expr = f"printf('%d/delivery=%s_%s.csv', pmod(hash(delivery), {_RESTORED_SUBFOLDERS}), delivery, md5(content))"
        deliveries.selectExpr(
            f"{name_expr} AS name", "binary(content) AS content"
        ).foreach(partial(_write_file_atomically, local_folder))
    else:
        deliveries.write.mode("append").partitionBy("delivery").text(
            folder, compression="none", lineSep="\n"
        )


def header_expr(content: str) -> str:
    """Build an expression for a file's array of header labels, or NULL if the file has no records."""
    first_record = (
        f"nullif(regexp_extract({_strip_bom(content)}, {text(_RECORD)}, 0), '')"
    )
    return f"transform(array({first_record}), line -> transform({_split_fields('line')}, field -> {_unquote('field')}))[0]"


def column_index_expr(*labels: str) -> str:
    """Build an expression for the zero-based index in ``header`` of the first of ``labels`` that is present."""
    positions = [
        f"nullif(int(array_position(header, {text(label)})), 0)" for label in labels
    ]
    return f"coalesce({', '.join(positions)}) - 1"


def split_into_chunks(files: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Split each file's ``content`` into chunks, returning ``keep_cols``, the index ``run_no`` and the text ``run``.

    ``keep_cols`` must start with the file id. A small file is a single chunk and stays in its partition.
    Only the chunks of large files are shuffled.
    """
    is_large = f"coalesce(octet_length(content), 0) > {_SMALL_FILE_BYTES}"
    content = _strip_bom("content")
    small_files = ensure_parallelism(
        files.filter(f"NOT {is_large}"), keep_cols[0]
    ).selectExpr(*keep_cols, "0 AS run_no", f"{content} AS run")
    chunks_expr = f"posexplode_outer(regexp_extract_all({content}, {text(_CHUNK)}, 0)) AS (run_no, run)"
    return small_files.union(
        files.filter(is_large)
        .selectExpr(*keep_cols, chunks_expr)
        .repartition(keep_cols[0], "run_no")
    )


def stream_chunks(file: TextIO) -> Iterator[tuple[str, str]]:
    """Yield (header line, chunk) pairs from an open file, buffering only a bounded part of it at a time."""
    buffer, header_match = "", None
    while block := file.read(max(_SMALL_FILE_BYTES, len(buffer))):
        buffer, offset = buffer + block, 0
        while chunk_match := _FULL_CHUNK.match(buffer, offset):
            header_match = header_match or re.search(_RECORD, chunk_match[0])
            offset = chunk_match.end()
            yield header_match[0], chunk_match[0]
        buffer = buffer[offset:]
    if header_match is None or buffer.strip("\r\n"):
        header_match = header_match or re.search(_RECORD, buffer)
        yield header_match[0] if header_match else "", buffer


def explode_chunks(chunks: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Return one row per data record with ``keep_cols``, a zero-based ``record_no`` and the still-quoted ``fields``.

    A file without data records produces one row with a NULL ``record_no`` and no fields.
    """
    lines = f"slice(regexp_extract_all(run, {text(_RECORD)}, 0), if(run_no = 0, 2, 1), {2**31 - 2})"
    return chunks.selectExpr(
        *keep_cols, "run_no", f"posexplode_outer({lines}) AS (place, line)"
    ).selectExpr(
        *keep_cols,
        f"greatest(run_no * {_RECORDS_PER_CHUNK}L - 1, 0) + place AS record_no",
        f"explode(array({_split_fields('line')})) AS fields",
    )


def field_expr(position: str) -> str:
    """Build an expression for the unquoted value at ``position`` in ``fields``, or NULL if the record is too short."""
    return _unquote(f"get(fields, {position})")


def parse_records(
    files: DataFrame, keep_cols: Sequence[str], positions: Mapping[str, str]
) -> DataFrame:
    """Parse files with a ``content`` column, or their chunks, into ``explode_chunks`` rows with named string columns.

    ``positions`` maps each output column to an expression over the file's row giving its index, or NULL if absent.
    """
    with_positions = files.withColumn(
        "positions", F.expr(f"explode(array(array({', '.join(positions.values())})))")
    )
    records = explode_chunks(
        (
            with_positions
            if "run" in files.columns
            else split_into_chunks(with_positions, [*keep_cols, "positions"])
        ),
        [*keep_cols, "positions"],
    )
    column_exprs = [
        f"{field_expr(f'positions[{index}]')} AS {name}"
        for index, name in enumerate(positions)
    ]
    return records.selectExpr(
        *keep_cols, "record_no", f"inline(array(struct({', '.join(column_exprs)})))"
    )


def _write_file_atomically(folder: Path, file: Row) -> None:
    """Write via a temporary file, so readers never see partial content and task retries are idempotent."""
    target = folder / file.name
    target.parent.mkdir(exist_ok=True)
    temp_path = target.with_name(f".{uuid.uuid4().hex}")
    temp_path.write_bytes(file.content + b"\n")
    temp_path.replace(target)


def _strip_bom(content: str) -> str:
    return f"if(startswith({content}, '{_BYTE_ORDER_MARK}'), substring({content}, 2), {content})"


def _split_fields(line: str) -> str:
    quote_aware_split = (
        f"regexp_extract_all(concat({line}, ','), {text(f'({_FIELD}),')}, 1)"
    )
    return f"""if(contains({line}, '"'), {quote_aware_split}, split({line}, ','))"""


def _unquote(field: str) -> str:
    return f"""if(startswith({field}, '"'), replace(substring({field}, 2, length({field}) - 2), '""', '"'), {field})"""
