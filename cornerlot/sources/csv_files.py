"""Read and write UTF-8 CSV files with a header row, where quotes inside quoted fields are escaped by doubling."""

import logging
import re
from collections.abc import Collection, Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cornerlot.functions.values import (
    MISSING_TOKENS,
    infer_narrowest_type,
    parse_field,
    quote_identifier,
    null_if_token,
)
from cornerlot.operators.cleaning import nan_to_null
from cornerlot.storage import list_folder, read_json, move_to_subfolder, write_json

logger = logging.getLogger(__name__)

_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

EMPTY_NULL_VALUES = ("",)

# Sort key that orders the rows of a file scan by file path, then by position within the file.
ROW_POSITION_EXPR = "struct(_metadata.file_path, _metadata.file_block_start, monotonically_increasing_id() AS serial)"

# Sidecar file with an export's column names and types. CSV readers ignore it.
_SCHEMA_FILE = "_columns.json"

# Previous exports are archived in this subfolder, which CSV readers also ignore.
_HISTORY_FOLDER = "_earlier"

# Matches the files of a complete or partial export, including local file system checksum files.
_EXPORT_FILE_PATTERN = re.compile(
    rf"\.?(part-\d+-[\w-]+\.csv|_SUCCESS|_temporary|{_SCHEMA_FILE})(\.crc)?"
)


def read_csv(
    spark: SparkSession,
    location: str,
    types: Mapping[str, str] | None = None,
    *,
    missing: Collection[str] = MISSING_TOKENS,
    multiline: bool | None = None,
    keep_codes: bool = False,
    position: str | None = None,
) -> DataFrame:
    """Read CSV files that share a header. Columns are resolved by name, never by position.

    Args:
        types: known SQL types by column name. Numeric types for the other columns are inferred in
            one extra pass. A value that cannot be cast to its type becomes NULL.
        missing: tokens to read as NULL; ``EMPTY_NULL_VALUES`` preserves names such as ``NA``.
        multiline: whether quoted fields contain line breaks, which prevents splitting a file across
            tasks. If None, this is detected by a parallel scan for unclosed quotes.
        keep_codes: keep a column as a string if any value has leading zeros, as postal codes do.
        position: the name of an extra column to add, which sorts the rows in input order.
    """
    if multiline is None:
        multiline = _has_quoted_line_breaks(spark, location)
    raw_df = spark.read.options(
        **_DIALECT, multiLine=multiline, enforceSchema=False
    ).csv(location)
    types = dict(types or {})
    if untyped_cols := [name for name in raw_df.columns if name not in types]:
        type_exprs = [
            _inferred_type_expr(
                null_if_token(quote_identifier(name), missing), keep_codes
            )
            for name in untyped_cols
        ]
        types |= dict(zip(untyped_cols, raw_df.selectExpr(*type_exprs).first()))
    return _cast_fields(
        raw_df,
        {name: (name, types[name]) for name in raw_df.columns},
        missing,
        position,
    )


def is_export(spark: SparkSession, location: str) -> bool:
    """Return whether the folder was written by ``write_csv``."""
    return read_json(spark, f"{location}/{_SCHEMA_FILE}") is not None


def read_export(
    spark: SparkSession,
    location: str,
    columns: Sequence[str] | None = None,
    position: str | None = None,
) -> DataFrame:
    """Read a ``write_csv`` export with its original types, keeping ``NA`` as a string.

    If ``columns`` is given, select only those that exist in the export.
    """
    dtypes = read_json(spark, f"{location}/{_SCHEMA_FILE}")
    column_specs = {
        name: (f"field_{index}", data_type)
        for index, (name, data_type) in enumerate(dtypes)
    }
    reader = spark.read.schema(
        ", ".join(f"{field} STRING" for field, _ in column_specs.values())
    )
    raw_df = reader.options(
        **_DIALECT, multiLine=_has_quoted_line_breaks(spark, location)
    ).csv(location)
    return _cast_fields(
        raw_df,
        {
            name: column_specs[name]
            for name in columns or column_specs
            if name in column_specs
        },
        EMPTY_NULL_VALUES,
        position,
    )


def write_csv(df: DataFrame, location: str, position: str | None = None) -> int:
    """Export a folder of CSV files, each with a header, and return the number of rows written.

    NULL, NaN and empty strings become empty fields; all other values round-trip unchanged. If ``position``
    names a column, rows are sorted by it across the files in name order, and the column is dropped.

    The files replace any previous export, which is archived in ``_earlier/<time>`` rather than deleted.

    Raises:
        FileExistsError: if the folder contains anything other than a previous export.
    """
    spark = df.sparkSession
    existing_files = [
        name for name in list_folder(spark, location) if name != _HISTORY_FOLDER
    ]
    for name in existing_files:
        if not _EXPORT_FILE_PATTERN.fullmatch(name):
            raise FileExistsError(
                f"{location} holds {name}, which is no part of a CSV export"
            )
    if position:
        df = df.orderBy(quote_identifier(position)).drop(position)
    observation = Observation()
    observed_df = nan_to_null(df).observe(observation, F.expr("count(*) AS row_count"))
    options = {
        **_DIALECT,
        "emptyValue": "",
        "lineSep": "\n",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    }
    if existing_files:
        move_to_subfolder(
            spark,
            location,
            existing_files,
            f"{_HISTORY_FOLDER}/{datetime.now(UTC):%Y%m%dT%H%M%S.%fZ}",
        )
    observed_df.write.mode("append").options(**options).csv(location)
    write_json(spark, f"{location}/{_SCHEMA_FILE}", df.dtypes)
    row_count = observation.get["row_count"]
    logger.info("wrote %d rows to %s", row_count, location)
    return row_count


def _has_quoted_line_breaks(spark: SparkSession, location: str) -> bool:
    has_odd_quotes = (
        """(octet_length(value) - octet_length(replace(value, '"'))) % 2 = 1"""
    )
    return not spark.read.text(location).filter(has_odd_quotes).isEmpty()


def _inferred_type_expr(value: str, keep_codes: bool) -> str:
    is_code = f"bool_or({value} RLIKE '^ *0[0-9]')" if keep_codes else "false"
    return f"if({is_code}, 'string', coalesce({infer_narrowest_type(value)}, 'string'))"


def _cast_fields(
    raw_df: DataFrame,
    column_specs: Mapping[str, tuple[str, str]],
    missing: Collection[str],
    position: str | None,
) -> DataFrame:
    """Cast and rename columns. ``column_specs`` maps each output name to its source field and SQL type."""
    cast_exprs = [
        f"{parse_field(quote_identifier(field), data_type, missing)} AS {quote_identifier(name)}"
        for name, (field, data_type) in column_specs.items()
    ]
    return raw_df.selectExpr(
        *cast_exprs,
        *([f"{ROW_POSITION_EXPR} AS {quote_identifier(position)}"] if position else []),
    )
