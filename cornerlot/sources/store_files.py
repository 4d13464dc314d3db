"""Parsers for store CSV files with varying headers. ``files`` DataFrames have ``file_id`` and ``content`` columns."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cornerlot.functions.demographics import DEMOGRAPHIC_FEATURES
from cornerlot.functions.values import is_located, parse_field, text
from cornerlot.operators.cleaning import InputError
from cornerlot.operators.partitioning import with_pushdown_barrier
from cornerlot.sources import csv_text
from cornerlot.storage import checkpoint

STORE_FILE_SCHEMA = {
    "store_name": "string",
    "city": "string",
    "latitude": "double",
    "longitude": "double",
    "target_rating": "double",
    "target_is_successful": "bigint",
    "neighbourhood_name": "string",
}

# Limit on distinct header labels across all files. A wider table would be unusable.
_MAX_COLUMNS = 2000

_HEADER_ERROR_EXPR = f"""
    CASE WHEN header IS NULL THEN 'no_header'
         WHEN NOT array_contains(header, 'latitude') THEN 'no_latitude'
         WHEN NOT array_contains(header, 'longitude') THEN 'no_longitude'
         WHEN arrays_overlap(header, array({', '.join(map(text, DEMOGRAPHIC_FEATURES))})) THEN 'already_enriched'
    END"""


def parse_store_files(files: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Parse all files into typed records, each with ``passthrough_columns`` and its file's ``header_problem``, if any.

    A file without records produces one row with a NULL ``record_no``, so that it can be reported.
    """
    files_with_header = with_pushdown_barrier(
        files, "header", csv_text.header_expr("content")
    )
    records = csv_text.parse_records(
        files_with_header.selectExpr("*", f"{_HEADER_ERROR_EXPR} AS header_problem"),
        ["file_id", *passthrough_columns, "header_problem"],
        {name: csv_text.column_index_expr(name) for name in STORE_FILE_SCHEMA},
    )
    typed_columns = [
        f"{parse_field(name, data_type)} AS {name}"
        for name, data_type in STORE_FILE_SCHEMA.items()
    ]
    return records.selectExpr(
        "file_id", *passthrough_columns, "header_problem", "record_no", *typed_columns
    )


def parse_all_columns(
    files: DataFrame, excluded_labels: Collection[str] = ()
) -> tuple[DataFrame, dict[str, str]]:
    """Return all data records with the union of the files' columns, and a mapping from column name to header label.

    The store columns come first and are typed. Extra columns remain strings, in order of first appearance.

    Raises:
        InputError: if the files have too many distinct header labels.
    """
    files_with_header = checkpoint(
        with_pushdown_barrier(files, "header", csv_text.header_expr("content"))
    ).frame
    label_positions = files_with_header.selectExpr(
        "file_id", "posexplode(header) AS (column_no, label)"
    )
    distinct_labels = (
        label_positions.groupBy("label")
        .agg(F.expr("min(struct(file_id, column_no)) AS first"))
        .take(_MAX_COLUMNS + 1)
    )
    if len(distinct_labels) > _MAX_COLUMNS:
        raise InputError(
            f"the store files have more than {_MAX_COLUMNS} different column labels"
        )
    reserved_labels = {*STORE_FILE_SCHEMA, *excluded_labels}
    extra_labels = [
        label
        for label, _ in sorted(distinct_labels, key=lambda row: row.first)
        if label not in reserved_labels
    ]
    labels = {name: name for name in STORE_FILE_SCHEMA} | {
        f"own_{i}": label for i, label in enumerate(extra_labels)
    }
    index_exprs = {
        name: csv_text.column_index_expr(label) for name, label in labels.items()
    }
    records = csv_text.parse_records(files_with_header, ["file_id"], index_exprs)
    typed_columns = [
        f"{parse_field(name, STORE_FILE_SCHEMA.get(name, 'string'))} AS {name}"
        for name in labels
    ]
    return (
        records.filter("record_no IS NOT NULL").selectExpr(
            "file_id", "record_no", *typed_columns
        ),
        labels,
    )


def select_store_records(parsed_files: DataFrame) -> DataFrame:
    """Select ``file_id``, ``record_no`` and the store columns of every data record, including duplicates."""
    return parsed_files.filter("record_no IS NOT NULL").select(
        "file_id", "record_no", *STORE_FILE_SCHEMA
    )


def validate_store_files(parsed_files: DataFrame) -> DataFrame:
    """Return each file's record counts and ``verdict``: ``ok`` if it can be enriched, else the rejection reason."""
    counts_df = parsed_files.groupBy("file_id", "header_problem").agg(
        F.expr("count(record_no) AS records"),
        F.expr(f"count_if({is_located()}) AS located_records"),
    )
    verdict_expr = "coalesce(header_problem, if(located_records = 0, 'no_located_rows', 'ok')) AS verdict"
    return counts_df.selectExpr("file_id", verdict_expr, "records", "located_records")
