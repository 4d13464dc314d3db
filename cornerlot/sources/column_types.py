"""Column profiling and type inference for delivered CSV files, so that numbers compare and sort numerically."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cornerlot.functions.values import (
    parse_double,
    infer_narrowest_type,
    parse_integer,
    null_if_token,
)
from cornerlot.operators.partitioning import with_pushdown_barrier
from cornerlot.sources import csv_text


def profile_columns(files: DataFrame) -> DataFrame:
    """Return the ``data_type``, null count, distinct count and range of each header column in each file.

    ``files`` must have ``file_id`` and ``content``. Types are inferred as in ``read_csv``. Distinct values
    are counted after casting to that type, so 02 and 2 are the same number.
    """
    with_header = with_pushdown_barrier(
        files, "header", csv_text.header_expr("content")
    ).filter("header IS NOT NULL")
    records = csv_text.explode_chunks(
        csv_text.split_into_chunks(with_header, ["file_id", "header"]),
        ["file_id", "header"],
    )
    cells = records.selectExpr(
        "file_id", "record_no", "fields", "posexplode(header) AS (column_no, label)"
    )
    key_cols = ["file_id", "column_no", "label"]
    raw_values = with_pushdown_barrier(cells, "value", csv_text.field_expr("column_no"))
    by_value = raw_values.groupBy(
        *key_cols, F.expr(f"{null_if_token('value')} AS value")
    )
    value_counts = by_value.agg(F.expr("count(record_no) AS records")).selectExpr(
        "*",
        f"{parse_integer('value')} AS whole",
        f"{parse_double('value')} + 0D AS number",
    )
    agg_exprs = {
        "data_type": infer_narrowest_type("value"),
        "present_count": "sum(if(value IS NULL, 0, records))",
        "missing_count": "sum(if(value IS NULL, records, 0))",
        "wholes": "count(DISTINCT whole)",
        "numbers": "count(DISTINCT number)",
        "texts": "count(value)",
        "low": "min(number)",
        "high": "max(number)",
    }
    return (
        value_counts.groupBy(*key_cols)
        .agg(*[F.expr(f"{sql} AS {name}") for name, sql in agg_exprs.items()])
        .selectExpr(
            *key_cols,
            "data_type",
            "present_count",
            "missing_count",
            "CASE data_type WHEN 'bigint' THEN wholes WHEN 'double' THEN numbers ELSE texts END AS categories",
            *[
                f"if(data_type = 'string', NULL, {bound}) AS {bound}"
                for bound in ("low", "high")
            ],
        )
    )
