"""Parallel reader for a large array inside a JSON document.

Spark's JSON reader loads a whole document as one row in a single task. This module splits the file with
the text reader instead, and uses running counts of quotes and brackets to find each chunk's starting depth.
The span of complete elements in a chunk (``run``) can then be parsed independently. The remaining document
skeleton (``outline``) holds a placeholder for each span, plus the few elements that cross chunk boundaries.
"""

import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cornerlot.functions.values import quote_identifier, text
from cornerlot.operators.partitioning import NO_SALTS, lookup_join
from cornerlot.storage import checkpoint

_BRACES_PER_CHUNK = 4096

_PLACEHOLDER = "_cornerlot_run"
_ESCAPE = r"(?s)\\."
_DEPTH_DELTAS = np.array(
    [(byte in b"[{") - (byte in b"]}") for byte in range(256)], dtype=np.int8
)


def read_elements(
    spark: SparkSession,
    paths: Sequence[str],
    array_key: str,
    fields: str,
    preprocess: Callable[[str], str] = str,
) -> DataFrame:
    """Read ``file_path`` and the ``fields`` of each object in the array at ``array_key``.

    Each file must be UTF-8 and contain a single JSON object; a malformed file fails the job.
    ``preprocess`` wraps the SQL expression for any JSON text before it is parsed.
    """

    def from_json_expr(json_expr: str, schema: str) -> str:
        return f"from_json({preprocess(json_expr)}, {text(schema)}, map('mode', 'FAILFAST'))"

    chunks = checkpoint(_read_chunks(spark, paths))
    chunks_with_state = lookup_join(
        chunks.frame,
        _starts(chunks.frame),
        ["chunk"],
        lookup_rows=chunks.rows,
        salts=NO_SALTS,
    )
    split_chunks = checkpoint(
        chunks_with_state.mapInArrow(
            _extract_element_spans,
            "file_path STRING, block LONG, chunk LONG, run STRING, rest STRING",
        )
    )
    skeleton_expr = "array_join(sort_array(collect_list(struct(block, chunk, rest))).rest, '') AS outline"
    skeletons = (
        split_chunks.frame.groupBy("file_path")
        .agg(F.expr(skeleton_expr))
        .filter(f"outline NOT RLIKE {text(r'^\s*\}$')}")
    )
    document_expr = from_json_expr(
        "outline",
        f"{quote_identifier(array_key)} ARRAY<STRUCT<{fields}, {_PLACEHOLDER}: BIGINT>>",
    )
    skeleton_elements = checkpoint(
        skeletons.selectExpr(
            "file_path", f"inline({document_expr}.{quote_identifier(array_key)})"
        )
    ).frame
    placeholders = skeleton_elements.selectExpr(f"{_PLACEHOLDER} AS chunk").filter(
        "chunk IS NOT NULL"
    )
    spans = lookup_join(
        split_chunks.frame,
        placeholders,
        ["chunk"],
        "semi",
        lookup_rows=chunks.rows,
        salts=NO_SALTS,
    )
    elements_expr = from_json_expr("concat('[', run, ']')", f"ARRAY<STRUCT<{fields}>>")
    return spans.selectExpr("file_path", f"inline({elements_expr})").union(
        skeleton_elements.filter(f"{_PLACEHOLDER} IS NULL").drop(_PLACEHOLDER)
    )


def _read_chunks(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read files as ``content`` chunks ending in a closing brace. ``block`` and the unique ``chunk`` ID order them."""
    fragments = spark.read.text(
        list(paths), lineSep="}", recursiveFileLookup=True
    ).selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS serial",
        "value",
    )
    content_expr = "concat(array_join(sort_array(collect_list(struct(serial, value))).value, '}'), '}') AS content"
    grouped = fragments.groupBy(
        "file_path", "block", F.expr(f"serial div {_BRACES_PER_CHUNK} AS part")
    )
    return grouped.agg(F.expr("min(serial) AS chunk"), F.expr(content_expr)).drop(
        "part"
    )


def _starts(chunks: DataFrame) -> DataFrame:
    """Compute the parser state at the start of each ``chunk``: the ``in_string`` flag and the nesting ``depth``."""

    def count_chars(value: str, characters: str) -> str:
        return " + ".join(
            f"(octet_length({value}) - octet_length(replace({value}, {text(c)})))"
            for c in characters
        )

    def sum_preceding(value: str) -> str:
        return f"(sum({value}) OVER (PARTITION BY file_path ORDER BY block, chunk) - {value})"

    strip_strings_expr = f"regexp_replace(bare, {text('"[^"]*+"?')}, '')"
    start_variants_expr = (
        f"""transform(array(plain, concat('"', plain)), bare -> {strip_strings_expr})"""
    )
    strip_escapes_expr = (
        f"explode(array(regexp_replace(content, {text(_ESCAPE)}, ''))) AS plain"
    )
    depth_deltas_expr = f"transform({start_variants_expr}, bare -> {count_chars('bare', '[{')} - ({count_chars('bare', ']}')})) AS rises"
    return (
        chunks.selectExpr("file_path", "block", "chunk", strip_escapes_expr)
        .selectExpr(
            "* EXCEPT (plain)",
            f"{count_chars('plain', '"')} AS quotes",
            depth_deltas_expr,
        )
        .selectExpr("*", f"int({sum_preceding('quotes')} % 2) AS in_string")
        .selectExpr(
            "chunk", "in_string", f"{sum_preceding('rises[in_string]')} AS depth"
        )
    )


def _extract_element_spans(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Extract each chunk's complete elements into ``run`` (possibly empty), leaving a placeholder in ``rest``."""
    for batch in batches:
        for row in (batch.slice(i, 1) for i in range(len(batch))):
            (chunk,) = row.to_pylist()
            content = chunk["content"].encode()
            start, end = _find_first_element_span(
                content, chunk["in_string"], chunk["depth"]
            )
            placeholder = f'{{"{_PLACEHOLDER}":{chunk["chunk"]}}}' if end else ""
            span = content[start:end].decode()
            remainder = content[:start].decode() + placeholder + content[end:].decode()
            yield row.select(["file_path", "block", "chunk"]).append_column(
                "run", [span]
            ).append_column("rest", [remainder])


def _find_first_element_span(
    content: bytes, in_string: int, depth: int
) -> tuple[int, int]:
    """Return the byte range of the first span of complete elements in an array directly under the root, or (0, 0)."""
    byte_values = np.frombuffer(re.sub(_ESCAPE.encode(), b"  ", content), np.uint8)
    is_outside_string = np.logical_xor.accumulate(byte_values == ord('"')) == bool(
        in_string
    )
    bracket_offsets = np.flatnonzero(_DEPTH_DELTAS[byte_values] * is_outside_string)
    depths = depth + _DEPTH_DELTAS[byte_values[bracket_offsets]].cumsum()
    for start in bracket_offsets[
        (depths == 3) & (byte_values[bracket_offsets] == ord("{"))
    ]:
        if content[:start].rstrip().endswith((b"[", b",")):
            array_end = bracket_offsets[(bracket_offsets > start) & (depths < 2)].min(
                initial=len(content)
            )
            element_ends = bracket_offsets[
                (bracket_offsets > start)
                & (bracket_offsets < array_end)
                & (depths == 2)
            ]
            return (start, element_ends[-1] + 1) if len(element_ends) else (0, 0)
    return 0, 0
