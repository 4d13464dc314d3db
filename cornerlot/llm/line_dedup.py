"""Corpus-wide deduplication of repeated runs of lines, using content-defined chunking.

A rolling hash is computed over the hashes of a few consecutive lines. A chunk starts at each local
minimum of that hash (Bjorner, Blass and Gurevich, JCSS 2010). This depends only on nearby lines, so a
shared passage gets the same boundaries in every document, whatever precedes it. A chunk also starts
where the hash's corpus frequency changes, which separates such a passage from the surrounding lines.
"""

import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from cornerlot.llm.batches import with_batch_columns
from cornerlot.llm.frames import attach, document_key, let, with_group_totals
from cornerlot.storage import checkpoint

# The odd base and the modulus of the polynomial rolling hash.
_BASE, _MODULUS = 0x9E3779B97F4A7C15, 2**64

_NOT_BLANK = re.compile(rb"\S")

_WINDOWS_SCHEMA = (
    "windows ARRAY<STRUCT<line: INT, start: INT, end: INT, next: INT, hash: BIGINT>>"
)
_WINDOW_ARROW_TYPE = pa.struct(
    [
        *((name, pa.int32()) for name in ("line", "start", "end", "next")),
        ("hash", pa.int64()),
    ]
)


@dataclass(frozen=True)
class LineChunker:
    """Groups sliding windows of ``window`` consecutive lines into chunks of three windows on average.

    A chunk has at least ``window`` lines and overlaps the next by ``window - 1``. Lines are delimited by
    line feeds. Blank lines are not counted and are treated as part of the preceding line.
    """

    window: int = 2

    def __post_init__(self) -> None:
        if self.window < 2:
            raise ValueError("a window must have at least two lines")

    def line_hash(self, line: bytes) -> int:
        """Hash a line. Hashes only select candidates for comparison, so a collision never removes anything."""
        return xxh3_64_intdigest(line)

    def windows(self, text: bytes) -> list[tuple[int, int, int, int, int]]:
        """Return ``(first line, start, end, next line start, rolling hash)`` for each window, with offsets in bytes."""
        starts, ends, hashes, offset = [], [], [], 0
        for line in text.split(b"\n"):
            if _NOT_BLANK.search(line):
                starts.append(offset)
                ends.append(offset + len(line))
                hashes.append(self.line_hash(line))
            offset += len(line) + 1
        starts.append(len(text))
        windows = []
        rolling_hash = 0
        outgoing_weight = pow(_BASE, self.window - 1, _MODULUS)
        for last, incoming_hash in enumerate(hashes):
            rolling_hash = (rolling_hash * _BASE + incoming_hash) % _MODULUS
            if (first := last + 1 - self.window) >= 0:
                windows.append(
                    (
                        first,
                        starts[first],
                        ends[last],
                        starts[last + 1],
                        rolling_hash >> 1,
                    )
                )
                rolling_hash -= hashes[first] * outgoing_weight
        return windows

    def chunks(self, windows: Column) -> Column:
        """Group a subset of a document's ``windows`` into chunks. They must be sorted and include ``frequency``."""

        def continues_run(index: Column) -> Column:
            previous = F.get(windows, index - 1)
            current = F.get(windows, index)
            return (
                (current["line"] == previous["line"] + 1)
                & (current["frequency"] == previous["frequency"])
            ).eqNullSafe(True)

        def is_boundary(index: Column) -> Column:
            previous_hash, current_hash, next_hash = (
                F.get(windows, index + step)["hash"] for step in (-1, 0, 1)
            )
            return ~continues_run(index) | (
                continues_run(index + 1)
                & (current_hash <= F.least(previous_hash, next_hash))
            )

        def build_chunk(first: Column, last: Column) -> Column:
            line_range = first["line"].alias("first_line"), (
                last["line"] + self.window
            ).alias("stop_line")
            return F.struct(
                *line_range,
                first["start"].alias("start"),
                last["end"].alias("end"),
                last["next"].alias("next"),
            )

        def split_at_bounds(bounds: Column) -> Column:
            stops = F.slice(bounds, 2, F.size(bounds))
            return F.transform(
                stops,
                lambda stop, i: build_chunk(windows[bounds[i]], windows[stop - 1]),
            )

        return let(
            F.filter(F.sequence(F.lit(0), F.size(windows)), is_boundary),
            split_at_bounds,
        )


DEFAULT_CHUNKER = LineChunker()


def remove_repeated_chunks(
    docs: DataFrame, chunker: LineChunker = DEFAULT_CHUNKER, keep_first: bool = True
) -> DataFrame:
    """Remove repeated chunks from ``text``, and add ``removed_chunks``, ``removed_lines`` and ``removed_bytes``.

    A chunk is repeated if a byte-identical chunk occurs elsewhere, in the same document or another. Its
    first occurrence by ``doc_id`` (NULL first) and position is kept, unless ``keep_first`` is false.
    A line is removed with any removed chunk containing it, so the first occurrence of every line is kept too.

    Every row is returned, even if all of its text is removed. Texts that are NULL, empty or a single line
    are unchanged. Rows with the same id and text count as one document and get the same result.
    """
    texts = docs.select(
        document_key().alias("key"),
        F.col("text").cast("string").cast("binary").alias("bytes"),
    )
    candidates_df = _find_candidate_chunks(texts, chunker)
    removals_df = candidates_df.join(
        _select_retained_chunks(texts, candidates_df, keep_first), "key", "left"
    ).select(
        "key",
        F.sort_array(
            F.coalesce(F.array_except("suspects", "survivors"), "suspects")
        ).alias("cuts"),
    )
    deduplicated_text = F.when(
        F.size("cuts") > 0, _remove_spans(F.col("bytes"), F.col("cuts"))
    )
    line_counts_sql = "transform(cuts, (cut, n) -> cut.stop_line - greatest(cut.first_line, get(cuts, n - 1).stop_line))"
    cleaned_df = texts.join(removals_df.hint("merge"), "key", "left").select(
        "key",
        F.coalesce(deduplicated_text, F.col("bytes").cast("string")).alias("text"),
        F.expr("bigint(coalesce(array_size(cuts), 0)) AS chunks"),
        F.expr(
            f"coalesce(aggregate({line_counts_sql}, 0L, (total, lines) -> total + lines), 0) AS lines"
        ),
        F.length("bytes").cast("bigint").alias("bytes_before"),
    )
    return attach(
        docs,
        cleaned_df.dropDuplicates(["key"]).hint("merge"),
        lambda result: {
            "text": result["text"],
            "removed_chunks": result["chunks"],
            "removed_lines": result["lines"],
            "removed_bytes": F.coalesce(
                result["bytes_before"] - F.octet_length(result["text"]), F.lit(0)
            ),
        },
    )


def _find_candidate_chunks(texts: DataFrame, chunker: LineChunker) -> DataFrame:
    """Return each document's chunks whose rolling hashes all occur more than once, omitting documents with none."""

    def compute_windows(batch: pa.Array) -> dict[str, pa.Array]:
        return {
            "windows": pa.array(
                [chunker.windows(text or b"") for text in batch.to_pylist()],
                pa.list_(_WINDOW_ARROW_TYPE),
            )
        }

    windows_df = checkpoint(
        with_batch_columns(
            texts, F.col("bytes"), compute_windows, _WINDOWS_SCHEMA
        ).select("key", F.inline("windows"))
    ).frame
    aggregations = {"frequency": F.count("*")}
    repeated_df = with_group_totals(
        windows_df,
        ["hash"],
        aggregations,
        F.struct("key", "line"),
        having="frequency > 1",
    )
    sorted_windows = F.sort_array(
        F.collect_set(F.struct(*_WINDOW_ARROW_TYPE.names, *aggregations))
    ).alias("windows")
    doc_windows_df = repeated_df.groupBy("key").agg(sorted_windows)
    return checkpoint(
        doc_windows_df.select(
            "key", let(F.col("windows"), chunker.chunks).alias("suspects")
        )
    ).frame


def _select_retained_chunks(
    texts: DataFrame, candidates_df: DataFrame, keep_first: bool
) -> DataFrame:
    """Return the candidate chunks to keep, per document. Grouping by the raw bytes makes the comparison exact.

    Each group keeps at most one occurrence and all other candidates are removed, avoiding a skewed join on common chunks.
    """
    chunk_contents_sql = "transform(suspects, chunk -> struct(chunk, substr(bytes, chunk.start + 1, chunk.end - chunk.start)))"
    occurrences_df = texts.join(candidates_df.hint("merge"), "key").selectExpr(
        "key", f"inline({chunk_contents_sql}) AS (chunk, content)"
    )
    location = F.struct("key", "chunk")
    groups_df = occurrences_df.groupBy("content").agg(
        F.min(location).alias("first"), F.max(location).alias("last")
    )
    retained_df = groups_df if keep_first else groups_df.filter("first = last")
    return (
        retained_df.select("first.*")
        .groupBy("key")
        .agg(F.collect_list("chunk").alias("survivors"))
    )


def _remove_spans(text_bytes: Column, spans: Column) -> Column:
    """Remove the sorted, possibly overlapping ``spans``. Removing an unterminated last line drops the preceding line feed."""
    starts = F.concat(F.array(F.lit(0)), spans["next"])
    stops = F.concat(spans["start"], F.array(F.length(text_bytes)))
    pieces = F.zip_with(
        starts,
        stops,
        lambda start, stop: F.substr(text_bytes, start + 1, stop - start).cast(
            "string"
        ),
    )

    def strip_extra_newline(text: Column) -> Column:
        has_extra_newline = text.endswith("\n") & ~text_bytes.cast("string").endswith(
            "\n"
        )
        return F.when(has_extra_newline, F.left(text, F.length(text) - 1)).otherwise(
            text
        )

    return let(F.array_join(pieces, ""), strip_extra_newline)
