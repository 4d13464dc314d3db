"""Write web pages to deduplicated ``.warc.zst`` archives and read those archives into a DataFrame."""

import uuid
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cornerlot.llm import warc_format
from cornerlot.llm.frames import text_or_empty, with_group_totals
from cornerlot.llm.warc_format import Record, WarcError
from cornerlot.storage import change_suffixes, checkpoint

_RECORD_SCHEMA = (
    "archive STRING, offset BIGINT, length BIGINT, error STRING, record_type STRING, record_id STRING,"
    " page_id BIGINT, url STRING, date STRING, refers_to_record STRING, payload BINARY"
)
_WARC_FIELD_BY_COLUMN = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "url": "warc-target-uri",
    "date": "warc-date",
    "refers_to_record": "warc-refers-to",
}

# Standard WARC profile for a revisit whose payload is identical to that of the referenced record.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

# Target size of the batches returned to Spark, and the estimated per-row overhead on top of the payload.
_BATCH_BYTES, _ROW_BYTES = 4 << 20, 512


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 32 << 20,
    compression_level: int = 3,
) -> None:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to archives in a new ``folder``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is a response
    and its duplicates are revisits. Smaller payloads are always responses. An archive rolls over once it
    reaches ``archive_bytes`` uncompressed. Spark commits the files, so task retries leave no duplicates.

    NULL html is treated as empty, a NULL or empty URL becomes ``about:blank``, and ``WARC-Page-ID`` is
    omitted for a NULL id. Duplicate rows each get their own record. Other columns are ignored.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    page = F.struct(
        F.col("page_id").cast("bigint").alias("id"),
        text_or_empty("url").cast("binary").alias("url"),
    )
    payloads_df = pages.select(
        page.alias("page"), text_or_empty("html").cast("binary").alias("payload")
    )
    hashed_df = payloads_df.withColumn("content", F.unhex(F.sha2("payload", 256)))
    grouped_df = with_group_totals(
        hashed_df, ["content"], {"original": F.max("page")}, F.col("page")
    )
    duplicate_window = Window.partitionBy("content", "salt", "page").orderBy("page")
    numbered_df = grouped_df.withColumn("copy", F.row_number().over(duplicate_window))

    def encode_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _build_record(row, date, min_revisit_bytes)
            for batch in batches
            for row in batch.to_pylist()
        )
        for chunk in _batch_by_size(records, len, archive_bytes):
            # The text writer appends a newline to each value. A trailing skippable frame makes readers ignore it.
            yield pa.record_batch(
                {
                    "bytes": [
                        warc_format.compress_archive(chunk, compression_level)
                        + warc_format.skippable_frame_header(1)
                    ]
                }
            )

    archives_df = numbered_df.mapInArrow(encode_archives, "bytes BINARY").selectExpr(
        "CAST(bytes AS STRING)"
    )
    archives_df.write.options(
        maxRecordsPerFile=1, compression="none", lineSep="\n"
    ).text(folder)
    change_suffixes(pages.sparkSession, folder, ".txt", ".warc.zst")


def read_warc(
    spark: SparkSession, path: str, strict: bool = True, max_record_bytes: int = 1 << 30
) -> DataFrame:
    """Read every record from the ``.warc.zst`` files at ``path``, with the ``offset`` and ``length`` of its frame.

    A task loads one compressed archive, which must be under 2 GB, and decodes it record by record.
    An invalid record fails the job if ``strict``; otherwise it yields a row with the reason in ``error``.
    """
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for archive_path, content in zip(
                batch["path"].to_pylist(), batch["content"]
            ):
                for offset, length, record in warc_format.read_archive(
                    content.as_buffer(), max_record_bytes
                ):
                    if strict and isinstance(record, WarcError):
                        raise WarcError(f"{archive_path} at byte {offset}: {record}")
                    yield {
                        "archive": archive_path,
                        "offset": offset,
                        "length": length,
                        **_columns(record),
                    }

    def decode_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _batch_by_size(
            iter_rows(batches),
            lambda row: len(row.get("payload", b"")) + _ROW_BYTES,
            _BATCH_BYTES,
        ):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    archives_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.zst")
        .load(path)
    )
    return archives_df.select("path", "content").mapInArrow(
        decode_archives, _RECORD_SCHEMA
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return the responses and revisits from ``read_warc``, each with the size and SHA-1 of its resolved payload.

    ``refers_to`` is the ``page_id`` of a revisit's response. It, the size and the digest are NULL if
    that response is missing.
    """
    summaries_df = records.where("record_type IN ('response', 'revisit')").selectExpr(
        "page_id",
        "record_type",
        "record_id",
        "if(record_type = 'revisit', coalesce(refers_to_record, record_id), record_id) AS holder",
        "if(record_type = 'response', struct(page_id, length(payload) AS size, sha1(payload) AS digest), NULL) AS held",
    )
    resolved_df = with_group_totals(
        checkpoint(summaries_df).frame,
        ["holder"],
        {"full": F.max("held")},
        F.col("record_id"),
    )
    return resolved_df.selectExpr(
        "page_id",
        "bigint(full.size) AS payload_bytes",
        "full.digest AS payload_digest",
        "record_type",
        "if(record_type = 'revisit', full.page_id, NULL) AS refers_to",
        "record_id",
    )


def _build_record(row: dict, date: str, min_revisit_bytes: int) -> bytes:
    page = row["page"]
    original = row["original"]
    payload = row["payload"]
    is_revisit = len(payload) >= min_revisit_bytes and (
        page != original or row["copy"] > 1
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page, row["content"], row["copy"], date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Page-ID": page["id"],
        "WARC-Payload-Digest": warc_format.labelled_digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, row["content"], 1, date),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
        }
    return warc_format.serialise(
        fields, _HTTP_HEADER_TEMPLATE % len(payload) + (b"" if is_revisit else payload)
    )


def _record_id(page: dict, content_hash: bytes, copy_number: int, date: str) -> str:
    """Build a deterministic record id, so a revisit can reference a response written by another task."""
    name = f"{page['id']} {copy_number} {date} ".encode() + content_hash + page["url"]
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _target_uri(page: dict) -> str:
    return quote(page["url"], safe=punctuation) or "about:blank"


def _columns(record: Record | WarcError) -> dict:
    if isinstance(record, WarcError):
        return {"error": str(record)}
    page_id = record.fields.get("warc-page-id", "")
    is_bigint = (
        page_id.removeprefix("-").isdecimal()
        and len(page_id) <= 20
        and -(2**63) <= int(page_id) < 2**63
    )
    header_columns = {
        column: record.fields.get(field)
        for column, field in _WARC_FIELD_BY_COLUMN.items()
    }
    return {
        **header_columns,
        "page_id": int(page_id) if is_bigint else None,
        "payload": record.payload,
    }


def _batch_by_size[T](
    items: Iterable[T], get_size: Callable[[T], int], target_size: int
) -> Iterator[list[T]]:
    batch, size = [], 0
    for item in items:
        batch.append(item)
        if (size := size + get_size(item)) >= target_size:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch
