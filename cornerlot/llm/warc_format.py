"""WARC 1.1 records in Zstandard archives, following the IIPC's "Zstandard Compression for WARC Files 1.0".

An archive may begin with a skippable frame containing a dictionary. Each record is then one frame,
so it can be decoded independently given its offset. Other skippable frames are ignored.
"""

import re
from base64 import b32encode
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from hashlib import new as new_hash

import zstandard

# Magic numbers for a Zstandard frame, the first of the 16 skippable frame types, and the dictionary frame.
_FRAME = 0xFD2FB528
_SKIPPABLE = 0x184D2A50
_DICTIONARY_FRAME = 0x184D2A5D
_RUN_LENGTH_BLOCK = 1

_VERSIONS = (b"WARC/1.0", b"WARC/1.1")
_BLANK_LINE = b"\r\n\r\n"

# Value patterns for the mandatory header fields, followed by the additional fields required per record type.
_REQUIRED_FIELD_PATTERNS = {
    "warc-type": re.compile(r"[\w-]+"),
    "warc-record-id": re.compile(r"<\S+:\S+>"),
    "warc-date": re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?"),
    "content-length": re.compile(r"[0-9]{1,18}"),
}
_REQUIRED_FIELDS_BY_TYPE = {
    **dict.fromkeys(
        ("response", "resource", "request", "conversion", "continuation"),
        ("warc-target-uri",),
    ),
    "revisit": ("warc-target-uri", "warc-profile"),
}

# Dictionary training: approximate bytes sampled per archive, sample-to-dictionary size ratio, minimum sample count.
_TRAINING_BYTES = 1 << 20
_DICTIONARY_SHARE = 16
_FEWEST_SAMPLES = 8


class WarcError(ValueError):
    """Raised when an archive or record is malformed."""


@dataclass(frozen=True)
class Record:
    """A WARC record's header ``fields``, keyed by lowercase name, and its content ``block``."""

    fields: Mapping[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The HTTP body if the block is an HTTP message, otherwise the whole block."""
        is_http = (
            self.fields.get("content-type", "").lower().startswith("application/http")
        )
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


def labelled_digest(data: bytes) -> str:
    """Return the SHA-1 of ``data`` in the conventional WARC digest format, ``sha1:<base32>``."""
    return "sha1:" + b32encode(new_hash("sha1", data).digest()).decode()


def serialise(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a record, omitting ``fields`` that are None and adding the block's length and digest."""
    headers = {
        **fields,
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def parse(data: bytes) -> Record:
    """Parse ``data`` as exactly one record, validating its version, fields, length and digests."""
    header, _, body = data.partition(_BLANK_LINE)
    version, *lines = re.sub(rb"\r\n[ \t]+", b" ", header).split(b"\r\n")
    if version not in _VERSIONS:
        raise WarcError("no WARC version line")
    fields = {}
    for line in lines:
        name, colon, value = line.decode(errors="replace").partition(":")
        if not colon or (
            name.lower() in fields and name.lower() in _REQUIRED_FIELD_PATTERNS
        ):
            raise WarcError(f"malformed or repeated field {name[:40]!r}")
        fields[name.lower()] = value.strip(" \t")
    for name, pattern in _REQUIRED_FIELD_PATTERNS.items():
        if not pattern.fullmatch(fields.get(name, "")):
            raise WarcError(f"absent or malformed {name}")
    for name in _REQUIRED_FIELDS_BY_TYPE.get(fields["warc-type"], ()):
        if not fields.get(name):
            raise WarcError(f"absent {name}")
    length = int(fields["content-length"])
    if body[length:] != _BLANK_LINE:
        raise WarcError("content-length does not match the block")
    record = Record(fields, body[:length])
    _check_digest(fields, "warc-block-digest", record.block)
    if fields["warc-type"] != "revisit" and not fields.keys() & {
        "warc-truncated",
        "warc-segment-number",
    }:
        _check_digest(fields, "warc-payload-digest", record.payload)
    return record


def compress_archive(records: Sequence[bytes], compression_level: int) -> bytes:
    """Compress ``records`` into an archive, with a dictionary if there are enough samples to train one."""
    dictionary = _train_dictionary(records)
    compressor = zstandard.ZstdCompressor(
        level=compression_level, dict_data=dictionary, write_checksum=True
    )
    dictionary_frame = (
        [_frame_header(_DICTIONARY_FRAME, len(dictionary)), dictionary.as_bytes()]
        if dictionary
        else []
    )
    return b"".join([*dictionary_frame, *map(compressor.compress, records)])


def skippable_frame_header(size: int) -> bytes:
    """Return a frame header that tells readers to skip the next ``size`` bytes."""
    return _frame_header(_SKIPPABLE, size)


def read_archive(
    data: bytes, max_record_bytes: int
) -> Iterator[tuple[int, int, Record | WarcError]]:
    """Yield ``(offset, length, record)`` for each record frame, with a ``WarcError`` in place of an invalid record.

    Reading continues after an invalid record. If the framing is corrupt, one error covers the rest of the archive.
    """
    view = memoryview(data)
    offset = 0
    decompressor = zstandard.ZstdDecompressor()
    while offset < len(view):
        try:
            magic = _read_uint_le(view[offset : offset + 4])
            frame = view[offset : offset + _frame_length(view[offset:])]
            if offset == 0 and magic == _DICTIONARY_FRAME:
                decompressor = _build_decompressor(frame[8:], max_record_bytes)
        except (WarcError, zstandard.ZstdError) as error:
            yield offset, len(view) - offset, WarcError(str(error))
            return
        if magic == _FRAME:
            try:
                yield offset, len(frame), parse(
                    _decompress(decompressor, frame, max_record_bytes)
                )
            except (WarcError, zstandard.ZstdError) as error:
                yield offset, len(frame), WarcError(str(error))
        offset += len(frame)


def _check_digest(fields: Mapping[str, str], name: str, data: bytes) -> None:
    algorithm, _, expected = fields.get(name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = new_hash(algorithm, data).digest()
        if expected != digest.hex() and expected.rstrip("=") != b32encode(
            digest
        ).decode().lower().rstrip("="):
            raise WarcError(f"{name} does not match")


def _train_dictionary(records: Sequence[bytes]) -> zstandard.ZstdCompressionDict | None:
    stride = 1 + sum(map(len, records)) // _TRAINING_BYTES
    samples = [
        record[: _TRAINING_BYTES // _DICTIONARY_SHARE] for record in records[::stride]
    ]
    if len(samples) < _FEWEST_SAMPLES:
        return None
    try:
        return zstandard.train_dictionary(
            max(1024, sum(map(len, samples)) // _DICTIONARY_SHARE), samples, k=512, d=8
        )
    except zstandard.ZstdError:
        return None


def _build_decompressor(
    dict_data: memoryview, max_bytes: int
) -> zstandard.ZstdDecompressor:
    if _read_uint_le(dict_data[:4]) == _FRAME:
        dict_data = _decompress(zstandard.ZstdDecompressor(), dict_data, max_bytes)
    return zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(bytes(dict_data), zstandard.DICT_TYPE_FULLDICT)
    )


def _decompress(
    decompressor: zstandard.ZstdDecompressor, frame: memoryview, max_bytes: int
) -> bytes:
    if zstandard.frame_content_size(frame) > max_bytes:
        raise WarcError(f"a frame holds more than {max_bytes} bytes")
    return decompressor.decompress(frame, max_output_size=max_bytes)


def _frame_length(data: memoryview) -> int:
    """Return the length of the first frame in ``data`` from its block headers, without decompressing (RFC 8878)."""
    magic = _read_uint_le(data[:4])
    if magic & ~0xF == _SKIPPABLE:
        length = 8 + _read_uint_le(data[4:8])
    elif magic == _FRAME:
        length = zstandard.frame_header_size(data)
        is_last_block = False
        while not is_last_block and length <= len(data):
            header = _read_uint_le(data[length : length + 3])
            is_last_block = header & 1
            length += 3 + (1 if header >> 1 & 3 == _RUN_LENGTH_BLOCK else header >> 3)
        length += 4 * zstandard.get_frame_parameters(data).has_checksum
    else:
        raise WarcError("not a Zstandard frame")
    if length > len(data):
        raise WarcError("the archive ends inside a frame")
    return length


def _frame_header(magic: int, size: int) -> bytes:
    return magic.to_bytes(4, "little") + size.to_bytes(4, "little")


def _read_uint_le(data: memoryview) -> int:
    return int.from_bytes(data, "little")
